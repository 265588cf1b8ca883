"""Fault injection helpers that fail a job immediately before or after it publishes a version."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from crewledger import Warehouse


class Stopped(Exception):
    pass


@contextmanager
def stop_before_publishing(version: int) -> Iterator[None]:
    with _patch_publish_to_fail(version, publish_first=False):
        yield


@contextmanager
def stop_after_publishing(version: int) -> Iterator[None]:
    with _patch_publish_to_fail(version, publish_first=True):
        yield


def _patch_publish_to_fail(version: int, publish_first: bool):
    original_publish = Warehouse._publish

    def failing_publish(warehouse: Warehouse, *args: object, **kwargs: dict) -> None:
        should_fail = warehouse.version + 1 == version
        if publish_first or not should_fail:
            original_publish(warehouse, *args, **kwargs)
        if should_fail:
            raise Stopped

    return patch.object(Warehouse, "_publish", failing_publish)
