"""Deserialise a job's rule tables from JSON using the job parameter's type annotation.

Dataclasses from ``policy`` are JSON objects keyed by field name, dates are ISO 8601 strings, and
fields with a default are optional::

    [{"position_id": 202, "hired": {"first": "2024-06-01", "last": "2025-01-01"}, "reason_id": 4}]
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import is_dataclass, replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints


def load_rules(path: str, target_type: Any, now: datetime) -> Any:
    """Load a local JSON file as ``target_type``, defaulting its ``now`` field to the given time."""
    content = json.loads(Path(path).read_text(encoding="utf-8"), parse_float=Decimal)
    if (
        is_dataclass(target_type)
        and hasattr(target_type, "now")
        and isinstance(content, dict)
    ):
        content.setdefault("now", now.isoformat())
    return _decode_value(content, target_type)


def with_business_time(param_name: str, default: Any, now: datetime) -> Any:
    """Return a parameter's default with any business date or timestamp set from ``now``."""
    if is_dataclass(default) and hasattr(default, "now"):
        return replace(default, now=now)
    return {"today": now.date(), "now": now}.get(param_name, default)


def _decode_value(value: Any, target_type: Any) -> Any:
    origin = get_origin(target_type)
    type_args = get_args(target_type)
    if origin is UnionType:
        for member_type in type_args:
            with suppress(ValueError):
                return _decode_value(value, member_type)
    elif origin is Sequence and isinstance(value, list):
        return tuple(_decode_value(item, *type_args) for item in value)
    elif origin is Mapping and isinstance(value, dict):
        key_type, value_type = type_args
        return {
            key_type(key): _decode_value(item, value_type)
            for key, item in value.items()
        }
    elif is_dataclass(target_type) and isinstance(value, dict):
        return _decode_dataclass(value, target_type)
    elif target_type in (date, datetime) and isinstance(value, str):
        return target_type.fromisoformat(value)
    elif target_type is Decimal and type(value) in (int, Decimal):
        return Decimal(value)
    elif target_type in (int, str, NoneType) and type(value) is target_type:
        return value
    raise ValueError(
        f"expected {getattr(target_type, '__name__', target_type)}, found {value!r}"
    )


def _decode_dataclass(values: dict, target_type: type) -> Any:
    field_types = get_type_hints(target_type)
    if unknown_fields := sorted(values.keys() - field_types.keys()):
        raise ValueError(
            f"{target_type.__name__} has no {unknown_fields[0]!r}; it has {', '.join(field_types)}"
        )
    try:
        return target_type(
            **{
                name: _decode_value(value, field_types[name])
                for name, value in values.items()
            }
        )
    except TypeError as exc:
        raise ValueError(str(exc)) from exc
