"""Collect scan and shuffle metrics for a block of code from a dedicated Spark event log."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

_TABLE_PATH_PATTERN = re.compile(r"/(\w+)(\.parquet|/write=)")


@dataclass
class QueryMetrics:
    """Shuffle records written, rows scanned per table, and the nodes of every query plan.

    ``largest_task`` is the maximum number of shuffle records read by a single task.
    ``most_groups`` is the maximum number of rows output by one aggregate in a single task.
    """

    shuffled: int = 0
    largest_task: int = 0
    most_groups: int = 0
    scanned: Counter = field(default_factory=Counter)
    nodes: list[str] = field(default_factory=list)


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[QueryMetrics]:
    """Yield metrics for the block, populated on exit. Intermediate writes are included."""
    folder.mkdir(parents=True)
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    metrics = QueryMetrics()
    try:
        yield metrics
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()

    table_by_metric_id = {}
    aggregate_metric_ids = set()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        for node in _nodes(event.get("sparkPlanInfo")):
            metrics.nodes.append(node["simpleString"])
            metric_ids = {
                metric["name"]: metric["accumulatorId"] for metric in node["metrics"]
            }
            if table_match := _TABLE_PATH_PATTERN.search(
                node["metadata"].get("Location", "")
            ):
                table_by_metric_id[metric_ids["number of output rows"]] = table_match[1]
            if (
                node["nodeName"].endswith("Aggregate")
                and "number of output rows" in metric_ids
            ):
                aggregate_metric_ids.add(metric_ids["number of output rows"])
        if task_metrics := event.get("Task Metrics"):
            metrics.shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            records_read = task_metrics["Shuffle Read Metrics"]["Total Records Read"]
            metrics.largest_task = max(metrics.largest_task, records_read)
            for accumulator in event["Task Info"]["Accumulables"]:
                if accumulator["ID"] in table_by_metric_id:
                    metrics.scanned[table_by_metric_id[accumulator["ID"]]] += int(
                        accumulator["Update"]
                    )
                if accumulator["ID"] in aggregate_metric_ids:
                    metrics.most_groups = max(
                        metrics.most_groups, int(accumulator["Update"])
                    )


def _nodes(plan: dict | None) -> Iterator[dict]:
    """Yield a plan's operators in pre-order, skipping codegen wrappers."""
    if plan is None:
        return
    if not plan["nodeName"].startswith(("WholeStageCodegen", "InputAdapter")):
        yield plan
    for child in plan["children"]:
        yield from _nodes(child)
