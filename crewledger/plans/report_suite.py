"""Export the eight standard reports as plain Parquet folders for consumers without Spark."""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from crewledger import policy
from crewledger.operators.joins import union_all
from crewledger.policy import Period
from crewledger.reports.department_cost import (
    accrual_by_department,
    cashflow_by_department,
)
from crewledger.reports.employee_pay import accrual_by_employee
from crewledger.reports.employees import employee_preview
from crewledger.reports.overview import latest_dismissals, latest_payments, overview
from crewledger.reports.turnover import churn_by_department
from crewledger.sources.files import SharedPath
from crewledger.sources.scratch import scratch_path
from crewledger.sources.snapshot import Snapshot, Tables
from crewledger.sources.warehouse import Source, open_tables

COMPLETE_MARKER = "_COMPLETE"

_INPUTS = ("payroll", "dismissed_employees", "employees", "positions", "departments")


def export_report_suite(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    today: date = policy.TODAY,
    quarter: date = policy.CASH_QUARTER_START,
    current: Period = policy.CURRENT_ACCRUAL,
    previous: Period = policy.PREVIOUS_ACCRUAL,
) -> DataFrame:
    """Write all eight reports from one snapshot to ``<target>/<report>`` and return a manifest.

    Each report folder is published atomically, and ``_COMPLETE`` is written only after all eight.
    A rerun writes only the missing reports, using the first attempt's snapshot. The manifest
    contains each report's row count and, for payroll reports, the sum of ``quarter_total``, both
    computed from the written files.
    """
    periods = {"current": current, "previous": previous}
    reports = {
        "accrual_by_employee": partial(accrual_by_employee, today=today, **periods),
        "accrual_by_department": partial(accrual_by_department, **periods),
        "cashflow_by_department": partial(cashflow_by_department, quarter=quarter),
        "churn_by_department": churn_by_department,
        "employee_preview": partial(employee_preview, today=today),
        "latest_payments": latest_payments,
        "latest_dismissals": latest_dismissals,
        "overview": overview,
    }
    folder = SharedPath(spark, target or scratch_path(spark, "reports"))
    tables = _pin_inputs(
        spark, source, folder, repr((today, quarter, current, previous))
    )

    @inheritable_thread_target(spark)
    def export_report(name: str) -> DataFrame:
        report_df = _write_report_if_missing(
            spark, folder, name, lambda: reports[name](spark, tables)
        )
        control_total = lit(None).cast("bigint")
        if "quarter_total" in report_df.columns:
            control_total = coalesce(F.sum("quarter_total"), lit(0))
        return report_df.agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            control_total.alias("control_total"),
        )

    with ThreadPoolExecutor(len(reports)) as pool:
        manifest_dfs = list(pool.map(export_report, reports))
    if not (folder / COMPLETE_MARKER).exists():
        (folder / COMPLETE_MARKER).create_text("\n".join(reports))
    return union_all(manifest_dfs)


def _pin_inputs(
    spark: SparkSession, source: Source, folder: SharedPath, parameters: str
) -> Tables:
    """Return the input tables pinned by an earlier attempt, falling back to the source tables."""
    metadata_path = folder / "_inputs.json"
    if not metadata_path.exists():
        tables = open_tables(spark, source)
        snapshot_json = None
        if isinstance(tables, Snapshot):
            tables = tables.pinned(_INPUTS, str(folder))
            snapshot_json = tables.to_json()
        metadata_path.create_text(
            json.dumps({"parameters": parameters, "tables": snapshot_json})
        )
        return tables
    metadata = json.loads(metadata_path.read_text())
    if metadata["parameters"] != parameters:
        raise ValueError(
            f"{folder} holds an export for other dates; choose a new folder"
        )
    if metadata["tables"] is None:
        return open_tables(spark, source)
    return Snapshot.from_json(spark, metadata["tables"])


def _write_report_if_missing(
    spark: SparkSession, folder: SharedPath, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    destination, prefix = folder / name, f".{name}-"
    # Recover a complete report left by an attempt interrupted between the write and the rename.
    for staging_path in (
        folder / entry for entry in folder.names() if entry.startswith(prefix)
    ):
        if (staging_path / "_SUCCESS").exists() and not destination.exists():
            staging_path.rename(destination)
    if destination.exists():
        return spark.read.parquet(str(destination))

    report_df = compute()
    staging_path = folder / f"{prefix}{uuid4().hex}"
    report_df.write.parquet(str(staging_path))
    staging_path.rename(destination)
    return spark.read.schema(report_df.schema).parquet(str(destination))
