"""Test scan and shuffle volumes when the employees table is too large to broadcast."""

from __future__ import annotations

from datetime import date
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from crewledger.catalogue import JOBS, STREAMS
from crewledger.operators import hierarchy
from crewledger.operators.numbering import with_ntile
from crewledger.operators.skew import MIN_SLICE_ROWS_CONF
from crewledger.payroll.runs import salary_run
from crewledger.plans.provision import provision
from crewledger.reports.department_cost import cashflow_by_department
from crewledger.sources.scratch import scratch_path
from crewledger.sources.warehouse import open_warehouse
from crewledger.streaming.runner import read_feed_stream
from tests.costs import measured
from tests.records import (
    change,
    employee,
    dismissal_entry,
    payment,
    payment_request,
    write_table,
)
from tests.results import rows, run_sql


@pytest.fixture(scope="module")
def crowded(spark):
    """Create a session that broadcasts the sample lookup tables but not the employees table."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "7k")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.conf.set(MIN_SLICE_ROWS_CONF, "1000")
    return session


@pytest.mark.parametrize(
    ("job", "shuffled_share"),
    [
        ("check_foreign_key", 0.25),
        ("payments_outside_employment", 0.25),
        ("approx_pay_percentiles", 0.75),
        ("payment_anomaly_scores", 1.5),
        ("cost_by_historical_department", 1.75),
    ],
)
def test_payroll_is_scanned_at_most_twice(
    crowded, data_dir, tmp_path, job, shuffled_share
):
    payment_count = run_sql("FROM payroll", data_dir / "sf0.01").num_rows
    with measured(crowded, tmp_path / "log") as metrics:
        JOBS[job](crowded, str(data_dir / "sf0.01")).toArrow()
    assert payment_count <= metrics.scanned["payroll"] <= 2 * payment_count
    assert metrics.shuffled < shuffled_share * payment_count


def test_quarterly_report_prunes_month_partitions(crowded, company, target, tmp_path):
    payment_dates = ["2025-12-31", "2026-01-01", "2026-06-30", "2026-07-01"]
    payroll = [
        payment(payment_id, 1, 1, day) for payment_id, day in enumerate(payment_dates)
    ]
    provision(crowded, company(employees=[employee(1)], payroll=payroll), target)
    with measured(crowded, tmp_path / "log") as metrics:
        assert rows(cashflow_by_department(crowded, target), "quarter_total") == [1]
    assert metrics.scanned["payroll"] == 2
    assert (
        "PartitionFilters: [isnotnull(in_month"
        in (tmp_path / "log" / "events").read_text()
    )


def test_new_department_does_not_trigger_full_history_aggregation(
    spark, company, tmp_path
):
    payroll = [payment(i, i, 1, "2020-01-05") for i in range(1000)]
    payroll.append(payment(1000, 1000, 1, "2026-05-05"))
    employees = [*map(employee, range(1000)), employee(1000, position_id=201)]
    with measured(spark, tmp_path / "log") as metrics:
        cashflow_by_department(
            spark, company(employees=employees, payroll=payroll)
        ).collect()
    assert metrics.shuffled < 50


@pytest.fixture(scope="module")
def sliced(spark):
    """Create a session that slices small groups, with auto-broadcast and AQE coalescing off."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(MIN_SLICE_ROWS_CONF, "50")
    return session


def test_salary_run_assigns_same_day_ids_in_parallel_without_scratch_files(
    sliced, company, tmp_path
):
    employee_ids = range(-500, 2500)
    pay_dates = [date(2026, 2, 5), date(2026, 1, 5)]
    source = company(employees=map(employee, employee_ids))
    scratch_dir = Path(scratch_path(sliced, "any")).parent
    paths_before = set(scratch_dir.glob("*"))
    with measured(sliced, tmp_path / "log") as metrics:
        payments = salary_run(
            sliced, source, str(tmp_path / "warehouse"), calendars=[pay_dates]
        )
    expected = [
        (i, *key)
        for i, key in enumerate(product(sorted(pay_dates), employee_ids), start=1)
    ]
    assert (
        sorted(payments.select("payment_id", "payment_date", "employee_id").collect())
        == expected
    )
    assert metrics.largest_task < len(employee_ids)
    assert set(scratch_dir.glob("*")) == paths_before


def test_ntile_shuffles_only_slices_with_quartile_boundaries(sliced, tmp_path):
    employees = sliced.range(60_000).selectExpr(
        "id", "id div 60000 AS quarter", "id div 20000 AS pay"
    )
    with measured(sliced, tmp_path / "log") as metrics:
        with_quartiles = with_ntile(
            employees, "quarter", ["pay", "id"], 4, "tile", 60_000
        )
        quartile_stats = (
            with_quartiles.groupBy("tile").agg(F.min("id"), count("*")).collect()
        )
    assert sorted(quartile_stats) == [
        (index + 1, index * 15_000, 15_000) for index in range(4)
    ]
    assert metrics.shuffled < 60_000 / 4


def test_hierarchy_traversal_distributes_skewed_key_across_tasks(sliced, tmp_path):
    # A third report directly to employee 0. The rest report to that third and reach 0 in two hops.
    manager_expr = (
        "CASE WHEN id >= 2000 THEN id % 1999 + 1 WHEN id > 0 THEN 0 END AS manager_id"
    )
    edges = sliced.range(6000).selectExpr("id", manager_expr, "1L AS weight")
    with measured(sliced, tmp_path / "log") as metrics:
        depth_counts = (
            hierarchy.find_roots(edges).groupBy("root_id", "depth").count().collect()
        )
        root_totals = (
            hierarchy.compute_subtree_totals(edges, ["weight"]).filter("id = 0").first()
        )
        cycle_members = hierarchy.find_cycle_members(edges.fillna(1)).collect()
    assert sorted(depth_counts) == [(0, 0, 1), (0, 1, 1999), (0, 2, 4000)]
    assert (root_totals.weight, root_totals.levels_below) == (6000, 2)
    assert sorted(cycle_members) == [(0, 0), (1, 0)]
    assert metrics.largest_task < 3000


FEED_ROWS = {
    "employee_changes": lambda row_id, employee_id: change(
        row_id, employee_id, f"2026-09-0{1 + (row_id != employee_id)}", salary=row_id
    ),
    "dismissed_employees": lambda row_id, employee_id: dismissal_entry(
        row_id, employee_id, "2026-03-01"
    ),
    "payment_requests": lambda row_id, employee_id: payment_request(
        row_id, batch=1, employee_id=employee_id
    ),
    "payroll": lambda row_id, employee_id: payment(
        row_id, employee_id, 1, "2026-05-05"
    ),
}


@pytest.mark.parametrize("name", sorted(STREAMS.keys() - {"stream_employee_records"}))
def test_small_batch_shuffle_does_not_scale_with_state_size(
    spark, company, tmp_path, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    scratch_dir = Path(scratch_path(session, "any")).parent
    paths_before = set(scratch_dir.glob("*"))

    def measure_batch_shuffle(employee_count: int) -> int:
        source = company(employees=map(employee, range(employee_count)))
        run_dir = tmp_path / str(employee_count)

        def ingest_batch(id_offset: int, employee_ids: list[int]) -> None:
            for table in STREAMS[name].feeds:
                batch = (
                    FEED_ROWS[table.name](id_offset + employee_id, employee_id)
                    for employee_id in employee_ids
                )
                write_table(run_dir / table.name / f"{id_offset}.parquet", table, batch)
            feeds = (
                read_feed_stream(session, str(run_dir / t.name), t)
                for t in STREAMS[name].feeds
            )
            warehouse = open_warehouse(session, source, str(run_dir / "warehouse"))
            STREAMS[name].start(*feeds, warehouse).awaitTermination()

        ingest_batch(0, list(range(employee_count)))
        with measured(session, run_dir / "log") as metrics:
            ingest_batch(employee_count, [0, 1, employee_count - 1])
        return metrics.shuffled

    assert 0 < measure_batch_shuffle(2000) <= 1.2 * measure_batch_shuffle(200)
    assert set(scratch_dir.glob("*")) == paths_before
