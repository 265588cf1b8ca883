"""Compare the sketch-based approximate reports with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from crewledger.reports import estimates
from tests.messy import MAX_AMOUNT, generate_messy_tables
from tests.records import payment, write_company
from tests.results import rows, run_sql, arrow_to_tuples

PAYMENTS_WITH_DEPARTMENT_SQL = """
    payroll
    JOIN employees ON employees.id = employee_id
    JOIN positions ON positions.id = position_id
    JOIN departments ON departments.id = department_id
"""


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def source(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return str(data_dir / "sf0.1")
    tables = {}
    if request.param == "messy":
        tables = generate_messy_tables(seed=6, payable=True)
        tables["payroll"].append(payment(10**6, 8, MAX_AMOUNT, "2015-01-01"))
    return write_company(tmp_path_factory.mktemp(request.param), **tables)


def test_approx_people_paid_is_within_five_percent(spark, source):
    exact = run_sql(
        f"""
        SELECT department_name, grain, date_trunc(grain, payment_date)::DATE,
            count(*), count(DISTINCT employee_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM {PAYMENTS_WITH_DEPARTMENT_SQL})
        GROUP BY ALL
        """,
        source,
    )
    actual = rows(estimates.approx_people_paid(spark, source))
    for approx_row, exact_row in zip(
        actual, sorted(arrow_to_tuples(exact)), strict=True
    ):
        assert approx_row[:4] == exact_row[:4]
        assert approx_row[4] == pytest.approx(exact_row[4], rel=0.05, abs=2)


def test_percentile_rank_error_is_within_one_percent(spark, source):
    exact = run_sql(
        f"""
        SELECT department_name, date_trunc('quarter', payment_date)::DATE,
            list(amount ORDER BY amount)
        FROM {PAYMENTS_WITH_DEPARTMENT_SQL}
        WHERE payment_type = 'Salary' AND amount > 0
        GROUP BY ALL
        """,
        source,
    )
    actual = rows(estimates.approx_pay_percentiles(spark, source))
    for row, (*key, amounts) in zip(
        actual, sorted(arrow_to_tuples(exact)), strict=True
    ):
        count = len(amounts)
        assert row[:3] == (*key, count)
        assert list(row[3:]) == sorted(row[3:])
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), row[3:], strict=True):
            assert amounts[0] <= estimate <= amounts[-1]
            assert bisect_left(amounts, estimate) <= (quantile + 0.01) * count + 1
            assert bisect_right(amounts, estimate) >= (quantile - 0.01) * count - 1


def test_salary_segments_approximate_quartiles_without_splitting_ties(spark, source):
    exact = run_sql(
        """
        SELECT employee_id, trunc(sum(amount))::BIGINT AS total
        FROM payroll JOIN employees ON employees.id = employee_id
        WHERE payment_date BETWEEN '2026-05-01' AND '2026-07-31'
        GROUP BY ALL HAVING total > 0
        """,
        source,
    )
    actual = rows(estimates.approx_salary_segments(spark, source))
    assert [row[:2] for row in actual] == sorted(arrow_to_tuples(exact))

    totals = sorted(total for _, total, _ in actual)
    count = len(totals)
    total_segment_pairs = sorted({row[1:] for row in actual}, reverse=True)
    assert len(total_segment_pairs) == len(set(totals))
    assert [segment for _, segment in total_segment_pairs] == sorted(
        segment for _, segment in total_segment_pairs
    )
    for total, segment in total_segment_pairs:
        assert count - bisect_right(totals, total) <= (segment / 4 + 0.01) * count + 1
        assert (
            count - bisect_left(totals, total) >= ((segment - 1) / 4 - 0.01) * count - 1
        )
