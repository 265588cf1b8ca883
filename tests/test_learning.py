"""Tests for the ML models: holdout accuracy, data leakage, and edge-case inputs."""

from __future__ import annotations

import math
import random
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from crewledger import open_tables
from crewledger.learning.anomalies import payment_anomaly_scores
from crewledger.learning.attrition import attrition_risk
from crewledger.learning.benchmark import salary_benchmark
from crewledger.learning.forecast import payroll_cost_forecast
from tests.messy import generate_messy_tables
from tests.records import employee, payment
from tests.results import collect_by_key, rows, run_sql, arrow_to_tuples


def test_attrition_risk_meets_holdout_auc_and_is_calibrated(spark, data_dir):
    scored = (
        attrition_risk(spark, str(data_dir / "sf0.1")).filter("held_out").toPandas()
    )
    positives = scored.left_in_year.sum()
    negatives = (~scored.left_in_year).sum()
    rank_sum = scored.risk.rank()[scored.left_in_year].sum()
    auc = (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
    assert auc >= 0.66
    assert scored.risk.mean() == pytest.approx(scored.left_in_year.mean(), abs=0.01)


def test_attrition_risk_does_not_leak_holdout_labels_or_future_versions(
    spark, data_dir
):
    tables = dict(open_tables(spark, str(data_dir / "sf0.01")))
    cutoff = date(2025, 6, 1)
    is_holdout_leaver = (col("id") % 3 == 0) & (col("dismiss_date") >= cutoff)
    masked_tables = tables | {
        "employees": tables["employees"].withColumn(
            "dismiss_date", when(~is_holdout_leaver, col("dismiss_date"))
        ),
        "salary_history": tables["salary_history"]
        .filter(col("date_from") < cutoff)
        .withColumn(
            "date_to", when(col("date_to") < date(2025, 5, 31), col("date_to"))
        ),
    }
    original_risk, masked_risk = (
        collect_by_key(attrition_risk(spark, source), "employee_id", "risk")
        for source in (tables, masked_tables)
    )
    assert masked_risk == pytest.approx(original_risk, abs=1e-6)


def test_salary_benchmark_beats_mean_baseline_on_holdout(spark, data_dir):
    scored = salary_benchmark(spark, str(data_dir / "sf0.01")).toPandas()
    salary = scored.salary.astype(float)
    mae = (salary - scored.benchmark_salary)[scored.held_out].abs().mean()
    baseline_mae = (
        (salary - salary[~scored.held_out].mean())[scored.held_out].abs().mean()
    )
    assert mae < 0.42 * baseline_mae


def test_salary_benchmark_ignores_holdout_salaries_and_handles_unseen_positions(
    spark, company
):
    train = [employee(n, position_id=202, salary=3000) for n in (1, 2, 3, 4)]
    train += [employee(n, position_id=301, salary=1000) for n in (6, 7, 8, 9)]
    positions = {5: 202, 10: 203, 15: None, 20: 999}
    holdout = [
        employee(n, position_id=position, salary=10**6)
        for n, position in positions.items()
    ]
    scored_df = salary_benchmark(spark, company(employees=train + holdout))
    benchmark = collect_by_key(scored_df, "employee_id", "benchmark_salary")
    assert benchmark[5] == benchmark[1] == pytest.approx(3000, rel=0.02)
    assert benchmark[15] == benchmark[20] == pytest.approx(math.sqrt(3000 * 1000))
    assert benchmark[15] < benchmark[10] < benchmark[5]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_quarter_baseline(spark, data_dir, scale):
    last_quarter = run_sql(
        """
        SELECT department_name, sum(amount) / 3
        FROM payroll
        JOIN employees ON employees.id = employee_id
        JOIN positions ON positions.id = position_id
        JOIN departments ON departments.id = department_id
        WHERE payment_date BETWEEN '2026-02-01' AND '2026-04-30'
        GROUP BY ALL
        """,
        data_dir / scale,
    )
    baseline = dict(arrow_to_tuples(last_quarter))
    results = rows(payroll_cost_forecast(spark, str(data_dir / scale)))
    error = sum(abs(forecast - float(actual)) for _, _, actual, forecast in results)
    baseline_error = sum(
        abs(baseline.get(name, 0) - float(actual)) for name, _, actual, _ in results
    )
    assert error < 0.8 * baseline_error


def test_forecast_includes_seasonal_bonuses_and_ignores_outliers_and_future_data(
    spark, company
):
    months = [date(year, month, 5) for year in (2025, 2026) for month in range(1, 13)]
    payroll = [
        payment(payment_id, 1, 1000, day) for payment_id, day in enumerate(months)
    ]
    payroll += [
        payment(100, 1, 500, "2025-07-20", payment_type="Bonus", bonus_type_id=2),
        payment(101, 1, 99000, "2026-04-05"),
        payment(102, 1, 7000, "2026-05-01"),
        payment(103, 2, 1000, "2026-05-01"),
    ]
    source = company(
        employees=[employee(1), employee(2, position_id=201)], payroll=payroll
    )
    assert rows(payroll_cost_forecast(spark, source)) == [
        ("Board", date(2026, 5, 1), 8000, 1000),
        ("Board", date(2026, 6, 1), 1000, 1000),
        ("Board", date(2026, 7, 1), 1000, 1500),
    ]


def test_forecast_tracks_fast_growth_and_uses_multi_year_history(spark, company):
    months = [
        date(2022 + (4 + offset) // 12, (4 + offset) % 12 + 1, 5)
        for offset in range(48)
    ]
    growing = [payment(n, 1, round(1000 * 1.1**n), day) for n, day in enumerate(months)]
    constant = [payment(100 + n, 2, 1000, day) for n, day in enumerate(months)]
    old_bonus = payment(
        200, 2, 2000, "2022-06-20", payment_type="Bonus", bonus_type_id=3
    )
    employees = [employee(1), employee(2, position_id=201)]
    source = company(employees=employees, payroll=[*growing, *constant, old_bonus])
    totals = [total for *_, total in rows(payroll_cost_forecast(spark, source))]
    assert totals[:3] == pytest.approx(
        [1000 * 1.1**month for month in (48, 49, 50)], rel=0.05
    )
    assert totals[3:] == [1000, 1500, 1000]


def test_flags_injected_anomalies_but_not_normal_raises(spark, company):
    rng = random.Random(0)
    payroll = [
        payment(
            emp_id * 100 + month, emp_id, round(base * rng.gauss(1, 0.02)), "2026-01-05"
        )
        for emp_id in range(1, 31)
        for month in range(12)
        for base in [(3000 + 20 * emp_id) * (1.1 if month > 8 else 1)]
    ]
    # Inject two 100x amounts for one payee, a dropped digit, a sign flip and a bad first payment.
    anomalies = {
        1: (1, 302000),
        2: (1, 302000),
        3: (2, 304),
        4: (3, -3060),
        5: (31, 330000),
    }
    payroll += [payment(n, *anomaly, "2026-01-05") for n, anomaly in anomalies.items()]
    payroll.append(payment(6, 32, 3400, "2026-01-05"))
    source = company(employees=map(employee, range(1, 33)), payroll=payroll)

    scored_df = payment_anomaly_scores(spark, source)
    assert rows(scored_df.filter("flagged"), "payment_id") == sorted(anomalies)
    assert 3000 < collect_by_key(scored_df, "payment_id", "expected_amount")[3] < 3300


@pytest.mark.parametrize("data", ["messy", "one person", "empty"])
@pytest.mark.parametrize(
    ("job", "column", "lowest", "highest"),
    [
        (attrition_risk, "risk", 0, 1),
        (salary_benchmark, "benchmark_salary", 1e-9, 1e30),
        (payroll_cost_forecast, "forecast_total", 0, 1e30),
        (payment_anomaly_scores, "anomaly_score", 0, 1e6),
    ],
)
def test_all_predictions_are_finite(spark, company, job, column, lowest, highest, data):
    datasets = {
        "messy": generate_messy_tables(seed=7, payable=False),
        "one person": {
            "employees": [employee(15)],
            "payroll": [payment(1, 15, -1, "2026-01-01")],
        },
        "empty": {},
    }
    predictions = rows(job(spark, company(**datasets[data])), column)
    assert bool(predictions) == (data != "empty")
    assert all(lowest <= prediction <= highest for prediction in predictions)
