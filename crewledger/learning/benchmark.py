"""Estimate a benchmark salary from position, tenure and age.

The model is a regression of log salary with one intercept per position and shared slopes.
A position with few employees is shrunk toward its department's intercept, and a department
toward the company's, which also covers positions unseen in training. Fitting takes one pass
over the employees, because it only needs the means and covariances per position.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    log,
    log1p,
    when,
)

from crewledger import policy
from crewledger.functions.columns import clamp
from crewledger.functions.dates import years_since
from crewledger.functions.people import is_active, plausible_age
from crewledger.sources.scratch import materialize, scratch_path
from crewledger.sources.snapshot import Tables
from crewledger.sources.warehouse import Source, open_tables

FEATURES = ("tenure", "log_tenure", "first_months", "age", "age_unknown")

# Weight of the parent group's intercept, as a pseudo-count, and the ridge penalty on the slopes.
_PRIOR_WEIGHT = 0.2
_RIDGE_PENALTY = 1.0
_IMPUTED_AGE = 35


def salary_benchmark(
    spark: SparkSession,
    source: Source,
    model_path: str | None = None,
    *,
    today: date = policy.TODAY,
    hold_out_every: int = 5,
) -> DataFrame:
    """Predict a benchmark salary for every active employee with a positive salary.

    Ids divisible by ``hold_out_every`` are scored but excluded from training. The model is saved
    to ``model_path``, which must not exist yet, and reloaded from there for scoring.
    """
    features_df = build_benchmark_features(
        open_tables(spark, source), today
    ).withColumn("held_out", col("employee_id") % hold_out_every == 0)
    model_path = model_path or scratch_path(spark, "benchmark-model")
    fit_benchmark(features_df.filter(~col("held_out"))).write.parquet(model_path)
    return score_benchmark(features_df, spark.read.parquet(model_path)).select(
        "employee_id", "salary", "held_out", "benchmark_salary"
    )


def build_benchmark_features(tables: Tables, today: date) -> DataFrame:
    """Return the position, department and ``FEATURES`` of active employees with a positive salary.

    Unknown positions are set to null, so the model size is bounded by the positions table.
    """
    tenure = clamp(years_since("hire_date", today), 0.0, 50.0)
    age = plausible_age(today)
    features = {
        "tenure": tenure,
        "log_tenure": log1p(tenure),
        "first_months": (tenure < 0.4).cast("double"),
        "age": coalesce((age - _IMPUTED_AGE) / 10, lit(0.0)),
        "age_unknown": age.isNull().cast("double"),
    }
    departments = tables["positions"].select(
        col("id").alias("position_id"), "department_id"
    )
    return (
        tables["employees"]
        .filter(is_active() & (col("salary") > 0))
        .join(departments, "position_id", "left")
        .select(
            col("id").alias("employee_id"),
            "salary",
            when(col("department_id").isNotNull(), col("position_id")).alias(
                "position_id"
            ),
            "department_id",
            *(features[name].alias(name) for name in FEATURES),
        )
    )


def fit_benchmark(train_df: DataFrame) -> DataFrame:
    """Fit a table of intercepts (``level``) by ``scope``, with ``slopes`` in the company row."""
    variables = [*FEATURES, "log_salary"]
    covariances = ", ".join(f"covar_pop({x}, {y})" for x in FEATURES for y in variables)
    moments = materialize(
        train_df.withColumn("log_salary", log("salary"))
        .groupBy("department_id", "position_id")
        .agg(
            count("*").alias("holders"),
            *(avg(name).alias(name) for name in variables),
            expr(f"array({covariances})").alias("covariances"),
        )
    )
    slopes, company_intercept = _fit_pooled_regression(moments)

    headcount = col("holders")
    raw_intercept = col("log_salary") - _linear_predictor(slopes)
    dept_window = Window.partitionBy("department_id")
    dept_intercept = _shrink_to_prior(
        avg(raw_intercept).over(dept_window),
        count("*").over(dept_window),
        company_intercept,
    )
    intercepts = moments.dropna(subset="position_id").withColumn(
        "department_level", dept_intercept
    )
    positions = intercepts.select(
        lit("position").alias("scope"),
        col("position_id").alias("id"),
        _shrink_to_prior(raw_intercept, headcount, col("department_level")).alias(
            "level"
        ),
    )
    departments = intercepts.groupBy("department_id").agg(
        F.max("department_level").alias("level")
    )
    company = train_df.sparkSession.range(1, numPartitions=1).select(
        lit("company").alias("scope"),
        lit(company_intercept).alias("level"),
        lit(slopes).alias("slopes"),
    )
    return positions.union(departments.select(lit("department"), "*")).unionByName(
        company, allowMissingColumns=True
    )


def score_benchmark(features_df: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``benchmark_salary`` column, using the most specific intercept available."""
    company = model.filter(col("scope") == "company").first()
    scored = features_df
    for scope in ("position", "department"):
        intercepts = model.filter(col("scope") == scope).select(
            col("id").alias(f"{scope}_id"), col("level").alias(f"{scope}_level")
        )
        scored = scored.join(intercepts, f"{scope}_id", "left")
    intercept = coalesce("position_level", "department_level", lit(company.level))
    benchmark = exp(intercept + _linear_predictor(company.slopes))
    return scored.select(*features_df.columns, benchmark.alias("benchmark_salary"))


def _fit_pooled_regression(moments: DataFrame) -> tuple[list[float], float]:
    """Fit the slopes on within-position variation and return them with the company intercept."""
    n_features = len(FEATURES)
    scatter = ", ".join(
        f"sum(holders * covariances[{i}])" for i in range(n_features * (n_features + 1))
    )
    means = ", ".join(
        f"sum(holders * {x}) / sum(holders)" for x in (*FEATURES, "log_salary")
    )
    pooled = moments.selectExpr(f"array({scatter})", f"array({means})").first()
    matrix, grand_means = (
        np.nan_to_num(np.array(values, dtype=float)) for values in pooled
    )
    matrix = matrix.reshape(n_features, n_features + 1)
    slopes = np.linalg.solve(
        matrix[:, :n_features] + _RIDGE_PENALTY * np.eye(n_features),
        matrix[:, n_features],
    )
    return slopes.tolist(), float(
        grand_means[n_features] - grand_means[:n_features] @ slopes
    )


def _linear_predictor(slopes: list[float]) -> Column:
    return sum(
        (col(x) * slope for x, slope in zip(FEATURES, slopes, strict=True)), lit(0.0)
    )


def _shrink_to_prior(estimate: Column, weight: Column, prior: Column | float) -> Column:
    return (estimate * weight + prior * _PRIOR_WEIGHT) / (weight + _PRIOR_WEIGHT)
