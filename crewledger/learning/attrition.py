"""Predict which employees are likely to leave within a year, using logistic regression."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import add_months, avg, coalesce, col, lit, log, log1p, when

from crewledger.functions.columns import clamp
from crewledger.functions.dates import years_since
from crewledger.functions.people import is_active, plausible_age
from crewledger.operators.joins import lookup, with_known_size, union_all
from crewledger.operators.timeline import get_versions_as_of
from crewledger.sources.literals import create_literal_df
from crewledger.sources.scratch import materialize, scratch_path
from crewledger.sources.snapshot import Tables
from crewledger.sources.warehouse import Source, open_tables

FEATURES = (
    "age",
    "age_unknown",
    "log_tenure",
    "relative_pay",
    "pay_unknown",
    "log_years_on_terms",
    "department",
)

# Feature hashing fixes the model size up front and avoids a pass to index the departments.
_HASH_BUCKETS = 4096
_IMPUTED_AGE = 35


def attrition_risk(
    spark: SparkSession,
    source: Source,
    model_path: str | None = None,
    *,
    as_of: date = date(2025, 5, 31),
    hold_out_every: int = 3,
) -> DataFrame:
    """Train on attrition in the year after ``as_of`` and score everyone employed on that date.

    Ids divisible by ``hold_out_every`` are scored but excluded from training, so their risks show
    how well the model generalises. The model is saved to ``model_path``, which must not exist
    yet, and reloaded from there for scoring.
    """
    features_df = materialize(
        build_attrition_features(open_tables(spark, source), as_of).withColumn(
            "held_out", col("employee_id") % hold_out_every == 0
        )
    )
    model_path = model_path or scratch_path(spark, "attrition-model")
    fit_attrition(features_df.filter(~col("held_out"))).save(model_path)
    return score_attrition(features_df, model_path).select(
        "employee_id", "left_in_year", "held_out", "risk"
    )


def build_attrition_features(tables: Tables, as_of: date) -> DataFrame:
    """Build ``FEATURES`` and the ``left_in_year`` label for those still employed after ``as_of``.

    Only the history version in effect on that date is used. Missing features are null, which the
    model treats as a typical value.
    """
    terms = get_versions_as_of(
        tables["salary_history"], [as_of], ["salary_amount", "date_from"]
    )
    departments = tables["positions"].select(
        col("id").alias("position_id"), "department_id"
    )
    employees = (
        tables["employees"]
        .filter(
            (col("hire_date") <= as_of) & (is_active() | (col("dismiss_date") > as_of))
        )
        .withColumnRenamed("id", "employee_id")
        .join(terms, "employee_id", "left")
        .withColumn("log_pay", log("salary_amount"))
    )
    position_means = employees.groupBy("position_id").agg(
        avg("log_pay").alias("going_rate")
    )
    relative_pay = col("log_pay") - col("going_rate")
    age = plausible_age(as_of)
    left_in_year = col("dismiss_date") <= add_months(lit(as_of), 12)
    features: dict[str, Column] = {
        "age": (age - _IMPUTED_AGE) / 10,
        "age_unknown": age.isNull().cast("double"),
        "log_tenure": log1p(years_since("hire_date", as_of)),
        "relative_pay": when(relative_pay.isNotNull(), clamp(relative_pay, -0.5, 0.5)),
        "pay_unknown": relative_pay.isNull().cast("double"),
        "log_years_on_terms": log1p(years_since("date_from", as_of)),
        "department": col("department_id").cast("string"),
    }
    return (
        lookup(employees, with_known_size(position_means), "position_id")
        .join(departments, "position_id", "left")
        .select(
            "employee_id",
            coalesce(left_in_year, lit(False)).alias("left_in_year"),
            *(features[name].alias(name) for name in FEATURES),
        )
    )


def fit_attrition(train_df: DataFrame) -> PipelineModel:
    """Fit the model to rows from ``build_attrition_features``."""
    # Add one pseudo-observation per class so the fit is defined even when nobody has left.
    prior_df = create_literal_df(
        train_df.sparkSession, [(True,), (False,)], {"left_in_year": "boolean"}
    )
    labelled_df = union_all([train_df, prior_df]).withColumn(
        "label", col("left_in_year").cast("double")
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=_HASH_BUCKETS
    )
    regression = LogisticRegression(family="binomial", regParam=0.005, tol=1e-4)
    return Pipeline(stages=[hasher, regression]).fit(labelled_df)


def score_attrition(features_df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``risk`` column with the saved model's predicted probability of leaving."""
    scored = PipelineModel.load(model_path).transform(features_df)
    return scored.select(
        *features_df.columns, vector_to_array("probability")[1].alias("risk")
    )
