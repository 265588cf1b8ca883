"""Score each payment by its deviation from the payee's baseline.

Amounts are compared on a log scale, separately for each kind of payment. Baselines are estimated
from quartiles, so outliers cannot mask themselves or each other. A payee's median and variance
are blended with a position-level prior, which dominates when the payee has few payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    percentile_approx,
    rint,
    sqrt,
    when,
    zeroifnull,
)

from crewledger.operators.departments import get_current_positions
from crewledger.operators.joins import lookup, salted_lookup, with_known_size
from crewledger.schema import (
    ANNUAL_BONUS,
    BONUS,
    MERIT_BONUS,
    MONEY,
    MONTHLY_BONUS,
    QUARTERLY_BONUS,
    SALARY,
)
from crewledger.sources.scratch import materialize
from crewledger.sources.warehouse import Source, open_tables

_SALARY_KIND, _OTHER_KIND = 0, -1
_BONUS_KINDS = (MONTHLY_BONUS, QUARTERLY_BONUS, ANNUAL_BONUS, MERIT_BONUS)

# Variances of log amounts: a floor, so that an ordinary raise after identical payments is not
# an outlier, and a default for positions with too little data.
_MIN_VARIANCE = 0.08**2
_DEFAULT_VARIANCE = 0.5**2

# Minimum sample sizes. With fewer values, a single outlier could be the median or a quartile.
_ENOUGH_FOR_LEVEL, _ENOUGH_FOR_SPREAD = 3, 5
# Weight of the position's variance against the payee's own, as a number of payments.
_VARIANCE_PRIOR_WEIGHT = 5


def payment_anomaly_scores(
    spark: SparkSession, source: Source, *, threshold: float = 8.0
) -> DataFrame:
    """Score every payment in standard deviations from its expected amount.

    ``expected_amount`` is null, with a score of 0, only if nobody in the position has a positive
    payment of that kind. ``flagged`` is true for scores at or above ``threshold`` and for all
    non-positive amounts.
    """
    tables = open_tables(spark, source)
    payments = tables["payroll"].withColumn("kind", _payment_kind())
    baselines = _compute_payment_baselines(payments, get_current_positions(tables))

    log_amount = log(greatest(col("amount").cast("double"), lit(0.01)))
    score = rint(100 * F.abs(log_amount - col("expected")) / col("deviation")) / 100
    return (
        salted_lookup(
            payments,
            with_known_size(baselines),
            ["employee_id", "kind"],
            sizes="payments",
        )
        .select(
            col("id").alias("payment_id"),
            "employee_id",
            "payment_type",
            "payment_date",
            "amount",
            "expected_amount",
            zeroifnull(score).alias("anomaly_score"),
        )
        .withColumn(
            "flagged", (col("anomaly_score") >= threshold) | (col("amount") <= 0)
        )
    )


def _payment_kind() -> Column:
    payment_type = col("payment_type")
    bonus_type = col("bonus_type_id")
    return (
        when(payment_type == SALARY, _SALARY_KIND)
        .when((payment_type == BONUS) & bonus_type.isin(*_BONUS_KINDS), bonus_type)
        .otherwise(_OTHER_KIND)
    )


def _compute_payment_baselines(payments: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute the ``expected`` log amount and its standard ``deviation`` per payee and kind."""
    log_amount = log("amount")
    payee_median, payee_variance = _median_and_variance(log_amount, accuracy=200)
    payee_stats = materialize(
        payments.groupBy("employee_id", "kind")
        .agg(
            F.count("*").alias("payments"),
            F.count(log_amount).alias("count"),
            payee_median.alias("level"),
            payee_variance.alias("spread"),
        )
        .join(positions, "employee_id", "left")
    )

    def floor_variance(variance: Column) -> Column:
        return greatest(coalesce(variance, lit(_DEFAULT_VARIANCE)), lit(_MIN_VARIANCE))

    # Each payee counts once in their position's prior, regardless of their number of payments.
    position_median, between_variance = _median_and_variance(
        col("level"), accuracy=10_000
    )
    position_priors = payee_stats.groupBy("position_id", "kind").agg(
        position_median.alias("centre"),
        floor_variance(between_variance).alias("between"),
        floor_variance(percentile_approx("spread", 0.5)).alias("within"),
    )

    # Weight the payee and position medians by their precision (inverse variance).
    count = col("count")
    payee_weight = when(count >= _ENOUGH_FOR_LEVEL, count / col("within")).otherwise(0)
    position_weight = 1 / col("between")
    expected = _blend_with_prior("level", payee_weight, "centre", position_weight)
    noise_variance = floor_variance(
        _blend_with_prior("spread", count, "within", lit(_VARIANCE_PRIOR_WEIGHT))
    )
    return lookup(
        payee_stats,
        with_known_size(position_priors),
        ["position_id", "kind"],
        match_nulls=True,
    ).select(
        "employee_id",
        "kind",
        "payments",
        expected.alias("expected"),
        exp(expected).try_cast(MONEY).alias("expected_amount"),
        sqrt(noise_variance + 1 / (payee_weight + position_weight)).alias("deviation"),
    )


def _median_and_variance(value: Column, accuracy: int) -> tuple[Column, Column]:
    """Return aggregates for the median and the IQR-based variance (null for small samples)."""
    quartiles = percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    variance = ((quartiles[2] - quartiles[0]) / 1.349) ** 2
    return quartiles[1], when(F.count(value) >= _ENOUGH_FOR_SPREAD, variance)


def _blend_with_prior(
    estimate: str, weight: Column, prior: str, prior_weight: Column
) -> Column:
    weighted_mean = (col(estimate) * weight + col(prior) * prior_weight) / (
        weight + prior_weight
    )
    return coalesce(weighted_mean, prior)
