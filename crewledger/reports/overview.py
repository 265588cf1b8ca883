"""Dataset overview reports: row counts and latest records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from crewledger.functions.people import is_active
from crewledger.operators.joins import union_all
from crewledger.sources.warehouse import Source, open_tables


def overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with employee counts by status, the payment count and payment date range."""
    tables = open_tables(spark, source)
    employee_status = tables["employees"].select(is_active().alias("active"))
    return union_all([employee_status, tables["payroll"].select("payment_date")]).agg(
        count_if("active").alias("active_employees"),
        count_if(~col("active")).alias("dismissed_employees"),
        F.count("payment_date").alias("total_payments"),
        F.min("payment_date").alias("first_payment"),
        F.max("payment_date").alias("last_payment"),
    )


def latest_payments(
    spark: SparkSession, source: Source, *, count: int = 5
) -> DataFrame:
    """Return the latest payments by payment date, with ties broken by descending id."""
    payroll = open_tables(spark, source)["payroll"]
    # Computing the cutoff first reads one small column and lets the main scan skip older dates.
    payment_dates = (
        payroll.select("payment_date").distinct().orderBy(desc("payment_date"))
    )
    cutoff_date = payment_dates.limit(count).agg(F.min("payment_date")).scalar()
    recent_payments = payroll.filter(col("payment_date") >= cutoff_date)
    return recent_payments.orderBy(desc("payment_date"), desc("id")).limit(count)


def latest_dismissals(
    spark: SparkSession, source: Source, *, count: int = 5
) -> DataFrame:
    """Return the latest log entries by dismissal date, with ties broken by descending id."""
    dismissal_log = open_tables(spark, source)["dismissed_employees"]
    return dismissal_log.orderBy(desc("dismiss_date"), desc("id")).limit(count)
