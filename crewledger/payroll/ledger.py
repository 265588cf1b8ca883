"""An append-only payment ledger, partitioned by month and loaded from overlapping batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, trunc

from crewledger.functions.money import total
from crewledger.operators.id_sets import find_new_rows
from crewledger.sources.warehouse import Source, Warehouse, open_tables, open_warehouse

LEDGER = "payment_ledger"


def update_ledger(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Incrementally load the source payroll into the ledger and return the monthly totals."""
    warehouse = open_warehouse(spark, source, target)
    append_delivery(warehouse, open_tables(spark, source)["payroll"])
    return monthly_totals(warehouse.tables[LEDGER])


def append_delivery(warehouse: Warehouse, payments_df: DataFrame) -> None:
    """Atomically append the rows of a payroll extract whose ids are not yet in the ledger.

    Late-arriving rows can have any date, so new rows are detected by id rather than by watermark.
    The ledger is partitioned by ``payment_month``; ``initial`` flags rows from the initial load.
    """
    with warehouse.change() as draft:
        is_initial_load = LEDGER not in draft
        new_df = (
            payments_df
            if is_initial_load
            else find_new_rows(payments_df, draft[LEDGER])
        )
        month = trunc("payment_date", "month")
        new_df = new_df.withColumns(
            {"initial": lit(is_initial_load), "payment_month": month}
        )
        # Unlike repartitioning, rebalancing splits a skewed month into evenly sized files.
        draft.append(
            LEDGER,
            new_df.hint("rebalance", "payment_month"),
            partition_by="payment_month",
        )


def monthly_totals(ledger_df: DataFrame) -> DataFrame:
    """Return each month's row counts from the initial and incremental loads, and total amount."""
    return ledger_df.groupBy("payment_month").agg(
        count_if("initial").alias("first_rows"),
        count_if(~col("initial")).alias("later_rows"),
        total("amount").alias("total_amount"),
    )
