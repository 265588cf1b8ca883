"""Size shuffles by row count to bound memory usage per task.

A session uses the same number of shuffle partitions for every input, and adaptive query execution
only coalesces them, based on compressed size. Narrow rows take about 30 times that size in a sort
and a hash table, so a high-cardinality aggregation needs an explicit partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewledger.operators.skew import estimate_row_count

# Session config: target number of rows per shuffle task.
ROWS_PER_TASK_CONF = "spark.crewledger.taskRows"
_DEFAULT_ROWS_PER_TASK = 400_000
# Spark estimates a source of unknown size, such as an RDD or JDBC, at 2 ** 63 bytes.
_UNKNOWN_ROW_COUNT_THRESHOLD = 1 << 50
# At this multiple of the target, a task uses about as much memory as buffering a full input split.
_MAX_TASK_MULTIPLIER = 8


def num_tasks_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the task count for ``row_count`` rows. Small inputs are still spread across cores."""
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK)))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        -(-row_count // rows_per_task),
        min(spark.sparkContext.defaultParallelism, num_partitions),
    )


def num_tasks_for_table(df: DataFrame) -> int:
    """Estimate ``num_tasks_for_rows`` from file sizes, counting rows only if the size is unknown.

    Above the shuffle bypass merge threshold, Spark buffers a scan task's entire input. The task
    count is therefore capped at that threshold as long as the larger tasks use less memory.
    """
    spark = df.sparkSession
    row_count = estimate_row_count(df)
    num_tasks = num_tasks_for_rows(
        spark, row_count if row_count < _UNKNOWN_ROW_COUNT_THRESHOLD else df.count()
    )
    threshold = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return (
        threshold
        if threshold < num_tasks <= _MAX_TASK_MULTIPLIER * threshold
        else num_tasks
    )
