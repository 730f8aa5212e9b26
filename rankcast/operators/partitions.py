"""Helpers for controlling partitioning, task size and shuffle reuse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from rankcast.sources.storage import materialize

# Target number of input rows per task in `materialize_in_bounded_tasks`.
TASK_ROWS_SETTING = "spark.rankcast.taskRows"
DEFAULT_TASK_ROWS = 400_000

# Adaptive query execution (AQE) uses a shuffled hash join when no build-side partition exceeds this size.
_HASH_JOINS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


def repartition_by_keys(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition the rows across all shuffle partitions, ahead of a step with a high per-row cost.

    AQE sizes partitions by bytes and would coalesce these, but it respects an explicit partition count.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition round-robin if there are too few input files to use every core."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism) if len(rows.inputFiles()) < parallelism else rows
    )


def materialize_in_bounded_tasks(
    df: DataFrame, input_row_count: int, use_hash_joins: bool = False
) -> DataFrame:
    """Eagerly write `df` to a scratch table, scaling the task count with the input to keep task size bounded.

    Spark sizes tasks by compressed bytes, but narrow rows need twenty times that much memory to group and sort.
    A bounded partition fits in a hash table, so `use_hash_joins` enables shuffled hash joins, which avoid sorting.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    num_tasks = str(
        max(spark.sparkContext.defaultParallelism, -(-input_row_count // rows_per_task))
    )
    conf_overrides = {
        "spark.sql.files.minPartitionNum": num_tasks,
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    } | (_HASH_JOINS if use_hash_joins else {})
    original_conf = {name: spark.conf.get(name, None) for name in conf_overrides}
    try:
        for name, value in conf_overrides.items():
            spark.conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def prevent_column_pruning(rows: DataFrame) -> DataFrame:
    """Prevent column pruning by adding an always-true filter that references every column.

    Spark reuses a shuffle only across plan branches that read the same columns from it, which this ensures.
    """
    return rows.filter(pmod(F.hash(*rows.columns), lit(2)) >= 0)
