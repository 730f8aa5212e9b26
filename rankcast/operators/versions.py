"""Deduplication by version and top-N selection per key. All of these reduce map-side before shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, isnull, max_by, row_number, struct


def keep_latest_rows(
    df: DataFrame, keys: Sequence[str], *version_cols: str
) -> DataFrame:
    """Keep the row with the highest version for each key, preserving its null values.

    Rows that tie on the version must be exact duplicates. Aggregating each column separately, rather
    than one struct, lets Spark use a hash aggregate instead of sorting.
    """
    version = struct(*version_cols) if len(version_cols) > 1 else col(version_cols[0])
    latest_values = [
        max_by(name, version).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values)


def filter_newer_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return each key's latest incoming row, unless `existing` (one row per key) has an equal or newer version."""
    versions = existing.select(*keys, col(version_col).alias("_known"))
    is_newer = isnull("_known") | (col(version_col) > col("_known"))
    return (
        keep_latest_rows(incoming, keys, version_col)
        .join(versions, list(keys), "left")
        .filter(is_newer)
        .drop("_known")
    )


def first_n_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str | Column],
    n: int,
    place: str | None = None,
) -> DataFrame:
    """Keep the first `n` rows per key. If given, `place` names an output column for the 1-based row number.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only `n` rows per task.
    """
    row_number_col = place or "_place"
    numbered = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return numbered.filter(col(row_number_col) <= n).drop("_place")


def last_n_per_key(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[str], n: int
) -> DataFrame:
    """Keep the last `n` rows per key."""
    return first_n_per_key(df, keys, [desc(name) for name in order], n)
