"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

MAX_LISTED_IDS = 1000
MAX_RANGES = 32


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `lookup_df` to `df` in a way that lets adaptive query execution (AQE) split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream operator relies
    on its partitioning. An adjacent aggregate or window on the same keys prevents this.
    Null-safe equality partitions differently from those operators, so this join always qualifies. Whether
    to broadcast `lookup_df` instead is left to Spark's own size check.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose keys occur in `lookup_df`. If the lookup is small, `df` is not shuffled."""
    return skew_aware_join(df, lookup_df.select(*keys), keys, "left_semi")


def build_id_pushdown_filter(lookup_df: DataFrame, id_col: str) -> Column:
    """Build a predicate matching a superset of the integer IDs in `lookup_df`, read eagerly. Nulls never match.

    Unlike a join, it is pushed down to the scan, where Parquet skips pages that can't match. It uses an IN list if
    there are few IDs. Otherwise it groups them into equal-width buckets and matches each bucket's min-max range.
    """
    ids_df = lookup_df.select(id_col).dropna()
    id_expr = col(id_col)
    distinct_ids = [
        row[0] for row in ids_df.distinct().limit(MAX_LISTED_IDS + 1).collect()
    ]
    if len(distinct_ids) <= MAX_LISTED_IDS:
        return id_expr.isin(distinct_ids)
    min_id, max_id = ids_df.agg(F.min(id_expr), F.max(id_expr)).first()
    ranges_df = ids_df.groupBy(floor(id_expr / ((max_id - min_id) / MAX_RANGES))).agg(
        F.min(id_expr), F.max(id_expr)
    )
    return reduce(
        or_, (id_expr.between(lower, upper) for _, lower, upper in ranges_df.collect())
    )
