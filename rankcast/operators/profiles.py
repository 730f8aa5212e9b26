"""Numeric column profiling: correlations, quantiles and drift from a baseline."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    percentile_approx,
    posexplode,
    size,
    stddev_pop,
    when,
)

from rankcast.functions.numbers import correlation
from rankcast.operators.slices import Slices
from rankcast.sources.storage import materialize
from rankcast.sources.tables import create_small_dataframe


def unpivot_features(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and feature, with `feature` and `value` columns."""
    numeric_df = df.select(*keys, *(col(name).cast("double") for name in features))
    return numeric_df.unpivot(list(keys), list(features), "feature", "value")


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations in one pass. `columns` must not contain nulls.

    Groups by column pair, since a single aggregate over all pairs would be too wide for codegen.
    """
    pairs = [
        (pair_id, *names) for pair_id, names in enumerate(combinations(columns, 2))
    ]
    stack_args = ", ".join(
        f"{pair_id}, double(`{first}`), double(`{second}`)"
        for pair_id, first, second in pairs
    )
    correlations_df = (
        df.selectExpr(f"stack({len(pairs)}, {stack_args}) as (pair, x, y)")
        .groupBy("pair")
        .agg(correlation(col("x"), col("y")).alias("correlation"))
    )
    pairs_df = create_small_dataframe(
        df.sparkSession, pairs, "pair int, first_column string, second_column string"
    )
    return pairs_df.join(correlations_df, "pair", "left").drop("pair")


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles per group and feature, with a relative rank error of at most 1 / `accuracy`."""
    sketches = (
        unpivot_features(df, keys, features)
        .groupBy(*keys, "feature")
        .agg(
            count("*").alias("row_count"),
            percentile_approx(
                "value", [percent / 100 for percent in percentiles], accuracy
            ).alias("estimate"),
            lit(list(percentiles)).alias("percent_point"),
        )
    )
    exploded = sketches.select(
        *keys, "feature", "row_count", inline(arrays_zip("percent_point", "estimate"))
    )
    return exploded.select(*keys, "feature", "percent_point", "row_count", "estimate")


def range_drift(
    df: DataFrame, period: str, baseline: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare means with the baseline and count values outside its range, per period and feature."""
    value = col("value")
    baseline_stats = (
        unpivot_features(baseline, [], features)
        .groupBy("feature")
        .agg(
            avg(value).alias("baseline_mean"),
            stddev_pop(value).alias("baseline_deviation"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        )
    )
    return (
        unpivot_features(df, [period], features)
        .join(broadcast(baseline_stats), "feature", "left")
        .groupBy(period, "feature")
        .agg(
            count("*").alias("row_count"),
            avg(value).alias("mean"),
            F.first("baseline_mean").alias("baseline_mean"),
            F.first("baseline_deviation").alias("baseline_deviation"),
            count_if(value < col("lowest")).alias("below_range"),
            count_if(value > col("highest")).alias("above_range"),
        )
    )


def population_stability_index(
    df: DataFrame,
    period: str,
    is_baseline: Column,
    features: Sequence[str],
    max_bins: int = 10,
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and non-baseline period.

    Bin edges are the baseline's exact quantiles. Counts are smoothed by 0.5 so empty bins keep the index finite.
    """
    tagged = df.withColumn(period, when(~is_baseline, col(period)))
    counts = materialize(
        unpivot_features(tagged, [period], features)
        .groupBy(period, "feature", "value")
        .count()
    )
    edges = _quantile_edges(counts.filter(isnull(period)), max_bins)

    bin_index = size(F.filter("edges", lambda edge: edge < col("value")))
    bin_sizes = [
        F.sum(when(col("own_bin") == index, col("count")).otherwise(0))
        for index in range(max_bins)
    ]
    smoothed_size = col("size") + 0.5
    shares = (
        counts.join(broadcast(edges), "feature")
        .withColumn("own_bin", bin_index)
        .groupBy(period, "feature", (size("edges") + 1).alias("bin_count"))
        .agg(array(bin_sizes).alias("sizes"), F.sum("count").alias("row_count"))
        .select(
            "*", posexplode(F.slice("sizes", 1, col("bin_count"))).alias("bin", "size")
        )
        .withColumn("share", smoothed_size / (col("row_count") + col("bin_count") / 2))
    )
    actual = col("share")
    expected = col("expected")
    return (
        shares.withColumn(
            "expected",
            F.max(when(isnull(period), actual)).over(
                Window.partitionBy("feature", "bin")
            ),
        )
        .filter(isnotnull(period))
        .groupBy(period, "feature", "bin_count")
        .agg(
            F.sum((actual - expected) * log(actual / expected)).alias("stability_index")
        )
    )


def _quantile_edges(counts: DataFrame, max_bins: int) -> DataFrame:
    """Return up to `max_bins - 1` edges per feature: the values where the cumulative count crosses a quantile."""
    cumulative = Slices.plan(counts, ["feature"], ["value"]).running_sums(
        counts, {"through": col("count")}
    )
    totals = counts.groupBy("feature").agg(F.sum("count").alias("total"))

    def bin_index(count_expr: str) -> Column:
        return expr(f"least(({count_expr}) * {max_bins} div total, {max_bins - 1})")

    edges = cumulative.join(broadcast(totals), "feature").filter(
        bin_index("through") > bin_index("through - count")
    )
    return edges.groupBy("feature").agg(collect_list("value").alias("edges"))
