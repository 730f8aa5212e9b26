"""Per-group ROC curves and AUC for binary classification scores.

Rows are first aggregated to label counts per distinct score. Cumulative counts avoid comparing every
positive with every negative, and are computed in slices so that a skewed group is spread across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    floor,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from rankcast.operators.joins import skew_aware_join, semi_join
from rankcast.operators.redraws import REPLICATES_PER_BLOCK, bootstrap_label_counts
from rankcast.operators.slices import Slices
from rankcast.sources.storage import materialize


def count_labels_by_score(
    df: DataFrame, keys: Sequence[str], score: str, label: str, *extra_aggs: Column
) -> DataFrame:
    """Count the `positives` and `negatives` of a 0/1 label per group and distinct `score`."""
    counts = [F.sum(label).alias("positives"), F.sum(1 - col(label)).alias("negatives")]
    return df.groupBy(*keys, col(score).alias("score")).agg(*counts, *extra_aggs)


def _add_cumulative_counts(label_counts: DataFrame, slices: Slices) -> DataFrame:
    """Add the number of rows in each class with a strictly lower score."""
    counts = {"positives_below": col("positives"), "negatives_below": col("negatives")}
    cumulative = slices.running_sums(label_counts, counts)
    return cumulative.withColumns(
        {name: col(name) - current_count for name, current_count in counts.items()}
    )


def _class_sizes(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in ("positives", "negatives")]


def _pair_fraction(pair_count: Column) -> Column:
    """Sum `pair_count` as a fraction of all positive-negative pairs. Uses doubles to avoid bigint overflow."""
    return try_divide(
        F.sum(pair_count), F.sum("positives").cast("double") * F.sum("negatives")
    )


def _auc_aggregate() -> Column:
    return _pair_fraction(
        col("positives") * (col("negatives_below") + col("negatives") / 2)
    ).alias("auc")


def _cumulative_counts_with_totals(
    df: DataFrame, keys: Sequence[str], score: str, label: str
) -> DataFrame:
    """Return label counts per score, with cumulative counts below that score and the group's class totals."""
    label_counts = materialize(count_labels_by_score(df, keys, score, label))
    cumulative = _add_cumulative_counts(
        label_counts, Slices.plan(label_counts, keys, ["score"])
    )
    return skew_aware_join(
        cumulative, label_counts.groupBy(*keys).agg(*_class_sizes("all_")), keys
    )


def roc_auc(
    df: DataFrame, keys: Sequence[str], score: str, label: str, *extra_aggs: Column
) -> DataFrame:
    """Compute `positives`, `negatives` and the exact `auc` per group. AUC is null if a class is absent.

    AUC is the probability that a positive outscores a negative, with ties counting half. `extra_aggs`
    are evaluated in the same pass, over the label counts' `score`, `positives` and `negatives`.
    """
    return roc_auc_from_counts(
        count_labels_by_score(df, keys, score, label), keys, *extra_aggs
    )


def roc_auc_from_counts(
    label_counts: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute `roc_auc` from pre-aggregated label counts."""
    label_counts = materialize(label_counts)
    cumulative = _add_cumulative_counts(
        label_counts, Slices.plan(label_counts, keys, ["score"])
    )
    return cumulative.groupBy(*keys).agg(_auc_aggregate(), *extra_aggs, *_class_sizes())


def roc_curve(df: DataFrame, keys: Sequence[str], score: str, label: str) -> DataFrame:
    """Compute ROC points and precision per group and distinct score, predicting positive at or above that score."""
    true_positives = col("all_positives") - col("positives_below")
    false_positives = col("all_negatives") - col("negatives_below")
    return _cumulative_counts_with_totals(df, keys, score, label).select(
        *keys,
        col("score").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        try_divide(true_positives, "all_positives").alias("true_positive_rate"),
        try_divide(false_positives, "all_negatives").alias("false_positive_rate"),
        (true_positives / (true_positives + false_positives)).alias("precision"),
    )


def approximate_auc(
    df: DataFrame,
    keys: Sequence[str],
    probability: str,
    label: str,
    tolerance: float = 0.004,
    bins: int = 4096,
) -> DataFrame:
    """Approximate `roc_auc` within `tolerance`, using a histogram that shuffles `bins` rows per group and task.

    Only pairs within a bin of unequal probabilities contribute error, at most half a pair each. This
    bounds each group's error, and the rare group whose bound exceeds `tolerance` falls back to exact AUC.
    """
    is_mixed = (F.min(probability) < F.max(probability)).alias("mixed")
    histogram = count_labels_by_score(
        df.withColumn("_bin", floor(col(probability) * bins)),
        keys,
        "_bin",
        label,
        is_mixed,
    )
    error_bound = _pair_fraction(
        when(col("mixed"), col("positives") / 2 * col("negatives"))
    )
    estimates = materialize(
        _add_cumulative_counts(histogram, Slices(keys, ["score"]))
        .groupBy(*keys)
        .agg(
            _auc_aggregate(),
            (error_bound > tolerance).eqNullSafe(True).alias("too_coarse"),
            *_class_sizes(),
        )
    )
    within_tolerance = estimates.filter(~col("too_coarse")).drop("too_coarse")
    fallback_groups = estimates.filter("too_coarse")
    if fallback_groups.isEmpty():
        return within_tolerance
    return within_tolerance.unionByName(
        roc_auc(semi_join(df, fallback_groups, keys), keys, probability, label)
    )


def bootstrap_auc(
    df: DataFrame,
    keys: Sequence[str],
    cluster: str,
    score: str,
    label: str,
    seed: int,
    replicates: int = 200,
) -> DataFrame:
    """Compute `clusters`, the exact `auc` and its cluster-bootstrap `standard_error` per group.

    Uses the Poisson bootstrap: a hash of cluster and replicate determines the cluster's weight, so no task
    needs the list of clusters. Each replicate's AUC is exact. Groups with few clusters or score bands give
    noisy estimates, so they get up to ten times as many replicates.
    """
    df = materialize(df.select(*keys, cluster, col(score).alias("score"), label))
    bands = materialize(_assign_score_bands(df, keys, label))
    cluster_counts = df.groupBy(*keys).agg(count_distinct(cluster).alias("clusters"))
    groups = skew_aware_join(
        cluster_counts,
        bands.groupBy(*keys).agg(_auc_aggregate(), F.max("band").alias("bands")),
        keys,
    )
    groups = materialize(groups.withColumn("_group", monotonically_increasing_id()))

    banded = skew_aware_join(
        skew_aware_join(df, bands.select(*keys, "score", "band"), [*keys, "score"]),
        groups,
        keys,
    )
    replicate_multiplier = least(ceil(500 / least("clusters", "bands")), lit(10))
    bootstrap_input = banded.dropna(subset=label).select(
        col("_group").alias("group"),
        "band",
        xxhash64(lit(seed), cluster).alias("cluster_hash"),
        col(label).alias("label"),
        ceil(replicate_multiplier * replicates / REPLICATES_PER_BLOCK).alias("blocks"),
    )
    resampled = materialize(bootstrap_label_counts(bootstrap_input))
    replicate_keys = ["group", "replicate"]
    cumulative = _add_cumulative_counts(
        resampled, Slices.plan(resampled, replicate_keys, ["band"])
    )
    concordant = col("positives") * (
        col("negatives_below") + col("negatives") / 2
    ) + col("surplus")
    aucs = (
        cumulative.groupBy(replicate_keys)
        .agg(_pair_fraction(concordant).alias("area"))
        .withColumnRenamed("group", "_group")
    )
    # Round off floating-point noise, which depends on the order in which tasks finish.
    standard_errors = aucs.groupBy("_group").agg(
        F.round(stddev_samp("area"), 12).alias("standard_error")
    )
    return skew_aware_join(groups, standard_errors, ["_group"], "left").drop(
        "bands", "_group"
    )


def _assign_score_bands(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Return cumulative label counts with a `band`: a maximal run of same-class scores, or one mixed-class score.

    Merging the scores within a band preserves the order of every positive-negative pair, regardless of row weights.
    """
    label_counts = materialize(count_labels_by_score(df, keys, "score", label))
    slices = Slices.plan(label_counts, keys, ["score"])
    pure_class = when(col("negatives") == 0, 1).when(col("positives") == 0, 0)
    flagged = slices.look_back(
        label_counts,
        1,
        lambda window: {"goes_on": lag(pure_class).over(window) == pure_class},
    )
    return _add_cumulative_counts(
        slices.running_sums(flagged, {"band": when(col("goes_on"), 0).otherwise(1)}),
        slices,
    )
