"""Probability calibration: decision threshold sweeps, reliability bins and isotonic regression."""

import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from rankcast.operators.classification import precision_recall_f
from rankcast.operators.ranking import count_labels_by_score
from rankcast.operators.slices import SLICE_COLUMN, Slices
from rankcast.sources.storage import materialize

# Pickle the UDF by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SLICES_PER_MERGE = 128


def threshold_sweep(
    df: DataFrame,
    keys: Sequence[str],
    probability_col: str,
    label_col: str,
    metric_names: Sequence[str],
) -> DataFrame:
    """Compute precision, recall and F-score per group at each whole-percent threshold from 1 to 99.

    `is_best` marks the highest F-score, with ties broken by the lowest threshold.
    """
    # In floating point, 0.29 * 100 is just below 29, so round first and then compare against the threshold itself.
    nearest_percent = floor(col(probability_col) * 100 + 0.5)
    max_threshold_met = nearest_percent - (
        col(probability_col) < nearest_percent / 100
    ).cast("int")
    histogram_df = count_labels_by_score(
        df.withColumn("_reached", max_threshold_met), keys, "_reached", label_col
    )

    is_flagged = col("score") >= col("threshold_percent")
    counts_df = (
        histogram_df.withColumn("threshold_percent", explode(sequence(lit(1), lit(99))))
        .groupBy(*keys, "threshold_percent")
        .agg(
            F.sum(
                when(is_flagged, col("positives") + col("negatives")).otherwise(0)
            ).alias("flagged"),
            F.sum(when(is_flagged, col("positives")).otherwise(0)).alias("hits"),
            F.sum("positives").alias("support"),
        )
    )
    metrics = precision_recall_f(
        col("hits"), col("flagged"), col("support"), metric_names
    )
    rank_window = Window.partitionBy(*keys).orderBy(
        desc(metric_names[-1]), "threshold_percent"
    )
    sweep_df = counts_df.select(*keys, "threshold_percent", "flagged", "hits", *metrics)
    return sweep_df.withColumn("is_best", row_number().over(rank_window) == 1)


def reliability_bands(
    df: DataFrame,
    keys: Sequence[str],
    probability_col: str,
    label_col: str,
    num_bins: int = 10,
) -> DataFrame:
    """Compute the mean predicted probability, observed rate and Brier score per group and equal-width bin."""
    probability = col(probability_col)
    bin_index = least(floor(probability * num_bins), lit(num_bins - 1)).cast("int")
    return df.groupBy(*keys, bin_index.alias("band")).agg(
        F.count("*").alias("row_count"),
        avg(probability).alias("mean_probability"),
        avg(label_col).alias("observed_rate"),
        avg((probability - col(label_col)) ** 2).alias("brier_score"),
    )


def isotonic_fit(
    df: DataFrame, keys: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Fit an isotonic regression per group, returning `row_count` and the `fitted` rate for each distinct score.

    The pool adjacent violators algorithm (PAVA) gives the same result in any merge order. Each slice of a group is
    therefore pooled independently, and only the resulting pools are merged across adjacent slices, level by level.
    """
    counts_df = materialize(
        count_labels_by_score(
            df, keys, score_col, label_col, F.count("*").alias("row_count")
        ).drop("negatives")
    )
    slices = Slices.plan(counts_df, keys, ["score"])

    def pool_slices(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*keys, SLICE_COLUMN).applyInPandas(
            _pool_violators, parts.schema
        )

    pools_df = pool_slices(slices.assign(counts_df))
    last_slice = slices.cut_count
    while last_slice:
        pools_df = pool_slices(
            pools_df.withColumn(
                SLICE_COLUMN, floor(col(SLICE_COLUMN) / _SLICES_PER_MERGE)
            )
        )
        last_slice //= _SLICES_PER_MERGE

    rates_df = pools_df.select(
        *keys, "score", (col("positives") / col("row_count")).alias("pool_rate")
    )
    fitted_df = slices.running_maxima(
        counts_df.join(rates_df, [*keys, "score"], "left"), {"fitted": col("pool_rate")}
    )
    return fitted_df.select(*keys, col("score").alias(score_col), "row_count", "fitted")


def _pool_violators(parts: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent pools until their positive rates strictly increase. Each pool is keyed by its lowest score."""
    parts = parts.sort_values("score")
    pools: list[tuple[int, int, int]] = []
    for start, (positives, count) in enumerate(
        zip(parts["positives"].tolist(), parts["row_count"].tolist())
    ):
        while pools and pools[-1][1] * count >= positives * pools[-1][2]:
            start, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((start, positives, count))
    starts, pooled_positives, pooled_counts = map(list, zip(*pools))
    return parts.iloc[starts].assign(
        positives=pooled_positives, row_count=pooled_counts
    )
