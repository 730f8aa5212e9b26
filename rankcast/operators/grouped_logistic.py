"""Class-balanced logistic regression per group, for any number of groups of any size.

MLlib fits one model per job. This module fits all groups together using Newton's method: groups
small enough for one task are solved there in a single pass, while larger groups share a few passes
in which Spark aggregates their gradients and Hessians. Each model minimises the weighted sum of log
losses plus an L2 penalty: half the sum of squared coefficients of its group's standardised features.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    pandas_udf,
    when,
    zip_with,
)

from rankcast.functions.numbers import sigmoid, stddev_or_null
from rankcast.operators.joins import skew_aware_join
from rankcast.sources.storage import materialize

# Pickle the UDFs by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ROWS_PER_TASK = 250_000
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-6


def fit_per_group(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label_col: str,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Fit each group that has both classes, returning its `means`, `deviations` and `terms` (intercept first)."""
    stats_df = df.groupBy(key).agg(
        count("*").alias("row_count"),
        avg(label_col).alias("rate"),
        array([avg(name) for name in features]).alias("means"),
        array(
            [coalesce(stddev_or_null(col(name)), lit(1.0)) for name in features]
        ).alias("deviations"),
    )
    groups_df = materialize(stats_df.where((col("rate") > 0) & (col("rate") < 1)))
    input_cols = [f"x{index}" for index in range(len(features) + 1)]

    def build_training_data(selected_groups_df: DataFrame) -> DataFrame:
        class_frequency = when(col(label_col) == 1, col("rate")).otherwise(
            1 - col("rate")
        )
        return skew_aware_join(df, selected_groups_df, [key]).select(
            key,
            col(label_col).alias("label"),
            (0.5 / class_frequency).alias("weight"),
            *(
                value.alias(name)
                for name, value in zip(input_cols, _model_inputs(features))
            ),
        )

    terms_df = _fit_in_tasks(
        build_training_data(groups_df.where(col("row_count") <= task_rows)),
        key,
        input_cols,
    )
    large_df = groups_df.where(col("row_count") > task_rows)
    if not large_df.isEmpty():
        terms_df = terms_df.unionByName(
            _fit_distributed(
                build_training_data(large_df), large_df.select(key), key, input_cols
            )
        )
    return materialize(
        skew_aware_join(groups_df.select(key, "means", "deviations"), terms_df, [key])
    )


def margin(features: Sequence[str]) -> Column:
    """Return the log odds for a row that has been joined to its group's model."""
    return _linear_predictor(_model_inputs(features))


def _model_inputs(features: Sequence[str]) -> list[Column]:
    means = col("means")
    stddevs = col("deviations")
    return [
        lit(1.0),
        *(
            (col(name) - means[index]) / stddevs[index]
            for index, name in enumerate(features)
        ),
    ]


def _linear_predictor(inputs: Sequence[Column]) -> Column:
    return sum(value * col("terms")[index] for index, value in enumerate(inputs))


def _newton_step(
    terms: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Return the coefficients after one L2-regularised Newton step. The intercept is not penalised."""
    penalty = np.r_[0.0, np.ones(len(terms) - 1)]
    return terms - np.linalg.solve(
        hessian + np.diag(penalty), gradient + penalty * terms
    )


def _fit_in_tasks(train_df: DataFrame, key: str, input_cols: list[str]) -> DataFrame:
    def fit_group(group: pd.DataFrame) -> pd.DataFrame:
        x = group[input_cols].to_numpy()
        label = group["label"].to_numpy()
        weight = group["weight"].to_numpy()
        terms = np.zeros(len(input_cols))
        for _ in range(_MAX_ITERATIONS):
            prob = (1 + np.tanh(x @ terms / 2)) / 2
            gradient = x.T @ (weight * (prob - label))
            prev_terms = terms
            terms = _newton_step(
                terms, gradient, (x.T * weight * prob * (1 - prob)) @ x
            )
            if np.abs(terms - prev_terms).max() < _CONVERGENCE_TOLERANCE:
                return group[[key]].head(1).assign(terms=[terms])
        raise RuntimeError(
            f"The logistic fit for {key} {group[key].iloc[0]} did not converge."
        )

    return train_df.groupBy(key).applyInPandas(
        fit_group, f"{key} {dict(train_df.dtypes)[key]}, terms array<double>"
    )


def _fit_distributed(
    train_df: DataFrame, groups: DataFrame, key: str, input_cols: list[str]
) -> DataFrame:
    @pandas_udf("array<double>")
    def apply_newton_step(
        terms: pd.Series, gradients: pd.Series, hessians: pd.Series
    ) -> pd.Series:
        return pd.Series(
            list(map(_newton_step, terms, gradients, map(np.stack, hessians))),
            dtype=object,
        )

    gradient = array([expr(f"sum(residual * {name})") for name in input_cols])
    # The Hessian is symmetric. Ordering each product's factors lets Spark compute mirrored entries only once.
    hessian = array(
        [
            array(
                [
                    expr(f"sum(curvature * {min(a, b)} * {max(a, b)})")
                    for b in input_cols
                ]
            )
            for a in input_cols
        ]
    )
    weight, prob = col("weight"), col("chance")
    derivative_cols = {
        "residual": weight * (prob - col("label")),
        "curvature": weight * prob * (1 - prob),
    }
    next_terms = apply_newton_step("terms", "gradient", "hessian").alias("next")
    max_delta = array_max(zip_with("next", "terms", lambda new, old: F.abs(new - old)))

    models_df = groups.withColumn("terms", lit([0.0] * len(input_cols)))
    for _ in range(_MAX_ITERATIONS):
        derivatives_df = (
            skew_aware_join(train_df, models_df, [key])
            .withColumn(
                "chance", sigmoid(_linear_predictor([col(name) for name in input_cols]))
            )
            .withColumns(derivative_cols)
            .groupBy(key)
            .agg(gradient.alias("gradient"), hessian.alias("hessian"))
        )
        updated_df = materialize(
            skew_aware_join(derivatives_df, models_df, [key]).select(
                key, "terms", next_terms
            )
        )
        models_df = updated_df.select(key, col("next").alias("terms"))
        if updated_df.where(max_delta >= _CONVERGENCE_TOLERANCE).isEmpty():
            return models_df
    raise RuntimeError(f"The logistic fits per {key} did not converge.")
