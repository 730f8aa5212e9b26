"""Diagnostic reports on feature completeness, leakage and predictive power."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from rankcast.domain import FEATURES, FIRST_SEASON, FIRST_TEST_SEASON, LABEL, TEAM_KEY
from rankcast.features.history import (
    CONSTRUCTOR,
    DRIVER,
    constructor_history,
    constructor_history_by_car,
)
from rankcast.features.timeline import RACE_ORDER, Timeline
from rankcast.functions.numbers import correlation, differs
from rankcast.functions.racing import podium_label, train_test_split_label
from rankcast.operators.profiles import unpivot_features
from rankcast.operators.ranking import roc_auc
from rankcast.session import run_concurrently
from rankcast.sources.tables import create_small_dataframe


def count_rows_by_drop_reason(
    candidates: DataFrame, first_season: int = FIRST_SEASON
) -> DataFrame:
    """Count results by the first reason they are dropped from the feature table, or as 'kept' if none applies."""
    drop_reason = (
        when(isnull("season"), "no_calendar")
        .when(col("season") < first_season, f"before_{first_season}")
        .when(isnull("grid"), "no_grid")
        .when(isnull(DRIVER.form), "no_driver_form")
        .when(isnull(CONSTRUCTOR.form), "no_constructor_form")
        .when(isnull(DRIVER.points) | isnull(DRIVER.position), "no_driver_standing")
        .when(
            isnull(CONSTRUCTOR.points) | isnull(CONSTRUCTOR.position),
            "no_constructor_standing",
        )
        .otherwise("kept")
    )
    return candidates.groupBy(drop_reason.alias("outcome")).agg(
        count("*").alias("result_count"),
        F.sum(podium_label()).alias("podiums"),
        count_distinct("driver_id").alias("driver_count"),
    )


def measure_teammate_leakage(
    timeline: Timeline, constructor_standings: DataFrame
) -> DataFrame:
    """Count, per season, by-car constructor history rows that leak their own race or differ from by-race history."""
    by_race, by_car = run_concurrently(
        constructor_standings.sparkSession,
        [
            lambda: constructor_history(timeline, constructor_standings),
            lambda: constructor_history_by_car(timeline, constructor_standings),
        ],
    )
    joined = by_car.join(
        by_race.select(*TEAM_KEY, struct(CONSTRUCTOR.features).alias("by_race")),
        TEAM_KEY,
    )
    count_aliases = zip(
        CONSTRUCTOR.features, ["form_differs", "points_differ", "position_differs"]
    )
    return (
        joined.filter(isnotnull("season"))
        .groupBy("season")
        .agg(
            count("*").alias("result_count"),
            count_if("same_race").alias("same_race_rows"),
            *(
                count_if(differs(col(name), col("by_race")[name])).alias(alias)
                for name, alias in count_aliases
            ),
        )
    )


def compare_form_lengths(
    timeline: Timeline,
    window_lengths: Sequence[int] = (3, 5, 10, 20),
    min_positions: Sequence[int] = (1, 3),
    season_range: tuple[int, int] = (FIRST_SEASON, FIRST_TEST_SEASON - 1),
) -> DataFrame:
    """Measure how well driver form predicts the next finish, per window length and minimum non-null position count.

    All variants share one window specification. The holdout seasons are excluded by default.
    """

    def rolling_form_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{name}_{length}": aggregate("position_order").over(
                window.rowsBetween(-length, -1)
            )
            for length in window_lengths
            for name, aggregate in [("form", avg), ("places", count)]
        }

    finishes = timeline.dated(timeline.results).select(
        DRIVER.id, *RACE_ORDER, "season", "position_order"
    )
    form = col("form")
    finish = col("position_order")
    variant_key = ["form_length", "min_positions"]
    variants = list(product(window_lengths, min_positions))
    stack_args = ", ".join(
        f"{length}, {minimum}, form_{length}, places_{length}"
        for length, minimum in variants
    )
    metrics = (
        timeline.slices(DRIVER.id)
        .look_back(finishes, max(window_lengths), rolling_form_columns)
        .filter(col("season").between(*season_range) & finish.isNotNull())
        .select(
            finish,
            expr(f"stack({len(variants)}, {stack_args})").alias(
                *variant_key, "form", "places"
            ),
        )
        .filter(col("places") >= col("min_positions"))
        .groupBy(variant_key)
        .agg(
            count("*").alias("result_count"),
            avg(F.abs(form - finish)).alias("mean_abs_error"),
            correlation(form, finish).alias("correlation"),
        )
    )
    variants_df = create_small_dataframe(
        finishes.sparkSession, variants, "form_length int, min_positions int"
    )
    return variants_df.join(metrics, variant_key, "left").fillna({"result_count": 0})


def compute_single_feature_auc(
    features: DataFrame, first_test_season: int = FIRST_TEST_SEASON
) -> DataFrame:
    """Compute each feature's univariate ROC AUC on the train and test splits. A value near 1 suggests leakage."""
    unpivoted = unpivot_features(
        features.withColumn("side", train_test_split_label(first_test_season)),
        ["side", LABEL],
        FEATURES,
    )
    higher_is_better = col("feature").isin(DRIVER.points, CONSTRUCTOR.points)
    scored = unpivoted.withColumn(
        "merit", when(higher_is_better, col("value")).otherwise(-col("value"))
    )
    return roc_auc(scored, ["side", "feature"], "merit", LABEL).select(
        "side", "feature", "auc"
    )


def compute_podium_rate_by_grid(timeline: Timeline) -> DataFrame:
    """Compute starts, podiums, podium rate and mean finishing position per season and grid position."""
    starts = timeline.dated(timeline.results).dropna(subset=["season", "grid"])
    return starts.groupBy("season", "grid").agg(
        count("*").alias("starts"),
        F.sum(podium_label()).alias("podiums"),
        avg(podium_label()).alias("podium_rate"),
        avg("position_order").alias("mean_finish"),
    )
