"""Build the labelled feature table used for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from rankcast.domain import (
    CAR_KEY,
    DEFAULT_RULES,
    FEATURES,
    LABEL,
    TEAM_KEY,
    FeatureRules,
)
from rankcast.features.history import (
    CONSTRUCTOR,
    constructor_history,
    constructor_history_by_car,
    build_driver_history,
)
from rankcast.features.timeline import Timeline
from rankcast.functions.racing import podium_label
from rankcast.session import run_concurrently
from rankcast.sources.schemas import FEATURE_TABLE
from rankcast.sources.tables import RaceTables


def build_candidate_rows(
    timeline: Timeline,
    tables: RaceTables,
    rules: FeatureRules = DEFAULT_RULES,
    by_car: bool = False,
) -> DataFrame:
    """Compute features for every result in `timeline`, using standings from `tables`. Features may be null."""
    build_team_history, join_key = (
        (constructor_history_by_car, CAR_KEY)
        if by_car
        else (constructor_history, TEAM_KEY)
    )
    timeline = timeline.shared()
    driver_history, team_history = run_concurrently(
        tables.results.sparkSession,
        [
            lambda: build_driver_history(timeline, tables.driver_standings, rules),
            lambda: build_team_history(timeline, tables.constructor_standings, rules),
        ],
    )
    return driver_history.join(
        team_history.select(*join_key, *CONSTRUCTOR.features), join_key
    )


def select_complete_rows(
    candidates: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Select and label the rows from `rules.first_season` onwards that have all seven features.

    Missing values are never imputed, because a zero would mean "no points" rather than "unknown".
    """
    complete_rows = candidates.filter(col("season") >= rules.first_season).dropna(
        subset=FEATURES
    )
    return complete_rows.withColumn(
        LABEL, podium_label(places=rules.podium_places)
    ).select(FEATURE_TABLE.columns)


def build_features(
    tables: RaceTables, rules: FeatureRules = DEFAULT_RULES, by_car: bool = False
) -> DataFrame:
    """Build the feature table. Rows dropped as too early or incomplete still count as history for later rows.

    `by_car` computes constructor history per car instead of per race; see `constructor_history_by_car`.
    """
    timeline = Timeline.of(tables.races, tables.results)
    return select_complete_rows(
        build_candidate_rows(timeline, tables, rules, by_car), rules
    )


def summary_aggregates() -> list[Column]:
    """Return aggregate expressions for a feature table's row count, podium rate and season range."""
    return [
        count("*").alias("row_count"),
        avg(LABEL).alias("podium_rate"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    ]
