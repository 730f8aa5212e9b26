"""Feature lookup for selected cars, using only history strictly before each car's race.

Used for upcoming races and for jobs that append seasons to a stored table. Windows cover only the
relevant entrants, starting a few races before the earliest requested race.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, isnotnull, struct, when

from rankcast.domain import (
    CAR_KEY,
    DEFAULT_RULES,
    ENTRY_COLUMNS,
    FEATURES,
    TEAM_KEY,
    FeatureRules,
)
from rankcast.features.history import (
    CONSTRUCTOR,
    DRIVER,
    EntrantColumns,
    aggregate_finishes_by_race,
    mean_position,
)
from rankcast.features.timeline import RACE_ORDER, Timeline, deduplicate_standings
from rankcast.operators.joins import skew_aware_join, semi_join
from rankcast.operators.slices import Slices
from rankcast.operators.versions import last_n_per_key, keep_latest_rows
from rankcast.session import run_concurrently
from rankcast.sources.storage import materialize
from rankcast.sources.tables import RaceTables


def upcoming_features(
    tables: RaceTables, starting_grids: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Return the seven features for each grid entry, null where unknown. Grid entries are never used as history."""
    timeline = Timeline.of(tables.races, tables.results)
    cars = materialize(
        timeline.dated(keep_latest_rows(starting_grids, CAR_KEY, "start_id"))
    )
    return look_up_features(cars, timeline, tables, rules).select(
        *ENTRY_COLUMNS, *FEATURES
    )


def look_up_features(
    cars: DataFrame, timeline: Timeline, tables: RaceTables, rules: FeatureRules
) -> DataFrame:
    """Add the six history features to `cars`, a materialized DataFrame with one dated row per race and driver.

    Results come from `timeline` and standings from `tables`.
    """
    driver_features, constructor_features = run_concurrently(
        cars.sparkSession,
        [
            lambda: _look_up_entrant_features(
                cars, timeline, DRIVER, tables.driver_standings, rules
            ),
            lambda: _look_up_entrant_features(
                cars, timeline, CONSTRUCTOR, tables.constructor_standings, rules
            ),
        ],
    )
    return cars.join(driver_features, CAR_KEY).join(constructor_features, TEAM_KEY)


def _get_entrant_results(
    cars: DataFrame, timeline: Timeline, entrant: EntrantColumns
) -> DataFrame:
    """Return dated results for the entrants in `cars`; `is_early` flags those before their first requested race."""
    first_races = cars.groupBy(entrant.id).agg(
        F.min(struct(*RACE_ORDER)).alias("first_race")
    )
    results = timeline.dated(
        skew_aware_join(timeline.results, first_races, [entrant.id])
    )
    return results.withColumn("is_early", struct(*RACE_ORDER) < col("first_race"))


def _look_up_entrant_features(
    cars: DataFrame,
    timeline: Timeline,
    entrant: EntrantColumns,
    standings: DataFrame,
    rules: FeatureRules,
) -> DataFrame:
    """Return the entrant's pre-race form, championship points and position for each of its races in `cars`."""
    offsets = range(rules.form_races)

    def build_lagged_finishes(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous": array(
                [
                    expr(f"lag(finish, {offset + 1}) ignore nulls").over(window)
                    for offset in offsets
                ]
            )
        }

    def sum_lagged_field(field: str) -> Column:
        return expr(
            " + ".join(f"coalesce(previous[{offset}].{field}, 0)" for offset in offsets)
        )

    lookup_races = materialize(
        _get_lookup_races(cars, timeline, entrant, rules.form_races)
    )
    form_df = (
        Slices.plan(lookup_races, [entrant.id], RACE_ORDER, counted="raced")
        .look_back(
            lookup_races, rules.form_races, build_lagged_finishes, counted="raced"
        )
        .filter(~col("raced"))
        .select(
            *entrant.key,
            mean_position(
                sum_lagged_field("place_sum"), sum_lagged_field("place_count"), rules
            ).alias(entrant.form),
            col("previous")[0]["race_id"].alias("previous_race_id"),
        )
    )
    prior_standings = deduplicate_standings(
        semi_join(standings, lookup_races.filter("raced"), entrant.key), entrant.id
    ).select(
        col("race_id").alias("previous_race_id"),
        entrant.id,
        col("points").alias(entrant.points),
        col("standing_position").cast("double").alias(entrant.position),
    )
    return skew_aware_join(
        form_df, prior_standings, ["previous_race_id", entrant.id], "left"
    ).drop("previous_race_id")


def _get_lookup_races(
    cars: DataFrame, timeline: Timeline, entrant: EntrantColumns, lookback: int
) -> DataFrame:
    """Union each entrant's requested races in `cars` with the historical finishes they may need, flagged `raced`."""
    finishes = aggregate_finishes_by_race(
        _get_entrant_results(cars, timeline, entrant), entrant, "race_day", "is_early"
    )
    # Group an entrant's early races to keep only the last `lookback`. Each later race is its own group.
    group_keys = [entrant.id, when(~col("is_early"), col("race_id"))]
    history = last_n_per_key(finishes, group_keys, RACE_ORDER, lookback).select(
        entrant.id,
        *RACE_ORDER,
        struct("race_id", "place_sum", "place_count").alias("finish"),
    )
    requested_races = cars.select(entrant.id, *RACE_ORDER).distinct()
    return history.unionByName(requested_races, allowMissingColumns=True).withColumn(
        "raced", isnotnull("finish")
    )
