"""Pre-race form and standings for drivers and constructors.

Lookback windows span seasons: the first race of a season uses history from the previous one. A race
with a null finishing position still counts towards the window size. Standings come only from the
immediately preceding race and are never forward-filled from older races.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lag, lit, when

from rankcast.domain import DEFAULT_RULES, FeatureRules
from rankcast.features.timeline import Timeline, deduplicate_standings
from rankcast.operators.joins import skew_aware_join
from rankcast.operators.slices import Slices


class EntrantColumns(NamedTuple):
    """Id and feature column names for an entrant type (driver or constructor)."""

    id: str
    form: str
    points: str
    position: str

    @property
    def key(self) -> list[str]:
        return ["race_id", self.id]

    @property
    def features(self) -> list[str]:
        return [self.form, self.points, self.position]

    @property
    def after_race(self) -> list[str]:
        """Names of the post-race points and position columns added by `attach_standings`."""
        return [self.id.replace("_id", suffix) for suffix in ("_points", "_position")]


DRIVER = EntrantColumns(
    "driver_id", "driver_form_last5", "driver_points_std", "driver_std_position"
)
CONSTRUCTOR = EntrantColumns(
    "constructor_id",
    "constructor_form_last5",
    "constructor_points_std",
    "constructor_std_position",
)


def _add_position_totals(results: DataFrame) -> DataFrame:
    """Add per-row `place_sum` (the finishing position) and `place_count` (1 if non-null, otherwise 0)."""
    position_count = isnotnull("position_order").cast("int")
    return results.withColumns(
        {
            "place_sum": col("position_order").cast("bigint"),
            "place_count": position_count,
        }
    )


def aggregate_finishes_by_race(
    results: DataFrame, entrant: EntrantColumns, *race_cols: str
) -> DataFrame:
    """Return the sum and count of non-null finishing positions per race and entrant."""
    if entrant is DRIVER:
        return _add_position_totals(results)
    return results.groupBy(*entrant.key, *race_cols).agg(
        count("*").alias("cars"),
        F.sum("position_order").alias("place_sum"),
        count("position_order").alias("place_count"),
    )


def mean_position(
    position_sum: Column, position_count: Column, rules: FeatureRules
) -> Column:
    """Return the mean finishing position, or null if there are fewer than `rules.min_places` positions."""
    return when(position_count >= rules.min_places, position_sum / position_count)


def build_driver_history(
    timeline: Timeline,
    standings: DataFrame | None = None,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each deduplicated result with the driver's form and, if `standings` is provided, prior standing."""
    return _build_history(timeline, DRIVER, standings, rules)


def constructor_history(
    timeline: Timeline,
    standings: DataFrame | None = None,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute constructor form and optional prior standings, aggregating by race to avoid teammate leakage."""
    return _build_history(timeline, CONSTRUCTOR, standings, rules)


def constructor_history_by_car(
    timeline: Timeline,
    standings: DataFrame | None = None,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each deduplicated result with constructor history windowed over car results in arrival order.

    The features for a team's second car include the first car's result and the standing after the same
    race, flagged by `same_race`. This is target leakage, so use it only for comparison with models that
    were trained this way.
    """
    history = _build_history(timeline, CONSTRUCTOR, standings, rules, by_car=True)
    return history.withColumn(
        "same_race", col("previous_race_id").eqNullSafe(col("race_id"))
    )


def add_pre_race_features(
    finishes: DataFrame, slices: Slices, entrant: EntrantColumns, rules: FeatureRules
) -> DataFrame:
    """Add the entrant's form to dated finishes, plus its prior standing if post-race standings are present."""

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        form_window = window.rowsBetween(-rules.form_races, -1)
        columns = {
            "recent_sum": F.sum("place_sum").over(form_window),
            "positions_used": coalesce(F.sum("place_count").over(form_window), lit(0)),
            "previous_race_id": lag("race_id").over(window),
        }
        if "points" in finishes.columns:
            columns[entrant.points] = lag("points").over(window)
            columns[entrant.position] = (
                lag("standing_position").over(window).cast("double")
            )
        return columns

    form = mean_position(col("recent_sum"), col("positions_used"), rules)
    history = slices.look_back(finishes, rules.form_races, build_lookback_columns)
    return history.withColumn(entrant.form, form).drop("recent_sum")


def _build_history(
    timeline: Timeline,
    entrant: EntrantColumns,
    standings: DataFrame | None,
    rules: FeatureRules,
    by_car: bool = False,
) -> DataFrame:
    finishes = (
        _add_position_totals(timeline.results)
        if by_car
        else aggregate_finishes_by_race(timeline.results, entrant)
    )
    if standings is not None:
        deduped_standings = deduplicate_standings(standings, entrant.id)
        finishes = (
            skew_aware_join(finishes, deduped_standings, entrant.key, "left")
            if by_car
            else finishes.join(deduped_standings, entrant.key, "left")
        )
    return add_pre_race_features(
        timeline.dated(finishes), timeline.slices(entrant.id, by_car), entrant, rules
    )
