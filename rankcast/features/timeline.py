"""Deduplication and chronological ordering of race results."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rankcast.domain import CAR_KEY, ENTRY_COLUMNS, LABEL, TEAM_KEY
from rankcast.functions.numbers import finite_or_null
from rankcast.functions.racing import podium_label, date_sort_key
from rankcast.operators.joins import skew_aware_join
from rankcast.operators.partitions import prevent_column_pruning
from rankcast.operators.slices import Slices
from rankcast.operators.versions import keep_latest_rows
from rankcast.session import run_concurrently
from rankcast.sources.storage import materialize

# Races are sorted by date across seasons and series. Null dates sort last, and IDs break ties.
RACE_ORDER = ["race_day", "race_id"]
CAR_ORDER = [*RACE_ORDER, "result_id"]

STANDINGS_AFTER_RACE = [
    "driver_points",
    "driver_position",
    "constructor_points",
    "constructor_position",
]


def deduplicate_results(results: DataFrame) -> DataFrame:
    """Deduplicate results by race and driver, keeping the row with the highest result_id."""
    return keep_latest_rows(results, CAR_KEY, "result_id")


def deduplicate_standings(standings: DataFrame, entrant_id: str) -> DataFrame:
    """Keep the latest standing per race and entrant, replacing non-finite points with null."""
    latest = keep_latest_rows(standings, ["race_id", entrant_id], "standing_id")
    return latest.select(
        "race_id",
        entrant_id,
        finite_or_null(col("points")).alias("points"),
        "standing_position",
    )


def with_calendar(df: DataFrame, races: DataFrame) -> DataFrame:
    """Left join the race calendar and add the `race_day` sort key. Unmatched rows get null calendar columns."""
    return skew_aware_join(df, races, ["race_id"], "left").withColumn(
        "race_day", date_sort_key("race_date")
    )


def label_results(races: DataFrame, results: DataFrame) -> DataFrame:
    """Add the calendar columns and the podium label to every raw result row."""
    return with_calendar(results, races).select(
        "result_id",
        *CAR_KEY,
        "constructor_id",
        "grid",
        "position_order",
        "status_id",
        "season",
        "round_no",
        "race_date",
        "circuit_id",
        podium_label().alias(LABEL),
    )


def attach_standings(
    results: DataFrame, driver_standings: DataFrame, constructor_standings: DataFrame
) -> DataFrame:
    """Join deduplicated results to post-race driver and constructor standings, which are not valid as features."""
    drivers = deduplicate_standings(driver_standings, "driver_id").toDF(
        *CAR_KEY, "driver_points", "driver_position"
    )
    teams = deduplicate_standings(constructor_standings, "constructor_id").toDF(
        *TEAM_KEY, "constructor_points", "constructor_position"
    )
    return skew_aware_join(
        deduplicate_results(results).join(drivers, CAR_KEY, "left"),
        teams,
        TEAM_KEY,
        "left",
    )


@dataclass(frozen=True)
class Timeline:
    """A race calendar and its results, deduplicated by race and driver."""

    races: DataFrame
    results: DataFrame
    sample: DataFrame | None = None

    @classmethod
    def of(cls, races: DataFrame, raw_results: DataFrame) -> "Timeline":
        return cls(
            races,
            deduplicate_results(
                raw_results.select(
                    *ENTRY_COLUMNS, "result_id", "grid", "position_order"
                )
            ),
        )

    def dated(self, df: DataFrame) -> DataFrame:
        """Add each race's season, round and date, unless `df` already has a `race_day` column."""
        if "race_day" in df.columns:
            return df
        return with_calendar(
            df, self.races.select("race_id", "season", "round_no", "race_date")
        )

    def slices(self, entrant_id: str, by_car: bool = False) -> Slices:
        """Plan window slices over each entrant's races. `by_car` also orders cars within a race by result_id."""
        df = self.dated(self.results) if self.sample is None else self.sample
        return Slices.plan(
            df, [entrant_id], CAR_ORDER if by_car else RACE_ORDER, CAR_KEY
        )

    def shared(self) -> "Timeline":
        """Return a copy that lets multiple windows reuse one materialized planning sample and one shuffle."""
        sample = materialize(Slices.sample(self.dated(self.results), CAR_KEY))
        return replace(
            self, results=prevent_column_pruning(self.results), sample=sample
        )

    def numbered(self) -> DataFrame:
        """Assign 1-based chronological row numbers to the results, both globally and per driver."""
        dated_results = materialize(
            self.dated(self.results).select(*CAR_ORDER, "driver_id", "race_date")
        )
        plan_tasks = [
            partial(Slices.plan, dated_results, keys, CAR_ORDER)
            for keys in ([], ["driver_id"])
        ]
        global_slices, driver_slices = run_concurrently(
            dated_results.sparkSession, plan_tasks
        )
        numbered_results = global_slices.running_sums(
            dated_results, {"sequence_no": lit(1)}
        )
        numbered_results = driver_slices.running_sums(
            numbered_results, {"career_start_no": lit(1)}
        )
        return numbered_results.select(
            *CAR_KEY, "race_date", "sequence_no", "career_start_no"
        )
