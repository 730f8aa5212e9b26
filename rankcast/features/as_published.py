"""Point-in-time driver form, excluding results and revisions published on or after race day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from rankcast.domain import CAR_KEY, FORM_RACES
from rankcast.features.timeline import RACE_ORDER, with_calendar
from rankcast.operators.joins import skew_aware_join
from rankcast.operators.partitions import materialize_in_bounded_tasks
from rankcast.operators.versions import last_n_per_key, keep_latest_rows

_DRIVER_DAY = ["driver_id", "day"]


def compute_point_in_time_form(
    races: DataFrame, results: DataFrame, lookback: int = FORM_RACES
) -> DataFrame:
    """Compute form per dated race and driver from the result versions published before race day.

    A version becomes available the day after the later of its race and publication dates. Among versions
    that become available on the same day, only the last `lookback` races can affect form. This bounds a
    driver's window to `lookback` + 1 rows per calendar day, regardless of the driver's result count.
    """
    dated_results = with_calendar(results, races).filter(isnotnull("race_date"))
    available_from = (
        greatest("race_day", unix_date(col("published_at").cast("date"))) + 1
    )
    versions = dated_results.filter(isnotnull("published_at")).select(
        "driver_id",
        available_from.alias("day"),
        *RACE_ORDER,
        "result_id",
        "position_order",
    )
    daily_updates = last_n_per_key(
        keep_latest_rows(versions, [*_DRIVER_DAY, *RACE_ORDER], "result_id"),
        _DRIVER_DAY,
        RACE_ORDER,
        lookback,
    )
    race_entries = dated_results.select(
        *CAR_KEY, col("race_day").alias("day")
    ).distinct()

    events = daily_updates.select(
        *_DRIVER_DAY,
        "race_id",
        struct(*RACE_ORDER, "result_id", "position_order").alias("offer"),
    )
    events = events.unionByName(
        race_entries.select(_DRIVER_DAY).distinct(), allowMissingColumns=True
    )
    slot_cols = [f"slot_{index}" for index in range(lookback)]
    race_day_snapshots = _fill_recent_race_slots(events, slot_cols).filter(
        isnull("race_id")
    )

    positions = [col(slot)["position_order"].cast("bigint") for slot in slot_cols]
    position_count = sum(position.isNotNull().cast("bigint") for position in positions)
    form = try_divide(
        sum(coalesce(position, lit(0)) for position in positions), position_count
    )
    form_df = race_day_snapshots.select(
        *_DRIVER_DAY,
        form.alias("form_as_published"),
        position_count.alias("positions_used"),
    )
    return materialize_in_bounded_tasks(
        skew_aware_join(race_entries, form_df, _DRIVER_DAY).drop("day"), results.count()
    )


def _fill_recent_race_slots(events: DataFrame, slot_cols: list[str]) -> DataFrame:
    """Fill `slot_cols` with the latest versions of the driver's most recent races known before each row, newest first.

    Each slot holds the running maximum of `offer` and passes the smaller value of each comparison to the
    next slot, unless both are versions of the same race. All slots share one shuffle and one sort.
    """
    driver_window = Window.partitionBy("driver_id").orderBy(
        "day", asc_nulls_last("race_id")
    )
    preceding_window = driver_window.rowsBetween(Window.unboundedPreceding, -1)
    for slot in slot_cols:
        events = events.withColumn(slot, F.max("offer").over(preceding_window))
        is_different_race = col("offer.race_id") != col(slot)["race_id"]
        events = events.withColumn(
            "offer", when(is_different_race, least("offer", slot))
        )
    return events
