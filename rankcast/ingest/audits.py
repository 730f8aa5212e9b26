"""Data quality checks for the feature table's assumptions about the raw tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from rankcast.domain import CAR_KEY, TEAM_KEY
from rankcast.features.timeline import deduplicate_results
from rankcast.functions.numbers import total
from rankcast.functions.racing import is_servable_grid, podium_label
from rankcast.operators.joins import skew_aware_join
from rankcast.operators.partitions import materialize_in_bounded_tasks
from rankcast.sources.schemas import (
    CONSTRUCTOR_STANDINGS,
    DRIVER_STANDINGS,
    RESULTS,
    Table,
)
from rankcast.sources.tables import RaceTables


def audit_keys(tables: RaceTables) -> DataFrame:
    """Count duplicate rows, superseded rows and keys with no matching race or related row, per raw table."""
    car_keys = _count_versions_per_key(tables.results, RESULTS).join(
        _count_versions_per_key(tables.driver_standings, DRIVER_STANDINGS),
        CAR_KEY,
        "full",
    )
    team_keys = _count_versions_per_key(
        tables.constructor_standings, CONSTRUCTOR_STANDINGS
    ).join(
        tables.results.select(*TEAM_KEY, lit(True).alias(RESULTS.name))
        .distinct()
        .hint("merge"),
        TEAM_KEY,
        "left",
    )
    report = _build_key_report(
        car_keys,
        tables.races,
        [(RESULTS, DRIVER_STANDINGS), (DRIVER_STANDINGS, RESULTS)],
    ).union(
        _build_key_report(team_keys, tables.races, [(CONSTRUCTOR_STANDINGS, RESULTS)])
    )
    return materialize_in_bounded_tasks(report, max(table.count() for table in tables))


def _count_versions_per_key(df: DataFrame, table: Table) -> DataFrame:
    """Count rows and versions per key, in a struct named after the table. Rows with equal ids are duplicates."""
    counts = struct(
        count("*").alias("rows"), count_distinct(table.version).alias("versions")
    )
    return df.groupBy(table.key).agg(counts.alias(table.name))


def _build_key_report(
    keys: DataFrame, races: DataFrame, table_pairs: list[tuple[Table, Table]]
) -> DataFrame:
    """Build one report row per table pair. `keys` has a column per table, null where that table lacks the key."""

    def build_metrics(table: Table, related_table: Table) -> Column:
        counts = col(table.name)
        return struct(
            lit(table.name).alias("table_name"),
            total(counts["rows"]).alias("row_count"),
            count(counts).alias("key_count"),
            total(counts["rows"] - counts["versions"]).alias("repeated_rows"),
            total(counts["versions"] - 1).alias("superseded_rows"),
            count_if(counts.isNotNull() & isnull("has_race")).alias(
                "keys_without_race"
            ),
            count_if(counts.isNotNull() & isnull(related_table.name)).alias(
                "keys_without_partner"
            ),
        )

    keys = skew_aware_join(
        keys, races.select("race_id", lit(True).alias("has_race")), ["race_id"], "left"
    )
    return keys.agg(
        array([build_metrics(*pair) for pair in table_pairs]).alias("lines")
    ).select(inline("lines"))


def audit_race_positions(races: DataFrame, results: DataFrame) -> DataFrame:
    """Check that each race in the calendar or results has finishing positions of exactly 1 to its car count."""
    position = col("position_order")
    car_count = col("cars")
    position_counts = (
        deduplicate_results(results)
        .groupBy("race_id", position)
        .agg(
            count("*").alias("cars"),
            count_if(~is_servable_grid(col("grid"))).alias("unservable_grids"),
        )
    )
    metrics = {
        "cars": car_count,
        "missing_positions": when(position.isNull(), car_count),
        "podiums": car_count * podium_label(),
        "unservable_grids": col("unservable_grids"),
        "shared_positions": when(position.isNotNull(), car_count - 1),
    }
    gapless = (
        (count(position) == F.sum(car_count))
        & (F.min(position) == 1)
        & (F.max(position) == F.sum(car_count))
    )
    race_stats = position_counts.groupBy("race_id").agg(
        gapless.alias("gapless"),
        *(F.sum(metric).alias(name) for name, metric in metrics.items()),
    )
    in_calendar = isnotnull("listed")
    return race_stats.join(
        races.select("race_id", lit(True).alias("listed")), "race_id", "full"
    ).select(
        "race_id",
        in_calendar.alias("in_calendar"),
        *(coalesce(name, lit(0)).alias(name) for name in metrics),
        (in_calendar & col("gapless").eqNullSafe(True)).alias("sound"),
    )
