"""Incremental updates to a feature table partitioned by season."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rankcast.domain import DEFAULT_RULES, ENTRY_COLUMNS, FeatureRules
from rankcast.features.lookup import look_up_features
from rankcast.features.table import select_complete_rows
from rankcast.features.timeline import Timeline
from rankcast.sources.schemas import FEATURE_TABLE
from rankcast.sources.storage import materialize
from rankcast.sources.tables import RaceTables

_DATED_RESULT_COLUMNS = [
    *ENTRY_COLUMNS,
    "grid",
    "position_order",
    "season",
    "round_no",
    "race_day",
]


def overwrite_season_partitions(features: DataFrame, folder: str) -> None:
    """Replace just the seasons that `features` holds in `<folder>/features.parquet`, which has a folder for each.

    Spark stages the new folders and swaps them in at the end, so a rerun never doubles a season.
    """
    writer = features.hint("rebalance", "season").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(FEATURE_TABLE.path(folder), mode="overwrite", partitionBy="season")


def read_season_partitions(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.schema(FEATURE_TABLE.ddl)
        .parquet(FEATURE_TABLE.path(folder))
        .select(FEATURE_TABLE.columns)
    )


def append_seasons(
    tables: RaceTables,
    folder: str,
    from_season: int,
    rules: FeatureRules = DEFAULT_RULES,
) -> None:
    """Write features for `from_season` onwards, without recomputing or rewriting earlier seasons.

    Results are deduplicated and dated once, then reused for the new rows and for driver and constructor history.
    """
    raw_timeline = Timeline.of(tables.races, tables.results)
    timeline = Timeline(
        tables.races,
        materialize(
            raw_timeline.dated(raw_timeline.results).select(_DATED_RESULT_COLUMNS)
        ),
    )
    cars = materialize(timeline.results.filter(col("season") >= from_season))
    overwrite_season_partitions(
        select_complete_rows(look_up_features(cars, timeline, tables, rules), rules),
        folder,
    )
