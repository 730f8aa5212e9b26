"""Synthetic input tables of any size, for smoke tests.

Finishing order is random, so a model that performs better than chance indicates target leakage.
Every value is a hash of the seed and the row's ids. The tables therefore need no shuffle and are
reproducible on any cluster.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    floor,
    lit,
    make_date,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
)

from rankcast.domain import SEED
from rankcast.functions.numbers import uniform
from rankcast.sources.tables import RaceTables

# Dimensions of one league. Points range from 0 up to their limit, exclusive.
SEASONS = range(2018, 2025)
ROUNDS = 20
DRIVERS = 20
CONSTRUCTORS = 10
CIRCUITS = 15
DRIVER_POINTS_LIMIT = 200
CONSTRUCTOR_POINTS_LIMIT = 400
FINISHED_STATUS = 1

RACES_PER_LEAGUE = len(SEASONS) * ROUNDS
_RACES_PER_TASK = 200_000


def generate_tables(
    spark: SparkSession, num_leagues: int = 1, seed: int = SEED
) -> RaceTables:
    """Generate a calendar, results and both standings tables for `num_leagues` independent championships."""
    race_count = num_leagues * RACES_PER_LEAGUE
    num_partitions = max(
        spark.sparkContext.defaultParallelism, race_count // _RACES_PER_TASK
    )
    races = spark.range(race_count, numPartitions=num_partitions).selectExpr(
        "id + 1 as race_id",
        f"id div {RACES_PER_LEAGUE} as series_id",
        f"cast({SEASONS.start} + id % {RACES_PER_LEAGUE} div {ROUNDS} as int) as season",
        f"cast(id % {ROUNDS} + 1 as int) as round_no",
    )
    calendar = races.withColumns(
        {
            "race_date": make_date("season", col("round_no") % 12 + 1, lit(1)),
            "circuit_id": (col("round_no") % CIRCUITS).cast("bigint"),
        }
    )
    return RaceTables(
        calendar,
        _generate_results(races, seed),
        _generate_standings(races, seed, "driver_id", DRIVERS, DRIVER_POINTS_LIMIT),
        _generate_standings(
            races, seed, "constructor_id", CONSTRUCTORS, CONSTRUCTOR_POINTS_LIMIT
        ),
    )


def _generate_entrant_id(entrant_index: Column, entrants_per_league: int) -> Column:
    return (
        col("series_id") * entrants_per_league + entrant_index % entrants_per_league + 1
    )


def _generate_results(races: DataFrame, seed: int) -> DataFrame:
    def permute_positions(name: str) -> Column:
        keyed_positions = transform(
            sequence(lit(1), lit(DRIVERS)),
            lambda position: struct(
                uniform(seed, lit(name), "race_id", position), position.alias("place")
            ),
        )
        return sort_array(keyed_positions)["place"].alias(name)

    positions = arrays_zip(
        permute_positions("grid"), permute_positions("position_order")
    )
    entrant_index = col("seat")
    return races.select(
        "race_id", "series_id", posexplode(positions).alias("seat", "places")
    ).select(
        (col("race_id") * DRIVERS + entrant_index).alias("result_id"),
        "race_id",
        _generate_entrant_id(entrant_index, DRIVERS).alias("driver_id"),
        _generate_entrant_id(entrant_index, CONSTRUCTORS).alias("constructor_id"),
        "places.*",
        lit(FINISHED_STATUS).cast("bigint").alias("status_id"),
    )


def _generate_standings(
    races: DataFrame, seed: int, id_col: str, num_entrants: int, points_limit: int
) -> DataFrame:
    def random_int_below(limit: int, name: str) -> Column:
        return floor(uniform(seed, lit(f"{id_col} {name}"), "race_id", "seat") * limit)

    entrant_index = col("seat")
    return races.withColumn(
        "seat", explode(sequence(lit(0), lit(num_entrants - 1)))
    ).select(
        (col("race_id") * num_entrants + entrant_index).alias("standing_id"),
        "race_id",
        _generate_entrant_id(entrant_index, num_entrants).alias(id_col),
        random_int_below(points_limit, "points").cast("double").alias("points"),
        (random_int_below(num_entrants, "position") + 1)
        .cast("int")
        .alias("standing_position"),
    )
