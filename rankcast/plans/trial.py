"""End-to-end smoke test on synthetic tables, for use before real data is available."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rankcast.domain import SEED
from rankcast.ingest.sample import DRIVERS, RACES_PER_LEAGUE, generate_tables
from rankcast.models.classifiers import DEFAULT_FOREST, ForestSettings
from rankcast.plans.features import write_feature_file
from rankcast.plans.training import TrainingReports, train_models
from rankcast.session import run_concurrently
from rankcast.sources.schemas import RACE_TABLES, Table
from rankcast.sources.tables import RaceTables, write_csv

logger = logging.getLogger(__name__)


def write_sample_tables(
    spark: SparkSession, output: str, num_leagues: int = 1, seed: int = SEED
) -> dict[str, int]:
    """Overwrite the four raw CSV tables under `output` with synthetic data and return the race and result counts."""

    def write_table(df: DataFrame, table: Table) -> None:
        renamed = df.select(
            [col(field.name).alias(field.header) for field in table.needed_fields]
        )
        write_csv(renamed, f"{output}/{table.file_kind}.csv")

    tables = generate_tables(spark, num_leagues, seed)
    run_concurrently(
        spark,
        [partial(write_table, df, table) for df, table in zip(tables, RACE_TABLES)],
    )
    counts = {
        "races": num_leagues * RACES_PER_LEAGUE,
        "results": num_leagues * RACES_PER_LEAGUE * DRIVERS,
    }
    logger.info("Sample tables %s: %s", output, counts)
    return counts


def run_smoke_test(
    spark: SparkSession,
    output: str,
    num_leagues: int = 1,
    seed: int = SEED,
    forest: ForestSettings = DEFAULT_FOREST,
) -> TrainingReports:
    """Generate data, build features and train, via intermediate files. An AUC far from 0.5 indicates data leakage."""
    write_sample_tables(spark, f"{output}/sample", num_leagues, seed)
    write_feature_file(RaceTables.read(spark, f"{output}/sample"), output)
    return train_models(spark, output, output, forest=forest)
