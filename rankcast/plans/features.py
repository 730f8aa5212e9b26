"""Batch job that builds the training feature file from the four raw tables."""

import logging

from pyspark.sql import DataFrame, Observation, Row, SparkSession

from rankcast.domain import DEFAULT_RULES, FeatureRules
from rankcast.features.table import build_features, summary_aggregates
from rankcast.sources.schemas import FEATURE_TABLE
from rankcast.sources.storage import overwrite_writer
from rankcast.sources.tables import RaceTables, write_csv

logger = logging.getLogger(__name__)

FILE_FORMATS = ("csv", "parquet")


def write_feature_file(
    tables: RaceTables,
    output: str,
    rules: FeatureRules = DEFAULT_RULES,
    file_format: str = "csv",
    by_car: bool = False,
) -> Row:
    """Overwrite `<output>/features.<file_format>` and return its row count, podium rate and season range."""
    observation = Observation()
    path = FEATURE_TABLE.path(output, file_format)
    features = build_features(tables, rules, by_car).observe(
        observation, *summary_aggregates()
    )
    if file_format == "csv":
        write_csv(features, path)
    else:
        overwrite_writer(features).save(path, file_format)
    metrics = Row(**observation.get)
    logger.info("Feature table %s: %s", path, metrics.asDict())
    return metrics


def read_feature_file(
    spark: SparkSession, folder: str, file_format: str = "csv"
) -> DataFrame:
    """Read the feature file with its declared schema. Fails on a mismatched header or a malformed line."""
    options = (
        {"header": True, "enforceSchema": False, "mode": "FAILFAST"}
        if file_format == "csv"
        else {}
    )
    return spark.read.load(
        FEATURE_TABLE.path(folder, file_format),
        file_format,
        FEATURE_TABLE.ddl,
        **options
    )
