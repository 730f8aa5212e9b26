"""CLI commands for batch jobs."""

from argparse import Namespace
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rankcast.catalog import QUERIES
from rankcast.cli import options
from rankcast.cli.options import get_forest_settings, get_feature_rules
from rankcast.features import maintenance
from rankcast.features.repair import FeatureStore
from rankcast.plans.corrections import write_corrected_results
from rankcast.plans.features import write_feature_file
from rankcast.plans.scoring import score_form_log, score_request_log
from rankcast.plans.training import save_best_model, train_models
from rankcast.plans.trial import run_smoke_test, write_sample_tables
from rankcast.plans.uploads import ingest_uploads
from rankcast.plans.weekend import forecast_weekend
from rankcast.sources.keyed_table import KeyedTable
from rankcast.sources.schemas import (
    CORRECTIONS,
    FORM_ENTRIES,
    REQUESTS,
    RESULTS,
    STARTING_GRIDS,
    UPLOADS,
)
from rankcast.sources.storage import store
from rankcast.sources.tables import RaceTables, read_table

_SHOWN_DECIMALS = 3


def _print_preview(title: str, df: DataFrame) -> None:
    """Print the first rows, rounded for display. Written output keeps all rows at full precision."""
    rounded_cols = {
        name: F.round(name, _SHOWN_DECIMALS)
        for name, data_type in df.dtypes
        if data_type == "double"
    }
    print(title)
    df.select(
        [rounded_cols.get(name, col(name)).alias(name) for name in df.columns]
    ).show(truncate=False)


def sample(spark: SparkSession, given: Namespace) -> None:
    """Generate the four raw tables as synthetic CSV data for test runs."""
    write_sample_tables(spark, given.output, given.leagues, given.seed)


def smoke(spark: SparkSession, given: Namespace) -> None:
    """Run all stages on random data. A ROC AUC far from 0.5 indicates data leakage."""
    _print_preview(
        "comparison",
        run_smoke_test(
            spark, given.output, given.leagues, given.seed, get_forest_settings(given)
        ).comparison,
    )


def features(spark: SparkSession, given: Namespace) -> None:
    """Build the feature file from the race calendar, results, and driver and constructor standings."""
    tables = RaceTables.read(spark, given.input)
    write_feature_file(
        tables, given.output, get_feature_rules(given), given.format, given.by_car
    )


def uploads(spark: SparkSession, given: Namespace) -> None:
    """Ingest uploaded CSV files into typed tables, quarantine invalid records and build the feature file."""
    ingest_uploads(
        read_table(spark, given.input, UPLOADS),
        given.output,
        get_feature_rules(given),
        given.format,
    )


def append_seasons(spark: SparkSession, given: Namespace) -> None:
    """Add or overwrite the latest season partitions of a feature table."""
    tables = RaceTables.read(spark, given.input)
    maintenance.append_seasons(
        tables, given.output, given.from_season, get_feature_rules(given)
    )


def correct_results(spark: SparkSession, given: Namespace) -> None:
    """Write the results with all corrections applied."""
    results, corrections = (
        read_table(spark, given.input, table) for table in (RESULTS, CORRECTIONS)
    )
    write_corrected_results(results, corrections, given.output)


def correct_features(spark: SparkSession, given: Namespace) -> None:
    """Apply result corrections to a stored feature table, building it first if it does not exist."""
    tables = RaceTables.read(spark, given.input)
    corrections = read_table(spark, given.input, CORRECTIONS)
    changes = FeatureStore(spark, given.output, get_feature_rules(given)).refresh(
        tables, corrections
    )
    _print_preview("changes", changes.groupBy("change_kind").count())


def export(spark: SparkSession, given: Namespace) -> None:
    """Export the current snapshot of an upsert table as plain Parquet, for training or other tools."""
    table_name = PurePosixPath(given.table).name
    _print_preview(
        table_name,
        store(
            KeyedTable.open(spark, given.table).read(),
            f"{given.output}/{table_name}.parquet",
        ),
    )


def train(spark: SparkSession, given: Namespace) -> None:
    """Fit the baseline and random forest on the feature file, compare them on holdout seasons and save one."""
    reports = train_models(
        spark,
        given.input,
        given.output,
        given.first_test_season,
        get_forest_settings(given),
        given.keep,
        given.format,
    )
    for name, report in reports._asdict().items():
        _print_preview(name, report)


def select_model(spark: SparkSession, given: Namespace) -> None:
    """Validate the baseline and several random forests on the last training season and save the best model."""
    report = save_best_model(
        spark,
        given.input,
        given.output,
        given.first_test_season,
        get_forest_settings(given),
        given.depths,
        given.format,
    )
    _print_preview("selection", report)


def score(spark: SparkSession, given: Namespace) -> None:
    """Score a log of JSON requests with a saved model and quarantine invalid requests."""
    responses = score_request_log(
        read_table(spark, given.input, REQUESTS), given.model, given.output
    )
    _print_preview("responses", responses.groupBy("valid", "predicted_podium").count())


def score_forms(spark: SparkSession, given: Namespace) -> None:
    """Score web form entries with a saved model and write a response message for each."""
    messages = score_form_log(
        read_table(spark, given.input, FORM_ENTRIES), given.model, given.output
    )
    _print_preview("messages", messages.groupBy("scored").count())


def weekend(spark: SparkSession, given: Namespace) -> None:
    """Forecast podium probabilities for upcoming races from raw history, resuming after the last completed stage."""
    forecasts = forecast_weekend(
        RaceTables.read(spark, given.input),
        read_table(spark, given.input, STARTING_GRIDS),
        given.output,
        get_feature_rules(given),
        given.first_test_season,
        get_forest_settings(given),
    )
    _print_preview("favourites", forecasts.filter(col("race_rank") == 1))


def query(spark: SparkSession, given: Namespace) -> None:
    """Run a named audit, report or analysis query and print its first rows."""
    result_df = QUERIES[given.name](spark, given.input)
    _print_preview(
        given.name,
        (
            store(result_df, f"{given.output}/{given.name}.parquet")
            if given.output
            else result_df
        ),
    )


_PATH_OPTIONS = [options.source, options.target]

COMMANDS = {
    sample: [options.target, options.leagues, options.seed],
    smoke: [options.target, options.leagues, options.forest],
    features: [*_PATH_OPTIONS, options.rules, options.feature_format, options.by_car],
    uploads: [*_PATH_OPTIONS, options.rules, options.feature_format],
    append_seasons: [*_PATH_OPTIONS, options.from_season, options.rules],
    correct_results: _PATH_OPTIONS,
    correct_features: [*_PATH_OPTIONS, options.rules],
    export: [options.keyed_table, options.target],
    train: [
        *_PATH_OPTIONS,
        options.split,
        options.forest,
        options.keep,
        options.feature_format,
    ],
    select_model: [
        *_PATH_OPTIONS,
        options.split,
        options.trees,
        options.depths,
        options.feature_format,
    ],
    score: [options.model, *_PATH_OPTIONS],
    score_forms: [options.model, *_PATH_OPTIONS],
    weekend: [*_PATH_OPTIONS, options.rules, options.split, options.forest],
    query: [options.query_name, options.source],
}
