"""Streaming CLI commands. All resume from a checkpoint; without an interval, they process available files and exit."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from rankcast.cli import options
from rankcast.cli.options import get_forest_settings, get_feature_rules
from rankcast.sources.schemas import (
    CORRECTIONS,
    FORECASTS,
    RACES,
    REQUESTS,
    RESULTS,
    Table,
)
from rankcast.sources.tables import RaceTables, read_stream, read_table
from rankcast.streaming.corrections import CorrectionStream
from rankcast.streaming.job import StreamJob
from rankcast.streaming.requests import (
    RequestHealthStream,
    RequestScorer,
    HotSwapScorer,
)
from rankcast.streaming.results import CurrentFormStream, FeatureTableStream, Retrainer
from rankcast.streaming.scoreboard import ScoreboardStream, forecasts_and_results


def _arriving(spark: SparkSession, given: Namespace, table: Table) -> DataFrame:
    return read_stream(spark, given.input, table, given.input_format)


def _run_streaming_job(job: StreamJob, given: Namespace, table: Table) -> None:
    job.start(_arriving(job.spark, given, table), given.interval).awaitTermination()


def stream_score(spark: SparkSession, given: Namespace) -> None:
    """Score each incoming JSON request once with a saved model."""
    _run_streaming_job(RequestScorer(spark, given.output, given.model), given, REQUESTS)


def stream_score_latest(spark: SparkSession, given: Namespace) -> None:
    """Score incoming requests with the latest saved model, hot-swapping models without a restart."""
    _run_streaming_job(HotSwapScorer(spark, given.output, given.model), given, REQUESTS)


def stream_health(spark: SparkSession, given: Namespace) -> None:
    """Maintain daily counts of valid and rejected requests."""
    _run_streaming_job(RequestHealthStream(spark, given.output), given, REQUESTS)


def stream_form(spark: SparkSession, given: Namespace) -> None:
    """Update each driver's current form as results arrive."""
    _run_streaming_job(
        CurrentFormStream(spark, given.output, read_table(spark, given.input, RACES)),
        given,
        RESULTS,
    )


def stream_features(spark: SparkSession, given: Namespace) -> None:
    """Update the feature table as new, late and revised results arrive."""
    tables = RaceTables.without_results(spark, given.input)
    _run_streaming_job(
        FeatureTableStream(spark, given.output, tables, get_feature_rules(given)),
        given,
        RESULTS,
    )


def stream_retrain(spark: SparkSession, given: Namespace) -> None:
    """Update the feature table and publish a retrained random forest after each micro-batch of results."""
    tables = RaceTables.without_results(spark, given.input)
    _run_streaming_job(
        Retrainer(
            spark,
            given.output,
            tables,
            get_feature_rules(given),
            get_forest_settings(given),
        ),
        given,
        RESULTS,
    )


def stream_corrections(spark: SparkSession, given: Namespace) -> None:
    """Apply corrections to a stored copy of the results, handling out-of-order arrivals."""
    _run_streaming_job(
        CorrectionStream(spark, given.output, read_table(spark, given.input, RESULTS)),
        given,
        CORRECTIONS,
    )


def stream_scoreboard(spark: SparkSession, given: Namespace) -> None:
    """Track each forecaster's correct and incorrect predictions as forecasts and results arrive."""
    combined_stream = forecasts_and_results(
        _arriving(spark, given, FORECASTS), _arriving(spark, given, RESULTS)
    )
    ScoreboardStream(spark, given.output).start(
        combined_stream, given.interval
    ).awaitTermination()


_STREAM_OPTIONS = [options.source, options.target, options.trigger]

COMMANDS = {
    stream_score: [options.model, *_STREAM_OPTIONS],
    stream_score_latest: [options.model, *_STREAM_OPTIONS],
    stream_health: _STREAM_OPTIONS,
    stream_form: _STREAM_OPTIONS,
    stream_features: [*_STREAM_OPTIONS, options.rules],
    stream_retrain: [*_STREAM_OPTIONS, options.rules, options.forest],
    stream_corrections: _STREAM_OPTIONS,
    stream_scoreboard: _STREAM_OPTIONS,
}
