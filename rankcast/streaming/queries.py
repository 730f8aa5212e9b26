"""Named queries that run a streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from rankcast.sources.schemas import CORRECTIONS, FORECASTS, RACES, REQUESTS, RESULTS
from rankcast.sources.storage import create_scratch_folder
from rankcast.sources.tables import RaceTables, read_stream, read_table
from rankcast.streaming.corrections import CorrectionStream
from rankcast.streaming.requests import RequestHealthStream, RequestScorer
from rankcast.streaming.results import CurrentFormStream, FeatureTableStream
from rankcast.streaming.scoreboard import ScoreboardStream, forecasts_and_results


def stream_request_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return running daily counts of valid and rejected requests."""
    job = RequestHealthStream(spark, create_scratch_folder(spark))
    job.catch_up(read_stream(spark, folder, REQUESTS))
    return job.daily_counts.read()


def stream_current_form(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's form after their latest race, updated incrementally from new and revised results."""
    job = CurrentFormStream(
        spark, create_scratch_folder(spark), read_table(spark, folder, RACES)
    )
    job.catch_up(read_stream(spark, folder, RESULTS))
    return job.form.read().drop("recent")


def stream_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature table, updated incrementally from new and revised results."""
    job = FeatureTableStream(
        spark, create_scratch_folder(spark), RaceTables.without_results(spark, folder)
    )
    job.catch_up(read_stream(spark, folder, RESULTS))
    return job.features.read()


def stream_merge_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the corrections stream and return the stored result for each corrected car."""
    job = CorrectionStream(
        spark, create_scratch_folder(spark), read_table(spark, folder, RESULTS)
    )
    job.catch_up(read_stream(spark, folder, CORRECTIONS))
    return job.ruled_results()


def stream_forecast_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each forecaster's confusion matrix. Forecasts and results may arrive in any order."""
    job = ScoreboardStream(spark, create_scratch_folder(spark))
    job.catch_up(
        forecasts_and_results(
            read_stream(spark, folder, FORECASTS), read_stream(spark, folder, RESULTS)
        )
    )
    return job.board.read()
