"""Streaming output matches batch output despite out-of-order rows across micro-batches and a mid-run crash."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rankcast.features.sql import CORRECTED_RESULTS, FEATURE_ROWS
from rankcast.models.bundle import load_bundle, get_latest_version
from rankcast.serving.requests import (
    build_responses,
    decode_and_deduplicate,
    rejected_requests,
)
from rankcast.sources.schemas import (
    CORRECTIONS,
    FORECASTS,
    RACE_TABLES,
    RACES,
    REQUESTS,
    RESULTS,
)
from rankcast.sources.tables import RaceTables, read_stream, read_table
from rankcast.streaming import queries, sql
from rankcast.streaming.corrections import CorrectionStream
from rankcast.streaming.requests import (
    RequestHealthStream,
    RequestScorer,
    HotSwapScorer,
)
from rankcast.streaming.results import CurrentFormStream, FeatureTableStream, Retrainer
from rankcast.streaming.scoreboard import ScoreboardStream, forecasts_and_results
from tests.support import (
    LARGE_TABLE_CONF,
    SMALL_FOREST,
    assert_matches_sql,
    assert_rows_equal,
    settings,
)

BATCH_RANGES = [(0.0, 0.5), (0.5, 0.97), (0.97, 1.0)]


class LandingDirectory:
    """A streaming source directory that receives batches of the messy tables, whose rows are in random order."""

    def __init__(self, spark, source, folder):
        self.spark = spark
        self.source = source
        self.folder = str(folder)

    def deliver(self, table, start=0.0, end=1.0):
        rows = pq.read_table(table.path(self.source))
        target = Path(table.path(self.folder))
        target.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows[int(start * len(rows)) : int(end * len(rows))], target / "_arriving"
        )
        (target / "_arriving").rename(target / f"from-{start}.parquet")

    def stream(self, table):
        return read_stream(self.spark, self.folder, table)


@pytest.fixture
def inbox(spark, messy_folder, tmp_path):
    return LandingDirectory(spark, messy_folder, tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def simulate_crash(job, stream, incomplete_table):
    """Fail a micro-batch before it commits, leaving the write to `incomplete_table` without a _SUCCESS marker."""
    original_process = job.process

    def process_and_fail(batch, version):
        original_process(batch, version)
        [marker] = Path(job.output, incomplete_table).glob(f"*{version}/_SUCCESS")
        marker.unlink()
        raise InterruptedError("power cut")

    job.process = process_and_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(stream)


def run_incremental_batches(
    job_factory, inbox, table, incomplete_table, after_batch=lambda job: None
):
    """Deliver the table in batches, restarting the job for each. The second batch crashes once and is retried."""
    for batch_index, batch_range in enumerate(BATCH_RANGES):
        inbox.deliver(table, *batch_range)
        if batch_index == 1:
            simulate_crash(job_factory(), inbox.stream(table), incomplete_table)
        job = job_factory()
        job.catch_up(inbox.stream(table))
        after_batch(job)
    return job


def test_requests_are_scored_exactly_once_and_match_batch(
    spark, messy_folder, forest, model_folder, inbox, output
):
    job = run_incremental_batches(
        lambda: RequestScorer(spark, output, model_folder), inbox, REQUESTS, "responses"
    )
    decoded = decode_and_deduplicate(read_table(spark, messy_folder, REQUESTS))
    assert_rows_equal(job.responses(), build_responses(decoded, forest))
    assert_rows_equal(job.rejected(), rejected_requests(decoded))


def test_requests_are_counted_exactly_once(spark, messy_folder, inbox, output):
    job = run_incremental_batches(
        lambda: RequestHealthStream(spark, output), inbox, REQUESTS, "daily_counts"
    )
    assert_matches_sql(job.daily_counts.read(), messy_folder, sql.DAILY_REQUEST_COUNTS)


def test_restart_fails_if_checkpoint_is_missing(spark, inbox, output):
    inbox.deliver(REQUESTS)
    RequestHealthStream(spark, output).catch_up(inbox.stream(REQUESTS))
    Path(output, "checkpoint").rename(Path(output, "elsewhere"))
    with pytest.raises(FileNotFoundError, match="Use a new output"):
        RequestHealthStream(spark, output).catch_up(inbox.stream(REQUESTS))


def test_current_form_handles_late_and_revised_results(
    spark, messy_folder, inbox, output
):
    races = read_table(spark, messy_folder, RACES)
    job = run_incremental_batches(
        lambda: CurrentFormStream(spark, output, races), inbox, RESULTS, "current_form"
    )
    assert_matches_sql(job.form.read().drop("recent"), messy_folder, sql.CURRENT_FORM)


def test_feature_table_matches_reference_sql_after_every_batch(spark, inbox, output):
    for table in RACE_TABLES:
        if table is not RESULTS:
            inbox.deliver(table)
    tables = RaceTables.without_results(spark, inbox.folder)

    def assert_features_match(job):
        assert_matches_sql(job.features.read(), inbox.folder, FEATURE_ROWS)

    with settings(spark, LARGE_TABLE_CONF):
        run_incremental_batches(
            lambda: FeatureTableStream(spark, output, tables),
            inbox,
            RESULTS,
            "features",
            assert_features_match,
        )


def test_older_correction_never_overwrites_newer_one(
    spark, messy_folder, inbox, output
):
    results = read_table(spark, messy_folder, RESULTS)
    job = run_incremental_batches(
        lambda: CorrectionStream(spark, output, results), inbox, CORRECTIONS, "rulings"
    )
    assert_matches_sql(job.ruled_results(), messy_folder, sql.RULED_RESULTS)
    assert_matches_sql(
        job.results.read(),
        messy_folder,
        f"SELECT * EXCLUDE origin FROM ({CORRECTED_RESULTS})",
    )


def test_scoreboard_joins_forecasts_and_results_in_any_arrival_order(
    spark, messy_folder, inbox, output
):
    combined_stream = forecasts_and_results(
        inbox.stream(FORECASTS), inbox.stream(RESULTS)
    )
    for table, *batch_range in [
        (FORECASTS, 0.0, 0.6),
        (RESULTS, 0.0, 0.6),
        (FORECASTS, 0.6, 1.0),
        (RESULTS, 0.6, 1.0),
    ]:
        inbox.deliver(table, *batch_range)
        if table is RESULTS:
            simulate_crash(
                ScoreboardStream(spark, output), combined_stream, "scoreboard"
            )
        ScoreboardStream(spark, output).catch_up(combined_stream)
    assert_matches_sql(
        ScoreboardStream(spark, output).board.read(), messy_folder, sql.SCOREBOARD
    )


def test_running_scorer_switches_to_each_retrained_model(
    spark, messy_folder, inbox, output
):
    retrainer = Retrainer(
        spark,
        f"{output}/training",
        RaceTables.read(spark, messy_folder),
        forest=SMALL_FOREST,
    )

    def retrain(*batch_range):
        inbox.deliver(RESULTS, *batch_range)
        retrainer.catch_up(inbox.stream(RESULTS))
        return get_latest_version(spark, retrainer.output)

    assert retrain(0.0, 0.001) is None
    assert retrain(0.001, 0.7) == 2
    scorer = HotSwapScorer(spark, output, retrainer.output)
    inbox.deliver(REQUESTS, 0.0, 0.5)
    query = scorer.start(inbox.stream(REQUESTS), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert retrain(0.7, 1.0) == 3
        inbox.deliver(REQUESTS, 0.5, 1.0)
        query.processAllAvailable()
    finally:
        query.stop()

    decoded = decode_and_deduplicate(read_table(spark, messy_folder, REQUESTS))
    responses = scorer.responses()
    assert_rows_equal(responses.select("request_id"), decoded.select("request_id"))
    for version in (2, 3):
        actual = responses.filter(f"model_version = {version}").drop("model_version")
        expected = build_responses(
            decoded, load_bundle(spark, retrainer.output, version)
        )
        assert not actual.isEmpty()
        assert actual.exceptAll(expected).isEmpty()
