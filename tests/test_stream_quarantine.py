"""Every stream quarantines invalid rows exactly once and keeps processing. The invalid lines are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rankcast.features.sql import FEATURE_ROWS
from rankcast.serving.requests import build_responses, decode_and_deduplicate
from rankcast.sources.schemas import CORRECTIONS, FORECASTS, RACES, REQUESTS, RESULTS
from rankcast.sources.tables import RaceTables, read_stream, read_table
from rankcast.streaming import sql
from rankcast.streaming.corrections import CorrectionStream
from rankcast.streaming.requests import RequestHealthStream, RequestScorer
from rankcast.streaming.results import CurrentFormStream, FeatureTableStream
from rankcast.streaming.scoreboard import ScoreboardStream, forecasts_and_results
from tests.support import build_arrow_table, assert_matches_sql, assert_rows_equal


@pytest.fixture
def follow(spark, small_folder, tmp_path):
    """Return a runner that feeds a job two JSON Lines batches and checks that invalid lines in the second are quarantined."""

    def run(job, *tables, combine=lambda stream: stream):
        batches, expected = [{}, {}], []
        for table in tables:
            lines = read_table(spark, small_folder, table).toJSON().collect()
            row, id_column, key_column = json.loads(lines[0]), *table.columns[:2]
            invalid_lines = {
                lines[0][:-9]: "malformed",
                lines[1][:-9]: "malformed",
                json.dumps(row | {id_column: "seven"}): "malformed",
                json.dumps(row | {key_column: None}): f"missing {key_column}",
                json.dumps(
                    {name: value for name, value in row.items() if name != id_column}
                ): f"missing {id_column}",
            }
            folder = Path(table.path(tmp_path, "json"))
            folder.mkdir()
            batches[0][folder / "first"], batches[1][folder / "second"] = lines[:-20], [
                *invalid_lines,
                "",
                *lines[-20:],
            ]
            expected += [
                (f"file:{folder}/second", reason, line)
                for line, reason in invalid_lines.items()
            ]
        for files in [*batches, {}]:
            for path, lines in files.items():
                path.write_text("\n".join(lines))
            job.catch_up(
                combine(
                    *(
                        read_stream(spark, str(tmp_path), table, "json")
                        for table in tables
                    )
                )
            )
        actual = [
            (row.file.replace("///", "/"), row.reason, row.record)
            for row in job.quarantined().collect()
        ]
        assert_rows_equal(actual, expected)
        return job

    return run


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_scorer_quarantines_invalid_rows_and_keeps_only_ids_in_state(
    spark, small_folder, forest, model_folder, follow, output
):
    job = follow(RequestScorer(spark, output, model_folder), REQUESTS)
    assert_rows_equal(
        job.responses(),
        build_responses(
            decode_and_deduplicate(read_table(spark, small_folder, REQUESTS)), forest
        ),
    )
    state = spark.read.load(f"{output}/checkpoint", "statestore").select(
        "key.*", "value.*"
    )
    assert {data_type for _, data_type in state.dtypes} == {"bigint", "timestamp"}


def test_request_health_stream_quarantines_invalid_rows(
    spark, small_folder, follow, output
):
    job = follow(RequestHealthStream(spark, output), REQUESTS)
    assert_matches_sql(job.daily_counts.read(), small_folder, sql.DAILY_REQUEST_COUNTS)


def test_current_form_stream_quarantines_invalid_rows(
    spark, small_folder, follow, output
):
    job = follow(
        CurrentFormStream(spark, output, read_table(spark, small_folder, RACES)),
        RESULTS,
    )
    assert_matches_sql(job.form.read().drop("recent"), small_folder, sql.CURRENT_FORM)


def test_feature_table_stream_quarantines_invalid_rows(
    spark, small_folder, follow, output
):
    job = follow(
        FeatureTableStream(
            spark, output, RaceTables.without_results(spark, small_folder)
        ),
        RESULTS,
    )
    assert_matches_sql(job.features.read(), small_folder, FEATURE_ROWS)


def test_correction_stream_quarantines_invalid_rows(
    spark, small_folder, follow, output
):
    job = follow(
        CorrectionStream(spark, output, read_table(spark, small_folder, RESULTS)),
        CORRECTIONS,
    )
    assert_matches_sql(job.ruled_results(), small_folder, sql.RULED_RESULTS)


def test_scoreboard_stream_quarantines_invalid_rows(
    spark, small_folder, follow, output
):
    job = follow(
        ScoreboardStream(spark, output),
        FORECASTS,
        RESULTS,
        combine=forecasts_and_results,
    )
    assert_matches_sql(job.board.read(), small_folder, sql.SCOREBOARD)


def test_parquet_rows_are_validated_even_if_a_column_is_missing(
    spark, small_folder, tmp_path, output
):
    rows = build_arrow_table(RESULTS, [(1, 5, None, 1, 3, 4, 1, None)])
    pq.write_table(rows.drop_columns("result_id"), RESULTS.path(tmp_path))
    job = CurrentFormStream(spark, output, read_table(spark, small_folder, RACES))
    job.catch_up(read_stream(spark, str(tmp_path), RESULTS))
    assert [row.reason for row in job.quarantined().collect()] == [
        "missing result_id, driver_id"
    ]
    assert job.form.read().isEmpty()
