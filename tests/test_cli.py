"""End-to-end tests of the CLI commands, chained as shown in the README."""

import json
import logging

import pytest

from rankcast.catalog import QUERIES
from rankcast.cli import batch, build_parser, main, streams
from rankcast.domain import FEATURES
from rankcast.features.maintenance import read_season_partitions
from rankcast.models.bundle import load_bundle
from rankcast.streaming.sql import CURRENT_FORM
from tests.support import assert_matches_sql, assert_rows_equal

pytestmark = pytest.mark.usefixtures("spark")


def run(command_line):
    main(command_line.split())


def test_pipeline_runs_from_sample_data_to_scoring(
    spark, small_folder, tmp_path, capsys, caplog
):
    with caplog.at_level(logging.INFO, "rankcast"):
        run(f"sample --output {tmp_path}/raw")
        run(f"features --input {tmp_path}/raw --output {tmp_path} --first-season 2020")
    assert "'races': 140, 'results': 2800" in caplog.text
    assert (
        "'row_count': 2000, 'podium_rate': 0.15, 'first_season': 2020, 'last_season': 2024"
        in caplog.text
    )

    run(
        f"train --input {tmp_path} --output {tmp_path} --first-test-season 2024 --trees 7 --max-depth 3"
    )
    assert "|forest  |1600      |400      |60 " in capsys.readouterr().out
    assert load_bundle(spark, str(tmp_path)).tree_count == 7

    run(f"score --model {tmp_path} --input {small_folder} --output {tmp_path}")
    run(f"score-forms --model {tmp_path} --input {small_folder} --output {tmp_path}")
    assert all(
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("responses", "rejected", "messages")
    )


def test_trains_on_season_partitioned_table(
    spark, small_folder, features, tmp_path, capsys
):
    run(f"append-seasons --input {small_folder} --output {tmp_path} --from-season 2021")
    assert_rows_equal(
        read_season_partitions(spark, str(tmp_path)), features.filter("season >= 2021")
    )
    run(
        f"select-model --input {tmp_path} --output {tmp_path} --format parquet --trees 5 --depths 2"
    )
    assert "forest_2" in capsys.readouterr().out
    assert load_bundle(spark, str(tmp_path)).scaling.features == FEATURES


def test_stream_score_accepts_json_lines(spark, model_folder, tmp_path):
    request = {
        "request_id": 1,
        "received_at": "2024-03-01T10:00:00",
        "payload": dict.fromkeys(FEATURES, 2),
    }
    (tmp_path / "score_requests.json").mkdir()
    (tmp_path / "score_requests.json" / "first.json").write_text(json.dumps(request))
    run(
        f"stream-score --model {model_folder} --input {tmp_path} --output {tmp_path}/out --input-format json"
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/responses").select("request_id", "valid"),
        [(1, True)],
    )


def test_exports_streaming_output_table(spark, small_folder, tmp_path):
    run(f"stream-form --input {small_folder} --output {tmp_path}")
    run(f"export --table {tmp_path}/current_form --output {tmp_path}")
    exported_df = spark.read.parquet(f"{tmp_path}/current_form.parquet")
    assert_matches_sql(exported_df.drop("recent"), small_folder, CURRENT_FORM)


def test_named_query_prints_and_writes_results(spark, small_folder, tmp_path, capsys):
    run(f"query raw_key_audit --input {small_folder} --output {tmp_path}")
    assert "constructor_standings" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/raw_key_audit.parquet").count() == 3


def test_help_describes_every_command_and_query(capsys):
    for command in batch.COMMANDS | streams.COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            build_parser().parse_args([command.__name__.replace("_", "-"), "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"{name}: {query.__doc__}" in help_text for name, query in QUERIES.items()
    )
