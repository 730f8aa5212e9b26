"""Test that stored feature tables stay correct across season appends, corrections and job reruns."""

import os

import pytest
from pyspark.sql.functions import expr

from rankcast.features import lookup, maintenance
from rankcast.features.sql import CORRECTED_RESULTS
from rankcast.sources.schemas import CORRECTIONS
from rankcast.sources.storage import materialize
from rankcast.sources.tables import RaceTables, read_table
from tests.support import assert_rows_equal


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def test_append_seasons_is_idempotent_and_leaves_older_partitions_untouched(
    spark, small_folder, features, tmp_path
):
    maintenance.overwrite_season_partitions(
        features.filter("season < 2024"), str(tmp_path)
    )
    original_mtimes = get_parquet_mtimes(tmp_path / "features.parquet")
    for _ in range(2):
        maintenance.append_seasons(
            RaceTables.read(spark, small_folder), str(tmp_path), 2024
        )
    assert_rows_equal(
        maintenance.read_season_partitions(spark, str(tmp_path)), features
    )
    assert (
        original_mtimes.items()
        < get_parquet_mtimes(tmp_path / "features.parquet").items()
    )


def test_failed_overwrite_preserves_existing_partitions(spark, features, tmp_path):
    maintenance.overwrite_season_partitions(features, str(tmp_path))
    failing_df = features.withColumn(
        "grid", expr("if(round_no = 3, raise_error('lost'), 1)")
    )
    with pytest.raises(Exception, match="lost"):
        maintenance.overwrite_season_partitions(
            failing_df.filter("season = 2024"), str(tmp_path)
        )
    assert_rows_equal(
        maintenance.read_season_partitions(spark, str(tmp_path)), features
    )


def test_append_seasons_scans_raw_results_once(
    spark, small_folder, tmp_path, monkeypatch
):
    input_files = []
    for module in (maintenance, lookup):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: input_files.append(df.inputFiles()) or materialize(df),
        )
    maintenance.append_seasons(
        RaceTables.read(spark, small_folder), str(tmp_path), 2024
    )
    assert (
        sum(any("race_results" in path for path in paths) for paths in input_files) == 1
    )
