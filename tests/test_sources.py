"""Tests for reading columns by name, the feature file, keyed tables and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from rankcast.domain import FeatureRules
from rankcast.features.timeline import deduplicate_results
from rankcast.plans.features import read_feature_file, write_feature_file
from rankcast.sources.schemas import RACES, RESULTS
from rankcast.sources.storage import (
    exists,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from rankcast.sources.tables import RaceTables, read_table
from tests.support import assert_rows_equal, settings

CALENDAR_HEADER = "raceId,year,round,date,circuitId\n"


def test_csv_columns_are_selected_by_name_ignoring_extras(spark, tmp_path):
    (tmp_path / "races.csv").write_text(
        'name,date,circuitId,round,year,raceId\n"Big, ""fast"" one",2020-02-29,\\N,3.0,2020,5000000000\nx,,4,1,2021,6\n'
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path), RACES),
        [(5000000000, 2020, 3, date(2020, 2, 29), None), (6, 2021, 1, None, 4)],
    )


def test_later_csv_line_supersedes_earlier_line(spark, tmp_path):
    header = "raceId,driverId,constructorId,grid,positionOrder,statusId\n"
    (tmp_path / "results.csv").write_text(header + "1,1,1,1,9,1\n1,1,1,1,2,1\n")
    rows = read_table(spark, str(tmp_path), RESULTS).orderBy("result_id").collect()
    assert [row.position_order for row in rows] == [9, 2]


@pytest.mark.parametrize("padding", [(0, 3000), (3000, 0)])
def test_later_csv_part_takes_precedence_regardless_of_size_or_splits(
    spark, tmp_path, padding
):
    header = "raceId,driverId,constructorId,grid,positionOrder,statusId\n"
    folder = tmp_path / "a b" / "results.csv"
    folder.mkdir(parents=True)
    for part, (position, num_lines) in enumerate(zip((9, 2), padding)):
        revisions = "".join(f"2,1,1,1,{line},1\n" for line in range(num_lines))
        (folder / f"part-{part}.csv").write_text(
            f"{header}1,1,1,1,{position},1\n{revisions}"
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        deduplicated = deduplicate_results(
            read_table(spark, str(folder.parent), RESULTS)
        )
        assert_rows_equal(
            deduplicated.select("race_id", "position_order"), [(1, 2), (2, 2999)]
        )


def test_errors_name_missing_columns_and_tables(spark, tmp_path):
    (tmp_path / "races.csv").write_text("raceId,year,round,circuitId\n1,2020,1,1\n")
    with pytest.raises(ValueError, match="lacks the columns: date or race_date"):
        read_table(spark, str(tmp_path), RACES)
    with pytest.raises(FileNotFoundError, match="race_results"):
        read_table(spark, str(tmp_path), RESULTS)


# These lines are intentionally malformed.
@pytest.mark.parametrize(
    "line",
    ["1,2021,1,2021-02-29,1", "1,2021,1,2021-2-3,1", "1,2021,1.5,,1", ",2021,1,,1"],
)
def test_malformed_value_fails_the_job(spark, tmp_path, line):
    (tmp_path / "races.csv").write_text(CALENDAR_HEADER + line)
    with pytest.raises(Exception, match="Malformed (date|int|bigint) in column"):
        read_table(spark, str(tmp_path), RACES).collect()


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_feature_file_overwrites_previous_output_and_round_trips(
    spark, small_folder, features, feature_rows, tmp_path, file_format
):
    tables = RaceTables.read(spark, small_folder)
    output = str(tmp_path)
    assert write_feature_file(
        tables, output, FeatureRules(first_season=2100), file_format
    ) == (0, None, None, None)
    summary = write_feature_file(tables, output, file_format=file_format)
    assert summary == (
        len(feature_rows),
        pytest.approx(feature_rows.podium.mean()),
        2018,
        2024,
    )
    stored = read_feature_file(spark, output, file_format)
    assert stored.dtypes == features.dtypes
    assert_rows_equal(stored, features, tolerance=0)


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_folder = create_scratch_folder(spark)
        assert exists(spark, scoped_folder)
    assert not exists(spark, scoped_folder)
    assert exists(spark, str(Path(scoped_folder).parent))
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
