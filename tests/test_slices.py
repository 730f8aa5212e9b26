"""Sliced windows match standard windows for any slice boundaries and split skewed groups across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit, row_number

from rankcast.operators import slices as slices_module
from rankcast.operators.slices import SLICE_COLUMN, SLICE_ROWS_SETTING, Slices
from rankcast.sources.storage import materialize
from tests.support import assert_rows_equal, settings

KEYS, ORDER = ["team"], ["day", "id"]


def build_reference_window(keys=KEYS):
    return Window.partitionBy(*keys).orderBy(ORDER)


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed data: a hot key and a null key each hold a third of the rows. A third of the days are tied or null."""
    return materialize(
        spark.range(6000).selectExpr(
            "id",
            """case id % 3 when 0 then 'a "hot" one' when 1 then null else string(id % 50) end as team""",
            "case pmod(hash(id, 1), 6) when 0 then null when 1 then 0.1d else hash(id) / 7 end as day",
            "pmod(hash(id, 2), 100) as value",
            "pmod(hash(id, 3), if(id % 3 = 0, 90, 2)) = 0 as counts",
        )
    )


def plan(spark, rows, slice_rows, keys=KEYS, **options):
    with settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        return Slices.plan(rows, keys, ORDER, **options)


@pytest.mark.parametrize(("slice_rows", "depth"), [(2, 5), (7, 1), (100, 5), (300, 70)])
def test_lookback_crosses_slice_boundaries(spark, rows, slice_rows, depth):
    def build_columns(window):
        return {
            "recent": F.sum("value").over(window.rowsBetween(-depth, -1)),
            "far": lag("id", depth).over(window),
        }

    slices = plan(spark, rows, slice_rows)
    assert slices.cut_count > 5
    assert_rows_equal(
        slices.look_back(rows, depth, build_columns),
        rows.withColumns(build_columns(build_reference_window())),
    )


@pytest.mark.parametrize("slice_rows", [10, 200])
def test_lookback_finds_sparse_counted_rows_across_many_slices(spark, rows, slice_rows):
    def build_columns(window):
        return {
            "third_last": expr("lag(if(counts, id, null), 3) ignore nulls").over(window)
        }

    sliced = plan(spark, rows, slice_rows, counted="counts").look_back(
        rows, 3, build_columns, counted="counts"
    )
    assert_rows_equal(sliced, rows.withColumns(build_columns(build_reference_window())))


@pytest.mark.parametrize("keys", [KEYS, []])
def test_running_aggregates_cross_slice_boundaries(spark, rows, keys):
    slices = plan(spark, rows, 150, keys)
    window = build_reference_window(keys)
    columns = {"running": col("value")}
    assert_rows_equal(
        slices.running_sums(rows, columns),
        rows.withColumn("running", F.sum("value").over(window)),
    )
    assert_rows_equal(
        slices.running_maxima(rows, columns),
        rows.withColumn("running", F.max("value").over(window)),
    )


def test_window_partitions_stay_near_target_slice_size(spark, rows):
    def count_partition_rows(window):
        return {
            "size": count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
        }

    assert (
        plan(spark, rows, 200)
        .look_back(rows, 5, count_partition_rows)
        .agg(F.max("size"))
        .first()[0]
        < 400
    )


def test_small_groups_are_not_split(spark, rows):
    slices = plan(spark, rows, 50_000)
    assert slices.assign(rows).select(SLICE_COLUMN).distinct().collect() == [(0,)]


def test_slice_size_grows_to_limit_collected_sample_points(spark, rows, monkeypatch):
    monkeypatch.setattr(slices_module, "USUAL_SLICES", 10)
    slices = plan(spark, rows, 50)
    assert 300 < len(slices.points) < 500
    assert (
        slices.assign(rows)
        .groupBy(*KEYS, SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 800
    )


@pytest.mark.parametrize("size", [3000, 30_000])
def test_slice_size_is_capped_and_every_large_group_is_split(spark, monkeypatch, size):
    monkeypatch.setattr(slices_module, "USUAL_SLICES", 3)
    monkeypatch.setattr(slices_module, "MAX_SLICE_ROWS", 100)
    rows = spark.range(size).selectExpr("id", "id % 6 as team", "hash(id) as day")
    slices = plan(spark, rows, 50)
    assert (
        slices.assign(rows)
        .groupBy(*KEYS, SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 200
    )
    assert_rows_equal(
        slices.running_sums(rows, {"place": lit(1)}),
        rows.withColumn("place", row_number().over(build_reference_window())),
    )
