"""Test the physical plan properties that matter for large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from rankcast.features import queries as features
from rankcast.features.table import build_features
from rankcast.forecasts import queries as forecasts
from rankcast.ingest import queries as ingest
from rankcast.models import queries as models
from rankcast.operators import partitions
from rankcast.operators.joins import skew_aware_join
from rankcast.operators.versions import first_n_per_key, keep_latest_rows
from rankcast.sources.storage import materialize
from rankcast.sources.tables import RaceTables
from tests.support import LARGE_TABLE_CONF, get_executed_plan, settings

UNSCALABLE_OPERATORS_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|EvalPython"
)


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "xxhash64(id) as value"
    )


@pytest.mark.parametrize(
    "query",
    [
        features.dropped_rows_report,
        features.upcoming_race_features,
        features.driver_form_as_published,
        forecasts.roc_curve,
        forecasts.top_three_picks,
        ingest.csv_file_audit,
    ],
)
def test_plan_has_no_unscalable_operators(spark, messy_folder, query):
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            re.findall(
                UNSCALABLE_OPERATORS_PATTERN,
                get_executed_plan(query(spark, messy_folder)),
            )
            == []
        )


def test_global_row_numbering_shuffles_only_slice_totals_to_a_single_partition(
    spark, messy_folder
):
    with settings(spark, LARGE_TABLE_CONF):
        plan = get_executed_plan(features.chronological_results(spark, messy_folder))
    assert re.findall(UNSCALABLE_OPERATORS_PATTERN, plan) == ["SinglePartition"]
    assert re.search(r"SinglePartition.*\n.*HashAggregate\(keys=\[_slice#\d+\]", plan)


def test_features_prune_unused_columns_and_sort_each_history_once(spark, small_folder):
    plan = get_executed_plan(models.class_weights(spark, small_folder))
    scanned_columns = " ".join(re.findall(r"FileScan parquet \[(.*?)\]", plan))
    assert "position_order" in scanned_columns
    assert (
        re.findall(
            "remark|race_name|published_at|status_id|circuit_id", scanned_columns
        )
        == []
    )
    assert len(re.findall(r"- Window ", plan)) == 2


def test_driver_and_constructor_histories_reuse_results_scan_and_deduplication(
    spark, small_folder
):
    with settings(spark, LARGE_TABLE_CONF):
        plan = get_executed_plan(build_features(RaceTables.read(spark, small_folder)))
    assert len(re.findall(r"FileScan parquet \[result_id", plan)) == 1
    assert re.search(r"ReusedExchange.*hashpartitioning\(race_id#\w+, driver_id", plan)


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, skewed):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    joined_df = skew_aware_join(skewed, skewed.groupBy("key").count(), ["key"])
    with settings(spark, LARGE_TABLE_CONF | skew_conf):
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
        )


def test_duplicates_are_reduced_before_the_shuffle(skewed):
    latest_df = keep_latest_rows(skewed, ["key"], "value")
    first_three_df = first_n_per_key(skewed, ["key"], ["value"], 3)
    assert re.search(
        r"Exchange.*\n.*HashAggregate.*partial_max_by", get_executed_plan(latest_df)
    )
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", get_executed_plan(first_three_df)
    )


def get_plan_with_twenty_tasks(spark, folder, query, monkeypatch):
    """Return the plan `query` materializes with tasks sized to 1/20 of the largest table.

    Asserts that every shuffle has at least 20 partitions.
    """
    plans = []
    max_row_count = max(table.count() for table in RaceTables.read(spark, folder))
    monkeypatch.setattr(
        partitions,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    with settings(
        spark,
        LARGE_TABLE_CONF | {partitions.TASK_ROWS_SETTING: str(max_row_count // 20)},
    ):
        original_conf = spark.conf.getAll
        query(spark, folder)
        assert spark.conf.getAll == original_conf
    [plan] = plans
    assert min(map(int, re.findall(r"(\d+)\), ENSURE_REQUIREMENTS", plan))) >= 20
    assert "coalesced" not in plan
    return plan


def test_published_form_scales_partitions_with_row_count(
    spark, small_folder, monkeypatch
):
    plan = get_plan_with_twenty_tasks(
        spark, small_folder, features.driver_form_as_published, monkeypatch
    )
    assert re.findall(UNSCALABLE_OPERATORS_PATTERN, plan) == []


def test_key_audit_scales_partitions_with_row_count(spark, small_folder, monkeypatch):
    assert "FullOuter" in get_plan_with_twenty_tasks(
        spark, small_folder, ingest.raw_key_audit, monkeypatch
    )
