"""Test the baseline against an exact solver, the forest's invariants, and bundle save/load for both."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rankcast.domain import CAR_KEY, FEATURES
from rankcast.models import queries
from rankcast.models.bundle import compare_scores, load_bundle, save_bundle
from rankcast.models.classifiers import (
    ForestModel,
    ForestSettings,
    LogisticModel,
    sample_subforest_rows,
)
from rankcast.models.preparation import (
    MissingClassError,
    Scaling,
    TrainingSet,
    holdout_rows,
    write_train_test_split,
)
from tests.support import SMALL_FOREST, assert_rows_equal

EFFECT_COLUMNS = [f"{name}_effect" for name in FEATURES]


@pytest.fixture(scope="module")
def holdout(features):
    return holdout_rows(features)


@pytest.fixture(scope="module")
def holdout_frame(feature_rows):
    return feature_rows.query("season >= 2023").sort_values(CAR_KEY, ignore_index=True)


def by_car(df):
    return df.toPandas().sort_values(CAR_KEY, ignore_index=True)


def test_forest_depends_on_seed_but_not_on_partitioning(training, forest, holdout):
    repartitioned_forest = ForestModel.fit(
        replace(training, rows=training.rows.repartition(3, "grid"))
    )
    assert forest.tree_count == 200
    assert (
        compare_scores(forest, repartitioned_forest, holdout).first().rows_differing
        == 0
    )
    first, second = (
        ForestModel.fit(training, SMALL_FOREST._replace(seed=seed)) for seed in (1, 100)
    )
    assert compare_scores(first, second, holdout).first().rows_differing > 0


def test_constant_feature_gets_unit_stddev_and_zero_importance(spark, training):
    training_set = TrainingSet.of(
        training.rows.withColumn("driver_points_std", lit(0.1))
    )
    assert training_set.scaling.moments["driver_points_std"] == pytest.approx(
        (0.1, 1.0)
    )
    assert LogisticModel.fit(training_set).terms()[
        "driver_points_std"
    ] == pytest.approx(0, abs=1e-6)
    least_important = (
        ForestModel.fit(training_set, SMALL_FOREST)
        .importances(spark)
        .where("importance_rank = 7")
        .first()
    )
    assert (least_important.feature, least_important.importance) == (
        "driver_points_std",
        0.0,
    )


def test_rejects_empty_or_single_class_splits(features, tmp_path):
    with pytest.raises(ValueError, match="season 2030 or later"):
        write_train_test_split(features, str(tmp_path), first_test_season=2030)
    for condition in ("podium = 0", "podium = 1", "false"):
        with pytest.raises(MissingClassError):
            TrainingSet.of(features.where(condition))


def test_scaling_fitted_on_empty_input_returns_nulls(features):
    assert Scaling.fit(features.where("false")).apply(features).select(
        FEATURES
    ).distinct().collect() == [(None,) * 7]


def test_bundle_roundtrip_preserves_scaling_and_scores(
    spark, small_folder, exact_baseline, holdout_frame
):
    means = exact_baseline.means
    stddevs = exact_baseline.deviations
    expected = [
        (name, index, means[name], stddevs[name], len(holdout_frame), 0)
        for index, name in enumerate(FEATURES)
    ]
    assert_rows_equal(queries.model_bundle_roundtrip(spark, small_folder), expected)


def test_failed_save_keeps_previous_bundle_active(
    spark, training, tmp_path, monkeypatch
):
    old_model, new_model = (
        LogisticModel.fit(training, loss_weight) for loss_weight in (1.0, 0.001)
    )

    def simulate_failed_save():
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(Scaling, "save", lambda *_: 1 / 0)
            save_bundle(spark, new_model, str(tmp_path))

    simulate_failed_save()
    with pytest.raises(FileNotFoundError, match="no complete model bundle"):
        load_bundle(spark, str(tmp_path))
    save_bundle(spark, old_model, str(tmp_path))
    simulate_failed_save()
    assert load_bundle(spark, str(tmp_path)).terms() == old_model.terms()


def test_subforest_sizes_and_seeds_depend_only_on_settings(training, forest):
    single_season_forest = ForestModel.fit(
        TrainingSet.of(training.rows.where("season = 2019"))
    )
    for model in (forest, single_season_forest):
        assert [
            (subforest.getNumTrees, subforest.getSeed()) for subforest in model.groves
        ] == [(25, 42 + i) for i in range(8)]
    assert ForestSettings(trees=51).grove_sizes == [17, 17, 17]


@pytest.mark.parametrize("max_rows", [2, 100, 10**6])
def test_each_subforest_gets_its_own_capped_stratified_sample(training, max_rows):
    sample_pdf = sample_subforest_rows(
        training, ForestSettings(max_rows=max_rows)
    ).toPandas()
    size = min(max_rows, training.row_count)
    assert list(sample_pdf.groupby("grove").size()) == [size] * 8
    assert (
        (
            sample_pdf.groupby("grove").podium.sum()
            - size * training.podiums / training.row_count
        )
        .between(0, 1)
        .all()
    )
    assert len(sample_pdf.drop_duplicates(CAR_KEY)) >= min(4 * size, training.row_count)
