"""Test exact metrics against hand calculations, and approximate or fitted ones against brute-force references."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rankcast.domain import CLASS_NAMES
from rankcast.features import queries as feature_queries
from rankcast.forecasts import queries
from rankcast.forecasts.sql import FORECAST_OUTCOMES
from rankcast.functions.racing import evaluated_podium, served_podium
from rankcast.operators import calibration, classification, ranking
from rankcast.operators.slices import SLICE_ROWS_SETTING
from rankcast.sources.tables import create_small_dataframe
from tests import brute_force
from tests.support import query_duckdb, assert_rows_equal, settings


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        (1, 0.9),
        (0, 0.8),
        (1, 0.7),
        (1, 0.5),
        (0, 0.5),
        (0, 0.3),
        (0, 0.2),
        (0, 0.1),
    ]
    return create_small_dataframe(
        spark,
        [("a", *row) for row in rows] + [("b", 0, 0.29)],
        "name string, label int, p double",
    )


@pytest.fixture(scope="module")
def outcomes(messy_folder):
    return query_duckdb(
        messy_folder, f"FROM ({FORECAST_OUTCOMES}) LEFT JOIN races USING (race_id)"
    ).to_pandas()


def test_auc_counts_ties_as_half_and_is_null_for_a_single_class(scored):
    assert_rows_equal(
        ranking.roc_auc(scored, ["name"], "p", "label"),
        [("a", 5 / 6, 3, 5), ("b", None, 0, 1)],
    )


@pytest.mark.parametrize(
    ("rule", "cells"), [(evaluated_podium, (2, 1, 1, 4)), (served_podium, (3, 2, 0, 3))]
)
def test_probability_of_one_half_predicts_podium_only_when_serving(scored, rule, cells):
    matrix = classification.compute_confusion_matrix(
        scored.withColumn("said", rule(col("p"))), ["name"], "said", "label"
    )
    assert_rows_equal(matrix, [("a", *cells), ("b", 0, 0, 0, 1)])


def test_classification_report_has_zeros_for_absent_class(scored):
    matrix = classification.compute_confusion_matrix(
        scored.withColumn("said", col("p") > 0.5), ["name"], "said", "label"
    )
    assert_rows_equal(
        classification.classification_report(matrix, ["name"], CLASS_NAMES),
        [
            ("a", "no podium", 5, 5, 0.8, 0.8, 0.8),
            ("a", "podium", 3, 3, 2 / 3, 2 / 3, 2 / 3),
            ("b", "no podium", 1, 1, 1.0, 1.0, 1.0),
            ("b", "podium", 0, 0, 0.0, 0.0, 0.0),
        ],
    )


def test_probability_equal_to_threshold_is_flagged(scored):
    sweep_df = calibration.threshold_sweep(
        scored.where("name = 'b'"), ["name"], "p", "label", ["x", "y", "z"]
    )
    assert (
        sweep_df.where("flagged = 1").agg(F.max("threshold_percent")).first()[0] == 29
    )


def test_approximate_auc_is_within_tolerance(spark, messy_folder, outcomes):
    expected = [
        (
            name,
            int(season),
            int(sum(g.podium)),
            int(sum(1 - g.podium)),
            brute_force.auc(g.podium, g.probability),
        )
        for (name, season), g in outcomes.groupby(["forecaster", "season"])
    ]
    assert_rows_equal(
        queries.roc_auc_approx(spark, messy_folder), expected, tolerance=0.004
    )


def test_approximate_auc_ranks_probabilities_concentrated_in_one_bin(spark):
    probability_expr = "id / if(id % 2 = 0, 200, 1e9) as p"
    df = spark.range(200).selectExpr(
        "id % 2 as name", "int(id >= 150) as label", probability_expr
    )
    assert_rows_equal(
        ranking.approximate_auc(df, ["name"], "p", "label"),
        [(0, 1.0, 25, 75), (1, 1.0, 25, 75)],
    )


def bootstrap_standard_error(pdf, draws=1000):
    races = [
        race[["podium", "probability"]].to_numpy() for _, race in pdf.groupby("race_id")
    ]
    resamples = np.random.default_rng(0).integers(len(races), size=(draws, len(races)))
    aucs = [
        brute_force.auc(*np.concatenate([races[index] for index in resample]).T)
        for resample in resamples
    ]
    return np.std([auc for auc in aucs if auc is not None])


def test_standard_errors_match_race_level_bootstrap(spark, messy_folder, outcomes):
    rows = queries.auc_bootstrap(spark, messy_folder).collect()
    assert {row.forecaster for row in rows} == set(outcomes.forecaster)
    for row in rows:
        group_pdf = outcomes[outcomes.forecaster == row.forecaster]
        assert row.race_count == group_pdf.race_id.nunique()
        assert row.auc == pytest.approx(
            brute_force.auc(group_pdf.podium, group_pdf.probability)
        )
        assert row.standard_error == (
            pytest.approx(bootstrap_standard_error(group_pdf), rel=0.2)
            if row.race_count >= 20
            else None
        )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(queries.auc_bootstrap(spark, messy_folder), rows, tolerance=0)


def test_standard_error_is_accurate_with_only_three_discordant_pairs(spark):
    probabilities = np.random.default_rng(1).random((300, 4)) * 0.4 + [0.6, 0, 0, 0]
    probabilities[:3, 0], probabilities[3:6, 1] = [0.45, 0.47, 0.49], [0.46, 0.48, 0.44]
    rows = [
        ("sharp", race, int(car == 0), float(p))
        for (race, car), p in np.ndenumerate(probabilities)
    ]
    df = create_small_dataframe(
        spark, rows, "name string, race_id int, podium int, probability double"
    )
    with settings(spark, {SLICE_ROWS_SETTING: "100"}):
        result = ranking.bootstrap_auc(
            df, ["name"], "race_id", "probability", "podium", seed=42
        ).first()
    assert result.auc == pytest.approx(1 - 3 / 300 / 900, abs=1e-12)
    assert result.standard_error == pytest.approx(
        bootstrap_standard_error(df.toPandas(), draws=3000), rel=0.2
    )


@pytest.mark.parametrize("slice_rows", [2, 50_000])
def test_recalibration_matches_isotonic_regression(
    spark, messy_folder, outcomes, slice_rows
):
    expected = []
    for name, group_pdf in outcomes.query("season < 2023").groupby("forecaster"):
        totals = group_pdf.groupby("probability").podium.agg(["sum", "count"])
        rates = brute_force.fit_isotonic(
            totals["sum"].to_numpy(), totals["count"].to_numpy()
        )
        expected += [
            (name, *row)
            for row in zip(totals.index.tolist(), totals["count"].tolist(), rates)
        ]
    with settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        assert_rows_equal(queries.forecast_recalibration(spark, messy_folder), expected)


def test_approximate_quantiles_are_observed_values_within_rank_tolerance(
    spark, small_folder, feature_rows
):
    rows = feature_queries.feature_quantiles_approx(spark, small_folder).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 2 * 7 * 7
    for podium, feature, percent, row_count, estimate in rows:
        values = feature_rows.loc[feature_rows.podium == podium, feature]
        assert row_count == len(values)
        assert estimate in set(values)
        assert (values < estimate).sum() - 1 <= (percent / 100 + 0.001) * row_count
        assert (values <= estimate).sum() + 1 >= (percent / 100 - 0.001) * row_count
