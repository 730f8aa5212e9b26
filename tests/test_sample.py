"""The random sample tables have the expected structure and contain no predictive signal."""

from datetime import date

import numpy as np
import pytest

from rankcast.ingest import queries
from rankcast.ingest.sample import generate_tables
from tests.support import query_duckdb, assert_rows_equal

# Number of series in the messy dataset's race calendar.
NUM_LEAGUES = 3


@pytest.fixture(scope="module")
def cars(spark, messy_folder):
    return queries.sample_tables(spark, messy_folder).toPandas()


def test_ids_and_dates_are_derived_from_league_season_and_round(cars):
    league, driver_index = np.divmod(cars.driver_id - 1, 20)
    assert (
        len(cars)
        == len(cars.drop_duplicates(["race_id", "driver_id"]))
        == NUM_LEAGUES * 7 * 20 * 20
    )
    assert (
        cars.race_id == 140 * league + 20 * (cars.season - 2018) + cars.round_no
    ).all()
    assert (cars.constructor_id == 10 * league + driver_index % 10 + 1).all()
    assert (cars.circuit_id == cars.round_no % 15).all()
    assert list(cars.race_date) == [
        date(car.season, car.round_no % 12 + 1, 1) for car in cars.itertuples()
    ]
    assert set(cars.status_id) == {1}


@pytest.mark.parametrize("column", ["grid", "position_order"])
def test_every_race_has_a_unique_permutation(cars, column):
    orders = cars.sort_values("driver_id").groupby("race_id")[column].agg(tuple)
    assert orders.is_unique
    assert all(sorted(order) == list(range(1, 21)) for order in orders)


def test_standings_cover_their_ranges_and_are_uncorrelated(cars):
    ranges = {
        "driver_points": range(200),
        "driver_position": range(1, 21),
        "constructor_points": range(400),
        "constructor_position": range(1, 11),
    }
    assert {name: set(cars[name]) for name in ranges} == {
        name: set(values) for name, values in ranges.items()
    }
    correlations = cars[["grid", "position_order", *ranges]].corr().to_numpy()
    assert np.abs(correlations - np.eye(6)).max() < 0.05


def test_generated_data_is_determined_by_seed(spark):
    assert_rows_equal(
        generate_tables(spark, 1).results,
        generate_tables(spark, 2).results.where("race_id <= 140"),
    )
    assert (
        generate_tables(spark, 1)
        .results.exceptAll(generate_tables(spark, 1, seed=7).results)
        .count()
        > 2700
    )


def test_models_trained_on_sample_have_chance_level_auc(spark, small_folder):
    num_leagues = query_duckdb(
        small_folder, "SELECT DISTINCT series_id FROM races"
    ).num_rows
    metrics = queries.sample_smoke_run(spark, small_folder).collect()
    expected_counts = (1980 * num_leagues, 800 * num_leagues, 120 * num_leagues)
    assert sorted(row[:4] for row in metrics) == [
        ("forest", *expected_counts),
        ("logistic", *expected_counts),
    ]
    assert all(0.4 < row.auc < 0.6 for row in metrics)
