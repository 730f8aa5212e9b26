"""Test the feature table on a championship small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql.functions import col, expr

from rankcast.domain import CAR_KEY, ENTRY_COLUMNS, FEATURES, FeatureRules
from rankcast.features.lookup import upcoming_features
from rankcast.features.table import build_features
from rankcast.sources.schemas import RACE_TABLES
from rankcast.sources.tables import RaceTables, create_small_dataframe
from tests.support import assert_rows_equal

# Race id, date and the finishing positions of drivers 1 to 4. Race 7 takes place before race 6.
RACES = [
    (1, date(2022, 3, 1), (1, 2, 3, 4)),
    (2, date(2022, 4, 1), (2, 4, 1, 3)),
    (3, date(2022, 5, 1), (4, 1, 2, 3)),
    (4, date(2022, 6, 1), (1, 3, 4, 2)),
    (5, date(2022, 7, 1), (3, 2, 1, 4)),
    (7, date(2023, 3, 1), (4, 2, 1, 3)),
    (6, date(2023, 4, 1), (1, 3, 2, 4)),
]
TEAM_BY_DRIVER = {1: 10, 2: 10, 3: 20, 4: 20}
LAST_SEASON_RULES = FeatureRules(first_season=2023)


def standings(get_entrant_id):
    """Return cumulative season standings after each race, awarding five points minus the finishing position."""
    rows = []
    for race, day, _ in RACES:
        totals = dict.fromkeys(map(get_entrant_id, TEAM_BY_DRIVER), 0.0)
        for positions in (
            positions
            for _, other_day, positions in RACES
            if other_day.year == day.year and other_day <= day
        ):
            for driver, position in enumerate(positions, 1):
                totals[get_entrant_id(driver)] += 5 - position
        ranking = sorted(totals, key=lambda entrant: -totals[entrant])
        rows += [
            (race * 100 + entrant, race, entrant, totals[entrant], rank)
            for rank, entrant in enumerate(ranking, 1)
        ]
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    calendar = [(race, day.year, day.month - 2, day, 1, 1) for race, day, _ in RACES]
    results = [
        (
            race * 100 + driver,
            race,
            driver,
            TEAM_BY_DRIVER[driver],
            driver,
            position,
            1,
            None,
        )
        for race, _, positions in RACES
        for driver, position in enumerate(positions, 1)
    ]
    table_rows = [calendar, results, standings(int), standings(TEAM_BY_DRIVER.get)]
    return RaceTables(
        *(
            create_small_dataframe(spark, rows, table.ddl)
            for rows, table in zip(table_rows, RACE_TABLES)
        )
    )


def update_where(df, condition, **updates):
    return df.withColumns(
        {
            name: expr(f"if({condition}, {value}, {name})")
            for name, value in updates.items()
        }
    )


def test_features_match_hand_calculated_values(tables):
    assert_rows_equal(
        build_features(tables, LAST_SEASON_RULES),
        [
            (7, 2023, 1, 1, 10, 0, 1, 2.2, 2.3, 14.0, 1.0, 27.0, 1.0),
            (7, 2023, 1, 2, 10, 1, 2, 2.4, 2.3, 13.0, 3.0, 27.0, 1.0),
            (7, 2023, 1, 3, 20, 1, 3, 2.2, 2.7, 14.0, 2.0, 23.0, 2.0),
            (7, 2023, 1, 4, 20, 1, 4, 3.2, 2.7, 9.0, 4.0, 23.0, 2.0),
            (6, 2023, 2, 1, 10, 1, 1, 2.8, 2.6, 1.0, 4.0, 4.0, 2.0),
            (6, 2023, 2, 2, 10, 1, 2, 2.4, 2.6, 3.0, 2.0, 4.0, 2.0),
            (6, 2023, 2, 3, 20, 1, 3, 1.8, 2.4, 4.0, 1.0, 6.0, 1.0),
            (6, 2023, 2, 4, 20, 0, 4, 3.0, 2.4, 2.0, 3.0, 6.0, 1.0),
        ],
    )


def test_by_car_mode_leaks_current_race_into_second_car_features(tables):
    df = build_features(tables, LAST_SEASON_RULES, by_car=True).filter("race_id = 7")
    assert_rows_equal(
        df.select("driver_id", "constructor_form_last5", "constructor_points_std"),
        [(1, 2.0, 27.0), (2, 2.6, 4.0), (3, 2.8, 23.0), (4, 2.4, 6.0)],
    )


@pytest.mark.parametrize("by_car", [False, True])
def test_target_leakage_occurs_only_in_by_car_mode(tables, by_car):
    race_filter = "race_id in (7, 6)"
    modified_tables = RaceTables(
        tables.races,
        update_where(tables.results, race_filter, position_order="9"),
        update_where(
            tables.driver_standings, race_filter, points="99", standing_position="9"
        ),
        update_where(
            tables.constructor_standings,
            race_filter,
            points="99",
            standing_position="9",
        ),
    )
    before, after = (
        sorted(
            build_features(version, by_car=by_car)
            .filter("race_id = 7")
            .select(FEATURES)
            .collect()
        )
        for version in (tables, modified_tables)
    )
    assert (before != after) == by_car


def test_missing_or_invalid_standings_are_not_forward_filled(tables):
    corrupted_df = update_where(
        tables.driver_standings, "standing_id = 702", points="double('nan')"
    ).filter("standing_id <> 701")
    df = build_features(
        tables._replace(driver_standings=corrupted_df), LAST_SEASON_RULES
    )
    assert_rows_equal(
        df.select(CAR_KEY), [(7, 1), (7, 2), (7, 3), (7, 4), (6, 3), (6, 4)]
    )


def test_null_position_is_non_podium_and_counts_toward_window_but_not_average(tables):
    results = update_where(tables.results, "result_id = 703", position_order="null")
    df = build_features(tables._replace(results=results), LAST_SEASON_RULES).filter(
        "driver_id = 3"
    )
    assert_rows_equal(
        df.select("race_id", "podium", "driver_form_last5"), [(7, 0, 2.2), (6, 1, 2.0)]
    )


def test_unknown_races_and_driver_debuts_do_not_affect_output(spark, tables):
    extra_df = spark.createDataFrame(
        [(1, 0, 1, 10, 1, 9, 1, None), (2, 6, 5, 20, 5, 5, 1, None)],
        tables.results.schema,
    )
    assert_rows_equal(
        build_features(tables._replace(results=tables.results.union(extra_df))),
        build_features(tables),
    )


def test_rules_configure_window_size_min_history_and_podium_cutoff(tables):
    df = build_features(
        tables, FeatureRules(form_races=2, min_places=2, podium_places=1)
    ).filter("driver_id = 1")
    assert_rows_equal(
        df.select("race_id", "podium", "driver_form_last5"),
        [(3, 0, 1.5), (4, 1, 3.0), (5, 0, 2.5), (7, 0, 2.0), (6, 1, 3.5)],
    )


@pytest.mark.parametrize(
    "rules", [FeatureRules(), FeatureRules(form_races=3, min_places=2)]
)
def test_lookup_features_match_training_features(tables, rules):
    grids = tables.results.select(
        col("result_id").alias("start_id"), *ENTRY_COLUMNS, "grid"
    )
    lookup_df = upcoming_features(tables, grids, rules).dropna()
    assert_rows_equal(
        lookup_df, build_features(tables, rules).select(*ENTRY_COLUMNS, *FEATURES)
    )


def test_rejects_invalid_rules():
    with pytest.raises(ValueError, match="at least 1"):
        FeatureRules(form_races=0)
