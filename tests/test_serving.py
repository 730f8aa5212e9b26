"""Validating requests and answering them. All payloads are made up, many of them broken on purpose."""

import json
import logging
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rankcast.domain import CAR_KEY, FEATURES
from rankcast.features.sql import UPCOMING_FEATURES
from rankcast.functions.responses import answer, message, response
from rankcast.models.bundle import load_bundle
from rankcast.operators.slices import SLICE_ROWS_SETTING
from rankcast.plans import stages, weekend
from rankcast.plans.scoring import score_form_log, score_request_log
from rankcast.serving import queries
from rankcast.serving.requests import decode_requests
from rankcast.serving.scoring import forecast_races
from rankcast.serving.sql import VALIDATED_REQUESTS
from rankcast.sources.schemas import FORM_ENTRIES, REQUESTS, STARTING_GRIDS
from rankcast.sources.tables import RaceTables, read_table, create_small_dataframe
from tests.support import SMALL_FOREST, query_duckdb, assert_rows_equal, settings

DEFAULT_FEATURE_VALUES = dict(
    zip(FEATURES, ["1", "5.0", "5.0", "100", "3", "150", "2"])
)
POINTS_FEATURE = "driver_points_std"
OVERSIZED_FIELDS = [
    f', "note": {"7" * 1200}',
    f', "note": {"[" * 1200}{"]" * 1200}',
    f', "{"k" * 60_000}": 1',
]


def build_payload(extra="", **changes):
    return (
        "{"
        + ", ".join(
            f'"{key}": {text}'
            for key, text in (DEFAULT_FEATURE_VALUES | changes).items()
            if text
        )
        + extra
        + "}"
    )


PAYLOADS_BY_ERRORS = {
    "": [
        build_payload(),
        f" \n{build_payload()}\t",
        *(build_payload(grid=text) for text in ["24", "3.0", '"3"', "1e1", '"2.0e0"']),
        *(
            build_payload(driver_points_std=text)
            for text in ["-0.5", "1e308", "1e-999", "1" + "0" * 30, '"-1E+2"']
        ),
        build_payload(', "grid": 2', grid="0"),
        *(build_payload(extra) for extra in OVERSIZED_FIELDS),
        build_payload(grid="3." + "0" * 1200),
        build_payload(
            ', "note": {"grid": 0, "list": [1, {"a": null}]}, "_malformed": "x", "": "NaN"'
        ),
        build_payload(r', "grid": 2', grid=None),
    ],
    "grid": [
        *(
            build_payload(grid=text)
            for text in [
                "0",
                "25",
                "3.5",
                "-1",
                "1e30",
                "null",
                "true",
                "[1]",
                '{"a": 1}',
                None,
            ]
        ),
        *(
            build_payload(grid=f'"{text}"')
            for text in ["", " 3", "3 ", "+3", "03", "3.", "3d", "0x3", r"3\n", "٣"]
        ),
        build_payload(', "grid": null'),
        *(
            build_payload(OVERSIZED_FIELDS[0], grid=text)
            for text in ["9" * 1200, "true", "[1]", r'"\ud800"', None]
        ),
        build_payload(', "Grid": 1, "grid ": 1', grid=None),
    ],
    POINTS_FEATURE: [
        build_payload(driver_points_std=text)
        for text in ["1e999", "1" + "0" * 400, '"NaN"', '"Infinity"', '"-1e999"']
    ],
    f"grid,{POINTS_FEATURE}": [build_payload(grid="0", driver_points_std=None)],
    ",".join(FEATURES): ["{}"],
    "payload": [
        *[
            None,
            "",
            " ",
            "null",
            "7",
            "[]",
            json.dumps(build_payload()),
            build_payload()[:-1],
            build_payload().replace('"', "'"),
            build_payload(","),
        ],
        *(
            build_payload(grid=text)
            for text in ["NaN", "-Infinity", "01", "+1", ".5", "1."]
        ),
        *(
            build_payload(f', "note": {text}')
            for text in ["NaN", "'a'", '"a\tb"', r'"\x"', "[1,]", "/* no */ 1"]
        ),
        *(
            build_payload() + tail
            for tail in [
                build_payload(),
                f",{build_payload()}",
                "x",
                "}",
                "]",
                ",",
                "] [",
            ]
        ),
        f"[{build_payload()}]",
        *(
            build_payload(extra + tail)
            for extra in OVERSIZED_FIELDS
            for tail in [",", ', "x": NaN', ', "x": "\t"', "} {"]
        ),
        *["[" * 1200 + "]" * 1200, "7" * 1200, "[" * 200_000],
        f"\N{BYTE ORDER MARK}{build_payload()}",
    ],
}


def test_each_payload_gets_its_list_of_errors(spark):
    cases = [
        (errors, payload)
        for errors, payloads in PAYLOADS_BY_ERRORS.items()
        for payload in payloads
    ]
    requests = create_small_dataframe(
        spark, cases, "expected string, payload string"
    ).withColumn("sent", col("payload"))
    rows = decode_requests(requests).collect()
    assert [(row.sent, row.errors) for row in rows if row.errors != row.expected] == []
    assert all(
        (row[name] is not None) == row.valid == (row.errors == "")
        for row in rows
        for name in FEATURES
    )


@pytest.mark.parametrize(
    ("chance", "rounded", "decision", "text"),
    [
        (0.07, 0.07, False, "No podium — probability: 7.0%"),
        (0.49996, 0.5, False, "No podium — probability: 50.0%"),
        (0.5, 0.5, True, "🏆 Podium — probability: 50.0%"),
        (0.00012, 0.0001, False, "No podium — probability: 0.0%"),
        (1.0, 1.0, True, "🏆 Podium — probability: 100.0%"),
    ],
)
def test_the_decision_is_made_before_rounding(spark, chance, rounded, decision, text):
    row = (
        spark.range(1)
        .select(*answer(lit(chance)), message(lit(chance)), response(lit(chance)))
        .first()
    )
    assert row[:3] == (rounded, decision, text)
    assert json.loads(row.response) == {
        "podium_probability": rounded,
        "predicted_podium": decision,
    }


def test_every_usable_forecast_is_formatted_once(spark, messy_folder):
    usable = "SELECT DISTINCT forecast_id, probability FROM race_forecasts WHERE probability BETWEEN 0 AND 1"
    stated = zip(*query_duckdb(messy_folder, usable).to_pydict().values())
    rows = queries.format_responses(spark, messy_folder).drop("response", "message")
    assert_rows_equal(
        rows,
        [(forecast, round(chance, 4), chance >= 0.5) for forecast, chance in stated],
    )


def test_a_log_is_answered_by_value_and_its_rejects_are_kept(
    spark, forest, model_folder, tmp_path
):
    reordered = json.dumps(dict(reversed(DEFAULT_FEATURE_VALUES.items())), indent=2)
    log = [
        (1, build_payload()),
        (1, build_payload()),
        (2, reordered),
        (3, build_payload(grid="0")),
        (4, None),
        (4, None),
    ]
    requests = create_small_dataframe(
        spark,
        [(number, datetime(2024, 3, 1), text) for number, text in log],
        REQUESTS.ddl,
    )
    chance = forest.score(
        spark.range(1).selectExpr(
            *(f"{text} as {key}" for key, text in DEFAULT_FEATURE_VALUES.items())
        )
    ).first()[-1]
    given = (True, round(chance, 4), chance >= 0.5)
    assert_rows_equal(
        score_request_log(requests, model_folder, str(tmp_path)).drop("response"),
        [(1, *given), (2, *given), (3, False, None, None), (4, False, None, None)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rejected"),
        [(3, "grid", build_payload(grid="0")), (4, "payload", None)],
    )


def test_the_weekend_forecast_agrees_with_the_baseline(
    spark, small_folder, exact_baseline
):
    cars = query_duckdb(small_folder, UPCOMING_FEATURES).to_pandas()
    rows = cars.merge(
        queries.race_weekend_forecast(spark, small_folder).toPandas(), validate="1:1"
    )
    scored = rows[rows.scored]
    assert len(rows) == len(cars)
    assert (
        np.corrcoef(scored.podium_probability, exact_baseline.chances(scored))[0, 1]
        >= 0.6
    )


def test_only_complete_finite_form_entries_get_a_message(
    spark, messy_folder, model_folder, tmp_path
):
    entries = read_table(spark, messy_folder, FORM_ENTRIES)
    rows = entries.toPandas().merge(
        score_form_log(entries, model_folder, str(tmp_path)).toPandas(), validate="1:1"
    )
    fit = list(np.isfinite(rows[FEATURES]).all(axis=1) & rows.grid.between(1, 24))
    assert len(rows) == entries.count()
    assert (
        list(rows.scored)
        == list(rows.probability.notna())
        == list(rows.message.notna())
        == fit
    )
    assert all(
        row.message.endswith(f": {row.probability:.1%}")
        for row in rows[rows.scored].itertuples()
    )


def test_scored_cars_are_ranked_within_their_race(spark, messy_folder, forest):
    cars = spark.createDataFrame(query_duckdb(messy_folder, UPCOMING_FEATURES))
    chances = forest.score(cars.dropna().where("grid between 1 and 24")).toPandas()
    ranked = chances.sort_values(
        ["probability", "driver_id"], ascending=[False, True]
    ).set_index(CAR_KEY)
    ranks = (ranked.groupby("race_id").cumcount() + 1).to_dict()
    with settings(spark, {SLICE_ROWS_SETTING: "3"}):
        forecasts = forecast_races(cars, forest).select(*CAR_KEY, "scored", "race_rank")
    assert_rows_equal(
        forecasts,
        [
            (*car, car in ranks, ranks.get(car))
            for car in cars.select(CAR_KEY).collect()
        ],
    )


def test_a_weekend_run_resumes_only_while_its_inputs_stay_the_same(
    spark, small_folder, tmp_path, monkeypatch, caplog
):
    tables = RaceTables.read(spark, small_folder)
    grids = read_table(spark, small_folder, STARTING_GRIDS)
    caplog.set_level(logging.INFO, stages.__name__)

    def run(entered):
        caplog.clear()
        forecasts = weekend.forecast_weekend(
            tables, entered, str(tmp_path), forest=SMALL_FOREST
        )
        return forecasts, [
            record.args[0]
            for record in caplog.records
            if record.name == stages.__name__
        ]

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(weekend, "upcoming_features", stop)
        run(grids)
    forecasts, skipped = run(grids)
    assert skipped == ["build", "train"]
    cars = spark.createDataFrame(query_duckdb(small_folder, UPCOMING_FEATURES))
    assert_rows_equal(
        forecasts, forecast_races(cars, load_bundle(spark, str(tmp_path)))
    )

    forecasts, skipped = run(grids.withColumn("grid", lit(0)))
    assert skipped == []
    assert forecasts.where("scored").isEmpty()
