"""Resumable pipeline that forecasts podium probabilities for upcoming races from raw history."""

from pyspark.sql import DataFrame

from rankcast.domain import DEFAULT_RULES, FIRST_TEST_SEASON, FeatureRules
from rankcast.features.lookup import upcoming_features
from rankcast.models.bundle import completion_glob, load_bundle, save_bundle
from rankcast.models.classifiers import DEFAULT_FOREST, ForestModel, ForestSettings
from rankcast.models.preparation import TrainingSet, training_rows
from rankcast.plans.features import read_feature_file, write_feature_file
from rankcast.plans.stages import Stage, fingerprint_inputs, run_stages
from rankcast.serving.scoring import forecast_races
from rankcast.session import run_concurrently
from rankcast.sources.schemas import FEATURE_TABLE
from rankcast.sources.storage import store
from rankcast.sources.tables import RaceTables


def forecast_weekend(
    tables: RaceTables,
    starting_grids: DataFrame,
    output: str,
    rules: FeatureRules = DEFAULT_RULES,
    first_test_season: int = FIRST_TEST_SEASON,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Write the feature table, the model bundle and `<output>/forecasts`, and return the forecasts.

    An interrupted job resumes after the last completed stage. If an input or a setting has changed,
    all stages are rerun.
    """
    spark = starting_grids.sparkSession
    forecasts_path = f"{output}/forecasts"

    def build() -> None:
        write_feature_file(tables, output, rules, "parquet")

    def train() -> None:
        train_df = training_rows(
            read_feature_file(spark, output, "parquet"), first_test_season
        )
        save_bundle(spark, ForestModel.fit(TrainingSet.of(train_df), forest), output)

    def forecast() -> None:
        features, model = run_concurrently(
            spark,
            [
                lambda: upcoming_features(tables, starting_grids, rules),
                lambda: load_bundle(spark, output),
            ],
        )
        store(forecast_races(features, model), forecasts_path)

    stages = [
        Stage(build, FEATURE_TABLE.path(output)),
        Stage(train, completion_glob(output)),
        Stage(forecast, forecasts_path),
    ]
    fingerprint = fingerprint_inputs(
        [*tables, starting_grids], rules, first_test_season, forest
    )
    run_stages(spark, stages, f"{output}/basis", fingerprint)
    return spark.read.parquet(forecasts_path)
