"""Named model queries. Each takes a Spark session and the folder containing the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rankcast.domain import CAR_KEY, FEATURES, FIRST_TEST_SEASON, LABEL
from rankcast.features.table import build_features
from rankcast.functions.racing import train_test_split_label
from rankcast.models.bundle import compare_scores, load_bundle, save_bundle
from rankcast.models.classifiers import ForestModel, LogisticModel
from rankcast.models.preparation import (
    Scaling,
    TrainingSet,
    compute_class_weights,
    describe_split,
    training_rows,
    write_train_test_split,
)
from rankcast.plans.features import write_feature_file
from rankcast.sources.storage import materialize, create_scratch_folder
from rankcast.sources.tables import RaceTables


def _materialize_features(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(build_features(RaceTables.read(spark, folder)))


def _train_test_split(
    spark: SparkSession, folder: str
) -> tuple[TrainingSet, DataFrame]:
    features_df = _materialize_features(spark, folder)
    return TrainingSet.of(training_rows(features_df)), features_df.filter(
        col("season") >= FIRST_TEST_SEASON
    )


def season_split(spark: SparkSession, folder: str) -> DataFrame:
    """Write the train/test split and return the size of each set."""
    return describe_split(
        write_train_test_split(
            build_features(RaceTables.read(spark, folder)), create_scratch_folder(spark)
        )
    )


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class weights that balance podium and non-podium rows in the training set."""
    return compute_class_weights(
        training_rows(build_features(RaceTables.read(spark, folder)))
    )


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Save the training set's means and standard deviations, and standardise all feature rows with them."""
    features_df = _materialize_features(spark, folder)
    scaling = Scaling.fit(training_rows(features_df))
    scaling.save(spark, f"{create_scratch_folder(spark)}/scaling")
    split_label = train_test_split_label(FIRST_TEST_SEASON).alias("side")
    return scaling.apply(features_df).select(*CAR_KEY, split_label, LABEL, *FEATURES)


def model_bundle_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload a model bundle, then return its scaling statistics and the number of changed predictions."""
    training, holdout_df = _train_test_split(spark, folder)
    forest = ForestModel.fit(training)
    output_dir = create_scratch_folder(spark)
    save_bundle(spark, forest, output_dir)
    loaded_model = load_bundle(spark, output_dir)
    counts = compare_scores(forest, loaded_model, holdout_df).first().asDict()
    count_cols = {name: lit(count).cast("bigint") for name, count in counts.items()}
    return loaded_model.scaling.to_table(spark).withColumns(count_cols)
