"""Named forecast evaluation queries. Each takes a SparkSession and the folder containing the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rankcast.domain import CLASS_NAMES, FIRST_TEST_SEASON, LABEL, SEED
from rankcast.forecasts.outcomes import (
    compare_forecasters,
    join_with_results,
    get_predicted_podiums,
    with_season,
)
from rankcast.operators import calibration, classification, ranking
from rankcast.sources.schemas import FORECASTS, RACES, RESULTS
from rankcast.sources.tables import read_table

# Bootstrap standard errors are unreliable with fewer races than this.
MIN_BOOTSTRAP_RACES = 20

_FORECASTER = ["forecaster"]
_CLASS_SIZES = ["positives as podiums", "negatives as non_podiums"]


def _outcomes_with_season(spark: SparkSession, folder: str) -> DataFrame:
    return with_season(
        forecast_outcomes(spark, folder), read_table(spark, folder, RACES)
    )


def forecast_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each forecaster's latest valid probability per car, with the actual outcome."""
    return join_with_results(
        read_table(spark, folder, FORECASTS), read_table(spark, folder, RESULTS)
    )


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class precision, recall, F-score and support for each forecaster."""
    confusion_matrix = classification.compute_confusion_matrix(
        forecast_outcomes(spark, folder), _FORECASTER, "evaluated_podium", LABEL
    )
    return classification.classification_report(
        confusion_matrix, _FORECASTER, CLASS_NAMES
    )


def report_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each forecaster's accuracy and the macro and support-weighted averages of the per-class metrics."""
    return classification.summarize_report(class_report(spark, folder), _FORECASTER)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each forecaster's exact ROC AUC."""
    auc_df = ranking.roc_auc(
        forecast_outcomes(spark, folder), _FORECASTER, "probability", LABEL
    )
    return auc_df.selectExpr("forecaster", *_CLASS_SIZES, "auc")


def roc_auc_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a low-cost estimate of ROC AUC per forecaster and season, with an error of at most 0.004."""
    group_key = ["forecaster", "season"]
    auc_df = ranking.approximate_auc(
        _outcomes_with_season(spark, folder), group_key, "probability", LABEL
    )
    return auc_df.selectExpr(*group_key, *_CLASS_SIZES, "auc as auc_estimate")


def auc_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each forecaster's ROC AUC, with a standard error from a cluster bootstrap over races."""
    auc_df = ranking.bootstrap_auc(
        forecast_outcomes(spark, folder),
        _FORECASTER,
        "race_id",
        "probability",
        LABEL,
        SEED,
    )
    std_error = when(col("clusters") >= MIN_BOOTSTRAP_RACES, col("standard_error"))
    return auc_df.select(
        "forecaster",
        col("clusters").alias("race_count"),
        "auc",
        std_error.alias("standard_error"),
    )


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute every point on each forecaster's ROC and precision-recall curves."""
    curve = ranking.roc_curve(
        forecast_outcomes(spark, folder), _FORECASTER, "probability", LABEL
    )
    return curve.withColumnRenamed("precision", "podium_precision")


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each forecaster's precision, recall and F-score per decision threshold, and flag the best threshold."""
    metric_names = ["podium_precision", "podium_recall", "f_score"]
    return calibration.threshold_sweep(
        forecast_outcomes(spark, folder),
        _FORECASTER,
        "probability",
        LABEL,
        metric_names,
    )


def calibration_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted probabilities with observed podium rates in ten bins per forecaster."""
    bins = calibration.reliability_bands(
        forecast_outcomes(spark, folder), _FORECASTER, "probability", LABEL
    )
    return bins.withColumnsRenamed(
        {"row_count": "pair_count", "observed_rate": "podium_rate"}
    )


def forecast_recalibration(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an isotonic calibration of each forecaster's probabilities on the training seasons."""
    train_outcomes = _outcomes_with_season(spark, folder).filter(
        col("season") < FIRST_TEST_SEASON
    )
    mapping = calibration.isotonic_fit(
        train_outcomes, _FORECASTER, "probability", LABEL
    )
    return mapping.withColumnsRenamed(
        {"row_count": "pair_count", "fitted": "calibrated"}
    )


def forecaster_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare forecasters pairwise on the cars that both scored in the holdout seasons."""
    return compare_forecasters(
        _outcomes_with_season(spark, folder).filter(col("season") >= FIRST_TEST_SEASON)
    )


def top_three_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each forecaster's predicted podium per race, with the number of correct picks."""
    return get_predicted_podiums(forecast_outcomes(spark, folder))
