"""Named scoring queries. Each takes a session and the folder that holds the input tables.

Queries that need a model train and save their own first, so each can run independently.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from rankcast.domain import FEATURES
from rankcast.features.lookup import upcoming_features
from rankcast.features.table import build_features
from rankcast.forecasts.outcomes import filter_valid_forecasts
from rankcast.functions.responses import answer, message, response
from rankcast.models.bundle import load_bundle, save_bundle
from rankcast.models.classifiers import ForestModel, LogisticModel
from rankcast.models.preparation import training_rows
from rankcast.operators.profiles import range_drift
from rankcast.plans.scoring import score_form_log, score_request_log, screen_requests
from rankcast.plans.weekend import forecast_weekend
from rankcast.serving.requests import decode_and_deduplicate
from rankcast.serving.scoring import sweep_grid_positions
from rankcast.session import run_concurrently
from rankcast.sources.schemas import FORECASTS, FORM_ENTRIES, REQUESTS, STARTING_GRIDS
from rankcast.sources.storage import materialize, create_scratch_folder
from rankcast.sources.tables import RaceTables, read_table


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each JSON request's seven typed features or its invalid fields. Rejects are also written separately."""
    decoded = screen_requests(
        read_table(spark, folder, REQUESTS), create_scratch_folder(spark)
    )
    return decoded.select("request_id", "valid", "errors", *FEATURES)


def format_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Format each published probability as the service's JSON response and the web form's message."""
    forecasts = (
        filter_valid_forecasts(read_table(spark, folder, FORECASTS))
        .select("forecast_id", "probability")
        .distinct()
    )
    probability = col("probability")
    return forecasts.select(
        "forecast_id", *answer(probability), response(probability), message(probability)
    )


def race_weekend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast podium probabilities and ranks from raw history for every car entered in the upcoming races."""
    grids = read_table(spark, folder, STARTING_GRIDS)
    return forecast_weekend(
        RaceTables.read(spark, folder), grids, create_scratch_folder(spark)
    )


def request_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure monthly feature drift between valid requests and the training data."""
    requests = materialize(
        decode_and_deduplicate(read_table(spark, folder, REQUESTS)).drop("payload")
    ).filter("valid")
    monthly_df = requests.withColumn(
        "month_start", trunc(col("received_at").cast("date"), "month")
    )
    train_df = training_rows(build_features(RaceTables.read(spark, folder)))
    return range_drift(
        monthly_df, "month_start", train_df, FEATURES
    ).withColumnsRenamed(
        {
            "row_count": "request_count",
            "mean": "request_mean",
            "baseline_mean": "train_mean",
            "baseline_deviation": "train_deviation",
        }
    )
