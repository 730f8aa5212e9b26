"""Scoring for rows that already have the seven feature columns: form entries and cars in upcoming races."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, when

from rankcast.domain import CAR_KEY, HISTORY_FEATURES, MAX_GRID, MIN_GRID
from rankcast.functions.racing import is_scorable
from rankcast.functions.responses import answer, message
from rankcast.models.classifiers import PodiumModel
from rankcast.operators.partitions import repartition_by_keys
from rankcast.operators.slices import Slices
from rankcast.sources.storage import materialize


def _score_valid_rows(df: DataFrame, model: PodiumModel) -> DataFrame:
    scored = model.score(df.withColumn("scored", is_scorable()))
    return scored.withColumn("probability", when(col("scored"), col("probability")))


def score_form_entries(entries: DataFrame, model: PodiumModel) -> DataFrame:
    """Return each entry's podium probability and message, or nulls if a feature is missing or out of range."""
    scored = _score_valid_rows(entries, model)
    return scored.select(
        "entry_id", "scored", "probability", message(col("probability"))
    )


def forecast_races(cars: DataFrame, model: PodiumModel) -> DataFrame:
    """Return each car's podium probability, prediction and rank by probability among its race's scored cars."""
    probability = col("probability")
    # Sort unscored cars last so they don't affect the ranks of scored cars.
    sort_key = coalesce(-probability, lit(1.0)).alias("sort_key")
    scored = materialize(
        _score_valid_rows(cars, model).select(*CAR_KEY, "scored", probability, sort_key)
    )
    ranked = Slices.plan(scored, ["race_id"], ["sort_key", "driver_id"]).running_sums(
        scored, {"place": lit(1)}
    )
    race_rank = when(col("scored"), col("place").cast("int")).alias("race_rank")
    return ranked.select(*CAR_KEY, "scored", *answer(probability), race_rank)


def sweep_grid_positions(cars: DataFrame, *models: PodiumModel) -> DataFrame:
    """Score cars that have complete history features at every supported grid position, with each model."""
    trials = repartition_by_keys(cars.dropna(subset=HISTORY_FEATURES), *CAR_KEY)
    trials = trials.withColumn("grid", explode(sequence(lit(MIN_GRID), lit(MAX_GRID))))
    output_columns = [f"{model.kind}_probability" for model in models]
    for model, output_column in zip(models, output_columns):
        trials = model.score(trials, output_column)
    return trials.select(*CAR_KEY, col("grid").alias("trial_grid"), *output_columns)
