"""Join the latest forecasts to final results and compare them per race or per car."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    desc,
    explode,
    expr,
    size,
    sort_array,
    when,
)

from rankcast.domain import CAR_KEY, LABEL, PODIUM_METRICS
from rankcast.features.timeline import deduplicate_results
from rankcast.functions.racing import evaluated_podium, podium_label, served_podium
from rankcast.operators.classification import (
    confusion_aggregates,
    positive_class_metrics,
)
from rankcast.operators.joins import skew_aware_join
from rankcast.operators.ranking import roc_auc_from_counts, count_labels_by_score
from rankcast.operators.versions import first_n_per_key, keep_latest_rows
from rankcast.sources.schemas import FORECASTS
from rankcast.sources.storage import materialize

_PICKS = {1: "first_pick", 2: "second_pick", 3: "third_pick"}


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Drop forecasts whose probability is null, NaN or outside [0, 1]."""
    return forecasts.filter(col("probability").between(0, 1))


def join_with_results(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Inner join each forecaster's latest valid forecast for a car to that car's result.

    An invalid revision does not supersede earlier forecasts. The output includes predictions from both
    decision rules, which differ only at 0.5.
    """
    latest_forecasts = keep_latest_rows(
        filter_valid_forecasts(forecasts), FORECASTS.key, FORECASTS.version
    )
    probability = col("probability")
    return latest_forecasts.join(deduplicate_results(results), CAR_KEY).select(
        *FORECASTS.key,
        "constructor_id",
        probability,
        podium_label().alias(LABEL),
        evaluated_podium(probability).alias("evaluated_podium"),
        served_podium(probability).alias("served_podium"),
    )


def with_season(outcomes: DataFrame, races: DataFrame) -> DataFrame:
    """Add the season column, dropping rows whose race is missing from the calendar."""
    return skew_aware_join(outcomes, races.select("race_id", "season"), ["race_id"])


def get_predicted_podiums(outcomes: DataFrame) -> DataFrame:
    """Return the top three drivers by probability for each forecaster and race.

    `hits` counts podium finishes among those three, and `podiums` counts them among all scored drivers.
    """
    group_key = ["forecaster", "race_id"]
    top_drivers = first_n_per_key(
        outcomes,
        group_key,
        [desc("probability"), "driver_id"],
        len(_PICKS),
        place="pick",
    )
    pick_columns = [
        F.max(when(col("pick") == rank, col("driver_id"))).alias(name)
        for rank, name in _PICKS.items()
    ]
    picks = top_drivers.groupBy(group_key).agg(
        *pick_columns, F.sum(LABEL).alias("hits")
    )
    return picks.join(
        outcomes.groupBy(group_key).agg(F.sum(LABEL).alias("podiums")), group_key
    )


def compare_forecasters(outcomes: DataFrame) -> DataFrame:
    """Compute each forecaster's metrics per rival, using only the cars that both have scored.

    To avoid a self-join, each forecast is tagged with its `panel`, the forecasters that scored the same car,
    and aggregated into label counts. Only those counts are then exploded across the panel's other members.
    """
    outcomes = materialize(outcomes.select(*FORECASTS.key, "probability", LABEL))
    forecasters_by_car = outcomes.groupBy(CAR_KEY).agg(
        sort_array(collect_list("forecaster")).alias("panel")
    )
    shared_outcomes = outcomes.join(
        forecasters_by_car.filter(size("panel") > 1), CAR_KEY
    )
    pair_key = ["forecaster", "rival"]
    label_counts = (
        count_labels_by_score(
            shared_outcomes, ["forecaster", "panel"], "probability", LABEL
        )
        .withColumn("rival", explode(array_remove("panel", col("forecaster"))))
        .groupBy(*pair_key, "score")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
    confusion_columns = confusion_aggregates(
        evaluated_podium(col("score")), col("positives"), col("negatives")
    )
    return roc_auc_from_counts(label_counts, pair_key, *confusion_columns).select(
        *pair_key,
        expr("positives + negatives as shared_rows"),
        *positive_class_metrics(PODIUM_METRICS),
        "auc",
    )
