"""Format podium probabilities for API responses and the web form. A null probability gives null output."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, struct, to_json, when

from rankcast.functions.racing import served_podium

# User-facing text and precision.
PODIUM_TEXT = "🏆 Podium"
NO_PODIUM_TEXT = "No podium"
MESSAGE_FORMAT = "%s — probability: %.1f%%"
RESPONSE_DECIMALS = 4


def answer(probability: Column) -> list[Column]:
    """Return the rounded probability and the prediction, which uses the unrounded probability."""
    return [
        F.round(probability, RESPONSE_DECIMALS).alias("podium_probability"),
        served_podium(probability).alias("predicted_podium"),
    ]


def response(probability: Column) -> Column:
    """Serialize the probability and prediction as a JSON object."""
    return when(probability.isNotNull(), to_json(struct(*answer(probability)))).alias(
        "response"
    )


def message(probability: Column) -> Column:
    """Format the message shown on the web form."""
    outcome = when(served_podium(probability), PODIUM_TEXT).otherwise(NO_PODIUM_TEXT)
    text = format_string(MESSAGE_FORMAT, outcome, F.abs(probability) * 100)
    return when(probability.isNotNull(), text).alias("message")
