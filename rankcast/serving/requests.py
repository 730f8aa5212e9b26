"""Decoding and scoring of JSON requests. Both are row-wise transformations, so they also work on streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count_if,
    isnotnull,
    lit,
    nvl2,
    rint,
    split,
    when,
)

from rankcast.domain import FEATURES
from rankcast.functions.json_text import (
    parse_finite_number,
    is_single_object,
    parse_object_fields,
    parse_oversized_object_fields,
)
from rankcast.functions.racing import is_servable_grid
from rankcast.functions.responses import answer, response
from rankcast.models.classifiers import PodiumModel

BAD_PAYLOAD_ERROR = "payload"
HEALTH_COUNTS = [
    "request_count",
    "valid_requests",
    "bad_payloads",
    "bad_fields",
    "bad_grids",
]
RESPONSE_DDL = "request_id bigint, valid boolean, podium_probability double, predicted_podium boolean, response string"
REJECTED_DDL = "request_id bigint, errors string, payload string"


def decode_requests(requests: DataFrame) -> DataFrame:
    """Add `valid`, `errors` and the seven typed features. The payload is kept only if it is invalid.

    `errors` is 'payload' for anything but a single strict JSON object, otherwise a comma-separated list
    of invalid keys. Each value must be a finite number or a string containing one; grid must also be an
    integer starting position. All features are null for an invalid request.
    """
    payload = col("payload")
    fields = col("_fields")
    is_object = col("_is_object")
    oversized = col("_oversized")
    raw_values = {
        name: nvl2(oversized, oversized[index], fields[name])
        for index, name in enumerate(FEATURES)
    }
    parsed = (
        requests.withColumn("_fields", parse_object_fields(payload, FEATURES))
        .withColumn("_is_object", is_single_object(payload, fields))
        .withColumn(
            "_oversized",
            parse_oversized_object_fields(when(~is_object, payload), FEATURES),
        )
        .withColumns(
            {
                name: parse_finite_number(raw_value)
                for name, raw_value in raw_values.items()
            }
        )
    )
    grid = col("grid")
    checks = {name: isnotnull(name) for name in FEATURES} | {
        "grid": is_servable_grid(grid) & (grid == rint(grid))
    }
    invalid_fields = concat_ws(
        ",", *(when(~check, name) for name, check in checks.items())
    )
    validated = parsed.withColumn(
        "errors",
        when(is_object | oversized.isNotNull(), invalid_fields).otherwise(
            BAD_PAYLOAD_ERROR
        ),
    )

    is_valid = col("errors") == ""
    features = {name: when(is_valid, col(name)) for name in FEATURES} | {
        "grid": when(is_valid, grid.cast("int"))
    }
    decoded = validated.withColumns(
        features | {"valid": is_valid, "payload": when(~is_valid, payload)}
    )
    return decoded.select(*requests.columns, "valid", "errors", *FEATURES)


def decode_and_deduplicate(requests: DataFrame) -> DataFrame:
    """Decode a request log with at-least-once delivery, returning one row per request.

    Duplicates are dropped after decoding, so only the payloads of invalid requests are shuffled.
    """
    return decode_requests(requests).distinct()


def rejected_requests(decoded: DataFrame) -> DataFrame:
    return decoded.filter(~col("valid")).select("request_id", "errors", "payload")


def build_responses(decoded: DataFrame, model: PodiumModel) -> DataFrame:
    """Return one response row per decoded request. Invalid requests have null predictions."""
    probability = col("probability")
    return model.score(decoded).select(
        "request_id", "valid", *answer(probability), response(probability)
    )


def health_aggregates() -> list[Column]:
    """Return the `HEALTH_COUNTS` aggregates over the `errors` column of decoded requests."""
    errors = col("errors")
    has_bad_grid = array_contains(split(errors, ","), "grid")
    conditions = [
        lit(True),
        errors == "",
        errors == BAD_PAYLOAD_ERROR,
        ~errors.isin("", BAD_PAYLOAD_ERROR),
        has_bad_grid,
    ]
    return [
        count_if(condition).alias(name)
        for name, condition in zip(HEALTH_COUNTS, conditions, strict=True)
    ]
