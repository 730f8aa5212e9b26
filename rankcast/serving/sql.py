"""DuckDB reference SQL for cross-checking request validation and feature drift."""

from rankcast.domain import FEATURES, HISTORY_FEATURES
from rankcast.features.sql import HISTORY_CTES, unpivot_features_sql


def _validated_number_sql(name: str) -> str:
    text = f"json_extract_string(body, '$.{name}')"
    value = f"try_cast({text} AS DOUBLE)"
    is_valid = rf"regexp_full_match({text}, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AND isfinite({value})"
    if name == "grid":
        is_valid += f" AND {value} BETWEEN 1 AND 24 AND {value} = floor({value})"
    return f"if({is_valid}, {value}, NULL) AS {name}"


# DuckDB's JSON parser accepts NaN, infinities and trailing commas, so check for them outside string literals.
DECODED_REQUESTS = rf"""
    bodies AS (
        SELECT DISTINCT request_id, received_at,
               if(json_valid(payload) AND regexp_matches(payload, '^\s*\{{')
                  AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[]}}]'),
                  payload, NULL) AS body
        FROM score_requests),
    numbers AS (SELECT request_id, received_at, body, {", ".join(map(_validated_number_sql, FEATURES))} FROM bodies),
    judged AS (
        SELECT *, if(body IS NULL, 'payload',
                     concat_ws(',', {", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in FEATURES)})) AS errors
        FROM numbers)"""

VALIDATED_REQUESTS = f"""
    WITH {DECODED_REQUESTS}
    SELECT request_id, errors = '' AS valid, errors, if(valid, grid, NULL)::INT AS grid,
           {", ".join(f"if(valid, {name}, NULL) AS {name}" for name in HISTORY_FEATURES)}
    FROM judged"""

REQUEST_DRIFT = f"""
    WITH {HISTORY_CTES}, {DECODED_REQUESTS},
    trained AS (
        SELECT feature, avg(value) AS train_mean, stddev_pop(value) AS train_deviation,
               min(value) AS lowest, max(value) AS highest
        FROM {unpivot_features_sql("features", "season")} WHERE season < 2023 GROUP BY feature)
    SELECT date_trunc('month', received_at)::DATE AS month_start, feature, count(*) AS request_count,
           avg(value) AS request_mean, train_mean, train_deviation,
           count(*) FILTER (value < lowest) AS below_range, count(*) FILTER (value > highest) AS above_range
    FROM {unpivot_features_sql("judged", "received_at, errors")} LEFT JOIN trained USING (feature)
    WHERE errors = '' GROUP BY ALL"""
