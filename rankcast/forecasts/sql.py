"""DuckDB SQL reference implementations used to validate the forecast evaluation queries. Not designed to scale."""

from rankcast.features.sql import (
    DEDUPLICATED_RESULTS,
    latest_per_key_sql,
    rank_sum_auc_sql,
)

_LATEST_FORECASTS = latest_per_key_sql(
    "race_forecasts WHERE probability BETWEEN 0 AND 1",
    "forecaster, race_id, driver_id",
    "forecast_id",
)
OUTCOMES_CTE = f"""
    outcomes AS (
        SELECT forecaster, race_id, driver_id, constructor_id, probability, if(position_order <= 3, 1, 0) AS podium,
               probability > 0.5 AS evaluated_podium, probability >= 0.5 AS served_podium
        FROM {_LATEST_FORECASTS} JOIN {DEDUPLICATED_RESULTS} USING (race_id, driver_id))"""


def confusion_matrix_sql(predicted: str) -> str:
    return f"""
        count(*) FILTER ({predicted} AND podium = 1) AS true_positives,
        count(*) FILTER ({predicted} AND podium = 0) AS false_positives,
        count(*) FILTER (NOT {predicted} AND podium = 1) AS false_negatives,
        count(*) FILTER (NOT {predicted} AND podium = 0) AS true_negatives"""


def _ratio_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def _harmonic_mean_sql(first: str, second: str) -> str:
    return _ratio_sql(f"2 * {first} * {second}", f"{first} + {second}")


FORECAST_OUTCOMES = f"WITH {OUTCOMES_CTE} SELECT * FROM outcomes"

CLASS_REPORT = f"""
    WITH {OUTCOMES_CTE}
    SELECT forecaster, if(class = 1, 'podium', 'no podium') AS class_name,
           count(*) FILTER (podium = class) AS support, count(*) FILTER (said = class) AS predicted,
           {_ratio_sql("count(*) FILTER (podium = class AND said = class)", "predicted")} AS class_precision,
           {_ratio_sql("count(*) FILTER (podium = class AND said = class)", "support")} AS class_recall,
           {_harmonic_mean_sql("class_precision", "class_recall")} AS f_score
    FROM (SELECT *, evaluated_podium::INT AS said, unnest([0, 1]) AS class FROM outcomes)
    GROUP BY forecaster, class"""

REPORT_TOTALS = f"""
    WITH {OUTCOMES_CTE}, report AS ({CLASS_REPORT})
    SELECT forecaster, 'macro avg' AS total_kind, avg(class_precision) AS mean_precision,
           avg(class_recall) AS mean_recall, avg(f_score) AS mean_f_score, sum(support)::BIGINT AS support
    FROM report GROUP BY forecaster
    UNION ALL
    SELECT forecaster, 'weighted avg', weighted_avg(class_precision, support), weighted_avg(class_recall, support),
           weighted_avg(f_score, support), sum(support)::BIGINT
    FROM report GROUP BY forecaster
    UNION ALL
    SELECT forecaster, 'accuracy', avg(correct), avg(correct), avg(correct), count(*)
    FROM (SELECT forecaster, (evaluated_podium::INT = podium)::INT AS correct FROM outcomes) GROUP BY forecaster"""

ROC_AUC = f"WITH {OUTCOMES_CTE} SELECT * FROM {rank_sum_auc_sql('outcomes', 'forecaster', 'probability')}"

ROC_CURVES = f"""
    WITH {OUTCOMES_CTE}
    SELECT DISTINCT forecaster, probability AS threshold,
           (sum(podium) OVER flagged)::BIGINT AS true_positives,
           (sum(1 - podium) OVER flagged)::BIGINT AS false_positives,
           true_positives / nullif(sum(podium) OVER whole, 0) AS true_positive_rate,
           false_positives / nullif(sum(1 - podium) OVER whole, 0) AS false_positive_rate,
           true_positives / (true_positives + false_positives) AS podium_precision
    FROM outcomes WINDOW whole AS (PARTITION BY forecaster), flagged AS (whole ORDER BY probability DESC)"""

THRESHOLD_SWEEP = f"""
    WITH {OUTCOMES_CTE},
    sweep AS (
        SELECT forecaster, threshold_percent, count(*) FILTER (probability >= threshold_percent / 100) AS flagged,
               count(*) FILTER (probability >= threshold_percent / 100 AND podium = 1) AS hits,
               {_ratio_sql("hits", "flagged")} AS podium_precision, {_ratio_sql("hits", "sum(podium)")} AS podium_recall,
               {_ratio_sql("2 * hits", "flagged + sum(podium)")} AS f_score
        FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_percent FROM outcomes)
        GROUP BY forecaster, threshold_percent)
    SELECT *, row_number() OVER (PARTITION BY forecaster ORDER BY f_score DESC, threshold_percent) = 1 AS is_best
    FROM sweep"""

CALIBRATION_BINS = f"""
    WITH {OUTCOMES_CTE}
    SELECT forecaster, least(floor(probability * 10), 9)::INT AS band, count(*) AS pair_count,
           avg(probability) AS mean_probability, avg(podium) AS podium_rate,
           avg(pow(probability - podium, 2)) AS brier_score
    FROM outcomes GROUP BY forecaster, band"""

FORECASTER_COMPARISON = f"""
    WITH {OUTCOMES_CTE},
    shared AS (
        SELECT own.*, other.forecaster AS rival
        FROM outcomes own JOIN outcomes other USING (race_id, driver_id) JOIN races USING (race_id)
        WHERE own.forecaster <> other.forecaster AND season >= 2023)
    SELECT forecaster, rival, count(*) AS shared_rows,
           coalesce(avg(podium) FILTER (evaluated_podium), 0) AS podium_precision,
           coalesce(avg(evaluated_podium::INT) FILTER (podium = 1), 0) AS podium_recall,
           {_harmonic_mean_sql("podium_precision", "podium_recall")} AS podium_f_score, auc
    FROM shared JOIN {rank_sum_auc_sql("shared", "forecaster, rival", "probability")} USING (forecaster, rival)
    GROUP BY forecaster, rival, auc"""

PREDICTED_PODIUMS = f"""
    WITH {OUTCOMES_CTE},
    sheets AS (
        SELECT forecaster, race_id, list(driver_id ORDER BY probability DESC, driver_id) AS drivers,
               list(podium ORDER BY probability DESC, driver_id) AS labels
        FROM outcomes GROUP BY ALL)
    SELECT forecaster, race_id, drivers[1] AS first_pick, drivers[2] AS second_pick, drivers[3] AS third_pick,
           list_sum(labels[1:3])::BIGINT AS hits, list_sum(labels)::BIGINT AS podiums
    FROM sheets"""

ERRORS_BY_CONSTRUCTOR = f"""
    WITH {OUTCOMES_CTE}
    SELECT forecaster, constructor_id, {confusion_matrix_sql("evaluated_podium")}, sum(probability) AS expected_podiums, auc
    FROM outcomes JOIN {rank_sum_auc_sql("outcomes", "forecaster, constructor_id", "probability")}
         USING (forecaster, constructor_id)
    GROUP BY forecaster, constructor_id, auc"""
