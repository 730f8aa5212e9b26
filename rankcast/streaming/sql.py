"""DuckDB batch queries that give each streaming job's expected output once all input has been processed."""

from rankcast.features.sql import HISTORY_CTES, LATEST_CORRECTIONS
from rankcast.forecasts.sql import OUTCOMES_CTE, confusion_matrix_sql
from rankcast.serving.sql import DECODED_REQUESTS

DAILY_REQUEST_COUNTS = f"""
    WITH {DECODED_REQUESTS}
    SELECT received_at::DATE AS request_day, count(*) AS request_count,
           count(*) FILTER (errors = '') AS valid_requests, count(*) FILTER (body IS NULL) AS bad_payloads,
           count(body) FILTER (errors <> '') AS bad_fields, count(body) FILTER (grid IS NULL) AS bad_grids
    FROM judged GROUP BY request_day"""

CURRENT_FORM = f"""
    WITH {HISTORY_CTES},
    counted_back AS (
        SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY race_date DESC NULLS FIRST, race_id DESC) AS back
        FROM cars)
    SELECT driver_id, arg_min(race_id, back) AS last_race_id, avg(position_order) AS current_form,
           count(position_order) AS positions_used
    FROM counted_back WHERE back <= 5 GROUP BY driver_id"""

RULED_RESULTS = f"""
    SELECT race_id, driver_id, correction_id, NOT withdrawn AS present,
           if(present, constructor_id, NULL) AS constructor_id, if(present, grid, NULL) AS grid,
           if(present, position_order, NULL) AS position_order, if(present, status_id, NULL) AS status_id
    FROM {LATEST_CORRECTIONS}"""

SCOREBOARD = f"WITH {OUTCOMES_CTE} SELECT forecaster, {confusion_matrix_sql('served_podium')} FROM outcomes GROUP BY forecaster"
