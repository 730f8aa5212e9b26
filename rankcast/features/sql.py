"""DuckDB SQL reference implementations used to validate the feature queries. Not designed to scale.

Each input table is exposed as a view of the same name. The helper functions build CTE lists and subqueries.
"""

from itertools import combinations

from rankcast.domain import FEATURES, LABEL
from rankcast.sources.schemas import FEATURE_TABLE

FEATURE_LIST = ", ".join(FEATURES)
_CHRONOLOGICAL_ORDER = "race_date NULLS LAST, race_id"


def latest_per_key_sql(source: str, key: str, order_by: str) -> str:
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by} DESC) = 1)"


DEDUPLICATED_RESULTS = latest_per_key_sql(
    "race_results", "race_id, driver_id", "result_id"
)
LATEST_CORRECTIONS = latest_per_key_sql(
    "result_corrections", "race_id, driver_id", "issued_at DESC, correction_id"
)
CORRECTED_RESULTS = f"""
    WITH result AS {DEDUPLICATED_RESULTS}, ruling AS {LATEST_CORRECTIONS}
    SELECT race_id, driver_id, constructor_id, grid, position_order, status_id, 'kept' AS origin
    FROM result ANTI JOIN ruling USING (race_id, driver_id)
    UNION ALL
    SELECT race_id, driver_id, ruling.constructor_id, ruling.grid, ruling.position_order, ruling.status_id,
           if(result_id IS NULL, 'inserted', 'updated')
    FROM ruling LEFT JOIN result USING (race_id, driver_id) WHERE NOT withdrawn"""


def build_history_ctes(
    calendar: str = "races",
    results: str = DEDUPLICATED_RESULTS,
    driver_standings: str = latest_per_key_sql(
        "driver_standings", "race_id, driver_id", "standing_id"
    ),
    constructor_standings: str = latest_per_key_sql(
        "constructor_standings", "race_id, constructor_id", "standing_id"
    ),
) -> str:
    """Build the CTEs up to and including `features`. Inputs must have one row per key."""
    standing_columns = "if(isfinite(points), points, NULL) AS points, standing_position"
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
    return f"""
    cars AS (
        SELECT r.*, season, round_no, race_date, if(position_order <= 3, 1, 0) AS podium
        FROM {results} r LEFT JOIN {calendar} c USING (race_id)),
    driver_after AS (SELECT race_id, driver_id, {standing_columns} FROM {driver_standings}),
    team_after AS (SELECT race_id, constructor_id, {standing_columns} FROM {constructor_standings}),
    driver_before AS (
        SELECT cars.*, avg(position_order) OVER recent AS driver_form_last5,
               count(position_order) OVER recent AS positions_used, lag(race_id) OVER career AS previous_race_id,
               lag(points) OVER career AS driver_points_std,
               lag(standing_position::DOUBLE) OVER career AS driver_std_position
        FROM cars LEFT JOIN driver_after USING (race_id, driver_id)
        WINDOW career AS (PARTITION BY driver_id ORDER BY {_CHRONOLOGICAL_ORDER}),
               recent AS (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
    team_races AS (
        SELECT race_id, constructor_id, race_date, count(*) AS cars, sum(position_order) AS place_sum,
               count(position_order) AS place_count
        FROM cars GROUP BY ALL),
    team_before AS (
        SELECT race_id, constructor_id, cars,
               sum(place_sum) OVER recent / sum(place_count) OVER recent AS constructor_form_last5,
               coalesce(sum(place_count) OVER recent, 0)::BIGINT AS positions_used,
               lag(race_id) OVER career AS previous_race_id, lag(points) OVER career AS constructor_points_std,
               lag(standing_position::DOUBLE) OVER career AS constructor_std_position
        FROM team_races LEFT JOIN team_after USING (race_id, constructor_id)
        WINDOW career AS (PARTITION BY constructor_id ORDER BY {_CHRONOLOGICAL_ORDER}),
               recent AS (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
    candidates AS (
        SELECT driver_before.*, constructor_form_last5, constructor_points_std, constructor_std_position
        FROM driver_before JOIN team_before USING (race_id, constructor_id)),
    features AS (SELECT {", ".join(FEATURE_TABLE.columns)} FROM candidates WHERE season >= 2018 AND {is_complete})"""


def rank_sum_auc_sql(source: str, keys: str, score: str) -> str:
    """Build a subquery for class counts and ROC AUC per group, using the Mann-Whitney formula over mid-ranks."""
    return f"""(
        SELECT {keys}, sum(podium)::BIGINT AS podiums, sum(1 - podium)::BIGINT AS non_podiums,
               (sum(mid_rank * podium) - podiums * (podiums + 1) / 2) / nullif(podiums * non_podiums, 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY {score})
                        + (count(*) OVER (PARTITION BY {keys}, {score}) - 1) / 2 AS mid_rank FROM {source})
        GROUP BY {keys})"""


def unpivot_features_sql(source: str, keys: str) -> str:
    """Build a subquery that unpivots the feature columns into `feature` and `value`."""
    selects = (
        f"SELECT {keys}, '{name}' AS feature, {name}::DOUBLE AS value FROM {source}"
        for name in FEATURES
    )
    return f"({' UNION ALL '.join(selects)})"


def _differs_sql(first: str, second: str) -> str:
    return f"coalesce(abs({first} - {second}) > 1e-9, ({first} IS NULL) <> ({second} IS NULL))"


def _correlation_sql(first: str, second: str) -> str:
    return f"if(min({first}) < max({first}) AND min({second}) < max({second}), corr({first}, {second}), NULL)"


HISTORY_CTES = build_history_ctes()
_BY_CAR_CTES = f"""{HISTORY_CTES},
    by_car AS (
        SELECT race_id, driver_id, constructor_id, season,
               avg(position_order) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS constructor_form_last5,
               lag(points) OVER career AS constructor_points_std,
               lag(standing_position::DOUBLE) OVER career AS constructor_std_position,
               coalesce(lag(race_id) OVER career = race_id, false) AS same_race
        FROM cars LEFT JOIN team_after USING (race_id, constructor_id)
        WINDOW career AS (PARTITION BY constructor_id ORDER BY {_CHRONOLOGICAL_ORDER}, result_id))"""

FEATURE_ROWS = f"WITH {HISTORY_CTES} SELECT * FROM features"

FEATURE_ROWS_BY_CAR = f"""
    WITH {_BY_CAR_CTES}
    SELECT {", ".join(FEATURE_TABLE.columns)}
    FROM driver_before JOIN by_car USING (race_id, driver_id, constructor_id, season)
    WHERE season >= 2018 AND {" + ".join(FEATURES)} IS NOT NULL"""

NEW_SEASON_ROWS = f"{FEATURE_ROWS} WHERE season >= 2024"

FEATURE_SUMMARY = f"""
    WITH {HISTORY_CTES}
    SELECT count(*) AS row_count, avg(podium) AS podium_rate, min(season) AS first_season,
           max(season) AS last_season, {", ".join(f"avg({name}) AS mean_{name}" for name in FEATURES)}
    FROM features"""

CORRECTED_FEATURE_CHANGES = f"""
    WITH old AS ({FEATURE_ROWS}), new AS (WITH {build_history_ctes(results=f"({CORRECTED_RESULTS})")} SELECT * FROM features)
    SELECT 'added' AS change_kind, * FROM new ANTI JOIN old USING (race_id, driver_id)
    UNION ALL SELECT 'removed', * FROM old ANTI JOIN new USING (race_id, driver_id)
    UNION ALL SELECT 'changed', new.* FROM new JOIN old USING (race_id, driver_id)
    WHERE {" OR ".join(_differs_sql(f"old.{name}", f"new.{name}") for name in FEATURE_TABLE.columns)}"""

LABELLED_RESULTS = """
    SELECT result_id, race_id, driver_id, constructor_id, grid, position_order, status_id, season, round_no,
           race_date, circuit_id, if(position_order <= 3, 1, 0) AS podium
    FROM race_results LEFT JOIN races USING (race_id)"""

RESULTS_WITH_STANDINGS = f"""
    WITH {HISTORY_CTES}
    SELECT race_id, driver_id, constructor_id, position_order, d.points AS driver_points,
           d.standing_position AS driver_position, t.points AS constructor_points,
           t.standing_position AS constructor_position
    FROM cars LEFT JOIN driver_after d USING (race_id, driver_id)
              LEFT JOIN team_after t USING (race_id, constructor_id)"""

CHRONOLOGICAL_RESULTS = f"""
    WITH {HISTORY_CTES}
    SELECT race_id, driver_id, race_date, row_number() OVER (ORDER BY {_CHRONOLOGICAL_ORDER}, result_id) AS sequence_no,
           row_number() OVER (PARTITION BY driver_id ORDER BY {_CHRONOLOGICAL_ORDER}) AS career_start_no
    FROM cars"""

DRIVER_FORM = f"WITH {HISTORY_CTES} SELECT race_id, driver_id, driver_form_last5, positions_used FROM driver_before"

CONSTRUCTOR_FORM = f"""
    WITH {HISTORY_CTES} SELECT race_id, constructor_id, cars, constructor_form_last5, positions_used FROM team_before"""

CONSTRUCTOR_FORM_BY_CAR = f"""
    WITH {_BY_CAR_CTES} SELECT race_id, driver_id, constructor_id, constructor_form_last5 FROM by_car"""

DRIVER_PRIOR_STANDINGS = f"""
    WITH {HISTORY_CTES}
    SELECT race_id, driver_id, previous_race_id, driver_points_std, driver_std_position FROM driver_before"""

CONSTRUCTOR_PRIOR_STANDINGS = f"""
    WITH {HISTORY_CTES}
    SELECT race_id, constructor_id, previous_race_id, constructor_points_std, constructor_std_position
    FROM team_before"""

CONSTRUCTOR_PRIOR_STANDINGS_BY_CAR = f"""
    WITH {_BY_CAR_CTES}
    SELECT race_id, driver_id, constructor_id, constructor_points_std, constructor_std_position, same_race
    FROM by_car"""


def _pre_race_features_sql(entrant_id: str, standings: str) -> str:
    return f"""(
        SELECT earlier.* EXCLUDE (previous_race_id), points, standing_position::DOUBLE AS position
        FROM (SELECT race_id, {entrant_id}, avg(position_order) AS form, arg_min(past_race_id, back) AS previous_race_id
              FROM (SELECT s.race_id, s.{entrant_id}, c.race_id AS past_race_id, position_order,
                           dense_rank() OVER (PARTITION BY s.race_id, s.{entrant_id}
                                              ORDER BY c.race_date DESC NULLS FIRST, c.race_id DESC) AS back
                    FROM (SELECT DISTINCT race_id, {entrant_id}, race_date FROM starts) s JOIN cars c USING ({entrant_id})
                    WHERE (coalesce(c.race_date, 'infinity'), c.race_id)
                          < (coalesce(s.race_date, 'infinity'), s.race_id))
              WHERE back <= 5 GROUP BY ALL) earlier
        LEFT JOIN {standings} a ON a.race_id = previous_race_id AND a.{entrant_id} = earlier.{entrant_id})"""


UPCOMING_FEATURES = f"""
    WITH {HISTORY_CTES},
    starts AS (
        SELECT * FROM {latest_per_key_sql("starting_grids", "race_id, driver_id", "start_id")} LEFT JOIN races USING (race_id))
    SELECT race_id, driver_id, constructor_id, grid, d.form AS driver_form_last5, t.form AS constructor_form_last5,
           d.points AS driver_points_std, d.position AS driver_std_position,
           t.points AS constructor_points_std, t.position AS constructor_std_position
    FROM starts LEFT JOIN {_pre_race_features_sql("driver_id", "driver_after")} d USING (race_id, driver_id)
                LEFT JOIN {_pre_race_features_sql("constructor_id", "team_after")} t USING (race_id, constructor_id)"""

FORM_AS_PUBLISHED = """
    WITH dated AS (SELECT * FROM race_results JOIN races USING (race_id) WHERE race_date IS NOT NULL),
    starts AS (SELECT DISTINCT race_id, driver_id, race_date FROM dated),
    known AS (
        SELECT s.race_id, s.driver_id, k.position_order
        FROM starts s JOIN dated k
          ON k.driver_id = s.driver_id AND k.race_date < s.race_date AND k.published_at < s.race_date::TIMESTAMP
        QUALIFY row_number() OVER (PARTITION BY s.race_id, s.driver_id, k.race_id ORDER BY k.result_id DESC) = 1
            AND dense_rank() OVER (PARTITION BY s.race_id, s.driver_id ORDER BY k.race_date DESC, k.race_id DESC) <= 5)
    SELECT race_id, driver_id, avg(position_order) AS form_as_published, count(position_order) AS positions_used
    FROM starts LEFT JOIN known USING (race_id, driver_id) GROUP BY ALL"""

DROPPED_ROWS = f"""
    WITH {HISTORY_CTES}
    SELECT CASE WHEN race_id NOT IN (SELECT race_id FROM races) THEN 'no_calendar'
                WHEN season < 2018 THEN 'before_2018'
                WHEN grid IS NULL THEN 'no_grid'
                WHEN driver_form_last5 IS NULL THEN 'no_driver_form'
                WHEN constructor_form_last5 IS NULL THEN 'no_constructor_form'
                WHEN driver_points_std + driver_std_position IS NULL THEN 'no_driver_standing'
                WHEN constructor_points_std + constructor_std_position IS NULL THEN 'no_constructor_standing'
                ELSE 'kept' END AS outcome,
           count(*) AS result_count, sum(podium)::BIGINT AS podiums, count(DISTINCT driver_id) AS driver_count
    FROM candidates GROUP BY outcome"""

TEAMMATE_LEAKS = f"""
    WITH {_BY_CAR_CTES}
    SELECT season, count(*) AS result_count, count(*) FILTER (same_race) AS same_race_rows,
           count(*) FILTER ({_differs_sql("c.constructor_form_last5", "r.constructor_form_last5")}) AS form_differs,
           count(*) FILTER ({_differs_sql("c.constructor_points_std", "r.constructor_points_std")}) AS points_differ,
           count(*) FILTER ({_differs_sql("c.constructor_std_position", "r.constructor_std_position")}) AS position_differs
    FROM by_car c JOIN team_before r USING (race_id, constructor_id) WHERE season IS NOT NULL GROUP BY season"""

_FORMS_BY_LENGTH = " UNION ALL ".join(
    f"""SELECT {length} AS length, season, position_order, avg(position_order) OVER recent AS form,
               count(position_order) OVER recent AS places
        FROM cars WINDOW recent AS (
            PARTITION BY driver_id ORDER BY {_CHRONOLOGICAL_ORDER} ROWS BETWEEN {length} PRECEDING AND 1 PRECEDING)"""
    for length in (3, 5, 10, 20)
)
FORM_LENGTH_COMPARISON = f"""
    WITH {HISTORY_CTES},
    variants AS (SELECT form_length, unnest([1, 3]) AS min_positions FROM unnest([3, 5, 10, 20]) v(form_length))
    SELECT form_length, min_positions, count(form) AS result_count, avg(abs(form - position_order)) AS mean_abs_error,
           {_correlation_sql("form", "position_order")} AS correlation
    FROM variants LEFT JOIN ({_FORMS_BY_LENGTH})
      ON length = form_length AND places >= min_positions AND season BETWEEN 2018 AND 2022
         AND position_order IS NOT NULL
    GROUP BY form_length, min_positions"""

PODIUM_RATE_BY_GRID = f"""
    WITH {HISTORY_CTES}
    SELECT season, grid, count(*) AS starts, sum(podium)::BIGINT AS podiums, avg(podium) AS podium_rate,
           avg(position_order) AS mean_finish
    FROM cars WHERE season IS NOT NULL AND grid IS NOT NULL GROUP BY season, grid"""

FEATURE_CORRELATIONS = f"WITH {HISTORY_CTES} " + " UNION ALL ".join(
    f"""SELECT '{first}' AS first_column, '{second}' AS second_column, {_correlation_sql(first, second)} AS correlation
        FROM features WHERE season < 2023"""
    for first, second in combinations([LABEL, *FEATURES], 2)
)

SINGLE_FEATURE_AUC = f"""
    WITH {HISTORY_CTES},
    merits AS (
        SELECT if(season < 2023, 'train', 'test') AS side, feature, podium,
               if(feature LIKE '%points_std', value, -value) AS merit
        FROM {unpivot_features_sql("features", "season, podium")})
    SELECT side, feature, auc FROM {rank_sum_auc_sql("merits", "side, feature", "merit")}"""

FEATURE_DRIFT = f"""
    WITH {HISTORY_CTES},
    vals AS (SELECT greatest(season, 2022) AS period, feature, value FROM {unpivot_features_sql("features", "season")}),
    ranked AS (
        SELECT DISTINCT feature, value, count(*) OVER (PARTITION BY feature ORDER BY value) AS through,
               count(*) OVER (PARTITION BY feature) AS total
        FROM vals WHERE period = 2022),
    edges AS (
        SELECT feature, list(DISTINCT edge) AS edges
        FROM (SELECT feature, k, min(value) AS edge FROM ranked JOIN range(1, 10) t(k) ON through * 10 >= k * total
              GROUP BY ALL)
        GROUP BY feature),
    binned AS (
        SELECT period, feature, len(edges) + 1 AS bin_count, len([e FOR e IN edges IF e < value]) AS own_bin
        FROM vals JOIN edges USING (feature)),
    shares AS (
        SELECT period, feature, bin_count, bin,
               (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + bin_count / 2) AS share
        FROM binned JOIN range(10) t(bin) ON bin < bin_count GROUP BY period, feature, bin_count, bin)
    SELECT s.period AS season, feature, s.bin_count::INT AS bin_count,
           sum((s.share - t.share) * ln(s.share / t.share)) AS stability_index
    FROM shares s JOIN shares t USING (feature, bin) WHERE s.period >= 2023 AND t.period = 2022 GROUP BY ALL"""
