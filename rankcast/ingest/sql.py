"""DuckDB reference SQL used to verify the raw data queries. Not optimized for scale."""

from rankcast.features.sql import (
    DEDUPLICATED_RESULTS,
    build_history_ctes,
    latest_per_key_sql,
)
from rankcast.sources.schemas import (
    CONSTRUCTOR_STANDINGS,
    DRIVER_STANDINGS,
    RACE_TABLES,
    RACES,
    RESULTS,
    Table,
)

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

_LINES_CTES = f"""
    texts AS (
        SELECT upload_id, file_kind, regexp_split_to_array(regexp_replace(file_text, '^' || chr(65279), ''),
                                                           '\\r?\\n') AS text_lines
        FROM csv_uploads),
    lines AS (
        SELECT *, if(regexp_full_match(line, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*'),
                     [if(c LIKE '"%', replace(c[2:-2], '""', '"'), c)
                      FOR c IN regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1)], NULL) AS cells
        FROM (SELECT upload_id, file_kind, unnest(text_lines) AS line,
                     generate_subscripts(text_lines, 1)::INT AS line_no FROM texts)),
    headers AS (SELECT upload_id, coalesce(cells, []) AS header FROM lines WHERE line_no = 1),
    records AS (SELECT * FROM lines JOIN headers USING (upload_id) WHERE line_no > 1 AND line <> '')"""


def _required_headers(table: Table) -> list[str]:
    return sorted(field.header for field in table.needed_fields)


def _valid_lines_sql(table: Table) -> str:
    select_exprs, checks = [], []
    for field in table.needed_fields:
        cell = (
            f"nullif(nullif(cells[list_position(header, '{field.header}')], ''), '\\N')"
        )
        value = f"try_cast({cell} AS {field.data_type})"
        is_valid = f"regexp_full_match({cell}, '{_TYPE_PATTERNS[field.data_type]}') AND {value} IS NOT NULL"
        select_exprs.append(f"{value} AS {field.name}")
        checks.append(f"({cell} IS NULL OR {is_valid})" if field.nullable else is_valid)
    return f"""(
        SELECT upload_id, line_no, {", ".join(select_exprs)} FROM records
        WHERE file_kind = '{table.file_kind}' AND list_has_all(header, {_required_headers(table)})
          AND len(cells) = len(header) AND {" AND ".join(checks)})"""


def _key_audit_sql(table: Table, related_table: Table) -> str:
    key_cols = ", ".join(table.key)
    distinct_keys = f"(SELECT DISTINCT {key_cols} FROM {table.name})"
    distinct_rows = f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table.name}))"
    return f"""
        SELECT '{table.name}' AS table_name, count(*) AS row_count, count(DISTINCT ({key_cols})) AS key_count,
               row_count - {distinct_rows} AS repeated_rows, {distinct_rows} - key_count AS superseded_rows,
               (SELECT count(*) FROM {distinct_keys} ANTI JOIN races USING (race_id)) AS keys_without_race,
               (SELECT count(*) FROM {distinct_keys} ANTI JOIN {related_table.name} USING ({key_cols})) AS keys_without_partner
        FROM {table.name}"""


RESULT_LINES = f"WITH {_LINES_CTES} SELECT * FROM {_valid_lines_sql(RESULTS)}"

CALENDAR_LINES = f"WITH {_LINES_CTES} SELECT * FROM {_valid_lines_sql(RACES)}"

STANDINGS_LINES = f"WITH {_LINES_CTES} " + " UNION ALL ".join(
    f"""SELECT upload_id, line_no, '{table.file_kind}' AS file_kind, race_id, {table.key[1]} AS entrant_id, points,
               standing_position FROM {_valid_lines_sql(table)}"""
    for table in (DRIVER_STANDINGS, CONSTRUCTOR_STANDINGS)
)

FILE_AUDIT = f"""
    WITH {_LINES_CTES},
    kinds(file_kind, needed) AS (VALUES {", ".join(f"('{t.file_kind}', {_required_headers(t)})" for t in RACE_TABLES)}),
    good AS ({" UNION ALL ".join(f"SELECT upload_id FROM {_valid_lines_sql(table)}" for table in RACE_TABLES)}),
    files AS (
        SELECT upload_id, file_kind, [name FOR name IN needed IF NOT list_contains(header, name)] AS missing,
               CASE WHEN needed IS NULL THEN 'unknown_kind' WHEN coalesce(file_text, '') = '' THEN 'empty'
                    WHEN NOT list_has_all(header, needed) THEN 'missing_columns' ELSE 'accepted' END AS verdict,
               (SELECT count(*) FROM good WHERE good.upload_id = u.upload_id) AS good_lines,
               (SELECT count(*) FROM records WHERE records.upload_id = u.upload_id) AS all_lines
        FROM csv_uploads u LEFT JOIN kinds USING (file_kind) LEFT JOIN headers USING (upload_id))
    SELECT upload_id, file_kind, verdict,
           if(verdict = 'missing_columns', array_to_string(missing, ','), NULL) AS missing_names, good_lines,
           if(verdict = 'accepted', all_lines - good_lines, 0) AS bad_lines
    FROM files"""

_UPLOADED_TABLES = [
    latest_per_key_sql(_valid_lines_sql(t), ", ".join(t.key), "upload_id DESC, line_no")
    for t in RACE_TABLES
]
UPLOADED_FEATURE_ROWS = f"WITH {_LINES_CTES}, {build_history_ctes(*_UPLOADED_TABLES)} SELECT * FROM features"

KEY_AUDIT = f"""{_key_audit_sql(RESULTS, DRIVER_STANDINGS)}
    UNION ALL {_key_audit_sql(DRIVER_STANDINGS, RESULTS)}
    UNION ALL {_key_audit_sql(CONSTRUCTOR_STANDINGS, RESULTS)}"""

RACE_SHEET_AUDIT = f"""
    SELECT race_id, season IS NOT NULL AS in_calendar, count(driver_id) AS cars,
           cars - count(position_order) AS missing_positions, count(*) FILTER (position_order <= 3) AS podiums,
           cars - count(*) FILTER (grid BETWEEN 1 AND 24) AS unservable_grids,
           count(position_order) - count(DISTINCT position_order) AS shared_positions,
           in_calendar AND cars > 0 AND list_sort(list(coalesce(position_order, 0))) = range(1, cars + 1) AS sound
    FROM races FULL JOIN {DEDUPLICATED_RESULTS} USING (race_id) GROUP BY race_id, season"""
