"""Parse whole CSV files stored as text into typed rows. Each file can have its own column layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    count_if,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from rankcast.functions.csv_text import (
    is_blank,
    split_fields,
    split_lines,
    parse_strict_value,
)
from rankcast.operators.partitions import repartition_by_keys
from rankcast.operators.versions import keep_latest_rows
from rankcast.sources.schemas import RACE_TABLES, Field, Table

LINE_KEY = ["upload_id", "line_no"]
_FILE_COLUMNS = ["upload_id", "file_kind", "verdict", "missing_names"]
_HEADER_LINE = 1
_LINES_PER_CHUNK = 1000


def parse_uploads(
    uploads: DataFrame, tables: Sequence[Table] = RACE_TABLES
) -> DataFrame:
    """Parse and validate every file and line in one pass, repartitioning lines to avoid skew from large files.

    Each file produces a header row (line 1) with its `verdict`. An accepted file also produces a row
    for each non-empty line, with the typed columns of its kind. `reason` is null for valid rows.
    For a rejected file or line, it holds the rejection reason and `line` holds the raw text.
    """
    fields = list(
        dict.fromkeys(field for table in tables for field in table.needed_fields)
    )
    is_header = col("line_no") == _HEADER_LINE
    is_accepted = col("verdict") == "accepted"
    lines_to_parse = when(is_accepted, col("lines")).otherwise(array(get("lines", 0)))
    lines = (
        _validate_headers(uploads, tables, fields)
        .select(
            *_FILE_COLUMNS,
            "width",
            "places",
            posexplode(lines_to_parse).alias("index", "line"),
        )
        .withColumn("line_no", col("index") + 1)
        .filter(is_header | (col("line") != ""))
    )
    lines = repartition_by_keys(
        lines, "upload_id", floor(col("line_no") / _LINES_PER_CHUNK)
    )
    lines = lines.withColumn("cells", split_fields(col("line")))
    raw_values = {field: get("cells", col("places")[field.name]) for field in fields}
    typed = lines.withColumns(
        {
            field.name: parse_strict_value(text, field.data_type)
            for field, text in raw_values.items()
        }
    )
    file_reason = when(~is_accepted, concat_ws(": ", "verdict", "missing_names"))
    validated = typed.withColumn(
        "reason",
        when(is_header, file_reason).otherwise(_line_rejection_reason(raw_values)),
    )
    rejected_text = when(isnotnull("reason"), col("line")).alias("line")
    return validated.select(
        *_FILE_COLUMNS,
        "line_no",
        "reason",
        rejected_text,
        *(field.name for field in fields),
    )


def _validate_headers(
    uploads: DataFrame, tables: Sequence[Table], fields: Sequence[Field]
) -> DataFrame:
    """Add each file's `lines`, `verdict`, header column count (`width`) and required field indices (`places`)."""
    kind = col("file_kind")
    text = col("file_text")
    required_headers = coalesce(
        *(
            when(
                kind == table.file_kind,
                lit(sorted(field.header for field in table.needed_fields)),
            )
            for table in tables
        )
    )
    files = (
        uploads.withColumns({"needed": required_headers, "lines": split_lines(text)})
        .withColumn("header", coalesce(split_fields(get("lines", 0)), array()))
        .withColumn("missing", array_except("needed", "header"))
        .withColumn(
            "verdict",
            when(isnull("needed"), "unknown_kind")
            .when(text.isNull() | (text == ""), "empty")
            .when(size("missing") > 0, "missing_columns")
            .otherwise("accepted"),
        )
    )
    indices = [
        when(
            array_contains("needed", field.header),
            array_position("header", field.header) - 1,
        )
        .cast("int")
        .alias(field.name)
        for field in fields
    ]
    missing_names = when(
        col("verdict") == "missing_columns", array_join("missing", ",")
    )
    return files.withColumns(
        {
            "missing_names": missing_names,
            "width": size("header"),
            "places": struct(indices),
        }
    )


def _line_rejection_reason(raw_values: dict[Field, Column]) -> Column:
    reason = when(isnull("cells"), "broken_quoting").when(
        size("cells") != col("width"), "field_count"
    )
    for field, text in raw_values.items():
        reason = reason.when(
            ~is_blank(text) & isnull(field.name), f"malformed_value: {field.header}"
        )
        if not field.nullable:
            reason = reason.when(is_blank(text), f"missing_id: {field.header}")
    return reason


def get_valid_lines(parsed: DataFrame, table: Table) -> DataFrame:
    """Return the valid, typed lines for the table's file kind, including duplicates."""
    is_valid = (
        (col("file_kind") == table.file_kind)
        & isnull("reason")
        & (col("line_no") > _HEADER_LINE)
    )
    return parsed.filter(is_valid).select(
        *LINE_KEY, *(field.name for field in table.needed_fields)
    )


def get_latest_rows(parsed: DataFrame, table: Table) -> DataFrame:
    """Deduplicate by the table's key, taking all values from the last valid line of the latest upload."""
    latest = keep_latest_rows(
        get_valid_lines(parsed, table), table.key, *LINE_KEY
    ).drop("line_no")
    return (
        latest.withColumnRenamed("upload_id", table.version)
        if table.version
        else latest.drop("upload_id")
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Return rejected files (as their line 1) and invalid lines, with the rejection reason and raw text."""
    return parsed.filter(isnotnull("reason")).select(
        *LINE_KEY, "file_kind", "reason", "line"
    )


def audit_files(parsed: DataFrame) -> DataFrame:
    """Return one row per file with its validation status, missing columns and valid and invalid line counts."""
    is_record = col("line_no") > _HEADER_LINE
    return parsed.groupBy(_FILE_COLUMNS).agg(
        count_if(is_record & isnull("reason")).alias("good_lines"),
        count_if(is_record & isnotnull("reason")).alias("bad_lines"),
    )
