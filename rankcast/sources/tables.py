"""Parquet and CSV readers that resolve columns by name, and a writer for CSV exports."""

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    format_string,
    from_json,
    inline_outer,
    input_file_name,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    struct,
    to_json,
    trim,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankcast.functions.csv_text import parse_iso_date, is_blank
from rankcast.operators.joins import skew_aware_join
from rankcast.session import run_concurrently
from rankcast.sources.schemas import RACE_TABLES, RESULTS, Field, Table
from rankcast.sources.storage import exists, overwrite_writer

# Allows line breaks inside quoted CSV fields. Off by default because multiline files are not splittable.
MULTILINE_SETTING = "spark.rankcast.csv.multiLine"

STREAM_FORMATS = ("parquet", "json")
MAX_BATCH_BYTES = 256 * 2**30
ERROR_COLUMN = "_fault"

# A row's position in a table is its split index times this value, plus its row index within the task.
_ROWS_PER_TASK = 2**33


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read `<name>.parquet` from `folder`, falling back to the table's CSV file. Either may be a folder."""
    if exists(spark, table.path(folder)):
        return read_parquet(spark, table.path(folder), table)
    for name in filter(None, [table.name, table.file_kind]):
        if exists(spark, f"{folder}/{name}.csv"):
            return read_csv(spark, f"{folder}/{name}.csv", table)
    raise FileNotFoundError(
        f"{folder} holds {table.name} neither as Parquet nor as CSV."
    )


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the table's columns and cast them to their declared types. Timestamps are returned in UTC."""
    source_df = spark.read.parquet(path)
    source_types = dict(source_df.dtypes)

    def build_cast_expr(field: Field, source_column: str) -> str:
        value = f"cast(`{source_column}` as {field.data_type})"
        if (source_types[source_column], field.data_type) == (
            "timestamp",
            "timestamp_ntz",
        ):
            value = f"convert_timezone('UTC', {value})"
        return f"{value} as {field.name}"

    columns = [
        build_cast_expr(field, name)
        for field, name in _match_columns(list(source_types), table, path)
    ]
    return _with_version(source_df.selectExpr(*columns), table)


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read CSV files that share the same header, allowing any column order and ignoring extra columns.

    A missing required column raises immediately. A malformed value fails the job that reads it instead of
    becoming null. Spark applies CSV schemas by position, so fields are read as strings first.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        enforceSchema=False,
        escape='"',
        mode="FAILFAST",
        multiLine=spark.conf.get(MULTILINE_SETTING, "false"),
    )
    columns = [
        _parse_field(field, name)
        for field, name in _match_columns(raw_df.columns, table, path)
    ]
    return _with_version(raw_df.select(columns), table)


def read_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream the files that arrive in `<folder>/<name>.<file_format>`, using the declared schema.

    A micro-batch is limited to `max_files` files if set, otherwise to `MAX_BATCH_BYTES`; the rest is deferred.
    The added `ERROR_COLUMN` is null unless a row is malformed or missing a non-nullable value, such as a key or
    version. In that case it holds the `file`, the `reason` and the `record` as text.
    """
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    # Using a glob lets the path refer to a single file, or to a folder that does not exist yet.
    path = f"{folder}/{{{table.name}}}.{file_format}"
    file = col("_metadata.file_path").alias("file")
    required = [field.name for field in table.fields if not field.nullable]
    missing_fields = concat_ws(", ", *(when(isnull(name), name) for name in required))
    reason = when(missing_fields != "", concat(lit("missing "), missing_fields))
    if file_format == "json":
        record = col("value")
        parsed = from_json(
            record,
            f"{table.ddl}, _broken string",
            {"columnNameOfCorruptRecord": "_broken"},
        )
        lines = spark.readStream.load(path, "text", **rate_limit).where(
            trim(record) != ""
        )
        # Use a generator so the JSON isn't parsed again for each column that a downstream filter references.
        df = lines.select(file, record, inline_outer(array(parsed)))
        reason = when(isnotnull("_broken"), "malformed").otherwise(reason)
    else:
        record = to_json(struct(table.columns))
        df = spark.readStream.load(path, file_format, table.ddl, **rate_limit).select(
            file, "*"
        )
    error = when(
        reason.isNotNull(),
        struct("file", reason.alias("reason"), record.alias("record")),
    )
    return df.select(*table.columns, error.alias(ERROR_COLUMN))


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files with headers, overwriting any existing output."""
    overwrite_writer(df).csv(path, header=True, escape='"')


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that no Python workers are needed."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _match_columns(
    source_columns: list[str], table: Table, path: str
) -> list[tuple[Field, str]]:
    matched = {
        field: name
        for field in table.fields
        for name in (field.header, field.name)
        if name in source_columns
    }
    missing = [field for field in table.needed_fields if field not in matched]
    if missing:
        names = ", ".join(
            " or ".join(sorted({field.name, field.header or field.name}))
            for field in missing
        )
        raise ValueError(f"{path} lacks the columns: {names}.")
    return list(matched.items())


def _parse_field(field: Field, source_column: str) -> Column:
    text = when(~is_blank(col(source_column)), col(source_column))
    value = (
        parse_iso_date(text)
        if field.data_type == "date"
        else text.try_cast(field.data_type)
    )
    if field.data_type in ("int", "bigint"):
        # DataFrame libraries write integer columns that contain nulls as floats, e.g. "3.0".
        value = coalesce(
            value, regexp_replace(text, r"\.0+\z", "").try_cast(field.data_type)
        )
    error = raise_error(
        format_string(
            f"Malformed {field.data_type} in column {source_column}: %s", text
        )
    )
    return coalesce(
        value, when(text.isNotNull(), error) if field.nullable else error
    ).alias(field.name)


def _with_version(df: DataFrame, table: Table) -> DataFrame:
    """Derive a missing version column from file path order, then row order, so later rows supersede earlier ones.

    Spark assigns splits to tasks by size, so `monotonically_increasing_id` only reflects order within a split.
    """
    if table.version is None or table.version in df.columns:
        return df
    paths = sorted(df.inputFiles())
    slots_per_file = 2**62 // _ROWS_PER_TASK // max(len(paths), 1)
    files = create_small_dataframe(
        df.sparkSession, enumerate(paths), "_file bigint, _path string"
    )
    split_index = floor(
        col("_metadata.file_block_start") / col("_metadata.file_size") * slots_per_file
    )
    position = (
        split_index * _ROWS_PER_TASK + monotonically_increasing_id() % _ROWS_PER_TASK
    )
    indexed = skew_aware_join(
        df.withColumns({"_path": input_file_name(), "_in_file": position}),
        files,
        ["_path"],
    )
    version = col("_file") * slots_per_file * _ROWS_PER_TASK + col("_in_file")
    return indexed.select(*df.columns, version.alias(table.version))


class RaceTables(NamedTuple):
    """The four raw inputs of the feature table, with the columns declared in `schemas`."""

    races: DataFrame
    results: DataFrame
    driver_standings: DataFrame
    constructor_standings: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "RaceTables":
        return cls(
            *run_concurrently(
                spark,
                [partial(read_table, spark, folder, table) for table in RACE_TABLES],
            )
        )

    @classmethod
    def without_results(cls, spark: SparkSession, folder: str) -> "RaceTables":
        """Read the calendar and standings but leave `results` empty, for jobs that stream their results."""
        empty_results = create_small_dataframe(spark, [], RESULTS.ddl)
        return cls(
            *(
                empty_results if table is RESULTS else read_table(spark, folder, table)
                for table in RACE_TABLES
            )
        )
