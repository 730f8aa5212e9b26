"""Helpers for building and comparing tables, temporarily overriding Spark config and querying DuckDB."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rankcast.models.classifiers import ForestSettings
from rankcast.operators.slices import SLICE_ROWS_SETTING

# Forces large-table query plans on small inputs: sliced windows and shuffle joins.
LARGE_TABLE_CONF = {
    SLICE_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# For integration tests. Model quality tests use the default forest.
SMALL_FOREST = ForestSettings(trees=10, max_depth=3)

NAN, INFINITY = float("nan"), float("inf")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def build_arrow_table(table, rows):
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.data_type]) for field in table.fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def write_table(folder, table, rows):
    pq.write_table(build_arrow_table(table, rows), table.path(folder))


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def query_duckdb(folder, sql):
    """Run the query with each Parquet file or directory registered as a view and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sort_rows(rows):
    """Sort by non-float columns first, so that floating-point error can't reorder rows."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that both inputs contain the same rows, ignoring order. Either may be a DataFrame."""
    actual, expected = (
        _sort_rows(rows.collect() if hasattr(rows, "collect") else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            if isinstance(left, float) and isinstance(right, float):
                assert math.isclose(
                    left, right, rel_tol=tolerance, abs_tol=tolerance
                ), (actual_row, expected_row)
            else:
                assert left == right, (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(df, folder, sql):
    expected = query_duckdb(folder, sql)
    assert df.columns == expected.column_names
    assert_rows_equal(df, zip(*expected.to_pydict().values()))


def get_executed_plan(df):
    """Execute the DataFrame and return its final adaptive (AQE) physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
