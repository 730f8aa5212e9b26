"""Batch job that validates uploaded CSV files and writes typed tables and the feature file."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row

from rankcast.domain import DEFAULT_RULES, FeatureRules
from rankcast.ingest.uploads import get_latest_rows, parse_uploads, rejects
from rankcast.plans.features import write_feature_file
from rankcast.session import run_concurrently
from rankcast.sources.schemas import RACE_TABLES, Table
from rankcast.sources.storage import materialize, store
from rankcast.sources.tables import RaceTables


def validate_uploads(
    uploads: DataFrame, output: str, tables: Sequence[Table] = RACE_TABLES
) -> DataFrame:
    """Parse the files once, write rejected records to `<output>/quarantine`, and return all parsed rows."""
    parsed = materialize(parse_uploads(uploads, tables))
    store(rejects(parsed), f"{output}/quarantine")
    return parsed


def ingest_uploads(
    uploads: DataFrame,
    output: str,
    rules: FeatureRules = DEFAULT_RULES,
    file_format: str = "csv",
) -> Row:
    """Write the quarantine, the four tables under `<output>/tables` and the feature file; return its summary metrics."""
    parsed = validate_uploads(uploads, output)

    def write_table(table: Table) -> DataFrame:
        return store(get_latest_rows(parsed, table), table.path(f"{output}/tables"))

    tables = run_concurrently(
        uploads.sparkSession, [partial(write_table, table) for table in RACE_TABLES]
    )
    return write_feature_file(RaceTables(*tables), output, rules, file_format)
