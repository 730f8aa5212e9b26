"""Named queries on raw data. Each takes a session and the folder that holds the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rankcast.domain import CAR_KEY
from rankcast.features.timeline import (
    STANDINGS_AFTER_RACE,
    attach_standings,
    with_calendar,
)
from rankcast.ingest.audits import audit_keys, audit_race_positions
from rankcast.ingest.uploads import (
    LINE_KEY,
    audit_files,
    get_valid_lines,
    parse_uploads,
)
from rankcast.plans.corrections import write_corrected_results
from rankcast.plans.features import read_feature_file
from rankcast.plans.trial import run_smoke_test, write_sample_tables
from rankcast.plans.uploads import ingest_uploads, validate_uploads
from rankcast.sources.schemas import (
    CONSTRUCTOR_STANDINGS,
    CORRECTIONS,
    DRIVER_STANDINGS,
    RACES,
    RESULTS,
    UPLOADS,
    Table,
)
from rankcast.sources.storage import create_scratch_folder
from rankcast.sources.tables import RaceTables, read_table


def _validate_uploads(spark: SparkSession, folder: str, *tables: Table) -> DataFrame:
    uploads = read_table(spark, folder, UPLOADS).filter(
        col("file_kind").isin([table.file_kind for table in tables])
    )
    return validate_uploads(uploads, create_scratch_folder(spark), tables)


def _count_series(spark: SparkSession, folder: str) -> int:
    return read_table(spark, folder, RACES).select("series_id").distinct().count()


def csv_results_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid lines of uploaded result files as typed rows. Invalid lines are quarantined."""
    return get_valid_lines(_validate_uploads(spark, folder, RESULTS), RESULTS)


def csv_calendar_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid lines of uploaded calendar files, with strictly parsed dates."""
    return get_valid_lines(_validate_uploads(spark, folder, RACES), RACES)


def csv_standings_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the valid lines of uploaded driver and constructor standings."""
    parsed = _validate_uploads(spark, folder, DRIVER_STANDINGS, CONSTRUCTOR_STANDINGS)

    def select_standings(table: Table, entrant_col: str) -> DataFrame:
        kind = lit(table.file_kind).alias("file_kind")
        entrant = col(entrant_col).alias("entrant_id")
        return get_valid_lines(parsed, table).select(
            *LINE_KEY, kind, "race_id", entrant, "points", "standing_position"
        )

    return select_standings(DRIVER_STANDINGS, "driver_id").union(
        select_standings(CONSTRUCTOR_STANDINGS, "constructor_id")
    )


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each uploaded file's validation status, missing columns and valid and invalid line counts."""
    return audit_files(parse_uploads(read_table(spark, folder, UPLOADS)))


def uploads_to_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table using only the uploaded files."""
    output_folder = create_scratch_folder(spark)
    ingest_uploads(read_table(spark, folder, UPLOADS), output_folder)
    return read_feature_file(spark, output_folder)


def raw_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates, superseded versions and unmatched keys in the results and both standings tables."""
    return audit_keys(RaceTables.read(spark, folder))


def race_sheet_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each race's finishing positions are valid for use as training labels."""
    return audit_race_positions(
        read_table(spark, folder, RACES), read_table(spark, folder, RESULTS)
    )


def merge_result_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all corrections to the results, then write and return the corrected table."""
    results = read_table(spark, folder, RESULTS)
    corrections = read_table(spark, folder, CORRECTIONS)
    return write_corrected_results(results, corrections, create_scratch_folder(spark))


def sample_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write synthetic raw tables as CSV, with one league per real series, then read them back and join them."""
    output_folder = create_scratch_folder(spark)
    write_sample_tables(spark, output_folder, _count_series(spark, folder))
    tables = RaceTables.read(spark, output_folder)
    results_with_standings = attach_standings(
        tables.results, tables.driver_standings, tables.constructor_standings
    )
    calendar_cols = ["season", "round_no", "race_date", "circuit_id"]
    return with_calendar(results_with_standings, tables.races).select(
        *CAR_KEY,
        "constructor_id",
        *calendar_cols,
        "status_id",
        "grid",
        "position_order",
        *STANDINGS_AFTER_RACE
    )


def sample_smoke_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return both models' ROC AUC on synthetic tables as large as the real ones. It should be near 0.5."""
    reports = run_smoke_test(
        spark, create_scratch_folder(spark), _count_series(spark, folder)
    )
    return reports.comparison.select(
        "model", "train_rows", "test_rows", "test_podiums", "auc"
    )
