"""Batch job that applies stewards' corrections to raw results and writes the corrected table."""

from pyspark.sql import DataFrame

from rankcast.ingest.corrections import apply_corrections
from rankcast.sources.storage import store


def write_corrected_results(
    results: DataFrame, corrections: DataFrame, output: str
) -> DataFrame:
    """Overwrite `<output>/corrected_results`. The raw results are not modified, so the job is idempotent."""
    return store(apply_corrections(results, corrections), f"{output}/corrected_results")
