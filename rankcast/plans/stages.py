"""Sequential stage runner that resumes after the last completed stage on restart."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64

from rankcast.session import run_concurrently
from rankcast.sources.storage import get_completion_time, is_complete, overwrite_writer
from rankcast.sources.tables import create_small_dataframe

logger = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A pipeline step that is complete once its write to `path` has finished."""

    run: Callable[[], None]
    path: str


def fingerprint_inputs(inputs: Sequence[DataFrame], *settings: object) -> str:
    """Return a single-line fingerprint of the settings and all input rows. Scans the rows without shuffling them."""
    checksums = run_concurrently(
        inputs[0].sparkSession, [partial(_checksum, rows) for rows in inputs]
    )
    return repr([*settings, *checksums])


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    fingerprint_path: str,
    fingerprint: str,
) -> None:
    """Run the stages not yet completed for this `fingerprint`, which is stored under `fingerprint_path`.

    Each stage depends on the previous one, so it is skipped only if its output is complete and newer than that stage's.
    """
    if (
        not is_complete(spark, fingerprint_path)
        or spark.read.text(fingerprint_path).first().value != fingerprint
    ):
        overwrite_writer(
            create_small_dataframe(spark, [(fingerprint,)], "value string")
        ).text(fingerprint_path)
    upstream_path = fingerprint_path
    for stage in stages:
        if (get_completion_time(spark, stage.path) or 0) > get_completion_time(
            spark, upstream_path
        ):
            logger.info(
                "Stage %s is finished already: %s", stage.run.__name__, stage.path
            )
        else:
            stage.run()
        upstream_path = stage.path


def _checksum(rows: DataFrame) -> int:
    """Sum the row hashes. Spark's hash functions skip nulls, so each column's null flag is hashed as well."""
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
    return int(rows.agg(F.sum(row_hash.cast("decimal(28, 0)"))).first()[0] or 0)
