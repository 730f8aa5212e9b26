"""File system helpers for shared storage, and scratch tables under the session's checkpoint folder."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has the success marker of a completed Spark write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def get_completion_time(spark: SparkSession, path: str) -> int | None:
    """Return when the last Spark write to `path` (globs allowed) completed, in epoch milliseconds, or None."""
    file_system, marker_pattern = _resolve_hadoop_path(
        spark, f"{path}/{SUCCESS_MARKER}"
    )
    return max(
        (
            status.getModificationTime()
            for status in file_system.globStatus(marker_pattern) or []
        ),
        default=None,
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def numbered_folder(folder: str, prefix: str, number: int) -> str:
    return f"{folder}/{prefix}-{number:08d}"


def list_completed_numbers(
    spark: SparkSession, folder: str, prefix: str, subpath: str = ""
) -> list[int]:
    """Return the numbers of the `<prefix>-<number>` folders with a completed write to `subpath`, ascending."""
    markers = glob_paths(spark, f"{folder}/{prefix}-[0-9]*/{subpath}/{SUCCESS_MARKER}")
    return sorted(
        int(marker.rpartition(f"/{prefix}-")[2].partition("/")[0]) for marker in markers
    )


def _get_checkpoint_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"file://{tempfile.mkdtemp(prefix='rankcast-')}"
    )
    file_system.deleteOnExit(hadoop_path)
    spark.sparkContext.setCheckpointDir(hadoop_path.toString())
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that is deleted when its `scratch_scope` or the application exits."""
    folder = f"{_get_checkpoint_folder(spark).rstrip('/')}/rankcast-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this scope on exit, so they don't accumulate in long-running jobs."""
    created_folders: list[str] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites all partitions and writes a success marker, regardless of cluster defaults."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return df.write.mode("overwrite").options(**options)


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df`, and return a DataFrame that reads it back."""
    overwrite_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table so that plans can reuse it without recomputation.

    Unlike a cache, the table survives executor loss and gives downstream joins accurate size statistics.
    """
    return store(df, f"{create_scratch_folder(df.sparkSession)}/rows")
