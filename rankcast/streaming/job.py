"""Base class and helpers for streaming jobs: versioned, idempotent batches and one checkpoint per output folder."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnull
from pyspark.sql.streaming import StreamingQuery

from rankcast.sources.storage import (
    exists,
    is_complete,
    make_folder,
    create_scratch_folder,
    scratch_scope,
    store,
)
from rankcast.sources.tables import ERROR_COLUMN, create_small_dataframe

# There is no watermark, so keyed state grows without bound. RocksDB keeps it on disk instead of on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables under `output`.

    On restart, Spark replays the unfinished batch with the same id. `process` writes to that batch's
    version and reads only earlier versions, so reprocessing a batch is idempotent.

    Rows that `read_stream` flags as invalid never reach `prepare` or `process`. They go to `<output>/quarantine`.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self._checkpoint = f"{output}/checkpoint"
        self._used_marker = f"{output}/_has_batches"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming part of the plan. Aggregations here emit only the keys updated in each batch."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, version: int) -> None:
        """Process one micro-batch, which is safe to read multiple times. Versions start at 1."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval`. Without an interval, process the available data and stop."""
        if exists(self.spark, self._used_marker) and not exists(
            self.spark, self._checkpoint
        ):
            raise FileNotFoundError(
                f"{self._checkpoint} is gone, so new batches would be mistaken for finished ones. Use a new output."
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            transform_valid_rows(stream, self.prepare)
            .writeStream.outputMode("update")
            .trigger(**trigger)
        )
        with _session_defaults(stream.sparkSession, _STATE_DEFAULTS):
            return writer.foreachBatch(self._take).start(
                checkpointLocation=self._checkpoint
            )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.start(stream).awaitTermination()

    def quarantined(self) -> DataFrame:
        """Return every invalid row quarantined so far, exactly once."""
        return self.read_log("quarantine", "file string, reason string, record string")

    def append(self, name: str, version: int, df: DataFrame) -> None:
        """Write a batch partition to the plain Parquet table `<output>/<name>`, unless it is already complete."""
        path = f"{self.output}/{name}/batch={version}"
        if not is_complete(self.spark, path):
            store(df, path)

    def read_log(self, name: str, ddl: str) -> DataFrame:
        """Read all rows appended to `<output>/<name>`."""
        if not exists(self.spark, f"{self.output}/{name}"):
            return create_small_dataframe(self.spark, [], ddl)
        return (
            self.spark.read.schema(ddl).parquet(f"{self.output}/{name}").drop("batch")
        )

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        make_folder(self.spark, self._used_marker)
        # Materialize the batch, as Spark reruns its whole plan, including state updates, on every read.
        with scratch_scope(self.spark):
            path = f"{create_scratch_folder(self.spark)}/batch"
            batch.write.parquet(path)
            df = self.spark.read.schema(batch.schema).parquet(path)
            if ERROR_COLUMN in df.columns:
                errors, df = df.dropna(subset=ERROR_COLUMN).select(
                    f"{ERROR_COLUMN}.*"
                ), df.filter(isnull(ERROR_COLUMN)).drop(ERROR_COLUMN)
                if not errors.isEmpty():
                    self.append("quarantine", batch_id + 1, errors)
            self.process(df, batch_id + 1)


def transform_valid_rows(
    stream: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Transform the valid rows of a stream, and union the result with the `ERROR_COLUMN` of the invalid rows."""
    if ERROR_COLUMN not in stream.columns:
        return transform(stream)
    transformed = transform(stream.filter(isnull(ERROR_COLUMN)).drop(ERROR_COLUMN))
    return transformed.unionByName(
        stream.select(ERROR_COLUMN).dropna(), allowMissingColumns=True
    )


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so a starting query gets them when it clones the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires update output mode.

    `dropDuplicates` would shuffle all duplicates of a row to one task. An aggregation combines them map-side first.
    """
    grouped = stream.withColumn("_batch_time", current_timestamp()).groupBy(
        stream.columns
    )
    arrival_times = grouped.agg(
        F.min("_batch_time").alias("_first"), F.max("_batch_time").alias("_last")
    )
    return arrival_times.filter(col("_first") == col("_last")).select(stream.columns)
