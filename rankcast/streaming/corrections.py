"""Streaming job that applies corrections to the stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from rankcast.domain import CAR_KEY
from rankcast.features.timeline import deduplicate_results
from rankcast.ingest.corrections import RULED_COLUMNS, winning_rulings
from rankcast.operators.joins import semi_join
from rankcast.sources.keyed_table import DELETED, KeyedTable, striped
from rankcast.streaming.job import StreamJob

_CAR_KEY_DDL = "race_id bigint, driver_id bigint"
_RESULT_DDL = f"{_CAR_KEY_DDL}, constructor_id bigint, grid int, position_order int, status_id bigint"
_CORRECTION_DDL = f"{_CAR_KEY_DDL}, correction_id bigint"


class CorrectionStream(StreamJob):
    """Merges corrections into `<output>/results`, which is initialized from `initial_results`.

    Spark's keyed state holds each car's latest correction, including withdrawals, so a late-arriving older
    correction has no effect. Each batch writes only its cars' latest corrections, without reading the table.
    """

    def __init__(self, spark: SparkSession, output: str, initial_results: DataFrame):
        super().__init__(spark, output)
        self.results = KeyedTable(
            spark, f"{output}/results", CAR_KEY, _RESULT_DDL, striped("race_id")
        )
        self.rulings = KeyedTable(
            spark, f"{output}/rulings", CAR_KEY, _CORRECTION_DDL, striped("race_id")
        )
        self.results.write(0, deduplicate_results(initial_results))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return winning_rulings(stream)

    def process(self, batch: DataFrame, version: int) -> None:
        self.results.write(version, batch.withColumnRenamed("withdrawn", DELETED))
        self.rulings.write(version, batch)

    def ruled_results(self) -> DataFrame:
        """Return each corrected car's latest correction id and its current stored result, if any."""
        corrections = self.rulings.read()
        stored_results = semi_join(
            self.results.read(), corrections, CAR_KEY
        ).withColumn("stored", lit(True))
        return corrections.join(stored_results, CAR_KEY, "left").select(
            *CAR_KEY,
            "correction_id",
            isnotnull("stored").alias("present"),
            *RULED_COLUMNS,
        )
