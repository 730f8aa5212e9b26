"""Streaming jobs that score requests and count how many pass validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rankcast.models.bundle import load_bundle, get_latest_version
from rankcast.operators.joins import semi_join
from rankcast.serving.requests import (
    HEALTH_COUNTS,
    REJECTED_DDL,
    RESPONSE_DDL,
    build_responses,
    decode_requests,
    health_aggregates,
    rejected_requests,
)
from rankcast.sources.keyed_table import KeyedTable
from rankcast.sources.storage import materialize
from rankcast.streaming.job import StreamJob, deduplicate_stream


class RequestScorer(StreamJob):
    """Scores each request exactly once, even if it is redelivered, using a model loaded at startup.

    Each batch appends a partition to `<output>/responses` and to `<output>/rejected`.
    """

    response_ddl = RESPONSE_DDL

    def __init__(self, spark: SparkSession, output: str, model_folder: str):
        super().__init__(spark, output)
        self.model_folder = model_folder
        self.model_version = get_latest_version(spark, model_folder)
        self.model = load_bundle(spark, model_folder, self.model_version)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union all decoded requests with an id-only row per new request, keeping payloads out of the state store."""
        decoded = decode_requests(stream.select("request_id", "payload"))
        return decoded.unionByName(
            deduplicate_stream(stream.select("request_id")), allowMissingColumns=True
        )

    def process(self, batch: DataFrame, version: int) -> None:
        decoded = batch.filter("valid is not null")
        new_ids = batch.filter("valid is null")
        requests = materialize(semi_join(decoded, new_ids, ["request_id"]).distinct())
        self.append("rejected", version, rejected_requests(requests))
        self.append("responses", version, self.answer(requests))

    def answer(self, decoded: DataFrame) -> DataFrame:
        return build_responses(decoded, self.model)

    def responses(self) -> DataFrame:
        return self.read_log("responses", self.response_ddl)

    def rejected(self) -> DataFrame:
        return self.read_log("rejected", REJECTED_DDL)


class HotSwapScorer(RequestScorer):
    """A scorer that switches to the latest model bundle between batches, without a restart.

    Each response includes the `model_version` that produced it. The model folder must already contain a bundle.
    """

    response_ddl = f"{RESPONSE_DDL}, model_version int"

    def answer(self, decoded: DataFrame) -> DataFrame:
        latest_version = get_latest_version(self.spark, self.model_folder)
        if latest_version not in (None, self.model_version):
            self.model, self.model_version = (
                load_bundle(self.spark, self.model_folder, latest_version),
                latest_version,
            )
        return (
            super().answer(decoded).withColumn("model_version", lit(self.model_version))
        )


class RequestHealthStream(StreamJob):
    """Maintains daily counts of valid and rejected requests in `<output>/daily_counts`."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        ddl = ", ".join(
            ["request_day date", *(f"{name} bigint" for name in HEALTH_COUNTS)]
        )
        self.daily_counts = KeyedTable(
            spark, f"{output}/daily_counts", ["request_day"], ddl
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        request_day = col("received_at").cast("date").alias("request_day")
        return deduplicate_stream(
            decode_requests(stream).select("request_id", request_day, "errors")
        )

    def process(self, batch: DataFrame, version: int) -> None:
        increments = batch.groupBy("request_day").agg(*health_aggregates())
        existing = semi_join(
            self.daily_counts.read(version - 1), increments, ["request_day"]
        )
        totals = [F.sum(name).alias(name) for name in HEALTH_COUNTS]
        self.daily_counts.write(
            version,
            increments.unionByName(existing).groupBy("request_day").agg(*totals),
        )
