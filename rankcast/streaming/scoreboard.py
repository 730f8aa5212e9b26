"""Per-forecaster confusion matrices, updated incrementally from the forecast and result streams."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from rankcast.domain import CAR_KEY, LABEL
from rankcast.forecasts.outcomes import filter_valid_forecasts
from rankcast.functions.racing import podium_label, served_podium
from rankcast.operators.classification import CELLS, compute_confusion_matrix
from rankcast.operators.versions import keep_latest_rows
from rankcast.session import run_concurrently
from rankcast.sources.keyed_table import KeyedTable, striped
from rankcast.sources.schemas import FORECASTS
from rankcast.sources.storage import materialize
from rankcast.streaming.job import StreamJob, transform_valid_rows

_FORECAST_DDL = "forecaster string, race_id bigint, driver_id bigint, forecast_id bigint, predicted boolean"
_RESULT_DDL = f"race_id bigint, driver_id bigint, result_id bigint, {LABEL} int"
_SCOREBOARD_DDL = ", ".join(
    ["forecaster string", *(f"{cell} bigint" for cell in CELLS)]
)


def forecasts_and_results(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Union both streams into one input for `ScoreboardStream`, so they share micro-batches and a checkpoint."""
    predicted = served_podium(col("probability")).alias("predicted")
    predictions = transform_valid_rows(
        forecasts,
        lambda df: filter_valid_forecasts(df).select(
            *FORECASTS.key, "forecast_id", predicted
        ),
    )
    labels = transform_valid_rows(
        results,
        lambda df: df.select(*CAR_KEY, "result_id", podium_label().alias(LABEL)),
    )
    return predictions.unionByName(labels, allowMissingColumns=True)


class ScoreboardStream(StreamJob):
    """Maintains each forecaster's confusion matrix in `<output>/scoreboard`, using the serving decision rule.

    A stream-stream join cannot retract a joined row when either side is updated. Instead, the latest version
    of both sides is stored, and each batch replaces the counts for only the cars it contains.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        by_race = striped("race_id")
        self.forecasts = KeyedTable(
            spark,
            f"{output}/forecasts",
            [*CAR_KEY, "forecaster"],
            _FORECAST_DDL,
            by_race,
        )
        self.results = KeyedTable(
            spark, f"{output}/results", CAR_KEY, _RESULT_DDL, by_race
        )
        self.board = KeyedTable(
            spark, f"{output}/scoreboard", ["forecaster"], _SCOREBOARD_DDL
        )

    def process(self, batch: DataFrame, version: int) -> None:
        def upsert(
            table: KeyedTable, version_column: str
        ) -> tuple[DataFrame, DataFrame]:
            """Upsert the batch into `table` and return its rows for the batch's cars before and after the upsert."""
            existing = table.fetch(batch.select(CAR_KEY), version - 1)
            incoming = batch.filter(isnotnull(version_column)).select(table.columns)
            merged = materialize(
                keep_latest_rows(
                    incoming.unionByName(existing), table.key, version_column
                )
            )
            table.write(version, merged)
            return existing, merged

        upserts = [
            partial(upsert, self.forecasts, "forecast_id"),
            partial(upsert, self.results, "result_id"),
        ]
        old_counts, new_counts = map(
            _confusion_by_forecaster, *run_concurrently(self.spark, upserts)
        )
        retractions = old_counts.withColumns({cell: -col(cell) for cell in CELLS})
        all_counts = (
            self.board.read(version - 1)
            .unionByName(retractions)
            .unionByName(new_counts)
        )
        self.board.write(
            version,
            all_counts.groupBy("forecaster").agg(
                *(F.sum(cell).alias(cell) for cell in CELLS)
            ),
        )


def _confusion_by_forecaster(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    return compute_confusion_matrix(
        forecasts.join(results, CAR_KEY), ["forecaster"], "predicted", LABEL
    )
