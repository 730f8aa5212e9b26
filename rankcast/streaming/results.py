"""Streaming jobs over race results: current form, feature table updates and model retraining."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_list, count, inline, struct

from rankcast.domain import (
    CAR_KEY,
    DEFAULT_RULES,
    ENTRY_COLUMNS,
    FORM_RACES,
    FeatureRules,
)
from rankcast.features.repair import FeatureStore
from rankcast.features.timeline import RACE_ORDER, deduplicate_results, with_calendar
from rankcast.models.bundle import get_latest_version, save_bundle
from rankcast.models.classifiers import DEFAULT_FOREST, ForestModel, ForestSettings
from rankcast.models.preparation import MissingClassError, TrainingSet
from rankcast.operators.joins import semi_join
from rankcast.operators.versions import last_n_per_key
from rankcast.sources.keyed_table import KeyedTable, striped
from rankcast.sources.tables import RaceTables
from rankcast.streaming.job import StreamJob

logger = logging.getLogger(__name__)

_FINISH_COLUMNS = [*RACE_ORDER, "result_id", "position_order"]
_FORM_DDL = (
    "driver_id bigint, last_race_id bigint, current_form double, positions_used bigint, "
    "recent array<struct<race_day: int, race_id: bigint, result_id: bigint, position_order: int>>"
)


class CurrentFormStream(StreamJob):
    """Maintains each driver's form after their latest race in `<output>/current_form`.

    Results can be updated but never deleted, so a race that drops out of a driver's five-race window cannot
    re-enter it. Those five races, stored in the driver's row, are the only history needed.
    """

    def __init__(self, spark: SparkSession, output: str, races: DataFrame):
        super().__init__(spark, output)
        self.races = races
        self.form = KeyedTable(
            spark,
            f"{output}/current_form",
            ["driver_id"],
            _FORM_DDL,
            striped("driver_id"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*CAR_KEY, "result_id", "position_order")

    def process(self, batch: DataFrame, version: int) -> None:
        races = semi_join(self.races, batch.select("race_id").distinct(), ["race_id"])
        previous_form = self.form.fetch(batch.select("driver_id"), version - 1)
        finishes = with_calendar(batch, races).select("driver_id", *_FINISH_COLUMNS)
        finishes = deduplicate_results(
            finishes.unionByName(previous_form.select("driver_id", inline("recent")))
        )
        form = (
            last_n_per_key(finishes, ["driver_id"], RACE_ORDER, FORM_RACES)
            .groupBy("driver_id")
            .agg(
                F.max(struct(RACE_ORDER))["race_id"].alias("last_race_id"),
                avg("position_order").alias("current_form"),
                count("position_order").alias("positions_used"),
                collect_list(struct(_FINISH_COLUMNS)).alias("recent"),
            )
        )
        self.form.write(version, form)


class FeatureTableStream(StreamJob):
    """Maintains the feature table for all results received so far in `<output>/features`.

    The calendar and standings in `tables` are static, and its results are ignored. The first batch runs a
    full build. Later batches recompute only the rows that their new or revised results can affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        tables: RaceTables,
        rules: FeatureRules = DEFAULT_RULES,
    ):
        super().__init__(spark, output)
        self.tables = tables
        self.store = FeatureStore(spark, output, rules)
        self.features = self.store.features

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*ENTRY_COLUMNS, "result_id", "grid", "position_order")

    def process(self, batch: DataFrame, version: int) -> None:
        if not self.features.has(version):
            update = self.store.fill if version == 1 else self.store.add_results
            update(version, self.tables._replace(results=batch))


class Retrainer(FeatureTableStream):
    """Retrains a random forest on all feature rows after each batch and publishes it to `<output>/model`.

    The trigger interval sets the retraining frequency. A `HotSwapScorer` picks up the new versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        tables: RaceTables,
        rules: FeatureRules = DEFAULT_RULES,
        forest: ForestSettings = DEFAULT_FOREST,
    ):
        super().__init__(spark, output, tables, rules)
        self.forest = forest

    def process(self, batch: DataFrame, version: int) -> None:
        super().process(batch, version)
        if (
            self.features.last_version() != version
            or get_latest_version(self.spark, self.output) == version
        ):
            return
        try:
            training_set = TrainingSet.of(self.features.read(version))
        except MissingClassError as error:
            logger.warning("No model is published for batch %d. %s", version, error)
            return
        save_bundle(
            self.spark, ForestModel.fit(training_set, self.forest), self.output, version
        )
