"""Training data preparation: the train/test split by season, class weights and feature scaling.

Models are tested on entire later seasons, since a random split would leak future data into training.
All statistics are fitted on training rows only.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from rankcast.domain import FEATURES, FIRST_TEST_SEASON, LABEL
from rankcast.functions.numbers import stddev_or_null, total
from rankcast.functions.racing import train_test_split_label
from rankcast.sources.storage import overwrite_writer
from rankcast.sources.tables import create_small_dataframe

_SCALING_DDL = (
    "feature string, feature_index int, train_mean double, train_deviation double"
)


class MissingClassError(ValueError):
    """Raised when a dataset does not contain both podium and non-podium rows."""


def require_both_classes(split_name: str, row_count: int, podium_count: int) -> None:
    if not 0 < podium_count < row_count:
        raise MissingClassError(
            f"The {split_name} rows need both classes, but {podium_count} of {row_count} are podiums."
        )


def training_rows(
    features_df: DataFrame, first_test_season: int = FIRST_TEST_SEASON
) -> DataFrame:
    return features_df.filter(col("season") < first_test_season)


def holdout_rows(
    features_df: DataFrame, first_test_season: int = FIRST_TEST_SEASON
) -> DataFrame:
    """Return the rows from `first_test_season` onwards. Raise `ValueError` if there are none."""
    holdout_df = features_df.filter(col("season") >= first_test_season)
    if holdout_df.isEmpty():
        raise ValueError(
            f"The hold-out is empty: no feature row is of season {first_test_season} or later."
        )
    return holdout_df


def write_train_test_split(
    features_df: DataFrame, output_dir: str, first_test_season: int = FIRST_TEST_SEASON
) -> DataFrame:
    """Write `<output_dir>/split/side=train` and `side=test`, and return both. Raise if the hold-out is empty."""
    split_df = features_df.withColumn("side", train_test_split_label(first_test_season))
    path = f"{output_dir}/split"
    overwrite_writer(split_df).parquet(path, partitionBy="side")
    stored_df = features_df.sparkSession.read.schema(split_df.schema).parquet(path)
    holdout_rows(stored_df.filter(col("side") == "test"), first_test_season)
    return stored_df


def describe_split(split_df: DataFrame) -> DataFrame:
    """Return the row, podium and race counts and the season range of each split."""
    return split_df.groupBy("side").agg(
        count("*").alias("row_count"),
        F.sum(LABEL).alias("podiums"),
        count_distinct("race_id").alias("race_count"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )


def compute_class_weights(df: DataFrame) -> DataFrame:
    """Return the row count and balanced weight of each class present, so all classes have equal total weight."""
    counts_df = df.groupBy(LABEL).agg(count("*").alias("row_count"))
    summary_df = counts_df.agg(
        collect_list(struct(LABEL, "row_count")).alias("classes"),
        avg("row_count").alias("even"),
    )
    return summary_df.select(inline("classes"), "even").select(
        LABEL, "row_count", (col("even") / col("row_count")).alias("weight")
    )


@dataclass(frozen=True)
class Scaling:
    """Each feature's training mean and population standard deviation (1 if constant), in model input order."""

    moments: dict[str, tuple[float, float]]

    @property
    def features(self) -> list[str]:
        return list(self.moments)

    @staticmethod
    def aggregates(features: Sequence[str]) -> list[Column]:
        return [
            struct(avg(name), coalesce(stddev_or_null(col(name)), lit(1.0))).alias(name)
            for name in features
        ]

    @classmethod
    def from_aggregates(cls, row: Row, features: Sequence[str]) -> "Scaling":
        return cls({name: tuple(row[name]) for name in features})

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> "Scaling":
        return cls.from_aggregates(df.agg(*cls.aggregates(features)).first(), features)

    def formulas(self) -> dict[str, str]:
        """Return the SQL expression that standardises each feature. It yields null if the training set was empty."""
        return {
            name: (
                "double(null)"
                if mean is None
                else f"({name} - double('{mean!r}')) / double('{stddev!r}')"
            )
            for name, (mean, stddev) in self.moments.items()
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its standardised value."""
        return df.withColumns(
            {name: F.expr(expr) for name, expr in self.formulas().items()}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, index, *moments)
            for index, (name, moments) in enumerate(self.moments.items())
        ]
        return create_small_dataframe(spark, rows, _SCALING_DDL)

    def save(self, spark: SparkSession, path: str) -> None:
        overwrite_writer(self.to_table(spark).coalesce(1)).json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaling":
        rows = sorted(
            spark.read.json(path, _SCALING_DDL).collect(),
            key=lambda row: row.feature_index,
        )
        return cls({row.feature: (row.train_mean, row.train_deviation) for row in rows})


@dataclass(frozen=True)
class TrainingSet:
    """Labelled training data and the statistics needed to fit a model, computed in a single pass."""

    rows: DataFrame
    row_count: int
    podiums: int
    scaling: Scaling

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> "TrainingSet":
        counts = [count("*").alias("row_count"), total(LABEL).alias("podiums")]
        stats = df.agg(*counts, *Scaling.aggregates(features)).first()
        require_both_classes("training", stats.row_count, stats.podiums)
        return cls(
            df, stats.row_count, stats.podiums, Scaling.from_aggregates(stats, features)
        )

    def without(self, features: Sequence[str]) -> "TrainingSet":
        remaining_moments = {
            name: moments
            for name, moments in self.scaling.moments.items()
            if name not in features
        }
        return replace(self, scaling=Scaling(remaining_moments))

    def weight(self) -> Column:
        """Return the class-balanced sample weight, normalised so that the weights sum to the row count."""
        class_size = when(col(LABEL) == 1, self.podiums).otherwise(
            self.row_count - self.podiums
        )
        return self.row_count / 2 / class_size
