"""Podium classifiers trained with MLlib: a logistic regression baseline and a random forest."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property, partial
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, rint, sequence, when

from rankcast.domain import CAR_KEY, LABEL, SEED
from rankcast.functions.numbers import sigmoid, uniform
from rankcast.models.leaves import Scorer, build_forest_scorer
from rankcast.models.preparation import Scaling, TrainingSet
from rankcast.operators.versions import first_n_per_key
from rankcast.session import run_concurrently
from rankcast.sources.storage import materialize
from rankcast.sources.tables import create_small_dataframe

MAX_ITERATIONS = 1000

# With a tighter tolerance, the solver's line search wastes passes over the data on floating-point noise.
_GRADIENT_TOLERANCE = 1e-7

_INPUTS_COLUMN = "_inputs"
_WEIGHT_STEP = 2.0**-20

# MLlib sends all trees to every task at every tree level, so the forest is trained as several subforests (groves).
TREES_PER_SUBFOREST = 25


class ForestSettings(NamedTuple):
    """Random forest hyperparameters. By default, trees are fully grown, up to MLlib's depth limit of 30.

    Tree size increases with the training data, and the model must fit in one JVM. Each 25-tree subforest therefore
    trains on its own sample of at most `max_rows` labelled rows, which limits a tree to twice that many nodes.
    """

    trees: int = 200
    max_depth: int = 30
    max_bins: int = 64
    seed: int = SEED
    max_rows: int = 4000

    @property
    def grove_sizes(self) -> list[int]:
        num_subforests = math.ceil(self.trees / TREES_PER_SUBFOREST)
        return [
            (self.trees + index) // num_subforests for index in range(num_subforests)
        ]


DEFAULT_FOREST = ForestSettings()


@dataclass(frozen=True)
class PodiumModel(ABC):
    """A fitted MLlib pipeline that takes unscaled feature columns, with the training set's scaling statistics."""

    kind: ClassVar[str]

    scaling: Scaling
    pipeline: PipelineModel

    @staticmethod
    def of(scaling: Scaling, pipeline: PipelineModel) -> "PodiumModel":
        is_logistic = isinstance(pipeline.stages[-1], LogisticRegressionModel)
        return (LogisticModel if is_logistic else ForestModel)(scaling, pipeline)

    @abstractmethod
    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the podium probability, or null if any feature is null. Unscaled features are selected by name."""


class LogisticModel(PodiumModel):
    """A pipeline that standardises the features, assembles them and applies logistic regression."""

    kind = "logistic"

    @classmethod
    def fit(cls, training: TrainingSet, loss_weight: float = 1.0) -> "LogisticModel":
        """Fit by minimising `loss_weight` times the weighted log loss sum, plus half the coefficients' squared L2 norm.

        MLlib regularises the mean loss, so the penalty is divided by the total weight, which equals the row count.
        """
        scaled_exprs = {
            f"_scaled_{name}": expr
            for name, expr in training.scaling.formulas().items()
        }
        select_list = ", ".join(
            f"{expr} AS {name}" for name, expr in scaled_exprs.items()
        )
        scaler = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
        assembler = VectorAssembler(
            inputCols=list(scaled_exprs), outputCol=_INPUTS_COLUMN
        )
        regression = LogisticRegression(
            featuresCol=_INPUTS_COLUMN,
            labelCol=LABEL,
            weightCol="weight",
            regParam=1 / (loss_weight * training.row_count),
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=_GRADIENT_TOLERANCE,
        )
        train_df = assembler.transform(
            scaler.transform(training.rows.withColumn("weight", training.weight()))
        )
        return cls(
            training.scaling,
            PipelineModel([scaler, assembler, regression.fit(train_df)]),
        )

    def terms(self) -> dict[str, float]:
        """Return the coefficient of each standardised feature, followed by the intercept."""
        regression = self.pipeline.stages[-1]
        values = [*regression.coefficients.toArray().tolist(), regression.intercept]
        return dict(zip([*self.scaling.features, "intercept"], values, strict=True))

    def margin(self) -> Column:
        """Return the podium log odds as a plain arithmetic expression that stays within whole-stage codegen."""
        input_exprs = self.scaling.formulas() | {"intercept": "1"}
        return F.expr(
            " + ".join(
                f"{input_exprs[term]} * double('{value!r}')"
                for term, value in self.terms().items()
            )
        )

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        return df.withColumn(output_col, sigmoid(self.margin()))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return each term's coefficient and its odds ratio per standard deviation."""
        rows = [(term, value, math.exp(value)) for term, value in self.terms().items()]
        return create_small_dataframe(
            spark, rows, "term string, coefficient double, odds_ratio double"
        )


def sample_subforest_rows(training: TrainingSet, settings: ForestSettings) -> DataFrame:
    """Return a stratified sample per subforest (`grove`), taking the rows with the lowest seeded hashes."""
    positive_sample_size = min(
        math.ceil(settings.max_rows * training.podiums / training.row_count),
        settings.max_rows - 1,
    )
    is_podium = col(LABEL) == 1
    sample_size = when(is_podium, positive_sample_size).otherwise(
        settings.max_rows - positive_sample_size
    )
    class_size = when(is_podium, training.podiums).otherwise(
        training.row_count - training.podiums
    )
    subforest_ids = explode(sequence(lit(0), lit(len(settings.grove_sizes) - 1))).alias(
        "grove"
    )
    exploded_df = training.rows.select(
        *CAR_KEY, LABEL, *training.scaling.features, subforest_ids
    )
    sample_hash = uniform(settings.seed, "grove", *CAR_KEY)
    # Pre-filter so that ranking shuffles only slightly more rows than each sample needs, regardless of input size.
    candidates_df = exploded_df.filter(
        sample_hash * class_size < 1.1 * sample_size + 200
    )
    ranked_df = first_n_per_key(
        candidates_df,
        ["grove", LABEL],
        [sample_hash, *CAR_KEY],
        settings.max_rows,
        "place",
    )
    return ranked_df.filter(col("place") <= sample_size).drop("place")


class ForestModel(PodiumModel):
    """A pipeline that assembles the features, applies the subforests and averages over all their trees.

    Like MLlib's own classifiers, it adds a `probability` vector and the most likely class as `prediction`.
    """

    kind = "forest"

    @classmethod
    def fit(
        cls, training: TrainingSet, settings: ForestSettings = DEFAULT_FOREST
    ) -> "ForestModel":
        """Train the subforests concurrently. The same data and settings give the same forest on any cluster.

        MLlib's bootstrap sampling depends on row order, so rows are partitioned and sorted deterministically.
        Weights are rounded to a binary fraction so that their sums don't depend on the order of addition.
        """
        features = training.scaling.features
        sampled_df = materialize(sample_subforest_rows(training, settings))
        assembler = VectorAssembler(
            inputCols=features, outputCol=_INPUTS_COLUMN, handleInvalid="keep"
        )
        weight = rint(training.weight() / _WEIGHT_STEP) * _WEIGHT_STEP

        def fit_subforest(
            subforest_id: int, num_trees: int
        ) -> RandomForestClassificationModel:
            train_df = (
                sampled_df.filter(col("grove") == subforest_id)
                .coalesce(1)
                .sortWithinPartitions(*features, *CAR_KEY)
            )
            classifier = RandomForestClassifier(
                featuresCol=_INPUTS_COLUMN,
                labelCol=LABEL,
                weightCol="weight",
                probabilityCol=f"grove_{subforest_id}_probability",
                numTrees=num_trees,
                maxDepth=settings.max_depth,
                maxBins=settings.max_bins,
                featureSubsetStrategy=str(math.isqrt(len(features))),
                seed=settings.seed + subforest_id,
                cacheNodeIds=True,
                checkpointInterval=-1,
            )
            model = classifier.fit(
                assembler.transform(train_df).withColumn("weight", weight)
            )
            # Copying drops the training summary, which would otherwise be sent to every scoring task.
            return model.copy().setRawPredictionCol("").setPredictionCol("")

        subforests = run_concurrently(
            sampled_df.sparkSession,
            [partial(fit_subforest, *args) for args in enumerate(settings.grove_sizes)],
        )
        return cls(
            training.scaling,
            PipelineModel([assembler, *subforests, *_build_voting_stages(subforests)]),
        )

    @property
    def groves(self) -> list[RandomForestClassificationModel]:
        return [
            stage
            for stage in self.pipeline.stages
            if isinstance(stage, RandomForestClassificationModel)
        ]

    @property
    def tree_count(self) -> int:
        return sum(subforest.getNumTrees for subforest in self.groves)

    @cached_property
    def _scorer(self) -> Scorer:
        return build_forest_scorer(SparkSession.active(), self.groves)

    def score(
        self, df: DataFrame, output_col: str = "probability", leaves: str | None = None
    ) -> DataFrame:
        """Add the podium probability. If set, `leaves` names an extra array column with one leaf index per tree.

        Scoring uses a vectorised Arrow UDF whose probabilities match the pipeline's exactly.
        """
        features = self.scaling.features
        scorer = self._scorer

        @arrow_udf(
            "struct<chance: double, leaves: array<int>>"
            if leaves
            else "struct<chance: double>"
        )
        def score_batch(*columns: pa.Array) -> pa.Array:
            probabilities, leaf_indices = scorer(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            fields = {"chance": probabilities}
            if leaves:
                offsets = pa.array(
                    np.arange(len(probabilities) + 1) * len(leaf_indices), pa.int32()
                )
                fields["leaves"] = pa.ListArray.from_arrays(
                    offsets, np.stack(leaf_indices).T.ravel()
                )
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        prediction = score_batch(*(col(name).cast("double") for name in features))
        has_all_features = F.expr(
            " and ".join(f"{name} is not null" for name in features)
        )
        new_cols = {output_col: when(has_all_features, prediction["chance"])}
        if leaves:
            new_cols[leaves] = prediction["leaves"]
        passthrough_cols = [name for name in df.columns if name not in new_cols]
        return df.withColumns(new_cols).select(*passthrough_cols, *new_cols)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank the features by mean decrease in Gini impurity, normalised to sum to 1."""
        impurity_decrease = sum(
            subforest.featureImportances.toArray() * subforest.getNumTrees
            for subforest in self.groves
        )
        importances = (impurity_decrease / (impurity_decrease.sum() or 1.0)).tolist()
        ranking = np.argsort(-impurity_decrease, kind="stable").tolist()
        rows = [
            (self.scaling.features[index], index, importances[index], rank)
            for rank, index in enumerate(ranking, 1)
        ]
        return create_small_dataframe(
            spark,
            rows,
            "feature string, feature_index int, importance double, importance_rank int",
        )


def _build_voting_stages(
    subforests: list[RandomForestClassificationModel],
) -> list[SQLTransformer | VectorAssembler]:
    """Return built-in stages that average the subforests. SQL can only read a vector as a string, which is lossless."""
    votes_sql = " + ".join(
        f"from_json(string({model.getProbabilityCol()}), 'array<double>')[1] * {model.getNumTrees}"
        for model in subforests
    )
    probability_sql = f"SELECT *, ({votes_sql}) / {sum(model.getNumTrees for model in subforests)} AS _podium FROM __THIS__"
    statement = f"SELECT *, 1 - _podium AS _no_podium, double(_podium > 0.5) AS prediction FROM ({probability_sql})"
    return [
        SQLTransformer(statement=statement),
        VectorAssembler(inputCols=["_no_podium", "_podium"], outputCol="probability"),
    ]
