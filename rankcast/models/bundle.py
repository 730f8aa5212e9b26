"""Save and load a model, its scaling and its feature order as a single bundle.

A bundle is a standard MLlib `PipelineModel`, so any Spark application can load it. Each is a versioned
folder under `<folder>/model`, and the latest complete version is the active one. Saves are therefore atomic:
the active model changes only when a save completes, and a failed save has no effect. Cleanup of older bundles
is left to a retention policy.
"""

import json
import time
from functools import partial, reduce
from itertools import accumulate

from pyspark.ml import PipelineModel
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from rankcast.models.classifiers import ForestModel, PodiumModel
from rankcast.models.preparation import Scaling
from rankcast.session import run_concurrently
from rankcast.sources.storage import (
    list_completed_numbers,
    numbered_folder,
    overwrite_writer,
)
from rankcast.sources.tables import create_small_dataframe

_SCALING_FOLDER = "scaling"


def save_bundle(
    spark: SparkSession, model: PodiumModel, folder: str, version: int | None = None
) -> None:
    """Save a bundle, by default as the next version. The scaling is written last and acts as the commit marker."""
    path = bundle_path(
        spark, folder, version or (get_latest_version(spark, folder) or 0) + 1
    )
    stages = model.pipeline.stages
    uids = [stage.uid for stage in model.pipeline.stages]
    metadata = {
        "class": "org.apache.spark.ml.PipelineModel",
        "timestamp": time.time_ns() // 10**6,
        "sparkVersion": spark.version,
        "uid": model.pipeline.uid,
        "paramMap": {"stageUids": uids},
        "defaultParamMap": {},
    }
    writes = [
        partial(stage.write().overwrite().save, stage_path)
        for stage, stage_path in zip(stages, _stage_paths(path, uids))
    ]
    metadata_writer = overwrite_writer(
        create_small_dataframe(spark, [(json.dumps(metadata),)], "value string")
    )
    run_concurrently(
        spark, [*writes, partial(metadata_writer.text, f"{path}/metadata")], len(stages)
    )
    model.scaling.save(spark, f"{path}/{_SCALING_FOLDER}")


def load_bundle(
    spark: SparkSession, folder: str, version: int | None = None
) -> PodiumModel:
    """Load a model of any type using only its stored bundle. Defaults to the latest version."""
    path = bundle_path(spark, folder, version)
    uids = DefaultParamsReader.loadMetadata(path, spark)["paramMap"]["stageUids"]
    reads = [
        partial(DefaultParamsReader.loadParamsInstance, stage_path, spark)
        for stage_path in _stage_paths(path, uids)
    ]
    *stages, scaling = run_concurrently(
        spark,
        [*reads, partial(Scaling.load, spark, f"{path}/{_SCALING_FOLDER}")],
        len(uids),
    )
    return PodiumModel.of(scaling, PipelineModel(stages))


def _stage_paths(path: str, uids: list[str]) -> list[str]:
    """Return MLlib's stage paths, so that stages can be saved and loaded concurrently. MLlib does so sequentially."""
    return [
        PipelineSharedReadWrite.getStagePath(uid, index, len(uids), f"{path}/stages")
        for index, uid in enumerate(uids)
    ]


def get_latest_version(spark: SparkSession, folder: str) -> int | None:
    """Return the latest complete version, ignoring any that are still being written."""
    return max(
        list_completed_numbers(spark, f"{folder}/model", "version", _SCALING_FOLDER),
        default=None,
    )


def bundle_path(spark: SparkSession, folder: str, version: int | None = None) -> str:
    """Return the path of a bundle. Defaults to the latest version."""
    version = version or get_latest_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"{folder} holds no complete model bundle.")
    return numbered_folder(f"{folder}/model", "version", version)


def completion_glob(folder: str) -> str:
    """Return a glob for the paths that, once fully written, mark a bundle as complete."""
    return f"{folder}/model/version-*/{_SCALING_FOLDER}"


def read_forest_nodes(spark: SparkSession, path: str, forest: ForestModel) -> DataFrame:
    """Read the MLlib node data of `forest` from the bundle at `path`, numbering `tree` across all sub-forests."""
    tree_offsets = accumulate(
        (subforest.getNumTrees for subforest in forest.groves), initial=0
    )
    node_dfs = (
        spark.read.parquet(f"{path}/stages/*_{subforest.uid}/data").selectExpr(
            f"treeID + {offset} as tree", "nodeData.*"
        )
        for subforest, offset in zip(forest.groves, tree_offsets)
    )
    return reduce(DataFrame.union, node_dfs)


def compare_scores(
    first_model: PodiumModel, second_model: PodiumModel, df: DataFrame
) -> DataFrame:
    """Count the rows that two models score differently. The second model receives the columns in reverse order."""
    scored = first_model.score(df.select(first_model.scaling.features), "first")
    scored = second_model.score(scored.select(scored.columns[::-1]), "second")
    scores_match = F.abs(col("first") - col("second")) <= 1e-12
    return scored.agg(
        count("*").alias("rows_compared"),
        count_if(~scores_match.eqNullSafe(True)).alias("rows_differing"),
    )
