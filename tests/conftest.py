import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rankcast.features.table import build_features
from rankcast.models.bundle import save_bundle
from rankcast.models.classifiers import ForestModel
from rankcast.models.preparation import TrainingSet, training_rows
from rankcast.session import start_session
from rankcast.sources.storage import materialize
from rankcast.sources.tables import RaceTables
from tests import brute_force
from tests.messy_tables import write_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "rankcast-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory):
    return write_messy_tables(tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory, messy_folder):
    folder = tmp_path_factory.mktemp("empty")
    for path in Path(messy_folder).iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), folder / path.name)
    return str(folder)


@pytest.fixture(scope="session")
def features(spark, small_folder):
    return materialize(build_features(RaceTables.read(spark, small_folder)))


@pytest.fixture(scope="session")
def feature_rows(features):
    return features.toPandas()


@pytest.fixture(scope="session")
def exact_baseline(feature_rows):
    return brute_force.ReferenceLogisticRegression(feature_rows.query("season < 2023"))


@pytest.fixture(scope="session")
def training(features):
    return TrainingSet.of(training_rows(features))


@pytest.fixture(scope="session")
def forest(training):
    return ForestModel.fit(training)


@pytest.fixture(scope="session")
def model_folder(spark, forest, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("bundle"))
    save_bundle(spark, forest, folder)
    return folder
