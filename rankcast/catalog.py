"""The named queries of all topics. Each takes a session and the folder that holds the input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rankcast.features import queries as features
from rankcast.forecasts import queries as forecasts
from rankcast.ingest import queries as ingest
from rankcast.models import queries as models
from rankcast.serving import queries as serving
from rankcast.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for topic in (ingest, features, models, forecasts, serving, streaming)
    for name, member in vars(topic).items()
    if inspect.isfunction(member)
    and member.__module__ == topic.__name__
    and not name.startswith("_")
}
