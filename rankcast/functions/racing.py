"""Column expressions for racing rules and podium classification."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, unix_date, when

from rankcast.domain import (
    DECISION_THRESHOLD,
    HISTORY_FEATURES,
    MAX_GRID,
    MIN_GRID,
    PODIUM_PLACES,
)
from rankcast.functions.numbers import finite_or_null

_UNDATED_SORT_KEY = 2**31 - 1


def podium_label(
    position_col: str = "position_order", places: int = PODIUM_PLACES
) -> Column:
    """Return 1 for a finish in the top `places`, otherwise 0, including when the position is null."""
    return when(col(position_col) <= places, 1).otherwise(0)


def date_sort_key(date_col: str) -> Column:
    """Return a non-null sort key in days since the epoch, with undated races sorted last."""
    return coalesce(unix_date(date_col), lit(_UNDATED_SORT_KEY))


def train_test_split_label(first_test_season: int) -> Column:
    """Return 'train' for seasons before `first_test_season`, otherwise 'test'."""
    return when(col("season") < first_test_season, "train").otherwise("test")


def is_servable_grid(grid: Column) -> Column:
    return coalesce(grid.between(MIN_GRID, MAX_GRID), lit(False))


def is_scorable() -> Column:
    """Check whether all seven feature columns of a row are valid model inputs."""
    finite_checks = (finite_or_null(col(name)).isNotNull() for name in HISTORY_FEATURES)
    return reduce(and_, finite_checks, is_servable_grid(col("grid")))


def evaluated_podium(
    probability: Column, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Predict a podium for evaluation. It must be the likelier class, so a tie at the threshold is negative."""
    return probability > threshold


def served_podium(probability: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Predict a podium for serving, where the threshold is inclusive."""
    return probability >= threshold
