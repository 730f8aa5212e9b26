"""Arithmetic that behaves the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    exp,
    greatest,
    lit,
    log1p,
    shiftrightunsigned,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

TOLERANCE = 1e-9


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 rather than null for empty input."""
    return coalesce(F.sum(value), lit(0))


def differs(left: Column, right: Column) -> Column:
    """Return true if exactly one value is null or the values differ by more than `TOLERANCE`."""
    return coalesce(F.abs(left - right) > TOLERANCE, left.isNull() != right.isNull())


def stddev_or_null(value: Column) -> Column:
    """Return the population standard deviation, or null for a constant, where rounding may not give exactly 0."""
    return when(F.min(value) < F.max(value), stddev_pop(value))


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    return try_divide(covar_pop(x, y), stddev_or_null(x) * stddev_or_null(y))


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def negative_log_sigmoid(margin: Column) -> Column:
    """Compute `-log(sigmoid(margin))` in a numerically stable form that stays finite for extreme margins."""
    return greatest(-margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) * 2.0**-53
