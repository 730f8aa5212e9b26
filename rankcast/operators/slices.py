"""Ordered window functions that stay parallel under data skew.

A plain window sends each group to one task. `Slices.plan` detects oversized groups from a sample and
picks boundaries that range-partition them into slices. Windows then run over all rows, per group and
slice, and each slice receives the rows or aggregates it needs from preceding slices. Boundaries affect
only load balancing, never results, and without oversized groups the plan is a plain window.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    get,
    greatest,
    lit,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from rankcast.functions.numbers import uniform

# Target number of rows from one group for a single task.
SLICE_ROWS_SETTING = "spark.rankcast.sliceRows"
DEFAULT_SLICE_ROWS = 25_000

# Beyond USUAL_SLICES, slices grow up to MAX_SLICE_ROWS before more are added. This keeps the sample collected
# to the driver proportional to the number of tasks, as in Spark's own range partitioning.
USUAL_SLICES = 8192
MAX_SLICE_ROWS = 10_000_000
_SAMPLES_PER_SLICE = 40

SLICE_COLUMN = "_slice"


class _SamplePoint(NamedTuple):
    """A sampled row, as JSON. `group` omits the sort columns, so it sorts before every row in the group."""

    group: str
    place: str
    counted: bool


class _SliceBoundary(NamedTuple):
    """The start of a slice, and the start of its overlap with preceding slices."""

    start: str
    lead_in: str


@dataclass(frozen=True)
class Slices:
    """A plan for range-partitioning the groups of `keys`, each sorted ascending by `order`."""

    keys: Sequence[str]
    order: Sequence[str]
    points: Sequence[_SamplePoint] = ()
    points_per_slice: int = _SAMPLES_PER_SLICE
    point_type: StructType | None = None
    is_oversized: Column | None = None

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sample_keys: Sequence[str] = (),
        counted: str | None = None,
    ) -> "Slices":
        """Choose slice boundaries from a sample of the `rows` to be windowed. Scans them eagerly.

        Sampling hashes `sample_keys`, which default to the keys and sort columns. Use columns that Spark
        can filter on at the scan, or pass a materialized table. See `look_back` for `counted`.
        """
        slice_rows, points_per_slice = _slice_size(rows)
        sort_cols = [*keys, *order]
        group_hash = xxhash64(lit(0), *keys)
        sizes = (
            cls.sample(rows, sample_keys or sort_cols)
            .groupBy(group_hash)
            .count()
            .filter(col("count") >= 2 * points_per_slice)
        )
        oversized = dict(sizes.limit(USUAL_SLICES).collect())
        if not oversized:
            return cls(keys, order)

        collected_all = len(oversized) < USUAL_SLICES
        sample_count = (
            sum(oversized.values())
            if collected_all
            else sizes.agg(F.sum("count")).first()[0]
        )
        scale_factor = max(
            1.0,
            min(
                sample_count / points_per_slice / USUAL_SLICES,
                MAX_SLICE_ROWS / slice_rows,
            ),
        )
        if not collected_all:
            oversized = dict(
                sizes.filter(
                    col("count") >= 2 * points_per_slice * scale_factor
                ).collect()
            )

        is_oversized = group_hash.isin(list(oversized))
        points = (
            cls.sample(rows, sample_keys or sort_cols, scale_factor)
            .filter(is_oversized)
            .groupBy(sort_cols)
            .agg(F.max(counted or lit(True)).alias("_counted"))
            .orderBy(sort_cols)
            .limit(2 * round(sample_count / scale_factor) + points_per_slice)
            .select(to_json(struct(*keys)), to_json(struct(sort_cols)), "_counted")
            .collect()
        )
        point_type = rows.select(sort_cols).schema.toNullable()
        return cls(
            keys,
            order,
            [_SamplePoint(*row) for row in points],
            points_per_slice,
            point_type,
            is_oversized,
        )

    @staticmethod
    def sample(
        rows: DataFrame, sample_keys: Sequence[str], downsample_factor: float = 1.0
    ) -> DataFrame:
        """Return the sample `plan` uses. Once materialized, it can replace `rows` in plans with these `sample_keys`."""
        slice_rows, points_per_slice = _slice_size(rows)
        return rows.filter(
            uniform(0, *sample_keys) < points_per_slice / slice_rows / downsample_factor
        )

    @property
    def cut_count(self) -> int:
        return len(self._cuts())

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add `SLICE_COLUMN`, an index from 0 to `cut_count` that is non-decreasing in each group's sort order."""
        return self._count_passed(
            rows, [boundary.start for boundary in self._cuts()], SLICE_COLUMN
        )

    def look_back(
        self,
        rows: DataFrame,
        max_lag: int,
        columns: Callable[[WindowSpec], dict[str, Column]],
        counted: str | None = None,
    ) -> DataFrame:
        """Add window `columns` that read at most `max_lag` preceding rows.

        Slices overlap: each also gets copies of the rows from `max_lag` sample points before its start.
        Sample points are actual rows, so the overlap is always large enough and one pass suffices.

        If `counted` names a boolean column, only rows where it is true count toward `max_lag` or can be
        read by later rows, and they sort after other rows with the same sort key.
        """
        order = [*self.order, counted] if counted else self.order
        boundaries = self._cuts(max_lag)
        if not boundaries:
            return rows.withColumns(
                columns(Window.partitionBy(*self.keys).orderBy(*order))
            )

        rows = self._count_passed(
            self.assign(rows),
            [boundary.lead_in for boundary in boundaries],
            "_last_borrower",
        )
        last_slice = (
            when(col(counted), col("_last_borrower")).otherwise(col(SLICE_COLUMN))
            if counted
            else "_last_borrower"
        )
        return (
            rows.withColumn("_host", explode(sequence(SLICE_COLUMN, last_slice)))
            .withColumns(
                columns(Window.partitionBy(*self.keys, "_host").orderBy(*order))
            )
            .filter(col("_host") == col(SLICE_COLUMN))
            .drop(SLICE_COLUMN, "_last_borrower", "_host")
        )

    def running_sums(self, rows: DataFrame, values: dict[str, Column]) -> DataFrame:
        """Add each value's running sum per group, including the current row. Values must not be null."""
        return self._running(
            rows,
            values,
            F.sum,
            lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
        )

    def running_maxima(self, rows: DataFrame, values: dict[str, Column]) -> DataFrame:
        """Add each value's running maximum per group, including the current row and ignoring nulls."""
        return self._running(rows, values, F.max, greatest)

    def _cuts(self, max_lag: int = 1) -> list[_SliceBoundary]:
        boundaries = []
        for group, points in groupby(self.points, key=lambda point: point.group):
            recent_points = deque([group], maxlen=max_lag)
            for index, point in enumerate(points, 1):
                if index % self.points_per_slice == 0:
                    boundaries.append(
                        _SliceBoundary(point.place, lead_in=recent_points[0])
                    )
                if point.counted:
                    recent_points.append(point.place)
        return boundaries

    def _count_passed(self, rows: DataFrame, places: list[str], name: str) -> DataFrame:
        """Add the number of boundaries in `places` (ascending) at or before each row of an oversized group.

        Uses a binary search with one projection per step, so that it stays within whole-stage codegen.
        """
        rows = rows.withColumn(name, lit(0))
        index = col(name)
        if not places:
            return rows
        sort_key = struct(*self.keys, *self.order).cast(self.point_type)
        rows = rows.withColumn("_place", when(self.is_oversized, sort_key))
        for step in reversed(range(len(places).bit_length())):
            pivots = ",".join(places[2**step - 1 :: 2 ** (step + 1)])
            pivot = get(
                from_json(lit(f"[{pivots}]"), ArrayType(self.point_type)), index
            )
            rows = rows.withColumn(
                name, 2 * index + when(pivot <= col("_place"), 1).otherwise(0)
            )
        return rows.drop("_place")

    def _running(
        self,
        rows: DataFrame,
        values: dict[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        def build_running_aggs(*partition_cols: str) -> dict[str, Column]:
            window = Window.partitionBy(*partition_cols).orderBy(*self.order)
            frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            return {
                name: aggregate(value).over(frame) for name, value in values.items()
            }

        if not self.cut_count:
            return rows.withColumns(build_running_aggs(*self.keys))

        rows = self.assign(rows)
        slice_id = struct(*self.keys, SLICE_COLUMN).alias("_slice_id")
        preceding = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = struct(
            *(aggregate(col(name)).over(preceding).alias(name) for name in values)
        )
        # One row per slice of an oversized group, so slightly more rows than there are boundaries.
        prefix_df = (
            rows.filter(self.is_oversized)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(*(aggregate(value).alias(name) for name, value in values.items()))
            .select(slice_id, prefix_aggs.alias("_before"))
        )
        return (
            rows.withColumns(
                build_running_aggs(*self.keys, SLICE_COLUMN) | {"_slice_id": slice_id}
            )
            .join(
                (
                    broadcast(prefix_df)
                    if self.cut_count <= 4 * USUAL_SLICES
                    else prefix_df
                ),
                "_slice_id",
                "left",
            )
            .withColumns(
                {name: combine(col(name), col("_before")[name]) for name in values}
            )
            .drop(SLICE_COLUMN, "_slice_id", "_before")
        )


def _slice_size(rows: DataFrame) -> tuple[int, int]:
    """Return the target number of rows and sample points per slice."""
    slice_rows = int(
        rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    return slice_rows, min(_SAMPLES_PER_SLICE, slice_rows)
