"""SimHash near-duplicate detection, using a grid index over the bit counts of fingerprint segments."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from rankcast.llm.components import find_connected_components
from rankcast.llm.corpus import (
    join_one_row_per_key,
    apply_chunked_udf,
    row_key,
    settle,
    unique_column_name,
    text_bytes,
    join_findings,
)
from rankcast.operators.joins import skew_aware_join

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42

# Shuffling a probe costs about as much as comparing it with this many unrelated points.
RANDOM_POINTS_PER_CELL = 32


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. `shingle_words` and `max_distance` affect results; the others only affect performance.

    Bit counts of wide segments concentrate around their mean: two unrelated fingerprints match on all counts
    with probability 2^-45 for 2-bit segments, 2^-30 for 4 bits and 2^-19 for 8. Cells with more than
    `cell_points` fingerprints are salted to split them across tasks.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segment_bits: int = 2
    cell_points: int = 2000

    def __post_init__(self):
        if (
            self.segment_bits not in (2, 4, 8, 16)
            or not 0 <= self.max_distance <= self.axes
            or self.shingle_words < 1
        ):
            raise ValueError(
                "Use segments of 2, 4, 8 or 16 bits, no more distance than segments, and whole shingles."
            )

    @property
    def axes(self) -> int:
        return FINGERPRINT_BITS // self.segment_bits


def group_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add each text's 64-bit `fingerprint` and `component_id`, the smallest id in its connected component.

    Texts are connected if their fingerprints are within Hamming distance `max_distance`, either directly or
    transitively. Identical fingerprints are deduplicated before the search, which finds every matching pair.

    Null, empty and blank texts have fingerprint 0 and are matched normally. Long texts are not truncated.
    Duplicate rows get identical results, and rows sharing an id are each assigned by their own text.
    `component_id` is null only if every id in the component is null. Other columns are preserved unless an
    output column overwrites them. Empty input produces empty output.
    """
    rows, components = _find_components(documents, settings)
    joined = skew_aware_join(
        components.drop("first"),
        _select_representatives(components).hint("merge"),
        ["root"],
    )
    labels = joined.select(
        "fingerprint", col("first.row.doc_id").alias("component_id")
    ).hint("merge")
    return join_findings(
        documents,
        skew_aware_join(rows.drop("repeats"), labels, ["fingerprint"]),
        lambda x: x,
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return exactly one unchanged row per component of `group_near_duplicates`.

    Keeps the row with the smallest id, with nulls last. Ties are broken deterministically by text,
    and arbitrarily among rows with the same id and text.
    """
    _, components = _find_components(documents, settings)
    key = unique_column_name(documents, "row")
    representatives = settle(
        _select_representatives(components).select(
            col("first.row").alias(key), "first.repeats"
        )
    )
    return join_one_row_per_key(
        documents.withColumn(key, row_key()), representatives.hint("merge"), key
    ).drop(key)


def compute_simhash(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash of a binary text column: the bitwise majority of its shingles' XXH64 hashes.

    Tied bits are 0. Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer
    than `shingle_words` words forms a single shingle.
    """

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, texts.to_pylist())), np.int64)
        )

    return apply_chunked_udf(hash_batch, "long", text)


def find_similar_pairs(
    points: DataFrame, settings: SimHashSettings, expected_points: int
) -> DataFrame:
    """Find all pairs (`fingerprint`, `other`) of distinct points within Hamming distance `max_distance`.

    Flipping a bit changes one segment's count by one, so the Manhattan distance between the counts is a
    lower bound on the Hamming distance. Each point probes the grid cells in range, and candidates are
    filtered by that bound and then by exact distance. A pair may be returned more than once.
    """
    grids = plan_grid_axes(settings, expected_points)
    radix = settings.segment_bits + 1
    counts = [col(f"count_{axis}") for axis in range(settings.axes)]
    embedded = points.select("fingerprint", *_segment_bit_counts(settings))
    cell_ids = array(
        *(sum(counts[axis] * radix**i for i, axis in enumerate(axes)) for axes in grids)
    )
    exploded_cells = posexplode(cell_ids).alias("grid", "cell")
    grid_index = embedded.select(
        "fingerprint", _encode_unary(counts, settings).alias("counts"), exploded_cells
    )

    salt_counts = grid_index.groupBy("grid", "cell").agg(
        ceil(F.count("*") / settings.cell_points).alias("parts")
    )
    hot_cells = settle(salt_counts.filter("parts > 1"))
    n_salts = coalesce("parts", lit(1))
    salted_index = skew_aware_join(
        grid_index, hot_cells, ["grid", "cell"], "left"
    ).select(
        "grid",
        "cell",
        pmod(xxhash64("fingerprint"), n_salts).alias("part"),
        col("fingerprint").alias("other"),
        col("counts").alias("other_counts"),
    )
    # Pairs are symmetric, so only the point with the lower cell id needs to probe for the other.
    offsets = sorted(
        {
            abs(step)
            for step in _neighbour_cell_offsets(
                max(map(len, grids)), settings.max_distance // 2, radix
            )
        }
    )
    probe_cells = grid_index.withColumn("step", explode(lit(offsets))).withColumn(
        "cell", col("cell") + col("step")
    )
    probes = skew_aware_join(probe_cells, hot_cells, ["grid", "cell"], "left").select(
        "grid",
        "cell",
        explode(sequence(lit(0), n_salts - 1)).alias("part"),
        "fingerprint",
        "counts",
        (col("step") == 0).alias("at_home"),
    )
    # Force a sort-merge join: Spark's size estimates ignore that each point explodes into dozens of rows,
    # so it would otherwise broadcast.
    joined = skew_aware_join(
        probes, salted_index.hint("merge"), ["grid", "cell", "part"]
    )
    candidates = joined.filter("not at_home or fingerprint < other")
    in_range = candidates.filter(
        f"bit_count(counts ^ other_counts) <= {settings.max_distance}"
    )
    return in_range.filter(
        f"bit_count(fingerprint ^ other) <= {settings.max_distance}"
    ).select("fingerprint", "other")


def plan_grid_axes(settings: SimHashSettings, n_points: int) -> list[list[int]]:
    """Choose each grid's axes so that any matching pair is within half of `max_distance` in at least one grid.

    Searching the full radius would probe thousands of cells. Instead, each half of the axes is split into
    blocks, and each grid omits ceil(distance / 2) blocks from one half. Omitting the blocks where two points
    differ most leaves at most floor(distance / 2). Larger inputs use more, smaller blocks to keep cells sparse.
    """
    n_omitted = (settings.max_distance + 1) // 2
    half = settings.axes // 2
    match_probability = (
        comb(2 * settings.segment_bits, settings.segment_bits)
        / 4**settings.segment_bits
    )
    for n_blocks in range(max(n_omitted, 1), half + 1):
        grids = [
            [
                axis
                for axis in range(settings.axes)
                if axis // half != side or axis % half % n_blocks not in omitted
            ]
            for side in range(2)
            for omitted in combinations(range(n_blocks), n_omitted)
        ]
        if (
            n_points * match_probability ** min(map(len, grids))
            <= RANDOM_POINTS_PER_CELL
        ):
            break
    return grids


def _neighbour_cell_offsets(n_axes: int, radius: int, radix: int) -> Iterator[int]:
    """Yield the cell id offsets of all cells within Manhattan distance `radius`."""
    if not n_axes or not radius:
        yield 0
        return
    for delta in range(-radius, radius + 1):
        yield from (
            delta + radix * rest
            for rest in _neighbour_cell_offsets(n_axes - 1, radius - abs(delta), radix)
        )


def _segment_bit_counts(settings: SimHashSettings) -> Iterator[Column]:
    bits = settings.segment_bits
    for axis in range(settings.axes):
        segment = shiftrightunsigned("fingerprint", axis * bits).bitwiseAND(2**bits - 1)
        yield bit_count(segment).cast("long").alias(f"count_{axis}")


def _encode_unary(counts: list[Column], settings: SimHashSettings) -> Column:
    """Pack the counts into a long as unary codes, whose Hamming distance equals the counts' Manhattan distance."""
    codes = [
        call_function("shiftleft", lit(1).cast("long"), count.cast("int")) - 1
        for count in counts
    ]
    shifted_codes = [
        shiftleft(code, axis * settings.segment_bits) for axis, code in enumerate(codes)
    ]
    return reduce(lambda acc, code: acc.bitwiseOR(code), shifted_codes)


def _find_components(
    documents: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return distinct `row` keys with their fingerprints, and distinct fingerprints with `root` and `first` row."""
    hashed = documents.select(
        row_key(),
        compute_simhash(text_bytes(), settings.shingle_words).alias("fingerprint"),
    )
    rows = settle(
        hashed.groupBy("row", "fingerprint").agg(F.count("*").alias("repeats"))
    )
    points = settle(
        rows.groupBy("fingerprint").agg(F.min(struct("row", "repeats")).alias("first"))
    )
    roots = find_connected_components(
        find_similar_pairs(points, settings, points.count())
    )
    joined = points.join(
        roots.withColumnRenamed("node", "fingerprint").hint("merge"),
        "fingerprint",
        "left",
    )
    return rows, joined.withColumn("root", coalesce("root", "fingerprint"))


def _select_representatives(components: DataFrame) -> DataFrame:
    return components.groupBy("root").agg(F.min("first").alias("first"))
