"""Bloom filters of the hashes that occur at least once and at least twice in a table."""

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from rankcast.llm.arrays import coalesce_batches, to_list_array, find_runs, mix64

NUM_PROBES = 4
BITS_PER_HASH = 12
MAX_FILTER_BYTES = 2**26
SHARD_BITS = 2**18
HASH_BATCH_SIZE = 2**20


def _bit_positions(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    base_hashes = mix64(hashes.view(np.uint64))
    probe_offsets = np.arange(NUM_PROBES, dtype=np.uint64)[:, None] * mix64(base_hashes)
    return ((base_hashes + probe_offsets) % np.uint64(num_bits)).view(np.int64)


def might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership in the filter. False positives are possible; false negatives are not."""
    positions = _bit_positions(hashes, 8 * len(bloom))
    return ((bloom[positions >> 3] >> (positions & 7)) & 1).all(axis=0)


def build_filter_pair(hashes: DataFrame, num_bits: int) -> DataFrame:
    """Build the `once` and `twice` Bloom filters over the `hash` column, with one row per `shard`.

    Each task builds a partial pair of filters and shuffles only the set bits. After merging, a bit is set in
    `twice` if it was set in any partial `twice` filter or in at least two partial `once` filters.
    """

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, HASH_BATCH_SIZE):
            positions, counts = np.unique(
                _bit_positions(batch["hash"].to_numpy(), num_bits), return_counts=True
            )
            shard_ids = positions // SHARD_BITS
            offsets = (positions % SHARD_BITS).astype(np.int32)
            starts, sizes = find_runs(shard_ids)
            twice = to_list_array(
                offsets[counts > 1], np.add.reduceat(counts > 1, starts)
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids[starts],
                    "once": to_list_array(offsets, sizes),
                    "twice": twice,
                }
            )

    def merge_filters(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, SHARD_BITS), bool)
        for batch in batches:
            counts = np.bincount(batch["once"].flatten(), minlength=SHARD_BITS) + once
            twice[batch["twice"].flatten().to_numpy()] = True
            once, twice = counts > 0, twice | (counts > 1)
        once, twice = (
            np.packbits(flags, bitorder="little").tobytes() for flags in (once, twice)
        )
        yield pa.record_batch(
            {"shard": [key[0].as_py()], "once": [once], "twice": [twice]}
        )

    partial_filters = hashes.mapInArrow(
        build_partial_filters, "shard long, once array<int>, twice array<int>"
    )
    return partial_filters.groupBy("shard").applyInArrow(
        merge_filters, "shard long, once binary, twice binary"
    )


def broadcast_filter(
    hashes: DataFrame, kind: Literal["once", "twice"], max_bytes: int = MAX_FILTER_BYTES
) -> Broadcast:
    """Broadcast the `once` or `twice` filter, sized for the materialized `hashes` table and capped at `max_bytes`.

    Capping the size raises the false positive rate but never causes false negatives. With less than one bit
    per hash the filter would reject almost nothing, so it is not built and a match-all filter is used instead.
    """
    num_hashes = hashes.count()
    num_bytes = min(max_bytes, num_hashes * BITS_PER_HASH // 8 + SHARD_BITS // 8)
    if num_hashes > 8 * num_bytes:
        return hashes.sparkSession.sparkContext.broadcast(np.full(1, 0xFF, np.uint8))
    shards = np.zeros((num_bytes * 8 // SHARD_BITS + 1, SHARD_BITS // 8), np.uint8)
    for shard_id, packed in (
        build_filter_pair(hashes, 8 * num_bytes).select("shard", kind).collect()
    ):
        shards[shard_id] = np.frombuffer(packed, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(shards.ravel()[:num_bytes])
