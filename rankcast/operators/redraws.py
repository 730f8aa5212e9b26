"""Poisson bootstrap label counts, vectorized over contiguous segments of sorted rows."""

import math
from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of bootstrap replicates sampled at a time.
REPLICATES_PER_BLOCK = 20

# The Poisson(1) CDF, truncated where it becomes indistinguishable from 1 in double precision.
POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(18))
)

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_LABEL_COUNTS_DDL = "group long, replicate long, band long, positives long, negatives long, surplus double"


def bootstrap_label_counts(df: DataFrame) -> DataFrame:
    """Count resampled `positives` and `negatives` per `group`, `replicate` and segment starting at `band`.

    `df` has integer columns `group`, `band`, `cluster_hash`, `label` and `blocks`. `surplus` is the segment's
    Mann-Whitney U minus half its positive-negative pairs. Each sorted batch forms one segment per group, except that
    its first and last bands are split off, as other batches may share them. This lets a band of any size span tasks.
    """
    sample_weights = build_poisson_sampler()

    def aggregate_segment(
        group: np.ndarray,
        band: np.ndarray,
        hashes: np.ndarray,
        label: np.ndarray,
        blocks: np.ndarray,
    ) -> dict:
        left_idx, right_idx = (
            band[label == 0].searchsorted(band[label == 1], side)
            for side in ("left", "right")
        )
        hashes_by_class = [hashes[label == value] for value in (1, 0)]
        block_sums = []
        for block in range(1, blocks[0] + 1):
            positives, negatives = (
                sample_weights(class_hashes, block) for class_hashes in hashes_by_class
            )
            cum_negatives = np.pad(negatives, ((0, 0), (1, 0))).cumsum(
                axis=1, dtype=np.int64
            )
            margins = (
                cum_negatives[:, left_idx]
                + cum_negatives[:, right_idx]
                - cum_negatives[:, -1:]
            )
            block_sums.append(
                np.stack(
                    [
                        positives.sum(axis=1),
                        cum_negatives[:, -1],
                        (positives * margins).sum(axis=1),
                    ]
                )
            )
        positives, negatives, margins = np.concatenate(block_sums, axis=1)
        return {
            "group": np.full(len(margins), group[0]),
            "replicate": np.arange(len(margins)),
            "band": np.full(len(margins), band[0]),
            "positives": positives,
            "negatives": negatives,
            "surplus": margins / 2,
        }

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            columns = np.array(batch.columns, np.int64)
            band_starts = np.flatnonzero(np.diff(columns[:2]).any(axis=0)) + 1
            bounds = {
                0,
                *band_starts[:1],
                *band_starts[-1:],
                *np.flatnonzero(np.diff(columns[0])) + 1,
                len(batch),
            }
            yield from (
                pa.record_batch(aggregate_segment(*columns[:, start:end]))
                for start, end in pairwise(sorted(bounds))
            )

    range_keys = ["group", "band", "cluster_hash"]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (
        df.select(*range_keys, "label", "blocks")
        .repartitionByRange(num_partitions, *range_keys)
        .sortWithinPartitions(range_keys[:2])
    )
    sums = [F.sum(name).alias(name) for name in ("positives", "negatives", "surplus")]
    return (
        sorted_df.mapInArrow(aggregate_batches, _LABEL_COUNTS_DDL)
        .groupBy("group", "replicate", "band")
        .agg(*sums)
    )


def build_poisson_sampler() -> Callable[[np.ndarray, int], np.ndarray]:
    """Build an executor-side function that returns each cluster's Poisson weight for each replicate in a block.

    It continues hashing from `xxhash64(seed, cluster)`, so its variates match `uniform(seed, cluster, block, replicate)`.
    """
    prime1, prime2, prime3, prime4, prime5 = np.array(_XXH64_PRIMES, np.uint64)

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return (values << bits) | (values >> (64 - bits))

    def avalanche(values: np.ndarray) -> np.ndarray:
        for bits, prime in ((33, prime2), (29, prime3)):
            values ^= values >> bits
            values *= prime
        return values ^ (values >> 32)

    def sample_weights(hashes: np.ndarray, block: int) -> np.ndarray:
        block_term = rotate_left(np.array([block], np.uint64) * prime2, 31) * prime1
        states = (
            avalanche(
                rotate_left((hashes.view(np.uint64) + prime5 + 8) ^ block_term, 27)
                * prime1
                + prime4
            )
            + prime5
            + 4
        )
        weights = np.zeros((REPLICATES_PER_BLOCK, len(hashes)), np.int8)
        for replicate_weights, replicate_term in zip(
            weights, np.arange(REPLICATES_PER_BLOCK, dtype=np.uint64) * prime1
        ):
            uniforms = (
                avalanche(rotate_left(states ^ replicate_term, 23) * prime2 + prime3)
                >> 11
            ).view(np.int64) * 2.0**-53
            for threshold in POISSON_CDF:
                if not (meets_threshold := uniforms >= threshold).any():
                    break
                replicate_weights += meets_threshold
        return weights

    return sample_weights
