"""Merge sort for suffixes, using prefix hashes for logarithmic-time comparisons."""

from collections.abc import Callable
from itertools import count

import numpy as np

from rankcast.llm.arrays import HASH_BASE, find_runs

COMPARISON_BATCH_SIZE = 2**14


class PrefixHashes:
    """Polynomial hashes, modulo 2^64, of every prefix of a byte array, for constant-time substring equality checks."""

    def __init__(self, data: np.ndarray, base: int):
        self.powers = np.cumprod(np.full(len(data), base, np.uint64))
        self.sums = np.cumulative_sum(self.powers * data, include_initial=True)

    def common_extension(
        self, starts: np.ndarray, other_starts: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix pair, capped at `limit`.

        A hash collision can cause an overestimate.
        """
        scale = self.powers[other_starts]
        other_scale = self.powers[starts]
        start_diff = self.sums[starts] * scale - self.sums[other_starts] * other_scale
        lcp = np.zeros(len(starts), np.int64)
        while limit:
            step = (limit + 1) // 2
            mid = lcp + step
            lcp += step * (
                self.sums[starts + mid] * scale
                - self.sums[other_starts + mid] * other_scale
                == start_diff
            )
            limit -= step
        return lcp


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    base: int = HASH_BASE,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by bucket, then by their first `depth` bytes.

    Every suffix must be at least `depth` bytes long. Returns the sort order and a mask of the sorted positions
    whose bucket and prefix equal those of the previous suffix. Adjacent suffixes are verified byte by byte,
    and the sort is retried with a different base if that reveals a hash collision.
    """
    bucket_order = np.argsort(buckets, kind="stable")
    bucket_starts, sizes = find_runs(buckets[bucket_order])
    bucket_starts, bucket_ends = np.repeat(bucket_starts, sizes), np.repeat(
        bucket_starts + sizes, sizes
    )
    non_first_indices = np.flatnonzero(np.arange(len(starts)) > bucket_starts)
    prefixes = np.ndarray(
        max(len(data) - depth + 1, 0), f"S{depth}", data, strides=(1,)
    )
    for attempt in count():
        hashes = PrefixHashes(data, (base + 2 * attempt * HASH_BASE) % 2**64)

        def less_than(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            left_starts = starts[left]
            right_starts = starts[right]
            lcp = hashes.common_extension(left_starts, right_starts, depth - 1)
            return data[left_starts + lcp] < data[right_starts + lcp]

        order = _merge_sort(bucket_order.copy(), bucket_starts, bucket_ends, less_than)
        equals_prev = np.zeros(len(order), bool)
        for indices in _split_into_batches(non_first_indices):
            prev_starts = starts[order[indices - 1]]
            curr_starts = starts[order[indices]]
            equals_prev[indices] = (
                hashes.common_extension(prev_starts, curr_starts, depth) == depth
            )
            prev_prefixes = prefixes[prev_starts]
            curr_prefixes = prefixes[curr_starts]
            if not np.where(
                equals_prev[indices],
                prev_prefixes == curr_prefixes,
                prev_prefixes < curr_prefixes,
            ).all():
                break
        else:
            return order, equals_prev


def _merge_sort(
    items: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    less_than: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sort all buckets with a vectorized bottom-up merge sort. `starts` and `ends` bound each position's bucket.

    Binary search gives each left-run item its rank in the right run. Right-run items fill the remaining slots.
    """
    indices, width = np.arange(len(items)), 1
    while len(indices := indices[ends[indices] - starts[indices] > width]):
        midpoints = np.minimum(
            indices - (indices - starts[indices]) % (2 * width) + width, ends[indices]
        )
        is_left = indices < midpoints
        left = indices[is_left]
        midpoints = midpoints[is_left]
        low = midpoints.copy()
        high = np.minimum(midpoints + width, ends[left])
        for active in _split_into_batches(np.arange(len(left))):
            while len(active := active[low[active] < high[active]]):
                probes = (low[active] + high[active]) // 2
                is_less = less_than(items[probes], items[left[active]])
                low[active[is_less]], high[active[~is_less]] = (
                    probes[is_less] + 1,
                    probes[~is_less],
                )
        # Ranks are monotonic unless hashes collide; the running maximum keeps the result a permutation even then.
        targets = left + np.maximum.accumulate(low) - midpoints
        is_free = np.ones(len(items), bool)
        is_free[targets] = False
        items[targets], items[indices[is_free[indices]]] = (
            items[left],
            items[indices[~is_left]],
        )
        width *= 2
    return items


def _split_into_batches(values: np.ndarray) -> list[np.ndarray]:
    return np.split(
        values, range(COMPARISON_BATCH_SIZE, len(values), COMPARISON_BATCH_SIZE)
    )
