"""Exact substring deduplication across documents, using a distributed suffix sort."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, collect_list, lit, struct, when

from rankcast.llm.arrays import (
    HASH_BASE,
    to_binary_array,
    flatten,
    hash_ngrams,
    sizes_to_offsets,
    ragged_indices,
    find_runs,
    sliding_window_argmin,
)
from rankcast.llm.blocks import (
    BLOCK_BYTES,
    MAX_OCCURRENCE_COUNT,
    DistinctTexts,
    OccurrenceLookup,
)
from rankcast.llm.corpus import (
    materialize_with_cleanup,
    let,
    map_groups,
    settle,
    text_bytes,
    join_findings,
)
from rankcast.llm.spans import remove_spans, merge_spans, span
from rankcast.llm.suffix_sort import sort_suffixes

STRIP_BYTES = 2**15
PIECES_PER_BATCH = 2**15

# A piece is a run of consecutive suffixes of text `number` that share a `bucket`, plus the bytes they
# cover. Null `content` marks a piece already known to duplicate part of an earlier text.
PIECES_DDL = "bucket long, number long, start int, end int, anchor int, content binary"


class _Suffixes(NamedTuple):
    """Per-suffix arrays: piece index, offset in the piece, prefix id, and whether an earlier text has that prefix."""

    owners: np.ndarray
    steps: np.ndarray
    strings: np.ndarray
    repeated: np.ndarray


@dataclass(frozen=True)
class SuffixSettings:
    """Substring deduplication parameters. `length` affects results; the others only affect performance.

    An anchor with more than `crowd` occurrences is a hot key, and its suffixes are redistributed to avoid skew.
    """

    length: int = 50
    crowd: int = 4096
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if self.length < 2 or not 0 < self.crowd < MAX_OCCURRENCE_COUNT:
            raise ValueError(
                f"Strings need at least two bytes, and a crowd lies between 0 and {MAX_OCCURRENCE_COUNT}."
            )

    @property
    def anchor_bytes(self) -> int:
        return self.length // 2


def remove_repeated_bytes(
    documents: DataFrame, settings: SuffixSettings = SuffixSettings()
) -> DataFrame:
    """Deduplicate each UTF-8 text against earlier documents, adding `removed_spans` and `kept_bytes`.

    A byte is removed if it lies in a `length`-byte substring that also occurs in a document with a smaller id.
    Spans are merged, zero-based, half-open byte ranges and may split a multi-byte character.

    The suffix array is built per bucket. Each suffix is bucketed by its anchor (minimizer): the half-length
    substring with the smallest hash in its first `length` bytes. Equal substrings therefore share a bucket.
    Adjacent suffixes usually do too, and are shuffled as one piece. Single-piece buckets need no sorting, so
    unique text is not shuffled. The result is exact.

    Null texts are treated as empty, texts shorter than `length` are unchanged, and long texts are not
    truncated. Rows with the same id and text count as one document and get identical results. Null ids sort
    last, and ties on id are broken deterministically by text. Other columns are preserved unless an output
    column overwrites them. Empty input produces empty output.
    """

    def apply_removals(spans: Column) -> Column:
        return struct(
            spans.alias("removed_spans"),
            remove_spans(text_bytes(), spans).alias("kept_bytes"),
        )

    def build_result(findings: Column) -> Column:
        n_bytes = F.length(text_bytes())
        full_text_spans = when(
            findings["is_copy"] & (n_bytes >= settings.length),
            array(span(lit(0), n_bytes)),
        )
        return let(
            coalesce(full_text_spans, findings["spans"], array()), apply_removals
        )

    return join_findings(
        documents,
        materialize_with_cleanup(
            documents.sparkSession, partial(_cuts, documents, settings)
        ),
        build_result,
    )


def _cuts(documents: DataFrame, settings: SuffixSettings) -> DataFrame:
    """Return each `row` that exactly duplicates an earlier one (`is_copy`) or has `spans` to remove."""

    def hash_anchors(texts: pa.Array) -> np.ndarray:
        return _find_anchor_runs(*flatten(texts), settings)[0].view(np.uint64)

    def find_duplicate_spans(batch: pa.RecordBatch) -> dict:
        return _build_duplicate_spans(
            batch, _find_duplicate_suffixes(batch, settings.length), settings.length
        )

    distinct = DistinctTexts.of(documents, settings.block_bytes)
    pieces = settle(
        distinct.map_with_occurrences(
            hash_anchors, partial(_extract_shared_pieces, settings=settings), PIECES_DDL
        )
    )
    bucket_spans = map_groups(
        pieces.dropna(),
        "bucket",
        find_duplicate_spans,
        "number long, start int, end int",
    )
    duplicate_spans = bucket_spans.union(
        pieces.filter("content is null").select(bucket_spans.columns)
    )
    merged_spans = merge_spans(collect_list(span("start", "end")))
    return distinct.by_row(
        duplicate_spans.groupBy("number").agg(merged_spans.alias("spans"))
    )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, settings: SuffixSettings
) -> np.ndarray:
    """Return the anchor hash, anchor position, start and size of each run of suffixes sharing an anchor."""
    length = settings.length
    runs = [np.zeros((4, 0), np.int64)]
    for low in range(0, len(data) - length + 1, STRIP_BYTES):
        high = low + STRIP_BYTES + length - 1
        hashes = hash_ngrams(data[low:high], settings.anchor_bytes)
        anchors = sliding_window_argmin(hashes, length - settings.anchor_bytes + 1)
        too_short = (
            offsets[slice(*offsets.searchsorted([low, high])), None]
            - low
            - np.arange(1, length)
        )
        anchors[too_short[(too_short >= 0) & (too_short < len(anchors))]] = -1
        starts, counts = find_runs(anchors)
        run_anchors = anchors[starts]
        runs.append(
            np.stack(
                [
                    hashes[run_anchors].view(np.int64),
                    low + run_anchors,
                    low + starts,
                    counts,
                ]
            )[:, run_anchors >= 0]
        )
    return np.concatenate(runs, axis=1)


def _extract_shared_pieces(
    block: pa.RecordBatch, occurrences: OccurrenceLookup, settings: SuffixSettings
) -> Iterator[dict]:
    """Yield the block's pieces whose anchor occurs more than once, in batches matching `PIECES_DDL`."""
    data, offsets = flatten(block["text"])
    anchor_runs = _find_anchor_runs(data, offsets, settings)
    anchor_counts = occurrences(anchor_runs[0].view(np.uint64))
    windows = sliding_window_view(
        np.pad(data, (0, 2 * settings.length)), 2 * settings.length
    )

    def iter_piece_batches(run_indices: np.ndarray) -> Iterator[dict]:
        run_indices = run_indices[
            np.argsort(anchor_runs[0, run_indices], kind="stable")
        ]
        for low in range(0, len(run_indices), PIECES_PER_BATCH):
            buckets, anchors, starts, counts = anchor_runs[
                :, run_indices[low : low + PIECES_PER_BATCH]
            ]
            text_indices = offsets.searchsorted(starts, "right") - 1
            sizes = counts + settings.length - 1
            content = windows[starts][np.arange(windows.shape[1]) < sizes[:, None]]
            yield {
                "bucket": buckets,
                "number": block["number"].to_numpy()[text_indices],
                "start": starts - offsets[text_indices],
                "end": starts - offsets[text_indices] + sizes,
                "anchor": anchors - starts,
                "content": to_binary_array(content, sizes_to_offsets(sizes)),
            }

    yield from iter_piece_batches(
        np.flatnonzero((anchor_counts > 1) & (anchor_counts <= settings.crowd))
    )
    for hot_pieces in iter_piece_batches(
        np.flatnonzero(anchor_counts > settings.crowd)
    ):
        yield from _spread(pa.record_batch(hot_pieces), settings.length)


def _spread(pieces: pa.RecordBatch, length: int) -> Iterator[dict]:
    """Deduplicate pieces with hot anchors locally, then redistribute the remaining substrings to avoid skew.

    Known duplicates are emitted without content. Each remaining substring, from the earliest text containing
    it, becomes its own piece, bucketed by a hash of all its bytes. Its span also covers overlapping repeats.
    """
    suffixes = _find_duplicate_suffixes(pieces, length)
    spans = _build_duplicate_spans(pieces, suffixes, length)
    placeholders = {
        "anchor": np.zeros_like(spans["start"]),
        "content": pa.nulls(len(spans["start"]), pa.binary()),
    }
    yield {"bucket": spans["number"]} | spans | placeholders

    piece_ids, positions, prefix_ids, _ = (
        column[~suffixes.repeated] for column in suffixes
    )
    starts = pieces["start"].to_numpy()[piece_ids] + positions
    order = np.lexsort([starts, prefix_ids])
    piece_ids = piece_ids[order]
    positions = positions[order]
    prefix_ids = prefix_ids[order]
    starts = starts[order]
    run_starts, run_sizes = find_runs(
        prefix_ids, np.cumsum(np.diff(starts, prepend=0) > length)
    )
    data, offsets = flatten(pieces["content"])
    content = sliding_window_view(data, length)[
        offsets[piece_ids[run_starts]] + positions[run_starts]
    ]
    yield {
        "bucket": (content @ np.cumprod(np.full(length, HASH_BASE, np.uint64))).view(
            np.int64
        ),
        "number": pieces["number"].take(piece_ids[run_starts]),
        "start": starts[run_starts],
        "end": starts[run_starts + run_sizes - 1] + length,
        "anchor": np.zeros_like(run_starts),
        "content": to_binary_array(
            content.ravel(), np.arange(len(run_starts) + 1) * length
        ),
    }


def _find_duplicate_suffixes(pieces: pa.RecordBatch, length: int) -> _Suffixes:
    """Sort the suffixes of the distinct pieces and flag those whose `length`-byte prefix is in an earlier text."""
    encoded = pieces["content"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_ids = pieces["number"].to_numpy()
    data, offsets = flatten(encoded.dictionary)
    piece_order = np.lexsort([text_ids, codes])
    earliest = piece_order[find_runs(codes[piece_order])[0]]

    suffix_counts = np.diff(offsets) - length + 1
    entry_ids, positions = ragged_indices(suffix_counts)
    # Equal prefixes also have the same anchor offset, so use it to subdivide each bucket.
    anchor_keys = (
        np.unique(pieces["bucket"].to_numpy(), return_inverse=True)[1] * length
        + pieces["anchor"].to_numpy()
    )
    order, equals_prev = sort_suffixes(
        data,
        offsets[entry_ids] + positions,
        anchor_keys[earliest][entry_ids] - positions,
        length,
    )
    prefix_ids = np.empty_like(order)
    prefix_ids[order] = np.cumsum(~equals_prev) - 1
    min_text_ids = np.minimum.reduceat(
        text_ids[earliest][entry_ids][order], np.flatnonzero(~equals_prev)
    )

    piece_ids, positions = ragged_indices(suffix_counts[codes])
    prefix_ids = prefix_ids[
        sizes_to_offsets(suffix_counts)[codes][piece_ids] + positions
    ]
    return _Suffixes(
        piece_ids, positions, prefix_ids, min_text_ids[prefix_ids] < text_ids[piece_ids]
    )


def _build_duplicate_spans(
    pieces: pa.RecordBatch, suffixes: _Suffixes, length: int
) -> dict:
    """Return the span covered by each piece's duplicate substrings, which are always close enough to form one span."""
    piece_ids = suffixes.owners[suffixes.repeated]
    positions = suffixes.steps[suffixes.repeated]
    run_starts, run_sizes = find_runs(piece_ids)
    matched_pieces = pieces.take(piece_ids[run_starts])
    last_positions = pc.binary_length(matched_pieces["content"]).to_numpy() - length
    return {
        "number": matched_pieces["number"].to_numpy(),
        "start": matched_pieces["start"].to_numpy() + positions[run_starts],
        "end": matched_pieces["end"].to_numpy()
        - last_positions
        + positions[run_starts + run_sizes - 1],
    }
