"""Detect benchmark contamination in a training corpus using winnowing fingerprints."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    zip_with,
)

from rankcast.llm.arrays import to_list_array, ragged_indices, to_struct_array
from rankcast.llm.bloom import MAX_FILTER_BYTES, broadcast_filter, might_contain
from rankcast.llm.corpus import (
    get_keyed_texts,
    map_chunks,
    row_key,
    settle,
    unique_column_name,
    text_bytes,
    join_findings,
)
from rankcast.llm.spans import total_span_length, merge_spans
from rankcast.llm.words import ALPHANUMERIC, Words
from rankcast.operators.joins import skew_aware_join

WINDOW_WORDS = 10
NGRAM_WORDS = 5

# An n-gram selected for windows of `span` words. `onward` holds the words starting at the n-gram;
# `backward` holds the preceding words in reverse order.
FINGERPRINT_TYPE = "struct<hash: long, span: int, position: int, backward: array<binary>, onward: array<binary>>"


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    ngram_words: int = NGRAM_WORDS,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans` and `item_ids`, marking where each text matches a benchmark window.

    `benchmark` has `item_id` and `text`. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lowercased. A window is `window_words` consecutive words of an item, or the whole item if shorter.
    Spans are zero-based, end-exclusive word ranges.

    Both sides keep the minimum hash of the `ngram_words`-word n-grams in each window, so identical windows
    always share a fingerprint. Fingerprints are joined, and each hit is extended word by word in both
    directions, which makes the result exact. Only a Bloom filter of at most `max_filter_bytes` is broadcast,
    so the benchmark can be any size.

    Null and empty texts on either side have no words, and long texts are not truncated. Matching depends
    only on text, so duplicate rows and null or duplicate ids are supported. `item_ids` is deduplicated;
    items with a null id produce hits but are not listed. Other columns pass through unless a result column
    overwrites them. An empty benchmark produces no hits, and an empty corpus returns an empty DataFrame.
    """
    word_counts, matches = _find_benchmark_matches(
        documents, benchmark, window_words, ngram_words, max_filter_bytes
    )
    hits = matches.groupBy("row").agg(
        merge_spans(collect_set(struct("start", "end"))).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )

    def build_result(finding: Column) -> Column:
        spans = coalesce(finding["spans"], array())
        return struct(
            finding["n_words"].alias("n_words"),
            total_span_length(spans).alias("n_hit"),
            spans.alias("hit_spans"),
            coalesce(finding["item_ids"], array()).alias("item_ids"),
        )

    return join_findings(documents, word_counts.join(hits, "row", "left"), build_result)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    ngram_words: int = NGRAM_WORDS,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Drop the rows in which `mark_contamination` would find a hit, and return the rest unchanged."""
    _, matches = _find_benchmark_matches(
        documents, benchmark, window_words, ngram_words, max_filter_bytes
    )
    key = unique_column_name(documents, "row")
    contaminated = settle(matches.select(col("row").alias(key)).distinct())
    return skew_aware_join(
        documents.withColumn(key, row_key()), contaminated, [key], "left_anti"
    ).drop(key)


def _find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    ngram_words: int,
    max_filter_bytes: int,
) -> tuple[DataFrame, DataFrame]:
    """Return word counts (`row`, `n_words`) and matched word spans (`row`, `item_id`, `start`, `end`)."""
    if not 0 < ngram_words <= window_words:
        raise ValueError("A gram must have at least one word and fit in a window.")
    item_fingerprints = settle(
        _fingerprint_benchmark_items(benchmark, window_words, ngram_words)
    )
    window_sizes = sorted(
        {window_words, *item_fingerprints.agg(collect_set("span")).first()[0]}
    )
    bloom_filter = broadcast_filter(
        item_fingerprints.select("hash"), "once", max_filter_bytes
    )

    def scan_chunk(chunk: pa.RecordBatch) -> dict:
        """Emit one `n_words` row per text and one row per `fingerprint` that passes the Bloom filter."""
        words = Words(chunk["text"], ALPHANUMERIC)
        positions, hashes, sizes = _winnow(words, window_sizes, ngram_words)
        mask = might_contain(bloom_filter.value, hashes)
        fingerprints = _build_context_fingerprints(
            words, positions[mask], hashes[mask], sizes[mask], ngram_words
        )
        return {
            "row": pa.concat_arrays(
                [chunk["row"], chunk["row"].take(words.owners[positions[mask]])]
            ),
            "n_words": pa.concat_arrays(
                [pa.array(words.counts), pa.nulls(len(fingerprints), pa.int64())]
            ),
            "fingerprint": pa.concat_arrays(
                [pa.nulls(len(chunk), fingerprints.type), fingerprints]
            ),
        }

    texts, row_ddl = get_keyed_texts(documents)
    scanned = settle(
        map_chunks(
            texts,
            scan_chunk,
            f"{row_ddl}, n_words long, fingerprint {FINGERPRINT_TYPE}",
        )
    )
    item_side = item_fingerprints.withColumnsRenamed(
        {"backward": "item_backward", "onward": "item_onward"}
    )
    hits = skew_aware_join(
        scanned.filter("fingerprint is not null").select("row", "fingerprint.*"),
        item_side,
        ["hash", "span"],
    )
    extended = hits.withColumns(
        {
            "start": col("position")
            - _common_prefix_length("backward", "item_backward"),
            "end": col("position") + _common_prefix_length("onward", "item_onward"),
        }
    )
    word_counts = scanned.select("row", "n_words").dropna().distinct()
    return word_counts, extended.filter("end - start >= span").select(
        "row", "item_id", "start", "end"
    )


def _fingerprint_benchmark_items(
    benchmark: DataFrame, window_words: int, ngram_words: int
) -> DataFrame:
    def fingerprint_chunk(chunk: pa.RecordBatch) -> dict:
        words = Words(chunk["text"], ALPHANUMERIC)
        item_window_sizes = np.clip(words.counts, 1, window_words)
        positions, hashes, sizes = _winnow(
            words, np.unique(item_window_sizes).tolist(), ngram_words
        )
        mask = sizes == item_window_sizes[words.owners[positions]]
        return {
            "item_id": chunk["item_id"].take(words.owners[positions[mask]]),
            "fingerprint": _build_context_fingerprints(
                words, positions[mask], hashes[mask], sizes[mask], ngram_words
            ),
        }

    items = benchmark.select("item_id", text_bytes())
    fingerprints = map_chunks(
        items,
        fingerprint_chunk,
        f"item_id {items.dtypes[0][1]}, fingerprint {FINGERPRINT_TYPE}",
    )
    return fingerprints.select("item_id", "fingerprint.*").drop("position").distinct()


def _winnow(
    words: Words, window_sizes: Sequence[int], ngram_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Winnow at each window size and return the start positions, hashes and window sizes of the selected n-grams."""
    word_hashes = words.hashes()
    positions, hashes = zip(
        *(
            words.winnow(word_hashes, min(ngram_words, size), size)
            for size in window_sizes
        )
    )
    return (
        np.concatenate(positions),
        np.concatenate(hashes),
        np.repeat(window_sizes, [len(part) for part in positions]),
    )


def _build_context_fingerprints(
    words: Words,
    positions: np.ndarray,
    hashes: np.ndarray,
    window_sizes: np.ndarray,
    ngram_words: int,
) -> pa.Array:
    """Build fingerprints with all the context words a window can cover, so later stages do not need the full text."""
    doc_indices = words.owners[positions]
    doc_positions = positions - words.first_words[doc_indices]

    def extract_context(
        starts: np.ndarray, direction: int, sizes: np.ndarray
    ) -> pa.Array:
        list_indices, offsets = ragged_indices(sizes)
        return to_list_array(
            words.spelled(starts[list_indices] + direction * offsets), sizes
        )

    return to_struct_array(
        hash=hashes.view(np.int64),
        span=window_sizes,
        position=doc_positions,
        backward=extract_context(
            positions - 1, -1, np.clip(window_sizes - ngram_words, 0, doc_positions)
        ),
        onward=extract_context(
            positions,
            1,
            np.minimum(window_sizes, words.counts[doc_indices] - doc_positions),
        ),
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    is_equal = zip_with(
        left_col, right_col, lambda left, right: coalesce(left == right, lit(False))
    )
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")
