"""Line-level deduplication across documents, to remove boilerplate such as menus, notices and footers."""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from rankcast.llm.bloom import MAX_FILTER_BYTES, broadcast_filter, might_contain
from rankcast.llm.corpus import (
    materialize_with_cleanup,
    get_keyed_texts,
    let,
    map_chunks,
    settle,
    text_or_empty,
    join_findings,
)
from rankcast.operators.joins import skew_aware_join


@dataclass(frozen=True)
class LineDedupSettings:
    """A line is dropped if its key has at least `min_chars` code points and occurs in `min_documents` or more documents.

    The key is the line trimmed of ASCII whitespace, with A-Z lowercased. Blank lines are always kept.
    `keep_first` also keeps each key's first occurrence in the document with the smallest id.
    """

    min_documents: int = 10
    min_chars: int = 1
    keep_first: bool = False
    max_filter_bytes: int = MAX_FILTER_BYTES

    def __post_init__(self):
        if self.min_documents < 2:
            raise ValueError(
                "A line must be in at least two documents to count as repeated."
            )


def drop_repeated_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Drop lines repeated across documents from `text`, and add `n_lines` (the original count) and `n_dropped`.

    Bloom filters of the keys seen once and twice eliminate most lines map-side. Only the remaining
    candidates are shuffled, and they are counted by exact key, so filter size never affects the result.

    A null or empty text counts as one empty line and is returned unchanged. Long texts are not truncated.
    Duplicate rows count as separate documents and get identical results. Null ids sort last, and ties on
    id are broken by text hash. Other columns pass through unless a result column overwrites them, and
    empty input returns an empty DataFrame.
    """
    lines_to_drop = materialize_with_cleanup(
        documents.sparkSession, partial(_find_lines_to_drop, documents, settings)
    )
    return join_findings(documents, lines_to_drop, _remove_lines)


def without_repeated_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Deduplicate lines like `drop_repeated_lines`, without adding `n_lines` and `n_dropped`."""
    lines_to_drop = materialize_with_cleanup(
        documents.sparkSession, partial(_find_lines_to_drop, documents, settings)
    )
    return join_findings(
        documents,
        lines_to_drop,
        lambda found: _remove_lines(found).dropFields("n_lines", "n_dropped"),
    )


def find_candidate_duplicate_lines(
    documents: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return each (`row`, `key`) whose key may occur in another row, with its ascending line numbers in `lines`."""
    texts, row_ddl = get_keyed_texts(documents)
    hashes = map_chunks(
        texts.select("text"),
        lambda chunk: {"hash": _extract_line_keys(chunk["text"])[1]},
        "hash long",
    )
    bloom_filter = broadcast_filter(settle(hashes), "twice", max_filter_bytes)

    def filter_candidates(chunk: pa.RecordBatch) -> dict:
        entries, key_hashes = _extract_line_keys(chunk["text"])
        candidates = [
            entries[index]
            for index in np.flatnonzero(might_contain(bloom_filter.value, key_hashes))
        ]
        return {
            "row": chunk["row"].take(
                pa.array([doc_index for (doc_index, _), _ in candidates], pa.int32())
            ),
            "key": pa.array([key for (_, key), _ in candidates], pa.binary()),
            "lines": pa.array(
                [line_numbers for _, line_numbers in candidates], pa.list_(pa.int32())
            ),
        }

    return map_chunks(
        texts, filter_candidates, f"{row_ddl}, key binary, lines array<int>"
    )


def _find_lines_to_drop(documents: DataFrame, settings: LineDedupSettings) -> DataFrame:
    meets_min_length = length(col("key").cast("string")) >= settings.min_chars
    candidates = settle(
        find_candidate_duplicate_lines(documents, settings.max_filter_bytes).filter(
            meets_min_length
        )
    )
    key_stats = candidates.groupBy("key").agg(
        count("*").alias("documents"), F.min("row").alias("first_row")
    )
    duplicates = skew_aware_join(
        candidates,
        key_stats.filter(col("documents") >= settings.min_documents),
        ["key"],
    )
    lines = duplicates.select("*", posexplode("lines").alias("occurrence", "line"))
    if settings.keep_first:
        lines = lines.filter("row != first_row or occurrence > 0")
    return lines.groupBy("row").agg(collect_set("line").alias("lines"))


def _extract_line_keys(texts: pa.Array) -> tuple[list, np.ndarray]:
    """Return ((document index, key), line numbers) for each distinct key in each text, and the key hashes."""
    line_numbers = defaultdict(list)
    for doc_index, text in enumerate(texts.to_pylist()):
        for line_number, line in enumerate(text.lower().split(b"\n")):
            if key := line.strip():
                line_numbers[doc_index, key].append(line_number)
    hashes = np.fromiter(
        (xxh3_64_intdigest(key) for _, key in line_numbers),
        np.uint64,
        len(line_numbers),
    )
    return list(line_numbers.items()), hashes.view(np.int64)


def _remove_lines(found: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), found["lines"])
        return array_join(
            transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    return struct(
        when(found.isNull(), col("text"))
        .otherwise(let(split(text_or_empty(), "\n"), join_remaining_lines))
        .alias("text"),
        (regexp_count(text_or_empty(), lit("\n")) + 1).cast("long").alias("n_lines"),
        coalesce(array_size(found["lines"]), lit(0)).cast("long").alias("n_dropped"),
    )
