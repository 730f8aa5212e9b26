"""Remove passages that are exact or near duplicates of text in an earlier document."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    inline,
    inline_outer,
    lit,
    nvl2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rankcast.llm.arrays import (
    iter_chunk_slices,
    flatten,
    hash_ngrams,
    to_list_array,
    sizes_to_offsets,
    ragged_indices,
    find_runs,
    to_struct_array,
)
from rankcast.llm.blocks import BLOCK_BYTES, DistinctTexts, OccurrenceLookup
from rankcast.llm.bloom import broadcast_filter, might_contain
from rankcast.llm.chaining import (
    Match,
    SliceTooShort,
    AlignedSegment,
    UnfetchedSentinel,
    find_collinear_chains,
    extract_chain_passages,
)
from rankcast.llm.corpus import (
    arrow_schema,
    materialize_with_cleanup,
    apply_chunked_udf,
    settle,
    text_bytes,
    join_findings,
)
from rankcast.llm.parcels import PARCEL_SCHEMA, Route
from rankcast.llm.seed_matches import (
    RARE_OCCURRENCES,
    map_matches,
    seed_parcels,
    seed_route,
)
from rankcast.llm.spans import remove_spans, total_span_length, merge_spans, span
from rankcast.llm.words import ALPHANUMERIC, Words, split_words
from rankcast.operators.joins import skew_aware_join

# Initial source context on each side of a chain. The margin grows on each retry while the alignment hits its edge.
MARGIN_BYTES = 512
MARGIN_GROWTH = 16

CHAIN_SCHEMA = "number long, source long, start int, end int, matches array<struct<word: int, source_word: int, size: int>>"
SEGMENT_TYPE = "struct<start: int, end: int, source_size: int, edits: int>"
PASSAGE_TYPE = "struct<start: int, end: int, start_byte: int, end_byte: int, similarity: double, stretch: int>"


@dataclass(frozen=True)
class PassageDedupSettings:
    """Thresholds for passage deduplication.

    A passage needs at least `min_words` words and a word-level edit similarity to its source of at least
    `min_similarity`.

    Seeds are n-grams of `seed_words` words, and every shared run of `span_words` words contains one. The two are
    equal by default so that no seed is skipped: at a similarity of 0.8, unedited runs average only four words.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 5
    span_words: int = 5
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if (
            not 0 < self.seed_words <= self.span_words <= self.min_words // 5
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "A seed must fit in a span and a span in a fifth of a passage; similarity is at most 1."
            )

    @property
    def chain_words(self) -> int:
        """Minimum word span for a chain to be aligned. The interior seeds of an exact duplicate always meet it."""
        return min(
            2 * self.min_words // 5,
            self.min_words - 4 * (self.span_words - self.seed_words),
        )


def remove_repeated_passages(
    documents: DataFrame, settings: PassageDedupSettings = PassageDedupSettings()
) -> DataFrame:
    """Remove passages found in an earlier document from `text`, and add `n_words`, `n_removed` and `passages`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each passage has
    a `source_id`, a `similarity`, and offsets in both words (`start`, `end`) and bytes.

    Rare seeds are joined to all earlier texts that contain them. Frequent seeds are joined to the first texts
    that contain them, both individually and as ordered pairs, so an edited passage is matched to its source even
    if its parts first appeared in other documents. Matches between two texts are chained with gap costs, and
    chains spanning two fifths of the minimum passage length are aligned. Every reported passage is therefore
    verified against its words, and none is nested in another. An edited passage is detected if enough of its
    seeds are intact, unless their pairs are also frequent and first appeared in dissimilar texts. Exact duplicates
    are always detected, because runs of `min_words` words that contain frequent seeds are also used as seeds.

    Null or empty texts have no words and are returned unchanged; long texts are not truncated. Rows with the same
    id and text count as one document and get identical results. Null ids sort last, and different texts with the
    same id are ordered deterministically. Other columns are preserved unless an output column overwrites them.
    Empty input produces empty output.
    """
    segments = materialize_with_cleanup(
        documents.sparkSession, partial(_find_duplicate_segments, documents, settings)
    )
    return _remove_passages(documents, segments, settings)


def _find_duplicate_segments(
    documents: DataFrame, settings: PassageDedupSettings
) -> DataFrame:
    """Return each `row` that duplicates an earlier one, either in full (`is_copy`) or in segments (`stretches`)."""

    def compute_seed_hashes(texts: pa.Array) -> np.ndarray:
        words = Words(texts, ALPHANUMERIC)
        return words.winnow(words.hashes(), settings.seed_words, settings.span_words)[1]

    def build_seeds() -> DataFrame:
        kernel = partial(_emit_shared_seeds, settings=settings, route=route)
        return distinct.map_with_occurrences(compute_seed_hashes, kernel, PARCEL_SCHEMA)

    def build_chains() -> DataFrame:
        kernel = partial(_build_candidate_chains, settings=settings)
        return map_matches(
            materialize_with_cleanup(spark, build_seeds),
            route,
            settings.seed_words,
            kernel,
            CHAIN_SCHEMA,
        )

    spark = documents.sparkSession
    distinct = DistinctTexts.of(documents, settings.block_bytes)
    route = seed_route(distinct)
    return distinct.by_row(
        _find_similar_spans(
            materialize_with_cleanup(spark, build_chains), distinct.texts, settings
        )
    )


def _emit_shared_seeds(
    block: pa.RecordBatch,
    occurrences: OccurrenceLookup,
    settings: PassageDedupSettings,
    route: Route,
) -> Iterator[dict]:
    """Emit the block's seeds that may occur elsewhere, packed into `PARCEL_SCHEMA` rows."""
    seed_chunks = []
    for chunk_slice in iter_chunk_slices(np.diff(flatten(block["text"])[1])):
        words = Words(block["text"][chunk_slice], ALPHANUMERIC)
        word_hashes = words.hashes()
        seed_starts, hashes = words.winnow(
            word_hashes, settings.seed_words, settings.span_words
        )
        counts = occurrences(hashes)
        is_shared = counts > 1
        is_rare = counts <= RARE_OCCURRENCES
        # Skip runs with a unique seed (they cannot be duplicates) or only rare seeds (those seeds already match them).
        run_starts = words.gram_starts(settings.min_words)
        run_starts = run_starts[
            ~_runs_contain_seed(
                run_starts, seed_starts[~is_shared], len(word_hashes), settings
            )
        ]
        run_starts = run_starts[
            _runs_contain_seed(
                run_starts, seed_starts[~is_rare], len(word_hashes), settings
            )
        ]

        positions = np.concatenate([seed_starts[is_shared], run_starts])
        hashes = np.concatenate(
            [
                hashes[is_shared],
                hash_ngrams(word_hashes, settings.min_words)[run_starts],
            ]
        )
        sizes = np.repeat(
            [settings.seed_words, settings.min_words],
            [is_shared.sum(), len(run_starts)],
        )
        text_indices = words.owners[positions]
        byte_ranges = (
            np.stack([words.starts[positions], words.ends[positions + sizes - 1]])
            - words.text_starts[text_indices]
        )
        text_numbers = block["number"].to_numpy()[chunk_slice][text_indices]
        word_offsets = positions - words.first_words[text_indices]
        is_rare = np.pad(is_rare[is_shared], (0, len(run_starts)))
        seed_chunks.append(
            np.stack(
                [
                    hashes.view(np.int64),
                    text_numbers,
                    word_offsets,
                    sizes,
                    *byte_ranges,
                    is_rare,
                ]
            )
        )

    column_names = ["hash", "number", "word", "size", "start", "end", "rare"]
    return seed_parcels(
        pa.record_batch(list(np.concatenate(seed_chunks, axis=1)), column_names), route
    )


def _runs_contain_seed(
    run_starts: np.ndarray,
    seed_starts: np.ndarray,
    n_words: int,
    settings: PassageDedupSettings,
) -> np.ndarray:
    """Flag runs of `min_words` words with a seed far enough from the edges that any identical run also selects it."""
    min_offset = settings.span_words - settings.seed_words
    max_offset = settings.min_words - settings.span_words
    prefix_counts = sizes_to_offsets(np.bincount(seed_starts, minlength=n_words))
    return (
        prefix_counts[min_offset:][run_starts]
        < prefix_counts[max_offset + 1 :][run_starts]
    )


def _build_candidate_chains(
    matches: pa.RecordBatch, settings: PassageDedupSettings
) -> dict:
    """Build `CHAIN_SCHEMA` rows for the chains that qualify for alignment.

    `start` and `end` are byte offsets in the source, and source word indices are relative to `start`.
    """
    number, source, word, source_word, size, start, end, skipped = (
        _merge_adjacent_matches(matches)
    )
    group_starts, counts = find_runs(number, source)
    is_candidate = np.add.reduceat(size, group_starts) >= min(
        2 * settings.seed_words, settings.chain_words
    )
    is_candidate &= (
        np.maximum.reduceat(word + size, group_starts) - word[group_starts]
        >= settings.chain_words
    )
    indices = []
    lengths = []
    match_rows = np.column_stack([word, source_word, size])
    for group_start, count in zip(
        group_starts[is_candidate].tolist(), counts[is_candidate].tolist()
    ):
        group_matches = list(
            map(Match._make, match_rows[group_start : group_start + count].tolist())
        )
        for chain in find_collinear_chains(group_matches):
            if (
                group_matches[chain[-1]].end - group_matches[chain[0]].word
                >= settings.chain_words
            ):
                indices += [group_start + index for index in chain]
                lengths.append(len(chain))
    indices = np.array(indices, np.int64)
    lengths = np.array(lengths, np.int64)
    heads = indices[sizes_to_offsets(lengths)[:-1]]
    tails = indices[sizes_to_offsets(lengths)[1:] - 1]
    source_offsets = source_word[indices] - np.repeat(
        source_word[heads] - skipped[heads], lengths
    )
    return {
        "number": number[heads],
        "source": source[heads],
        "start": start[heads],
        "end": end[tails],
        "matches": to_list_array(
            to_struct_array(
                word=word[indices], source_word=source_offsets, size=size[indices]
            ),
            lengths,
        ),
    }


def _merge_adjacent_matches(matches: pa.RecordBatch) -> list[np.ndarray]:
    """Merge adjacent or overlapping matches on each diagonal and return the columns sorted by text, source and word."""
    number, source, word, source_word, *_, skipped = columns = np.array(
        matches.columns, np.int64
    )
    diagonal_order = np.lexsort([skipped, word, source_word - word, source, number])
    number, source, word, source_word, size, start, end, skipped = columns[
        :, diagonal_order
    ]
    # Offset each diagonal past the previous one so a single cumulative maximum covers all diagonals.
    shifted_word = word + (
        ragged_indices(find_runs(number, source, source_word - word)[1])[0] << 32
    )
    run_starts = np.flatnonzero(
        shifted_word
        > np.concatenate([[-1], np.maximum.accumulate(shifted_word + size)[:-1]])
    )
    size, end = np.maximum.reduceat(word + size, run_starts) - word[
        run_starts
    ], np.maximum.reduceat(end, run_starts)
    number, source, word, source_word, start = (
        column[run_starts] for column in (number, source, word, source_word, start)
    )
    order = np.lexsort([word, source, number])
    return [
        column[order]
        for column in (
            number,
            source,
            word,
            source_word,
            size,
            start,
            end,
            skipped[run_starts],
        )
    ]


def _find_similar_spans(
    chains: DataFrame, texts: DataFrame, settings: PassageDedupSettings
) -> DataFrame:
    """Collect each text's similar segments in `stretches`. Equivalent to aligning against the full source texts."""
    margin, attempts = MARGIN_BYTES, []
    while not attempts or not chains.isEmpty():
        if len(attempts) == 1:
            # Few chains need a retry, so materialize their texts once instead of rescanning on every attempt.
            is_target, is_source = _build_prefilter_conditions(chains)
            texts = settle(texts.filter(is_target | is_source))
        attempts.append(
            materialize_with_cleanup(
                texts.sparkSession,
                partial(_align_chains, chains, texts, margin, settings),
            )
        )
        chains = attempts[-1].filter("stretches is null").select(*chains.columns)
        margin = margin * MARGIN_GROWTH
    segments = reduce(DataFrame.union, attempts).select(
        "number", "source", "source_id", inline("stretches")
    )
    return segments.groupBy("number").agg(
        collect_list(struct(*segments.drop("number").columns)).alias("stretches")
    )


def _align_chains(
    chains: DataFrame, texts: DataFrame, margin: int, settings: PassageDedupSettings
) -> DataFrame:
    """Align chains, dropping those with no similar segments. `stretches` is null where a wider margin is needed."""
    ddl = f"array<array<{SEGMENT_TYPE}>>"
    kernel = partial(
        _align_batch,
        settings=settings,
        arrow_type=arrow_schema(f"stretches {ddl}").types[0],
    )
    targets, sources = _prefilter_texts(chains, texts)
    chains_with_source = settle(_with_source_text(chains, sources, margin))
    grouped = chains_with_source.groupBy("number").agg(
        collect_list("chain").alias("chains")
    )
    aligned = targets.join(grouped.hint("merge"), "number").select(
        "number",
        "chains",
        apply_chunked_udf(kernel, ddl, col("text"), col("chains")).alias("stretches"),
    )
    exploded = aligned.select("number", inline_outer(arrays_zip("chains", "stretches")))
    matched_or_pending = exploded.filter("stretches is null or size(stretches) > 0")
    return matched_or_pending.select("number", "chains.*", "stretches").select(
        *chains.columns, "source_id", "stretches"
    )


def _prefilter_texts(chains: DataFrame, texts: DataFrame) -> list[DataFrame]:
    """Return supersets of the chains' target texts and source texts, to avoid shuffling the rest."""
    return [
        texts.filter(condition) for condition in _build_prefilter_conditions(chains)
    ]


def _build_prefilter_conditions(chains: DataFrame) -> list[Column]:
    """Build two Bloom filter predicates on `number`: the text may be a chain's target, and it may be a source."""
    roles = ("number", "source")
    key_hashes = explode(array([xxhash64(lit(role), role) for role in roles]))
    bloom_filter = broadcast_filter(chains.select(key_hashes.alias("hash")), "once")

    @arrow_udf("boolean")
    def probe_bloom_filter(hashes: pa.Array) -> pa.Array:
        return pa.array(
            might_contain(bloom_filter.value, hashes.to_numpy().view(np.uint64))
        )

    return [probe_bloom_filter(xxhash64(lit(role), "number")) for role in roles]


def _with_source_text(chains: DataFrame, texts: DataFrame, margin: int) -> DataFrame:
    """Attach to each `chain` the source bytes before and from its start, with a truncation flag for each side."""
    sources = texts.selectExpr("number as source", "first_id as source_id", "text")
    left_margin = f"int(least(start, {margin}))"
    right_margin = f"int(least(length(text) - end, {margin}))"
    chain = struct(
        *chains.drop("number").columns,
        "source_id",
        expr(f"substring(text, start - {left_margin} + 1, {left_margin}) as before"),
        expr(f"substring(text, start + 1, end - start + {right_margin}) as onward"),
        expr(f"start > {margin} as more_before"),
        expr(f"length(text) - end > {margin} as more_onward"),
    )
    return skew_aware_join(chains, sources.hint("merge"), ["source"]).select(
        "number", chain.alias("chain")
    )


def _remove_passages(
    documents: DataFrame, findings: DataFrame, settings: PassageDedupSettings
) -> DataFrame:
    """Remove each row's duplicate segments from its text. A full copy of an earlier text counts as one passage."""
    ddl = f"n_words long, passages array<{PASSAGE_TYPE}>"
    kernel = partial(
        _build_passages, settings=settings, arrow_type=arrow_schema(ddl).types[1]
    )

    def compute_passages(finding: Column) -> Column:
        def with_source_id(passage: Column) -> Column:
            segment = finding["stretches"][passage["stretch"]]
            source_id = nvl2(
                finding["is_copy"], finding["first_id"], segment["source_id"]
            )
            return passage.withField("source_id", source_id).dropFields("stretch")

        result = apply_chunked_udf(
            kernel, ddl, text_bytes(), finding["stretches"], finding["is_copy"]
        )
        return result.withField(
            "passages", sort_array(transform(result["passages"], with_source_id))
        )

    byte_spans = merge_spans(
        transform(
            "passages", lambda passage: span(passage["start_byte"], passage["end_byte"])
        )
    )
    return join_findings(documents, findings, compute_passages).withColumns(
        {
            "n_removed": total_span_length(merge_spans(col("passages"))),
            "text": when(
                col("text").isNotNull(),
                remove_spans(text_bytes(), byte_spans).cast("string"),
            ),
        }
    )


def _build_passages(
    texts: pa.Array,
    stretches: pa.Array,
    are_copies: pa.Array,
    settings: PassageDedupSettings,
    arrow_type: pa.DataType,
) -> pa.Array:
    words = Words(texts, ALPHANUMERIC)

    def iter_passages(text_index: int) -> Iterator[tuple]:
        n_words = int(words.counts[text_index])
        segments = []
        if stretches[text_index].is_valid:
            segments = _drop_nested_spans(stretches[text_index].as_py())
        elif are_copies[text_index].as_py() and n_words >= settings.min_words:
            segments = [(0, AlignedSegment(0, n_words, n_words, 0))]
        first_word = words.first_words[text_index]
        text_start = words.text_starts[text_index]
        for segment_index, passage in segments:
            byte_range = (
                words.starts[first_word + passage.start] - text_start,
                words.ends[first_word + passage.end - 1] - text_start,
            )
            yield passage.start, passage.end, *byte_range, passage.similarity, segment_index

    passages = pa.array(
        [list(iter_passages(text_index)) for text_index in range(len(texts))],
        arrow_type,
    )
    return to_struct_array(n_words=words.counts, passages=passages)


def _drop_nested_spans(stretches: list[dict]) -> Iterator[tuple[int, AlignedSegment]]:
    """Yield `(index, segment)` for each of a text's segments that is not contained in another.

    When several sources cover the same words, prefer the highest similarity, then the earliest source.
    """
    ranked, max_end = [], 0
    for index, record in enumerate(stretches):
        segment = AlignedSegment(*(record[field] for field in AlignedSegment._fields))
        ranked.append(
            (
                segment.start,
                -segment.end,
                -segment.similarity,
                record["source"],
                index,
                segment,
            )
        )
    for *_, index, segment in sorted(ranked):
        if segment.end > max_end:
            max_end = segment.end
            yield index, segment


def _align_batch(
    texts: pa.Array,
    chains: pa.Array,
    settings: PassageDedupSettings,
    arrow_type: pa.DataType,
) -> pa.Array:
    alignments = []
    chain_iter = _unpack_chains(chains.flatten())
    for text, n_chains in zip(texts, chains.value_lengths().to_pylist()):
        words = split_words(text.as_py(), ALPHANUMERIC)
        alignments.append(
            [
                _align_chain(words, chain, settings)
                for chain in islice(chain_iter, n_chains)
            ]
        )
    return pa.array(alignments, arrow_type)


def _unpack_chains(chains: pa.StructArray) -> Iterator[dict]:
    """Yield each chain as a dict for `_align_chain`. Matches are read by column, as per-element Arrow access is slow."""
    field_names = ("before", "onward", "more_before", "more_onward")
    matches = chains.field("matches")
    match_rows = np.column_stack(
        [field.to_numpy() for field in matches.flatten().flatten()]
    )
    bounds = pairwise(sizes_to_offsets(matches.value_lengths().to_numpy()).tolist())
    for (start, end), *values in zip(bounds, *map(chains.field, field_names)):
        yield {name: value.as_py() for name, value in zip(field_names, values)} | {
            "matches": match_rows[start:end].tolist()
        }


def _align_chain(
    words: list[bytes], chain: dict, settings: PassageDedupSettings
) -> list[AlignedSegment] | None:
    """Return the passages aligned along a chain, or None if its source slice is too short to determine them."""
    before, onward = (
        split_words(chain[side], ALPHANUMERIC) for side in ("before", "onward")
    )
    # The word at a slice boundary may be truncated, so treat it as unfetched too.
    if chain["more_before"]:
        before[:1] = [UnfetchedSentinel()]
    if chain["more_onward"]:
        onward[-1:] = [UnfetchedSentinel()]
    matches = [
        Match(word, len(before) + source_word, size)
        for word, source_word, size in chain["matches"]
    ]
    try:
        return extract_chain_passages(
            words, before + onward, matches, settings.min_words, settings.min_similarity
        )
    except SliceTooShort:
        return None
