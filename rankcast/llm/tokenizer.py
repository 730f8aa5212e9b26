"""SentencePiece encoding with a batched Viterbi search, and the matching decoder."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, is_valid_utf8, lit, make_valid_utf8

from rankcast.llm.arrays import (
    to_binary_array,
    flatten,
    to_list_array,
    sizes_to_offsets,
    ragged_indices,
    find_runs,
    to_struct_array,
)
from rankcast.llm.corpus import apply_chunked_udf, text_or_empty, with_struct_fields
from rankcast.llm.vocabulary import Vocabulary, bigram_keys, code_points, extend_hashes

# Words are deduplicated within each chunk before the search, so larger chunks mean less work.
CHUNK_BYTES = 2**22
LATTICE_CELLS = 2**16


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids. Null or empty text has no tokens, and invalid UTF-8 is read as U+FFFD.

    The ids match SentencePiece's, without <s> and </s>. The only exception is a literal U+2581, which
    SentencePiece would turn into a space. It uses byte fallback here, so decoding is lossless.
    """
    return apply_chunked_udf(
        partial(encode_texts, vocabulary),
        "array<int>",
        _to_utf8_bytes(text),
        chunk_size=CHUNK_BYTES,
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text.

    Null decodes to "", control symbols are dropped, and invalid ids or byte sequences become U+FFFD.
    """
    kernel = partial(_decode_ids, vocabulary.surfaces, vocabulary.leading_space)
    return make_valid_utf8(apply_chunked_udf(kernel, "binary", ids).cast("string"))


def tokenize(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids`, `n_tokens` and a `round_trip` flag for whether decoding reproduces the text.

    No shuffle is needed. Null text is treated as empty and has no tokens; long text is not truncated. Rows are
    encoded independently, regardless of ids or duplicates. Other columns pass through unless an output column
    replaces them, and empty input produces empty output.
    """

    # Use a single UDF, because Spark would evaluate `encode` twice if `decode` were chained onto it.
    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = encode_texts(vocabulary, texts)
        decoded = _decode_ids(vocabulary.surfaces, vocabulary.leading_space, ids)
        return to_struct_array(
            token_ids=ids,
            n_tokens=ids.value_lengths(),
            round_trip=pc.equal(decoded, texts),
        )

    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    utf8_bytes = _to_utf8_bytes(col("text"))
    result = apply_chunked_udf(
        encode_and_verify, schema, utf8_bytes, chunk_size=CHUNK_BYTES
    )
    return with_struct_fields(
        documents,
        result.withField(
            "round_trip", result["round_trip"] & is_valid_utf8(text_or_empty())
        ),
    )


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Split texts into words, keeping each word's leading spaces, and encode them as token ids."""
    prefix = b" " * vocabulary.leading_space
    data, offsets = flatten(
        pa.array([text and prefix + text for text in texts.to_pylist()], pa.binary())
    )
    is_space = data == ord(" ")
    return _split_and_encode(
        data,
        offsets,
        np.flatnonzero(is_space[1:] > is_space[:-1]) + 1,
        partial(_encode_words, vocabulary),
    )


def _to_utf8_bytes(text: Column) -> Column:
    return make_valid_utf8(coalesce(text.cast("string"), lit(""))).cast("binary")


def _decode_ids(surfaces: pa.Array, leading_space: bool, rows: pa.Array) -> pa.Array:
    ids = rows.flatten().fill_null(-1).to_numpy()
    data, offsets = flatten(
        surfaces.take(
            np.where((ids >= 0) & (ids < len(surfaces)), ids, len(surfaces) - 1)
        )
    )
    texts = to_binary_array(
        data, offsets[sizes_to_offsets(rows.value_lengths().fill_null(0).to_numpy())]
    )
    return pa.array(
        [text.removeprefix(b" " * leading_space) for text in texts.to_pylist()],
        pa.binary(),
    )


def _split_and_encode(
    data: np.ndarray,
    offsets: np.ndarray,
    split_offsets: np.ndarray,
    encode_segments: Callable[[pa.Array], pa.Array],
) -> pa.Array:
    """Split strings at offsets that no piece spans, encode each distinct segment once, and reassemble the ids."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_offsets] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = to_binary_array(data, boundaries).dictionary_encode()
    ids = encode_segments(segments.dictionary).take(segments.indices)
    return to_list_array(
        ids.values, np.diff(ids.offsets.to_numpy()[boundaries.searchsorted(offsets)])
    )


def _decode_utf8(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 bytes into code points and their byte offsets."""
    return code_points(data.tobytes().decode()), np.append(
        np.flatnonzero(data & 0xC0 != 0x80), len(data)
    )


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    """Encode words, splitting them at character bigrams found in no piece. This helps most for text without spaces."""
    data, offsets = flatten(words)
    codepoints, char_offsets = _decode_utf8(data)
    split_offsets = char_offsets[1:-1][
        vocabulary.bigrams.find(bigram_keys(codepoints)) < 0
    ]
    return _split_and_encode(data, offsets, split_offsets, _Viterbi(vocabulary).encode)


class _Viterbi:
    """Viterbi segmentation, vectorised over words of equal length and advancing one character at a time.

    A unigram model scores each piece. A BPE model instead forbids transitions between incompatible pieces,
    which leaves exactly one path to each position, so one backpointer per position is still enough.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode words of any length as token ids, using byte fallback for unknown characters."""
        data, offsets = flatten(words)
        codepoints, char_offsets = _decode_utf8(data)
        word_offsets = char_offsets.searchsorted(offsets)
        lengths = np.diff(word_offsets)
        piece_ending_at = np.empty(len(codepoints), np.int64)
        by_length = np.argsort(lengths)
        for start, count in zip(*find_runs(lengths[by_length])):
            length = lengths[by_length[start]]
            n_batches = min(count, count * length // LATTICE_CELLS + 1)
            for batch in np.array_split(by_length[start : start + count], n_batches):
                positions = word_offsets[batch] + np.arange(length)[:, None]
                piece_ending_at[positions] = self._best_pieces(codepoints[positions])

        is_unknown = piece_ending_at == self.vocabulary.unknown
        token_counts = np.where(is_unknown, np.diff(char_offsets), piece_ending_at >= 0)
        char_indices, byte_indices = ragged_indices(token_counts)
        byte_ids = self.vocabulary.byte_ids[
            data[char_offsets[char_indices] + byte_indices]
        ]
        ids = np.where(
            is_unknown[char_indices], byte_ids, piece_ending_at[char_indices]
        )
        return to_list_array(
            ids.astype(np.int32), np.diff(sizes_to_offsets(token_counts)[word_offsets])
        )

    def _best_pieces(self, codepoints: np.ndarray) -> np.ndarray:
        """Given a matrix with one word per column, return the best-path piece ending at each position, or -1."""
        vocabulary, (length, n_words) = self.vocabulary, codepoints.shape
        best_scores = np.vstack(
            [np.zeros(n_words), np.full((length, n_words), -np.inf)]
        )
        backpointers = np.full((length + 1, n_words), vocabulary.unknown)
        for end, (words, pieces) in enumerate(self._pieces_ending(codepoints), 1):
            start_cells = (end - vocabulary.lengths[pieces]) * n_words + words
            allowed = np.flatnonzero(
                vocabulary.may_follow(backpointers.take(start_cells), pieces)
            )
            words, pieces = words[allowed], pieces[allowed]
            scores = (
                best_scores.take(start_cells[allowed]) + vocabulary.path_scores[pieces]
            )
            np.maximum.at(best_scores[end], words, scores)
            is_best = scores == best_scores[end][words]
            backpointers[end][words[is_best]] = pieces[is_best]

        path = np.full(codepoints.shape, -1)
        words = np.arange(n_words)
        ends = np.full(n_words, length)
        while len(words):
            path[ends - 1, words] = pieces = backpointers[ends, words]
            ends = ends - vocabulary.lengths[pieces]
            words, ends = words[ends > 0], ends[ends > 0]
        return path

    def _pieces_ending(
        self, codepoints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, piece ids) for the candidate pieces ending at each position.

        Each substring that is still a prefix of some piece is extended and looked up by hash. A match counts
        only if its parent is the previously matched prefix, which rules out hash collisions.
        """
        vocabulary = self.vocabulary
        all_words = np.arange(codepoints.shape[1])
        words = keys = all_words[:0]
        for characters in codepoints:
            words = np.concatenate([all_words, words])
            parents = np.concatenate([np.zeros_like(all_words), keys])
            keys = vocabulary.keys.find(
                extend_hashes(vocabulary.hashes[parents], characters[words])
            )
            is_match = (keys >= 0) & (vocabulary.parents[keys] == parents)
            pieces = np.where(is_match, vocabulary.key_ids[keys], -1)
            single_char_pieces = pieces[: len(all_words)]
            single_char_pieces[single_char_pieces < 0] = vocabulary.unknown
            piece_matches = np.flatnonzero(pieces >= 0)
            prefix_matches = np.flatnonzero(is_match)
            yield words[piece_matches], pieces[piece_matches]
            words = words[prefix_matches]
            keys = keys[prefix_matches]
