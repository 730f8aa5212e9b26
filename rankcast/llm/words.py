"""Vectorised word splitting and hashing for batches of texts."""

import re

import numpy as np
import pyarrow as pa

from rankcast.llm.arrays import (
    CHUNK_ROWS,
    to_binary_array,
    hash_ngrams,
    sizes_to_offsets,
    ragged_indices,
    find_runs,
    mix64,
    sliding_window_argmin,
)

LIMB_BYTES = 8
LIMB_MASKS = np.array(
    [2 ** (8 * size) - 1 for size in range(LIMB_BYTES + 1)], np.uint64
)


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a translation table that lower-cases A-Z and maps bytes matching `separator_pattern` to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256))).lower()


NOT_SPACE = _build_translation_table(rb"[\x20\x09-\x0D]")
ALPHANUMERIC = _build_translation_table(rb"[^0-9A-Za-z\x80-\xFF]")


def split_words(text: bytes, translation_table: bytes) -> list[bytes]:
    """Split a single text into words, using the same rules as `Words`."""
    return text.translate(translation_table).split()


class Words:
    """The words in a batch of texts, split and lower-cased (A-Z) by `translation_table` and indexed batch-wide."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        text_list = texts.to_pylist()
        self.data = b" ".join([b"", *text_list, b" " * LIMB_BYTES]).translate(
            translation_table
        )
        is_word_byte = np.frombuffer(self.data, np.uint8) != ord(" ")
        self.edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self.edges[0::2], self.edges[1::2]
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in text_list]) + 1
        self.first_words = self.starts.searchsorted(self.text_starts)
        self.counts = np.diff(self.first_words)
        self.owners = np.repeat(np.arange(len(text_list)), self.counts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes."""
        limbs = np.ndarray(
            len(self.data) - LIMB_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        sizes = np.minimum(self.ends - self.starts, max_bytes or len(self.data))
        sums = limbs[self.starts] & LIMB_MASKS[np.minimum(sizes, LIMB_BYTES)]
        long_words = np.flatnonzero(sizes > LIMB_BYTES)
        long_word_indices, limb_indices = ragged_indices(
            (sizes[long_words] - 1) // LIMB_BYTES
        )
        word_indices = long_words[long_word_indices]
        offsets = (limb_indices + 1) * LIMB_BYTES
        tail_limbs = (
            limbs[self.starts[word_indices] + offsets]
            & LIMB_MASKS[np.minimum(sizes[word_indices] - offsets, LIMB_BYTES)]
        )
        np.add.at(
            sums, word_indices, mix64(mix64(tail_limbs) + offsets.view(np.uint64))
        )
        return mix64(sums) + sizes.view(np.uint64)

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        return to_binary_array(self.data, np.append(self.edges, len(self.data))).take(
            2 * word_indices
        )

    def gram_starts(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of `size` words that lies within a single text."""
        end_text_indices = self.owners[size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def winnow(
        self, hashes: np.ndarray, ngram_words: int, window_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select fingerprints by winnowing: the n-gram with the minimum hash in each window of `window_words` words.

        Return the start index and hash of each selected n-gram once, even if several windows select it.
        """
        ngram_hashes = hash_ngrams(hashes, ngram_words)
        starts = self.gram_starts(window_words)
        if window_words > ngram_words:
            starts = sliding_window_argmin(
                ngram_hashes, window_words - ngram_words + 1
            )[starts]
            starts = starts[find_runs(starts)[0]]
        return starts, ngram_hashes[starts]


def count_terms(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count terms per text in one chunk, returning (term, text index, occurrences) arrays sorted by term.

    A term is a hash with its lowest bits cleared. Those bits hold the text index while the pairs are sorted.
    """
    index_mask = np.uint64(CHUNK_ROWS - 1)
    pairs = np.sort((hashes & ~index_mask) | text_indices.view(np.uint64))
    starts, occurrences = find_runs(pairs)
    return (
        pairs[starts] & ~index_mask,
        (pairs[starts] & index_mask).view(np.int64),
        occurrences,
    )
