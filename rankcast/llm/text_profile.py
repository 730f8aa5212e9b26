"""Compact feature vectors that describe writing style independently of language and topic."""

import re

import numpy as np
import pyarrow as pa

from rankcast.llm.arrays import hash_ngrams
from rankcast.llm.words import NOT_SPACE, Words, count_terms

# Byte classes whose relative frequencies are used as features.
BYTE_CLASSES = (
    rb"[a-z\x80-\xFF]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[ \t]",
    rb"[\n\r]",
    rb"[.]",
    rb"[,;:]",
    rb"[!?]",
    rb"[-'\"()]",
    rb"[#*$%&]",
    rb"[|<>{}\[\]\\/=_~^`+@]",
    rb"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]",
)
# Lower bounds of the word length bins, in bytes.
WORD_LENGTHS = (1, 3, 6, 10, 16, 32)

PROFILE_SIZE = len(BYTE_CLASSES) + len(WORD_LENGTHS) + 6

_BYTE_CLASS_MATRIX = np.array(
    [
        [len(re.findall(pattern, bytes([value]))) for pattern in BYTE_CLASSES]
        for value in range(256)
    ]
)


def compute_text_profiles(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text.

    Features are the square roots of the byte class, word length and repetition ratios, followed by the
    scaled log word count and a constant bias term of 1.
    """
    histograms = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in texts.to_pylist()
        ]
    )
    byte_ratios = (
        histograms
        @ _BYTE_CLASS_MATRIX
        / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    )

    words = Words(texts, NOT_SPACE)
    hashes = words.hashes()

    def sum_by_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts))

    length_to_bin = (
        np.searchsorted(WORD_LENGTHS, np.arange(WORD_LENGTHS[-1] + 1), "right") - 1
    )
    flat_bins = (
        words.owners * len(WORD_LENGTHS)
        + length_to_bin[np.minimum(words.ends - words.starts, WORD_LENGTHS[-1])]
    )
    length_counts = np.bincount(
        flat_bins, minlength=len(texts) * len(WORD_LENGTHS)
    ).reshape(len(texts), -1)

    _, text_indices, term_counts = count_terms(hashes, words.owners)
    bigram_starts = words.gram_starts(2)
    trigram_starts = words.gram_starts(3)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, text_indices, term_counts - 1)
    _, trigram_text_indices, trigram_counts = count_terms(
        hash_ngrams(hashes, 3)[trigram_starts], words.owners[trigram_starts]
    )
    repeat_counts = [
        sum_by_text(text_indices, term_counts - 1),
        max_repeats,
        sum_by_text(
            words.owners[bigram_starts],
            hashes[bigram_starts] == hashes[bigram_starts + 1],
        ),
        sum_by_text(trigram_text_indices, trigram_counts - 1),
    ]
    word_ratios = (
        np.column_stack([length_counts, *repeat_counts])
        / np.maximum(words.counts, 1)[:, None]
    )
    log_length = np.log1p(words.counts) / 10
    bias = np.ones(len(texts))
    return np.column_stack(
        [np.sqrt(byte_ratios), np.sqrt(word_ratios), log_length, bias]
    )
