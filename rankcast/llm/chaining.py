"""Collinear chaining of exact matches between two texts, and word-level alignment along each chain."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import count, pairwise, product
from math import ceil, inf
from typing import NamedTuple

# Chain scoring: +1 per matched word, minus this penalty per word skipped in either text.
GAP_COST = 0.1
MAX_GAP_WORDS = 50

# X-drop extension past a chain's ends: +1 per word, -EDIT_COST per edit, stopping at MAX_DROP below the best score.
EDIT_COST = 3
MAX_DROP = 12

# With that cutoff, an extension that finds no matching word reads at most this many words of either text.
_LOOKAHEAD_WORDS = ceil(MAX_DROP / (EDIT_COST - 1)) + 1


class Match(NamedTuple):
    """An exact match of `size` words, starting at `word` in the text and `source_word` in the source."""

    word: int
    source_word: int
    size: int

    @property
    def end(self) -> int:
        return self.word + self.size

    @property
    def source_end(self) -> int:
        return self.source_word + self.size


class AlignedSegment(NamedTuple):
    """The word range [`start`, `end`), aligned to `source_size` source words with `edits` edits."""

    start: int
    end: int
    source_size: int
    edits: int

    @property
    def similarity(self) -> float:
        max_length = max(self.end - self.start, self.source_size)
        return (max_length - self.edits) / max_length


class SliceTooShort(Exception):
    """Raised when an alignment reads past the fetched slice of its source."""


class UnfetchedSentinel:
    """Placeholder for words outside a fetched slice. Raises `SliceTooShort` when compared or hashed."""

    def __eq__(self, word: object) -> bool:
        raise SliceTooShort

    def __hash__(self) -> int:
        raise SliceTooShort


class MaxFenwickTree:
    """Fenwick tree for prefix maxima of (score, index) entries, with O(log n) updates and queries."""

    def __init__(self, size: int):
        self._nodes = [(-inf, -1)] * (size + 1)

    def offer(self, rank: int, entry: tuple[float, int]) -> None:
        while rank < len(self._nodes):
            self._nodes[rank] = max(self._nodes[rank], entry)
            rank += rank & -rank

    def best_up_to(self, rank: int) -> tuple[float, int]:
        best = self._nodes[0]
        while rank:
            best = max(best, self._nodes[rank])
            rank &= rank - 1
        return best


def compute_chain_scores(matches: Sequence[Match]) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and each predecessor's index (-1 if none).

    `matches` must be sorted by `word`. The gap penalty splits into one term per endpoint, so the best
    predecessor is a prefix maximum by source position over the matches that have already ended in the text.
    """
    source_ends = sorted(match.source_end for match in matches)
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    tree = MaxFenwickTree(len(matches))
    scores = []
    predecessors = []
    for match in matches:
        while matches[pending[-1]].end <= match.word:
            index = pending.pop()
            adjusted_score = scores[index] + GAP_COST * (
                matches[index].end + matches[index].source_end
            )
            tree.offer(
                bisect_right(source_ends, matches[index].source_end),
                (adjusted_score, index),
            )
        adjusted_score, index = tree.best_up_to(
            bisect_right(source_ends, match.source_word)
        )
        gain = adjusted_score - GAP_COST * (match.word + match.source_word)
        scores.append(match.size + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)
    return scores, predecessors


def find_collinear_chains(matches: Sequence[Match]) -> Iterator[list[int]]:
    """Partition match indices into chains, highest score first, splitting at gaps over `MAX_GAP_WORDS`."""
    if matches and all(_is_bridgeable_gap(*pair) for pair in pairwise(matches)):
        yield list(range(len(matches)))
        return
    scores, predecessors = compute_chain_scores(matches)
    unassigned = set(range(len(matches)))
    for last_index in sorted(unassigned, key=lambda index: -scores[index]):
        chain, index = [], last_index
        while index in unassigned and (
            not chain or _gap(matches[index], matches[chain[-1]]) <= MAX_GAP_WORDS
        ):
            unassigned.remove(index)
            chain.append(index)
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def extract_chain_passages(
    words: Sequence,
    source: Sequence,
    chain: Sequence[Match],
    min_words: int,
    min_similarity: float,
) -> list[AlignedSegment]:
    """Return the similar passages in a chain's alignment, plus any long exact matches they do not cover."""
    heads, inner, tails = align(words, source, chain)
    alignment = [max(heads, key=_score), *inner, max(tails, key=_score)]
    passages = list(find_similar_passages(alignment, min_words, min_similarity))
    passages = passages or _find_best_extended_passage(
        heads, _merge_segments(inner), tails, min_words, min_similarity
    )
    if (
        passages
        and passages[0].start <= chain[0].word
        and chain[-1].end <= passages[0].end
    ):
        return passages
    for match in chain:
        start, diagonal = match.word, match.source_word - match.word
        while (
            min(start, start + diagonal) > 0
            and words[start - 1] == source[start + diagonal - 1]
        ):
            start -= 1
        end = _extend_exact_match(words, source, match.word, diagonal)
        if end - start >= min_words and not any(
            other.start <= start and end <= other.end for other in passages
        ):
            passages.append(AlignedSegment(start, end, end - start, 0))
    return passages


def align(
    words: Sequence, source: Sequence, chain: Sequence[Match]
) -> tuple[list[AlignedSegment], ...]:
    """Align a chain by edit distance and return (left extensions, match and gap segments, right extensions)."""
    boundaries = [
        (word + offset, source_word + offset)
        for word, source_word, size in chain
        for offset in (0, size)
    ]
    inner = [
        AlignedSegment(
            start,
            end,
            source_end - source_start,
            edit_distance(words[start:end], source[source_start:source_end]),
        )
        for (start, source_start), (end, source_end) in pairwise(boundaries)
    ]
    (start, source_start), (end, source_end) = boundaries[0], boundaries[-1]
    reversed_prefix = source[:source_start][::-1]
    suffix = source[source_end:]
    left = _find_extensions(
        words[max(start - 2 * len(reversed_prefix) - MAX_DROP, 0) : start][::-1],
        reversed_prefix,
    )
    right = _find_extensions(words[end : end + 2 * len(suffix) + MAX_DROP], suffix)
    heads = [
        AlignedSegment(start - size, start, source_size, edits)
        for size, source_size, edits in left
    ]
    return (
        heads,
        inner,
        [
            AlignedSegment(end, end + size, source_size, edits)
            for size, source_size, edits in right
        ],
    )


def find_similar_passages(
    alignment: list[AlignedSegment], min_words: int, min_similarity: float
) -> Iterator[AlignedSegment]:
    """Yield passages that meet both thresholds, splitting dissimilar ones at the segment with the most edits."""
    pending = [alignment]
    while pending:
        segments = pending.pop()
        if not segments or segments[-1].end - segments[0].start < min_words:
            continue
        edits = [segment.edits for segment in segments]
        merged = _merge_segments(segments)
        if merged.similarity >= min_similarity:
            yield merged
        else:
            split_index = edits.index(max(edits))
            pending += [segments[split_index + 1 :], segments[:split_index]]


def edit_distance(words: Sequence, source: Sequence) -> int:
    """Compute Levenshtein distance with Myers' algorithm, storing each DP column as bit vectors of +1/-1 deltas."""
    if words == source:
        return 0
    match_masks, full_mask = {}, (1 << len(words)) - 1
    for position, word in enumerate(words):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    vert_pos, vert_neg = full_mask, 0
    for word in source:
        eq_mask = match_masks.get(word, 0) | vert_neg
        diag_zero = (((eq_mask & vert_pos) + vert_pos) ^ vert_pos) | eq_mask
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(source) + vert_pos.bit_count() - vert_neg.bit_count()


def _gap(match: Match, next_match: Match) -> int:
    return max(next_match.word - match.end, next_match.source_word - match.source_end)


def _is_bridgeable_gap(match: Match, next_match: Match) -> bool:
    """Return whether the gap between two matches is within `MAX_GAP_WORDS` and costs less than either match scores."""
    text_gap = next_match.word - match.end
    source_gap = next_match.source_word - match.source_end
    within_limit = 0 <= text_gap <= MAX_GAP_WORDS and 0 <= source_gap <= MAX_GAP_WORDS
    return within_limit and GAP_COST * (text_gap + source_gap + 1) < min(
        match.size, next_match.size
    )


def _score(stretch: AlignedSegment) -> int:
    return stretch.end - stretch.start - EDIT_COST * stretch.edits


def _merge_segments(segments: Sequence[AlignedSegment]) -> AlignedSegment:
    _, _, source_sizes, edits = zip(*segments)
    return AlignedSegment(
        segments[0].start, segments[-1].end, sum(source_sizes), sum(edits)
    )


def _find_best_extended_passage(
    heads: list[AlignedSegment],
    middle: AlignedSegment,
    tails: list[AlignedSegment],
    min_words: int,
    min_similarity: float,
) -> list[AlignedSegment]:
    """Return the best qualifying passage over all pairs of left and right extensions, if any.

    The top-scoring extensions omit edited words, which a short passage may need to reach `min_words`.
    """
    extension_pairs = (
        (head, tail)
        for head, tail in product(heads, tails)
        if tail.end - head.start >= min_words
    )
    candidates = (
        _merge_segments([head, middle, tail]) for head, tail in extension_pairs
    )
    passages = [
        candidate for candidate in candidates if candidate.similarity >= min_similarity
    ]
    return [max(passages, key=_score)] if passages else []


def _find_extensions(words: Sequence, source: Sequence) -> list[tuple[int, int, int]]:
    """Return (text length, source length, edits) for prefix alignments that are empty or end on a matching word."""
    if not words or set(words[:_LOOKAHEAD_WORDS]).isdisjoint(source[:_LOOKAHEAD_WORDS]):
        return [(0, 0, 0)]
    wavefront = {0: _extend_exact_match(words, source, 0, 0)}
    best_score = 0
    extensions = [(0, 0, 0)]
    for edits in count():
        for diagonal, offset in wavefront.items():
            if (
                offset
                and offset + diagonal
                and words[offset - 1] == source[offset + diagonal - 1]
            ):
                extensions.append((offset, offset + diagonal, edits))
                best_score = max(best_score, offset - EDIT_COST * edits)
        wavefront = _advance_wavefront(
            words, source, wavefront, best_score - MAX_DROP + EDIT_COST * edits
        )
        if not wavefront:
            return extensions


def _advance_wavefront(
    words: Sequence, source: Sequence, wavefront: dict[int, int], cutoff: int
) -> dict[int, int]:
    """Advance the wavefront by one substitution, insertion or deletion, pruning offsets at or below `cutoff`.

    `wavefront` maps each diagonal (source offset minus text offset) to the furthest text offset reached.
    """
    furthest = {}
    size = len(words)
    source_size = len(source)
    for diagonal, offset in wavefront.items():
        if offset > cutoff:
            has_word = offset < size
            has_source = offset + diagonal < source_size
            if (
                has_word
                and has_source
                and (diagonal not in furthest or furthest[diagonal] <= offset)
            ):
                furthest[diagonal] = offset + 1
            if has_word and (
                diagonal - 1 not in furthest or furthest[diagonal - 1] <= offset
            ):
                furthest[diagonal - 1] = offset + 1
            if has_source and (
                diagonal + 1 not in furthest or furthest[diagonal + 1] < offset
            ):
                furthest[diagonal + 1] = offset
    for diagonal, position in furthest.items():
        if (
            position < size
            and position + diagonal < source_size
            and words[position] == source[position + diagonal]
        ):
            furthest[diagonal] = _extend_exact_match(
                words, source, position + 1, diagonal
            )
    return furthest


def _extend_exact_match(
    words: Sequence, source: Sequence, position: int, diagonal: int
) -> int:
    limit = min(len(words), len(source) - diagonal)
    while position < limit and words[position] == source[position + diagonal]:
        position += 1
    return position
