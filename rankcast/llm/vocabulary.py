"""A SentencePiece vocabulary stored as arrays for vectorised substring lookups."""

import os
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from rankcast.llm.arrays import HASH_BASE

MODEL_FOLDER_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

SPACE_MARK = "▁"
CODE_POINT_BITS = 21
MEMO_BITS = 19


def default_model_path() -> str:
    return os.path.join(os.environ[MODEL_FOLDER_ENV_VAR], DEFAULT_MODEL)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def bigram_keys(codepoints: np.ndarray) -> np.ndarray:
    return codepoints[:-1].astype(np.int64) << CODE_POINT_BITS | codepoints[1:]


def extend_hashes(hashes: np.ndarray, codepoints: np.ndarray) -> np.ndarray:
    """Extend each polynomial string hash by one character."""
    return hashes * np.uint64(HASH_BASE) + codepoints


class SortedKeyIndex:
    """An index of unique 64-bit keys, sorted by hash. The top bits of a hash select where linear probing starts."""

    def __init__(self, keys: np.ndarray):
        hashes, indices = np.unique(
            keys.view(np.uint64) * np.uint64(HASH_BASE), return_index=True
        )
        if len(hashes) < len(keys):
            raise ValueError("Two keys are equal.")
        bits = len(keys).bit_length() + 2
        self._shift = np.uint64(64 - bits)
        self._starts = hashes.searchsorted(
            np.arange(2**bits, dtype=np.uint64) << self._shift
        ).astype(np.int32)
        self._spread = np.append(hashes, ~np.uint64(0))
        self._places = np.append(indices, -1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the array passed to the constructor, or -1 if it is absent."""
        hashes = keys.view(np.uint64) * np.uint64(HASH_BASE)
        slots = self._starts[(hashes >> self._shift).view(np.int64)].astype(np.int64)
        pending = np.flatnonzero(self._spread[slots] < hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._spread[slots[pending]] < hashes[pending]]
        return np.where(self._spread[slots] == hashes, self._places[slots], -1)


class Vocabulary:
    """Pieces indexed by id: text with plain spaces, a single byte for a byte piece, or "" for a control symbol.

    With `by_merges`, scores are the merge priorities of a BPE model; otherwise they are the log
    probabilities of a unigram model. The `unknown` id follows the last piece and marks a character
    that requires byte fallback.
    """

    def __init__(
        self,
        pieces: Sequence[str | bytes],
        scores: Sequence[float],
        by_merges: bool,
        leading_space: bool = True,
    ):
        ids = {piece: piece_id for piece_id, piece in enumerate(pieces) if piece}
        text_pieces = {
            piece: piece_id for piece, piece_id in ids.items() if isinstance(piece, str)
        }
        if len(ids) - len(text_pieces) != 256 or any(
            re.search("[^ ] ", piece) for piece in text_pieces
        ):
            raise ValueError(
                "The model must have byte fallback, and no piece that runs from one word into the next."
            )
        self.leading_space = leading_space
        self.unknown = len(pieces)
        self.byte_ids = np.array(
            [ids[bytes([value])] for value in range(256)], np.int32
        )
        self.surfaces = pa.array([*pieces, "\N{REPLACEMENT CHARACTER}"], pa.binary())
        self.lengths = np.array([*map(len, pieces), 1])
        self.bigrams = SortedKeyIndex(
            np.unique(
                np.concatenate(
                    [bigram_keys(code_points(piece)) for piece in text_pieces]
                )
            )
        )

        # Index every prefix of every piece, so that a search can prune substrings that cannot lead to a match.
        prefixes = sorted(
            {piece[:end] for piece in text_pieces for end in range(len(piece) + 1)}
        )
        prefix_indices = {prefix: index for index, prefix in enumerate(prefixes)}
        self.key_ids = np.array([text_pieces.get(prefix, -1) for prefix in prefixes])
        self.parents = np.array(
            [prefix_indices[prefix[:-1]] if prefix else -1 for prefix in prefixes]
        )
        self.hashes = np.ones(len(prefixes), np.uint64)
        last_codepoints = code_points("".join(prefix[-1:] for prefix in prefixes))
        for _ in range(self.lengths.max()):
            self.hashes[1:] = extend_hashes(
                self.hashes[self.parents[1:]], last_codepoints
            )
        self.keys = SortedKeyIndex(self.hashes)

        self.merges = MergeRules(text_pieces, scores) if by_merges else None
        self.path_scores = (
            np.zeros(self.unknown + 1)
            if by_merges
            else np.array([*scores, min(scores) - 10])
        )

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model whose only normalisation is marking spaces. Only the calling process reads the file."""
        path = path or default_model_path()
        model = SentencePieceProcessor(model_file=path)
        probe = "A  ﬁ\t "
        normalized = model.normalize(probe).replace(SPACE_MARK, " ")
        if normalized.removeprefix(" ") != probe:
            raise ValueError(
                f"{path} rewrites text before encoding it, which decoding could not undo."
            )

        def get_piece(piece_id: int) -> str | bytes:
            if model.is_byte(piece_id):
                return bytes.fromhex(model.id_to_piece(piece_id)[3:5])
            is_text = not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            )
            return (
                model.id_to_piece(piece_id).replace(SPACE_MARK, " ") if is_text else ""
            )

        scores = [model.get_score(piece_id) for piece_id in range(len(model))]
        is_bpe = all(score.is_integer() for score in scores)
        return cls(
            [get_piece(piece_id) for piece_id in range(len(model))],
            scores,
            is_bpe,
            normalized != probe,
        )

    def may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether the model allows each right piece to follow the corresponding left piece."""
        return (
            self.merges.fit(left_ids, right_ids)
            if self.merges
            else np.ones(len(left_ids), bool)
        )


class MergeRules:
    """Rules for which pieces can be adjacent in a BPE encoding.

    A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the encoding
    of its own text. To check a pair, the merges of both pieces are replayed in priority order. The pair is
    compatible unless a merge across their boundary would take precedence at some step.
    """

    def __init__(self, ids: dict[str, int], scores: Sequence[float]):
        self.size = len(scores) + 1
        shape = self.size, max(map(len, ids))
        self.priorities = np.full(shape, -np.inf, np.float32)
        self.first_symbols, self.last_symbols = np.full(
            (2, *shape), len(scores), np.int32
        )
        self.reachable = np.ones(self.size, bool)
        merge_priorities = {}
        for piece, piece_id in ids.items():
            self._replay(piece, ids, scores)
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    merge_priorities[
                        ids[piece[:split]] * self.size + ids[piece[split:]]
                    ] = scores[piece_id]
        self.joints = SortedKeyIndex(np.array(list(merge_priorities), np.int64))
        self.joint_priorities = np.array(
            [*merge_priorities.values(), -np.inf], np.float32
        )

    def _replay(self, piece: str, ids: dict[str, int], scores: Sequence[float]) -> None:
        """Record the piece's first and last symbols before each of its merges, and that merge's priority."""
        piece_id, symbols = ids[piece], list(piece)
        for step in range(len(piece)):
            self.first_symbols[piece_id, step] = ids.get(symbols[0], len(scores))
            self.last_symbols[piece_id, step] = ids.get(symbols[-1], len(scores))
            pairs = (left + right for left, right in pairwise(symbols))
            candidates = [
                (-scores[ids[pair]], index)
                for index, pair in enumerate(pairs)
                if pair in ids
            ]
            if not candidates:
                break
            rank, index = min(candidates)
            self.priorities[piece_id, step] = -rank
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        self.reachable[piece_id] = len(symbols) == 1

    def fit(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each pair is compatible. Pairs recur often, so results are kept in a fixed-size cache."""
        pair_keys = left_ids * self.size + right_ids
        slots = (
            pair_keys.view(np.uint64) * np.uint64(HASH_BASE)
            >> np.uint64(64 - MEMO_BITS)
        ).view(np.int64)
        entries = self._memo[slots]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            new_entries = new_keys << 1 | self._replay_pairs(
                *np.divmod(new_keys, self.size)
            )
            entries[cache_misses] = self._memo[slots[cache_misses]] = new_entries[
                inverse
            ]
        return entries & 1 == 1

    @cached_property
    def _memo(self) -> np.ndarray:
        """The compatibility cache. Each entry packs a pair key with its result in the lowest bit."""
        return np.full(2**MEMO_BITS, -1)

    def _replay_pairs(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check each pair's compatibility by replaying its merges. Priority ties go to the leftmost merge."""
        is_compatible = self.reachable[left_ids] & self.reachable[right_ids]
        pending = np.flatnonzero(is_compatible)
        left_steps, right_steps = np.zeros((2, len(pending)), np.int64)
        while len(pending):
            left = (left_ids[pending], left_steps)
            right = (right_ids[pending], right_steps)
            left_priority = self.priorities[left]
            right_priority = self.priorities[right]
            boundary_keys = (
                self.last_symbols[left].astype(np.int64) * self.size
                + self.first_symbols[right]
            )
            boundary_priority = self.joint_priorities[self.joints.find(boundary_keys)]
            is_compatible[pending] = (boundary_priority <= left_priority) | (
                boundary_priority < right_priority
            )
            is_active = is_compatible[pending] & (
                np.maximum(left_priority, right_priority) > -np.inf
            )
            left_steps = left_steps + (left_priority >= right_priority)
            right_steps = right_steps + (left_priority < right_priority)
            pending = pending[is_active]
            left_steps = left_steps[is_active]
            right_steps = right_steps[is_active]
        return is_compatible
