"""Vectorized tokenization and word-shape feature extraction for a batch of texts.

A shape encodes a run of uppercase letters as ``X``, a run of other letters as ``x`` and each digit
as ``d``, and keeps ASCII punctuation: ``ann.lee@mail.org`` becomes ``x.x@x.x``. A token spans from
its first to its last letter or digit, including a leading plus sign, or an opening parenthesis
before a digit. The text between two tokens is a gap.
"""

from dataclasses import dataclass

import numpy as np

from aisleflow.llm.arrays import (
    SpanHasher,
    to_code_points,
    lengths_to_offsets,
    mix_hashes,
)

SEPARATORS = b' \n,;="<>|'
# Maximum number of context tokens on either side that a token's features depend on.
CONTEXT_RADIUS = 2
# Words that indicate the entity type of nearby tokens. Features use only the word's class.
CUE_WORDS = (
    "mr mrs ms miss dr prof herr frau madame monsieur mme señor señora dear",
    "name named author patient customer signed contact regards sincerely",
    "phone tel telephone telefon teléfono téléphone mobile cell fax call",
    "street road avenue lane drive boulevard square ave rd blvd",
    "ssn security",
    "card visa mastercard amex",
    "iban account",
    "born birth birthday dob",
    "version release order invoice isbn serial section page",
    "at",
    "dot",
    "is on",
)


def _get_shape_symbol(character: str) -> str:
    if character.isspace():
        return "\n" if character in "\n\r" else " "
    if character.isalpha():
        return "X" if character.isupper() else "x"
    if character.isdecimal():
        return "d"
    return character if character.isascii() else "*"


def _table(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


def _build_lowercase_hasher(code_points: np.ndarray) -> SpanHasher:
    """Build a span hasher that is case-insensitive for Latin letters."""
    return SpanHasher(code_points | 0x20)


@dataclass(frozen=True)
class Tokens:
    """Per-token text index, code-point range, start-of-line flag (``opens``) and features."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    opens: np.ndarray
    features: list[np.ndarray]


class Tokenizer:
    """Tokenizes texts and extracts features using shape and cue-word lookup tables."""

    def __init__(self):
        symbols = "".join(
            _get_shape_symbol(chr(code_point)) for code_point in range(1 << 16)
        )
        self._symbols = np.frombuffer(symbols.encode(), np.uint8)
        self._solid = _table(b"xXd")
        self._parting = _table(SEPARATORS)
        class_by_word = {
            word: class_id
            for class_id, line in enumerate(CUE_WORDS, 1)
            for word in line.split()
        }
        code_points, offsets = to_code_points(list(class_by_word), "", "")
        hashes = _build_lowercase_hasher(code_points)(offsets[:-1], offsets[1:])
        self._cue_hashes = np.sort(hashes)
        self._cue_classes = np.array(list(class_by_word.values()), np.uint64)[
            hashes.argsort()
        ]

    def _bounds(self, shape: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets. ``shape`` must begin and end with a newline."""
        is_alnum = self._solid.take(shape)
        starts, ends = (
            (np.flatnonzero(is_alnum[1:] != is_alnum[:-1]) + 1).reshape(-1, 2).T
        )
        separator_counts = self._parting.take(shape).cumsum(dtype=np.int32)[starts]
        is_token_start = np.diff(separator_counts, prepend=-1) > 0
        starts = starts[is_token_start]
        ends = ends[np.roll(is_token_start, -1)]
        has_leading_plus = shape[starts - 1] == ord("+")
        has_leading_paren = (shape[starts - 1] == ord("(")) & (
            shape[starts] == ord("d")
        )
        return starts - (has_leading_plus | has_leading_paren), ends

    def _cues(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._cue_hashes[:-1], hashes)
        return self._cue_classes[indices] * (self._cue_hashes[indices] == hashes)

    def __call__(self, texts: list[str]) -> Tokens:
        code_points, offsets = to_code_points(texts, "\n", "\n")
        symbols = self._symbols.take(code_points, mode="clip")
        continues_run = np.zeros(len(symbols), bool)
        continues_run[1:] = (symbols[1:] == symbols[:-1]) & (
            symbols[1:] | 0x20 == ord("x")
        )
        positions = np.flatnonzero(~continues_run)
        shape = symbols[positions]
        shape_starts, shape_ends = self._bounds(shape)
        starts = positions[shape_starts]
        ends = positions[shape_ends]
        is_line_start = (
            np.diff(
                (shape == ord("\n")).cumsum(dtype=np.int32)[shape_starts], prepend=-1
            )
            > 0
        )

        def lag(values: np.ndarray) -> np.ndarray:
            return np.roll(values, 1) * ~is_line_start

        def lead(values: np.ndarray) -> np.ndarray:
            return np.roll(values * ~is_line_start, -1)

        hasher = SpanHasher(shape)
        digit_counts = lengths_to_offsets(shape == ord("d")).view(np.uint64)
        shape_hash = hasher(shape_starts, shape_ends)
        gap_hash = hasher(np.roll(shape_ends, 1), shape_starts) * ~is_line_start
        coarse_shape = (
            np.minimum(digit_counts[shape_ends] - digit_counts[shape_starts], 20) << 8
            | shape[shape_starts]
        )
        suffix_hash = hasher(np.maximum(shape_ends - 4, shape_starts), shape_ends)
        cue_hash = mix_hashes(
            self._cues(_build_lowercase_hasher(code_points)(starts, ends))
        )
        mixed_shape = mix_hashes(shape_hash)
        left_context = lag(cue_hash) + gap_hash
        raw_features = [
            np.zeros_like(shape_hash),
            shape_hash,
            coarse_shape,
            suffix_hash,
            mixed_shape + cue_hash,
            mix_hashes(mixed_shape + gap_hash) + lag(shape_hash),
            mixed_shape + lead(shape_hash + gap_hash),
            mixed_shape + left_context,
            mix_hashes(mixed_shape + lag(cue_hash)) + lag(lag(cue_hash)),
            mixed_shape + lead(cue_hash + gap_hash),
            mixed_shape + lead(lead(cue_hash) + gap_hash),
        ]
        features = [
            mix_hashes(mix_hashes(feature) + index)
            for index, feature in enumerate(raw_features)
        ]
        token_counts = np.diff(np.searchsorted(starts, offsets))
        text_starts = (offsets[:-1] + 1).repeat(token_counts)
        texts = np.arange(len(token_counts)).repeat(token_counts)
        return Tokens(
            texts, starts - text_starts, ends - text_starts, is_line_start, features
        )
