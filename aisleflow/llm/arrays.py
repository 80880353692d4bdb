"""NumPy helpers for treating many texts or rows as one flat array with offsets."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

SPACE = ord(" ")

# Odd multipliers for Fibonacci hashing: 2**64 and 2**32 divided by the golden ratio.
GOLDEN_64 = np.uint64(0x9E3779B97F4A7C15)
GOLDEN_32 = np.uint32(0x9E3779B1)
_INVERSE_64 = np.uint64(pow(int(GOLDEN_64), -1, 1 << 64))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return offsets.cumsum()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    shifts = (starts - (lengths.cumsum() - lengths)).repeat(lengths)
    return shifts + np.arange(len(shifts))


def find_segments(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return segment starts and lengths of a non-empty array; ``breaks[i]`` splits after item i."""
    is_boundary = np.ones(len(breaks) + 2, bool)
    is_boundary[1:-1] = breaks
    offsets = is_boundary.nonzero()[0]
    return offsets[:-1], offsets[1:] - offsets[:-1]


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of equal values."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return find_segments(values[1:] != values[:-1])


def offsets_to_segment_ids(offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the segment index of each element."""
    return np.arange(len(offsets) - 1, dtype=dtype).repeat(np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning zero for empty segments."""
    totals = np.zeros(len(offsets) - 1)
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=np.float64
    )
    return totals


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    if not len(starts):
        return []
    max_ends = np.maximum.accumulate(ends)
    group_starts, counts = find_segments(starts[1:] > max_ends[:-1])
    return list(
        zip(starts[group_starts].tolist(), max_ends[group_starts + counts - 1].tolist())
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit hashes so that the high bits depend on all input bits."""
    return (hashes ^ (hashes >> np.uint64(31))) * GOLDEN_64


class SpanHasher:
    """Computes 64-bit polynomial hashes of arbitrary spans of a symbol array using prefix sums."""

    def __init__(self, symbols: np.ndarray):
        terms = np.full(len(symbols) + 1, GOLDEN_64).cumprod()
        terms[1:] *= symbols
        self._prefixes = terms.cumsum(out=terms)
        self._unshift = np.full(len(symbols) + 1, _INVERSE_64).cumprod()

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix_hashes(
            (self._prefixes[ends] - self._prefixes[starts]) * self._unshift[starts]
        )


def to_code_points(
    texts: Sequence[str], prefix: str, suffix: str
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``prefix`` and ``suffix`` and return the flat code points and offsets."""
    padded = [f"{prefix}{text}{suffix}" for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets([len(text) for text in padded])


def hash_ngrams(
    code_points: np.ndarray, max_n: int
) -> Iterable[tuple[int, np.ndarray]]:
    """Yield n and the 32-bit hashes of all character n-grams, for each n up to ``max_n``."""
    hashes = (code_points + GOLDEN_32) * GOLDEN_32
    yield 1, hashes
    for n in range(2, max_n + 1):
        hashes = (hashes[:-1] ^ code_points[n - 1 :]) * GOLDEN_32
        yield n, hashes


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, keys: np.ndarray, num_rows: int, column_bits: int
    ) -> "SparseRows":
        """Build a count matrix from keys packed as ``(row << column_bits) | column``."""
        keys = np.sort(keys)
        starts, counts = find_runs(keys)
        keys = keys[starts]
        offsets = np.searchsorted(
            keys >> column_bits, np.arange(num_rows + 1, dtype=keys.dtype)
        )
        return cls(offsets, keys & ((1 << column_bits) - 1), counts.astype(np.float32))

    def rows(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the column indices and values of each row."""
        bounds = zip(self.offsets, self.offsets[1:])
        return [
            (self.columns[start:end], self.values[start:end]) for start, end in bounds
        ]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row with each row of ``weights``."""
        columns = self.columns.astype(np.intp)
        return np.stack(
            [sum_segments(row[columns] * self.values, self.offsets) for row in weights],
            1,
        )


def build_normalization_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A to Z and maps separators to spaces."""
    separator_set = set(separators)
    return bytes(
        SPACE if byte in separator_set else byte for byte in bytes(range(256)).lower()
    )


@dataclass(frozen=True)
class Words:
    """Tokenized texts in one buffer, with a single space before, between and after the words.

    Word i lies between ``gaps[i]`` and ``gaps[i + 1]``, and text t starts at word ``offsets[t]``.
    """

    data: bytes
    gaps: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], table: bytes) -> "Words":
        """Translate UTF-8 texts with a :func:`build_normalization_table` table and split on spaces."""
        raw = np.frombuffer(b" ".join([b"", *texts, b""]).translate(table), np.uint8)
        is_space = raw == SPACE
        word_boundaries = np.flatnonzero(is_space[:-1] & ~is_space[1:])
        offsets = np.searchsorted(
            word_boundaries, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        data = raw[np.append(True, ~(is_space[:-1] & is_space[1:]))]
        return cls(data.tobytes(), np.flatnonzero(data == SPACE), offsets)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute sliding windows of ``size`` words; a shorter, non-empty text forms one window.

        Returns the positions of the spaces before and after each window, and per-text window offsets.
        """
        word_counts = np.diff(self.offsets)
        window_counts = np.where(
            word_counts > 0, np.maximum(word_counts - size + 1, 1), 0
        )
        starts = concat_ranges(self.offsets[:-1], window_counts)
        ends = starts + np.minimum(word_counts, size).repeat(window_counts)
        return self.gaps[starts], self.gaps[ends], lengths_to_offsets(window_counts)
