"""Multi-pattern search with block shifts (Wu and Manber, 1994).

A cursor marks a candidate end position. The preceding block of bytes is looked up in a shift table,
which gives the distance the cursor can advance without missing a match. When the shift is zero,
the block's hash bucket supplies a few candidate patterns, which are verified byte for byte. The
text is split into lanes whose cursors advance together, so the scan is vectorized in NumPy.
"""

import numpy as np

from aisleflow.llm.arrays import concat_ranges, mix_hashes

LANE_BYTES = 512
# Each length class gets its own tables because the shortest pattern limits the maximum shift.
LENGTH_CLASSES = (8, 32)
MAX_SUFFIX_BYTES = 255
MAX_TABLE_BITS = 24


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    """View the eight bytes at each offset as a uint64, using strides to avoid an eightfold copy."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)


class _ShiftTables:
    """Shift table and hash buckets built from the last ``reach`` bytes of each pattern."""

    def __init__(
        self,
        source: np.ndarray,
        pattern_ids: np.ndarray,
        ends: np.ndarray,
        min_length: int,
    ):
        self.reach = min(min_length, MAX_SUFFIX_BYTES)
        self.block = min(8, (self.reach + 1) // 2)
        self.bits = min((len(ends) * self.reach).bit_length() + 3, MAX_TABLE_BITS)
        self.shifts = np.full(1 << self.bits, self.reach - self.block + 1, np.uint8)
        for shift in range(self.reach - self.block, -1, -1):
            self.shifts[self._slots(source, ends - shift)] = shift
        keys = self._keys(source, ends)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.numbers = pattern_ids[order]

    def _slots(self, windows: np.ndarray, ends: np.ndarray) -> np.ndarray:
        blocks = windows[ends - self.block] << (64 - 8 * self.block)
        return (mix_hashes(blocks) >> (64 - self.bits)).view(np.int64)

    def _keys(self, windows: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack the hashes of the last and first blocks of each ``reach``-byte suffix into a key."""
        prefix_hashes = self._slots(windows, ends - self.reach + self.block)
        return self._slots(windows, ends) << self.bits | prefix_hashes

    def candidates(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern IDs and end positions of candidate matches."""
        cursors = np.arange(self.reach, len(windows), LANE_BYTES)
        limits = np.minimum(cursors + LANE_BYTES, len(windows))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(windows, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < limits
            cursors, limits = cursors[active], limits[active]
        ends = np.concatenate(candidate_ends)
        keys = self._keys(windows, ends)
        bucket_starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, "right") - bucket_starts
        return self.numbers[concat_ranges(bucket_starts, counts)], ends.repeat(counts)


class PatternSearch:
    """Finds every occurrence of the non-empty patterns ``source[starts[i]:ends[i]]``."""

    def __init__(self, source: bytes, starts: np.ndarray, ends: np.ndarray):
        self._source = source
        self._starts = starts
        self._lengths = ends - starts
        length_classes = np.digitize(self._lengths, LENGTH_CLASSES)
        ids_by_class = [
            np.flatnonzero(length_classes == class_id)
            for class_id in np.unique(length_classes)
        ]
        self._tables = [
            _ShiftTables(
                _sliding_uint64_view(source),
                pattern_ids,
                ends[pattern_ids],
                int(self._lengths[pattern_ids].min()),
            )
            for pattern_ids in ids_by_class
        ]

    def find(self, text: bytes) -> np.ndarray:
        """Return a (pattern ID, start, end) row for each match, including overlapping matches."""
        matches = [np.zeros((0, 3), np.int64)]
        windows = _sliding_uint64_view(text)
        for tables in self._tables:
            pattern_ids, ends = tables.candidates(windows)
            lengths = self._lengths[pattern_ids]
            candidates = zip(
                self._starts[pattern_ids].tolist(), lengths.tolist(), ends.tolist()
            )
            is_match = [
                text.endswith(self._source[start : start + size], 0, end)
                for start, size, end in candidates
            ]
            matches.append(
                np.stack([pattern_ids, ends - lengths, ends], 1)[
                    np.array(is_match, bool)
                ]
            )
        return np.concatenate(matches)
