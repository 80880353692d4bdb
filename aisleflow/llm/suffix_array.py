"""Non-recursive suffix array construction by grouping (GSACA; Baier, 2016).

Suffixes are initially grouped by their first byte. Phase one processes the groups in descending
order. It points each member at its previous smaller suffix and moves the pointer targets into new
groups just above their old ones, since their known prefix has been extended by the member's.
Afterwards, each group holds the suffixes with the same longest Lyndon prefix. Phase two scans the
array in ascending order and follows the same pointers to induce the final order within each group.

Each suffix is processed a constant number of times. Both phases are sequential within a text, so
the work is vectorized across many short texts, with one group from each per NumPy step.
"""

import numpy as np

from aisleflow.llm.arrays import (
    offsets_to_segment_ids,
    concat_ranges,
    find_runs,
    find_segments,
)


class _SuffixGroups:
    """An ordered partition of suffixes. A group's ID is its first slot in the suffix array."""

    def __init__(self, keys: np.ndarray):
        count = len(keys)
        sorted_keys = np.sort(keys << 32 | np.arange(count))
        self.of, self.size, self.below = np.zeros((3, count + 1), np.int64)
        # Members are recorded when a group is created. Stale entries are filtered out on read.
        self._listed = np.zeros(2 * count, np.int64)
        self._used = 0
        self._list_start, self._list_length = np.zeros((2, count), np.int64)
        starts, sizes = find_runs(sorted_keys >> 32)
        self._make(sorted_keys & 0xFFFFFFFF, starts, starts, sizes)

    def _make(
        self,
        members: np.ndarray,
        starts: np.ndarray,
        slots: np.ndarray,
        sizes: np.ndarray,
    ):
        self.of[members] = slots.repeat(sizes)
        self.size[slots] = self._list_length[slots] = sizes
        self.below[slots + sizes] = slots
        self._list_start[slots] = self._used + starts
        self._listed[self._used : self._used + len(members)] = members
        self._used += len(members)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the suffixes in the given groups, in text order within each group."""
        lengths = self._list_length[group_ids]
        candidates = self._listed[concat_ranges(self._list_start[group_ids], lengths)]
        return candidates[self.of[candidates] == group_ids.repeat(lengths)]

    def promote(self, suffixes: np.ndarray, pointer_counts: np.ndarray) -> None:
        """Move suffixes to new groups just above their current ones, by ascending pointer count."""
        old_groups = self.of[suffixes]
        splittable = (self.size[old_groups] > 1).nonzero()[0]
        if not len(splittable):
            return
        keys = old_groups[splittable] << 32 | pointer_counts[splittable]
        order = keys.argsort(kind="stable")
        keys = keys[order]
        starts, num_moved = find_runs(keys >> 32)
        old_groups = keys[starts] >> 32
        self.size[old_groups] = num_remaining = self.size[old_groups] - num_moved
        self.below[(old_groups + num_remaining)[num_remaining > 0]] = old_groups[
            num_remaining > 0
        ]
        new_starts, sizes = find_runs(keys)
        self._make(
            suffixes[splittable[order]],
            new_starts,
            concat_ranges(old_groups + num_remaining, num_moved)[new_starts],
            sizes,
        )


def _group_by_lyndon_prefix(groups: _SuffixGroups, bounds: np.ndarray) -> np.ndarray:
    """Refine the groups in descending order and return each suffix's previous smaller suffix."""
    # The suffixes of lower groups form a linked list in text order.
    prev_suffix = np.arange(bounds[-1]) - 1
    next_suffix = np.arange(bounds[-1]) + 1
    cursors = bounds[1:]
    lower_bounds = bounds[:-1] + 1
    while (active := cursors > lower_bounds).any():
        cursors = groups.below[cursors[active]]
        lower_bounds = lower_bounds[active]
        members = groups.members(cursors)
        predecessors = prev_suffix[members]
        starts, counts = find_segments(predecessors[1:] != members[:-1])
        prev_smaller = predecessors[starts]
        successors = next_suffix[members[starts + counts - 1]]
        next_suffix[prev_smaller], prev_suffix[successors] = successors, prev_smaller
        prev_suffix[members] = prev_smaller.repeat(counts)
        groups.promote(prev_smaller, counts)
    return prev_suffix


def _induce_suffix_order(
    groups: _SuffixGroups, prev_smaller: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Order each group's members by the suffixes that follow their common prefix."""
    order = np.zeros(bounds[-1], np.int64)
    next_free_slot = np.arange(bounds[-1])
    pending = np.ones(bounds[-1], bool)
    cursors, sentinels = bounds[:-1], bounds[1:] - 1
    order[cursors], pending[sentinels] = sentinels, False
    suffixes = sentinels - 1
    while (active := cursors < sentinels).any():
        cursors = cursors[active]
        sentinels = sentinels[active]
        suffixes = suffixes[active]
        for _ in range((sentinels - cursors).min()):
            is_pending = pending[suffixes]
            to_insert = suffixes[is_pending]
            group_ids = groups.of[to_insert]
            slots = next_free_slot[group_ids]
            order[slots], next_free_slot[group_ids], pending[to_insert] = (
                to_insert,
                slots + 1,
                False,
            )
            cursors = cursors + ~is_pending
            suffixes = np.where(is_pending, prev_smaller[suffixes], order[cursors] - 1)
    return order


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the suffix array of each text delimited by ``offsets``, as positions in ``data``."""
    # Terminate each text with a sentinel that sorts before any byte.
    bounds = offsets + np.arange(len(offsets))
    text_ids = offsets_to_segment_ids(bounds)
    groups = _SuffixGroups(
        text_ids << 9 | np.insert(data.astype(np.int64) + 1, offsets[1:], 0)
    )
    order = _induce_suffix_order(
        groups, _group_by_lyndon_prefix(groups, bounds), bounds
    )
    return np.delete(order - text_ids, bounds[:-1])
