"""A family of suffix arrays with logarithmically many levels (Bentley and Saxe, 1980).

Suffixes are sorted by their first `depth` bytes, which is sufficient to find repeats of that
length. Each level stores one position per distinct substring rather than the substrings themselves.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from roadledger.llm.arrays import run_start_mask, sliding_8byte_view

_COMPARISONS_PER_BATCH = 1 << 12


class SuffixArrayLevel(NamedTuple):
    """Suffix `starts` in lexicographic order, their 8-byte prefixes as integers, and the number of merged batches."""

    starts: np.ndarray
    heads: np.ndarray
    batches: int


class SuffixArrayFamily:
    """Incrementally finds the suffixes of `text` that share a `depth`-byte prefix with another suffix.

    `repeated` is true at the start of every such suffix, including the first occurrence.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self._strings = np.lib.stride_tricks.sliding_window_view(text, depth)
        self._heads = sliding_8byte_view(text, ">u8")
        self._head_shift = np.uint64(8 * max(0, 8 - depth))
        self.levels: list[SuffixArrayLevel] = []
        self.repeated = np.zeros(len(text), bool)

    def add(self, starts: np.ndarray) -> None:
        """Sort a batch of suffixes, deduplicate it against every level, and merge levels with equal batch counts."""
        new_level = self._sort(starts)
        for level in self.levels:
            positions, found = self._scan(level, new_level)
            self.repeated[new_level.starts[found]] = self.repeated[
                level.starts[positions[found]]
            ] = True
            new_level = SuffixArrayLevel(
                new_level.starts[~found], new_level.heads[~found], new_level.batches
            )
        while self.levels and self.levels[-1].batches == new_level.batches:
            new_level = self._merge(self.levels.pop(), new_level)
        self.levels.append(new_level)

    def _sort(self, starts: np.ndarray) -> SuffixArrayLevel:
        prefixes = self._heads[starts].astype(np.uint64) >> self._head_shift
        order = np.argsort(prefixes)
        starts, prefixes = starts[order], prefixes[order]

        # Only suffixes with equal prefixes need a full comparison.
        is_new_prefix = run_start_mask(prefixes)
        tied = np.flatnonzero(~(is_new_prefix & np.append(is_new_prefix[1:], True)))
        strings = self._strings[starts[tied]].view(f"V{self._strings.shape[1]}").ravel()
        starts[tied] = starts[tied][np.argsort(strings, kind="stable")]

        candidates = np.flatnonzero(~is_new_prefix)
        duplicates = candidates[
            self._compare(starts[candidates - 1], starts[candidates]) == 0
        ]
        self.repeated[starts[duplicates]] = self.repeated[starts[duplicates - 1]] = True
        return SuffixArrayLevel(
            np.delete(starts, duplicates), np.delete(prefixes, duplicates), 1
        )

    def _scan(
        self, level: SuffixArrayLevel, new_level: SuffixArrayLevel
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each new suffix's insertion point in `level` and whether its substring is already present.

        Matching the sorted prefixes narrows each suffix to a short range, which is then binary searched.
        """
        low, high = (
            np.searchsorted(level.heads, new_level.heads, side)
            for side in ("left", "right")
        )
        found = np.zeros(len(low), bool)
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            sign = self._compare(level.starts[middle], new_level.starts[active])
            found[active] = sign == 0
            low[active] = np.where(sign <= 0, middle + (sign < 0), low[active])
            high[active] = np.where(sign >= 0, middle, high[active])
            active = active[low[active] < high[active]]
        return low, found

    def _merge(self, old: SuffixArrayLevel, new: SuffixArrayLevel) -> SuffixArrayLevel:
        positions, _ = self._scan(old, new)
        starts = np.insert(old.starts, positions, new.starts)
        prefixes = np.insert(old.heads, positions, new.heads)
        return SuffixArrayLevel(starts, prefixes, old.batches + new.batches)

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes by their first differing byte, returning -1, 0 or 1 for each pair."""
        signs = np.empty(len(left), np.int16)
        for offset in range(0, len(left), _COMPARISONS_PER_BATCH):
            batch = slice(offset, offset + _COMPARISONS_PER_BATCH)
            left_bytes = self._strings[left[batch]]
            right_bytes = self._strings[right[batch]]
            first_mismatch = np.arange(len(left_bytes)), (
                left_bytes != right_bytes
            ).argmax(axis=1)
            signs[batch] = np.sign(
                left_bytes[first_mismatch].astype(np.int16)
                - right_bytes[first_mismatch]
            )
        return signs
