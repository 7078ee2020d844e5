"""Count the document frequency of id pairs using sorted, compressed spill runs.

A *record* holds the number of occurrences of one pair in one document. A task buffers records until the
buffer is full, then *spills* them: it sorts them by pair, partitions them on the low bits of the first id,
and compresses each partition as a *run*. A run consists of two zstd frames: `pairs`, the distinct pairs
with their record counts, and `postings`, each record's document and occurrence count in the same order.

The runs of a partition are combined with a heap-based k-way merge. Pairs sort by first id, so pairs that
share a first id are contiguous in the merged run and their maximum count can be computed in one pass.
"""

from __future__ import annotations

import heapq
import io
import struct
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import zstandard

from roadledger.llm import arrays

ID_BITS, _ROW_BITS = 21, 21
MAX_ROWS = 1 << _ROW_BITS

_ENTRY_FORMAT = "<qq"
_READ_BYTES = 1024 * struct.calcsize(_ENTRY_FORMAT)


class SpillRun(NamedTuple):
    partition: int
    pairs: bytes
    postings: bytes


class RadixPartitioner(NamedTuple):
    """Encodes a pair as a single integer that sorts by partition, then first id, then second id."""

    bits: int

    def code(self, first_ids: np.ndarray, second_ids: np.ndarray) -> np.ndarray:
        return (
            _rotate_bits(first_ids, self.bits).astype(np.int64) << ID_BITS | second_ids
        )

    def ids(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _rotate_bits(pairs >> ID_BITS, ID_BITS - self.bits), pairs & (
            (1 << ID_BITS) - 1
        )

    def partition(self, pairs: np.ndarray) -> np.ndarray:
        return pairs >> (2 * ID_BITS - self.bits)


class SpillBuffer:
    """Buffers the records of up to `MAX_ROWS` documents, each identified by its row index in the buffer."""

    def __init__(self, partitioner: RadixPartitioner) -> None:
        self.rows = self.records = 0
        self._radix = partitioner
        self._keys = [np.zeros(0, np.int64)]
        self._occurrences = [np.zeros(0, np.uint32)]

    def add(
        self, first_ids: np.ndarray, second_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append the pairs of a batch of documents delimited by `offsets`."""
        rows = self.rows + arrays.offsets_to_segment_ids(offsets)
        keys, occurrences = np.unique(
            self._radix.code(first_ids, second_ids) << _ROW_BITS | rows,
            return_counts=True,
        )
        self._keys.append(keys)
        self._occurrences.append(occurrences.astype(np.uint32))
        self.rows, self.records = self.rows + len(offsets) - 1, self.records + len(keys)

    def runs(self) -> Iterator[SpillRun]:
        keys = np.concatenate(self._keys)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        occurrences = np.concatenate(self._occurrences)[order]
        offsets = [
            *np.flatnonzero(
                arrays.run_start_mask(self._radix.partition(keys >> _ROW_BITS))
            ),
            len(keys),
        ]
        for start, end in zip(offsets, offsets[1:]):
            pairs = keys[start:end] >> _ROW_BITS
            rows = keys[start:end] & (MAX_ROWS - 1)
            pair_starts = np.flatnonzero(arrays.run_start_mask(pairs))
            # Row deltas and occurrence counts are small, so their byte planes are mostly zeros and compress well.
            postings = np.stack(
                [np.diff(rows, prepend=0), occurrences[start:end]], axis=1
            ).astype("<i4")
            yield SpillRun(
                int(self._radix.partition(pairs[0])),
                compress_columns(
                    pairs[pair_starts], np.diff(pair_starts, append=len(pairs))
                ),
                zstandard.compress(postings.view(np.uint8).T.tobytes(), 1),
            )


def compress_columns(*columns: np.ndarray) -> bytes:
    """Compress integer columns into a row-major zstd frame."""
    return zstandard.compress(np.stack(columns, axis=1).astype("<i8").tobytes(), 1)


def decompress_columns(frame: bytes, num_columns: int) -> np.ndarray:
    """Decompress a frame written by `compress_columns`."""
    return (
        np.frombuffer(zstandard.decompress(frame), "<i8")
        .reshape(-1, num_columns)
        .T.copy()
    )


def merge(runs: Iterable[bytes]) -> bytes:
    """Merge the `pairs` frames of several runs, summing counts. Each input is decompressed one block at a time."""
    entries = groupby(heapq.merge(*map(_iter_entries, runs)), itemgetter(0))
    pair_counts = ((pair, sum(count for _, count in group)) for pair, group in entries)
    return compress_columns(*np.fromiter(pair_counts, (np.int64, 2)).T)


def add_max_counts(merged: bytes) -> bytes:
    """Return the *totals* of a fully merged partition: each pair, its count, and the maximum count for its first id."""
    pairs, counts = decompress_columns(merged, 2)
    group_starts = np.flatnonzero(arrays.run_start_mask(pairs >> ID_BITS))
    return compress_columns(
        pairs,
        counts,
        np.repeat(
            np.maximum.reduceat(counts, group_starts),
            np.diff(group_starts, append=len(pairs)),
        ),
    )


def select_run_totals(totals: np.ndarray, run_pairs: np.ndarray) -> np.ndarray:
    """Look up the pairs of one run in the decompressed totals."""
    return totals[:, np.searchsorted(totals[0], run_pairs)]


def compute_contributions(totals: np.ndarray, pairs: bytes, postings: bytes) -> bytes:
    """Compute each spill row's occurrences of max-count pairs and its occurrence-weighted sum of all pair counts."""
    run_pairs, record_counts = decompress_columns(pairs, 2)
    _, counts, max_counts = select_run_totals(totals, run_pairs)
    byte_planes = np.frombuffer(zstandard.decompress(postings), np.uint8).reshape(8, -1)
    row_deltas, occurrences = (
        np.ascontiguousarray(byte_planes.T).view("<i4").T.astype(np.int64)
    )
    rows = np.cumsum(row_deltas)
    sums = np.zeros((2, rows.max() + 1), np.int64)
    np.add.at(
        sums[0], rows, occurrences * np.repeat(counts == max_counts, record_counts)
    )
    np.add.at(sums[1], rows, occurrences * np.repeat(counts, record_counts))
    return compress_columns(*sums)


def _iter_entries(frame: bytes) -> Iterator[tuple[int, int]]:
    with io.BufferedReader(zstandard.ZstdDecompressor().stream_reader(frame)) as reader:
        while block := reader.read(_READ_BYTES):
            yield from struct.iter_unpack(_ENTRY_FORMAT, block)


def _rotate_bits(ids: np.ndarray, bits: int) -> np.ndarray:
    return (ids & ((1 << bits) - 1)) << (ID_BITS - bits) | ids >> bits
