"""Conversions between Arrow and NumPy, and vectorised hashing, for use inside tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 19


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the `len(texts) + 1` bounds between them. Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each stretch of `values` between two bounds."""
    offsets = (np.asarray(bounds, np.int64) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `binary_array`."""
    data, bounds = flatten_bytes(packed)
    return data.copy().view(dtype), bounds // np.dtype(dtype).itemsize


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.asarray(bounds, np.int32), pa.array(values))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the stretch that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start, ..., start + length - 1`, one after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True at the first row, and wherever a row differs from the one before."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def slice_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that each exceed the budget by less than their last element's weight."""
    cuts = [
        *np.flatnonzero(run_start_mask(lengths_to_offsets(weights)[:-1] // budget)),
        len(weights),
    ]
    return (slice(int(low), int(high)) for low, high in zip(cuts, cuts[1:]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut to about `size` bytes of a text column, so that work arrays stay small."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy()
        for part in slice_by_weight(lengths + 16, size):
            yield batch[part]
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system. Workers are reused, and would each keep their peak while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def release_memory_and_return(result: pa.Table) -> pa.Table:
    """The result of a function that has returned, once the memory of its work arrays is given back."""
    release_memory()
    return result


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values (the SplitMix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_8byte_view(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """A view of the 8 bytes that start at each position, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def hash_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the `length` bytes at each position that has so many, built by doubling."""
    covered = min(length, 8)
    hashes = sliding_8byte_view(data)[: max(0, len(data) - covered + 1)] << np.uint64(
        64 - 8 * covered
    )
    while covered < length:
        step = min(covered, length - covered)
        head = hashes[:-step] * GOLDEN_GAMMA
        head ^= head >> np.uint64(29)
        head += hashes[step:]
        hashes, covered = head, covered + step
    return mix64(hashes)
