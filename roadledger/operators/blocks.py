"""Shuffle rows as compressed columnar blocks.

Spark's row-based shuffle uses an 8-byte word per field, so a table of small codes takes five times as much
space as in Parquet. This module batches each task's rows by target partition and encodes them as Parquet.
Spark does all the sorting, and Python holds one block in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame

# Number of rows one task can sort without spilling. Smaller inputs do not justify starting Python workers.
TASK_ROWS = 600_000
TASK_COLUMN = "_task"

_BLOCK_BYTES = 16 * 1024 * 1024
_ARROW_SAFE_KEY_TYPES = {
    "string",
    "binary",
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "date",
}


def should_use_block_shuffle(rows: DataFrame, key: Sequence[str], n_rows: int) -> bool:
    """Check that the input is large enough and that Arrow and Spark agree on key equality (they differ on NaN)."""
    return (
        n_rows > TASK_ROWS
        and {dtype for name, dtype in rows.dtypes if name in key}
        <= _ARROW_SAFE_KEY_TYPES
    )


def first_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    n_tasks: int,
    ties: str | None = None,
) -> DataFrame:
    """Return the first row per key by `order_by`, in the partition given by `TASK_COLUMN`. Null keys compare equal.

    All rows of a key must have the same integer `TASK_COLUMN`, which is dropped from the result. Rows are
    deduplicated within each input partition before the shuffle. If `ties` names a column, which must be
    non-null, rows that tie with the first row on that column are also kept.
    """
    schema = rows.drop(TASK_COLUMN).schema
    key, columns = list(key), schema.names
    # Delta-encode string keys: once sorted, they rarely repeat but share long prefixes.
    key_encodings = {
        name: "DELTA_BYTE_ARRAY"
        for name, dtype in rows.dtypes
        if name in key and dtype == "string"
    }
    write_options = {
        "column_encoding": key_encodings,
        "use_dictionary": [name for name in columns if name not in key_encodings],
    }

    def dedupe_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            combined = pa.Table.from_batches([*carryover, batch])
            is_key_start = np.arange(len(combined)) == 0
            for name in key:
                current = combined[name][1:]
                previous = combined[name][:-1]
                changed = pc.coalesce(
                    pc.not_equal(current, previous),
                    pc.xor(current.is_null(), previous.is_null()),
                )
                is_key_start[1:] |= changed.to_numpy().astype(bool)
            key_starts = np.flatnonzero(is_key_start)
            keep_mask = is_key_start
            if ties:
                rank = combined[ties].to_numpy()
                keep_mask = rank == rank[key_starts][np.cumsum(is_key_start) - 1]
            yield batch.filter(keep_mask[len(carryover) :])
            carryover = combined.slice(key_starts[-1], 1).combine_chunks().to_batches()

    def encode_block(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunks).select(columns)
        sink = pa.BufferOutputStream()
        pq.write_table(
            table, sink, compression="zstd", write_statistics=False, **write_options
        )
        return pa.record_batch(
            [chunks[0][TASK_COLUMN][:1], pa.array([sink.getvalue().to_pybytes()])],
            [TASK_COLUMN, "block"],
        )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, n_bytes = [], 0
        for batch in dedupe_sorted(batches):
            for _, start, count in zip(
                *np.unique(
                    batch[TASK_COLUMN].to_numpy(), return_index=True, return_counts=True
                )
            ):
                chunk = batch.slice(start, count)
                if chunks and (
                    n_bytes > _BLOCK_BYTES
                    or chunk[TASK_COLUMN][0] != chunks[0][TASK_COLUMN][0]
                ):
                    yield encode_block(chunks)
                    chunks, n_bytes = [], 0
                chunks.append(chunk)
                n_bytes += chunk.nbytes
        if chunks:
            yield encode_block(chunks)

    def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield from pq.ParquetFile(
                    pa.BufferReader(block.as_buffer())
                ).iter_batches(use_threads=False)

    blocks = rows.sortWithinPartitions(TASK_COLUMN, *key, *order_by).mapInArrow(
        pack_blocks, f"{TASK_COLUMN} int, block binary"
    )
    shuffled_df = blocks.repartitionById(n_tasks, TASK_COLUMN).mapInArrow(
        unpack_blocks, schema
    )
    return shuffled_df.sortWithinPartitions(*key, *order_by).mapInArrow(
        dedupe_sorted, schema
    )
