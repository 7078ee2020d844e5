"""Read and write a corpus as binary files of token ids, ordered by document id.

Spark range-partitions and sorts the documents, and each task tokenizes its partition into one bit-packed
file. A Parquet `manifest`, written last, lists the files in order with their starting token offsets.
Files are renamed into place only when complete and task retries are idempotent, so losing an executor
does not affect the corpus. Tasks access the files through PyArrow's filesystem API.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadledger.llm import arrays
from roadledger.llm.bit_packing import LANES, TokenFile, TokenFileWriter, min_bit_width
from roadledger.llm.encoders import ByteLevelEncoder
from roadledger.llm.frames import byte_count, count_parts
from roadledger.operators.joins import find_hot_keys, join_on_key
from roadledger.sources import files
from roadledger.sources.parquet import scan_table, to_ddl_schema, table_writer
from roadledger.sources.workspace import freeing_shuffles, staged

_FILE_COLUMNS = {
    "part": "int",
    "file": "string",
    "first_doc_id": "bigint",
    "last_doc_id": "bigint",
    "n_documents": "bigint",
    "n_tokens": "bigint",
}
_MANIFEST = "manifest"
_ROW_BYTES, _SMALLEST_PART = 32, 1 << 20
_PARTS_PER_GROUP = 1024
_IDS_PER_BATCH = 1 << 20
_CELL_BITS = 22


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    part_bytes: int = 128 << 20,
    ids_per_block: int = 4096,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and write the ids to the directory `path` in ascending `doc_id` order.

    Returns the manifest. Each file covers about `part_bytes` of text, and random reads fetch blocks of
    `ids_per_block` ids. `tokenizer_file` is a `tokenizers` definition that only the driver needs to read.
    Raises `FileExistsError` if `path` already has a manifest; files left by an interrupted run are harmless.

    Null text is treated as empty and produces only `end_id`. A document is never split across files. Each
    row is a separate document: null ids sort first, and ties on `doc_id` are broken by a hash of the text.
    Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if end_id < 0 or ids_per_block < 1 or ids_per_block % LANES:
        raise ValueError(
            f"the end id must not be negative, and a block must hold a multiple of {LANES} ids"
        )
    if files.exists(spark, f"{path}/{_MANIFEST}"):
        raise FileExistsError(f"{path} already holds token files")
    files.make_dir(spark, path)
    encoder = ByteLevelEncoder(tokenizer_file)
    folder = files.to_uri(spark, path)
    bit_width = min_bit_width(max(len(encoder.token_bytes), end_id + 1))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = arrays.split_batches(batches, "text", 4 * _SMALLEST_PART)
        if (first_batch := next(slices, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        name = f"part-{partition_id:07d}.tokens"
        fs, root = _resolve_filesystem(folder)
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as sink:
            writer = TokenFileWriter(sink, bit_width, ids_per_block)
            for batch in chain([first_batch], slices):
                ids, offsets = encoder.encode(batch["text"])
                writer.append(
                    batch["doc_id"],
                    np.diff(offsets) + 1,
                    np.insert(ids, offsets[1:], end_id),
                )
            doc_ids, n_tokens = writer.finish()
        fs.move(temp_path, f"{root}/{name}")
        entry = [
            np.int32([partition_id]),
            [name],
            doc_ids[:1],
            doc_ids[-1:],
            [len(doc_ids)],
            [n_tokens],
        ]
        yield pa.record_batch(entry, list(_FILE_COLUMNS))

    file_stats = _partition_by_range(documents, part_bytes).mapInArrow(
        write_partition, to_ddl_schema(_FILE_COLUMNS)
    )
    with freeing_shuffles(spark), staged(spark, file_stats) as entries:
        with files.temporary_folder(spark, path, "_unfinished") as temp_dir:
            table_writer(_with_start_offsets(entries)).parquet(
                f"{temp_dir}/{_MANIFEST}"
            )
            files.move(spark, f"{temp_dir}/{_MANIFEST}", f"{path}/{_MANIFEST}")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per `file` with its `part` number, first and last document ids, counts and `start` offset."""
    return scan_table(
        spark, f"{path}/{_MANIFEST}", {**_FILE_COLUMNS, "start": "bigint"}
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (token offset in the corpus), `n_tokens` and `ids`.

    The ids are little-endian unsigned 32-bit integers and include the trailing end id.
    """
    manifest = read_manifest(spark, path).select("file", "start")
    folder = files.to_uri(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _opened(folder, entry["file"]) as file:
                for doc_slice in arrays.slice_by_weight(
                    np.diff(file.starts), _IDS_PER_BATCH
                ):
                    offsets = file.starts[doc_slice.start : doc_slice.stop + 1]
                    ids = arrays.to_binary_array(
                        file.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    columns = [
                        file.doc_ids[doc_slice],
                        entry["start"] + offsets[:-1],
                        np.diff(offsets),
                        ids,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )

    repartitioned = manifest.repartition(max(1, manifest.count()), "file")
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_spans(spans: DataFrame, path: str) -> DataFrame:
    """Read the `ids` of each distinct (`start`, `length`) span by random access, using corpus-wide offsets.

    Spans may cross document and file boundaries and are clipped to the corpus. Spans with no ids or
    with a null `start` or `length` are dropped. Other columns are ignored.
    """
    folder = files.to_uri(spans.sparkSession, path)
    manifest = read_manifest(spans.sparkSession, path).selectExpr(
        "file", "start AS first", "start + n_tokens AS last"
    )
    spans = (
        spans.select(F.col("start").cast("long"), F.col("length").cast("long"))
        .dropna()
        .distinct()
    )
    spans = spans.withColumns(
        {
            "low": F.greatest("start", F.lit(0)),
            "high": F.least(
                F.try_add("start", "length"),
                F.lit(manifest.agg(F.max("last")).first()[0] or 0),
            ),
        }
    )
    spans = spans.filter("low < high").withColumn(
        "cell", _explode_range_bins("low", "high")
    )
    file_bins = manifest.withColumn("cell", _explode_range_bins("first", "last"))
    segments = join_on_key(
        spans, file_bins, ["cell"], left_hot=find_hot_keys(spans, ["cell"])
    )
    segments = segments.withColumns(
        {"low": F.greatest("low", "first"), "high": F.least("high", "last")}
    )
    segments = segments.filter(
        (F.col("low") < F.col("high"))
        & (F.col("cell") == F.shiftright("low", _CELL_BITS))
    )
    segment_schema = pa.schema(
        {
            "start": pa.int64(),
            "length": pa.int64(),
            "low": pa.int64(),
            "ids": pa.binary(),
        }
    )

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, file_segments in groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter("file"),
        ):
            with _opened(folder, name) as file:
                for segment in file_segments:
                    ids = file.ids(
                        segment["low"] - segment["first"],
                        segment["high"] - segment["first"],
                    )
                    yield pa.RecordBatch.from_pylist(
                        [segment | {"ids": ids.tobytes()}], segment_schema
                    )

    sorted_segments = segments.sortWithinPartitions("file", "low")
    segment_tokens = sorted_segments.mapInArrow(
        read_segments, "start long, length long, low long, ids binary"
    )
    return segment_tokens.groupBy("start", "length").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY low)").alias("ids")
    )


def _partition_by_range(documents: DataFrame, part_bytes: int) -> DataFrame:
    """Range-partition and sort the documents, with equally many partitions per core unless the input is too small."""
    df = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    total_bytes = df.agg(F.sum(byte_count("text") + _ROW_BYTES)).first()[0]
    cores = documents.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        cores * count_parts(total_bytes, cores * part_bytes),
        count_parts(total_bytes, min(part_bytes, _SMALLEST_PART)),
    )
    # Use the input partition id as the last range key so that even exact duplicates spread across partitions.
    df = df.withColumns({"hash": F.xxhash64("text"), "split": F.spark_partition_id()})
    partitioned = df.repartitionByRange(num_partitions, "doc_id", "hash", "split")
    return partitioned.sortWithinPartitions("doc_id", "hash").select("doc_id", "text")


def _with_start_offsets(entries: DataFrame) -> DataFrame:
    """Add each file's `start` token offset using a two-level prefix sum: within its file group and across groups."""

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("n_tokens").over(window) - F.col("n_tokens")

    entries = entries.withColumn("group", F.floor(F.col("part") / _PARTS_PER_GROUP))
    groups = entries.groupBy("group").agg(F.sum("n_tokens").alias("n_tokens"))
    groups = groups.select(
        "group", exclusive_prefix_sum(Window.orderBy("group")).alias("group_start")
    )
    start = F.col("group_start") + exclusive_prefix_sum(
        Window.partitionBy("group").orderBy("part")
    )
    return entries.join(groups, "group").select(*_FILE_COLUMNS, start.alias("start"))


def _explode_range_bins(start_col: str, end_col: str) -> Column:
    """Explode a range into the fixed-width bins it overlaps, so that a range join can run as an equi-join."""
    return F.explode(
        F.sequence(
            F.shiftright(start_col, _CELL_BITS),
            F.shiftright(F.col(end_col) - 1, _CELL_BITS),
        )
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))


@contextmanager
def _opened(folder: str, name: str) -> Iterator[TokenFile]:
    fs, root = _resolve_filesystem(folder)
    with fs.open_input_file(f"{root}/{name}") as source:
        yield TokenFile(source)
