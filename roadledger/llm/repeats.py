"""Exact substring deduplication using suffix arrays.

A *window* is a substring of `min_length` bytes. A corpus-wide suffix array is too large for one node,
so suffixes are sharded by their window's minimizer, the substring with the smallest hash.
Equal windows have the same minimizer and go to the same shard. Adjacent windows usually share
a minimizer too, so they are shuffled together as one *segment* of text.

1. Count minimizers. One that occurs only once cannot start a repeat, so its segment is never shuffled.
2. Deduplicate identical segments. Split any minimizer that is still skewed using longer minimizers.
3. In each shard, add the segments in batches to a logarithmic family of suffix arrays.
4. Map the repeated windows back to their documents and remove them.

Hashes are only used for partitioning; windows are compared by their bytes. Joins on hot keys
(minimizers or segments shared by many documents) are salted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.llm import arrays
from roadledger.llm.frames import (
    content_key,
    count_parts,
    unique_column_name,
    with_batch_columns,
)
from roadledger.llm.suffix_arrays import SuffixArrayFamily
from roadledger.operators.joins import join_on_key, materialize_totals
from roadledger.sources.workspace import freeing_shuffles, materialize, staged

_BLOCK_WINDOWS = 1 << 16
_SHARD_SUFFIXES = 1 << 18
_BATCH_SUFFIXES = 1 << 15
_MAX_CHAR_BYTES = 4
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_SEGMENT_SCHEMA = "document binary, start long, minimizer long, bytes binary"


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows that share a minimizer. `recurring` flags runs that contain it more than once."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    minimizer: np.ndarray
    recurring: np.ndarray


def remove_repeats(
    docs_df: DataFrame,
    min_length: int = 400,
    suffixes_per_shard: int = _SHARD_SUFFIXES,
    batch_size: int = _BATCH_SUFFIXES,
) -> DataFrame:
    """Remove from `text` every `min_length`-byte substring that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Matches are
    found on the original input and never span documents. Returns each input row with its columns, plus:

    - `removed`: the maximal removed spans, as sorted byte offsets `start` and `end` (exclusive);
    - `kept`: the remaining bytes, which may include partial characters.

    Input columns with these names are replaced. Null text is treated as empty, and text shorter than
    `min_length` is unchanged. Duplicate rows count as repeats of each other; `doc_id` may be null or
    non-unique. Empty input returns an empty result. Shard and batch sizes affect the plan, not the result.
    """
    annotated_df = _with_repeated_spans(
        docs_df.drop("kept"), min_length, suffixes_per_shard, batch_size
    )

    def clean_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        data, bounds = arrays.flatten_bytes(batch["text"])
        return _remove_spans(
            data, bounds, *_find_maximal_runs(batch["removed"], bounds)
        )

    return with_batch_columns(
        annotated_df, "text", clean_batch, f"removed {_SPANS_TYPE}, kept binary"
    )


def remove_passages(
    docs_df: DataFrame, min_words: int = 51, min_length: int = 400
) -> DataFrame:
    """Remove from `text` each repeated span of at least `min_words` words or `min_length` bytes.

    Fifty words of prose take only about 300 bytes, so a byte threshold alone either misses such
    passages or removes common sentences. The window size is therefore the shortest possible passage:
    `min_words` one-byte words. A span is text in which every window repeats. Repeats that are only
    adjacent are measured separately, while those that share a window are merged. Spans below both
    thresholds are preserved, as are characters whose bytes only partly repeat.

    `removed` lists the removed spans, and null text stays null. Otherwise behaves like `remove_repeats`.
    """
    window = min(2 * min_words - 1, min_length)

    def clean_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        data, bounds = arrays.flatten_bytes(batch["text"])
        row_ids, start, end = _find_maximal_runs(
            batch["removed"], bounds, overlap=window - 1
        )
        word_counts = np.array(
            [len(data[low:high].tobytes().split()) for low, high in zip(start, end)]
        )
        meets_threshold = (end - start >= min_length) | (word_counts >= min_words)
        row_ids, start, end = _merge_spans(
            row_ids[meets_threshold], start[meets_threshold], end[meets_threshold]
        )
        start, end = _trim_to_char_boundaries(data, start, end)
        removed, remaining = _remove_spans(
            data, bounds, *(column[start < end] for column in (row_ids, start, end))
        )
        return [
            removed,
            pc.if_else(batch["text"].is_valid(), remaining.cast(pa.string()), None),
        ]

    annotated_df = _with_repeated_spans(
        docs_df, window, _SHARD_SUFFIXES, _BATCH_SUFFIXES, overlap=window - 1
    )
    return with_batch_columns(
        annotated_df, "text", clean_batch, f"removed {_SPANS_TYPE}, text string"
    )


def _with_repeated_spans(
    docs_df: DataFrame,
    window: int,
    suffixes_per_shard: int,
    batch_size: int,
    overlap: int = 0,
) -> DataFrame:
    """Add `removed`: the sorted, possibly overlapping spans covered by repeated windows, or null if there are none.

    Two windows are merged into one span only if they share at least `overlap` bytes.
    """
    if window < 1:
        raise ValueError("the least length of a repeat must be positive")
    join_key = unique_column_name(docs_df, "document")
    keyed_df = docs_df.drop("removed").withColumn(
        join_key, content_key("doc_id", "text")
    )
    texts_df = keyed_df.select(F.col(join_key).alias("document"), "text").filter(
        F.octet_length("text") >= window
    )

    with freeing_shuffles(docs_df.sparkSession):
        segments_df = _find_shared_segments(texts_df, window)
        segments_df, num_suffixes = _split_skewed_minimizers(
            segments_df, window, most_suffixes=4 * suffixes_per_shard
        )
        matches_df = _search_shards(
            segments_df,
            window,
            count_parts(num_suffixes, suffixes_per_shard),
            batch_size,
            overlap,
        )
        spans_df = materialize(
            _collect_spans_by_document(segments_df, matches_df)
        ).withColumnRenamed("document", join_key)
    return keyed_df.join(spans_df, join_key, "left").drop(join_key)


def find_minimizer_runs(
    data: np.ndarray, bounds: np.ndarray, window: int, ngram_size: int
) -> MinimizerRuns:
    """Group consecutive windows of the texts delimited by `bounds` by their `ngram_size`-byte minimizer."""
    empty = np.zeros(0, np.int64)
    runs = [MinimizerRuns(empty, empty, empty, empty, empty.astype(bool))]
    position_mask = np.uint64((1 << (_BLOCK_WINDOWS + window).bit_length()) - 1)
    for offset in range(0, len(data) - window + 1, _BLOCK_WINDOWS):
        hashes = arrays.hash_ngrams(
            data[offset : offset + _BLOCK_WINDOWS + window - 1], ngram_size
        )
        sort_keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        min_pos = (
            _sliding_minimum(sort_keys, window - ngram_size + 1) & position_mask
        ).view(np.int64)
        minimizers = hashes[min_pos].view(np.int64)

        is_run_start = arrays.run_start_mask(minimizers)
        is_run_start[
            bounds[(bounds > offset) & (bounds < offset + len(is_run_start))] - offset
        ] = True
        first = _split_long_runs(
            is_run_start, min_pos, max(window - ngram_size + 1, window // 2)
        )
        text_ids = np.searchsorted(bounds, offset + first, "right") - 1
        end = np.minimum(
            np.append(first[1:], len(is_run_start)),
            bounds[text_ids + 1] - window + 1 - offset,
        )
        first, text_ids, end = (
            column[end > first] for column in (first, text_ids, end)
        )
        start = offset + first - bounds[text_ids]
        runs.append(
            MinimizerRuns(
                text_ids,
                start,
                end - first,
                minimizers[first],
                min_pos[first] != min_pos[end - 1],
            )
        )
    return MinimizerRuns(*map(np.concatenate, zip(*runs)))


def _split_long_runs(
    is_run_start: np.ndarray, min_pos: np.ndarray, max_run_length: int
) -> np.ndarray:
    """Return each run's first window index. Periodic text is split on period boundaries into identical segments."""
    change_points = np.flatnonzero(is_run_start | arrays.run_start_mask(min_pos))
    run_starts = np.maximum.accumulate(
        np.where(is_run_start[change_points], change_points, 0)
    )
    return change_points[
        arrays.run_start_mask(
            run_starts, (change_points - run_starts) // max_run_length
        )
    ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _minimizer_lengths(window: int) -> list[int]:
    """Return increasing minimizer lengths up to the window size, at which only equal windows share a minimizer."""
    return sorted({max(1, window * percent // 100) for percent in (40, 85, 98, 100)})


def _find_shared_segments(texts_df: DataFrame, window: int) -> DataFrame:
    """Return `document`, `start`, `minimizer` and `bytes` for each segment whose minimizer occurs more than once."""
    ngram_size = _minimizer_lengths(window)[0]

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", 1 << 22):
            runs = find_minimizer_runs(
                *arrays.flatten_bytes(batch["text"]), window, ngram_size
            )
            yield pa.record_batch(
                [batch["document"].take(runs.text), *runs[1:]],
                ["document", *MinimizerRuns._fields[1:]],
            )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text"):
            run_lists = batch["runs"]
            text_ids = np.repeat(np.arange(len(batch)), run_lists.value_lengths())
            start, windows, minimizer = (
                field.to_numpy() for field in run_lists.flatten().flatten()
            )
            yield _build_segment_batch(
                batch,
                "text",
                MinimizerRuns(text_ids, start, windows, minimizer, None),
                window,
                start,
            )

    schema = (
        "document binary, start long, windows long, minimizer long, recurring boolean"
    )
    with staged(
        texts_df.sparkSession, texts_df.mapInArrow(find_runs, schema)
    ) as runs_df:
        counts_df = runs_df.groupBy("minimizer").agg(
            F.sum(1 + F.col("recurring").cast("int")).alias("n_rows")
        )
        shared_df, hot_keys = materialize_totals(
            counts_df.filter("n_rows > 1"), ["minimizer"]
        )
        candidates = join_on_key(
            runs_df, shared_df.select("minimizer"), ["minimizer"], left_hot=hot_keys
        ).groupBy("document")
        candidates = materialize(
            candidates.agg(
                F.collect_set(F.struct("start", "windows", "minimizer")).alias("runs")
            )
        )
    return materialize(
        texts_df.join(candidates, "document").mapInArrow(
            extract_segments, _SEGMENT_SCHEMA
        )
    )


def _build_segment_batch(
    batch: pa.RecordBatch,
    column: str,
    runs: MinimizerRuns,
    window: int,
    start: np.ndarray,
) -> pa.RecordBatch:
    data, bounds = arrays.flatten_bytes(batch[column])
    view = memoryview(data)
    offsets = bounds[runs.text] + runs.start
    segments = [
        bytes(view[low:high])
        for low, high in zip(
            offsets.tolist(), (offsets + runs.windows + window - 1).tolist()
        )
    ]
    columns = [
        batch["document"].take(runs.text),
        start,
        runs.minimizer,
        pa.array(segments, pa.binary()),
    ]
    return pa.record_batch(columns, ["document", "start", "minimizer", "bytes"])


def _split_skewed_minimizers(
    segments_df: DataFrame, window: int, most_suffixes: int
) -> tuple[DataFrame, int]:
    """Re-split segments using longer minimizers wherever a single minimizer would overload a shard.

    Equal windows are always reassigned together. Returns the segments and the number of suffixes to search.
    """
    for ngram_size in [*_minimizer_lengths(window)[1:], None]:
        suffix_count = (F.length("bytes") - window + 1).alias("suffixes")
        counts_df = segments_df.groupBy(
            "minimizer", F.xxhash64("bytes"), suffix_count
        ).count()
        loads_df = counts_df.groupBy("minimizer").agg(
            F.sum("suffixes").alias("load"), F.sum("count").alias("n_rows")
        )
        loads_df, hot_keys = materialize_totals(loads_df, ["minimizer"])
        total_load, max_load = loads_df.agg(F.sum("load"), F.max("load")).first()
        if ngram_size is None or (max_load or 0) <= most_suffixes:
            return segments_df, total_load
        overloaded_df = loads_df.filter(F.col("load") > most_suffixes).drop("n_rows")
        flagged_df = join_on_key(
            segments_df,
            overloaded_df,
            ["minimizer"],
            "left",
            left_hot=hot_keys,
            salt_by=["document", "start"],
        )
        unskewed_df = flagged_df.filter("load IS NULL")
        skewed_df = flagged_df.filter("load IS NOT NULL")
        segments_df = materialize(
            unskewed_df.drop("load").unionByName(
                _resplit_segments(skewed_df, window, ngram_size)
            )
        )


def _resplit_segments(
    segments_df: DataFrame, window: int, ngram_size: int
) -> DataFrame:
    def resplit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "bytes", 1 << 17):
            runs = find_minimizer_runs(
                *arrays.flatten_bytes(batch["bytes"]), window, ngram_size
            )
            yield _build_segment_batch(
                batch,
                "bytes",
                runs,
                window,
                batch["start"].to_numpy()[runs.text] + runs.start,
            )

    return segments_df.mapInArrow(resplit, _SEGMENT_SCHEMA)


def _search_shards(
    segments_df: DataFrame, window: int, num_shards: int, batch_size: int, overlap: int
) -> DataFrame:
    """Return each distinct segment's repeated spans (`start`, `end`), digest (`stretch`) and row count (`n_rows`)."""

    def search(shard: pa.Table) -> pa.Table:
        data, bounds = arrays.flatten_bytes(shard["bytes"])
        suffix_counts = np.diff(bounds) - window + 1
        is_duplicate = shard["copies"].to_numpy() > 1
        _, group_ids, group_sizes = np.unique(
            shard["minimizer"].to_numpy(), return_inverse=True, return_counts=True
        )

        # A duplicated segment repeats in full, so index it only if another segment may match part of it.
        indexed_ids = np.flatnonzero(~is_duplicate | (group_sizes[group_ids] > 1))
        suffix_index = SuffixArrayFamily(data, window)
        starts = arrays.ranges(bounds[indexed_ids], suffix_counts[indexed_ids])
        for batch_start in range(0, len(starts), batch_size):
            suffix_index.add(starts[batch_start : batch_start + batch_size])
        suffix_index.repeated[
            arrays.ranges(bounds[:-1][is_duplicate], suffix_counts[is_duplicate])
        ] = True

        starts = np.flatnonzero(suffix_index.repeated)
        segment_ids = np.searchsorted(bounds, starts, "right") - 1
        segment_ids, start, end = _merge_spans(
            segment_ids, starts, starts + window, overlap
        )
        offset = bounds[segment_ids]
        metadata = shard.select(["stretch", "copies"]).take(segment_ids)
        return pa.table(
            [*metadata.columns, start - offset, end - offset],
            ["stretch", "n_rows", "start", "end"],
        )

    distinct_df = segments_df.groupBy("minimizer", "bytes").agg(
        F.count("*").alias("copies")
    )
    sharded_df = distinct_df.select(
        "*",
        _segment_digest(),
        F.pmod(F.xxhash64("minimizer"), F.lit(num_shards)).alias("shard"),
    )
    schema = "stretch binary, n_rows long, start long, end long"
    return sharded_df.groupBy("shard").applyInArrow(
        lambda shard: arrays.release_memory_and_return(search(shard)), schema
    )


def _segment_digest() -> Column:
    return F.unhex(F.md5("bytes")).alias("stretch")


def _collect_spans_by_document(
    segments_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    matches_df, hot_keys = materialize_totals(matches_df, ["stretch"])
    occurrences_df = segments_df.select(
        "document", F.col("start").alias("offset"), _segment_digest()
    )
    occurrences_df = join_on_key(
        occurrences_df, matches_df, ["stretch"], left_hot=hot_keys
    )
    span = F.struct(
        *((F.col("offset") + F.col(field)).alias(field) for field in ("start", "end"))
    )
    return occurrences_df.groupBy("document").agg(
        F.sort_array(F.collect_set(span)).alias("removed")
    )


def _merge_spans(
    group_ids: np.ndarray, start: np.ndarray, end: np.ndarray, overlap: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge spans in the same group that share at least `overlap` bytes. At 0, adjacent spans are merged too.

    Spans must be sorted, with later groups at higher offsets.
    """
    max_end = np.maximum.accumulate(end)
    is_span_start = arrays.run_start_mask(group_ids)
    is_span_start[1:] |= start[1:] + overlap > max_end[:-1]
    return (
        group_ids[is_span_start],
        start[is_span_start],
        max_end[np.roll(is_span_start, -1)],
    )


def _find_maximal_runs(
    spans: pa.Array, bounds: np.ndarray, overlap: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index of each merged span, and its start and end offsets in the flattened byte buffer."""
    row_ids = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0))
    return _merge_spans(
        row_ids,
        *(field.to_numpy() + bounds[row_ids] for field in spans.flatten().flatten()),
        overlap,
    )


def _trim_to_char_boundaries(
    data: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shrink spans to exclude partial UTF-8 characters at either end."""
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    for _ in range(_MAX_CHAR_BYTES - 1):
        start = start + is_continuation[start]
        end = end - is_continuation[end]
    return start, end


def _remove_spans(
    data: np.ndarray,
    bounds: np.ndarray,
    row_ids: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> list[pa.Array]:
    """Return each row's removed spans, as row-relative offsets, and its remaining bytes."""
    num_removed = np.bincount(row_ids, end - start, len(bounds) - 1).astype(np.int64)
    remaining = arrays.to_binary_array(
        np.delete(data, arrays.ranges(start, end - start)),
        bounds - arrays.lengths_to_offsets(num_removed),
    )
    spans = pa.StructArray.from_arrays(
        [start - bounds[row_ids], end - bounds[row_ids]], ["start", "end"]
    )
    return [
        arrays.to_list_array(spans, np.searchsorted(row_ids, np.arange(len(bounds)))),
        remaining,
    ]


def decode_kept_text(cleaned_df: DataFrame) -> DataFrame:
    """Decode `kept` into `text`, dropping partial characters left by span removal. Null text stays null."""

    def decode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = zip(batch["kept"].to_pylist(), batch["text"].is_valid().to_pylist())
        return [
            pa.array(
                [
                    data.decode(errors="ignore") if is_valid else None
                    for data, is_valid in rows
                ],
                pa.string(),
            )
        ]

    return with_batch_columns(cleaned_df, "kept", decode_batch, "text string", ["kept"])
