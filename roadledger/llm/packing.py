"""Pack pieces into sequences with best-two-fit bin packing (Friesen and Langston, 1991).

The algorithm only needs a histogram of piece lengths. The histogram has at most `capacity` entries
regardless of corpus size, so the corpus is packed globally, with no space wasted at partition
boundaries. The packing plan is a short list of bin patterns with repeat counts. Spark then assigns
the n-th piece of each length to the n-th slot of that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadledger.llm.frames import unique_column_name
from roadledger.sources.workspace import materialize

_SLOT_COLUMNS = [
    "slot_length",
    "first_rank",
    "end_rank",
    "per_bin",
    "first_sequence",
    "first_offset",
]


def best_two_fit(counts: np.ndarray) -> Iterator[tuple[list[int], int]]:
    """Yield bin patterns and their repeat counts, given `counts[n]` pieces of each length n up to the capacity.

    Each bin is filled greedily, longest piece first. If it has free space and more than one piece, its
    smallest piece is replaced with the best-fitting pair of unpacked pieces, provided that reduces waste.
    """
    counts = counts.copy()
    while counts.any():
        remaining = counts.copy()
        pattern = []
        gap = len(counts) - 1
        while len(candidate_lengths := np.flatnonzero(remaining[: gap + 1])):
            length = int(candidate_lengths[-1])
            num_pieces = min(int(remaining[length]), gap // length)
            pattern += [length] * num_pieces
            remaining[length] -= num_pieces
            gap -= length * num_pieces
        if (
            gap
            and len(pattern) > 1
            and sum(pair := _find_best_fit_pair(remaining, gap + pattern[-1]))
            > pattern[-1]
        ):
            pattern[-1:] = pair
        pattern_counts = np.bincount(pattern, minlength=len(counts))
        num_bins = int(
            (counts[pattern_counts > 0] // pattern_counts[pattern_counts > 0]).min()
        )
        counts -= num_bins * pattern_counts
        yield pattern, num_bins


def _find_best_fit_pair(counts: np.ndarray, free_space: int) -> list[int]:
    """Return the two available lengths with the largest sum within `free_space`, or [] if no pair fits."""
    longest_up_to = np.maximum.accumulate(
        np.where(counts[: free_space + 1] > 0, np.arange(free_space + 1), 0)
    )
    smaller = np.flatnonzero(counts[: free_space // 2 + 1])
    larger = longest_up_to[free_space - smaller]
    sums = np.where((larger > smaller) | (counts[smaller] > 1), smaller + larger, 0)
    return (
        [int(larger[sums.argmax()]), int(smaller[sums.argmax()])] if sums.any() else []
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` so that each sequence is filled contiguously from 0.

    Each row is one piece, including duplicates. Input columns are preserved unless an output column
    has the same name. Pieces of equal `length` are assigned to slots in input order. Empty input
    returns an empty result. Raises ValueError if a length is null or outside 1 to `capacity`.
    """
    spark = pieces_df.sparkSession
    pieces_df = pieces_df.drop("sequence_id", "offset")
    row = F.struct(*(pieces_df[f"`{name}`"] for name in pieces_df.columns)).alias(
        unique_column_name(pieces_df, "row")
    )
    # Each write task's rows are few enough to rank in one window partition, even when lengths are skewed.
    staged_df = materialize(
        pieces_df.select(
            row, "length", F.spark_partition_id(), F.monotonically_increasing_id()
        ).toDF("row", "length", "batch", "arrival")
    )
    batch_counts_df = materialize(staged_df.groupBy("length", "batch").count())
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in (
        batch_counts_df.groupBy("length")
        .agg(F.sum("count"))
        .limit(capacity + 1)
        .collect()
    ):
        if length is None or not 1 <= length <= capacity:
            raise ValueError(
                f"a piece of length {length} cannot be packed into sequences of {capacity}"
            )
        counts[length] = count

    batch_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("batch")
    ) - F.col("count")
    rank_in_batch = (
        F.row_number().over(Window.partitionBy("length", "batch").orderBy("arrival"))
        - 1
    )
    # Use a sort-merge join: the batch counts grow with the corpus, and the window has already sorted the pieces.
    batch_offsets_df = batch_counts_df.withColumn("earlier", batch_offset).hint("merge")
    ranked_df = staged_df.withColumn("place", rank_in_batch).join(
        batch_offsets_df, ["length", "batch"]
    )
    rank = F.col("earlier") + F.col("place")

    # Safe to broadcast: each pattern nearly exhausts some length, so the row count is a small multiple of the capacity.
    slots_df = F.broadcast(spark.createDataFrame(_build_slot_table(counts)))
    in_slot = (
        (F.col("length") == F.col("slot_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    slot_index = rank - F.col("first_rank")
    return ranked_df.join(slots_df, in_slot).select(
        "row.*",
        (
            F.col("first_sequence")
            + F.call_function("div", slot_index, F.col("per_bin"))
        ).alias("sequence_id"),
        (F.col("first_offset") + slot_index % F.col("per_bin") * F.col("length")).alias(
            "offset"
        ),
    )


def _build_slot_table(counts: np.ndarray) -> pa.Table:
    """Build a lookup table from piece rank ranges to sequence positions, with one row per pattern and length."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_bins in best_two_fit(counts):
        offset = 0
        for length, per_bin in Counter(pattern).items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_bin * num_bins,
                    per_bin,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += per_bin * num_bins
            offset += length * per_bin
        sequence_id += num_bins
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def assemble_sequences(df: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated `ids` and start `offsets` of its packed pieces."""
    grouped_df = df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return grouped_df.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )
