"""Shared helpers for vector search: input filtering, partitioning and merging per-tile top-k results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.llm import arrays


def is_finite(column: str) -> Column:
    """Check that every element of a vector is non-null and finite. Evaluates to null for a null vector."""
    return F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector` for rows with a non-null id and an `embedding` of non-null, finite values.

    Duplicate ids are resolved by keeping the lexicographically smallest vector.
    """
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite("embedding"))
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("vector")
    )


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to `width`."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def hash_partition_id(n_partitions: int | Column, seed: int) -> Column:
    """Assign each row a partition id by hashing `vec_id`, so that identical vectors do not cause skew."""
    return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n_partitions)).cast("int")


def explode_partition_ids(n_partitions: int | Column) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions) - 1))


def smallest_k_indices(costs: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` smallest costs, ordered by cost and then by index."""
    indices = (
        np.flatnonzero(costs <= np.partition(costs, k - 1)[k - 1])
        if len(costs) > k
        else np.arange(len(costs))
    )
    return indices[np.argsort(costs[indices], kind="stable")[:k]]


def build_neighbour_table(
    query_ids: np.ndarray, ids: list[np.ndarray], scores: list[np.ndarray], dtype: type
) -> pa.Table:
    """Flatten a tile's per-query neighbour ids and scores into one row per query-neighbour pair."""
    query_indices = arrays.offsets_to_segment_ids(
        arrays.lengths_to_offsets([len(neighbours) for neighbours in ids])
    )
    ids, scores = np.concatenate([np.zeros(0, np.int64), *ids]), np.concatenate(
        [np.zeros(0, dtype), *scores]
    )
    return pa.table(
        {"query_id": query_ids[query_indices], "vec_id": ids, "score": scores}
    )


def merge_top_k(neighbours: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return each query's top `k` across all tiles. Spark applies the limit within each task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    )
    return neighbours.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
