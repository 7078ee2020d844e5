"""Exact top-k inner products by a Voronoi-partitioned nearest-neighbour join (Lu et al., 2012).

An extra coordinate lifts all vectors onto one sphere, where a higher inner product is a shorter
distance (Bachrach et al., 2014), so the triangle inequality applies. Queries and data go to their
nearest pivot. A few figures per cell bound how far a query cell's answers can lie from its pivot, and
a vector is sent only to the groups of cells that it is within reach of. Each group is solved locally,
in tiles of bounded size, with exact integer scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.llm import arrays, residues, vectors
from roadledger.llm.frames import count_parts
from roadledger.sources.workspace import materialize, materialize_counted

Rows = TypeVar("Rows", np.ndarray, pa.RecordBatch)

_ROUNDING_SLACK = 1e-5
_MAX_SCORES_PER_BATCH = 1 << 19

# The pivots are sent to every task, so cap both their count and their total number of components.
_MOST_PIVOTS = 1 << 14
_MOST_PIVOT_COMPONENTS = 1 << 22


@dataclass(frozen=True)
class SphereProjection:
    """Projects vectors onto a unit sphere with one extra dimension, preserving each query's ranking."""

    width: int
    longest: float

    def lift(self, column: pa.Array, is_query: bool) -> np.ndarray:
        points = vectors.to_padded_matrix(column, self.width)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        if is_query:
            return np.hstack([points / np.maximum(norms, 1), np.zeros_like(norms)])
        return np.hstack(
            [
                points / self.longest,
                np.sqrt(np.maximum(0, 1 - (norms / self.longest) ** 2)),
            ]
        )


def quantise_embeddings(df: DataFrame, scale: float) -> DataFrame:
    """Return `vec_id` and `vector`, quantising each component x of `embedding` to floor(scale * x).

    The integers are stored as doubles to avoid overflow. Rows with a null id, a null vector, or a null or
    non-finite component are dropped. Duplicate ids keep the lexicographically smallest vector, and
    other columns are ignored.
    """

    def quantise(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return vectors.filter_finite_vectors(df).withColumn(
        "vector", F.transform("vector", quantise)
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    pivots: int | None = None,
    group_size: int = 1 << 12,
    chunk_size: int = 1 << 14,
    seed: int = 0,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantise_embeddings`. Ties go to the smaller `vec_id`,
    a query never matches its own id, and shorter vectors are zero-padded. The result is empty if either
    input is empty. A tile has about `group_size` queries and `chunk_size` candidates, regardless of cell
    skew. These sizes and the number of `pivots` affect only the execution plan. The pivots are a seeded
    sample of the candidates, sized by `choose_pivot_count` by default.
    Vectors of any magnitude are accepted, but a returned score that overflows 64 bits raises an error.
    """
    tiled_queries, tiled_candidates = assign_tiles(
        queries, candidates, k, pivots, group_size, chunk_size, seed
    )

    def search_tile(group: pa.Table, chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("vec_id")
        width = max(
            max(table["vector"].combine_chunks().value_lengths().to_pylist(), default=0)
            for table in (group, chunk)
        )
        query_matrix, candidate_matrix = (
            vectors.to_padded_matrix(table["vector"], width) for table in (group, chunk)
        )
        query_ids = group["vec_id"].to_numpy()
        ids = chunk["vec_id"].to_numpy()
        neighbour_ids = []
        scores = []
        for query_id, products in zip(
            query_ids, _exact_products(query_matrix, candidate_matrix)
        ):
            top_indices = vectors.smallest_k_indices(~products, k + 1)
            top_indices = top_indices[ids[top_indices] != query_id][:k]
            neighbour_ids.append(ids[top_indices])
            scores.append(products[top_indices])
        return vectors.build_neighbour_table(query_ids, neighbour_ids, scores, np.int64)

    tiles = tiled_queries.groupBy("group", "part", "chunk").cogroup(
        tiled_candidates.groupBy("group", "part", "chunk")
    )
    top_k = vectors.merge_top_k(
        tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long"),
        F.desc("score"),
        k,
    )
    overflowed = F.col("score").isin(residues.INT64_INFO.min, residues.INT64_INFO.max)
    checked_score = F.when(
        overflowed, F.raise_error("a score does not fit 64 bits")
    ).otherwise(F.col("score"))
    return top_k.withColumn("score", checked_score)


def _exact_products(
    queries: np.ndarray, candidates: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each query's inner products, falling back to residue arithmetic if doubles could lose precision."""
    if (
        float(np.abs(queries).max(initial=0))
        * float(np.abs(candidates).max(initial=0))
        * queries.shape[1]
        >= 2**53
    ):
        yield from residues.iter_inner_products(queries, candidates)
        return
    for batch in _slice_batches([queries], len(candidates)):
        yield from (batch @ candidates.T).astype(np.int64)


def _slice_batches(batches: Iterable[Rows], scores_per_row: int) -> Iterator[Rows]:
    """Split batches into slices to bound the size of each pairwise score matrix."""
    step = 1 + _MAX_SCORES_PER_BATCH // (1 + scores_per_row)
    return (
        batch[start : start + step]
        for batch in batches
        for start in range(0, len(batch), step)
    )


def choose_pivot_count(n_candidates: int, width: int) -> int:
    """Return sqrt(`n_candidates`), capped, so that assigning a vector to a cell costs about as much as searching one."""
    return max(
        1, min(math.isqrt(n_candidates), _MOST_PIVOTS, _MOST_PIVOT_COMPONENTS // width)
    )


def assign_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    pivots: int | None,
    group_size: int,
    chunk_size: int,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the queries and their potential neighbours, each with the tile key `group`, `part` and `chunk`."""
    queries = materialize(queries.select("vec_id", "vector"))
    candidates, n_candidates = materialize_counted(
        candidates.select("vec_id", "vector")
    )
    width, max_sq_norm = (
        queries.unionByName(candidates)
        .agg(F.max(F.size("vector")), F.max(_squared_norm()))
        .first()
    )
    sphere = SphereProjection(width or 1, max(max_sq_norm or 0, 1) ** 0.5)
    pivots = pivots or choose_pivot_count(n_candidates, sphere.width)
    sample = (
        candidates.orderBy(F.xxhash64(F.lit(seed), "vec_id"))
        .limit(pivots)
        .toArrow()["vector"]
    )
    centres = _order_by_nearest_neighbour(
        sphere.lift(sample, False) if len(sample) else np.zeros((1, sphere.width + 1))
    )

    queries = materialize(_assign_cells(queries, sphere, centres, is_query=True))
    query_counts, search_radii = _cell_bounds(
        queries, _assign_cells(candidates, sphere, centres, is_query=False), centres, k
    )
    cell_to_group, part_counts = _group_cells(query_counts, group_size)
    group_starts = np.flatnonzero(arrays.run_start_mask(cell_to_group))

    def assign_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, len(centres)):
            in_radius = (
                _distances(sphere.lift(batch["vector"], False), centres) <= search_radii
            )
            group_mask = np.logical_or.reduceat(in_radius, group_starts, axis=1)
            groups = arrays.to_list_array(
                np.nonzero(group_mask)[1].astype(np.int32),
                arrays.lengths_to_offsets(group_mask.sum(axis=1)),
            )
            yield batch.append_column("groups", groups)

    routed_candidates = materialize(
        candidates.mapInArrow(
            assign_groups, "vec_id long, vector array<double>, groups array<int>"
        )
    )
    routed_candidates = routed_candidates.select(
        "vec_id", "vector", F.explode("groups").alias("group")
    )
    candidate_counts = dict(routed_candidates.groupBy("group").count().collect())
    n_chunks = _lookup_by_index(
        "group",
        [
            count_parts(candidate_counts.get(group), chunk_size)
            for group in range(len(part_counts))
        ],
    )
    routed_queries = queries.select(
        "vec_id", "vector", _lookup_by_index("cell", cell_to_group).alias("group")
    )
    return (
        routed_queries.withColumn(
            "part",
            vectors.hash_partition_id(_lookup_by_index("group", part_counts), seed),
        ).withColumn("chunk", vectors.explode_partition_ids(n_chunks)),
        routed_candidates.withColumn(
            "chunk", vectors.hash_partition_id(n_chunks, seed)
        ).withColumn(
            "part",
            vectors.explode_partition_ids(_lookup_by_index("group", part_counts)),
        ),
    )


def _squared_norm() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _lookup_by_index(index_col: str, values: list[int] | np.ndarray) -> Column:
    return F.get(F.lit(np.asarray(values, np.int32)), F.col(index_col))


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    sq_distances = (
        (points**2).sum(axis=1)[:, None]
        + (centres**2).sum(axis=1)
        - 2 * points @ centres.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _order_by_nearest_neighbour(centres: np.ndarray) -> np.ndarray:
    """Order pivots by greedy nearest-neighbour traversal, so that consecutive cells need similar candidates."""
    sq_norms, order = (centres**2).sum(axis=1), [0]
    while len(order) < len(centres):
        sq_norms[order[-1]] = np.inf
        order.append(int((sq_norms - 2 * (centres @ centres[order[-1]])).argmin()))
    return centres[order]


def _assign_cells(
    df: DataFrame, sphere: SphereProjection, centres: np.ndarray, is_query: bool
) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, len(centres)):
            distances = _distances(sphere.lift(batch["vector"], is_query), centres)
            cells = distances.argmin(axis=1).astype(np.int32)
            yield pa.record_batch(
                [*batch.columns, cells, distances.min(axis=1)],
                ["vec_id", "vector", "cell", "distance"],
            )

    return df.mapInArrow(
        assign, "vec_id long, vector array<double>, cell int, distance double"
    )


def _cell_bounds(
    queries: DataFrame, candidates: DataFrame, centres: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's query count and a search radius around its pivot that covers those queries' neighbours.

    The bound uses each query cell's radius and each candidate cell's `k + 1` smallest distances to its pivot.
    The extra distance is needed because one of the candidates may be the query itself.
    """
    counts = np.zeros(len(centres), np.int64)
    radii = np.zeros(len(centres))
    for cell, count, max_distance in (
        queries.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, max_distance
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    closest = (
        candidates.select("cell", "distance", rank.alias("place"))
        .filter(F.col("place") <= k + 1)
        .toArrow()
    )

    cells = closest["cell"].to_numpy()
    pivot_distances = closest["distance"].to_numpy()
    upper_bounds = (
        _distances(batch, centres)[:, cells] + pivot_distances
        for batch in _slice_batches([centres], len(closest))
    )
    top_k_bound = (
        np.concatenate(
            [np.partition(bounds, k)[:, k].copy() for bounds in upper_bounds]
        )
        if len(closest) > k
        else np.inf
    )
    max_neighbour_distance = radii + top_k_bound
    return counts, np.where(
        counts > 0, radii + max_neighbour_distance + _ROUNDING_SLACK, -1.0
    )


def _group_cells(
    query_counts: np.ndarray, group_size: int
) -> tuple[np.ndarray, list[int]]:
    """Pack consecutive cells into groups, returning each cell's group and each group's query partition count."""
    cell_to_group, group_totals = [], [0]
    for count in query_counts.tolist():
        if count and group_totals[-1] and group_totals[-1] + count > group_size:
            group_totals.append(0)
        group_totals[-1] += count
        cell_to_group.append(len(group_totals) - 1)
    return np.array(cell_to_group), [
        count_parts(total, group_size) for total in group_totals
    ]
