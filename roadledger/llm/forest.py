"""Approximate nearest neighbour search with forests of random-projection trees (Dasgupta and Freund, 2008).

All trees share their top levels: a small routing tree, built from a sample, whose leaves are the *cells* that
partition the vectors. Each cell is split into shards of bounded size, and each shard's forest is built once
and stored. A query traverses all trees of a shard with a single priority queue, always visiting the most
promising leaf next, and the vectors in those leaves are ranked by exact distance. Each query searches its own
cell first, then any other cells within a radius derived from those initial results.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.llm import vectors
from roadledger.llm.frames import count_parts
from roadledger.sources.workspace import materialize

_MOST_CELLS = 2048
_SAMPLE_PER_CELL = 256
_LARGEST_SAMPLE = 1 << 15
_SMALLEST_LEAF, _FEWEST_LEAVES = 8, 256
_SPLIT_SAMPLE_SIZE = 128


class RandomProjectionForest:
    """Trees that split their points at the median of a random projection. Leaf `n` is encoded as node `~n`."""

    def __init__(
        self, points: np.ndarray, trees: int, leaf_size: int, seed: int
    ) -> None:
        self.size = len(points)
        self._random = np.random.default_rng(seed)
        self._leaves: list[np.ndarray] = []
        self._children: list[tuple[int, int]] = []
        planes: list[np.ndarray] = []
        self._roots = [
            self._grow(points, np.arange(self.size), leaf_size, planes)
            for _ in range(trees)
        ]
        self._planes = np.array(planes).reshape(-1, points.shape[1] + 1)

    def _grow(
        self,
        points: np.ndarray,
        indices: np.ndarray,
        leaf_size: int,
        planes: list[np.ndarray],
    ) -> int:
        if len(indices) <= leaf_size:
            self._leaves.append(indices)
            return ~(len(self._leaves) - 1)
        normal = self._direction(
            points[self._random.choice(indices, _SPLIT_SAMPLE_SIZE)]
        )
        projections = points[indices] @ normal
        mid = len(indices) // 2
        order = np.argpartition(projections, mid)
        left, right = (
            self._grow(points, indices[side], leaf_size, planes)
            for side in (order[:mid], order[mid:])
        )
        planes.append(np.append(normal, projections[order[mid]]))
        self._children.append((left, right))
        return len(planes) - 1

    def _direction(self, sample: np.ndarray) -> np.ndarray:
        """Return a normalized random combination of the centred points, biased towards high-variance directions."""
        direction = self._random.standard_normal(len(sample)) @ (
            sample - sample.mean(axis=0)
        )
        return direction / (np.linalg.norm(direction) or 1.0)

    def nearest_leaves(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """Yield `(cost, leaf)` for all trees by ascending cost: the sum of squared distances to the planes crossed."""
        margins = (self._planes @ np.append(query, -1.0)).tolist()
        queue = sorted((0.0, root) for root in self._roots)
        while queue:
            cost, node = heapq.heappop(queue)
            while node >= 0:
                margin = margins[node]
                near, far = self._children[node][:: -1 if margin >= 0 else 1]
                heapq.heappush(queue, (cost + margin * margin, far))
                node = near
            yield cost, ~node

    def candidates(self, query: np.ndarray, min_count: int) -> np.ndarray:
        """Return sorted, distinct point indices from the leaves nearest the query; at least `min_count` if possible."""
        seen = np.zeros(self.size, bool)
        count = 0
        leaves = self.nearest_leaves(query)
        while count < min(min_count, self.size):
            leaf = self._leaves[next(leaves)[1]]
            count += len(leaf) - np.count_nonzero(seen[leaf])
            seen[leaf] = True
        return np.flatnonzero(seen)

    def to_bytes(self) -> bytes:
        return pickle.dumps(vars(self))

    @classmethod
    def from_bytes(cls, serialized: bytes) -> RandomProjectionForest:
        forest = cls.__new__(cls)
        vars(forest).update(pickle.loads(serialized))
        return forest


class ForestIndex:
    """Materialized forests over all `candidates`, which have `vec_id` and a `vector` of up to `width` dimensions."""

    def __init__(
        self,
        candidates: DataFrame,
        width: int,
        trees: int,
        leaf_size: int,
        shard_size: int,
        seed: int,
    ) -> None:
        self._width = width
        self._shard_size = shard_size
        self._seed = seed
        n_cells = min(count_parts(candidates.count(), shard_size), _MOST_CELLS)
        sample_size = min(n_cells * _SAMPLE_PER_CELL, _LARGEST_SAMPLE)
        sample_df = candidates.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(
            sample_size
        )
        sample = vectors.to_padded_matrix(sample_df.toArrow()["vector"], width)
        self._top = RandomProjectionForest(
            sample, 1, count_parts(len(sample), n_cells), seed
        )

        routed_df = materialize(self.routed(candidates))
        self._shards = self._parts_by_cell(routed_df)

        def build_shard_forest(shard: pa.Table) -> pa.Table:
            rows = shard.sort_by("vec_id").select(["vec_id", "vector"])
            # Use smaller leaves for small shards to keep tree depth consistent across shards.
            max_leaf_size = min(
                leaf_size, max(len(rows) // _FEWEST_LEAVES, _SMALLEST_LEAF)
            )
            forest = RandomProjectionForest(
                vectors.to_padded_matrix(rows["vector"], width),
                trees,
                max_leaf_size,
                seed,
            )
            serialized = {"forest": [forest.to_bytes()], "held": [pickle.dumps(rows)]}
            return pa.table(
                {"cell": shard["cell"][:1], "shard": shard["shard"][:1], **serialized}
            )

        shards = routed_df.withColumn(
            "shard", vectors.hash_partition_id(self._shards, seed)
        ).groupBy("cell", "shard")
        self.forests = materialize(
            shards.applyInArrow(
                build_shard_forest, "cell int, shard int, forest binary, held binary"
            )
        )

    def routed(self, df: DataFrame) -> DataFrame:
        """Assign each vector to its own `cell` or, if it has a `radius`, to every other cell within that radius."""
        routing_tree, width = self._top, self._width

        def find_cells(point: np.ndarray, radius: float | None) -> list[int]:
            leaves = routing_tree.nearest_leaves(point)
            _, primary_cell = next(leaves)
            if radius is None:
                return [primary_cell]
            return [
                cell
                for _, cell in takewhile(
                    lambda leaf: leaf[0] <= radius * radius, leaves
                )
            ]

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = map(
                    find_cells,
                    vectors.to_padded_matrix(batch["vector"], width),
                    batch["radius"].to_pylist(),
                )
                yield batch.drop_columns("radius").append_column(
                    "cells", pa.array(cells, pa.list_(pa.int32()))
                )

        radius = (
            F.col("radius")
            if "radius" in df.columns
            else F.lit(None).cast("double").alias("radius")
        )
        schema = df.select(
            "vec_id", "vector", F.lit(None).cast("array<int>").alias("cells")
        ).schema
        routed_df = df.select("vec_id", "vector", radius).mapInArrow(
            route_batches, schema
        )
        return routed_df.select("vec_id", "vector", F.explode("cells").alias("cell"))

    def search(
        self, routed_queries: DataFrame, k: int, search_share: float
    ) -> DataFrame:
        """Find each query's approximate top `k` in every shard of its `cell`, processing queries in bounded blocks."""
        routed_queries = materialize(routed_queries)
        width = self._width
        n_blocks = self._parts_by_cell(routed_queries)

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            query_ids = block["vec_id"].to_numpy()
            neighbour_ids = []
            scores = []
            if len(block) and len(shard):
                forest = RandomProjectionForest.from_bytes(shard["forest"][0].as_py())
                rows = pickle.loads(shard["held"][0].as_py())
                ids = rows["vec_id"].to_numpy()
                points = vectors.to_padded_matrix(rows["vector"], width)
                for query_id, query in zip(
                    query_ids, vectors.to_padded_matrix(block["vector"], width)
                ):
                    candidate_indices = forest.candidates(
                        query, max(int(search_share * len(ids)), k + 1)
                    )
                    candidate_indices = candidate_indices[
                        ids[candidate_indices] != query_id
                    ]
                    diffs = points[candidate_indices]
                    diffs -= query
                    distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
                    top_k = vectors.smallest_k_indices(distances, k)
                    neighbour_ids.append(ids[candidate_indices[top_k]])
                    scores.append(distances[top_k])
            return vectors.build_neighbour_table(
                query_ids, neighbour_ids, scores, np.float64
            )

        queries = routed_queries.withColumn(
            "block", vectors.hash_partition_id(n_blocks, self._seed)
        )
        queries = queries.withColumn(
            "shard", vectors.explode_partition_ids(self._shards)
        )
        keys = ("cell", "shard", "block")
        cogrouped = queries.groupBy(*keys).cogroup(
            self.forests.withColumn(
                "block", vectors.explode_partition_ids(n_blocks)
            ).groupBy(*keys)
        )
        return cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )

    def _parts_by_cell(self, df: DataFrame) -> Column:
        """Return an expression mapping `cell` to the number of size-bounded partitions needed for its rows in `df`."""
        counts = dict(df.groupBy("cell").count().collect())
        n_parts = [
            count_parts(counts.get(cell), self._shard_size)
            for cell in range(max(counts, default=0) + 1)
        ]
        return F.coalesce(
            F.get(F.from_json(F.lit(str(n_parts)), "array<int>"), F.col("cell")),
            F.lit(1),
        )


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    trees: int = 32,
    leaf_size: int = 64,
    search_share: float = 0.6,
    reach: float = 0.6,
    shard_size: int = 1 << 14,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate `k` nearest candidates for each query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. `score` is the exact
    Euclidean distance in double precision, ties are broken by the smaller `vec_id`, and a query never
    matches its own id. Cells are built from a sample of at most 32,768 vectors, but every candidate is indexed.

    A query probes the cells within `reach` times the distance to the `k`th neighbour in its own cell, and
    reranks a `search_share` fraction of each. The defaults keep recall above 0.9 even for unstructured
    vectors; clustered embeddings need a much smaller fraction, which can be verified with `recall`.

    Rows are dropped if the id is null, or if the vector is null, all zeros or has a null or non-finite element.
    Duplicate ids are deduplicated by keeping the minimum vector, and shorter vectors are zero-padded. The
    result is empty if there are no queries or no candidates.
    """
    queries, candidates = (
        materialize(
            vectors.filter_finite_vectors(
                df.filter(F.exists("embedding", lambda x: x != 0))
            )
        )
        for df in (queries, candidates)
    )
    width = queries.unionByName(candidates).agg(F.max(F.size("vector"))).first()[0] or 1
    index = ForestIndex(candidates, width, trees, leaf_size, shard_size, seed)
    first_pass = materialize(
        vectors.merge_top_k(
            index.search(index.routed(queries), k, search_share), F.asc("score"), k
        )
    )
    kth_distances = first_pass.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), "score"
    )
    radius = F.coalesce(
        F.nanvl(reach * F.col("score"), F.lit(None)), F.lit(float("inf"))
    )
    probes = index.routed(
        queries.join(kth_distances, "vec_id", "left").withColumn("radius", radius)
    )
    return vectors.merge_top_k(
        first_pass.drop("rank").union(index.search(probes, k, search_share)),
        F.asc("score"),
        k,
    )


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were found, or 1 if there are none.

    To get exact neighbours, search with `search_share=1` and an infinite `reach`.
    """
    joined = exact_df.join(
        approx_df.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    n_hits, n_expected = joined.agg(F.count("hit"), F.count("*")).first()
    return n_hits / n_expected if n_expected else 1.0
