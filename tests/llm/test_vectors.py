"""Tests that compare nearest-neighbour and maximum inner product search with brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadledger.llm import queries, voronoi
from roadledger.llm.forest import (
    RandomProjectionForest,
    ForestIndex,
    find_nearest_neighbours,
    recall,
)
from roadledger.llm.voronoi import quantise_embeddings, top_inner_products
from tests.llm.building import sort_rows, table

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"
INVALID_ROWS = [
    (900, None),
    (910, [1.0, None]),
    (920, [float("nan"), 1.0]),
    (930, [float("inf"), 1.0]),
    (None, [1.0, 1.0]),
]


def generate_clustered_vectors(count: int, dim: int, noise_std: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    return (
        rng.normal(size=(12, dim))[rng.integers(12, size=count)]
        + noise_std * rng.normal(size=(count, dim))
    ).astype(np.float32)


def find_top_k_brute_force(
    points: dict[int, np.ndarray], query_stride: int, k: int, score_fn, sign: int
) -> list[tuple]:
    expected = []
    for query_id in (i for i in points if i % query_stride == 0):
        scored = sorted(
            (sign * score_fn(points[query_id], point), i)
            for i, point in points.items()
            if i != query_id
        )
        expected += [
            (query_id, rank, i, sign * value)
            for rank, (value, i) in enumerate(scored[:k], 1)
        ]
    return expected


def distance(a: np.ndarray, b: np.ndarray) -> float:
    return float(np.linalg.norm(a.astype(float) - b))


def product(a: np.ndarray, b: np.ndarray) -> int:
    return sum(
        int(x) * int(y)
        for x, y in zip(
            np.floor(256 * a.astype(float)), np.floor(256 * b.astype(float))
        )
    )


def test_recall_is_high_on_unclustered_vectors(spark):
    points = np.random.default_rng(1).normal(size=(8000, 64)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    embeddings_df = table(spark, list(enumerate(points.tolist())), EMBEDDING_SCHEMA)
    expected = find_top_k_brute_force(dict(enumerate(points)), 200, 10, distance, 1)
    result_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 200 = 0"), embeddings_df
    )
    assert (
        recall(
            result_df,
            table(spark, [row[::2] for row in expected], "query_id long, vec_id long"),
        )
        >= 0.9
    )


def test_few_leaves_give_high_recall_on_clustered_vectors():
    points = generate_clustered_vectors(6000, 16, 0.2).astype(float)
    forest = RandomProjectionForest(points, trees=8, leaf_size=32, seed=0)
    hits = 0
    for query in points[:50]:
        candidates = forest.candidates(query, 300)
        assert 300 <= len(candidates) < 332
        hits += np.isin(
            np.argsort(np.linalg.norm(points - query, axis=1))[:10], candidates
        ).sum()
    assert hits >= 0.95 * 500


def test_exhaustive_search_is_exact_across_shards_with_ties_and_invalid_rows(spark):
    points = dict(
        enumerate(
            [
                *generate_clustered_vectors(150, 3, 1.0),
                *np.ones((50, 3), np.float32),
                np.float32([5, 5, 0]),
            ]
        )
    )
    embeddings = [(i, point.tolist()) for i, point in points.items()]
    embeddings = [
        *embeddings[:-1],
        (200, [5.0, 5.0]),
        embeddings[10],
        (940, [0.0, 0.0, 0.0]),
        (950, []),
        *INVALID_ROWS,
    ]
    embeddings = table(
        spark,
        [(*row, "x", 1) for row in embeddings],
        f"{EMBEDDING_SCHEMA}, vector string, score int",
    )
    exhaustive_options = {"search_share": 1, "reach": float("inf")}
    actual = find_nearest_neighbours(
        embeddings.filter("vec_id % 10 = 0"),
        embeddings,
        leaf_size=4,
        shard_size=16,
        **exhaustive_options,
    )
    actual = sorted(actual.collect())
    expected = find_top_k_brute_force(points, 10, 10, distance, 1)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-12
    )


@pytest.mark.parametrize("scale", [1, 2e5], ids=["small", "beyond doubles"])
def test_inner_products_are_exact_across_groups_and_chunks(
    spark, as_on_a_cluster, scale
):
    unscaled_points = [
        *generate_clustered_vectors(400, 4, 0.1),
        *np.ones((200, 4), np.float32),
        np.zeros(4, np.float32),
    ]
    points = {i: point * np.float32(scale) for i, point in enumerate(unscaled_points)}
    embeddings = [(i, point.tolist()) for i, point in points.items()]
    embeddings = [(*row, "x", 1) for row in [*embeddings, embeddings[5], *INVALID_ROWS]]
    embeddings = table(
        spark, embeddings, f"{EMBEDDING_SCHEMA}, vector string, cell int"
    )
    vectors_df = quantise_embeddings(embeddings, 256)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"),
        vectors_df,
        pivots=40,
        group_size=12,
        chunk_size=90,
    )
    assert sorted(map(tuple, result_df.collect())) == find_top_k_brute_force(
        points, 5, 5, product, -1
    )


def test_large_vectors_raise_only_when_returned_score_overflows_int64(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [2e7, 0.0]),
        (2, [0.5, 1e30]),
        (3, [-1e30, 0.0]),
        (4, [0.0, 1.0]),
    ]
    vectors_df = quantise_embeddings(table(spark, rows, EMBEDDING_SCHEMA), 256)
    result_df = top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, k=3)
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 1_310_720_000_000),
        (0, 2, 2, 32_768),
        (0, 3, 4, 0),
    ]
    with pytest.raises(Exception, match="does not fit 64 bits"):
        top_inner_products(vectors_df.filter("vec_id = 4"), vectors_df, k=1).collect()


def test_forests_are_built_once_and_clustered_queries_probe_few_shards(
    spark, monkeypatch
):
    points = generate_clustered_vectors(4000, 16, 0.05)
    search_calls = []
    original_search = ForestIndex.search

    def search_spy(index, routed_df, *args):
        search_calls.append(
            (index.forests.inputFiles(), index.forests.count(), routed_df.count())
        )
        return original_search(index, routed_df, *args)

    monkeypatch.setattr(ForestIndex, "search", search_spy)
    embeddings_df = table(spark, list(enumerate(points.tolist())), EMBEDDING_SCHEMA)
    skewed_queries_df = table(
        spark, [(-i, points[0].tolist()) for i in range(1, 301)], EMBEDDING_SCHEMA
    )
    result_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 40 = 0").union(skewed_queries_df),
        embeddings_df,
        trees=8,
        shard_size=128,
    )
    expected = find_top_k_brute_force(dict(enumerate(points)), 40, 10, distance, 1)
    assert (
        recall(
            result_df,
            table(spark, [row[::2] for row in expected], "query_id long, vec_id long"),
        )
        >= 0.9
    )
    (first_files, n_forests, n_initial_probes), (second_files, _, n_extra_probes) = (
        search_calls
    )
    assert (
        first_files == second_files
        and n_forests >= 32
        and n_initial_probes == 400
        and n_extra_probes < 5 * 400
    )
    assert result_df.filter("query_id < 0 AND rank = 1 AND vec_id = 0").count() == 300


def test_recall_is_high_on_sample_embeddings(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    expected = find_top_k_brute_force(
        {row["vec_id"]: np.float32(row["embedding"]) for row in rows},
        100,
        10,
        distance,
        1,
    )
    actual = queries.nearest_embeddings(spark, sample_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_vectors_are_replicated_only_to_candidate_groups(spark):
    points = generate_clustered_vectors(1200, 8, 0.02)
    vectors_df = quantise_embeddings(
        table(
            spark,
            list(
                enumerate((points / np.linalg.norm(points, axis=1)[:, None]).tolist())
            ),
            EMBEDDING_SCHEMA,
        ),
        256,
    )
    queries_df, candidates_df = voronoi.assign_tiles(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 5, 64, 30, 1000, 0
    )
    n_groups = queries_df.select("group").distinct().count()
    assert n_groups > 6 and candidates_df.count() < 1200 * n_groups / 4


def test_pivot_count_scales_with_row_count_up_to_task_memory_limit():
    assert [voronoi.choose_pivot_count(10**power, 64) for power in (2, 4, 6, 8)] == [
        10,
        100,
        1000,
        10_000,
    ]
    assert voronoi.choose_pivot_count(0, 64) == 1
    assert all(
        voronoi.choose_pivot_count(10**12, dim) * dim * 8 <= 32 * 2**20
        for dim in (1, 64, 4096)
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_pairs_when_fewer_than_k_vectors(spark, count):
    embeddings_df = table(
        spark, [(i, [1.0, float(i)]) for i in range(count)], EMBEDDING_SCHEMA
    )
    expected_pairs = [(a, b) for a in range(count) for b in range(count) if a != b]
    for result_df in (
        find_nearest_neighbours(embeddings_df, embeddings_df),
        top_inner_products(
            quantise_embeddings(embeddings_df, 1), quantise_embeddings(embeddings_df, 1)
        ),
    ):
        assert (
            sort_rows(result_df.select("query_id", "vec_id").collect())
            == expected_pairs
        )
