"""Tests for residue-based inner products and hard negative mining, using Python integers as the reference."""

import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException

from roadledger.llm import residues
from roadledger.llm.negatives import mine_hard_negatives
from roadledger.operators import joins
from tests.llm.building import table

LABELLED_EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_ROWS = [
    (900, None, 1),
    (910, [1.0, None], 1),
    (920, [math.nan, 1.0], 1),
    (930, [math.inf, 1.0], 1),
    (940, [1.0, 1.0], None),
    (None, [1.0, 1.0], 1),
]


def compute_inner_products(left: np.ndarray, right: np.ndarray) -> list[list[int]]:
    primes = residues.select_primes(left, right)
    return residues.inner_products(
        residues.to_residues(left, primes), residues.to_residues(right, primes), primes
    ).tolist()


def mine_negatives_brute_force(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    points = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    }
    triples = []
    for anchor_id, (anchor_vector, anchor_label) in points.items():
        if anchor_id % anchor_stride:
            continue
        scores = {
            i: sum(x * y for x, y in zip(anchor_vector, point))
            for i, (point, _) in points.items()
            if i != anchor_id
        }
        ranked_ids = sorted(scores, key=lambda i: (-scores[i], i))
        for positive_id in [i for i in ranked_ids if points[i][1] == anchor_label][:5]:
            score = scores[positive_id]
            negative_ids = [
                i
                for i in ranked_ids
                if points[i][1] != anchor_label
                and 30 * score <= 100 * scores[i] <= 90 * score
            ]
            triples += [
                (anchor_id, positive_id, rank, i, score, scores[i])
                for rank, i in enumerate(negative_ids[:10], 1)
            ]
    return sorted(triples)


@pytest.mark.parametrize(
    ("width", "bits"), [(1, 1), (64, 8), (700, 8), (3, 29), (2, 32), (4, 130)]
)
def test_inner_products_are_exact_or_clamped_to_int64(width, bits):
    rng = random.Random(bits)
    bit_sizes = [bits, bits, bits, 1, 0]
    left, right = (
        np.array(
            [
                [float(rng.randint(-(2**size), 2**size)) for _ in range(width)]
                for size in bit_sizes
            ]
        )
        for _ in range(2)
    )
    exact = [
        [sum(int(x) * int(y) for x, y in zip(row, column)) for column in right]
        for row in left
    ]
    assert compute_inner_products(left, right) == [
        [min(max(value, -(2**63)), 2**63 - 1) for value in row] for row in exact
    ]


def test_inner_products_are_exact_for_max_residues_and_large_cancelling_terms():
    for value in (253.0, 254.0, 255.0):
        vector = np.full((1, 1001), value)
        assert compute_inner_products(vector, np.vstack([vector, -vector])) == [
            [1001 * value**2, -1001 * value**2]
        ]
    assert compute_inner_products(
        np.array([[2.0**100, 2.0**100, 3]]), np.array([[2.0**90, -(2.0**90), -5]])
    ) == [[-15]]


@pytest.mark.parametrize("scale", [1, 1e6], ids=["small", "beyond doubles"])
def test_triples_match_brute_force_across_tiles_with_ties_and_invalid_rows(
    spark, as_on_a_cluster, monkeypatch, scale
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    rng = random.Random(0)
    rows = [
        (i, [scale * rng.gauss(0, 1) for _ in range(4)], max(0, rng.randint(-3, 4)))
        for i in range(300)
    ]
    rows += [(i, [scale / (1 + i % 2)] * 4, i % 3) for i in range(300, 400)]
    rows += [
        (400, [0.0] * 4, 1),
        (410, [], 2),
        (420, [1.0, 2.0], 1),
        (430, [1.0] * 4, 7),
        (440, [1.0, 0.0], 8),
    ]
    rows += [
        (441, [-1.0, 0.0], 8),
        (451, [1e30, 0.0, 0.0, 0.0], 9),
        (461, [0.0] * 3000, 1),
    ]
    duplicates = [rows[10], (20, [1e38], 0)]
    input_df = table(
        spark,
        [(*row, "x", 1) for row in rows + duplicates + INVALID_ROWS],
        f"{LABELLED_EMBEDDING_SCHEMA}, vector string, `a.b` int",
    )
    result_df = mine_hard_negatives(
        input_df.filter("vec_id % 10 = 0"), input_df, block_size=12, chunk_size=70
    )
    assert sorted(map(tuple, result_df.collect())) == mine_negatives_brute_force(
        rows, 10
    )


def test_negative_score_bounds_are_inclusive(spark):
    rows = [
        (0, [1.0], 0),
        (1, [100.0], 0),
        *((i, [float(i)], 1) for i in (29, 30, 60, 90, 91)),
    ]
    input_df = table(spark, rows, LABELLED_EMBEDDING_SCHEMA)
    result_df = mine_hard_negatives(input_df.filter("vec_id = 0"), input_df, scale=1)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, rank, i, 100, i) for rank, i in enumerate((90, 60, 30), 1)
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0], 0)], [(0, [1.0], 0), (1, [1.0], 0)]],
    ids=["none", "one", "alike"],
)
def test_result_is_empty_without_positives_or_negatives(spark, rows):
    assert (
        mine_hard_negatives(
            table(spark, rows, LABELLED_EMBEDDING_SCHEMA),
            table(spark, rows, LABELLED_EMBEDDING_SCHEMA),
        ).count()
        == 0
    )


def test_raises_when_positive_score_overflows_int64(spark):
    input_df = table(spark, [(0, [1e10], 0), (1, [1e10], 0)], LABELLED_EMBEDDING_SCHEMA)
    with pytest.raises(PythonException, match="does not fit 64 bits"):
        mine_hard_negatives(input_df, input_df)
