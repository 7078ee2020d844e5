"""Tests that a block-based shuffle gives the same results as a standard shuffle. All data is synthetic."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from roadledger.operators import blocks, preceding
from roadledger.operators.dedupe import dedupe, dedupe_in_blocks
from roadledger.sources.merge import DELETED_COLUMN, KeyedTable
from tests.building import make_df
from tests.comparing import assert_same_rows

COLUMNS = {"k": "string", "child": "int", "part": "int", "x": "float", "text": "string"}
KEY = ["k", "child"]


@pytest.fixture(autouse=True)
def tiny_blocks(monkeypatch, settings):
    monkeypatch.setattr(blocks, "TASK_ROWS", 64)
    monkeypatch.setattr(blocks, "_BLOCK_BYTES", 500)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})


def generate_rows(count, seed):
    rng = random.Random(seed)
    choices = (
        [None, "", "\u00e9", *(f"{i:03}" for i in range(150))],
        [None, 1, 2],
        [1, 2, 3],
        [None, float("nan"), float("inf"), -1.5],
        [None, "", "a", "\U0001f600"],
    )
    return [tuple(map(rng.choice, choices)) for _ in range(count)]


def test_dedupe_in_blocks_matches_dedupe(spark):
    df = make_df(
        spark,
        COLUMNS,
        generate_rows(900, seed=0) + [("hot", None, 1, None, None)] * 200,
    ).repartition(3)
    assert_same_rows(dedupe_in_blocks(df, KEY), dedupe(df, KEY))


def test_nan_keys_are_treated_as_equal(spark):
    df = make_df(spark, COLUMNS, generate_rows(200, seed=1))
    assert dedupe_in_blocks(df, ["x"]).count() == 4


def test_first_row_per_key_keeps_ties_across_batches(spark):
    df = spark.range(90, numPartitions=2).selectExpr(
        "id DIV 30 AS k", "int(id % 3) AS rank", "id"
    )
    assigned_df = df.withColumn(blocks.TASK_COLUMN, F.col("k").cast("int"))
    result_df = blocks.first_row_per_key(
        assigned_df, ["k"], [F.col("rank")], 4, ties="rank"
    )
    assert_same_rows(
        result_df.select("id", F.spark_partition_id()),
        [(i, i // 30) for i in range(0, 90, 3)],
    )


def test_preserves_invalid_utf8_and_timestamps(spark):
    exprs = (
        "string(unhex('ff00c3')) AS text",
        "timestamp_micros(id) AS at",
        "timestamp_ntz'1500-01-02' AS day",
    )
    df = spark.range(100, numPartitions=2).selectExpr("id", *exprs)
    deduped_df = dedupe_in_blocks(df, ["id"])
    assert deduped_df.count() == 100 and deduped_df.exceptAll(df).isEmpty()


@pytest.mark.parametrize("buckets", [None, 2])
def test_load_and_merge_match_dict_model_and_keep_key_ranges_disjoint(
    spark, tmp_path, monkeypatch, buckets
):
    monkeypatch.setattr(preceding, "EXPANSION", 2**20)
    table = KeyedTable(spark, f"{tmp_path}/t", COLUMNS, KEY, "part", buckets)
    df = make_df(spark, COLUMNS, generate_rows(600, seed=2))
    table.replace_by_least(df)
    expected_by_key = {row[:2]: tuple(row) for row in dedupe(df, KEY).collect()}
    assert_same_rows(table.rows(), expected_by_key.values())

    changes = {
        row[:2]: (*row, i % 4 == 0) for i, row in enumerate(generate_rows(200, seed=3))
    }
    table.merge(
        make_df(spark, {**COLUMNS, DELETED_COLUMN: "boolean"}, list(changes.values()))
    )
    for key, (*row, is_deleted) in changes.items():
        (
            expected_by_key.pop(key, None)
            if is_deleted
            else expected_by_key.update({key: row})
        )
    assert_same_rows(table.rows(), expected_by_key.values())

    files_df = (
        table.ranges()
        .filter("n_rows > 0")
        .selectExpr("substring_index(_file, '/', 1) AS part", "low", "high")
    )
    key_ranges = files_df.orderBy("part", "low").collect()

    def get_sort_key(key_range, bound):
        return key_range.part, *(
            (value is not None, value) for value in key_range[bound]
        )

    assert len(key_ranges) > 6 and all(
        get_sort_key(prev, "high") < get_sort_key(curr, "low")
        for prev, curr in pairwise(key_ranges)
    )
