import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadledger import queries
from roadledger.operators.ranking import number_rows, rank_by, rank_many_by, top_n
from tests.building import make_df
from tests.comparing import assert_same_rows

COLUMNS = {"area": "string", "name": "int", "n": "bigint"}


@pytest.mark.parametrize("rank", [rank_by, rank_many_by])
@pytest.mark.parametrize("within", [(), ("area",)])
def test_rank_is_one_plus_number_of_rows_with_higher_count(
    spark, as_on_a_cluster, rank, within
):
    rng = random.Random(0)
    rows = [
        (rng.choice(["a", "b", None]), name, rng.randrange(8)) for name in range(200)
    ]
    expected = [
        (*row, 1 + sum(o[2] > row[2] and (not within or o[0] == row[0]) for o in rows))
        for row in rows
    ]
    assert_same_rows(rank(make_df(spark, COLUMNS, rows), "n", "rank", within), expected)


def test_top_n_returns_no_extra_rows_for_ties(spark):
    df = make_df(spark, COLUMNS, [("a", 1, 5), ("a", 2, 5), ("a", 3, 5), ("b", 4, 9)])
    order_by = [F.desc("n"), "name"]
    assert_same_rows(top_n(df, order_by, 2, "no"), [("b", 4, 9, 1), ("a", 1, 5, 2)])
    assert_same_rows(
        top_n(df, order_by, 2, "no", ["area"]),
        [("a", 1, 5, 1), ("a", 2, 5, 2), ("b", 4, 9, 1)],
    )


@pytest.mark.parametrize("size", [0, 3, 5_000])
def test_row_numbers_follow_sort_order_across_partitions(spark, as_on_a_cluster, size):
    df = spark.range(size, numPartitions=5).select(
        "id", F.when(F.col("id") > size / 3, F.hash("id")).alias("key")
    )
    numbered_df = number_rows(df, ["key", "id"], "no")
    sorted_rows = sorted(
        df.collect(), key=lambda row: (row.key is not None, row.key, row.id)
    )
    assert [tuple(row) for row in numbered_df.collect()] == [
        (*row, i) for i, row in enumerate(sorted_rows, 1)
    ]
    assert (
        size < 100 or numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    )


def test_export_is_sorted_within_and_across_files(
    spark, sample_dir, as_on_a_cluster, tmp_path
):
    row_count = queries.sort_accidents_by_time(spark, sample_dir, str(tmp_path)).count()
    files = sorted(Path(tmp_path).rglob("part-*.parquet"))
    assert len(files) > 1
    assert [
        n for file in files for n in pq.read_table(file)["row_no"].to_pylist()
    ] == list(range(1, row_count + 1))
