import pytest
from pyspark.sql import functions as F

from roadledger import Register, queries
from roadledger.operators import joins
from roadledger.operators.joins import (
    find_hot_keys,
    join_null_safe,
    join_on_key,
    measure_bytes,
    with_group_totals,
)
from roadledger.statements import load_statement
from tests.building import make_df
from tests.comparing import assert_matches_sql, assert_same_rows, get_final_plan


def create_skewed_df(spark, num_rows, value_col):
    """Create a DataFrame where a third of the rows have key 0, five have a null key and the rest have unique keys."""
    key = F.when(F.col("id") < num_rows // 3, 0).when(
        F.col("id") < num_rows - 5, F.col("id")
    )
    return spark.range(num_rows, numPartitions=4).select(
        key.alias("k"), F.col("id").alias(value_col)
    )


def test_find_hot_keys_returns_only_keys_above_threshold(spark):
    hot_keys = find_hot_keys(create_skewed_df(spark, 600_000, "a"), ["k"])
    (key,) = hot_keys.table.collect()
    assert (
        key.hash == spark.range(1).select(F.xxhash64("id")).first()[0]
        and key.pieces > 1
    )
    assert not find_hot_keys(create_skewed_df(spark, 60_000, "a"), ["k"])


def test_each_hot_key_is_salted_according_to_its_row_count(spark, as_on_a_cluster):
    key = F.when(F.col("id") < 100_000, -1).otherwise(F.col("id") % 1_200)
    fact_df = spark.range(3_700_000).select(key.alias("k"), "id")
    dim_df = spark.range(-1, 1_200).toDF("k")
    hot_keys = find_hot_keys(fact_df, ["k"], hot_rows=1_000)
    salt_counts = dict(hot_keys.with_pieces(dim_df, ["k"], "pieces").collect())
    assert (
        min(salt_counts.values()) > 1
        and salt_counts[-1] > sorted(salt_counts.values())[600]
    )
    assert_same_rows(
        *(
            df.groupBy("k").agg(F.sum("id"))
            for df in (join_on_key(fact_df, dim_df, ["k"], left_hot=hot_keys), fact_df)
        )
    )


def test_salting_distributes_hot_key_across_partitions(spark, as_on_a_cluster):
    fact_df = create_skewed_df(spark, 1_200_000, "a")
    dim_df = spark.range(1_200_000).toDF("k")

    def get_max_partition_fraction(df):
        sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
        return max(sizes) / sum(sizes)

    assert get_max_partition_fraction(join_on_key(fact_df, dim_df, ["k"])) > 0.4
    assert (
        get_max_partition_fraction(
            join_on_key(fact_df, dim_df, ["k"], left_hot=find_hot_keys(fact_df, ["k"]))
        )
        < 0.2
    )


@pytest.mark.parametrize(
    ("how", "both_sides"), [("inner", False), ("left", False), ("inner", True)]
)
def test_salted_join_matches_unsalted_join(spark, as_on_a_cluster, how, both_sides):
    left = create_skewed_df(spark, 3_000, "a")
    right = create_skewed_df(spark, 60, "b")
    hot_keys = find_hot_keys(left, ["k"], hot_rows=300)
    assert hot_keys
    salted_df = join_on_key(
        left,
        right,
        ["k"],
        how,
        left_hot=hot_keys,
        right_hot=hot_keys if both_sides else joins.NO_HOT_KEYS,
    )
    assert_same_rows(salted_df, left.join(right, "k", how))


def test_salting_rejects_outer_join_that_preserves_replicated_side(spark):
    df = spark.range(1)
    with pytest.raises(ValueError, match="salting"):
        join_on_key(df, df, ["id"], "left", right_hot=joins.HotKeys(df, 1))


@pytest.mark.parametrize(
    "name", ["join_accidents_people", "join_four_tables", "person_detail"]
)
def test_salted_person_level_joins_match_sql(
    spark, awkward_dir, as_on_a_cluster, monkeypatch, name
):
    def mark_all_keys_hot(self, spec, *join_keys, **_):
        return joins.HotKeys(
            self.source(spec).select(F.xxhash64(*join_keys), F.lit(3)).distinct(), 1
        )

    monkeypatch.setattr(Register, "hot_keys", mark_all_keys_hot)
    assert_matches_sql(
        getattr(queries, name)(spark, awkward_dir), awkward_dir, load_statement(name)
    )


def test_broadcast_join_is_used_only_below_size_limit(
    spark, as_on_a_cluster, monkeypatch
):
    left = spark.range(100)
    right = make_df(
        spark, {"id": "bigint", "text": "string"}, [(1, "é" * 50), (2, None)]
    )
    assert measure_bytes(right) == 2 * 24 + 100
    assert "BroadcastHashJoin" in get_final_plan(
        join_on_key(left, right, ["id"], strategy="broadcast")
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    assert "BroadcastHashJoin" not in get_final_plan(
        join_on_key(left, right, ["id"], strategy="broadcast")
    )


def test_broadcast_size_check_does_not_scan_very_large_input(spark, as_on_a_cluster):
    large_df = spark.range(10**12).withColumn(
        "text", F.raise_error("must not be read").cast("string")
    )
    joined_df = join_on_key(spark.range(100), large_df, ["id"], strategy="broadcast")
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_sort_merge_join_requires_no_session_config(spark):
    assert "SortMergeJoin" in get_final_plan(
        join_on_key(spark.range(9), spark.range(5), ["id"], strategy="merge")
    )
    with pytest.raises(ValueError, match="strategy"):
        join_on_key(spark.range(9), spark.range(5), ["id"], strategy="fastest")


def test_null_safe_join_distinguishes_null_from_empty_string(spark):
    left = make_df(spark, {"k": "string", "a": "int"}, [(None, 1), ("", 2), ("x", 3)])
    right = make_df(spark, {"k": "string", "b": "int"}, [(None, 10), ("x", 30)])
    assert_same_rows(
        join_null_safe(left, right, ["k"], "left"),
        [(None, 1, 10), ("", 2, None), ("x", 3, 30)],
    )
    assert_same_rows(join_null_safe(left, right, ["k"], "left_anti"), [("", 2)])


def test_group_totals_are_added_to_every_row(spark):
    df = make_df(spark, {"g": "string", "n": "int"}, [("a", 1), ("a", 2), ("b", 5)])
    assert_same_rows(
        with_group_totals(df, "g", F.sum("n")), [("a", 1, 3), ("a", 2, 3), ("b", 5, 5)]
    )
