"""Tests that skew-prone operations are distributed across tasks without changing their results."""

from pyspark.sql import functions as F

from roadledger import Register
from roadledger.operators.cleaning import NotNull, TableSpec, clean, rejected_rows
from roadledger.operators.components import connected_components
from roadledger.operators.ranking import rank_many_by
from roadledger.plans import quality, timeline
from tests.comparing import assert_same_rows, get_final_plan


def get_max_partition_fraction(df) -> float:
    sizes = [
        count
        for _, count in df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_daily_series_uses_multiple_tasks_with_default_conf(spark, small_sample_dir):
    series_df = timeline.daily_accidents_rolling(
        Register.from_parquet(spark, small_sample_dir)
    )
    assert (
        get_max_partition_fraction(series_df.filter("nb_7_days + nb_year_to_date >= 0"))
        < 0.4
    )


def test_ranking_many_tied_rows_uses_multiple_tasks(spark, as_on_a_cluster):
    streets_df = spark.range(300_000).selectExpr(
        "nullif(id, id) AS com", "id", "if(id = 0, 2, 1) AS n"
    )
    ranked_df = rank_many_by(streets_df, "n", "rank", within=["com"])
    assert get_max_partition_fraction(ranked_df) < 0.4
    assert_same_rows(ranked_df.groupBy("rank").count(), [(1, 1), (2, 299_999)])


def test_rejected_rows_uses_multiple_tasks_for_hot_key(spark, as_on_a_cluster):
    spec = TableSpec(
        "readings",
        {"site": "string", "level": "bigint"},
        ("site",),
        (NotNull("site", "no site"),),
    )
    site_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id div 4) END AS site"
    df = spark.range(300_000, numPartitions=24).selectExpr(
        site_expr, "id % 1000 AS level"
    )
    rejected_df = rejected_rows(df, spec)
    assert get_max_partition_fraction(rejected_df) < 0.4
    assert dict(rejected_df.groupBy("reason").count().collect()) == {
        "no site": 100_000,
        "duplicate": 124_999,
    }
    assert clean(df, spec).union(rejected_df.drop("reason")).exceptAll(df).isEmpty()


def test_connected_components_uses_multiple_tasks_for_star_graph(
    spark, as_on_a_cluster
):
    star_edges_df = spark.range(1, 300_000).selectExpr("0L AS a", "id AS b")
    labels_df = connected_components(
        star_edges_df.union(spark.range(1).selectExpr("-1L", "-2L"))
    )
    assert get_max_partition_fraction(labels_df.filter("component + node > -9")) < 0.4
    assert sorted(
        count for _, count in labels_df.groupBy("component").count().collect()
    ) == [2, 300_000]


def test_sketches_are_merged_by_group_before_final_aggregation(spark, small_sample_dir):
    plan = get_final_plan(
        quality.catch_all_accident_numbers(
            Register.from_parquet(spark, small_sample_dir)
        )
    )
    assert plan.count("Exchange hashpartitioning(group") == 4
