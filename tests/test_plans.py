"""Tests for physical plan properties that matter at scale but are not visible in small results."""

import re

import pytest

from roadledger import Register
from roadledger.jobs.silver import build_silver
from roadledger.operators.bloom import BloomFilter
from roadledger.plans import (
    extracts,
    geography,
    outcomes,
    quality,
    reports,
    territories,
    timeline,
)
from roadledger.statements import load_statement
from tests.comparing import assert_matches_sql, get_final_plan, sum_plan_metric


@pytest.fixture
def raw(spark, small_sample_dir, as_on_a_cluster):
    return Register.from_parquet(spark, small_sample_dir)


@pytest.fixture(scope="module")
def silver(spark, small_sample_dir, tmp_path_factory):
    silver_dir = str(tmp_path_factory.mktemp("silver"))
    build_silver(spark, Register.from_parquet(spark, small_sample_dir), silver_dir)
    return Register.from_silver(spark, silver_dir)


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": 10_000})


@pytest.mark.parametrize(
    "analysis",
    [
        reports.tally,
        extracts.join_four_tables,
        extracts.person_detail,
        quality.orphan_audit,
        outcomes.collision_matrix,
        outcomes.weather_death_odds,
        outcomes.frequent_fatal_circumstances,
        territories.street_ranking,
        timeline.daily_accidents_rolling,
        timeline.unusual_accident_days,
        geography.accident_density_grid,
        geography.probable_duplicate_accidents,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(raw, analysis):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|BroadcastExchange",
        get_final_plan(analysis(raw)),
    )


def test_cleaning_prunes_columns_after_last_required_column(raw):
    scanned_columns = get_scanned_columns(
        get_final_plan(reports.accidents_by_department_and_road(raw))
    )
    assert sorted(scanned_columns) == [
        ["num_acc", "catr"],
        ["num_acc", "jour", "mois", "an", "hrmn", "lum", "dep"],
    ]


def test_cleaning_deduplicates_before_shuffle_and_pushes_down_filters(raw):
    plan = get_final_plan(raw.people("grav"))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(grav,1\)", plan)


def test_cleaned_accidents_are_joined_without_extra_shuffle(raw):
    assert (
        len(
            re.findall(
                r"- Exchange ", get_final_plan(extracts.join_accidents_locations(raw))
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "analysis", [extracts.killed_people, reports.deaths_by_road_and_light]
)
def test_death_queries_use_partition_pruning(silver, analysis):
    assert re.search(
        r"PartitionFilters: \[[^\]]*\(grav#\d+ = 2\)", get_final_plan(analysis(silver))
    )


def test_tally_scans_each_table_once(silver):
    assert len(get_scanned_columns(get_final_plan(reports.tally(silver)))) == 4


@pytest.mark.parametrize(
    ("strategy", "join"),
    [("broadcast", "BroadcastHashJoin"), ("merge", "SortMergeJoin")],
)
def test_join_strategy_changes_plan_but_not_results(
    raw, small_sample_dir, strategy, join
):
    report_df = reports.accidents_by_department_and_road(raw, strategy)
    assert join in get_final_plan(report_df)
    assert_matches_sql(
        report_df, small_sample_dir, load_statement("accidents_by_department_and_road")
    )


@pytest.mark.parametrize(
    ("partitions", "adaptive"), [(1, True), (200, True), (23, False)]
)
def test_shuffle_partition_count_does_not_change_results(
    silver, small_sample_dir, settings, partitions, adaptive
):
    settings(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.enabled": adaptive,
        }
    )
    report_df = reports.casualties_by_department_and_month(silver)
    assert_matches_sql(
        report_df,
        small_sample_dir,
        load_statement("casualties_by_department_and_month"),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 80_000, 10)
    df = spark.range(80_000)
    matched_ids = {
        row.id
        for row in BloomFilter.of(keys_df, ["id"], address_bits=10)
        .passing(df)
        .collect()
    }
    assert (
        matched_ids >= set(range(0, 80_000, 10))
        and len(matched_ids) < 8_000 + 0.05 * 72_000
    )
    assert BloomFilter.of(keys_df, ["id"], address_bits=4).passing(df) is df
    assert BloomFilter.of(keys_df.where("id < 0"), ["id"]).passing(df).count() == 0


@pytest.mark.parametrize("tables", ["raw", "silver"])
def test_most_non_fatal_accident_rows_are_filtered_before_shuffle(
    request, small_sample_dir, as_on_a_cluster, settings, monkeypatch, tables
):
    settings({"spark.sql.adaptive.enabled": False})
    pruned = reports.deaths_by_road_and_light(request.getfixturevalue(tables))
    monkeypatch.setattr(reports, "around_deaths", lambda register: register)
    baseline = reports.deaths_by_road_and_light(request.getfixturevalue(tables))
    assert sum_plan_metric(pruned, "shuffleRecordsWritten") < 0.25 * sum_plan_metric(
        baseline, "shuffleRecordsWritten"
    )
    assert_matches_sql(
        pruned, small_sample_dir, load_statement("deaths_by_road_and_light")
    )
