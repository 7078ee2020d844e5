"""Tests for the I/O and shuffle cost of lookups, merges and joins on Silver tables built from the sample data."""

import json
import shutil
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadledger import Register, queries
from roadledger.jobs.silver import build_silver
from roadledger.operators import preceding
from roadledger.plans import reports
from roadledger.plans.records import RECORDS_REVISED_TO_FATAL
from roadledger.sources.commits import TableFolder
from roadledger.sources.merge import KeyedTable
from roadledger.sources.workspace import materialize
from roadledger.statements import with_cleaned_table_ctes, load_statement
from roadledger.tables import LOCATIONS, PEOPLE, REGISTER_TABLES
from tests.building import CLUSTER_PLAN_SETTINGS, make_df
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_parquet_mtimes,
    get_final_plan,
    sum_plan_metric,
    run_sql,
)

CATCH_ALL = "2022000000000"


@pytest.fixture(scope="module")
def loaded(spark, sample_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("silver")
    session = spark.newSession()
    for name, value in CLUSTER_PLAN_SETTINGS.items():
        session.conf.set(name, value)
    build_silver(session, Register.from_parquet(session, sample_dir), str(folder))
    return folder


@pytest.fixture
def silver(spark, loaded, tmp_path):
    return TableFolder(spark, str(shutil.copytree(loaded, tmp_path / "silver")))


def test_with_preceding_finds_latest_marker_across_slices(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(preceding, "ONE_SLICE_BYTES", 0)
    positions = [5, 6, 90]
    markers_df = make_df(
        spark, {"at": "bigint"}, [(position,) for position in positions]
    )
    with preceding.with_preceding(
        spark.range(100), F.col("id"), markers_df, "mark"
    ) as result_df:
        expected = [
            (
                n,
                max(
                    (position for position in positions if position <= n), default=None
                ),
            )
            for n in range(100)
        ]
        assert_same_rows(result_df.select("id", "mark.at"), expected)


@pytest.mark.parametrize("spec", REGISTER_TABLES, ids=lambda spec: spec.name)
def test_direct_parquet_read_returns_exactly_the_declared_columns(spark, loaded, spec):
    expected_columns = sorted(
        spec.clean_columns, key=lambda name: name == spec.partition_by
    )
    assert spark.read.parquet(f"{loaded}/{spec.name}").columns == expected_columns
    assert pq.read_table(loaded / spec.name).column_names == expected_columns


@pytest.mark.parametrize(
    ("spec", "column"),
    [(LOCATIONS, "vma"), (PEOPLE, "place")],
    ids=["locations", "people"],
)
def test_merging_adjacent_keys_rewrites_at_most_two_files_per_partition(
    silver, spec, column
):
    table = silver.table(spec)
    mtimes_before = get_parquet_mtimes(table.path)
    table.merge(
        table.rows()
        .filter("num_acc > '2021'")
        .orderBy(*spec.key)
        .limit(20)
        .withColumn(column, F.lit(777))
    )
    rewrite_counts = Counter(
        file.parent
        for file, _ in get_parquet_mtimes(table.path).items() - mtimes_before.items()
    )
    assert len(mtimes_before) >= 8 and max(rewrite_counts.values(), default=0) <= 2
    assert table.rows().filter(F.col(column) == 777).count() == 20


def test_lookup_of_new_and_hot_keys_reads_one_file_per_partition(
    spark, silver, settings
):
    table = silver.table(PEOPLE)
    existing_key = (
        table.rows()
        .filter(F.col("num_acc") == CATCH_ALL)
        .select(*PEOPLE.key)
        .dropna()
        .first()
    )
    keys_df = make_df(
        spark,
        dict.fromkeys(PEOPLE.key, "string"),
        [tuple(existing_key), *((f"2031{n}", "p") for n in range(500))],
    )
    settings({"spark.sql.adaptive.enabled": False})
    assert sum_plan_metric(table.rows(), "numFiles") > 8
    assert (
        sum_plan_metric(table.matching(keys_df), "numFiles") <= 4
        and table.matching(keys_df).count() == 1
    )
    assert (
        sum_plan_metric(
            table.matching(keys_df.filter(F.col("num_acc") != CATCH_ALL)), "numFiles"
        )
        == 0
    )
    assert (
        sum_plan_metric(
            Register.from_silver(spark, silver.path).of_accidents(keys_df).locations(),
            "numFiles",
        )
        == 1
    )


def test_bucketed_tables_are_joined_without_a_shuffle(
    spark, small_sample_dir, tmp_path, as_on_a_cluster
):
    folder = f"{tmp_path}/it's 100% silver"
    build_silver(
        spark, Register.from_parquet(spark, small_sample_dir), folder, buckets=3
    )
    summary_df = reports.tally(Register.from_silver(spark, folder))
    plan = get_final_plan(summary_df)
    assert (
        plan.count("SortMergeJoin") == 3
        and "Exchange" not in plan[plan.index("SortMergeJoin") :]
    )
    for report in (reports.deaths_by_road_and_light, reports.department_ranking):
        assert_matches_sql(
            report(summary_df), small_sample_dir, load_statement(report.__name__)
        )
    assert spark.read.parquet(f"{folder}/lieux").columns == list(LOCATIONS.columns)


def test_skewed_bucket_disables_bucketed_scan(spark, tmp_path, as_on_a_cluster):
    table = KeyedTable(
        spark,
        f"{tmp_path}/t",
        {"k": "int", "id": "bigint"},
        ["k", "id"],
        buckets=8,
        rows_per_file=50,
    )
    table.replace(spark.range(600).selectExpr("int(if(id % 3 = 0, 0, id)) AS k", "id"))
    assert "Bucketed: true" not in get_final_plan(table.rows().groupBy("k").count())
    assert table.rows(make_df(spark, {"k": "int"}, [(0,), (1,), (3,)])).count() == 201


@pytest.mark.parametrize("tables", ["small_sample_dir", "awkward_dir", "empty_dir"])
def test_fetch_returns_all_records_for_requested_accidents(spark, request, tables):
    def normalize_record(row):
        fields = sorted(
            item for item in json.loads(row[4] or "{}").items() if item[1] is not None
        )
        return *row[:4], [
            (name, str(np.float32(value)) if name in ("lat", "lon") else value)
            for name, value in fields
        ]

    data_dir = request.getfixturevalue(tables)
    result_df = queries.fetch_accident_records(spark, data_dir)
    columns, expected = run_sql(
        data_dir, with_cleaned_table_ctes(RECORDS_REVISED_TO_FATAL)
    )
    assert result_df.dtypes == columns
    assert_same_rows(
        map(normalize_record, result_df.collect()), map(normalize_record, expected)
    )
