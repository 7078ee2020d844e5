"""Tests that sketches and samples stay within their documented error bounds."""

import math
from collections import Counter

import pytest

from roadledger import Register, queries
from roadledger.plans import extracts, quality
from roadledger.statements import with_cleaned_table_ctes
from roadledger.tables import ACCIDENTS, PEOPLE, REGISTER_TABLES
from tests.building import make_edge_case_tables, make_register
from tests.comparing import assert_same_rows, run_sql

EXACT_DISTINCT_SQL = """
    SELECT ['dep_an', 'dep', NULL, 'all'][GROUPING(dep, an) + 1], dep, an, count(*), count(DISTINCT num_acc)
    FROM caract WHERE num_acc IS NOT NULL GROUP BY ROLLUP (dep, an)
"""


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_accidents_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = {row[:4]: row[4] for row in run_sql(data_dir, EXACT_DISTINCT_SQL)[1]}
    estimated = {
        row[:4]: row[4]
        for row in queries.approx_distinct_accidents(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[group] - n) <= max(2, 0.05 * n) for group, n in exact.items()
    )


def test_approx_distinct_accidents_at_high_cardinality(spark):
    df = spark.range(1_000_000).selectExpr(
        "string(id div 2) AS num_acc", "'75' AS dep", "id % 2 AS an"
    )
    estimates = quality.approx_distinct_accidents(
        Register.from_frames({ACCIDENTS.name: df})
    ).collect()
    assert [row.approx_accidents for row in estimates] == pytest.approx(
        [500_000] * 4, rel=0.03
    )


@pytest.mark.parametrize("tables", ["small_sample_dir", "awkward_dir", "empty_dir"])
def test_reports_only_heavy_hitter_accident_numbers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    reported = queries.catch_all_accident_numbers(spark, data_dir).collect()
    for spec in REGISTER_TABLES:
        _, keys = run_sql(
            data_dir, f"SELECT num_acc FROM {spec.name} WHERE num_acc NOTNULL"
        )
        exact = Counter(key for (key,) in keys)
        heavy_hitters, row_count = [
            row for row in reported if row.table_name == spec.name
        ], exact.total()
        assert {key for key, n in exact.items() if n >= 0.01 * row_count} <= {
            row.num_acc for row in heavy_hitters
        }
        for row in heavy_hitters:
            assert (
                row.table_rows == row_count and exact[row.num_acc] >= 0.005 * row_count
            )
            assert abs(row.approx_rows - exact[row.num_acc]) <= 0.005 * row_count


def test_detects_evenly_distributed_heavy_hitter_at_high_cardinality(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 250 = 1 THEN 'less' ELSE string(id) END AS num_acc"
    frames = {
        spec.name: spark.range(500_000 if spec is PEOPLE else 0).selectExpr(key_expr)
        for spec in REGISTER_TABLES
    }
    (row,) = quality.catch_all_accident_numbers(Register.from_frames(frames)).collect()
    assert row[:3] == (
        "usagers",
        "one percent",
        500_000,
    ) and row.approx_rows == pytest.approx(5_000, abs=500)


def test_sample_includes_all_fatal_accidents_and_ten_percent_of_each_stratum(
    spark, sample_dir
):
    sql = "SELECT num_acc, dep, mois, n_killed NOTNULL FROM accidents LEFT JOIN deaths USING (num_acc)"
    accidents = run_sql(sample_dir, with_cleaned_table_ctes(sql))[1]
    sample = queries.stratified_accident_sample(spark, sample_dir).collect()
    assert len(sample) == len({row.num_acc for row in sample})
    assert (
        {row for row in accidents if row[3]}
        <= {row[:4] for row in sample}
        <= set(accidents)
    )
    assert {(row.fatal, row.weight) for row in sample} == {(True, 1), (False, 10)}
    for get_stratum in (lambda row: "all", lambda row: row[1], lambda row: row[2]):
        sizes, sample_sizes = (
            Counter(get_stratum(row) for row in rows if not row[3])
            for rows in (accidents, sample)
        )
        assert all(
            abs(sample_sizes[key] - n / 10) <= 1.5 * math.sqrt(n) + 1
            for key, n in sizes.items()
            if n >= 100
        )


def test_sample_depends_on_seed_but_not_row_order(spark):
    tables = make_edge_case_tables(seed=4)
    raw = make_register(spark, **tables)
    reordered = make_register(
        spark, **{name: rows[::-1] for name, rows in tables.items()}
    )
    sample = extracts.stratified_accident_sample(raw).collect()
    assert_same_rows(extracts.stratified_accident_sample(reordered), sample)
    assert set(extracts.stratified_accident_sample(raw, seed=1).collect()) != set(
        sample
    )
    assert (
        extracts.stratified_accident_sample(raw, one_in=1).count()
        == raw.accidents().count()
    )
