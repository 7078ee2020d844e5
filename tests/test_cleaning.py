from collections import Counter

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadledger import Register, queries
from roadledger.operators.cleaning import (
    InRange,
    NotNull,
    TableSpec,
    clean,
    rejected_rows,
)
from roadledger.operators.dedupe import (
    dedupe,
    dedupe_any,
    dedupe_with_counts,
    find_dropped_rows,
)
from roadledger.tables import ACCIDENTS, PEOPLE, REGISTER_TABLES
from tests.building import make_edge_case_tables, make_df, make_example_tables
from tests.comparing import assert_same_rows

READINGS_SPEC = TableSpec(
    "readings",
    {"site": "string", "probe": "string", "level": "int", "note": "string"},
    key=("site", "probe"),
    rules=(NotNull("site", "no_site"), InRange("level", 1, 3, "bad_level")),
)

text_strategy = st.sampled_from([None, "", "a", "B", "é", "Ａ", "\N{GRINNING FACE}"])
probes = st.sampled_from([None, "p"])
levels = st.sampled_from([None, 0, 1, 3])
readings_strategy = st.lists(
    st.tuples(text_strategy, probes, levels, text_strategy), max_size=40
)
fast_hypothesis_settings = hypothesis_settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def get_min_row_per_key(rows):
    sorted_rows = sorted(
        rows,
        key=lambda row: [(value is None, value) for value in row[2:]],
        reverse=True,
    )
    return list({row[:2]: row for row in sorted_rows}.values())


@fast_hypothesis_settings
@given(readings_strategy)
def test_dedupe_variants_keep_min_row_per_key(spark, rows):
    df = make_df(spark, READINGS_SPEC.columns, rows).repartition(3)
    min_rows = get_min_row_per_key(rows)
    key_counts = Counter(row[:2] for row in rows)
    assert_same_rows(dedupe(df, READINGS_SPEC.key), min_rows)
    assert_same_rows(
        dedupe_with_counts(df, READINGS_SPEC.key, "n"),
        [(*row, key_counts[row[:2]]) for row in min_rows],
    )
    assert_same_rows(
        find_dropped_rows(df, READINGS_SPEC.key),
        list((Counter(rows) - Counter(min_rows)).elements()),
    )


@fast_hypothesis_settings
@given(readings_strategy)
def test_union_of_cleaned_and_rejected_rows_equals_input(spark, rows):
    df = make_df(spark, READINGS_SPEC.columns, rows)
    assert_same_rows(
        clean(df, READINGS_SPEC),
        get_min_row_per_key([row for row in rows if row[0] is not None and row[2]]),
    )
    assert_same_rows(
        clean(df, READINGS_SPEC).union(rejected_rows(df, READINGS_SPEC).drop("reason")),
        rows,
    )


def test_rejection_reason_is_first_failed_rule(spark):
    rows = [
        (None, "p", 0, "x"),
        ("s", "p", None, "x"),
        ("s", "p", 2, "x"),
        ("s", "p", 1, "y"),
    ]
    rejected_df = rejected_rows(
        make_df(spark, READINGS_SPEC.columns, rows), READINGS_SPEC
    )
    assert_same_rows(
        rejected_df,
        [(*rows[0], "no_site"), (*rows[1], "bad_level"), (*rows[2], "duplicate")],
    )


def test_custom_ordering_takes_precedence_over_default_tiebreak(spark):
    rows = [
        ("s", "p", 1, "a"),
        ("s", "p", 3, "c"),
        ("s", "p", 3, "b"),
        ("s", "p", None, "a"),
    ]
    df = make_df(spark, READINGS_SPEC.columns, rows)
    assert_same_rows(
        dedupe(df, READINGS_SPEC.key, [F.desc_nulls_last("level")]),
        [("s", "p", 3, "b")],
    )
    assert_same_rows(
        dedupe_with_counts(df, READINGS_SPEC.key, "n", [-F.col("level")]),
        [("s", "p", 3, "b", 4)],
    )


def test_dedupe_any_does_not_mix_values_across_rows(spark):
    rows = [
        (None, None, None, "a"),
        (None, None, 1, None),
        ("s", None, 2, None),
        ("s", None, None, "b"),
    ] * 5
    df = make_df(spark, READINGS_SPEC.columns, rows).repartition(4)
    deduped_rows = [tuple(row) for row in dedupe_any(df, READINGS_SPEC.key).collect()]
    assert (
        len(deduped_rows) == 2
        and {row[0] for row in deduped_rows} == {None, "s"}
        and set(deduped_rows) <= set(rows)
    )


def test_raw_people_queries_return_input_rows(spark, awkward_dir):
    raw_counts = Counter(
        Register.from_parquet(spark, awkward_dir).source(PEOPLE).collect()
    )
    deduped_rows = queries.dedupe_people_any_row(spark, awkward_dir).collect()
    preview_df = queries.preview_raw_people(spark, awkward_dir)
    assert set(deduped_rows) <= set(raw_counts)
    assert Counter(row[:2] for row in deduped_rows) == Counter(
        {row[:2] for row in raw_counts}
    )
    assert preview_df.count() == 3 and Counter(preview_df.collect()) <= raw_counts


def test_hour_is_derived_from_deduplicated_row(spark):
    accidents_df = make_df(spark, ACCIDENTS.columns, make_example_tables()["caract"])
    expected = [("A1", 7), ("A2", 23), ("A3", 0), ("A4", None), ("A5", 12), ("A6", 25)]
    assert_same_rows(clean(accidents_df, ACCIDENTS, ["heure"]), expected)


@pytest.mark.parametrize("spec", REGISTER_TABLES, ids=lambda spec: spec.name)
def test_clean_is_idempotent_and_invariant_to_order_duplicates_and_column_pruning(
    spark, spec
):
    rows = make_edge_case_tables(seed=2, accidents=60)[spec.name]
    cleaned_df = clean(make_df(spark, spec.columns, rows), spec)
    assert_same_rows(
        clean(make_df(spark, spec.columns, rows[::-1] * 2).repartition(5), spec),
        cleaned_df,
    )
    assert_same_rows(clean(cleaned_df, spec), cleaned_df)
    for columns in ([], spec.value_columns[:1], spec.value_columns[4:6]):
        assert_same_rows(
            clean(make_df(spark, spec.columns, rows), spec, columns),
            cleaned_df.select(*spec.key, *columns),
        )
