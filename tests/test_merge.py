import random
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roadledger import queries
from roadledger.jobs.silver import write_silver_table
from roadledger.operators import preceding
from roadledger.sources import files, merge, ranges
from roadledger.sources.merge import DELETED_COLUMN, KeyedTable
from roadledger.sources.parquet import write_table
from roadledger.tables import REGISTER_TABLES
from tests.building import make_df
from tests.comparing import assert_same_rows, get_parquet_mtimes

COLUMNS = {"k": "string", "part": "int", "v": "int"}
TARGET_ROWS = [
    ("stays", 1, 0),
    ("edited", 1, 0),
    (None, 1, 0),
    ("moves", 2, 0),
    ("goes", 3, 0),
    ("far", 4, 0),
]
CHANGE_ROWS = [
    ("edited", 1, 1, False),
    (None, 1, 1, False),
    ("moves", 5, 1, False),
    ("goes", None, None, True),
    ("never stored", None, None, True),
    ("new", 4, 1, False),
]
EXPECTED_MERGED_ROWS = [
    ("stays", 1, 0),
    ("edited", 1, 1),
    (None, 1, 1),
    ("moves", 5, 1),
    ("far", 4, 0),
    ("new", 4, 1),
]


class SimulatedFailure(Exception):
    pass


def stop(*_, **__):
    raise SimulatedFailure


@pytest.fixture
def table(spark, tmp_path):
    target = KeyedTable(spark, f"{tmp_path}/table", COLUMNS, ["k"], "part")
    target.merge(make_df(spark, COLUMNS, TARGET_ROWS))
    return target


@pytest.fixture
def changes(spark):
    return make_df(spark, {**COLUMNS, DELETED_COLUMN: "boolean"}, CHANGE_ROWS)


def test_merge_inserts_updates_moves_and_deletes_rows(spark, table, changes):
    unchanged_files = set(Path(table.path, "part=4").rglob("*.parquet"))
    for _ in range(2):
        table.merge(changes)
        assert_same_rows(
            spark.read.parquet(table.path).select(*COLUMNS), EXPECTED_MERGED_ROWS
        )
        assert unchanged_files <= set(Path(table.path, "part=4").rglob("*.parquet"))
        unchanged_files = set()
    assert all(path.name.startswith("part=") for path in Path(table.path).iterdir())


@pytest.mark.parametrize(
    ("module", "step"),
    [(merge, "table_writer"), (files, "update")],
    ids=["journal", "table"],
)
def test_interrupted_merge_gives_same_result_on_retry(
    table, changes, monkeypatch, module, step
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(module, step, stop)
        table.merge(changes)
    table.merge(changes)
    assert_same_rows(table.current(), EXPECTED_MERGED_ROWS)


def test_partially_applied_merge_is_recovered_exactly_once(
    spark, table, changes, monkeypatch
):
    def update_two_files_then_fail(spark, versions, update=files.update):
        update(spark, dict(list(versions.items())[:2]))
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(files, "update", update_two_files_then_fail)
        table.merge(changes)
    assert_same_rows(table.current(), EXPECTED_MERGED_ROWS)
    table.merge(make_df(spark, COLUMNS, [("stays", 1, 9)]))
    assert_same_rows(table.current(), [("stays", 1, 9), *EXPECTED_MERGED_ROWS[1:]])


@pytest.mark.parametrize("partition_by", ["part", None])
def test_merge_rewrites_only_affected_file(spark, tmp_path, partition_by):
    table = KeyedTable(
        spark, str(tmp_path), COLUMNS, ["k"], partition_by, rows_per_file=100
    )
    table.replace(
        spark.range(600, numPartitions=6).selectExpr(
            "string(id) AS k", "1 AS part", "0 AS v"
        )
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    table.merge(make_df(spark, COLUMNS, [("7", 1, 0)]))
    assert get_parquet_mtimes(tmp_path) == mtimes_before
    table.merge(make_df(spark, COLUMNS, [("7", 1, 5)]))
    assert len(mtimes_before.items() & get_parquet_mtimes(tmp_path).items()) == 5
    assert_same_rows(table.current(), [(str(n), 1, 5 * (n == 7)) for n in range(600)])


@pytest.mark.parametrize("stopped", [False, True])
def test_compaction_rewrites_small_files_into_disjoint_key_ranges(
    spark, tmp_path, monkeypatch, stopped
):
    table = KeyedTable(spark, str(tmp_path), COLUMNS, ["k"], "part")
    df = spark.range(1000, 1400, numPartitions=20).selectExpr(
        "reverse(id) AS k", "int(id = 1000) AS part", "0 AS v"
    )
    write_table(df, str(tmp_path), "part")
    unchanged_mtimes = get_parquet_mtimes(tmp_path / "part=1")

    def truncate_partition_then_fail(partition_df, path, *_, **__):
        write_table(partition_df.limit(0), path)
        raise SimulatedFailure

    if stopped:
        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            patch.setattr(ranges, "write_table", truncate_partition_then_fail)
            table.compact(rows_per_file=150)
    table.compact(rows_per_file=150)
    compacted_mtimes = get_parquet_mtimes(tmp_path)
    key_ranges = sorted(
        table.current()
        .filter("part = 0")
        .groupBy(F.input_file_name())
        .agg(F.min("k"), F.max("k"))
        .collect()
    )
    assert (
        len(key_ranges) == 3
        and key_ranges[0][2] < key_ranges[1][1] <= key_ranges[1][2] < key_ranges[2][1]
    )
    assert unchanged_mtimes.items() <= compacted_mtimes.items()
    table.compact(rows_per_file=150)
    assert get_parquet_mtimes(tmp_path) == compacted_mtimes
    assert_same_rows(table.current(), df)


@pytest.mark.parametrize(
    ("partition_by", "buckets", "slice_bytes"),
    [("part", None, 0), (None, 3, 2**30)],
    ids=["partitions", "buckets"],
)
def test_random_merges_match_reference_dict_and_keep_key_ranges_disjoint(
    spark,
    tmp_path,
    as_on_a_cluster,
    settings,
    monkeypatch,
    partition_by,
    buckets,
    slice_bytes,
):
    settings({"spark.sql.shuffle.partitions": 3})
    monkeypatch.setattr(preceding, "ONE_SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(merge, "ROWS_PER_CHANGE", 5)
    monkeypatch.setattr(merge, "MOST_PENDING_ROWS", 30)
    rng = random.Random(0)
    path = tmp_path / "a table 100%"
    table = KeyedTable(
        spark, str(path), COLUMNS, ["k"], partition_by, buckets, rows_per_file=30
    )
    expected = {f"{n:04}": (f"{n:04}", n % 3, 0) for n in range(100, 600, 2)}
    table.replace(make_df(spark, COLUMNS, list(expected.values())))
    sparse_keys = [None, *(f"{n:04}" for n in range(50, 700, 57))]
    had_pending_changes = []
    dense_keys = [f"0300-{n}" for n in range(400)]
    for keys in (
        sparse_keys,
        sparse_keys,
        dense_keys + sparse_keys[::2],
        [f"{n:04}" for n in range(90, 620, 19)],
    ):
        changes = [
            (key, rng.randrange(4), rng.randrange(2), rng.random() < 0.3)
            for key in keys
        ]
        table.merge(make_df(spark, {**COLUMNS, DELETED_COLUMN: "boolean"}, changes))
        for *row, deleted in changes:
            expected.pop(row[0], None) if deleted else expected.update({row[0]: row})
        assert_same_rows(table.rows(), expected.values())
        had_pending_changes.append((path / "_pending" / "changes").stat().st_size > 0)
    keys_df = make_df(spark, {"k": "string"}, [(key,) for key in sparse_keys])
    assert_same_rows(
        table.matching(keys_df),
        [expected[key] for key in sparse_keys if key in expected],
    )

    table.fold()
    assert any(had_pending_changes)
    assert_same_rows(spark.read.parquet(str(path)).select(*COLUMNS), expected.values())
    key_ranges = sorted(
        (
            (file[0].rpartition("/")[0], file.low.bucket, file.low.k or ""),
            file.high.k or "",
        )
        for file in table.ranges().filter("n_rows > 0").collect()
    )
    assert all(
        (*low[:2], high) < next_low
        for (low, high), (next_low, _) in pairwise(key_ranges)
    )
    table.compact(rows_per_file=1000)
    assert len(get_parquet_mtimes(path)) == (buckets or 4)
    assert_same_rows(table.rows(), expected.values())


def test_pending_changes_are_flushed_when_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge, "MOST_PENDING_ROWS", 4)
    table = KeyedTable(spark, str(tmp_path), COLUMNS, ["k"], rows_per_file=100)
    table.replace(
        spark.range(100, 400).selectExpr("string(id) AS k", "1 AS part", "0 AS v")
    )
    for start_key, expected_flushed_rows in ((110, 0), (120, 6)):
        table.merge(
            make_df(
                spark, COLUMNS, [(str(n), 1, 1) for n in range(start_key, 400, 100)]
            )
        )
        assert (
            spark.read.parquet(str(tmp_path)).filter("v = 1").count()
            == expected_flushed_rows
        )


def test_externally_added_files_are_discovered(spark, table):
    make_df(spark, COLUMNS, [("foreign", 1, 0)]).write.parquet(
        table.path, mode="append", partitionBy="part"
    )
    update_df = make_df(spark, COLUMNS, [("foreign", 2, 7)])
    assert_same_rows(table.matching(update_df), [("foreign", 1, 0)])
    table.merge(update_df)
    assert_same_rows(table.rows(), [*TARGET_ROWS, ("foreign", 2, 7)])


@pytest.mark.parametrize(
    "name",
    """cleaning_audit column_profile dedupe_locations_by_preference duplicate_conflicts location_choice_bounds
    quarantine_rejected_rows""".split(),
)
def test_raw_data_queries_reject_silver_input(spark, tmp_path, name):
    for spec in REGISTER_TABLES:
        (tmp_path / spec.name).mkdir()
    with pytest.raises(ValueError, match="needs the raw"):
        getattr(queries, name)(spark, str(tmp_path))
