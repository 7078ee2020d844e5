"""Tests for readers and writers. File contents are synthetic, and many lines are deliberately malformed."""

import gzip
from codecs import BOM_UTF8
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from roadledger import Register
from roadledger.operators.frames import create_literal_df, reuse
from roadledger.session import SHARED_FOLDER_SETTING
from roadledger.sources import workspace
from roadledger.sources.delimited import (
    LENIENT,
    Dialect,
    scan_delimited,
    stream_delimited,
)
from roadledger.sources.parquet import scan_table, store_table, write_table
from roadledger.tables import ACCIDENTS, PEOPLE
from tests.building import make_edge_case_tables, make_df, write_csv
from tests.comparing import assert_same_rows, sum_plan_metric

COLUMNS = {"k": "string", "i": "int", "f": "float"}

MALFORMED_CASES = {
    '"a";" -1";"48,5"': ("a", None, None),
    "b; -1;48.5": ("b", None, 48.5),
    "c;N/A;": ("c", None, None),
    "d;07": ("d", 7, None),
    "e;8;1.5;extra": ("e", 8, 1.5),
    '"";9;2': (None, 9, 2.0),
    '" f;\xa0é ";2.0;NaN': (" f;\xa0é ", None, None),
    "#g;99999999999;-.5": ("#g", None, -0.5),
    "key;number;ratio": ("key", None, None),
    ";;": (None, None, None),
    "h;1;1" + ";" * 70_000: ("h", 1, 1.0),
    '"i;""' + "x" * 9_000 + '";2' + ';"3"' * 70_000: ('i;"' + "x" * 9_000, 2, 3.0),
    '"rue ""A;B"" sud";3;4': ('rue "A;B" sud', 3, 4.0),
    "j;٣;1e999": ("j", None, None),
}


def csv_file(directory, lines, encoding="utf-8", end="\n"):
    path = directory / "lines.csv"
    path.write_bytes(end.join(lines).encode(encoding))
    return str(path)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_malformed_lines_preserve_valid_fields(spark, tmp_path, end):
    path = csv_file(tmp_path, ["key;number;ratio", "", *MALFORMED_CASES, "  "], end=end)
    assert_same_rows(scan_delimited(spark, path, COLUMNS), MALFORMED_CASES.values())
    assert_same_rows(
        scan_delimited(spark, path, COLUMNS).select("i"),
        [row[1:2] for row in MALFORMED_CASES.values()],
    )


@pytest.mark.parametrize("first_line", ["", "  ", "a;1;1"])
def test_only_first_line_is_skipped_as_header_in_split_file(
    spark, tmp_path, settings, first_line
):
    settings({"spark.sql.files.maxPartitionBytes": 300})
    path = csv_file(
        tmp_path,
        [first_line, "", *(f"é;{n};1\n" for n in range(100)), "a;1;1"],
        encoding="iso-8859-1",
    )
    expected = [("é", n, 1.0) for n in range(100)] + [("a", 1, 1.0)]
    assert_same_rows(
        scan_delimited(spark, path, COLUMNS, Dialect(encoding="iso-8859-1")), expected
    )


def test_only_files_with_possibly_blank_first_line_are_read_twice(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.enabled": False})
    regular_files = {f"{n}.csv": b"header\na;1\n" for n in range(10)}
    regular_files |= {
        "marked.csv": BOM_UTF8 + b"header\na;1\n",
        "packed.csv.gz": gzip.compress(b"header\na;1\n"),
    }
    ambiguous_files = {
        "[1] 5%.csv": b"\r\na;1\n",
        "b.csv": BOM_UTF8 + b"\na;1",
        "c.csv.gz": gzip.compress(b" \na;1\n"),
    }
    ambiguous_files["d.csv"] = b" padded header\na;1\n"
    for files, n_files, expected_reads in (
        (regular_files, 12, 12),
        (ambiguous_files, 16, 20),
    ):
        for name, content in files.items():
            (tmp_path / name).write_bytes(content)
        df = scan_delimited(spark, str(tmp_path), COLUMNS)
        assert sum_plan_metric(df, "numFiles") == expected_reads
        assert_same_rows(df, [("a", 1, None)] * n_files)


def test_streaming_read_matches_batch_read(spark, tmp_path):
    csv_file(tmp_path, ["", *MALFORMED_CASES, " "], end="\r\n")
    writer = (
        stream_delimited(spark, str(tmp_path), COLUMNS)
        .writeStream.format("memory")
        .queryName("streamed")
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert_same_rows(spark.table("streamed"), MALFORMED_CASES.values())


def test_write_rejects_overwriting_its_own_input(spark, tmp_path):
    stored_df = store_table(spark.range(3), f"{tmp_path}/a table")
    with pytest.raises(ValueError, match="holds the input"):
        write_table(stored_df.filter("id > 0"), f"file:{tmp_path}/./a table/")
    assert store_table(stored_df, f"{tmp_path}/a tab").count() == 3


def test_lenient_dialect_parses_padded_numbers_and_decimal_commas(spark, tmp_path):
    path = csv_file(
        tmp_path, ["header", '" a";" -1";"48,5 "', "b;2.0;1,2,3", "c;1 2;,5"]
    )
    expected = [(" a", -1, 48.5), ("b", None, None), ("c", None, 0.5)]
    assert_same_rows(scan_delimited(spark, path, COLUMNS, LENIENT), expected)


def test_reads_custom_delimiter_and_encoding(spark, tmp_path):
    path = csv_file(tmp_path, ["k,i,f", "é;è,1,2"], encoding="iso-8859-1")
    assert_same_rows(
        scan_delimited(spark, path, COLUMNS, Dialect(",", "iso-8859-1")),
        [("é;è", 1, 2.0)],
    )


def test_csv_round_trip_preserves_rows_across_file_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": 2_000})
    people = make_edge_case_tables(seed=3, accidents=40)["usagers"]
    rows = [
        {name: value for name, value in person.items() if value != ""}
        for person in people
    ]
    write_csv(tmp_path / "usagers-2023.csv", PEOPLE, rows[:100])
    write_csv(tmp_path / "usagers" / "2024" / "late.csv", PEOPLE, rows[100:])
    assert_same_rows(
        Register.from_csv(spark, str(tmp_path)).source(PEOPLE),
        make_df(spark, PEOPLE.columns, rows),
    )


def test_table_without_files_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Register.from_csv(spark, str(tmp_path)).source(ACCIDENTS)


def test_write_removes_stale_partitions_despite_dynamic_overwrite_mode(
    spark, tmp_path, settings
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    write_table(
        make_df(spark, COLUMNS, [("a", 13, 1.0), ("b", None, 1.0)]), str(tmp_path), "i"
    )
    stored_df = store_table(
        make_df(spark, COLUMNS, [("c", 1, 2.0)]), str(tmp_path), "i"
    )
    assert_same_rows(stored_df, [("c", 1, 2.0)])
    assert [path.name for path in tmp_path.iterdir()] == ["i=1"]
    assert scan_table(spark, str(tmp_path)).columns == ["k", "f", "i"]


def test_success_marker_is_written_only_on_request(spark, tmp_path):
    write_table(spark.range(1), f"{tmp_path}/plain")
    write_table(spark.range(1), f"{tmp_path}/marked", success_marker=True)
    assert [path.parent.name for path in tmp_path.rglob("_SUCCESS")] == ["marked"]


def test_empty_partitioned_table_can_be_read_back(spark, tmp_path):
    stored_df = store_table(make_df(spark, COLUMNS, []), str(tmp_path), "i")
    assert stored_df.dtypes == list(COLUMNS.items()) and stored_df.count() == 0


def test_intermediate_tables_are_written_to_shared_dir(spark):
    shared_dir = Path(workspace.get_shared_dir(spark).removeprefix("file:"))
    materialized_df = workspace.materialize(spark.range(3))
    with workspace.staged(spark, spark.range(3)) as staged_df:
        files = [
            Path(df.inputFiles()[0].removeprefix("file://"))
            for df in (materialized_df, staged_df)
        ]
        assert all(shared_dir in file.parents and file.exists() for file in files)
    assert [file.exists() for file in files] == [True, False]


def test_shared_dir_setting_is_required_unless_session_is_local():
    def make_fake_session(master, shared_dir=None):
        dirs = []
        sc = SimpleNamespace(
            master=master,
            setCheckpointDir=dirs.append,
            getCheckpointDir=lambda: next(iter(dirs), None),
        )
        return SimpleNamespace(
            sparkContext=sc, conf={SHARED_FOLDER_SETTING: shared_dir}
        )

    assert (
        workspace.get_shared_dir(make_fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert Path(workspace.get_shared_dir(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        workspace.get_shared_dir(make_fake_session("yarn"))


def test_reuse_unpersists_dataframe_after_error(spark):
    df = spark.range(7)
    with pytest.raises(ZeroDivisionError), reuse(df) as cached_df:
        assert cached_df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


def test_literal_df_preserves_schema_even_when_empty(spark):
    assert_same_rows(
        create_literal_df(spark, [("a", 1, None)], COLUMNS), [("a", 1, None)]
    )
    empty_df = create_literal_df(spark, [], COLUMNS)
    assert empty_df.dtypes == list(COLUMNS.items()) and empty_df.count() == 0
