from datetime import datetime

import pyarrow.parquet as pq
import pytest

from roadledger import Register
from roadledger.cli import main
from roadledger.tables import ACCIDENTS, REGISTER_TABLES, REVISIONS
from tests.building import (
    make_arrow_table,
    make_example_tables,
    write_csv,
    write_tables,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def folders(spark, tmp_path):
    for spec in REGISTER_TABLES:
        write_csv(
            tmp_path / "raw" / f"{spec.name}-2024.csv",
            spec,
            make_example_tables()[spec.name],
        )
    return [f"{tmp_path}/{layer}" for layer in ("raw", "silver", "gold")]


def read_stdout_lines(capsys):
    return [line.replace(" ", "") for line in capsys.readouterr().out.splitlines()]


def test_run_prints_row_counts_and_report_previews(folders, capsys):
    main(["--rows", "2", "run", *folders])
    stdout_lines = read_stdout_lines(capsys)
    assert {"|caract|11|6|5|", "|75|2|2|1|100.0|", "|4|3|"} <= set(
        stdout_lines
    ) and "|01|1|2|3|200.0|" not in stdout_lines


def test_silver_merge_revise_gold_and_quarantine_commands(
    spark, folders, tmp_path, capsys
):
    raw_dir, silver_dir, gold_dir = folders
    delivery_path = write_csv(
        tmp_path / "late.csv",
        ACCIDENTS,
        [{"num_acc": "A7", "jour": " 2", "mois": 3, "atm": 1}],
    )
    delete_revision = {
        "revision_id": 1,
        "revised_at": datetime(2025, 1, 1),
        "op": "D",
        "num_acc": "A1",
        "id_usager": "U2",
    }
    pq.write_table(
        make_arrow_table(REVISIONS.columns, [delete_revision]),
        tmp_path / "revisions.parquet",
    )
    main(["silver", raw_dir, silver_dir])
    main(["merge", delivery_path, silver_dir, "--lenient"])
    main(["revise", f"{tmp_path}/revisions.parquet", silver_dir])
    main(["gold", silver_dir, gold_dir])
    main(["quarantine", raw_dir, f"{tmp_path}/quarantine"])
    assert {"|inserted|1|", "|gravite_meteo|3|7|", "|usagers|bad_severity|2|"} <= set(
        read_stdout_lines(capsys)
    )
    assert_same_rows(
        spark.read.parquet(f"{gold_dir}/gravite_meteo").filter("atm = 1"),
        [(1, 3, 2.67, 2)],
    )


def test_deliver_withdraw_catalog_status_reconcile_and_fetch_commands(
    spark, folders, tmp_path, capsys
):
    _, silver_dir, gold_dir = folders
    late_tables = {
        "caract": [{"num_acc": "A7", "jour": 2, "mois": 3, "atm": 9}],
        "usagers": [{"num_acc": "A7", "grav": 2}],
    }
    for spec in REGISTER_TABLES:
        write_csv(
            tmp_path / "late" / f"{spec.name}-7.csv",
            spec,
            late_tables.get(spec.name, []),
        )
    main(["run", *folders, "--buckets", "2"])
    main(["deliver", f"{tmp_path}/late", silver_dir, gold_dir])
    main(["withdraw", silver_dir, gold_dir, "usagers-7.csv"])
    main(["catalog", silver_dir, "--gold", gold_dir])
    main(["status", silver_dir, gold_dir])
    main(["reconcile", silver_dir, gold_dir])
    main(["fetch", silver_dir, "A7", "unknown"])
    assert set(read_stdout_lines(capsys)) >= {
        "|gravite_meteo|4|9|",
        "|usagers|removed|1|",
        "|caract|num_acc|1|string|false|7|0|NULL|",
        "Goldisuptodate",
        "0figurescorrected",
        '|A7|caract|NULL|9|{"num_acc":"A7","jour":2,"mois":3,"atm":9}|',
        "|unknown|NULL|NULL|NULL|NULL|",
    }
    # The withdrawal keeps the accident and the one person already stored under its ID before the delivery.
    assert_same_rows(
        spark.read.parquet(f"{gold_dir}/gravite_meteo").filter("atm = 9"),
        [(9, 1, 2.0, 1)],
    )


def test_look_reports_rejected_rows_and_unparseable_values(folders, tmp_path, capsys):
    write_csv(
        tmp_path / "raw" / "caract-2025.csv",
        ACCIDENTS,
        [{"lat": "48,85"}, {"lat": "north"}, {"lat": 48.85}],
    )
    main(["look", folders[0]])
    assert {"|caract|14|4|3|1|6|8|", "|caract|lat|3|2|1|"} <= set(
        read_stdout_lines(capsys)
    )


def test_stream_processes_available_files_and_terminates(spark, folders, tmp_path):
    raw_dir, silver_dir, _ = folders
    main(["stream", f"{raw_dir}/caract*", silver_dir, f"{tmp_path}/progress"])
    assert Register.from_silver(spark, silver_dir).accidents().count() == 6


def test_named_query_runs_on_raw_and_silver_tables(spark, folders, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", **make_example_tables())
    main(["query", data_dir, "headline_counts", "--output", f"{tmp_path}/result"])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), [(4, 3)])
    main(["silver", *folders[:2]])
    main(["query", folders[1], "headline_counts"])
    assert "|4|3|" in read_stdout_lines(capsys)
    with pytest.raises(SystemExit):
        main(["query", data_dir, "preview"])
