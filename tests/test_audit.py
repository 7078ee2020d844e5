"""Tests for the load audit, which rejects a load before commit if yearly counts drop too much."""

import pytest

from roadledger import Register
from roadledger.cli import main
from roadledger.jobs.audit import (
    LoadRefused,
    load_with_audit,
    compare_loads,
    compute_yearly_metrics,
)
from roadledger.tables import REGISTER_TABLES
from tests.building import make_register, write_csv
from tests.comparing import assert_same_rows, get_parquet_mtimes


def build_yearly_tables(accidents_by_year: dict[int, int]) -> dict[str, list[dict]]:
    """Build tables in which each accident has one location, one vehicle and two people, including one fatality."""
    accidents = [
        (f"{year}-{i}", year)
        for year, count in accidents_by_year.items()
        for i in range(count)
    ]
    return {
        "caract": [
            {"num_acc": accident_id, "an": year, "mois": 1, "jour": 1}
            for accident_id, year in accidents
        ],
        "lieux": [{"num_acc": accident_id} for accident_id, _ in accidents],
        "vehicules": [
            {"num_acc": accident_id, "id_vehicule": "v"} for accident_id, _ in accidents
        ],
        "usagers": [
            {"num_acc": accident_id, "id_usager": str(i), "grav": i}
            for accident_id, _ in accidents
            for i in (1, 2)
        ],
    }


def test_orphan_rows_and_invalid_years_are_counted_under_null_year(spark):
    tables = build_yearly_tables({2024: 2, 24: 1})
    tables["usagers"] += [
        tables["usagers"][0],
        {"num_acc": "unknown", "grav": 2},
        {"grav": 2},
    ]
    expected = {2024: (2, 2, 2, 4, 2), None: (1, 1, 1, 3, 2)}
    measures = ("accidents", "locations", "vehicles", "people", "deaths")
    assert_same_rows(
        compute_yearly_metrics(make_register(spark, **tables)),
        [
            (year, *metric)
            for year, counts in expected.items()
            for metric in zip(measures, counts)
        ],
    )
    assert compare_loads(None, make_register(spark)).collect() == []


def test_flags_drop_only_when_relative_and_absolute_thresholds_are_exceeded(spark):
    stored = make_register(
        spark, **build_yearly_tables({2020: 40, 2021: 40, 2022: 2, 2023: 3})
    )
    incoming = make_register(
        spark, **build_yearly_tables({2020: 30, 2021: 29, 2024: 100})
    )
    comparison_df = compare_loads(stored, incoming, most_loss=0.25, few_rows=2).filter(
        "measure = 'accidents'"
    )
    passing_rows = [(2020, 40, 30, False), (2022, 2, 0, False), (2024, 0, 100, False)]
    assert_same_rows(
        comparison_df.drop("measure"),
        [*passing_rows, (2021, 40, 29, True), (2023, 3, 0, True)],
    )


def test_rejected_load_leaves_files_unchanged_and_next_load_needs_no_cleanup(
    spark, tmp_path, capsys
):
    silver_dir = f"{tmp_path}/silver"
    assert (
        load_with_audit(
            spark, make_register(spark, **build_yearly_tables({2023: 20})), silver_dir
        )
        .filter("n_stored > 0")
        .isEmpty()
    )
    mtimes_before = get_parquet_mtimes(silver_dir)
    with pytest.raises(LoadRefused, match="5 yearly figures") as exc_info:
        load_with_audit(
            spark, make_register(spark, **build_yearly_tables({2024: 50})), silver_dir
        )
    assert {
        row.an for row in exc_info.value.findings.filter("fell_too_far").collect()
    } == {2023}

    two_year_tables = build_yearly_tables({2023: 19, 2024: 50})
    for spec in REGISTER_TABLES:
        write_csv(
            tmp_path / "raw" / f"{spec.name}.csv", spec, two_year_tables[spec.name]
        )
    with pytest.raises(SystemExit, match="refused"):
        main(["reload", f"{tmp_path}/raw", silver_dir, "--sep", ","])
    assert (
        "|2023|deaths|20|0|true|" in capsys.readouterr().out.replace(" ", "")
        and get_parquet_mtimes(silver_dir) == mtimes_before
    )

    main(["reload", f"{tmp_path}/raw", silver_dir])
    assert Register.from_silver(spark, silver_dir).accidents().count() == 69
