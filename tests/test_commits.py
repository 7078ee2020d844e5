"""Readers get a consistent snapshot or an error wherever a load or a change to all four Silver tables fails."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from roadledger import Register
from roadledger.cli import main
from roadledger.jobs import gold
from roadledger.jobs.silver import build_silver, compute_load_metrics
from roadledger.sources.commits import TableFolder
from roadledger.sources.parquet import write_table
from roadledger.tables import ACCIDENTS, PEOPLE, REGISTER_TABLES
from tests.building import make_register, make_rows, make_example_tables
from tests.comparing import assert_same_rows

SECOND_LOAD = {
    "caract": make_rows("num_acc jour mois", ("B1", 1, 5)),
    "usagers": make_rows("num_acc id_usager grav", ("B1", "p", 2), ("B2", "p", 2)),
}
SECOND_LOAD_METRICS = [
    ("caract", 1, 0, 1),
    ("lieux", 0, 0, 1),
    ("vehicules", 0, 0, 1),
    ("usagers", 2, 1, 1),
]
EXPECTED_FOLDER_ENTRIES = {
    "_commits",
    *(name for spec in REGISTER_TABLES for name in (spec.name, f"_{spec.name}.state")),
}


def collect_load_metrics(spark, folder):
    return compute_load_metrics(Register.from_silver(spark, str(folder))).collect()


def run_load_failing_on_last_table(spark, folder):
    def inject_failure(spec, df):
        return (
            df.withColumn("actp", F.raise_error("failed on purpose").cast("string"))
            if spec is PEOPLE
            else df
        )

    with pytest.raises(Exception, match="failed on purpose"):
        build_silver(
            spark,
            make_register(spark, **SECOND_LOAD).narrowed(inject_failure),
            str(folder),
        )


def test_readers_and_reports_use_previous_load_after_failure(spark, tmp_path):
    silver = tmp_path / "silver"
    run_load_failing_on_last_table(spark, silver)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        collect_load_metrics(spark, silver)

    build_silver(spark, make_register(spark, **make_example_tables()), str(silver))
    first_metrics = collect_load_metrics(spark, silver)
    first_register = Register.from_silver(spark, str(silver))
    run_load_failing_on_last_table(spark, silver)
    assert_same_rows(collect_load_metrics(spark, silver), first_metrics)
    gold_tables = gold.build_gold(spark, first_register, f"{tmp_path}/gold")
    assert (
        gold_tables[gold.WEATHER].agg(F.sum("nb_tues")).first()[0]
        == first_metrics[0].nb_tues
        == 4
    )

    # Simulate staging files left by a load that was killed before cleanup.
    write_table(spark.range(3), f"{silver}/lieux.loading")
    build_silver(spark, make_register(spark, **SECOND_LOAD), str(silver))
    assert_same_rows(collect_load_metrics(spark, silver), SECOND_LOAD_METRICS)
    assert {path.name for path in silver.iterdir()} == EXPECTED_FOLDER_ENTRIES
    with pytest.raises(RuntimeError, match="loaded again"):
        first_register.people()


def test_interrupted_change_is_resolved_by_retry_full_load_or_accept(spark, tmp_path):
    def interrupt_change(name, scope=None):
        with pytest.raises(InterruptedError), folder.changing_together(name, scope):
            raise InterruptedError

    folder = TableFolder(spark, str(tmp_path))
    raw = make_register(spark, **SECOND_LOAD)
    tables = {spec: raw.table(spec) for spec in (ACCIDENTS, PEOPLE)}
    folder.load(tables)
    for name in ("reissue-2023", "reissue-2024", "reissue-2024"):
        interrupt_change(name)
    with folder.changing_together("reissue-2024"):
        assert folder.unfinished_changes() == ["reissue-2023", "reissue-2024"]
    folder.load({PEOPLE: tables[PEOPLE]})
    assert folder.unfinished_changes() == ["reissue-2023"]
    folder.load(tables)
    assert folder.unfinished_changes() == []

    interrupt_change("delivery", spark.range(3))
    for keys_df, expected_unfinished in (
        (spark.range(1, 9), ["delivery"]),
        (spark.range(9), []),
    ):
        with folder.changing_together("delivery", keys_df):
            pass
        assert folder.unfinished_changes() == expected_unfinished

    interrupt_change("reissue-2023")
    main(["accept", str(tmp_path)])
    assert Register.from_silver(spark, str(tmp_path)).people().count() == 2
