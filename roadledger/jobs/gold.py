"""Build, write and read the Gold layer of sorted, aggregated report tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.functions.numbers import total
from roadledger.operators.frames import reuse, run_concurrently, union_all
from roadledger.plans import reports
from roadledger.register import Register
from roadledger.sources import files
from roadledger.sources.commits import TableFolder
from roadledger.sources.parquet import scan_table, store_table, write_table
from roadledger.sources.sizing import with_bounded_plans
from roadledger.tables import REGISTER_TABLES

_BALANCE = "_balance/tally"
_VERSION = "_silver-version-"


@dataclass(frozen=True)
class GoldTable:
    """A Gold report definition. Rows are sorted by the main `measure` descending if `largest_first`, then by `key`."""

    name: str
    report: Callable[[reports.Source], DataFrame]
    key: tuple[str, ...]
    measure: str
    largest_first: bool = True

    def in_order(self, report_df: DataFrame) -> DataFrame:
        """Sort in a single partition to avoid range sampling. A report has only one row per code or code pair."""
        return report_df.repartition(1).sortWithinPartitions(
            *([F.desc(self.measure)] * self.largest_first), *self.key
        )

    def store(self, report_df: DataFrame, gold_dir: str) -> DataFrame:
        """Overwrite the table with the sorted report and return the written table."""
        return store_table(self.in_order(report_df), f"{gold_dir}/{self.name}")

    def publish(self, source: reports.Source, gold_dir: str) -> DataFrame:
        """Compute the report and write it to Gold."""
        return self.store(self.report(source), gold_dir)


WEATHER = GoldTable(
    name="gravite_meteo",
    report=reports.severity_by_weather,
    key=("atm",),
    measure="nb_victimes",
    largest_first=False,
)
ROAD_AND_LIGHT = GoldTable(
    name="accidents_mortels",
    report=reports.deaths_by_road_and_light,
    key=("catr", "lum"),
    measure="nb_tues",
)
DEPARTMENT_RANKS = GoldTable(
    name="classement_departements",
    report=reports.department_ranking,
    key=("dep",),
    measure="nb_accidents",
)
DEPARTMENT_ROADS = GoldTable(
    name="accidents_dep_route",
    report=reports.accidents_by_department_and_road,
    key=("dep", "catr"),
    measure="nb",
)
DEPARTMENT_MONTHS = GoldTable(
    name="victimes_dep_mois",
    report=reports.casualties_by_department_and_month,
    key=("dep", "mois"),
    measure="nb_victimes",
)
GOLD_TABLES = (
    WEATHER,
    ROAD_AND_LIGHT,
    DEPARTMENT_RANKS,
    DEPARTMENT_ROADS,
    DEPARTMENT_MONTHS,
)


@with_bounded_plans
def build_gold(
    spark: SparkSession, silver: Register, gold_dir: str
) -> dict[GoldTable, DataFrame]:
    """Overwrite all Gold tables and return the written tables.

    Silver is scanned and joined once. The reports share a cached base aggregate, whose size
    depends on the cardinality of the coded columns rather than on the number of accidents.
    """
    if silver.silver_dir is None:
        return publish_gold_tables(reports.tally(silver), gold_dir)
    # Reopen Silver after reading its version so that the recorded version is never newer than the data.
    version = get_silver_version(spark, silver.silver_dir)
    return publish_gold_tables(
        reports.tally(Register.from_silver(spark, silver.silver_dir)), gold_dir, version
    )


def publish_gold_tables(
    aggregate_df: DataFrame,
    gold_dir: str,
    version: str | None = None,
    tables: Sequence[GoldTable] = GOLD_TABLES,
) -> dict[GoldTable, DataFrame]:
    """Overwrite the Gold tables with reports computed from one base aggregate, and return the written tables.

    The aggregate is also saved as a snapshot. The marker for its Silver `version` is written last, so its
    presence guarantees that the snapshot and the tables published with it are complete.
    """
    spark = aggregate_df.sparkSession
    snapshot_path = f"{gold_dir}/{_BALANCE}"

    def write_output(table: GoldTable | None) -> DataFrame | None:
        return (
            table.publish(aggregate_df, gold_dir)
            if table
            else write_table(aggregate_df.repartition(1), snapshot_path)
        )

    with nullcontext() if aggregate_df.is_cached else reuse(aggregate_df):
        _, *published_dfs = run_concurrently(spark, write_output, [None, *tables])
    if version:
        files.touch(spark, f"{snapshot_path}/{_VERSION}{version}")
    return dict(zip(tables, published_dfs))


def read_gold(spark: SparkSession, gold_dir: str) -> dict[GoldTable, DataFrame]:
    return {
        table: scan_table(spark, f"{gold_dir}/{table.name}") for table in GOLD_TABLES
    }


def get_silver_version(spark: SparkSession, silver_dir: str) -> str:
    return TableFolder(spark, silver_dir).version(REGISTER_TABLES)


def is_built(spark: SparkSession, gold_dir: str) -> bool:
    """Check whether a full Gold publish was ever started in `gold_dir`, even if it did not finish."""
    return files.exists(spark, f"{gold_dir}/{_BALANCE.partition('/')[0]}")


def read_aggregate_snapshot(
    spark: SparkSession, gold_dir: str, version: str
) -> DataFrame | None:
    """Return the aggregate snapshot if Gold was last published from this Silver version, otherwise None."""
    if not files.exists(spark, f"{gold_dir}/{_BALANCE}/{_VERSION}{version}"):
        return None
    return scan_table(spark, f"{gold_dir}/{_BALANCE}")


def unpivot_report(
    report_name: str, report_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Unpivot a report to one row per metric: `report`, `key_1`, `key_2`, `measure` and `value`."""
    first_key, second_key = [*map(F.col, key_cols), F.lit(None), F.lit(None)][:2]
    measure_cols = [name for name in report_df.columns if name not in key_cols]
    wide_df = report_df.select(
        F.lit(report_name).alias("report"),
        first_key.cast("string").alias("key_1"),
        second_key.cast("string").alias("key_2"),
        *(F.col(name).cast("double") for name in measure_cols),
    )
    return wide_df.unpivot(
        ["report", "key_1", "key_2"], measure_cols, "measure", "value"
    )


def read_gold_metrics(spark: SparkSession, gold_dir: str) -> DataFrame:
    """Read all Gold metrics in long format, with the source table name in `gold_table`."""
    metrics_df = union_all(
        unpivot_report(table.name, df, table.key)
        for table, df in read_gold(spark, gold_dir).items()
    )
    return metrics_df.withColumnRenamed("report", "gold_table")


def compute_control_totals(gold_dfs: Mapping[GoldTable, DataFrame]) -> DataFrame:
    """Return each Gold table's row count and the sum of its main measure, for reconciling a run."""
    return union_all(
        df.agg(
            F.lit(table.name).alias("gold_table"),
            F.count("*").alias("n_rows"),
            total(table.measure).alias("total"),
        )
        for table, df in gold_dfs.items()
    )
