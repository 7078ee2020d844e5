"""End-to-end batch refresh: CSV files to Silver to Gold."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadledger.jobs.gold import WEATHER, GoldTable, unpivot_report, build_gold
from roadledger.jobs.silver import build_silver
from roadledger.operators.frames import union_all
from roadledger.plans.reports import headline_counts
from roadledger.register import CSV_PATTERN, Register
from roadledger.sources.delimited import STRICT, Dialect


@dataclass(frozen=True)
class Refresh:
    """The output of a refresh: row counts from the Silver load and the published Gold tables."""

    row_counts: DataFrame
    gold: dict[GoldTable, DataFrame]

    @property
    def headlines(self) -> DataFrame:
        """The two headline metrics, derived from the weather table, which already has the required counts."""
        return headline_counts(self.gold[WEATHER])

    def figures(self) -> DataFrame:
        """Return all six reports in long format: `report`, `key_1`, `key_2`, `measure` and `value`."""
        metric_dfs = [
            unpivot_report(table.report.__name__, df, table.key)
            for table, df in self.gold.items()
        ]
        return union_all(
            [*metric_dfs, unpivot_report(headline_counts.__name__, self.headlines, ())]
        )


def run_csv_to_gold(
    spark: SparkSession,
    raw_dir: str,
    silver_dir: str,
    gold_dir: str,
    pattern: str = CSV_PATTERN,
    dialect: Dialect = STRICT,
    buckets: int | None = None,
) -> Refresh:
    """Load the CSV files in `raw_dir` into Silver and publish the Gold reports, overwriting previous output."""
    row_counts_df = build_silver(
        spark, Register.from_csv(spark, raw_dir, pattern, dialect), silver_dir, buckets
    )
    return Refresh(
        row_counts_df,
        build_gold(spark, Register.from_silver(spark, silver_dir), gold_dir),
    )
