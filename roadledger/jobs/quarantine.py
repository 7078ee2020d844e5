"""Quarantine the rows rejected during cleaning so that their senders can correct them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.operators.cleaning import TableSpec, rejected_rows
from roadledger.operators.frames import run_concurrently, union_all
from roadledger.register import Register
from roadledger.sources.parquet import store_table
from roadledger.tables import REGISTER_TABLES


def quarantine_rejected_rows(
    spark: SparkSession, raw: Register, quarantine_dir: str
) -> DataFrame:
    """Write every rejected row in full, with its rejection reason, to one quarantine table per source table.

    Returns the quarantined row counts by table, accident ID, `child_id` (the vehicle or person ID)
    and reason.
    """

    def write_rejected_rows(spec: TableSpec) -> DataFrame:
        quarantined_df = store_table(
            rejected_rows(raw.raw(spec), spec), f"{quarantine_dir}/{spec.name}"
        )
        return quarantined_df.select(*spec.row_names(), "reason")

    rejected_df = union_all(
        run_concurrently(spark, write_rejected_rows, REGISTER_TABLES)
    )
    return rejected_df.groupBy(*rejected_df.columns).agg(F.count("*").alias("n_rows"))
