"""Load the Silver layer by cleaning the raw tables and writing them as Parquet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadledger.functions.numbers import total
from roadledger.operators.cleaning import TableSpec, add_derived_columns
from roadledger.operators.frames import (
    MAX_CONCURRENT_JOBS,
    estimated_bytes,
    create_literal_df,
    run_concurrently,
    union_all,
)
from roadledger.plans.reports import headline_counts
from roadledger.register import Register
from roadledger.sources.commits import TableFolder
from roadledger.sources.files import qualify_path
from roadledger.tables import PEOPLE, REGISTER_TABLES

_COUNT_COLUMNS = {
    "table_name": "string",
    "raw_rows": "bigint",
    "clean_rows": "bigint",
    "dropped_rows": "bigint",
}

# Each task joins one bucket of all four tables in memory. The target size is about a million person rows in Parquet.
_BUCKET_BYTES = 8 * 1024 * 1024
_FEWEST_BUCKETS = 4
_MOST_BUCKETS = 100_000


def build_silver(
    spark: SparkSession,
    raw: Register,
    silver_dir: str,
    buckets: int | None = None,
    at_once: int = MAX_CONCURRENT_JOBS,
    audit: Callable[[Register], None] | None = None,
) -> DataFrame:
    """Atomically overwrite the four Silver tables and return their row counts before and after cleaning.

    If the load fails, readers still see the last complete load. Tables are cleaned independently, `at_once`
    at a time, so orphan rows are kept. Each input is read only once, with counts observed during the load.

    By default, files are range-partitioned by accident ID, which suits merge-heavy workloads. With
    `buckets`, all tables are first split into that many buckets by accident ID, which suits read-heavy
    workloads: joins need no shuffle, but new accidents touch every bucket.

    The `audit` callback receives the cleaned tables before they are committed and can raise to abort the load.
    """
    observations = {spec: Observation() for spec in REGISTER_TABLES}

    def read_valid_rows(spec: TableSpec) -> DataFrame:
        # There is no shuffle between the observation and the write, so Spark counts each task once even on retry.
        return _get_valid_rows(
            raw.source(spec).observe(observations[spec], F.count("*").alias("raw")),
            spec,
        )

    audit_tables = (
        (lambda staged_tables: audit(Register.as_cleaned(staged_tables)))
        if audit
        else None
    )
    folder = TableFolder(spark, silver_dir)
    valid_dfs = run_concurrently(spark, read_valid_rows, REGISTER_TABLES)
    folder.load(dict(zip(REGISTER_TABLES, valid_dfs)), buckets, at_once, audit_tables)
    clean_counts = run_concurrently(
        spark, lambda spec: folder.table(spec).rows().count(), REGISTER_TABLES
    )
    row_counts = (
        (spec.name, observations[spec].get.get("raw", 0), n_clean)
        for spec, n_clean in zip(REGISTER_TABLES, clean_counts)
    )
    return create_literal_df(
        spark,
        [
            (name, n_raw, n_clean, n_raw - n_clean)
            for name, n_raw, n_clean in row_counts
        ],
        _COUNT_COLUMNS,
    )


def estimate_bucket_count(raw: Register) -> int:
    """Estimate a bucket count from the file size of the people table, which is the largest."""
    return min(
        max(estimated_bytes(raw.source(PEOPLE)) // _BUCKET_BYTES, _FEWEST_BUCKETS),
        _MOST_BUCKETS,
    )


def write_silver_table(raw: Register, spec: TableSpec, silver_dir: str) -> DataFrame:
    """Overwrite one Silver table and read it back. The write is skipped if `raw` already reads from `silver_dir`."""
    valid_df = (
        raw.table(spec) if raw.cleaned else _get_valid_rows(raw.source(spec), spec)
    )
    spark = valid_df.sparkSession
    if raw.silver_dir is None or qualify_path(spark, raw.silver_dir) != qualify_path(
        spark, silver_dir
    ):
        TableFolder(spark, silver_dir).load({spec: valid_df})
    return Register.from_silver(spark, silver_dir).source(spec)


def compute_load_metrics(silver: Register) -> DataFrame:
    """Return `n_rows` and `n_orphans` (rows with no matching accident) per table, plus total deaths as `nb_tues`.

    These metrics help detect tables that are incomplete or come from different loads.
    """
    accident_ids_df = silver.accidents().withColumn("known", F.lit(True))
    total_deaths = headline_counts(silver).select("nb_tues").scalar()

    def compute_table_metrics(spec: TableSpec) -> DataFrame:
        per_accident_df = (
            silver.table(spec, [])
            .groupBy("num_acc")
            .count()
            .join(accident_ids_df, "num_acc", "left")
        )
        orphan_count = F.when(F.isnull("known"), F.col("count"))
        return per_accident_df.agg(
            F.lit(spec.name).alias("table_name"),
            total("count").alias("n_rows"),
            total(orphan_count).alias("n_orphans"),
        )

    return union_all(map(compute_table_metrics, REGISTER_TABLES)).withColumn(
        "nb_tues", total_deaths
    )


def count_rows_by_partition(silver: Register) -> DataFrame:
    """Count the rows in each non-empty Silver partition. `partition_value` is null for unpartitioned tables."""

    def count_partition_rows(spec: TableSpec) -> DataFrame:
        partition_col = (
            F.col(spec.partition_by) if spec.partition_by else F.lit(None).cast("int")
        )
        grouped = silver.source(spec).groupBy(
            F.lit(spec.name).alias("table_name"), partition_col.alias("partition_value")
        )
        return grouped.agg(F.count("*").alias("n_rows"))

    return union_all(map(count_partition_rows, REGISTER_TABLES))


def _get_valid_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Filter to valid rows and add derived columns. Rows are not yet deduplicated by key."""
    return add_derived_columns(raw.filter(spec.is_valid()).select(*spec.columns), spec)
