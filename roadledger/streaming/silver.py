"""Streaming ingestion of CSV files into Silver tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadledger.jobs.incremental import changing
from roadledger.operators.cleaning import TableSpec, clean
from roadledger.operators.dedupe import nulls_last_sort_key
from roadledger.operators.joins import join_null_safe
from roadledger.sources.commits import TableFolder
from roadledger.sources.delimited import (
    STRICT,
    Dialect,
    stream_file_paths,
    collect_escaped_paths,
    scan_delimited,
)
from roadledger.sources.merge import KeyedTable
from roadledger.sources.provenance import Provenance
from roadledger.sources.workspace import staged
from roadledger.streaming.run import StreamRun
from roadledger.tables import ACCIDENTS


def stream_csv_to_silver(
    spark: SparkSession,
    csv_path: str,
    silver_dir: str,
    run: StreamRun,
    spec: TableSpec = ACCIDENTS,
    dialect: Dialect = STRICT,
    files_per_batch: int | None = None,
    gold_dir: str | None = None,
) -> StreamingQuery:
    """Incrementally update a Silver table to match a full load of all files received at `csv_path`.

    The table itself is the deduplication state: an incoming row is upserted if its key is new or it sorts before
    the existing row. Keeping the minimum is order-independent and idempotent, so replays are safe.
    Any Gold tables already built in `gold_dir` are updated with each batch.
    """
    table = TableFolder(spark, silver_dir).table(spec)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if paths := collect_escaped_paths(batch):
            with staged(
                spark, clean(scan_delimited(spark, paths, spec.columns, dialect), spec)
            ) as incoming:
                with changing(spark, incoming, silver_dir, gold_dir):
                    upsert_preferred_rows(table, incoming, spec)

    return run.for_each_batch(
        stream_file_paths(spark, csv_path, files_per_batch), process_batch
    )


def upsert_preferred_rows(
    table: KeyedTable, incoming: DataFrame, spec: TableSpec
) -> None:
    """Upsert the cleaned rows that have a new key or sort before the existing row."""
    Provenance(table).overwrite(
        find_upserts(incoming, table.matching(incoming), spec.key, spec.value_columns)
    )


def find_upserts(
    incoming: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    sort_columns: Sequence[str],
) -> DataFrame:
    """Return incoming rows that have a new key or sort before the existing row, with its values in `displaced`.

    Both inputs must have one row per key.
    """
    joined = join_null_safe(
        incoming,
        existing.select(*key, F.struct(*sort_columns).alias("displaced")),
        key,
        "left",
    )
    old_values = F.col("displaced")
    sorts_first = nulls_last_sort_key(
        [F.col(name) for name in sort_columns]
    ) < nulls_last_sort_key([old_values[name] for name in sort_columns])
    return joined.filter(old_values.isNull() | sorts_first)
