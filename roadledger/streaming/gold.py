"""Streaming updates to all Silver and Gold tables as files for the four source tables arrive in any order."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadledger.jobs.gold import build_gold, is_built
from roadledger.jobs.incremental import changing
from roadledger.operators.cleaning import TableSpec, clean
from roadledger.operators.frames import run_concurrently, union_all
from roadledger.register import CSV_PATTERN, Register, csv_glob
from roadledger.sources.commits import TableFolder
from roadledger.sources.delimited import (
    STRICT,
    Dialect,
    stream_file_paths,
    collect_escaped_paths,
    scan_delimited,
)
from roadledger.sources.workspace import staged
from roadledger.streaming.run import StreamRun
from roadledger.streaming.silver import upsert_preferred_rows
from roadledger.tables import REGISTER_TABLES


def stream_csv_to_gold(
    spark: SparkSession,
    raw_dir: str,
    silver_dir: str,
    gold_dir: str,
    run: StreamRun,
    pattern: str = CSV_PATTERN,
    dialect: Dialect = STRICT,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Incrementally update Silver and Gold to match a full run over all files received in `raw_dir`.

    Orphan rows are stored in Silver and count toward Gold once their accident arrives. Each batch updates Gold
    only for its affected accidents. Both steps are idempotent under replays and duplicate file deliveries.
    """
    tables = {
        spec: TableFolder(spark, silver_dir).table(spec) for spec in REGISTER_TABLES
    }
    if not is_built(spark, gold_dir):
        build_gold(spark, Register.from_silver(spark, silver_dir), gold_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            incoming = {}
            for spec in REGISTER_TABLES:
                if paths := collect_escaped_paths(
                    batch.filter(F.col("table") == spec.name)
                ):
                    rows = clean(
                        scan_delimited(spark, paths, spec.columns, dialect), spec
                    )
                    incoming[spec] = stack.enter_context(staged(spark, rows))
            if incoming:
                accident_keys = union_all(
                    rows.select("num_acc") for rows in incoming.values()
                )
                with changing(spark, accident_keys, silver_dir, gold_dir):
                    run_concurrently(
                        spark,
                        lambda spec: upsert_preferred_rows(
                            tables[spec], incoming[spec], spec
                        ),
                        [*incoming],
                    )

    def stream_table_files(spec: TableSpec) -> DataFrame:
        files = stream_file_paths(
            spark, csv_glob(spec, raw_dir, pattern), files_per_batch
        )
        return files.withColumn("table", F.lit(spec.name))

    return run.for_each_batch(
        union_all(map(stream_table_files, REGISTER_TABLES)), process_batch
    )
