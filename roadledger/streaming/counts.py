"""Streaming aggregation of daily accident counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadledger.functions.calendar import accident_date
from roadledger.sources.merge import KeyedTable
from roadledger.streaming.run import StreamRun


def daily_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    columns = {
        "dep": "string",
        "acc_date": "date",
        "nb_accidents": "bigint",
        "an": "int",
    }
    return KeyedTable(spark, path, columns, key=("dep", "acc_date"), partition_by="an")


def stream_daily_accidents(
    accidents: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain the count of distinct accident numbers per department and date at `path`, from a raw stream.

    An accident reported with two dates or departments counts under each. Only the counts that
    a micro-batch changed are upserted, as totals rather than increments, so replays are idempotent.
    """
    table = daily_counts_table(accidents.sparkSession, path)
    reports = accidents.select("num_acc", "dep", accident_date().alias("acc_date"))
    reports = reports.dropna(subset=["num_acc", "acc_date"])
    counts = (
        reports.dropDuplicates()
        .groupBy(*table.key)
        .agg(F.count("*").alias("nb_accidents"))
    )
    return run.for_each_batch(
        counts.withColumn("an", F.year("acc_date")), lambda batch, _: table.merge(batch)
    )
