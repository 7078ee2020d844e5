"""Sessionization of accidents into bursts: consecutive accidents in one commune at most an hour apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadledger.functions.calendar import accident_time, to_minutes
from roadledger.operators.frames import union_all
from roadledger.sources.merge import DELETED_COLUMN, KeyedTable
from roadledger.sources.workspace import staged
from roadledger.streaming.run import StreamRun

GAP_MINUTES = 60

_SPAN_COLUMNS = {
    "com": "string",
    "first_at": "timestamp_ntz",
    "last_at": "timestamp_ntz",
    "n_events": "bigint",
    "an": "int",
}


def bursts_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, _SPAN_COLUMNS, key=("com", "first_at"), partition_by="an"
    )


def stream_accident_bursts(
    accidents: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain a table at `path` of bursts with two or more distinct reports, from a raw accident stream.

    Session windows cannot do this without a watermark, since a late report may merge two existing bursts.
    Reports in the same clock hour always share a burst, so the stream only aggregates by commune and hourly
    slot. Each batch re-sessionizes the changed slots, their adjacent slots and the stored bursts that
    overlap them, leaving the rest of the commune's history untouched.
    """
    spark = accidents.sparkSession
    bursts = bursts_table(spark, path)
    slots = KeyedTable(
        spark,
        f"{run.progress_dir}/slots",
        {**_SPAN_COLUMNS, "slot": "bigint"},
        ("slot", "com"),
        "an",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(spark, batch) as changed_slots:
            slots.merge(changed_slots)
            nearby_slots = changed_slots.select(
                "com",
                F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1)).alias(
                    "slot"
                ),
            )
            min_slot, max_slot = nearby_slots.agg(F.min("slot"), F.max("slot")).first()
            candidates = bursts.current().filter(
                (_time_slot("last_at") >= min_slot)
                & (_time_slot("first_at") <= max_slot)
            )
            candidate_slots = candidates.withColumn(
                "slot",
                F.explode(F.sequence(_time_slot("first_at"), _time_slot("last_at"))),
            )
            with staged(
                spark,
                candidate_slots.join(nearby_slots, ["com", "slot"], "left_semi")
                .drop("slot")
                .distinct(),
            ) as affected_bursts:
                burst_slots = affected_bursts.select(
                    "com",
                    F.explode(
                        F.sequence(_time_slot("first_at"), _time_slot("last_at"))
                    ).alias("slot"),
                )
                bursts.merge(
                    _diff_bursts(
                        affected_bursts,
                        sessionize_slots(
                            slots.matching(nearby_slots.unionByName(burst_slots))
                        ),
                    )
                )

    events = (
        accidents.select("num_acc", "com", accident_time().alias("at"))
        .dropna()
        .dropDuplicates()
    )
    slot_counts = events.groupBy("com", _time_slot("at").alias("slot")).agg(
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        F.count("*").alias("n_events"),
    )
    return run.for_each_batch(
        slot_counts.withColumn("an", F.year("first_at")), process_batch
    )


def _time_slot(time_column: str) -> Column:
    return F.floor(to_minutes(F.col(time_column)) / GAP_MINUTES)


def sessionize_slots(slots: DataFrame) -> DataFrame:
    """Merge each commune's time slots across gaps of at most `GAP_MINUTES`; keep bursts of two or more events."""
    window = Window.partitionBy("com").orderBy("first_at")
    gap = to_minutes(F.col("first_at")) - to_minutes(F.lag("last_at").over(window))
    sessionized = slots.withColumn("gap", gap).withColumn(
        "burst", F.count_if(F.col("gap") > GAP_MINUTES).over(window)
    )
    bursts = sessionized.groupBy("com", "burst").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_events").alias("n_events"),
    )
    return bursts.filter(F.col("n_events") > 1).drop("burst")


def _diff_bursts(existing: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the upserts and deletes that turn `existing` into `recomputed`, omitting unchanged bursts."""
    values = F.struct("last_at", "n_events")
    old = existing.select("com", "first_at", values.alias("old"))
    new = recomputed.select("com", "first_at", values.alias("new"))
    bursts = (
        union_all([old, new])
        .groupBy("com", "first_at")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    return bursts.filter(~F.col("new").eqNullSafe(F.col("old"))).select(
        "com",
        "first_at",
        "new.*",
        F.year("first_at").alias("an"),
        F.col("new").isNull().alias(DELETED_COLUMN),
    )
