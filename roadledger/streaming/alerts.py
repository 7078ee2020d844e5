"""Streaming alerts for reported deaths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadledger.codes import KILLED
from roadledger.streaming.run import StreamRun
from roadledger.tables import ACCIDENTS, PEOPLE

ALERT_COLUMNS = {"num_acc": "string", "id_usager": "string", "dep": "string"}

# Checkpointed state depends on this value: a job cannot resume with a different one.
_NUM_SALTS = 1024


def stream_death_alerts(
    accidents: DataFrame, people: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Append an alert to `path` as soon as a death and a valid report of its accident have both arrived.

    Both raw streams are deduplicated before the join to prevent duplicate alerts, and the file
    sink commits each micro-batch exactly once. Alerts are never retracted.

    Hot keys cannot be detected in advance on a stream, so all deaths are salted. A first join replicates each
    report only to the salts used by its accident's deaths; nearly all accidents have none.
    """
    killed = people.filter(PEOPLE.is_valid() & (F.col("grav") == KILLED))
    salted_deaths = killed.select(
        *PEOPLE.key, F.pmod(F.hash("id_usager"), F.lit(_NUM_SALTS)).alias("salt")
    )
    reports = (
        accidents.filter(ACCIDENTS.is_valid()).select("num_acc", "dep").dropDuplicates()
    )
    salted_reports = reports.join(
        salted_deaths.select("num_acc", "salt").dropDuplicates(), "num_acc"
    )
    alerts = (
        salted_deaths.dropDuplicates()
        .join(salted_reports, ["num_acc", "salt"])
        .select(*ALERT_COLUMNS)
    )
    return run.start(
        people.sparkSession, alerts.writeStream.format("parquet").option("path", path)
    )
