"""The current injury severity of each person in the revision feed, maintained incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadledger.plans.revisions import revised_severity, usable_revisions
from roadledger.sources.merge import KeyedTable
from roadledger.streaming.run import StreamRun
from roadledger.tables import PEOPLE


def current_severity_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the severity table, partitioned by latest revision year so older partitions are rarely rewritten."""
    columns = {
        "num_acc": "string",
        "id_usager": "string",
        "revision_id": "bigint",
        "revised_at": "timestamp_ntz",
        "withdrawn": "boolean",
        "grav": "int",
        "n_revisions": "bigint",
        "revised_year": "int",
    }
    return KeyedTable(spark, path, columns, PEOPLE.key, partition_by="revised_year")


def stream_current_severity(
    revisions: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Maintain each person's latest revision and distinct revision count at `path`.

    The aggregation state per person is a maximum and a count, so a late-arriving revision never overwrites a
    newer one and that state does not grow with the number of revisions.
    """
    table = current_severity_table(revisions.sparkSession, path)
    revision = F.struct("revised_at", "revision_id", revised_severity().alias("grav"))
    deduplicated = usable_revisions(revisions).dropDuplicates(["revision_id"])
    per_person = deduplicated.groupBy(*PEOPLE.key).agg(
        F.max(revision).alias("latest"), F.count("*").alias("n_revisions")
    )
    states = per_person.select(*PEOPLE.key, "latest.*", "n_revisions")
    states = states.withColumns(
        {"withdrawn": F.col("grav").isNull(), "revised_year": F.year("revised_at")}
    )
    return run.for_each_batch(states, lambda batch, _: table.merge(batch))
