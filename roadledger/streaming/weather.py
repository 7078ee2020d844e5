"""Incremental updates to the severity-by-weather report from a stream of person records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadledger.codes import KILLED
from roadledger.jobs.gold import WEATHER
from roadledger.operators.cleaning import clean
from roadledger.sources.merge import KeyedTable
from roadledger.sources.parquet import scan_table, store_table
from roadledger.sources.workspace import staged
from roadledger.streaming.run import StreamRun
from roadledger.streaming.silver import find_upserts
from roadledger.tables import PEOPLE

# Rows are compared lexicographically, so the columns through grav determine which severity deduplication keeps.
_COMPARISON_COLUMNS = PEOPLE.value_columns[: PEOPLE.value_columns.index("grav") + 1]
_TOTALS_COLUMNS = {
    "atm": "int",
    "nb_victimes": "bigint",
    "nb_tues": "bigint",
    "grav_sum": "bigint",
}
_BATCHES_PER_COMPACTION = 100


def stream_severity_by_weather(
    people: DataFrame, accidents: DataFrame, gold_dir: str, run: StreamRun
) -> StreamingQuery:
    """Maintain the Gold weather table from a raw `people` stream and static, cleaned `accidents`.

    A late row can replace a person's earlier one, and streaming aggregations do not support retractions.
    Each person's minimum row is therefore kept in a keyed table, with its batch ID and the
    severity it replaced, and each batch adds only its own deltas to the previous totals.
    Replays are idempotent: a batch finds its rows already tagged with its ID and overwrites only its own totals.
    """
    spark = people.sparkSession
    person_columns = {
        name: PEOPLE.columns[name] for name in (*PEOPLE.key, *_COMPARISON_COLUMNS)
    }
    state_table = KeyedTable(
        spark,
        f"{run.progress_dir}/people",
        {**person_columns, "batch": "bigint", "old_grav": "int"},
        PEOPLE.key,
    )

    def get_totals_dir(batch_id: int) -> str:
        return f"{run.progress_dir}/totals/{batch_id % 2}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(spark, clean(batch, PEOPLE, _COMPARISON_COLUMNS)) as incoming:
            upserts = find_upserts(
                incoming,
                state_table.matching(incoming),
                PEOPLE.key,
                _COMPARISON_COLUMNS,
            )
            state_table.merge(
                upserts.withColumns(
                    {
                        "batch": F.lit(batch_id).cast("bigint"),
                        "old_grav": F.col("displaced.grav"),
                    }
                )
            )
            # Parquet statistics let the scan skip files that this batch did not write.
            changed_rows = state_table.current().filter(F.col("batch") == batch_id)
            partial_totals = (
                _compute_deltas(changed_rows)
                .join(accidents, "num_acc")
                .select(*_TOTALS_COLUMNS)
            )
            if batch_id > 0:
                partial_totals = partial_totals.unionByName(
                    scan_table(spark, get_totals_dir(batch_id - 1), _TOTALS_COLUMNS)
                )
            totals = partial_totals.groupBy("atm").agg(
                *(F.sum(name).alias(name) for name in _TOTALS_COLUMNS if name != "atm")
            )
            WEATHER.publish(store_table(totals, get_totals_dir(batch_id)), gold_dir)
        if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
            state_table.compact()

    return run.for_each_batch(people, process_batch)


def _compute_deltas(changed_rows: DataFrame) -> DataFrame:
    """Compute the net change to each accident's totals: the changed person rows minus the rows they replace."""
    new_severity = F.col("grav")
    old_severity = F.col("old_grav")
    return changed_rows.groupBy("num_acc").agg(
        F.count_if(old_severity.isNull()).alias("nb_victimes"),
        (F.count_if(new_severity == KILLED) - F.count_if(old_severity == KILLED)).alias(
            "nb_tues"
        ),
        F.sum(new_severity - F.coalesce(old_severity, F.lit(0))).alias("grav_sum"),
    )
