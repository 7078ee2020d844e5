"""Build SCD Type 2 validity periods from a log of state events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.operators.joins import join_null_safe


def validity_periods(
    events_df: DataFrame, keys: Sequence[str], time_col: str, state_col: str
) -> DataFrame:
    """Return one row per run of consecutive equal states, with `version_no`, `valid_from` and `valid_to`.

    `events_df` must have one row per key and time. A null time marks the initial state. A null state closes
    the current period without opening a new one. All events for a key are processed in a single task.
    """
    window = Window.partitionBy(*keys).orderBy(time_col)
    changes_df = events_df.withColumn(
        "_repeats", F.col(state_col).eqNullSafe(F.lag(state_col).over(window))
    ).filter("NOT _repeats")
    version_no = F.count(state_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return changes_df.select(
        *keys,
        version_no.cast("int").alias("version_no"),
        state_col,
        F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(window).alias("valid_to"),
    ).filter(F.col(state_col).isNotNull())


def validity_periods_in_chunks(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_col: str,
    chunk_id: Column,
) -> DataFrame:
    """Compute the same result as `validity_periods` for keys with too many events for one task.

    No window spans all events of a key. `chunk_id` divides time into ascending chunks; events are compared
    within their chunk, and only one summary row per chunk is compared across chunks.
    """
    chunk_keys = [*keys, "_chunk"]
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(time_col)
    is_first_in_chunk = F.col("_place") == 1
    has_state = F.col(state_col).isNotNull()

    is_unchanged = F.col(state_col).eqNullSafe(F.lag(state_col).over(chunk_window))
    runs_df = events_df.withColumn("_chunk", chunk_id)
    runs_df = runs_df.withColumns(
        {"_place": F.row_number().over(chunk_window), "_repeats": is_unchanged}
    )
    runs_df = runs_df.filter(is_first_in_chunk | ~F.col("_repeats"))
    summaries_df = runs_df.groupBy(*chunk_keys).agg(
        F.min_by(state_col, "_place").alias("first_state"),
        F.max_by(state_col, "_place").alias("last_state"),
        F.min(time_col).alias("first_at"),
        F.min(F.when(~is_first_in_chunk, F.col(time_col))).alias("second_at"),
        F.count_if(~is_first_in_chunk & has_state).alias("later_starts"),
    )

    changes_df = join_null_safe(
        runs_df, _resolve_chunk_boundaries(summaries_df, keys), chunk_keys, "inner"
    )
    changes_df = changes_df.filter(~is_first_in_chunk | F.col("_head_changes"))
    chunk_version_no = F.count(state_col).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return changes_df.select(
        *keys,
        (F.col("_starts_before") + chunk_version_no).cast("int").alias("version_no"),
        state_col,
        F.col(time_col).alias("valid_from"),
        F.coalesce(F.lead(time_col).over(chunk_window), "_next_change").alias(
            "valid_to"
        ),
    ).filter(has_state)


def _resolve_chunk_boundaries(
    summaries_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return, per chunk, whether it starts with a change, the number of earlier periods and the next change time."""
    window = Window.partitionBy(*keys).orderBy("_chunk")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_chunk"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    chunks_df = summaries_df.withColumn(
        "_head_changes",
        ~F.col("first_state").eqNullSafe(F.lag("last_state").over(window)),
    )
    n_periods = F.col("later_starts") + (
        F.col("_head_changes") & F.col("first_state").isNotNull()
    ).cast("int")
    first_change_time = F.when(F.col("_head_changes"), F.col("first_at")).otherwise(
        F.col("second_at")
    )
    return chunks_df.select(
        *keys,
        "_chunk",
        "_head_changes",
        F.coalesce(F.sum(n_periods).over(preceding_window), F.lit(0)).alias(
            "_starts_before"
        ),
        F.min(first_change_time).over(following_window).alias("_next_change"),
    )
