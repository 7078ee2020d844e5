"""Ranking, row numbering and top-N operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.operators.joins import find_hot_keys, join_null_safe, join_on_key
from roadledger.sources.workspace import checkpoint

# monotonically_increasing_id() stores the row offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def rank_by(
    totals: DataFrame, count: str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Rank by descending `count`; ties share a rank and leave a gap (1, 1, 3).

    Each group is ranked in a single task, so use this for low-cardinality aggregates, such as department totals.
    """
    return totals.withColumn(
        name, F.rank().over(Window.partitionBy(*within).orderBy(F.desc(count)))
    )


def rank_many_by(
    totals: DataFrame, count: str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the same ranks as `rank_by`, as 64-bit integers, for groups of any size.

    Only the distinct counts are ranked and then joined back. If a group's counts sum to N, there are
    fewer than sqrt(2N) + 1 distinct values: 1.4 million for a trillion rows. Ranks for a single group are
    therefore broadcast. Multiple groups use a shuffle join, with large ties salted.
    """
    tie_counts_df = totals.groupBy(*within, count).agg(F.count("*").alias("_tied"))
    cumulative_window = (
        Window.partitionBy(*within)
        .orderBy(F.desc(count))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranks_df = tie_counts_df.select(
        *within,
        count,
        (F.sum("_tied").over(cumulative_window) - F.col("_tied") + 1).alias(name),
    )
    if not within:
        return join_null_safe(totals, F.broadcast(ranks_df), [count], "inner")
    # A struct join key matches even when some of its fields are null.
    join_key = F.struct(*within, count).alias("_tie")
    keyed_df = totals.select("*", join_key)
    return join_on_key(
        keyed_df,
        ranks_df.select(join_key, name),
        ["_tie"],
        left_hot=find_hot_keys(keyed_df, ["_tie"]),
    ).drop("_tie")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Sort the whole table in parallel and assign consecutive row numbers starting at 1.

    The sorted data is checkpointed because range boundaries are sampled and could change on recomputation.
    Each partition then offsets its row numbers by the row count of the preceding partitions.
    The result remains sorted within and across partitions.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [1]
    for i in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(i, 0))
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), partition_id)
    return sorted_df.select(
        *df.columns,
        (offset + F.col("_id").bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)).alias(name),
    )


def top_n(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top `n` rows per group, numbered from 1. Each task emits only its local top `n`."""
    if not within:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= n)


def preview(df: DataFrame, n: int = 3) -> DataFrame:
    """Return `n` arbitrary rows for inspection. The scan stops once it has enough rows."""
    return df.limit(n)
