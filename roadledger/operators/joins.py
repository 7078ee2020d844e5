"""Equi-joins with hot-key salting and size-checked broadcasts."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadledger.operators.frames import estimated_bytes
from roadledger.sources.workspace import materialize, materialize_counted

Strategy = Literal["auto", "broadcast", "merge"]

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Row count thresholds for hot keys. A many-to-many join multiplies rows, so its threshold is lower.
HOT_KEY_ROWS = 50_000
HOT_PAIRING_ROWS = 2_000

# A join side estimated above this multiple of the broadcast limit is not worth an extra scan to measure.
_MAX_SIZE_ESTIMATE_RATIO = 64
_PROBE_FRACTION = 0.01
_HOT_KEY_BYTES = 24
_SALTS_PER_TASK = 4


@dataclass(frozen=True, eq=False)
class HotKeys:
    """Join keys with too many rows for one task.

    `table` holds each key's `hash` and number of salt buckets (`pieces`); `count` is the number of keys.
    """

    table: DataFrame | None = None
    count: int = 0

    def __bool__(self) -> bool:
        return self.count > 0

    def with_pieces(self, rows: DataFrame, on: Sequence[str], name: str) -> DataFrame:
        """Add column `name` with the number of salt buckets for each row's key, which is 1 unless the key is hot."""
        if not self:
            return rows.withColumn(name, F.lit(1))
        lookup_df = self.table.toDF("_hot_hash", name)
        if self.count * _HOT_KEY_BYTES <= BROADCAST_LIMIT_BYTES:
            lookup_df = F.broadcast(lookup_df)
        return (
            rows.join(lookup_df, F.xxhash64(*on) == F.col("_hot_hash"), "left")
            .drop("_hot_hash")
            .fillna(1, [name])
        )

    def split(self, rows: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into those with non-hot keys and those with hot keys."""
        annotated_df = self.with_pieces(rows, on, "_pieces")
        return annotated_df.filter("_pieces = 1").drop("_pieces"), annotated_df.filter(
            "_pieces > 1"
        ).drop("_pieces")


NO_HOT_KEYS = HotKeys()


def find_hot_keys(
    rows: DataFrame, on: Sequence[str], hot_rows: int | None = None
) -> HotKeys:
    """Find keys with about `hot_rows` rows or more (default `HOT_KEY_ROWS`) in one scan of the key columns.

    Hot keys only affect how a join is partitioned, never its result. They are therefore estimated from
    a sample, and may be computed on a cheaper proxy for the join input, such as the raw table.
    """
    sample_df = rows.select(*on).sample(_PROBE_FRACTION, seed=0)
    counts_df = sample_df.groupBy(F.xxhash64(*on).alias("hash")).agg(
        (F.count("*") / _PROBE_FRACTION).alias("rows")
    )
    return _hot_keys_from_counts(counts_df, hot_rows or HOT_KEY_ROWS)


def materialize_totals(
    totals_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, HotKeys]:
    """Materialize an aggregate and derive hot keys from its per-key `n_rows` counts instead of sampling.

    Hot keys are counted by an observation during the write, so an input without any needs no extra job.
    """
    is_hot = F.col("n_rows") >= HOT_KEY_ROWS
    observation = Observation()
    materialized_df = materialize(
        totals_df.observe(observation, F.count_if(is_hot).alias("hot"))
    )
    if not observation.get.get("hot"):
        return materialized_df, NO_HOT_KEYS
    counts_df = (
        materialized_df.filter(is_hot)
        .groupBy(F.xxhash64(*on).alias("hash"))
        .agg(F.sum("n_rows").alias("rows"))
    )
    return materialized_df, _hot_keys_from_counts(counts_df, HOT_KEY_ROWS)


def _hot_keys_from_counts(counts_df: DataFrame, hot_rows: int) -> HotKeys:
    n_partitions = int(counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = _SALTS_PER_TASK * F.least(
        F.ceil(F.col("rows") / hot_rows), F.lit(n_partitions)
    )
    return HotKeys(
        *materialize_counted(
            counts_df.filter(F.col("rows") >= hot_rows).select(
                "hash", n_salts.cast("int").alias("pieces")
            )
        )
    )


def join_on_key(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    strategy: Strategy = "auto",
    left_hot: HotKeys = NO_HOT_KEYS,
    right_hot: HotKeys = NO_HOT_KEYS,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Equi-join two DataFrames. Join keys appear once in the output, and null keys never match.

    Rows with hot keys are salted, and matching rows on the other side are replicated once per salt.
    Adaptive query execution (AQE) is not a substitute: it skips skew handling when one side is already
    partitioned by the join key, as a freshly deduplicated table is. The salt is a hash of the
    `salt_by` columns, or of the whole row by default.

    `strategy` lets Spark choose, requests a sort-merge join, or requests a broadcast of `right`.
    The broadcast applies only if the measured size of `right` is within the limit; otherwise both sides
    shuffle. If Spark's estimate is far above the limit, measuring is skipped and the choice is left to AQE.
    """
    if (left_hot and how not in ("inner", "left")) or (right_hot and how != "inner"):
        raise ValueError(
            f"a {how} join would repeat the unmatched copies that salting makes"
        )
    salt_cols = []
    if left_hot:
        left, right = _salt(left, right, on, left_hot, "_left_salt", salt_by)
        salt_cols.append("_left_salt")
    if right_hot:
        right, left = _salt(right, left, on, right_hot, "_right_salt", salt_by)
        salt_cols.append("_right_salt")
    return left.join(_apply_join_hint(right, strategy), [*on, *salt_cols], how).drop(
        *salt_cols
    )


def with_group_totals(
    rows: DataFrame, group_col: str, *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, as a window would, without shuffling a whole group to one task.

    `group_col` must not contain nulls. `rows` is scanned twice, so it should be materialized or cheap to compute.
    """
    totals_df, hot_keys = materialize_totals(
        rows.groupBy(group_col).agg(*aggregates, F.count("*").alias("n_rows")),
        [group_col],
    )
    return join_on_key(rows, totals_df.drop("n_rows"), [group_col], left_hot=hot_keys)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the key columns from `left`."""
    right_aliases = {name: f"_right_{name}" for name in on}
    join_condition = reduce(
        operator.and_,
        (F.col(name).eqNullSafe(F.col(right_aliases[name])) for name in on),
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def measure_bytes(rows: DataFrame) -> int:
    """Measure a flat table's size in Spark's row format: 8 bytes per row and per field, plus string data."""
    string_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    fixed_bytes = F.lit(8 * (len(rows.columns) + 1))
    row_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in string_cols),
        fixed_bytes,
    )
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def _apply_join_hint(df: DataFrame, strategy: Strategy) -> DataFrame:
    if strategy == "auto":
        return df
    if strategy not in ("broadcast", "merge"):
        raise ValueError(f"unknown join strategy {strategy!r}")
    if (
        strategy == "broadcast"
        and _MAX_SIZE_ESTIMATE_RATIO * BROADCAST_LIMIT_BYTES < estimated_bytes(df)
    ):
        return df
    if strategy == "broadcast" and measure_bytes(df) <= BROADCAST_LIMIT_BYTES:
        return F.broadcast(df)
    return df.hint("merge")


def _salt(
    crowded: DataFrame,
    partners: DataFrame,
    on: Sequence[str],
    hot: HotKeys,
    salt: str,
    salt_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    # Use a row hash rather than a random number so that the salt is deterministic across task retries.
    row_salt = F.pmod(F.hash(*(salt_by or crowded.columns)), salt)
    all_salts = F.sequence(F.lit(0), F.col(salt) - 1)
    return (
        hot.with_pieces(crowded, on, salt).withColumn(salt, row_salt),
        hot.with_pieces(partners, on, salt).withColumn(salt, F.explode(all_salts)),
    )
