"""Deduplicate rows by key.

Null keys compare equal. Rows are deduplicated within each input partition first, so a key that occurs
a billion times reaches its final task as one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.operators import blocks
from roadledger.operators.bloom import BloomFilter
from roadledger.operators.frames import estimated_bytes
from roadledger.operators.joins import NO_HOT_KEYS, HotKeys
from roadledger.sources.workspace import staged

# Up to this size on disk, shuffling the whole table is cheaper than prefiltering for duplicate keys.
SMALL_TABLE_BYTES = 1024 * 1024


def dedupe(
    rows: DataFrame, keys: Sequence[str], prefer: Sequence[Column] = ()
) -> DataFrame:
    """Keep the first row per key, ordering by the non-key columns from left to right, ascending with nulls last.

    `prefer` holds sort orders that take precedence over that ordering. The result is independent of
    input order and partitioning.
    """
    value_cols = _value_columns(rows, keys)
    if not value_cols:
        return rows.distinct()
    if len(value_cols) == 1 and not prefer:
        return (
            rows.groupBy(*keys)
            .agg(F.min(value_cols[0]).alias(value_cols[0]))
            .select(rows.columns)
        )
    return _first_row(rows, keys, [*prefer, *_asc_nulls_last(value_cols)])


def dedupe_stored(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like `dedupe`, shuffling only candidate duplicates. `rows` should be cheap to rescan."""
    if estimated_bytes(rows) <= SMALL_TABLE_BYTES:
        return dedupe(rows, keys)
    candidates_df, unique_df = split_duplicate_candidates(rows, keys)
    return unique_df.unionByName(dedupe(candidates_df, keys))


def dedupe_in_blocks(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like `dedupe`, shuffling large inputs in compressed blocks.

    `rows` is counted first, so it should be materialized.
    """
    if not blocks.should_use_block_shuffle(rows, keys, n_rows := rows.count()):
        return dedupe(rows, keys)
    n_tasks = -(-n_rows // blocks.TASK_ROWS)
    assigned_df = rows.withColumn(
        blocks.TASK_COLUMN, F.pmod(F.hash(*keys), F.lit(n_tasks))
    )
    return blocks.first_row_per_key(
        assigned_df, keys, _asc_nulls_last(_value_columns(rows, keys)), n_tasks
    )


def dedupe_any(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary, complete row per key.

    Equivalent to `dropDuplicates`, but avoids aggregating every column separately.
    """
    return _first_row(rows, keys, [F.col(keys[0])])


def dedupe_with_counts(
    rows: DataFrame,
    keys: Sequence[str],
    count_col: str,
    prefer_least: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate like `dedupe` and add each key's input row count as `count_col`.

    `prefer_least` holds values, not sort orders, that are compared first, also with nulls last.
    """
    value_cols = _value_columns(rows, keys)
    min_sort_key = F.min(nulls_last_sort_key([*prefer_least, *map(F.col, value_cols)]))
    deduped_df = rows.groupBy(*keys).agg(
        min_sort_key.alias("_least"), F.count("*").alias(count_col)
    )
    unpacked_cols = {
        name: F.col(f"_least.value_{i}")
        for i, name in enumerate(value_cols, len(prefer_least))
    }
    return deduped_df.withColumns(unpacked_cols).select(*rows.columns, count_col)


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into candidate duplicates, including a few false positives, and rows with a unique key.

    Most keys occur once, so this prefilter makes processing duplicates much cheaper. It counts 8-byte key hashes
    and tests rows against a Bloom filter of the duplicated ones, so no full rows are shuffled. If there are too
    many duplicate keys for a filter, all rows are returned as candidates. `rows` is scanned several times.
    """
    hashed_df = rows.withColumn("_hash", F.xxhash64(*keys))
    with staged(
        rows.sparkSession,
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash"),
    ) as duplicate_hashes_df:
        bloom_filter = BloomFilter.sized(
            duplicate_hashes_df, ["_hash"], duplicate_hashes_df.count()
        )
    return bloom_filter.passing(hashed_df).drop("_hash"), bloom_filter.stopped(
        hashed_df
    ).drop("_hash")


def find_dropped_rows(
    rows: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys = NO_HOT_KEYS,
    reject_condition: Column | None = None,
) -> DataFrame:
    """Return the rows matching `reject_condition`, plus those `dedupe` would drop from the rest, in one scan.

    Non-hot keys are resolved in the first shuffle. Rows of `hot_keys` are ranked there per input partition,
    and only each partition's first row is ranked again. The second shuffle moves just those rows and the result.
    """
    order_by = _asc_nulls_last(_value_columns(rows, keys)) or [F.lit(0)]

    def is_duplicate(*extra_keys: Column | str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(*keys, *extra_keys).orderBy(*order_by)
            )
            > 1
        )

    is_rejected = F.lit(False) if reject_condition is None else reject_condition
    flagged_df = hot_keys.with_pieces(rows, keys, "_pieces").withColumn(
        "_out", is_rejected
    )
    flagged_df = flagged_df.withColumn(
        "_split", F.when(F.col("_out") | (F.col("_pieces") > 1), F.spark_partition_id())
    )
    candidates_df = flagged_df.withColumn(
        "_lost", F.col("_out") | is_duplicate("_out", "_split")
    ).filter("_lost OR _split IS NOT NULL")
    is_dropped = F.col("_lost") | is_duplicate(F.when(F.col("_lost"), F.col("_split")))
    return (
        candidates_df.withColumn("_surplus", is_dropped)
        .filter("_surplus")
        .select(rows.columns)
    )


def nulls_last_sort_key(values: Sequence[Column]) -> Column:
    """Build a struct that sorts by `values` from left to right with nulls last; Spark defaults to nulls first."""
    fields = []
    for i, value in enumerate(values):
        fields += [value.isNull().alias(f"missing_{i}"), value.alias(f"value_{i}")]
    return F.struct(*fields)


def _first_row(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    # Spark optimizes this filter into a window group limit on both sides of the shuffle.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def _value_columns(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in rows.columns if name not in keys]


def _asc_nulls_last(names: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(name) for name in names]
