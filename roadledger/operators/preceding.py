"""As-of joins over a global ordering, with no partition key."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.operators.frames import estimated_bytes, union_all
from roadledger.sources.sizing import EXPANSION
from roadledger.sources.workspace import staged

ONE_SLICE_BYTES = 8 * 1024 * 1024

# The searched side is sent to every task, so limit its size on disk to ONE_SLICE_BYTES divided by this ratio.
_BINARY_SEARCH_RATIO = 4

_BinaryOp = Callable[[Column, Column], Column]


@contextmanager
def with_preceding(
    rows: DataFrame, at: Column, marks: DataFrame, name: str
) -> Iterator[DataFrame]:
    """Add struct column `name` with the greatest row of `marks` at or before `at`, or null if there is none.

    The first column of `marks` is the as-of key. If one side is small, it is binary-searched and the other
    is not shuffled. Otherwise both are range-partitioned together, and the last mark of the preceding
    partitions is carried into each partition. Neither strategy compares a row with every mark.
    """
    left_df = rows.withColumn("_at", at)
    right_df = marks.select(
        F.col(marks.columns[0]).alias("_at"), F.struct(*marks.columns).alias(name)
    )
    left_bytes = estimated_bytes(rows)
    right_bytes = estimated_bytes(marks)
    fits_one_partition = EXPANSION * (left_bytes + right_bytes) <= ONE_SLICE_BYTES
    if (
        not fits_one_partition
        and _BINARY_SEARCH_RATIO * min(left_bytes, right_bytes) <= ONE_SLICE_BYTES
    ):
        common_type = union_all([left_df, right_df]).schema["_at"].dataType
        left_df, right_df = (
            df.withColumn("_at", F.col("_at").cast(common_type))
            for df in (left_df, right_df)
        )
        if right_bytes <= left_bytes:
            yield _binary_search_marks(
                left_df,
                right_df,
                name,
                operator.le,
                lambda sorted_marks, n: F.get(sorted_marks, n - 1)[name],
            ).drop("_at")
            return
        # Keep only the greatest mark between each pair of adjacent rows; the others can never match.
        bucketed_df = _binary_search_marks(
            right_df, left_df.select("_at"), "_gap", operator.lt, lambda _, n: n
        )
        right_df = (
            bucketed_df.groupBy("_gap")
            .agg(F.max(F.struct("_at", name)).alias("greatest"))
            .select("greatest.*")
        )
        fits_one_partition = True
    combined_df = union_all([left_df, right_df]).withColumn("_is_row", F.isnull(name))
    window = Window.partitionBy("_slice").orderBy("_at", "_is_row", name)
    latest_mark = F.last(name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )

    def attach_match(partitioned_df: DataFrame, match_expr: Column) -> DataFrame:
        return (
            partitioned_df.withColumn(name, match_expr)
            .filter("_is_row")
            .select(*rows.columns, name)
        )

    if fits_one_partition:
        yield attach_match(
            combined_df.repartition(1).withColumn("_slice", F.spark_partition_id()),
            latest_mark,
        )
        return
    if rows.isEmpty() or marks.isEmpty():
        yield rows.withColumn(name, F.lit(None).cast(combined_df.schema[name].dataType))
        return
    ranges_df = combined_df.repartitionByRange("_at", "_is_row").withColumn(
        "_slice", F.spark_partition_id()
    )
    # Materialize the partitions: range boundaries are sampled and could change on recomputation.
    with staged(rows.sparkSession, ranges_df) as staged_df:
        preceding_window = Window.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        carryover_df = staged_df.groupBy("_slice").agg(
            F.max(F.max(name)).over(preceding_window).alias("_carried")
        )
        yield attach_match(
            staged_df.join(F.broadcast(carryover_df), "_slice"),
            F.coalesce(latest_mark, "_carried"),
        )


def with_count_preceding(
    rows: DataFrame, at: Column, marks: DataFrame, name: str
) -> DataFrame:
    """Add the number of `marks` at or before `at`. `marks` must be small and contain only the as-of key."""
    return _binary_search_marks(
        rows.withColumn("_at", at), marks.toDF("_at"), name, operator.le, lambda _, n: n
    ).drop("_at")


def _binary_search_marks(
    rows: DataFrame,
    marks: DataFrame,
    name: str,
    precedes: _BinaryOp,
    result_fn: _BinaryOp,
) -> DataFrame:
    """Count the marks preceding each row's `_at` by binary search, and add `result_fn(sorted_marks, count)`."""

    def binary_search(search_args: Column) -> Column:
        sorted_marks = search_args["_listed"]

        def step(count: Column, bit: Column) -> Column:
            next_count = count + F.call_function("shiftleft", F.lit(1), bit)
            # Wrap the key in a struct so that null compares lowest, matching the sort order.
            probe = F.struct(F.get(sorted_marks, next_count - 1)["_at"].alias("_at"))
            return F.when(
                (next_count <= F.size(sorted_marks))
                & precedes(probe, search_args["wanted"]),
                next_count,
            ).otherwise(count)

        bits = F.sequence(F.log2(F.size(sorted_marks) + 1).cast("int"), F.lit(0))
        return result_fn(sorted_marks, F.aggregate(bits, F.lit(0), step))

    # Reference the array only once so that Spark collapses both projections and does not copy it into each row.
    with_marks_df = rows.withColumn(
        "_listed",
        marks.agg(F.sort_array(F.collect_list(F.struct(*marks.columns)))).scalar(),
    )
    search_result = F.transform(
        F.array(F.struct("_listed", F.struct("_at").alias("wanted"))), binary_search
    )[0]
    return with_marks_df.select(*rows.columns, search_result.alias(name))
