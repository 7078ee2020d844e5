"""Small helpers for combining, caching and writing several DataFrames."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16


@contextmanager
def reuse(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block and unpersist it on exit, even after an error.

    The cache is populated eagerly so that concurrent actions do not each recompute it.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Sequence[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting Python workers."""
    records_json = F.lit(
        json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    )
    fields_ddl = ", ".join(f"`{name}`: {sql_type}" for name, sql_type in schema.items())
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(records_json, f"array<struct<{fields_ddl}>>"))
    )


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in schema.items()
    )
    return spark.sql(f"SELECT {null_exprs} LIMIT 0")


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job.

    The estimate is close for file scans but far too high for joins.
    """
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_auto_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    return (
        estimated_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
