"""Scratch space on the cluster's shared storage, where intermediate results survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadledger.session import get_shared_dir
from roadledger.sources.files import ManagedFolder, temporary_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_output_dir(spark: SparkSession, label: str) -> str:
    """Return a new directory on shared storage for a job that has no explicit output path."""
    return ManagedFolder.inside(spark, get_shared_dir(spark), label).path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate lineage, preserving partitioning and ordering."""
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing `rows` to a Parquet table that is deleted when the application exits.

    Unlike a checkpoint, a table supports column pruning and gives Spark its actual size. Size
    estimates otherwise grow without bound in iterative joins.
    """
    spark = rows.sparkSession
    folder = ManagedFolder.inside(spark, get_shared_dir(spark), "step")
    folder.remove_at_exit()
    return _write_and_reopen(spark, rows, folder.path)


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count observed during the write."""
    observation = Observation()
    return materialize(
        rows.observe(observation, F.count("*").alias("rows"))
    ), observation.get.get("rows", 0)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the context, delete each query's shuffle files when it ends instead of at garbage collection.

    Peak disk usage for a chain of materialized steps is then that of the largest step, not the sum of all.
    """
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on context exit so long-running jobs do not accumulate files.

    The rows are read back through `spark`, which detaches a micro-batch from its stream's private session.
    """
    with temporary_folder(spark, get_shared_dir(spark), "staged") as folder:
        yield _write_and_reopen(spark, rows, folder)


def _write_and_reopen(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", compression="zstd")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")
