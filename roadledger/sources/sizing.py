"""Session settings that limit broadcast and task sizes regardless of table size.

Spark sizes both by compressed bytes. Sorted keys and codes compress so well in Parquet that a file under the
broadcast threshold can hold millions of rows, and a default-sized input split tens of millions.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import wraps
from typing import Concatenate, ParamSpec, TypeVar

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.frames import estimated_bytes

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")
Job = Callable[Concatenate[SparkSession, Arguments], Result]

# How many times larger rows can be in memory than on disk.
EXPANSION = 32

# Maximum bytes per task read from files and from a shuffle, and target input bytes per shuffle partition.
SPLIT_BYTES = 8 * 1024 * 1024
SHUFFLE_READ_BYTES = 16 * 1024 * 1024
BYTES_PER_PARTITION = 4 * 1024 * 1024
_MOST_PARTITIONS, _UNKNOWN_BYTES = 20_000, 2**56

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_DEFAULTS = {
    _BROADCAST_THRESHOLD_KEY: "10MB",
    _MAX_PARTITION_BYTES_KEY: "128MB",
    _ADVISORY_PARTITION_SIZE_KEY: "64MB",
}


@dataclass
class _ScopeState:
    """A session's original settings and the reference count of its active `bounded_plans` contexts."""

    before: dict[str, str | None]
    count: int = 0


_open: dict[SparkSession, _ScopeState] = {}
_lock = threading.Lock()


@contextmanager
def bounded_plans(spark: SparkSession, *inputs: DataFrame) -> Iterator[None]:
    """Temporarily restrict broadcasts to tables that are small in memory, not just on disk.

    Also caps the input size per task and raises the shuffle partition count to fit the `inputs` scans.
    Contexts may nest and overlap across threads. The session's settings are restored when the last one exits.
    """
    input_bytes = sum(
        size for size in map(estimated_bytes, inputs) if size < _UNKNOWN_BYTES
    )
    n_partitions = min(input_bytes // BYTES_PER_PARTITION, _MOST_PARTITIONS)
    with _lock:
        if spark not in _open:
            settings = _size_limit_settings(spark)
            _open[spark] = _ScopeState(
                {name: spark.conf.get(name, None) for name in settings}
            )
            _apply_settings(spark, settings)
        _open[spark].count += 1
    try:
        with _lock:
            if n_partitions > int(
                spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
                or spark.conf.get("spark.sql.shuffle.partitions")
            ):
                spark.conf.set(_INITIAL_PARTITIONS_KEY, n_partitions)
        yield
    finally:
        with _lock:
            _open[spark].count -= 1
            if not _open[spark].count:
                _apply_settings(spark, _open.pop(spark).before)


def with_bounded_plans(job: Job[Arguments, Result]) -> Job[Arguments, Result]:
    """Decorate a job to run inside `bounded_plans`. Its first argument must be the Spark session."""

    @wraps(job)
    def wrapper(
        spark: SparkSession, *args: Arguments.args, **kwargs: Arguments.kwargs
    ) -> Result:
        with bounded_plans(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def _size_limit_settings(spark: SparkSession) -> dict[str, object]:
    threshold = _get_conf_bytes(spark, _BROADCAST_THRESHOLD_KEY)
    # AQE knows the actual size of a shuffled join side, so it keeps the full threshold.
    return {
        _BROADCAST_THRESHOLD_KEY: threshold // EXPANSION,
        _AQE_BROADCAST_THRESHOLD_KEY: spark.conf.get(_AQE_BROADCAST_THRESHOLD_KEY, None)
        or threshold,
        _MAX_PARTITION_BYTES_KEY: min(
            _get_conf_bytes(spark, _MAX_PARTITION_BYTES_KEY), SPLIT_BYTES
        ),
        _ADVISORY_PARTITION_SIZE_KEY: min(
            _get_conf_bytes(spark, _ADVISORY_PARTITION_SIZE_KEY), SHUFFLE_READ_BYTES
        ),
        _INITIAL_PARTITIONS_KEY: spark.conf.get(_INITIAL_PARTITIONS_KEY, None),
    }


def _get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return a size setting such as `64MB` in bytes, or -1 if it is disabled."""
    value = (spark.conf.get(name, None) or _DEFAULTS[name]).strip()
    return (
        -1
        if value.startswith("-")
        else spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(value)
    )


def _apply_settings(spark: SparkSession, settings: dict[str, object]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, str(value))
