"""SparkSession setup for the CLI and tests. The library itself works with any session."""

from __future__ import annotations

import os
import re
import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Local mode has few cores and small inputs, so split small files too and cache more generated code.
_LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None, spark_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    If `local_cores` is set, run in local mode with that many cores (0 for all available cores).
    Otherwise, the master, memory and shuffle partition count come from `spark-submit`.
    """
    builder = SparkSession.builder.appName("roadledger")
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    if local_cores is not None:
        cores = local_cores or os.cpu_count() or 1
        builder = builder.master(f"local[{cores}]").config(
            "spark.sql.shuffle.partitions", cores
        )
        builder = builder.config(map=_LOCAL_SETTINGS)
    return builder.config(map=dict(spark_conf or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), which must be accessible to all executors.

    It must be configured on a cluster. Local mode falls back to a temporary directory, since all tasks
    share the same filesystem.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadledger-"))
    return sc.getCheckpointDir()
