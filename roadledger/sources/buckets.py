"""Read and write bucketed Parquet tables, which avoid shuffles in joins and aggregations on the bucket column.

The files are plain Parquet with the bucket ID in the file name. Spark only uses bucketing for catalog
tables, so each directory is registered as an external table when it is written or read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from roadledger.sources.files import to_uri
from roadledger.sources.parquet import (
    check_not_overwriting_input,
    to_ddl_schema,
    table_writer,
)


def write_bucketed(
    rows: DataFrame,
    path: str,
    partition_by: str | None,
    key: Sequence[str],
    buckets: int,
    **options: object,
) -> None:
    """Overwrite the entire table, bucketing by `key[0]` into `buckets` buckets and sorting each file by `key`."""
    spark = rows.sparkSession
    table_name = f"roadledger_{uuid.uuid4().hex}"
    check_not_overwriting_input(rows, path)
    writer = table_writer(rows, partition_by).bucketBy(buckets, key[0]).sortBy(*key)
    writer = writer.options(
        path=unquote(to_uri(spark, path)), partitionOverwriteMode="static", **options
    )
    try:
        writer.saveAsTable(table_name, "parquet", "overwrite")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def scan_bucketed(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    partition_by: str | None,
    bucket_by: str,
    buckets: int,
) -> DataFrame:
    """Read a bucketed table. Its catalog entry is named by a hash of its DDL and kept for reuse."""
    location = unquote(to_uri(spark, path)).replace("\\", "\\\\").replace("'", "\\'")
    partition_clause = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    layout_clause = (
        f"{partition_clause} CLUSTERED BY (`{bucket_by}`) INTO {buckets} BUCKETS"
    )
    table_ddl = (
        f"({to_ddl_schema(schema)}) USING parquet {layout_clause} LOCATION '{location}'"
    )
    table_name = f"roadledger_{hashlib.sha256(table_ddl.encode()).hexdigest()[:32]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
    spark.sql(
        f"REPAIR TABLE {table_name} SYNC PARTITIONS"
        if partition_by
        else f"REFRESH TABLE {table_name}"
    )
    return spark.table(table_name).select(*schema)
