"""Read and write Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from roadledger.sources.files import (
    exists,
    qualified_input_paths,
    list_names,
    qualify_path,
)

Folders = str | Sequence[str] | None

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def to_ddl_schema(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and SQL types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def get_column_types(rows: DataFrame) -> dict[str, str]:
    return dict(rows.dtypes)


def scan_table(
    spark: SparkSession, path: str, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a table, discovering its partition column from the directory names.

    Passing `columns` skips the schema inference job, restores the partition column's position, and allows
    reading an empty partitioned table, which has no file to infer a schema from.
    """
    if columns is None:
        return spark.read.parquet(path)
    return spark.read.schema(to_ddl_schema(columns)).parquet(path).select(*columns)


def table_writer(
    rows: DataFrame, partition_by: Folders = None, success_marker: bool = False
) -> DataFrameWriter:
    """Return a writer configured with this library's layout. The caller chooses the save mode."""
    writer = rows.write.option(_SUCCESS_MARKER_OPTION, success_marker)
    return writer.partitionBy(partition_by) if partition_by else writer


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Folders = None,
    success_marker: bool = False,
    **options: object,
) -> None:
    """Overwrite a whole table, including stale partitions, regardless of the session's partition overwrite mode.

    Rows are not repartitioned by `partition_by`, because its low cardinality would leave only a few tasks
    to write everything. Raises ValueError if the destination contains the input files of `rows`.
    """
    check_not_overwriting_input(rows, path)
    writer = table_writer(rows, partition_by, success_marker)
    writer.options(partitionOverwriteMode="static", **options).parquet(
        path, mode="overwrite"
    )


def check_not_overwriting_input(rows: DataFrame, path: str) -> None:
    """Raise if `path` contains input files of `rows`, because Spark clears the destination before reading."""
    # Listing the input files optimises the whole plan a second time, so skip it for a new destination.
    if exists(rows.sparkSession, path):
        output_prefix = f"{qualify_path(rows.sparkSession, path)}/"
        if any(
            f"{input_path}/".startswith(output_prefix)
            for input_path in qualified_input_paths(rows)
        ):
            raise ValueError(
                f"{path} holds the input of the rows that would replace it"
            )


def write_one_file(rows: DataFrame, output_dir: str) -> str:
    """Write a small table to a new directory as a single file, and return that file's path."""
    table_writer(rows.repartition(1)).parquet(output_dir)
    return f"{output_dir}/{list_names(rows.sparkSession, output_dir)[0]}"


def store_table(rows: DataFrame, path: str, partition_by: Folders = None) -> DataFrame:
    """Overwrite a table and read it back, so that downstream use does not recompute it."""
    write_table(rows, path, partition_by)
    return scan_table(rows.sparkSession, path, get_column_types(rows))
