"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from roadledger.llm.arrays import split_batches

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def content_key(*columns: Column | str) -> Column:
    """Return a 128-bit content hash of `columns`, used in place of ids, which may be null or duplicated."""
    columns = [
        F.col(column) if isinstance(column, str) else column for column in columns
    ]
    digests = (
        F.coalesce(F.md5(column.cast("string")), F.lit("null")) for column in columns
    )
    return F.unhex(F.md5(F.concat(*digests)))


def byte_count(text: Column | str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def count_parts(total: int | None, partition_size: int) -> int:
    """Return the number of partitions of at most `partition_size` needed for `total`, with a minimum of one."""
    return max(1, -(-(total or 0) // partition_size))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_batch_columns(
    df: DataFrame,
    text_column: str,
    batch_fn: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    columns_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Append the columns that `batch_fn` computes for each small batch, replacing any with the same name.

    `columns_ddl` is the schema of the new columns. The size of `text_column` determines the rows per batch.
    """
    added_schema = DataType.fromDDL(columns_ddl)
    dropped_names = {name.lower() for name in [*added_schema.names, *drop]}
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in dropped_names
    ]
    schema = StructType([*(df.schema[i] for i in passthrough_indices), *added_schema])
    # Spark passes columns to Python by name, which fails for names that are duplicated or contain a dot.
    names = [name.lower() for name in df.columns]
    aliases = [
        name if name.isidentifier() and names.count(name) == 1 else f"column {n}"
        for n, name in enumerate(names)
    ]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, text_column):
            yield pa.record_batch(
                [*map(batch.column, passthrough_indices), *batch_fn(batch)],
                schema.names,
            )

    return df.toDF(*aliases).mapInArrow(append_columns, schema)


def sample_training_data(
    examples: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Return a seeded, stratified sample of `text` and `label`, with an equal budget per label and a `weight` per row.

    The sample has at most `max_rows` rows and, in expectation, at most `max_bytes` of text. Identical texts are
    sampled together and deduplicated, so that a heavily duplicated text cannot dominate the sample.
    """
    sizes = examples.groupBy("label").agg(
        F.count("*").alias("n_rows"), F.sum(byte_count("text")).alias("n_bytes")
    )
    sizes = sizes.orderBy(F.desc("n_rows"), "label").limit(max_rows).collect()
    rates = [
        (
            size.label,
            min(
                1.0,
                0.9 * max_rows / size.n_rows / len(sizes),
                max_bytes / (size.n_bytes + 1) / len(sizes),
            ),
        )
        for size in sizes
    ]
    map_args = [F.lit(value) for pair in rates for value in pair]
    rate = (
        F.try_element_at(F.create_map(*map_args), F.col("label"))
        if rates
        else F.lit(1.0)
    )
    draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 40)) / float(1 << 40)
    sample_df = examples.select(
        "text", "label", (1 / rate).alias("weight"), draw.alias("draw")
    ).filter(draw < rate)
    return (
        sample_df.distinct()
        .orderBy(F.col("draw") * F.col("weight"), "label")
        .limit(max_rows)
        .drop("draw")
    )
