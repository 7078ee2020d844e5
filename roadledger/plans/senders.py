"""Data quality metrics: rejected and corrected rows by source file and sender."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadledger.operators.cleaning import TableSpec
from roadledger.operators.frames import union_all
from roadledger.operators.joins import find_hot_keys, join_on_key
from roadledger.operators.ranking import top_n
from roadledger.register import CSV_PATTERN, csv_glob
from roadledger.sources.delimited import (
    STRICT,
    Dialect,
    base_name,
    list_files,
    scan_with_origin,
)
from roadledger.sources.workspace import materialize
from roadledger.tables import LOCATIONS, REGISTER_TABLES


def sender_scorecard(
    spark: SparkSession,
    raw_dir: str,
    pattern: str = CSV_PATTERN,
    dialect: Dialect = STRICT,
    file_name_fn: Callable[[Column], Column] = base_name,
) -> DataFrame:
    """Count delivered, rejected and corrected rows per file, with `sender` subtotals (null `file_name`).

    File names determine arrival order and end in the sender ID, e.g. `caract-2024-003.csv`.
    `file_name_fn` maps a path to its file name; paths with the same name are treated as one file.
    A row counts as corrected if a later valid row has the same key but different values.
    A row that is both rejected and corrected counts once in `fault_share`.
    """

    def read_hashed_rows(spec: TableSpec) -> DataFrame:
        raw_df = scan_with_origin(
            spark, csv_glob(spec, raw_dir, pattern), spec.columns, dialect
        )
        # Junction accidents have one row per road. Add the road to the key so they don't count as corrections.
        key_columns = [*spec.key, "voie"] if spec is LOCATIONS else spec.key
        return raw_df.select(
            F.struct(
                file_name_fn(F.col("origin.path")).alias("file_name"), "origin"
            ).alias("arrival"),
            _row_hash(F.lit(spec.name), *key_columns).alias("key"),
            _row_hash(*spec.columns).alias("version"),
            (~spec.is_valid()).alias("rejected"),
        )

    hashed_df = materialize(union_all(map(read_hashed_rows, REGISTER_TABLES)))
    # The latest two versions per key are enough to detect corrections: every row differs from at least one.
    versions_df = (
        hashed_df.filter("NOT rejected")
        .groupBy("key", "version")
        .agg(F.max("arrival").alias("last"))
    )
    latest = top_n(versions_df, [F.desc("last")], 2, "place", within=["key"]).groupBy(
        "key"
    )
    latest = materialize(
        latest.agg(F.collect_list(F.struct("version", "last")).alias("latest"))
    )
    is_corrected = F.exists(
        "latest",
        lambda x: (x.last > F.col("arrival")) & (x.version != F.col("version")),
    )
    flagged_df = join_on_key(
        hashed_df, latest, ["key"], "left", left_hot=find_hot_keys(hashed_df, ["key"])
    )
    flagged_df = flagged_df.select(
        "arrival.file_name", "rejected", is_corrected.alias("corrected")
    )

    files_df = union_all(
        list_files(spark, csv_glob(spec, raw_dir, pattern)) for spec in REGISTER_TABLES
    )
    combined_df = union_all(
        [flagged_df, files_df.select(file_name_fn(F.col("path")).alias("file_name"))]
    ).dropna(subset="file_name")
    sender = F.nullif(F.regexp_extract("file_name", r"-([0-9]+)\.csv\z", 1), F.lit(""))
    grouped = combined_df.withColumn("sender", sender).groupingSets(
        [["sender", "file_name"], ["sender"]], "sender", "file_name"
    )
    return grouped.agg(
        F.count("rejected").alias("n_delivered"),
        F.count_if("rejected").alias("n_rejected"),
        F.count_if("corrected").alias("n_corrected"),
        F.try_divide(
            F.count_if(F.col("rejected") | F.col("corrected")), F.count("rejected")
        ).alias("fault_share"),
    )


def _row_hash(*columns: Column | str) -> Column:
    return F.unhex(F.md5(F.to_json(F.struct(*columns))))
