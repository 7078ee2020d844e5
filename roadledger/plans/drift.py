"""Detect data drift between a delivery and the stored data, to catch changed codes and formats before a merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.numbers import total
from roadledger.operators.cleaning import TableSpec
from roadledger.operators.frames import create_literal_df, union_all
from roadledger.register import Register
from roadledger.sources.workspace import materialize
from roadledger.tables import REGISTER_TABLES

_COLUMN_KEY = ["table_name", "column_name"]


def delivery_drift(stored: Register, delivered: Register) -> DataFrame:
    """Compare the delivered and stored value distributions for each integer column of the cleaned tables.

    `distance` is the total variation distance, from 0 to 1, treating null as a value. `null_shift` is the
    increase in the null rate. Both are null if either side is empty. `n_unseen` counts delivered rows whose
    non-null value is absent from the stored column. Each table is scanned once, and only value counts are shuffled.
    """

    def unpivot_table(
        register: Register, spec: TableSpec, is_stored: bool
    ) -> DataFrame:
        value_structs = (
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"))
            for name in _integer_columns(spec)
        )
        df = register.table(spec, _integer_columns(spec))
        return df.select(
            F.lit(spec.name).alias("table_name"),
            F.inline(F.array(*value_structs)),
            F.lit(is_stored).alias("stored"),
        )

    unpivoted_df = union_all(
        unpivot_table(register, spec, is_stored)
        for register, is_stored in ((stored, True), (delivered, False))
        for spec in REGISTER_TABLES
    )
    counts_df = unpivoted_df.groupBy(*_COLUMN_KEY, "value").agg(
        F.count_if("stored").alias("old"), F.count_if(~F.col("stored")).alias("new")
    )
    counts_df = materialize(counts_df)
    column_keys = [
        (spec.name, name) for spec in REGISTER_TABLES for name in _integer_columns(spec)
    ]
    columns_df = create_literal_df(
        counts_df.sparkSession, column_keys, dict.fromkeys(_COLUMN_KEY, "string")
    )
    totals_df = (
        columns_df.join(counts_df, _COLUMN_KEY, "left")
        .groupBy(*_COLUMN_KEY)
        .agg(total("old").alias("n_stored"), total("new").alias("n_delivered"))
    )

    frequency_diff = F.try_divide("new", "n_delivered") - F.try_divide(
        "old", "n_stored"
    )
    is_comparable = F.least("n_stored", "n_delivered") > 0
    return (
        totals_df.join(counts_df, _COLUMN_KEY, "left")
        .groupBy(*_COLUMN_KEY, "n_stored", "n_delivered")
        .agg(
            F.when(
                is_comparable, F.least(F.sum(F.abs(frequency_diff)) / 2, F.lit(1.0))
            ).alias("distance"),
            F.when(
                is_comparable,
                total(F.when(F.isnull("value"), frequency_diff)).cast("double"),
            ).alias("null_shift"),
            total(
                F.when(F.isnotnull("value") & (F.col("old") == 0), F.col("new"))
            ).alias("n_unseen"),
        )
    )


def _integer_columns(spec: TableSpec) -> list[str]:
    return [name for name, sql_type in spec.columns.items() if sql_type == "int"]
