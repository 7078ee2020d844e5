"""Validation and deduplication, driven by a declarative table spec."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.operators.dedupe import (
    dedupe,
    split_duplicate_candidates,
    find_dropped_rows,
)
from roadledger.operators.joins import find_hot_keys

DUPLICATE = "duplicate"


@dataclass(frozen=True)
class NotNull:
    """Rejects rows where the column is null."""

    column: str
    reason: str

    def holds(self) -> Column:
        return F.col(self.column).isNotNull()


@dataclass(frozen=True)
class InRange:
    """Rejects rows whose value is null or outside the inclusive bounds."""

    column: str
    low: int
    high: int
    reason: str

    def holds(self) -> Column:
        return F.col(self.column).isNotNull() & F.col(self.column).between(
            self.low, self.high
        )


@dataclass(frozen=True)
class DerivedColumn:
    """A column computed from a single raw column during cleaning."""

    name: str
    sql_type: str
    source: str
    compute: Callable[[Column], Column]


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Describes how to read, clean and store a table. Adding a dataset only requires a new spec.

    `columns` maps the raw column names, in file order, to their SQL types.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    rules: tuple[NotNull | InRange, ...] = ()
    derived: tuple[DerivedColumn, ...] = ()
    partition_by: str | None = None

    @property
    def value_columns(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def clean_columns(self) -> dict[str, str]:
        return {
            **self.columns,
            **{column.name: column.sql_type for column in self.derived},
        }

    def row_names(self) -> list[Column]:
        """Return the columns that identify a row across tables: `table_name`, the first key column and `child_id`."""
        child_id = (
            F.col(self.key[1]) if len(self.key) > 1 else F.lit(None).cast("string")
        )
        return [
            F.lit(self.name).alias("table_name"),
            F.col(self.key[0]),
            child_id.alias("child_id"),
        ]

    def is_valid(self) -> Column:
        """Check whether a row passes every rule. Never evaluates to null."""
        return reduce(operator.and_, (rule.holds() for rule in self.rules), F.lit(True))

    def rejection_reason(self) -> Column:
        """Return the reason for the first rule a row fails, or null for a valid row."""
        reasons = (F.when(~rule.holds(), rule.reason) for rule in self.rules)
        return F.coalesce(*reasons, F.lit(None).cast("string"))


def clean(
    raw_df: DataFrame, spec: TableSpec, columns: Sequence[str] | None = None
) -> DataFrame:
    """Validate and deduplicate rows, returning the key and `columns` (by default, all raw and derived columns).

    Validation runs first, so an invalid duplicate never displaces a valid row. For each key, the row that
    sorts first is kept. Columns are compared left to right, so those after the last required one cannot
    affect the result and are not read. Spark cannot prune them itself, as they are part of the sort order.
    """
    output_cols = list(
        spec.clean_columns if columns is None else dict.fromkeys([*spec.key, *columns])
    )
    required_cols = {
        *output_cols,
        *(column.source for column in spec.derived if column.name in output_cols),
    }
    value_cols = spec.value_columns
    n_sort_cols = max(
        (
            position
            for position, name in enumerate(value_cols, 1)
            if name in required_cols
        ),
        default=0,
    )
    deduped_df = dedupe(
        raw_df.filter(spec.is_valid()).select(*spec.key, *value_cols[:n_sort_cols]),
        spec.key,
    )
    return add_derived_columns(deduped_df, spec).select(*output_cols)


def add_derived_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the spec's derived columns whose source columns are present."""
    computable = [column for column in spec.derived if column.source in df.columns]
    return df.withColumns(
        {column.name: column.compute(F.col(column.source)) for column in computable}
    )


def find_duplicate_candidates(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the valid rows with a duplicate key, possibly including a few false positives."""
    return split_duplicate_candidates(raw_df.filter(spec.is_valid()), spec.key)[0]


def rejected_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return exactly the rows that `clean` drops, including duplicates, with all raw columns and a `reason`."""
    df = raw_df.select(*spec.columns)
    rejected_df = find_dropped_rows(
        df,
        spec.key,
        find_hot_keys(df.filter(spec.is_valid()), spec.key),
        ~spec.is_valid(),
    )
    return rejected_df.withColumn(
        "reason", F.coalesce(spec.rejection_reason(), F.lit(DUPLICATE))
    )
