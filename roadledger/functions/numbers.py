"""Expressions for numeric parsing, range checks, rates and totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def to_int(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer, returning null for anything else, including padded strings."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def to_float(text: Column) -> Column:
    """Parse a finite float, returning null for anything else, such as `NaN`, `1,5` or `1e999`."""
    number = text.try_cast("float")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def within(value: Column, low: int, high: int) -> Column:
    """Return the value if it is within the inclusive bounds, otherwise null."""
    return F.when(value.between(low, high), value)


def rate_per(numerator: Column, denominator: Column, scale: int = 100) -> Column:
    """Return the rate per `scale` units of the denominator, or 0 if the denominator is null or not positive."""
    return F.when(denominator > 0, numerator / denominator * scale).otherwise(0.0)


def total(column: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
