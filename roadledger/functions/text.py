"""Normalisation of manually entered text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadledger.functions.numbers import to_int

_SPACES_PATTERN = "[ \N{NO-BREAK SPACE}]+"
_HOUSE_NUMBER_PATTERN = r"\A[0-9]+ "
_KILOMETRE_MARKER_PATTERN = r"\A[0-9]{1,6}\z"
_SINGLE_DIGIT_PATTERN = r"\A([0-9])\z"
_COMMUNE_PREFIX_PATTERN = r"\A(9[78][0-9]|[0-9][0-9AB])"


def street_name(address: Column) -> Column:
    """Collapse spaces, strip the house number and uppercase the address, returning null if the result is empty."""
    normalised = F.trim(F.regexp_replace(address, _SPACES_PATTERN, " "))
    return F.nullif(
        F.upper(F.regexp_replace(normalised, _HOUSE_NUMBER_PATTERN, "")), F.lit("")
    )


def kilometre_of(marker: Column) -> Column:
    """Parse a kilometre marker of one to six digits, returning null for placeholders such as `(1)`."""
    return F.when(marker.rlike(_KILOMETRE_MARKER_PATTERN), to_int(marker))


def tidy_department(code: Column) -> Column:
    """Normalise a department code to the official format: trimmed, uppercased and zero-padded to two digits."""
    return F.regexp_replace(F.upper(F.trim(code)), _SINGLE_DIGIT_PATTERN, "0$1")


def department_of_commune(code: Column) -> Column:
    """Extract the department prefix from a commune code: three characters overseas, two elsewhere."""
    return F.nullif(F.regexp_extract(code, _COMMUNE_PREFIX_PATTERN, 1), F.lit(""))
