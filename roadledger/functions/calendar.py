"""Date, time and age expressions built from an accident record's year, month, day and time fields.

Source times are local wall-clock times, so nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadledger.functions.numbers import to_int, within

FIRST_YEAR, LAST_YEAR = 2000, 2099
MAX_AGE = 110

_WHITESPACE = " \t\n\x0b\f\r"
_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"
_HOUR_PATTERN = r"\A([01]?[0-9]|2[0-3])\z"


def hour_of(hrmn: Column) -> Column:
    """Parse the integer before the first colon, without a range check: `25:00` gives 25 and `0745` gives 745."""
    return to_int(F.btrim(F.substring_index(hrmn, ":", 1), F.lit(_WHITESPACE)))


def clock_hour(hrmn: Column) -> Column:
    """Parse the hour before the first colon, returning null unless it is one or two digits from 0 to 23."""
    hour = F.trim(F.substring_index(hrmn, ":", 1))
    return F.when(hour.rlike(_HOUR_PATTERN), hour.try_cast("int"))


def is_valid_time(hrmn: Column) -> Column:
    """Check whether the string is exactly HH:MM, from 00:00 to 23:59."""
    return hrmn.rlike(_TIME_PATTERN)


def accident_date() -> Column:
    """Build a date from `an`, `mois` and `jour`, returning null if it is invalid or outside 2000-2099."""
    return _make_timestamp(F.lit(0), F.lit(0)).cast("date")


def accident_time() -> Column:
    """Build a timestamp from the accident date and `hrmn`, returning null unless both are valid."""
    hrmn = F.col("hrmn")
    hour, minute = (F.substring(hrmn, start, 2).try_cast("int") for start in (1, 4))
    return F.when(is_valid_time(hrmn), _make_timestamp(hour, minute))


def to_minutes(timestamp: Column) -> Column:
    """Convert a local timestamp to minutes since the epoch, for subtraction and bucketing."""
    return F.timestamp_diff(
        "MINUTE", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp
    )


def age_at_accident() -> Column:
    """Return the accident year `an` minus the birth year `an_nais`, or null if outside 0 to `MAX_AGE`."""
    return within(F.col("an").cast("bigint") - F.col("an_nais"), 0, MAX_AGE).cast("int")


def _make_timestamp(hour: Column, minute: Column) -> Column:
    year = within(F.col("an"), FIRST_YEAR, LAST_YEAR)
    return F.try_make_timestamp_ntz(
        year, F.col("mois"), F.col("jour"), hour, minute, F.lit(0)
    )
