"""Local wall-clock times as numbers, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_number(time: Column) -> Column:
    """Hours of the local calendar from 1970-01-01 00:00 to a timestamp without zone."""
    return F.unix_date(time.cast("date")).cast("long") * 24 + F.hour(time)


def minute_number(time: Column) -> Column:
    """Minutes of the local calendar from 1970-01-01 00:00 to a timestamp without zone."""
    return hour_number(time) * 60 + F.minute(time)


def hour_start(number: Column) -> Column:
    """The timestamp without zone at which a numbered hour starts."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), number.cast("int"))
