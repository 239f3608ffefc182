"""Per-reading JSON report.

A report is one compact JSON object with these keys, in this order:
``time`` (the reading's hour, ``yyyy-MM-dd HH``), ``city name``, ``temperature``, ``humidity``,
``pm2.5`` and ``average pm2.5`` (the running mean, written with exactly six decimals, rounded half
away from zero).  NULL measures are written as ``null``; non-ASCII text is written as UTF-8, quotes
and backslashes are escaped.  ``to_json`` does the escaping; the mean is cast to ``DECIMAL(38,6)`` so
that it prints with six decimals (``20.000000``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report keys in output order.
REPORT_KEYS = ("time", "city name", "temperature", "humidity", "pm2.5", "average pm2.5")

HOUR_LENGTH = len("yyyy-MM-dd HH")


def format_hour(time: Column) -> Column:
    """Render a local timestamp to the hour, minutes dropped: ``2023-03-14 05``."""
    return F.left(time.cast("timestamp_ntz").cast("string"), F.lit(HOUR_LENGTH))


def six_decimals(x: Column) -> Column:
    """A double as a decimal with six places, rounded half away from zero."""
    return x.cast("decimal(38,6)")


def report_json(time: Column, name: Column, temp: Column, humi: Column, pm: Column, avg_pm: Column) -> Column:
    """Compact JSON report of one reading and the running mean it carries."""
    fields = [
        format_hour(time).alias(REPORT_KEYS[0]),
        name.alias(REPORT_KEYS[1]),
        temp.alias(REPORT_KEYS[2]),
        humi.alias(REPORT_KEYS[3]),
        pm.alias(REPORT_KEYS[4]),
        six_decimals(avg_pm).alias(REPORT_KEYS[5]),
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
