"""Second judgement of rejected feed lines: why each was rejected, and its reading if the values are clear.

The first judgement is that of ``airseries.functions.parse``.  The second also takes numbers with a fraction or exponent,
numbers in quotes, and times like ``14/03/2023 05:00``.  Nothing is guessed: what is missing stays missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airseries.functions.parse import JSON_OPTIONS, MEASURES, one_json_value, parse_local_time

FIELDS = ("time", "name", *MEASURES, "pm")
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"


def rounded_number(text: Column) -> Column:
    """A number's text as a 32-bit whole number, halves rounded away from zero; NULL if it doesn't fit."""
    size = F.abs(text.try_cast("double"))
    # Only numbers of ordinary size are read digit by digit: exponents can ask for a billion digits.
    return F.when(size < 0.1, F.lit(0)).when(size < 1e10, text.try_cast("decimal(38,0)").try_cast("int"))


def judge_again(lines: DataFrame) -> DataFrame:
    """``reason``, ``recovered`` and the reading's fields for rejected lines (``value``); all columns of ``lines`` stay.

    ``reason`` is the first of ``not_object``, ``time``, ``name``, ``pm`` and ``measure`` that breaks a rule.  The fields
    ``time, name, dewp, humi, pres, temp, pm`` are NULL unless the line is ``recovered``.
    """
    schema = ", ".join(f"{c} VARIANT" for c in FIELDS) + ", _corrupt_record STRING"
    parsed = lines.withColumn("__r", F.from_json("value", schema, JSON_OPTIONS))
    kind = {c: F.coalesce(F.schema_of_variant(F.col(f"__r.{c}")), F.lit("VOID")) for c in FIELDS}
    text = {c: F.col(f"__r.{c}").cast("string") for c in FIELDS}
    whole = lambda c: (kind[c] == "BIGINT") & text[c].try_cast("int").isNotNull()
    is_object = F.col("__r._corrupt_record").isNull() & F.json_object_keys("value").isNotNull() & one_json_value(F.col("value"))

    def number(c: str) -> Column:
        plain = (kind[c] == "BIGINT") | (kind[c] == "DOUBLE") | kind[c].startswith("DECIMAL")
        return F.when(plain | ((kind[c] == "STRING") & text[c].rlike(JSON_NUMBER)), rounded_number(text[c]))

    measures_whole, measures_clear = F.lit(True), F.lit(True)
    for c in MEASURES:
        measures_whole &= (kind[c] == "VOID") | whole(c)
        measures_clear &= (kind[c] == "VOID") | number(c).isNotNull()
    strict_time = parse_local_time(text["time"])
    time = F.coalesce(strict_time, parse_local_time(F.when(text["time"].rlike(DAY_FIRST), F.regexp_replace(text["time"], DAY_FIRST, "$3-$2-$1 $4"))))
    no = lambda rule: ~F.coalesce(rule, F.lit(False))
    reason = (
        F.when(no(is_object), "not_object")
        .when(strict_time.isNull(), "time")
        .when(kind["name"] != "STRING", "name")
        .when(no(whole("pm")), "pm")
        .when(no(measures_whole), "measure")
    )
    clear = is_object & time.isNotNull() & (kind["name"] == "STRING") & number("pm").isNotNull() & measures_clear
    judged = parsed.select(
        *lines.columns, reason.alias("reason"), F.coalesce(clear, F.lit(False)).alias("recovered"),
        time.alias("time"), text["name"].alias("name"), *[number(c).alias(c) for c in (*MEASURES, "pm")],
    )
    return judged.select(*lines.columns, "reason", "recovered", *[F.when(F.col("recovered"), F.col(c)).alias(c) for c in FIELDS])
