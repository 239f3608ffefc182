"""Strict decoding of feed lines into typed readings.

A line is a reading when it is one JSON object whose ``time`` is a string in one of the accepted
local date-time forms naming a real calendar instant, whose ``name`` is a JSON string, whose ``pm``
is a JSON integer within 32 bits, and whose other measures (``dewp``, ``humi``, ``pres``, ``temp``)
are such integers, null or absent.  Unknown keys are ignored.

Decoding is one ``from_json`` call with an explicit schema, evaluated in the JVM:

* measures are declared ``INT``: a quoted, fractional, exponent or out-of-range number makes the
  record corrupt, which the ``_corrupt_record`` field reports;
* ``name`` is declared ``VARIANT`` so that a number or object given as a name can be told apart from
  a string (Spark would otherwise render it as text);
* single-quoted strings and NaN/Infinity tokens are switched off, as JSON does not allow them;
* ``time`` is read as text, checked against the accepted forms, normalised to
  ``yyyy-MM-dd HH:mm:ss[.ffffff]`` and cast with ``try_cast``, which yields NULL for impossible dates
  such as February 30.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("dewp", "humi", "pres", "temp")

READING_SCHEMA = (
    "time STRING, name VARIANT, dewp INT, humi INT, pres INT, temp INT, pm INT, _corrupt_record STRING"
)

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# Accepted time forms: date, then 'T' or one space, then HH, HH:mm, HH:mm:ss or HH:mm:ss.f (1-6 digits).
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}(:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?\z"


def parse_local_time(text: Column) -> Column:
    """Text in an accepted form → TIMESTAMP_NTZ; NULL for other forms and impossible dates."""
    spaced = F.regexp_replace(text, "T", " ")
    full = (
        F.when(F.length(spaced) == 13, F.concat(spaced, F.lit(":00:00")))
        .when(F.length(spaced) == 16, F.concat(spaced, F.lit(":00")))
        .otherwise(spaced)
    )
    return F.when(text.rlike(TIME_PATTERN), full.try_cast("timestamp_ntz"))


def one_json_value(text: Column) -> Column:
    """Whether a text is one JSON value with nothing after it, given that a JSON object starts it.

    In an array, a second value or a stray brace shows.  A stray bracket would close the array unseen, so a
    text with brackets is also tried as a member of an object.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    member = F.size(F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))) == 1
    return alone & (~text.contains("]") | member)


def decode_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded fields and an ``accepted`` flag to each feed line.

    Adds ``time TIMESTAMP_NTZ, name STRING, dewp, humi, pres, temp, pm INT`` and ``accepted BOOLEAN``;
    the fields are only meaningful where ``accepted`` is true.
    """
    rec = F.from_json(F.col(value_col), READING_SCHEMA, JSON_OPTIONS)
    decoded = lines.withColumn("__r", rec)
    time = parse_local_time(F.col("__r.time"))
    name_is_string = F.schema_of_variant(F.col("__r.name")) == F.lit("STRING")
    accepted = (
        F.col("__r").isNotNull()
        & F.col("__r._corrupt_record").isNull()
        & time.isNotNull()
        & F.coalesce(name_is_string, F.lit(False))
        & F.col("__r.pm").isNotNull()
        & one_json_value(F.col(value_col))
    )
    return decoded.select(
        *[c for c in lines.columns],
        time.alias("time"),
        F.col("__r.name").cast("string").alias("name"),
        *[F.col(f"__r.{m}").alias(m) for m in MEASURES],
        F.col("__r.pm").alias("pm"),
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
    )


def accepted_readings(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Feed lines that are well-formed readings, as ``line columns + time, name, measures, pm``."""
    decoded = decode_lines(lines, value_col)
    keep = [c for c in lines.columns if c != value_col]
    return decoded.where("accepted").select(*keep, "time", "name", *MEASURES, "pm")


def rejected_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Feed lines that are not well-formed readings, unchanged, for quarantine and replay."""
    decoded = decode_lines(lines, value_col)
    return decoded.where(~F.col("accepted")).select(*lines.columns)
