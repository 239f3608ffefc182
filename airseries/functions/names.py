"""One spelling for each city."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from airseries.session import ensure_on_executors


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in Unicode's composed form (NFC), in which equal letters have equal code points."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def plain_name(name: Column) -> Column:
    """What two spellings of a city have in common: composed letters, single spaces between words, lower case."""
    return F.lower(F.trim(F.regexp_replace(composed(name), r"\p{IsWhite_Space}+", " ")))


def city_names(spellings: DataFrame) -> DataFrame:
    """``name, city, readings`` for each spelling in ``spellings`` (``name, readings``), whose repeated names are added up.

    ``city`` is the most frequent spelling of the same city, the first by code points among equals.  Accents, punctuation
    and digits keep cities apart.  Rows without a name are left out.
    """
    ensure_on_executors(spellings.sparkSession)
    counted = spellings.where("name is not null").groupBy("name").agg(F.sum("readings").alias("readings"))
    plain = counted.withColumn("plain", plain_name(F.col("name")))
    first = F.min(F.struct(-F.col("readings"), F.col("name").alias("city")))
    return plain.join(plain.groupBy("plain").agg(first["city"].alias("city")), "plain").select("name", "city", "readings")


def with_city_names(rows: DataFrame, names: DataFrame) -> DataFrame:
    """``rows`` with each ``name`` replaced by its city's, from the table of ``city_names``; unknown names stay."""
    known = names.select("name", "city")
    return rows.join(known, "name", "left").withColumn("name", F.coalesce("city", "name")).select(*rows.columns)
