"""Stored tables of the sensor warehouse.

Each table is a Parquet dataset ``<folder>/<name>.parquet``.  Readers project the documented columns
with their documented types, so later operators see a fixed schema and the scan reads only what a
job uses (Catalyst prunes the rest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READING_LINES_COLUMNS = {
    "line_id": "bigint",
    "batch_id": "bigint",
    "arrived_at": "timestamp",
    "value": "string",
}
READINGS_COLUMNS = {
    "reading_id": "bigint",
    "time": "timestamp_ntz",
    "name": "string",
    "dewp": "int",
    "humi": "int",
    "pres": "int",
    "temp": "int",
    "pm": "int",
}
CSV_LINES_COLUMNS = {"line_id": "bigint", "file_name": "string", "line_no": "bigint", "line": "string"}
SERIES_POINTS_COLUMNS = {"series": "string", "idx": "bigint", "y": "double"}
MEAN_PARTIALS_COLUMNS = {
    "partial_id": "bigint",
    "name": "string",
    "day": "date",
    "task_id": "int",
    "n": "bigint",
    "mean": "double",
}

TABLE_COLUMNS = {
    "reading_lines": READING_LINES_COLUMNS,
    "readings": READINGS_COLUMNS,
    "csv_lines": CSV_LINES_COLUMNS,
    "series_points": SERIES_POINTS_COLUMNS,
    "mean_partials": MEAN_PARTIALS_COLUMNS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its documented column types."""
    df = spark.read.parquet(table_path(folder, name))
    columns = TABLE_COLUMNS.get(name)
    if columns is None:
        return df
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])


def reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reading_lines")


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_lines")


def series_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "series_points")


def mean_partials(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mean_partials")
