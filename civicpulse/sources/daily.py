"""Parquet tables in one folder per UTC creation date, with their schema stored beside them.

A job that reads a range of dates opens only those folders, and reads the stored schema
instead of inferring one, so an empty table keeps its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicpulse.functions.time import utc_date
from civicpulse.sources.csv import DATE_COLUMN, read_schema, write_schema
from civicpulse.sources.staging import by_folder


def write_daily(df: DataFrame, folder: str, ts: str = "created_at") -> None:
    """Write ``df`` to ``folder``; fail if that exists. Rows without ``ts`` get a folder of their own."""
    by_folder(df.withColumn(DATE_COLUMN, utc_date(ts)), DATE_COLUMN).write.mode("errorifexists").partitionBy(DATE_COLUMN).parquet(folder)
    write_schema(df.sparkSession, df.schema, folder)


def read_daily(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of a table written by ``write_daily``, with the columns it was given."""
    schema = read_schema(spark, folder)
    return spark.read.schema(schema).parquet(folder).select(*schema.names)
