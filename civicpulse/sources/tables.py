"""Reading the engine's input tables from a folder of Parquet files.

Every table is read with a declared schema where one is fixed, so a folder of
daily exports cannot change a column's type by accident. Paths are always
arguments; nothing here knows where data lives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicpulse.schemas import RAW_SCHEMA_COLLECTED, TIMELINE_STORED_SCHEMA

CONTENDERS_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("handle", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("account_id", T.StringType()),
])
ALIASES_SCHEMA = T.StructType([T.StructField("alias", T.StringType()), T.StructField("code", T.StringType())])
WEIGHTS_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("votes", T.IntegerType()),
])
TONE_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("role", T.StringType()),
])
EMOTION_SCHEMA = T.StructType([T.StructField("token", T.StringType()), T.StructField("emotion", T.StringType())])

SCHEMAS = {
    "tweet_raw": RAW_SCHEMA_COLLECTED,
    "account_timeline": TIMELINE_STORED_SCHEMA,
    "contenders": CONTENDERS_SCHEMA,
    "state_aliases": ALIASES_SCHEMA,
    "state_weights": WEIGHTS_SCHEMA,
    "tone_lexicon": TONE_SCHEMA,
    "emotion_lexicon": EMOTION_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema, if it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


class TableSet:
    """The tables of one folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
