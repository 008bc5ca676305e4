"""The CSV exchange dialect: raw daily exports in, posts and scored posts out.

Dialect: a header row, comma separator, '"' as both quote and escape,
multi-line quoted fields, and ``NA`` for NULL and for empty strings. Arrays
travel as compact JSON text. Each written table gets its schema stored in a
``_schema`` folder beside the data; names starting with '_' are skipped by
scans, so the data folder still reads as one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.functions.json import decode_string_array, encode_string_array
from civicpulse.functions.text import tidy_string
from civicpulse.functions.time import utc_date
from civicpulse.schemas import POST_COLUMNS, RAW_SCHEMA, SCORED_COLUMNS
from civicpulse.sources.staging import by_folder

NULL_TOKEN = "NA"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
SCHEMA_FOLDER = "_schema"
DATE_COLUMN = "created_date"

DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": NULL_TOKEN,
    "timestampFormat": TIMESTAMP_FORMAT,
}


def read_raw_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw daily exports with the fixed 16-column schema; ``NA`` reads as NULL."""
    return spark.read.options(**DIALECT).schema(RAW_SCHEMA).csv(paths)


COLLECTION_COLUMN = "collected_on"


def read_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Raw daily exports in one folder per collection date, with that date as ``collected_on``."""
    schema = T.StructType([*RAW_SCHEMA.fields, T.StructField(COLLECTION_COLUMN, T.DateType())])
    return spark.read.options(**DIALECT).schema(schema).csv(folder)


def write_schema(spark: SparkSession, schema: T.StructType, folder: str) -> None:
    """Store a schema as JSON in ``<folder>/_schema`` (one small text file)."""
    spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1).write.mode(
        "errorifexists"
    ).text(f"{folder}/{SCHEMA_FOLDER}")


def read_schema(spark: SparkSession, folder: str) -> T.StructType:
    row = spark.read.text(f"{folder}/{SCHEMA_FOLDER}").first()
    return T.StructType.fromJson(__import__("json").loads(row[0]))


def _as_text_arrays(df: DataFrame) -> DataFrame:
    return df.select(*[
        encode_string_array(f.name).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
        for f in df.schema.fields
    ])


def write_daily_csv(df: DataFrame, folder: str, ts: str = "created_at") -> None:
    """Write one CSV folder per UTC creation date; fail if ``folder`` exists.

    Arrays become JSON text (NULL when empty); NULL and empty strings become NA.
    The stored schema is the written one, arrays as strings.
    """
    flat = _as_text_arrays(df)
    dated = flat.withColumn(DATE_COLUMN, utc_date(ts))
    (by_folder(dated, DATE_COLUMN).write.mode("errorifexists").options(**DIALECT).option("emptyValue", NULL_TOKEN)
     .partitionBy(DATE_COLUMN).csv(folder))
    write_schema(df.sparkSession, flat.schema, folder)


def read_daily_csv(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Read a folder written by ``write_daily_csv`` typed by its stored schema."""
    schema = read_schema(spark, folder)
    df = spark.read.options(**DIALECT).schema(schema).csv(folder)
    return df.select(*(columns or [f.name for f in schema.fields]))


def write_posts_csv(posts: DataFrame, folder: str) -> None:
    write_daily_csv(posts.select(*POST_COLUMNS), folder)


def read_posts_csv(spark: SparkSession, folder: str, decode: bool = True) -> DataFrame:
    """Posts read back; ``decode`` parses the JSON arrays again."""
    df = read_daily_csv(spark, folder, POST_COLUMNS)
    if decode:
        df = df.withColumns({c: decode_string_array(c) for c in ("hashtags", "mentions")})
    return df


def write_scored_csv(scored: DataFrame, folder: str) -> None:
    """Scored posts as daily CSV folders; strings lose their edge whitespace."""
    strings = {name for name, kind in scored.dtypes if kind == "string"}
    write_daily_csv(scored.select(*[tidy_string(c).alias(c) if c in strings else c for c in SCORED_COLUMNS]), folder)


def read_scored_csv(spark: SparkSession, folder: str) -> DataFrame:
    return read_daily_csv(spark, folder, SCORED_COLUMNS)
