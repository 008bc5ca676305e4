"""A stored table with one current row per key, which batches are merged into.

Rows lie in buckets by a hash of their key. A merge writes the buckets that it changes to new
folders and then, as one small file, a new version: the list of every bucket's folder. Readers
see the old version or the new one, never a mixture, and a merge that fails leaves the old one
as it was. Folders that no version in use names may be deleted.

One merge may run on a store at a time; of two that overlap, the later one fails.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.operators.normalize import latest_records
from civicpulse.sources.staging import stored

VERSION = "version"
BUCKET = "bucket"
# Spark passes over names with a leading underscore, so reading the store itself lists its versions.
ROWS = "_rows"


def latest_version(spark: SparkSession, store: str) -> Row | None:
    """``version`` and ``folders`` (one per bucket, NULL if it has no rows), or None without a store."""
    try:
        versions = spark.read.parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return versions.orderBy(F.desc(VERSION)).first()


def read_folders(spark: SparkSession, store: str, folders: list[str | None], schema: T.StructType) -> DataFrame:
    """The rows of the given bucket folders."""
    paths = [f"{store}/{folder}" for folder in folders if folder is not None]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_latest(rows: DataFrame, store: str, key: str, order: str, buckets: int) -> int:
    """Merge ``rows`` into ``store`` and return the number of its version.

    A stored row is replaced only by one with a later ``order`` value, so batches may come in
    any order. Only buckets with such rows or new keys are rewritten; without any, the version
    stays. ``buckets`` holds for a new store, which keeps the number: choose it so that a bucket
    of the full table is some hundred megabytes.
    """
    spark, schema = rows.sparkSession, rows.schema
    current = latest_version(spark, store)
    folders = [None] * buckets if current is None else list(current.folders)
    bucket = F.pmod(F.xxhash64(key), F.lit(len(folders))).cast("int")
    batch = stored(latest_records(rows, key, order).withColumn(BUCKET, bucket), "merge-batch")

    touched = [row[0] for row in batch.select(BUCKET).distinct().collect()]
    known = read_folders(spark, store, [folders[b] for b in touched], schema)
    known = known.select(F.col(key).alias("known_key"), F.col(order).alias("known_order"))
    compared = batch.join(known, F.col(key).eqNullSafe(F.col("known_key")), "left")
    newer = compared.where(F.col("known_order").isNull() | (F.col(order) > F.col("known_order")))
    changed = [row[0] for row in newer.select(BUCKET).distinct().collect()]
    if current is not None and not changed:
        return current[VERSION]

    if changed:
        before = read_folders(spark, store, [folders[b] for b in changed], schema).withColumn(BUCKET, bucket)
        # Grouping by bucket and key needs no further shuffle after the one by bucket.
        together = before.unionByName(batch.where(F.col(BUCKET).isin(changed))).repartition(BUCKET)
        merged = together.groupBy(BUCKET, F.col(key).alias("merged_key")).agg(F.max_by(F.struct(*schema.names), order).alias("row"))
        written = f"{ROWS}/{uuid.uuid4().hex}"
        merged.select(BUCKET, "row.*").write.partitionBy(BUCKET).parquet(f"{store}/{written}")
        for b in changed:
            folders[b] = f"{written}/{BUCKET}={b}"
    version = 0 if current is None else current[VERSION] + 1
    listed = spark.createDataFrame([(folders,)], "folders array<string>").coalesce(1)
    listed.write.mode("errorifexists").parquet(f"{store}/{VERSION}={version}")
    return version
