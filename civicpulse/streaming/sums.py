"""Running sums over micro-batches, read from few folders however many batches there were.

The folder of batch ``b`` holds the sums of a run of batches that ends with ``b``: of it alone,
or of the last 2, 4, 8 and so on, where ``b + 1`` is a multiple of that (a Fenwick tree). The
total is then made up of at most log2(b + 1) + 1 folders, and each batch's sums are written
about as many times. Earlier folders are never changed, so a batch can be repeated after a
failure. Batch -1 stands for the time before the first one.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Merge = Callable[[DataFrame], DataFrame]


def parts_of_total(batch: int) -> list[int]:
    """The batches whose folders together cover every batch up to ``batch``, latest first."""
    parts, count = [], batch + 1
    while count > 0:
        parts.append(count - 1)
        count &= count - 1
    return parts


def _read(spark: SparkSession, folder: str, batches: list[int]) -> DataFrame:
    return spark.read.parquet(*[f"{folder}/sums/batch={batch}" for batch in batches])


def store_sums(sums: DataFrame, merge: Merge, folder: str, batch: int) -> None:
    """Store the sums of one batch; ``merge`` adds up rows of the same group and keeps the columns."""
    covered_from = (batch + 1) & batch
    earlier = [part for part in parts_of_total(batch - 1) if part >= covered_from]
    if earlier:
        sums = merge(sums.unionByName(_read(sums.sparkSession, folder, earlier)))
    sums.write.mode("overwrite").parquet(f"{folder}/sums/batch={batch}")
    # Readers take a batch into account once this mark exists, so they never see half of it.
    sums.sparkSession.range(1).coalesce(1).write.mode("overwrite").parquet(f"{folder}/done/batch={batch}")


def read_total(spark: SparkSession, merge: Merge, folder: str, batch: int | None = None) -> DataFrame:
    """The sums over all batches up to ``batch``, by default the latest that is complete."""
    if batch is None:
        marks = spark.read.schema("id bigint").parquet(f"{folder}/done").inputFiles()
        batch = max(int(re.search(r"/batch=(-?\d+)/", mark)[1]) for mark in marks)
    return merge(_read(spark, folder, parts_of_total(batch) or [-1]))
