"""Running sums: every batch counts once, few folders are read, repeated batches change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicpulse.streaming.sums import parts_of_total, read_total, store_sums


def add(sums):
    return sums.groupBy("key").agg(F.sum("n").alias("n"))


def test_few_folders_make_up_the_total():
    assert [parts_of_total(batch) for batch in (-1, 0, 1, 2, 6, 7)] == [[], [0], [1], [2, 1], [6, 5, 3], [7]]
    assert max(len(parts_of_total(batch)) for batch in range(100_000)) <= 17


def test_every_batch_counts_once(spark, scratch_dir):
    def batch_sums(batch):
        rows = [("each", 1), (f"only {batch}", batch)] if batch not in (-1, 5) else []
        return spark.createDataFrame(rows, "key string, n bigint").coalesce(1)

    want = {}
    for batch in range(-1, 9):
        for _ in range(2 if batch in (3, 7) else 1):  # repeated after a failure
            store_sums(batch_sums(batch), add, scratch_dir, batch)
        for key, n in batch_sums(batch).collect():
            want[key] = want.get(key, 0) + n
        assert dict(map(tuple, read_total(spark, add, scratch_dir).collect())) == want
    store_sums(batch_sums(-1), add, scratch_dir, -1)  # the job starts again
    assert dict(map(tuple, read_total(spark, add, scratch_dir).collect())) == want
