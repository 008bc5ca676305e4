"""Posts of one common place are given their state by many tasks. All rows are made up."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicpulse.functions.location import state_codes, with_state

SMALL_TASKS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(params=["10m", "-1"], ids=["few codes", "codes too many to broadcast"])
def small_tasks(spark, request):
    settings = {**SMALL_TASKS, "spark.sql.autoBroadcastJoinThreshold": request.param}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_a_common_place_is_no_single_task(spark, small_tasks):
    place = F.when(F.col("id") % 10 == 0, F.concat(F.lit("Hut "), F.col("id"), F.lit(", Ohio"))).otherwise("Albany, New York")
    ids = spark.createDataFrame([(i,) for i in range(20000)], "id long").repartition(8)
    posts = ids.select(F.col("id").cast("string").alias("tweet_id"), F.sha2(F.col("id").cast("string"), 256).alias("user_id"), place.alias("place"))
    aliases = spark.createDataFrame([("New York", "NY"), ("Ohio", "OH")], "alias string, code string")
    found = with_state(posts, state_codes(posts.select(F.col("place").alias("location")), aliases))
    rows = found.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(r.location for r in rows) == {"NY": 18000, "OH": 2000}
    assert max(Counter(r.task for r in rows).values()) < 9000
