"""Writes by date and merges deal their rows out anew, whatever the size of the input's parts."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from civicpulse.operators.normalize import latest_records
from civicpulse.sources.csv import write_daily_csv
from civicpulse.sources.daily import read_daily, write_daily


def made_up(spark):
    day = F.timestamp_seconds(F.col("id") % 3 * 86400)
    return spark.range(0, 600, 1, 6).select(F.col("id").cast("string").alias("tweet_id"), day.alias("created_at"))


def test_daily_folders_get_few_files(spark, scratch_dir):
    write_daily(made_up(spark), f"{scratch_dir}/daily")
    assert len(glob.glob(f"{scratch_dir}/daily/created_date=*/*.parquet")) == 3
    assert read_daily(spark, f"{scratch_dir}/daily").count() == 600


def test_daily_csv_folders_get_few_files(spark, scratch_dir):
    write_daily_csv(made_up(spark), f"{scratch_dir}/csv")
    assert len(glob.glob(f"{scratch_dir}/csv/created_date=*/*.csv")) == 3


def test_whole_rows_are_sorted_after_the_shuffle(spark, capsys):
    latest_records(made_up(spark), order="created_at").explain()
    plan = capsys.readouterr().out
    assert "Sort [" not in plan[plan.index("Exchange hashpartitioning"):]
