"""The daily batch on a few CSV records, all made up for this test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from civicpulse.plans.collection import ingest_collection, run_collection
from civicpulse.schemas import RAW_SCHEMA
from civicpulse.sources.daily import read_daily
from civicpulse.sources.tables import TableSet

FIRST_DAY = '''1,2028-10-02T23:59:59.000001Z,7,"I love Hale, a ""great"" one
on two lines #vote",NA,1,2,NA,"<a href=""x"">Web App</a>",false,en,"Albany, NY",NA,NA,NA,ann
1,2028-10-02T23:59:59.000001Z,7,"I love Hale, a ""great"" one
on two lines #vote",NA,1,2,NA,"<a href=""x"">Web App</a>",false,en,"Albany, NY",NA,NA,NA,ann
2,2028-10-01T00:00:00.000000Z,8,"RT @bob: ¿qué? 🗳️",'[]',0,0,NA,NA,NA,es,NA,NA,NA,NA,NA
3,NA,8,text,NA,0,0,NA,NA,NA,en,NA,NA,NA,NA,cy
'''
SECOND_DAY = '''4,2028-10-01T05:00:00.000000Z,9,"  ",NA,0,0,NA,NA,NA,en,NA,NA,NA,NA,cy
5,2028-10-01T05:00:00.000000Z,9,weather,"[""a"",""b""]",0,0,NA,NA,NA,en," NY ",NA,NA,NA,cy
'''


@pytest.fixture()
def files(scratch_dir):
    for date, rows in (("2028-10-02", FIRST_DAY), ("2028-10-03", SECOND_DAY)):
        os.makedirs(f"{scratch_dir}/in/collected_on={date}")
        with open(f"{scratch_dir}/in/collected_on={date}/part.csv", "w") as file:
            file.write(",".join(RAW_SCHEMA.names) + "\n" + rows)
    return f"{scratch_dir}/in"


def test_each_record_ends_in_one_place(spark, small_dir, scratch_dir, files):
    output = f"{scratch_dir}/run"
    report = run_collection(spark, files, TableSet(spark, small_dir), output)
    assert sorted(map(tuple, report.collect())) == [(dt.date(2028, 10, 2), 4, 2, 2, 2), (dt.date(2028, 10, 3), 2, 1, 1, 0)]
    reasons = {r.tweet_id: r.reason for r in spark.read.parquet(f"{output}/quarantine").collect()}
    assert reasons == {"2": "hashtags", "3": "created_at", "4": "text"}
    assert {d for d in os.listdir(f"{output}/posts") if "=" in d} == {"created_date=2028-10-02", "created_date=2028-10-01"}
    posts = {r.tweet_id: r for r in read_daily(spark, f"{output}/posts").collect()}
    assert posts["1"].text == 'I love Hale, a "great" one\non two lines #vote'
    assert (posts["1"].source, posts["1"].location, posts["1"].created_at.microsecond) == ("Web App", "NY", 1)
    assert (posts["5"].hashtags, posts["5"].location) == (["a", "b"], "NY")
    scored = read_daily(spark, f"{output}/scored").first()
    assert (scored.subject, scored.sentiment, scored.location) == ("hale", "positive", "NY")
    with pytest.raises(AnalysisException):
        run_collection(spark, files, TableSet(spark, small_dir), output)


def test_unchecked_ingest_keeps_every_record(spark, small_dir, scratch_dir, files):
    posts = ingest_collection(spark, files, TableSet(spark, small_dir), f"{scratch_dir}/posts")
    assert sorted(r.tweet_id for r in posts.collect()) == ["1", "1", "2", "3", "4", "5"]
    assert {r.tweet_id: r.text for r in posts.collect()}["2"] == "¿qué? 🗳️"
    with pytest.raises(AnalysisException):
        ingest_collection(spark, files, TableSet(spark, small_dir), f"{scratch_dir}/posts")
