"""Physical plans: no Python workers, no cartesian products, pruned and bounded scans."""

from __future__ import annotations

import pytest

from civicpulse.plans import corpus, opinion, quality, timeline

CORE = [
    corpus.ingest_raw_posts, corpus.top_hashtags, corpus.top_hashtags_by_day, corpus.top_posts,
    corpus.daily_counts, opinion.enrich_sentiment, opinion.electoral_tally, opinion.top_supporters,
    opinion.emotion_profile_by_cohort, opinion.daily_report, quality.upsert_posts, timeline.account_hashtags,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", CORE, ids=lambda q: q.__name__)
def test_no_python_and_no_cartesian(spark, small_dir, query):
    plan = plan_of(query(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_top_k_plans_as_bounded_heap(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_of(corpus.top_hashtags(spark, small_dir))


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = corpus.language_counts(spark, small_dir)
    scan = [ln for ln in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in ln]
    assert scan and "ReadSchema: struct<lang:string>" in scan[0]


def test_states_are_joined_only_where_they_are_read(spark, small_dir):
    assert "Join" not in plan_of(corpus.device_counts(spark, small_dir))
    assert "Join" in plan_of(corpus.state_counts(spark, small_dir))
