"""The whole pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from civicpulse.sources.staging import stored

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def written(spark, folder, rows):
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")


def test_result_keeps_the_order_of_the_mix(spark, scratch_dir):
    rng = random.Random(9)
    words = [f"{a}{b}" for a in ("river", "stone", "cloud", "garden", "window") for b in ("s", "ed", "ing", "er", "", "ly")]
    rows = []
    for i in range(240):
        text = " ".join(" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(rng.choice([3, 8, 30])))
        rows.append((i, text, "en", rng.choice(["web", "books", "news"]), len(text)))
    rows += [(900, None, "en", "web", None), (901, "", None, None, 0), rows[0]]
    written(spark, scratch_dir, rows)

    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stored(stage(spark, docs, scratch_dir), "stage")
    mixed = [r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, scratch_dir).collect()]
    found = corpus_pipeline.run(spark, scratch_dir).orderBy("position").collect()
    assert len(mixed) > 240 and [r.doc_id for r in found] == mixed
    assert len({r.position for r in found}) == len(found)
    assert all(len(r.ids) > 0 for r in found)


def test_empty_table(spark, scratch_dir):
    written(spark, scratch_dir, [])
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
