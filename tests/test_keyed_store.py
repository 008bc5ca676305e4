"""Merging into a bucketed store: only changed buckets are rewritten, failures change nothing."""

from __future__ import annotations

import os

import pytest

from civicpulse.sources.keyed_store import latest_version, merge_latest, read_folders

ROWS = "id string, at int, value string"


def test_merges_rewrite_only_changed_buckets(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    schema = spark.createDataFrame([], ROWS).schema

    def merge(rows):
        return merge_latest(spark.createDataFrame(rows, ROWS), store, "id", "at", buckets=16)

    def read():
        return {row.id: (row.at, row.value) for row in read_folders(spark, store, latest_version(spark, store).folders, schema).collect()}

    assert latest_version(spark, store) is None
    assert merge([]) == 0 and read() == {}
    first = [(str(i), 5, "first") for i in range(100)] + [(None, 5, "no id")]
    assert merge(first + first[:10]) == 1
    want = {key: (at, value) for key, at, value in first}
    assert read() == want
    before = latest_version(spark, store).folders

    assert merge(first) == 1  # repeated
    assert merge([("7", 4, "older"), ("8", 5, "first")]) == 1
    assert merge([("7", 6, "newer"), ("8", 4, "older"), ("7", 3, "older")]) == 2
    want["7"] = (6, "newer")
    assert read() == want
    after = latest_version(spark, store).folders
    assert sum(a != b for a, b in zip(before, after, strict=True)) == 1


def test_failed_merge_leaves_the_version_in_use(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    rows = spark.createDataFrame([("1", 1, "a")], ROWS)
    merge_latest(rows, store, "id", "at", buckets=4)
    # Stands for another merge that has taken the next version.
    os.makedirs(os.path.join(store, "version=1"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        merge_latest(spark.createDataFrame([("1", 2, "b")], ROWS), store, "id", "at", buckets=4)
    version = latest_version(spark, store)
    assert version.version == 0
    assert [r.value for r in read_folders(spark, store, version.folders, rows.schema).collect()] == ["a"]
