"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked if their sets of word shingles overlap enough. To find
candidates, each document gets two small collections of keys, each key made of a few
minhashes. Every pair of a key from the first and a key from the second collection is
the key of one hash table. So 8 + 8 keys serve 64 tables, and the number of minhashes
is about the square root of what separate tables would need.

A table's bucket is not expanded into all its pairs. Its members are compared with
its smallest and largest document. After that, members that are still in different
components are compared block by block, so no bucket loses a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.operators.components import connected_components
from civicpulse.llm.storage import stored
from civicpulse.llm.words import Words, slices, word_keys

WHITE = np.zeros(256, bool)
WHITE[list(b" \t\n\v\f\r")] = True


@dataclass(frozen=True)
class NearDuplicateRules:
    """Shingle length in words, least similarity in percent, and the shape of the tables.

    With the defaults, two documents of similarity 0.8 meet in a table with
    probability 0.9994, and of 0.9 with 0.9999999.
    """

    words: int = 5
    percent: int = 80
    keys: int = 8
    hashes_per_key: int = 2


def scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: list[str | None], length: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit keys.

    Words are runs without ASCII white space, A-Z in lower case. A text with fewer words
    than ``length`` has one shingle, all its words; one without words has none.
    """
    parts = [(t or "").encode().lower() for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n" + bytes(8), np.uint8)
    bounds = np.cumsum([1, *(len(p) + 1 for p in parts)])
    white = WHITE[data[:-8]]
    change = np.flatnonzero(white[1:] != white[:-1]) + 1
    words = Words(data, change[::2], change[1::2], np.zeros(0))
    keys = word_keys(words)
    first = np.searchsorted(words.starts, bounds)
    found = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        size = min(length, b - a)
        if size == 0:
            found.append(keys[:0])
            continue
        count = b - a - size + 1
        joined = np.full(count, size, np.uint64)
        for k in range(size):
            joined = scramble(joined + keys[a + k : a + k + count])
        found.append(np.unique(joined))
    return found


PROFILE = "doc_id long, n_shingles long, sum long, xor long, left array<long>, right array<long>"


def profiles(docs: DataFrame, rules: NearDuplicateRules) -> DataFrame:
    """Size, fingerprint and both key collections of each document's shingle set."""
    count = 2 * rules.keys * rules.hashes_per_key
    factors = np.random.default_rng(11).integers(1, 2**63, (2, count), dtype=np.uint64)
    factors[0] |= np.uint64(1)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch["text"].to_pylist(), rules.words)
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            some = np.flatnonzero(sizes)
            keys = np.zeros((len(sets), 2 * rules.keys), np.uint64)
            sums, xors = np.zeros((2, len(sets)), np.uint64)
            if len(some):
                every = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[some]
                sums[some] = np.add.reduceat(every, starts)
                xors[some] = np.bitwise_xor.reduceat(scramble(every), starts)
                for k in range(count):
                    least = np.minimum.reduceat(every * factors[0, k] + factors[1, k], starts)
                    at = k // rules.hashes_per_key
                    keys[some, at] = scramble(keys[some, at] + least)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(half).view(np.int64).ravel()), rules.keys).cast(pa.list_(pa.int64())) for half in (keys[:, : rules.keys], keys[:, rules.keys :])]
            columns = [batch["doc_id"], pa.array(sizes), pa.array(sums.view(np.int64)), pa.array(xors.view(np.int64)), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "sum", "xor", "left", "right"])

    return docs.select("doc_id", "text").mapInArrow(profile, PROFILE)


def shingle_table(docs: DataFrame, length: int) -> DataFrame:
    """The full shingle set of each document."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch["text"].to_pylist(), length)
            columns = [batch["doc_id"], pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(shingles, "doc_id long, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose full shingle sets are similar enough."""
    of_a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"))
    of_b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    together = F.size("sa") + F.size("sb") - common
    return pairs.join(of_a, "a").join(of_b, "b").where(100 * common >= percent * together).select("a", "b")


BLOCK_ROWS = 1000
BLOCK_SHINGLES = 250_000
CHUNK = 4096


def common_shingles(sets: pa.ChunkedArray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the sets at ``first`` with those at ``second``."""
    lists = sets.combine_chunks()
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    _, shingle, uses = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    several = uses > 1
    kept = several[shingle]
    shingle, owner = (np.cumsum(several) - 1)[shingle[kept]], owner[kept]
    order = np.argsort(shingle, kind="stable")
    shingle, owner = shingle[order], owner[order]
    common = np.zeros((len(first), len(second)), np.float32)
    for start in range(0, int(several.sum()), CHUNK):
        part = slice(*np.searchsorted(shingle, [start, start + CHUNK]))
        holds = np.zeros((len(lists), CHUNK), np.float32)
        holds[owner[part], shingle[part] - start] = 1
        common += holds[first] @ holds[second].T
    return common


def links_between_components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between ``members`` (``bucket``, ``node``, ``size``, ``component``)
    of one bucket that are in different components.

    Buckets are cut into blocks of bounded size. A task compares two blocks on their full
    sets at once, as a product of matrices, and only links leave it.
    """
    weight = F.greatest(F.count("*") / BLOCK_ROWS, F.sum("size") / BLOCK_SHINGLES)
    cut = members.groupBy("bucket").agg(F.ceil(weight).cast("int").alias("blocks"))
    placed = members.join(cut, "bucket").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "component")
    full = met.join(sets.select(F.col("doc_id").alias("node"), "shingles"), "node")

    def compare(group: pa.Table) -> pa.Table:
        node, component, block, low, high = (group[c].to_numpy() for c in ("node", "component", "block", "low", "high"))
        first, second = np.flatnonzero(block == low), np.flatnonzero(block == high)
        common = common_shingles(group["shingles"], first, second).astype(np.int64)
        sizes = group["shingles"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
        together = sizes[first][:, None] + sizes[second] - common
        linked = (100 * common >= percent * together) & (component[first][:, None] != component[second])
        x, y = np.nonzero(linked)
        a, b = node[first[x]], node[second[y]]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return full.groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id reachable over links, and ``kept`` marks
    that document. Documents without words, NULL texts included, are linked with
    nothing. Rows with equal doc_id count as one document. Other columns are ignored.
    """
    known = stored(profiles(docs, rules), "profiles")
    # Equal sets are one node of the graph, named after their smallest document.
    alike = ["sum", "xor", "n_shingles"]
    nodes = stored(known.where("n_shingles > 0").groupBy(*alike, "left", "right").agg(F.min("doc_id").alias("node")), "nodes")
    tables = F.flatten(F.transform("left", lambda x, i: F.transform("right", lambda y, j: F.xxhash64(x, y, i, j))))
    rows = nodes.select("node", F.col("n_shingles").alias("size"), F.posexplode(tables).alias("table", "key"))
    ends = rows.groupBy("key").agg(*(f(F.struct("node", "size")).alias(n) for f, n in ((F.min, "low"), (F.max, "high")))).where("low.node < high.node")
    shared = stored(rows.join(stored(ends, "buckets"), "key"), "members")

    def fit(x: str, y: str) -> Column:
        """Sets whose sizes differ too much cannot be similar enough."""
        return 100 * F.least(x, y) >= rules.percent * F.greatest(x, y)

    pairs = shared.select("node", "size", F.explode(F.array("low", "high")).alias("end")).where(fit("size", "end.size"))
    pairs = pairs.select(F.least("node", "end.node").alias("a"), F.greatest("node", "end.node").alias("b"))
    pairs = stored(pairs.where("a < b").distinct(), "pairs")
    involved = shared.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(shingle_table(docs.join(involved, "doc_id", "left_semi"), rules.words), "shingles")
    links = stored(confirmed(pairs, sets, rules.percent), "links")
    groups = connected_components(links)

    # Up to three members have all met as the smallest, the largest and one more.
    component = F.coalesce("component", "node").alias("component")
    placed = stored(shared.join(groups, "node", "left").select("key", "table", "node", "size", component), "placed")
    spread = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
    apart = placed.join(spread.where("low < high AND members > 3").select("key"), "key", "left_semi")
    # Tables that share a key of the first collection are compared together.
    turn = F.floor(F.col("table") / rules.keys).cast("int")
    bucket = F.xxhash64(turn, F.get("left", turn)).alias("bucket")
    members = apart.join(nodes.select("node", "left"), "node").select(bucket, "node", "size", "component").distinct()
    late = stored(links_between_components(stored(members, "apart"), sets, rules.percent), "links")
    if not late.isEmpty():
        groups = connected_components(links.union(late))

    named = nodes.join(groups, "node", "left").select(*alike, F.coalesce("component", "node").alias("component"))
    result = known.select("doc_id", *alike).join(stored(named, "components"), alike, "left")
    component = F.coalesce("component", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
