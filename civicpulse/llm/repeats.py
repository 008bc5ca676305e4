"""Removing long byte strings that occur more than once in a corpus.

Finding every repeated string of a fixed length means comparing all suffixes by that
many bytes. A difference cover makes this affordable: a set D of residues modulo V in
which every difference occurs. Whatever two places a repeated string starts at, some
place less than V bytes further on is in the sample (offset in D modulo V) for both.
The work goes in rounds; in each, blocks of documents send sorted names (64-bit
fingerprints) of strings and learn which of them occur elsewhere too:

1. sampled places, named by the tuple of bytes that any such string shares from there;
2. of those that repeat, the names of longer tuples. One that repeats settles V starts
   at once, and the first block that has it answers for all its copies from then on;
3. the other starts near a repeated sample, each by its whole string, against each
   other and one copy of the settled ones.

Names are compared as neighbours in sorted order. A block sends each name once, so a
passage shared by a third of all documents is no larger a group than any other. Two
different strings among n get equal names with probability below n² / 2^65.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.storage import stored
from civicpulse.session import fresh_path

V = 133
COVER = (1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121)  # every residue modulo V is a difference of two
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2^64."""
    out = np.ones(count, np.uint64)
    done = 1
    while done < count:
        more = min(done, count - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out


class Block:
    """The texts of a block in one byte array, with names for any of its substrings."""

    def __init__(self, texts: list[bytes], length: int):
        self.length = length
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.bounds = np.cumsum([0, *map(len, texts)])
        letters = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
        self._up = powers(BASE, len(self.data) + 1)
        self._sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(letters[self.data] * powers(pow(BASE, -1, 1 << 64), len(self.data)), out=self._sums[1:])
        sizes = np.diff(self.bounds)
        # Where the text of each byte ends, and whether a whole string starts there.
        self.end = np.repeat(self.bounds[1:], sizes)
        self.starts = np.arange(len(self.data)) + length <= self.end
        self.place = np.arange(len(self.data)) - np.repeat(self.bounds[:-1], sizes)

    def names(self, at: np.ndarray, size: int) -> np.ndarray:
        """Names of the strings of ``size`` bytes at the places ``at``."""
        name = (self._sums[at + size] - self._sums[at]) * self._up[at]
        name = (name ^ (name >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return name ^ (name >> np.uint64(29))


@dataclass
class Round:
    """Places to compare, their distinct names in order, and which are repeated in the block."""

    at: np.ndarray
    which: np.ndarray
    names: np.ndarray
    twice: np.ndarray

    @classmethod
    def of(cls, block: Block, at: np.ndarray, size: int) -> Round:
        names, which, count = np.unique(block.names(at, size), return_inverse=True, return_counts=True)
        return cls(at, which, names, count > 1)

    def repeated(self, answer: np.ndarray) -> np.ndarray:
        """For each place, whether its string occurs at another one."""
        return (self.twice | answer[0])[self.which]


def covered(size: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``size`` bytes lie less than ``width`` after one of ``starts`` (distinct)."""
    change = np.zeros(size + width + 1, np.int32)
    change[starts] += 1
    change[starts + width] -= 1
    return np.cumsum(change[:size]) > 0


def spread_back(block: Block, at: np.ndarray, width: int) -> np.ndarray:
    """Places from which one of ``at`` is less than ``width`` bytes further on, in the same text."""
    ahead = covered(len(block.data), len(block.data) - 1 - at, width)[::-1]
    following = np.searchsorted(at, np.arange(len(block.data)))
    return ahead & (np.append(at, len(block.data))[following] < block.end)


def rounds(texts: list[bytes], length: int, answers: list[np.ndarray]) -> tuple[Block, Round | None, np.ndarray]:
    """Replay the rounds answered so far.

    Returns the block, the next round (None after the third) and the starts of repeated
    strings known by then.
    """
    block = Block(texts, length)
    short = length - V + 1
    found = np.zeros(len(block.data), bool)
    sampled = np.flatnonzero(np.isin(np.arange(V), COVER)[block.place % V] & (np.arange(len(block.data)) + short <= block.end))
    step = Round.of(block, sampled, short)
    if not answers:
        return block, step, found
    hits = sampled[step.repeated(answers[0])]
    long = length + V - 1
    step = Round.of(block, hits[hits + long <= block.end[hits]], long)
    if len(answers) == 1:
        return block, step, found
    again = step.repeated(answers[1])
    found = covered(len(block.data), step.at[again], V)
    # One place of each settled string speaks for all: the first in the block that answers for it.
    once = np.zeros(len(step.at), bool)
    once[np.unique(step.which, return_index=True)[1]] = True
    spoken = covered(len(block.data), step.at[again & once & answers[1][1][step.which]], V)
    open_ = spread_back(block, hits, V) & block.starts & ~found
    step = Round.of(block, np.flatnonzero(open_ | spoken), length)
    if len(answers) == 2:
        return block, step, found
    found[step.at[step.repeated(answers[2])]] = True
    return block, None, found


def pack(names: np.ndarray) -> bytes:
    """Ascending names as differences, one byte plane after the other; high planes are empty."""
    steps = np.diff(names, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64)[:, 0]
    return np.cumsum(steps, dtype=np.uint64)


def texts_of(table: pa.Table) -> list[bytes]:
    """Texts of a block in the order that every round uses."""
    return [t or b"" for t in table["text"].to_pylist()]


def ordered(table: pa.Table) -> pa.Table:
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def answers_of(table: pa.Table, count: int) -> list[np.ndarray]:
    """What each finished round found out about a block's names, in the order of the names.

    Two rows of flags: the name occurs in other blocks too; this block answers for it.
    """
    rows = sorted(table.to_pylist(), key=lambda r: (r["round"], r["slot"]))
    found = []
    for k in range(count):
        flags = [np.unpackbits(np.frombuffer(r["flags"], np.uint8), count=2 * r["size"]).reshape(2, -1) for r in rows if r["round"] == k]
        found.append(np.concatenate([np.zeros((2, 0), np.uint8), *flags], axis=1).astype(bool))
    return found


def remove_repeats(docs: DataFrame, length: int = 200, block_bytes: int = 8 << 20) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): doc_id, n_bytes, n_removed, n_spans, kept.

    Texts are taken as UTF-8 bytes. Every byte covered by a string of ``length`` bytes that
    also starts anywhere else, in the same text or another, is removed; ``kept`` is the
    rest as binary, as a cut may split a character. Strings are judged on the input and
    never cross texts. NULL counts as empty; repeated rows are texts of their own. Other
    columns are ignored.
    """
    if length < V:
        raise ValueError(f"repeats shorter than {V} bytes cannot be found, got {length}")
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    texts = docs.select("doc_id", F.encode("text", "UTF-8").alias("text"), F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"))
    # Bucketing keeps each block together on disk, so no round shuffles the texts again.
    name = "repeats_" + fresh_path(spark, "texts").rsplit("-", 1)[1]
    buckets = min(blocks, 1 << 16)
    texts.repartition(buckets, "block").write.bucketBy(buckets, "block").option("path", fresh_path(spark, "texts")).option("compression", "zstd").saveAsTable(name)
    texts = spark.table(name)
    answers = spark.createDataFrame([], "block int, round int, slot int, size int, flags binary")

    def send(round_: int):
        def ask(table: pa.Table, known: pa.Table) -> pa.Table:
            table = ordered(table)
            step = rounds(texts_of(table), length, answers_of(known, round_))[1]
            edges = [(k << 64) // blocks for k in range(1, blocks)]
            cuts = [0, *np.searchsorted(step.names, np.array(edges, np.uint64)).tolist(), len(step.names)]
            slots = [k for k in range(blocks) if cuts[k] < cuts[k + 1]]
            block = table["block"][0].as_py() if len(table) else 0
            return pa.table({
                "slot": pa.array(slots, pa.int32()),
                "block": pa.array([block] * len(slots), pa.int32()),
                "names": pa.array([pack(step.names[cuts[k] : cuts[k + 1]]) for k in slots], pa.binary()),
            })

        return ask

    def compare(round_: int):
        def meet(table: pa.Table) -> pa.Table:
            names = [unpack(p) for p in table["names"].to_pylist()]
            every = np.concatenate(names)
            order = np.argsort(every, kind="stable")
            same = every[order][1:] == every[order][:-1]
            flags = np.zeros((2, len(every)), bool)
            flags[0, order[1:][same]] = flags[0, order[:-1][same]] = True
            flags[1, order] = np.append(True, ~same)
            ends = np.cumsum([0, *map(len, names)]).tolist()
            packed = [np.packbits(flags[:, a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
            size = len(names)
            return pa.table({
                "block": table["block"],
                "round": pa.array([round_] * size, pa.int32()),
                "slot": table["slot"],
                "size": pa.array(list(map(len, names)), pa.int32()),
                "flags": pa.array(packed, pa.binary()),
            })

        return meet

    for round_ in range(3):
        asked = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(send(round_), "slot int, block int, names binary")
        found = asked.groupBy("slot").applyInArrow(compare(round_), answers.schema)
        answers = answers.union(stored(found, "repeat-answers"))

    def cut(table: pa.Table, known: pa.Table) -> pa.Table:
        table = ordered(table)
        block, _, found = rounds(texts_of(table), length, answers_of(known, 3))
        gone = covered(len(block.data), np.flatnonzero(found), length)
        first = gone & (np.append(True, ~gone[:-1])[: len(gone)] | (block.place == 0))
        removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[block.bounds]) for x in (gone, first))
        kept = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist())]
        return pa.table({
            "doc_id": table["doc_id"],
            "n_bytes": pa.array(np.diff(block.bounds), pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(spans, pa.int64()),
            "kept": pa.array(kept, pa.binary()),
        })

    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, result)
