"""Phrases whose words occur together more often than apart, by best-first growth.

Phrases grow word by word from their beginnings. No continuation of a phrase can score more
than ``1000 * all words / occurrences of its first word``, so each beginning has a bound that
is known before it grows. Beginnings with the best bounds, those of rare words, grow first.
Their scores set a floor for each language: the lowest of its best ``top`` scores so far.
After that only beginnings whose bound reaches the floor grow, until none is left.

Each wave of growth reads the texts once. Which phrases it grows is told to the tasks by a
bit set of fixed size over 64-bit keys; joins with the phrases themselves then rule out keys
that share a bit. Counts are pre-aggregated in the tasks, so frequent phrases do not skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicpulse.llm.storage import stored
from civicpulse.llm.words import Words, slices, word_keys

BLANK, BREAK = 1, 2
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = BLANK
KIND[list(b".,;:!?\n\v\f\r")] = BREAK


@dataclass(frozen=True)
class CollocationRules:
    """Most words of a phrase, its least count and phrases per language. In the opening waves
    only phrases grow whose first word occurs at most ``opening`` times the least count."""

    longest: int = 5
    least: int = 100
    top: int = 2000
    opening: int = 80


def mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(29))


def longer(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of phrases with one more word."""
    return mixed(prefix * np.uint64(0x9E3779B97F4A7C15) + word)


@dataclass
class Text:
    """Words of a batch: their places, keys, the piece that each lies in and its language."""

    words: Words
    keys: np.ndarray
    piece: np.ndarray
    lang: np.ndarray
    langs: list[str]

    def singles(self) -> np.ndarray:
        """Keys of one-word phrases, which differ between languages."""
        names = [(name or "").encode() for name in self.langs]
        ends = np.cumsum(np.fromiter(map(len, names), np.int64, len(names)))
        data = np.frombuffer(b"".join(names) + bytes(8), np.uint8)
        seeds = word_keys(Words(data, ends - np.diff(ends, prepend=0), ends, ends))
        return longer(seeds[self.lang], self.keys)


def read_texts(batch: pa.RecordBatch) -> Text:
    """Words of ``lang`` and ``text``, A-Z in lower case, cut by blanks, and pieces by marks and line ends."""
    parts = [(t or "").encode().lower() for t in batch["text"].to_pylist()]
    data = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n" + bytes(8), np.uint8)
    bounds = np.cumsum([1, *(len(p) + 1 for p in parts)])
    kind = KIND[data[:-8]]
    apart = kind > 0
    change = np.flatnonzero(apart[1:] != apart[:-1]) + 1
    words = Words(data, change[::2], change[1::2], np.searchsorted(change[::2], bounds))
    piece = np.cumsum(kind == BREAK, dtype=np.int32)[words.starts]
    langs = batch["lang"].dictionary_encode()
    return Text(words, word_keys(words), piece, np.repeat(langs.indices.to_numpy(), np.diff(words.first)), langs.dictionary.to_pylist())


def count_words(docs: DataFrame) -> DataFrame:
    """lang, word, key (of the word), phrase (its key as a phrase) and n, for every word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text = read_texts(batch)
            phrase, first, n = np.unique(text.singles(), return_index=True, return_counts=True)
            raw = text.words.data.tobytes()
            words = [raw[a:b] for a, b in zip(text.words.starts[first].tolist(), text.words.ends[first].tolist())]
            lang = pa.array(text.langs, pa.string()).take(pa.array(text.lang[first]))
            columns = [lang, pa.array(words, pa.binary()).cast(pa.string()), *(pa.array(x.view(np.int64)) for x in (text.keys[first], phrase, n))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "key", "phrase", "n"])

    counted = docs.mapInArrow(count, "lang string, word string, key long, phrase long, n long")
    return counted.groupBy("lang", "word", "key", "phrase").agg(F.sum("n").alias("n"))


SET_BITS = 1 << 26
BITMAP_BITS = 1 << 15  # of one value of Spark's bitmap functions


def key_set(keys: DataFrame, column: str = "phrase") -> bytes:
    """A bit set of fixed size that holds a ``column`` of ``keys``; other keys may share a bit.

    It is compressed, so that a set of few keys takes little room on its way to the tasks.
    """
    slot = F.col(column).bitwiseAND(SET_BITS - 1)
    part = F.shiftright(slot, 15).alias("part")
    bits = np.zeros((SET_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in keys.groupBy(part).agg(F.bitmap_construct_agg(slot.bitwiseAND(BITMAP_BITS - 1)).alias("bits")).collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return zstandard.ZstdCompressor().compress(bits.tobytes())


def unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)


def held(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys & np.uint64(SET_BITS - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


SCANNED = "prefix long, word long, n long, before_low long, before_high long, after_low long, after_high long"


def scan(docs: DataFrame, growing: bytes, asked: bytes, openers: bytes, frequent: bytes, longest: int) -> DataFrame:
    """One pass over the texts for two kinds of rows.

    The four sets come from ``key_set``. Phrases in ``growing`` give rows of their key (``prefix``), the next ``word`` if it is a
    ``frequent`` one, and how often it follows. Phrases in ``asked`` give a row with no word
    and the lowest and highest key of the words right before and after them, 0 for none.
    ``openers`` are the first words of both.
    """

    def phrases(text: Text, growing: np.ndarray, asked: np.ndarray, openers: np.ndarray, frequent: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        keys, piece = text.keys, text.piece
        single = text.singles()
        joined = np.concatenate([piece[1:] == piece[:-1], [False]])
        signed, nothing = keys.view(np.int64), np.zeros(0, np.int64)  # signed, as Spark compares them
        before = np.concatenate([[0], np.where(joined[:-1], signed[:-1], 0)])
        after = np.concatenate([np.where(joined[:-1], signed[1:], 0), [0]])
        at = np.flatnonzero(held(openers, single))
        prefix = single[at]
        for length in range(1, longest):
            # ``at`` are the starts, and ``prefix`` the keys, of phrases of ``length`` frequent words.
            if length > 1:
                met = np.flatnonzero(held(asked, prefix))
                order = met[np.argsort(prefix[met])]
                if len(order):
                    start = np.flatnonzero(np.concatenate([[True], prefix[order[1:]] != prefix[order[:-1]]]))
                    sides = [f.reduceat(side, start) for side in (before[at[order]], after[at[order] + length - 1]) for f in (np.minimum, np.maximum)]
                    yield (prefix[order[start]], nothing, nothing, *sides)
            kept = np.flatnonzero(joined[at + length - 1])
            kept = kept[held(frequent, single[at[kept] + length])]
            at, prefix = at[kept], prefix[kept]
            word = keys[at + length]
            grown = longer(prefix, word)
            wanted = np.flatnonzero(held(growing, prefix))
            _, first, n = np.unique(grown[wanted], return_index=True, return_counts=True)
            yield prefix[wanted[first]], word[wanted[first]], n, nothing, nothing, nothing, nothing
            prefix = grown

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in SCANNED.split(", ")]
        sets = [unpacked(packed) for packed in (growing, asked, openers, frequent)]
        for batch in slices(batches, "text"):
            for columns in phrases(read_texts(batch), *sets):
                rows = len(columns[0])
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) if len(c) == rows else pa.nulls(rows, pa.int64()) for c in columns], names)

    sides = [F.min("before_low"), F.max("before_high"), F.min("after_low"), F.max("after_high")]
    names = ["before_low", "before_high", "after_low", "after_high"]
    counted = docs.mapInArrow(run, SCANNED).groupBy("prefix", "word")
    return counted.agg(F.sum("n").alias("n"), *(side.alias(name) for side, name in zip(sides, names)))


@F.pandas_udf(T.LongType())
def longer_key(prefix: pd.Series, word: pd.Series) -> pd.Series:
    return pd.Series(longer(prefix.to_numpy().view(np.uint64), word.to_numpy().view(np.uint64)).view(np.int64))


def scores(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` of two words or more with l, r, total and score of their lowest-scoring cut."""
    counts = phrases.select("lang", "parts", "n")
    size = F.size("parts")
    cuts = phrases.where(size > 1).withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumns({"head": F.slice("parts", 1, F.col("cut")), "tail": F.slice("parts", F.col("cut") + 1, size)})
    cuts = cuts.join(counts.select("lang", F.col("parts").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(counts.select("lang", F.col("parts").alias("tail"), F.col("n").alias("r")), ["lang", "tail"]).join(totals, "lang")
    # Products may pass 64 bits; "div" is exact on decimals.
    score = F.expr("(1000 * CAST(n AS DECIMAL(16, 0)) * CAST(total AS DECIMAL(16, 0))) div (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    lowest = cuts.groupBy("phrase").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r", "total")).alias("lowest"))
    return phrases.join(lowest, "phrase").select(*phrases.columns, "lowest.score", "lowest.l", "lowest.r", "lowest.total")


def collocations(docs: DataFrame, rules: CollocationRules = CollocationRules()) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has ``lang`` (NULL: ``und``) and ``text`` (NULL: empty). Words have A-Z in lower
    case; phrases lie within a piece of text without marks or line ends. ``a``, ``l`` and
    ``r`` count the phrase and the two parts of the cut that scores lowest (of equal ones the
    first), ``n`` all words of the language, and the score is ``1000 * a * n / (l * r)``,
    rounded down. Phrases that always stand inside one longer phrase are left out. Equal
    scores are ordered by ``a``, then by phrase. Repeated rows count each time, other columns
    are ignored, and a table without frequent phrases gives no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(count_words(docs), "words")
    totals = stored(words.groupBy("lang").agg(F.sum("n").alias("total")), "word-totals")
    words = words.where(F.col("n") >= rules.least)
    phrases = stored(words.select(
        "phrase", "lang", F.array("key").alias("parts"), "n", F.col("n").alias("first"), F.col("phrase").alias("opener"), F.lit(False).alias("grown"), F.lit(None).cast("boolean").alias("free"),
    ), "phrases")
    frequent = key_set(phrases)
    wave = 0
    while True:
        scored = stored(scores(phrases, totals), "phrase-scores")
        free = scored.where((F.size("parts") == rules.longest) | F.col("free"))
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
        floors = free.withColumn("place", place).where(F.col("place") <= rules.top).where(F.col("place") == rules.top)
        floors = stored(totals.join(floors.select("lang", "score"), "lang", "left").select("lang", "total", F.coalesce("score", F.lit(0)).alias("floor")), "floors")

        asked = scored.join(floors.select("lang", "floor"), "lang").where((F.size("parts") < rules.longest) & F.col("free").isNull() & (F.col("score") >= F.col("floor")))
        growing = stored(next_to_grow(phrases, floors, rules, wave < 2), "growing")
        if wave >= 2 and growing.isEmpty() and asked.isEmpty():
            break
        openers = key_set(growing.select("opener").union(asked.select("opener")), "opener")
        found = scan(docs, key_set(growing), key_set(asked), openers, frequent, rules.longest)
        found = stored(found.where((F.col("n") >= rules.least) | F.col("word").isNull()), "scanned")
        phrases = stored(updated(phrases, growing, asked.select("phrase"), found), "phrases")
        wave += 1
    return named(free.join(floors.select("lang", "floor"), "lang").where(F.col("score") >= F.col("floor")), words, rules.top)


def next_to_grow(phrases: DataFrame, floors: DataFrame, rules: CollocationRules, opening: bool) -> DataFrame:
    """Phrases that have not grown and may lead to the floor or above, with their endings.

    A phrase's endings grow with it, so that whenever a phrase is known, all parts of it are.
    """
    waiting = phrases.where(~F.col("grown") & (F.size("parts") < rules.longest))
    bound = F.expr("1000 * CAST(total AS DECIMAL(20, 0)) >= CAST(first AS DECIMAL(18, 0)) * floor")
    able = waiting.join(floors, "lang").where(bound)
    if opening:
        able = able.where(F.col("first") <= rules.opening * rules.least)
    size = F.size("parts")
    endings = able.select("lang", F.explode(F.transform(F.sequence(F.lit(1), size), lambda k: F.slice("parts", k, size))).alias("parts"))
    return waiting.join(endings.distinct(), ["lang", "parts"], "left_semi").select(*phrases.columns)


def updated(phrases: DataFrame, growing: DataFrame, asked: DataFrame, found: DataFrame) -> DataFrame:
    """``phrases`` with what a scan has ``found``: longer phrases, and which ones stand free."""
    fresh = found.where("word IS NOT NULL").select(F.col("prefix").alias("phrase"), "word", F.col("n").alias("count"))
    fresh = growing.join(fresh, "phrase").select(
        longer_key("phrase", "word").alias("phrase"), "lang", F.concat("parts", F.array("word")).alias("parts"), F.col("count").alias("n"), "first", "opener", F.lit(False).alias("grown"), F.lit(None).cast("boolean").alias("free"),
    )

    def bound_to(side: str) -> Column:
        """Whether the same word always stands on this side."""
        return (F.col(f"{side}_low") == F.col(f"{side}_high")) & (F.col(f"{side}_low") != 0)

    answers = found.where("word IS NULL").select(F.col("prefix").alias("phrase"), (~(bound_to("before") | bound_to("after"))).alias("answer"))
    answers = answers.join(asked, "phrase", "left_semi")
    done = growing.select("phrase", F.lit(True).alias("now"))
    old = phrases.join(answers, "phrase", "left").join(done, "phrase", "left").select(
        "phrase", "lang", "parts", "n", "first", "opener", (F.col("grown") | F.coalesce("now", F.lit(False))).alias("grown"), F.coalesce("free", "answer").alias("free"),
    )
    return old.union(fresh)


def named(best: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """The first ``top`` of the ``best`` phrases of each language, written out."""
    spelt = best.select("phrase", "lang", F.posexplode("parts").alias("place", "key")).join(words.select("lang", "key", "word"), ["lang", "key"])
    texts = spelt.groupBy("phrase").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    texts = texts.select("phrase", F.array_join(F.col("words.word"), " ").alias("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "text"))
    ranked = best.join(texts, "phrase").withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", F.col("text").alias("phrase"), F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")
