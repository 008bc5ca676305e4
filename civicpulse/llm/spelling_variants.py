"""Grouping spelling variants of the words of a corpus by reduced alphabets.

Two words are near if one inserted, deleted or replaced letter turns one into the other. To
find such pairs, letters are mapped to a few symbols. The full one-edit neighbourhood of a
reduced word is then small: a dozen neighbours per letter in place of hundreds. Near words
have near or equal reduced words, so joining the neighbourhoods with the reduced vocabulary
finds every near pair, and some others that the original strings rule out.

Reduced words travel as 64-bit polynomial hashes, from which the hash of each neighbour
follows without writing it out, so long words cost time and memory in step with their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.storage import stored

SYMBOLS = 6
BASE = 0x9E3779B97F4A7C15
CELLS = 1 << 15  # letters whose neighbours a task holds at once


def reduced(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of one length, and a matrix of their symbols (from 1), in bounded parts."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    size = np.fromiter(map(len, words), np.int64, len(words))
    start = np.cumsum(size) - size
    for length in np.unique(size).tolist():
        group = np.flatnonzero(size == length)
        step = max(1, CELLS // length)
        for k in range(0, len(group), step):
            part = group[k : k + step]
            yield part, codes[start[part][:, None] + np.arange(length)] % SYMBOLS + np.uint64(1)


def prefixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every prefix of each row, the empty one first, and the powers of the base."""
    powers = np.cumprod(np.full(symbols.shape[1] + 1, BASE, np.uint64)) * np.uint64(pow(BASE, -1, 1 << 64))
    sums = np.zeros((len(symbols), symbols.shape[1] + 1), np.uint64)
    np.cumsum(symbols * powers[:-1], axis=1, out=sums[:, 1:])
    return sums, powers


def neighbourhood(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of each reduced word and all that differ from it by one edit, each once."""
    before, powers = prefixes(symbols)
    whole = before[:, -1:]
    rows, keys = [np.arange(len(symbols))], [whole[:, 0]]

    def add(wanted: np.ndarray, hashes: np.ndarray) -> None:
        row, place = np.nonzero(wanted)
        rows.append(row)
        keys.append(hashes[row, place])

    # Deleting either of two equal neighbours gives the same word, so only the first counts.
    first = np.ones(symbols.shape, bool)
    first[:, 1:] = symbols[:, 1:] != symbols[:, :-1]
    add(first, before[:, :-1] + (whole - before[:, 1:]) * np.uint64(pow(BASE, -1, 1 << 64)))
    for symbol in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
        other = symbols != symbol
        add(other, whole + (symbol - symbols) * powers[:-1])
        # Inserting a symbol before an equal one is the same as inserting it after that.
        add(np.pad(other, ((0, 0), (0, 1)), constant_values=True), before + symbol * powers + (whole - before) * np.uint64(BASE))
    return np.concatenate(rows), np.concatenate(keys)


def with_reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``reduced``, the hash of each word's reduced form."""
    for batch in batches:
        words = batch["word"].to_pylist()
        found = np.zeros(len(words), np.uint64)
        for part, symbols in reduced(words):
            found[part] = prefixes(symbols)[0][:, -1]
        yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(found.view(np.int64))], ["word", "n", "reduced"])


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a reduced word and one of its neighbourhood, each pair from its smaller side."""
    for batch in batches:
        for _, symbols in reduced(batch["word"].to_pylist()):
            rows, near = neighbourhood(symbols)
            near, own = near.view(np.int64), near[: len(symbols)].view(np.int64)[rows]
            kept = near >= own
            yield pa.RecordBatch.from_arrays([pa.array(own[kept]), pa.array(near[kept])], ["reduced", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of ``words`` (``word``, ``n``) that differ by exactly one edit:
    word, n, near, near_n. Words are distinct and not empty."""
    known = stored(words.select("word", "n").mapInArrow(with_reduced, "word string, n long, reduced long"), "reduced-words")
    classes = known.groupBy("reduced").agg(F.min("word").alias("word"))
    pairs = classes.select("word").mapInArrow(neighbours, "reduced long, near long")
    pairs = stored(pairs.join(classes.select(F.col("reduced").alias("near")), "near"), "reduced-pairs")
    left = known.select("reduced", F.struct("word", "n").alias("a"))
    right = known.select(F.col("reduced").alias("near"), F.struct("word", "n").alias("b"))
    met = pairs.join(left, "reduced").join(right, "near").where("reduced < near OR a.word < b.word")
    links = met.where(F.levenshtein("a.word", "b.word", 1) == 1)
    both = F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return links.select(both).select("a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain, for ``forms`` (``word``, ``form``) without cycles.

    Each round doubles the length of the chains that are followed.
    """
    found = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        above = found.select(F.col("word").alias("root"), F.col("root").alias("above"))
        moved = stored(found.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root"), "above"), "roots")
        found = moved.select("word", "root")
        if moved.where("above IS NOT NULL").isEmpty():
            return found


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Each word's usual spelling: word, form, root, n, n_near, form_n.

    ``words`` has distinct words (``word``) and how often they occur (``n``). ``form`` is the
    near word that occurs most (of equal ones the first in code-point order), if it occurs
    ``ratio`` times as often or more, and else NULL; ``ratio`` must exceed 1. ``root`` is
    reached by following forms to the last. NULL and empty words are left out, other columns
    ignored, and an empty table gives no rows.
    """
    words = stored(words.select("word", "n").where("word != ''"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= ratio * F.col("n")
    named = stored(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.rank")).alias("form_n"),
    ), "forms")
    ends = roots(named.where("form IS NOT NULL"))
    return named.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def misspelt(run: Column, doc_id: Column, every: int) -> Column:
    """``run`` with one letter lost in about one of ``every`` cases, by a checksum of document and run."""
    draw = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run))
    place = (draw % F.length(run)).cast("int")
    return F.when(draw % every == 0, F.concat(run.substr(F.lit(1), place), run.substr(place + 2, F.length(run)))).otherwise(run)


def word_counts(docs: DataFrame, letters: int = 5, least: int = 3, lose_every: int | None = None) -> DataFrame:
    """Words of ``letters`` letters or more that occur ``least`` times or more: word, n.

    Words are whole runs of Latin-1 letters in ``docs`` (``doc_id``, ``text``), with A-Z in
    lower case. With ``lose_every``, some occurrences lose a letter first (``misspelt``), to
    plant errors whose right form is known. NULL texts have no words.
    """
    runs = F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(f"[a-zÀ-ÿ]{{{letters},}}"), 0)
    found = docs.select("doc_id", F.explode(runs).alias("word"))
    if lose_every:
        found = found.select(misspelt(F.col("word"), F.col("doc_id"), lose_every).alias("word")).where(F.length("word") >= letters)
    return found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
