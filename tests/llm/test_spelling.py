"""Spelling variants on small vocabularies against comparing all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from civicpulse.llm.spelling_variants import spelling_variants, word_counts


def near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def brute_force(counts: dict[str, int]) -> dict[str, tuple]:
    found = {}
    for word, n in counts.items():
        close = [(-counts[w], w) for w in counts if near(word, w)]
        best = min(close, default=(0, None))
        form = best if close and -best[0] >= 2 * n else (None, None)
        found[word] = (form[1], n, len(close), form[0] and -form[0])
    def root(word):
        return root(found[word][0]) if found[word][0] else word
    return {w: (form, root(w), *rest) for w, (form, *rest) in found.items()}


def test_variants_equal_comparing_all_pairs(spark):
    rng = random.Random(7)
    words = {"".join(rng.choice("aabézÿ") for _ in range(rng.randrange(1, 7))) for _ in range(400)}
    words |= {"x" * 5000, "x" * 4999 + "y", "x" * 5001, "日本語", "日本", "😀日本"}
    counts = {w: int(3 * 1.7 ** rng.randrange(12)) for w in words}
    table = spark.createDataFrame([(w, n, "clash") for w, n in counts.items()] + [(None, 9, ""), ("", 9, "")], "word string, n long, form string")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(table).collect()}
    assert got == brute_force(counts)


def test_counts_equal_plain_python(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["Hello", "WORLDS", "naïve", "ÀBCDE", "don't", "re-entry", "seven7seven", "×÷ßßß", "plain"], k=60)) for _ in range(60)] + [None, "", "HELLO hello"]
    counts: Counter[str] = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            draw = zlib.crc32(f"{i}:{run}".encode())
            if draw % 7 == 0:
                run = run[: draw % len(run)] + run[draw % len(run) + 1 :]
            counts[run] += len(run) >= 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.word: r.n for r in word_counts(docs, lose_every=7).collect()}
    assert got == {w: n for w, n in counts.items() if n >= 3}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling_variants(word_counts(docs)).collect() == []
