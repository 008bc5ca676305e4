"""Cleaning documents line by line, and rejecting those that lose too much.

Each line with a word is judged alone. It is removed if

- punctuation: it does not end like a sentence and is short or mostly repeats single words,
  or over a tenth of its characters are symbols;
- navigation: it strings short items together with separators such as ``|`` or ``›``;
- boilerplate: stock phrases of page footers and notices make up much of it.

All of these depend on the length of the line, so that a paragraph or a whole document on
one line is not lost for a single mark or phrase. Lengths are in characters, as some
scripts put no spaces between words and no marks after sentences.

A document is then rejected if the removed lines held more than a given share of
its word characters, or if it fails the whole-text rules: too few words, or too
many of them in five-word windows that repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicpulse.llm.words import slices

WHITE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = tuple(".!?:;…。！？؟।\"'”’»)]")
SEPARATORS = "|›•·→"
STOCK_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "privacy policy",
    "sign up for our newsletter",
    "skip to content",
    "terms of service",
    "terms of use",
)
#: A line from this length on may end without a closing mark.
LONG_LINE = 60
#: Characters per separator, and per stock phrase, from which on a line counts as prose.
ITEM_CHARS = 40
PHRASE_CHARS = 120
WINDOW = 5
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_share: float = 0.5


def stutters(line: str) -> bool:
    """Whether over a third of the words equal the word before them."""
    words = line.split()
    return 3 * sum(map(eq, words, words[1:])) > len(words)


def line_fails(line: str) -> bool:
    """Whether a line with at least one word is to be removed."""
    bare = line.strip(WHITE)
    if not bare.endswith(SENTENCE_ENDS) and (len(bare) < LONG_LINE or stutters(bare)):
        return True
    if 10 * sum(map(bare.count, SYMBOLS)) > len(bare):
        return True
    separators = sum(map(bare.count, SEPARATORS))
    if separators >= 2 and len(bare) < ITEM_CHARS * separators:
        return True
    return len(bare) < PHRASE_CHARS * sum(map(bare.lower().count, STOCK_PHRASES))


def repeated_words(words: list[bytes]) -> int:
    """Words inside a five-word window that occurs at least twice."""
    if len(words) <= WINDOW:
        return 0
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    count = len(words) - WINDOW + 1
    keys = each[:count].copy()
    for k in range(1, WINDOW):
        keys = (keys ^ (keys >> np.uint64(29))) * MIX + each[k : k + count]
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    hits = np.flatnonzero(np.isin(keys, twice))
    change[hits] += 1
    change[hits + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def assess(text: str | None, rules: QualityRules) -> tuple[dict, str]:
    """The figures and verdicts of one text, and the text without its failing lines."""
    text = text or ""
    words = text.encode().split()
    word_chars = len(text) - sum(map(text.count, WHITE))
    seen: set[str] = set()
    repeats = lost = 0
    kept_lines = []
    for line in text.split("\n"):
        size = len(line) - sum(map(line.count, WHITE))
        if size:
            repeats += line in seen
            seen.add(line)
            if line_fails(line):
                lost += size
                continue
        kept_lines.append(line)
    repeat_words = repeated_words(words)
    failed = len(words) < rules.min_words or 100 * repeat_words > rules.max_repeat_percent * len(words)
    figures = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": repeats,
        "n_repeat_words": repeat_words,
        "base_failed": failed,
        "lost_chars": lost,
        "kept": not failed and lost <= rules.max_lost_share * word_chars,
    }
    return figures, "\n".join(kept_lines)


FIGURES = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, lost_chars long, kept boolean"
)
FIGURE_TYPES = {"base_failed": pa.bool_(), "kept": pa.bool_()}


def quality_report(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Figures and verdicts for each row of ``docs`` (``doc_id``, ``text``).

    Words are runs without ASCII white space. NULL and empty texts have no words and
    fail. Repeated rows get one row each; other columns are ignored.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [assess(text, rules)[0] for text in batch["text"].to_pylist()]
            columns = {k: pa.array([r[k] for r in rows], FIGURE_TYPES.get(k, pa.int64())) for k in rows[0]}
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"]} | columns)

    return docs.select("doc_id", "text").mapInArrow(report, FIGURES)


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The accepted rows of ``docs`` with all their columns, failing lines removed from ``text``."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [assess(text, rules) for text in batch["text"].to_pylist()]
            texts = pa.array([text for _, text in found], batch["text"].type)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), texts).filter(pa.array([f["kept"] for f, _ in found]))

    return docs.mapInArrow(clean, docs.schema)
