"""Token counts of whole texts, from a tokenizer compiled to a transducer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.token_transducer import ENDS, transducer
from civicpulse.llm.words import SPECIAL_BYTE, slices, splitter


def count_tokens(texts: list[str | None], path: str) -> np.ndarray:
    """Tokens of each text; ``path`` is the tokenizer's file."""
    words = splitter(path).split(texts)
    if len(words.starts) == 0:
        return np.zeros(len(texts), np.int64)
    special = words.data[words.starts] >= SPECIAL_BYTE
    starts, ends = words.starts[~special], words.ends[~special]
    change = np.zeros(len(words.data) + 1, np.int8)
    change[starts] += 1
    change[ends] -= 1
    inside = np.flatnonzero(np.cumsum(change, dtype=np.int8)[:-1])
    symbols = words.data.astype(np.int16)
    symbols[ends - 1] += ENDS
    total = np.concatenate([[0], np.cumsum(transducer(path).emissions(symbols[inside]), dtype=np.int64)])
    bounds = np.append(words.starts, len(words.data))[words.first]
    specials = np.concatenate([[0], np.cumsum(special)])[words.first]
    return np.diff(total[np.searchsorted(inside, bounds)]) + np.diff(specials)


def token_counts(docs: DataFrame, path: str, limit: int) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): doc_id, n_bytes, n_tokens, over_limit.

    Counts are those of the tokenizer file at ``path`` without added special
    tokens; special strings inside a text count as one token. NULL and empty texts
    have 0 bytes and 0 tokens. Repeated rows are counted each; other columns are
    ignored. Every executor must be able to read ``path``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts = count_tokens(batch["text"].to_pylist(), path)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
