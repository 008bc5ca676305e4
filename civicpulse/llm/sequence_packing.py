"""Packing documents into training sequences of a fixed length by best-two-fit.

A sequence is filled greedily, always with the longest piece that still fits. Then its
smallest piece gives way to two unpacked ones, if those fill the gap more tightly.

Which sequences this makes depends only on how many pieces there are of each length. So the
packing is worked out from that histogram, which has one row per possible length whatever
the corpus holds, as patterns that repeat many times. Pieces are then numbered within their
length, in parallel, and their numbers say where in which sequence they go.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.llm.byte_words import byte_level_encoder
from civicpulse.llm.storage import stored
from civicpulse.llm.words import slices

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, path: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of ``docs`` (``doc_id``, ``text``), each document followed by ``end_id``.

    Documents of more than ``capacity`` ids are cut from their end, so that only their first
    piece may be shorter. ``start`` counts the document's ids before the piece; ``ids`` are
    little-endian unsigned 32-bit integers. A NULL or empty text has only the end id.
    Repeated rows are kept, other columns ignored, and an empty table gives no pieces. Ids
    are those of the byte-level tokenizer file at ``path``, which every executor must reach.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(path)
        for batch in slices(batches, "text"):
            ids, bounds = encoder.ids(batch["text"].to_pylist())
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            size = np.diff(bounds) + 1
            pieces = -(-size // capacity)
            doc = np.repeat(np.arange(len(size)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            stop = size[doc] - (pieces[doc] - 1 - piece) * capacity
            start = np.maximum(stop - capacity, 0)
            offsets = pa.py_buffer((4 * np.concatenate([[0], np.cumsum(stop - start)])).astype("<i4").tobytes())
            raw = pa.Array.from_buffers(pa.binary(), len(doc), [None, offsets, pa.py_buffer(ids.tobytes())])
            columns = [batch["doc_id"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(stop - start), raw]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, PIECES)


@dataclass(frozen=True)
class Pattern:
    """``sequences`` sequences that each hold ``count`` pieces of ``length``, for each such pair."""

    sequences: int
    pieces: tuple[tuple[int, int], ...]


def longest_up_to(counts: np.ndarray) -> np.ndarray:
    """For each length, the longest one not above it that has pieces left (0: none)."""
    return np.maximum.accumulate(np.where(counts > 0, np.arange(len(counts)), 0))


def closest_pair(counts: np.ndarray, room: int) -> tuple[int, int]:
    """Lengths of two remaining pieces that fill ``room`` as far as two can; (0, 0) if none fit."""
    below = longest_up_to(counts)
    first = np.flatnonzero(counts[:room] > 0)
    second = below[room - first]
    single = (second == first) & (counts[first] == 1)
    second[single] = below[first[single] - 1]
    total = np.where(second > 0, first + second, 0)
    best = int(total.argmax()) if len(total) else 0
    return (int(first[best]), int(second[best])) if len(total) and total[best] else (0, 0)


def fill_sequence(counts: np.ndarray, capacity: int) -> dict[int, int]:
    """The pieces of the next sequence: how many of each length. ``counts`` has what is left."""
    left, room, held = counts.copy(), capacity, {}
    below = longest_up_to(left)
    while length := int(below[room]):
        taken = min(int(left[length]), room // length)
        held[length] = taken
        left[length] -= taken
        room -= taken * length
        below = longest_up_to(left)
    while room:
        smallest = min(held)
        pair = closest_pair(left, room + smallest)
        if sum(pair) <= smallest:
            break
        room += smallest - sum(pair)
        held[smallest] -= 1
        left[smallest] += 1
        for length in pair:
            held[length] = held.get(length, 0) + 1
            left[length] -= 1
        held = {length: count for length, count in held.items() if count}
    return held


def best_two_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Sequences for ``counts[length]`` pieces of each length from 1 to ``capacity``.

    A sequence's contents recur until a length that it uses runs short, so the same result
    as packing one sequence after another takes a number of steps that does not depend on
    the number of pieces.
    """
    counts, patterns = counts.copy(), []
    while counts.any():
        held = fill_sequence(counts, capacity)
        repeats = min(int(counts[length]) // count for length, count in held.items())
        for length, count in held.items():
            counts[length] -= repeats * count
        patterns.append(Pattern(repeats, tuple(sorted(held.items(), reverse=True))))
    return patterns


def slot_table(patterns: list[Pattern], counts: np.ndarray) -> np.ndarray:
    """Where pieces go, by their number over all lengths: rows of first number, length,
    sequences, first sequence and offset of a run of slots."""
    following = np.cumsum(counts) - counts
    rows, sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.pieces:
            rows.append((following[length], length, pattern.sequences, sequence, offset))
            following[length] += count * pattern.sequences
            offset += count * length
        sequence += pattern.sequences
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


SALTS = 4096


def packed(pieces: DataFrame, capacity: int, key: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed into sequences of up to ``capacity``.

    ``length`` is a piece's size, from 1 to ``capacity``; others raise an error. ``key``
    tells pieces apart and makes reruns agree; pieces with equal keys are packed each. Other
    columns are kept, except any ``sequence_id`` and ``offset`` of its own. An empty table gives no rows.
    """
    salted = stored(pieces.withColumn("_salt", F.pmod(F.xxhash64(*key), F.lit(SALTS)).cast("int")), "pieces")
    cells = stored(salted.groupBy("length", "_salt").agg(F.count("*").alias("_pieces")), "piece-counts")
    sizes = cells.groupBy("length").agg(F.sum("_pieces")).limit(capacity + 1).collect()
    if any(length is None or not 1 <= length <= capacity for length, _ in sizes):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in sizes:
        counts[length] = count
    slots = slot_table(best_two_fit(counts, capacity), counts)
    firsts = F.array(*map(F.lit, (np.cumsum(counts) - counts).tolist()))

    # A length and salt is a group of bounded share, however common the length.
    earlier = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_pieces").over(earlier), F.lit(0)) + F.get(firsts, F.col("length").cast("int"))
    numbered = salted.withColumn("_row", F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*key)))
    numbered = numbered.join(cells.select("length", "_salt", before.alias("_before")), ["length", "_salt"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(number: pd.Series) -> pd.DataFrame:
        number = number.to_numpy()
        first, length, sequences, sequence, offset = slots[np.searchsorted(slots[:, 0], number, "right") - 1].T
        turn, within = np.divmod(number - first, sequences)
        return pd.DataFrame({"sequence_id": sequence + within, "offset": offset + turn * length})

    placed = numbered.withColumn("_place", place(F.col("_before") + F.col("_row") - 1))
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return placed.select(*kept, "_place.sequence_id", "_place.offset")


def sequences(placed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` of each whole sequence, from packed pieces with their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda done, part: F.concat(done, part["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))
