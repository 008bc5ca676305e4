"""BPE encoding of whole texts by a segment tree over pair ranks, and decoding.

A word's neighbouring symbols form the leaves of a segment tree; each leaf holds
the merge rank of its pair and its place. The root is then the lowest rank and,
among equal ranks, the leftmost pair: the merge that BPE does next. A merge
changes at most three leaves, each mended on its path to the root, and the word
is done when the root holds no mergeable pair. Words of similar length share one
array of trees and advance together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from civicpulse.llm.bpe_tables import MergeTables, merge_tables
from civicpulse.llm.words import SPECIAL_BYTE, WordEncoder, slices, splitter

NONE = np.iinfo(np.int64).max


class SegmentTreeEncoder:
    def __init__(self, tables: MergeTables):
        self.tables = tables
        self._width = len(tables.vocab)
        pairs = tables.lefts * self._width + tables.rights
        self._rank = np.argsort(pairs)
        self._pairs = pairs[self._rank]

    def _leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, leaves: int) -> np.ndarray:
        """Rank and place of pairs as one number; NONE where the pair never merges."""
        pair = left * self._width + right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where((self._pairs[at] == pair) & (left >= 0) & (right >= 0), self._rank[at] * leaves + place, NONE)

    def encode(self, words: list[bytes], cells: int = 1 << 18) -> list[np.ndarray]:
        """Ids of each word; ``cells`` bounds the tree nodes that are worked on at once."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
        size = np.fromiter(map(len, words), np.int64, len(words))
        leaves = 1 << np.ceil(np.log2(np.maximum(size, 2))).astype(np.int64)
        for width in np.unique(leaves).tolist():
            group = np.flatnonzero(leaves == width)
            step = max(1, cells // width)
            for k in range(0, len(group), step):
                part = group[k : k + step]
                self._merge(words, part, size[part], width, out)
        return out

    def _merge(self, words: list[bytes], part: np.ndarray, size: np.ndarray, leaves: int, out: list[np.ndarray]) -> None:
        count, rows = len(part), np.arange(len(part))
        data = np.frombuffer(b"".join(words[i].ljust(leaves, b"\0") for i in part.tolist()), np.uint8).reshape(count, leaves)
        place = np.arange(leaves)
        # One more column on either side, always -1, stands for "no symbol".
        symbols = np.full((count, leaves + 2), -1, np.int64)
        symbols[:, 1:-1] = np.where(place < size[:, None], self.tables.inner[data], -1)
        symbols[rows, size] = self.tables.last[data[rows, size - 1]]
        following = np.tile(np.arange(1, leaves + 3), (count, 1))
        following[:, -1] = leaves + 1
        previous = np.tile(np.arange(-1, leaves + 1), (count, 1))
        previous[:, 0] = 0
        tree = np.full((count, 2 * leaves), NONE)
        tree[:, leaves:] = self._leaf(symbols[:, 1:-1], symbols[:, 2:], place[None, :], leaves)
        for level in range(leaves.bit_length() - 2, -1, -1):
            low = 1 << level
            tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])

        def update(row: np.ndarray, leaf: np.ndarray, value: np.ndarray | int) -> None:
            node = leaf + leaves
            tree[row, node] = value
            while node[0] > 1:
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        on = rows[tree[:, 1] != NONE]
        while len(on):
            rank, leaf = np.divmod(tree[on, 1], leaves)
            left = leaf + 1
            right = following[on, left]
            after, before = following[on, right], previous[on, left]
            symbols[on, left] = self.tables.merged[rank]
            symbols[on, right] = -1
            following[on, left] = after
            previous[on, after] = left
            update(on, right - 1, NONE)
            update(on, leaf, self._leaf(symbols[on, left], symbols[on, after], leaf, leaves))
            inner = before > 0
            if inner.any():
                row, at = on[inner], before[inner]
                update(row, at - 1, self._leaf(symbols[row, at], symbols[row, left[inner]], at - 1, leaves))
            on = on[tree[on, 1] != NONE]
        kept = symbols >= 0
        bounds = np.cumsum(kept.sum(1))
        for i, ids in zip(part.tolist(), np.split(symbols[kept], bounds[:-1])):
            out[i] = ids


@lru_cache(maxsize=2)
def text_encoder(path: str) -> WordEncoder:
    """Encoder of whole texts, kept for the life of the Python process."""
    split, trees = splitter(path), SegmentTreeEncoder(merge_tables(path))

    def encode(words: list[bytes]) -> list:
        found: list = [None] * len(words)
        plain = []
        for i, word in enumerate(words):
            if word[0] >= SPECIAL_BYTE:
                found[i] = [split.special_ids[word[0] - SPECIAL_BYTE]]
            else:
                plain.append(i)
        for i, ids in zip(plain, trees.encode([words[i] for i in plain])):
            found[i] = ids.tolist()
        return found

    return WordEncoder(split, encode)


def encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and ``ids`` for batches of ``doc_id`` and ``text``."""
    for batch in slices(batches, "text", 2 << 20):
        ids, bounds = text_encoder(path).ids(batch["text"].to_pylist())
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "ids"])


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each row's whole text.

    Ids are those of the tokenizer file at ``path`` without added special tokens;
    special strings inside a text become their own id. NULL and empty texts give an
    empty array, repeated rows one row each. Other columns are ignored. Every
    executor must be able to read ``path``.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: encoded(batches, path), "doc_id long, ids array<int>")


@lru_cache(maxsize=2)
def token_names(path: str) -> pa.StringArray:
    """The token of each id, special ones included; NULL where an id is not in use."""
    known = splitter(path).tokenizer.get_vocab(with_added_tokens=True)
    names: list[str | None] = [None] * (max(known.values()) + 1)
    for token, i in known.items():
        names[i] = token
    return pa.array(names, pa.string())


def decoded(batches: Iterator[pa.RecordBatch], path: str, most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Add ``text`` to batches of ``doc_id`` and ``ids``, ``most`` ids at a time or one longer text."""
    for batch in batches:
        start = 0
        sizes = np.cumsum(pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + most, "right")))
            part = batch.slice(start, stop - start)
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], join_tokens(part["ids"], token_names(path))], ["doc_id", "ids", "text"])
            start = stop


DECODED = "doc_id long, ids array<int>, text string"


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``: the tokens of the ids, special ones included.

    This tokenizer family has no decoder of its own, so tokens keep their end-of-word
    mark and are joined by single spaces. Ids outside the vocabulary are left out;
    NULL and empty arrays give an empty text.
    """
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: decoded(batches, path), DECODED)


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """``decode_ids`` of ``encode_texts``, with one Python worker per task instead of two."""
    return docs.select("doc_id", "text").mapInArrow(lambda batches: decoded(encoded(batches, path), path), DECODED)


def encode_in_place(docs: DataFrame, path: str) -> DataFrame:
    """``encode_and_decode`` for ``docs`` that also have a ``position``, which each row keeps."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in decoded(encoded(iter([batch.select(["doc_id", "text"])]), path), path):
                position = batch["position"].slice(done, part.num_rows)
                yield pa.RecordBatch.from_arrays([position, *part.columns], ["position", *part.schema.names])
                done += part.num_rows

    return docs.select("position", "doc_id", "text").mapInArrow(code, f"position long, {DECODED}")


def join_tokens(lists: pa.ListArray, tokens: pa.StringArray) -> pa.Array:
    """The tokens of each id list, joined by one space."""
    ids = lists.flatten()
    bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))])
    valid = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    names = tokens.take(pc.if_else(valid, ids, None))
    if names.null_count:
        keep = pc.is_valid(names)
        bounds = np.concatenate([[0], np.cumsum(keep.to_numpy(zero_copy_only=False))])[bounds]
        names = names.filter(keep)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), names), " ")
