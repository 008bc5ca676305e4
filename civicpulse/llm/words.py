"""Splitting whole texts into the words that a BPE tokenizer encodes one by one.

Works on batches of texts as byte arrays. Results equal those of the
``tokenizers`` library for tokenizers that normalise by NFC, white space and
lower case, and split into letter runs, single digits, runs of other characters
and English contractions: text in Latin script is lower-cased here, everything
else goes through the library's own normaliser, and unknown characters are
classified by asking its pre-tokenizer.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

SPACE, LETTER, DIGIT, OTHER, SPECIAL = 1, 2, 3, 4, 5
SPECIAL_BYTE = 0xF8  # never occurs in UTF-8; special token k is written as this plus k


@dataclass
class Words:
    """Words of a batch: byte ranges in ``data``; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


class WordSplitter:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        self.special_ids = sorted(added)
        if len(self.special_ids) > 8 or any(added[i].normalized or added[i].single_word for i in self.special_ids):
            raise ValueError("only up to eight plain special tokens are supported")
        marks = {added[i].content: bytes([SPECIAL_BYTE + k]) for k, i in enumerate(self.special_ids)}
        self._marks = marks
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(marks, key=len, reverse=True))) + ")") if marks else None
        self._class = np.zeros(0x110000, np.uint8)
        self._class[list(b"\t\n\v\f\r ")] = SPACE

    def normalized(self, text: str) -> bytes:
        if self._special and self._special.search(text):
            parts = self._special.split(text)
            return b"".join(self._marks[p] if k % 2 else self.normalized(p) for k, p in enumerate(parts))
        if text.isascii() or max(text) < "̀":
            return text.lower().encode()
        return self.tokenizer.normalizer.normalize_str(text).encode()

    def _classes(self, chars: np.ndarray) -> np.ndarray:
        found = self._class[chars]
        if not found.all():
            for c in np.unique(chars[found == 0]).tolist():
                split = self.tokenizer.pre_tokenizer.pre_tokenize_str
                if not split(chr(c)):
                    kind = SPACE
                elif len(split("a" + chr(c))) == 1:
                    kind = LETTER
                else:
                    kind = OTHER if len(split(chr(c) * 2)) == 1 else DIGIT
                self._class[c] = kind
            found = self._class[chars]
        return found

    def split(self, texts: list[str | None]) -> Words:
        parts = [self.normalized(t) if t else b"" for t in texts]
        bounds = np.cumsum([0, *(len(p) + 1 for p in parts)])
        data = np.frombuffer(b"\n".join(parts) + b"\n" + bytes(8), np.uint8)
        size = len(data) - 8
        at = np.flatnonzero((data[:size] & 0xC0) != 0x80).astype(np.int32)  # first byte of each character
        lead = data[at]
        char = lead.astype(np.int32)
        for low, high, length, bits in ((0xC0, 0xE0, 2, 0x1F), (0xE0, 0xF0, 3, 0x0F), (0xF0, SPECIAL_BYTE, 4, 0x07)):
            k = np.flatnonzero((lead >= low) & (lead < high))
            if len(k):
                value = char[k] & bits
                for j in range(1, length):
                    value = (value << 6) | (data[at[k] + j] & 0x3F)
                char[k] = value
        special = lead >= SPECIAL_BYTE
        char[special] = ord("a")
        kind = self._classes(char)
        kind[special] = SPECIAL
        begin = np.ones(len(at), bool)
        begin[1:] = kind[1:] != kind[:-1]
        begin |= (kind == DIGIT) | (kind == SPECIAL)
        begin &= kind != SPACE
        # A run that starts with an apostrophe may be a contraction: it takes one or two letters along.
        quote = np.flatnonzero(begin & (char == ord("'")))
        one, two = data[at[quote] + 1], data[at[quote] + 2]
        short = np.isin(one, list(b"stmd"))
        long = ((one == ord("r")) & (two == ord("e"))) | ((one == ord("v")) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
        for which, length in ((quote[short], 1), (quote[long], 2)):
            begin[which + 1] = False
            begin[which + 1 + length] = kind[which + 1 + length] != SPACE
        edge = np.flatnonzero(begin | (kind == SPACE))
        word = np.flatnonzero(begin[edge])
        starts, ends = at[edge[word]], at[edge[word + 1]] if len(word) else at[:0]
        return Words(data, starts, ends, np.searchsorted(starts, bounds))


@lru_cache(maxsize=2)
def splitter(path: str) -> WordSplitter:
    """The splitter of a tokenizer file, kept for the life of the Python process."""
    return WordSplitter(path)


def word_keys(words: Words) -> np.ndarray:
    """A 64-bit key of each word's bytes, equal for equal words."""
    eights = np.lib.stride_tricks.sliding_window_view(words.data, 8)
    length = (words.ends - words.starts).astype(np.int64)
    masks = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
    key = length.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    on, done = np.arange(len(length)), 0
    while len(on):
        part = eights[words.starts[on] + done].copy().view("<u8")[:, 0] & masks[np.minimum(length[on] - done, 8)]
        mixed = (key[on] ^ part) * np.uint64(0xD6E8FEB86659FD93)
        key[on] = mixed ^ (mixed >> np.uint64(32))
        done += 8
        on = on[length[on] > done]
    return key


class WordEncoder:
    """Token ids of words, each distinct word encoded once.

    ``encode`` turns a list of normalised words into one id list each. Known words
    are kept until there are ``limit`` of them, then the store starts afresh.
    """

    def __init__(self, split: WordSplitter, encode: Callable[[list[bytes]], list], limit: int = 400_000):
        self.split, self.encode, self.limit = split, encode, limit
        self._clear()

    def _clear(self) -> None:
        self._row: dict[int, int] = {}
        self._ids = np.zeros(0, np.int32)
        self._bounds = np.zeros(1, np.int64)

    def ids(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the bounds of each text's ids."""
        words = self.split.split(texts)
        if len(words.starts) == 0:
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        keys, where, which = np.unique(word_keys(words), return_index=True, return_inverse=True)
        if len(self._row) > self.limit:
            self._clear()
        row = np.fromiter((self._row.get(k, -1) for k in keys.tolist()), np.int64, len(keys))
        new = np.flatnonzero(row < 0)
        if len(new):
            starts, ends, raw = words.starts[where[new]].tolist(), words.ends[where[new]].tolist(), words.data.tobytes()
            found = self.encode([raw[a:b] for a, b in zip(starts, ends)])
            row[new] = np.arange(len(new)) + len(self._row)
            self._row.update(zip(keys[new].tolist(), row[new].tolist()))
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self._ids = np.concatenate([self._ids, *(np.asarray(x, np.int32) for x in [[i for ids in found for i in ids]])])
            self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum(sizes)])
        row = row[which]
        size = self._bounds[row + 1] - self._bounds[row]
        total = np.concatenate([[0], np.cumsum(size)])
        take = np.repeat(self._bounds[row] - total[:-1], size) + np.arange(total[-1])
        return self._ids[take], total[words.first]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose text column holds about ``most`` bytes, or one longer text."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop
