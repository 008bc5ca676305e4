"""Splitting whole texts into the words that a byte-level BPE tokenizer encodes one by one.

Works on batches of texts as byte arrays. The words are those of the byte-level
pre-tokenizer of the ``tokenizers`` library: English contractions; runs of letters, of
digits or of other characters, each with one space before it; and white space. Characters
are classified by asking that pre-tokenizer.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from civicpulse.llm.words import WordEncoder, Words

SPACE, LETTER, DIGIT, OTHER, EDGE = 1, 2, 3, 4, 5
EDGE_BYTE = 0xF8  # never occurs in UTF-8: ends a text; special token k is written as this plus k + 1


class ByteWordSplitter:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        self.special_ids = sorted(added)
        if len(self.special_ids) > 7 or any(a.normalized or a.single_word or a.lstrip or a.rstrip for a in added.values()):
            raise ValueError("only up to seven plain special tokens are supported")
        self._marks = {added[i].content: bytes([EDGE_BYTE + 1 + k]) for k, i in enumerate(self.special_ids)}
        names = sorted(self._marks, key=len, reverse=True)
        self._special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        self._class = np.zeros(0x110000, np.uint8)

    def _bytes(self, text: str) -> bytes:
        if self._special and self._special.search(text):
            return b"".join(self._marks[p] if k % 2 else p.encode() for k, p in enumerate(self._special.split(text)))
        return text.encode()

    def _classes(self, chars: np.ndarray) -> np.ndarray:
        found = self._class[chars]
        if not found.all():
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str
            for c in np.unique(chars[found == 0]).tolist():
                joined = [kind for kind, first in ((LETTER, "a"), (DIGIT, "1"), (OTHER, "!")) if len(pieces(first + chr(c))) == 1]
                self._class[c] = joined[0] if joined else SPACE
            found = self._class[chars]
        return found

    def split(self, texts: list[str | None]) -> Words:
        edge = bytes([EDGE_BYTE])
        parts = [self._bytes(t) if t else b"" for t in texts]
        bounds = np.cumsum([1, *(len(p) + 1 for p in parts)])
        data = np.frombuffer(edge + edge.join(parts) + edge + bytes(8), np.uint8)
        at = np.flatnonzero((data[:-8] & 0xC0) != 0x80).astype(np.int32)  # first byte of each character
        lead = data[at]
        char = lead.astype(np.int32)
        for low, high, length, bits in ((0xC0, 0xE0, 2, 0x1F), (0xE0, 0xF0, 3, 0x0F), (0xF0, EDGE_BYTE, 4, 0x07)):
            k = np.flatnonzero((lead >= low) & (lead < high))
            if len(k):
                value = char[k] & bits
                for j in range(1, length):
                    value = (value << 6) | (data[at[k] + j] & 0x3F)
                char[k] = value
        edges = lead >= EDGE_BYTE
        char[edges] = ord("\n")
        kind = self._classes(char)
        kind[edges] = EDGE
        begin = np.ones(len(at), bool)
        begin[1:] = (kind[1:] != kind[:-1]) | edges[1:]
        # A run that starts with an apostrophe may be a contraction: it takes one or two letters along.
        quote = np.flatnonzero(begin[1:] & (char[1:] == ord("'")) & (char[:-1] != ord(" "))) + 1
        one, two = data[at[quote] + 1], data[at[quote] + 2]
        short = np.isin(one, list(b"stmd"))
        long = ((one == ord("r")) & (two == ord("e"))) | ((one == ord("v")) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
        for which, length in ((quote[short], 1), (quote[long], 2)):
            begin[which + 1] = False
            begin[which + 1 + length] = True
        # The last white-space character before other text is a word of its own, or, if a space, goes with that text.
        last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edges[1:])
        begin[last] = True
        begin[last[char[last] == ord(" ")] + 1] = False
        first = np.flatnonzero(begin)
        stops = np.append(at[first[1:]], len(data) - 8)
        word = lead[first] != EDGE_BYTE
        starts, ends = at[first[word]], stops[word].astype(np.int32)
        return Words(data, starts, ends, np.searchsorted(starts, bounds))


def byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves, the others for the characters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: 256 + k for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> WordEncoder:
    """Encoder of whole texts, kept for the life of the Python process."""
    split, letters = ByteWordSplitter(path), byte_letters()
    model, space = split.tokenizer.model, chr(letters[ord(" ")])

    def lettered(word: bytes) -> str:
        text = word.decode("latin-1")
        return text.replace(" ", space) if text.isascii() and text.isprintable() else text.translate(letters)

    def encode(words: list[bytes]) -> list:
        special = split.special_ids
        return [[special[w[0] - EDGE_BYTE - 1]] if w[0] > EDGE_BYTE else [t.id for t in model.tokenize(lettered(w))] for w in words]

    return WordEncoder(split, encode, limit=1_200_000)
