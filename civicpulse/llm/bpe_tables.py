"""Merge rules of a byte-level BPE tokenizer file, as plain lookup tables.

The file is the JSON of the ``tokenizers`` library: a vocabulary, an ordered
list of merges and a suffix that marks the last symbol of a word. Ids, ranks
and merged ids become arrays and dictionaries that the encoder and the token
counter share.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np


def byte_symbols() -> list[str]:
    """The printable character that byte-level BPE writes for each byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    symbols, spare = {b: chr(b) for b in plain}, 256
    for b in range(256):
        if b not in symbols:
            symbols[b] = chr(spare)
            spare += 1
    return [symbols[b] for b in range(256)]


class MergeTables:
    """Vocabulary and merges of one tokenizer file.

    ``inner[b]`` and ``last[b]`` are the ids of byte ``b`` inside a word and at
    its end. Merge ``r`` joins the ids ``lefts[r]`` and ``rights[r]`` into
    ``merged[r]``; a lower ``r`` goes first.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or not model.get("end_of_word_suffix"):
            raise ValueError("a byte-level BPE model with an end-of-word suffix is needed")
        self.vocab: dict[str, int] = model["vocab"]
        suffix = model["end_of_word_suffix"]
        symbols = byte_symbols()
        self.inner = np.array([self.vocab[s] for s in symbols])
        self.last = np.array([self.vocab[s + suffix] for s in symbols])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.lefts = np.array([self.vocab[a] for a, _ in pairs])
        self.rights = np.array([self.vocab[b] for _, b in pairs])
        self.merged = np.array([self.vocab[a + b] for a, b in pairs])


@lru_cache(maxsize=2)
def merge_tables(path: str) -> MergeTables:
    """The tables of a file, read once per Python process."""
    return MergeTables(path)
