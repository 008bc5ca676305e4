"""Sequence packing against the tokenizer library and a piece-by-piece version of best-two-fit."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from civicpulse.llm import sequence_packing as packing
from civicpulse.llm.byte_words import byte_level_encoder
from civicpulse.llm.queries import tokenizer_file

PATH_NAME = "byte_bpe_50k.json"


def test_ids_equal_the_library():
    parts = ["'", " ", "  ", "s", "re", "ll", "a", "1", "²", "é", "日", "\n", "\t", "!", "''", "<|endoftext|>", "😀", "́", "　", "\x00", "\x85"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)] + [None, ""]
    ids, bounds = byte_level_encoder(tokenizer_file(PATH_NAME)).ids(texts)
    library = Tokenizer.from_file(tokenizer_file(PATH_NAME))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)


def one_by_one(lengths: list[int], capacity: int) -> list[tuple[int, ...]]:
    """Best-two-fit over single pieces, one sequence after another."""
    left, done = sorted(lengths, reverse=True), []
    while left:
        held, room = [], capacity
        for piece in list(left):
            if piece <= room:
                held.append(piece)
                left.remove(piece)
                room -= piece
        while room:
            smallest = min(held)
            pairs = [(left[i] + left[j], left[i]) for i in range(len(left)) for j in range(i)]
            fits = [p for p in pairs if smallest < p[0] <= room + smallest]
            if not fits:
                break
            total = max(fits)[0]
            first = min(a for t, one in fits if t == total for a in (one, total - one))
            held.remove(smallest)
            for piece in (first, total - first):
                left.remove(piece)
                held.append(piece)
            left = sorted([*left, smallest], reverse=True)
            room += smallest - total
        done.append(tuple(sorted(held, reverse=True)))
    return done


@pytest.mark.parametrize("seed", range(30))
def test_patterns_equal_packing_one_by_one(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 20, 50])
    lengths = [min(capacity, 1 + int(rng.expovariate(4 / capacity))) for _ in range(rng.randrange(1, 60))]
    patterns = packing.best_two_fit(np.bincount(lengths, minlength=capacity + 1), capacity)
    got = [tuple(x for x, n in p.pieces for _ in range(n)) for p in patterns for _ in range(p.sequences)]
    assert sorted(got) == sorted(one_by_one(lengths, capacity))
    assert len(got) <= -(-sum(lengths) // capacity) * 1.25 + 1


def test_packed_documents_hold_every_token_once(spark):
    rng = random.Random(5)
    texts = ["word " * rng.choice([0, 1, 3, 9, 40, 200]) for _ in range(300)] + [None, "", "é" * 90, "same", "same"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, offset string")
    pieces = packing.token_pieces(docs, tokenizer_file(PATH_NAME), 0, 64)
    placed = packing.packed(pieces, 64)
    rows = placed.collect()
    library = Tokenizer.from_file(tokenizer_file(PATH_NAME))
    wanted = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    found: dict[int, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(found.get(r.doc_id, [])) and r.length == len(ids) <= 64
        assert r.piece == 0 or r.length == 64
        found[r.doc_id] = found.get(r.doc_id, []) + ids
    assert found == wanted
    whole = {r.sequence_id: bytes(r.ids) for r in packing.sequences(placed).collect()}
    for r in rows:
        assert whole[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == bytes(r.ids)
    assert sum(map(len, whole.values())) == 4 * sum(map(len, wanted.values()))
    place = lambda df: {(r.doc_id, r.piece): (r.sequence_id, r.offset) for r in df.collect()}
    assert place(placed) == place(packing.packed(pieces.repartition(5), 64))


def test_empty_table_and_wrong_lengths(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed(packing.token_pieces(empty, tokenizer_file(PATH_NAME), 0, 64), 64).collect() == []
    with pytest.raises(ValueError):
        packing.packed(spark.createDataFrame([(1, 0, 65)], "doc_id long, piece int, length long"), 64)
