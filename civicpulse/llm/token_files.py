"""Token ids as binary shards that a training loader can read in pieces.

A shard holds the ids of its documents in a row, cut into blocks of a fixed number
of ids. Each block is transposed: all first bytes of its little-endian 32-bit ids,
then all second bytes, and so on. High bytes are nearly constant, so the planes
compress far better apart, each with zstandard. Two tables follow the blocks: where
each plane lies, and which documents the shard holds with their id counts.

Layout, all numbers little-endian: 8 magic bytes; the compressed planes; the
zstandard-compressed tables (int64 rows of ids, size of 4 planes per block; int64
rows of doc_id, id count per document); their two sizes as int64; the magic again.

Shards are written under names of their own per task attempt. Only those in the
returned manifest count, so a repeated task leaves no wrong rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.llm.storage import open_folder, stored
from civicpulse.llm.words import SPECIAL_BYTE, WordEncoder, slices, splitter
from civicpulse.session import fresh_path

MAGIC = b"IDPLANE1"
PLANES = 4
MANIFEST = "shard int, path string, documents long, ids long"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of a block of ids."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T)
    return [zstandard.ZstdCompressor(level=3).compress(p.tobytes()) for p in planes]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    """The ids of a block; the inverse of ``to_planes``."""
    raw = b"".join(zstandard.ZstdDecompressor().decompress(p, max_output_size=max(count, 1)) for p in planes)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(PLANES, count).T).view("<u4")[:, 0]


class ShardWriter:
    def __init__(self, file, block: int):
        self.file, self.block = file, block
        self.waiting: list[np.ndarray] = []
        self.held = 0
        self.blocks: list[tuple[int, ...]] = []
        self.documents: list[np.ndarray] = []
        file.write(MAGIC)

    def add(self, doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        self.documents.append(np.stack([doc_ids, counts], 1))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= self.block:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % self.block
            for k in range(0, whole, self.block):
                self._write(ids[k : k + self.block])
            self.waiting, self.held = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        planes = to_planes(ids)
        self.file.write(b"".join(planes))
        self.blocks.append((len(ids), *map(len, planes)))

    def close(self) -> None:
        if self.held:
            self._write(np.concatenate(self.waiting))
        rows = np.concatenate([np.zeros((0, 2), np.int64), *self.documents])
        tables = [np.array(self.blocks, "<i8").tobytes(), rows.astype("<i8").tobytes()]
        packed = [zstandard.ZstdCompressor().compress(t) for t in tables]
        self.file.write(b"".join(packed) + np.array(list(map(len, packed)), "<i8").tobytes() + MAGIC)


def read_shard(file) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of whole documents of an open shard: doc_ids, id counts, ids."""
    end = file.size()
    file.seek(end - 24)
    tail = file.read(24)
    if tail[16:] != MAGIC:
        raise ValueError("not a complete token shard")
    sizes = np.frombuffer(tail[:16], "<i8")
    file.seek(end - 24 - int(sizes.sum()))
    index = file.read(int(sizes.sum()))
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = np.frombuffer(unpack(index[: sizes[0]]), "<i8").reshape(-1, 1 + PLANES)
    documents = np.frombuffer(unpack(index[sizes[0] :]), "<i8").reshape(-1, 2)
    ends = np.cumsum(documents[:, 1])
    file.seek(len(MAGIC))
    done, held, start = 0, [], 0  # documents given out, ids read but not given out, ids given out
    have = 0
    for count, *planes in blocks.tolist():
        held.append(from_planes([file.read(p) for p in planes], count))
        have += count
        whole = int(np.searchsorted(ends, have, "right"))
        if whole > done:
            ids = np.concatenate(held)
            cut = int(ends[whole - 1]) - start
            yield documents[done:whole, 0], documents[done:whole, 1], ids[:cut]
            done, held, start = whole, [ids[cut:]], start + cut
    if done < len(documents):  # only documents without ids are left
        yield documents[done:, 0], documents[done:, 1], np.zeros(0, np.uint32)


def library_encoder(path: str) -> WordEncoder:
    """Whole-text encoding where the ``tokenizers`` library encodes each distinct word."""
    split = splitter(path)

    def encode(words: list[bytes]) -> list:
        special = [w[0] >= SPECIAL_BYTE for w in words]
        found = split.tokenizer.encode_batch_fast(["" if s else w.decode() for w, s in zip(words, special)], add_special_tokens=False)
        return [[split.special_ids[w[0] - SPECIAL_BYTE]] if s else f.ids for w, s, f in zip(words, special, found)]

    return WordEncoder(split, encode)


def write_token_files(docs: DataFrame, path: str, end_id: int, block: int = 1 << 16) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into shards in ascending ``doc_id`` order.

    Each document's ids end with ``end_id``; a NULL or empty text has only that id.
    Repeated rows are written each, rows of equal ``doc_id`` by text. Other columns are
    ignored. Returns the manifest: shard (in order), path, documents, ids. An empty
    table gives an empty manifest.
    """
    spark = docs.sparkSession
    folder = fresh_path(spark, "token-shards")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = stream = encoder = None
        documents = total = 0
        for batch in slices(batches, "text"):
            if writer is None:
                system, at = open_folder(folder)
                system.create_dir(at)
                name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.ids"
                stream = system.open_output_stream(f"{at}/{name}")
                writer, encoder = ShardWriter(stream, block), library_encoder(path)
            ids, bounds = encoder.ids(batch["text"].to_pylist())
            counts = np.diff(bounds) + 1
            ended = np.insert(ids, bounds[1:], end_id)
            writer.add(batch["doc_id"].to_numpy(zero_copy_only=False), counts, ended)
            documents, total = documents + batch.num_rows, total + len(ended)
        if writer is not None:
            writer.close()
            stream.close()
            row = {"shard": [TaskContext.get().partitionId()], "path": [f"{folder}/{name}"], "documents": [documents], "ids": [total]}
            yield pa.RecordBatch.from_pydict(row, pa.schema([("shard", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Documents of the shards in ``manifest``: doc_id, start, ids.

    ``start`` is the number of ids of all documents before it in the whole set;
    ``ids`` are the document's ids as little-endian unsigned 32-bit integers.
    """
    # One row per shard, so the running total over all of them is a small window.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = manifest.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                system, at = open_folder(row["path"])
                with system.open_input_file(at) as file:
                    for doc_ids, counts, ids in read_shard(file):
                        ends = np.cumsum(counts)
                        raw = pa.py_buffer(ids.astype("<u4").tobytes())
                        offsets = pa.py_buffer((4 * np.concatenate([[0], ends])).astype("<i4").tobytes())
                        texts = pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets, raw])
                        yield pa.RecordBatch.from_arrays([pa.array(doc_ids), pa.array(start + ends - counts), texts], ["doc_id", "start", "ids"])
                        start += int(ends[-1])

    shards = max(1, manifest.count())
    return starts.repartition(shards).mapInArrow(read, "doc_id long, start long, ids binary")
