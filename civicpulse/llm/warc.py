"""Writing web pages to WARC archives, and reading archives in parallel.

Archives hold one gzip member per record. A reader that starts in the middle of a file
cannot trust what looks like the start of a record: the same bytes may lie inside a
payload. So tasks scan pieces of the files for candidates and note where the record that
would start there ends, which is where the next one would start. Following these links
from the start of the file by pointer jumping keeps exactly the true boundaries.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.storage import open_folder, stored
from civicpulse.session import fresh_path

MAGIC = b"\x1f\x8b\x08"
END = b"\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
MANIFEST = "path string, bytes long, records long"


def payload_digest(text: Column) -> Column:
    """SHA-1 of a text in UTF-8, in upper-case base 32: five hex digits make four letters."""
    hexadecimal = F.sha1(F.encode(text, "UTF-8"))
    parts = (F.lpad(F.conv(F.substring(hexadecimal, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT}
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + END, 5, mtime=0)


def write_archives(pages: DataFrame, min_bytes: int = 0, file_bytes: int = 256 << 20, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) and return the manifest: path, bytes, records.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the smallest
    page_id becomes a response and the others refer to it. NULL html is an empty payload,
    NULL url an empty address. Rows with equal page_id are all written. Other columns are
    ignored. A file is closed once it exceeds ``file_bytes``. Only files in the manifest
    count, so a repeated task leaves no wrong ones.
    """
    folder = fresh_path(pages.sparkSession, "archives")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", payload_digest(F.col("html")))
    shared = rows.where(F.octet_length("html") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    first = stored(shared.where("copies > 1").select("digest", "first"), "shared-payloads")
    refers_to = F.when((F.octet_length("html") >= min_bytes) & (F.col("first") != F.col("page_id")), F.col("first"))
    rows = rows.join(first, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, at = open_folder(folder)
        stream, name, size, count = None, "", 0, 0

        def done() -> pa.RecordBatch:
            stream.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size], "records": [count]})

        for batch in batches:
            for page in zip(*(batch[c] for c in ("page_id", "url", "html", "digest", "refers_to"))):
                page_id, url, html, digest, refers = (v.as_py() for v in page)
                if stream is None:
                    system.create_dir(at)
                    name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    stream = system.open_output_stream(f"{at}/{name}", compression=None)
                size += stream.write(record(page_id, url, html.encode(), digest, refers, date))
                count += 1
                if size >= file_bytes:
                    yield done()
                    stream = None
        if stream is not None:
            yield done()

    return stored(rows.mapInArrow(write, MANIFEST), "archive-manifest")


def member_end(file, at: int, piece: int = 1 << 16) -> tuple[int, bytes]:
    """End of the gzip member that starts at ``at``, and its content; -1 if there is none."""
    unpack, content = zlib.decompressobj(31), []
    file.seek(at)
    while not unpack.eof:
        data = file.read(piece)
        if not data:
            return -1, b""
        try:
            content.append(unpack.decompress(data))
        except zlib.error:
            return -1, b""
        at += len(data)
    return at - len(unpack.unused_data), b"".join(content)


def candidates(file, start: int, stop: int) -> Iterator[tuple[int, int]]:
    """Offsets in [start, stop) where a record seems to start, and where it would end."""
    file.seek(start)
    data = file.read(stop - start + len(MAGIC) - 1)
    at = data.find(MAGIC)
    while at >= 0:
        end, content = member_end(file, start + at)
        if end > 0 and content.startswith(b"WARC/"):
            yield start + at, end
        at = data.find(MAGIC, at + 1)


def reachable(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which candidates of a file (ascending ``starts``) a walk from offset 0 visits.

    Each round marks what marked candidates point to, then doubles all pointers.
    """
    count = len(starts)
    after = np.searchsorted(starts, ends)
    found = np.append(starts, -1)[after] == ends
    jump = np.append(np.where(found, after, count), count)
    marked = np.append(starts == 0, False)
    for _ in range(count.bit_length()):
        marked[jump[marked]] = True
        jump = jump[jump]
    return marked[:count]


def parse(content: bytes) -> dict:
    """Fields of a record's content; the payload of a response is checked against its digest."""
    head, _, rest = content.partition(END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(END)
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its headers")
    number = re.compile(r"<urn:page:(-?\d+)>")
    refers = fields.get("WARC-Refers-To")
    return {
        "page_id": int(number.fullmatch(fields["WARC-Record-ID"])[1]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": int(number.fullmatch(refers)[1]) if refers else None,
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


RECORD = {
    "page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
    "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary(),
}


def read_archives(manifest: DataFrame, piece: int = 8 << 20, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``manifest`` (``path``, ``bytes``).

    Columns: page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload.
    Size and digest are those of the full payload, for revisits too, whose ``payload`` is
    NULL. Without ``payloads`` that column is left out.
    """
    pieces = manifest.select("path", F.explode(F.expr(f"sequence(0L, greatest(bytes - 1, 0L), {piece}L)")).alias("start"), "bytes")
    count = max(1, pieces.count())
    spans = pieces.select("path", "start", F.least(F.col("start") + piece, "bytes").alias("stop"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, at = open_folder(row["path"])
                with system.open_input_file(at) as file:
                    found = list(candidates(file, row["start"], row["stop"]))
                starts, ends = zip(*found) if found else ((), ())
                yield pa.RecordBatch.from_pydict({"path": [row["path"]] * len(found), "start": pa.array(starts, pa.int64()), "stop": pa.array(ends, pa.int64())})

    def follow(table: pa.Table) -> pa.Table:
        """Stretches of whole records, each about as long as a piece."""
        table = table.sort_by("start")
        starts, ends = table["start"].to_numpy(), table["stop"].to_numpy()
        on = reachable(starts, ends)
        starts, ends = starts[on], ends[on]
        first = np.flatnonzero(np.diff(starts // piece, prepend=-1))
        last = np.append(first[1:], len(starts))[: len(first)] - 1
        return pa.table({"path": pa.array([table["path"][0].as_py()] * len(first), pa.string()), "start": starts[first], "stop": ends[last]})

    schema = {k: v for k, v in RECORD.items() if payloads or k != "payload"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = open_folder(row["path"])
                with system.open_input_file(path) as file:
                    at, rows, held = row["start"], [], 0
                    while at < row["stop"]:
                        at, content = member_end(file, at)
                        parsed = parse(content)
                        rows.append({k: parsed[k] for k in schema})
                        held += len(content)
                        if held > 4 << 20 or at >= row["stop"]:
                            yield pa.RecordBatch.from_pylist(rows, pa.schema(schema))
                            rows, held = [], 0

    links = spans.repartition(count).mapInArrow(scan, "path string, start long, stop long")
    stretches = stored(links.groupBy("path").applyInArrow(follow, "path string, start long, stop long"), "record-stretches")
    types = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"
    return stretches.repartition(count).mapInArrow(read, types + ", payload binary" * payloads)
