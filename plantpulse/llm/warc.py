"""Web archives as seekable Zstandard bundles.

Spark tasks write one bundle each. A bundle holds WARC/1.1 records in groups; each
group is an independent Zstandard frame, and a skippable frame at the end lists
all frames' sizes (the public seekable format), so a reader can open any frame
alone. An index table maps record identifiers to a bundle, a frame and an offset
within the decompressed frame.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.tables import written
from plantpulse.session import run_folder

FRAME_BYTES = 1 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable format's footer frame and of its end
MIN_REVISIT = 100
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
INDEX = "bundle string, frame int, frame_at long, frame_bytes long, at long, length long, record_id string, page_id long"
RECORDS = ("record_id string, page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
           "refers_to long, payload binary")


def record_id(page_id: int | None, url: str | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, refers_url: str | None) -> bytes:
    """One WARC record; a revisit holds only the HTTP header and names the record with its payload."""
    revisit = refers_to is not None
    block = HTTP if revisit else HTTP + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id, url)}",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}", f"Payload-Length: {len(payload)}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~-._')}" if url.isprintable() and " " not in url and url.isascii()
                     else f"Target-Text: {quote(url, safe='')}")
    if page_id is not None:
        lines.append(f"Page-ID: {page_id}")
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {record_id(refers_to, refers_url)}", f"Refers-To-Page: {refers_to}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Start, length, header fields and block of each record of a decompressed frame."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        lines = data[at:body - 4].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        head = dict(line.split(": ", 1) for line in lines[1:])
        end = body + int(head["Content-Length"])
        yield at, end + 4 - at, head, data[body:end]
        at = end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer for frames given as (compressed, decompressed) sizes."""
    rows = b"".join(struct.pack("<II", *f) for f in frames)
    return struct.pack("<II", SKIPPABLE, len(rows) + 9) + rows + struct.pack("<IBI", len(frames), 0, SEEKABLE)


def read_seek_table(f, size: int) -> list[tuple[int, int, int]]:
    """(start, compressed size, decompressed size) of each frame of an open bundle."""
    f.seek(size - 9)
    n, _, magic = struct.unpack("<IBI", f.read(9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    f.seek(size - 9 - 8 * n)
    at, out = 0, []
    for packed, plain in struct.iter_unpack("<II", f.read(8 * n)):
        out.append((at, packed, plain))
        at += packed
    return out


def write_bundles(pages: DataFrame, folder: str, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write (page_id, url, payload, digest, refers_to, refers_url) as bundles in ``folder``; returns the record index.

    A task writes a file under a name of its own and only the index of tasks that
    succeeded names it, so repeated or lost tasks leave no wrong records. The
    folder may be on any file system that Arrow opens. The index is a written table.
    """
    import zstandard

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        packer = zstandard.ZstdCompressor(level=3)
        name, out = f"{uuid.uuid4().hex}.warc.zst", None
        frames: list[tuple[int, int]] = []
        held: list[bytes] = []
        rows: list[tuple] = []
        at = size = 0

        def close_frame() -> pa.RecordBatch:
            nonlocal at, size
            packed = packer.compress(b"".join(held))
            out.write(packed)
            done = [(name, len(frames), at, len(packed), *r) for r in rows]
            frames.append((len(packed), size))
            at, size = at + len(packed), 0
            held.clear()
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), KINDS)], NAMES)

        for batch in batches:
            for page, url, payload, digest, refers, refers_url in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                raw = record(page, url, (payload or "").encode(), digest, refers, refers_url)
                rows.append((size, len(raw), record_id(page, url), page))
                held.append(raw)
                size += len(raw)
                if size >= frame_bytes:
                    yield close_frame()
        if out is not None:
            if held:
                yield close_frame()
            out.write(seek_table(frames))
            out.close()

    NAMES = [c.split()[0] for c in INDEX.split(", ")]
    KINDS = [{"string": pa.string(), "int": pa.int32(), "long": pa.int64()}[c.split()[1]] for c in INDEX.split(", ")]
    return written(pages.mapInArrow(write, INDEX), "warc_index")


def read_bundles(index: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """Read the records that ``index`` names, a frame at a time; ``payloads`` also returns the payload itself.

    Give a filtered index to read single records: only their frames are opened.
    """
    import hashlib

    import zstandard

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        for batch in batches:
            for bundle, frame, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(f"{root}/{bundle}") as f:
                    at, packed, plain = read_seek_table(f, f.size())[frame]
                    f.seek(at)
                    data = zstandard.ZstdDecompressor().decompress(f.read(packed), max_output_size=plain)
                starts, rows = set(wanted), []
                for start, _, head, block in parse_records(data):
                    if start not in starts:
                        continue
                    kind, digest = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha256:")
                    payload = block.split(b"\r\n\r\n", 1)[1]
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"payload of {head['WARC-Record-ID']} in {bundle} is damaged")
                    number = lambda field: int(head[field]) if field in head else None
                    url = head.get("WARC-Target-URI") or (unquote(head["Target-Text"]) if "Target-Text" in head else None)
                    rows.append((head["WARC-Record-ID"], number("Page-ID"), url, kind, number("Payload-Length"), digest,
                                 number("Refers-To-Page"), payload if payloads and kind == "response" else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = [c.split()[0] for c in RECORDS.split(", ")]
    kinds = [{"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}[c.split()[1]] for c in RECORDS.split(", ")]
    frames = index.groupBy("bundle", "frame").agg(F.collect_list("at").alias("wanted"))
    return frames.mapInArrow(read, RECORDS)


def with_revisits(pages: DataFrame, least: int = MIN_REVISIT) -> DataFrame:
    """Prepare (page_id, url, html) for the archive: digest, and for repeated payloads the record that holds them.

    Of equal payloads of at least ``least`` bytes, the record with the smallest page_id
    keeps the payload and the others refer to it; rows repeated under that smallest id,
    and rows without an id, keep theirs. A null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    first = (pages.where((F.octet_length("html") >= least) & F.col("page_id").isNotNull()).groupBy("digest")
             .agg(F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    later = F.col("page_id") > F.col("first.page_id")
    return pages.join(first, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(later, F.col("first.page_id")).alias("refers_to"),
        F.when(later, F.col("first.url")).alias("refers_url"))


def archive_folder(spark: SparkSession) -> str:
    """A new folder for bundles under the session's shared folder."""
    return run_folder(spark, "warc")
