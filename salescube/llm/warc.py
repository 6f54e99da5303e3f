"""Web pages as WARC archives in seekable Zstandard files.

Records are compressed in groups, each a Zstandard frame of its own, and the file
ends with a skippable frame that lists the frames' sizes. Any Zstandard reader can
read such a file from start to end; one that knows the seek table can start at any
frame. The index gives each record's frame and where in that frame it begins.
"""

from __future__ import annotations

import base64
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from salescube.llm.storage import materialize
from salescube.sources.sinks import shared_work_dir

# Text of a frame before compression; a larger record has a frame for itself.
FRAME_BYTES = 1 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "page_id long, path string, frame_start long, frame_bytes long, record_start long, record_bytes long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)
UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def page_uri(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def page_number(uri: str | None) -> int | None:
    digits = (uri or "").strip("<>").rpartition(":")[2]
    return int(digits) if digits else None


def warc_record(page: dict, date: str) -> bytes:
    """A response with its payload, or a revisit with the response's headers alone."""
    payload, digest = page["payload"], base64.b32encode(page["digest"]).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{page_uri(page['page_id'])}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if page["url"] is not None:  # a break in an address would begin a new header
        head.append("WARC-Target-URI: " + UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", page["url"]))
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{page_uri(page['refers_to'])}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])


def parsed_records(data: bytes) -> Iterator[dict]:
    """The records in the text of a frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        warc = _headers(data[at:end])
        block = data[end + 4 : end + 4 + int(warc["Content-Length"])]
        at = end + 8 + len(block)
        head, _, payload = block.partition(b"\r\n\r\n")
        revisit = warc["WARC-Type"] == "revisit"
        yield {
            "page_id": page_number(warc["WARC-Record-ID"]), "url": warc.get("WARC-Target-URI"),
            "record_type": warc["WARC-Type"], "refers_to": page_number(warc.get("WARC-Refers-To")),
            "payload_digest": warc["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(_headers(head)["Content-Length"]), "payload": None if revisit else payload,
        }


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """A skippable frame with the compressed and full size of each frame."""
    entries = b"".join(struct.pack("<II", *size) for size in sizes)
    return struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(sizes), 0, SEEKABLE)


def read_seek_table(stream, size: int) -> list[tuple[int, int]]:
    """Frame sizes from the end of an open archive; raises ValueError if there is no table."""
    stream.seek(size - 9)
    frames, _, magic = struct.unpack("<IBI", stream.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the archive")
    stream.seek(size - 9 - 8 * frames)
    return list(struct.iter_unpack("<II", stream.read(8 * frames)))


def first_responses(pages: DataFrame, least_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``: for a payload that another record holds, that record's page_id."""
    large = pages.where(F.length("payload") >= least_revisit_bytes)
    holders = materialize(
        large.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").select("digest", "holder"),
        "warc-holders")
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("holder")), F.col("holder"))
    large_enough = F.length("payload") >= least_revisit_bytes
    return pages.join(holders, "digest", "left").withColumn("refers_to", F.when(large_enough, refers)).drop("holder")


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for every page and return the index of records.

    Takes columns page_id, url and html and ignores others; a null html is an empty
    payload. Of the pages with one payload of at least ``least_revisit_bytes`` that
    with the largest page_id is the response and the others revisit it. Rows that
    repeat that page_id are responses too. A page without an id has the identifier
    ``urn:page:``. The index lists finished files alone, so that what a lost task left
    is never read. An empty table gives no file.
    """
    folder = shared_work_dir(pages.sparkSession, "warc")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    placed = first_responses(rows.withColumn("digest", F.unhex(F.sha1("payload"))), least_revisit_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = pyarrow.fs.FileSystem.from_uri(folder)
        name, out, at, sizes = f"pages-{uuid.uuid4().hex}.warc.zst", None, 0, []
        held: list[bytes] = []
        found: list[dict] = []
        index: list[dict] = []

        def flush() -> None:
            nonlocal at, held, found
            if held:
                text = b"".join(held)
                frame = zstandard.ZstdCompressor().compress(text)
                out.write(frame)
                index.extend(x | {"path": f"{folder}/{name}", "frame_start": at, "frame_bytes": len(frame)} for x in found)
                sizes.append((len(frame), len(text)))
                at, held, found = at + len(frame), [], []

        full = 0
        for batch in batches:
            if out is None:
                store.create_dir(top)
                out = store.open_output_stream(f"{top}/{name}", compression=None)
            for page in batch.to_pylist():
                record = warc_record(page, date)
                if full + len(record) > FRAME_BYTES:
                    flush()
                    full = 0
                found.append({"page_id": page["page_id"], "record_start": full, "record_bytes": len(record)})
                held.append(record)
                full += len(record)
        if out is not None:
            flush()
            out.write(seek_table(sizes))
            out.close()
            yield from _batches(index, INDEX_SCHEMA)

    return materialize(placed.mapInArrow(write, INDEX_SCHEMA), "warc-index")


def _batches(rows: list[dict], schema: str) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))])
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=fields)


def read_archives(index: DataFrame) -> DataFrame:
    """All records of the archives that an index names, found through their seek tables."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            store, path = pyarrow.fs.FileSystem.from_uri(uri)
            with store.open_input_file(path) as stream:
                sizes = read_seek_table(stream, stream.size())
                stream.seek(0)
                for compressed, full in sizes:
                    text = zstandard.ZstdDecompressor().decompress(stream.read(compressed), max_output_size=full)
                    yield from _batches(list(parsed_records(text)), RECORD_SCHEMA)

    files = materialize(index.select("path").distinct(), "warc-files")
    return files.repartition(max(1, files.count())).mapInArrow(read, RECORD_SCHEMA)


def read_record(entry: Row) -> dict:
    """One record, by its row of the index; reads that record's frame alone."""
    store, path = pyarrow.fs.FileSystem.from_uri(entry["path"])
    with store.open_input_file(path) as stream:
        stream.seek(entry["frame_start"])
        text = zstandard.ZstdDecompressor().decompress(stream.read(entry["frame_bytes"]))
    return next(parsed_records(text[entry["record_start"] : entry["record_start"] + entry["record_bytes"]]))
