"""Token ids as length-delimited binary records with an offset index.

A data file is a row of records, one for each document, in ascending document id:

    length   unsigned 64-bit, bytes of the payload
    check    unsigned 32-bit, masked CRC-32 of the length's eight bytes
    payload  token ids, unsigned, 2 bytes each if the vocabulary fits, else 4
    check    unsigned 32-bit, masked CRC-32 of the payload

All numbers are little-endian. The index beside it (``.index``) has an entry of
fixed size for each record, so a reader can seek to records in any order. The
CRC is rotated and shifted before it is stored, as a CRC over data that holds its
own CRC is weak. The files table lists what finished tasks wrote; a file that a
lost or repeated task left behind is in no such list and is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescube.llm.encoding import encoder
from salescube.llm.storage import materialize
from salescube.sources.sinks import shared_work_dir

INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("offset", "<u8"), ("n_ids", "<u8")])
FILES_SCHEMA = "first_id long, path string, width int, n_records long, n_ids long"
RECORDS_SCHEMA = "doc_id long, start long, n_ids long, ids binary"
# Bytes of ids that are read before they go on.
BYTES_AT_ONCE = 16 << 20


def masked_crc(data: bytes) -> int:
    """CRC-32 rotated right by 15 bits plus a constant, modulo 2**32."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    """A payload with its length and both checks."""
    length = struct.pack("<Q", len(payload))
    return b"".join(
        (length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload)))
    )


def unframed(stream) -> bytes:
    """The next record's payload from an open file; raises ValueError if a check fails."""
    head = stream.read(12)
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    payload = stream.read(struct.unpack("<Q", head[:8])[0])
    if stream.read(4) != struct.pack("<I", masked_crc(payload)):
        raise ValueError("damaged record payload")
    return payload


def write_token_records(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the ids of every text, each followed by ``end_id``; returns the files table.

    Takes columns doc_id and text; others are ignored. A null text counts as empty
    and gives a record with the end id alone. Rows without an id come first, rows
    with the same id each get a record. An empty table gives no file. Texts move
    once, to the task that writes their range of ids.
    """
    folder = shared_work_dir(docs.sparkSession, "token-records")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        end = np.array([end_id], dtype=f"<u{encode.width}").tobytes()
        store, top = pyarrow.fs.FileSystem.from_uri(folder)
        path, data, entries, at = f"part-{uuid.uuid4().hex}", None, [], 0
        for batch in batches:
            if data is None:
                store.create_dir(top)
                data = store.open_output_stream(f"{top}/{path}.records")
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode.encode(batch["text"].to_pylist())):
                record = framed(ids + end)
                entries.append((doc_id or 0, doc_id is not None, at, len(ids) // encode.width + 1))
                at += len(record)
                data.write(record)
        if data is None:
            return
        data.close()
        index = np.array(entries, dtype=INDEX_ENTRY)
        with store.open_output_stream(f"{top}/{path}.index") as out:
            out.write(index.tobytes())
        first = int(index["doc_id"][0]) if index["has_id"][0] else None
        row = {"first_id": [first], "path": [f"{folder}/{path}"], "width": [encode.width],
               "n_records": [len(index)], "n_ids": [int(index["n_ids"].sum())]}
        yield pa.RecordBatch.from_pydict(row, schema=pa.schema(
            [("first_id", pa.int64()), ("path", pa.string()), ("width", pa.int32()),
             ("n_records", pa.int64()), ("n_ids", pa.int64())]))

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(write, FILES_SCHEMA), "token-record-files")


def read_token_records(files: DataFrame, shuffle_seed: int | None = None) -> DataFrame:
    """Read record files back: doc_id, start, n_ids and the ids (unsigned 32-bit, little-endian).

    ``start`` counts the ids of all records before it. With ``shuffle_seed`` each
    file's records come in random order, found through its index. Only the table of
    files, one row each, is ordered as a whole; the files are read in parallel.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                yield from _read_file(file["path"], file["width"], file["before"], shuffle_seed)

    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    return placed.repartition(max(1, files.count())).mapInArrow(read, RECORDS_SCHEMA)


def _read_file(uri: str, width: int, before: int, shuffle_seed: int | None) -> Iterator[pa.RecordBatch]:
    store, path = pyarrow.fs.FileSystem.from_uri(uri)
    with store.open_input_stream(f"{path}.index") as stream:
        index = np.frombuffer(stream.read(), dtype=INDEX_ENTRY)
    starts = before + np.cumsum(index["n_ids"]).astype(np.int64) - index["n_ids"].astype(np.int64)
    order = np.arange(len(index))
    if shuffle_seed is not None:
        np.random.default_rng(shuffle_seed).shuffle(order)
    stream = store.open_input_file(f"{path}.records") if shuffle_seed is not None else store.open_input_stream(
        f"{path}.records", buffer_size=1 << 20)
    with stream:
        done = size = 0
        held: list[bytes] = []
        for n, k in enumerate(order, 1):
            if shuffle_seed is not None:
                stream.seek(int(index["offset"][k]))
            held.append(np.frombuffer(unframed(stream), dtype=f"<u{width}").astype("<u4").tobytes())
            size += len(held[-1])
            if size >= BYTES_AT_ONCE or n == len(order):
                part = order[done:n]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(index["doc_id"][part], mask=index["has_id"][part] == 0), pa.array(starts[part]),
                     pa.array(index["n_ids"][part].astype(np.int64)), pa.array(held, pa.binary())],
                    names=["doc_id", "start", "n_ids", "ids"])
                done, size, held = n, 0, []
