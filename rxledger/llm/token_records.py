"""Token ids as length-delimited binary record files with an offset index.

A record is the byte length of its payload (8 bytes, little-endian), a masked
CRC-32 of these 8 bytes, the payload, and a masked CRC-32 of the payload. The
payload is the document's id (8 bytes), the bytes per token id (1 byte), and
the ids. The index names the file, offset and length of every record, so
readers can take records in any order. Files hold ascending document ids, each
file a range of its own.

Workers write to the shared folder through ``pyarrow.fs``. A file carries the
name of its task attempt, and only files of attempts that succeeded are in the
index, so a lost executor or a repeated task leaves no double records.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxledger.llm.subwords import subword_ids, tokenizer, vocabulary_path
from rxledger.llm.words import slices, text_bytes
from rxledger.session import run_dir

#: Bytes of a file that one read task takes, about.
READ_BYTES = 16 << 20


def masked(data) -> int:
    """A CRC-32, rotated and shifted so that checksums of data holding checksums stay sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked(size)), payload, struct.pack("<I", masked(payload))))


def unframed(record: bytes) -> bytes:
    """The payload of one record; fails if a checksum does not hold."""
    size, check = struct.unpack_from("<QI", record)
    payload = memoryview(record)[12 : 12 + size]
    if check != masked(record[:8]) or len(record) != size + 16 or struct.unpack_from("<I", record, 12 + size)[0] != masked(payload):
        raise ValueError("damaged record")
    return payload


def opened_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there; Hadoop's names for S3 addresses are understood."""
    kind, colon, rest = folder.partition("://")
    return fs.FileSystem.from_uri(f"s3{colon}{rest}" if kind in ("s3a", "s3n") else folder)


def _write(batches: Iterator[pa.RecordBatch], folder: str, path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    store, base = opened_store(folder)
    store.create_dir(base)
    width = 2 if max(tokenizer(path, False).get_vocab_size() - 1, end_id) < 1 << 16 else 4
    name, out, offset, before = f"{uuid.uuid4().hex}.rec", None, 0, 0
    try:
        for batch in slices(batches):
            out = out or store.open_output_stream(f"{base}/{name}")
            ids, at = subword_ids(*text_bytes(batch.column("text")), path, plain=False)
            ids, bounds, rows = ids.astype(f"<u{width}"), at.tolist(), []
            for key, a, b in zip(batch.column("doc_id").to_pylist(), bounds, bounds[1:]):
                record = framed(struct.pack("<qB", key, width) + ids[a:b].tobytes() + end_id.to_bytes(width, "little"))
                out.write(record)
                rows.append((name, key, offset, len(record), before, b - a + 1))
                offset, before = offset + len(record), before + b - a + 1
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["file", "doc_id", "offset", "size", "before", "n_tokens"])
    finally:
        if out:
            out.close()


def write_records(docs: DataFrame, folder: str, end_id: int, path: str | None = None) -> DataFrame:
    """Encodes every text, appends ``end_id``, writes record files below ``folder`` and returns the stored index.

    A null text is empty: its record holds the end id alone. Rows without a
    ``doc_id`` cannot be addressed and fail the job; repeated ids are written
    once per row. The index has ``file, doc_id, offset, size, before`` (tokens
    of the file's earlier records) and ``n_tokens``. An empty table gives an
    empty index.
    """
    path = path or vocabulary_path()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = ordered.mapInArrow(
        lambda batches: _write(batches, f"{folder}/records", path, end_id),
        "file string, doc_id long, offset long, size long, before long, n_tokens long",
    )
    index.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Reads the records that ``index`` names, checks them, and returns ``file, doc_id, before, data``.

    ``data`` holds the ids as unsigned 32-bit little-endian integers.
    """

    def run(batches):
        store, base = opened_store(f"{folder}/records")
        source, opened = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = []
                for x in batch.slice(at, 1000).to_pylist():
                    if x["file"] != opened:
                        opened = x["file"]
                        source = store.open_input_file(f"{base}/{opened}")
                    payload = unframed(source.read_at(x["size"], x["offset"]))
                    key, width = struct.unpack_from("<qB", payload)
                    rows.append((opened, key, x["before"], np.frombuffer(payload[9:], f"<u{width}").astype("<u4").tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["file", "doc_id", "before", "data"])

    dealt = index.repartition("file", F.floor(F.col("offset") / READ_BYTES)).sortWithinPartitions("file", "offset")
    return dealt.select("file", "offset", "size", "before").mapInArrow(run, "file string, doc_id long, before long, data binary")


def stored_token_digests(docs: DataFrame, end_id: int = 2, path: str | None = None) -> DataFrame:
    """Writes all texts as record files, reads them back, and returns each document's place, length and checksum."""
    folder = run_dir(docs.sparkSession, "token_records")
    index = write_records(docs, folder, end_id, path)
    files = index.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    records = read_records(index, folder).select(
        "file", "doc_id", "before", (F.octet_length("data") / 4).cast("long").alias("n_tokens"), F.crc32("data").alias("ids_crc32"),
    )
    return records.join(files, "file").select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
