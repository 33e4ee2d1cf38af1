"""Byte-level BPE: texts to subword ids and back.

The tokenizers library encodes Arrow batches; decoding looks the bytes of each
id up in the vocabulary. A null text is empty and has no ids. Equal rows give
equal ids; columns other than the key and the text are not carried.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxledger.llm.subwords import decoded_bytes, gather, subword_ids, vocabulary_path
from rxledger.llm.words import slices, strings, text_bytes


def encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Turns batches of (doc_id, text) into batches of (doc_id, ids)."""
    for batch in slices(batches):
        ids, at = subword_ids(*text_bytes(batch.column("text")), path)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(at.astype(np.int32), ids)], ["doc_id", "ids"])


def decoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Turns batches of (doc_id, ids) into batches of (doc_id, ids, data): the UTF-8 bytes the ids stand for.

    Bytes are put together for the whole text, so characters whose bytes lie
    in several ids come out whole.
    """
    for batch in batches:
        column = batch.column("ids")
        at = np.asarray(column.offsets).astype(np.int64)
        data, id_at = decoded_bytes(np.asarray(column.flatten()), path)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column, strings(data, id_at[at - at[0]])], ["doc_id", "ids", "data"])


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The ids of every text: ``doc_id``, ``ids`` (array of int)."""
    path = path or vocabulary_path()
    return docs.select("doc_id", "text").mapInArrow(lambda batches: encoded(batches, path), "doc_id long, ids array<int>")


def decode(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """The texts of ``doc_id``, ``ids``; bytes that are not UTF-8 are replaced."""
    path = path or vocabulary_path()

    def run(batches):
        for batch in decoded(batches, path):
            texts = pa.array([x.decode("utf-8", "replace") for x in batch.column("data").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = [b"%d " % i for i in range(1 << 16)]
    table, table_at = np.frombuffer(b"".join(numbers), np.uint8), np.append(0, np.fromiter(map(len, numbers), np.int64).cumsum())
    for batch in batches:
        column = batch.column("ids")
        at = np.asarray(column.offsets).astype(np.int64) - column.offsets[0].as_py()
        digits, digit_at = gather(table, table_at, np.asarray(column.flatten()))
        bounds, data = digit_at[at].tolist(), memoryview(digits)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(np.diff(at)),
            pa.array([hashlib.sha256(data[a : max(a, b - 1)]).hexdigest() for a, b in zip(bounds, bounds[1:])], pa.string()),
            pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in batch.column("data")], pa.string()),
        ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def round_trip_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encodes every text, decodes the ids, and returns digests of both for comparison with other encoders.

    ``ids_sha256`` is over the decimal ids joined by one space. Vocabularies
    of up to 65,536 ids are supported.
    """
    path = path or vocabulary_path()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _digests(decoded(encoded(batches, path), path)),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
