"""Subword ids of whole text columns with the tokenizers library.

Byte-level BPE never merges across a change from text to white space, so a
slice of texts is cut there, and each distinct piece is encoded once. The ids
of a text are the ids of its pieces in order, the same as encoding it whole.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash

from rxledger.llm.words import SPACE, strings, text_bytes

VOCABULARY = "byte_bpe_50k.json"


@lru_cache(maxsize=4)
def tokenizer(path: str, plain: bool):
    """The tokenizer in ``path``, loaded once per Python process; ``plain`` reads special tokens' strings as text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.encode_special_tokens = plain
    return found


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct pieces, the piece code at each position, and where each row's pieces begin.

    A cut is made before ASCII white space that follows other text. After a
    control character, or a character that may be Unicode white space, no cut
    is made: the piece is then longer, with the same ids.
    """
    space = SPACE[data]
    cut = np.zeros(data.size, bool)
    cut[1:] = space[1:] & (data[:-1] > 32)
    at = np.flatnonzero(cut)
    at = at[data[at - 1] >= 0x80]
    lead2, lead3 = data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    cut[at[(lead2 == 0xC2) | (lead3 == 0xE1) | (lead3 == 0xE2) | (lead3 == 0xE3)]] = False
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    start = np.flatnonzero(cut)
    coded = strings(data, np.append(start, data.size), pa.large_string()).dictionary_encode()
    return coded.dictionary, np.asarray(coded.indices), np.searchsorted(start, offsets)


def gather(values: np.ndarray, value_at: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lays the runs ``values[value_at[c]:value_at[c + 1]]`` of all codes end to end; also the offsets of the runs."""
    length = np.diff(value_at)[code]
    at = np.append(0, length.cumsum())
    return values[np.arange(at[-1]) + np.repeat(value_at[code] - at[:-1], length)], at


@lru_cache(maxsize=4)
def byte_table(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that the ids stand for, end to end, and the offset of each id.

    A byte-level vocabulary writes each byte as one printable character: those
    printable in Latin-1 as themselves, the others as characters from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(own))}
    found = tokenizer(path, True)
    special = {i: t.content for i, t in found.get_added_tokens_decoder().items()}
    names = (special[i].encode() if i in special else bytes(map(byte.__getitem__, found.id_to_token(i))) for i in range(found.get_vocab_size()))
    table = list(names)
    return np.frombuffer(b"".join(table), np.uint8), np.append(0, np.fromiter(map(len, table), np.int64).cumsum())


def decoded_bytes(ids: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ids end to end, and the offset of each id's bytes.

    An id may end inside a character, so only the bytes of a whole text are
    sure to be UTF-8.
    """
    return gather(*byte_table(path), ids)


class Known:
    """Pieces that this Python process has encoded before, by their 128-bit hashes.

    Takes no new pieces once it holds ``most``: those met first are the common ones.
    """

    def __init__(self, most: int = 1_000_000):
        self.most = most
        self.key, self.check, self.start, self.length = (np.zeros(0, np.uint64) for _ in range(4))
        self.ids = np.zeros(0, np.int32)

    def find(self, key: np.ndarray, check: np.ndarray) -> np.ndarray:
        """The place of each piece, or -1."""
        if not self.key.size:
            return np.full(key.size, -1)
        at = np.minimum(np.searchsorted(self.key, key), self.key.size - 1)
        return np.where((self.key[at] == key) & (self.check[at] == check), at, -1)

    def add(self, key: np.ndarray, check: np.ndarray, ids: np.ndarray, at: np.ndarray) -> None:
        if self.key.size + key.size > self.most:
            return
        order = np.argsort(np.concatenate([self.key, key]), kind="stable")
        start = at[:-1].astype(np.uint64) + np.uint64(self.ids.size)
        for name, new in (("key", key), ("check", check), ("start", start), ("length", np.diff(at).astype(np.uint64))):
            setattr(self, name, np.concatenate([getattr(self, name), new])[order])
        self.ids = np.concatenate([self.ids, ids])


_KNOWN: dict[tuple[str, bool], Known] = {}


def _encoded(distinct: pa.Array, path: str, plain: bool) -> tuple[np.ndarray, np.ndarray]:
    """Ids of distinct pieces end to end, and the offset of each piece.

    Pieces that begin with white space and end in other text are encoded as
    one text; where each begins follows from the number of bytes of every id.
    """
    found = tokenizer(path, plain)
    data, at = text_bytes(distinct)
    last = np.maximum(at[1:] - 1, 0)
    ambiguous = (data[last] >= 0x80) & ((data[last - 1] == 0xC2) | np.isin(data[last - 2], (0xE1, 0xE2, 0xE3)))
    joined = SPACE[data[at[:-1]]] & (data[last] > 32) & ~ambiguous
    order = np.argsort(~joined, kind="stable")
    n = int(joined.sum())
    text, own_at = gather(data, at, order)
    ids = np.array(found.encode_batch_fast([text[: own_at[n]].tobytes().decode()], add_special_tokens=False)[0].ids, np.int32)
    id_at = np.append(0, np.diff(byte_table(path)[1])[ids].cumsum())
    begins = np.searchsorted(id_at, own_at[: n + 1])
    rest = [e.ids for e in found.encode_batch_fast(distinct.take(pa.array(order[n:])).to_pylist(), add_special_tokens=False)]
    ids = np.concatenate([ids, np.fromiter((i for e in rest for i in e), np.int32)])
    begins = np.append(begins, begins[-1] + np.fromiter(map(len, rest), np.int64, len(rest)).cumsum())
    place = np.empty(order.size, np.int64)
    place[order] = np.arange(order.size)
    return gather(ids, begins, place)


def subword_ids(data: np.ndarray, offsets: np.ndarray, path: str, plain: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows end to end, as int32, and the offsets of the rows."""
    if not data.size:
        return np.zeros(0, np.int32), np.zeros(offsets.size, np.int64)
    distinct, code, row_at = pieces(data, offsets)
    known = _KNOWN.setdefault((path, plain), Known())
    own, own_at = text_bytes(distinct)
    raw, bounds = own.tobytes(), own_at.tolist()
    hashed = np.frombuffer(b"".join([xxhash.xxh3_128_digest(raw[a:b]) for a, b in zip(bounds, bounds[1:])]), np.uint64).reshape(-1, 2)
    key, check = hashed.T.copy()
    place = known.find(key, check)
    new = np.flatnonzero(place < 0)
    ids, at = _encoded(distinct.take(pa.array(new)), path, plain) if new.size else (np.zeros(0, np.int32), np.zeros(1, np.int64))
    old = np.flatnonzero(place >= 0)
    start, length = np.empty(place.size, np.int64), np.empty(place.size, np.int64)
    start[new], length[new] = at[:-1] + known.ids.size, np.diff(at)
    start[old], length[old] = known.start[place[old]], known.length[place[old]]
    flat = np.concatenate([known.ids, ids])
    known.add(key[new], check[new], ids, at)
    run = length[code]
    id_at = np.append(0, run.cumsum())
    return flat[np.arange(id_at[-1]) + np.repeat(start[code] - id_at[:-1], run)], id_at[row_at]
