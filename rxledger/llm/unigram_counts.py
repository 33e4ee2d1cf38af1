"""Token counts under a unigram model, shared over a trie of pre-tokens.

A pre-token, white space and the text after it, is cut into the vocabulary's
tokens so that the sum of their scores is highest. The distinct pre-tokens of a
slice form a trie. The best score of a prefix is computed once, from those of
its own prefixes, for all pre-tokens that begin with it; the end of each
pre-token holds its number of tokens. All prefixes of one length are handled
together. Pre-tokens of more than ``LONG`` bytes, such as text without spaces,
share little: each takes the same steps on its own.

The vocabulary has no scores of its own. A token's score is the logarithm of
1 / (id + 3), as frequencies fall with the rank and ids are ordered by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rxledger.llm.subwords import byte_table, pieces, vocabulary_path
from rxledger.llm.words import mixed, slices, text_bytes

#: Bytes of a pre-token from which it is counted on its own, and places of it that are looked up at once.
LONG, PLACES = 1024, 1 << 14
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """Scores of byte strings, by a running hash of their bytes."""

    def __init__(self, table: np.ndarray, at: np.ndarray):
        hashed = np.zeros(at.size - 1, np.uint64)
        length = np.diff(at)
        self.lengths = np.unique(length)
        for k in range(int(self.lengths[-1])):
            on = np.flatnonzero(length > k)
            hashed[on] = hashed[on] * _BASE + table[at[on] + k] + np.uint64(1)
        order = np.argsort(hashed)
        self.hashed, self.score = hashed[order], -np.log(order + 3.0)
        self.filled = np.zeros(1 << 22, bool)
        self.filled[mixed(self.hashed) >> np.uint64(42)] = True
        self.power = np.cumprod(np.full(int(self.lengths[-1]) + 1, _BASE), dtype=np.uint64) * np.uint64(pow(int(_BASE), -1, 1 << 64))

    def scores(self, hashed: np.ndarray) -> np.ndarray:
        """The score of each string, minus infinity if it is no token."""
        found = np.full(hashed.shape, -np.inf)
        maybe = np.nonzero(self.filled[mixed(hashed) >> np.uint64(42)])
        own = hashed[maybe]
        at = np.minimum(np.searchsorted(self.hashed, own), self.hashed.size - 1)
        found[maybe] = np.where(self.hashed[at] == own, self.score[at], -np.inf)
        return found


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(*byte_table(path))


def long_count(data: np.ndarray, words: Vocabulary) -> int:
    """The number of tokens of one long pre-token, by the same rule as ``trie_counts``."""
    longest, steps = int(words.lengths[-1]), words.lengths
    best, count, base = [0.0], [0], 0
    hashed = np.zeros(1, np.uint64)
    for first in range(0, data.size, PLACES):
        part = data[first : first + PLACES].astype(np.uint64) + np.uint64(1)
        # The running hash of all prefixes at once: each byte is brought to the power of the part's end, and back.
        up = np.cumprod(np.full(part.size, _BASE), dtype=np.uint64)
        down = np.cumprod(np.full(part.size, pow(int(_BASE), -1, 1 << 64), np.uint64), dtype=np.uint64)
        hashed = np.append(hashed[-longest - 1 :], up * (hashed[-1] + (part * down).cumsum(dtype=np.uint64)))
        ends = np.arange(hashed.size - part.size, hashed.size)[:, None]
        starts = ends - steps
        score = words.scores(hashed[ends] - hashed[np.maximum(starts, 0)] * words.power[steps])
        at, which = np.nonzero(np.isfinite(score) & (starts >= 0))
        cut = max(0, len(best) - longest - 1)
        best, count, base = best[cut:], count[cut:], len(best) - cut
        best += [-np.inf] * part.size
        count += [0] * part.size
        for end, step, own in zip((at + base).tolist(), steps[which].tolist(), score[at, which].tolist()):
            total = best[end - step] + own
            if total > best[end]:
                best[end], count[end] = total, count[end - step] + 1
    return count[-1]


def trie_counts(distinct: pa.Array, words: Vocabulary) -> np.ndarray:
    """The number of tokens of each distinct pre-token; of equal scores the one with the shorter last token counts."""
    order = np.asarray(pc.sort_indices(distinct.cast(pa.large_binary())))
    data, at = text_bytes(distinct)
    begin, length = at[:-1][order], np.diff(at)[order]
    result = np.zeros(order.size, np.int64)
    short = length <= LONG
    for k in np.flatnonzero(~short):
        result[order[k]] = long_count(data[begin[k] : begin[k] + length[k]], words)
    order, begin, length = order[short], begin[short], length[short]
    room = 1 + int(length.sum())
    best, hashed, count = np.zeros(room), np.zeros(room, np.uint64), np.zeros(room, np.int64)
    alive, own = np.arange(order.size), np.zeros(order.size, np.int64)
    above, first, free, depth = np.zeros((1, 0), np.int64), 0, 1, 0
    while True:
        stay = length[alive] > depth
        alive, own = alive[stay], own[stay]
        if not alive.size:
            return result
        depth += 1
        byte = data[begin[alive] + depth - 1]
        new = np.ones(alive.size, bool)
        new[1:] = (own[1:] != own[:-1]) | (byte[1:] != byte[:-1])
        parent = own[new]
        above = np.concatenate([(parent + first)[:, None], above[parent][:, : int(words.lengths[-1]) - 1]], 1)
        now = hashed[above[:, 0]] * _BASE + byte[new] + np.uint64(1)
        steps = words.lengths[words.lengths <= depth]
        before = above[:, steps - 1]
        score = best[before] + words.scores(now[:, None] - hashed[before] * words.power[steps])
        pick = score.argmax(1)
        rows = np.arange(pick.size)
        first, free = free, free + pick.size
        best[first:free], hashed[first:free] = score[rows, pick], now
        count[first:free] = count[before[rows, pick]] + 1
        own = new.cumsum() - 1
        ends = length[alive] == depth
        result[order[alive[ends]]] = count[first + own[ends]]


def _counted(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        if data.size:
            distinct, code, row_at = pieces(data, offsets)
            total = np.append(0, trie_counts(distinct, vocabulary(path))[code].cumsum())[row_at]
        else:
            total = np.zeros(offsets.size, np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(total)), pa.array(np.diff(offsets))], ["doc_id", "n_tokens", "n_bytes"])


def count_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, n_bytes`` of every text; a null or empty text has no tokens."""
    path = path or vocabulary_path()
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _counted(batches, path), "doc_id long, n_tokens long, n_bytes long")
