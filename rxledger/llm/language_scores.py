"""How probable each text is under language models learned from the corpus.

Texts are read as lower-case words with an end after the last. One document in
ten is held out from learning. ``base_score`` comes from word counts alone. The
attention model gives ``score``: it reads the words before each word and predicts
the class of that word; a word's count then gives its share of the class. A word
is read by its last subword id, and its class is that of its first, so rare words
are told apart too. The model is trained on all words of every other document,
once. Each round takes its share of the documents: portions of them are trained
on side by side, and their weights are averaged. All words never learned count as
one, "another word", in both scores, so the two are comparable; its probability is
the share of words learned just once (the Good-Turing estimate).

Documents are handled in blocks. A block sends its distinct words out once to be
counted, and gets back the counts and outer subword ids of just these words.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm import attention_model as model
from rxledger.llm.subwords import byte_table, gather, subword_ids, tokenizer, vocabulary_path
from rxledger.llm.words import LOWER, slices, split_words, text_bytes
from rxledger.session import materialize

#: Bytes of text in a block, rounds of training, and bytes of text in a portion that is trained on in one go, about.
BLOCK_BYTES, ROUNDS, PORTION_BYTES = 24 << 20, 3, 4 << 20
WORD = pa.struct([("word", pa.binary()), ("n", pa.int64())])


def held_out(doc_id: int | None) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 10 == 0


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=BLOCK_BYTES):
        data, offsets = text_bytes(batch.column("text"))
        data = LOWER[data]
        words = split_words(data, offsets)
        keys = batch.column("doc_id").to_pylist()
        out = np.fromiter(map(held_out, keys), bool, len(keys))
        learned = np.bincount(words.code[~out[words.rows()]], minlength=len(words.distinct))
        table = pa.StructArray.from_arrays([words.distinct.cast(pa.binary()), pa.array(learned)], fields=list(WORD))
        yield pa.RecordBatch.from_arrays([
            pa.array([uuid.uuid4().int >> 65]), pa.array([keys], pa.list_(pa.int64())), pa.array([words.row_at], pa.list_(pa.int64())),
            pa.array([pa.compress(words.code.astype(np.int32).tobytes(), "zstd", asbytes=True)]),
            pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table),
        ], ["block", "doc_ids", "row_at", "codes", "words"])


def _word_ids(words: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The subword ids of each word, as it stands after a space, and where each word's ids begin."""
    data, at = text_bytes(words)
    spaced = np.full(data.size + len(words), 32, np.uint8)
    spaced[np.arange(data.size) + np.repeat(np.arange(1, len(words) + 1), np.diff(at))] = data
    return subword_ids(spaced, at + np.arange(at.size), path)


def _spelled(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Adds the subword ids of each word, and the first and the last of them."""
    for batch in slices(batches, "word"):
        ids, id_at = _word_ids(batch.column("word"), path)
        raw, bounds = ids.astype("<i4").tobytes(), (4 * id_at).tolist()
        yield pa.RecordBatch.from_arrays([
            batch.column("word"), batch.column("c"), pa.array([raw[a:b] for a, b in zip(bounds, bounds[1:])], pa.binary()), pa.array(ids[id_at[:-1]]), pa.array(ids[id_at[1:] - 1]),
        ], ["word", "c", "ids", "first", "last"])


def _id_counts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(size)
    for batch in batches:
        data, at = text_bytes(batch.column("ids"))
        total += np.bincount(data.view("<i4"), np.repeat(np.asarray(batch.column("c")), np.diff(at) // 4), size)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen].astype(np.int64))], ["id", "n"])


def _neighbour_counts(batches: Iterator[pa.RecordBatch], heads: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each id follows, and precedes, each of the ``heads`` inside words; ``place`` is id * 2 * heads + which."""
    rank = np.full(int(heads.max()) + 1, -1)
    rank[heads] = np.arange(heads.size)
    of = lambda x: np.where(x < rank.size, rank[np.minimum(x, rank.size - 1)], -1)
    for batch in batches:
        data, at = text_bytes(batch.column("ids"))
        ids, at = data.view("<i4").astype(np.int64), at // 4
        weight = np.repeat(np.asarray(batch.column("c")), np.diff(at))[1:]
        inside = np.ones(ids.size, bool)
        inside[at[:-1]] = False
        a, b, inside = ids[:-1], ids[1:], inside[1:]
        after, ahead = inside & (of(a) >= 0), inside & (of(b) >= 0)
        place = np.concatenate([b[after] * 2 * heads.size + of(a[after]), a[ahead] * 2 * heads.size + heads.size + of(b[ahead])])
        place, which = np.unique(place, return_inverse=True)
        n = np.bincount(which, np.concatenate([weight[after], weight[ahead]]), place.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(n.astype(np.int64))], ["place", "n"])


def _sequences(ids: np.ndarray, row_at: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids with the end after each row, the id before each (the end before the first), and the new offsets."""
    with_end = np.insert(ids, row_at[1:], end)
    at = row_at + np.arange(row_at.size)
    before = np.empty_like(with_end)
    before[1:] = with_end[:-1]
    before[at[:-1]] = end
    return before, with_end, at


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Joins and cuts batches to portions of about ``PORTION_BYTES``; none is left out."""
    held, size = [], 0
    for batch in slices(batches, most=PORTION_BYTES // 4):
        held.append(batch)
        size += text_bytes(batch.column("text"))[0].size
        if size >= PORTION_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def training_ids(texts: pa.Array | pa.ChunkedArray, path: str, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of all texts as the model reads them: the id before each id, the ids, and where each text begins."""
    data, offsets = text_bytes(texts)
    words = split_words(LOWER[data], offsets)
    ids, at = gather(*_word_ids(words.distinct, path), words.code)
    return _sequences(ids, at[words.row_at], end)


def _number(doc_id: F.Column) -> F.Column:
    """Deals documents out: those whose number ends in 0 are held out."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("None")))


def _word_starts(path: str, end: int) -> np.ndarray:
    """Which ids begin a word, or end a text: words are encoded with a space before them."""
    table, at = byte_table(path)
    starts = table[at[:-1]] == 32
    starts[end] = True
    return starts


def train(docs: DataFrame, classes: model.Classes, path: str, end: int) -> dict[str, np.ndarray]:
    """Trains on every text that is not held out; only averaged weights come back, larger portions count more."""
    spark = docs.sparkSession
    number = _number(F.col("doc_id"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size")).first()["size"]
    weights = model.flat(model.start(classes))
    for turn in range(ROUNDS):
        sent = spark.sparkContext.broadcast((weights, classes))

        def fit(batches, sent=sent):
            for portion in _portions(batches):
                now, own = sent.value
                before, ids, at = training_ids(portion["text"], path, end)
                begins = np.flatnonzero(_word_starts(path, end)[ids])
                found = model.flat(model.train(model.unflat(now), own, before[begins], ids[begins], np.searchsorted(begins, at))).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found * begins.size), pa.array(np.full(found.size, begins.size))], ["place", "weight", "n"])

        share = docs.where((number % 10 != 0) & (F.floor(number / 10) % ROUNDS == turn)).select("text")
        found = share.coalesce(max(1, size // (ROUNDS * PORTION_BYTES))).mapInArrow(fit, "place long, weight double, n long")
        for row in found.groupBy("place").agg((F.sum("weight") / F.sum("n")).alias("weight")).collect():
            weights[row["place"]] = row["weight"]
    return model.unflat(weights)


def language_scores(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Scores of every text: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    Both scores are log10 probabilities of the whole text with its end:
    ``base_score`` from word counts, ``score`` from the attention model. A null
    or empty text is its end alone. ``n_known`` counts the tokens that occur in
    what was learned from.
    """
    path = path or vocabulary_path()
    spark, end, size = docs.sparkSession, tokenizer(path, True).token_to_id("<|endoftext|>"), tokenizer(path, True).get_vocab_size()
    blocks = docs.select("doc_id", "text").mapInArrow(
        _blocks, "block long, doc_ids array<long>, row_at array<long>, codes binary, words array<struct<word binary, n long>>")
    blocks = materialize(blocks, "language_scores/blocks")
    entries = blocks.select("block", F.posexplode("words").alias("place", "w")).select("block", "place", "w.word", "w.n")
    vocabulary = materialize(entries.groupBy("word").agg(F.sum("n").alias("c")).mapInArrow(lambda b: _spelled(b, path), "word binary, c long, ids binary, first int, last int"), "language_scores/words")
    ends = blocks.select(F.explode("doc_ids").alias("d")).where(_number(F.col("d")) % 10 != 0).count()
    known = vocabulary.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count_if(F.col("c") > 0).alias("v"), F.count_if(F.col("c") == 1).alias("once")).first()
    total, different = known["n"] + ends, known["v"] + (ends > 0)
    another = (known["once"] + 1) / (total + 2)
    counts = np.zeros(size)
    for row in vocabulary.where("c > 0").mapInArrow(lambda b: _id_counts(b, size), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    heads = np.argsort(-counts, kind="stable")[: model.HEADS]
    pairs = vocabulary.where("c > 0").mapInArrow(lambda b: _neighbour_counts(b, heads), "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    neighbours = np.zeros(size * 2 * heads.size, np.float32)
    neighbours[np.asarray(pairs["place"])] = np.asarray(pairs["n"])
    outer = {}
    for side in ("first", "last"):
        found = vocabulary.where("c > 0").groupBy(side).agg(F.sum("c").alias("n")).toArrow()
        outer[side] = np.zeros(size)
        outer[side][np.asarray(found[side])] = np.asarray(found["n"])
        outer[side][end] = ends
    classes = model.Classes(outer["first"], outer["last"], neighbours.reshape(size, -1))
    weights = train(docs.select("doc_id", "text"), classes, path, end)
    sent = spark.sparkContext.broadcast((weights, classes))
    base = lambda c: np.log10((c + 0.1) / (total + 0.1 * (different + 1)))

    def score(block: pa.Table, words: pa.Table) -> pa.Table:
        own, made = sent.value
        order = np.argsort(np.asarray(words["place"]))
        c = np.asarray(words["c"])[order]
        first_id, last_id = (np.asarray(words[side])[order] for side in ("first", "last"))
        keys, row_at = block["doc_ids"][0].as_py(), np.array(block["row_at"][0].as_py())
        code = np.frombuffer(pa.decompress(block["codes"][0].as_py(), 4 * int(row_at[-1]), "zstd"), np.int32) if row_at[-1] else np.zeros(0, np.int32)
        per_row = lambda values, at: np.diff(np.append(0.0, values.cumsum())[at])
        result = np.zeros(len(keys))
        step = 500_000
        first = 0
        while first < len(keys):
            last = max(first + 1, int(np.searchsorted(row_at, row_at[first] + step, "right")) - 1)
            part, part_at = code[row_at[first] : row_at[last]], row_at[first : last + 1] - row_at[first]
            before, _, text_at = _sequences(last_id[part], part_at, end)
            ids, counted = np.insert(first_id[part], part_at[1:], end), np.insert(c[part], part_at[1:], ends)
            found = model.log_probabilities(own, made, before, ids, text_at) / np.log(10)
            found += np.log10((1 - another) * np.maximum(counted, 1) / np.maximum(made.mass[made.of[ids]], 1))
            result[first:last] = per_row(np.where(counted > 0, found, np.log10(another)), text_at)
            first = last
        return pa.table({
            "doc_id": pa.array(keys, pa.int64()), "held_out": pa.array([held_out(k) for k in keys]), "n_tokens": np.diff(row_at) + 1,
            "n_known": per_row((c > 0)[code].astype(float), row_at).astype(np.int64) + (ends > 0), "train_tokens": np.full(len(keys), total),
            "base_score": per_row(base(c)[code], row_at) + base(ends), "score": result,
        })

    returned = entries.select("block", "place", "word").join(vocabulary, "word").select(F.col("block").alias("to_block"), "place", "c", "first", "last")
    return blocks.select("block", "doc_ids", "row_at", "codes").groupBy("block").cogroup(returned.groupBy("to_block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
