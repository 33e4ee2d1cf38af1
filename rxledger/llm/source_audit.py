"""How far the sources of a language differ in the words they use.

A language keeps the terms that enough of its documents hold. These form a
minimal acyclic transducer, which every executor gets: the documents' words
run through it and come out as ordinals, to be counted by source. Smoothed
rates of the terms then give the distance between any two sources, and the
terms that a source uses more than its language does. Ordinals follow the
order of the terms, so they also settle ties.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxledger.llm.blocks import blocks
from rxledger.llm.transducer import Transducer
from rxledger.llm.words import LOWER, Words, slices, split_words, text_bytes
from rxledger.session import materialize

#: Documents of a language that must hold a term, and how many terms are reported for a source.
LEAST_DOCUMENTS, MOST_TERMS = 30, 50
#: Bytes of terms in one transducer. More terms need more than one pass over the texts.
BLOCK_BYTES = 8 << 20
#: Terms and sources that a task compares at once.
TERMS_AT_ONCE, SOURCES_AT_ONCE = 1024, 512

#: Letters: ASCII ones, A-Z as a-z, and all bytes of other characters. The rest parts terms.
LETTER = np.where((LOWER > 127) | ((LOWER >= 97) & (LOWER <= 122)), LOWER, 32).astype(np.uint8)
GROUP = ["lang", "source"]


def _terms(batch: pa.RecordBatch) -> Words:
    data, offsets = text_bytes(batch.column("text"))
    return split_words(LETTER[data], offsets)


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    coded = column.dictionary_encode()
    return np.asarray(coded.indices).astype(np.int64), coded.dictionary


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each language hold each term, slice by slice."""
    for batch in slices(batches):
        words, (lang, langs) = _terms(batch), _codes(batch.column("lang"))
        size = max(1, len(words.distinct))
        row, term = np.divmod(np.unique(words.rows() * size + words.code), size)
        found, documents = np.unique(lang[row] * size + term, return_counts=True)
        yield pa.RecordBatch.from_arrays([
            langs.take(pa.array(found // size)), words.distinct.take(pa.array(found % size)).cast(pa.large_string()), pa.array(documents),
        ], ["lang", "term", "documents"])


def _entries(lang: pa.Array, term: pa.Array | str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How terms stand in the transducer, as bytes: language, zero byte, term. An empty term gives what all of a language begin with."""
    text = lambda x: x.cast(pa.large_string())
    data, at = text_bytes(pc.binary_join_element_wise(text(lang), text(term) if isinstance(term, pa.Array) else pa.scalar(term, pa.large_string()), pa.scalar("\0", pa.large_string())))
    return data, at[:-1], np.diff(at)


def _counted(batches: Iterator[pa.RecordBatch], vocabulary: Transducer, first: int) -> Iterator[pa.RecordBatch]:
    """How often each source of each language uses each kept term, slice by slice."""
    for batch in slices(batches):
        words, (lang, langs), (source, sources) = _terms(batch), _codes(batch.column("lang")), _codes(batch.column("source"))
        row, size = words.rows(), max(1, len(words.distinct))
        pair, place = np.unique(lang[row] * size + words.code, return_inverse=True)
        state, before = vocabulary.walk(*_entries(langs, ""))
        data, at = text_bytes(words.distinct)
        own, term = np.divmod(pair, size)
        ordinal = vocabulary.ordinals(data, at[term], np.diff(at)[term], state[own])
        ordinal = np.where(ordinal < 0, -1, ordinal + before[own])[place]
        kept = ordinal >= 0
        group = lang[row[kept]] * len(sources) + source[row[kept]]
        found, count = np.unique(group * vocabulary.size + ordinal[kept], return_counts=True)
        group, ordinal = np.divmod(found, max(1, vocabulary.size))
        yield pa.RecordBatch.from_arrays([
            langs.take(pa.array(group // len(sources))), sources.take(pa.array(group % len(sources))), pa.array(ordinal + first), pa.array(count),
        ], ["lang", "source", "ordinal", "count"])


def _numbered(batches: Iterator[pa.RecordBatch], vocabulary: Transducer, first: int) -> Iterator[pa.RecordBatch]:
    """The kept terms with their ordinals."""
    for batch in batches:
        ordinal = vocabulary.ordinals(*_entries(batch.column("lang"), batch.column("term")))
        whole = pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("term"), pa.array(ordinal + first)], ["lang", "term", "ordinal"])
        yield whole.filter(pa.array(ordinal >= 0))


def term_counts(docs: DataFrame, least: int = LEAST_DOCUMENTS, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, DataFrame]:
    """The kept terms ``lang, term, ordinal``, and how often each source uses them: ``lang, source, ordinal, count``."""
    spark = docs.sparkSession
    held = docs.select("lang", "text").mapInArrow(_held, "lang string, term string, documents long")
    kept = materialize(held.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least).drop("documents"), "source_audit/kept")
    terms, counts, first = [], [], 0
    for rows in blocks(kept, F.concat("lang", F.lit("\0"), F.substring("term", 1, 2)), F.octet_length("term"), block_bytes):
        vocabulary = Transducer(sorted(f"{r['lang']}\0{r['term']}".encode() for r in rows))
        shared = spark.sparkContext.broadcast(vocabulary)
        terms.append(kept.mapInArrow(lambda b, shared=shared, first=first: _numbered(b, shared.value, first), "lang string, term string, ordinal long"))
        counts.append(docs.select(*GROUP, "text").mapInArrow(
            lambda b, shared=shared, first=first: _counted(b, shared.value, first), "lang string, source string, ordinal long, count long"))
        first += vocabulary.size
    if not terms:
        return (spark.createDataFrame([], "lang string, term string, ordinal long"), spark.createDataFrame([], "lang string, source string, ordinal long, count long"))
    counted = reduce(DataFrame.union, counts).groupBy(*GROUP, "ordinal").agg(F.sum("count").alias("count"))
    return materialize(reduce(DataFrame.union, terms), "source_audit/terms"), materialize(counted, "source_audit/counts")


def rate(count: str, total: str = "total", kept: str = "kept") -> Column:
    """The smoothed rate of a term among ``total`` uses of ``kept`` terms, in billionths, from 1."""
    return F.expr(f"1 + (cast({count} + 5 as decimal(20,0)) * 1000000000) div greatest({total} + 5 * {kept}, 1)")


def _apart(rows: pa.Table) -> pa.Table:
    """Sums up how far the rates of two sources differ, for all pairs of sources of two groups and one block of terms.

    A row without an ordinal stands for a source, with its rate for terms that it never uses.
    """
    source, side, ordinal, own, size = (rows.column(c) for c in ("source", "side", "ordinal", "rate", "terms"))
    mixed = rows.column("low")[0].as_py() < rows.column("high")[0].as_py()
    marks = np.flatnonzero(pc.is_null(ordinal))
    names = source.take(pa.array(marks)).combine_chunks()
    unused, sides = np.asarray(own)[marks], np.asarray(side)[marks]
    used = np.flatnonzero(pc.is_valid(ordinal))
    term, place = np.unique(np.asarray(ordinal.take(pa.array(used))), return_inverse=True)
    rates = np.repeat(unused[:, None], term.size, 1)
    rates[np.asarray(pc.index_in(source.take(pa.array(used)), names)), place] = np.asarray(own)[used]
    rest = int(size[0].as_py()) - term.size
    a, b, far = [], [], []
    for k in range(marks.size):
        others = np.arange(k + 1, marks.size)
        others = others[(sides[others] != sides[k]) == mixed]
        a.append(np.full(others.size, k))
        b.append(others)
        far.append(np.abs(rates[others] - rates[k]).sum(1) + rest * np.abs(unused[others] - unused[k]))
    a, b, far = map(np.concatenate, (a, b, far))
    return pa.table([rows.column("lang").take(pa.array(np.zeros(a.size, np.int64))), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(far.astype(np.int64))], ["lang", "source", "item", "value"])


def source_distances(groups: DataFrame, terms: DataFrame, counts: DataFrame, terms_at_once: int = TERMS_AT_ONCE, sources_at_once: int = SOURCES_AT_ONCE) -> DataFrame:
    """The summed differences of rates for each two sources of a language, both ways: ``lang, source, item, value``.

    ``groups`` has ``lang, source, total, kept``. A task compares a block of
    terms for two groups of sources, so neither many sources nor many terms make it large.
    """
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    sides = max(1, -(-most // sources_at_once))
    block = F.floor(F.col("ordinal") / terms_at_once).alias("block")
    sizes = terms.groupBy("lang", block).agg(F.count("*").alias("terms"))
    marks = groups.join(sizes, "lang", "left").select(
        *GROUP, F.coalesce("block", F.lit(-1)).alias("block"), F.lit(None).cast("long").alias("ordinal"), rate("0").alias("rate"), F.coalesce("terms", F.lit(0)).alias("terms"))
    used = counts.join(groups, GROUP).select(*GROUP, block, "ordinal", rate("count").alias("rate"), F.lit(0).cast("long").alias("terms"))
    rows = marks.union(used).withColumn("side", F.pmod(F.xxhash64("source"), F.lit(sides)))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(sides - 1)))).withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other"))
    parts = rows.groupBy("lang", "block", "low", "high").applyInArrow(lambda t: _apart(t.sort_by([("terms", "descending")])), "lang string, source string, item string, value long")
    sums = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return sums.union(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def source_terms(groups: DataFrame, terms: DataFrame, counts: DataFrame, most: int = MOST_TERMS) -> DataFrame:
    """The terms that a source uses most beyond its language's rate: ``lang, source, item, value, rank``."""
    whole = counts.groupBy("lang", "ordinal").agg(F.sum("count").alias("lang_count"))
    totals = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    rates = counts.join(whole, ["lang", "ordinal"]).join(groups, GROUP).join(totals, "lang")
    over = rates.withColumn("value", rate("count") - rate("lang_count", "lang_total")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "ordinal"))
    first = over.withColumn("rank", rank).where(F.col("rank") <= most)
    return first.join(terms, ["lang", "ordinal"]).select(*GROUP, F.col("term").alias("item"), "value", "rank")


def audit(docs: DataFrame, least: int = LEAST_DOCUMENTS, most: int = MOST_TERMS) -> DataFrame:
    """How each source differs from others and from its language: ``lang, source, part, item, value, rank``.

    Rows of part ``pair`` name another source of the language, the most
    different first; rows of part ``term`` name a term that the source uses more
    often than the language does. A null language, source or text counts as
    empty. A source without kept terms is compared too. Ties follow the order
    of the items' bytes. Repeated documents count each time.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")))
    terms, counts = term_counts(docs, least)
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"))
    totals = counts.groupBy(*GROUP).agg(F.sum("count").alias("total"))
    groups = docs.select(*GROUP).distinct().join(totals, GROUP, "left").join(kept, "lang", "left")
    groups = materialize(groups.select(*GROUP, F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("kept", F.lit(0)).alias("kept")), "source_audit/groups")
    far = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    pairs = source_distances(groups, terms, counts).withColumn("rank", F.row_number().over(far))
    named = lambda rows, part: rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", "rank")
    return named(pairs, "pair").union(named(source_terms(groups, terms, counts, most), "term"))
