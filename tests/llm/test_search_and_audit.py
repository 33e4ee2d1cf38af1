"""Searches and the source audit against brute force, on small rows made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rxledger.llm import lexical_search, source_audit, vector_search
from rxledger.llm.transducer import Transducer
from rxledger.session import materialize

A_TO_Z = re.compile("[A-Z]+")


def _terms(pattern: str, text: str | None) -> list[str]:
    return re.findall(pattern, A_TO_Z.sub(lambda m: m[0].lower(), text or ""))


def _made_up_documents() -> list[tuple]:
    """Invented texts in three languages and four sources: null, empty, repeated and very long ones among them."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcÉé中Z9", k=rng.randrange(1, 5))) for _ in range(150)]
    rows = [(k, " ".join(rng.choices(words, k=rng.randrange(1, 60))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None])) for k in range(300)]
    odd = [None, "", "  ..\n", "x" * 100_000, f"{words[0]}-" * 30_000, rows[0][1], rows[0][1], "end\x1c ", f"{words[1]}\0{words[2]}"]
    return rows + [(1000 + k, text, "en", "only odd") for k, text in enumerate(odd)] + [(2000, None, "xx", "alone")]


@pytest.fixture(scope="module")
def rows():
    return _made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "extra", 1) for r in rows], "doc_id long, text string, lang string, source string, term string, rank int").repartition(5)


def _scores(rows: list[tuple], items: dict, most: int) -> set[tuple]:
    counts = {r[0]: Counter(_terms(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", r[1])) for r in rows}
    counts = {d: c for d, c in counts.items() if c}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    found = set()
    for item, text in items.items():
        scores = []
        for d, c in counts.items():
            length = 75 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * length))
                        for t in _terms(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text) if t in c)
            scores += [(-score, d)] if score else []
        found |= {(item, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scores)[:most])}
    return found


@pytest.mark.parametrize("block_chars", [1 << 20, 40])
def test_ranked_documents_equal_brute_force(spark, docs, rows, block_chars):
    items = {k: rows[k][1][:60] for k in range(12)} | {20: None, 21: "", 22: "unheard-of", 23: f"{rows[3][1]} {rows[3][1]}"}
    table = spark.createDataFrame([*items.items(), (0, items[0])], "item_id long, text string")
    found = lexical_search.search(docs, table, most=7, block_chars=block_chars)
    assert {tuple(r) for r in found.collect()} == _scores(rows, items, 7)


def test_search_without_documents_or_items(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert lexical_search.search(docs, none).isEmpty()
    assert lexical_search.search(docs.limit(0), spark.createDataFrame([(1, "a")], none.schema)).isEmpty()


def _made_up_vectors() -> list[tuple]:
    """Random vectors of uneven length, many copies of one, and some that take no part."""
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in rng.normal(size=(700, 12)) * rng.uniform(0.5, 2, size=(700, 1))]
    vectors += [vectors[7]] * 200 + [None, [], [0.0] * 12, [None] * 12, [1.0] * 11 + [math.nan], [1.0] * 11 + [math.inf], [1.0, 2.0], [2.0, 1.0]]
    return [(k, v, "extra") for k, v in enumerate(vectors)]


def _neighbours(rows: list[tuple], most: int) -> dict[int, list[int]]:
    good = {k: v for k, v, _ in rows if v and None not in v and all(map(math.isfinite, v)) and any(v)}
    found = {}
    for q in (k for k in good if k % 20 == 0 or len(good[k]) == 2):
        scores = [(-sum(a * b for a, b in zip(good[q], v)), k) for k, v in good.items() if k != q and len(v) == len(good[q])]
        found[q] = [k for _, k in sorted(scores)[:most]]
    return found


def test_neighbours_with_factor_one_equal_brute_force(spark):
    rows = _made_up_vectors()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, shard string")
    index = materialize(vector_search.build_index(vectors, shard_rows=300), "test")
    found = defaultdict(list)
    queries = vectors.where("vec_id % 20 = 0 or size(embedding) = 2")
    for r in vector_search.nearest(index, queries, most=9, factor=1, block_components=200).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert found == _neighbours(rows, 9)


def test_usual_factor_finds_most_neighbours(spark):
    rows = _made_up_vectors()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, shard string")
    found = vector_search.nearest(materialize(vector_search.build_index(vectors), "test"), vectors.where("vec_id % 20 = 0")).collect()
    true = {(q, k) for q, near in _neighbours(rows, 20).items() if q % 20 == 0 for k in near}
    assert len(true & {(r.query_id, r.vec_id) for r in found}) >= 0.95 * len(true)


def test_search_among_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest(materialize(vector_search.build_index(none), "test"), none).isEmpty()


def test_transducer_gives_places_in_the_sorted_list():
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("abé", k=rng.randrange(0, 7))).encode() for _ in range(400)})
    asked = words + [b"c", b"abababababab", b"aa\xc3"]
    data, length = np.frombuffer(b"".join(asked), np.uint8), np.array([len(w) for w in asked])
    made = Transducer(words)
    assert made.size == len(words)
    assert made.ordinals(data, length.cumsum() - length, length).tolist() == [words.index(w) if w in words else -1 for w in asked]
    ends = {tuple(sorted(w[len(p):] for w in words if w.startswith(p))) for w in words for p in (w[:k] for k in range(len(w) + 1))}
    assert made.ends.size == len(ends)


def _audited(rows: list[tuple], least: int, most: int) -> set[tuple]:
    holding, used = Counter(), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = Counter(_terms(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text))
        holding.update((lang or "", t) for t in terms)
        used[lang or "", source or ""].update(terms)
    found = set()
    for lang in {g[0] for g in used}:
        kept = [t for (own, t), n in holding.items() if own == lang and n >= least]

        def rates(counts: Counter) -> dict[str, int]:
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: rates(c) for (g, s), c in used.items() if g == lang}
        whole = rates(sum((c for (g, _), c in used.items() if g == lang), Counter()))
        for s in own:
            far = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in own if o != s)
            over = sorted((whole[t] - own[s][t], t.encode()) for t in kept if used[lang, s][t] and own[s][t] > whole[t])[:most]
            found |= {(lang, s, part, i.decode(), -v, k + 1) for part, ranked in (("pair", far), ("term", over)) for k, (v, i) in enumerate(ranked)}
    return found


def test_audit_equals_brute_force(docs, rows):
    assert {tuple(r) for r in source_audit.audit(docs, least=10, most=6).collect()} == _audited(rows, 10, 6)


def test_audit_in_small_blocks_gives_the_same(docs, rows):
    plain = docs.na.fill("", ["lang", "source", "text"])
    terms, counts = source_audit.term_counts(plain, 10, block_bytes=50)
    whole_terms, whole_counts = source_audit.term_counts(plain, 10)
    assert sorted(terms.collect()) == sorted(whole_terms.collect()) and sorted(counts.collect()) == sorted(whole_counts.collect())
    groups = counts.groupBy("lang", "source").sum("count").withColumnRenamed("sum(count)", "total").join(terms.groupBy("lang").count().withColumnRenamed("count", "kept"), "lang")
    small = source_audit.source_distances(groups, terms, counts, terms_at_once=7, sources_at_once=2)
    assert sorted(small.collect()) == sorted(source_audit.source_distances(groups, terms, counts).collect())


def test_audit_of_no_documents(docs):
    assert source_audit.audit(docs.limit(0)).isEmpty()
