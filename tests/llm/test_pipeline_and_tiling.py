"""Greedy string tiling against brute force, filters on tables with clashing column names, and the whole pipeline, on rows made up here."""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline
from rxledger.llm import byte_bpe, near_duplicates, personal_data, quality_rules, string_tiling


def _covered(text: str, item: str) -> float:
    """The share of an item's words that greedy string tiling covers, by comparing all pairs of places."""
    a, b = (re.findall(r"[a-z0-9\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) for t in (text, item))
    used_a, used_b = [False] * len(a), [False] * len(b)
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and not used_a[i + n] and not used_b[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < string_tiling.RUN:
            return sum(used_b) / max(1, len(b))
        used_a[i : i + n] = used_b[j : j + n] = [True] * n


def test_tiling_equals_brute_force(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcé", k=5)) for _ in range(40)]
    items = {k: [rng.choice(words) for _ in range(rng.randrange(5, 40))] for k in range(12)} | {20: ["so"] * 30, 21: ["so"] * 12 + ["other"], 22: ["few", "words"]}
    texts = {}
    for k in range(40):
        parts = []
        for item in rng.sample(list(items.values()), 2):
            cut = rng.randrange(len(item))
            parts += [item[cut:], [rng.choice(words) for _ in range(rng.randrange(9))], item[:cut]]
        texts[k] = " ".join(sum(parts, [])).capitalize()
    texts |= {50: "so " * 300, 51: "", 52: None, 53: "So, so. " * 20 + "other!", 54: texts[0]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()] + [(30, None), (31, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.coverage for r in string_tiling.leaked_items(docs, bench, least=0.01).collect()}
    true = {(d, i): _covered(t or "", " ".join(w)) for d, t in texts.items() for i, w in items.items()}
    assert found == pytest.approx({k: v for k, v in true.items() if v})


def test_a_text_of_one_word_a_million_times(spark):
    docs = spark.createDataFrame([(1, "so " * 1_000_000)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "so " * 200), (2, "so " * 199 + "end")], "item_id long, text string")
    assert {r.item_id: r.coverage for r in string_tiling.leaked_items(docs, bench).collect()} == {1: 1.0, 2: 0.995}


#: Names that the operators use themselves.
CLASHING = ["listed_id", "hidden_id", "found", "kept", "failed", "n_words", "component_id", "item_id", "host", "kind"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables with clashing columns, nulls, copies, near copies, a leaked item and an invented address."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(3, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=90)) for _ in range(30)]
    item = " ".join(rng.choices(words, k=30))
    texts += [texts[0], f"{texts[1]} more", f"{texts[2]} {item}", f"{texts[3][:200]} mail made.up@example.org {' '.join(rng.choices(words, k=90))}", None, "", "short"]
    rows = [(k, t, None if k % 5 == 0 else "en", None if k % 4 == 0 else f"host{k % 3}", *[f"{c}{k}" for c in CLASHING]) for k, t in enumerate(texts)]
    root = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHING)).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def test_filters_keep_all_columns_whatever_their_names(spark, folder):
    docs, bench = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    ids = lambda kept: sorted(r.doc_id for r in kept.select("doc_id").collect())
    everything = set(range(37))
    for kept, gone in (
        (quality_rules.keep_good(docs), {34, 35, 36}), (near_duplicates.keep_first(docs), {30, 31}),
        (string_tiling.drop_leaked(docs, bench), {32}), (personal_data.redact(docs), set()),
    ):
        assert kept.columns == docs.columns
        assert everything - set(ids(kept)) == gone
        row = kept.where("doc_id = 7").first()
        assert [row[c] for c in CLASHING] == [f"{c}7" for c in CLASHING]


def test_pipeline_keeps_clean_documents_once(spark, folder):
    kept = byte_bpe.decode(corpus_pipeline.run(spark, folder)).collect()
    texts = {r.doc_id: r.text for r in kept}
    assert len(kept) == len(texts) and set(texts) == set(range(37)) - {30, 31, 32, 34, 35, 36}
    assert "mail <email> " in texts[33]
