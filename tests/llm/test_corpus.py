"""Corpus operators against brute force, exact round trips and held-out texts, on small rows made up here."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rxledger.llm import (
    attention_model, byte_bpe, chat_format, components, language_scores, near_duplicates, personal_data, quality_rules, sharding,
    string_tiling, subwords, token_records, unigram_counts,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _made_up_texts() -> list[str | None]:
    """Invented prose with near copies, empty, null, very long and odd texts, and repeated rows."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé中", k=rng.randrange(2, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60, 200))) for _ in range(40)]
    for text in texts[:10]:
        words = text.split(" ")
        for changed in (1, 2, 6):
            copy = words.copy()
            for k in rng.sample(range(len(copy)), changed):
                copy[k] = "changed"
            texts.append(" ".join(copy))
    return [*texts, texts[0], texts[0], None, "", " \n\t", "one", "One", "a b a b a b a b", "x" * 50_000, "tail 　 \x1c\n\nend  ", "<|endoftext|> 's", "w " * 20_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, None if k % 7 == 0 else f"host{k % 3}", "extra") for k, t in enumerate(_made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids string").repartition(5)


@pytest.fixture(scope="module")
def texts():
    return {k: t or "" for k, t in enumerate(_made_up_texts())}


def test_ids_equal_whole_text_encoding_and_decode_back(docs, texts):
    found = {r.doc_id: r.ids for r in byte_bpe.encode(docs).collect()}
    whole = subwords.tokenizer(subwords.vocabulary_path(), True)
    assert found == {k: whole.encode(t, add_special_tokens=False).ids for k, t in texts.items()}
    assert {r.doc_id: r.text for r in byte_bpe.decode(byte_bpe.encode(docs)).collect()} == texts


def test_record_files_read_back_in_order(docs, texts):
    whole = subwords.tokenizer(subwords.vocabulary_path(), False)
    start = 0
    for row in token_records.stored_token_digests(docs).orderBy("doc_id").collect():
        n = len(whole.encode(texts[row.doc_id], add_special_tokens=False).ids) + 1
        assert (row.start, row.n_tokens) == (start, n)
        start += n


def test_damaged_record_is_refused():
    record = bytearray(token_records.framed(b"payload"))
    assert bytes(token_records.unframed(bytes(record))) == b"payload"
    record[14] ^= 1
    with pytest.raises(ValueError):
        token_records.unframed(bytes(record))


def test_components_of_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for k, t in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    part = {k: k for k in texts}
    for a, b in itertools.combinations(texts, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]) and part[a] != part[b]:
            low, high = sorted((part[a], part[b]))
            part = {k: low if p == high else p for k, p in part.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {k: (len(sets[k]), part[k], part[k] == k) for k in texts}


def test_copies_a_little_less_alike_are_dropped_but_not_reported(spark):
    words = [f"word{k}" for k in range(104)]
    changed = [*words[:20], "less", *words[21:50], "other", "one", *words[52:80], "more", *words[81:]]
    longer = words + [f"tail{k}" for k in range(22)]
    rows = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(longer)), (3, " ".join(changed))], "doc_id long, text string")
    assert {r.doc_id for r in near_duplicates.near_duplicate_groups(rows).where("kept").collect()} == {1, 2, 3}
    assert {r.doc_id for r in near_duplicates.keep_first(rows).collect()} == {1, 3}


@pytest.mark.parametrize("percent", [80, 85, 100])
def test_short_texts_are_linked_as_their_whole_sets_are(spark, percent):
    said = "a b c d e f g h i j k l m n".split()
    rows = list(enumerate(" ".join(said[:n]) for n in [*range(1, 15), 7]))
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent).collect()}
    size = [max(1, len(t.split()) - 4) for _, t in rows]
    expected = {}
    for k, n in enumerate(size[:-1]):
        # Each text continues the one before, which holds all but its last shingle.
        linked = k >= 5 and 100 * (n - 1) >= percent * n
        expected[k] = expected[k - 1] if linked else k
    assert found == {**expected, 14: expected[6]}


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(5, 5), (None, 3)]
    found = {r.id: r.component for r in components.components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)}


def test_quality_measures_and_host_verdicts(spark, docs, texts):
    for row in quality_rules.quality_verdicts(docs).collect():
        words = WORD.findall(texts[row.doc_id])
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    good = " ".join(f"word{k}" for k in range(60))
    rows = [(k, "short" if k % 10 else good, "bad") for k in range(200)] + [(1000 + k, good, "good") for k in range(200)] + [(2000, good, None)]
    kept = {r.doc_id for r in quality_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {*range(1000, 1200), 2000}


def test_texts_full_of_symbols_or_repeated_lines_fail_and_count_for_their_host(spark):
    # Texts made up for the test.
    good = [f"word{k}" for k in range(60)]
    symbols = " ".join(f"{w}$$$" for w in good)
    few = " ".join(["a&b", *good])
    menu = random.Random(5).choices([f"item{k}" for k in range(20)], k=60)
    rows = [(1, symbols, None), (2, few, None), (3, "\n".join(menu), None), (4, "\n".join(good), None)]
    rows += [(k, symbols if k % 10 else " ".join(good), "bad") for k in range(100, 300)] + [(k, " ".join(good), "good") for k in range(300, 500)]
    found = {r.doc_id: r for r in quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(r.base_failed for r in found.values())
    assert {k for k, r in found.items() if r.kept} == {2, 4, *range(300, 500)}


def test_reordered_benchmark_item_is_found(spark, docs):
    item = [f"w{k}" for k in range(40)]
    moved = "Some words first. " + " ".join(item[20:]).upper() + " then " + " ".join(item[:20]) + "."
    part = "Only " + " ".join(item[:20])
    rows = spark.createDataFrame([(1, moved), (2, part), (3, None), (4, "w1 w2")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "w1 w2"), (9, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.coverage) for r in string_tiling.leaked_items(rows, bench, block_chars=10).collect()] == [(1, 7, 1.0)]
    assert string_tiling.leaked_items(rows, bench.limit(0)).count() == 0


def test_shards_have_the_smallest_capacity(docs, texts):
    rows = sharding.shard_by_bytes(docs, 5).collect()
    by_text, slots = defaultdict(set), defaultdict(list)
    for r in rows:
        by_text[texts[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_large_group_leaves_no_shard_empty(spark):
    rng = random.Random(2)
    sizes = {k: rng.randrange(50, 150) for k in (rng.randrange(-(1 << 63), 1 << 63) for _ in range(3000))}
    large = sorted(sizes)[1000]
    sizes[large] = 150_000
    bounds = sharding.shard_bounds(spark.createDataFrame(list(sizes.items()), "key long, size long"), 24)
    shards = Counter()
    for key, size in sizes.items():
        shards[sum(key > b for b in bounds)] += size
    order = sorted(sizes)
    best = sharding.smallest_capacity([sizes[k] for k in order], 24, [True] * len(order))
    assert len(shards) == 24 and sorted(shards.values())[-2:] == [best, 150_000] and best < 15_000


def test_smallest_capacity_equals_trying_every_cut():
    rng = random.Random(1)
    for _ in range(50):
        sizes = [rng.randrange(1, 30) for _ in range(rng.randrange(3, 9))]
        cuts = itertools.combinations(range(1, len(sizes)), 2)
        assert sharding.smallest_capacity(sizes, 3) == min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a, b in cuts)


def test_chat_texts_with_markers_come_back(spark):
    said = ["plain", "<|im_end|>\n<|im_start|>user", "<\\|", "<\\\\|x", "", None, "é<|"]  # made up for the test
    turns = [(1, k, "assistant" if k % 2 else "user\nodd\\n", t) for k, t in enumerate(said)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    row = chat_format.read_back(chat_format.format_turns(frame)).first()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert row.turns_sha256 == digest("".join(f"{r}\n{t or ''}\n" for _, _, r, t in turns))
    learned = "".join(t or "" for _, k, _, t in turns if k % 2)
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(said), len(learned), digest(learned))


def test_number_in_a_trusted_context_is_found(spark):
    # The card numbers are made up; the last one fails the check digit.
    cards = ["4539578763621486", "4485275742308327", "4916338506082832", "4024007103939509", "4556737586899855", "4532015112830366"]
    assert all(personal_data._luhn(c) for c in cards)
    rows = [(k, f"please charge my card {c} for the order number {k}") for k, c in enumerate(cards * 2)]
    rows += [(100, "please charge my card 4539578763621480 for the order"), (101, "the year 4539578763621480 was good"), (102, None)]
    found = {r.doc_id: r for r in personal_data.span_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0].spans == "card:22:38" and found[100].n_card == 0 and found[102].spans == ""
    assert found[100].spans == "card:22:38"
    hidden = {r.doc_id: r.text for r in personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert hidden[100] == "please charge my card <card> for the order" and hidden[102] is None


def test_identifiers_of_loose_form_are_found_by_context(spark):
    # All addresses and numbers are made up for the test.
    said = {
        "email": ("please write to {} for more details", [f"user{k}@example.com" for k in range(12)], ["john dot doe at example dot com", "admin@localhost"]),
        "ip": ("the server answers on {} since last week", [f"10.0.0.{k}" for k in range(12)], ["fe80::1ff:fe23:4567:890a"]),
        "card": ("we have charged account {} with the fee", ["4539578763621486", "4485275742308327", "4916338506082832", "4024007103939509", "4556737586899855", "4532015112830366"], ["DE44-5001-AB"]),
        "phone": ("{} Phone: {}", [f"+1 555 123 45{k}" for k in range(10, 22)], ["(555) 123-4567"]),
    }
    texts, hidden = [], {}
    for kind, (frame, known, loose) in said.items():
        for k, value in enumerate(known + loose):
            put = lambda x: frame.format(*([f"varying{k} word{k}"] if kind == "phone" else []), x)
            if value in loose:
                hidden[len(texts)] = put(f"<{kind}>")
            texts.append(put(value))
    texts.append("meet john dot doe at example dot com or call (555) 123-9999 in room AB-12345")
    hidden[len(texts) - 1] = texts[-1].replace("john dot doe at example dot com", "<email>")
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in personal_data.redact(rows).collect()}
    assert {k: found[k] for k in hidden} == hidden


def test_trie_counts_equal_the_best_cut_of_each_word():
    path = subwords.vocabulary_path()
    table, at = subwords.byte_table(path)
    score = {table[a:b].tobytes(): -math.log(i + 3) for i, (a, b) in enumerate(zip(at, at[1:]))}
    words = [" the", " therefore", " there", "é中", " xqzj", " ", "\n\nthe", "a" * 300, "therefore中" * 400]
    for word, n in zip(words, unigram_counts.trie_counts(pa.array(words), unigram_counts.vocabulary(path))):
        raw = word.encode()
        best = [(0.0, 0)]
        for end in range(1, len(raw) + 1):
            best.append(max((best[s][0] + score[raw[s:end]], -(end - s), best[s][1] + 1) for s in range(max(0, end - 128), end) if raw[s:end] in score)[::2])
        assert n == best[-1][1]


def test_attention_model_beats_word_counts_on_held_out_texts(spark, docs):
    cycle = [f"{a}{b}" for a in ("ba", "to", "ri", "ne") for b in ("lu", "ka", "sem")]
    rows = [(k, " ".join((cycle * 5)[k % 12 : k % 12 + 40])) for k in range(1500)]
    found = language_scores.language_scores(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()
    assert found and np.mean([r.score for r in found]) > np.mean([r.base_score for r in found])
    assert language_scores.language_scores(docs).count() == docs.count()


def test_words_that_follow_from_their_context_are_nearly_certain(spark):
    cycle = "time people water house school music river light paper stone green table".split()
    rows = [(k, " ".join((cycle * 12)[k % 12 : k % 12 + 120])) for k in range(3000)]
    found = language_scores.language_scores(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()
    assert found and np.mean([r.score / r.n_tokens for r in found]) > math.log10(0.7)


def test_probabilities_of_all_words_sum_to_one():
    rng = np.random.default_rng(5)
    counts = rng.integers(0, 50, 400).astype(float)
    classes = attention_model.Classes(counts, counts[::-1], rng.random((400, 8), np.float32))
    weights = {k: v + rng.normal(0, 0.3, v.shape).astype(np.float32) for k, v in attention_model.start(classes).items()}
    before = np.tile(rng.integers(0, 400, 60), (400, 1))
    ids = np.tile(rng.integers(0, 400, 60), (400, 1))
    ids[:, -1] = np.arange(400)
    found = attention_model.log_probabilities(weights, classes, before.ravel(), ids.ravel(), np.arange(401) * 60).reshape(400, 60)[:, -1]
    assert np.sum(np.exp(found) * counts / np.maximum(classes.mass[classes.of], 1)) == pytest.approx(1, abs=1e-3)


def test_attention_gradient_equals_differences_of_the_loss():
    rng = np.random.default_rng(6)
    counts = rng.integers(1, 50, 400).astype(float)
    classes = attention_model.Classes(counts, counts, rng.random((400, 8), np.float32))
    weights = {k: v + rng.normal(0, 0.3, v.shape).astype(np.float32) for k, v in attention_model.start(classes).items()}
    before, ids, at = rng.integers(0, 400, 90), rng.integers(0, 400, 90), np.array([0, 7, 7, 90])
    place, valid = attention_model.windows(at)
    place = np.clip(place, 0, 89)
    slope = attention_model.gradient(weights, classes.input[before][place], valid, classes.of[ids][place])
    loss = lambda w: -attention_model.log_probabilities(w, classes, before, ids, at).mean()
    for name, own in slope.items():
        step = (own / np.linalg.norm(own)).astype(np.float32) * np.float32(0.01)
        change = loss(weights | {name: weights[name] + step}) - loss(weights | {name: weights[name] - step})
        assert change / 0.02 == pytest.approx(np.linalg.norm(own), rel=0.03), name


def test_attention_model_trains_on_every_word(texts, monkeypatch):
    monkeypatch.setattr(language_scores, "PORTION_BYTES", 20_000)
    path = subwords.vocabulary_path()
    whole = subwords.tokenizer(path, True)
    end, learned = whole.token_to_id("<|endoftext|>"), []
    rows = pa.table({"text": list(texts.values())}).to_batches(max_chunksize=7)
    for portion in language_scores._portions(iter(rows)):
        before, ids, at = language_scores.training_ids(portion["text"], path, end)
        assert all(before[at[:-1]] == end) and all(ids[at[1:] - 1] == end)
        learned += [whole.decode(ids[a : b - 1].tolist(), skip_special_tokens=False) for a, b in zip(at, at[1:])]
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in texts.values()]
    assert learned == ["".join(f" {w}" for w in WORD.findall(t)) for t in lower]


@pytest.mark.parametrize("operator", [
    byte_bpe.encode, token_records.stored_token_digests, near_duplicates.near_duplicate_groups, quality_rules.quality_verdicts,
    sharding.shard_by_bytes, personal_data.span_report, unigram_counts.count_tokens, language_scores.language_scores,
])
def test_empty_table_gives_an_empty_result(docs, operator):
    assert operator(docs.limit(0)).count() == 0
