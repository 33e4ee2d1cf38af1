"""Identifiers in texts against plain patterns, and secrets found by the words and values around them."""

from __future__ import annotations

import random
import re

from rxledger.llm import personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _right_check_digit(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value // 10 + value % 10
    return total % 10 == 0


def _plain(text: str) -> list[tuple[int, int, int]]:
    """What the four patterns match one after the other, less what fails its check."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(0, *m.span()) for m in EMAIL.finditer(text)]
    found += [(1, *m.span()) for m in ADDRESS.finditer(text) if max(map(int, m[0].split("."))) <= 255]
    found += [(2, *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and _right_check_digit(digits(m))]
    return found + [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]


def test_known_forms_equal_plain_patterns():
    draw, seen = random.Random(11), set()
    pieces = ["@", ".", "-", "+", " ", "(", ")", "a", "Z", "é", "%", "_", "\n", "1.2.3.4", "256", "4539578763621486", "555", "x@y.z", *"0123456789"]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randrange(30)))
        expected = _plain(text)
        assert personal_data.spans(text) == expected, text
        seen |= {kind for kind, _, _ in expected}
    assert seen == {0, 1, 2, 3}


def test_secrets_teach_labels_and_are_known_elsewhere(spark):
    # All secrets, names and hashes are made up for the test.
    draw = random.Random(5)
    secrets = ["a1" + "".join(draw.choices("0123456789abcdef", k=38)) for _ in range(12)]
    texts = [f'export service{k} token = "{s}" today' for k, s in enumerate(secrets)]
    texts += [f"log line {secrets[3]} of a run", 'another token = "hunter2x" here', "commit 9b0b3c6a43eb78aa99cbd7049c572391524f37a8 is clean", "the token = none", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hidden = {r.doc_id: r.text for r in personal_data.redact(rows).collect()}
    assert [hidden[k] for k in range(12)] == [f'export service{k} token = "<secret>" today' for k in range(12)]
    assert [hidden[k] for k in range(12, 18)] == ["log line <secret> of a run", 'another token = "<secret>" here', *texts[14:]]
    report = {r.doc_id: r for r in personal_data.span_report(rows).collect()}
    begin = texts[12].index(secrets[3])
    assert f"secret:{begin}:{begin + 40}" in report[12].spans and report[12].n_by_context == 1
    assert (report[14].spans, report[16].spans, report[16].n_by_context) == ("", "", 0)


def test_long_texts_take_time_in_proportion():
    for text in ("a1" * 500_000, "a dot " * 200_000, "a@" * 300_000, "key=" * 250_000, "x 123456 " * 100_000, "token = \"" + "a" * 1_000_000):
        known = personal_data.spans(text) + personal_data.secrets(text)
        personal_data._mentions(text, known + personal_data._apart(personal_data._candidates(text), known))
