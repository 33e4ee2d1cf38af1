"""Personal data in texts: fixed formats, and identifiers found by the words around them.

E-mail and IP addresses, card and phone numbers are found by their form, secrets
such as access tokens by their form and the name they are assigned to. These
seeds show which words stand next to each kind of identifier. Spark scores the
graph of contexts and candidates in turns: a context is trusted as far as the
candidates in it are known, and a candidate is believed as far as its contexts
are trusted. So identifiers are found although their own form says too little,
such as a card number with a wrong digit or a spelled-out e-mail address. A
context is two words on a side, or the one word of a label such as ``Phone:`` or
``pin = "``. A secret seen once is known wherever it stands, whatever is beside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.llm.words import slices, text_bytes
from rxledger.session import materialize

KINDS = ("email", "ip", "card", "phone", "secret")
#: Kinds that are known by their form alone.
FORMS, SECRET = KINDS[:4], 4
#: Least belief in a found number, least different seeds in one of its contexts, and rounds of scoring.
LEAST_BELIEF, LEAST_SEEDS, ROUNDS = 0.8, 5, 3

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"\([0-9]{1,5}\)(?:[\x20.-]?[0-9]){4,}|[0-9](?:[\x20.-]?[0-9]){5,}")
#: Loose shapes of e-mail addresses, IP addresses and account ids, each after what a text must hold to have any.
LOOSE = (
    (0, "@", re.compile(r"(?<![\w.%+-])[\w.%+-]+@\w(?:[\w.-]*\w)?")),
    (0, " dot ", re.compile(r"(?<!\w)(?<!\w dot )(?:\w+ dot )*\w+ at \w+(?: dot \w+)+", re.I)),
    (1, ":", re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])")),
    (2, "", re.compile(r"(?<![\w-])(?=[A-Za-z-]*[0-9])(?=[0-9-]*[A-Za-z])[A-Za-z0-9-]{6,}(?![\w-])")),
    (SECRET, "", re.compile(r"(?<![\w+/.~-])(?=[A-Za-z_+/.~-]*[0-9])(?=[0-9_+/.~-]*[A-Za-z])[\w+/.~-]{7,}[\w+/]=*", re.A)),
)
#: Names that secrets are assigned to, and the form of a random value: 16 characters or more, letters and digits.
ASSIGNED = re.compile(
    r"""(?:key|token|secret|password|passwd|pwd|credentials?)["']?\s?[:=]\s?["']?"""
    r"(?P<value>(?=[A-Za-z_+/.~-]*[0-9])(?=[0-9_+/.~-]*[A-Za-z])[\w+/.~-]{15,}[\w+/]=*)", re.I | re.A)
WORD = re.compile(r"\w+")
#: What stands between a label and its value.
LABEL = re.compile(r"""["']?\s?[:#=]\s*["']?""")

SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
MENTION = pa.struct([*SPAN, ("value", pa.string()), ("context", pa.list_(pa.string()))])


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Looks to both sides of each @ sign, so that long words cost no more than their length."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in LOCAL:
            begin -= 1
        host = HOST.match(text, at + 1) if begin < at else None
        if host:
            yield begin, host.end()
            done = host.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    """Whether the last digit is right for a card number."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def spans(text: str) -> list[tuple[int, int, int]]:
    """Identifiers of known form: (kind, start, end), by kind, then start."""
    found = [(0, *x) for x in _emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def secrets(text: str) -> list[tuple[int, int, int]]:
    """Random values assigned to the name of a secret: (kind, start, end), by start."""
    return [(SECRET, *m.span("value")) for m in ASSIGNED.finditer(text)]


def _mentions(text: str, found: list[tuple[int, int, int]]) -> list[tuple]:
    """Each span with its value and contexts, made of the whole words beside it."""
    if not found:
        return []
    at = np.array([m.span() for m in WORD.finditer(text)], np.int64).reshape(-1, 2)
    ahead = np.searchsorted(at[:, 1], [begin for _, begin, _ in found], "right").tolist()
    after = np.searchsorted(at[:, 0], [end for _, _, end in found]).tolist()
    rows = []
    for (kind, begin, end), k, n in zip(found, ahead, after):
        left, right = ([text[a:b].lower() for a, b in at[x:y].tolist()] for x, y in ((max(0, k - 2), k), (n, n + 2)))
        context = ["<" + " ".join(left)] * (len(left) == 2) + [">" + " ".join(right)] * (len(right) == 2)
        context += [f":{left[-1]}"] if left and LABEL.fullmatch(text, at[k - 1, 1], begin) else []
        rows.append((kind, begin, end, text[begin:end], context))
    return rows


def _candidates(text: str) -> list[tuple[int, int, int]]:
    """What may be an identifier in the right context: (shape, start, end), by start; shape -1 fits any kind, -2 - k only kind k."""
    found, low = [(-1, *m.span()) for m in NUMBER.finditer(text)], text.lower()
    for kind, sign, shape in LOOSE:
        if sign in low:
            found += [(-2 - kind, *m.span()) for m in shape.finditer(text)]
    return sorted(found, key=lambda c: c[1:])


def _apart(candidates: list[tuple[int, int, int]], known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The candidates that share no character with what is known."""
    begins = np.array(sorted(b for _, b, _ in known), np.int64)
    ends = np.array(sorted(e for _, _, e in known), np.int64)
    begun = np.searchsorted(begins, [e for _, _, e in candidates])
    over = np.searchsorted(ends, [b for _, b, _ in candidates], "right")
    return [c for c, n, m in zip(candidates, begun.tolist(), over.tolist()) if n == m]


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    marks = np.isin(np.arange(256), list(b"@:0123456789"))
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        some = np.diff(np.searchsorted(np.flatnonzero(marks[data]), offsets)) > 0
        some |= np.asarray(pc.fill_null(pc.match_substring(batch.column("text"), " dot ", ignore_case=True), False))
        base, mentions = [[] for _ in some], [[] for _ in some]
        for row in np.flatnonzero(some).tolist():
            text = batch.column("text")[row].as_py()
            base[row] = spans(text)
            known = base[row] + secrets(text)
            mentions[row] = _mentions(text, known + _apart(_candidates(text), known))
        as_rows = lambda rows, kind: pa.array([[dict(zip(kind.names, x)) for x in r] for r in rows], pa.list_(kind))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), as_rows(base, SPAN), as_rows(mentions, MENTION)], ["doc_id", "base", "mentions"])


def extract(docs: DataFrame) -> DataFrame:
    """Per document its identifiers of known form, and all mentions of identifiers and candidates with their contexts."""
    span = "kind int, start long, end long"
    return docs.select("doc_id", "text").mapInArrow(
        _extracted, f"doc_id long, base array<struct<{span}>>, mentions array<struct<{span}, value string, context array<string>>>")


def discover(extracted: DataFrame) -> DataFrame:
    """Identifiers that only their context gives away: ``doc_id, found`` (spans), for documents that have any.

    ``extracted`` is read more than once and should be stored. Each different
    value counts once for a context, however many copies of a text hold it.
    Secrets are among the spans, as they are no known form.
    """
    mentions = extracted.select("doc_id", F.explode("mentions").alias("m")).select("doc_id", "m.*")
    links = mentions.select(F.explode("context").alias("context"), F.xxhash64("value").alias("value"), "kind").distinct()
    links = materialize(links, "personal_data/links")
    sizes = links.groupBy("context").agg(F.count_distinct("value").alias("n"))
    seeds = links.where("kind >= 0").groupBy("context", "kind").agg(F.count_distinct("value").alias("seeds"))
    trusted = seeds.where(F.col("seeds") >= LEAST_SEEDS).join(sizes, "context")
    open_links = materialize(links.where("kind < 0").select("context", "value", F.col("kind").alias("shape")).join(trusted, "context").where("shape = -1 or shape = -2 - kind").drop("shape"), "personal_data/open")
    belief = open_links.select("value", "kind", F.lit(0.0).alias("belief")).distinct()
    for _ in range(ROUNDS):
        known = open_links.join(belief, ["value", "kind"]).groupBy("context", "kind").agg(F.sum("belief").alias("believed"))
        trust = open_links.join(known, ["context", "kind"]).withColumn("trust", (F.col("seeds") + F.col("believed")) / (F.col("n") + 1))
        # A label is part of the words on its side, so it is no further evidence beside them.
        label = F.col("context").startswith(":")
        beside = 1 - F.exp(F.sum(F.when(label, 0.0).otherwise(F.log1p(-F.least("trust", F.lit(0.999))))))
        belief = trust.groupBy("value", "kind").agg(F.greatest(beside, F.max(F.when(label, F.col("trust")))).alias("belief"))
    best = belief.where(F.col("belief") >= LEAST_BELIEF).groupBy("value").agg(F.max_by("kind", F.struct("belief", -F.col("kind"))).alias("as_kind"))
    secret = links.where(F.col("kind") == SECRET).select("value", F.lit(SECRET).alias("as_kind")).distinct()
    best = secret.union(best.join(secret, "value", "left_anti"))
    hidden = mentions.where(f"kind < 0 or kind = {SECRET}").withColumn("hashed", F.xxhash64("value")).join(best.withColumnRenamed("value", "hashed"), "hashed")
    return hidden.groupBy("doc_id").agg(F.collect_set(F.struct(F.col("as_kind").alias("kind"), "start", "end")).alias("found"))


def find(docs: DataFrame) -> DataFrame:
    """All personal data of every document: ``doc_id, base, found``, both arrays of spans.

    Spans count code points, the end is exclusive. A null text is empty and
    has no spans. Rows with the same ``doc_id`` and text have the same spans.
    """
    extracted = materialize(extract(docs), "personal_data/extracted")
    none = F.from_json(F.lit("[]"), "array<struct<kind int, start long, end long>>")
    return extracted.select("doc_id", "base").join(discover(extracted), "doc_id", "left").withColumn("found", F.coalesce("found", none))


def listed(column: str) -> F.Column:
    """Spans as text, ``kind:start:end`` joined by commas, by kind, then start."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform(array_sort({column}), s -> concat(element_at(array({names}), s.kind + 1), ':', s.start, ':', s.end)), ',')")


def span_report(docs: DataFrame) -> DataFrame:
    """Counts of identifiers of known form, a digest of their spans, the text of all spans, and the count of the others."""
    found = find(docs)
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = {k})) as long)").alias(f"n_{name}") for k, name in enumerate(FORMS)]
    both = found.withColumn("every", F.concat("base", "found"))
    return both.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("every").alias("spans"), F.size("found").cast("long").alias("n_by_context"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier replaced by its kind in angle brackets; all columns stay.

    Known forms are found in place; only the few identifiers known by their
    context are joined. Where spans overlap, the one that begins first is
    replaced, and with it what it shares with the others. Null texts stay null.
    """
    extracted = materialize(extract(docs), "personal_data/extracted")
    hidden = materialize(discover(extracted).select(F.col("doc_id").alias("hidden_id"), "found"), "personal_data/hidden")

    @F.pandas_udf("string")
    def replaced(text: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([_replaced(t, s) for t, s in zip(text, found)], dtype=object)

    joined = docs.join(hidden, docs["doc_id"] == hidden["hidden_id"], "left")
    return joined.select(*(replaced(docs["text"], hidden["found"]).alias("text") if c == "text" else docs[f"`{c}`"] for c in docs.columns))


def _replaced(text: str | None, found) -> str | None:
    if text is None:
        return None
    every = [(b, e, k) for k, b, e in spans(text)] + [(s["start"], s["end"], s["kind"]) for s in (found if found is not None else ())]
    parts, at = [], 0
    for begin, end, kind in sorted(every):
        if begin >= at:
            parts += [text[at:begin], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]
