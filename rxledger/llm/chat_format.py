"""Conversations as one marked-up text with a loss mask.

Every turn becomes ``<|im_start|>role``, a line feed, its text, ``<|im_end|>``
and a line feed; a conversation is its turns end to end. The bytes of a batch
are laid out at once: segment lengths give offsets, and markers, roles and
texts are copied to their places in one buffer.

Texts cannot contain markers: in any ``<``, backslashes, ``|`` one backslash
is added, which reading takes away again. The loss covers the texts of the
assistant.

Turns are sorted within partitions and stream through, so a very long
conversation needs no more memory than a short one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rxledger.llm.words import slices, strings, text_bytes

START, END = b"<|im_start|>", b"<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role(roles: pa.Array) -> pa.Array:
    """Roles on one line: a backslash is doubled, a line feed written as backslash and n."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n"))


def _plain_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def assemble(roles: pa.Array, texts: pa.Array) -> pa.Array:
    """The formatted turns of a batch, copied into one buffer."""
    parts = [START, text_bytes(roles), b"\n", text_bytes(texts), END]
    lengths = [np.full(len(texts), len(p)) if isinstance(p, bytes) else np.diff(p[1]) for p in parts]
    ends = np.stack(lengths, 1).cumsum().reshape(-1, len(parts))
    out = np.empty(int(ends[-1, -1]) if len(texts) else 0, np.uint8)
    for k, part in enumerate(parts):
        begin = ends[:, k] - lengths[k]
        if isinstance(part, bytes):
            out[begin[:, None] + np.arange(len(part))] = np.frombuffer(part, np.uint8)
        else:
            data, at = part
            out[np.arange(data.size) + np.repeat(begin - at[:-1], lengths[k])] = data
    return strings(out, np.append(0, ends[:, -1]), pa.large_string()).cast(pa.string())


def _formatted(batches: Iterator[pa.RecordBatch], learned: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        roles, texts = _role(pc.fill_null(batch.column("role"), "")), escape(pc.fill_null(batch.column("text"), ""))
        begin = pc.add(pc.utf8_length(roles), len(START) + 1)
        length = pc.if_else(pc.fill_null(pc.equal(batch.column("role"), learned), False), pc.utf8_length(texts), 0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("turn"), assemble(roles, texts), begin.cast(pa.int64()), length.cast(pa.int64())],
            ["conv_id", "turn", "formatted", "loss_start", "loss_length"])


def format_turns(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row per turn, sorted within partitions: ``conv_id, turn, formatted, loss_start, loss_length``.

    All turns of a conversation lie in one partition, in order of turn, then
    role and text, so joining ``formatted`` gives the conversation. The loss
    span counts code points of ``formatted``; its length is 0 for roles other
    than ``learned``. A null role or text is empty; turns without a
    conversation form one; repeated rows stay.
    """
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(lambda b: _formatted(b, learned), "conv_id long, turn long, formatted string, loss_start long, loss_length long")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    open_id, state, done = None, None, []

    def flush():
        rows = [pa.array(c, t) for c, t in zip(zip(*done), (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))]
        done.clear()
        return pa.RecordBatch.from_arrays(rows, names)

    def close():
        turns, digest, chars, loss, formatted = state
        done.append((open_id, turns, digest.hexdigest(), chars, loss.hexdigest(), formatted))

    for batch in slices(batches, "formatted"):
        for key, formatted, begin, length in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_length"))):
            if state is None or key != open_id:
                if state is not None:
                    close()
                open_id, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for turn in TURN.finditer(formatted):
                state[0] += 1
                state[1].update(f"{_plain_role(turn[1])}\n{unescape(turn[2])}\n".encode())
            learned = unescape(formatted[begin : begin + length])
            state[2] += len(learned)
            state[3].update(learned.encode())
            state[4] += len(formatted)
        if done:
            yield flush()
    if state is not None:
        close()
        yield flush()


def read_back(formatted: DataFrame) -> DataFrame:
    """Parses formatted conversations and returns digests of what they say.

    ``conv_id, n_turns, turns_sha256`` (role, line feed, text, line feed of
    each turn), ``loss_chars, loss_sha256`` (the text under the loss mask) and
    ``formatted_chars``. Takes the rows as ``format_turns`` orders them.
    """
    return formatted.mapInArrow(_read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
