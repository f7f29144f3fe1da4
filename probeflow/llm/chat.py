"""Format conversations for training, with the stretches that a loss applies to.

The formatted texts are put together column by column: the lengths of all
segments give every segment its place in one buffer, and each kind of segment
(marks, roles, texts) is copied there in one step.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probeflow.llm.text import text_bytes, whole_groups

START, BODY, END = b"<|start|>", b"<|text|>", b"<|end|>"
#: Control strings of this template and of common others, without their first character.
RESERVED = r"\|\w+\|>|/?s>|/?INST\]|<SYS>>|</SYS>>"

SCHEMA = "conv_id bigint, formatted string, n_turns bigint, loss array<struct<start: bigint, end: bigint>>"


def escape(texts: pa.Array) -> pa.Array:
    r"""Put ``\`` after the first character of each control string; one more where some follow already."""
    return pc.replace_substring_regex(texts, rf"([<\[])(\\*)({RESERVED})", r"\1\\\2\3")


def unescape(text: str) -> str:
    return re.sub(rf"([<\[])\\(\\*)({RESERVED})", r"\1\2\3", text, flags=re.ASCII)


def copy_into(out: np.ndarray, place: np.ndarray, data: np.ndarray, at: np.ndarray) -> None:
    """Copy segment ``i`` of ``data`` (from ``at[i]`` to ``at[i + 1]``) to ``place[i]``."""
    out[np.repeat(place - at[:-1], np.diff(at)) + np.arange(len(data))] = data


def assemble(group: np.ndarray, role: pa.Array, text: pa.Array, loss_role: str) -> tuple[pa.Array, np.ndarray, list]:
    """One formatted text for each run of equal ``group``; rows are turns in order."""
    roles, role_at = text_bytes(escape(role))
    texts, text_at = text_bytes(escape(text))
    marks = [np.frombuffer(x, np.uint8) for x in (START, BODY, END)]
    size = np.diff(role_at) + np.diff(text_at) + sum(map(len, marks))
    turn = np.concatenate([[0], np.cumsum(size)])
    out = np.empty(turn[-1], np.uint8)
    role_place = turn[:-1] + len(START)
    text_place = role_place + np.diff(role_at) + len(BODY)
    text_end = text_place + np.diff(text_at)
    for mark, place in zip(marks, (turn[:-1], text_place - len(BODY), text_end)):
        out[place[:, None] + np.arange(len(mark))] = mark
    copy_into(out, role_place, roles, role_at)
    copy_into(out, text_place, texts, text_at)

    first = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
    at = turn[np.append(first, len(group))]
    made = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(out))
    chars = np.concatenate([[0], np.cumsum(out & 0xC0 != 0x80)])
    begin = np.repeat(chars[at[:-1]], np.diff(first, append=len(group)))
    learned = pc.fill_null(pc.equal(role, loss_role), False).to_numpy(zero_copy_only=False)
    number = np.cumsum(np.diff(group, prepend=group[0]) != 0)
    spans: list[list[dict]] = [[] for _ in first]
    for i, a, b in zip(number[learned], (chars[text_place] - begin)[learned], (chars[text_end] - begin)[learned]):
        spans[i].append({"start": int(a), "end": int(b)})
    return made, np.diff(first, append=len(group)), spans


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, n_turns, loss)`` for turns ``(conv_id, turn, role, text)``.

    ``loss`` has the character ranges of the texts that ``loss_role`` says,
    one per turn, empty ones too.  Control strings inside roles and texts are
    escaped, so that none starts or ends a turn; ``read_turns`` gives all turns
    back.  Null texts and roles are empty.  Turns without a number come first; equal numbers go by role and
    text, repeated rows each count.  Turns without ``conv_id`` are one
    conversation.  The task that formats a conversation holds it whole, as its
    result is one text.
    """
    turns = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    sorted_ = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, 1):
            role, text = (table[name].combine_chunks() for name in ("role", "text"))
            made, count, spans = assemble(group, role, text, loss_role)
            ids = table["conv_id"].take(pa.array(np.cumsum(count) - count)).combine_chunks()
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [ids, made.cast(pa.string()), pa.array(count), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "n_turns", "loss"])

    return sorted_.mapInArrow(run, SCHEMA)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    found = []
    for part in formatted.split(END.decode())[:-1]:
        role, text = part.removeprefix(START.decode()).split(BODY.decode(), 1)
        found.append((unescape(role), unescape(text)))
    return found


def digests(formatted: DataFrame) -> DataFrame:
    """What the formatted texts say when they are read back, as counts and SHA-256 digests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = read_turns(text)
                loss = "".join(unescape(text[x["start"] : x["end"]]) for x in row["loss"])
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                sums = [hashlib.sha256(x.encode()).hexdigest() for x in (said, loss)]
                rows.append((row["conv_id"], len(turns), sums[0], len(loss), sums[1], len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(run, schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read them back."""
    return digests(format_conversations(turns))
