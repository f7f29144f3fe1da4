"""Credentials left in texts: passwords, keys and tokens.

One Aho-Corasick automaton reads each text for keywords; regular expressions run
only where a keyword stands, anchored at it.  Tokens whose format carries a checksum
count only if it is right, so that look-alikes stay out.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probeflow.llm.text import map_texts
from probeflow.sources import table_path

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
#: The shortest run of hexadecimal digits that counts as a key.
HEX_DIGITS = 24


def ends_in_crc32(match: re.Match) -> bool:
    """Tokens whose last six characters are the CRC-32 of those after the prefix, in base 62."""
    secret, check = match[1][:-6], match[1][-6:]
    value = 0
    for letter in check:
        value = value * 62 + BASE62.index(letter)
    return value == zlib.crc32(secret.encode())


def ends_in_double_sha256(match: re.Match) -> bool:
    """Base-58 keys whose last four bytes are the start of the others' double SHA-256."""
    value = 0
    for letter in match[0]:
        value = value * 58 + BASE58.index(letter)
    key = value.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(key[:-4]).digest()).digest()[:4] == key[-4:]


class Kind(NamedTuple):
    """What starts with one of ``keywords`` (lower case), matches ``pattern`` there and passes ``valid``."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    valid: Callable[[re.Match], bool]


KINDS = (
    Kind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I),
        lambda m: len(m[2]) >= 6,
    ),
    Kind("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Kind("hex", ("\0" * HEX_DIGITS,), re.compile("[0-9a-f]+"), lambda m: True),
    Kind("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile("gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), ends_in_crc32),
    Kind("npm", ("npm_",), re.compile("npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), ends_in_crc32),
    Kind("wallet", ("xprv",), re.compile(f"xprv[{BASE58}]{{107}}(?![A-Za-z0-9])"), ends_in_double_sha256),
)

#: Every hexadecimal digit as one symbol, so that a long run of them is a keyword too.
_DIGITS = bytes(0 if chr(i) in "0123456789abcdef" else 32 for i in range(256))


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, kind in enumerate(KINDS):
        for word in kind.keywords:
            automaton.add_word(word, (number, len(word)))
    automaton.make_automaton()
    return automaton


def secrets_in(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """``(start, number of the kind, end)`` of every credential, in code points and in order.

    Matches of one kind do not overlap; the leftmost goes first.
    """
    # One byte for each code point, so that places in it are places in the text.
    plain = text.encode("latin-1", "replace")
    found, passed = [], [0] * len(KINDS)
    for view in (plain.lower().replace(b"\0", b" "), plain.translate(_DIGITS)):
        for last, (number, length) in automaton.iter(view.decode("latin-1")):
            start = last + 1 - length
            if start < passed[number]:
                continue
            if match := KINDS[number].pattern.match(text, start):
                passed[number] = match.end()
                if KINDS[number].valid(match):
                    found.append((start, number, match.end()))
    return sorted(found)


def find_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``secrets``, an array of ``(kind, start, end)`` in order of their start.

    Places are code points, the end exclusive.  A null or empty text has none.  Whole
    texts are read, however long.  An input column ``secrets`` gives way to the new one.
    """

    made: list[ahocorasick.Automaton] = []

    def run(texts: pa.Array) -> list[pa.Array]:
        if not made:
            made.append(_automaton())
        rows = [secrets_in(text or "", made[0]) for text in texts.to_pylist()]
        return [pa.array([[{"kind": KINDS[k].name, "start": a, "end": b} for a, k, b in row] for row in rows], _SPANS)]

    return map_texts(docs, text, "secrets array<struct<kind:string,start:bigint,end:bigint>>", run, keep)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _listed(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every credential in ``documents``: counts by kind, all spans, and a digest of those
    found by wording or form alone."""
    found = find_secrets(spark.read.parquet(table_path(tables_dir, "documents")), keep=["doc_id"])
    plain = ("assign", "access", "hex")
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in plain],
        F.sha2(_listed(of(*plain)), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
