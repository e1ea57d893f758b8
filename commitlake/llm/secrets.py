"""Secrets in whole texts: keyword automaton first, anchored expressions near its hits, checksums last.

One Aho-Corasick automaton holds what every kind of secret must begin with. A pattern is tried only
where its keyword stands, anchored there, so ordinary text costs one pass of the automaton. Kinds:

- ``assign``: a value of six characters or more given to a password, secret, token or API key
- ``access``: an access key id, ``AKIA`` and at least 16 more capitals or digits
- ``hex``: at least 24 lower-case hexadecimal digits in a row; any four of them count as keyword
- ``github``, ``npm``: tokens whose last six characters are a checksum of the thirty before them;
  a string of that shape with a wrong checksum is no token
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "github", "npm")
ASSIGNED_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
CHECKSUM_PREFIXES = {"ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github", "npm_": "npm"}
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]+")
_CHECKED = re.compile("[a-z]{3}_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")


def checksum(body: str) -> str:
    """The CRC-32 of a token's random part in six base-62 digits."""
    value, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = _DIGITS[digit] + out
    return out


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    keywords = ahocorasick.Automaton()
    for word in ASSIGNED_WORDS:
        for letters in itertools.product(*({c, c.upper()} for c in word)):
            keywords.add_word("".join(letters), ("assign", len(word)))
    keywords.add_word("AKIA", ("access", 4))
    for digits in itertools.product("0123456789abcdef", repeat=4):
        keywords.add_word("".join(digits), ("hex", 4))
    for prefix, kind in CHECKSUM_PREFIXES.items():
        keywords.add_word(prefix, (kind, len(prefix)))
    keywords.make_automaton()
    return keywords


def _match(kind: str, text: str, start: int) -> tuple[int, bool]:
    """Where the match that begins at ``start`` ends (``start`` if none does), and whether it counts."""
    if kind == "assign":
        found = _ASSIGN.match(text, start)
        return (found.end(), len(found[2]) >= 6) if found else (start, False)
    if kind == "access":
        found = _ACCESS.match(text, start)
        return (found.end(), found.end() - start >= 20) if found else (start, False)
    if kind == "hex":
        end = _HEX.match(text, start).end()
        return end, end - start >= 24
    found = _CHECKED.match(text, start)
    return (found.end(), found[2] == checksum(found[1])) if found else (start, False)


def scan(text: str) -> list[tuple[int, str, int]]:
    """All secrets of one text as (start, kind, end) in code points, by start, then by kind as listed."""
    done, found = dict.fromkeys(KINDS, 0), []
    for last, (kind, size) in _automaton().iter(text):
        start = last + 1 - size
        if start >= done[kind]:
            end, counts = _match(kind, text, start)
            done[kind] = max(end, done[kind])
            if counts:
                found.append((start, kind, end))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end`` in code points, end exclusive) of every row.

    Matches of one kind never overlap; different kinds may. A null or empty text has no spans, and
    repeated rows are scanned again.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for a, k, b in scan(t)] if t else [] for t in batch.column(1).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "spans": pa.array(spans, span)})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(find, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def redact(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``mark``.

    Overlapping spans are replaced as one. ``n_chars``, if there is one, follows the new text.
    """
    at = documents.columns.index("text")

    def clean(text: str | None) -> str | None:
        out, done = [], 0
        for start, _, end in scan(text) if text else []:
            if start >= done:
                out += [text[done:start], mark]
            done = max(done, end)
        return "".join([*out, text[done:]]) if done else text

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([clean(t) for t in batch.column(at).to_pylist()], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([texts if k == at else c for k, c in enumerate(batch.columns)], schema=batch.schema)

    out = documents.mapInArrow(replace, documents.schema)
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(documents.schema["n_chars"].dataType))
    return out
