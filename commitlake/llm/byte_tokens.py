"""Byte-level BPE ids of whole texts, and the bytes and characters they stand for.

The ``tokenizers`` library encodes. Its vocabulary is written in characters, one for each byte, so a rank
file of byte strings is first mapped to that alphabet, and decoding maps every id back to its bytes. A
character of several bytes can be split over ids; ``decode`` returns exact bytes together with how many of
them, at either end, belong to a character that another piece holds the rest of.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.llm.words import ranges, slices

SLICE = 1 << 18
KEPT = 2_000_000
# No id spans these places, and what follows one doesn't change the ids before it: the end of a word that white
# space follows, and a letter that punctuation follows. A text's ids are those of its parts between them.
_BREAK = re.compile(r"(?<=[!-~])(?=[ \n])|(?<=[A-Za-z])(?=[!-/:-@\[-`{-~])")
# Parts of one kind of character, which the vocabulary's merges alone cut into ids.
_PLAIN = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)")


def byte_letters() -> list[str]:
    """The character that stands for each byte: itself where it is visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


def _halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens that ``token`` is merged from: what merges of lower rank make of its bytes."""
    parts = [bytes([b]) for b in token]
    while len(parts) > 2:
        at = min(range(len(parts) - 1), key=lambda k: ranks.get(parts[k] + parts[k + 1], len(ranks)))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def byte_tokenizer_json(path: str | None = None) -> str:
    """A tokenizer's definition from a file of base64 byte strings and their ranks; by default
    ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    lines = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    letters = byte_letters()

    def spelled(token: bytes) -> str:
        return "".join(letters[b] for b in token)

    merges = [tuple(map(spelled, _halves(token, ranks))) for token in sorted(ranks, key=ranks.get) if len(token) > 1]
    tokenizer = Tokenizer(models.BPE({spelled(token): rank for token, rank in ranks.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer.to_str()


class ByteTable:
    """The bytes of every id, one after another."""

    def __init__(self, vocabulary: dict[str, int]):
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        tokens = [b""] * (max(vocabulary.values(), default=-1) + 2)
        for token, i in vocabulary.items():
            tokens[i] = bytes(byte_of[c] for c in token)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.pool = np.frombuffer(b"".join(tokens), np.uint8)

    def known(self, ids: np.ndarray) -> np.ndarray:
        """The ids with one that stands for no bytes in place of those outside the vocabulary."""
        return np.where((ids >= 0) & (ids < len(self.lengths)), ids, len(self.lengths) - 1)

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        return self.pool[ranges(self.starts[ids], self.lengths[ids])]


def byte_table(definition: str) -> ByteTable:
    from tokenizers import Tokenizer

    return ByteTable(Tokenizer.from_str(definition).get_vocab())


class WordEncoder:
    """Ids of whole texts. Words repeat, so the ids of those met before are kept up to ``KEPT`` characters,
    and only new words go to the library; one that is all letters, digits or punctuation straight to its merges."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        # A task has one core; threads of the library's own would only keep memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        letters = byte_letters()
        self.latin = {c: "".join(letters[b] for b in chr(c).encode()) for c in range(256)}
        self.known: dict[str, list[int]] = {}
        self.size = 0

    def _ids(self, words: list[str]) -> list[list[int]]:
        merge, plain, latin = self.tokenizer.model.tokenize, _PLAIN.fullmatch, self.latin
        ids = [[t.id for t in merge(w.translate(latin))] if plain(w) else None for w in words]
        others = [k for k, i in enumerate(ids) if i is None]
        for k, e in zip(others, self.tokenizer.encode_batch_fast([words[k] for k in others], add_special_tokens=False), strict=True):
            ids[k] = e.ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        words = _BREAK.split(text) if text else []
        new = [w for w in set(words) if w not in self.known]
        if new:
            if self.size > KEPT:
                self.known, self.size, new = {}, 0, list(set(words))
            self.size += sum(map(len, new))
            self.known.update(zip(new, self._ids(new), strict=True))
        return np.fromiter(chain.from_iterable(map(self.known.__getitem__, words)), np.int64)


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, with the words it has met in earlier tasks."""
    return WordEncoder(definition)


def _lists(flat: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(flat, pa.int32()))


def _runs(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``size`` ids; decoding takes many times their memory."""
    before = np.concatenate([[0], np.cumsum(batch.column("ids").value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(before, before[at] + size, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def encode(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``ends`` of every text: its token ids without special tokens, and the byte
    of the text's UTF-8 form at which each one ends.

    The name of a special token is ordinary text. A null or empty text has no ids; texts may have any
    length. Repeated rows are encoded again; other columns are dropped.
    """

    table = byte_table(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1), SLICE):
                texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                ids = [encoder.encode(t) for t in texts]
                sizes, flat = np.array([len(i) for i in ids]), np.concatenate(ids)
                ends = np.cumsum(table.lengths[flat]) - np.repeat(offsets[:-1], sizes)
                yield pa.record_batch([batch.column(0)[first:end], _lists(flat, sizes), _lists(ends, sizes)], names=["doc_id", "ids", "ends"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, ids array<int>, ends array<int>")


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """The bytes that each row's ``ids`` stand for, as ``data``, beside ``doc_id`` and ``ids``.

    Ids may begin or end inside a character when a text was cut into pieces: ``lead`` counts the bytes at
    the start that finish an earlier piece's character, ``rest`` those at the end that begin one which the
    next piece finishes. Null ids, and ids outside the vocabulary, stand for no bytes.
    """

    table = byte_table(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _runs(batch, SLICE):
                lists = rows.column("ids")
                sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                ids = table.known(lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False))
                ends = np.concatenate([[0], np.cumsum(table.lengths[ids])])[np.concatenate([[0], np.cumsum(sizes)])]
                raw = table.bytes_of(ids).tobytes()
                data = [raw[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
                yield pa.record_batch(
                    [rows.column("doc_id"), lists, pa.array(data, pa.binary()), pa.array([lead(d) for d in data], pa.int32()), pa.array([rest(d) for d in data], pa.int32())],
                    names=["doc_id", "ids", "data", "lead", "rest"],
                )

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, data binary, lead int, rest int")


def lead(data: bytes) -> int:
    """How many bytes at the start belong to a character begun before."""
    return next((k for k, b in enumerate(data[:3]) if b & 0xC0 != 0x80), min(len(data), 3))


def rest(data: bytes) -> int:
    """How many bytes at the end begin a character that isn't complete."""
    for k, b in enumerate(reversed(data[-3:]), 1):
        if b & 0xC0 != 0x80:
            return k if b >= 0xC0 and k < 2 + (b >= 0xE0) + (b >= 0xF0) else 0
    return 0


def whole_characters() -> Column:
    """The text of a row of ``decode`` without the split characters at its ends."""
    return F.expr("cast(substring(data, lead + 1, greatest(length(data) - lead - rest, 0)) as string)")
