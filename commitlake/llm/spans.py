"""Spans of documents as compact blocks, and their union per document.

Corpus-wide window work finds far more spans than documents. Tasks exchange them as blocks of arrays
(``docs`` and ``texts`` name the document, ``starts`` and ``ends`` the span), so that a span costs a few
bytes in a shuffle and no row of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FIELDS = {"docs": np.int64, "texts": np.int64, "starts": np.int32, "ends": np.int32}
SCHEMA = "bucket int, docs binary, texts binary, starts binary, ends binary"


def blocks(bucket: np.ndarray, arrays: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket with each array's values for it."""
    order = np.argsort(bucket, kind="stable")
    ids, cuts = np.unique(bucket[order], return_index=True)
    cuts = np.append(cuts, len(bucket))
    columns = {"bucket": pa.array(ids, pa.int32())}
    for name, values in arrays.items():
        raw, size = np.ascontiguousarray(values[order]).tobytes(), values.itemsize
        columns[name] = pa.array([raw[a * size : b * size] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)], pa.binary())
    return pa.record_batch(columns)


def unblock(parts: list[pa.RecordBatch], fields: dict[str, type]) -> dict[str, np.ndarray]:
    """The concatenated arrays of all rows."""
    return {name: np.frombuffer(b"".join(x for p in parts for x in p.column(name).to_pylist()), kind) for name, kind in fields.items()}


def by_document(docs: np.ndarray, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A block per bucket of documents, touching spans of a document joined."""
    order = np.lexsort((starts, texts, docs))
    docs, texts, starts, ends = docs[order], texts[order], starts[order], ends[order]
    same = np.zeros(len(docs), bool)
    same[1:] = (docs[1:] == docs[:-1]) & (texts[1:] == texts[:-1]) & (starts[1:] <= ends[:-1]) & (ends[1:] >= ends[:-1])
    first = np.flatnonzero(~same)
    last = np.append(first[1:], len(docs)) - 1
    kept = {"docs": docs[first], "texts": texts[first], "starts": starts[first].astype(np.int32), "ends": ends[last].astype(np.int32)}
    return blocks((kept["docs"] ^ kept["texts"]) % buckets, kept)


def merged(spans: DataFrame) -> DataFrame:
    """``doc_key``, ``text_key`` and the document's disjoint, ascending ``spans`` from rows of ``SCHEMA``."""
    pair = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def merge(_: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = unblock(list(parts), FIELDS)
        order = np.lexsort((a["starts"], a["texts"], a["docs"]))
        docs, texts, starts, ends = (a[k][order] for k in FIELDS)
        new_doc = np.ones(len(docs), bool)
        new_doc[1:] = (docs[1:] != docs[:-1]) | (texts[1:] != texts[:-1])
        lift = np.cumsum(new_doc) << 32
        reach = np.maximum.accumulate(ends + lift)
        new_span = new_doc.copy()
        new_span[1:] |= starts[1:] + lift[1:] > reach[:-1]
        first = np.flatnonzero(new_span)
        last = np.append(first[1:], len(docs)) - 1
        doc_first = np.flatnonzero(new_doc[first])
        flat = pa.StructArray.from_arrays([pa.array(starts[first], pa.int32()), pa.array((reach[last] - lift[last]).astype(np.int32))], fields=list(pair.value_type))
        offsets = pa.array(np.append(doc_first, len(first)), pa.int32())
        at = first[doc_first]
        yield pa.record_batch([pa.array(docs[at]), pa.array(texts[at]), pa.ListArray.from_arrays(offsets, flat, type=pair)], names=["doc_key", "text_key", "spans"])

    return spans.groupBy("bucket").applyInArrow(merge, "doc_key long, text_key long, spans array<struct<start:int,end:int>>")


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Every keyed document with its ``spans``, null where it has none.

    Texts are shuffled once and never sorted: the spans, far smaller, are the hashed side.
    """
    return documents.join(spans.hint("shuffle_hash"), ["doc_key", "text_key"], "left")
