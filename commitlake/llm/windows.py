"""Substring deduplication by word windows: a window of the corpus stays only where it starts first.

Two passes over the texts. The first fills a count-min sketch with every window. The second looks
each window up there and groups exactly only those estimated to repeat, by 64-bit hash. Inside a task, all but the first document
of a window are settled at once, so a passage that a third of the corpus shares costs one row per
task instead of one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from commitlake.llm import spans
from commitlake.llm.sketch import WIDTH_BITS, sketch_repeats
from commitlake.llm.tables import keyed
from commitlake.llm.words import slices, span_hashes, window_hashes, word_bounds

SIZE = 13
_PER_BUCKET = 500_000
_FLUSH = 1 << 21
_FIELDS = {"hashes": np.uint64, "docs": np.int64, "texts": np.int64, "starts": np.int32}


def text_windows(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash, row and first word of every window of ``size`` words inside one text."""
    for first, _, data, offsets in slices(column):
        starts, ends, word_at = word_bounds(data, offsets)
        hashes = window_hashes(span_hashes(data, starts, ends), size)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(word_at))
        inside = row[: len(hashes)] == row[size - 1 :]
        row, at = row[: len(hashes)][inside], np.flatnonzero(inside)
        yield hashes[inside], first + row, at - word_at[row]


def _later(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries stand in a document after the first that has their hash, and which to compare on:
    one entry of the first document for each hash."""
    order = np.lexsort((docs, hashes))
    new = np.ones(len(order), bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    first = np.repeat(docs[order][new], np.diff(np.append(np.flatnonzero(new), len(order))))
    later = np.zeros(len(order), bool)
    later[order] = docs[order] > first
    return later, order[new]


def repeated_windows(documents: DataFrame, size: int = SIZE, width_bits: int = WIDTH_BITS) -> DataFrame:
    """``doc_key``, ``text_key`` and the word ``spans`` that windows of earlier documents cover."""
    sketch = sketch_repeats(documents.select("text"), lambda batch: (h for h, _, _ in text_windows(batch.column(0), size)), width_bits)
    buckets = sketch.total // _PER_BUCKET + 1

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            docs, texts = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for hashes, row, start in text_windows(batch.column(2), size):
                hit = np.flatnonzero(sketch.may_repeat(hashes))
                held.append((hashes[hit], docs[row[hit]], texts[row[hit]], start[hit].astype(np.int32)))
                count += len(hit)
            if count >= _FLUSH:
                yield from settle(held)
                held, count = [], 0
        if count:
            yield from settle(held)

    def settle(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        hashes, docs, texts, starts = (np.concatenate(x) for x in zip(*held, strict=True))
        later, _ = _later(hashes, docs)
        for open_, rows in ((True, ~later), (False, later)):
            if rows.any():
                bucket = (hashes[rows] if open_ else docs[rows].astype(np.uint64)) % np.uint64(buckets)
                found = spans.blocks(bucket.astype(np.int64), {"hashes": hashes[rows], "docs": docs[rows], "texts": texts[rows], "starts": starts[rows]})
                yield found.append_column("open", pa.array(np.full(len(found), open_)))

    def group(_: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(parts)
        settled = spans.unblock([p.filter(pc.invert(p.column("open"))) for p in parts], _FIELDS)
        a = spans.unblock([p.filter(p.column("open")) for p in parts], _FIELDS)
        later, _ = _later(a["hashes"], a["docs"])
        docs, texts, starts = (np.concatenate([a[k][later], settled[k]]) for k in ("docs", "texts", "starts"))
        yield spans.by_document(docs, texts, starts, starts + size, buckets)

    found = documents.select("doc_key", "text_key", "text").mapInArrow(candidates, "bucket int, hashes binary, docs binary, texts binary, starts binary, open boolean")
    return spans.merged(found.groupBy("bucket").applyInArrow(group, spans.SCHEMA))


def drop_repeated_windows(documents: DataFrame, size: int = SIZE, width_bits: int = WIDTH_BITS) -> DataFrame:
    """Remove every word in a window of ``size`` words that also starts in a document of smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left joined by one space.
    Windows are judged on the input, not on what is left. Texts shorter than a window, empty and null
    ones lose nothing; rows that share a ``doc_id`` never remove each other's words.
    """
    rows = keyed(documents)
    found = spans.with_spans(rows, repeated_windows(rows, size, width_bits))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, runs in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = text.split()
                counts.append(len(words))
                for run in reversed(runs or []):
                    del words[run["start"] : run["end"]]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch({"doc_id": batch.column(0), "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return found.select(found["doc_id"].cast("long").alias("doc_id"), "text", "spans").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
