"""Packing by concatenating and cutting: full training sequences from whole documents.

The first pass tokenises each document once and writes its ids with their offset inside the writing
task's part. A prefix sum over the parts' totals (one row per part, all the driver sees) then makes
every offset global, and the second pass cuts each document at multiples of the sequence length
without moving it. A sequence that spans two documents or two parts exists as pieces that name the
same ``sequence_id``: those are the boundary records.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.llm.tables import stored
from commitlake.llm.tokens import append_id, word_tokenizer
from commitlake.llm.words import slices


def pack(documents: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Cut the concatenation of all documents, ``end_id`` after each, every ``length`` ids.

    One row per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
    Only the last sequence can be shorter than ``length``. Null and empty texts are a lone ``end_id``;
    repeated rows are packed again; an empty table gives no pieces.
    """

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, part, before = word_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1)):
                ids, at = append_id(*model.encode(data, offsets), end_id)
                raw = ids.astype("<u4").tobytes()
                yield pa.record_batch(
                    {
                        "part": pa.array(np.full(end - first, part), pa.int32()),
                        "before": pa.array(before + at[:-1], pa.int64()),
                        "doc_id": batch.column(0)[first:end],
                        "n_tokens": pa.array(np.diff(at), pa.int64()),
                        "ids": pa.array([raw[4 * a : 4 * b] for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary()),
                    }
                )
                before += len(ids)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tokens = stored(texts.mapInArrow(tokenise, "part int, before long, doc_id long, n_tokens long, ids binary"), "tokens")
    total, starts = 0, {}
    for row in sorted(tokens.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()):
        starts[row["part"]] = total
        total += row["n"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            first = np.array([starts[p] for p in batch.column("part").to_pylist()], np.int64) + batch.column("before").to_numpy()
            pieces = (first + sizes - 1) // length - first // length + 1
            row = np.repeat(np.arange(len(batch)), pieces)
            sequence = first[row] // length + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = np.maximum(first[row], sequence * length)
            stop = np.minimum(first[row] + sizes[row], (sequence + 1) * length)
            ids = batch.column("ids").to_pylist()
            start = begin - first[row]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(row)),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array(stop - begin, pa.int64()),
                    "ids": pa.array([ids[r][4 * a : 4 * b] for r, a, b in zip(row.tolist(), start.tolist(), (start + stop - begin).tolist(), strict=True)], pa.binary()),
                    "doc_tokens": pa.array(sizes[row], pa.int64()),
                    "sequence_id": pa.array(sequence, pa.int64()),
                    "offset": pa.array(begin - sequence * length, pa.int64()),
                }
            )

    return tokens.mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def sequences(pieces: DataFrame, length: int = 4096, pad_id: int = 0) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``n_tokens`` and ``ids``, padded to ``length`` unless
    the count is a power of two."""
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids")))), lambda p: p["ids"]), "")
    sized = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))
    whole = F.expr("bit_count(n_tokens) = 1")
    padding = F.expr(f"repeat('{np.array([pad_id], '<u4').tobytes().hex()}', int({length} - n_tokens))")
    return sized.select("sequence_id", "n_tokens", F.unhex(F.when(whole, F.col("ids")).otherwise(F.concat("ids", padding))).alias("ids"))
