"""Token-id archive: a whole corpus as Huffman-coded blocks in document order.

Writing takes two passes over the texts. The first counts every id of the corpus, which fixes one
canonical code for all blocks. The second codes each document where it is read; only coded bytes,
about a quarter of the text, are shuffled into ``doc_id`` order and gathered into blocks. Nothing but
the counts (one number for each vocabulary entry) and one total per file part reaches the driver.

Archive layout, both parts Parquet:

- ``code``: ``id``, ``bits`` - the code length of each id that occurs
- ``blocks``: ``part``, ``first_token`` (ids before the block in its part), ``doc_ids``,
  ``n_tokens``, ``segment_bits`` (unsigned 16-bit bit lengths of 128-id segments), ``payload``

A block decodes without any other; within it every segment can be entered at its bit offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake.llm import huffman
from commitlake.llm.tables import id_order
from commitlake.llm.tokens import append_id, word_tokenizer
from commitlake.llm.words import slices

BLOCK_BYTES = 1 << 20


def _binary(parts: list[bytes]) -> pa.Array:
    return pa.array(parts, pa.binary())


def id_counts(documents: DataFrame, tokenizer: str, end_id: int) -> np.ndarray:
    """How often each id occurs in the corpus, ``end_id`` once per document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, totals, texts = word_tokenizer(tokenizer), np.zeros(end_id + 1, np.int64), 0
        for batch in batches:
            texts += len(batch)
            for _, _, data, offsets in slices(batch.column(0)):
                more = np.bincount(model.encode(data, offsets)[0], minlength=len(totals))
                more[: len(totals)] += totals
                totals = more
        totals[end_id] += texts
        ids = np.flatnonzero(totals)
        yield pa.record_batch({"id": pa.array(ids, pa.int32()), "n": pa.array(totals[ids], pa.int64())})

    rows = documents.select("text").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(max(int(rows["id"].max()) if len(rows) else 0, end_id) + 1, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def write_archive(documents: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write all documents' ids, ``end_id`` after each, to a new archive at ``path``.

    Order: ascending ``doc_id``, null first; rows that share an id follow by length, then content.
    Empty and null texts hold only ``end_id``. An empty table makes an archive without blocks.
    """
    spark = documents.sparkSession
    code = huffman.Code(huffman.code_lengths(id_counts(documents, tokenizer, end_id)))
    used = np.flatnonzero(code.lengths)
    lengths = [(int(i), int(code.lengths[i])) for i in used]
    spark.createDataFrame(lengths, "id int, bits int").coalesce(1).write.parquet(f"{path}/code")

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), id_order(F.col("doc_id")).alias("doc_key"), "text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = ordered.agg(F.percentile_approx("doc_key", [k / parts for k in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    bounds = np.unique(np.array(cuts or [], np.int64))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = word_tokenizer(tokenizer)
        for batch in batches:
            keys = batch.column(1).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in slices(batch.column(2)):
                ids, at = append_id(*model.encode(data, offsets), end_id)
                payload, bytes_at, bits, segment_at = huffman.encode(code, ids, at)
                bits = bits.astype("<u2").tobytes()
                yield pa.record_batch(
                    {
                        "part": pa.array(np.searchsorted(bounds, keys[first:end], "left"), pa.int32()),
                        "doc_id": batch.column(0)[first:end],
                        "doc_key": batch.column(1)[first:end],
                        "n_tokens": pa.array(np.diff(at), pa.int64()),
                        "segment_bits": _binary([bits[2 * a : 2 * b] for a, b in zip(segment_at[:-1], segment_at[1:], strict=True)]),
                        "payload": _binary([payload[a:b] for a, b in zip(bytes_at[:-1], bytes_at[1:], strict=True)]),
                    }
                )

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_before = 0
        for batch in batches:
            sizes = np.cumsum([len(x) for x in batch.column("payload").to_pylist()]) // BLOCK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a == b:
                    continue
                rows = batch.slice(a, b - a)
                counts = rows.column("n_tokens").to_numpy()
                yield pa.record_batch(
                    {
                        "part": rows.column("part")[:1],
                        "first_token": pa.array([tokens_before], pa.int64()),
                        "doc_ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                        "n_tokens": pa.array([counts], pa.list_(pa.int64())),
                        "segment_bits": _binary([b"".join(rows.column("segment_bits").to_pylist())]),
                        "payload": _binary([b"".join(rows.column("payload").to_pylist())]),
                    }
                )
                tokens_before += int(counts.sum())

    (
        ordered.mapInArrow(encode, "part int, doc_id long, doc_key long, n_tokens long, segment_bits binary, payload binary")
        .repartitionById(len(bounds) + 1, "part")
        .sortWithinPartitions("doc_key", "n_tokens", "payload")
        .mapInArrow(gather, "part int, first_token long, doc_ids array<long>, n_tokens array<long>, segment_bits binary, payload binary")
        .write.option("compression", "none")
        .parquet(f"{path}/blocks")
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (little-endian unsigned 32-bit)."""
    rows = spark.read.parquet(f"{path}/code").toPandas()
    lengths = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.uint8)
    lengths[rows["id"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.uint8)
    blocks = spark.read.parquet(f"{path}/blocks")
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before, starts = 0, {}
    for row in sorted(totals.collect()):
        starts[row["part"]] = before
        before += row["n"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = huffman.Code(lengths)
        for batch in batches:
            for k in range(len(batch)):
                part, first, doc_ids, counts, bits, payload = (c[k] for c in batch.columns)
                counts = counts.values.to_numpy()
                ids = huffman.decode(code, np.frombuffer(payload.as_buffer(), np.uint8), counts, np.frombuffer(bits.as_buffer(), "<u2"))
                ends = np.cumsum(counts)
                raw = ids.astype("<u4").tobytes()
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": pa.array(starts[part.as_py()] + first.as_py() + ends - counts, pa.int64()),
                        "n_tokens": pa.array(counts, pa.int64()),
                        "ids": _binary([raw[4 * a : 4 * b] for a, b in zip(ends - counts, ends, strict=True)]),
                    }
                )

    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
