"""SimHash near-duplicates found through vantage-point trees.

A document's fingerprint is the bitwise majority of its shingles' 64-bit hashes; near copies differ
in few bits. Distinct fingerprints are partitioned by a tree whose nodes split them at a Hamming
distance from a vantage point. A fingerprint is stored in one shard and asks in every shard that the
triangle inequality can't rule out, so shards find all pairs within the radius without seeing each
other. Inside a shard the same bound prunes by further vantage points before bits are compared.
Shards report a spanning forest, never all pairs of a group.

The tree is fitted on a bounded sample (20,000 fingerprints); every fingerprint is indexed and asked
for, and any tree gives the same links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.llm import spans
from commitlake.llm.components import components, forest
from commitlake.llm.tables import NULL_ID, id_order, keyed, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SAMPLE = 20_000
SHARD = 16_384
_BLOCK = 1 << 21


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text: ASCII letters lower-cased, overlapping shingles with repeats."""
    from xxhash import xxh64_intdigest

    tokens = text.lower().split()
    if not tokens:
        return 0
    shingles = [b" ".join(tokens[k : k + words]) for k in range(max(1, len(tokens) - words + 1))]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(shingles), 1 << 16):
        hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles[k : k + (1 << 16)]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """The other columns, all longs, and ``print``, the fingerprint's bits as a long, of every row."""
    keys = [c for c in documents.columns if c != "text"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t or b"", words) for t in batch.column(len(keys)).cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.record_batch({k: batch.column(i) for i, k in enumerate(keys)} | {"print": pa.array(prints.view(np.int64))})

    return documents.select(*keys, "text").mapInArrow(compute, ", ".join(f"{k} long" for k in [*keys, "print"]))


@dataclass
class Node:
    """Prints within ``radius`` of ``vantage`` are in ``near``, others in ``far``; leaves are shard ids."""

    vantage: np.uint64
    radius: int
    near: Node | int
    far: Node | int


def fit_tree(sample: np.ndarray, total: int, max_bits: int, shard: int = SHARD) -> Node | int:
    """A tree whose shards should hold about ``shard`` of ``total`` fingerprints."""
    leaves, pick = iter(range(1 << 62)), np.random.default_rng(0)

    def split(part: np.ndarray) -> Node | int:
        if len(part) * total <= shard * max(1, len(sample)) or len(part) < 16:
            return next(leaves)
        best = None
        for vantage in pick.choice(part, min(12, len(part)), replace=False):
            distance = np.bitwise_count(part ^ vantage).astype(np.int64)
            for radius in np.unique(np.quantile(distance, [0.3, 0.4, 0.5, 0.6, 0.7]).astype(np.int64)).tolist():
                near = int((distance <= radius).sum())
                asked = int((distance - max_bits <= radius).sum()) * near + int((distance + max_bits > radius).sum()) * (len(part) - near)
                if 0 < near < len(part) and (best is None or asked < best[0]):
                    best = asked, vantage, radius, distance <= radius
        if best is None:
            return next(leaves)
        return Node(best[1], best[2], split(part[best[3]]), split(part[~best[3]]))

    return split(sample)


def route(tree: Node | int, prints: np.ndarray, slack: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the fingerprints that may lie within ``slack`` bits of one stored there."""
    if not len(prints):
        return
    if not isinstance(tree, Node):
        yield tree, prints
        return
    distance = np.bitwise_count(prints ^ tree.vantage).astype(np.int64)
    yield from route(tree.near, prints[distance - slack <= tree.radius], slack)
    yield from route(tree.far, prints[distance + slack > tree.radius], slack)


def close_pairs(stored_: np.ndarray, asked: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Forests of all pairs within ``max_bits``. Large inputs are cut into shells around a vantage
    point; a fingerprint can only match those at most ``max_bits`` shells away."""
    if not len(stored_) or not len(asked):
        return
    if len(stored_) * len(asked) > _BLOCK and len(stored_) > 64:
        vantage = stored_[len(stored_) // 2]
        own, other = np.bitwise_count(stored_ ^ vantage), np.bitwise_count(asked ^ vantage)
        order, order_asked = np.argsort(own, kind="stable"), np.argsort(other, kind="stable")
        shell = np.searchsorted(own[order], np.arange(66 + max_bits))
        shell_asked = np.searchsorted(other[order_asked], np.arange(66))
        if np.diff(shell).max() < len(stored_) * 0.9:
            for d in range(65):
                part = stored_[order[shell[max(0, d - max_bits)] : shell[d + max_bits + 1]]]
                yield from close_pairs(part, asked[order_asked[shell_asked[d] : shell_asked[d + 1]]], max_bits)
            return
    step = max(1, _BLOCK // len(stored_))
    for k in range(0, len(asked), step):
        some = asked[k : k + step]
        i, j = np.nonzero(np.bitwise_count(stored_[:, None] ^ some[None, :]) <= max_bits)
        rest = stored_[i] != some[j]
        if rest.any():
            yield forest(stored_[i[rest]], some[j[rest]])


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` of each other."""
    sample = np.array([r[0] for r in prints.orderBy(F.xxhash64("print"), "print").limit(SAMPLE).collect()], np.int64).view(np.uint64)
    tree = fit_tree(sample, prints.count(), max_bits)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for asks in (False, True):
                routed = list(route(tree, values, max_bits if asks else 0))
                if routed:
                    shard = np.repeat([k for k, _ in routed], [len(x) for _, x in routed])
                    rows = spans.blocks(shard, {"prints": np.concatenate([x for _, x in routed])})
                    yield rows.append_column("asks", pa.array(np.full(len(rows), asks)))

    def search(_: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list[bytes]] = {False: [], True: []}
        for part in parts:
            for asks, values in zip(part.column("asks").to_pylist(), part.column("prints").to_pylist(), strict=True):
                held[asks].append(values)
        own, asked = (np.frombuffer(b"".join(held[k]), np.uint64) for k in (False, True))
        found = list(close_pairs(own, asked, max_bits))
        a, b = forest(*(np.concatenate(x) for x in zip(*found, strict=True))) if found else (own[:0], own[:0])
        yield pa.record_batch({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

    placed = prints.select("print").mapInArrow(place, "bucket int, prints binary, asks boolean")
    return placed.groupBy("bucket").applyInArrow(search, "a long, b long")


def groups(prints: DataFrame, member: Column, max_bits: int = MAX_BITS) -> DataFrame:
    """Each distinct ``print`` with ``component``, the smallest ``member`` of all rows its links reach."""
    first = stored(prints.groupBy("print").agg(F.min(member).alias("first")), "distinct-prints")
    nodes = components(links(first, max_bits))
    members = nodes.union(nodes.select("root", "root").distinct()).join(first.withColumnRenamed("print", "node"), "node")
    smallest = members.groupBy("root").agg(F.min("first").alias("component"))
    linked = members.select("node", "root").join(smallest, "root").select(F.col("node").alias("print"), "component")
    return first.join(linked, "print", "left").select("print", F.coalesce("component", "first").alias("component"))


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Fingerprints within ``max_bits`` are linked, and links are followed: ``component_id`` is the
    smallest ``doc_id`` that can be reached. Texts without words have fingerprint zero and are linked
    like any other. Repeated rows get the same component. A null ``doc_id`` is the smallest, so its
    component's id is null.
    """
    prints = stored(fingerprints(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), words), "prints")
    classes = groups(prints, id_order(F.col("doc_id")), max_bits)
    return prints.join(classes, "print").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.nullif("component", F.lit(NULL_ID)).alias("component_id"),
    )


def keep_first(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one row left of each component: that of its smallest ``doc_id``.

    Different texts can share an id, or have none: of those in one component the text with the smallest
    hash stays, and each component keeps a row of its own. Of rows that repeat both one stays. All
    columns are kept.
    """
    prints = stored(fingerprints(keyed(documents).select("doc_key", "text_key", "text"), words), "prints")
    winners = groups(prints, F.struct("doc_key", "text_key"), max_bits).select("component.*").distinct()
    winners = winners.select(F.col("doc_key").alias("_doc_key"), F.col("text_key").alias("_text_key"))
    rows = documents.withColumns({"_doc_key": id_order(F.col("doc_id")), "_text_key": F.xxhash64(F.coalesce("text", F.lit("")))})
    keys = ["_doc_key", "_text_key"]
    return rows.join(winners.hint("shuffle_hash"), keys, "left_semi").dropDuplicates(keys).drop(*keys)
