"""Removal of repeated byte strings with sharded enhanced suffix arrays.

Every string of ``length`` bytes has a key: the smallest hash among the 32-byte grams inside it. Equal
strings have equal keys, and neighbouring strings mostly share one, so a text falls into runs of
starts with one key. A count-min sketch drops runs whose key occurs once. The rest are sent, with the
bytes their strings reach, to the shard of their key; of equal runs in a task only the first is sent. In the shard

1. equal runs become one with many occurrences,
2. a suffix array is built over the starts of the different runs,
3. a stack scan of its common prefixes yields the intervals of at least ``length`` bytes,
4. an interval is a maximal repeat if its occurrences differ in the byte before them.

A shard with too many different runs for one suffix array, as at the edges of a passage that much of the
corpus shares, deals its strings out once more by their own hashes.

All occurrences of a repeat but the first go. No string leaves its shard's context, so a longer
repeat comes out as overlapping pieces, which are joined per document at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from commitlake.llm import spans
from commitlake.llm.sketch import sketch_repeats
from commitlake.llm.tables import keyed, stored
from commitlake.llm.words import _BYTE_VALUES, mix, powers, ranges, slices

LENGTH = 100
GRAM = 32
RUN = 64
WIDTH_BITS = 28
_PER_SHARD = 30_000
# Bytes of text that one suffix array is built over at most; even shards have about half of it.
SHARD_BYTES = 1 << 23
_FLUSH = 1 << 24
# Texts hashed at once: every byte takes about a hundred in arrays meanwhile.
_SLICE = 1 << 18
_STRINGS = {"hashes": np.uint64, "docs": np.int64, "texts": np.int64, "starts": np.int32}
_FIELDS = {"keys": np.uint64, "docs": np.int64, "texts": np.int64, "starts": np.int32, "counts": np.int32, "sizes": np.int32, "again": np.bool_}


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from each position on."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return mix((total[size:] - total[:-size]) * down[: len(data) - size + 1])


def key_runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of at most ``RUN`` neighbouring strings with one key: key, row, first start, number of starts,
    and whether the key's gram stands in the run more than once, so that its strings may equal each other."""
    low = gram_hashes(data, min(GRAM, length))
    place = np.zeros(len(low), np.int16)
    reached, span = 1, length - min(GRAM, length) + 1
    while reached < span:
        step = min(reached, span - reached)
        size = max(0, len(low) - step)
        right = low[step:] < low[:size]
        place = np.where(right, place[step:] + np.int16(step), place[:size])
        low = np.minimum(low[:size], low[step:])
        reached += step
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.flatnonzero(row[: len(low)] == row[length - 1 :]) if len(low) else row[:0]
    if not len(at):
        return low[:0], at, at, at, at > 0
    keys, row, gram = low[at], row[at], at + place[at]
    new = np.ones(len(at), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    new |= (np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))) % RUN == 0
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    return mix(keys[first]), row[first], at[first], last - first + 1, gram[last] != gram[first]


def suffix_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes ``data[start:end]`` and the bytes each shares with the one before it."""
    width = (int((ends - starts).max()) + 7) // 8 * 8
    place = starts[:, None] + np.arange(width)
    inside = place < ends[:, None]
    # A byte beyond the end can't equal one of the text: it sorts first, and the prefix is cut at the end.
    text = np.where(inside, data[np.minimum(place, len(data) - 1)], 0).astype(np.uint8)
    order = np.lexsort(text.view(">u8").astype(np.uint64).T[::-1])
    text, sizes = text[order], (ends - starts)[order]
    differ = text[1:] != text[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return order, np.concatenate([[0], np.minimum(shared, np.minimum(sizes[1:], sizes[:-1]))])


def prefix_intervals(shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """All intervals of the common-prefix tree of at least ``least`` bytes: bytes, first and last entry."""
    stack: list[tuple[int, int]] = []
    for k, size in enumerate([*shared.tolist()[1:], 0], 1):
        first = k - 1
        while stack and stack[-1][0] > size:
            depth, first = stack.pop()
            yield depth, first, k - 1
        if size >= least and (not stack or stack[-1][0] < size):
            stack.append((size, first))


def maximal_repeats(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """Length and all occurrences (as numbers of ``starts``) of each maximal repeat.

    ``before`` is the byte that precedes a start, or a negative number where it's unknown, which
    differs from everything.
    """
    order, shared = suffix_array(data, starts, ends)
    left = before[order]
    changes = np.concatenate([[0], np.cumsum((left[1:] != left[:-1]) | (left[1:] < 0))])
    for size, first, last in prefix_intervals(shared, least):
        if changes[last] > changes[first] or left[first] < 0:
            yield size, order[first : last + 1]


def later(content: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which entries stand after the first with their content. Rows that share id and place aren't
    earlier than each other."""
    order = np.lexsort((starts, docs, content))
    group = np.flatnonzero(np.append(True, content[order][1:] != content[order][:-1])[: len(order)])
    lead = np.repeat(order[group], np.diff(np.append(group, len(order))))
    found = np.zeros(len(order), bool)
    found[order] = (docs[order] != docs[lead]) | (starts[order] != starts[lead])
    return found


def run_hashes(data: np.ndarray, at: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """The hash of the ``sizes`` bytes from ``at`` on."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return mix((total[at + sizes] - total[at]) * down[at])


def repeated_spans(documents: DataFrame, length: int = LENGTH, width_bits: int = WIDTH_BITS, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``doc_key``, ``text_key`` and the byte ``spans`` covered by strings that also start earlier."""

    def keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, data, offsets in slices(batch.column(0), _SLICE):
            key, _, _, _, again = key_runs(data, offsets, length)
            yield np.concatenate([key, key[again]])

    sketch = sketch_repeats(documents.select("text"), keys, width_bits)
    buckets = sketch.total // _PER_SHARD + 1

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            docs, texts = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, _, data, offsets in slices(batch.column(2), _SLICE):
                key, row, start, count, again = key_runs(data, offsets, length)
                hit = np.flatnonzero(sketch.may_repeat(key))
                key, row, start, count = key[hit], row[hit], start[hit], count[hit]
                sizes = count + length - 1
                held.append(
                    {
                        "keys": key,
                        "docs": docs[first + row],
                        "texts": texts[first + row],
                        "starts": (start - offsets[row]).astype(np.int32),
                        "counts": count.astype(np.int32),
                        "sizes": sizes.astype(np.int32),
                        "again": again[hit],
                        "bytes": data[ranges(start, sizes)],
                        "content": run_hashes(data, start, sizes),
                    }
                )
                size += int(sizes.sum())
                if size >= _FLUSH:
                    yield from settle(held)
                    held, size = [], 0
        if held:
            yield from settle(held)

    def settle(held: list[dict]) -> list[pa.RecordBatch]:
        a = {k: np.concatenate([h.pop(k) for h in held]) for k in list(held[0])}
        at = np.cumsum(a["sizes"], dtype=np.int64) - a["sizes"]
        copy = later(a["content"], a["docs"], a["starts"])
        out = []
        if copy.any():
            docs, texts, starts, sizes = (a[k][copy] for k in ("docs", "texts", "starts", "sizes"))
            out.append(widened(spans.by_document(docs, texts, starts, starts + sizes, buckets), sent))
        bucket = (a["keys"] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        order = order[~copy[order]]
        ids, cuts = np.unique(bucket[order], return_index=True)
        cuts = np.append(cuts, len(order)).tolist()
        columns = {"bucket": pa.array(ids, pa.int32())}
        for name in _FIELDS:
            values = a[name][order]
            columns[name] = pa.array([values[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
        parts = [order[i:j] for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
        # The runs' bytes are most of what is shuffled, and Zstandard halves what Spark's own codec leaves.
        texts = (a["bytes"][ranges(at[p], a["sizes"][p].astype(np.int64))].tobytes() for p in parts)
        columns["bytes"] = pa.array([pa.compress(t, codec="zstd", asbytes=True) for t in texts], pa.binary())
        if len(order):
            out.append(widened(pa.record_batch(columns), sent))
        return out

    def search(_: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, crowded = [], 0, False
        for part in parts:
            settled = part.filter(pc.is_valid(part.column("ends")))
            if len(settled):
                a = spans.unblock([settled], spans.FIELDS)
                yield widened(spans.by_document(*a.values(), buckets), found)
            for k in np.flatnonzero(pc.is_valid(part.column("keys")).to_numpy(zero_copy_only=False)).tolist():
                held.append(part.slice(k, 1))
                size += int(np.frombuffer(held[-1].column("sizes")[0].as_py(), np.int32).sum())
                if size > shard_bytes:
                    yield from deal(unpack(held))
                    held, size, crowded = [], 0, True
        if held and crowded:
            yield from deal(unpack(held))
        elif held:
            yield widened(spans.by_document(*later_occurrences(unpack(held), length), buckets), found)

    def unpack(parts: list[pa.RecordBatch]) -> dict[str, np.ndarray]:
        a = spans.unblock(parts, _FIELDS)
        sizes = [int(np.frombuffer(x, np.int32).sum()) for p in parts for x in p.column("sizes").to_pylist()]
        packed = [x for p in parts for x in p.column("bytes").to_pylist()]
        return a | {"bytes": np.frombuffer(b"".join(pa.decompress(x, n, codec="zstd", asbytes=True) for x, n in zip(packed, sizes, strict=True)), np.uint8)}

    def deal(a: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Every string of a crowded shard's runs by its own hash; copies among them are settled at once."""
        counts, sizes = a["counts"].astype(np.int64), a["sizes"].astype(np.int64)
        run, inner = np.repeat(np.arange(len(counts)), counts), ranges(np.zeros(len(counts), np.int64), counts)
        hashes = run_hashes(a["bytes"], (np.cumsum(sizes) - sizes)[run] + inner, length)
        strings = {"hashes": hashes, "docs": a["docs"][run], "texts": a["texts"][run], "starts": a["starts"][run] + inner.astype(np.int32)}
        yield from split(strings, lambda rest: spans.blocks((rest["hashes"] % np.uint64(buckets)).astype(np.int64), rest))

    def split(strings: dict[str, np.ndarray], send: Callable[[dict], pa.RecordBatch] | None) -> Iterator[pa.RecordBatch]:
        copy = later(strings["hashes"], strings["docs"], strings["starts"])
        if copy.any():
            docs, texts, starts = (strings[k][copy] for k in ("docs", "texts", "starts"))
            yield widened(spans.by_document(docs, texts, starts, starts + np.int32(length), buckets), found)
        if send:
            yield widened(send({k: v[~copy] for k, v in strings.items()}), found)

    def compare(_: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from split(spans.unblock(list(parts), _STRINGS), None)

    sent = ["bucket", *_FIELDS, "ends", "bytes"]
    found = ["bucket", *spans.FIELDS, "hashes"]
    runs = documents.select("doc_key", "text_key", "text").mapInArrow(candidates, _schema(sent))
    searched = stored(runs.groupBy("bucket").applyInArrow(search, _schema(found)), "repeats")
    settled, strings = searched.where("hashes is null"), searched.where("hashes is not null")
    if not strings.isEmpty():
        settled = settled.union(strings.groupBy("bucket").applyInArrow(compare, _schema(found)))
    return spans.merged(settled.drop("hashes"))


def _schema(names: list[str]) -> str:
    return ", ".join(f"{k} {'int' if k == 'bucket' else 'binary'}" for k in names)


def widened(batch: pa.RecordBatch, names: list[str]) -> pa.RecordBatch:
    """The batch with null columns for the names it lacks."""
    return pa.record_batch([batch.column(k) if k in batch.schema.names else pa.nulls(len(batch), pa.binary()) for k in names], names=names)


def later_occurrences(a: dict[str, np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, text, start and end of each occurrence of a repeat in one shard's runs but the first."""
    data, sizes = a["bytes"], a["sizes"].astype(np.int64)
    at = np.cumsum(sizes) - sizes
    up, down = powers(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * up[: len(data)])])
    copy = later(mix((total[at + sizes] - total[at]) * down[at]), a["docs"], a["starts"])
    copies, different = np.flatnonzero(copy), np.flatnonzero(~copy)
    found = [(a["docs"][copies], a["texts"][copies], a["starts"][copies], a["starts"][copies] + a["sizes"][copies])]

    _, key_at, key_count = np.unique(a["keys"][different], return_inverse=True, return_counts=True)
    several = different[(key_count[key_at] > 1) | a["again"][different]]
    counts = a["counts"][several].astype(np.int64)
    run = np.repeat(several, counts)
    inner = ranges(np.zeros(len(several), np.int64), counts)
    starts = at[run] + inner
    if len(starts):
        # Only strings whose first bytes occur twice can repeat.
        whole = mix((total[starts + length] - total[starts]) * down[starts])
        _, back, times = np.unique(whole, return_inverse=True, return_counts=True)
        twice = times[back] > 1
        run, inner, starts = run[twice], inner[twice], starts[twice]
    if len(starts):
        before = np.where(inner > 0, data[np.maximum(starts - 1, 0)].astype(np.int16), np.int16(-1))
        place = a["starts"][run] + inner.astype(np.int32)
        for size, members in maximal_repeats(data, starts, at[run] + sizes[run], before, length):
            docs, begin = a["docs"][run[members]], place[members]
            first = np.lexsort((begin, docs))[0]
            rest = members[(docs != docs[first]) | (begin != begin[first])]
            found.append((a["docs"][run[rest]], a["texts"][run[rest]], place[rest], place[rest] + np.int32(size)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def drop_repeats(documents: DataFrame, length: int = LENGTH, width_bits: int = WIDTH_BITS, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or the same one and a smaller start. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` and ``kept``, the remaining UTF-8 bytes. Strings never cross documents and are
    judged on the input. Null and empty texts have no bytes; repeated rows lose the same bytes.
    """
    rows = keyed(documents)
    found = spans.with_spans(rows, repeated_spans(rows, length, width_bits, shard_bytes))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, counts, kept = [], [], [], []
            for text, runs in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
                parts, done = [], 0
                for run in runs or []:
                    parts.append(text[done : run["start"]])
                    done = run["end"]
                kept.append(b"".join([*parts, text[done:]]))
                sizes.append(len(text))
                removed.append(len(text) - len(kept[-1]))
                counts.append(len(runs or []))
            columns = [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, counts)), pa.array(kept, pa.binary())]
            yield pa.record_batch(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return found.select(found["doc_id"].cast("long").alias("doc_id"), "text", "spans").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
