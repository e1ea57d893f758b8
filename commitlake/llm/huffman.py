"""Canonical length-limited Huffman codes over token ids, with table-driven decoding.

Code lengths come from package-merge, so no code is longer than 16 bits and one table of 65,536
entries decodes any of them in a single look-up. Ids are coded in segments of 128; the bit length
of every segment is kept, so a reader can start at any of them and decodes thousands side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_BITS = 16
SEGMENT = 128


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """The optimal code length of each symbol under ``max_bits``; 0 for those that never occur."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols don't fit into codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    levels, row = [], weights
    is_leaf = np.ones(len(order), bool)
    levels.append(is_leaf)
    for _ in range(max_bits - 1):
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([weights, pairs])
        by_weight = np.argsort(merged, kind="stable")
        row = merged[by_weight]
        levels.append(by_weight < len(weights))
    take, depth = 2 * (len(order) - 1), np.zeros(len(order), np.uint8)
    for is_leaf in reversed(levels):
        leaves = int(is_leaf[:take].sum())
        depth[:leaves] += 1
        take = 2 * (take - leaves)
    lengths[order] = depth
    return lengths


@dataclass
class Code:
    """A canonical code: the lengths alone define it."""

    lengths: np.ndarray

    def __post_init__(self) -> None:
        used = np.flatnonzero(self.lengths)
        order = used[np.lexsort((used, self.lengths[used]))]
        spans = np.int64(1) << (MAX_BITS - self.lengths[order].astype(np.int64))
        firsts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(self.lengths), np.uint32)
        self.codes[order] = firsts >> (MAX_BITS - self.lengths[order].astype(np.int64))
        self.symbol = np.zeros(1 << MAX_BITS, np.uint32)
        self.symbol[: int(spans.sum())] = np.repeat(order, spans)
        self.width = np.ones(1 << MAX_BITS, np.uint8)
        self.width[: int(spans.sum())] = np.repeat(self.lengths[order], spans)


def encode(code: Code, ids: np.ndarray, bounds: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Code many texts' ids, each text from a byte boundary.

    Returns the coded bytes, each text's first byte (plus the end), the bit length of every
    segment and each text's first segment (plus the end).
    """
    counts = np.diff(bounds)
    widths = code.lengths[ids].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(widths)])
    size = (ends[bounds[1:]] - ends[bounds[:-1]] + 7) // 8
    bytes_at = np.concatenate([[0], np.cumsum(size)])
    at = ends[:-1] + np.repeat(bytes_at[:-1] * 8 - ends[bounds[:-1]], counts)
    word, room = at >> 5, 64 - (at & 31) - widths
    value = code.codes[ids].astype(np.uint64) << room.astype(np.uint64)
    out = np.zeros(bytes_at[-1] // 4 + 3, np.uint64)
    if len(ids):
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] += np.add.reduceat(value >> np.uint64(32), first)
        out[word[first] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), first)
    segments = (counts + SEGMENT - 1) // SEGMENT
    segment_at = np.concatenate([[0], np.cumsum(segments)])
    inner = np.arange(segment_at[-1]) - np.repeat(segment_at[:-1], segments)
    begin = np.repeat(bounds[:-1], segments) + inner * SEGMENT
    stop = np.minimum(begin + SEGMENT, np.repeat(bounds[1:], segments))
    return out.astype(">u4").tobytes()[: bytes_at[-1]], bytes_at, (ends[stop] - ends[begin]).astype(np.uint16), segment_at


def decode(code: Code, payload: np.ndarray, counts: np.ndarray, segment_bits: np.ndarray) -> np.ndarray:
    """The ids of consecutive coded texts with ``counts`` ids each, all segments side by side."""
    segments = (counts + SEGMENT - 1) // SEGMENT
    segment_at = np.concatenate([[0], np.cumsum(segments)])
    lengths = np.full(segment_at[-1], SEGMENT, np.int64)
    some = counts > 0
    lengths[segment_at[1:][some] - 1] = counts[some] - (segments[some] - 1) * SEGMENT
    bit_ends = np.concatenate([[0], np.cumsum(segment_bits.astype(np.int64))])
    text_bits = bit_ends[segment_at[1:]] - bit_ends[segment_at[:-1]]
    text_at = np.cumsum((text_bits + 7) // 8 * 8) - (text_bits + 7) // 8 * 8
    position = bit_ends[:-1] + np.repeat(text_at - bit_ends[segment_at[:-1]], segments)
    padded = np.concatenate([payload, np.zeros(3, np.uint8)]).astype(np.uint32)
    three = padded[:-2] << np.uint32(16) | padded[1:-1] << np.uint32(8) | padded[2:]
    out_at = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    position, out_at, lengths = position[order], out_at[order], lengths[order]
    out = np.empty(int(counts.sum()), np.uint32)
    left = np.searchsorted(-lengths, -np.arange(SEGMENT), "left")
    for step in range(SEGMENT):
        live = left[step]
        if not live:
            break
        at = position[:live]
        key = (three[at >> 3] >> (8 - (at & 7)).astype(np.uint32)) & np.uint32(0xFFFF)
        out[out_at[:live] + step] = code.symbol[key]
        position[:live] += code.width[key]
    return out
