"""Token ids of whole texts with a pretrained word-level BPE tokenizer.

The vocabularies this serves drop white space and never join two words, so a text's ids are its
words' ids in order. Words repeat, so each Python worker keeps a bounded table from a word's hash
to its ids and sends only new words to the tokenizers library. Before a word is looked up, ASCII
letters are lower-cased and common punctuation after an ASCII letter starts a word of its own;
the tokenizer does both itself, and fewer distinct words remain. A text that holds ``<|``, as the
names of special tokens do, goes to the library whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np

from commitlake.llm.words import ranges, span_hashes, word_bounds

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_CUT = np.zeros(256, bool)
_CUT[list(b".,!?;:%#$&*)")] = True
MAX_WORDS = 2_000_000
_PLAIN = re.compile("[a-zß-öø-ÿ]+")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition; by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


class WordTokenizer:
    def __init__(self, definition: str, max_words: int = MAX_WORDS):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_letters = {c: to_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.max_words = max_words
        self.slots = 1 << (2 * max_words - 1).bit_length()
        self.clear()

    def clear(self) -> None:
        self.known = 0
        self.keys = np.zeros(self.slots, np.uint64)
        self.starts = np.zeros(self.slots, np.int32)
        self.lengths = np.zeros(self.slots, np.int32)
        self.pool, self.used = np.zeros(1 << 16, np.uint32), 0

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The table slot of each hash, -1 where it isn't known (linear probing)."""
        slot = (hashes & np.uint64(self.slots - 1)).astype(np.int64)
        found, open_ = np.full(len(hashes), -1, np.int64), np.arange(len(hashes))
        while len(open_):
            at = slot[open_]
            keys = self.keys[at]
            hit = keys == hashes[open_]
            found[open_[hit]] = at[hit]
            open_ = open_[~hit & (keys != 0)]
            slot[open_] = (slot[open_] + 1) & (self.slots - 1)
        return found

    def _ids(self, words: list[str]) -> list[list[int]]:
        """Each word's ids. Lower-case Latin letters form one piece that needs no normalisation,
        so such words go straight to the tokenizer's model."""
        model, plain = self.tokenizer.model, _PLAIN.fullmatch
        ids = [[t.id for t in model.tokenize(w.translate(self.byte_letters))] if plain(w) else None for w in words]
        others = [k for k, x in enumerate(ids) if x is None]
        for k, e in zip(others, self.tokenizer.encode_batch_fast([words[k] for k in others], add_special_tokens=False), strict=True):
            ids[k] = e.ids
        return ids

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = self._ids(words)
        lengths = np.fromiter(map(len, ids), np.int32, len(ids))
        flat = np.fromiter((i for x in ids for i in x), np.uint32, int(lengths.sum()))
        while self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used : self.used + len(flat)] = flat
        starts = self.used + np.cumsum(lengths) - lengths
        self.used += len(flat)
        self.known += len(ids)
        slot, open_ = (hashes & np.uint64(self.slots - 1)).astype(np.int64), np.arange(len(hashes))
        while len(open_):
            at = slot[open_]
            free = self.keys[at] == 0
            self.keys[at[free]] = hashes[open_[free]]
            won = free & (self.keys[at] == hashes[open_])
            self.starts[at[won]], self.lengths[at[won]] = starts[open_[won]], lengths[open_[won]]
            open_ = open_[~won]
            slot[open_] = (slot[open_] + 1) & (self.slots - 1)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, and the offsets that cut them by text."""
        lower = LOWER[data]
        starts, ends, _ = word_bounds(lower, offsets)
        if len(lower):
            cut = np.flatnonzero(_LETTER[lower[:-1]] & _CUT[lower[1:]]) + 1
            cut = cut[~np.isin(cut, offsets)]
            starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
        hashes = span_hashes(lower, starts, ends)
        hashes[hashes == 0] = 1
        found = self._find(hashes)
        if (found < 0).any():
            new, first = np.unique(hashes[found < 0], return_index=True)
            if self.known + len(new) > self.max_words:
                self.clear()
                new, first = np.unique(hashes, return_index=True)
                at = first
            else:
                at = np.flatnonzero(found < 0)[first]
            if len(new) > self.max_words:
                return self._whole(data, offsets, range(len(offsets) - 1), None, None)
            raw = lower.tobytes()
            self._learn(new, [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
            found = self._find(hashes)
        lengths = self.lengths[found].astype(np.int64)
        ids = self.pool[ranges(self.starts[found].astype(np.int64), lengths)]
        bounds = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, offsets)]
        special = np.flatnonzero((data[:-1] == 60) & (data[1:] == 124)) if len(data) else []
        if len(special):
            return self._whole(data, offsets, set((np.searchsorted(offsets, special, "right") - 1).tolist()), ids, bounds)
        return ids, bounds

    def _whole(self, data, offsets, texts, ids, bounds) -> tuple[np.ndarray, np.ndarray]:
        """The same with the given texts encoded by the library in one piece."""
        parts = []
        for k in range(len(offsets) - 1):
            if k in texts:
                text = data[offsets[k] : offsets[k + 1]].tobytes().decode("utf-8", "replace")
                parts.append(np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32))
            else:
                parts.append(ids[bounds[k] : bounds[k + 1]])
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, with the words it has learned in earlier tasks."""
    return WordTokenizer(definition)


def append_id(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text's."""
    return np.insert(ids, bounds[1:], end_id).astype(np.uint32, copy=False), bounds + np.arange(len(bounds))
