"""Benchmark decontamination that also catches questions asked again with other values.

Texts become templates: a number, a name or a unit turns into a placeholder of its type, other words
are lower-cased without punctuation. Windows of templates are joined by hash, and the windows one
document shares with one item at the same displacement are judged together. Enough words must be
covered, and either they are the item's own but for a few, or every value of the item corresponds to a
single value of the document.

Texts are compared in two forms: word by word, and with neighbouring names as one, so that "Mary Ann"
can stand for "Tom". Names of titles and headings, which the second form shortens, are found by the first.

Placeholders alone say little: a window with few literal words, and an item shorter than a window, must
be there word for word.

- number: a word that begins with a digit
- name: a word that begins with a capital, wherever it stands, so that a template doesn't depend on
  what precedes it
- unit: one of ``UNITS`` right after a number
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.llm.tables import keyed
from commitlake.llm.tokens import LOWER
from commitlake.llm.words import slices, span_hashes, window_hashes, word_bounds

WINDOW = 8
MIN_WORDS = 13
MIN_LITERALS = 3
# Items of one or two words, such as a bare answer, don't make a document a copy of a benchmark.
MIN_ITEM_WORDS = 3
# A copy in which at most so many words differ is verbatim, whatever was changed.
MAX_CHANGED_PERCENT = 10
FILTER_BITS = 27

# Measures that may follow a number in a question.
UNITS = (
    "mm cm m km in ft yd mi inches feet yards miles meters metres kilometers kilometres "
    "mg g kg t oz lb lbs grams kilograms tons tonnes ounces pounds "
    "ml l liter liters litre litres gallons s sec min h hr seconds minutes hours days weeks months years "
    "usd eur gbp dollars cents euros percent degrees kmh mph kwh w kw v hz bytes kb mb gb"
).split()

_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (11, 13, 17))
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
    return span_hashes(data, starts, ends)


def templates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every word that isn't mere punctuation: its text's row, its value's hash, its template hash,
    which is small for placeholders, and whether punctuation follows."""
    starts, ends, word_at = word_bounds(data, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(word_at))
    whole = ends.copy()
    for edge, step in ((starts, 1), (ends, -1)):
        open_ = np.arange(len(starts))
        while len(open_ := open_[(starts[open_] < ends[open_])]) and len(open_ := open_[_PUNCTUATION[data[edge[open_] - (step < 0)]]]):
            edge[open_] += step
    solid = np.flatnonzero(starts < ends)
    closed = (ends < whole)[solid] | (np.diff(solid, append=len(whole)) > 1)
    starts, ends, row = starts[solid], ends[solid], row[solid]
    lower = LOWER[data]
    value = span_hashes(lower, starts, ends)
    value[value < 32] += np.uint64(32)
    first = data[starts]
    second = data[np.minimum(starts + 1, len(data) - 1)] if len(data) else first
    number = (first >= 48) & (first <= 57)
    name = (first >= 65) & (first <= 90) | (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    unit = np.zeros(len(first), bool)
    unit[1:] = number[:-1] & (row[1:] == row[:-1])
    unit &= np.isin(value, _unit_hashes())
    return row, value, np.select([number, name, unit], [_NUMBER, _NAME, _UNIT], value), closed


def join_names(row: np.ndarray, value: np.ndarray, template: np.ndarray, closed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same with neighbouring names, unless punctuation parts them, as one word. Its value depends on
    all of them; the last three bits of a placeholder's value are the number of names."""
    name = template == _NAME
    first = np.ones(len(row), bool)
    first[1:] = ~name[1:] | ~name[:-1] | closed[:-1] | (row[1:] != row[:-1])
    first = np.flatnonzero(first)
    if not len(first):
        return row, value, template
    count = np.diff(np.append(first, len(row)))
    inner = np.arange(len(row)) - np.repeat(first, count)
    value, template = np.add.reduceat(value * (2 * inner + 1).astype(np.uint64), first), template[first]
    names = np.where(template == _NAME, np.minimum(count, 7), 0).astype(np.uint64)
    return row[first], np.where(template < 32, value & ~np.uint64(7) | names, value), template


def template_windows(column: pa.Array, size: int, short: Iterable[int], whole: bool = False) -> Iterator[tuple[bool, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Whether names are joined and the number of words, then hash, row and first word of every such window,
    with all values and templates.

    Windows have ``size`` words. Those with few literal words are hashed by their values, and so are the
    windows of the ``short`` sizes, which have to be a text of their own if ``whole``.
    """
    for first, _, data, offsets in slices(column):
        words = templates(data, offsets)
        for joined, (row, value, template) in ((False, words[:3]), (True, join_names(*words))):
            literals = np.concatenate([[0], np.cumsum(template >= 32)])
            for n in (size,) if joined else (size, *short):
                hashes = window_hashes(value, n) * np.uint64(2 * n + 1)
                if not len(hashes):
                    continue
                usable = row[: len(hashes)] == row[n - 1 :]
                if n == size:
                    hashes = np.where(literals[n:] - literals[:-n] >= min(MIN_LITERALS, n), window_hashes(template, n), hashes)
                elif whole:
                    usable &= np.bincount(row)[row[: len(hashes)]] == n
                usable = np.flatnonzero(usable)
                yield joined, n, hashes[usable], first + row[usable], usable, value, template


def _windows(texts: DataFrame, keys: list[str], size: int, short: Iterable[int], wanted=None) -> DataFrame:
    """``keys``, ``joined``, ``window`` (hash), ``at`` (word number), ``word_values`` and ``slots`` of each window."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for joined, n, hashes, row, start, value, template in template_windows(batch.column(len(keys)), size, short, wanted is None):
                if wanted is not None:
                    cell = hashes >> np.uint64(64 - FILTER_BITS)
                    hit = np.flatnonzero((wanted.value[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & np.uint8(1))
                    hashes, row, start = hashes[hit], row[hit], start[hit]
                if not len(hashes):
                    continue
                inside = start[:, None] + np.arange(n)
                cuts = pa.array(np.arange(0, n * len(start) + 1, n), pa.int32())
                columns = {k: batch.column(i).take(pa.array(row)) for i, k in enumerate(keys)}
                columns["joined"] = pa.array(np.full(len(start), joined))
                columns["window"] = pa.array(hashes.view(np.int64))
                columns["at"] = pa.array(start, pa.int64())
                columns["word_values"] = pa.ListArray.from_arrays(cuts, pa.array(value[inside].ravel().view(np.int64)))
                columns["slots"] = pa.ListArray.from_arrays(cuts, pa.array(template[inside].ravel() < 32))
                yield pa.record_batch(columns)

    fields = ", ".join(f"{k} long" for k in keys)
    return texts.select(*keys, "text").mapInArrow(find, f"{fields}, joined boolean, window long, at long, word_values array<long>, slots array<boolean>")


def _longest_row(numbers: Column) -> Column:
    """How many of the different numbers follow one another without a gap, at most."""

    def step(a: Column, n: Column) -> Column:
        row = F.when(n == a["last"] + 1, a["row"] + 1).otherwise(1)
        return F.struct(n.alias("last"), row.alias("row"), F.greatest(a["most"], row).alias("most"))

    start = F.struct(F.lit(-2).cast("long").alias("last"), F.lit(0).alias("row"), F.lit(0).alias("most"))
    return F.aggregate(F.sort_array(numbers), start, step, lambda a: a["most"])


def contaminated(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document and benchmark item it holds, verbatim or with other values.

    ``doc_key`` and ``text_key`` name the document (see ``keyed``); ``item_id``, ``n_words`` (words of the
    item found; a name of several words may count once) and ``n_changed`` (values that differ) follow. ``min_words`` words must be covered, or
    as many as the item has. Values must correspond unless so many words in a row are equal, or that many
    are and at most ``MAX_CHANGED_PERCENT`` of all differ. Items of fewer than ``size`` words must be there word for
    word. Null and empty texts match nothing.

    Only documents' windows that hit a fixed 16 MB bit map of the items' windows enter the join.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.xxhash64("text").alias("item_key"), "text").where("text is not null").distinct()
    windows = _windows(items, ["item_id", "item_key"], size, range(1, size))
    bits = np.zeros(1 << FILTER_BITS >> 3, np.uint8)
    for (cell,) in windows.select(F.shiftrightunsigned("window", 64 - FILTER_BITS)).distinct().toLocalIterator():
        bits[cell >> 3] |= 1 << (cell & 7)
    wanted = documents.sparkSession.sparkContext.broadcast(bits)
    short = [n for (n,) in windows.select(F.size("word_values")).distinct().collect() if n < size]

    lengths = windows.groupBy("item_id", "item_key", "joined").agg((F.max(F.col("at") + F.size("word_values")) - F.min("at")).alias("item_words"))
    theirs = windows.select("item_id", "item_key", "joined", "window", F.col("at").alias("item_at"), F.col("word_values").alias("item_values"))
    shared = _windows(documents, ["doc_key", "text_key"], size, short, wanted).join(theirs, ["window", "joined"])
    place = ["doc_key", "text_key", "item_id", "item_key", "joined", (F.col("at") - F.col("item_at")).alias("shift")]
    words = shared.select(*place, "item_at", F.posexplode(F.arrays_zip("word_values", "item_values", "slots")).alias("k", "w"))
    words = words.groupBy("doc_key", "text_key", "item_id", "item_key", "joined", "shift", (F.col("item_at") + F.col("k")).alias("word")).agg(F.first("w").alias("w"))
    slot = F.when(F.col("w.slots"), F.col("w.item_values"))
    runs = words.groupBy("doc_key", "text_key", "item_id", "item_key", "joined", "shift").agg(
        F.count("*").alias("n_words"),
        F.size(F.collect_set(slot)).alias("n_values"),
        F.size(F.collect_set(F.when(F.col("w.slots"), F.struct("w.item_values", "w.word_values")))).alias("n_pairs"),
        F.count_if(F.col("w.item_values") != F.col("w.word_values")).alias("n_changed"),
        F.count_if(F.col("w.slots") & (F.col("w.item_values").bitwiseXOR(F.col("w.word_values")).bitwiseAND(F.lit(7)) != 0)).alias("n_longer"),
        _longest_row(F.collect_list(F.when(F.col("w.item_values") == F.col("w.word_values"), F.col("word")))).alias("n_in_a_row"),
    )
    verbatim = f"n_in_a_row >= {min_words} or (n_words - n_changed >= {min_words} and 100 * n_changed <= {MAX_CHANGED_PERCENT} * n_words)"
    # Where all names are as long as the item's, the comparison word by word is the stricter one and decides.
    runs = runs.where("not joined or n_longer > 0")
    found = runs.join(lengths, ["item_id", "item_key", "joined"]).where(f"n_words >= least({min_words}, item_words) and (n_values = n_pairs or {verbatim})")
    best = F.max(F.struct("n_words", (-F.col("n_changed")).alias("same")))
    return found.groupBy("doc_key", "text_key", "item_id").agg(best.alias("b")).select("doc_key", "text_key", "item_id", F.col("b.n_words").alias("n_words"), (-F.col("b.same")).alias("n_changed"))


def find_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_words`` and ``n_changed`` of every document that holds a benchmark item.

    A null ``doc_id`` or ``item_id`` stays null. Repeated rows are reported once.
    """
    found = contaminated(keyed(documents), benchmark)
    return found.select(F.expr("nullif(doc_key, -9223372036854775808)").alias("doc_id"), "item_id", "n_words", "n_changed")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, without those that hold a benchmark item of ``MIN_ITEM_WORDS`` words or more.

    Columns named ``_doc_key`` or ``_text_key`` aren't allowed.
    """
    bad = contaminated(keyed(documents), benchmark).where(F.col("n_words") >= MIN_ITEM_WORDS).select(F.col("doc_key").alias("_doc_key"), F.col("text_key").alias("_text_key")).distinct()
    rows = documents.withColumns({"_doc_key": F.expr("coalesce(cast(doc_id as long), -9223372036854775808)"), "_text_key": F.xxhash64(F.coalesce("text", F.lit("")))})
    return rows.join(bad.hint("shuffle_hash"), ["_doc_key", "_text_key"], "left_anti").drop("_doc_key", "_text_key")
