"""Fill-in-middle examples: a text's middle moved to its end, cut between whole lines.

The lines of a text form an indexable skip list. Every lane's links carry two widths, the lines and the
code points they pass over; an express lane has one link for every ``FAN`` links below it. Descending
from the top by accumulated widths leads to the line of a given rank and, in the same steps, to the code
point it ends at, so a text is neither split into strings nor scanned once per cut.

Python workers only see the texts and return the cuts; the output is put together in the JVM.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.llm.words import slices

FAN = 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class SkipList:
    """Units of a text in order, given the code points each one has."""

    def __init__(self, chars: np.ndarray):
        self.lanes = [(np.ones(len(chars), np.int64), chars.astype(np.int64))]
        while len(self.lanes[-1][0]) > FAN:
            units, chars = self.lanes[-1]
            heads = np.arange(0, len(units), FAN)
            self.lanes.append((np.add.reduceat(units, heads), np.add.reduceat(chars, heads)))

    def seek(self, rank: int) -> int:
        """The code points of the first ``rank`` units."""
        link = passed = position = 0
        for units, chars in reversed(self.lanes):
            link *= FAN
            while link < len(units) and passed + units[link] <= rank:
                passed += int(units[link])
                position += int(chars[link])
                link += 1
        return position


def line_widths(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of every line of a slice of texts, and for each text the index of its first line
    (plus the end). A line ends behind its line feed or with its text."""
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    ends = np.union1d(np.flatnonzero(data == 10) + 1, offsets[1:][np.diff(offsets) > 0])
    return np.diff(chars[ends], prepend=0), np.searchsorted(ends, offsets, "right")


_CUTS = pa.struct([("n", pa.int64()), ("prefix", pa.int64()), ("middle", pa.int64())])


def cut_points(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Each text's number of lines, and the code points of its prefix and middle when it is cut at the
    ranks that two draws name."""
    rows, draws = [], list(zip(first.to_pylist(), second.to_pylist(), strict=True))
    for begin, end, data, offsets in slices(text):
        widths, lines = line_widths(data, offsets)
        for k in range(end - begin):
            units = SkipList(widths[lines[k] : lines[k + 1]])
            n = int(lines[k + 1] - lines[k])
            low, high = sorted(draw % (n + 1) for draw in draws[begin + k])
            prefix = units.seek(low)
            rows.append({"n": n, "prefix": prefix, "middle": units.seek(high) - prefix})
    return pa.array(rows, _CUTS)


def fill_in_middle(documents: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50) -> DataFrame:
    """Each text cut into prefix, middle and suffix at two drawn line ends, with the middle moved to the end.

    Adds ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to ``doc_id``. Of all texts
    ``share`` percent are cut; ``suffix_first`` percent of these have form ``spm`` and begin with the suffix,
    the others ``psm`` and begin with the prefix. The rest is ``plain`` and left as it is, as are empty texts
    and those that hold one of the markers. The draws depend on seed and ``doc_id`` alone, so reruns agree
    and repeated rows get the same cuts; a null id draws as an empty one. A null text is empty. Texts of any
    length are cut; other columns are dropped.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    text = F.col("text")
    cuts = F.arrow_udf(cut_points, "n long, prefix long, middle long")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *[d.alias(f"h{k + 1}") for k, d in enumerate(draw)])
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((text == "") | marked | (F.col("h3") % 100 >= share), "plain").when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")
    cut = texts.select("doc_id", "text", form.alias("form"), cuts("text", "h1", "h2").alias("cut"))
    moved = F.col("form") != "plain"
    before, inside = F.col("cut.prefix"), F.col("cut.middle")
    prefix = F.substring(text, F.lit(1), before)
    middle = F.substring(text, before + 1, inside)
    suffix = F.substring(text, before + inside + 1, F.length(text))
    return cut.select(
        "doc_id",
        F.col("cut.n").alias("n"),
        "form",
        F.when(moved, before).alias("prefix_chars"),
        F.when(moved, inside).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(text)
        .alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from. Markers stand nowhere else in it."""

    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        rest = F.substring_index(output, second, -1)
        return (
            F.substring(F.substring_index(output, second, 1), F.lit(len(first) + 1), F.length(output)),
            F.substring_index(rest, MIDDLE, 1),
            F.substring_index(rest, MIDDLE, -1),
        )

    prefix, suffix, middle = parts(PREFIX, SUFFIX)
    late_suffix, late_prefix, late_middle = parts(SUFFIX, PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(form == "spm", F.concat(late_prefix, late_middle, late_suffix)).otherwise(output)
