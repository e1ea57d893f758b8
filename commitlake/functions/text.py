"""Text cleaning and measuring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from commitlake.functions.patterns import PLAIN_TEXT, WHITESPACE


def clean_text(c: Column) -> Column:
    """NULL becomes ''; leading and trailing white space (the full Unicode set) is removed."""
    return F.btrim(F.coalesce(c, F.lit("")), F.lit(WHITESPACE))


def strip_whitespace(c: Column) -> Column:
    """Leading and trailing white space removed; NULL stays NULL."""
    return F.btrim(c, F.lit(WHITESPACE))


def word_count(c: Column) -> Column:
    """Number of maximal runs of non-white-space characters; 0 for ''.

    White space becomes plain spaces first. Texts of printable ASCII, tabs and line ends, as most are, need
    only three replacements for that; others are translated character by character.
    """
    plain = reduce(lambda text, space: F.replace(text, F.lit(space), F.lit(" ")), "\t\n\r", c)
    spaced = F.when(c.rlike(PLAIN_TEXT), plain).otherwise(F.translate(c, WHITESPACE, " " * len(WHITESPACE)))
    return F.array_size(F.array_remove(F.split(spaced, " "), ""))


def contains_merge(c: Column) -> Column:
    """The lower-cased text contains 'merge' (so 'Emergency' counts); NULL stays NULL."""
    return F.lower(c).contains("merge")


def author_key(email: Column) -> Column:
    """The identity of an author: the email, stripped of white space and lower-cased."""
    return F.lower(strip_whitespace(email))


def flag(condition: Column) -> Column:
    """A 0/1 integer flag; an unknown (NULL) condition counts as 0."""
    return F.coalesce(condition, F.lit(False)).cast("int")


def single_json(text: Column) -> Column:
    """The text as a VARIANT if it is exactly one JSON value, else NULL.

    The parser stops after the first value, so the text is read as the only element of an array.
    Repeated keys are accepted (the last one counts) under the session setting that ``configure`` makes.
    Values beyond the VARIANT size limit (128 MB) are NULL.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    second = F.try_variant_get(wrapped, "$[1]", "variant")
    return F.when(second.isNull(), F.try_variant_get(wrapped, "$[0]", "variant"))
