"""Line-first cleaning with built-in functions: judge each line, then the document by what is left.

A line fails if it is

- navigation: items between separators such as ``|``, or nothing but links such as "Sign in",
- boilerplate: a short line with a licence, rights or cookie notice, in English, German, French or Spanish,
- shouting: three words or more without a lower-case letter that don't end as a sentence does, or have
  doubled marks,
- marked up: more symbols than words,
- a list entry: one of three or more neighbouring lines without any sentence punctuation, such as menu
  entries, link titles or keywords. One or two such lines are headings and stay. Only alphabets with
  lower case are judged, as others have marks of their own or none.

Failing lines are removed, and a document that loses too much of its text with them is rejected. Each
step is an expression over one row: no shuffle, no Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 40
SYMBOLS = "[#*$%&|<>]"
SPACE = r"[\x20\x09-\x0D]+"
SHORT_LINE = 200
# What a notice about rights, licences or cookies says, wherever it stands in a short line.
NOTICES = (
    "all rights reserved", "alle rechte vorbehalten", "tous droits réservés", "todos los derechos reservados",
    r"(?:licensed|released) under the [^.]{1,60}licen[cs]e", "lizenziert unter", "sous licence", "bajo la licencia",
    r"(?:uses?|accept(?: all)?) cookies", r"verwende[nt] cookies", r"utilis(?:e|ons) des cookies", r"utiliza(?:mos)? cookies",
)
# Links that make up a whole line, alone or side by side.
LINKS = (
    "sign in", "sign up", "log in", "subscribe", "click here", "read more", "share this", "back to top", "privacy policy", "cookie policy",
    "terms of use", "terms of service", "please enable javascript", r"powered by \S+",
    "anmelden", "registrieren", "abonnieren", "weiterlesen", "nach oben", "datenschutz", "impressum", "nutzungsbedingungen",
    "se connecter", "s'inscrire", "s'abonner", "lire la suite", "haut de page", "mentions légales", "politique de confidentialité",
    "iniciar sesión", "registrarse", "suscribirse", "leer más", "volver arriba", "aviso legal", "política de privacidad",
)
_NOTICE = rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(NOTICES)})(?![\p{{L}}\p{{N}}])"
_ONLY_LINKS = rf"(?iu)^[^\p{{L}}\p{{N}}]*+(?:(?:{'|'.join(LINKS)})(?![\p{{L}}\p{{N}}])[^\p{{L}}\p{{N}}]*+)++$"
SENTENCE_MARKS = r"[.,;:!?\u2026\u037E\u0589]"
SEPARATORS = (" | ", " » ", " › ", " :: ")


def words(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def _any(tests: list[Column]) -> Column:
    return reduce(Column.__or__, tests)


def line_fails(line: Column) -> Column:
    """Whether a line is to be removed; lines without words stay. Cheap tests come first."""
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return (
        _any([line.contains(s) for s in SEPARATORS])
        | ((F.length(line) < SHORT_LINE) & (line.rlike(_ONLY_LINKS) | line.rlike(_NOTICE)))
        | (line.rlike(SYMBOLS) & (F.regexp_count(line, F.lit(SYMBOLS)) > spaces + 1))
        | (~line.rlike(r"\p{Ll}|\p{Lo}") & (spaces >= 2) & line.rlike(r"\p{Lu}") & line.rlike(r"[!?]{2}|[^.!?\u2026\"')\u201D\u00BB\s]\s*$"))
    )


def in_list(bare: Column, k: Column) -> Column:
    """Whether line ``k`` is one of three neighbours or more that are ``bare`` of punctuation."""
    before, after = F.get(bare, k - 1), F.get(bare, k + 1)
    return F.coalesce(F.get(bare, k) & ((before & after) | (before & F.get(bare, k - 2)) | (after & F.get(bare, k + 2))), F.lit(False))


def clean_lines(documents: DataFrame, max_lost: int = MAX_LOST_PERCENT) -> DataFrame:
    """Every row's ``doc_id`` with its counts, ``cleaned`` text and verdict.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier one) and ``n_repeat_words`` (words in three-word windows found twice or more).
    ``base_failed``: under 50 words, or over half of them repeated. ``kept``: neither that nor more than
    ``max_lost`` percent of the lines' characters in removed lines. Null and empty texts have no words and
    fail; repeated rows are judged again. Texts of any length are counted in full.
    """
    # Arrays that later steps index must be columns of their own, else they're built anew for each element.
    split = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        "text",
        words(F.col("text")).alias("tokens"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    split = split.withColumn("bare", F.transform("lines", lambda x: ~x.rlike(SENTENCE_MARKS) & x.rlike(r"\p{Ll}")))
    hashes = F.transform(F.sequence(F.lit(0), F.size("tokens") - 3), lambda i: F.xxhash64(F.get("tokens", i), F.get("tokens", i + 1), F.get("tokens", i + 2)))
    counted = split.select(
        "doc_id",
        "tokens",
        F.size("tokens").alias("n_words"),
        F.aggregate("tokens", F.lit(0).cast("long"), lambda a, w: a + F.length(w)).alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _characters(F.col("lines")).alias("line_chars"),
        F.filter("lines", lambda x, k: ~in_list(F.col("bare"), k) & ~line_fails(x)).alias("good"),
        F.when(F.size("tokens") > 3, hashes).alias("hashes"),
    )

    # Texts without a repeated window, the most, are done. In others windows are sorted by hash, so that
    # equal ones stand side by side.
    placed = F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    counted = counted.withColumn("windows", F.when(F.size("hashes") > F.size(F.array_distinct("hashes")), F.sort_array(placed)))

    def same(w: Column, other: Column) -> Column:
        """Equal in hash, and then in words."""
        words_equal = reduce(Column.__and__, [F.get("tokens", w["at"] + k) == F.get("tokens", other["at"] + k) for k in range(3)])
        return F.coalesce((w["hash"] == other["hash"]) & words_equal, F.lit(False))

    twice = F.filter("windows", lambda w, k: same(w, F.get("windows", k + 1)) | same(w, F.get("windows", k - 1)))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda w: w["at"])),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )
    n_words, repeated = F.col("n_words").cast("long"), F.col("n_repeat_words")
    return (
        counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .withColumn("base_failed", (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words))
        .select(
            "doc_id",
            n_words.alias("n_words"),
            "word_chars",
            F.col("n_symbols").cast("long").alias("n_symbols"),
            F.col("n_dup_lines").cast("long").alias("n_dup_lines"),
            "n_repeat_words",
            F.array_join("good", "\n").alias("cleaned"),
            "base_failed",
            (~F.col("base_failed") & (100 * _characters(F.col("good")) >= (100 - max_lost) * F.col("line_chars"))).alias("kept"),
        )
    )


def _characters(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0).cast("long"), lambda a, x: a + F.length(x))
