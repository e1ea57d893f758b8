"""Removal of people's personal data from landed commit documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.functions.text import author_key


def erase_contributors(docs: DataFrame, domain: str) -> DataFrame:
    """The same documents without the names, addresses and sign-off lines of one email domain's people.

    An author or committer with an address of exactly that domain keeps only the date. Message lines
    that hold '@' and the domain, in any case, go; the others stay in order. All else is unchanged,
    and a second run changes nothing.
    """
    address = "@" + domain.lower()

    def person(field: str) -> Column:
        who = F.col(f"commit.{field}")
        blank = F.struct(F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("email"), who["date"].alias("date"))
        return F.when(author_key(who["email"]).endswith(address), blank).otherwise(who)

    message = F.col("commit.message")
    lines = F.filter(F.split(message, "\n"), lambda line: ~F.lower(line).contains(address))
    commit = F.col("commit").withField("author", person("author")).withField("committer", person("committer"))
    return docs.withColumn("commit", commit.withField("message", F.array_join(lines, "\n")))


def changed_documents(docs: DataFrame, domain: str) -> DataFrame:
    """The documents, as they are, that erasing the domain's people would change."""
    after = erase_contributors(docs.withColumn("_before", F.col("commit")), domain)
    changed = after.where(~F.col("commit").eqNullSafe(F.col("_before")))
    return changed.withColumn("commit", F.col("_before")).select(*docs.columns)
