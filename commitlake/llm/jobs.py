"""Jobs over the corpus tables: each takes ``(spark, data_dir)`` and returns one row per result.

They run an operator with its production settings over a whole table and reduce texts and ids to
counts and checksums, which is what a run is compared and monitored by. The operators themselves
return the texts, spans and files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlake import session
from commitlake.llm import archive, byte_tokens, infill, lines, packing, pages, quality, repeats, secrets, simhash, templates, whitening, windows
from commitlake.llm.tables import corpus_table
from commitlake.llm.tokens import tokenizer_json


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to a Huffman-coded archive and read it back."""
    path = session.fresh_location(spark, "token-archive")
    archive.write_archive(corpus_table(spark, data_dir, "documents"), f"{path}/ids", tokenizer_json())
    return archive.read_archive(spark, f"{path}/ids").select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document by kind, with their places."""
    found = secrets.find_secrets(corpus_table(spark, data_dir, "documents"))

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS]
    return found.select("doc_id", *counts[:3], F.sha2(listed(of_kind("assign", "access", "hex")).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), *counts[3:])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other values."""
    return templates.find_contaminated(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(corpus_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur earlier in the corpus."""
    left = repeats.drop_repeats(corpus_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it survives line-first cleaning."""
    judged = lines.clean_lines(corpus_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without word windows that smaller ids already have."""
    left = windows.drop_repeated_windows(corpus_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score by a model fitted on the labels that aren't held out."""
    documents = corpus_table(spark, data_dir, "documents")
    scored = quality.score(documents, quality.train(documents, corpus_table(spark, data_dir, "labels")))
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = packing.pack(corpus_table(spark, data_dir, "documents"), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract(corpus_table(spark, data_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-middle example, and the text rebuilt from it."""
    examples = infill.fill_in_middle(corpus_table(spark, data_dir, "documents"))
    return examples.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(infill.restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's whitened components, one row each, with the fit they come from."""
    whitened = whitening.whiten(corpus_table(spark, data_dir, "embeddings"))
    rows = whitened.select("*", F.posexplode("whitened").alias("at", "value"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.expr("try_cast(deviation as long)").alias("deviation"),
        F.col("value").alias("whitened"),
        F.col("explained")[F.col("at")].alias("explained"),
        "identity_error",
    )


def byte_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's byte-level token ids, and the bytes they decode to."""
    definition = byte_tokens.byte_tokenizer_json()
    decoded = byte_tokens.decode(byte_tokens.encode(corpus_table(spark, data_dir, "documents"), definition), definition)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )
