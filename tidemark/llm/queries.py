"""Each corpus operator applied to the whole tables of a folder, as functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import with_decoded_text, with_token_ids
from tidemark.llm.common import corpus_table, fold, with_computed, written
from tidemark.llm.decontaminate import with_contamination
from tidemark.llm.language import fit_language_model, predicted_language
from tidemark.llm.licenses import with_licenses
from tidemark.llm.neighbours import nearest
from tidemark.llm.quality import document_statistics, fit_quality, quality_score
from tidemark.llm.repeats import without_repeats
from tidemark.llm.secret_scan import BASE_KINDS, fit_randomness_screen, listed, secret_spans
from tidemark.llm.simhash import near_duplicate_groups
from tidemark.llm.token_counts import token_count

PIECE_MODEL, WORD_MODEL = "piece_bpe_32k.model", "word_bpe_49k.json"
TOKEN_LIMIT = 4096


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside fold 1 of 3.

    ``held_out`` marks the documents of that fold, on which the scores can be judged.
    """
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    rated = written(docs.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
                                document_statistics("text").alias("statistics")), "document-statistics")
    labels = corpus_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(rated.where("NOT held_out").join(labels, "doc_id"))
    scored = rated.select("doc_id", "held_out", quality_score(model, F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from those outside fold 0 of 5, which ``held_out`` marks."""
    docs = corpus_table(spark, tables_dir, "documents").withColumn("held_out", fold(F.col("doc_id"), 5) == 0)
    model = fit_language_model(docs.where("NOT held_out").select(F.col("doc_id").alias("key"), "text", "lang"))
    return docs.select("doc_id", "held_out", predicted_language(model, F.col("text")).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score")


def _hash(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many each pattern finds, a digest of those spans, and all spans."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    screen = fit_randomness_screen(docs)
    found = with_computed(docs, "found", secret_spans(F.col("text"), screen))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), _hash(listed(base)).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return with_licenses(corpus_table(spark, tables_dir, "documents"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all others."""
    rows = corpus_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(rows, rows.where("vec_id % 20 = 0"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id in its group of near copies."""
    return near_duplicate_groups(corpus_table(spark, tables_dir, "documents"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document when strings of 100 bytes that came before are removed."""
    kept = without_repeats(corpus_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def contaminated(found: Column) -> Column:
    """Whether at least a twentieth of a document's words are in benchmark phrases."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark phrases of 13 words found in every document, and whether it counts as contaminated."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = F.col("contamination")
    return with_contamination(docs, corpus_table(spark, tables_dir, "benchmark"), keep_text=False).select(
        "doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"), _hash(F.array_join(found["items"], ",")).alias("items_sha256"),
        contaminated(found).alias("contaminated"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 4096 tokens."""
    docs = corpus_table(spark, tables_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), tokenizer_file(PIECE_MODEL, tokenizer_dir)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens and digests of the ids and the decoded text."""
    path = tokenizer_file(WORD_MODEL, tokenizer_dir)
    encoded = with_token_ids(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"), path)
    digests = encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                             _hash(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"), "token_ids")
    return with_decoded_text(digests, path).select(
        "doc_id", "n_tokens", "ids_sha256", _hash(F.col("text")).alias("decoded_sha256"))
