"""From raw documents to token ids: language, near copies, benchmark leaks, secrets, encoding.

``STAGES`` lists the steps in order.  Each is a function of (spark, docs, tables_dir) that
works on all documents the one before has kept.  ``run`` applies them to the documents
table of a folder and writes each result to the cluster's shared folder in between, so a
lost executor costs at most the step at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import with_token_ids
from tidemark.llm.common import corpus_table, with_computed, written
from tidemark.llm.decontaminate import with_contamination
from tidemark.llm.language import UNDETERMINED, fit_language_model, predicted_language
from tidemark.llm.queries import WORD_MODEL, contaminated, tokenizer_file
from tidemark.llm.secret_scan import fit_randomness_screen, redacted, secret_spans
from tidemark.llm.simhash import near_duplicate_groups

#: Probability below which a document's language counts as unknown.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, and those whose language the model cannot tell.

    Without a single labelled document there is no model, and every document with a letter stays.
    """
    model = fit_language_model(docs.select(F.col("doc_id").alias("key"), "text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select("*", predicted_language(model, F.col("text")).alias("_language"))
    known = (F.col("_language.lang_pred") != UNDETERMINED) & (F.col("_language.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).drop("_language")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which benchmark phrases make up a twentieth or more."""
    found = with_contamination(docs, corpus_table(spark, tables_dir, "benchmark"), name="_contamination")
    return found.where(~contaminated(F.col("_contamination"))).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret by a mark; ``n_chars`` follows the new text."""
    found = with_computed(docs, "_secrets", secret_spans(F.col("text"), fit_randomness_screen(docs)))
    text = redacted(F.col("text"), F.col("_secrets"))
    clean = found.withColumn("text", text).drop("_secrets")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document in place of its text."""
    encoded = with_token_ids(docs, tokenizer_file(WORD_MODEL))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir`` and return the encoded corpus."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
