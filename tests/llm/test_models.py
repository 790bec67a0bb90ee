"""Quality and language models: held-out accuracy on the corpus tables, and odd rows."""

import os

from pyspark.sql import functions as F

from tidemark.llm.language import UNDETERMINED, fit_language_model, predicted_language
from tidemark.llm.quality import document_statistics, fit_quality, quality_score
from tidemark.llm.queries import document_languages, quality_scores


def test_quality_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = quality_scores(spark, sf001).where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(rows) > 50
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.95


def test_language_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    rows = document_languages(spark, sf001).where("held_out").join(docs, "doc_id").select("lang_pred", "lang", "score").collect()
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_have_scores(spark, odd_docs, no_docs):
    rated = odd_docs.select("doc_id", document_statistics("text").alias("statistics"), (F.col("doc_id") % 2).alias("label"))
    for training in (rated, rated.where("label = 1"), rated.where("label > 1")):
        scores = rated.select(quality_score(fit_quality(training), F.col("statistics"))).collect()
        assert len(scores) == odd_docs.count() and all(0 <= s[0] <= 1 for s in scores)
    model = fit_language_model(odd_docs.drop("key").withColumnRenamed("doc_id", "key"))
    found = {r[0]: r[1] for r in odd_docs.select("doc_id", predicted_language(model, F.col("text")).alias("p")).collect()}
    assert {i for i, p in found.items() if p.lang_pred == UNDETERMINED} == {1, 2, 3, 13}
    untrained = fit_language_model(no_docs.drop("key").withColumnRenamed("doc_id", "key"))
    assert {r[0].lang_pred for r in odd_docs.select(predicted_language(untrained, F.col("text"))).collect()} == {UNDETERMINED}


