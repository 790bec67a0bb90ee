"""The corpus pipeline on a small folder of tables; its credential is made up."""

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_take_effect(spark, tmp_path):
    leak, secret = prose(50, 30), "password = hunter2222"
    texts = {1: prose(1, 80), 2: prose(1, 80), 3: f"{prose(2, 40)} {leak}", 4: f"{prose(3, 80)} {secret}", 5: "123 456", 6: None, 7: prose(4, 80)}
    rows = [(i, t, "en" if i != 7 else None, "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, seen = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        seen.append({r.doc_id: r.text for r in docs.collect()})
    assert [sorted(s) for s in seen] == [[1, 2, 3, 4, 7], [1, 3, 4, 7], [1, 4, 7], [1, 4, 7]]
    assert seen[-1][4] == f"{prose(3, 80)} [secret]" and seen[-1][7] == texts[7]
    final = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in final} == {1, 4, 7} and all(r.n_tokens == len(r.token_ids) > 0 for r in final)


def test_unlabelled_documents_stay(spark):
    texts = {1: prose(1, 80), 2: "é", 3: "123 456", 4: "", 5: None}
    docs = spark.createDataFrame([(i, t, None) for i, t in texts.items()], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}
