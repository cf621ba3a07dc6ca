"""The corpus pipeline keeps the documents' columns and drops only what a stage is for."""

import corpus_pipeline

CLASHING = ["copies", "copy", "mix_id", "copy_id", "bad_row", "key", "col", "component_id", "letters", "text_key", "a.b"]


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.staged(stage(spark, before, sf0001), "stage-test")
        assert after.columns == docs.columns, name
        assert after.select("doc_id").distinct().join(before.select("doc_id"), "doc_id", "left_anti").count() == 0
        if name != "source mix":
            assert 0.5 * before.count() < after.count() <= before.count()
        before = after
    tokens = corpus_pipeline.STAGES[-1][1](spark, before, sf0001)
    assert tokens.count() == before.count()


def test_odd_documents(spark, sf0001):
    rows = [(1, None, None, None, None), (None, "some words here", None, None, 3), (2, "", "en", "a", 0), (3, "12 !", "en", None, 4),
            (4, "other words there", "en", "a", 9), (4, "other words there", "en", "a", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs.selectExpr("*", "1 AS row", "'x' AS lang_pred", "2 AS size", "3 AS kept"), docs.limit(0), docs.selectExpr("*", *[f"1 AS `{c}`" for c in CLASHING])):
        kept = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = corpus_pipeline.staged(stage(spark, kept, sf0001), "odd-test")
            assert kept.columns == table.columns
        corpus_pipeline.STAGES[-1][1](spark, kept, sf0001).collect()
    known = corpus_pipeline.keep_known_languages(spark, docs, sf0001).collect()
    assert sorted((r.doc_id or 0, r.lang) for r in known) == [(0, "en"), (4, "en"), (4, "en")]
