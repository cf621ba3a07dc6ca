"""Language shares: held-out accuracy, mixtures and odd texts (texts made up for the test)."""

from pyspark.sql import functions as F

from gemlytics.llm import languages as module
from gemlytics.llm.heldout import held_out
from gemlytics.llm.languages import document_languages_job, in_known_language, learn_languages, predict_languages


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", F.length("text").alias("n"))
    rows = document_languages_job(spark, sf001).where("held_out").join(docs, "doc_id").where("lang is not null and n > 40").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.99 * len(rows)


def test_mixtures_and_odd_texts(spark):
    english = "the quick brown fox jumps over the lazy dog while this small river runs through the old town "
    german = "der schnelle braune fuchs springt über den faulen hund während der kleine fluss durch die stadt fließt "
    labelled = spark.createDataFrame([(i, t * 3, lang) for i in range(20) for t, lang in ((english, "en"), (german, "de"))],
                                     "doc_id long, text string, lang string")
    model = learn_languages(labelled)
    texts = [english, german.upper(), english * 3 + german * 3, "", None, "12 34 !?", "a", english * 5000]
    rows = predict_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), *model).collect()
    got = {r.doc_id: r for r in rows}
    assert [got[i].lang_pred for i in (0, 1, 3, 4, 5, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert got[0].languages == ["en"] and got[0].score == 1.0
    assert sorted(got[2].languages) == ["de", "en"] and 0.3 < got[2].score < 0.7
    assert got[6].lang_pred in ("de", "en")
    assert learn_languages(labelled.limit(0))[0] == []
    assert predict_languages(labelled.limit(1), *learn_languages(labelled.limit(0))).first().lang_pred == "und"


def test_rows_are_kept_by_their_predicted_language(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "the cat sat on the mat", "en") for i in range(40)] + [(40, "zzz", None), (41, "12", None)],
                                 "doc_id long, text string, lang string")
    predict = module._prediction
    monkeypatch.setattr(module, "_prediction", lambda *given: predict(*given).withField(
        "lang_pred", F.when(F.col("text") == "zzz", "und").otherwise(predict(*given)["lang_pred"])))
    assert {r.doc_id for r in in_known_language(docs).collect()} == set(range(40))
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    monkeypatch.undo()
    assert {r.doc_id for r in in_known_language(unnamed).collect()} == set(range(41))


def test_null_ids_are_not_held_out(spark):
    assert spark.createDataFrame([(None,)], "doc_id long").select(held_out()).first()[0] is False
