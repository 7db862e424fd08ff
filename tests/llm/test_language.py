"""Held-out accuracy of language identification, and texts that have no language."""

import os

from pyspark.sql import functions as F

from entitrail.llm import language
from entitrail.llm.queries import document_languages


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, folder).where("held_out").join(labels, "doc_id")
    right, n = held.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("lang")).first()
    assert n > 250 and right >= 0.98 * n


def test_neither_ids_nor_copies_change_the_model(spark):
    rows = [(t, lang) for i in range(20) for t, lang in ((f"ein haus und der hund {i}", "de"), (f"the house and a dog {i}", "en"))]
    docs = spark.createDataFrame(rows, "text string, lang string")
    # All copies of one text are chosen together, and count once.
    copied = docs.unionByName(spark.createDataFrame([rows[0]] * 400, docs.schema)).repartition(3)
    models = [language.fit(d, fitted=10, clusters=2) for d in (docs, docs.repartition(5), copied)]
    assert (models[0].centroids == models[1].centroids).all()
    assert len(models[2].centroids) == len(models[0].centroids) == 4


def test_odd_rows(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("ein haus und der hund", "de"), ("the house and a dog", "en")] * 9)]
    rows += [(90, None, "de"), (91, "123 !", "en"), (None, "und der hund", None), (3, "", "fr")]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    got = [tuple(r) for r in language.predict(docs, language.fit(docs), ["id"]).select("id", "lang_pred", "score").collect()]
    assert all(0 <= score <= 1 for _, _, score in got)
    assert {i: lang for i, lang, _ in got} | {3: ""} == {i: lang for i, _, lang in rows[:18]} | {90: "und", 91: "und", None: "de", 3: ""}
    nothing = language.fit(docs.limit(0))
    assert {r.lang_pred for r in language.predict(docs, nothing, ["id"]).collect()} == {"und"}
    far = spark.createDataFrame([(1, "漢字かな交じり文を書く")], "id long, text string")
    assert language.predict(far, language.fit(docs), ["id"]).first().doubtful
