"""Language identification on held-out documents, and on odd ones."""

import os

from pyspark.sql import functions as F

from cinelytics.llm.language import codewords, fit, identify_languages
from cinelytics.llm.split import held_out


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    apart = held_out(F.col("doc_id"), 3, 1)
    found = identify_languages(docs, fit(docs.where(~apart))).join(docs.where(apart & F.col("lang").isNotNull()), "doc_id")
    right = found.where("lang_pred <> 'und'").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_texts(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 %% 34 ½ ²", "de"), (4, "the thing there", "en"), (5, "der die das", "de"), (6, "the " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS score")
    found = {r.doc_id: r for r in identify_languages(docs, fit(docs)).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["und", "und", "und", "en", "de", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = fit(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}
    assert identify_languages(docs.where("lang = 'en'"), fit(docs.where("lang = 'en'"))).where("doc_id = 4").first().lang_pred == "en"


def test_codewords_differ_in_many_bits():
    for n in (2, 3, 4, 6, 7, 40):
        codes = codewords(n)
        assert min((codes[i] != codes[j]).sum() for i in range(n) for j in range(i)) >= {2: 1, 3: 2, 4: 4, 6: 16}.get(n, 8)
