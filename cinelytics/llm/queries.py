"""Each corpus operator with its production parameters, over the tables of a data folder.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) and
`benchmark` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm import bpe, decontamination, disclosure, exact_dedup, language, mixing, ngram_join, quality, repeats, secrets, toxicity
from cinelytics.llm.split import held_out
from cinelytics.session import stage_table
from cinelytics.sources.tables import table_path

# Scores from which a document counts as good, and as toxic.
GOOD_FROM = 0.7
TOXIC_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _listed(spans: Column | str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 80% of their word 5-grams."""
    return ngram_join.similar_documents(_table(spark, data_dir, "documents"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of each document: counts and a digest of those that lie open, and the places of all."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    open_ = F.filter("secrets", lambda s: s["layer"] == 0)
    count = lambda kind: F.size(F.filter(open_, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(_listed(open_), 256).alias("base_sha256"),
                        _listed("secrets").alias("spans"), "n_unread")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from two thirds of those with a known one."""
    docs = _table(spark, data_dir, "documents")
    apart = held_out(F.col("doc_id"), 3, 1)
    return language.identify_languages(docs, language.fit(docs.where(~apart))).select(
        "doc_id", apart.alias("held_out"), "lang_pred", "score", "ambiguous")


def contained_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the items they contain."""
    return decontamination.contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def _learnable(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One column of the labels as `label`, without the documents that are held out."""
    return _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"), 4, 2)).select("doc_id", F.col(name).alias("label"))


def _judged(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is, learnt from three quarters of the labelled ones."""
    measured = stage_table(quality.measure(_table(spark, data_dir, "documents")), "measures")
    return _judged(quality.score_quality(measured, quality.fit(measured, _learnable(spark, data_dir, "quality"))), GOOD_FROM)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learnt from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    return _judged(toxicity.score_toxicity(docs, toxicity.fit(docs, _learnable(spark, data_dir, "toxic"))), TOXIC_FROM)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, of which the one with the largest id stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier document has: sizes and a digest."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, so that sources meet their weights."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document and the terms that give it away: counts, places and a digest."""
    found = disclosure.find_personal_data(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, disclosure.PATTERNS),
                        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))


def code_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """The tokens of each document and the text they stand for: a count and digests.

    The tokenizer is `byte_bpe_50k.json` in the folder named by TOKENIZER_DIR if no file is given.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = bpe.decode_tokens(bpe.encode_texts(_table(spark, data_dir, "documents"), path), path)
    return coded.select("doc_id", F.floor(F.octet_length("tokens") / 4).alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
