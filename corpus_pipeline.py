"""Makes a training corpus of raw documents: identified, deduplicated, free of test items, and mixed.

    python corpus_pipeline.py <data folder> <output folder>

Each stage gets the documents that the one before it kept. Rows with the same doc_id count as one document.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm import decontamination, exact_dedup, language, mixing, ngram_join
from cinelytics.session import stage_table
from cinelytics.sources.tables import table_path


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is not in `dropped`. What is dropped is decided before any text moves."""
    return docs.join(stage_table(dropped.select("doc_id").distinct(), "dropped-documents"), "doc_id", "left_anti")


def _once(docs: DataFrame) -> DataFrame:
    """One row for each doc_id. Only rows that share theirs with another move."""
    repeated = stage_table(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"), "repeated-documents")
    rows = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.min_by(F.struct(*(F.col(f"`{c}`") for c in docs.columns)), F.xxhash64("text")).alias("row")).select("row.*")
    return _without(docs, repeated).select(*(F.col(f"`{c}`") for c in docs.columns)).unionByName(rows)


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in an identified language: those without letters and ambiguous ones go.

    If no document has a known language to learn from, all with letters stay.
    """
    model = language.fit(docs)
    found = language.identify_languages(docs, model)
    unknown = F.col("lang_pred") == language.UNKNOWN
    return _without(docs, found.where(unknown | F.col("ambiguous") if model.languages else unknown & ~F.col("ambiguous")))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest doc_id."""
    docs = _once(docs)
    return _without(docs, exact_dedup.exact_duplicates(docs).where(~F.col("kept")))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts: the one with the smallest doc_id."""
    return _without(docs, ngram_join.similar_documents(docs).where("component_id <> doc_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_items(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the mix takes, and how often: the columns of `docs`, copies (1 or more) and taken (words, repeats counted)."""
    docs = _once(docs)
    plan = stage_table(mixing.mix_sources(docs).where("copies > 0").select("doc_id", "copies", "taken"), "mix")
    return docs.drop("copies", "taken").join(plan, "doc_id")


STAGES = [
    ("language", with_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark items", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each one's result is stored before the next begins."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
