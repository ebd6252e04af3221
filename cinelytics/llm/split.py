"""Rows that a model learns from, and rows that are held out to test it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is held out: the same one in `parts` documents in every run."""
    return F.crc32(doc_id.cast("long").cast("string").cast("binary")) % parts == part


def bounded_sample(rows: DataFrame, most: int) -> DataFrame:
    """All rows of `rows` (doc_id, ...), or about `most` of them if there are more: the same in every run."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.col("doc_id"), F.lit(5)), F.lit(1 << 20)) < int(share * (1 << 20)))
