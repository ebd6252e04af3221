"""Finds benchmark items inside training documents.

Test items are short and documents long, so the two sets of shingles are never similar; what counts is
how much of an item a document contains. Items are partitioned by size. Each size class has a rate at
which hash values are kept, so that items of every size keep `2 * SKETCH` minimum hashes on average, or
all if they have fewer. A document that contains 80% of an item shares at least 80% of its hashes if all
are kept, and a quarter of them otherwise (but for a chance of about 1 in 10^7). It therefore shares one
of any set that leaves out fewer than that. The search uses the hashes that the fewest items have, so a
phrase of many items brings up none of them by itself. What it finds is compared over all shingles, as words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.llm.words import SHINGLE_WORDS, WORD_PATTERN, ascii_lower, let
from cinelytics.session import stage_table

CONTAINMENT = 0.8
SKETCH = 16
# The part of an item's kept hashes that a document must share, if not all are kept.
SHARED_SKETCH = 0.25
# Items' kept hashes are broadcast up to this many rows (16 bytes each), and shuffled beyond it.
BROADCAST_ROWS = 1_000_000


def _places(words: Column, length: int) -> Column:
    """Where the runs of `length` words begin in an array of words, from 1."""
    return F.slice(F.sequence(F.lit(1), F.size(words) + 1), F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(0)))


def word_shingles(words: Column, lengths: Sequence[int] = (SHINGLE_WORDS,)) -> Column:
    """All runs of as many words as `lengths` says, each joined by spaces."""
    def runs(w: Column, length: int) -> Column:
        return F.transform(_places(w, length), lambda i: F.array_join(F.slice(w, i, length), " "))

    return let(words, lambda w: F.concat(*[runs(w, n) for n in lengths]))


def shingle_hashes(words: Column, lengths: Sequence[int] = (SHINGLE_WORDS,)) -> Column:
    """A hash of each of the shingles, from the hashes of its words."""
    def runs(h: Column, length: int) -> Column:
        return F.transform(_places(h, length), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(-1, length - 1)]))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.concat(*[runs(h, n) for n in lengths]))


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), F.lit(0))


def _share(hash_col: str) -> Column:
    """A hash as a number from 0 to 1. Size class c holds sets of 2^c shingles and more."""
    return F.shiftrightunsigned(hash_col, 11) / F.lit(float(2**53))


def _search_keys(items: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """item_id, hash, rate: the hashes that lead from a document to an item, and the rate at which its size class keeps them."""
    # The last hash is that of the longest run, which is the whole shingle.
    hashed = F.transform("shingles", lambda s: F.element_at(shingle_hashes(F.split(s, " "), lengths), -1))
    hashes = items.select("item_id", F.xxhash64("shingles").alias("version"), F.explode(hashed).alias("hash"),
                          F.floor(F.log2(F.size("shingles"))).alias("size_class"))
    rate = F.least(F.lit(1.0), F.lit(2.0 * SKETCH) / F.pow(F.lit(2.0), F.col("size_class")))
    sketch = stage_table(hashes.select("item_id", "version", "hash", rate.alias("rate")).where(_share("hash") < F.col("rate")), "item-sketches")
    item = Window.partitionBy("item_id", "version")
    needed = F.ceil(F.count(F.lit(1)).over(item) * F.when(F.col("rate") == 1, CONTAINMENT).otherwise(SHARED_SKETCH) - 1e-9)
    ranked = (sketch.join(sketch.groupBy("hash").agg(F.count(F.lit(1)).alias("holders")), "hash")
              .withColumn("left_out", F.row_number().over(item.orderBy(F.desc("holders"), "hash"))).withColumn("needed", needed))
    return ranked.where(F.col("left_out") >= F.col("needed")).select("item_id", "hash", "rate")


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Documents of `docs` (doc_id, text) that contain at least 80% of the word 5-grams of an item of `items` (item_id, text).

    Returns one row per document and item: doc_id, item_id and containment (0.8 to 1). Letters A-Z match
    in either case. Items and documents without words match nothing. An item of fewer than five words counts
    as one shingle of its own length, so documents that have these words in a row contain it. Items with equal texts are each reported. Empty tables give no rows.
    """
    words = items.where("item_id is not null").select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    short = F.array(F.array_join("words", " "))
    items = stage_table(words.select("item_id", F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("length"), F.array_distinct(
        F.when(F.size("words") < SHINGLE_WORDS, short).otherwise(word_shingles(F.col("words")))).alias("shingles")).distinct(), "items")
    lengths = sorted(r.length for r in items.select("length").distinct().collect()) or [SHINGLE_WORDS]  # five at most
    sketch = stage_table(_search_keys(items, lengths), "item-keys")
    rows, highest = sketch.agg(F.count(F.lit(1)), F.max("rate")).first()

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = (docs.select("doc_id", shingle_hashes(words_of(F.col("text")), lengths).alias("hashes"))
             .select("doc_id", F.explode("hashes").alias("hash")).where(_share("hash") < F.lit(highest)))
    known = sketch.select("item_id", "hash")
    pairs = stage_table(found.join(F.broadcast(known) if rows <= BROADCAST_ROWS else known, "hash")
                        .select("doc_id", "item_id").distinct(), "possible-items")

    grouped = pairs.join(items, "item_id").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shingles")).alias("items"))
    texts = docs.hint("shuffle_merge").join(grouped, "doc_id")
    shared = let(word_shingles(words_of(F.col("text")), lengths), lambda own: F.transform("items", lambda i: F.struct(
        i["item_id"].alias("item_id"), (F.size(F.array_intersect(i["shingles"], own)) / F.size(i["shingles"])).alias("containment"))))
    return texts.select("doc_id", F.inline(shared)).where(F.col("containment") >= containment)


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of `docs` that contain no item of `items`, with all their columns."""
    leaked = stage_table(contained_items(docs, items).select("doc_id").distinct(), "leaked-items")
    return docs.join(leaked, "doc_id", "left_anti")
