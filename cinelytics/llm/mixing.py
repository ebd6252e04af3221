"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be taken `target / source size` times on average. The whole
part of that number is taken for certain. The fractional parts are rounded together: two documents
meet, and words of expected mass move from one to the other, in a random direction that keeps each
document's expectation, until one of the two is certainly in or out. The other carries the rest on
to its next meeting. So a source's taken words miss its target by less than one document.

Meetings happen in a reduction tree: blocks of about `BLOCK` documents are rounded by a fold over
a sorted array, each block passes one undecided document up, and those meet in the next level.
A source of any size is spread over many blocks, and a level is a hundredth of the one below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.skew import join_by_key
from cinelytics.llm.words import WORD_PATTERN
from cinelytics.operators.ordering import rank_within_groups
from cinelytics.session import stage_table

# Weights of the sources in code-point order of their names, repeating; a missing source is last.
SOURCE_WEIGHTS = (5, 2, 1)
# Words to take, as a share of all words, and the most often that a source may be repeated.
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0
BLOCK = 100
SEED = 17


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A key for joins that is never null, also for a missing source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """One row per source of `sizes` (source_key, size): documents, source_size, and the words to take as `target`.

    Targets share `total_share` of all words by weight. One that would exceed `max_repeats` times
    its source stops there, and the others share the excess by weight, until none is above.
    """
    sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    ranked = rank_within_groups(sources, [], [F.col("source_key") == "", F.col("source_key")], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1)
    sources = stage_table(ranked.withColumn("weight", weight).drop("place"), "source-weights")
    most = F.col("source_size") * F.lit(float(max_repeats))
    wanted = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    rate, last = 0.0, -1.0
    while rate > last:  # words per unit of weight; rises until no further source reaches its limit
        full = F.col("weight") * F.lit(rate) >= most
        taken, open_weight = sources.agg(F.sum(F.when(full, most).otherwise(0.0)),
                                         F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        last, rate = rate, (wanted - taken) / open_weight if open_weight else rate
    return sources.withColumn("target", F.least(most, F.col("weight") * F.lit(rate))).drop("weight")


def _chance(*parts: Column) -> Column:
    """A number from 0 to 1 that is the same in every run."""
    return F.pmod(F.xxhash64(*parts, F.lit(SEED)), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _meet(state: Column, one: Column) -> Column:
    """The carried document meets the next: mass moves until one of the two is in or out for certain."""
    carried = state["carried"]
    up = F.least(one["size"] - one["mass"], carried["mass"])      # to `one`, if it gains
    down = F.least(one["mass"], carried["size"] - carried["mass"])  # from `one`, if it loses
    gain = F.when(_chance(one["id"], carried["id"]) * (up + down) < down, up).otherwise(-down)
    document = lambda d, mass: F.struct(d["id"].alias("id"), d["size"].alias("size"), mass.alias("mass"))
    moved = F.struct(document(one, one["mass"] + gain).alias("one"),
                     document(carried, carried["mass"] - gain).alias("carried"))
    decided = lambda d: (d["mass"] < 1e-9 * d["size"]) | (d["mass"] > (1 - 1e-9) * d["size"])
    settle = lambda m: F.struct(
        F.when(decided(m["one"]), m["carried"]).otherwise(m["one"]).alias("carried"),
        F.concat(state["settled"], F.array(F.when(decided(m["one"]), m["one"]).otherwise(m["carried"]))).alias("settled"))
    return F.element_at(F.transform(F.array(moved), settle), 1)


def round_together(shares: DataFrame, block: int = BLOCK) -> DataFrame:
    """Round `mass` (between 0 and `size`, both exclusive) of each document `id` to 0 or `size`.

    `shares` has the columns source_key, id, size and mass. The result has id and extra (0 or 1). The
    sum of mass within a source changes by less than one document.
    """
    done, rest = None, stage_table(shares, "mixing-level")
    while True:
        counts = rest.groupBy("source_key").agg(F.count(F.lit(1)).alias("n"))
        largest = counts.agg(F.max("n")).first()[0] or 0
        blocks = F.ceil(F.col("n") / F.lit(block))
        spread = (join_by_key(rest, counts, ["source_key"], "n")
                  .withColumn("block", F.pmod(F.xxhash64("id", F.lit(SEED)), blocks)))
        documents = F.array_sort(F.collect_list(F.struct("id", "size", "mass")))
        folded = F.aggregate(
            F.slice("documents", F.lit(2), F.size("documents") - 1),
            F.struct(F.element_at("documents", 1).alias("carried"), F.slice("documents", 1, 0).alias("settled")), _meet)
        level = stage_table(spread.groupBy("source_key", "block").agg(documents.alias("documents"))
                            .select("source_key", folded.alias("state")), "mixing-level")
        settled = level.select(F.explode("state.settled").alias("d")).select(
            "d.id", (F.col("d.mass") * 2 > F.col("d.size")).cast("int").alias("extra"))
        done = settled if done is None else done.unionByName(settled)
        rest = level.select("source_key", "state.carried.*")
        if largest <= block:  # one document of each source is left, and nobody to meet
            last = rest.select("id", (_chance(F.col("id")) * F.col("size") < F.col("mass")).cast("int").alias("extra"))
            return done.unionByName(last)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE,
                max_repeats: float = MAX_REPEATS) -> DataFrame:
    """How often to take each document of `docs` (doc_id, source, text) so that sources meet their targets.

    Rows with the same doc_id count as one document, with the largest source and size among them.
    Returns one row per document: doc_id, size (words), source_size, target (words to take of its
    source), taken (words, repeats counted) and copies. A null source is a source of its own. Documents
    without words have size 0 and are taken as often as the whole part of their source's repeat
    rate. An empty table gives no rows.
    """
    sizes = docs.select("doc_id", source_key(F.col("source")).alias("source_key"), word_count(F.col("text")).alias("size"))
    sizes = stage_table(sizes.groupBy("doc_id").agg(F.max(F.struct("source_key", "size")).alias("one")).select("doc_id", "one.*"), "sizes")
    targets = source_targets(sizes, weights, total_share, max_repeats)
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    planned = stage_table(join_by_key(sizes, targets, ["source_key"], "documents")
                          .withColumn("whole", F.floor(rate + 1e-9))
                          .withColumn("mass", (rate - F.col("whole")) * F.col("size")), "mixing-plan")
    extra = round_together(planned.where(F.col("mass") > 1e-9 * F.greatest("size", F.lit(1)))
                           .select("source_key", F.col("doc_id").alias("id"), F.col("size").cast("double").alias("size"), "mass"))
    copies = (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("long")
    return (planned.join(extra.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies")))
