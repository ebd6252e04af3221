"""Finds personal data, and the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern. They are the
protected entities. A term that keeps appearing near one entity, and seldom without it, reveals it
even where the entity itself was removed. How strongly it does so is estimated from the whole corpus:

* strength: the share of the term's texts in which the entity is near it, P(entity | term);
* information: how much likelier the term makes the entity than it is in any text, in bits.

Copies of a text count once in all of these numbers.

Terms above both thresholds are marked wherever they occur, to be generalised with the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.words import let
from cinelytics.session import stage_table

# Kinds in the order in which spans with equal starts are listed. A lookbehind behind the first character keeps
# the search from trying every place of a long run; runs are matched without going back.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    # 14 to 19 digits; with any other number of them a run is no match.
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Up to 255, after any number of zeros. Parts can be longer than any number type.
IP_PART = "^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
# A text without this has no match, which is quicker to see.
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
KINDS = [*PATTERNS, "term"]

# Characters on each side of an entity in which terms are near it: a sentence or two.
CONTEXT_CHARS = 200
MIN_CONTEXTS = 3
MIN_STRENGTH = 0.5
# A term at least doubles the chance of its entity. More would rule out entities that many texts have.
MIN_BITS = 1.0
# Relative error of the estimated numbers of texts.
ERROR = 0.02
# Terms are broadcast up to this many rows, and shuffled beyond it.
BROADCAST_ROWS = 500_000

_SPAN = "array<struct<start:bigint,kind:string,end:bigint,value:string>>"


def matches(text: Column, pattern: Column, kind: str) -> Column:
    """Places of the leftmost non-overlapping matches: an array of start, kind, end (in characters) and value."""
    def place(state: Column, both: Column) -> Column:
        start = state["at"] + F.length(both["gap"])
        end = start + F.length(both["value"])
        span = F.struct(start.cast("long").alias("start"), F.lit(kind).alias("kind"), end.cast("long").alias("end"), both["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def between(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))
        return F.aggregate(F.arrays_zip(gaps.alias("gap"), values.alias("value")), start, place, lambda s: s["spans"])

    return let(F.regexp_extract_all(text, pattern, F.lit(0)),
               lambda values: F.when(F.size(values) > 0, between(values)).otherwise(F.array().cast(_SPAN)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of a value have a valid check digit."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    number = _digits(value)
    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def personal_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, card and phone numbers of a text, by start and then kind."""
    valid = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: F.forall(F.split(s["value"], r"\."), lambda part: part.rlike(IP_PART)),
        "card": lambda s: passes_luhn(s["value"]),
        "phone": lambda s: F.length(_digits(s["value"])).between(10, 15),
    }
    found = [F.when(F.contains(text, F.lit(HINTS[kind])), F.filter(matches(text, F.lit(pattern), kind), valid[kind])).otherwise(F.array().cast(_SPAN))
             for kind, pattern in PATTERNS.items()]
    return in_order(F.concat(*found))


def in_order(spans: Column) -> Column:
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    ranked = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s.alias("span")))
    return F.transform(F.array_sort(ranked), lambda s: s["span"])


def revealing_terms(docs: DataFrame, entities: DataFrame) -> DataFrame:
    """Terms that give an entity away, with the texts that hold them: text_id, term.

    `docs` has text_id and text; `entities` has text_id, value and context, one row per occurrence.
    """
    texts = lambda name: F.approx_count_distinct("text_id", ERROR).alias(name)
    near = stage_table(entities.select("text_id", "value", F.xxhash64("context").alias("context"), F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("context"), F.lit(r"(?<!\p{L})\p{L}{3,}+(?!$)"), F.lit(0)))).alias("term")), "near-terms")
    pairs = near.groupBy("value", "term").agg(F.approx_count_distinct("context", ERROR).alias("contexts"), texts("together")).where(F.col("contexts") >= MIN_CONTEXTS)
    # A term has at least the texts in which it is near any entity. That alone rules out common words, before their texts are looked up.
    around = near.groupBy("term").agg(texts("around"))
    pairs = stage_table(pairs.join(around, "term").where(F.col("together") >= F.col("around") * (MIN_STRENGTH - 4 * ERROR)), "term-entity-pairs")
    terms = stage_table(pairs.select("term").distinct(), "terms")
    few = terms.count() <= BROADCAST_ROWS
    words = docs.select("text_id", F.explode(F.array_distinct(F.split(F.lower("text"), r"\P{L}+"))).alias("term"))
    holders = stage_table(words.join(F.broadcast(terms) if few else terms, "term"), "term-holders")
    entity_texts = entities.groupBy("value").agg(texts("entity_texts"))
    all_texts = docs.agg(texts("n")).first().n
    strength = F.col("together") / F.col("term_texts")
    telling = (pairs.join(holders.groupBy("term").agg(texts("term_texts")), "term").join(entity_texts, "value")
               .where((strength >= MIN_STRENGTH) & (F.log2(strength * all_texts / F.col("entity_texts")) >= MIN_BITS)))
    return holders.join(telling.select("term").distinct(), "term")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Places of personal data, and of terms that give it away, in each text of `docs` (doc_id, text).

    Returns one row per row of `docs`, repeated ones too: doc_id and spans, an array of start, kind, end and value in the
    order of starts; starts and ends count characters. `generalise` replaces them in a text. A null text counts as
    empty. An empty table gives no rows.
    """
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("text_id", F.xxhash64("text")))
    around = lambda s: F.concat(F.substring(F.col("text"), F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)).cast("int") + 1,
                                            F.least(s["start"], F.lit(CONTEXT_CHARS)).cast("int")), F.lit(" | "),
                                F.substring(F.col("text"), s["end"].cast("int") + 1, F.lit(CONTEXT_CHARS)))
    found = stage_table(texts.select("doc_id", "text_id", let(personal_spans(F.col("text")), lambda spans: F.struct(
        spans.alias("spans"), F.transform(spans, around).alias("contexts"))).alias("found")).select("doc_id", "text_id", "found.*"), "personal-data")
    entities = found.select("text_id", F.inline(F.arrays_zip(F.col("spans.value").alias("value"), F.col("contexts").alias("context"))))
    terms = revealing_terms(texts, entities).groupBy("text_id").agg(F.array_sort(F.collect_set("term")).alias("terms"))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    marked = (texts.hint("shuffle_merge").join(terms, "text_id").select("text_id", matches(F.col("text"), pattern, "term").alias("more"))
              .groupBy("text_id").agg(F.first("more").alias("more")))
    spans = in_order(F.concat("spans", F.coalesce("more", F.array().cast(_SPAN))))
    return found.select("doc_id", "text_id", "spans").join(stage_table(marked, "marked-terms"), "text_id", "left").select("doc_id", spans.alias("spans"))


def generalise(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets. Of overlapping spans, the first counts."""
    def replace(state: Column, s: Column) -> Column:
        piece = F.concat(F.substring(text, state["at"].cast("int") + 1, (s["start"] - state["at"]).cast("int")), F.lit("["), s["kind"], F.lit("]"))
        return F.when(s["start"] < state["at"], state).otherwise(
            F.struct(s["end"].alias("at"), F.concat(state["parts"], F.array(piece)).alias("parts")))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(spans, start, replace, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"].cast("int") + 1, F.length(text))))
