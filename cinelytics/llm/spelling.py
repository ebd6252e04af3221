"""Groups spelling variants: words one letter apart, each led to its far more frequent form.

Near words are found with a bit-sliced index. For every place and letter it has a bitset of the words with that letter
there. Reading a query letter by letter, one bitset tracks the words that equal it so far, and three track those with one
error: a letter replaced, missing or too many. The last two look the letter up one place to the left or right. All
words are queries, and a word of 64 bits advances 64 words at once.

Words one letter apart share the first half of the longer one's places, or the rest. So only words that share one of
them meet in an index, and the work grows with the vocabulary. Halves that very many words share are cut into parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.words import ascii_lower
from cinelytics.session import stage_table

LEAST_LETTERS = 7
LEAST_COUNT = 2
# A form is at least this many times as frequent as its variant.
FORM_RATIO = 10
# Words with the same half that one index holds, and rows from which on an index is closed.
PART_WORDS = 8192
INDEX_WORDS = 2048
# Queries advance in groups whose bitsets have about this many 64-bit words.
STATE_WORDS = 1 << 18

FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])


def occurrences(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """Every run of at least `least` Latin letters in `docs` (doc_id, text), A-Z as a-z: doc_id, word. Null texts have none."""
    runs = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(rf"[a-zÀ-ÿ]{{{least},}}+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def vocabulary(found: DataFrame, least: int = LEAST_LETTERS, count: int = LEAST_COUNT) -> DataFrame:
    """The words of `found` (word) with at least `least` letters and `count` occurrences: word, n."""
    return found.where(F.length("word") >= least).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= count)


def _halves(words: DataFrame) -> DataFrame:
    """Each word once for every half it can share with a near one: letters (of the longer word), end, half, word, n."""
    def half(longer: int, end: int) -> F.Column:
        letters = F.length("word") + longer
        first = F.floor(letters / 2).cast("int")
        text = F.substring("word", F.lit(1), first) if end == 0 else F.substring("word", F.length("word") - (letters - first) + 1, letters - first)
        return F.struct(letters.alias("letters"), F.lit(end).alias("end"), text.alias("half"))

    return words.select(F.explode(F.array(*[half(longer, end) for longer in (0, 1) for end in (0, 1)])).alias("h"), "word", "n").select("h.*", "word", "n")


def _in_parts(halves: DataFrame) -> DataFrame:
    """The rows of each index, with the role of the word in it: 0 both, 1 only looked up, 2 only searched for.

    The words of a frequent half are dealt to parts, and every part is searched for those of every other.
    """
    keys = ["letters", "end", "half"]
    large = halves.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / PART_WORDS).cast("int").alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    pair = lambda query, index, role: F.struct(query.alias("query"), index.alias("index"), F.lit(role).alias("role"))
    meet = F.flatten(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.array(pair(own, p, 2), pair(p, own, 1))))
    alone = F.array(pair(F.lit(0), F.lit(0), 0))
    return (halves.join(stage_table(large, "frequent-halves"), keys, "left")
            .select(*keys, "word", "n", F.explode(F.when(F.col("parts").isNull(), alone).otherwise(meet)).alias("m"))
            .select(*keys, "m.*", "word", "n"))


def letter_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of words as small numbers from 1 on, one row a word, with 0 behind its end; and their lengths."""
    table = np.array(words, dtype=np.str_)
    codes = np.unique(np.append(table.view(np.uint32), np.uint32(0)), return_inverse=True)[1][:-1].reshape(len(words), -1)
    return codes, np.count_nonzero(codes, axis=1)


def _bits(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit words."""
    packed = np.packbits(flags, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def near_pairs(codes: np.ndarray, size: np.ndarray, queries: np.ndarray, index: np.ndarray, letters: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Queries and indexed words (as rows of `codes`) that are one letter apart, the longer with `letters` letters.

    With `end` 0 their first halves are equal, with 1 they differ, so that no pair is found twice.
    """
    none = np.zeros((1, -(-len(index) // 64)), np.uint64)
    columns, lengths = codes[index].T, size[index]
    width, values = len(columns), int(codes.max()) + 1
    of_length = {n: _bits((lengths == n)[None]) for n in (letters - 1, letters)}

    def slice_at(place: int) -> np.ndarray:
        """For each letter, the indexed words that have it at a place; letter 0, the words' end, is in none."""
        if not 0 <= place < width:
            return np.repeat(none, values, axis=0)
        bits = _bits(columns[place] == np.arange(values)[:, None])
        bits[0] = 0
        return bits

    found: list[tuple[np.ndarray, np.ndarray]] = []
    for length in (letters, letters - 1):
        asked = queries[size[queries] == length]
        step = max(1, STATE_WORDS // none.shape[1])
        for rows in (asked[a:a + step] for a in range(0, len(asked), step)):
            equal = np.repeat(~none, len(rows), axis=0)
            replaced, missing, extra = (np.repeat(none, len(rows), axis=0) for _ in range(3))
            same_start = equal
            left, here, right = slice_at(-1), slice_at(0), slice_at(1)
            for place in range(length):
                if place == letters // 2:
                    same_start = equal
                letter = codes[rows, place]
                match = here[letter]
                if length == letters:  # other words are as long, or lack one letter of the query
                    replaced = (replaced & match) | (equal & ~match)
                    missing = (missing & left[letter]) | equal
                else:  # other words have one letter more
                    extra = (extra | equal) & right[letter]
                equal = equal & match
                left, here, right = here, right, slice_at(place + 2)
            near = (replaced & of_length[letters]) | (missing & of_length[letters - 1]) if length == letters else (extra | equal) & of_length[letters]
            near &= same_start if end == 0 else ~same_start
            some = np.flatnonzero(near.any(axis=1))
            query, other = np.nonzero(np.unpackbits(near[some].view(np.uint8), axis=1, bitorder="little")[:, :len(index)])
            found.append((rows[some[query]], index[other]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _search(rows: pa.Table) -> pa.RecordBatch:
    """For each word of an index that has near ones: how many, and the most frequent of them."""
    words, counts, roles = rows["word"].to_pylist(), rows["n"].to_numpy(), rows["role"].to_numpy()
    codes, size = letter_codes(words)
    query, other = near_pairs(codes, size, np.flatnonzero(roles != 1), np.flatnonzero(roles != 2), rows["letters"][0].as_py(), rows["end"][0].as_py())
    order = np.array(sorted(range(len(words)), key=lambda i: (-counts[i], words[i])))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, query, rank[other])
    near = np.bincount(query, minlength=len(words))
    hit = np.flatnonzero(near)
    form = order[best[hit]]
    return pa.RecordBatch.from_arrays([pa.array([words[i] for i in hit], pa.string()), pa.array(near[hit]), pa.array(counts[form]),
                                       pa.array([words[i] for i in form], pa.string())], schema=FOUND)


def _search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search sorted rows, with whole halves together and one length and end in each index."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) < INDEX_WORDS:
            continue
        table = pa.Table.from_batches(waiting).combine_chunks()
        first = 0
        for last in _ends(table, first):
            yield _search(table.slice(first, last - first))
            first = last
        waiting = table.slice(first).to_batches()
    if waiting:
        table = pa.Table.from_batches(waiting).combine_chunks()
        first = 0
        for last in [*_ends(table, first), table.num_rows]:
            if last > first:
                yield _search(table.slice(first, last - first))
            first = last


def _ends(table: pa.Table, first: int) -> Iterator[int]:
    """Where indexes end: after enough rows at the end of a half, and where the length, the end or the pair of parts changes."""
    differs = lambda name: pc.not_equal(table[name][1:], table[name][:-1]).to_numpy()
    kind = differs("letters") | differs("end") | differs("query") | differs("index")
    for place in np.flatnonzero(kind | differs("half")) + 1:
        if kind[place - 1] or place - first >= INDEX_WORDS:
            yield int(place)
            first = place


def _followed(forms: DataFrame) -> DataFrame:
    """The last form on the way from each word that has one: word, root. Each turn doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage_table(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """The form of each word of `words` (word, n; distinct): word, form, root, n, n_near, form_n.

    Near words differ by one letter inserted, deleted or replaced. A word's form is the most frequent near word (ties: the
    first in code-point order) if it is at least `ratio` times as frequent, else null; form_n is its count. `root` is where
    forms lead from the word in the end: itself if it has none. An empty table gives no rows.
    """
    words = stage_table(words.where(F.length("word") > 0).select("word", "n"), "vocabulary")
    keys = ["letters", "end", "half", "query", "index"]
    rows = _in_parts(_halves(words)).repartition(*keys).sortWithinPartitions(*keys)
    near = rows.mapInArrow(_search_all, "word string, n_near long, near_n long, near string").groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.max("near_n").alias("near_n"), F.min_by("near", F.struct(-F.col("near_n"), "near")).alias("near"))
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = stage_table(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n")), "forms")
    roots = _followed(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
