"""Similarity join on word n-grams: which documents share at least 80% of their shingles.

1. Documents with the same shingle set form one class, and only one of them goes on.
2. Classes that agree on a band of minimum hashes become candidates. A pair at the threshold
   misses all bands with a chance below one in 10^8, and a passage that many texts share hardly
   ever fills a band, so frequent passages do not bring unrelated texts together.
3. The candidates of a group go into a signature tree. Its leaves hold a few similar documents, and
   every node the union of their token bitmaps and their range of set sizes. A traversal of two
   nodes at a time drops pairs whose greatest possible overlap is too small, and those that
   are already in one component. What is left is compared exactly.

Groups too large for one task are split: parts are joined first within themselves, with a few
members that all parts see; then only members outside the largest component meet the other parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.operators.components import connected_components
from cinelytics.operators.skew import join_by_key
from cinelytics.llm.words import chunks, shingle_hashes, shingle_sets
from cinelytics.session import stage_table

# Two sets link when PERCENT_SHARED[1] * intersection >= PERCENT_SHARED[0] * union.
PERCENT_SHARED = (80, 100)
BANDS, BAND_ROWS = 48, 5
LEAF = 16
# Shingles that one task of the exact join holds at once; larger groups are split.
TASK_SHINGLES = 4_000_000
SHARED_MEMBERS = 32

_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)


def band_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of band keys per document, from the shingle hashes between its bounds. No document may be empty."""
    keys = np.zeros((len(bounds) - 1, BANDS), np.uint64)
    scaled = np.empty_like(hashes)
    for i, multiplier in enumerate(_MULTIPLIERS):
        np.multiply(hashes, multiplier, out=scaled)
        keys[:, i // BAND_ROWS] = keys[:, i // BAND_ROWS] * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(scaled, bounds[:-1])
    keys ^= keys >> np.uint64(29)
    return keys * _MULTIPLIERS[:BANDS] + np.arange(BANDS, dtype=np.uint64)


def summarise(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a digest of the shingle set (null if empty) and the band keys of each document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                hashes, bounds = shingle_hashes(chunk)
                sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                sizes = np.array([len(s) for s in sets])
                # Sets of up to three shingles link with their equals only.
                rows = np.flatnonzero(sizes > 3)
                keys: list = [[]] * len(sets)
                if len(rows):
                    kept = np.repeat(sizes > 3, np.diff(bounds))
                    edges = np.concatenate([[0], np.cumsum(np.diff(bounds)[rows])])
                    for row, found in zip(rows, band_keys(hashes[kept], edges).view(np.int64)):
                        keys[row] = found
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(chunk.first, chunk.rows), pa.array(sizes, pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_digest", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, n_shingles long, set_digest binary, bands array<long>")


class SignatureTree:
    """Joins sets with each other by a traversal of two nodes at a time; `labels` ends as their components."""

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray):
        order = sorted(range(len(sets)), key=lambda i: (labels[i], len(sets[i]), sets[i][0]))
        self.sets, self.order = [sets[i] for i in order], order
        self.labels = np.unique(labels[order], return_inverse=True)[1]
        self.sizes = np.array([len(s) for s in self.sets])
        width = max(64, 1 << int(16 * np.median(self.sizes)).bit_length())
        self.bits = np.zeros((len(sets), width // 64), np.uint64)
        for row, s in zip(self.bits, self.sets):
            places = s >> np.uint64(65 - width.bit_length())
            np.bitwise_or.at(row, places >> np.uint64(6), np.uint64(1) << (places & np.uint64(63)))
        # Shingles that share their bit with another one of the same set.
        self.spare = self.sizes - np.bitwise_count(self.bits).sum(1).astype(np.int64)
        self.nodes: dict[tuple[int, int], tuple] = {}
        self.join_within(0, len(sets))

    def node(self, a: int, b: int) -> tuple:
        if (a, b) not in self.nodes:
            self.nodes[a, b] = (np.bitwise_or.reduce(self.bits[a:b]), self.sizes[a:b].min(), self.sizes[a:b].max(),
                                self.spare[a:b].max())
        return self.nodes[a, b]

    def join_within(self, a: int, b: int) -> None:
        if b - a <= LEAF:
            self.compare(a, b, a, b)
        else:
            middle = (a + b) // 2
            self.join_within(a, middle)
            self.join_within(middle, b)
            self.join_between(a, middle, middle, b)

    def join_between(self, a: int, b: int, c: int, d: int) -> None:
        first = self.labels[a]
        if (self.labels[a:b] == first).all() and (self.labels[c:d] == first).all():
            return
        (bits, low, high, spare), (bits2, low2, high2, spare2) = self.node(a, b), self.node(c, d)
        share, of = PERCENT_SHARED
        if of * high < share * low2 or of * high2 < share * low:
            return
        overlap = int(np.bitwise_count(bits & bits2).sum()) + min(spare, spare2)
        if overlap * (of + share) < share * (low + low2):  # an overlap i of sets x and y needs i >= share (x + y - i)
            return
        if b - a <= LEAF and d - c <= LEAF:
            self.compare(a, b, c, d)
        elif b - a >= d - c:
            self.join_between(a, (a + b) // 2, c, d)
            self.join_between((a + b) // 2, b, c, d)
        else:
            self.join_between(a, b, c, (c + d) // 2)
            self.join_between(a, b, (c + d) // 2, d)

    def compare(self, a: int, b: int, c: int, d: int) -> None:
        share, of = PERCENT_SHARED
        overlap = (np.bitwise_count(self.bits[a:b, None] & self.bits[None, c:d]).sum(2, dtype=np.int64)
                   + np.minimum(self.spare[a:b, None], self.spare[None, c:d]))
        total = self.sizes[a:b, None] + self.sizes[None, c:d]
        rows, columns = np.nonzero((overlap * (of + share) >= share * total)
                                   & (self.labels[a:b, None] != self.labels[None, c:d]))
        for i, j in zip(rows + a, columns + c):
            if self.labels[i] != self.labels[j]:
                both = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
                if of * both >= share * (self.sizes[i] + self.sizes[j] - both):
                    self.labels[self.labels == self.labels[j]] = self.labels[i]


def link_groups(members: DataFrame) -> DataFrame:
    """Links that join the members of each task into components: a, b.

    `members` has the columns task, id, label and text. Members with equal labels count as joined.
    """
    def links(ids: list[int], labels: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        tree = SignatureTree(sets, np.array(labels))
        ordered = np.array(ids)[tree.order]
        firsts = ordered[np.unique(tree.labels, return_index=True)[1]][np.unique(tree.labels, return_inverse=True)[1]]
        return pa.RecordBatch.from_arrays([pa.array(ordered, pa.int64()), pa.array(firsts, pa.int64())], ["a", "b"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, labels, sets = None, [], [], []
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(3)), shingle_sets(batch.column(3)))
            for now, member, label, shingles in rows:
                if now != task and ids:
                    yield links(ids, labels, sets)
                    ids, labels, sets = [], [], []
                task = now
                ids.append(member)
                labels.append(label)
                sets.append(shingles)
        if ids:
            yield links(ids, labels, sets)

    tasks = members.select("task", "id", "label", "text").repartition("task").sortWithinPartitions("task")
    return tasks.mapInArrow(read, "a long, b long").where("a <> b")


def join_large_groups(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links within groups that are split into `parts`. `members` has the columns id, group, parts."""
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    order = Window.partitionBy("group").orderBy(F.xxhash64("id"), "id")
    shared = (members.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SHARED_MEMBERS)
              .select("id", "group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    spread = members.select("id", "group", part.alias("part")).unionByName(shared).distinct()
    task = F.concat_ws("/", "group", "part")
    first = stage_table(link_groups(spread.select(task.alias("task"), "id", F.col("id").alias("label")).join(texts, "id")), "links")

    found = connected_components(first)
    labelled = stage_table(members.join(found.withColumnRenamed("node", "id"), "id", "left")
                           .select("id", "group", "parts", part.alias("part"), F.coalesce("component", "id").alias("label")), "labelled")
    sizes = labelled.groupBy("group", "label").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("group").agg(F.max_by("label", F.struct("n", "label")).alias("largest"))
    labelled = stage_table(labelled.join(F.broadcast(largest), "group").withColumn("outside", F.col("label") != F.col("largest")), "labelled")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    # Part i of all members meets part j of those outside the largest component.
    meeting = (labelled.join(labelled.where("outside").select("group", F.col("part").alias("other")).distinct(), "group")
               .select("id", "group", "label", "part", "other")
               .unionByName(labelled.where("outside").select("id", "group", "label", F.col("part").alias("mine"), every)
                            .select("id", "group", "label", F.col("other").alias("part"), F.col("mine").alias("other")))).distinct()
    second = link_groups(meeting.select(F.concat_ws("/", "group", "part", "other").alias("task"), "id", "label").join(texts, "id"))
    return first.unionByName(second)


def similar_documents(docs: DataFrame, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """Components of documents of `docs` (doc_id, text) that share at least 80% of their word 5-grams.

    Returns one row per document: doc_id, n_shingles (size of its set of shingles) and
    component_id, the smallest doc_id that links reach from it. Documents with fewer than five
    words have their whole word sequence as one shingle. A null text, or one without words, has no
    shingles and links with nothing. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    documents = stage_table(summarise(docs), "shingle-summaries")
    classes = stage_table(documents.where("n_shingles > 0").groupBy("set_digest").agg(
        F.min(F.struct("doc_id", "n_shingles", "bands")).alias("one"), F.count(F.lit(1)).alias("n"))
        .select("set_digest", F.col("one.doc_id").alias("id"), "one.n_shingles", "one.bands", "n"), "shingle-classes")

    banded = classes.select("id", F.explode("bands").alias("band"))
    leaders = stage_table(banded.groupBy("band").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1"), "bands")
    candidates = connected_components(join_by_key(banded, leaders, ["band"], "n").select(F.col("id").alias("a"), F.col("leader").alias("b")))
    members = candidates.select(F.col("node").alias("id"), F.col("component").alias("group"))
    members = stage_table(members.unionByName(members.select(F.col("group").alias("id"), "group").distinct())
                          .join(classes.select("id", "n_shingles"), "id"), "candidates")
    groups = members.groupBy("group").agg(F.ceil(F.sum("n_shingles") / task_shingles).alias("parts"))
    large = stage_table(groups.where("parts > 1"), "large-groups")
    # Texts meet their groups in a shuffle at every size, so that small and large corpora run alike.
    texts = docs.withColumnRenamed("doc_id", "id").hint("shuffle_merge")
    links = link_groups(members.join(large, "group", "left_anti").select(F.col("group").alias("task"), "id", F.col("id").alias("label"))
                        .join(texts, "id"))
    if not large.isEmpty():
        links = links.unionByName(join_large_groups(members.join(large, "group").select("id", "group", "parts"), texts))
    found = connected_components(links).withColumnRenamed("node", "id")
    labelled = stage_table(classes.select("set_digest", "id", "n").join(found, "id", "left")
                           .select("set_digest", "n", F.coalesce("component", "id").alias("component_id")), "components")
    return (join_by_key(documents.select("doc_id", "n_shingles", "set_digest"), labelled, ["set_digest"], "n", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
