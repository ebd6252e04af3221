"""Removal of passages that repeat across documents, byte by byte.

A byte is removed when a string of `LENGTH` bytes covers it that also starts in a document with a
smaller id. All strings of that length are judged, though few of them travel:

* Every string contains an anchor, its 20-byte piece with the smallest hash. Equal strings have equal
  anchors, and there is one anchor for about sixteen bytes of text.
* First pass: anchors are looked up together with the text around them. Where all of it also
  lies in an earlier document, all of it is removed.
* Second pass: where the same anchor lies in different surroundings, as at the edges of a shared
  passage, the strings around it are looked up one by one.

Lookups go from buckets of documents to slices of the hash range. A bucket asks once for each distinct
hash, so a passage that a third of all documents share costs a slice no more than one row a
bucket. The answer is one bit: whether the bucket itself holds the first document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.words import chunks, mix, power_table
from cinelytics.session import stage_table

LENGTH = 50
ANCHOR = 20
WINDOW = LENGTH - ANCHOR + 1
# Text whose documents ask together, and text whose anchors one slice answers for. A task needs about 30 times as much memory
# as a bucket has text.
BUCKET_BYTES = 3 << 20
SLICE_BYTES = 6 << 20
CHUNK = 1 << 18

_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _over_window(values: np.ndarray, best: np.ufunc) -> np.ndarray:
    """`best` of every `WINDOW` consecutive values."""
    width = 1
    while width * 2 <= WINDOW:
        values = best(values[:-width], values[width:])
        width *= 2
    return best(values[:len(values) - WINDOW + width], values[WINDOW - width:]) if width < WINDOW else values


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power_table("repeats up", _BASE, len(data))[:len(data)], out=sums[1:])
    return sums


def _hash(sums: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of the strings from a to b."""
    return mix((sums[b] - sums[a]) * power_table("repeats down", _INVERSE, len(sums))[a] + (b - a).astype(np.uint64))


@dataclass
class Lookup:
    """Distinct keys of a bucket in order, the smallest document of each, and the key of each of its places."""

    keys: np.ndarray
    around: np.ndarray
    first: np.ndarray
    group: np.ndarray

    @staticmethod
    def of(keys: np.ndarray, around: np.ndarray, ids: np.ndarray) -> Lookup:
        order = np.lexsort((ids, around, keys))
        k, s = keys[order], around[order]
        new = np.ones(len(k), bool)
        new[1:] = (k[1:] != k[:-1]) | (s[1:] != s[:-1])
        group = np.empty(len(k), np.int64)
        group[order] = np.cumsum(new) - 1
        return Lookup(k[new], s[new], ids[order][new], group)

    def questions(self, kind: int, bucket: int, slices: int) -> list[dict]:
        """What to ask each slice. Columns of bytes compress well, as keys are sorted and ids are small."""
        slice_of = ((self.keys >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)
        edges = np.searchsorted(slice_of, np.arange(slices + 1))
        pack = lambda x: x.view(np.uint8).reshape(len(x), -1).T.tobytes()
        return [{"kind": kind, "bucket": bucket, "slice": i, "keys": pack(self.keys[a:b]), "around": pack(self.around[a:b]),
                 "first": pack(self.first[a:b])} for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]

    def answers(self, table: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Whether this bucket holds the first document of each key, and whether the key has other surroundings."""
        rows = sorted((r for r in table.to_pylist() if r["kind"] == kind), key=lambda r: r["slice"])
        bits = [np.unpackbits(np.frombuffer(r[name], np.uint8), count=r["n"]).astype(bool) for name in ("is_first", "varied") for r in rows]
        both = np.concatenate([np.zeros(0, bool), *bits])
        return both[:len(self.keys)], both[len(self.keys):]


QUESTIONS = "kind int, bucket int, slice int, keys binary, around binary, first binary"
ANSWERS = "kind int, bucket int, slice int, n long, is_first binary, varied binary"


def _answer(asked: pa.Table) -> pa.Table:
    """Answer the questions of all buckets to one slice."""
    unpack = lambda name, kind: [np.ascontiguousarray(np.frombuffer(x.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1).T)
                                 .view(kind)[:, 0] for x in asked[name]]
    parts = unpack("keys", np.uint64)
    keys, around, first = np.concatenate(parts), np.concatenate(unpack("around", np.uint64)), np.concatenate(unpack("first", np.int64))
    order = np.lexsort((first, around, keys))
    k, s, ids = keys[order], around[order], first[order]
    other_key = np.append(True, k[1:] != k[:-1])
    new = other_key | np.append(True, s[1:] != s[:-1])
    is_first, varied = np.empty(len(k), bool), np.empty(len(k), bool)
    is_first[order] = ids == ids[new][np.cumsum(new) - 1]
    varied[order] = (np.add.reduceat(new, np.flatnonzero(other_key), dtype=np.int64) > 1)[np.cumsum(other_key) - 1]
    edges = np.cumsum([0, *map(len, parts)])
    bits = lambda x: pa.array([np.packbits(x[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())
    return pa.table({"kind": asked["kind"], "bucket": asked["bucket"], "slice": asked["slice"],
                     "n": pa.array([len(p) for p in parts], pa.int64()), "is_first": bits(is_first), "varied": bits(varied)})


class Bucket:
    """Documents whose repeats are looked up together. Places count bytes from the start of the bucket."""

    def __init__(self, ids: pa.Array, text: pa.Array):
        self.ids = ids.to_numpy(zero_copy_only=False).astype(np.int64)
        self.chunks, self.minima, self.begins = list(chunks(text, CHUNK)), [], []
        found, at = [], 0
        for chunk in self.chunks:
            self.begins.append(at)
            at += len(chunk.data)
            n = len(chunk.data)
            if n < LENGTH:
                self.minima.append(np.zeros(0, np.uint64))
                continue
            sums, starts = _prefix_sums(chunk.data), np.arange(n - ANCHOR + 1)
            pieces = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * power_table("repeats down", _INVERSE, n)[:len(starts)]) | np.uint64(1)
            smallest = _over_window(pieces, np.minimum)
            for end in chunk.offsets[1:-1]:  # strings must end within their document
                smallest[max(0, end - LENGTH + 1):end] = 0
            self.minima.append(smallest)
            padded = np.zeros(len(smallest) + 2 * (WINDOW - 1), np.uint64)
            padded[WINDOW - 1:WINDOW - 1 + len(smallest)] = smallest
            places = np.flatnonzero(_over_window(padded, np.maximum) == pieces)
            row = np.searchsorted(chunk.offsets, places, "right") - 1
            low = np.maximum(places - WINDOW + 1, chunk.offsets[row])
            high = np.minimum(places + LENGTH, chunk.offsets[row + 1])
            around = _hash(sums, low, high) ^ mix((places - low).astype(np.uint64))
            found.append((self.begins[-1] + places, pieces[places], around, chunk.first + row,
                          self.begins[-1] + low, self.begins[-1] + high))
        self.size = at
        kinds = (np.int64, np.uint64, np.uint64, np.int64, np.int64, np.int64)
        self.places, self.pieces, around, self.rows, self.low, self.high = (
            np.concatenate([np.zeros(0, kind), *(f[i] for f in found)]) for i, kind in enumerate(kinds))
        self.anchors = Lookup.of(self.pieces, around, self.ids[self.rows])

    def judge_anchors(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Which anchors lie in text that an earlier document has too, and which need a closer look."""
        is_first, varied = self.anchors.answers(answers, 1)
        group = self.anchors.group
        repeated = (self.ids[self.rows] > self.anchors.first[group]) | ~is_first[group]
        return repeated, varied[group] & ~repeated

    def strings_around(self, wanted: np.ndarray) -> tuple[np.ndarray, Lookup]:
        """Places of all strings whose anchor is wanted, and their lookup."""
        places, hashes, rows = [], [], []
        edges = np.searchsorted(self.places, [*self.begins, self.size])
        for i, (chunk, smallest) in enumerate(zip(self.chunks, self.minima)):
            mine = slice(edges[i], edges[i + 1])
            chosen = np.flatnonzero(wanted[mine]) + edges[i]
            if len(chosen):
                pieces = np.full(len(smallest) + WINDOW - 1, 2**64 - 1, np.uint64)
                pieces[self.places[chosen] - self.begins[i]] = self.pieces[chosen]
                found = np.flatnonzero((_over_window(pieces, np.minimum) == smallest) & (smallest > 0))
                places.append(found + self.begins[i])
                hashes.append(_hash(_prefix_sums(chunk.data), found, found + LENGTH))
                rows.append(np.searchsorted(chunk.offsets, found, "right") - 1 + chunk.first)
        places, hashes, rows = (np.concatenate([np.zeros(0, kind), *x]) for kind, x in
                                ((np.int64, places), (np.uint64, hashes), (np.int64, rows)))
        return places, Lookup.of(hashes, np.zeros(len(hashes), np.uint64), self.ids[rows])

    def removed(self, answers: pa.Table) -> np.ndarray:
        """A flag for every byte."""
        repeated, unclear = self.judge_anchors(answers)
        places, strings = self.strings_around(unclear)
        is_first, _ = strings.answers(answers, 2)
        again = np.searchsorted(np.cumsum([0, *(len(c.data) for c in self.chunks)]), places, "right") - 1
        owner = np.zeros(len(places), np.int64)
        for i in np.unique(again):
            here = again == i
            owner[here] = np.searchsorted(self.chunks[i].offsets, places[here] - self.begins[i], "right") - 1 + self.chunks[i].first
        covered = places[(self.ids[owner] > strings.first[strings.group]) | ~is_first[strings.group]]
        change = np.zeros(self.size + 1, np.int32)
        for begins, ends in ((self.low[repeated], self.high[repeated]), (covered, covered + LENGTH)):
            change += np.bincount(begins, minlength=self.size + 1).astype(np.int32) - np.bincount(ends, minlength=self.size + 1).astype(np.int32)
        return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Remove from each text of `docs` (doc_id, text) the bytes of strings that an earlier document has.

    Returns one row per document: doc_id, n_bytes, removed (an array of the start and end of each
    maximal removed run, in bytes of the UTF-8 text) and kept (the remaining bytes). Texts are
    compared as they came, not as they are after removal. A null text counts as empty. An empty
    table gives no rows.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, slices = max(8, total // bucket_bytes + 1), max(8, total // SLICE_BYTES + 1)
    texts = docs.select(F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(buckets)).cast("int").alias("bucket"),
                        F.col("doc_id").cast("long").alias("doc_id"), "text")

    def ask_anchors(key: tuple, table: pa.Table) -> pa.Table:
        bucket = _open(table)
        return _questions(bucket.anchors.questions(1, key[0].as_py(), slices))

    def ask_strings(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        bucket = _open(table)
        return _questions(bucket.strings_around(bucket.judge_anchors(answers)[1])[1].questions(2, key[0].as_py(), slices))

    def keep(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        bucket = _open(table)
        gone = bucket.removed(answers)
        sizes, spans, kept = [], [], []
        for chunk, at in zip(bucket.chunks, bucket.begins):
            for a, b in zip(chunk.offsets[:-1], chunk.offsets[1:]):
                flags = gone[at + a:at + b]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).view(np.int8)))
                sizes.append(b - a)
                spans.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
                kept.append(chunk.data[a:b][~flags].tobytes())
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"doc_id": pa.array(bucket.ids), "n_bytes": pa.array(sizes, pa.int64()), "removed": pa.array(spans, span),
                         "kept": pa.array(kept, pa.binary())})

    asked = texts.groupBy("bucket").applyInArrow(ask_anchors, QUESTIONS)
    answers = stage_table(asked.groupBy("slice").applyInArrow(_answer, ANSWERS), "anchor-answers")
    asked = texts.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(ask_strings, QUESTIONS)
    answers = answers.unionByName(stage_table(asked.groupBy("slice").applyInArrow(_answer, ANSWERS), "string-answers"))
    return texts.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(
        keep, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def _open(table: pa.Table) -> Bucket:
    return Bucket(table["doc_id"].combine_chunks(), table["text"].cast(pa.large_string()).combine_chunks())


def _questions(rows: list[dict]) -> pa.Table:
    kinds = [("kind", pa.int32()), ("bucket", pa.int32()), ("slice", pa.int32()), ("keys", pa.binary()), ("around", pa.binary()), ("first", pa.binary())]
    return pa.Table.from_pylist(rows, pa.schema(kinds))
