"""Exact deduplication with counting quotient filters.

Each map task puts the 64-bit fingerprints of its texts into counting quotient filters: the high
bits of a fingerprint, its quotient, say where it belongs, and only the rest, its remainder, is
stored, in sorted order and with a count. Filters of the same slice of the fingerprint range merge
without loss by merging their sorted remainders and adding counts. Fingerprints that were seen more
than once lead to the texts that may be equal, which are then compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.words import ascii_lower
from cinelytics.operators.skew import join_by_key
from cinelytics.session import stage_table

# Fingerprints of one slice of the range that one merge task holds, on average.
SLICE_ROWS = 500_000
# Texts of one fingerprint that a task compares, on average.
COMPARED_ROWS = 1000
# Size of the filter that all tasks get to leave texts where they are: 8 MiB, however many texts there are.
FILTER_BITS = 2**26


def build_filter(fingerprints: np.ndarray, counts: np.ndarray, slice_bits: int) -> tuple[bytes, bytes, bytes]:
    """Pack sorted distinct fingerprints that share their `slice_bits` top bits.

    Returns the run lengths of the quotients in unary, the remainders in as few bytes as hold them,
    and the counts above one with their places.
    """
    quotient_bits = max(1, int(len(fingerprints)).bit_length())
    remainder_bits = 64 - slice_bits - quotient_bits
    inner = fingerprints & np.uint64(2**(64 - slice_bits) - 1)
    quotients = (inner >> np.uint64(remainder_bits)).astype(np.int64)
    runs = np.zeros(2**quotient_bits + len(inner), bool)
    runs[quotients + np.arange(len(inner))] = True  # a one for each remainder, a zero after each quotient
    width = -(-remainder_bits // 8)
    remainders = (inner & np.uint64(2**remainder_bits - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    repeated = np.flatnonzero(counts > 1)
    return (np.packbits(runs).tobytes(), np.ascontiguousarray(remainders).tobytes(),
            np.concatenate([repeated, counts[repeated]]).astype("<i8").tobytes())


def read_filter(n: int, slice_id: int, slice_bits: int, runs: bytes, remainders: bytes,
                repeated: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints and their counts that `build_filter` packed."""
    quotient_bits = max(1, int(n).bit_length())
    remainder_bits = 64 - slice_bits - quotient_bits
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(runs, np.uint8), count=2**quotient_bits + n))
    quotients = (ones - np.arange(n)).astype(np.uint64)
    wide = np.zeros((n, 8), np.uint8)
    wide[:, :-(-remainder_bits // 8)] = np.frombuffer(remainders, np.uint8).reshape(n, -1)
    top = np.uint64(slice_id << (64 - slice_bits)) if slice_bits else np.uint64(0)
    counts = np.ones(n, np.int64)
    places = np.frombuffer(repeated, "<i8")
    counts[places[:len(places) // 2]] = places[len(places) // 2:]
    return top | (quotients << np.uint64(remainder_bits)) | wide.view("<u8")[:, 0], counts


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted fingerprints and add the counts of equal ones."""
    values, place = np.unique(np.concatenate([v for v, _ in parts]), return_inverse=True)
    return values, np.bincount(place, np.concatenate([c for _, c in parts]), len(values)).astype(np.int64)


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """The values of the one bigint column of `fingerprints` that occur more than once: fingerprint, n.

    `rows` is the number of rows, from which follows into how many slices the range is cut.
    """
    slice_bits = max(5, (rows // SLICE_ROWS).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
        values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *seen]), return_counts=True)
        slices = (values >> np.uint64(64 - slice_bits)).astype(np.int64)
        edges = np.searchsorted(slices, np.arange(2**slice_bits + 1))
        filled = [(k, a, b) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
        packed = [build_filter(values[a:b], counts[a:b], slice_bits) for _, a, b in filled]
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _, _ in filled], pa.int32()), pa.array([b - a for _, a, b in filled], pa.int64()),
             *(pa.array([p[i] for p in packed], pa.binary()) for i in range(3))],
            ["slice", "n", "runs", "remainders", "repeated"])

    def merge(key: tuple, filters: pd.DataFrame) -> pd.DataFrame:
        values, counts = merge_counts([read_filter(f.n, f.slice, slice_bits, f.runs, f.remainders, f.repeated)
                                       for f in filters.itertuples()])
        return pd.DataFrame({"fingerprint": values[counts > 1].view(np.int64), "n": counts[counts > 1]})

    return (fingerprints.mapInArrow(build, "slice int, n long, runs binary, remainders binary, repeated binary")
            .groupBy("slice").applyInPandas(merge, "fingerprint long, n long"))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """doc_id, text (null as empty) and text_key, 16 bytes of the SHA-256 digest of the text as it is."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_key", F.unhex(F.substring(F.sha2("text", 256), 1, 32)))


def hash_texts(texts: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """doc_id and text_key as they are, and of the text with A-Z in lower case the SHA-256 digest and a fingerprint of so many bits.

    The texts themselves are not returned: a Python worker that writes as much as it reads can block on both sides.
    """
    mask = np.uint64(2**64 - 2**(64 - fingerprint_bits))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # bytes.lower() changes A-Z only.
            digests = [hashlib.sha256(t.as_py().lower()).digest() for t in batch.column(2).cast(pa.large_binary())]
            prints = (np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)[:, 0] & mask).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints), pa.array(digests, pa.binary())],
                                             ["doc_id", "text_key", "fingerprint", "digest"])

    return texts.select("doc_id", "text_key", "text").mapInArrow(digest, "doc_id long, text_key binary, fingerprint long, digest binary")


def likely_texts(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of `texts` whose text_key is in `keys`, and a few others.

    Each key sets one bit of a filter, which is small enough for every task. So no text moves to be looked up.
    """
    place = F.pmod(F.xxhash64("text_key"), F.lit(FILTER_BITS))
    bucket, bit = F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit")
    bits = stage_table(keys.select(bucket, bit).groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")), "text-filter")
    byte = F.conv(F.hex(F.substring("bits", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (texts.select("*", bucket, bit).join(F.broadcast(bits), "bucket")
            .where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select(*texts.columns))


def suspected_texts(texts: DataFrame, hashed: DataFrame, repeated: DataFrame) -> DataFrame:
    """The rows of `texts` whose fingerprint is in `repeated`: doc_id, digest, fingerprint, n and text with A-Z in lower case.

    The keys alone, which are small, pick the texts; only picked ones move.
    """
    keys = stage_table(join_by_key(hashed, repeated, ["fingerprint"], "n").groupBy("text_key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.first("digest").alias("digest"), F.first("fingerprint").alias("fingerprint"), F.first("n").alias("n")),
        "suspected-keys")
    picked = stage_table(likely_texts(texts, keys), "picked-texts")
    return join_by_key(picked, keys, ["text_key"], "n_rows").select("doc_id", "digest", "fingerprint", "n", ascii_lower(F.col("text")).alias("text"))


def match_texts(suspects: DataFrame) -> DataFrame:
    """Find the equal texts among `suspects` (doc_id, digest, fingerprint, n, text), where n rows share a fingerprint.

    Every text is compared with the one of the largest doc_id that has its fingerprint, byte by byte. Those that differ from it
    go on to the next round, among themselves. Returns each row's doc_id and digest, with that largest doc_id as keep_id.
    Texts of a frequent fingerprint are compared in many tasks, each with a copy of the one text.
    """
    matched = None
    slots = F.ceil(F.col("n") / COMPARED_ROWS).cast("int")
    while True:
        heads = (suspects.groupBy("fingerprint").agg(F.max("doc_id").alias("keep_id"), F.max_by("text", "doc_id").alias("head"), F.max(slots).alias("slots"))
                 .select("fingerprint", "keep_id", "head", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("slot")))
        compared = stage_table(suspects.withColumn("slot", F.pmod(F.xxhash64("doc_id", "digest"), slots).cast("int")).join(heads, ["fingerprint", "slot"])
                               .withColumn("equal", F.col("text") == F.col("head"))
                               .select("doc_id", "digest", "fingerprint", "n", "keep_id", "equal", F.when(~F.col("equal"), F.col("text")).alias("text")), "compared-texts")
        equal = compared.where("equal").select("doc_id", "digest", "keep_id")
        matched = equal if matched is None else matched.unionByName(equal)
        suspects = compared.where("NOT equal").select("doc_id", "digest", "fingerprint", "n", "text")
        if suspects.isEmpty():
            return matched


def exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Group the documents of `docs` (doc_id, text) whose texts differ at most in the case of A-Z.

    Returns one row per document: doc_id, keep_id (the largest doc_id of its group, which stays),
    group_size, kept and text_sha256 (of the text with A-Z in lower case). A null text counts as
    empty, and empty texts are equal to each other. A row that comes twice counts twice, and each of its rows is
    returned. An empty table gives no rows. Shorter fingerprints give the same result in more rounds.
    """
    texts = keyed_texts(docs)
    hashed = stage_table(hash_texts(texts, fingerprint_bits), "text-hashes")
    repeated = stage_table(repeated_fingerprints(hashed.select("fingerprint"), hashed.count()), "repeated-fingerprints")
    suspects = stage_table(suspected_texts(texts, hashed, repeated), "suspected-texts")
    matched = match_texts(suspects)
    groups = stage_table(matched.groupBy("digest", "keep_id").agg(F.count(F.lit(1)).alias("group_size")), "equal-texts")
    single = (join_by_key(hashed.drop("text_key"), repeated, ["fingerprint"], "n", "left").where("n IS NULL")
              .select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")))
    return (join_by_key(matched, groups, ["digest", "keep_id"], "group_size").select(*single.columns).unionByName(single)
            .select("doc_id", "keep_id", "group_size", (F.col("keep_id") == F.col("doc_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
