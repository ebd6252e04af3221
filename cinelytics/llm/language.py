"""Language identification with error-correcting output codes.

Every language has a codeword. For each of its bits, a classifier over byte trigrams tells the languages
with a one from those with a zero. Decoding adds up, for each language, the losses of its bits, weighted by
how well each classifier separates the languages, and chooses the codeword with the smallest sum.
One or two wrong bits do not change the choice. If two codewords are almost as near, the text is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.split import bounded_sample
from cinelytics.llm.words import Chunk, chunks

TABLE_BITS = 15
# The model learns from about this many labelled documents at most.
FIT_ROWS = 20_000
FIT_TASKS = 16
UNKNOWN = "und"
AMBIGUOUS_BELOW = 0.6
# Bytes of text that are looked up at once.
STEP_BYTES = 1 << 19
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def trigrams(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Table places of the byte trigrams of a chunk, with a space around each text, and where each document's begin."""
    space = np.uint8(32)
    data = np.insert(chunk.data, np.repeat(chunk.offsets, 2)[1:-1], space)
    data = _LOWER[np.concatenate([[space], data, [space]])]
    codes = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(2654435761) >> np.uint32(32 - TABLE_BITS)
    return codes, chunk.offsets[:-1] + 2 * np.arange(chunk.rows)


def codewords(n: int) -> np.ndarray:
    """A row of -1 and 1 for each of n languages: all ways to split up to six languages, drawn ones for more."""
    if n <= 6:
        splits = np.arange(1, max(1, 2 ** (n - 1)))
        return np.where(splits[None] >> np.arange(n)[:, None] & 1, 1.0, -1.0)
    return np.random.default_rng(3).choice([-1.0, 1.0], (n, 15 * n.bit_length()))


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    importance: np.ndarray

    def decode(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest codeword for each row of classifier outputs, and how sure it is, from 0 to 1."""
        loss = np.logaddexp(0, -bits[:, None] * self.codes[None]) @ self.importance
        odds = np.exp(-(loss - loss.min(1, keepdims=True)))
        return loss.argmin(1), odds.max(1) / odds.sum(1)


def fit(labelled: DataFrame, rows: int = FIT_ROWS) -> Model:
    """Learn from `labelled` (doc_id, text, lang). Rows without a language are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                codes, begins = trigrams(chunk)
                for row, (a, b) in enumerate(zip(begins, np.append(begins[1:], len(codes)))):
                    lang = batch.column(1)[chunk.first + row].as_py()
                    totals.setdefault(lang, np.zeros(2**TABLE_BITS))[:] += np.bincount(codes[a:b], minlength=2**TABLE_BITS)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["lang", "n"])

    # Few tasks and few languages, so the counts that come to the driver are bounded.
    sample = bounded_sample(labelled.where("lang is not null and text is not null"), rows).select("text", "lang").repartition(FIT_TASKS)
    totals: dict[str, np.ndarray] = {}
    for r in sample.mapInArrow(count, "lang string, n binary").toLocalIterator():
        totals[r.lang] = totals.get(r.lang, 0) + np.frombuffer(bytes(r.n))
    languages = sorted(totals)
    codes = codewords(len(languages))
    shares = np.array([(totals[x] + 0.1) / (totals[x] + 0.1).sum() for x in languages]).reshape(len(languages), 2**TABLE_BITS)
    ones = codes.T > 0
    weights = np.log(np.array([shares[one].mean(0) / shares[~one].mean(0) for one in ones])).T.reshape(2**TABLE_BITS, codes.shape[1])
    # How far apart the classifier of a bit keeps its two sides, on average.
    importance = np.abs(shares @ weights).min(0, initial=1.0) + 0.1 if len(languages) else np.zeros(0)
    return Model(languages, codes, weights.astype(np.float32), importance / max(importance.sum(), 1e-9) * 2)


def _sums(weights: np.ndarray, codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The summed weights of each document's trigrams. A long text is added up in steps of bounded size."""
    if len(begins) > 1:
        return np.add.reduceat(weights[codes], begins, axis=0)
    return sum(weights[codes[a:a + STEP_BYTES]].sum(axis=0, keepdims=True, dtype=np.float64) for a in range(0, len(codes), STEP_BYTES))


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """The language of each text of `docs` (doc_id, text).

    Returns one row per document: doc_id, lang_pred (`und` if the text is null or has no letter, or
    the model knows no language), score (how sure the choice is, 0 to 1) and ambiguous (the text has
    letters, but no choice is sure). An empty table gives no rows.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1), STEP_BYTES):
                texts = batch.column(1).slice(chunk.first, chunk.rows)
                known = np.array([any(map(str.isalpha, t.as_py() or "")) for t in texts], bool)
                best, score = np.full(chunk.rows, len(names) - 1), np.zeros(chunk.rows)
                if model.languages:
                    codes, begins = trigrams(chunk)
                    # Spaces between documents stand in two trigrams that belong to no text.
                    sums = _sums(model.weights, codes, begins) if model.codes.shape[1] else np.zeros((chunk.rows, 0))
                    sizes = np.diff(np.append(begins, len(codes)))[:, None]
                    found, sure = model.decode(sums / np.sqrt(sizes))
                    best[known], score[known] = found[known], sure[known]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(chunk.first, chunk.rows), pa.array(names[best], pa.string()), pa.array(score),
                    pa.array(known & (score < AMBIGUOUS_BELOW))], ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        read, "doc_id long, lang_pred string, score double, ambiguous boolean")
