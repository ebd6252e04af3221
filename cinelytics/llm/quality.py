"""Quality scores from statistics of a document.

Random Fourier features of the statistics stand in for a Gaussian kernel, so that ridge regression on them
is kernel regression whose cost does not grow with the number of documents. Every task adds up its part
of the normal equations; their sum gives the weights. A rising step function fitted to the labels (isotonic
regression) turns the regression's values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.split import bounded_sample
from cinelytics.llm.words import chunks, word_hashes, word_spans
from cinelytics.session import stage_table

# The model learns from about this many labelled documents at most, in this many tasks.
FIT_ROWS = 100_000
FIT_TASKS = 16
FEATURES = 300
RIDGE = 0.3
STEPS = 2000

_KIND = np.zeros(256, np.int64)  # kinds of bytes: other marks, lower case, upper case, digits, white space, sentence marks, beyond ASCII
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), (32, *range(9, 14)), b".,;:!?'\"()-", range(128, 256)), 1):
    _KIND[list(_bytes)] = _kind
STATISTICS = 18


def statistics(text: pa.Array) -> np.ndarray:
    """One row of statistics for each text; zeros for a text without words."""
    rows = []
    for chunk in chunks(text):
        starts, ends, before = word_spans(chunk)
        hashes, lengths = word_hashes(chunk, starts, ends), ends - starts
        kinds, breaks = _KIND[chunk.data], np.flatnonzero(chunk.data == 10)
        lines = np.searchsorted(breaks, chunk.offsets)
        for row in range(chunk.rows):
            a, b, i, j = *before[row:row + 2], *chunk.offsets[row:row + 2]
            if a == b:
                rows.append(np.zeros(STATISTICS))
                continue
            words, sizes, n = hashes[a:b], lengths[a:b], b - a
            shares = np.bincount(kinds[i:j], minlength=7) / (j - i)
            _, often = np.unique(words, return_counts=True)
            last = kinds[ends[a:b] - 1]
            rows.append(np.array([
                np.log1p(n), sizes.mean(), sizes.std(), len(often) / n, often.max() / n, np.log(n / len(often)), (words[1:] == words[:-1]).mean() if n > 1 else 0,
                (sizes == 1).mean(), (lines[row + 1] - lines[row]) / n, (last == 0).mean(), (last == 5).mean(), *shares]))
    return np.array(rows).reshape(-1, STATISTICS)


@dataclass
class Model:
    centre: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    steps: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.centre) / self.scale, -6, 6)
        return np.hstack([np.cos(z @ self.waves + self.shifts) * np.sqrt(2 / FEATURES), np.ones((len(x), 1))])

    def step(self, x: np.ndarray) -> np.ndarray:
        """Which step of the calibration the regression's value is on: they run from -0.5 to 1.5."""
        return np.clip((self.features(x) @ self.weights + 0.5) / 2 * STEPS, 0, STEPS - 1).astype(np.int64)


def rising_means(positive: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to positive / total, weighted by total. Steps without rows take their neighbours' value."""
    blocks: list[list[float]] = []
    for p, n in zip(positive, total):
        blocks.append([p, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            p2, n2, k2 = blocks.pop()
            blocks[-1] = [blocks[-1][0] + p2, blocks[-1][1] + n2, blocks[-1][2] + k2]
    return np.repeat([p / n if n else 0.0 for p, n, _ in blocks], [k for *_, k in blocks])


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(statistics(batch.column(1))), pa.list_(pa.float64()))], ["doc_id", "measures"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, "doc_id long, measures array<double>")


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return np.array(batch.column(0).to_pylist()).reshape(-1, STATISTICS), batch.column(1).to_numpy(zero_copy_only=False).astype(float)


def fit(measured: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Model:
    """Learn from `measured` (doc_id, measures) and `labels` (doc_id, label 0 or 1). Null labels are left out."""
    known = measured.join(labels.where("label is not null").select("doc_id", "label"), "doc_id")
    known = stage_table(bounded_sample(known, rows).select("measures", "label").repartition(FIT_TASKS), "labelled-measures")

    def add_up(part) -> list[np.ndarray]:
        """Sum what `part` makes of each batch, first within tasks and then over the few tasks there are."""
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = [sum(x) for x in zip(*(part(*_columns(b)) for b in batches if b.num_rows))]
            yield pa.RecordBatch.from_arrays([pa.array([np.asarray(t, float).tobytes()], pa.binary()) for t in totals] or [pa.array([], pa.binary())] * 2, ["a", "b"])

        found = [(np.frombuffer(bytes(r.a)), np.frombuffer(bytes(r.b))) for r in known.mapInArrow(read, "a binary, b binary").collect()]
        return [sum(x) for x in zip(*found)] if found else []

    rng = np.random.default_rng(8)
    model = Model(np.zeros(STATISTICS), np.ones(STATISTICS), rng.normal(0, 0.35, (STATISTICS, FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES),
                  np.zeros(FEATURES + 1), np.full(STEPS, 0.5))
    moments = add_up(lambda x, y: (np.vstack([x, x**2]).reshape(2, -1, STATISTICS).sum(1), np.array([len(x)])))
    if not moments:
        return model
    n = moments[1][0]
    model.centre, squares = moments[0].reshape(2, STATISTICS) / n
    model.scale = np.sqrt(np.maximum(squares - model.centre**2, 1e-12)) + 1e-3
    left, right = add_up(lambda x, y: ((z := model.features(x)).T @ z, z.T @ y))
    model.weights = np.linalg.solve(left.reshape(FEATURES + 1, -1) + RIDGE * np.eye(FEATURES + 1), right)
    positive, total = add_up(lambda x, y: (np.bincount(s := model.step(x), y, STEPS), np.bincount(s, minlength=STEPS)))
    model.steps = rising_means(positive, total)
    return model


def score_quality(measured: DataFrame, model: Model) -> DataFrame:
    """How likely each document of `measured` (doc_id, measures) has label 1: doc_id and score (0 to 1).

    Without any label to learn from, all scores are 0.5. Texts without words are scored like others.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).to_pylist()).reshape(-1, STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.steps[model.step(x)])], ["doc_id", "score"])

    return measured.select("doc_id", "measures").mapInArrow(read, "doc_id long, score double")
