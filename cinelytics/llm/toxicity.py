"""Toxicity scores with a subsequence string kernel.

Two words are alike if they share subsequences of three letters, where gaps of up to two letters
count less. So an insult stays alike when letters are inserted or left out. Landmark words span the space in
which a support vector machine learns (the Nyström method). The kernel's features are few enough to write
out, so the trained machine folds into one weight for each subsequence, and scoring is a table lookup.

Labels are given for documents. Their sentences inherit them: words that sentences of toxic documents use
again and again, and those of clean ones hardly ever, are the positive examples; words of clean sentences
are the negative ones, and those that the machine first confuses with insults are learnt a second time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.split import bounded_sample
from cinelytics.session import stage_table

# The model learns from about this many labelled documents, and from this many words of each kind, at most.
FIT_ROWS = 40_000
FIT_WORDS = 30_000
INSULTS = 3_000
LANDMARKS = 200
MAX_GAP, GAP_WEIGHT = 3, 0.6
# The machine aims at 1 for insults and -1 for other words.
TOXIC_ABOVE = 0.5
CHUNK_BYTES = 1 << 19

_SPACE = 27
_LETTER = np.full(256, 31, np.int32)  # other characters
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_LETTER[[32, *range(9, 14)]] = _SPACE
_LETTER[48:58] = 28
_LETTER[128:] = 29 + np.arange(128) % 2
_STEPS = [(i, j, GAP_WEIGHT ** (i + j - 2)) for i in range(1, MAX_GAP + 1) for j in range(1, MAX_GAP + 1)]


def subsequences(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Begins, table places and weights of all three-letter subsequences within the words of a text.

    The text begins and ends with a space. The spaces around a word count as its letters.
    """
    letters = _LETTER[data]
    spaces = np.flatnonzero(letters == _SPACE)
    following = np.append(spaces, len(data))[np.searchsorted(spaces, np.arange(len(data)), "right")]
    reach = following - np.arange(len(data))
    for first, second, weight in _STEPS:
        begins = np.flatnonzero(reach >= first + second)
        yield begins, letters[begins] << 10 | letters[begins + first] << 5 | letters[begins + first + second], weight


def word_vectors(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, table places and values of the kernel features of words, with unit length."""
    data = np.frombuffer((" " + " ".join(words) + " ").encode(), np.uint8)
    spaces = np.flatnonzero(_LETTER[data] == _SPACE)
    found = [(np.searchsorted(spaces, b, "right") - 1, c, np.full(len(b), w)) for b, c, w in subsequences(data)]
    rows, places, values = (np.concatenate(x) for x in zip(*found))
    length = np.sqrt(np.bincount(rows, values**2, len(words)))
    return rows, places, values / length[rows]


@dataclass
class Model:
    table: np.ndarray
    bias: float
    weights: np.ndarray

    def chance(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))


def train_machine(insults: dict[str, int], clean: list[str]) -> tuple[np.ndarray, float]:
    """A weight for each subsequence, and the bias, of a support vector machine on landmark features.

    `insults` holds the number of documents of each, by which they count, with the most telling ones first.
    """
    often = np.array(list(insults.values()), float)
    insults = list(insults)
    landmarks = insults[:LANDMARKS * 3 // 4] + clean[:LANDMARKS // 4]

    def dense(words: list[str], table: np.ndarray) -> np.ndarray:
        rows, places, values = word_vectors(words)
        result = np.zeros((len(words), table.shape[1]))
        for start in range(0, len(rows), 20_000):
            part = slice(start, start + 20_000)
            order = np.argsort(rows[part], kind="stable")
            r = rows[part][order]
            edges = np.flatnonzero(np.append(True, r[1:] != r[:-1]))
            result[r[edges]] += np.add.reduceat(table[places[part][order]] * values[part][order, None], edges, axis=0)
        return result

    rows, places, values = word_vectors(landmarks)
    span = np.zeros((1 << 15, len(landmarks)))
    np.add.at(span, (places, rows), values)
    roots, vectors = np.linalg.eigh(span.T @ span)
    keep = roots > 1e-6
    basis = span @ (vectors[:, keep] / np.sqrt(roots[keep]))
    machine, bias, tried = np.zeros(keep.sum()), 0.0, clean[:6000]
    for turn in range(2):
        if turn:
            tried = clean[:6000] + [clean[i] for i in np.argsort(-(dense(clean, (basis @ machine)[:, None])[:, 0]))[:6000]]
        x = np.hstack([dense(insults + tried, basis), np.ones((len(insults) + len(tried), 1))])
        y = np.repeat([1.0, -1.0], [len(insults), len(tried)])
        share = np.concatenate([often / often.sum(), np.full(len(tried), 1 / len(tried))]) * 5000
        w = np.append(machine, bias)
        for _ in range(25):  # Newton steps for the squared hinge loss
            active = y * (x @ w) < 1
            xa, sa = x[active], share[active]
            new = np.linalg.solve((xa * sa[:, None]).T @ xa + 0.1 * np.eye(x.shape[1]), xa.T @ (sa * y[active]))
            if np.allclose(new, w, atol=1e-6):
                break
            w = new
        machine, bias = w[:-1], w[-1]
    return basis @ machine, bias


def respond(docs: DataFrame, table: np.ndarray, bias: float) -> DataFrame:
    """How the words of each document look to the machine: doc_id and a few numbers as `response`."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts, size, ids = [], [], 0, batch.column(0)
            for text in [*batch.column(1), None]:
                texts.append((text.as_py() or "").encode() if text is not None else None)
                size += len(texts[-1] or b"")
                if size > CHUNK_BYTES or texts[-1] is None:
                    texts = [t for t in texts if t is not None]
                    found += list(responses(texts, table, bias)) if texts else []
                    texts, size = [], 0
            yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.list_(pa.float64()))], ["doc_id", "response"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, "doc_id long, response array<double>")


def responses(texts: list[bytes], table: np.ndarray, bias: float) -> np.ndarray:
    """For each text: the strongest word, the logarithm of how many words look toxic, and of their share."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    spaces = np.flatnonzero(_LETTER[data] == _SPACE)
    value, length = np.zeros(len(data)), np.zeros(len(data))
    for begins, places, weight in subsequences(data):
        value[begins] += weight * table[places]
        length[begins] += weight**2
    length = np.add.reduceat(length, spaces)
    word = np.where(length > 0, np.add.reduceat(value, spaces) / np.sqrt(np.maximum(length, 1e-9)) + bias, -1.0)
    first = np.searchsorted(spaces, np.cumsum([0, *(len(t) + 1 for t in texts[:-1])]))
    toxic, n = np.add.reduceat(word > TOXIC_ABOVE, first, dtype=np.int64), np.add.reduceat(length > 0, first, dtype=np.int64)
    return np.stack([np.clip(np.maximum.reduceat(word, first), -2, 2), np.log1p(toxic), np.log((toxic + 0.1) / (n + 10))], 1)


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Model:
    """Learn from `docs` (doc_id, text) and `labels` (doc_id, label 0 or 1). Null labels are left out."""
    known = bounded_sample(labels.where("label is not null"), rows).select("doc_id", "label")
    known = stage_table(docs.select("doc_id", "text").join(known, "doc_id"), "labelled-texts")
    # Copies count once, in the words as in the numbers of documents that these are compared with.
    texts = known.groupBy("text").agg(F.max("label").alias("label"), F.max("doc_id").alias("doc_id"))
    sentences = texts.select("label", F.explode(F.split(F.lower("text"), r"[.!?\n]+")).alias("sentence"), "doc_id")
    words = (sentences.select("doc_id", "label", F.explode(F.split("sentence", r"[\x20\x09-\x0D]+")).alias("word")).where("length(word) between 3 and 40")
             .distinct().groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    words = stage_table(words, "words")
    n = texts.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    model = Model(np.zeros(1 << 15), -1.0, np.array([0.0, 0.0, 0.0, -3.0]))
    if not n[0] or not n[1]:
        return model
    # Much more frequent in toxic documents than in clean ones, and in one of 200 at least.
    odds = F.log((F.col("toxic") + 0.2) / n[0]) - F.log((F.col("clean") + 0.2) / n[1])
    telling = words.where((F.col("toxic") >= max(3, n[0] / 200)) & (odds > 3)).orderBy(F.desc(odds * F.log1p("toxic")), "word")
    insults = {r.word: r.toxic for r in telling.limit(INSULTS).collect()}
    clean = [r.word for r in words.where("clean > 0").where(odds < 1).orderBy(F.xxhash64("word")).limit(FIT_WORDS).collect()]
    if not insults or not clean:
        return model
    model.table, model.bias = train_machine(insults, clean)
    seen = respond(known, model.table, model.bias).join(known.select("doc_id", "label"), "doc_id").select("response", "label").collect()
    x, y = np.array([r.response for r in seen]), np.array([r.label for r in seen], float)
    x1, w = np.hstack([x, np.ones((len(x), 1))]), np.zeros(x.shape[1] + 1)
    for _ in range(30):  # logistic regression, by Newton's method
        p = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        w = w + np.linalg.solve((x1 * (p * (1 - p))[:, None]).T @ x1 + 0.1 * np.eye(len(w)), x1.T @ (y - p) - 0.1 * w)
    model.weights = w
    return model


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """How likely each text of `docs` (doc_id, text) is toxic: doc_id and score (0 to 1).

    A null text counts as empty, and empty texts are scored like others. Without toxic and clean documents to
    learn from, all scores are near 0. An empty table gives no rows.
    """
    weights = F.array(*map(F.lit, map(float, model.weights[:-1])))
    total = F.aggregate(F.zip_with("response", weights, lambda a, b: a * b), F.lit(float(model.weights[-1])), lambda a, b: a + b)
    return respond(docs, model.table, model.bias).select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
