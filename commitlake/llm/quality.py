"""Document quality from a linear classifier on n-gram indicators.

Indicators are scaled by naive Bayes log-count ratios between the classes, and a hinge-loss model is
fitted on the scaled rows by dual coordinate descent. The n-grams are hashed three-byte grams, and
grams of word relations: two, three or four equal words in a row, which no fixed vocabulary of
n-grams would see for unknown words.

The model is fitted on at most ``TRAINING_ROWS`` labelled documents, chosen by a hash of their id; every
document is scored on its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.llm.words import mix, slices, span_hashes, word_bounds

FEATURE_BITS = 16
TRAINING_ROWS = 8_000
FOLDS = 5
THRESHOLD = 0.3


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each text of a slice, the sorted numbers of the indicators that are set."""
    wide = data.astype(np.uint64)
    grams = mix(wide[:-2] << np.uint64(16) | wide[1:-1] << np.uint64(8) | wide[2:]) >> np.uint64(64 - FEATURE_BITS) if len(data) > 2 else wide[:0]
    grams = grams.astype(np.int64)
    starts, ends, word_at = word_bounds(data, offsets)
    words = span_hashes(data, starts, ends)
    equal = words[1:] == words[:-1]
    seen = np.zeros(1 << FEATURE_BITS, bool)
    for k in range(len(offsets) - 1):
        mine = grams[offsets[k] : max(offsets[k], offsets[k + 1] - 2)]
        seen[mine] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        runs = equal[word_at[k] : max(word_at[k], word_at[k + 1] - 1)]
        relations = [runs.any(), (runs[1:] & runs[:-1]).any(), (runs[2:] & runs[1:-1] & runs[:-2]).any()]
        yield np.append(found, (1 << FEATURE_BITS) + np.flatnonzero(relations))


@dataclass
class Model:
    """``weights`` by indicator; ``slope`` and ``level`` turn a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    level: float = 0.0

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum()) / max(1.0, len(found)) ** 0.5 + self.bias

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.level, -50, 50))))


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 12) -> Model:
    """Fit on indicator lists and labels 0 or 1.

    Each row is scaled to the square root of its number of indicators, so that long texts don't
    weigh more. The probability is fitted on margins of a fifth of the rows that the weights for it
    haven't seen. With one class only, every text gets that class's share.
    """
    size = (1 << FEATURE_BITS) + 3
    if not len(labels) or labels.min() == labels.max():
        share = float(labels.mean()) if len(labels) else 0.5
        return Model(np.zeros(size), 0.0, 1.0, float(np.log((share + 0.01) / (1.01 - share))))
    held = np.arange(len(rows)) % FOLDS == 0
    trial = _descend([r for r, h in zip(rows, held, strict=True) if not h], labels[~held], size, cost, passes)
    margins, wanted = np.array([trial.margin(r) for r, h in zip(rows, held, strict=True) if h]), labels[held]
    slope, level = _logistic(margins, wanted)
    final = _descend(rows, labels, size, cost, passes)
    return Model(final.weights, final.bias, slope, level)


def _descend(rows: list[np.ndarray], labels: np.ndarray, size: int, cost: float, passes: int) -> Model:
    counts = np.ones((2, size))
    for found, label in zip(rows, labels, strict=True):
        counts[int(label), found] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    sign = np.where(labels > 0, 1.0, -1.0)
    share = np.where(labels > 0, labels.mean(), 1 - labels.mean())
    limit = cost * 0.5 / np.maximum(share, 1e-9)
    weights, bias, dual = np.zeros(size), 0.0, np.zeros(len(rows))
    scale = [1 / max(1.0, len(r)) ** 0.5 for r in rows]
    values = [ratio[r] * s for r, s in zip(rows, scale, strict=True)]
    norms = [float(v @ v) + 1 for v in values]
    order = np.random.default_rng(0)
    for _ in range(passes):
        for k in order.permutation(len(rows)).tolist():
            gap = 1 - sign[k] * (float(weights[rows[k]] @ values[k]) + bias)
            new = min(max(dual[k] + gap / norms[k], 0.0), limit[k])
            if new != dual[k]:
                step = (new - dual[k]) * sign[k]
                weights[rows[k]] += step * values[k]
                bias += step
                dual[k] = new
    return Model(weights * ratio, bias)


def _logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and level of the labels' probability as a logistic function of the margin."""
    at, x = np.zeros(2), np.stack([margins, np.ones(len(margins))], axis=1)
    target = (labels * (labels.sum() + 1) / (labels.sum() + 2)) + (1 - labels) / ((1 - labels).sum() + 2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2)
        at = at + np.linalg.solve(curve, x.T @ (target - p) - 1e-3 * at)
    return float(at[0]), float(at[1])


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a fifth of all ids, by their CRC-32."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> Model:
    """Fit on documents whose ``label`` is 0 or 1 and whose id isn't held out.

    An id with contradicting labels is left out. The driver receives the indicators of ``rows``
    documents at most, about 600 numbers each for texts of a few pages.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.min(label).alias("low"), F.max(label).alias("high")).where("low = high")
    chosen = known.select("doc_id", F.col("low").cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(2)):
                found = [f.astype("<u4").tobytes() for f in features(data, offsets)]
                yield pa.record_batch({"doc_id": batch.column(0)[first:end], "label": batch.column(1)[first:end], "found": pa.array(found, pa.binary())})

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("long").alias("doc_id"), "label", "text")
    sample = sorted(map(tuple, texts.mapInArrow(extract, "doc_id long, label double, found binary").collect()))
    return fit([np.frombuffer(found, "<u4") for _, _, found in sample], np.array([y for _, y, _ in sample], float))


def _scores(model: Model, column: pa.Array) -> np.ndarray:
    return np.array([model.score(f) for _, _, data, offsets in slices(column) for f in features(data, offsets)], np.float64)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, of every row; null texts count as empty."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(_scores(model, batch.column(1)), pa.float64())})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(apply, "doc_id long, score double")


def keep_good(documents: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows, all columns kept, whose score reaches ``threshold``."""
    at = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model, batch.column(at)) >= threshold))

    return documents.mapInArrow(keep, documents.schema)
