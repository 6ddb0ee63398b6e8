"""Document quality from its lines: a linear-chain conditional random field.

Each line is good or bad.  Its features describe the line and its two neighbours; forward and
backward sums give the probability of good, and the mean over lines, weighted by their
length, is the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.llm.housekeeping import tidy
from boletim.llm.language_id import remainder

TRAINING_ROWS, PIECES, PIECE = 6_000, 10_000, 100
STEPS, RATE = 150, 0.1
THRESHOLD = 0.3
_OWN = 9
N_FEATURES = 3 * _OWN + 1
_UPPER = bytes(range(65, 91))
_SPACES = b" \t\r\x0b\x0c"
_PLAIN = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()) + _SPACES + b".,;:'?-"


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths of a text's lines; each line also carries its neighbours' features."""
    rows, sizes = [], []
    for line in (text or "").encode().split(b"\n"):
        size = len(line)
        words = line.split()
        n = len(words)
        upper = size - len(line.translate(None, _UPPER))
        odd = len(line.translate(None, _PLAIN))
        rows.append((
            min(size, 400) / 400,
            size < 20,
            min(1.0, 4 * odd / (size + 1)),
            odd > 1,
            min(1.0, 2 * upper / (size + 1)),
            1 - len(set(words)) / n if n else 0,
            n > 6 and len(set(words)) < n / 2,
            line.endswith(b"."),
            min(1.0, size / (n + 1) / 20),
        ))
        sizes.append(size + 1)
    own = np.array(rows, np.float64)
    edge = np.zeros((1, _OWN))
    around = [np.concatenate([edge, own[:-1]]), np.concatenate([own[1:], edge])]
    return np.hstack([own, *around, np.ones((len(own), 1))]), np.array(sizes, np.float64)


class LineField:
    """Weights of the line features and of each step from line to line."""

    def __init__(self, weights: np.ndarray | None = None, steps: np.ndarray | None = None):
        self.weights = np.zeros((N_FEATURES, 2)) if weights is None else weights
        self.steps = np.zeros((2, 2)) if steps is None else steps

    def marginals(self, features: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Label probabilities of all lines, the summed pair probabilities, and line offsets."""
        sizes = np.array([len(f) for f in features])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        scores = np.concatenate(features) @ self.weights
        emit = np.exp(scores - scores.max(axis=1, keepdims=True))
        step = np.exp(self.steps)
        ahead, behind = emit / emit.sum(axis=1, keepdims=True), np.ones_like(emit)
        order = np.argsort(-sizes, kind="stable")
        first, ordered = starts[order], sizes[order]
        pairs = np.zeros((2, 2))
        for t in range(1, int(sizes.max())):
            at = first[: np.searchsorted(-ordered, -t)] + t
            ahead[at] = (ahead[at - 1] @ step) * emit[at]
            ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
        for t in range(int(sizes.max()) - 1, 0, -1):
            at = first[: np.searchsorted(-ordered, -t)] + t
            back = emit[at] * behind[at]
            two = ahead[at - 1][:, :, None] * step * back[:, None, :]
            pairs += (two / two.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            behind[at - 1] = back @ step.T
            behind[at - 1] /= behind[at - 1].sum(axis=1, keepdims=True)
        both = ahead * behind
        return both / both.sum(axis=1, keepdims=True), pairs, starts

    def fit(self, features: list[np.ndarray], labels: np.ndarray) -> LineField:
        """Every line takes its document's label; both labels weigh the same overall."""
        sizes = np.array([len(f) for f in features])
        known = np.repeat(labels, sizes)
        flat = np.concatenate(features)
        truth = np.eye(2)[known]
        steps = np.zeros((2, 2))
        np.add.at(steps, (labels, labels), sizes - 1)
        share = len(known) / (2 * np.maximum(1, np.bincount(known, minlength=2)))
        mean_w = mean_s = 0
        for _ in range(STEPS):
            one, pairs, _ = self.marginals(features)
            mean_w = 0.9 * mean_w + flat.T @ ((truth - one) * share[known][:, None]) / len(known)
            mean_s = 0.9 * mean_s + (steps - pairs) / len(known)
            self.weights = self.weights * 0.9995 + 10 * RATE * mean_w
            self.steps = np.clip(self.steps + RATE * mean_s, -2, 2)
        return self

    def quality(self, texts: list[str | None]) -> list[float]:
        """Length-weighted mean probability of good lines; of a text's empty line if it has no other."""
        found = [line_features(t) for t in texts]
        if not found:
            return []
        one, _, starts = self.marginals([f for f, _ in found])
        sizes = np.concatenate([s for _, s in found])
        return (np.add.reduceat(one[:, 1] * sizes, starts) / np.add.reduceat(sizes, starts)).clip(0, 1).tolist()


def train_quality(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit the field on at most 6,000 labelled documents, chosen by a hash.

    They are cut into pieces of up to 100 lines, of which at most 10,000 teach, chosen in the same way; so
    texts of every length take part and the lines that reach the driver are bounded.  Joins ``doc_id`` and ``text``
    with ``doc_id`` and ``quality``; null texts, null labels and documents with both labels are left out.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"), F.max("quality").alias("other"))
    chosen = known.where("quality = other").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS).select("doc_id", "quality")

    @tidy
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, quality, text in zip(*(batch[c].to_pylist() for c in ("key", "quality", "text")), strict=True):
                lines = line_features(text)[0].astype("<f4")
                cuts = range(0, len(lines), PIECE)
                yield pa.RecordBatch.from_pylist([{"key": key, "piece": k, "quality": quality, "features": lines[k : k + PIECE].tobytes()} for k in cuts], _PIECES)

    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    pieces = texts.select(F.xxhash64("doc_id").alias("key"), "quality", "text").mapInArrow(measure, "key long, piece long, quality int, features binary")
    rows = pieces.orderBy(F.xxhash64("key", "piece"), "key", "piece").limit(PIECES).select("quality", "features").collect()
    if not rows:
        return LineField()
    features = [np.frombuffer(r.features, "<f4").reshape(-1, N_FEATURES).astype(np.float64) for r in rows]
    return LineField().fit(features, np.array([r.quality for r in rows]))


_PIECES = pa.schema([("key", pa.int64()), ("piece", pa.int64()), ("quality", pa.int32()), ("features", pa.binary())])


def quality_of(field: LineField, text: str | Column) -> Column:
    """Quality of a text column, from 0 to 1."""

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            values = [q for k in range(0, len(batch), 500) for q in field.quality(batch[k : k + 500].to_pylist())]
            yield pa.array(values, pa.float64())

    return F.arrow_udf(score, "double")(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; labels of the held-out fold teach nothing."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    field = train_quality(docs, labels.where(remainder(5) != 0))
    scored = docs.select("doc_id", F.coalesce(remainder(5) == 0, F.lit(False)).alias("held_out"), quality_of(field, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
