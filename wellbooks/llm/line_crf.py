"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its own features and those of the lines beside it speak for one
of the two, and a transition term makes neighbours agree. Forward and backward passes give
the probability that a line is good; weighted by the lines' lengths these make up the
quality of the document, which labelled documents calibrate.

Labels exist for documents only, so in training every line has its document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbooks.llm.labelled import at_share, fit_logistic, held_out, labelled_sample, logistic
from wellbooks.llm.workers import share_library
from wellbooks.sources import table_scan

# Documents of each class to learn from, at most.
SAMPLE = 1500
SYMBOLS = b"#*$%&|<>!=~^"
UPPER, DIGITS = bytes(range(65, 91)), b"0123456789"
# Lines times documents that one pass holds.
CELLS = 50_000


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features (lines by features, with those of the line before and after) and lengths.

    Empty lines count for nothing; a text without other lines is one line of length 1.
    """
    rows, sizes, seen = [], [], set()
    for line in text.encode().split(b"\n"):
        words = line.split()
        if not words:
            continue
        n, size = len(words), len(line)
        rows.append((1 - len(line.translate(None, SYMBOLS)) / size, 1 - len(line.translate(None, UPPER)) / size,
                     1 - len(line.translate(None, DIGITS)) / size, 1 - len(set(words)) / n, line in seen, 1 / n, min(4.0, size / n / 10)))
        seen.add(line)
        sizes.append(size)
    if not rows:
        rows, sizes = [(0, 0, 0, 0, 0, 2, 0)], [1]
    own = np.array(rows, float)
    before, after = np.vstack([own[:1], own[:-1]]), np.vstack([own[1:], own[-1:]])
    return np.hstack([own, before, after, np.ones((len(own), 1))]), np.array(sizes)


def _padded(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(d) for d in docs])
    out = np.zeros((len(docs), sizes.max(), docs[0].shape[1]))
    out[np.arange(sizes.max()) < sizes[:, None]] = np.concatenate(docs)
    return out, sizes


def marginals(good: np.ndarray, sizes: np.ndarray, agree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of each transition.

    ``good`` has each line's log odds by itself, ``agree`` the 2 x 2 transition scores.
    """
    docs, lines = good.shape
    node = np.stack([np.ones_like(good), np.exp(np.clip(good, -30, 30))], axis=2)
    node /= node.sum(2, keepdims=True)
    move = np.exp(agree)
    ahead, back = np.empty((docs, lines, 2)), np.ones((docs, lines, 2))
    ahead[:, 0] = node[:, 0]
    for t in range(1, lines):
        step = (ahead[:, t - 1] @ move) * node[:, t]
        ahead[:, t] = step / step.sum(1, keepdims=True)
    for t in range(lines - 2, -1, -1):
        step = (node[:, t + 1] * back[:, t + 1]) @ move.T
        back[:, t] = np.where((t + 1 < sizes)[:, None], step / step.sum(1, keepdims=True), 1)
    both = ahead * back
    pairs = ahead[:, :-1, :, None] * move * (node * back)[:, 1:, None, :]
    pairs /= np.maximum(pairs.sum((2, 3), keepdims=True), 1e-300)
    inside = np.arange(1, lines) < sizes[:, None]
    return both[:, :, 1] / both.sum(2), (pairs * inside[:, :, None, None]).sum((0, 1))


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    agree: np.ndarray
    scale: np.ndarray

    def quality(self, texts: list[str]) -> np.ndarray:
        """Log odds of the length-weighted share of good lines of each text."""
        found = [line_features(t) for t in texts]
        order, out, at = np.argsort([len(s) for _, s in found], kind="stable"), np.zeros(len(texts)), 0
        while at < len(order):
            # Documents of like length share a pass, so that filling up stays small.
            end = at + 1
            while end < len(order) and (end - at + 1) * len(found[order[end]][1]) <= CELLS:
                end += 1
            part = order[at:end]
            good, sizes = _padded([(found[i][0] @ self.weights)[:, None] for i in part])
            chance, _ = marginals(good[:, :, 0], sizes, self.agree)
            for i, p in zip(part, chance):
                length = found[i][1]
                share = np.clip((p[:length.size] * length).sum() / length.sum(), 1e-6, 1 - 1e-6)
                out[i] = np.log(share / (1 - share))
            at = end
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        return logistic(self.quality(texts)[:, None], self.scale) if texts else np.zeros(0)


def train(texts: list[str], quality: np.ndarray, share: float | None = None, steps: int = 120, piece: int = 40) -> Model:
    """Maximise the likelihood of the lines' labels by gradient steps; long documents are
    cut into pieces of ``piece`` lines. Scores are for documents of which ``share`` are good
    (as many as in ``quality`` by default). Without documents of both classes every score is
    their share of good ones."""
    size = 22
    if len(set(quality.tolist())) < 2:
        mean = float(np.clip(quality.mean() if len(quality) else 0.5, 0.001, 0.999))
        return Model(np.zeros(size), np.zeros((2, 2)), np.array([0.0, np.log(mean / (1 - mean))]))
    parts, labels = [], []
    for text, y in zip(texts, quality):
        rows = line_features(text)[0]
        for i in range(0, len(rows), piece):
            parts.append(rows[i:i + piece])
            labels.append(y)
    x, sizes = _padded(parts)
    y, inside = np.array(labels), np.arange(x.shape[1]) < sizes[:, None]
    told = np.zeros((2, 2))
    told[0, 0], told[1, 1] = ((sizes - 1) * (1 - y)).sum(), ((sizes - 1) * y).sum()
    theta, mean, square, lines = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4), sizes.sum()
    for step in range(1, steps + 1):
        chance, moves = marginals(x @ theta[:size], sizes, theta[size:].reshape(2, 2))
        error = np.where(inside, y[:, None] - chance, 0)
        slope = np.append(np.tensordot(error, x, 2), (told - moves).ravel()) / lines - 1e-3 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta += 0.15 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    model = Model(theta[:size], theta[size:].reshape(2, 2), np.zeros(2))
    return Model(model.weights, model.agree, at_share(fit_logistic(model.quality(texts)[:, None], quality), quality, share))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher: better) of every row of ``docs``. Null text counts
    as empty, which is scored as one line without words."""
    share_library(docs.sparkSession)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score([t if isinstance(t, str) else "" for t in batch["text"]])})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def run_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents that are not held out."""
    docs = table_scan(spark, data_dir, "documents", ["doc_id", "text"])
    model = train(*labelled_sample(docs, table_scan(spark, data_dir, "labels", ["doc_id", "quality"]), "quality", SAMPLE))
    return score_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                             (F.col("score") >= 0.3).cast("int").alias("predicted"))
