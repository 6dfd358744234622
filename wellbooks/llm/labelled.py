"""Learning from labelled documents: held-out rows, a bounded sample, and calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellbooks.llm.words import window_hashes, word_hashes


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[list[str], np.ndarray, float | None]:
    """Texts and labels of up to ``rows`` labelled documents of each class that are not held
    out, and the share of label 1 among all such documents, None without any.

    The ids with the smallest hashes are taken, so equal input gives an equal sample. Of
    documents that are copies of each other, also with some words changed, one is kept:
    they would count as evidence many times. The share counts every document.
    """
    known = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    ids = known.filter("label = 0").orderBy(*order).limit(rows).union(known.filter("label = 1").orderBy(*order).limit(rows))
    found = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").orderBy("doc_id", "text").collect()
    one = {}
    for row in found:
        words = word_hashes((row.text or "").encode())
        sketch = int(window_hashes(words, min(3, words.size)).min()) if words.size else 0
        one.setdefault((sketch, row.label), (row.text or "", row.label))
    share = sizes.get(1, 0) / sum(sizes.values()) if sizes else None
    return [t for t, _ in one.values()], np.array([y for _, y in one.values()], float), share


def at_share(weights: np.ndarray, y: np.ndarray, share: float | None) -> np.ndarray:
    """Logistic weights fitted to the labels ``y``, for documents of which ``share`` have label 1.

    Sampling by class moves the log odds of all documents alike, so only the constant changes."""
    if share is None or not 0 < share < 1 or not 0 < y.mean() < 1:
        return weights
    moved = np.log(share / (1 - share)) - np.log(y.mean() / (1 - y.mean()))
    return np.append(weights[:-1], weights[-1] + moved)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the last for the constant, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = np.diag(np.append(np.full(x.shape[1] - 1, ridge), 1e-6))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def logistic(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))
