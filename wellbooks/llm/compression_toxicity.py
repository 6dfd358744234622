"""Toxic documents by compression distance.

One zstandard dictionary is trained on toxic text, one on ordinary text. Every window of a
few words is compressed with both. Text that the toxic dictionary shortens more holds
material typical of toxic documents; how often and how much it does so in a document gives
the score, after a calibration on labelled documents the dictionaries were not trained on.

The two dictionaries share a core of common words, at the same place, so ordinary text
compresses alike with either. They differ in what one class has and the other lacks: words
whose beginnings, of whatever length the data show, occur in many more documents of one
class. The other dictionary holds bytes there that match no text.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbooks.llm.labelled import at_share, fit_logistic, held_out, labelled_sample, logistic
from wellbooks.llm.workers import share_library
from wellbooks.sources import table_scan

# Documents of each class that the dictionaries and the calibration learn from, at most.
SAMPLE = 4000
# Words in a window.
WINDOW = 6
LEVEL = 9
CORE, OWN = 12_000, 6_000
# Bytes of the beginnings that are looked at, blanks around the word included.
SHORTEST, LONGEST = 4, 12
# A beginning is typical of a class if at least so many of its documents have it, and the share of
# them is so many times that in the other class, each share moved by so many standard errors
# towards the other.
LEAST, RATIO, ERRORS = 5, 3, 1.5


def _words(text: str) -> list[bytes]:
    return text.lower().encode().split()


def _beginnings(word: bytes) -> list[bytes]:
    """All beginnings of a word, the shortest first."""
    whole = b" " + word + b" "
    return [whole[:n] for n in range(SHORTEST, min(len(whole), LONGEST) + 1)]


def _typical(own: list[list[bytes]], other: list[list[bytes]]) -> bytes:
    """Words that set ``own`` documents apart from ``other`` ones, the most frequent last."""
    def spread(docs: list[list[bytes]]) -> Counter:
        return Counter(b for d in docs for b in {b for w in set(d) for b in _beginnings(w)})

    here, there = spread(own), spread(other)
    chosen = {b for b, n in here.items() if n >= LEAST and (n - ERRORS * n ** 0.5) / len(own) > RATIO * (
        there[b] + 1 + ERRORS * (there[b] + 1) ** 0.5) / len(other)}
    return _pack(Counter(w for d in own for w in d if not chosen.isdisjoint(_beginnings(w))), OWN)


def _no_text(size: int) -> bytes:
    """Control characters in no order, which match nothing."""
    return np.random.default_rng(1).integers(1, 9, size).astype(np.uint8).tobytes()


def _pack(words: Counter, size: int) -> bytes:
    packed = b" "
    for word, _ in sorted(words.items(), key=lambda x: (-x[1], x[0])):
        if len(packed) + len(word) >= size:
            break
        if b" " + word + b" " not in packed:
            packed = b" " + word + packed
    return packed


@dataclass(frozen=True)
class Model:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = ()

    def measures(self, texts: list[str]) -> np.ndarray:
        """For each text, how much its windows prefer the toxic dictionary: the logs of the
        number and share of windows at three levels, and the mean."""
        toxic, ordinary = _compressor(self.toxic).compress, _compressor(self.ordinary).compress
        out = np.zeros((len(texts), 7))
        for row, text in zip(out, texts):
            words = _words(text)
            windows = [b" " + b" ".join(words[i:i + WINDOW]) + b" " for i in range(0, len(words), WINDOW)]
            if windows:
                gain = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows])
                n = np.array([(gain >= level).sum() for level in (2, 4, 6)])
                row[:] = *np.log1p(n), *np.log1p(100 * n / gain.size), gain.mean()
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        return logistic(self.measures(texts), np.array(self.weights))


@functools.cache
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    trained = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    trained.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=trained, write_content_size=False, write_dict_id=False)


def train(texts: list[str], toxic: np.ndarray, share: float | None = None) -> Model:
    """Dictionaries from three of five documents, the calibration from the others, for
    documents of which ``share`` are toxic (as many as in ``toxic`` by default). Without
    documents of both classes every score is the share of toxic ones, or 0."""
    if len(set(toxic.tolist())) < 2 or len(texts) < 10:
        mean = float(np.clip(toxic.mean() if len(toxic) else 0, 0.001, 0.999))
        return Model(b" ", b" ", (*[0.0] * 7, float(np.log(mean / (1 - mean)))))
    fits = np.random.default_rng(0).random(len(texts)) < 0.6
    docs = [(_words(t), y) for t, y, f in zip(texts, toxic, fits) if f]
    bad, fine = [d for d, y in docs if y], [d for d, y in docs if not y]
    core = _pack(Counter(w for d in fine for w in d), CORE)
    own, against = (_typical(x, y) if bad and fine else b" " for x, y in ((bad, fine), (fine, bad)))
    model = Model(own + _no_text(len(against)) + core, _no_text(len(own)) + against + core)
    rest = [i for i in range(len(texts)) if not fits[i]]
    weights = fit_logistic(model.measures([texts[i] for i in rest]), toxic[rest])
    weights = at_share(weights, toxic[rest], toxic.mean() if share is None else share)
    return Model(model.toxic, model.ordinary, tuple(weights.tolist()))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher: likelier toxic) of every row of ``docs``. Null text
    counts as empty and gets the score of a text without any toxic window. Repeated rows have equal
    scores, other columns are ignored, and an empty table gives an empty result."""
    share_library(docs.sparkSession)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score([t if isinstance(t, str) else "" for t in batch["text"]])})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled documents that are not held out."""
    docs = table_scan(spark, data_dir, "documents", ["doc_id", "text"])
    model = train(*labelled_sample(docs, table_scan(spark, data_dir, "labels", ["doc_id", "toxic"]), "toxic", SAMPLE))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))
