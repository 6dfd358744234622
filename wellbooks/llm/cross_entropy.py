"""Selecting documents by cross-entropy difference.

Two n-gram models, one of a target corpus and one of the background, have the same
vocabulary, order and smoothing. A document's score is the mean loss of its words and word
pairs under the target model less that under the background model: the lower, the more the
document is like the target and unlike the rest.

Words and pairs are counted over every document, and those that occur twice or more make up
the vocabulary. Its table stays distributed. Background counts are scaled to the size of the
target, so what neither model knows costs the same in both. A document's own words do not
count as evidence about it: they are taken off both counts before it is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbooks.llm.sieve import sieve, sift
from wellbooks.llm.words import window_hashes, word_hashes
from wellbooks.llm.workers import in_pieces, share_library
from wellbooks.session import fresh_run_dir
from wellbooks.sources import table_scan
from wellbooks.sources.sinks import store_step

# Added to every count.
SMOOTHING = 0.5
# Entries that workers hold themselves, at most: the most frequent ones. All others are joined.
FREQUENT = 1 << 20
# Texts are counted together until they have so many characters.
PIECE = 1 << 23
# Leading bits that grams of one shelf share. Hashes fill all shelves alike.
SHELF_BITS = 11
# Leading bits of the other entries, in a bitmap that spares joining what is in no other text.
PLACE_BITS = 27


def grams(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, A to Z lower-cased, which are even, and of its pairs of
    successive words, which are odd."""
    words = word_hashes((text or "").encode().lower())
    return np.concatenate([words & ~np.uint64(1), window_hashes(words, 2) | np.uint64(1)]).view(np.int64)


def _packed(gram: np.ndarray) -> bytes:
    """Sorted grams as bytes that compress: the steps from one to the next, their first bytes together, then their second ones."""
    return np.diff(gram, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel())


def count_grams(docs: DataFrame) -> DataFrame:
    """shelf, grams and counts: one row per piece of the corpus and shelf, with all of its grams that begin alike."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts = np.arange(1, 1 << SHELF_BITS, dtype=np.uint64) << np.uint64(64 - SHELF_BITS)
        for batch in batches:
            piece = batch["text"].str.len().fillna(0).cumsum() // PIECE
            for _, texts in batch["text"].groupby(piece.to_numpy()):
                gram, n = np.unique(np.concatenate([*map(grams, texts)]).view(np.uint64), return_counts=True)
                at = np.searchsorted(gram, starts)
                shelves = enumerate(zip(np.split(gram, at), np.split(n.astype(np.uint32), at)))
                if rows := [(k, _packed(g), c.tobytes()) for k, (g, c) in shelves if g.size]:
                    yield pd.DataFrame(rows, columns=["shelf", "grams", "counts"])

    return docs.select("text").mapInPandas(count, "shelf int, grams binary, counts binary")


def vocabulary(docs: DataFrame, target: DataFrame) -> DataFrame:
    """gram, its count in ``docs`` (far) and in ``target`` (near), for grams that recur in ``docs``.

    Most grams occur once. They travel packed, one row per shelf, and are added up shelf by shelf."""
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        gram = np.concatenate([*map(_unpacked, rows["grams"])])
        counts = [np.frombuffer(c, np.uint32) for c in rows["counts"]]
        order = np.argsort(gram)
        gram, n = gram[order], np.concatenate(counts).astype(np.int64)[order]
        near = np.repeat(rows["near"].to_numpy(bool), [c.size for c in counts])[order]
        first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
        far, near = np.add.reduceat(np.where(near, 0, n), first), np.add.reduceat(np.where(near, n, 0), first)
        again = far > 1
        return pd.DataFrame({"gram": gram[first][again].view(np.int64), "far": far[again], "near": near[again]})

    both = count_grams(docs).withColumn("near", F.lit(False)).union(count_grams(target).withColumn("near", F.lit(True)))
    return both.groupBy("shelf").applyInPandas(add, "gram long, far long, near long")


def _least_frequent(table: DataFrame, most: int) -> int:
    """The power of two that at most ``most`` entries reach with their count."""
    level = F.floor(F.log2("far"))
    sizes = {r.level: r["count"] for r in table.groupBy(level.alias("level")).count().collect()}
    least, held = max(sizes, default=0) + 1, 0
    while least > 0 and held + sizes.get(least - 1, 0) <= most:
        least -= 1
        held += sizes.get(least, 0)
    return 1 << least


def _bitmap(table: DataFrame) -> np.ndarray:
    place = F.shiftrightunsigned("gram", 64 - PLACE_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    rows = table.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()  # at most 2^21 rows
    words = np.zeros(1 << PLACE_BITS - 6, np.int64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return words


def score_difference(docs: DataFrame, target: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """doc_id, n_tokens, target_loss, background_loss and score of every row of ``docs``.

    ``target`` holds the rows of ``docs`` to resemble, which is the background. Losses are in
    bits. Null and empty texts have no words, losses of 0 and a score of 0.
    """
    spark = docs.sparkSession
    share_library(spark)
    folder = fresh_run_dir(spark, "cross_entropy")
    table = store_step(vocabulary(docs, target), f"{folder}/vocabulary")
    # Entries, background size and target size of words and of pairs.
    sizes = np.zeros((2, 3))
    for r in table.groupBy(F.col("gram").bitwiseAND(F.lit(1)).alias("pair")).agg(F.count("*"), F.sum("far"), F.sum("near")).collect():
        sizes[r[0]] = r[1:]
    scale = sizes[:, 2] / np.maximum(sizes[:, 1], 1)
    total = np.log2(sizes[:, 2] + SMOOTHING * (sizes[:, 0] + 1))
    least = _least_frequent(table, frequent)
    top = table.filter(F.col("far") >= least).toArrow().sort_by("gram")
    rare = table.filter(F.col("far") < least)
    shared = spark.sparkContext.broadcast((*(top[c].to_numpy() for c in ("gram", "far", "near")), _bitmap(rare)))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, far, near, bitmap = shared.value
        for batch in in_pieces(batches, "text"):
            rows = []
            for text in batch["text"]:
                gram, n = np.unique(grams(text), return_counts=True)
                at = np.searchsorted(known, gram)
                at[at == known.size] = 0
                held = known[at] == gram if known.size else np.zeros(gram.size, bool)
                place = (gram.view(np.uint64) >> np.uint64(64 - PLACE_BITS)).astype(np.int64)
                open_ = ~held & ((bitmap[place >> 6] >> (place & 63)) & 1 > 0)
                f, t = (np.where(held, c[at], 0) if known.size else np.zeros(gram.size) for c in (far, near))
                pair, times = gram & 1, np.where(open_, 0, n)
                losses = [float((times * (total[pair] - np.log2(np.maximum(c, 0) + SMOOTHING))).sum())
                          for c in ((f - n) * scale[pair], t, t - n)]
                rows.append((int(n[pair == 0].sum()), int(n.sum()), *losses, gram[open_], n[open_]))
            out = pd.DataFrame(rows, columns=["n_tokens", "n_grams", "far", "near", "near_own", "gram", "n"])
            yield pd.concat([batch[["row_id", "doc_id"]], out], axis=1)

    rows = store_step(docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text").mapInPandas(
        look_up, "row_id long, doc_id long, n_tokens long, n_grams long, far double, near double, near_own double, gram array<long>, n array<int>"),
        f"{folder}/rows")

    pair = F.col("gram").bitwiseAND(F.lit(1)) == 1

    def loss(count: Column) -> Column:
        size = F.when(pair, float(total[1])).otherwise(float(total[0]))
        return F.sum(F.col("n") * (size - F.log2(F.greatest(count, F.lit(0)) + SMOOTHING)))

    single = rows.select("row_id", F.explode(F.arrays_zip("gram", "n")).alias("x")).select("row_id", "x.gram", "x.n")
    counts = rare.select("gram", F.col("far").alias("f"), F.col("near").alias("t"))
    f, t = F.coalesce("f", F.lit(0)), F.coalesce("t", F.lit(0))
    joined = single.join(counts, "gram", "left").groupBy("row_id").agg(
        loss((f - F.col("n")) * F.when(pair, float(scale[1])).otherwise(float(scale[0]))).alias("far_rare"),
        loss(t).alias("near_rare"), loss(t - F.col("n")).alias("near_own_rare"))
    own = target.select("doc_id").distinct().withColumn("own", F.lit(True))
    all_rows = rows.drop("gram", "n").join(joined, "row_id", "left").join(own, "doc_id", "left")

    def mean(name: str) -> Column:
        return F.when(F.col("n_grams") > 0, (F.col(name) + F.coalesce(f"{name}_rare", F.lit(0.0))) / F.col("n_grams")).otherwise(0.0)

    return (all_rows.select("doc_id", "n_tokens", F.when(F.col("own"), mean("near_own")).otherwise(mean("near")).alias("target_loss"),
                            mean("far").alias("background_loss"))
            .withColumn("score", F.col("target_loss") - F.col("background_loss")))


def run_lm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document is like those labelled good than like the whole corpus."""
    docs = table_scan(spark, data_dir, "documents", ["doc_id", "text"])
    good = table_scan(spark, data_dir, "labels", ["doc_id", "quality"]).filter("quality = 1").select("doc_id").distinct()
    target = sift(docs, F.col("doc_id"), sieve(F.col("doc_id"), good)).join(good, "doc_id")
    return score_difference(docs, target)
