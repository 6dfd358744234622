"""Exact top-k search by inner product with a bit-sliced index.

The index holds blocks of vectors. Each attribute is an integer, and each binary digit of
it is a bitmap over the block's rows, a slice. A query's scores are sums of slices: the
attribute's slices count once for every binary digit of the query's value, at that digit's
place, and adders made of bitmap operations reduce three slices of a place to one and a
carry. The best rows follow from the slices of the sum, from the most significant down, and
rows equal in all of them are told apart by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellbooks.llm.workers import share_library
from wellbooks.sources import table_scan

SCALE = 256
# Larger components count as this much, far beyond any embedding; larger scores as the ends of a 64-bit number.
LARGEST = 1 << 53
# Vectors in an index block, and queries that meet a block in one task.
BLOCK, QUERIES = 32_768, 256


def quantised(vector: Column) -> Column:
    """floor(256 x) of each component; null if the vector or a component is null or not finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(
        F.greatest(F.least(SCALE * x.cast("double"), F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("long")))


def slice_block(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Slices (attributes by digits by words of 64 rows) of rows by attributes, less the smallest value."""
    low = int(values.min())
    digits = max(1, int(values.max() - low).bit_length())
    rows = -(-len(values) // 64) * 64
    padded = np.zeros((rows, values.shape[1]), np.int64)
    padded[:len(values)] = values - low
    bits = (padded.T[:, None, :] >> np.arange(digits)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64), low


def add_slices(places: list[list[np.ndarray]]) -> list[np.ndarray]:
    """One slice for each place of the sum of all given slices."""
    total, place = [], 0
    while place < len(places):
        held = places[place]
        while len(held) > 1:
            if place + 1 == len(places):
                places.append([])
            a, b = held.pop(), held.pop()
            half = a ^ b
            if held:
                c = held.pop()
                held.insert(0, half ^ c)
                places[place + 1].append(a & b | half & c)
            else:
                held.append(half)
                places[place + 1].append(a & b)
        total.append(held[0] if held else None)
        place += 1
    return total


def score_slices(slices: np.ndarray, low: int, query: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Slices of the inner products with ``query``, less a constant that is also returned.

    For a negative weight the inverted slices count, which keeps all sums positive."""
    digits, constant = slices.shape[1], low * sum(query.tolist())
    places: list[list[np.ndarray]] = [[] for _ in range(digits + int(np.abs(query).max()).bit_length())]
    inverted = ~slices if (query < 0).any() else slices
    for attribute, weight in enumerate(query.tolist()):
        own = inverted[attribute] if weight < 0 else slices[attribute]
        if weight < 0:
            constant += weight * ((1 << digits) - 1)
        for shift in range(abs(weight).bit_length()):
            if abs(weight) >> shift & 1:
                for digit in range(digits):
                    places[digit + shift].append(own[digit])
    return add_slices(places), constant


def _rows(bits: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))


def best_rows(total: list[np.ndarray], among: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows of the bitmap ``among`` with the largest sums, ties to smaller ids."""
    sure, open_rows = np.zeros_like(among), among.copy()
    for part in reversed([p for p in total if p is not None]):
        both = sure | open_rows & part
        n = int(np.bitwise_count(both).sum())
        if n > k:
            open_rows &= part
        else:
            sure, open_rows = both, open_rows & ~part
        if n == k:
            open_rows[:] = 0
            break
    chosen, tied = _rows(sure), _rows(open_rows)
    return np.concatenate([chosen, tied[np.argsort(ids[tied], kind="stable")][:k - chosen.size]])


def search_block(slices: np.ndarray, low: int, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list[list[tuple]]:
    """For each query (query_id, vec_id, score) of the ``k`` best rows of the block, its own id left out."""
    every = np.packbits(np.arange(slices.shape[2] * 64) < ids.size, bitorder="little").view(np.uint64)
    found = []
    for query, own in zip(queries, query_ids.tolist()):
        total, constant = score_slices(slices, low, query)
        among = every.copy()
        found.append([])
        for row in np.flatnonzero(ids == own).tolist():
            among[row >> 6] &= ~np.uint64(1 << (row & 63))
        for row in best_rows(total, among, ids, k).tolist():
            score = sum((int(p[row >> 6]) >> (row & 63) & 1) << i for i, p in enumerate(total) if p is not None)
            found[-1].append((own, int(ids[row]), min(max(score + constant, -1 << 63), (1 << 63) - 1)))
    return found


def _blocks(vectors: DataFrame, size: int, sliced: bool) -> DataFrame:
    """Rows (ids, body, low, digits) of up to ``size`` vectors, sliced or as they are."""
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0

        def block() -> pd.DataFrame:
            ids = np.concatenate([b["vec_id"].to_numpy(np.int64) for b in held])
            width = max(len(v) for b in held for v in b["vector"])
            values = np.array([np.pad(v, (0, width - len(v))) for b in held for v in b["vector"]], np.int64).reshape(len(ids), width)
            body, low = slice_block(values) if sliced and width else (values, 0)
            return pd.DataFrame({"ids": [ids.tobytes()], "body": [body.tobytes()], "low": [low], "digits": [body.shape[1]], "width": [width]})

        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.iloc[at:at + size]
                if held and count + len(part) > size:
                    yield block()
                    held, count = [], 0
                held.append(part)
                count += len(part)
        if held:
            yield block()

    return vectors.mapInPandas(gather, "ids binary, body binary, low long, digits int, width int")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best partners of each query: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and vector (integers, as ``quantised`` gives them). Rows with a
    null id or vector take no part; shorter vectors count as filled up with zeros. Repeated
    rows are candidates of their own, but a query's own id is none. Equal queries are answered
    once, different vectors of one id each by themselves. Queries with fewer candidates get all
    of them.
    """
    share_library(vectors.sparkSession)
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    vectors, queries = vectors.filter(usable).select("vec_id", "vector"), queries.filter(usable).select("vec_id", "vector").distinct()
    count, asked = vectors.count(), queries.count()
    index = _blocks(vectors.repartition(-(-count // BLOCK) or 1), BLOCK, True)
    asked_blocks = _blocks(queries.repartition(-(-asked // QUERIES) or 1), QUERIES, False)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, wanted = np.frombuffer(row.ids, np.int64), np.frombuffer(row.q_ids, np.int64)
                width = min(row.width, row.q_width)
                body = np.frombuffer(row.body, np.uint64).reshape(row.width, row.digits, -1)[:width] if row.width else None
                asked = np.frombuffer(row.q_body, np.int64).reshape(wanted.size, -1)
                keys = [xxhash.xxh3_64_intdigest(np.trim_zeros(q, "b").tobytes()) >> 1 for q in asked]
                found = search_block(body, row.low, ids, asked[:, :width], wanted, k) if width else []
                yield pd.DataFrame([(key, *best) for key, rows in zip(keys, found) for best in rows], columns=["query", "query_id", "vec_id", "score"])

    # Every block of the index meets every block of queries: the stated query set against all rows.
    pairs = index.crossJoin(asked_blocks.select(F.col("ids").alias("q_ids"), F.col("body").alias("q_body"), F.col("width").alias("q_width")))
    found = pairs.mapInPandas(search, "query long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_topk_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = table_scan(spark, data_dir, "embeddings", ["vec_id", "embedding"]).select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
