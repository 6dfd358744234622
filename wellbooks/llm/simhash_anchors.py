"""Groups of documents whose SimHash fingerprints differ in few bits.

A fingerprint holds 64 bits. A bit is set if it is set in the hashes of over half of the
text's word shingles, so texts that differ in few words have fingerprints that differ in
few bits.

Fingerprints are compared only where they meet at an anchor. The anchors are the words of a
covering code: two binary Golay codes side by side, over 46 of the bits. That code is
perfect: every block of 23 bits lies within 3 bits of exactly one of its words. So each
fingerprint has one home, the anchor within this covering radius in both blocks. A
fingerprint that differs from it in t bits lies within the radius plus t of the same anchor.
Each fingerprint is therefore copied to all anchors that near, 61 on average for t = 2, and
compared with those that have their home there. No link is lost and no pair of fingerprints
without a common anchor is looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbooks.llm.components import connected_components
from wellbooks.llm.workers import share_library
from wellbooks.session import fresh_run_dir
from wellbooks.sources import table_scan
from wellbooks.sources.sinks import store_step

SHINGLE = 3
BITS = 2
SEED = 42
# The Golay code: block length, covering radius, and generator x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
BLOCK, RADIUS, GENERATOR = 23, 3, 0b101011100011
CHECKS = 11


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The fingerprint of UTF-8 ``text`` with A to Z lower-cased, as a signed 64-bit number. A text
    of fewer words than a shingle is one shingle; a text without words has the fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), list(accumulate(len(w) + 1 for w in words))
    last = ends[min(shingle, len(words)) - 1:]
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b - 1], SEED) for a, b in zip([0, *ends], last)), "<u8", len(last))
    ones = np.zeros(64, np.int64)
    for at in range(0, hashes.size, 1 << 14):
        ones += np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > hashes.size, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fp, the fingerprint of the whole text, of every row; null text counts as empty."""
    share_library(docs.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_buffer().to_pybytes()) if t.is_valid else 0 for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(work, "doc_id long, fp long")


def _syndrome(blocks: np.ndarray) -> np.ndarray:
    """The rest of each block after division by the generator; 0 for a word of the code."""
    rest = blocks.copy()
    for bit in range(BLOCK - 1, CHECKS - 1, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - CHECKS), 0)
    return rest


@cache
def _ways(beyond: int) -> np.ndarray:
    """For each rest, the bit changes that lead to a word of the code at ``beyond`` bits more than
    the covering radius, or within the radius for 0. Rows are filled up with -1."""
    changes = np.arange(1 << BLOCK, dtype=np.int32)
    weight = np.bitwise_count(changes)
    changes = changes[weight <= RADIUS if beyond == 0 else weight == RADIUS + beyond].astype(np.int64)
    rest = _syndrome(changes)
    order = np.argsort(rest, kind="stable")
    counts = np.bincount(rest, minlength=1 << CHECKS)
    ways = np.full((1 << CHECKS, counts.max()), -1)
    ways[rest[order], np.arange(order.size) - np.repeat(np.cumsum(counts) - counts, counts)] = changes[order]
    return ways


def anchors(fps: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(place in ``fps``, anchor) for every anchor within the covering radius plus ``bits`` of each
    fingerprint, the excess over the radius summed over both blocks."""
    blocks = [fps & ((1 << BLOCK) - 1), fps >> BLOCK & ((1 << BLOCK) - 1)]
    rests = [_syndrome(b) for b in blocks]
    rows, found = [], []
    for first in range(bits + 1):
        for second in range(bits + 1 - first):
            a, b = _ways(first)[rests[0]][:, :, None], _ways(second)[rests[1]][:, None, :]
            row, i, j = np.nonzero((a >= 0) & (b >= 0))
            rows.append(row)
            found.append((blocks[0][row] ^ a[row, i, 0]) | (blocks[1][row] ^ b[row, 0, j]) << BLOCK)
    return np.concatenate(rows), np.concatenate(found)


def at_anchors(fps: DataFrame, bits: int) -> DataFrame:
    """anchor and fp: every fingerprint of ``fps`` at each anchor within the radius plus ``bits``."""
    share_library(fps.sparkSession)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fp"].to_numpy()
            for at in range(0, values.size, 2000):
                rows, found = anchors(values[at:at + 2000], bits)
                yield pd.DataFrame({"anchor": found, "fp": values[at:at + 2000][rows]})

    return fps.select("fp").mapInPandas(work, "anchor long, fp long")


def linked_fingerprints(fps: DataFrame, bits: int = BITS) -> DataFrame:
    """All pairs a < b of the distinct fingerprints ``fps`` (column fp) that differ in at most ``bits`` bits.

    The copies at the anchors are many times the fingerprints, by whose size Spark judges them, so the
    join is told to shuffle: broadcast, they would all pass through the driver.
    """
    homes = at_anchors(fps, 0).withColumnRenamed("fp", "a")
    near = at_anchors(fps, bits).withColumnRenamed("fp", "b")
    alike = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits)
    return homes.join(near.hint("merge"), (homes["anchor"] == near["anchor"]) & alike).select("a", "b")


def near_duplicates(docs: DataFrame, bits: int = BITS) -> DataFrame:
    """doc_id, fp and component_id of every row of ``docs`` (doc_id, text).

    Documents are linked if their fingerprints differ in at most ``bits`` bits; component_id is the
    smallest doc_id that links lead to, the document's own included. Copies share a fingerprint,
    which is compared once. Null and empty texts have the fingerprint 0 and are linked like others.
    Repeated rows stay repeated. A null doc_id is never a component_id, unless its group has no other.
    Other columns are ignored, and an empty table gives an empty result.
    """
    folder = fresh_run_dir(docs.sparkSession, "simhash")
    marked = store_step(fingerprints(docs), f"{folder}/fingerprints")
    groups = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected_components(linked_fingerprints(groups.select("fp"), bits), f"{folder}/components")
    rooted = (groups.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal, and group of every document."""
    found = near_duplicates(table_scan(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
