"""Quality rules: repeated text within a document, and lines that many documents share.

Lines are normalised and hashed, and the distinct documents of a host that hold each line
are counted. A line above the limit is boilerplate of that host; a document that keeps too
little without such lines is rejected.

Copies of one document are one document here, also when they differ in some words:
otherwise a text that is often copied would look like boilerplate and vanish in all its
copies. Documents count as the same when about four fifths of their word sequences are the
same, so pages of one host that share most of their lines and differ in the rest stay apart.
That is judged by sketches of 128 bytes, taken while a text is measured; texts are not moved.
Pages that differ in less than a fifth cannot be told from copies, and keep their lines.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbooks.llm.components import connected_components
from wellbooks.llm.sieve import sieve, sift, sift_out
from wellbooks.llm.words import mix64, window_hashes, word_hashes
from wellbooks.llm.workers import in_pieces, share_library
from wellbooks.session import fresh_run_dir
from wellbooks.sources import table_scan
from wellbooks.sources.sinks import store_step

SYMBOLS = "#*$%&|<>"
# A line is boilerplate when it stands in more distinct documents of its host than this.
LINE_LIMIT = 20
# A document is depleted when less than this share of its words is left.
LEAST_LEFT = 0.3
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Documents are copies of one another when they share this part of their sequences of five words.
ALIKE = 0.8
SEQUENCE = 5
# A sketch has this many words of 64 bits, and as many more that say which bits are set at all.
SKETCH = 8
# Orders of the sequences; copies have the same first one under some of them.
ORDERS = mix64(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1)
_DIGITS = re.compile(r"[0-9]+")


def normal_line(line: str) -> str:
    """Lower case, single blanks, and every number as 0."""
    return _DIGITS.sub("0", " ".join(line.lower().split()))


def repeated_words(words: np.ndarray, width: int = 8) -> int:
    """Words inside windows of ``width`` words that occur twice or more, the first included."""
    windows = window_hashes(words, width)
    ranked = np.sort(windows)
    twice = ranked[1:][ranked[1:] == ranked[:-1]]
    if not twice.size:
        return 0
    edge = np.zeros(words.size + 1, np.int64)
    at = np.flatnonzero(np.isin(windows, twice))
    np.add.at(edge, at, 1)
    np.add.at(edge, at + width, -1)
    return int(np.count_nonzero(np.cumsum(edge)[:-1]))


def sketch(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word sequence under each of ``ORDERS``, and a sketch of all of them.

    Sequences are dealt to 512 classes by their hash. The sketch holds the last bit of the smallest
    hash of each class, followed by which classes have one."""
    if not words.size:
        return np.zeros(0, np.int64), np.zeros(2 * SKETCH, np.int64)
    found = np.unique(window_hashes(words, min(SEQUENCE, words.size)))
    kind = (found >> np.uint64(55)).astype(np.int64)
    first = np.flatnonzero(np.diff(kind, prepend=-1))
    bits = np.zeros((2, 64 * SKETCH), np.uint8)
    bits[0, kind[first]], bits[1, kind[first]] = found[first] & np.uint64(1), 1
    return np.unique([(found * f).min() for f in ORDERS]).view(np.int64), np.packbits(bits).view(np.int64)


def measure(text: str) -> tuple:
    """The five measures of a text, hash and words of its normalised lines, each once with
    the words of all lines that it stands for, and its sketch."""
    words = word_hashes(text.encode())
    blanks = sum(map(text.count, " \t\n\v\f\r"))
    lines = Counter(line for line in text.split("\n") if line.strip(" \t\v\f\r"))
    sizes = Counter()
    for line, n in lines.items():
        sizes[xxhash.xxh3_64_intdigest(normal_line(line))] += len(line.encode().split()) * n
    hashes = np.fromiter(sizes, np.uint64, len(sizes)).view(np.int64)
    return (words.size, len(text) - blanks, sum(map(text.count, SYMBOLS)), lines.total() - len(lines), repeated_words(words),
            hashes, list(sizes.values()), *sketch(words))


def _measure_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in in_pieces(batches, "text"):
        rows = [measure(t if isinstance(t, str) else "") for t in batch["text"]]
        out = pd.DataFrame(rows, columns=[*MEASURES, "lines", "line_words", "firsts", "sketch"])
        yield pd.concat([batch[["doc_id", "row_key", "host"]], out], axis=1)


def _row_key() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def measure_documents(docs: DataFrame, limit: int = LINE_LIMIT) -> DataFrame:
    """The measures of every row of ``docs`` (doc_id, text, source), with common (hashes of
    its common lines) and n_common_words. Measures are stored in the run folder, so that
    texts are measured once."""
    spark = docs.sparkSession
    share_library(spark)
    folder = fresh_run_dir(spark, "line_frequency")
    measured = store_step(
        docs.select("doc_id", _row_key().alias("row_key"), F.xxhash64("source").alias("host"), "text")
        .mapInPandas(_measure_batches, "doc_id long, row_key long, host long, " + ", ".join(f"{m} long" for m in MEASURES)
                  + ", lines array<long>, line_words array<int>, firsts array<long>, sketch array<long>"), f"{folder}/measures")
    held = store_step(often_held(measured, limit), f"{folder}/held")
    copies = connected_components(alike(measured, held, folder), f"{folder}/copies")
    common = common_lines(held, copies, limit)
    # Rows that are equal throughout have one key and the same lines.
    hit = (held.join(common, ["host", "line"]).groupBy("row_key", "line").agg(F.max("words").alias("words"))
           .groupBy("row_key").agg(F.collect_list("line").alias("common"), F.sum("words").alias("n_common_words")))
    return (measured.drop("lines", "line_words", "host", "firsts", "sketch").join(hit, "row_key", "left")
            .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0))))


def often_held(measured: DataFrame, limit: int) -> DataFrame:
    """row_key, host, line and words of every line that more than ``limit`` rows of its host
    hold. No other line can be common."""
    lines = measured.select("row_key", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("x")).select(
        "row_key", "host", F.col("x.lines").alias("line"), F.col("x.line_words").alias("words"))
    often = lines.groupBy("host", "line").agg(F.count("*").alias("n")).filter(F.col("n") > limit).drop("n")
    place = F.struct("host", "line")
    return sift(lines, place, sieve(place, often)).join(often, ["host", "line"])


def alike(measured: DataFrame, held: DataFrame, folder: str) -> DataFrame:
    """Pairs (a, b) of row keys that connect the copies among the documents in ``held``.

    Documents with the same first sequence are compared with one of them, not with each other."""
    keys = held.select("row_key").distinct()
    rows = store_step(sift(measured.select("row_key", "firsts", "sketch"), F.col("row_key"), sieve(F.col("row_key"), keys))
                      .join(keys, "row_key").dropDuplicates(["row_key"]), f"{folder}/sketches")
    firsts = rows.select("row_key", F.explode("firsts").alias("first"))
    pivots = firsts.groupBy("first").agg(F.min("row_key").alias("b"), F.count("*").alias("n")).filter("n > 1").drop("n")
    # Sketches join the pairs last: most documents meet the same one under several orders.
    met = firsts.join(pivots, "first").filter("row_key <> b").select("row_key", "b").distinct()
    pairs = (met.join(rows.select("row_key", "sketch"), "row_key")
             .join(rows.select(F.col("row_key").alias("b"), F.col("sketch").alias("other")), "b"))

    def count(bits: Callable[[int], Column]) -> Column:
        return sum((F.bit_count(bits(i)) for i in range(1, SKETCH)), F.bit_count(bits(0)))

    x, y = F.col("sketch"), F.col("other")
    both = count(lambda i: x[SKETCH + i].bitwiseAND(y[SKETCH + i]))
    either = count(lambda i: x[SKETCH + i].bitwiseOR(y[SKETCH + i]))
    unlike = count(lambda i: x[i].bitwiseXOR(y[i]).bitwiseAND(x[SKETCH + i]).bitwiseAND(y[SKETCH + i]))
    # Classes whose smallest sequences differ have the same last bit half of the time.
    return pairs.filter(both - 2 * unlike >= ALIKE * either).select(F.col("row_key").alias("a"), "b").distinct()


def common_lines(held: DataFrame, copies: DataFrame, limit: int = LINE_LIMIT) -> DataFrame:
    """host and line hash of every line in more than ``limit`` distinct documents of its host.
    ``copies`` names the root of each row key (node) that has copies; they are one document."""
    return (held.join(copies.withColumnRenamed("node", "row_key"), "row_key", "left")
            .select("host", "line", F.coalesce("root", "row_key").alias("document")).distinct()
            .groupBy("host", "line").agg(F.count("*").alias("n")).filter(F.col("n") > limit).select("host", "line"))


def judge(measured: DataFrame, least_left: float = LEAST_LEFT) -> DataFrame:
    """Add to the measures: base_failed and kept.

    A document fails the base rules with fewer than 20 words or more than 30 % of its words
    in repeated windows. Null and empty texts have no words and fail.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("n_words") - F.col("n_common_words") >= least_left * F.col("n_words")))


def _without(text: pd.Series, common: pd.Series) -> pd.Series:
    def strip(t: str, hashes) -> str:
        gone = set(np.asarray(hashes, np.int64).view(np.uint64).tolist())
        return "\n".join(x for x in t.split("\n") if xxhash.xxh3_64_intdigest(normal_line(x)) not in gone)

    return pd.Series([t if h is None else strip(t, h) for t, h in zip(text, common)], dtype=object)


def apply_rules(docs: DataFrame, limit: int = LINE_LIMIT, least_left: float = LEAST_LEFT) -> DataFrame:
    """The documents that are kept, without their common lines; columns as in ``docs``.

    Documents that stay as they are pass a small bitmap and are not shuffled."""
    changed = (judge(measure_documents(docs, limit), least_left).filter("NOT kept OR common IS NOT NULL")
               .groupBy(F.col("row_key").alias("_key")).agg(F.first("kept").alias("_kept"), F.first("common").alias("_common")))
    folder = fresh_run_dir(docs.sparkSession, "quality_rules")
    changed = store_step(changed, f"{folder}/changed")
    keyed, bitmap = docs.withColumn("_row_key", _row_key()), sieve(F.col("_key"), changed)
    strip = F.pandas_udf(_without, "string")
    judged = (sift(keyed, F.col("_row_key"), bitmap).join(changed, F.col("_row_key") == F.col("_key"), "left")
              .filter(F.coalesce("_kept", F.lit(True))).withColumn("text", strip("text", "_common")))
    return sift_out(keyed, F.col("_row_key"), bitmap).select(*docs.columns).union(judged.select(*docs.columns))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = table_scan(spark, data_dir, "documents", ["doc_id", "text", "source"])
    return judge(measure_documents(docs)).select("doc_id", *MEASURES, "n_common_words", "base_failed", "kept")
