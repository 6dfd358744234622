"""Mixing the documents of several sources to target weights.

Every document gets an exponential key scaled by its quality weight (weighted sampling
without replacement after Efraimidis and Spirakis): the documents with the smallest keys
of a source are a sample in which better documents are likelier. A source's word target
is filled by complete epochs first, then by that sample until its words reach the rest.

No source is sorted as a whole. Keys fall into ordered slices; sums per slice tell which
slices go in completely, and running sums are taken inside each slice alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellbooks.llm.words import WORD
from wellbooks.session import fresh_run_dir
from wellbooks.sources import table_scan

# Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
# Characters that mark tables, markup and noise rather than prose.
NOISE = "#*$%&|<>!"
SLICES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_weight(text: Column) -> Column:
    """Quality weight in 0.1 to 1 that falls with the share of noise characters."""
    noise = F.length(text) - F.length(F.translate(text, NOISE, ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 4 * noise / F.nullif(F.length(text), F.lit(0))), F.lit(1.0))


def source_targets(sizes: DataFrame, share: float, epochs: int, weights=SOURCE_WEIGHTS) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    The sources share ``share`` times all words by weight; none gets more than ``epochs``
    times its own, and what that leaves is shared again among the others. The level at
    which a source stops follows from the sources that stop earlier.
    """
    every = Window.partitionBy()
    order = every.orderBy("_full", F.col("source").asc_nulls_last())
    cap = epochs * F.col("source_size")
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    levels = (sizes.withColumn("_w", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))
              .withColumn("_full", cap / F.col("_w"))
              .withColumn("_stopped", F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("_open", F.sum("_w").over(order.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("_level", (share * F.sum("source_size").over(every) - F.col("_stopped")) / F.col("_open")))
    level = F.max(F.when(F.col("_level") <= F.col("_full"), F.col("_level"))).over(every)
    return levels.select("source", "source_size",
                         F.least(cap, F.coalesce(level * F.col("_w"), cap)).cast("double").alias("target"))


def mix_sources(docs: DataFrame, share: float = 1.5, epochs: int = 2, weights=SOURCE_WEIGHTS,
                quality: Column | None = None) -> DataFrame:
    """Decide how many words of each document the mix takes.

    ``docs`` has doc_id, text and source; other columns are ignored. ``quality`` is a
    positive weight per document, by default ``text_weight`` of its text. Returns one row
    per input row: doc_id, row_key (a hash of id, source and text), size, source_size,
    target (of the source) and taken (a multiple of size).

    Null text has size 0 and is never taken; null sources form one source, the last.
    Repeated rows count as often as they occur. Equal input gives equal output.
    """
    spark = docs.sparkSession
    quality = text_weight(F.col("text")) if quality is None else quality
    row_key = F.xxhash64("doc_id", "source", "text")
    uniform = (F.pmod(F.xxhash64(row_key, F.lit("mix")), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)
    path = fresh_run_dir(spark, "source_mix")
    (docs.select("doc_id", "source", row_key.alias("row_key"), word_count(F.col("text")).alias("size"),
                 (-F.log(uniform) / quality).alias("key"))
     .withColumn("slice", F.floor(SLICES * (1 - F.exp(-F.col("key")))).cast("int"))
     .write.parquet(path))
    keyed = spark.read.parquet(path)

    slices = keyed.groupBy("source", "slice").agg(F.sum("size").alias("_words"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("_words").alias("source_size")), share, epochs, weights)
    before = F.sum("_words").over(Window.partitionBy("source").orderBy("slice")) - F.col("_words")
    slices = slices.withColumn("_before", before).alias("s").join(
        targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
            F.col("s.source").alias("_source"), F.col("slice").alias("_slice"), "_before", "source_size", "target")

    inside = Window.partitionBy("source", "slice").orderBy("key", "row_key", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    rest = F.col("target") - whole * F.col("source_size")
    # The document at the edge goes in if more than half of it fits.
    fits = F.col("_before") + F.sum("size").over(inside) - F.col("size") / 2 <= rest
    return keyed.join(slices, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice"))).select(
        "doc_id", "row_key", "size", "source_size", "target",
        (F.col("size") * (whole + F.when(fits & (whole < epochs), 1).otherwise(0))).cast("long").alias("taken"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each row as often as the mix takes it. Documents without
    words stay out."""
    copies = (mix_sources(docs, **options).filter("taken > 0")
              .groupBy(F.col("row_key").alias("_key")).agg(F.max(F.expr("taken div size")).cast("int").alias("_copies")))
    return (docs.join(copies, F.xxhash64(docs["doc_id"], docs["source"], docs["text"]) == F.col("_key"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150 % of the corpus takes of each document."""
    docs = table_scan(spark, data_dir, "documents", ["doc_id", "text", "source"])
    return mix_sources(docs).drop("row_key")
