"""Trees kept as rows that name their parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ancestors(edges: DataFrame, folder: str) -> DataFrame:
    """All pairs (node, above) in which ``above`` is reached from ``node`` by one or more ``edges``
    (node, above), each once.

    Every round joins the pairs found so far with themselves, so the reach doubles and a chain of n
    nodes takes about log2(n) rounds. A loop only finds pairs that are known already, and the rounds
    end when no new pair turns up. Each round is stored below ``folder``, so a lost executor repeats
    one round at most.
    """
    spark, known, step = edges.sparkSession, -1, 0
    pairs = edges.select("node", "above").filter("node IS NOT NULL AND above IS NOT NULL").distinct()
    while True:
        pairs.write.parquet(f"{folder}/reach-{step}")
        pairs = spark.read.parquet(f"{folder}/reach-{step}")
        found = pairs.count()
        if found == known:
            return pairs
        further = pairs.withColumnRenamed("above", "via").join(pairs.select(F.col("node").alias("via"), "above"), "via")
        pairs, known, step = pairs.union(further.select("node", "above")).distinct(), found, step + 1
