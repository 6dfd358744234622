"""The sequence operator against plain per-key windows on skewed, made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from wellbooks.operators.sequence import sequence_context


def _rows():
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # One hot key holds most rows; NULL keys and NULL values are mixed in.
        key = "HOT" if rnd.random() < 0.6 else rnd.choice(["A", "B", "C", None])
        val = rnd.choice(["x", "y", None])
        rows.append((key, i, val, rnd.choice([0, 1, 2, None])))
    return rows


def test_matches_windows_forward_and_backward(spark):
    df = spark.createDataFrame(_rows(), "k string, seq long, v string, n int")
    for descending in (False, True):
        got = sequence_context(df, "k", ["seq"], lag_cols=["v"], last_known=["v"], running_sums=["n"],
                               descending=descending, partitions=7)
        order = F.col("seq").desc() if descending else F.col("seq").asc()
        w = Window.partitionBy("k").orderBy(order)
        want = (df.withColumn("_has_prev", F.row_number().over(w) > 1)
                .withColumn("prev_v", F.lag("v").over(w))
                .withColumn("known_v", F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
                .withColumn("cum_n", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0))))
        cols = ["k", "seq", "v", "n", "_has_prev", "prev_v", "known_v", "cum_n"]
        a = sorted(map(tuple, got.select(*cols).collect()), key=lambda r: r[1])
        b = sorted(map(tuple, want.select(*cols).collect()), key=lambda r: r[1])
        assert a == b
