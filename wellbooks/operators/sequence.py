"""Previous values, last known values and running sums along an ordered sequence per
key, without putting any key's rows in one task.

A window partitioned by the key moves all of one key's rows into one task, so one
well or property with a third of the rows would run alone. Here the rows are instead
range-partitioned by (key, order): a long sequence spreads over several partitions,
in order. Each partition computes its part with a window over (key, partition), a
small summary per (key, partition) carries the values across partition edges, and a
join on (key, partition) applies the carry. The layout is checkpointed to the
session's checkpoint folder so both passes see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sequence_context(df: DataFrame, key: str, order: Sequence[str], lag_cols: Sequence[str] = (),
                     last_known: Sequence[str] = (), running_sums: Sequence[str] = (),
                     descending: bool = False, partitions: int | None = None) -> DataFrame:
    """Add, per row of each ``key`` in ``order`` (a total order within the key):

    - ``_has_prev``: whether a row comes before it;
    - ``prev_<c>`` for ``lag_cols``: the value of the row just before;
    - ``known_<c>`` for ``last_known``: the last non-NULL value strictly before;
    - ``cum_<c>`` for ``running_sums``: the sum up to and including the row.

    ``descending`` walks the sequence backwards, so ``prev_`` is then the next row.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    direction = (lambda c: F.col(c).desc_nulls_last()) if descending else (lambda c: F.col(c).asc_nulls_first())
    ordering = [direction(c) for c in order]
    laid = (df.repartitionByRange(n, F.col(key).asc_nulls_first(), *ordering)
            .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))

    w = Window.partitionBy(key, "_pid").orderBy(*ordering)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    local = laid.withColumn("_rn", F.row_number().over(w))
    local = local.withColumns({f"prev_{c}": F.lag(c).over(w) for c in lag_cols})
    local = local.withColumns({f"known_{c}": F.last(c, ignorenulls=True).over(before) for c in last_known})
    local = local.withColumns({f"cum_{c}": F.sum(c).over(upto) for c in running_sums})

    pick = F.min if descending else F.max
    position = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    summary_aggs = [pick(F.struct(*position, *[F.col(c).alias(c) for c in lag_cols], F.lit(True).alias("_x")))
                    .alias("_last")]
    summary_aggs += [pick(F.when(F.col(c).isNotNull(), F.struct(*position, F.col(c).alias("v")))).alias(f"_lk_{c}")
                     for c in last_known]
    summary_aggs += [F.sum(c).alias(f"_s_{c}") for c in running_sums]
    summary = laid.groupBy(key, "_pid").agg(*summary_aggs)
    sw = Window.partitionBy(key).orderBy("_pid")
    earlier = sw.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        F.col(key).alias("_ck"), F.col("_pid").alias("_cp"), F.lag("_last").over(sw).alias("_g_last"),
        *[F.last(f"_lk_{c}.v", ignorenulls=True).over(earlier).alias(f"_g_lk_{c}") for c in last_known],
        *[F.sum(f"_s_{c}").over(earlier).alias(f"_g_s_{c}") for c in running_sums])

    j = local.join(carry, F.col(key).eqNullSafe(F.col("_ck")) & (F.col("_pid") == F.col("_cp")), "left")
    first_here = F.col("_rn") == 1
    out = j.withColumn("_has_prev", ~first_here | F.col("_g_last").isNotNull())
    out = out.withColumns({f"prev_{c}": F.when(first_here, F.col(f"_g_last.{c}")).otherwise(F.col(f"prev_{c}"))
                           for c in lag_cols})
    out = out.withColumns({f"known_{c}": F.coalesce(f"known_{c}", f"_g_lk_{c}") for c in last_known})
    out = out.withColumns({f"cum_{c}": F.when(F.col(f"cum_{c}").isNull() & F.col(f"_g_s_{c}").isNull(), None)
                           .otherwise(F.coalesce(f"cum_{c}", F.lit(0)) + F.coalesce(f"_g_s_{c}", F.lit(0)))
                           for c in running_sums})
    drop = ["_pid", "_rn", "_ck", "_cp", "_g_last", *[f"_g_lk_{c}" for c in last_known],
            *[f"_g_s_{c}" for c in running_sums]]
    return out.drop(*drop)
