"""Grouped aggregations: bucketed sums, ratios of sums, latest values, proration,
balancing entries, running totals, distinct unions and top-1 with a default.

Every operator here is a ``groupBy().agg()`` with combinable aggregates (sums,
``min``/``max`` of structs), so Spark aggregates each task's rows before the shuffle
and a key holding a third of the rows never reaches one task as raw rows. Running
totals pre-aggregate per key and order value, then carry sums across range
partitions (see :mod:`wellbooks.operators.sequence`) instead of a window per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellbooks.operators.sequence import sequence_context


def conditional_sums(df: DataFrame, keys: Sequence[str | Column],
                     buckets: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """Per group, one column per bucket ``name -> (condition, amount)``: the sum of the
    amounts of rows meeting the condition, 0 when none does."""
    return df.groupBy(*keys).agg(*[
        F.sum(F.when(F.coalesce(cond, F.lit(False)), F.coalesce(amount, F.lit(0))).otherwise(F.lit(0))).alias(name)
        for name, (cond, amount) in buckets.items()])


def ratio_of_sums(df: DataFrame, keys: Sequence[str | Column], num: Column, den: Column, out: str,
                  on_zero: Column | None = None) -> DataFrame:
    """Per group, ``sum(num) / sum(den)``, such as a volume-weighted price; ``on_zero``
    (NULL by default) when the denominator sums to zero or to NULL."""
    zero = on_zero if on_zero is not None else F.lit(None)
    sums = df.groupBy(*keys).agg(F.sum(num).alias("_n"), F.sum(den).alias("_d"))
    ratio = F.when(F.coalesce(F.col("_d") == 0, F.lit(True)), zero).otherwise(F.try_divide(F.col("_n"), F.col("_d")))
    return sums.withColumn(out, ratio).drop("_n", "_d")


def sum_product(df: DataFrame, keys: Sequence[str | Column], weight: Column, rate: Column, out: str) -> DataFrame:
    """Per group, ``sum(weight * rate)``, such as a blended royalty rate."""
    return df.groupBy(*keys).agg(F.sum(weight * rate).alias(out))


def latest_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Per group, the ``payload`` of the row that is last in ``order`` (end ``order``
    with a unique column for a reproducible pick). NULL order values come first."""
    latest = F.max_by(F.struct(*[F.col(c).alias(c) for c in payload]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(latest.alias("_last")).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in payload])


def prorate(totals: DataFrame, members: DataFrame, keys: list[str], weight: str,
            amounts: list[str]) -> DataFrame:
    """Spread each group's ``amounts`` over its members in proportion to ``weight``.

    Members of a group with zero total weight receive nothing (no rows). Keys match
    null-safely, so members outside any group form their own group.
    """
    group_weight = members.groupBy(*keys).agg(F.sum(weight).alias("_w"))

    def null_safe(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
        cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
        return left.join(right, cond, "inner").drop(*[f"_r_{k}" for k in keys])

    j = null_safe(null_safe(members, group_weight), totals).filter(F.col("_w") != 0)
    share = F.col(weight).cast("double") / F.col("_w").cast("double")
    return j.withColumns({a: F.col(a).cast("double") * share for a in amounts}).drop("_w")


def balancing_entries(lines: DataFrame, keys: Sequence[str], amounts: Sequence[str],
                      offset_values: Mapping[str, Column] | None = None,
                      flag: str = "is_offset") -> DataFrame:
    """``lines`` plus one offsetting row per group of ``keys`` whose ``amounts`` do not
    all sum to zero, so that every group sums to exactly zero. NULL amounts count as
    zero. Offset rows carry the keys, the negated totals, ``offset_values`` and NULL
    elsewhere; ``flag`` tells them apart. The extra rows never exceed the groups."""
    keys, amounts = list(keys), list(amounts)
    totals = lines.groupBy(*keys).agg(*[F.sum(F.coalesce(F.col(a), F.lit(0))).alias(a) for a in amounts])
    unbalanced = reduce(lambda x, y: x | y, [F.col(a) != 0 for a in amounts])
    offsets = (totals.filter(unbalanced)
               .select(*keys, *[(-F.col(a)).cast(lines.schema[a].dataType).alias(a) for a in amounts],
                       *[v.alias(n) for n, v in (offset_values or {}).items()], F.lit(True).alias(flag)))
    original = lines.withColumn(flag, F.lit(False))
    return original.unionByName(offsets, allowMissingColumns=True)


def running_total(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: per group of ``keys``, the sum of ``value`` over all rows whose
    ``order`` is at or before the row's, so rows sharing an order value share the
    total (SQL's default ``RANGE`` frame). NULL values are skipped; NULL order values
    come first.

    Rows are summed per key and order value first, and the running sums over those
    sums are carried across range partitions, so a key with a third of the rows is
    spread over many tasks.
    """
    keys = list(keys)
    key = F.struct(*[F.col(k) for k in keys])
    per_step = df.groupBy(key.alias("_rk"), F.col(order).alias("_ord")).agg(F.sum(value).alias("_step"))
    cum = (sequence_context(per_step, "_rk", ["_ord"], running_sums=["_step"])
           .select(F.col("_rk").alias("_crk"), "_ord", F.col("cum__step").alias(out)))
    keyed = df.withColumn("_rk", key)
    same = F.col("_rk").eqNullSafe(F.col("_crk")) & F.col(order).eqNullSafe(F.col("_ord"))
    return keyed.join(cum, same, "left").drop("_rk", "_crk", "_ord")


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack record types with different columns (missing ones NULL) and drop repeats."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames).distinct()


def first_or_default(df: DataFrame, order: Sequence[Column], columns: Sequence[str],
                     defaults: Mapping[str, Column]) -> DataFrame:
    """One row: the ``columns`` of the first row of ``df`` in ``order`` (a total order),
    or ``defaults`` when ``df`` is empty or the value is NULL. A global ``min_by``
    aggregates per task first, so no sort of the whole table is needed."""
    first = df.agg(F.min_by(F.struct(*[F.col(c).alias(c) for c in columns]), F.struct(*order)).alias("_f"))
    return first.select(*[F.coalesce(F.col(f"_f.{c}"), defaults[c]).alias(c) if c in defaults
                          else F.col(f"_f.{c}").alias(c) for c in columns])
