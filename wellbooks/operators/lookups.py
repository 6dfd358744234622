"""Lookup joins: child totals, dimension keys, top-1 picks, wildcard keys, fallbacks,
parents, code translation and first-match probes.

Each is an equi-join on business keys, so Spark picks a broadcast hash join when the
looked-up side is small (its automatic, size-checked broadcast) and a sort-merge
join otherwise. Where a lookup could multiply rows (child tables, versioned
dimensions), the looked-up side is reduced to one row per key first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_child_totals(parent: DataFrame, children: Mapping[str, tuple[DataFrame, Mapping[str, Column]]],
                      keys: Sequence[str]) -> DataFrame:
    """Attach per-key totals of several child tables to ``parent`` without multiplying
    its rows: each child ``name -> (frame, {column: aggregate})`` is aggregated per key
    first, then left-joined. Parents without children get NULL totals."""
    out = parent
    for frame, aggs in children.values():
        totals = frame.groupBy(*keys).agg(*[agg.alias(col) for col, agg in aggs.items()])
        out = out.join(totals, list(keys), "left")
    return out


def dimension_lookup(fact: DataFrame, dim: DataFrame, fact_keys: Sequence[str], dim_keys: Sequence[str],
                     surrogate: str, alias: str, unknown: int = -1) -> DataFrame:
    """Swap the business key ``fact_keys`` for the dimension's surrogate key, written to
    ``alias``; ``unknown`` where no dimension row matches. ``dim`` must hold each key
    once. Calling it twice with different aliases lets one dimension play two roles."""
    d = dim.select(*[F.col(k).alias(f"_d{i}") for i, k in enumerate(dim_keys)], F.col(surrogate).alias("_sk"))
    cond = [F.col(fk) == F.col(f"_d{i}") for i, fk in enumerate(fact_keys)]
    joined = fact.join(d, cond, "left")
    return (joined.withColumn(alias, F.coalesce(F.col("_sk"), F.lit(unknown)))
            .drop("_sk", *[f"_d{i}" for i in range(len(dim_keys))]))


def top1_lookup(left: DataFrame, right: DataFrame, keys: Sequence[str], order: Sequence[Column],
                columns: Sequence[str]) -> DataFrame:
    """``OUTER APPLY (SELECT TOP 1 ...)``: for each key, the ``columns`` of the right row
    that comes first in ``order`` (a total order), left-joined to ``left``. Order fields
    sort ascending; pass a negated number or date (``-F.unix_date(c)``) to sort descending.

    The pick is a grouped ``min`` of a struct whose leading fields encode the order,
    so Spark combines it map-side and a hot key never gathers its rows in one task.
    """
    keys = list(keys)
    ordering = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = (right.groupBy(*keys)
            .agg(F.min(F.struct(*ordering, *[F.col(c).alias(c) for c in columns])).alias("_top"))
            .select(*keys, *[F.col(f"_top.{c}").alias(c) for c in columns]))
    return left.join(best, keys, "left")


def wildcard_null_join(left: DataFrame, right: DataFrame, keys: Sequence[str], optional: str,
                       how: str = "inner") -> DataFrame:
    """Join on ``keys`` and ``optional``, where a NULL ``optional`` on the right side
    matches every left row with the same ``keys`` (not Spark's ``eqNullSafe``).

    The required keys stay an equi-join condition, so Spark still plans a hash or
    sort-merge join and checks the optional key on the matched pairs only.
    """
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in right.columns])
    cond = [F.col(k) == F.col(f"_r_{k}") for k in keys]
    cond.append(F.col(f"_r_{optional}").isNull() | (F.col(optional) == F.col(f"_r_{optional}")))
    joined = left.join(r, cond, how)
    extra = [F.col(f"_r_{c}").alias(c) for c in right.columns if c not in left.columns]
    return joined.select(*[left[c] for c in left.columns], *extra)


def fallback_join(df: DataFrame, own: DataFrame, group: DataFrame, default: DataFrame, key: str,
                  group_key: str, value: str) -> DataFrame:
    """``value`` from ``own`` (one row per ``key``), else from ``group`` (one row per
    ``group_key``), else the one value of ``default``.

    ``default`` is a one-row frame, so joining it on a constant broadcasts one row.
    """
    o = own.select(key, F.col(value).alias("_own"))
    g = group.select(group_key, F.col(value).alias("_grp"))
    d = default.agg(F.min(value).alias("_dflt"))
    out = df.join(o, key, "left").join(g, group_key, "left").join(F.broadcast(d), how="left")
    return out.withColumn(value, F.coalesce("_own", "_grp", "_dflt")).drop("_own", "_grp", "_dflt")


def parent_lookup(nodes: DataFrame, edges: DataFrame, parent_type: str, node_key: str = "node_id",
                  child_col: str = "child_id", parent_col: str = "parent_id", type_col: str = "node_type",
                  out: str = "parent") -> DataFrame:
    """Each node's parent of type ``parent_type`` through the ``edges`` table, as the
    parent's ``node_key`` in ``out`` (NULL when it has none). Joins edges to the typed
    parent nodes first, so a node with parents of several kinds still gets one row
    per parent of the asked kind."""
    parents = nodes.filter(F.col(type_col) == parent_type).select(F.col(node_key).alias("_p"))
    typed = (edges.join(parents, F.col(parent_col) == F.col("_p"), "inner")
             .select(F.col(child_col).alias("_c"), F.col("_p").alias(out)))
    return nodes.join(typed, F.col(node_key) == F.col("_c"), "left").drop("_c")


def translate_codes(df: DataFrame, col: str, xref: DataFrame, old: str, new: str,
                    default: str | None = None, out: str | None = None) -> DataFrame:
    """Map ``col`` through the cross-reference ``xref`` (``old`` to ``new``); unmapped
    codes take ``default`` (or stay NULL). An old code listed twice takes its smallest
    new code, so the result never multiplies rows and does not depend on row order."""
    x = xref.groupBy(F.col(old).alias("_old")).agg(F.min(new).alias("_new"))
    mapped = df.join(x, F.col(col) == F.col("_old"), "left")
    value = F.coalesce(F.col("_new"), F.lit(default)) if default is not None else F.col("_new")
    return mapped.withColumn(out or col, value).drop("_old", "_new")


def first_match_lookup(df: DataFrame, col: str, sources: Sequence[tuple[DataFrame, str, str]], out: str,
                       default: str | None = None) -> DataFrame:
    """Probe several masters in priority order: ``sources`` lists ``(frame, key, value)``
    (a key listed twice takes its smallest value); the first non-NULL value wins, else
    ``default``."""
    probes = []
    for i, (frame, key, value) in enumerate(sources):
        f = frame.groupBy(F.col(key).alias(f"_k{i}")).agg(F.min(value).alias(f"_v{i}"))
        df = df.join(f, F.col(col) == F.col(f"_k{i}"), "left").drop(f"_k{i}")
        probes.append(F.col(f"_v{i}"))
    if default is not None:
        probes.append(F.lit(default))
    return df.withColumn(out, F.coalesce(*probes)).drop(*[f"_v{i}" for i in range(len(sources))])


def eav_lookup(entities: DataFrame, attrs: DataFrame, entity: str, attributes: Sequence[str],
               attr_col: str = "attr", value_col: str = "value",
               decode: DataFrame | None = None) -> DataFrame:
    """Read the listed ``attributes`` of an entity-attribute-value table as columns of
    ``entities`` (NULL where an entity lacks one).

    ``decode`` optionally maps stored codes to descriptions, with columns
    ``(attr_col, "code", "description")``. The pivot lists its attribute values, so
    Spark needs no extra pass to find them, and it aggregates per entity before the
    join, so an entity never gains rows.
    """
    rows = attrs.filter(F.col(attr_col).isin(*attributes)).select(entity, attr_col, value_col)
    if decode is not None:
        d = decode.select(F.col(attr_col).alias("_da"), F.col("code").alias("_dc"), F.col("description").alias("_dd"))
        rows = (rows.join(d, (F.col(attr_col) == F.col("_da")) & (F.col(value_col) == F.col("_dc")), "left")
                .select(entity, attr_col, F.coalesce("_dd", value_col).alias(value_col)))
    wide = rows.groupBy(entity).pivot(attr_col, list(attributes)).agg(F.max(value_col))
    return entities.join(wide, entity, "left")
