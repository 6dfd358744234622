"""Effective-dated history: versions valid from ``eff_dt_from`` to ``eff_dt_to``, both
ends inclusive, with 9999-12-31 as the open end.

Every change is a pure function from the old table to the new one: rows are marked
with ``when`` expressions or a semi join to the chosen keys, and successor versions
are unioned in. Nothing is updated in place, so a history can be rewritten to a fresh
location and the old one stays readable until the new one is complete.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellbooks.functions import OPEN_END, instant, is_open


def current_version(hist: DataFrame, end_col: str = "eff_dt_to") -> DataFrame:
    """Rows ending on the open sentinel."""
    return hist.filter(is_open(end_col))


def valid_at(hist: DataFrame, at: dt.datetime | Column,
             start_col: str = "eff_dt_from", end_col: str = "eff_dt_to") -> DataFrame:
    """Rows valid at ``at``, both ends inclusive; a NULL end never matches."""
    t = at if isinstance(at, Column) else instant(at)
    return hist.filter((F.col(start_col) <= t) & (t <= F.col(end_col)))


def close_open_versions(hist: DataFrame, chosen: Column, end: dt.datetime,
                        stamp: dict[str, Column] | None = None,
                        end_col: str = "eff_dt_to") -> DataFrame:
    """End-date the open versions for which ``chosen`` holds; other rows are unchanged.

    ``stamp`` gives extra columns (such as the update time) set on the closed rows.
    Running it again changes nothing, because closed rows are no longer open.
    """
    hit = F.coalesce(chosen, F.lit(False)) & is_open(end_col)
    sets = {end_col: F.when(hit, instant(end)).otherwise(F.col(end_col))}
    for name, value in (stamp or {}).items():
        sets[name] = F.when(hit, value).otherwise(F.col(name))
    return hist.withColumns(sets)


def rollover(hist: DataFrame, chosen: Column, start: dt.datetime,
             successor_sets: dict[str, Column],
             start_col: str = "eff_dt_from", end_col: str = "eff_dt_to") -> DataFrame:
    """Close the chosen open versions that began before ``start`` the day before
    ``start`` and add a successor from ``start`` with ``successor_sets`` applied.

    Open chosen versions that begin on or after ``start`` are left alone, so a rerun
    adds nothing and each key keeps at most the open versions it had.
    """
    s = instant(start)
    hit = F.coalesce(chosen, F.lit(False)) & is_open(end_col) & (F.col(start_col) < s)
    marked = hist.withColumn("_hit", hit)
    kept = marked.withColumn(end_col, F.when(F.col("_hit"), instant(start - dt.timedelta(days=1)))
                             .otherwise(F.col(end_col)))
    successors = (marked.filter(F.col("_hit"))
                  .withColumns({start_col: s, end_col: instant(OPEN_END), **successor_sets}))
    return kept.unionByName(successors).drop("_hit")


def reopen_last_version(hist: DataFrame, keys: Sequence[str],
                        updated_col: str = "updt_dt", start_col: str = "eff_dt_from",
                        end_col: str = "eff_dt_to") -> DataFrame:
    """Reopen the most recently updated version of keys that lost their open version.

    Among a key's rows, those with the latest update time (ties: the latest start,
    then every tied row) get the open end. Adds ``reopened`` to flag changed rows.
    A window per key suffices: a key's versions are few.
    """
    w = Window.partitionBy(*keys)
    latest_upd = F.max(updated_col).over(w)
    has_open = F.max(is_open(end_col).cast("int")).over(w) == 1
    marked = hist.withColumn("_latest", F.col(updated_col) == latest_upd).withColumn("_has_open", has_open)
    latest_start = F.max(F.when(F.col("_latest"), F.col(start_col))).over(w)
    reopen = (~F.col("_has_open")) & F.coalesce(F.col("_latest"), F.lit(False)) \
        & F.coalesce(F.col(start_col) == latest_start, F.lit(False))
    return (marked.withColumn("reopened", reopen)
            .withColumn(end_col, F.when(F.col("reopened"), instant(OPEN_END)).otherwise(F.col(end_col)))
            .drop("_latest", "_has_open"))


def version_successions(hist: DataFrame, keys: Sequence[str],
                        start_col: str = "eff_dt_from", end_col: str = "eff_dt_to") -> DataFrame:
    """Each distinct version with the start of the next version of the same key."""
    versions = hist.select(*keys, start_col, end_col).distinct()
    w = Window.partitionBy(*keys).orderBy(F.col(start_col).asc_nulls_first(), F.col(end_col).asc_nulls_first())
    return versions.withColumn("next_from", F.lead(start_col).over(w))
