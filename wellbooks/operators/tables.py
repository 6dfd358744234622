"""Table changes as pure functions from the old table to the new one.

Parquet tables are not updated in place: each change returns the whole new table,
which a job writes to a fresh location. Updates are a left join to a key-unique
source plus ``when`` expressions; inserts are anti joins and unions. All of them
shuffle only on the join key, so they run at any size, and none of them collects a
key's rows in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellbooks.operators.numbering import global_row_number


def update_where(df: DataFrame, cond: Column, sets: Mapping[str, Column]) -> DataFrame:
    """Assign ``sets`` on rows where ``cond`` is true; a NULL condition leaves the row.

    All right-hand sides see the old values, as in one SQL ``UPDATE ... SET``.
    """
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({name: F.when(hit, value).otherwise(F.col(name)) for name, value in sets.items()})


def update_from(df: DataFrame, src: DataFrame, on: Sequence[str], sets: Mapping[str, str]) -> DataFrame:
    """Update ``df`` from ``src`` joined on ``on``: column ``target`` takes ``src``'s
    column ``sets[target]`` on matched rows. ``src`` must hold each key once.

    Rows without a match keep their values; on matched rows the source value is
    taken as it is, NULL included.
    """
    on = list(on)
    renamed = src.select(*on, *[F.col(c).alias(f"_src_{t}") for t, c in sets.items()])
    joined = df.join(renamed.withColumn("_src_hit", F.lit(True)), on, "left")
    hit = F.col("_src_hit").isNotNull()
    updated = joined.withColumns({t: F.when(hit, F.col(f"_src_{t}")).otherwise(F.col(t)) for t in sets})
    return updated.select(*df.columns)


def flag_existence(df: DataFrame, other: DataFrame, on: Sequence[str], col: str,
                   yes: str = "Y", no: str = "N") -> DataFrame:
    """Set ``col`` to ``yes`` where a row of ``other`` has the same key, else ``no``."""
    on = list(on)
    keys = other.select(*on).distinct().withColumn("_exists", F.lit(True))
    out = df.join(keys, on, "left").withColumn(col, F.when(F.col("_exists"), F.lit(yes)).otherwise(F.lit(no)))
    return out.select(*df.columns, *([] if col in df.columns else [col]))


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Delete rows where ``cond`` is true; a NULL condition keeps the row."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def delete_matching(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Delete the rows of ``df`` whose key occurs in ``other``."""
    return df.join(other.select(*on), list(on), "left_anti")


def insert_missing(df: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the rows of ``new`` whose key is not yet in ``df``; ``df`` is unchanged."""
    fresh = new.join(df.select(*key), list(key), "left_anti")
    return df.unionByName(fresh.select(*df.columns))


def upsert(df: DataFrame, changes: DataFrame, key: Sequence[str],
           keep_old_on_null: Sequence[str] = ()) -> DataFrame:
    """Insert rows of ``changes`` with new keys and update the rows with known keys.

    ``changes`` holds each key once and may carry a subset of ``df``'s columns; columns
    it lacks keep their stored values. For columns in ``keep_old_on_null`` a NULL
    change keeps the stored value, for the others the change overwrites it.
    """
    key = list(key)
    changed = [c for c in changes.columns if c not in key and c in df.columns]
    incoming = changes.select(*key, *[F.col(c).alias(f"_new_{c}") for c in changed],
                              F.lit(True).alias("_incoming"))
    j = df.join(incoming, key, "full_outer")
    hit = F.col("_incoming").isNotNull()
    values = {}
    for c in changed:
        new = F.col(f"_new_{c}")
        values[c] = F.when(hit, F.coalesce(new, F.col(c)) if c in keep_old_on_null else new).otherwise(F.col(c))
    return j.withColumns(values).select(*df.columns)


def replace_document(hdr: DataFrame, dtl: DataFrame, new_hdr: DataFrame, new_dtl: DataFrame,
                     key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Replace the headers and lines of the documents in ``new_hdr`` by business key.

    Old headers and lines with a key present in ``new_hdr`` are dropped, then the new
    ones are added; documents not being replaced are kept as they are.
    """
    key = list(key)
    replaced = new_hdr.select(*key).distinct()
    headers = hdr.join(replaced, key, "left_anti").unionByName(new_hdr.select(*hdr.columns))
    lines = dtl.join(replaced, key, "left_anti").unionByName(new_dtl.select(*dtl.columns))
    return headers, lines


def assign_keys(new: DataFrame, seed: int, order: Sequence[Column], name: str) -> tuple[DataFrame, DataFrame]:
    """Issue ids ``seed + 1 .. seed + n`` to the rows of ``new`` in ``order``.

    Returns the numbered rows and a one-row frame holding the advanced seed
    (``next_seed``), to be stored as the counter. ``order`` must be a total order.
    Numbering is distributed (see :func:`global_row_number`).
    """
    numbered = global_row_number(new, list(order), "_k")
    rows = numbered.withColumn(name, F.lit(seed).cast("long") + F.col("_k")).drop("_k")
    counter = rows.agg((F.lit(seed).cast("long") + F.count(F.lit(1))).alias("next_seed"))
    return rows, counter


def exclude_finalized(work: DataFrame, finalized: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``work`` into the rows of open periods and the refused rows of periods
    that ``finalized`` already holds (for example, a processed cheque)."""
    on = list(on)
    done = finalized.select(*on).distinct()
    return work.join(done, on, "left_anti"), work.join(done, on, "left_semi")


# Insert rules of an entity-attribute-value upsert.
OVERWRITE = "overwrite"          # the new value replaces the stored one, NULL included
KEEP_ON_NULL = "keep_on_null"    # a NULL new value keeps the stored one
INSERT_ONLY = "insert_only"      # written only when the entity has no value yet


def eav_upsert(attrs: DataFrame, changes: DataFrame, entity: str, rules: Mapping[str, str],
               attr_col: str = "attr", value_col: str = "value") -> DataFrame:
    """Write the wide ``changes`` (one row per ``entity``, one column per attribute named
    in ``rules``) into the entity-attribute-value table ``attrs``.

    Each attribute follows its rule: :data:`OVERWRITE`, :data:`KEEP_ON_NULL` or
    :data:`INSERT_ONLY`. A NULL result writes no row. ``changes`` holds each entity once.
    The wide rows are unpivoted with a generator, so the upsert is one full outer join
    on (entity, attribute).
    """
    names = list(rules)
    long = (changes.select(F.col(entity), F.explode(F.array(*[
        F.struct(F.lit(n).alias(attr_col), F.col(n).cast("string").alias("_new")) for n in names])).alias("_a"))
        .select(entity, f"_a.{attr_col}", "_a._new")
        .withColumn("_incoming", F.lit(True)))
    stored = attrs.select(entity, attr_col, F.col(value_col).alias("_old"))
    j = stored.join(long, [entity, attr_col], "full_outer")
    rule = F.lit(None).cast("string")
    for n, r in rules.items():
        rule = F.when(F.col(attr_col) == n, F.lit(r)).otherwise(rule)
    new, old, hit = F.col("_new"), F.col("_old"), F.col("_incoming").isNotNull()
    value = (F.when(~hit, old)
             .when(rule == OVERWRITE, new)
             .when(rule == KEEP_ON_NULL, F.coalesce(new, old))
             .when(rule == INSERT_ONLY, F.coalesce(old, new))
             .otherwise(old))
    # A change that leaves no value writes no row; rows stored without one that no change names stay.
    return j.filter(~hit | value.isNotNull()).select(entity, attr_col, value.alias(value_col))
