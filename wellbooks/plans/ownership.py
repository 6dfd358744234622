"""Division-of-interest (ownership) decks: current and as-of views, rates, checks and
history repairs.

Ownership grows with the number of properties and owners, far slower than revenue
lines. Per-key windows here partition by the full owner-interest key, whose groups
hold a handful of versions, so no window task ever holds a hot property's rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbooks.functions import instant, norm, zero_if_null
from wellbooks.operators.history import (
    close_open_versions, current_version, reopen_last_version, valid_at, version_successions,
)
from wellbooks.operators.joins import asof_interval_join
from wellbooks.plans import defaults
from wellbooks.session import fresh_run_dir
from wellbooks.sources import table_scan
from wellbooks.sources.sinks import overwrite_table

OWNER_INTEREST_KEY = ["prop_no", "do_type_cd", "do_maj_prod_cd", "tier", "ba_no", "int_type_cd"]
# Properties whose open versions the close job ends by default.
CLOSE_PROPERTIES = ("1000001J", "1000003J", "0500100J")
_OPEN = "TIMESTAMP '9999-12-31 00:00:00'"


# ---------------------------------------------------------------- current / as of

def current_ownership(ownership: DataFrame) -> DataFrame:
    return current_version(ownership).select(
        "prop_no", "do_type_cd", "do_maj_prod_cd", "tier", "ba_no", "int_type_cd", "nri_dec", "eff_dt_from")


def run_current_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ownership(table_scan(spark, data_dir, "ownership"))


CURRENT_OWNERSHIP_SQL = f"""
SELECT prop_no, do_type_cd, do_maj_prod_cd, tier, ba_no, int_type_cd, nri_dec, eff_dt_from
FROM ownership WHERE eff_dt_to = {_OPEN}
"""


def ownership_as_of(ownership: DataFrame, instant: dt.datetime) -> DataFrame:
    return valid_at(ownership, instant).select(
        "prop_no", "do_type_cd", "do_maj_prod_cd", "tier", "ba_no", "nri_dec", "eff_dt_from", "eff_dt_to")


def run_ownership_as_of(spark: SparkSession, data_dir: str,
                        instant: dt.datetime = defaults.OWNERSHIP_INSTANT) -> DataFrame:
    return ownership_as_of(table_scan(spark, data_dir, "ownership"), instant)


OWNERSHIP_AS_OF_SQL = f"""
SELECT prop_no, do_type_cd, do_maj_prod_cd, tier, ba_no, nri_dec, eff_dt_from, eff_dt_to
FROM ownership WHERE eff_dt_from <= TIMESTAMP '{defaults.OWNERSHIP_INSTANT}'
                 AND TIMESTAMP '{defaults.OWNERSHIP_INSTANT}' <= eff_dt_to
"""


def revenue_ownership_asof(revenue_line: DataFrame, ownership: DataFrame) -> DataFrame:
    """Each revenue line with its owner's deck interest valid at the production date.

    Among overlapping versions the latest start wins, then the larger share. Each
    distinct (deck key, owner, date) is resolved once and joined back to the lines.
    """
    lines = revenue_line.select("trans_no", "prop_no", "ownr_ba_no", "prdn_dt", "do_type_cd",
                                "do_maj_prod_cd", "tier", F.col("act_ownr_grs_amt").alias("owner_value"))
    keys_l = [norm("prop_no"), F.col("do_type_cd"), F.col("do_maj_prod_cd"), F.col("tier"), F.col("ownr_ba_no")]
    keys_h = [norm("prop_no"), F.col("do_type_cd"), F.col("do_maj_prod_cd"), F.col("tier"), F.col("ba_no")]
    joined = asof_interval_join(lines, ownership, keys_l, keys_h,
                                at=F.col("prdn_dt").cast("timestamp_ntz"),
                                pick=[F.col("eff_dt_from"), F.col("nri_dec")],
                                payload=["nri_dec", "eff_dt_from"])
    return joined.select("trans_no", "prop_no", "ownr_ba_no", "prdn_dt", "nri_dec", "eff_dt_from", "owner_value")


def run_revenue_ownership_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_ownership_asof(table_scan(spark, data_dir, "revenue_line"),
                                  table_scan(spark, data_dir, "ownership"))


REVENUE_OWNERSHIP_ASOF_SQL = """
WITH l AS (SELECT row_number() OVER () AS rid, * FROM revenue_line),
cand AS (
  SELECT l.rid, o.nri_dec, o.eff_dt_from,
         row_number() OVER (PARTITION BY l.rid ORDER BY o.eff_dt_from DESC, o.nri_dec DESC NULLS LAST) AS rn
  FROM l JOIN ownership o
    ON upper(trim(o.prop_no)) = upper(trim(l.prop_no)) AND o.do_type_cd = l.do_type_cd
   AND o.do_maj_prod_cd = l.do_maj_prod_cd AND o.tier = l.tier AND o.ba_no = l.ownr_ba_no
   AND o.eff_dt_from <= CAST(l.prdn_dt AS TIMESTAMP) AND CAST(l.prdn_dt AS TIMESTAMP) <= o.eff_dt_to
)
SELECT l.trans_no, l.prop_no, l.ownr_ba_no, l.prdn_dt, c.nri_dec, c.eff_dt_from, l.act_ownr_grs_amt AS owner_value
FROM l LEFT JOIN cand c ON c.rid = l.rid AND c.rn = 1
"""


# ---------------------------------------------------------------- rates and interest

def ownership_rates(ownership: DataFrame) -> DataFrame:
    """Royalty rate (category NW) and tax-free rate (entity types 02, 04, 08) per open
    revenue deck."""
    share = zero_if_null("nri_dec")
    zero = F.lit(0).cast("decimal(22,10)")
    return (current_version(ownership)
            .filter(norm("do_type_cd") == "REV")
            .groupBy("prop_no", "do_maj_prod_cd", "tier")
            .agg(F.coalesce(F.sum(F.when(norm("int_ctgy") == "NW", share)), zero).cast("decimal(22,10)").alias("rylty_rate"),
                 F.coalesce(F.sum(F.when(norm("enty_type_cd").isin("02", "04", "08"), share)), zero)
                 .cast("decimal(22,10)").alias("tax_free_rate")))


def run_ownership_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ownership_rates(table_scan(spark, data_dir, "ownership"))


OWNERSHIP_RATES_SQL = f"""
SELECT prop_no, do_maj_prod_cd, tier,
       CAST(coalesce(SUM(CASE WHEN upper(trim(int_ctgy)) = 'NW' THEN coalesce(nri_dec, 0) END), 0) AS DECIMAL(22,10)) AS rylty_rate,
       CAST(coalesce(SUM(CASE WHEN upper(trim(enty_type_cd)) IN ('02', '04', '08') THEN coalesce(nri_dec, 0) END), 0) AS DECIMAL(22,10)) AS tax_free_rate
FROM ownership WHERE eff_dt_to = {_OPEN} AND upper(trim(do_type_cd)) = 'REV'
GROUP BY prop_no, do_maj_prod_cd, tier
"""


def current_interest(ownership: DataFrame, owners: Sequence[str]) -> DataFrame:
    """Current revenue and billing interest of the operating owner per property.

    The revenue side sums open ``REV``/``ALL`` rows into WI and non-WI per property
    and tier; the billing side sums open ``JIB`` rows of the base deck. They are full
    joined on property, so several tiers on each side pair up (kept as the source does).
    """
    open_rows = current_version(ownership).filter(F.col("ba_no").isin(list(owners)))
    is_wi = F.coalesce(norm("int_type_cd") == "WI", F.lit(False))
    rev = (open_rows.filter((norm("do_type_cd") == "REV") & (norm("do_maj_prod_cd") == "ALL"))
           .groupBy("prop_no", F.col("tier").alias("rev_tier"))
           .agg(F.sum(F.when(is_wi, F.col("nri_dec"))).cast("decimal(22,10)").alias("rev_wi"),
                F.sum(F.when(~is_wi, F.col("nri_dec"))).cast("decimal(22,10)").alias("rev_nonwi")))
    jib = (open_rows.filter((norm("do_type_cd") == "JIB") & (norm("jib_base_fl") == "Y"))
           .groupBy("prop_no", F.col("tier").alias("jib_tier"))
           .agg(F.sum("nri_dec").cast("decimal(22,10)").alias("jib_interest")))
    return (rev.join(jib, "prop_no", "full")
            .select("prop_no", "rev_tier", "rev_wi", "rev_nonwi", "jib_tier", "jib_interest")
            .orderBy(F.col("rev_wi").desc_nulls_last(), F.col("jib_interest").desc_nulls_last(),
                     "prop_no", "rev_tier", "jib_tier"))


def run_current_interest(spark: SparkSession, data_dir: str,
                         owners: Sequence[str] = defaults.OPERATOR_OWNERS) -> DataFrame:
    return current_interest(table_scan(spark, data_dir, "ownership"), owners)


CURRENT_INTEREST_SQL = f"""
WITH o AS (SELECT * FROM ownership WHERE eff_dt_to = {_OPEN}
           AND ba_no IN ({", ".join(repr(o) for o in defaults.OPERATOR_OWNERS)})),
rev AS (SELECT prop_no, tier AS rev_tier,
               CAST(SUM(CASE WHEN upper(trim(int_type_cd)) = 'WI' THEN nri_dec END) AS DECIMAL(22,10)) AS rev_wi,
               CAST(SUM(CASE WHEN upper(trim(int_type_cd)) = 'WI' THEN NULL ELSE nri_dec END) AS DECIMAL(22,10)) AS rev_nonwi
        FROM o WHERE upper(trim(do_type_cd)) = 'REV' AND upper(trim(do_maj_prod_cd)) = 'ALL'
        GROUP BY prop_no, tier),
jib AS (SELECT prop_no, tier AS jib_tier, CAST(SUM(nri_dec) AS DECIMAL(22,10)) AS jib_interest
        FROM o WHERE upper(trim(do_type_cd)) = 'JIB' AND upper(trim(jib_base_fl)) = 'Y'
        GROUP BY prop_no, tier)
SELECT coalesce(rev.prop_no, jib.prop_no) AS prop_no, rev_tier, rev_wi, rev_nonwi, jib_tier, jib_interest
FROM rev FULL JOIN jib ON rev.prop_no = jib.prop_no
"""


# ---------------------------------------------------------------- checks

def ownership_deck_balance_check(ownership: DataFrame, tolerance: str = "0.000001") -> DataFrame:
    """Deck versions whose shares do not add up to one, or that hold NULL shares."""
    e = F.lit(tolerance).cast("decimal(12,10)")
    return (ownership.distinct()
            .groupBy("prop_no", "do_type_cd", "do_maj_prod_cd", "tier", "eff_dt_from")
            .agg(F.sum(zero_if_null("nri_dec")).cast("decimal(22,10)").alias("total"),
                 F.count(F.lit(1)).alias("owners"),
                 F.count(F.when(F.col("nri_dec").isNull(), 1)).alias("null_shares"))
            .filter((F.abs(F.col("total") - 1) > e) | (F.col("null_shares") > 0)))


def run_ownership_deck_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ownership_deck_balance_check(table_scan(spark, data_dir, "ownership"))


OWNERSHIP_DECK_BALANCE_CHECK_SQL = """
SELECT prop_no, do_type_cd, do_maj_prod_cd, tier, eff_dt_from,
       CAST(SUM(coalesce(nri_dec, 0)) AS DECIMAL(22,10)) AS total, COUNT(*) AS owners,
       COUNT(*) FILTER (WHERE nri_dec IS NULL) AS null_shares
FROM (SELECT DISTINCT * FROM ownership)
GROUP BY prop_no, do_type_cd, do_maj_prod_cd, tier, eff_dt_from
HAVING abs(SUM(coalesce(nri_dec, 0)) - 1) > 0.000001 OR COUNT(*) FILTER (WHERE nri_dec IS NULL) > 0
"""


def overlapping_ownership_versions(ownership: DataFrame) -> DataFrame:
    """Versions that overlap the next version of the same owner interest or leave a gap
    of more than one day before it."""
    succ = version_successions(ownership, OWNER_INTEREST_KEY).filter(F.col("next_from").isNotNull())
    days = F.datediff(F.col("next_from"), F.col("eff_dt_to"))
    kind = (F.when(F.col("next_from") <= F.col("eff_dt_to"), "OVERLAP")
            .when(F.col("next_from") > F.col("eff_dt_to") + F.expr("INTERVAL 1 DAY"), "GAP"))
    return (succ.withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .select(*OWNER_INTEREST_KEY, "eff_dt_from", "next_from", "kind", days.cast("int").alias("days")))


def run_overlapping_ownership_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlapping_ownership_versions(table_scan(spark, data_dir, "ownership"))


OVERLAPPING_OWNERSHIP_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT prop_no, do_type_cd, do_maj_prod_cd, tier, ba_no, int_type_cd, eff_dt_from, eff_dt_to
           FROM ownership),
s AS (SELECT *, lead(eff_dt_from) OVER (PARTITION BY prop_no, do_type_cd, do_maj_prod_cd, tier, ba_no, int_type_cd
                                        ORDER BY eff_dt_from NULLS FIRST, eff_dt_to NULLS FIRST) AS next_from FROM v)
SELECT prop_no, do_type_cd, do_maj_prod_cd, tier, ba_no, int_type_cd, eff_dt_from, next_from,
       CASE WHEN next_from <= eff_dt_to THEN 'OVERLAP' ELSE 'GAP' END AS kind,
       CAST(date_diff('day', CAST(eff_dt_to AS DATE), CAST(next_from AS DATE)) AS INTEGER) AS days
FROM s WHERE next_from IS NOT NULL
  AND (next_from <= eff_dt_to OR next_from > eff_dt_to + INTERVAL 1 DAY)
"""


# ---------------------------------------------------------------- history changes

def close_ownership_versions(ownership: DataFrame, properties: Sequence[str], end: dt.datetime,
                             clock: dt.datetime) -> DataFrame:
    """End-date the open versions of the chosen properties at ``end``."""
    chosen = norm("prop_no").isin([p.strip().upper() for p in properties])
    return close_open_versions(ownership, chosen, end, stamp={"updt_dt": instant(clock)})


def run_close_ownership_versions(spark: SparkSession, data_dir: str,
                                 properties: Sequence[str] = CLOSE_PROPERTIES,
                                 end: dt.datetime = defaults.CLOSE_AT,
                                 clock: dt.datetime = defaults.RUN_CLOCK,
                                 out_dir: str | None = None) -> DataFrame:
    """Write the closed history to a fresh location and return it."""
    out = out_dir or fresh_run_dir(spark, "close_ownership_versions")
    closed = close_ownership_versions(table_scan(spark, data_dir, "ownership"), properties, end, clock)
    stored = overwrite_table(closed, f"{out}/ownership")
    return stored.select("prop_no", "do_type_cd", "ba_no", "eff_dt_from", "eff_dt_to", "nri_dec")


CLOSE_OWNERSHIP_VERSIONS_SQL = f"""
SELECT prop_no, do_type_cd, ba_no, eff_dt_from,
       CASE WHEN upper(trim(prop_no)) IN ({", ".join(repr(p) for p in CLOSE_PROPERTIES)})
             AND eff_dt_to = {_OPEN} THEN TIMESTAMP '{defaults.CLOSE_AT}' ELSE eff_dt_to END AS eff_dt_to,
       nri_dec
FROM ownership
"""


def run_reopen_last_version(spark: SparkSession, data_dir: str) -> DataFrame:
    repaired = reopen_last_version(table_scan(spark, data_dir, "ownership"), OWNER_INTEREST_KEY)
    return repaired.select(*OWNER_INTEREST_KEY, "eff_dt_from", "eff_dt_to", "reopened")


REOPEN_LAST_VERSION_SQL = f"""
WITH k AS (
  SELECT *,
         MAX(CASE WHEN eff_dt_to = {_OPEN} THEN 1 ELSE 0 END)
           OVER (PARTITION BY prop_no, do_type_cd, do_maj_prod_cd, tier, ba_no, int_type_cd) AS has_open,
         MAX(updt_dt) OVER (PARTITION BY prop_no, do_type_cd, do_maj_prod_cd, tier, ba_no, int_type_cd) AS max_upd
  FROM ownership),
m AS (
  SELECT *, MAX(CASE WHEN updt_dt = max_upd THEN eff_dt_from END)
              OVER (PARTITION BY prop_no, do_type_cd, do_maj_prod_cd, tier, ba_no, int_type_cd) AS max_from
  FROM k),
f AS (SELECT *, (has_open = 0 AND updt_dt = max_upd AND eff_dt_from = max_from) AS reopened FROM m)
SELECT prop_no, do_type_cd, do_maj_prod_cd, tier, ba_no, int_type_cd, eff_dt_from,
       CASE WHEN reopened THEN {_OPEN} ELSE eff_dt_to END AS eff_dt_to, coalesce(reopened, false) AS reopened
FROM f
"""

