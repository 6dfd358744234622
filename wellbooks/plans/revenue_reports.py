"""Reports over booked revenue lines.

Revenue lines are the largest table and are skewed: one property holds about a tenth
of the rows and one owner about an eighth. Every report here is a grouped
aggregation, so Spark combines each task's rows before the shuffle (partial
aggregation) and a hot key never sends its raw rows to one task. Joins to the
property master run after the aggregation, on far fewer rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbooks.functions import (
    UNKNOWN_DATE, boe_volume, days_in_month, month_boundaries, norm, zero_if_null,
)
from wellbooks.plans import defaults
from wellbooks.sources import table_scan


def operated_properties(property_master: DataFrame) -> DataFrame:
    """Normalised numbers of the properties the company operates (one row each)."""
    return (property_master
            .filter(norm("prop_oper_fl") == "Y")
            .select(norm("prop_no").alias("prop_key"))
            .distinct())


# ---------------------------------------------------------------- rebook impact

def rebook_impact(revenue_line: DataFrame, property_master: DataFrame,
                  month: dt.date, owners: Sequence[str]) -> DataFrame:
    """Dollar and BOE effect of prior-period corrections booked in ``month``.

    Lines of ``month`` whose production date falls before the start of the previous
    month are summed per owner, run, property and product (gas divided by 6 to
    barrels), kept for operated properties, explained by a comment and regrouped per
    run, property, reason and comment.
    """
    m = F.lit(month)
    lines = (revenue_line
             .filter((F.col("acctg_mth") == m)
                     & (F.col("prdn_dt") < F.add_months(m, -1))
                     & F.col("ownr_ba_no").isin(list(owners))
                     & F.col("maj_prod_cd").isin("100", "200", "400"))
             .select("ownr_ba_no", "rvnu_run_id", "prop_no", "maj_prod_cd", "tier",
                     "ppn_rsn_cd", "act_ownr_grs_amt", "act_ownr_grs_vol"))
    per_owner = (lines
                 .groupBy("ownr_ba_no", "rvnu_run_id", "prop_no", "maj_prod_cd")
                 .agg(F.sum("act_ownr_grs_amt").alias("amount"),
                      F.sum("act_ownr_grs_vol").alias("volume"),
                      F.min("tier").alias("min_tier"),
                      F.max("tier").alias("max_tier"),
                      F.max("ppn_rsn_cd").alias("ppn_rsn_cd"))
                 .withColumn("boe", F.when(F.col("maj_prod_cd") == "200",
                                           F.col("volume").cast("double") / 6.0)
                             .otherwise(F.col("volume").cast("double"))))
    operated = operated_properties(property_master)
    kept = per_owner.join(operated, norm(per_owner["prop_no"]) == operated["prop_key"], "left_semi")
    reason = F.col("ppn_rsn_cd")
    comment = (F.when(F.col("min_tier") != F.col("max_tier"),
                      F.concat(F.lit("TIER CHANGE FROM "), F.col("min_tier").cast("string"),
                               F.lit(" TO "), F.col("max_tier").cast("string")))
               .when(reason == "RV36", "PURCHASER ADJUSTMENT")
               .when(reason == "LD48", "TEMP TO PERM")
               .when(reason.startswith("LD"), "OWNER LEVEL DO ADJ")
               .otherwise("UNKNOWN"))
    return (kept.withColumn("comment", comment)
            .groupBy("rvnu_run_id", "prop_no", "ppn_rsn_cd", "comment")
            .agg(F.sum("amount").cast("decimal(23,2)").alias("amount"),
                 F.sum("boe").alias("boe"))
            .withColumn("boe_per_day", F.round(F.col("boe") / days_in_month(m), 2)))


def run_rebook_impact(spark: SparkSession, data_dir: str,
                      month: dt.date = defaults.REBOOK_MONTH,
                      owners: Sequence[str] = defaults.OPERATOR_OWNERS) -> DataFrame:
    return rebook_impact(table_scan(spark, data_dir, "revenue_line"),
                         table_scan(spark, data_dir, "property_master"), month, owners)


REBOOK_IMPACT_SQL = f"""
WITH per_owner AS (
  SELECT ownr_ba_no, rvnu_run_id, prop_no, maj_prod_cd,
         SUM(act_ownr_grs_amt) AS amount,
         CASE WHEN maj_prod_cd = '200' THEN CAST(SUM(act_ownr_grs_vol) AS DOUBLE) / 6
              ELSE CAST(SUM(act_ownr_grs_vol) AS DOUBLE) END AS boe,
         MIN(tier) AS min_tier, MAX(tier) AS max_tier, MAX(ppn_rsn_cd) AS ppn_rsn_cd
  FROM revenue_line
  WHERE acctg_mth = DATE '{defaults.REBOOK_MONTH}'
    AND prdn_dt < DATE '{defaults.REBOOK_MONTH}' - INTERVAL 1 MONTH
    AND ownr_ba_no IN ({", ".join(repr(o) for o in defaults.OPERATOR_OWNERS)})
    AND maj_prod_cd IN ('100', '200', '400')
  GROUP BY ownr_ba_no, rvnu_run_id, prop_no, maj_prod_cd
), kept AS (
  SELECT p.*,
         CASE WHEN min_tier <> max_tier THEN 'TIER CHANGE FROM ' || min_tier || ' TO ' || max_tier
              WHEN ppn_rsn_cd = 'RV36' THEN 'PURCHASER ADJUSTMENT'
              WHEN ppn_rsn_cd = 'LD48' THEN 'TEMP TO PERM'
              WHEN ppn_rsn_cd LIKE 'LD%' THEN 'OWNER LEVEL DO ADJ'
              ELSE 'UNKNOWN' END AS comment
  FROM per_owner p
  WHERE upper(trim(prop_no)) IN (SELECT upper(trim(prop_no)) FROM property_master
                                 WHERE upper(trim(prop_oper_fl)) = 'Y')
)
SELECT rvnu_run_id, prop_no, ppn_rsn_cd, comment,
       CAST(SUM(amount) AS DECIMAL(23,2)) AS amount, SUM(boe) AS boe,
       ROUND(SUM(boe) / day(last_day(DATE '{defaults.REBOOK_MONTH}')), 2) AS boe_per_day
FROM kept
GROUP BY rvnu_run_id, prop_no, ppn_rsn_cd, comment
"""


# ---------------------------------------------------------------- owner revenue

def owner_monthly_revenue(revenue_line: DataFrame) -> DataFrame:
    """Gross revenue, volume and line count per owner, accounting month and product."""
    return (revenue_line
            .groupBy("ownr_ba_no", "acctg_mth", "maj_prod_cd")
            .agg(F.sum("act_ownr_grs_amt").alias("gross"),
                 F.sum("act_ownr_grs_vol").alias("volume"),
                 F.count(F.lit(1)).alias("lines")))


def run_owner_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return owner_monthly_revenue(table_scan(spark, data_dir, "revenue_line"))


OWNER_MONTHLY_REVENUE_SQL = """
SELECT ownr_ba_no, acctg_mth, maj_prod_cd, SUM(act_ownr_grs_amt) AS gross,
       SUM(act_ownr_grs_vol) AS volume, COUNT(*) AS lines
FROM revenue_line GROUP BY ownr_ba_no, acctg_mth, maj_prod_cd
"""


# ---------------------------------------------------------------- realized price

def monthly_realized_price(revenue_line: DataFrame) -> DataFrame:
    """Volume-weighted realized price per property, production month and product.

    Sums run over lines where both volume and amount are present; reversals are
    included so the price reflects the net booked value.
    """
    both = F.col("act_ownr_grs_vol").isNotNull() & F.col("act_ownr_grs_amt").isNotNull()
    return (revenue_line
            .groupBy(norm("prop_no").alias("prop_no"), "prdn_dt", "maj_prod_cd")
            .agg(F.sum(F.when(both, F.col("act_ownr_grs_vol"))).alias("volume"),
                 F.sum(F.when(both, F.col("act_ownr_grs_amt"))).alias("gross"))
            .withColumn("price", F.when(F.col("volume") != 0,
                                        F.col("gross").cast("double") / F.col("volume").cast("double"))))


def run_monthly_realized_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_realized_price(table_scan(spark, data_dir, "revenue_line"))


MONTHLY_REALIZED_PRICE_SQL = """
SELECT upper(trim(prop_no)) AS prop_no, prdn_dt, maj_prod_cd,
       SUM(CASE WHEN act_ownr_grs_vol IS NOT NULL AND act_ownr_grs_amt IS NOT NULL THEN act_ownr_grs_vol END) AS volume,
       SUM(CASE WHEN act_ownr_grs_vol IS NOT NULL AND act_ownr_grs_amt IS NOT NULL THEN act_ownr_grs_amt END) AS gross,
       CASE WHEN volume <> 0 THEN CAST(gross AS DOUBLE) / CAST(volume AS DOUBLE) END AS price
FROM revenue_line GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- BOE summary

def production_boe_summary(revenue_line: DataFrame) -> DataFrame:
    """Owner volumes as oil and gas equivalents per property and production month."""
    boe = boe_volume(zero_if_null("act_ownr_grs_vol"), "uom_cd")
    return (revenue_line
            .groupBy(norm("prop_no").alias("prop_no"), "prdn_dt")
            .agg(F.sum(boe).alias("boe"), F.sum(boe * 6.0).alias("mcfe"))
            .withColumn("boe_per_day", F.col("boe") / days_in_month("prdn_dt")))


def run_production_boe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return production_boe_summary(table_scan(spark, data_dir, "revenue_line"))


PRODUCTION_BOE_SUMMARY_SQL = """
WITH l AS (
  SELECT upper(trim(prop_no)) AS prop_no, prdn_dt,
         CASE upper(trim(uom_cd)) WHEN 'BBL' THEN CAST(coalesce(act_ownr_grs_vol, 0) AS DOUBLE)
                                  WHEN 'MCF' THEN CAST(coalesce(act_ownr_grs_vol, 0) AS DOUBLE) / 6
                                  WHEN 'GAL' THEN CAST(coalesce(act_ownr_grs_vol, 0) AS DOUBLE) / 42
                                  ELSE 0.0 END AS boe
  FROM revenue_line)
SELECT prop_no, prdn_dt, SUM(boe) AS boe, SUM(boe * 6) AS mcfe,
       SUM(boe) / day(last_day(prdn_dt)) AS boe_per_day
FROM l GROUP BY prop_no, prdn_dt
"""


# ---------------------------------------------------------------- sales rollup

# Cents in one unit of the high part of an amount.
HIGH_PART = 10 ** 9


def _parts(name: str, amount: Column) -> dict[str, Column]:
    """An amount of two decimals as a high and a low part in whole cents. Sums of the parts take less
    room in a shuffle than decimal sums, and no fewer rows fit into them."""
    cents = (amount * 100).cast("long")
    return {f"{name}_high": F.call_function("div", cents, F.lit(HIGH_PART)), f"{name}_low": cents % HIGH_PART}


def _whole(name: str) -> Column:
    """The amount that summed parts stand for, 0 if there was none."""
    high, low = (F.coalesce(f"{name}_{part}", F.lit(0)).cast("decimal(20,0)") for part in ("high", "low"))
    return (high * F.lit(HIGH_PART // 100) + low * F.lit(0.01).cast("decimal(2,2)")).cast("decimal(23,2)").alias(name)


def tax_totals_per_line(revenue_tax: DataFrame) -> DataFrame:
    """Tax child rows summed, in two parts each, per (run, transaction) before they meet the lines, so a
    line with several tax rows is never multiplied (one row per key)."""
    prod_tax = F.coalesce(norm("sev_tax_type_cd").isin("PR", "SV"), F.lit(False))
    parts = (_parts("production_tax", F.when(prod_tax, F.col("act_ownr_tax_amt")))
             | _parts("other_tax", F.when(~prod_tax, F.col("act_ownr_tax_amt"))))
    return revenue_tax.groupBy("rvnu_run_id", "trans_no").agg(*[F.sum(c).alias(n) for n, c in parts.items()])


def well_sales_rollup(revenue_line: DataFrame, revenue_tax: DataFrame) -> DataFrame:
    """Monthly sales per property and product with tax and deduction buckets and net."""
    taxes = tax_totals_per_line(revenue_tax)
    lines = revenue_line.select(norm("prop_no").alias("prop_no"), "maj_prod_cd", "prdn_dt",
                                "rvnu_run_id", "trans_no", "act_ownr_grs_vol",
                                "act_ownr_grs_amt", "act_ownr_trans_amt")
    parts = (_parts("volume", F.col("act_ownr_grs_vol")) | _parts("gross", F.col("act_ownr_grs_amt"))
             | _parts("deductions", F.col("act_ownr_trans_amt"))
             | {c: F.col(c) for c in taxes.columns if c not in ("rvnu_run_id", "trans_no")})
    keys = ["prop_no", "maj_prod_cd", "prdn_dt"]
    sums = (lines.join(taxes, ["rvnu_run_id", "trans_no"], "left")
            .groupBy(*keys).agg(*[F.sum(c).alias(n) for n, c in parts.items()]))
    out = sums.select(*keys, *[_whole(c) for c in ("volume", "gross", "production_tax", "other_tax", "deductions")])
    net = (F.col("gross") - F.col("production_tax") - F.col("other_tax") + F.col("deductions"))
    return out.withColumn("net", net.cast("decimal(26,2)"))


def run_well_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_sales_rollup(table_scan(spark, data_dir, "revenue_line"),
                             table_scan(spark, data_dir, "revenue_tax"))


WELL_SALES_ROLLUP_SQL = """
WITH tx AS (
  SELECT rvnu_run_id, trans_no,
         SUM(CASE WHEN upper(trim(sev_tax_type_cd)) IN ('PR', 'SV') THEN act_ownr_tax_amt END) AS ptax,
         SUM(CASE WHEN upper(trim(sev_tax_type_cd)) IN ('PR', 'SV') THEN NULL ELSE act_ownr_tax_amt END) AS otax
  FROM revenue_tax GROUP BY rvnu_run_id, trans_no
)
SELECT upper(trim(l.prop_no)) AS prop_no, l.maj_prod_cd, l.prdn_dt,
       coalesce(SUM(l.act_ownr_grs_vol), 0) AS volume, coalesce(SUM(l.act_ownr_grs_amt), 0) AS gross,
       coalesce(SUM(tx.ptax), 0) AS production_tax, coalesce(SUM(tx.otax), 0) AS other_tax,
       coalesce(SUM(l.act_ownr_trans_amt), 0) AS deductions,
       coalesce(SUM(l.act_ownr_grs_amt), 0) - coalesce(SUM(tx.ptax), 0) - coalesce(SUM(tx.otax), 0)
         + coalesce(SUM(l.act_ownr_trans_amt), 0) AS net
FROM revenue_line l LEFT JOIN tx ON l.rvnu_run_id = tx.rvnu_run_id AND l.trans_no = tx.trans_no
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- well age

def well_age_profile(revenue_line: DataFrame, property_master: DataFrame) -> DataFrame:
    """Months since first production per property and production month booked.

    -2 flags a production month before first production (unless first production is
    the 1900-01-01 placeholder); NULL when the property or its date is unknown.
    """
    booked = revenue_line.select(norm("prop_no").alias("prop_no"), "prdn_dt").distinct()
    first = (property_master
             .groupBy(norm("prop_no").alias("prop_no"))
             .agg(F.max("first_prod_dt").alias("first_prod_dt")))
    age = month_boundaries("first_prod_dt", "prdn_dt")
    return (booked.join(first, "prop_no", "left")
            .select("prop_no", "prdn_dt",
                    F.when((age < 0) & (F.col("first_prod_dt") != F.lit(UNKNOWN_DATE)), F.lit(-2))
                    .otherwise(age).cast("int").alias("age_months")))


def run_well_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_age_profile(table_scan(spark, data_dir, "revenue_line"),
                            table_scan(spark, data_dir, "property_master"))


WELL_AGE_PROFILE_SQL = """
WITH b AS (SELECT DISTINCT upper(trim(prop_no)) AS prop_no, prdn_dt FROM revenue_line),
     p AS (SELECT upper(trim(prop_no)) AS prop_no, MAX(first_prod_dt) AS f FROM property_master GROUP BY 1)
SELECT b.prop_no, b.prdn_dt,
       CAST(CASE WHEN (year(b.prdn_dt) - year(f)) * 12 + month(b.prdn_dt) - month(f) < 0
                  AND f <> DATE '1900-01-01' THEN -2
            ELSE (year(b.prdn_dt) - year(f)) * 12 + month(b.prdn_dt) - month(f) END AS INTEGER) AS age_months
FROM b LEFT JOIN p ON b.prop_no = p.prop_no
"""
