"""Payout: recovery of a well's costs from its net revenue.

The running balance is computed on daily totals: ledger rows are first summed per
payout key and production date (map-side combined), and the cumulative window then
runs over one row per date of a payout key instead of every ledger row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellbooks.functions import norm, zero_if_null
from wellbooks.plans.ownership import ownership_rates
from wellbooks.session import fresh_run_dir
from wellbooks.sources import table_scan
from wellbooks.sources.sinks import overwrite_table

PAYOUT_KEY = ["payout_id", "oper_bus_seg_cd", "payout_type_cd", "bus_unit_cd", "prop_no"]


def cash_flow() -> Column:
    """-(opening balance - net revenue + expense); NULL when any term is NULL."""
    net_revenue = F.col("calc_sales_val") - F.col("calc_tax_val") - F.col("calc_rylty_val")
    expense = (F.col("calc_idc_pnlty_val") + F.col("calc_dwe_pnlty_val")
               + F.col("calc_sur_pnlty_val") + F.col("calc_loe_pnlty_val"))
    return -(F.col("prop_beg_bal_val") - net_revenue + expense)


def payout_report(payout_ledger: DataFrame) -> DataFrame:
    """Monthly cash flow per payout and property and the running balance to recover.

    The running total accumulates a payout key's cash flow up to and including each
    production date; keys with a NULL part get no running total.
    """
    daily = (payout_ledger.withColumn("cash_flow", cash_flow())
             .groupBy(*PAYOUT_KEY, "prdn_dt")
             .agg(F.sum("cash_flow").alias("cash_flow")))
    w = Window.partitionBy(*PAYOUT_KEY).orderBy("prdn_dt").rowsBetween(Window.unboundedPreceding, 0)
    keys_present = F.lit(True)
    for k in PAYOUT_KEY:
        keys_present = keys_present & F.col(k).isNotNull()
    running = daily.withColumn("running", F.when(keys_present, F.sum("cash_flow").over(w)))
    return (running.groupBy("payout_id", "prop_no", "prdn_dt")
            .agg(F.sum("cash_flow").cast("decimal(28,2)").alias("cash_flow"),
                 F.max("running").cast("decimal(38,2)").alias("running_total")))


def run_payout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return payout_report(table_scan(spark, data_dir, "payout_ledger"))


_CASH_FLOW_SQL = """-(prop_beg_bal_val - (calc_sales_val - calc_tax_val - calc_rylty_val)
       + (calc_idc_pnlty_val + calc_dwe_pnlty_val + calc_sur_pnlty_val + calc_loe_pnlty_val))"""

PAYOUT_REPORT_SQL = f"""
WITH r AS (SELECT *, {_CASH_FLOW_SQL} AS cf FROM payout_ledger),
w AS (SELECT *, CASE WHEN payout_id IS NOT NULL AND oper_bus_seg_cd IS NOT NULL AND payout_type_cd IS NOT NULL
                      AND bus_unit_cd IS NOT NULL AND prop_no IS NOT NULL
                THEN SUM(cf) OVER (PARTITION BY payout_id, oper_bus_seg_cd, payout_type_cd, bus_unit_cd, prop_no
                                   ORDER BY prdn_dt RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS running
      FROM r)
SELECT payout_id, prop_no, prdn_dt, CAST(SUM(cf) AS DECIMAL(28,2)) AS cash_flow,
       CAST(MAX(running) AS DECIMAL(38,2)) AS running_total
FROM w GROUP BY payout_id, prop_no, prdn_dt
"""


def payout_status_summary(payout_ledger: DataFrame) -> DataFrame:
    """Per payout: balance to date, last production date, whether it has paid out and
    the first production date at which the cumulative cash flow reached zero. Dates before
    the first known cash flow have no cumulative value."""
    daily = (payout_ledger.withColumn("cash_flow", cash_flow())
             .groupBy("payout_id", "prdn_dt")
             .agg(F.sum("cash_flow").alias("cash_flow")))
    w = Window.partitionBy("payout_id").orderBy("prdn_dt").rowsBetween(Window.unboundedPreceding, 0)
    cum = daily.withColumn("cum", F.sum("cash_flow").over(w))
    return (cum.groupBy("payout_id")
            .agg(F.sum("cash_flow").cast("decimal(38,2)").alias("balance"),
                 F.max("prdn_dt").alias("last_prdn_dt"),
                 F.min(F.when(F.col("cum") >= 0, F.col("prdn_dt"))).alias("payout_month"))
            .withColumn("paid_out", F.col("balance") >= 0)
            .select("payout_id", "balance", "last_prdn_dt", "paid_out", "payout_month"))


def run_payout_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return payout_status_summary(table_scan(spark, data_dir, "payout_ledger"))


PAYOUT_STATUS_SUMMARY_SQL = f"""
WITH d AS (SELECT payout_id, prdn_dt, SUM({_CASH_FLOW_SQL}) AS cf FROM payout_ledger GROUP BY payout_id, prdn_dt),
c AS (SELECT *, SUM(cf) OVER (PARTITION BY payout_id ORDER BY prdn_dt) AS cum FROM d)
SELECT payout_id, CAST(SUM(cf) AS DECIMAL(38,2)) AS balance, MAX(prdn_dt) AS last_prdn_dt,
       SUM(cf) >= 0 AS paid_out, MIN(CASE WHEN cum >= 0 THEN prdn_dt END) AS payout_month
FROM c GROUP BY payout_id
"""


# ---------------------------------------------------------------- revenue refresh

REFRESH_KEY = ["prop_no", "prdn_dt", "maj_prod_cd", "oper_bus_seg_cd"]
REFRESH_COLUMNS = [*REFRESH_KEY, "acctg_mth", "sales_vol", "sales_prc", "tax_val", "rylty_rate", "tax_free_rate"]


def payout_revenue(payout_ledger: DataFrame, revenue_line: DataFrame, revenue_tax: DataFrame,
                   ownership: DataFrame) -> DataFrame:
    """Monthly payout revenue per property, production month, product and segment.

    Tax rows are summed per line before the join so a line with several tax rows is
    counted once. Months without tax are dropped. Rates come from the property's open
    ``REV``/``ALL`` tier-1 deck.
    """
    payout_props = payout_ledger.select(norm("prop_no").alias("prop_no")).distinct()
    taxes = (revenue_tax.groupBy("rvnu_run_id", "trans_no")
             .agg(F.sum("act_ownr_tax_amt").alias("line_tax")))
    lines = (revenue_line.withColumn("prop_no", norm("prop_no"))
             .join(payout_props, "prop_no", "left_semi")
             .join(taxes, ["rvnu_run_id", "trans_no"], "left"))
    grouped = (lines.groupBy(*REFRESH_KEY)
               .agg(F.sum("act_ownr_grs_vol").alias("sales_vol"),
                    F.sum("act_ownr_grs_amt").alias("gross"),
                    F.sum("act_ownr_adj_amt").alias("adj"),
                    F.sum("line_tax").cast("decimal(23,2)").alias("tax_val"),
                    F.max("acctg_mth").alias("acctg_mth"))
               .filter(F.coalesce(F.col("tax_val") != 0, F.lit(False))))
    price = F.when(F.col("sales_vol") == 0, F.lit(0)).otherwise(
        (zero_if_null("gross") - zero_if_null("adj")) / F.col("sales_vol"))
    rates = (ownership_rates(ownership)
             .filter((norm("do_maj_prod_cd") == "ALL") & (F.col("tier") == 1))
             .groupBy(norm("prop_no").alias("prop_no"))
             .agg(F.sum("rylty_rate").cast("decimal(22,10)").alias("rylty_rate"),
                  F.sum("tax_free_rate").cast("decimal(22,10)").alias("tax_free_rate")))
    return (grouped.withColumn("sales_prc", price.cast("decimal(18,6)"))
            .join(rates, "prop_no", "left")
            .select(*REFRESH_COLUMNS))


def refresh_payout_revenue(rebuilt: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Keep stored rows marked as retained manual overrides; replace all others.

    ``stored`` carries ``retain_sales_ovrd_fl``; rebuilt rows whose key is retained
    are skipped so an override is never duplicated or overwritten.
    """
    fresh = rebuilt.withColumn("retain_sales_ovrd_fl", F.lit("N"))
    if stored is None:
        return fresh
    retained = stored.filter(F.coalesce(norm("retain_sales_ovrd_fl") == "Y", F.lit(False)))
    return (retained.select(*REFRESH_COLUMNS, "retain_sales_ovrd_fl")
            .unionByName(fresh.join(retained.select(*REFRESH_KEY), REFRESH_KEY, "left_anti")))


def run_payout_revenue_refresh(spark: SparkSession, data_dir: str, stored_path: str | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Rebuild payout revenue, keep retained overrides of ``stored_path``, write it anew."""
    out = out_dir or fresh_run_dir(spark, "payout_revenue_refresh")
    rebuilt = payout_revenue(table_scan(spark, data_dir, "payout_ledger"),
                             table_scan(spark, data_dir, "revenue_line"),
                             table_scan(spark, data_dir, "revenue_tax"),
                             table_scan(spark, data_dir, "ownership"))
    stored = spark.read.parquet(stored_path) if stored_path else None
    written = overwrite_table(refresh_payout_revenue(rebuilt, stored), f"{out}/payout_revenue")
    return written.select(*REFRESH_COLUMNS)


PAYOUT_REVENUE_REFRESH_SQL = """
WITH props AS (SELECT DISTINCT upper(trim(prop_no)) AS prop_no FROM payout_ledger),
tx AS (SELECT rvnu_run_id, trans_no, SUM(act_ownr_tax_amt) AS t FROM revenue_tax GROUP BY 1, 2),
l AS (SELECT upper(trim(l.prop_no)) AS prop_no, l.prdn_dt, l.maj_prod_cd, l.oper_bus_seg_cd, l.acctg_mth,
             l.act_ownr_grs_vol, l.act_ownr_grs_amt, l.act_ownr_adj_amt, tx.t
      FROM revenue_line l LEFT JOIN tx ON l.rvnu_run_id = tx.rvnu_run_id AND l.trans_no = tx.trans_no
      WHERE upper(trim(l.prop_no)) IN (SELECT prop_no FROM props)),
g AS (SELECT prop_no, prdn_dt, maj_prod_cd, oper_bus_seg_cd, MAX(acctg_mth) AS acctg_mth,
             SUM(act_ownr_grs_vol) AS sales_vol,
             CAST(CASE WHEN SUM(act_ownr_grs_vol) = 0 THEN 0
                  ELSE (coalesce(SUM(act_ownr_grs_amt), 0) - coalesce(SUM(act_ownr_adj_amt), 0)) / SUM(act_ownr_grs_vol)
                  END AS DECIMAL(18,6)) AS sales_prc,
             SUM(t) AS tax_val
      FROM l GROUP BY 1, 2, 3, 4),
r AS (SELECT upper(trim(prop_no)) AS prop_no,
             SUM(CASE WHEN upper(trim(int_ctgy)) = 'NW' THEN coalesce(nri_dec, 0) ELSE 0 END) AS rylty_rate,
             SUM(CASE WHEN upper(trim(enty_type_cd)) IN ('02', '04', '08') THEN coalesce(nri_dec, 0) ELSE 0 END) AS tax_free_rate
      FROM ownership WHERE eff_dt_to = TIMESTAMP '9999-12-31' AND upper(trim(do_type_cd)) = 'REV'
        AND upper(trim(do_maj_prod_cd)) = 'ALL' AND tier = 1
      GROUP BY 1)
SELECT g.prop_no, g.prdn_dt, g.maj_prod_cd, g.oper_bus_seg_cd, g.acctg_mth, g.sales_vol, g.sales_prc, g.tax_val,
       r.rylty_rate, r.tax_free_rate
FROM g LEFT JOIN r ON g.prop_no = r.prop_no
WHERE g.tax_val <> 0
"""

