"""Royalty close for a lessor's oil: price basis, blended rates, the monthly report,
its reconciliation against booked revenue, the cheque and unit-level proration.

A report line groups wells by lease label and unit. Prices come from the lessor's
booked oil value; royalty is value times the summed blend rate of the group's wells.
Everything is a grouped aggregation or a key join; no step gathers a lease or a unit
into one task beyond its own aggregated row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbooks.functions import blank_to_null, instant, norm, shorten_lease_number, zero_if_null
from wellbooks.operators.aggregates import prorate
from wellbooks.operators.history import current_version
from wellbooks.operators.numbering import global_row_number
from wellbooks.plans import defaults
from wellbooks.session import fresh_run_dir
from wellbooks.sources import table_scan
from wellbooks.sources.sinks import overwrite_table, replace_period

MONEY = "decimal(13,2)"


# Interest type of owners who are paid a royalty, as a lessor is.
ROYALTY_INTEREST = "RI"


def main_lessor(revenue_line: DataFrame, month: dt.date) -> str | None:
    """The royalty owner with the most booked oil value in ``month``, ties to the smallest number: whom the
    close is for unless its caller names a lessor."""
    totals = (revenue_line.filter((norm("ownr_int_type_cd") == ROYALTY_INTEREST) & (F.col("maj_prod_cd") == "100") & (F.col("prdn_dt") == F.lit(month)))
              .groupBy("ownr_ba_no").agg(F.sum(zero_if_null("act_ownr_grs_amt")).alias("value")))
    first = totals.agg(F.min_by("ownr_ba_no", F.struct(-F.col("value"), "ownr_ba_no")).alias("owner")).first()
    return first["owner"]


def lessor_oil_lines(revenue_line: DataFrame, month: dt.date, lessor: str | None) -> DataFrame:
    return (revenue_line
            .filter((F.col("ownr_ba_no") == lessor) & (F.col("maj_prod_cd") == "100")
                    & (F.col("prdn_dt") == F.lit(month)))
            .withColumn("prop_no", norm("prop_no")))


def well_prices(revenue_line: DataFrame, month: dt.date, lessor: str | None) -> DataFrame:
    """Lessor's booked oil value over volume per well; NULL when the volume is 0."""
    return (lessor_oil_lines(revenue_line, month, lessor)
            .groupBy("prop_no")
            .agg(F.sum("act_ownr_grs_amt").alias("amt"), F.sum("act_ownr_grs_vol").alias("vol"))
            .withColumn("price", F.when(F.col("vol") != 0, F.col("amt").cast("double") / F.col("vol").cast("double"))))


def tract_rows(tract: DataFrame) -> DataFrame:
    return tract.withColumn("prop_no", norm("prop_no")).withColumn("unit_no", blank_to_null("unit_no"))


def royalty_price_basis(revenue_line: DataFrame, tract: DataFrame, month: dt.date, lessor: str | None) -> DataFrame:
    """WELL rows: price per well. LEASE rows: the top well price per lease and unit,
    over every tract version of those wells (expired ones too)."""
    wells = well_prices(revenue_line, month, lessor)
    links = tract_rows(tract).select("prop_no", "univ_lse_no", "unit_no").distinct()
    leases = (links.join(wells.select("prop_no", "price"), "prop_no", "inner")
              .groupBy("univ_lse_no", "unit_no").agg(F.max("price").alias("price")))
    none = F.lit(None).cast("string")
    return (wells.select(F.lit("WELL").alias("kind"), "prop_no", none.alias("univ_lse_no"),
                         none.alias("unit_no"), "price")
            .unionByName(leases.select(F.lit("LEASE").alias("kind"), none.alias("prop_no"),
                                       "univ_lse_no", "unit_no", "price")))


def run_royalty_price_basis(spark: SparkSession, data_dir: str, month: dt.date = defaults.PRODUCTION_MONTH,
                            lessor: str | None = None) -> DataFrame:
    lines = table_scan(spark, data_dir, "revenue_line")
    return royalty_price_basis(lines, table_scan(spark, data_dir, "tract"), month, lessor or main_lessor(lines, month))


_WELL_PRICE_SQL = f"""SELECT upper(trim(prop_no)) AS prop_no,
       CASE WHEN SUM(act_ownr_grs_vol) <> 0 THEN CAST(SUM(act_ownr_grs_amt) AS DOUBLE) / CAST(SUM(act_ownr_grs_vol) AS DOUBLE) END AS price
FROM revenue_line WHERE maj_prod_cd = '100' AND prdn_dt = DATE '{defaults.PRODUCTION_MONTH}' AND ownr_ba_no = (
  SELECT ownr_ba_no FROM revenue_line WHERE upper(trim(ownr_int_type_cd)) = '{ROYALTY_INTEREST}' AND maj_prod_cd = '100'
    AND prdn_dt = DATE '{defaults.PRODUCTION_MONTH}' GROUP BY 1 ORDER BY sum(coalesce(act_ownr_grs_amt, 0)) DESC, 1 LIMIT 1)
GROUP BY 1"""

ROYALTY_PRICE_BASIS_SQL = f"""
WITH w AS ({_WELL_PRICE_SQL}),
t AS (SELECT DISTINCT upper(trim(prop_no)) AS prop_no, univ_lse_no, nullif(trim(unit_no), '') AS unit_no FROM tract)
SELECT 'WELL' AS kind, prop_no, CAST(NULL AS VARCHAR) AS univ_lse_no, CAST(NULL AS VARCHAR) AS unit_no, price FROM w
UNION ALL
SELECT 'LEASE', NULL, t.univ_lse_no, t.unit_no, MAX(w.price) FROM t JOIN w ON t.prop_no = w.prop_no GROUP BY 3, 4
"""


def royalty_blend_rate(tract: DataFrame) -> DataFrame:
    """Blend = Σ(tract share × royalty rate) per well and unit over distinct open oil
    tracts, labelled with the smallest lease number."""
    rows = current_version(tract).filter(F.col("maj_prod_cd") == "100").distinct()
    return (tract_rows(rows)
            .groupBy("prop_no", "unit_no")
            .agg(F.sum(F.col("tract_dec") * F.col("ryl_dec")).cast("decimal(25,20)").alias("blend"),
                 F.min("univ_lse_no").alias("lease_label"), F.count(F.lit(1)).alias("tracts")))


def run_royalty_blend_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return royalty_blend_rate(table_scan(spark, data_dir, "tract"))


ROYALTY_BLEND_RATE_SQL = """
SELECT upper(trim(prop_no)) AS prop_no, nullif(trim(unit_no), '') AS unit_no,
       CAST(SUM(tract_dec * ryl_dec) AS DECIMAL(25,20)) AS blend, MIN(univ_lse_no) AS lease_label, COUNT(*) AS tracts
FROM (SELECT DISTINCT * FROM tract WHERE eff_dt_to = TIMESTAMP '9999-12-31' AND maj_prod_cd = '100')
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- report

def month_production(oil_production: DataFrame, month: dt.date) -> DataFrame:
    """Distinct production rows of ``month`` with the well number normalised."""
    return (oil_production
            .withColumn("well_no", norm("well_no"))
            .withColumn("month", F.date_trunc("month", F.col("month")).cast("timestamp_ntz"))
            .filter(F.col("month") == instant(dt.datetime(month.year, month.month, 1)))
            .distinct())


def period_label(month: dt.date) -> str:
    """Unpadded month followed by the year, such as 62024."""
    return f"{month.month}{month.year}"


def royalty_report(oil_production: DataFrame, tract: DataFrame, revenue_line: DataFrame,
                   month: dt.date, lessor: str | None) -> DataFrame:
    """The lessor's monthly oil report: PROP, DISP (code 0 sales, code 8 skim), TRACT
    (units only) and PURCH record types in one sparse table, money in cents.

    Lines group wells by lease label (the smallest lessor lease of the well and unit)
    and unit; each carries that lease and, as ``lease_no``, the lease number as the
    lessor's form writes it (see :func:`shorten_lease_number`). Value is volume times the top price of the lease and unit; royalty is
    value times the summed blend, divided by the distinct wells (PROP, skim) or by the
    joined rows (sales), as the lessor's form prescribes.
    """
    prod = month_production(oil_production, month)
    blend = royalty_blend_rate(tract)
    basis = royalty_price_basis(revenue_line, tract, month, lessor).filter(F.col("kind") == "LEASE")
    j = prod.join(blend, prod["well_no"] == blend["prop_no"], "inner")
    prices = basis.select(F.col("univ_lse_no").alias("b_lease"), F.col("unit_no").alias("b_unit"), "price")
    # A line of a unit takes the unit's price; a line without one takes the lease's best.
    lease = prices.groupBy("b_lease").agg(F.max("price").alias("_best"))
    j = (j.join(prices, (j["lease_label"] == prices["b_lease"]) & (j["unit_no"] == prices["b_unit"]), "left").drop("b_lease", "b_unit")
         .join(lease, F.col("lease_label") == lease["b_lease"], "left").drop("b_lease")
         .withColumn("price", F.when(F.col("unit_no").isNull(), F.col("_best")).otherwise(F.col("price"))).drop("_best"))
    keys = ["lease_label", "unit_no"]
    groups = (j.groupBy(*keys)
              .agg(F.sum("beg_inv").alias("beg_inv"), F.sum("prod").alias("production"),
                   F.sum(zero_if_null("sales") + zero_if_null("skim")).alias("disposition"),
                   F.sum("end_inv").alias("end_inv"), F.min("grav").alias("api_gravity"),
                   F.sum(zero_if_null("sales")).alias("sales_vol"), F.sum(zero_if_null("skim")).alias("skim_vol"),
                   F.sum("blend").alias("blend_sum"), F.count_distinct("well_no").alias("wells"),
                   F.count(F.lit(1)).alias("rows"), F.max("price").alias("price")))
    price = F.col("price")
    label = F.lit(period_label(month))
    common = [F.lit("OIL").alias("report_type"), F.lit("100").alias("product"), label.alias("prod_date"),
              F.col("unit_no"), F.col("lease_label").alias("univ_lse_no"),
              shorten_lease_number("lease_label").alias("lease_no")]

    def money(c: Column) -> Column:
        return F.coalesce(c.cast("double"), F.lit(0.0)).cast(MONEY)

    prop = groups.select(F.lit("PROP").alias("line_type"), *common, "beg_inv", "production", "disposition",
                         "end_inv", "api_gravity",
                         money(F.col("disposition") * price).alias("mkt_val"),
                         money(F.col("disposition") * price * F.col("blend_sum") / F.col("wells")).alias("roy_due"))
    sales = groups.select(F.lit("DISP").alias("line_type"), *common, F.lit("0").alias("disp_code"),
                          F.col("sales_vol").alias("volume"),
                          money(F.col("sales_vol") * price).alias("mkt_val"),
                          money(F.col("sales_vol") * price * F.col("blend_sum") / F.col("rows")).alias("roy_due"))
    skim = groups.select(F.lit("DISP").alias("line_type"), *common, F.lit("8").alias("disp_code"),
                         F.col("skim_vol").alias("volume"),
                         money(F.col("skim_vol") * price).alias("mkt_val"),
                         money(F.col("skim_vol") * price * F.col("blend_sum") / F.col("wells")).alias("roy_due"))
    unit_tracts = (tract_rows(current_version(tract)).filter(F.col("unit_no").isNotNull())
                   .select("prop_no", "unit_no", F.col("univ_lse_no").alias("tract_lse"), "tract_dec", "ryl_dec")
                   .distinct())
    tracts = (j.select("well_no", "lease_label", "unit_no").distinct()
              .join(unit_tracts, (F.col("well_no") == unit_tracts["prop_no"]), "inner")
              .drop(unit_tracts["unit_no"])
              .join(groups.select(*keys, "sales_vol", "price"), keys, "inner")
              .select(F.lit("TRACT").alias("line_type"), *common, "tract_lse",
                      money(F.col("sales_vol") * F.col("price") * F.col("tract_dec")).alias("mkt_val"),
                      money(F.col("sales_vol") * F.col("price") * F.col("tract_dec") * F.col("ryl_dec")).alias("roy_due")))
    purch = (j.filter(F.col("purch").isNotNull()).select(*keys, F.trim("purch").alias("purchaser")).distinct()
             .select(F.lit("PURCH").alias("line_type"), *common, "purchaser"))
    return (prop.unionByName(sales, allowMissingColumns=True).unionByName(skim, allowMissingColumns=True)
            .unionByName(tracts, allowMissingColumns=True).unionByName(purch, allowMissingColumns=True)
            .distinct())


def run_royalty_report(spark: SparkSession, data_dir: str, month: dt.date = defaults.PRODUCTION_MONTH,
                       lessor: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Build the report and store it as the period's partition of the report table."""
    out = out_dir or fresh_run_dir(spark, "royalty_report")
    lines = table_scan(spark, data_dir, "revenue_line")
    report = royalty_report(table_scan(spark, data_dir, "oil_production"), table_scan(spark, data_dir, "tract"),
                            lines, month, lessor or main_lessor(lines, month))
    return replace_period(report, f"{out}/royalty_report", "prod_date", period_label(month), schema=report.schema)


# ---------------------------------------------------------------- reconciliation

def royalty_reconciliation(report: DataFrame, oil_production: DataFrame, tract: DataFrame,
                           revenue_line: DataFrame, month: dt.date, lessor: str | None) -> DataFrame:
    """Reported against booked royalty per well and unit.

    The disposition lines are read back as stored (rounded to cents) and spread over the
    group's wells by sales plus skim. Booked value, volume and royalty come from the lessor's
    revenue lines of the month; wells with bookings but no production have a row as well.
    ``difference`` is reported minus booked royalty.
    """
    disp = (report.filter(F.col("line_type") == "DISP")
            .groupBy(F.col("univ_lse_no").alias("lease_label"), "unit_no")
            .agg(F.sum("mkt_val").alias("reported_value"), F.sum("roy_due").alias("reported_royalty"),
                 F.sum("volume").alias("reported_volume")))
    prod = (month_production(oil_production, month)
            .groupBy("well_no").agg(F.sum(zero_if_null("sales") + zero_if_null("skim")).alias("weight")))
    blend = royalty_blend_rate(tract)
    members = (prod.join(blend, prod["well_no"] == blend["prop_no"], "inner")
               .select("prop_no", "lease_label", "unit_no", "weight"))
    measures = ("value", "royalty", "volume")
    spread = prorate(disp, members, ["lease_label", "unit_no"], "weight", [f"reported_{m}" for m in measures]).drop("weight")
    booked = (lessor_oil_lines(revenue_line, month, lessor)
              .groupBy("prop_no")
              .agg(F.sum("act_ownr_grs_amt").alias("booked_value"), F.sum("act_ownr_grs_vol").alias("booked_volume"))
              .join(blend.select("prop_no", "lease_label", "unit_no", "blend"), "prop_no", "left")
              .withColumn("booked_royalty", F.col("booked_value") * F.col("blend")).drop("blend"))
    # Both sides hold one row per well and unit at most, so stacking and summing them is a full join on NULL-safe keys.
    sides = [f"{side}_{m}" for side in ("booked", "reported") for m in measures]
    both = (spread.unionByName(booked, allowMissingColumns=True).groupBy("prop_no", "lease_label", "unit_no")
            .agg(*[F.sum(c).cast(MONEY).alias(c) for c in sides]))

    def price(side: str) -> Column:
        return F.when(F.col(f"{side}_volume") != 0, F.col(f"{side}_value") / F.col(f"{side}_volume")).cast(MONEY)

    return both.withColumns({
        "booked_price": price("booked"), "reported_price": price("reported"),
        "difference": (zero_if_null("reported_royalty") - zero_if_null("booked_royalty")).cast(MONEY)})


def run_royalty_reconciliation(spark: SparkSession, data_dir: str, month: dt.date = defaults.PRODUCTION_MONTH,
                               lessor: str | None = None, out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_run_dir(spark, "royalty_reconciliation")
    lines = table_scan(spark, data_dir, "revenue_line")
    lessor = lessor or main_lessor(lines, month)
    report = run_royalty_report(spark, data_dir, month, lessor, out_dir=out)
    recon = royalty_reconciliation(report, table_scan(spark, data_dir, "oil_production"), table_scan(spark, data_dir, "tract"),
                                   lines, month, lessor)
    return overwrite_table(recon, f"{out}/royalty_reconciliation")


# ---------------------------------------------------------------- cheque

def cheque_number(month: dt.date) -> str:
    return f"ROYALTY-{period_label(month)}-OIL"


HEADER_SCHEMA = "cheque_no string, period string, seq_no long, total decimal(23,2), status string, created_at timestamp_ntz"
DETAIL_SCHEMA = "cheque_no string, line_no long, prop_no string, unit_no string, amount decimal(13,2)"


def royalty_payment(recon: DataFrame, headers: DataFrame, details: DataFrame, next_seq: int,
                    month: dt.date, as_of: dt.datetime) -> tuple[DataFrame, DataFrame, int, bool]:
    """Replace the period's cheque: header with the total, one numbered line per well
    and unit with non-zero royalty. Returns (headers, details, next sequence, refused).

    A period whose cheque is already processed (status PRO) is refused and the tables
    come back unchanged.
    """
    cheque = cheque_number(month)
    finalized = headers.filter((F.col("cheque_no") == cheque) & (norm("status") == "PRO"))
    if not finalized.isEmpty():
        return headers, details, next_seq, True
    lines = (recon.filter(F.coalesce(F.col("reported_royalty") != 0, F.lit(False)))
             .groupBy("prop_no", "unit_no").agg(F.sum("reported_royalty").cast("decimal(13,2)").alias("amount")))
    numbered = global_row_number(lines, [F.col("prop_no").asc_nulls_first(), F.col("unit_no").asc_nulls_first()],
                                 "line_no")
    new_detail = numbered.select(F.lit(cheque).alias("cheque_no"), "line_no", "prop_no", "unit_no", "amount")
    new_header = (new_detail.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(23,2)").alias("total"))
                  .select(F.lit(cheque).alias("cheque_no"), F.lit(period_label(month)).alias("period"),
                          F.lit(next_seq).cast("long").alias("seq_no"), "total", F.lit("OPN").alias("status"),
                          instant(as_of).alias("created_at")))
    kept_h = headers.filter(F.col("cheque_no") != cheque)
    kept_d = details.filter(F.col("cheque_no") != cheque)
    return kept_h.unionByName(new_header), kept_d.unionByName(new_detail), next_seq + 1, False


def run_royalty_payment(spark: SparkSession, data_dir: str, month: dt.date = defaults.PRODUCTION_MONTH,
                        lessor: str | None = None, as_of: dt.datetime = defaults.RUN_CLOCK,
                        cheque_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Close the period: reconcile, then write the cheque tables and the advanced
    counter to a fresh folder. Returns the cheque's numbered lines with header fields."""
    out = out_dir or fresh_run_dir(spark, "royalty_payment")
    recon = run_royalty_reconciliation(spark, data_dir, month, lessor, out_dir=out)
    if cheque_dir:
        headers = spark.read.parquet(f"{cheque_dir}/cheque_header")
        details = spark.read.parquet(f"{cheque_dir}/cheque_detail")
        next_seq = spark.read.parquet(f"{cheque_dir}/cheque_counter").first()["next_seq"]
    else:
        headers = spark.createDataFrame([], HEADER_SCHEMA)
        details = spark.createDataFrame([], DETAIL_SCHEMA)
        next_seq = 1
    hdr, dtl, seq, _ = royalty_payment(recon, headers, details, next_seq, month, as_of)
    hdr = overwrite_table(hdr, f"{out}/cheque_header")
    dtl = overwrite_table(dtl, f"{out}/cheque_detail")
    overwrite_table(spark.createDataFrame([(seq,)], "next_seq long"), f"{out}/cheque_counter")
    cheque = cheque_number(month)
    return (dtl.filter(F.col("cheque_no") == cheque)
            .join(hdr.select("cheque_no", "period", "seq_no", "status"), "cheque_no", "inner"))


# ---------------------------------------------------------------- unit proration

def unit_sales_proration(revenue_line: DataFrame, tract: DataFrame, oil_production: DataFrame,
                         month: dt.date) -> DataFrame:
    """Spread each unit's booked oil value of ``month`` over its wells by sold volume."""
    members = (tract_rows(current_version(tract).distinct()).filter(F.col("unit_no").isNotNull())
               .select("unit_no", "prop_no").distinct())
    lines = (revenue_line.filter((F.col("maj_prod_cd") == "100") & (F.col("prdn_dt") == F.lit(month)))
             .groupBy(norm("prop_no").alias("prop_no")).agg(F.sum("act_ownr_grs_amt").alias("well_value")))
    unit_value = (members.join(lines, "prop_no", "inner")
                  .groupBy("unit_no").agg(F.sum("well_value").alias("unit_value")))
    weights = (month_production(oil_production, month)
               .groupBy(F.col("well_no").alias("prop_no"))
               .agg(F.sum(zero_if_null("sales") + zero_if_null("skim")).cast("decimal(24,2)").alias("weight")))
    weighted = members.join(weights, "prop_no", "inner")
    all_units = members.select("unit_no").distinct().join(unit_value, "unit_no", "left")
    spread = prorate(all_units, weighted, ["unit_no"], "weight", ["unit_value"])
    return spread.select("unit_no", "prop_no", "weight", F.col("unit_value").alias("share"))


def run_unit_sales_proration(spark: SparkSession, data_dir: str,
                             month: dt.date = defaults.PRODUCTION_MONTH) -> DataFrame:
    return unit_sales_proration(table_scan(spark, data_dir, "revenue_line"), table_scan(spark, data_dir, "tract"),
                                table_scan(spark, data_dir, "oil_production"), month)


UNIT_SALES_PRORATION_SQL = f"""
WITH m AS (SELECT DISTINCT nullif(trim(unit_no), '') AS unit_no, upper(trim(prop_no)) AS prop_no
           FROM (SELECT DISTINCT * FROM tract WHERE eff_dt_to = TIMESTAMP '9999-12-31')
           WHERE nullif(trim(unit_no), '') IS NOT NULL),
v AS (SELECT m.unit_no, SUM(l.act_ownr_grs_amt) AS val FROM m JOIN revenue_line l
        ON upper(trim(l.prop_no)) = m.prop_no AND l.maj_prod_cd = '100' AND l.prdn_dt = DATE '{defaults.PRODUCTION_MONTH}'
      GROUP BY 1),
p AS (SELECT upper(trim(well_no)) AS prop_no, CAST(SUM(coalesce(sales, 0) + coalesce(skim, 0)) AS DECIMAL(24,2)) AS weight
      FROM (SELECT DISTINCT upper(trim(well_no)) AS well_no, well_name, date_trunc('month', month) AS month, status,
                   beg_inv, prod, sales, skim, end_inv, grav, purch FROM oil_production)
      WHERE month = TIMESTAMP '{defaults.PRODUCTION_MONTH}' GROUP BY 1),
w AS (SELECT m.unit_no, m.prop_no, p.weight, SUM(p.weight) OVER (PARTITION BY m.unit_no) AS tw
      FROM m JOIN p ON p.prop_no = m.prop_no)
SELECT w.unit_no, w.prop_no, w.weight, CAST(v.val AS DOUBLE) * CAST(w.weight AS DOUBLE) / CAST(w.tw AS DOUBLE) AS share
FROM w LEFT JOIN v ON v.unit_no = w.unit_no WHERE w.tw <> 0
"""
