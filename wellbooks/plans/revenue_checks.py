"""Validation and quarantine of incoming revenue data.

Checks are anti joins and grouped counts. Key lookups against the property master and
the run table normalise codes on both sides; those tables are small dimensions, and
Spark broadcasts them only when its size estimate is under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbooks.functions import instant, norm, row_digest
from wellbooks.operators.joins import not_in_anti_join
from wellbooks.plans import defaults
from wellbooks.session import fresh_run_dir
from wellbooks.sources import table_scan
from wellbooks.sources.sinks import append_rows, overwrite_table


# ---------------------------------------------------------------- duplicates

def duplicate_revenue_lines(revenue_line: DataFrame) -> DataFrame:
    """Transaction numbers delivered more than once, as exact repeats or conflicts.

    Rows are first counted per transaction and digest of the whole row, so that only those
    two are shuffled: copies is the number of rows and variants the number of distinct rows.
    """
    per_row = revenue_line.groupBy("trans_no", row_digest(revenue_line).alias("_digest")).agg(F.count(F.lit(1)).alias("n"))
    return (per_row
            .groupBy("trans_no")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
            .filter(F.col("copies") > 1)
            .withColumn("kind", F.when(F.col("variants") == 1, "EXACT").otherwise("CONFLICT")))


def run_duplicate_revenue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_revenue_lines(table_scan(spark, data_dir, "revenue_line"))


DUPLICATE_REVENUE_LINES_SQL = """
WITH distinct_rows AS (SELECT DISTINCT * FROM revenue_line)
SELECT d.trans_no, c.copies, COUNT(*) AS variants,
       CASE WHEN COUNT(*) = 1 THEN 'EXACT' ELSE 'CONFLICT' END AS kind
FROM distinct_rows d
JOIN (SELECT trans_no, COUNT(*) AS copies FROM revenue_line GROUP BY trans_no HAVING COUNT(*) > 1) c
  ON d.trans_no = c.trans_no
GROUP BY d.trans_no, c.copies
"""


# ---------------------------------------------------------------- orphans

def orphan_revenue_lines(revenue_line: DataFrame, property_master: DataFrame,
                         revenue_run: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split revenue lines into quarantined rows (with a reason) and clean lines.

    A line fails when its normalised property number is unknown to the master or its
    run is unknown; a line failing both checks is quarantined under both reasons. Both
    faults are marked in one pass over the lines.
    """
    props = property_master.select(norm("prop_no").alias("_prop_key")).distinct()
    runs = revenue_run.select(F.col("rvnu_run_id").alias("_run_key")).distinct()
    reasons = F.array_compact(F.array(F.when(F.col("_prop_key").isNull(), F.lit("UNKNOWN PROPERTY")),
                                      F.when(F.col("_run_key").isNull(), F.lit("UNKNOWN RUN"))))
    marked = (revenue_line.join(props, norm(revenue_line["prop_no"]) == F.col("_prop_key"), "left")
              .join(runs, revenue_line["rvnu_run_id"] == F.col("_run_key"), "left")
              .select(*[revenue_line[c] for c in revenue_line.columns], reasons.alias("_reasons")))
    quarantine = marked.withColumn("reason", F.explode("_reasons")).drop("_reasons")
    return quarantine, marked.filter(F.size("_reasons") == 0).drop("_reasons")


def run_orphan_revenue_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write quarantined and clean lines apart; return the quarantined rows."""
    out = out_dir or fresh_run_dir(spark, "orphan_revenue_lines")
    quarantine, clean = orphan_revenue_lines(table_scan(spark, data_dir, "revenue_line"),
                                             table_scan(spark, data_dir, "property_master"),
                                             table_scan(spark, data_dir, "revenue_run"))
    stored = overwrite_table(quarantine, f"{out}/revenue_line_quarantine")
    overwrite_table(clean, f"{out}/revenue_line_clean", partition_by=["acctg_mth"])
    return stored.select("trans_no", "rvnu_run_id", "prop_no", "reason")


ORPHAN_REVENUE_LINES_SQL = """
SELECT trans_no, rvnu_run_id, prop_no, 'UNKNOWN PROPERTY' AS reason FROM revenue_line
WHERE upper(trim(prop_no)) NOT IN (SELECT upper(trim(prop_no)) FROM property_master WHERE prop_no IS NOT NULL)
   OR prop_no IS NULL
UNION ALL
SELECT trans_no, rvnu_run_id, prop_no, 'UNKNOWN RUN' FROM revenue_line
WHERE rvnu_run_id NOT IN (SELECT rvnu_run_id FROM revenue_run) OR rvnu_run_id IS NULL
"""


def orphan_tax_rows(revenue_tax: DataFrame, revenue_line: DataFrame) -> DataFrame:
    """Tax child rows whose (run, transaction) matches no revenue line."""
    keys = revenue_line.select("rvnu_run_id", "trans_no").distinct()
    return (revenue_tax.join(keys, ["rvnu_run_id", "trans_no"], "left_anti")
            .select("trans_no", "rvnu_run_id", "sev_tax_type_cd", "act_ownr_tax_amt"))


def run_orphan_tax_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_tax_rows(table_scan(spark, data_dir, "revenue_tax"),
                           table_scan(spark, data_dir, "revenue_line"))


ORPHAN_TAX_ROWS_SQL = """
SELECT t.trans_no, t.rvnu_run_id, t.sev_tax_type_cd, t.act_ownr_tax_amt FROM revenue_tax t
WHERE NOT EXISTS (SELECT 1 FROM revenue_line l WHERE l.rvnu_run_id = t.rvnu_run_id AND l.trans_no = t.trans_no)
"""


def properties_without_revenue(property_master: DataFrame, revenue_line: DataFrame) -> DataFrame:
    """Master properties never booked, with strict ``NOT IN`` semantics.

    Numbers compare as stored. A single NULL property number among the revenue lines
    makes every ``NOT IN`` test unknown, so the result is then empty; this is an
    uncorrelated EXISTS subquery evaluated once, followed by an ordinary anti join.
    """
    return not_in_anti_join(property_master, revenue_line, "prop_no", "prop_no").select("prop_no", "prop_nm", "prop_type_cd")


def run_properties_without_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return properties_without_revenue(table_scan(spark, data_dir, "property_master"),
                                      table_scan(spark, data_dir, "revenue_line"))


PROPERTIES_WITHOUT_REVENUE_SQL = """
SELECT prop_no, prop_nm, prop_type_cd FROM property_master
WHERE prop_no NOT IN (SELECT prop_no FROM revenue_line)
"""


def duplicate_property_names(property_master: DataFrame) -> DataFrame:
    """Normalised property names held by two or more distinct property numbers."""
    return (property_master
            .filter(F.col("prop_nm").isNotNull())
            .groupBy(norm("prop_nm").alias("name"))
            .agg(F.count_distinct("prop_no").alias("props"), F.min("prop_no").alias("first_prop"))
            .filter(F.col("props") >= 2))


def run_duplicate_property_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_property_names(table_scan(spark, data_dir, "property_master"))


DUPLICATE_PROPERTY_NAMES_SQL = """
SELECT upper(trim(prop_nm)) AS name, COUNT(DISTINCT prop_no) AS props, MIN(prop_no) AS first_prop
FROM property_master WHERE prop_nm IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT prop_no) >= 2
"""


# ---------------------------------------------------------------- finalized months

def exclude_finalized_months(revenue_line: DataFrame, revenue_run: DataFrame) -> DataFrame:
    """Per accounting month booked: line count and REFUSED when a run of that month is posted."""
    finalized = (revenue_run.filter(norm("rvnu_stat_cd") == "PST")
                 .select(F.col("acctg_mth").alias("final_mth")).distinct())
    months = revenue_line.groupBy("acctg_mth").agg(F.count(F.lit(1)).alias("lines"))
    return (months.join(finalized, months["acctg_mth"] == finalized["final_mth"], "left")
            .select("acctg_mth", "lines",
                    F.when(F.col("final_mth").isNotNull(), "REFUSED").otherwise("OPEN").alias("status")))


def run_exclude_finalized_months(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 clock: dt.datetime = defaults.RUN_CLOCK) -> DataFrame:
    """Classify the months and append the refused ones to a refusal log."""
    out = out_dir or fresh_run_dir(spark, "exclude_finalized_months")
    result = overwrite_table(exclude_finalized_months(table_scan(spark, data_dir, "revenue_line"),
                                                      table_scan(spark, data_dir, "revenue_run")),
                             f"{out}/month_status")
    append_rows(result.filter(F.col("status") == "REFUSED")
                .select("acctg_mth", "lines", F.lit("RUN ALREADY POSTED").alias("reason"),
                        instant(clock).alias("logged_at")),
                f"{out}/refusal_log")
    return result


EXCLUDE_FINALIZED_MONTHS_SQL = """
SELECT acctg_mth, COUNT(*) AS lines,
       CASE WHEN acctg_mth IN (SELECT acctg_mth FROM revenue_run WHERE upper(trim(rvnu_stat_cd)) = 'PST')
            THEN 'REFUSED' ELSE 'OPEN' END AS status
FROM revenue_line GROUP BY acctg_mth
"""


# ---------------------------------------------------------------- tax rollover scope

def tax_rollover_scope(revenue_line: DataFrame, purchasers: Sequence[str], month: dt.date) -> DataFrame:
    """Properties and products sold as gas or NGL to the listed purchasers in ``month``."""
    return (revenue_line
            .filter(F.col("maj_prod_cd").isin("200", "400")
                    & F.col("rmitr_no").isin(list(purchasers))
                    & (F.col("prdn_dt") == F.lit(month)))
            .groupBy(norm("prop_no").alias("prop_no"), "maj_prod_cd")
            .agg(F.count(F.lit(1)).alias("lines")))


def run_tax_rollover_scope(spark: SparkSession, data_dir: str,
                           purchasers: Sequence[str] = defaults.ROLLOVER_PURCHASERS,
                           month: dt.date = defaults.PRODUCTION_MONTH) -> DataFrame:
    return tax_rollover_scope(table_scan(spark, data_dir, "revenue_line"), purchasers, month)


TAX_ROLLOVER_SCOPE_SQL = f"""
SELECT upper(trim(prop_no)) AS prop_no, maj_prod_cd, COUNT(*) AS lines FROM revenue_line
WHERE maj_prod_cd IN ('200', '400')
  AND rmitr_no IN ({", ".join(repr(p) for p in defaults.ROLLOVER_PURCHASERS)})
  AND prdn_dt = DATE '{defaults.PRODUCTION_MONTH}'
GROUP BY 1, 2
"""
