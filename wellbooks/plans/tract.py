"""Tract share master: cleaning and reloading, share checks and royalty-rate rollovers.

A unit pools tracts; each tract row gives a well's share of the unit and the lease's
royalty rate. The master is effective-dated like the ownership decks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbooks.functions import OPEN_END, blank_to_null, instant, norm, zero_if_null
from wellbooks.operators.history import current_version, rollover
from wellbooks.session import fresh_run_dir
from wellbooks.sources import table_scan
from wellbooks.sources.sinks import overwrite_table

TRACT_COLUMNS = ["prop_no", "unit_no", "univ_lse_no", "maj_prod_cd", "tract_dec", "ryl_dec", "prop_alias",
                 "grs_rpt_fl", "eff_dt_from", "eff_dt_to"]
# Leases whose royalty rate the rollover job changes by default, the new rate and its start.
ROLLOVER_LEASES = ("79951", "02098", "017202", "000658")
ROLLOVER_RATE = "0.2000000000"
ROLLOVER_START = dt.datetime(2025, 1, 1)


def clean_tracts(tract: DataFrame) -> DataFrame:
    """Trimmed keys, blank units as NULL, every row open-ended; equal rows collapse."""
    return (tract.select(F.trim("prop_no").alias("prop_no"), blank_to_null("unit_no").alias("unit_no"),
                         F.trim("univ_lse_no").alias("univ_lse_no"), "maj_prod_cd", "tract_dec", "ryl_dec",
                         "prop_alias", "grs_rpt_fl", "eff_dt_from", instant(OPEN_END).alias("eff_dt_to"))
            .distinct())


def run_tract_master_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the tract rows and overwrite the stored tract master with them."""
    out = out_dir or fresh_run_dir(spark, "tract_master_load")
    return overwrite_table(clean_tracts(table_scan(spark, data_dir, "tract")), f"{out}/tract_master")


TRACT_MASTER_LOAD_SQL = """
SELECT DISTINCT trim(prop_no) AS prop_no, nullif(trim(unit_no), '') AS unit_no, trim(univ_lse_no) AS univ_lse_no,
       maj_prod_cd, tract_dec, ryl_dec, prop_alias, grs_rpt_fl, eff_dt_from, TIMESTAMP '9999-12-31' AS eff_dt_to
FROM tract
"""


def tract_share_check(tract: DataFrame, tolerance: str = "0.0000001") -> DataFrame:
    """Wells whose distinct open tract shares differ from one by more than ``tolerance``."""
    return (current_version(tract).distinct()
            .groupBy(norm("prop_no").alias("prop_no"))
            .agg(F.sum(zero_if_null("tract_dec")).cast("decimal(22,10)").alias("total"),
                 F.count(F.lit(1)).alias("tracts"))
            .filter(F.abs(F.col("total") - 1) > F.lit(tolerance).cast("decimal(12,10)")))


def run_tract_share_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return tract_share_check(table_scan(spark, data_dir, "tract"))


TRACT_SHARE_CHECK_SQL = """
SELECT upper(trim(prop_no)) AS prop_no, CAST(SUM(coalesce(tract_dec, 0)) AS DECIMAL(22,10)) AS total, COUNT(*) AS tracts
FROM (SELECT DISTINCT * FROM tract WHERE eff_dt_to = TIMESTAMP '9999-12-31')
GROUP BY 1 HAVING abs(SUM(coalesce(tract_dec, 0)) - 1) > 0.0000001
"""


def tract_rate_rollover(tract: DataFrame, leases: Sequence[str], rate: str, start: dt.datetime) -> DataFrame:
    """Close open tract versions of the leases that began before ``start`` and add
    successors from ``start`` carrying the new royalty rate."""
    chosen = F.trim("univ_lse_no").isin([lease.strip() for lease in leases])
    return rollover(tract, chosen, start, {"ryl_dec": F.lit(rate).cast("decimal(12,10)")})


def run_tract_rate_rollover(spark: SparkSession, data_dir: str, leases: Sequence[str] = ROLLOVER_LEASES,
                            rate: str = ROLLOVER_RATE, start: dt.datetime = ROLLOVER_START) -> DataFrame:
    return (tract_rate_rollover(table_scan(spark, data_dir, "tract"), leases, rate, start)
            .select("prop_no", "unit_no", "univ_lse_no", "tract_dec", "ryl_dec", "eff_dt_from", "eff_dt_to"))


_LEASES_SQL = ", ".join(repr(x) for x in ROLLOVER_LEASES)
TRACT_RATE_ROLLOVER_SQL = f"""
WITH m AS (SELECT *, trim(univ_lse_no) IN ({_LEASES_SQL}) AND eff_dt_to = TIMESTAMP '9999-12-31'
                     AND eff_dt_from < TIMESTAMP '{ROLLOVER_START}' AS hit FROM tract)
SELECT prop_no, unit_no, univ_lse_no, tract_dec, ryl_dec, eff_dt_from,
       CASE WHEN hit THEN TIMESTAMP '{ROLLOVER_START}' - INTERVAL 1 DAY ELSE eff_dt_to END AS eff_dt_to FROM m
UNION ALL
SELECT prop_no, unit_no, univ_lse_no, tract_dec, CAST({ROLLOVER_RATE} AS DECIMAL(12,10)), TIMESTAMP '{ROLLOVER_START}',
       TIMESTAMP '9999-12-31' FROM m WHERE hit
"""
