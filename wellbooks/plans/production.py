"""Monthly oil production per royalty well: conforming raw rows to the declared table
and checking that inventories balance."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wellbooks.functions import zero_if_null
from wellbooks.session import fresh_run_dir
from wellbooks.sources import table_scan
from wellbooks.sources.sinks import append_rows, conform_columns

# The declared production table: column, type and maximum string length.
OIL_PRODUCTION_SPEC = [
    ("well_no", "string", 10), ("well_name", "string", 60), ("month", "timestamp_ntz", None),
    ("status", "string", 255), ("beg_inv", "decimal(13,2)", None), ("prod", "decimal(13,2)", None),
    ("sales", "decimal(13,2)", None), ("skim", "decimal(13,2)", None), ("end_inv", "decimal(13,2)", None),
    ("grav", "decimal(13,2)", None), ("purch", "string", 60),
]


def conform_oil_production(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw production into accepted rows (conformed, repeats collapsed) and
    refused rows with the reason of their first failed check."""
    prepared = (raw.withColumn("well_no", F.trim("well_no")).withColumn("status", F.trim("status"))
                .withColumn("month", F.date_trunc("month", F.col("month")).cast("timestamp_ntz")))
    checks = [F.when(F.col("well_no").isNull() | (F.col("well_no") == ""), F.lit("WELL_NO MISSING")),
              F.when(F.col("month").isNull(), F.lit("MONTH MISSING"))]
    checks += [F.when(F.length(F.trim(F.col(name))) > limit, F.lit(f"{name.upper()} LONGER THAN {limit}"))
               for name, _, limit in OIL_PRODUCTION_SPEC if limit is not None]
    marked = prepared.withColumn("reason", F.coalesce(*checks))
    accepted = conform_columns(marked.filter(F.col("reason").isNull()), OIL_PRODUCTION_SPEC).distinct()
    refused = marked.filter(F.col("reason").isNotNull())
    return accepted, refused


def run_oil_production_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              clock: dt.datetime | None = None) -> DataFrame:
    """Write the conformed table and the quarantine, and log both counts."""
    out = out_dir or fresh_run_dir(spark, "oil_production_ingest")
    accepted, refused = conform_oil_production(table_scan(spark, data_dir, "oil_production"))
    ok, bad = Observation(f"ok_{uuid.uuid4().hex[:8]}"), Observation(f"bad_{uuid.uuid4().hex[:8]}")
    accepted.observe(ok, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{out}/oil_production")
    refused.observe(bad, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{out}/oil_production_quarantine")
    at = clock or dt.datetime.now().replace(microsecond=0)
    log = spark.createDataFrame([("ACCEPTED", ok.get["n"], at), ("REFUSED", bad.get["n"], at)],
                                "outcome string, row_count long, logged_at timestamp_ntz")
    append_rows(log, f"{out}/ingest_log")
    return spark.read.parquet(f"{out}/oil_production")


OIL_PRODUCTION_INGEST_SQL = """
WITH p AS (SELECT trim(well_no) AS well_no, well_name, CAST(date_trunc('month', month) AS TIMESTAMP) AS month,
                  trim(status) AS status, beg_inv, prod, sales, skim, end_inv, grav, purch FROM oil_production)
SELECT DISTINCT * FROM p
WHERE well_no IS NOT NULL AND well_no <> '' AND month IS NOT NULL
  AND coalesce(length(trim(well_no)), 0) <= 10 AND coalesce(length(trim(well_name)), 0) <= 60
  AND coalesce(length(trim(status)), 0) <= 255 AND coalesce(length(trim(purch)), 0) <= 60
"""


def production_inventory_balance(oil_production: DataFrame) -> DataFrame:
    """Well-months whose closing inventory is not opening + production - sales - skim."""
    rows = (oil_production.withColumn("well_no", F.trim("well_no"))
            .withColumn("month", F.date_trunc("month", F.col("month")).cast("timestamp_ntz"))
            .distinct())
    expected = (zero_if_null("beg_inv") + zero_if_null("prod") - zero_if_null("sales") - zero_if_null("skim"))
    return (rows.withColumn("expected", expected.cast("decimal(16,2)"))
            .filter(F.col("expected") != zero_if_null("end_inv"))
            .select("well_no", "month", "expected", "end_inv",
                    (zero_if_null("end_inv") - F.col("expected")).cast("decimal(17,2)").alias("diff")))


def run_production_inventory_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return production_inventory_balance(table_scan(spark, data_dir, "oil_production"))


PRODUCTION_INVENTORY_BALANCE_SQL = """
WITH d AS (SELECT DISTINCT trim(well_no) AS well_no, well_name, CAST(date_trunc('month', month) AS TIMESTAMP) AS month,
                  status, beg_inv, prod, sales, skim, end_inv, grav, purch FROM oil_production),
e AS (SELECT *, CAST(coalesce(beg_inv, 0) + coalesce(prod, 0) - coalesce(sales, 0) - coalesce(skim, 0) AS DECIMAL(16,2)) AS expected FROM d)
SELECT well_no, month, expected, end_inv, CAST(coalesce(end_inv, 0) - expected AS DECIMAL(17,2)) AS diff
FROM e WHERE expected <> coalesce(end_inv, 0)
"""
