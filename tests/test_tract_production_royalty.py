"""Tract master, production checks and the royalty close against DuckDB and laws."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from wellbooks.plans import production, royalty, tract

CASES = [
    (tract.run_tract_master_load, tract.TRACT_MASTER_LOAD_SQL),
    (tract.run_tract_share_check, tract.TRACT_SHARE_CHECK_SQL),
    (tract.run_tract_rate_rollover, tract.TRACT_RATE_ROLLOVER_SQL),
    (production.run_oil_production_ingest, production.OIL_PRODUCTION_INGEST_SQL),
    (production.run_production_inventory_balance, production.PRODUCTION_INVENTORY_BALANCE_SQL),
    (royalty.run_royalty_price_basis, royalty.ROYALTY_PRICE_BASIS_SQL),
    (royalty.run_royalty_blend_rate, royalty.ROYALTY_BLEND_RATE_SQL),
    (royalty.run_unit_sales_proration, royalty.UNIT_SALES_PRORATION_SQL),
]


@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, runner, sql):
    assert_same_rows(runner(spark, sf_small), sf_small, sql)


def test_rollover_rerun_adds_nothing(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/tract.parquet")
    once = tract.tract_rate_rollover(rows, tract.ROLLOVER_LEASES, tract.ROLLOVER_RATE, tract.ROLLOVER_START)
    twice = tract.tract_rate_rollover(once, tract.ROLLOVER_LEASES, tract.ROLLOVER_RATE, tract.ROLLOVER_START)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_unit_shares_sum_to_value(spark, sf_small):
    out = royalty.run_unit_sales_proration(spark, sf_small)
    sums = {r.unit_no: r.s for r in out.groupBy("unit_no").agg(F.sum("share").alias("s")).collect()}
    assert sums, "no units prorated"
    lines = spark.read.parquet(f"{sf_small}/revenue_line.parquet")
    members = (spark.read.parquet(f"{sf_small}/tract.parquet")
               .filter(F.col("eff_dt_to") == F.lit("9999-12-31").cast("timestamp_ntz"))
               .select(F.trim("unit_no").alias("unit_no"), F.upper(F.trim("prop_no")).alias("prop_no"))
               .filter(F.col("unit_no") != "").distinct())
    value = (lines.filter((F.col("maj_prod_cd") == "100") & (F.col("prdn_dt") == F.lit("2024-06-01").cast("date")))
             .withColumn("prop_no", F.upper(F.trim("prop_no"))).join(members, "prop_no")
             .groupBy("unit_no").agg(F.sum("act_ownr_grs_amt").alias("v")))
    for r in value.collect():
        if r.unit_no in sums and sums[r.unit_no] is not None:
            assert sums[r.unit_no] == pytest.approx(float(r.v), rel=1e-9, abs=1e-6)


def test_ingest_quarantines_bad_rows(spark):
    # Made-up production rows: one good, one repeat, one too-long well number, one without month.
    raw = spark.createDataFrame(
        [(" W1 ", "Well one", "2024-06-15 00:00:00", "PR", 1.0, 2.0, 1.5, 0.0, 1.5, 40.0, "P1"),
         (" W1 ", "Well one", "2024-06-15 00:00:00", "PR", 1.0, 2.0, 1.5, 0.0, 1.5, 40.0, "P1"),
         ("W12345678901", "Too long", "2024-06-01 00:00:00", "PR", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, None),
         ("W2", "No month", None, None, None, None, None, None, None, None, None)],
        "well_no string, well_name string, month string, status string, beg_inv double, prod double,"
        " sales double, skim double, end_inv double, grav double, purch string")
    raw = raw.withColumn("month", F.col("month").cast("timestamp_ntz"))
    accepted, refused = production.conform_oil_production(raw)
    got = accepted.collect()
    assert len(got) == 1 and got[0].well_no == "W1" and str(got[0].month) == "2024-06-01 00:00:00"
    assert sorted(r.reason for r in refused.collect()) == ["MONTH MISSING", "WELL_NO LONGER THAN 10"]


def test_report_reconciliation_and_cheque(spark, sf_small):
    out = tempfile.mkdtemp(prefix="royalty-")
    report = royalty.run_royalty_report(spark, sf_small, out_dir=out + "/a")
    kinds = {r.line_type for r in report.select("line_type").distinct().collect()}
    assert {"PROP", "DISP"} <= kinds
    recon = royalty.run_royalty_reconciliation(spark, sf_small, out_dir=out + "/b")
    disp_total = report.filter(F.col("line_type") == "DISP").agg(F.sum("roy_due")).first()[0] or 0
    spread_total = recon.agg(F.sum("reported_royalty")).first()[0] or 0
    assert float(spread_total) == pytest.approx(float(disp_total), abs=0.01 * max(1, recon.count()))
    lines = royalty.run_royalty_payment(spark, sf_small, out_dir=out + "/c")
    nums = sorted(r.line_no for r in lines.collect())
    assert nums == list(range(1, len(nums) + 1))
    # A processed cheque refuses the period and leaves the tables as they were.
    hdr = spark.read.parquet(out + "/c/cheque_header").withColumn("status", F.lit("PRO"))
    dtl = spark.read.parquet(out + "/c/cheque_detail")
    recon_df = spark.read.parquet(out + "/c/royalty_reconciliation")
    h2, d2, seq, refused = royalty.royalty_payment(recon_df, hdr, dtl, 2, royalty.defaults.PRODUCTION_MONTH,
                                                   royalty.defaults.RUN_CLOCK)
    assert refused and seq == 2 and d2.count() == dtl.count()


def test_close_is_for_a_royalty_owner_and_shows_booked_wells_without_production(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/revenue_line.parquet")
    month = royalty.defaults.PRODUCTION_MONTH
    lessor = royalty.main_lessor(lines, month)
    assert lines.filter((F.col("ownr_ba_no") == lessor) & (F.col("ownr_int_type_cd") == "RI") & (F.col("prdn_dt") == month)).count() > 0
    production = spark.read.parquet(f"{sf_small}/oil_production.parquet")
    tracts = spark.read.parquet(f"{sf_small}/tract.parquet")
    report = royalty.royalty_report(production, tracts, lines, month, lessor)
    booked = royalty.lessor_oil_lines(lines, month, lessor).groupBy("prop_no").agg(F.sum("act_ownr_grs_amt").alias("v")).collect()
    got = {r.prop_no: r for r in royalty.royalty_reconciliation(report, production.limit(0), tracts, lines, month, lessor).collect()}
    assert booked and all(got[b.prop_no].booked_value == b.v and got[b.prop_no].reported_value is None for b in booked)
