"""Payout, journal and gas-factor jobs against independent DuckDB queries, plus laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from wellbooks.plans import gas, journal, payout

CASES = [
    (payout.run_payout_report, payout.PAYOUT_REPORT_SQL),
    (payout.run_payout_status_summary, payout.PAYOUT_STATUS_SUMMARY_SQL),
    (payout.run_payout_revenue_refresh, payout.PAYOUT_REVENUE_REFRESH_SQL),
    (journal.run_journal_population, journal.JOURNAL_POPULATION_SQL),
    (journal.run_batch_approval_status, journal.BATCH_APPROVAL_STATUS_SQL),
    (journal.run_journal_account_category_summary, journal.JOURNAL_ACCOUNT_CATEGORY_SUMMARY_SQL),
    (journal.run_balancing_entries, journal.BALANCING_ENTRIES_SQL),
    (journal.run_journal_line_numbering, journal.JOURNAL_LINE_NUMBERING_SQL),
    (gas.run_plant_averages, gas.PLANT_AVERAGES_SQL),
    (gas.run_well_gas_factors, gas.WELL_GAS_FACTORS_SQL),
]


@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, runner, sql):
    assert_same_rows(runner(spark, sf_small), sf_small, sql)


def test_balancing_law(spark, sf_small):
    out = journal.run_balancing_entries(spark, sf_small)
    sums = out.groupBy("idbeowner", "keyfull").agg(F.sum(F.coalesce("amount", F.lit(0))).alias("s"))
    assert sums.filter(F.col("s") != 0).count() == 0


def test_numbering_is_gapless_across_partitions(spark):
    import datetime as dt
    from wellbooks.operators.numbering import global_row_number
    rows = [(i, dt.date(2024, 1 + i % 12, 1), None if i % 7 == 0 else f"B{i % 5}") for i in range(500)]
    df = spark.createDataFrame(rows, "line_id long, dateacct date, batchuserkey string").repartition(7)
    order = [F.col("dateacct").asc_nulls_first(), F.col("batchuserkey").asc_nulls_first(), F.col("line_id")]
    got = global_row_number(df, order, "row_no", partitions=5).orderBy("row_no").collect()
    assert [r.row_no for r in got] == list(range(1, 501))
    keys = [(r.dateacct, r.batchuserkey is not None, r.batchuserkey or "", r.line_id) for r in got]
    assert keys == sorted(keys)


def test_retained_override_survives_refresh(spark):
    import datetime as dt
    from decimal import Decimal as D
    cols = "prop_no string, prdn_dt date, maj_prod_cd string, oper_bus_seg_cd string, acctg_mth date, " \
           "sales_vol decimal(23,2), sales_prc decimal(18,6), tax_val decimal(23,2), " \
           "rylty_rate decimal(22,10), tax_free_rate decimal(22,10)"
    d = dt.date(2024, 1, 1)
    rebuilt = spark.createDataFrame([("P", d, "100", "S", d, D("1"), D("2"), D("3"), None, None),
                                     ("Q", d, "100", "S", d, D("1"), D("2"), D("3"), None, None)], cols)
    stored = spark.createDataFrame([("P", d, "100", "S", d, D("9"), D("9"), D("9"), None, None, "Y"),
                                    ("Q", d, "100", "S", d, D("9"), D("9"), D("9"), None, None, "N")],
                                   cols + ", retain_sales_ovrd_fl string")
    out = {r.prop_no: r.sales_vol for r in payout.refresh_payout_revenue(rebuilt, stored).collect()}
    assert out == {"P": D("9.00"), "Q": D("1.00")}


def test_interest_factors_fall_back(spark, sf_small):
    out = gas.run_well_interest_factors(spark, sf_small)
    assert out.count() == gas.run_well_gas_factors(spark, sf_small).count()
    assert out.filter(F.col("interest_source").isNull()).count() == 0


def test_payout_month_waits_for_the_first_cash_flow(spark, sf_tiny):
    """Dates whose cash flow is unknown do not count as recovered (made-up rows)."""
    import datetime as dt
    schema = spark.read.parquet(f"{sf_tiny}/payout_ledger.parquet").schema
    def row(month, opening, sales):
        values = {"payout_id": 1, "prop_no": "P", "prdn_dt": dt.date(2024, month, 1), "prop_beg_bal_val": opening, "calc_sales_val": sales}
        return tuple(values.get(f.name) for f in schema)
    from decimal import Decimal as D
    out = payout.payout_status_summary(spark.createDataFrame([row(1, None, None), row(2, None, None)], schema)).first()
    assert out.payout_month is None and not out.paid_out


def test_percent_of_proceeds_from_any_ngl_row(spark, sf_tiny):
    """The best percentage lies on a fee row; volumes come from the production-tax row (made-up rows)."""
    import datetime as dt
    from decimal import Decimal as D
    schema = spark.read.parquet(f"{sf_tiny}/gas_volume.parquet").schema
    def row(tax, pop):
        values = {"prop_no": "W1J", "prdn_dt": dt.date(2024, 1, 1), "maj_prod_cd": "400", "sev_tax_type_cd": tax, "act_bbl_vol": D("5.00"), "pop_dec": pop}
        return tuple(values.get(f.name) for f in schema)
    master = spark.read.parquet(f"{sf_tiny}/property_master.parquet").limit(1).withColumns(
        {"prop_no": F.lit("W1J"), "prop_oper_fl": F.lit("Y")})
    volumes = spark.createDataFrame([row("PR", D("0.5")), row("FE", D("0.9"))], schema)
    out = gas.well_gas_factors(volumes, master, dt.date(2024, 1, 1)).first()
    assert out.bbl == D("5.00") and out["pop"] == D("0.9")
