"""Revenue reports against independent DuckDB queries over the same tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from wellbooks.plans import revenue_reports as rr

CASES = [
    (rr.run_rebook_impact, rr.REBOOK_IMPACT_SQL),
    (rr.run_owner_monthly_revenue, rr.OWNER_MONTHLY_REVENUE_SQL),
    (rr.run_monthly_realized_price, rr.MONTHLY_REALIZED_PRICE_SQL),
    (rr.run_production_boe_summary, rr.PRODUCTION_BOE_SUMMARY_SQL),
    (rr.run_well_sales_rollup, rr.WELL_SALES_ROLLUP_SQL),
    (rr.run_well_age_profile, rr.WELL_AGE_PROFILE_SQL),
]


@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, runner, sql):
    assert assert_same_rows(runner(spark, sf_small), sf_small, sql) > 0


def test_rebook_comment_rules(spark):
    import datetime as dt
    from decimal import Decimal as D
    # made-up lines: one tier change, one purchaser adjustment, one lower-case reason
    rows = [
        (1, 10, "P1", "O1", "100", 1, "RV36", dt.date(2024, 1, 1), dt.date(2024, 6, 1), D("5.00"), D("10.00")),
        (2, 10, "P1", "O1", "100", 2, "RV36", dt.date(2024, 1, 1), dt.date(2024, 6, 1), D("5.00"), D("10.00")),
        (3, 10, "P2", "O1", "200", 1, "RV36", dt.date(2024, 2, 1), dt.date(2024, 6, 1), D("60.00"), D("1.00")),
        (4, 10, "P3", "O1", "100", 1, "ld48", dt.date(2024, 2, 1), dt.date(2024, 6, 1), D("3.00"), D("1.00")),
        (5, 10, "P3", "O1", "100", 1, "LD48", dt.date(2024, 5, 1), dt.date(2024, 6, 1), D("3.00"), D("1.00")),
    ]
    lines = spark.createDataFrame(rows, "trans_no long, rvnu_run_id long, prop_no string, ownr_ba_no string, "
                                        "maj_prod_cd string, tier int, ppn_rsn_cd string, prdn_dt date, "
                                        "acctg_mth date, act_ownr_grs_vol decimal(13,2), act_ownr_grs_amt decimal(13,2)")
    master = spark.createDataFrame([(" p1 ", "Y"), ("P2", "y"), ("P3", "Y")], "prop_no string, prop_oper_fl string")
    out = {r["prop_no"]: r for r in rr.rebook_impact(lines, master, dt.date(2024, 6, 1), ["O1"]).collect()}
    assert out["P1"]["comment"] == "TIER CHANGE FROM 1 TO 2"
    assert out["P2"]["comment"] == "PURCHASER ADJUSTMENT" and out["P2"]["boe"] == 10.0
    # the May line is not before the previous month's start; the lower-case reason is unknown
    assert out["P3"]["comment"] == "UNKNOWN" and out["P3"]["boe"] == 3.0
    assert out["P2"]["boe_per_day"] == round(10.0 / 30, 2)


def test_sales_rollup_sums_are_small_and_exact(spark):
    import datetime as dt
    import re
    from decimal import Decimal as D
    # made-up lines: a repeated one, one without amounts, one of the largest amounts with its reversal, one without codes
    day, most = dt.date(2024, 1, 1), D("99999999999.99")
    rows = [(1, 10, " p1", "100", day, D("1.05"), D("10.10"), D("-0.01"))] * 2 + [
        (2, 10, "P1 ", "100", day, None, None, None), (3, 10, "P2", "200", day, most, most, -most),
        (4, 10, "P2", "200", day, most, -most, None), (5, 11, None, None, None, D("0.29"), D("-0.57"), None)]
    lines = spark.createDataFrame(rows, "trans_no long, rvnu_run_id long, prop_no string, maj_prod_cd string, prdn_dt date, "
                                        "act_ownr_grs_vol decimal(13,2), act_ownr_grs_amt decimal(13,2), act_ownr_trans_amt decimal(13,2)")
    taxes = spark.createDataFrame([(1, 10, "pr ", D("0.07")), (1, 10, "SV", D("0.01")), (1, 10, None, D("0.29")), (2, 10, "PR", None),
                                   (5, 11, "FE", D("-0.03")), (5, 12, "FE", most)],
                                  "trans_no long, rvnu_run_id long, sev_tax_type_cd string, act_ownr_tax_amt decimal(13,2)")
    out = rr.well_sales_rollup(lines, taxes)
    # Sums meet as long values (their ids end in L), not as decimals.
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum(" in plan and not re.search(r"partial_sum\(\w+#\d+\)", plan)
    assert {r[0]: r[3:] for r in out.collect()} == {
        "P1": (D("2.10"), D("20.20"), D("0.16"), D("0.58"), D("-0.02"), D("19.44")),
        "P2": (2 * most, D(0), D(0), D(0), -most, -most),
        None: (D("0.29"), D("-0.57"), D(0), D("-0.03"), D(0), D("-0.54"))}
    assert [t for _, t in out.dtypes[3:]] == ["decimal(23,2)"] * 5 + ["decimal(26,2)"]
    # A million of the largest amounts come to more cents than a long value holds.
    many = lines.filter("trans_no = 3").crossJoin(spark.range(1_000_000)).drop("id")
    assert rr.well_sales_rollup(many, taxes).first()[3:5] == (most * 1_000_000, most * 1_000_000)
