"""Well profiles, drift and monthly statements, against DuckDB queries and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.oracle import assert_same_rows
from wellbooks.plans import statements, well_profile

CASES = [
    (well_profile.run_well_operating_profile, well_profile.WELL_OPERATING_PROFILE_SQL),
    (well_profile.run_well_master_drift, well_profile.WELL_MASTER_DRIFT_SQL),
    (statements.run_lease_operating_statement, statements.LEASE_OPERATING_STATEMENT_SQL),
    (lambda spark, folder: statements.run_owner_payment_run(spark, folder).drop("paid", "carried"), statements.OWNER_MONTHLY_NET_SQL),
    (statements.run_severance_tax_return, statements.SEVERANCE_TAX_RETURN_SQL),
]
IDS = ["profile", "drift", "statement", "owner_net", "severance"]


@pytest.mark.parametrize("runner,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_small, runner, sql):
    assert assert_same_rows(runner(spark, sf_small), sf_small, sql) > 0


def test_billed_costs_are_shared_before_they_are_spread_over_owners(spark, sf_small):
    assert "Window" not in statements.run_owner_payment_run(spark, sf_small)._jdf.queryExecution().executedPlan().toString()


def test_latest_attribute_with_ties_and_nulls(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 1)
    master = spark.createDataFrame([("W1", "wl"), ("w2 ", "WL"), ("B1", "BT")], "prop_no string, prop_type_cd string")
    rows = [("W1", "FOR", "Zed", new), (" w1", "for", "Ann", new), ("W1", "FOR", "Old", old), ("W1", "PUM", "Pam", old), ("W1", "PUM", None, new), ("W2", "BSN", None, new)]
    attributes = spark.createDataFrame([(p, t, v, None, None, u) for p, t, v, u in rows],
                                       "prop_no string, attr_type_cd string, attr_value string, eff_dt_from date, eff_dt_to date, updt_dt timestamp_ntz")
    nodes = spark.createDataFrame(
        [(1, "b", "North", "BAT", None, None, old), (2, "p", "Pad", "PAD", None, None, old), (10, "W1", "x", "CC", 1, 1, old), (11, "W1", "x", "CC", 2, 2, new),
         (12, "W2", "x", "CC", 10, None, old)],
        "org_id long, org_cd string, org_nm string, org_type_cd string, parent_org_id long, pad_org_id long, updt_dt timestamp_ntz")
    got = sorted(map(tuple, well_profile.well_operating_profile(master, attributes, nodes).collect()))
    assert got == [("W1", None, None, None, "Ann", "Pam", "North", "Pad"), ("w2 ", *[None] * 7)]


def test_balance_is_carried_until_it_reaches_the_minimum(spark):
    nets = {"a": ["40", "59.99", "0.01", "-30", "150"], "b": ["-5"], "c": ["100"]}
    rows = [(o, dt.date(2024, m + 1, 1), D(n), "x") for o, values in nets.items() for m, n in enumerate(values)]
    out = statements.carry_forward(spark.createDataFrame(rows, "o string, m date, net decimal(38,2), extra string"), "o", "m", "net", D("100.00"))
    got = {(r.o, r.m.month): (r.paid, r.carried) for r in out.collect()}
    assert got == {("a", 1): (0, 40), ("a", 2): (0, D("99.99")), ("a", 3): (100, 0), ("a", 4): (0, -30), ("a", 5): (120, 0), ("b", 1): (0, -5), ("c", 1): (100, 0)}


def test_paid_and_carried_equal_all_net(spark, sf_small):
    totals = {}
    for r in statements.run_owner_payment_run(spark, sf_small).orderBy("ba_no", "acctg_mth").collect():
        net, paid, _ = totals.get(r.ba_no, (0, 0, 0))
        totals[r.ba_no] = (net + r.net, paid + r.paid, r.carried)
    assert totals and all(net == paid + carried for net, paid, carried in totals.values())
    assert any(paid for _, paid, _ in totals.values())


def test_repeated_lines_and_their_taxes(spark, sf_small):
    month = dt.date(2024, 1, 1)
    lines = spark.createDataFrame([(1, 10, "p1", month, D("5"), D("-1")), (1, 10, "p1", month, D("5"), D("-1")), (1, 10, " P1", month, D("7"), None)],
                                  "rvnu_run_id long, trans_no long, prop_no string, acctg_mth date, act_ownr_grs_amt decimal(13,2), act_ownr_trans_amt decimal(13,2)")
    taxes = spark.createDataFrame([(1, 10, D("1"), None), (1, 10, D("1"), None), (2, 10, D("50"), None)],
                                  "rvnu_run_id long, trans_no long, act_ownr_tax_amt decimal(13,2), act_ownr_tax_reimb_amt decimal(13,2)")
    journal = spark.createDataFrame([("P1", month, "1111.2222.04", D("2")), ("P2", month, "1111.2222.33", D("3")), ("P3", month, "1111.2222.06", D("9"))],
                                    "prop_no string, dateacct date, keyfull string, amount decimal(13,2)")
    got = sorted(map(tuple, statements.lease_operating_statement(lines, taxes, journal).drop("acctg_mth").collect()))
    assert got == [("P1", 12, 4, -1, 2, 0, 0, 0, 5), ("P2", 0, 0, 0, 0, 0, 3, 0, 0)]
