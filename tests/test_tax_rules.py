"""Tax-rule rollover laws on small made-up rule tables."""

from __future__ import annotations

import datetime as dt

from wellbooks.functions import OPEN_END
from wellbooks.plans.tax_rules import tax_rule_rollover

START = dt.datetime(2025, 1, 1)
OLD = dt.datetime(2020, 1, 1)


def test_rollover_scopes_and_reruns(spark):
    # Made-up rules: scoped and unscoped properties, a non-revenue rule, a closed rule
    # and a repeated tax rule.
    rules = spark.createDataFrame([
        (" p1", "200", "REV", "N", "0", OLD, OPEN_END), ("P1", "200", "JIB", "N", "0", OLD, OPEN_END),
        ("P1", "100", "REV", "N", "0", OLD, OPEN_END), ("P2", "200", "REV", "N", "0", OLD, OPEN_END),
        ("P1", "200", "REV", "N", "0", OLD, dt.datetime(2021, 1, 1))],
        "prop_no string, maj_prod_cd string, do_type_cd string, pay_cd string, rpt_cd string, "
        "eff_dt_from timestamp_ntz, eff_dt_to timestamp_ntz")
    taxes = spark.createDataFrame([
        ("P1", "200", "PR", "N", "0", OLD, OPEN_END), ("P1", "200", "PR", "N", "0", OLD, OPEN_END),
        ("P2", "400", "SV", "N", "0", OLD, OPEN_END)],
        "prop_no string, maj_prod_cd string, sev_tax_type_cd string, pay_cd string, rpt_cd string, "
        "eff_dt_from timestamp_ntz, eff_dt_to timestamp_ntz")
    scope = spark.createDataFrame([("P1", "200")], "prop_no string, maj_prod_cd string")
    r, t = tax_rule_rollover(rules, taxes, scope, START)
    closed = dt.datetime(2024, 12, 31)
    assert sorted((x.prop_no, x.do_type_cd, x.eff_dt_from, x.eff_dt_to) for x in r.collect()
                  if x.maj_prod_cd == "200" and x.prop_no.strip() == "p1") == [
        (" p1", "REV", OLD, closed), (" p1", "REV", START, OPEN_END)]
    assert r.count() == 6 and t.count() == 4
    reopened = [x for x in t.collect() if x.eff_dt_from == START]
    assert [(x.pay_cd, x.rpt_cd) for x in reopened] == [("Y", "1")]
    r2, t2 = tax_rule_rollover(r, t, scope, START)
    assert r2.exceptAll(r).count() == 0 and r.exceptAll(r2).count() == 0
    assert t2.exceptAll(t).count() == 0 and t.exceptAll(t2).count() == 0
