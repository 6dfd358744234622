"""Revenue validations and ownership jobs against independent DuckDB queries."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same_rows
from wellbooks.plans import ownership as own
from wellbooks.plans import revenue_checks as rc

CASES = [
    (rc.run_duplicate_revenue_lines, rc.DUPLICATE_REVENUE_LINES_SQL),
    (rc.run_orphan_revenue_lines, rc.ORPHAN_REVENUE_LINES_SQL),
    (rc.run_orphan_tax_rows, rc.ORPHAN_TAX_ROWS_SQL),
    (rc.run_properties_without_revenue, rc.PROPERTIES_WITHOUT_REVENUE_SQL),
    (rc.run_duplicate_property_names, rc.DUPLICATE_PROPERTY_NAMES_SQL),
    (rc.run_exclude_finalized_months, rc.EXCLUDE_FINALIZED_MONTHS_SQL),
    (rc.run_tax_rollover_scope, rc.TAX_ROLLOVER_SCOPE_SQL),
    (own.run_current_ownership, own.CURRENT_OWNERSHIP_SQL),
    (own.run_ownership_as_of, own.OWNERSHIP_AS_OF_SQL),
    (own.run_revenue_ownership_asof, own.REVENUE_OWNERSHIP_ASOF_SQL),
    (own.run_ownership_rates, own.OWNERSHIP_RATES_SQL),
    (own.run_current_interest, own.CURRENT_INTEREST_SQL),
    (own.run_ownership_deck_balance_check, own.OWNERSHIP_DECK_BALANCE_CHECK_SQL),
    (own.run_overlapping_ownership_versions, own.OVERLAPPING_OWNERSHIP_VERSIONS_SQL),
    (own.run_close_ownership_versions, own.CLOSE_OWNERSHIP_VERSIONS_SQL),
    (own.run_reopen_last_version, own.REOPEN_LAST_VERSION_SQL),
]


@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, runner, sql):
    assert_same_rows(runner(spark, sf_small), sf_small, sql)


def test_not_in_with_null_is_empty(spark):
    master = spark.createDataFrame([("A", "n", "WL"), ("B", "m", "WL")], "prop_no string, prop_nm string, prop_type_cd string")
    lines = spark.createDataFrame([("A",), (None,)], "prop_no string")
    assert rc.properties_without_revenue(master, lines).count() == 0
    lines2 = spark.createDataFrame([("A",)], "prop_no string")
    assert [r.prop_no for r in rc.properties_without_revenue(master, lines2).collect()] == ["B"]


def test_duplicates_exact_and_conflict(spark):
    rows = [(1, 10, "x"), (1, 10, "x"), (2, 10, "x"), (2, 11, "x"), (3, 10, None), (3, 10, None), (4, 1, "y")]
    df = spark.createDataFrame(rows, "trans_no long, rvnu_run_id long, prop_no string")
    got = {r.trans_no: (r.copies, r.variants, r.kind) for r in rc.duplicate_revenue_lines(df).collect()}
    assert got == {1: (2, 1, "EXACT"), 2: (2, 2, "CONFLICT"), 3: (2, 1, "EXACT")}


def test_close_twice_changes_nothing_more(spark, sf_small):
    hist = spark.read.parquet(f"{sf_small}/ownership.parquet")
    once = own.close_ownership_versions(hist, own.CLOSE_PROPERTIES, dt.datetime(2024, 12, 31), dt.datetime(2025, 1, 1))
    twice = own.close_ownership_versions(once, own.CLOSE_PROPERTIES, dt.datetime(2024, 12, 31), dt.datetime(2025, 1, 1))
    assert once.exceptAll(twice).count() == 0 and twice.count() == hist.count()


def test_asof_picks_latest_then_larger_share(spark):
    from decimal import Decimal as D
    lines = spark.createDataFrame(
        [(1, "p1", "o", dt.date(2020, 5, 1), "REV", "ALL", 1, D("1.00")),
         (1, "p1", "o", dt.date(2020, 5, 1), "REV", "ALL", 1, D("1.00")),
         (2, " P1", "o", dt.date(2019, 1, 1), "REV", "ALL", 1, D("2.00"))],
        "trans_no long, prop_no string, ownr_ba_no string, prdn_dt date, do_type_cd string, "
        "do_maj_prod_cd string, tier int, act_ownr_grs_amt decimal(13,2)")
    hist = spark.createDataFrame(
        [("P1", "REV", "ALL", 1, "o", D("0.5"), dt.datetime(2020, 1, 1), dt.datetime(9999, 12, 31)),
         ("P1", "REV", "ALL", 1, "o", D("0.7"), dt.datetime(2020, 1, 1), dt.datetime(2020, 12, 31)),
         ("P1", "REV", "ALL", 1, "o", D("0.9"), dt.datetime(2019, 1, 1), dt.datetime(9999, 12, 31))],
        "prop_no string, do_type_cd string, do_maj_prod_cd string, tier int, ba_no string, "
        "nri_dec decimal(12,10), eff_dt_from timestamp_ntz, eff_dt_to timestamp_ntz")
    got = sorted((r.trans_no, float(r.nri_dec)) for r in own.revenue_ownership_asof(lines, hist).collect())
    assert got == [(1, 0.7), (1, 0.7), (2, 0.9)]
