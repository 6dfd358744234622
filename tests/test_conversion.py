"""Merger conversion rules on small made-up legacy ledgers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from wellbooks.plans import conversion

SALE = ("sale_id long, owner_key string, well_key string, product string, type_int string, pay_code string, "
        "check_no string, quantity decimal(13,2), gross decimal(13,2), interest decimal(18,10), "
        "gross_sales_ref string, sale_date date")
JUNE = dt.date(2024, 6, 15)


def _xrefs(spark):
    return (spark.createDataFrame([("SEVX", "PR"), ("DED", "10"), ("FED", "FE")], "legacy_adj string, new_adj string"),
            spark.createDataFrame([("P1", "1", "S1"), ("P2", "2", "S2")],
                                  "legacy_pay_code string, new_pay_cd string, new_susp_rsn string"),
            spark.createDataFrame([("O", "100"), ("NGL", "400")], "legacy_product string, new_prod string"),
            spark.createDataFrame([("RI", "RI")], "legacy_int_type string, new_int_type string"))


def test_owner_rollup_buckets_and_filters(spark):
    # Made-up legacy owner sales: owed, paid, excluded pay codes and a NULL cheque number.
    sales = spark.createDataFrame([
        (1, "J*A1", "J*W1", "O", "RI", "P1", "", D("10"), D("100"), None, "L1", JUNE),
        (2, "J*A2", "J*W1", "NGL", "RI", "P2", "  ", D("84"), D("50"), None, "L1", JUNE),
        (3, "J*A3", "J*W1", "O", "RI", "P1", "CHK9", D("1"), D("1"), None, "L1", JUNE),
        (4, "J*A4", "J*W1", "O", "RI", "XP", "", D("1"), D("1"), None, "L1", JUNE),
        (5, "J*A5", "J*W1", "O", "RI", "VOC", "", D("1"), D("1"), None, "L1", JUNE),
        (6, "J*A6", "J*W1", "O", "RI", "P1", None, D("1"), D("1"), None, "L1", JUNE)], SALE)
    comps = spark.createDataFrame([(1, "SEVX", D("5")), (1, "DED", D("2")), (1, "FED", D("1")), (1, "ODD", D("3")),
                                   (2, "FED", None)], "sale_id long, comp string, comp_amt decimal(13,2)")
    out = {r.sale_id: r for r in conversion.owner_suspense_rollup(sales, comps, *_xrefs(spark)).collect()}
    assert sorted(out) == [1, 2]
    one = out[1]
    assert (one.pr_tax, one.adj, one.vol_tax, one.tot_tax_grs_amt) == (5, 2, 1, 6)
    assert one.ownr_net == 100 - 11 and one.ba_no == "A1" and one.well_id == "W1" and one.new_pay_cd == "1"
    assert out[2].quantity == 2 and out[2].ownr_net == 50


def test_journal_offsets_balance(spark):
    # Made-up owner balances in two pay codes and a lease sale with taxes.
    sales = spark.createDataFrame([
        (1, "J*A1", "J*W1", "O", "RI", "P1", "", D("10"), D("100"), None, "L1", JUNE),
        (2, "J*A2", "J*W2", "G", "RI", "P2", "", D("20"), D("200"), None, "L1", JUNE),
        (3, "J*A3", "J*W2", "G", "RI", "P2", "", D("5"), D("30"), None, None, JUNE)], SALE)
    comps = spark.createDataFrame([(1, "SEVX", D("5"))], "sale_id long, comp string, comp_amt decimal(13,2)")
    owners = conversion.owner_suspense_rollup(sales, comps, *_xrefs(spark))
    leases = conversion.lease_sales_rollup(
        spark.createDataFrame([("L1", "W1", "O", D("30"), D("300"), D("280"), None)],
                              "lease_sale_ref string, property_id string, product string, quantity decimal(13,2), "
                              "gross decimal(13,2), amount_received decimal(13,2), amount_due decimal(13,2)"),
        spark.createDataFrame([("L1", "SEV", D("7"), None, None), ("L1", "TXC1", D("2"), None, None),
                               ("L1", "GATH", None, D("4"), None)],
                              "lease_sale_ref string, component string, component_amount decimal(13,2), "
                              "calc_compt_amount decimal(13,2), we_remit_amt decimal(13,2)"))
    lease = leases.first()
    assert (lease.lse_pr_tax_amt, lease.lse_vol_tax_amt, lease.lse_adj_amt) == (7, 2, 4)
    ba = spark.createDataFrame([("A1", "N1", "1"), ("A2", "N2", "1")], "legacy_ba_no string, new_ba_no string, new_ba_sub string")
    props = spark.createDataFrame([("W1", "NW1"), ("W2", "NW2")], "legacy_prop_no string, new_prop_no string")
    tier = spark.createDataFrame([("W2",)], "legacy_prop_no string")
    journal = conversion.journal_conversion(owners, leases, ba, props, tier, as_of=dt.datetime(2020, 3, 2))
    assert journal.columns == conversion.JOURNAL_COLUMNS and len(journal.columns) == 93
    rows = journal.collect()
    assert len(rows) == 5
    for key in {(r.bch_no, r.acct_no) for r in rows}:
        group = [r for r in rows if (r.bch_no, r.acct_no) == key]
        assert sum(r.trans_amt for r in group) == 0 and sum(r.trans_qty for r in group) == 0
    owner = {r.ownr_ba_no: r for r in rows}
    assert owner["N1"].bch_no == 1 and owner["N1"].acct_no == conversion.BATCH_ONE_ACCOUNT
    assert owner["N1"].uom_cd == "BBL" and owner["N1"].std_grv == "40" and owner["N1"].tier == 1
    assert owner["N2"].uom_cd == "MCF" and owner["N2"].std_pres == "14.65" and owner["N2"].tier == 50
    assert owner["N1"].trans_amt == -95 and owner["N1"].grs_amt == -300
    assert journal.filter(F.col("ownr_ba_no") == "CONV").count() == 2
