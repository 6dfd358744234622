"""Ledger conversion after a merger: legacy sales and unpaid owner balances turned into
a balanced journal in the surviving company's accounting codes.

Inputs are the legacy system's ledgers:

* lease sales (``lease_sale_ref, property_id, product, quantity, gross,
  amount_received, amount_due``) and their components (``lease_sale_ref, component,
  component_amount, calc_compt_amount, we_remit_amt``);
* owner sales (``sale_id, owner_key, well_key, product, type_int, pay_code,
  check_no, quantity, gross, interest, gross_sales_ref, sale_date``) and their
  components (``sale_id, comp, comp_amt``). Owner and well keys are ``*``-separated;
  the second part is the number;
* cross-references from the legacy codes to the new ones: adjustment codes, pay
  codes with suspense reasons, products, interest types, owners and properties, and
  the properties booked on tier 50.

Components are aggregated per sale before any join, so no join multiplies a sale.
Cross-reference tables are joined by key; they hold one row per legacy code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellbooks.functions import instant, split_key
from wellbooks.plans import defaults

# Lease components that are production taxes and volume taxes; all others are deductions.
PRODUCTION_TAX_COMPONENTS = ("SEV", "SEV1")
VOLUME_TAX_COMPONENTS = ("TXC", "TXC1")
# New adjustment codes: 10 is a deduction, PR a production tax; any other code is a volume tax.
DEDUCTION_CODE = "10"
PRODUCTION_TAX_CODE = "PR"
# Legacy product whose quantities are gallons, converted to barrels (42 gallons each).
NGL_PRODUCT = "NGL"
GALLONS_PER_BARREL = 42
# Legacy product letters for gas and oil, which carry fixed quality defaults.
GAS_PRODUCT, OIL_PRODUCT = "G", "O"
# Pay code whose balances go to batch 1 and its account; all others go to batch 2.
BATCH_ONE_PAY_CODE = "1"
BATCH_ONE_ACCOUNT, BATCH_TWO_ACCOUNT = "0205.0001.00", "0205.0005.00"
# Products measured in barrels; all others in thousand cubic feet.
BARREL_PRODUCTS = ("100", "300", "400")
# Products whose second tax is the federal tax; all others carry the regular tax.
FEDERAL_TAX_PRODUCTS = ("200", "400")
# Conversion accounting month, converting user and the dummy owner taking the offsets.
CONVERSION_MONTH = dt.date(2020, 3, 1)
CONVERSION_USER = "MERGER_CONV"
OFFSET_USER = "CONV"
OFFSET_OWNER = "CONV"

# The journal import layout of the new system, in order: 93 columns.
JOURNAL_COLUMNS = [
    "process_queue_id", "process_step_queue_id", "manl_je_no", "bch_no", "oper_bus_seg_cd", "orig_bus_unit_cd",
    "acct_no", "trans_amt", "trans_qty", "bus_seg_std_trans_vol", "trans_val_amt", "trans_dtl_explanation",
    "grs_amt", "grs_qty", "maj_prod_cd", "prod_cd", "disp_cd", "chk_no", "vol_class_cd", "vol_src_cd",
    "vol_freq_cd", "btu_fact", "btu_basis_cd", "std_pres", "std_grv", "ownr_ba_no", "ownr_ba_sub",
    "ownr_int_type_cd", "ownr_int_type_seq_no", "ownr_int_dec", "ctr_pty_no", "ctr_pty_sub", "pdcr_ba_no",
    "pdcr_ba_sub", "chk_dt", "uom_cd", "cash_rcpt_dt", "susp_rsn_cd", "ctr_no", "ctr_type_cd", "prop_no",
    "do_type_cd", "do_maj_prod_cd", "tier", "well_no", "compl_no", "orig_mp_no", "orig_mp_type", "inv_no",
    "inv_dt", "pay_cd", "sales_mp_no", "prdn_dt", "st_cd", "ctry_cd", "tax_auth_ba_no", "tax_auth_ba_sub",
    "ownr_bal_dec", "rmitr_no", "rmitr_sub", "rmitr_chk_no", "svc_ctr_no", "ownr_pvr_vol", "grs_pvr_vol",
    "mmbtu_ownr_vol", "mmbtu_grs_vol", "download_gl_intfc_fl", "tot_sev_tax_net_amt", "tot_sev_tax_lse_grs_amt",
    "tot_adj_ctgy_net_amt", "tot_adj_ctgy_lse_grs_amt", "tot_sev_tax_reimb_net_amt",
    "tot_sev_tax_reimb_lse_grs_amt", "sev_tax_type_cd_1", "tax_net_amt_1", "tax_lse_grs_amt_1",
    "lse_grs_taxable_amt_1", "reimb_net_amt_1", "reimb_lse_grs_amt_1", "sev_tax_type_cd_2", "tax_net_amt_2",
    "tax_lse_grs_amt_2", "lse_grs_taxable_amt_2", "reimb_net_amt_2", "reimb_lse_grs_amt_2", "adj_ctgy_cd_1",
    "dduc_reimb_cd_1", "adj_net_amt_1", "adj_lse_grs_amt_1", "cur_cd", "updt_user", "updt_dt", "acctg_mth",
]
MONEY = "decimal(18,2)"
QUANTITY = "decimal(18,4)"
_NUMERIC = {"bch_no": "int", "trans_amt": MONEY, "trans_qty": QUANTITY, "trans_val_amt": MONEY, "grs_amt": MONEY,
            "grs_qty": QUANTITY, "ownr_int_dec": "decimal(18,10)", "ownr_bal_dec": "decimal(18,10)", "tier": "int",
            "tot_sev_tax_net_amt": MONEY, "tot_sev_tax_lse_grs_amt": MONEY, "tot_adj_ctgy_net_amt": MONEY,
            "tot_adj_ctgy_lse_grs_amt": MONEY, "tot_sev_tax_reimb_net_amt": MONEY,
            "tot_sev_tax_reimb_lse_grs_amt": MONEY, "tax_net_amt_1": MONEY, "tax_lse_grs_amt_1": MONEY,
            "lse_grs_taxable_amt_1": MONEY, "reimb_net_amt_1": MONEY, "reimb_lse_grs_amt_1": MONEY,
            "tax_net_amt_2": MONEY, "tax_lse_grs_amt_2": MONEY, "lse_grs_taxable_amt_2": MONEY,
            "reimb_net_amt_2": MONEY, "reimb_lse_grs_amt_2": MONEY, "adj_net_amt_1": MONEY,
            "adj_lse_grs_amt_1": MONEY, "updt_dt": "timestamp_ntz", "acctg_mth": "date", "prdn_dt": "date",
            "bus_seg_std_trans_vol": QUANTITY, "btu_fact": "decimal(9,4)"}


def _barrels(quantity: Column, product: Column) -> Column:
    return F.when(product == NGL_PRODUCT, quantity / GALLONS_PER_BARREL).otherwise(quantity)


def _sum_when(cond: Column, amount: Column) -> Column:
    return F.sum(F.when(cond, F.coalesce(amount, F.lit(0))).otherwise(F.lit(0)))


def lease_sales_rollup(lease_sales: DataFrame, lease_components: DataFrame) -> DataFrame:
    """Per legacy lease sale: value, barrels, and its deduction, production-tax,
    volume-tax and total-tax buckets."""
    comp = F.col("component")
    taxes = PRODUCTION_TAX_COMPONENTS + VOLUME_TAX_COMPONENTS
    buckets = (lease_components.groupBy("lease_sale_ref").agg(
        _sum_when(~comp.isin(*taxes), F.coalesce("component_amount", "calc_compt_amount")).alias("lse_adj_amt"),
        _sum_when(comp.isin(*PRODUCTION_TAX_COMPONENTS), F.col("component_amount")).alias("lse_pr_tax_amt"),
        _sum_when(comp.isin(*VOLUME_TAX_COMPONENTS), F.col("component_amount")).alias("lse_vol_tax_amt"),
        _sum_when(comp.isin(*taxes), F.col("component_amount")).alias("lst_tot_tax_amt"),
        F.sum(F.coalesce("we_remit_amt", F.lit(0))).alias("remitted_taxes")))
    sales = lease_sales.select("lease_sale_ref", F.col("gross").alias("gross_val"),
                               _barrels(F.col("quantity"), F.col("product")).alias("gross_qty"),
                               "property_id", "product", F.col("amount_received").alias("prop_net_amt"),
                               F.col("amount_due").alias("prop_amt_due"))
    return (sales.join(buckets, "lease_sale_ref", "left")
            .fillna(0, subset=["lse_adj_amt", "lse_pr_tax_amt", "lse_vol_tax_amt", "lst_tot_tax_amt",
                               "remitted_taxes"]))


def unpaid_owner_sales(owner_sales: DataFrame) -> DataFrame:
    """Owner sales still owed: no cheque (blank, not NULL) and a pay code that neither
    starts with X nor is VOC."""
    pay = F.col("pay_code")
    return owner_sales.filter((F.length(F.rtrim("check_no")) < 1) & ~pay.startswith("X") & (pay != "VOC"))


def owner_suspense_rollup(owner_sales: DataFrame, owner_components: DataFrame, adj_xref: DataFrame,
                          pay_xref: DataFrame, prod_xref: DataFrame, int_xref: DataFrame) -> DataFrame:
    """Unpaid owner balances in the new codes, one row per legacy owner sale.

    Components are mapped to new adjustment codes: 10 is a deduction, PR a production
    tax and any other mapped code a volume tax. Net is gross less every component,
    so an unmapped component lowers the net without filling a bucket.
    """
    mapped = owner_components.join(adj_xref, owner_components["comp"] == adj_xref["legacy_adj"], "left")
    code = F.col("new_adj")
    comps = mapped.groupBy("sale_id").agg(
        _sum_when(code != DEDUCTION_CODE, F.col("comp_amt")).alias("tot_tax_grs_amt"),
        _sum_when(code == DEDUCTION_CODE, F.col("comp_amt")).alias("tot_adj_grs_amt"),
        _sum_when(code == PRODUCTION_TAX_CODE, F.col("comp_amt")).alias("pr_tax"),
        _sum_when(~code.isin(PRODUCTION_TAX_CODE, DEDUCTION_CODE), F.col("comp_amt")).alias("vol_tax"),
        F.sum(F.coalesce("comp_amt", F.lit(0))).alias("_all_comps"))
    sales = (unpaid_owner_sales(owner_sales)
             .join(pay_xref, F.col("pay_code") == pay_xref["legacy_pay_code"], "left")
             .join(prod_xref, F.col("product") == prod_xref["legacy_product"], "left")
             .join(int_xref, F.col("type_int") == int_xref["legacy_int_type"], "left")
             .join(comps, "sale_id", "left"))
    zero = F.lit(0)
    return sales.select(
        "sale_id", split_key("owner_key", 2).alias("ba_no"), "interest", "new_pay_cd", "new_susp_rsn",
        split_key("well_key", 2).alias("well_id"), "new_prod", "product",
        _barrels(F.col("quantity"), F.col("product")).alias("quantity"), "new_int_type", "gross",
        F.coalesce("tot_tax_grs_amt", zero).alias("tot_tax_grs_amt"),
        F.coalesce("tot_adj_grs_amt", zero).alias("tot_adj_grs_amt"),
        F.coalesce("pr_tax", zero).alias("pr_tax"), F.coalesce("vol_tax", zero).alias("vol_tax"),
        F.coalesce("tot_adj_grs_amt", zero).alias("adj"),
        (F.coalesce("gross", zero) - F.coalesce("_all_comps", zero)).alias("ownr_net"),
        "gross_sales_ref", "sale_date")


def _typed(cols: dict[str, Column]) -> list[Column]:
    out = []
    for name in JOURNAL_COLUMNS:
        c = cols.get(name, F.lit(None))
        out.append(c.cast(_NUMERIC.get(name, "string")).alias(name))
    return out


def owner_journal_lines(owners: DataFrame, leases: DataFrame, ba_xref: DataFrame, prop_xref: DataFrame,
                        tier_props: DataFrame, month: dt.date, as_of: dt.datetime) -> DataFrame:
    """One journal line per unpaid owner sale, amounts and quantities negated."""
    tier = tier_props.select(F.col("legacy_prop_no").alias("_tier_prop")).distinct().withColumn("_t50", F.lit(True))
    j = (owners.join(ba_xref, owners["ba_no"] == ba_xref["legacy_ba_no"], "left")
         .join(leases.select("lease_sale_ref", "gross_val", "gross_qty", "lse_pr_tax_amt", "lse_vol_tax_amt",
                             "lse_adj_amt"), F.col("gross_sales_ref") == F.col("lease_sale_ref"), "left")
         .join(prop_xref, F.col("well_id") == prop_xref["legacy_prop_no"], "left")
         .join(tier, F.col("legacy_prop_no") == F.col("_tier_prop"), "left"))
    batch_one = F.col("new_pay_cd") == BATCH_ONE_PAY_CODE
    prod = F.col("new_prod")
    gas, oil = F.col("product") == GAS_PRODUCT, F.col("product") == OIL_PRODUCT
    cols = {
        "bch_no": F.when(batch_one, 1).otherwise(2), "oper_bus_seg_cd": F.lit(defaults.CONVERSION_SEGMENT), "orig_bus_unit_cd": F.lit("001"),
        "acct_no": F.when(batch_one, BATCH_ONE_ACCOUNT).otherwise(BATCH_TWO_ACCOUNT),
        "trans_amt": -F.col("ownr_net"), "trans_qty": -F.col("quantity"),
        "trans_val_amt": F.coalesce(-F.col("gross"), F.lit(0)),
        "grs_amt": -F.coalesce("gross_val", F.lit(0)), "grs_qty": -F.coalesce("gross_qty", F.lit(0)),
        "maj_prod_cd": F.when(prod.isNull(), "100").otherwise(F.concat(F.substring(prod, 1, 1), F.lit("00"))),
        "prod_cd": F.coalesce(prod, F.lit("100")), "disp_cd": F.lit("03"), "vol_class_cd": F.lit("A"),
        "btu_fact": F.when(gas, 1), "btu_basis_cd": F.when(gas, "W"), "std_pres": F.when(gas, "14.65"),
        "std_grv": F.when(oil, "40"), "ownr_ba_no": F.col("new_ba_no"), "ownr_ba_sub": F.col("new_ba_sub"),
        "ownr_int_type_cd": F.col("new_int_type"), "ownr_int_type_seq_no": F.lit("1"),
        "ownr_int_dec": F.col("interest"),
        "uom_cd": F.when(prod.isin(*BARREL_PRODUCTS), "BBL").otherwise("MCF"), "susp_rsn_cd": F.col("new_susp_rsn"),
        "prop_no": F.col("new_prop_no"), "do_type_cd": F.lit("REV"), "do_maj_prod_cd": F.lit("ALL"),
        "tier": F.when(F.col("_t50").isNull(), 1).otherwise(50), "well_no": F.col("new_prop_no"),
        "compl_no": F.lit("1"), "pay_cd": F.col("new_pay_cd"), "prdn_dt": F.trunc("sale_date", "month"),
        "st_cd": F.lit("42"), "ctry_cd": F.lit("US"), "ownr_bal_dec": F.col("interest"),
        "download_gl_intfc_fl": F.lit("Y"), "tot_sev_tax_net_amt": F.col("tot_tax_grs_amt"),
        "tot_sev_tax_lse_grs_amt": F.coalesce(F.col("lse_pr_tax_amt") + F.col("lse_vol_tax_amt"), F.lit(0)),
        "tot_adj_ctgy_net_amt": F.col("adj"), "tot_adj_ctgy_lse_grs_amt": F.coalesce("lse_adj_amt", F.lit(0)),
        "tot_sev_tax_reimb_net_amt": F.lit(0), "tot_sev_tax_reimb_lse_grs_amt": F.lit(0),
        "sev_tax_type_cd_1": F.lit("PR"), "tax_net_amt_1": F.col("pr_tax"), "tax_lse_grs_amt_1": F.lit(0),
        "lse_grs_taxable_amt_1": F.lit(0), "reimb_net_amt_1": F.lit(0), "reimb_lse_grs_amt_1": F.lit(0),
        "sev_tax_type_cd_2": F.when(prod.isin(*FEDERAL_TAX_PRODUCTS), "FE").otherwise("RG"),
        "tax_net_amt_2": F.col("vol_tax"), "tax_lse_grs_amt_2": F.col("lse_vol_tax_amt"),
        "lse_grs_taxable_amt_2": F.lit(0), "reimb_net_amt_2": F.lit(0), "reimb_lse_grs_amt_2": F.lit(0),
        "adj_ctgy_cd_1": F.lit("10"), "dduc_reimb_cd_1": F.lit("D"), "adj_net_amt_1": F.col("adj"),
        "adj_lse_grs_amt_1": F.col("lse_adj_amt"), "cur_cd": F.lit("USD"), "updt_user": F.lit(CONVERSION_USER),
        "updt_dt": instant(as_of), "acctg_mth": F.lit(month),
    }
    return j.select(*_typed(cols))


def offset_lines(lines: DataFrame, month: dt.date, as_of: dt.datetime) -> DataFrame:
    """One line per batch and account to the dummy owner, negating the batch's totals.

    Amount and quantity then balance to zero; the value column carries the negated
    net amount, as the conversion prescribes.
    """
    totals = lines.groupBy("bch_no", "acct_no").agg(
        F.max("oper_bus_seg_cd").alias("oper_bus_seg_cd"), F.max("orig_bus_unit_cd").alias("orig_bus_unit_cd"),
        (-F.sum("trans_amt")).alias("trans_amt"), (-F.sum("trans_qty")).alias("trans_qty"),
        F.max("bus_seg_std_trans_vol").alias("bus_seg_std_trans_vol"), F.max("prop_no").alias("prop_no"))
    cols = {
        "bch_no": F.col("bch_no"), "oper_bus_seg_cd": F.col("oper_bus_seg_cd"),
        "orig_bus_unit_cd": F.col("orig_bus_unit_cd"), "acct_no": F.col("acct_no"),
        "trans_amt": F.col("trans_amt"), "trans_qty": F.col("trans_qty"),
        "bus_seg_std_trans_vol": F.col("bus_seg_std_trans_vol"), "trans_val_amt": F.col("trans_amt"),
        "maj_prod_cd": F.lit("100"), "prod_cd": F.lit("100"), "disp_cd": F.lit("03"), "std_grv": F.lit("40"),
        "ownr_ba_no": F.lit(OFFSET_OWNER), "ownr_ba_sub": F.lit("1"), "ownr_int_type_cd": F.lit("RI"),
        "ownr_int_type_seq_no": F.lit("1"), "ownr_int_dec": F.lit(1), "uom_cd": F.lit("BBL"),
        "susp_rsn_cd": F.lit("N4"), "prop_no": F.col("prop_no"), "do_type_cd": F.lit("REV"),
        "do_maj_prod_cd": F.lit("ALL"), "tier": F.lit(1), "well_no": F.lit("2"), "compl_no": F.lit("1"),
        "pay_cd": F.lit("2"), "prdn_dt": F.lit(month), "st_cd": F.lit("42"), "ctry_cd": F.lit("US"),
        "ownr_bal_dec": F.lit(1), "cur_cd": F.lit("USD"), "updt_user": F.lit(OFFSET_USER),
        "updt_dt": instant(as_of), "acctg_mth": F.lit(month),
    }
    return totals.select(*_typed(cols))


def write_conversion_journal(owners: DataFrame, leases: DataFrame, ba_xref: DataFrame, prop_xref: DataFrame,
                             tier_props: DataFrame, path: str, month: dt.date = CONVERSION_MONTH,
                             as_of: dt.datetime | None = None) -> DataFrame:
    """Write the owner lines, then append the offsets computed from the stored lines,
    so the owner lines are computed once. Returns the stored journal."""
    at = as_of or dt.datetime.now().replace(second=0, microsecond=0)
    spark = owners.sparkSession
    owner_journal_lines(owners, leases, ba_xref, prop_xref, tier_props, month, at).write.mode("overwrite").parquet(path)
    offset_lines(spark.read.parquet(path), month, at).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def journal_conversion(owners: DataFrame, leases: DataFrame, ba_xref: DataFrame, prop_xref: DataFrame,
                       tier_props: DataFrame, month: dt.date = CONVERSION_MONTH,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """The balanced conversion journal: owner lines plus one offset per batch and account."""
    at = as_of or dt.datetime.now().replace(second=0, microsecond=0)
    lines = owner_journal_lines(owners, leases, ba_xref, prop_xref, tier_props, month, at)
    return lines.unionByName(offset_lines(lines, month, at))
