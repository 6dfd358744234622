"""Tax-rule rollover: when a property starts selling gas or NGL to certain purchasers,
its open revenue accounting rules and severance-tax rules for those products are
ended and reopened from a start date, the tax rules with new pay and report codes.

Both rule tables are effective-dated histories. The scope comes from
:func:`wellbooks.plans.revenue_checks.tax_rollover_scope`; it is one row per property
and product, so it joins the rule tables on their keys without multiplying rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellbooks.functions import OPEN_END, instant, is_open, norm

# Codes the reopened tax rules carry: taxes paid by the purchaser, reported on form 1.
ROLLOVER_PAY_CODE = "Y"
ROLLOVER_REPORT_CODE = "1"
ROLLED_PRODUCTS = ("200", "400")
ROLLED_TAXES = ("PR", "FE")
# Only revenue rules roll over.
REVENUE_RULE = "REV"
ACCOUNTING_RULE_COLUMNS = ["prop_no", "maj_prod_cd", "do_type_cd", "pay_cd", "rpt_cd", "eff_dt_from", "eff_dt_to"]
TAX_RULE_COLUMNS = ["prop_no", "maj_prod_cd", "sev_tax_type_cd", "pay_cd", "rpt_cd", "eff_dt_from", "eff_dt_to"]


def _roll(rules: DataFrame, scope: DataFrame, extra: Column, start: dt.datetime,
          successor_sets: dict[str, Column]) -> DataFrame:
    """Close the scoped open rules begun before ``start`` the day before it and add one
    distinct successor per closed rule from ``start``; other rows are unchanged."""
    scoped = (scope.select(F.col("prop_no").alias("_sp"), F.col("maj_prod_cd").alias("_sm")).distinct()
              .withColumn("_scoped", F.lit(True)))
    marked = rules.join(scoped, (norm(rules["prop_no"]) == F.col("_sp")) & (rules["maj_prod_cd"] == F.col("_sm")),
                        "left").drop("_sp", "_sm")
    hit = (F.col("_scoped").isNotNull() & extra & is_open("eff_dt_to")
           & (F.col("eff_dt_from") < instant(start)))
    marked = marked.withColumn("_hit", F.coalesce(hit, F.lit(False))).drop("_scoped")
    kept = marked.withColumn("eff_dt_to", F.when(F.col("_hit"), instant(start - dt.timedelta(days=1)))
                             .otherwise(F.col("eff_dt_to")))
    successors = (marked.filter(F.col("_hit"))
                  .withColumns({"eff_dt_from": instant(start), "eff_dt_to": instant(OPEN_END), **successor_sets})
                  .distinct())
    return kept.unionByName(successors).drop("_hit")


def tax_rule_rollover(accounting_rules: DataFrame, tax_rules: DataFrame, scope: DataFrame, start: dt.datetime,
                      pay_cd: str = ROLLOVER_PAY_CODE, rpt_cd: str = ROLLOVER_REPORT_CODE
                      ) -> tuple[DataFrame, DataFrame]:
    """(accounting rules, tax rules) after the rollover.

    Open revenue accounting rules of scoped properties and products reopen unchanged
    from ``start``; open production and fee tax rules reopen with ``pay_cd`` and
    ``rpt_cd``. A property in scope has both its gas and its NGL rules rolled. Rules that
    already begin on or after ``start`` are left alone, so a rerun adds nothing.
    """
    scope = scope.select("prop_no", F.explode(F.array(*map(F.lit, ROLLED_PRODUCTS))).alias("maj_prod_cd"))
    rules = _roll(accounting_rules, scope, norm("do_type_cd") == REVENUE_RULE, start, {})
    taxes = _roll(tax_rules, scope, norm("sev_tax_type_cd").isin(*ROLLED_TAXES), start,
                  {"pay_cd": F.lit(pay_cd), "rpt_cd": F.lit(rpt_cd)})
    return rules, taxes


def rollover_result(rules: DataFrame, taxes: DataFrame) -> DataFrame:
    """Both rule tables in one frame, told apart by ``rule_kind``."""
    return (rules.withColumn("rule_kind", F.lit("ACCOUNTING"))
            .unionByName(taxes.withColumn("rule_kind", F.lit("TAX")), allowMissingColumns=True))
