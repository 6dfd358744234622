"""Monthly statements: operating results per property, owner settlements, and severance-tax returns.

Revenue, taxes and costs have different grains. Each is brought to the statement's key by
itself, and the parts are stacked and summed once, so nothing is multiplied by a join and
properties or owners with a large share of all lines are summed before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbooks.functions import first_of_month, norm, row_digest, zero_if_null
from wellbooks.operators.joins import in_small_parts
from wellbooks.plans import defaults
from wellbooks.plans.billing import COST_COLUMNS, JOINT_INTEREST_BILLING_SQL, is_cost, joint_interest_billing
from wellbooks.sources import table_scan


def taxed_lines(revenue_line: DataFrame, revenue_tax: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Distinct revenue lines with ``columns`` and ``tax``, the taxes and reimbursements of their run and
    transaction. Every tax row counts once per distinct line it belongs to; lines without any have tax 0."""
    key = ["rvnu_run_id", "trans_no"]
    lines = in_small_parts(revenue_line.select(*key, *columns, row_digest(revenue_line).alias("_row")), *key).distinct()
    taxes = (in_small_parts(revenue_tax, *key).groupBy(*key)
             .agg(F.sum(zero_if_null("act_ownr_tax_amt") + zero_if_null("act_ownr_tax_reimb_amt")).alias("tax")))
    return lines.join(taxes, key, "left").drop("_row").fillna(0, ["tax"])


# ---------------------------------------------------------------- operating statement

def lease_operating_statement(revenue_line: DataFrame, revenue_tax: DataFrame, journal_line: DataFrame) -> DataFrame:
    """Revenue, taxes, deductions, costs by kind and operating margin per property and month.

    A month appears if it has revenue or costs; the side without rows is 0.
    """
    key = ["prop_no", "acctg_mth"]
    sold = taxed_lines(revenue_line, revenue_tax, [norm("prop_no").alias("prop_no"), "acctg_mth", F.col("act_ownr_grs_amt").alias("revenue"),
                                                   F.col("act_ownr_trans_amt").alias("deductions")])
    spent = journal_line.filter(F.col("prop_no").isNotNull() & is_cost()).select(
        norm("prop_no").alias("prop_no"), F.col("dateacct").alias("acctg_mth"), *[F.when(is_cost(c), F.col("amount")).alias(c) for c in COST_COLUMNS])
    types = {"revenue": "decimal(23,2)", "tax": "decimal(24,2)", "deductions": "decimal(23,2)", **dict.fromkeys(COST_COLUMNS, "decimal(23,2)")}
    sums = (sold.select(*key, "revenue", "tax", "deductions").unionByName(spent, allowMissingColumns=True).groupBy(*key)
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in types.items()]))
    margin = F.col("revenue") - F.col("tax") + F.col("deductions") - F.col("operating_cost") - F.col("workover_cost")
    return sums.withColumn("margin", margin.cast("decimal(28,2)"))


def run_lease_operating_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return lease_operating_statement(table_scan(spark, data_dir, "revenue_line"), table_scan(spark, data_dir, "revenue_tax"),
                                     table_scan(spark, data_dir, "journal_line", ["prop_no", "dateacct", "keyfull", "amount"]))


_TAXED_SQL = """
l AS (SELECT DISTINCT * FROM revenue_line),
x AS (SELECT l.*, coalesce((SELECT sum(coalesce(act_ownr_tax_amt, 0) + coalesce(act_ownr_tax_reimb_amt, 0)) FROM revenue_tax t
                            WHERE t.rvnu_run_id = l.rvnu_run_id AND t.trans_no = l.trans_no), 0) AS tax FROM l)"""
LEASE_OPERATING_STATEMENT_SQL = rf"""
WITH {_TAXED_SQL},
r AS (SELECT upper(trim(prop_no)) AS prop_no, acctg_mth, sum(coalesce(act_ownr_grs_amt, 0)) AS revenue, sum(tax) AS tax,
             sum(coalesce(act_ownr_trans_amt, 0)) AS deductions FROM x GROUP BY 1, 2),
j AS (SELECT upper(trim(prop_no)) AS prop_no, dateacct AS acctg_mth, substr(keyfull, 11, 2) AS cc, coalesce(amount, 0) AS amount FROM journal_line
      WHERE prop_no IS NOT NULL AND regexp_full_match(keyfull, '[0-9]{{4}}\.[0-9]{{4}}\.(0[1-58]|2[0-2]|3[1-7])')),
c AS (SELECT prop_no, acctg_mth, sum(CASE WHEN cc = '04' THEN amount ELSE 0 END) AS operating_cost,
             sum(CASE WHEN cc = '05' THEN amount ELSE 0 END) AS workover_cost,
             sum(CASE WHEN cc NOT IN ('04', '05', '08') THEN amount ELSE 0 END) AS capital_cost,
             sum(CASE WHEN cc = '08' THEN amount ELSE 0 END) AS abandonment_cost FROM j GROUP BY 1, 2),
s AS (SELECT prop_no, acctg_mth, coalesce(revenue, 0) AS revenue, coalesce(tax, 0) AS tax, coalesce(deductions, 0) AS deductions,
             coalesce(operating_cost, 0) AS operating_cost, coalesce(workover_cost, 0) AS workover_cost, coalesce(capital_cost, 0) AS capital_cost,
             coalesce(abandonment_cost, 0) AS abandonment_cost FROM r FULL JOIN c USING (prop_no, acctg_mth))
SELECT *, revenue - tax + deductions - operating_cost - workover_cost AS margin FROM s
"""


# ---------------------------------------------------------------- owner settlement

def carry_forward(months: DataFrame, owner: str, month: str, net: str, minimum: Decimal) -> DataFrame:
    """Add paid and carried: an owner's net of each month is added to what was carried before, and all of
    it is paid once it reaches ``minimum``. One row per owner and month, so an owner's list is as long as the calendar."""
    money = "decimal(38,2)"
    rest = [c for c in months.columns if c not in (owner, month)]
    row = F.struct(F.col(month), *rest)
    due = f"CAST(s.carried + x.{net} AS {money})"
    paid = f"IF({due} >= {minimum}, {due}, CAST(0 AS {money}))"
    entry = f"named_struct({', '.join(f'{c!r}, x.{c}' for c in [month, *rest])}, 'paid', {paid}, 'carried', CAST({due} - {paid} AS {money}))"
    kinds = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in (months.schema[c] for c in [month, *rest]))
    start = f"named_struct('rows', CAST(array() AS array<struct<{kinds}, paid: {money}, carried: {money}>>), 'carried', CAST(0 AS {money}))"
    step = f"named_struct('rows', concat(s.rows, array({entry})), 'carried', CAST({due} - {paid} AS {money}))"
    return (months.groupBy(owner).agg(F.array_sort(F.collect_list(row)).alias("_m"))
            .select(owner, F.expr(f"inline(aggregate(_m, {start}, (s, x) -> {step}, s -> s.rows))")))


def owner_payment_run(revenue_line: DataFrame, revenue_run: DataFrame, revenue_tax: DataFrame, journal_line: DataFrame, ownership: DataFrame,
                      minimum: Decimal) -> DataFrame:
    """Monthly settlement per owner: posted revenue less taxes, deductions and billed costs, paid once the
    balance carried forward reaches ``minimum``."""
    posted = revenue_run.filter(norm("rvnu_stat_cd") == "PST").select("rvnu_run_id").distinct()
    sold = taxed_lines(revenue_line.join(posted, "rvnu_run_id", "left_semi"), revenue_tax, [
        norm("ownr_ba_no").alias("ba_no"), first_of_month("acctg_mth").alias("acctg_mth"), F.col("act_ownr_grs_amt").alias("revenue"),
        F.col("act_ownr_trans_amt").alias("deductions")])
    billed = (joint_interest_billing(journal_line, ownership).filter(F.col("ba_no").isNotNull())
              .select("ba_no", first_of_month("dateacct").alias("acctg_mth"), F.col("amount").alias("billed")))
    types = {"revenue": "decimal(23,2)", "tax": "decimal(24,2)", "deductions": "decimal(23,2)", "billed": "decimal(33,2)"}
    months = (sold.drop("rvnu_run_id", "trans_no").unionByName(billed, allowMissingColumns=True).groupBy("ba_no", "acctg_mth")
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in types.items()]))
    net = (F.col("revenue") - F.col("tax") + F.col("deductions") - F.col("billed")).cast("decimal(38,2)")
    return carry_forward(months.withColumn("net", net), "ba_no", "acctg_mth", "net", minimum)


def run_owner_payment_run(spark: SparkSession, data_dir: str, minimum: Decimal = defaults.MINIMUM_PAYMENT) -> DataFrame:
    names = ("revenue_line", "revenue_run", "revenue_tax", "journal_line", "ownership")
    return owner_payment_run(*[table_scan(spark, data_dir, n) for n in names], minimum)


OWNER_MONTHLY_NET_SQL = f"""
WITH {_TAXED_SQL},
b AS ({JOINT_INTEREST_BILLING_SQL}),
u AS (SELECT upper(trim(ownr_ba_no)) AS ba_no, date_trunc('month', acctg_mth) AS acctg_mth, coalesce(act_ownr_grs_amt, 0) AS revenue, tax,
             coalesce(act_ownr_trans_amt, 0) AS deductions, 0 AS billed
      FROM x WHERE rvnu_run_id IN (SELECT rvnu_run_id FROM revenue_run WHERE upper(trim(rvnu_stat_cd)) = 'PST')
      UNION ALL SELECT ba_no, date_trunc('month', dateacct), 0, 0, 0, amount FROM b WHERE ba_no IS NOT NULL)
SELECT ba_no, CAST(acctg_mth AS DATE) AS acctg_mth, sum(revenue) AS revenue, sum(tax) AS tax, sum(deductions) AS deductions, sum(billed) AS billed,
       sum(revenue) - sum(tax) + sum(deductions) - sum(billed) AS net
FROM u GROUP BY 1, 2
"""


# ---------------------------------------------------------------- severance tax

RETURN_KEY = ["acctg_mth", "st_cd", "prop_no", "maj_prod_cd", "uom_cd", "sev_tax_type_cd", "prdn_dt"]


def severance_tax_return(revenue_line: DataFrame, revenue_tax: DataFrame, property_master: DataFrame, purchasers: Mapping[str, dt.date]) -> DataFrame:
    """Value, volume and tax per state, property, product, unit and tax type of production sold to
    ``purchasers`` from the month on since which the company pays their tax itself.

    A line's value counts once per tax type, however many tax rows of the type it has; its taxes all count.
    """
    buyer, self_paid = norm("rmitr_no"), F.lit(False)
    for number, since in purchasers.items():
        self_paid = self_paid | ((buyer == number.strip().upper()) & (F.col("prdn_dt") >= F.lit(since)))
    sold = revenue_line.filter(self_paid)
    lines = sold.select("rvnu_run_id", "trans_no", "acctg_mth", norm("prop_no").alias("prop_no"), norm("maj_prod_cd").alias("maj_prod_cd"),
                        norm("uom_cd").alias("uom_cd"), "prdn_dt", "act_ownr_grs_amt", "act_ownr_grs_vol", row_digest(revenue_line).alias("_row")).distinct()
    taxes = (revenue_tax.groupBy("rvnu_run_id", "trans_no", norm("sev_tax_type_cd").alias("sev_tax_type_cd"))
             .agg(F.sum(zero_if_null("act_ownr_tax_amt") + zero_if_null("act_ownr_tax_reimb_amt")).alias("tax")))
    states = property_master.groupBy(norm("prop_no").alias("prop_no")).agg(F.min(norm("st_cd")).alias("st_cd"))
    return (lines.join(taxes, ["rvnu_run_id", "trans_no"]).join(states, "prop_no", "left").groupBy(*RETURN_KEY)
            .agg(F.sum(zero_if_null("act_ownr_grs_amt")).cast("decimal(23,2)").alias("value"),
                 F.sum(zero_if_null("act_ownr_grs_vol")).cast("decimal(23,2)").alias("volume"), F.sum("tax").cast("decimal(24,2)").alias("tax")))


def run_severance_tax_return(spark: SparkSession, data_dir: str, purchasers: Mapping[str, dt.date] = defaults.SELF_PAID_PURCHASERS) -> DataFrame:
    return severance_tax_return(table_scan(spark, data_dir, "revenue_line"), table_scan(spark, data_dir, "revenue_tax"),
                                table_scan(spark, data_dir, "property_master", ["prop_no", "st_cd"]), purchasers)


SEVERANCE_TAX_RETURN_SQL = f"""
WITH b(no, since) AS (VALUES {', '.join(f"('{n}', DATE '{d}')" for n, d in defaults.SELF_PAID_PURCHASERS.items())}),
l AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT r.* FROM revenue_line r JOIN b ON upper(trim(rmitr_no)) = b.no AND prdn_dt >= b.since)),
t AS (SELECT l.id, upper(trim(sev_tax_type_cd)) AS sev_tax_type_cd, sum(coalesce(act_ownr_tax_amt, 0) + coalesce(act_ownr_tax_reimb_amt, 0)) AS tax
      FROM l JOIN revenue_tax x ON x.rvnu_run_id = l.rvnu_run_id AND x.trans_no = l.trans_no GROUP BY 1, 2),
m AS (SELECT upper(trim(prop_no)) AS p, min(upper(trim(st_cd))) AS st_cd FROM property_master GROUP BY 1)
SELECT acctg_mth, m.st_cd, upper(trim(prop_no)) AS prop_no, upper(trim(maj_prod_cd)) AS maj_prod_cd, upper(trim(uom_cd)) AS uom_cd,
       sev_tax_type_cd, prdn_dt, sum(coalesce(act_ownr_grs_amt, 0)) AS value, sum(coalesce(act_ownr_grs_vol, 0)) AS volume, sum(tax) AS tax
FROM t JOIN l USING (id) LEFT JOIN m ON m.p = upper(trim(l.prop_no)) GROUP BY ALL
"""
