"""Journal audit extracts, balancing entries and line numbering.

Workflow events are reduced to one approval and one posting event per batch before
they meet the journal lines, so the line join is many-to-one and never multiplies
lines or amounts, even when events tie on their time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbooks.functions import account_category, instant
from wellbooks.operators.aggregates import balancing_entries as add_balancing_entries
from wellbooks.operators.numbering import global_row_number
from wellbooks.sources import table_scan

SCHEDULER_USER = "svc_wfsched"
NO_DATE = dt.datetime(1900, 1, 1)


def latest_event(workflow_log: DataFrame, condition, prefix: str) -> DataFrame:
    """Per batch, the latest event matching ``condition`` that the scheduler account did not
    cause; ties on time go to the smaller user, events without a user last."""
    events = workflow_log.filter(condition & ~F.col("ad_user").eqNullSafe(F.lit(SCHEDULER_USER)))
    # Two grouped aggregations, both combined map-side, so a batch with very many
    # events never lands whole in one task: the latest time, then the smallest user at it.
    latest = events.groupBy("idbeowner").agg(F.max("created").alias("_at"))
    at_latest = events.join(latest, (events["idbeowner"] == latest["idbeowner"])
                            & (events["created"] == latest["_at"]), "left_semi")
    return (at_latest.groupBy("idbeowner").agg(F.min(F.struct(F.col("ad_user").isNull(), "ad_user", "created")).alias("_e"))
            .select(F.col("idbeowner").alias(f"{prefix}_batch"),
                    F.col("_e.created").alias(f"{prefix}_at"), F.col("_e.ad_user").alias(f"{prefix}_user")))


def journal_population(journal_line: DataFrame, workflow_log: DataFrame,
                       batch_keys: Sequence[str] | None = None, month: dt.date | None = None,
                       entities: Sequence[str] | None = None) -> DataFrame:
    """Audit extract: one row per journal line with batch name, account parts and
    category, approver, poster, vendor, invoice and rebill flag."""
    lines = journal_line
    if batch_keys is not None:
        lines = lines.filter(F.col("batchuserkey").isin(list(batch_keys)))
    if month is not None:
        lines = lines.filter(F.col("dateacct") == F.lit(month))
    if entities is not None:
        lines = lines.filter(F.col("entity_cd").isin(list(entities)))
    approval = latest_event(workflow_log, (F.col("origworkflowstatus") == 10) & (F.col("newworkflowstatus") == 70), "approve")
    posting = latest_event(workflow_log, F.col("newworkflowstatus").isin(90, 100), "post")
    joined = (lines
              .join(approval, lines["idbeowner"] == approval["approve_batch"], "left")
              .join(posting, lines["idbeowner"] == posting["post_batch"], "left"))
    return joined.select(
        "line_id",
        F.coalesce("batchuserkey", F.lit("NO BATCH NAME")).alias("batch_name"),
        F.left("keyfull", F.lit(4)).alias("general"),
        F.right(F.left("keyfull", F.lit(9)), F.lit(4)).alias("sub"),
        account_category("keyfull").alias("category"),
        F.coalesce("approve_at", instant(NO_DATE)).alias("approved_at"),
        F.coalesce("approve_user", F.lit("NO APPROVE USER")).alias("approve_user"),
        F.coalesce("post_at", instant(NO_DATE)).alias("posted_at"),
        F.coalesce("post_user", F.lit("NO POST USER")).alias("post_user"),
        F.coalesce("vendor_ba_no", "src_vendor_no", "vendor_ctr_no").alias("vendor"),
        F.coalesce("invoice_no", "src_invoice_no", "refnum").alias("invoice"),
        F.coalesce(F.col("src_dateacct") < F.col("dateacct"), F.lit(False)).alias("rebill"),
        "amount", "dateacct")


def run_journal_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return journal_population(table_scan(spark, data_dir, "journal_line"),
                              table_scan(spark, data_dir, "workflow_log"))


_CATEGORY_SQL = """CASE WHEN NOT regexp_full_match(coalesce(keyfull, ''), '[0-9]{4}\\.[0-9]{4}\\.[0-9]{2}') THEN 'NO ACCOUNT CATEGORY'
            WHEN right(keyfull, 2) = '00' THEN 'N/A'
            WHEN right(keyfull, 2) = '01' THEN 'DRILLING'
            WHEN right(keyfull, 2) IN ('02', '20', '21', '22') THEN 'COMPLETIONS'
            WHEN right(keyfull, 2) IN ('03', '31', '32', '33', '34', '35', '36', '37') THEN 'FACILITIES'
            WHEN right(keyfull, 2) = '04' THEN 'LEASE OPERATING EXPENSE'
            WHEN right(keyfull, 2) = '05' THEN 'WORKOVER'
            WHEN right(keyfull, 2) IN ('06', '61', '63') THEN 'CORPORATE'
            WHEN right(keyfull, 2) = '07' THEN 'G&G'
            WHEN right(keyfull, 2) = '08' THEN 'PLUG AND ABANDONMENT'
            ELSE 'NO ACCOUNT CATEGORY' END"""

JOURNAL_POPULATION_SQL = f"""
WITH a AS (SELECT idbeowner, created, ad_user, row_number() OVER (PARTITION BY idbeowner ORDER BY created DESC, ad_user) rn
           FROM workflow_log WHERE origworkflowstatus = 10 AND newworkflowstatus = 70 AND ad_user IS DISTINCT FROM 'svc_wfsched'),
p AS (SELECT idbeowner, created, ad_user, row_number() OVER (PARTITION BY idbeowner ORDER BY created DESC, ad_user) rn
      FROM workflow_log WHERE newworkflowstatus IN (90, 100) AND ad_user IS DISTINCT FROM 'svc_wfsched')
SELECT j.line_id, coalesce(j.batchuserkey, 'NO BATCH NAME') AS batch_name,
       left(j.keyfull, 4) AS general, right(left(j.keyfull, 9), 4) AS sub,
       {_CATEGORY_SQL} AS category,
       coalesce(a.created, TIMESTAMP '1900-01-01') AS approved_at, coalesce(a.ad_user, 'NO APPROVE USER') AS approve_user,
       coalesce(p.created, TIMESTAMP '1900-01-01') AS posted_at, coalesce(p.ad_user, 'NO POST USER') AS post_user,
       coalesce(vendor_ba_no, src_vendor_no, vendor_ctr_no) AS vendor,
       coalesce(invoice_no, src_invoice_no, refnum) AS invoice,
       coalesce(src_dateacct < dateacct, false) AS rebill, amount, dateacct
FROM journal_line j
LEFT JOIN a ON a.idbeowner = j.idbeowner AND a.rn = 1
LEFT JOIN p ON p.idbeowner = j.idbeowner AND p.rn = 1
"""


def batch_approval_status(workflow_log: DataFrame) -> DataFrame:
    """Per batch: its latest workflow state (latest time, then larger log id), event
    count and whether it was ever approved (10 to 70)."""
    latest = F.max_by(F.struct("newworkflowstatus", "ad_user", "created"), F.struct("created", "log_id"))
    return (workflow_log
            .groupBy("idbeowner")
            .agg(latest.alias("_last"), F.count(F.lit(1)).alias("events"),
                 F.max((F.col("origworkflowstatus") == 10) & (F.col("newworkflowstatus") == 70)).alias("approved"))
            .select("idbeowner", F.col("_last.newworkflowstatus").alias("status"),
                    F.col("_last.ad_user").alias("last_user"), F.col("_last.created").alias("last_at"),
                    "events", "approved"))


def run_batch_approval_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_approval_status(table_scan(spark, data_dir, "workflow_log"))


BATCH_APPROVAL_STATUS_SQL = """
SELECT idbeowner, arg_max({'s': newworkflowstatus, 'u': ad_user}, (created, log_id)).s AS status,
       arg_max({'s': newworkflowstatus, 'u': ad_user}, (created, log_id)).u AS last_user,
       MAX(created) AS last_at, COUNT(*) AS events,
       bool_or(origworkflowstatus = 10 AND newworkflowstatus = 70) AS approved
FROM workflow_log GROUP BY idbeowner
"""


def journal_account_category_summary(journal_line: DataFrame) -> DataFrame:
    """Journal amounts and line counts per accounting month, entity and account category."""
    return (journal_line
            .groupBy("dateacct", "entity_cd", account_category("keyfull").alias("category"))
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(23,2)").alias("amount"),
                 F.count(F.lit(1)).alias("lines")))


def run_journal_account_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return journal_account_category_summary(table_scan(spark, data_dir, "journal_line"))


JOURNAL_ACCOUNT_CATEGORY_SUMMARY_SQL = f"""
SELECT dateacct, entity_cd, {_CATEGORY_SQL} AS category,
       CAST(coalesce(SUM(amount), 0) AS DECIMAL(23,2)) AS amount, COUNT(*) AS lines
FROM journal_line GROUP BY 1, 2, 3
"""


def balancing_entries(lines: DataFrame, keys: Sequence[str] = ("idbeowner", "keyfull"),
                      amount: str = "amount", owner: str = "DUMMY OFFSET") -> DataFrame:
    """Every line as is plus one offset per group of ``keys`` whose amounts do not sum
    to zero, so each group sums to exactly zero. NULL amounts count as zero.

    Offsets come from a grouped sum (one row per group), so the extra rows never
    exceed the number of groups and no group is collected in one place.
    """
    keys = list(keys)
    base = lines.select("line_id", *keys, F.col(amount).cast("decimal(23,2)").alias(amount))
    return add_balancing_entries(base, keys, [amount], {"owner": F.lit(owner)})


def run_balancing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return (balancing_entries(table_scan(spark, data_dir, "journal_line"))
            .select("line_id", "idbeowner", "keyfull", "amount", "is_offset"))


BALANCING_ENTRIES_SQL = """
SELECT line_id, idbeowner, keyfull, CAST(amount AS DECIMAL(23,2)) AS amount, false AS is_offset FROM journal_line
UNION ALL
SELECT NULL, idbeowner, keyfull, CAST(-SUM(coalesce(amount, 0)) AS DECIMAL(23,2)), true
FROM journal_line GROUP BY idbeowner, keyfull HAVING SUM(coalesce(amount, 0)) <> 0
"""


def journal_line_numbering(journal_line: DataFrame) -> DataFrame:
    """Number all journal lines 1..n by accounting date, batch key and line id (NULL first)."""
    lines = journal_line.select("line_id", "dateacct", "batchuserkey")
    order = [F.col("dateacct").asc_nulls_first(), F.col("batchuserkey").asc_nulls_first(),
             F.col("line_id").asc_nulls_first()]
    return global_row_number(lines, order, "row_no").select("row_no", "line_id", "dateacct", "batchuserkey")


def run_journal_line_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    return journal_line_numbering(table_scan(spark, data_dir, "journal_line"))


JOURNAL_LINE_NUMBERING_SQL = """
SELECT row_number() OVER (ORDER BY dateacct NULLS FIRST, batchuserkey NULLS FIRST, line_id NULLS FIRST) AS row_no,
       line_id, dateacct, batchuserkey
FROM journal_line
"""
