"""Loading revenue into stored tables: the audited star-schema fact, the merged line
table, the restartable run-by-run append, month replacement and the load audit.

Stored tables are Parquet folders under the session's shared checkpoint folder (or a
caller-given folder). A full reload writes a new version folder and publishes it by
an audit event only after the write succeeded, so a failed load never leaves a
partial fact visible to readers.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wellbooks.functions import UNKNOWN_DATE, boe_volume, instant, month_boundaries, norm, row_digest
from wellbooks.plans import defaults
from wellbooks.session import fresh_run_dir
from wellbooks.sources import table_scan
from wellbooks.sources.sinks import append_audit_events, append_rows, overwrite_table, replace_period

FACT_COLUMNS = ["trans_no", "rvnu_run_id", "audit_id", "property_key", "ownr_ba_no", "maj_prod_cd",
                "prdn_dt", "acctg_mth", "well_age_months", "volume", "gross", "tax", "other", "net",
                "price", "boe", "mcfe"]
# Audit id stamped on facts rebuilt from archived lease-level batches.
ARCHIVE_AUDIT_ID = -3


# ---------------------------------------------------------------- revenue fact

def property_dimension(property_master: DataFrame) -> DataFrame:
    """Property surrogate key and first production date per normalised number."""
    return (property_master
            .groupBy(norm("prop_no").alias("dim_prop"))
            .agg(F.min("id_cost_cntr").alias("dim_key"), F.max("first_prod_dt").alias("dim_first_prod")))


def enrich_fact(lines: DataFrame, property_master: DataFrame, audit_id: Column) -> DataFrame:
    """Shared enrichment of both fact branches.

    ``lines`` carries trans_no, rvnu_run_id, ownr_ba_no, prop_no, maj_prod_cd, uom_cd,
    prdn_dt, acctg_mth, volume, gross, tax and other. Adds the property key (-1 when
    unknown), the well age (-1 unknown, -2 before first production unless the date
    is the 1900-01-01 placeholder), net, price and equivalent volumes.
    """
    dim = property_dimension(property_master)
    j = lines.join(dim, norm(lines["prop_no"]) == dim["dim_prop"], "left")
    age = month_boundaries("dim_first_prod", "prdn_dt")
    well_age = (F.when(F.col("dim_first_prod").isNull() | F.col("prdn_dt").isNull(), F.lit(-1))
                .when((age < 0) & (F.col("dim_first_prod") != F.lit(UNKNOWN_DATE)), F.lit(-2))
                .otherwise(age))
    net = (F.coalesce(F.col("gross"), F.lit(0)) - F.coalesce(F.col("tax"), F.lit(0))
           - F.coalesce(F.col("other"), F.lit(0)))
    boe = boe_volume("volume", "uom_cd")
    return j.select(
        "trans_no", "rvnu_run_id", audit_id.cast("long").alias("audit_id"),
        F.coalesce(F.col("dim_key"), F.lit(-1)).cast("long").alias("property_key"),
        "ownr_ba_no", "maj_prod_cd", "prdn_dt", "acctg_mth", well_age.cast("int").alias("well_age_months"),
        F.col("volume").cast("decimal(13,2)").alias("volume"), F.col("gross").cast("decimal(13,2)").alias("gross"),
        F.col("tax").cast("decimal(24,2)").alias("tax"), F.col("other").cast("decimal(14,2)").alias("other"),
        net.cast("decimal(26,2)").alias("net"),
        F.when(F.col("volume") != 0, F.col("gross").cast("double") / F.col("volume").cast("double")).alias("price"),
        boe.alias("boe"), (boe * 6.0).alias("mcfe"))


def revenue_fact_current(revenue_line: DataFrame, revenue_tax: DataFrame, revenue_run: DataFrame,
                         property_master: DataFrame, audit_id: int) -> DataFrame:
    """Fact rows from posted revenue lines (one per line; repeats stay repeated).

    Tax is the sum of tax plus the sum of reimbursements of the line's tax rows,
    pre-aggregated per (run, transaction) so the line join cannot multiply. The run
    table holds four runs a month, a size fixed by the calendar, so it is broadcast.
    """
    posted = revenue_run.filter(norm("rvnu_stat_cd") == "PST").select("rvnu_run_id")
    taxes = (revenue_tax.groupBy("rvnu_run_id", "trans_no")
             .agg((F.sum("act_ownr_tax_amt") + F.sum("act_ownr_tax_reimb_amt")).alias("tax")))
    lines = (revenue_line.join(posted, "rvnu_run_id", "left_semi")
             .join(taxes, ["rvnu_run_id", "trans_no"], "left")
             .select("trans_no", "rvnu_run_id", "ownr_ba_no", "prop_no", "maj_prod_cd", "uom_cd",
                     "prdn_dt", "acctg_mth", F.col("act_ownr_grs_vol").alias("volume"),
                     F.col("act_ownr_grs_amt").alias("gross"), "tax",
                     (F.col("act_ownr_adj_amt") + F.col("sod_ownr_redstrb_amt")).alias("other")))
    return enrich_fact(lines, property_master, F.lit(audit_id))


def revenue_fact_archive(archive_batch: DataFrame, archive_line: DataFrame, archive_tax: DataFrame,
                         archive_adjustment: DataFrame, property_master: DataFrame) -> DataFrame:
    """Fact rows from archived lease-level revenue.

    Archive lines are keyed by (run, batch sequence, line sub-number) and carry lease
    totals rather than owner shares. Their batch header supplies property, dates and
    deck; tax and adjustment children are summed per line key first. There is no
    status filter, owners are unknown (NULL) and the audit id is -3.
    """
    key = ["rvnu_run_id", "bch_sel_seq_no", "intrnl_trans_sub"]
    tax = archive_tax.groupBy(*key).agg(F.sum("act_lse_tax_amt").alias("tax"))
    adj = archive_adjustment.groupBy(*key).agg(F.sum("act_lse_adj_amt").alias("other"))
    lines = (archive_line.join(archive_batch, ["rvnu_run_id", "bch_sel_seq_no"], "inner")
             .join(tax, key, "left").join(adj, key, "left")
             .select(F.col("intrnl_trans_sub").alias("trans_no"), "rvnu_run_id",
                     F.lit(None).cast("string").alias("ownr_ba_no"), "prop_no",
                     F.col("prod_cd").alias("maj_prod_cd"), F.col("ctr_uom_cd").alias("uom_cd"),
                     "prdn_dt", "acctg_mth", F.col("act_lse_grs_vol").alias("volume"),
                     F.col("act_lse_grs_amt").alias("gross"), "tax", "other"))
    return enrich_fact(lines, property_master, F.lit(ARCHIVE_AUDIT_ID))


def load_revenue_fact(spark: SparkSession, branches: dict[str, DataFrame], base_dir: str,
                      audit_id: int, clock: dt.datetime | None = None) -> DataFrame:
    """Audited full reload of the fact from one or more branches.

    Appends a START event, writes the union of the branches into a new version folder
    while counting each branch's rows in the same pass, appends one COUNT event per
    branch and finally an END event naming the version. Readers use the version of the
    latest END event (:func:`read_published_fact`), so a failed load is never seen.
    """
    audit_path = f"{base_dir}/load_audit"
    append_audit_events(spark, audit_path, [(audit_id, "START", None, None)], clock)
    observations = {}
    union = None
    for name, frame in branches.items():
        obs = Observation(f"fact_{name}_{uuid.uuid4().hex[:8]}")
        observations[name] = obs
        observed = frame.select(*FACT_COLUMNS).observe(obs, F.count(F.lit(1)).alias("rows"))
        union = observed if union is None else union.unionByName(observed)
    version = f"{base_dir}/revenue_fact/version-{audit_id}-{uuid.uuid4().hex}"
    union.write.mode("overwrite").parquet(version)
    counts = [(audit_id, "COUNT", name, obs.get["rows"]) for name, obs in observations.items()]
    append_audit_events(spark, audit_path, [*counts, (audit_id, "END", None, sum(c[3] for c in counts), version)],
                        clock)
    return spark.read.parquet(version)


def read_published_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact version named by the latest completed load."""
    audit = spark.read.parquet(f"{base_dir}/load_audit")
    latest = (audit.filter(F.col("event") == "END")
              .agg(F.max_by("detail", F.struct("logged_at", "audit_id")).alias("v")).first())
    return spark.read.parquet(latest["v"])


def run_revenue_fact_load(spark: SparkSession, data_dir: str, audit_id: int = 1,
                          out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_run_dir(spark, "revenue_fact_load")
    current = revenue_fact_current(table_scan(spark, data_dir, "revenue_line"),
                                   table_scan(spark, data_dir, "revenue_tax"),
                                   table_scan(spark, data_dir, "revenue_run"),
                                   table_scan(spark, data_dir, "property_master"), audit_id)
    return load_revenue_fact(spark, {"current": current}, out, audit_id)


REVENUE_FACT_LOAD_SQL = """
WITH tx AS (SELECT rvnu_run_id, trans_no, SUM(act_ownr_tax_amt) + SUM(act_ownr_tax_reimb_amt) AS tax
            FROM revenue_tax GROUP BY 1, 2),
p AS (SELECT upper(trim(prop_no)) AS k, MIN(id_cost_cntr) AS key, MAX(first_prod_dt) AS f FROM property_master GROUP BY 1),
l AS (SELECT l.*, tx.tax, l.act_ownr_adj_amt + l.sod_ownr_redstrb_amt AS other, p.key, p.f,
             (year(l.prdn_dt) - year(p.f)) * 12 + month(l.prdn_dt) - month(p.f) AS age,
             CASE upper(trim(uom_cd)) WHEN 'BBL' THEN CAST(act_ownr_grs_vol AS DOUBLE)
                                      WHEN 'MCF' THEN CAST(act_ownr_grs_vol AS DOUBLE) / 6
                                      WHEN 'GAL' THEN CAST(act_ownr_grs_vol AS DOUBLE) / 42 ELSE 0.0 END AS boe
      FROM revenue_line l
      JOIN revenue_run r ON r.rvnu_run_id = l.rvnu_run_id AND upper(trim(r.rvnu_stat_cd)) = 'PST'
      LEFT JOIN tx ON tx.rvnu_run_id = l.rvnu_run_id AND tx.trans_no = l.trans_no
      LEFT JOIN p ON p.k = upper(trim(l.prop_no)))
SELECT trans_no, rvnu_run_id, CAST(1 AS BIGINT) AS audit_id, CAST(coalesce(key, -1) AS BIGINT) AS property_key,
       ownr_ba_no, maj_prod_cd, prdn_dt, acctg_mth,
       CAST(CASE WHEN f IS NULL THEN -1 WHEN age < 0 AND f <> DATE '1900-01-01' THEN -2 ELSE age END AS INTEGER) AS well_age_months,
       act_ownr_grs_vol AS volume, act_ownr_grs_amt AS gross, tax, other,
       coalesce(act_ownr_grs_amt, 0) - coalesce(tax, 0) - coalesce(other, 0) AS net,
       CASE WHEN act_ownr_grs_vol <> 0 THEN CAST(act_ownr_grs_amt AS DOUBLE) / CAST(act_ownr_grs_vol AS DOUBLE) END AS price,
       boe, boe * 6 AS mcfe
FROM l
"""


# ---------------------------------------------------------------- merged line table

MERGED_COLUMNS = ["trans_no", "rvnu_run_id", "prop_no", "ownr_ba_no", "acctg_mth", "prdn_dt",
                  "act_ownr_grs_vol", "act_ownr_grs_amt", "updt_dt"]


def merge_revenue_lines(target: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Upsert deliveries into a line table holding one row per transaction.

    The surviving row of a transaction has the latest ``updt_dt``, then the greatest
    run id; remaining ties (exact repeats) collapse, and the other columns make the
    order total. The result depends only on the set of rows delivered, so applying
    deliveries again, in another order or split differently gives the same table.
    One grouped ``max`` per transaction, combined map-side.
    """
    rows = deliveries if target is None else target.unionByName(deliveries)
    others = [c for c in rows.columns if c not in ("trans_no", "updt_dt", "rvnu_run_id")]
    best = F.max(F.struct(F.col("updt_dt"), F.col("rvnu_run_id"), *[F.col(c) for c in others])).alias("_best")
    return (rows.groupBy("trans_no").agg(best)
            .select("trans_no", *[F.col(f"_best.{c}").alias(c) for c in ("updt_dt", "rvnu_run_id", *others)])
            .select(*rows.columns))


# Transactions per range of the stored line table. Deliveries mostly correct recent lines, whose numbers lie close together.
RANGE_SIZE = 1_000_000
PUBLISHED_SCHEMA = "trans_range long, load string, load_no long"


def read_merged_lines(spark: SparkSession, table: str, ranges: list[int] | None = None) -> DataFrame:
    """The merged lines with their ``trans_range``; of each range the folder published last, optionally of some ``ranges`` alone."""
    published = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{table}/published")
    lines = spark.read.parquet(f"{table}/lines").withColumn("trans_range", F.col("trans_range").cast("long"))
    if ranges is not None:
        published, lines = (df.filter(F.col("trans_range").isin(ranges)) for df in (published, lines))
    latest = published.groupBy("trans_range").agg(F.max_by("load", "load_no").alias("load"))
    return lines.join(latest, ["trans_range", "load"], "left_semi").drop("load")


def merge_delivery(deliveries: DataFrame, table: str, range_size: int = RANGE_SIZE) -> list[int]:
    """Merge ``deliveries`` into the stored lines, rewriting only the ranges of transactions they touch;
    returns those ranges.

    A range's new lines go to a folder of their own and count from the moment they are published, so a
    stop before leaves the table as it was, and a rerun gives the same lines. One load runs at a time.
    """
    spark = deliveries.sparkSession
    keyed = deliveries.withColumn("trans_range", F.coalesce(F.expr(f"trans_no div {range_size}"), F.lit(-1)))
    # One number per million transactions.
    touched = sorted(r.trans_range for r in keyed.select("trans_range").distinct().collect())
    try:
        number = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{table}/published").agg(F.max("load_no")).first()[0] + 1
        stored = read_merged_lines(spark, table, touched).select(*keyed.columns)
    except AnalysisException:  # the first delivery
        number, stored = 0, None
    load = f"load-{uuid.uuid4().hex}"
    append_rows(merge_revenue_lines(stored, keyed).withColumn("load", F.lit(load)), f"{table}/lines", partition_by=["trans_range", "load"])
    append_rows(spark.createDataFrame([(r, load, number) for r in touched], PUBLISHED_SCHEMA), f"{table}/published")
    return touched


def run_revenue_line_merge(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the delivered lines into the stored ones at ``table``, by default a new table, and return them all."""
    table = table or f"{fresh_run_dir(spark, 'revenue_line_merge')}/revenue_line_merged"
    merge_delivery(table_scan(spark, data_dir, "revenue_line"), table)
    return read_merged_lines(spark, table).select(*MERGED_COLUMNS)


# Columns of a revenue line in stored order: after the update time and the run, the
# merge breaks remaining ties by these, each descending with NULL lowest.
REVENUE_LINE_COLUMNS = [
    "trans_no", "rvnu_run_id", "prop_no", "ownr_ba_no", "ownr_int_type_cd", "oper_bus_seg_cd", "bus_unit_cd",
    "do_type_cd", "do_maj_prod_cd", "tier", "maj_prod_cd", "prod_cd", "uom_cd", "rmitr_no", "ppn_rsn_cd",
    "prdn_dt", "acctg_mth", "act_ownr_grs_vol", "act_ownr_grs_amt", "act_ownr_trans_amt", "sod_ownr_redstrb_amt",
    "act_ownr_adj_amt", "updt_user", "updt_dt",
]
_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ["updt_dt", "rvnu_run_id"] + [
    c for c in REVENUE_LINE_COLUMNS if c not in ("trans_no", "updt_dt", "rvnu_run_id")])
REVENUE_LINE_MERGE_SQL = f"""
SELECT trans_no, rvnu_run_id, prop_no, ownr_ba_no, acctg_mth, prdn_dt, act_ownr_grs_vol, act_ownr_grs_amt, updt_dt
FROM (SELECT *, row_number() OVER (PARTITION BY trans_no ORDER BY {_TIE_ORDER}) AS rn
      FROM revenue_line)
WHERE rn = 1
"""


# ---------------------------------------------------------------- run-by-run append

REGISTER_SCHEMA = "rvnu_run_id long, load_batch string, loaded_at timestamp_ntz"


def load_posted_runs(spark: SparkSession, revenue_line: DataFrame, revenue_run: DataFrame,
                     table_path: str, register_path: str, runs_per_batch: int | None = None,
                     clock: dt.datetime | None = None) -> DataFrame:
    """Append the lines of posted runs not yet loaded, in run order, restartably.

    Pending runs are split into batches of ``runs_per_batch`` (all at once when None).
    Each batch appends its lines, tagged with a batch id, into the month-partitioned
    table, then records its runs in the register. Readers see only lines whose batch
    is registered (:func:`read_loaded_lines`), so a stop between the two writes leaves
    no visible duplicate and the rerun loads the batch again under a new id.
    """
    at = clock or dt.datetime.now().replace(microsecond=0)
    posted = revenue_run.filter(norm("rvnu_stat_cd") == "PST").select("rvnu_run_id", "acctg_mth")
    try:
        done = spark.read.parquet(register_path).select("rvnu_run_id")
    except AnalysisException:
        # First load: start an empty register so readers always find one.
        append_rows(spark.createDataFrame([], REGISTER_SCHEMA), register_path)
        done = spark.read.parquet(register_path).select("rvnu_run_id")
    pending = posted.join(done, "rvnu_run_id", "left_anti")
    # The run table is fixed by the calendar (four runs a month), so its ids are few.
    run_ids = [r.rvnu_run_id for r in pending.select("rvnu_run_id").orderBy("rvnu_run_id").collect()]
    size = runs_per_batch or max(1, len(run_ids))
    for start in range(0, len(run_ids), size):
        chunk = run_ids[start:start + size]
        batch_id = uuid.uuid4().hex
        lines = (revenue_line.filter(F.col("rvnu_run_id").isin(chunk))
                 .withColumn("load_batch", F.lit(batch_id)))
        append_rows(lines, table_path, partition_by=["acctg_mth"])
        register = (posted.filter(F.col("rvnu_run_id").isin(chunk))
                    .select("rvnu_run_id", F.lit(batch_id).alias("load_batch"), instant(at).alias("loaded_at")))
        append_rows(register, register_path)
    return read_loaded_lines(spark, table_path, register_path)


def read_loaded_lines(spark: SparkSession, table_path: str, register_path: str) -> DataFrame:
    register = spark.read.parquet(register_path).select("load_batch").distinct()
    return spark.read.parquet(table_path).join(register, "load_batch", "left_semi")


def run_revenue_line_append_load(spark: SparkSession, data_dir: str, runs_per_batch: int | None = None,
                                 out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_run_dir(spark, "revenue_line_append_load")
    runs = table_scan(spark, data_dir, "revenue_run")
    loaded = load_posted_runs(spark, table_scan(spark, data_dir, "revenue_line"), runs,
                              f"{out}/revenue_line", f"{out}/loaded_runs", runs_per_batch)
    per_run = loaded.groupBy("rvnu_run_id").agg(F.count(F.lit(1)).alias("lines"),
                                                 F.sum("act_ownr_grs_amt").alias("gross"))
    return (per_run.join(runs.select("rvnu_run_id", "acctg_mth"), "rvnu_run_id", "left")
            .select("rvnu_run_id", "acctg_mth", "lines", "gross"))


REVENUE_LINE_APPEND_LOAD_SQL = """
SELECT l.rvnu_run_id, r.acctg_mth, COUNT(*) AS lines, SUM(l.act_ownr_grs_amt) AS gross
FROM revenue_line l JOIN revenue_run r ON r.rvnu_run_id = l.rvnu_run_id AND upper(trim(r.rvnu_stat_cd)) = 'PST'
GROUP BY l.rvnu_run_id, r.acctg_mth
"""


# ---------------------------------------------------------------- month replacement

def run_revenue_month_replace(spark: SparkSession, data_dir: str, month: dt.date = defaults.REPLACE_MONTH,
                              out_dir: str | None = None) -> DataFrame:
    """Store the lines by accounting month, replace ``month`` with its lines that carry
    an amount, and report row counts per month of the stored table."""
    out = out_dir or fresh_run_dir(spark, "revenue_month_replace")
    table = f"{out}/revenue_line"
    stored = overwrite_table(table_scan(spark, data_dir, "revenue_line"), table, partition_by=["acctg_mth"])
    replacement = stored.filter((F.col("acctg_mth") == F.lit(month)) & F.col("act_ownr_grs_amt").isNotNull())
    after = replace_period(replacement, table, "acctg_mth", month)
    return after.groupBy("acctg_mth").agg(F.count(F.lit(1)).alias("lines"))


REVENUE_MONTH_REPLACE_SQL = f"""
SELECT acctg_mth, COUNT(*) AS lines FROM revenue_line
WHERE acctg_mth <> DATE '{defaults.REPLACE_MONTH}' OR act_ownr_grs_amt IS NOT NULL
GROUP BY acctg_mth
"""


# ---------------------------------------------------------------- load audit

def revenue_load_audit(revenue_line: DataFrame, revenue_run: DataFrame) -> DataFrame:
    """Row counts per run: lines, distinct transactions and exact repeats.

    Counts are built bottom-up (distinct rows, then transactions, then runs), each a
    grouped aggregation combined map-side, so a large run is never held in one task. A
    digest stands for the whole row in the shuffle.
    """
    per_row = (revenue_line.groupBy("rvnu_run_id", "trans_no", row_digest(revenue_line).alias("_digest"))
               .agg(F.count(F.lit(1)).alias("n")))
    per_trans = (per_row.groupBy("rvnu_run_id", "trans_no")
                 .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("d")))
    per_run = (per_trans.groupBy("rvnu_run_id")
               .agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("distinct_trans"),
                    (F.sum("n") - F.sum("d")).alias("repeated")))
    runs = revenue_run.select("rvnu_run_id", "acctg_mth", "rvnu_stat_cd")
    return (per_run.join(runs, "rvnu_run_id", "full")
            .select("rvnu_run_id", "acctg_mth", "rvnu_stat_cd",
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("distinct_trans", F.lit(0)).cast("long").alias("distinct_trans"),
                    F.coalesce("repeated", F.lit(0)).cast("long").alias("repeated")))


def run_revenue_load_audit(spark: SparkSession, data_dir: str, audit_id: int = 1,
                           out_dir: str | None = None) -> DataFrame:
    """Audit the load and append START and END events with the counts."""
    out = out_dir or fresh_run_dir(spark, "revenue_load_audit")
    audit_path = f"{out}/load_audit"
    append_audit_events(spark, audit_path, [(audit_id, "START", None, None)])
    obs = Observation(f"audit_{uuid.uuid4().hex[:8]}")
    result = revenue_load_audit(table_scan(spark, data_dir, "revenue_line"),
                                table_scan(spark, data_dir, "revenue_run"))
    result.observe(obs, F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("runs")) \
        .write.mode("overwrite").parquet(f"{out}/run_counts")
    counts = obs.get
    append_audit_events(spark, audit_path, [(audit_id, "END", "runs", counts["runs"]),
                                            (audit_id, "END", "lines", counts["lines"] or 0)])
    return spark.read.parquet(f"{out}/run_counts")


REVENUE_LOAD_AUDIT_SQL = """
WITH d AS (SELECT rvnu_run_id, COUNT(*) AS dr FROM (SELECT DISTINCT * FROM revenue_line) GROUP BY 1),
l AS (SELECT rvnu_run_id, COUNT(*) AS lines, COUNT(DISTINCT trans_no) AS distinct_trans FROM revenue_line GROUP BY 1),
k AS (SELECT rvnu_run_id FROM l UNION SELECT rvnu_run_id FROM revenue_run)
SELECT k.rvnu_run_id, r.acctg_mth, r.rvnu_stat_cd, coalesce(l.lines, 0) AS lines,
       coalesce(l.distinct_trans, 0) AS distinct_trans, coalesce(l.lines - d.dr, 0) AS repeated
FROM k LEFT JOIN l ON l.rvnu_run_id = k.rvnu_run_id LEFT JOIN d ON d.rvnu_run_id = k.rvnu_run_id
LEFT JOIN revenue_run r ON r.rvnu_run_id = k.rvnu_run_id
"""
