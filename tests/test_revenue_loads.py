"""Revenue loads: fact reload, merge, restartable append, month replacement, audit."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from wellbooks.plans import revenue_loads as rl

CASES = [
    (rl.run_revenue_fact_load, rl.REVENUE_FACT_LOAD_SQL),
    (rl.run_revenue_line_merge, rl.REVENUE_LINE_MERGE_SQL),
    (rl.run_revenue_line_append_load, rl.REVENUE_LINE_APPEND_LOAD_SQL),
    (rl.run_revenue_month_replace, rl.REVENUE_MONTH_REPLACE_SQL),
    (rl.run_revenue_load_audit, rl.REVENUE_LOAD_AUDIT_SQL),
]


@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, runner, sql):
    assert_same_rows(runner(spark, sf_small), sf_small, sql)


def test_fact_keeps_grain_and_audit(spark, sf_small):
    out = tempfile.mkdtemp(prefix="fact-")
    fact = rl.run_revenue_fact_load(spark, sf_small, audit_id=7, out_dir=out)
    audit = spark.read.parquet(f"{out}/load_audit")
    events = sorted((r.event, r.row_count) for r in audit.collect())
    n = fact.count()
    assert ("COUNT", n) in events and ("END", n) in events and ("START", None) in events
    assert fact.filter(F.col("property_key").isNull()).count() == 0
    assert rl.read_published_fact(spark, out).count() == n


def test_merge_is_order_and_split_independent(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/revenue_line.parquet")
    once = rl.merge_revenue_lines(None, lines)
    first = rl.merge_revenue_lines(None, lines.filter(F.col("rvnu_run_id") % 2 == 0))
    both = rl.merge_revenue_lines(first, lines.filter(F.col("rvnu_run_id") % 2 == 1))
    again = rl.merge_revenue_lines(both, lines)
    assert once.exceptAll(both).count() == 0 and both.exceptAll(once).count() == 0
    assert again.exceptAll(once).count() == 0 and once.count() == lines.select("trans_no").distinct().count()


def test_small_delivery_rewrites_only_its_range(spark, sf_small):
    table = tempfile.mkdtemp(prefix="merge-") + "/t"
    lines = spark.read.parquet(f"{sf_small}/revenue_line.parquet")
    low = lines.agg(F.min("trans_no")).first()[0]
    size = (lines.agg(F.max("trans_no")).first()[0] - low) // 5 + 1
    every = rl.merge_delivery(lines, table, size)
    assert len(every) >= 5

    def files():
        return {f"{d}/{f}" for d, _, names in os.walk(f"{table}/lines") for f in names if f.endswith(".parquet")}

    before = files()
    # A correction of one line, delivered twice, and a late copy of an old state that must not come back.
    fixed = lines.filter(F.col("trans_no") == low).limit(1).withColumns({
        "updt_dt": F.lit("2030-01-01 00:00:00").cast("timestamp_ntz"), "act_ownr_grs_amt": F.lit(1).cast("decimal(13,2)")})
    assert rl.merge_delivery(fixed.unionByName(fixed), table, size) == [low // size]
    rl.merge_delivery(lines.filter(F.col("trans_no") == low), table, size)
    assert before < files() and {f.split("trans_range=")[1].split("/")[0] for f in files() - before} == {str(low // size)}
    got = rl.read_merged_lines(spark, table).drop("trans_range")
    want = rl.merge_revenue_lines(None, lines.unionByName(fixed)).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # A load that stopped before it was published stays invisible.
    got.limit(5).withColumns({"trans_range": F.lit(low // size), "load": F.lit("load-stopped")}).write.mode("append").partitionBy(
        "trans_range", "load").parquet(f"{table}/lines")
    assert rl.read_merged_lines(spark, table).count() == want.count()


def test_append_restart_adds_nothing_twice(spark, sf_small):
    out = tempfile.mkdtemp(prefix="append-")
    lines = spark.read.parquet(f"{sf_small}/revenue_line.parquet")
    runs = spark.read.parquet(f"{sf_small}/revenue_run.parquet")
    table, register = f"{out}/t", f"{out}/r"
    # A stop after appending a batch but before recording it: the batch stays invisible.
    first = lines.filter(F.col("rvnu_run_id") == 100000).withColumn("load_batch", F.lit("lost"))
    first.write.mode("append").partitionBy("acctg_mth").parquet(table)
    rl.load_posted_runs(spark, lines, runs, table, register, runs_per_batch=100)
    again = rl.load_posted_runs(spark, lines, runs, table, register, runs_per_batch=100)
    posted = runs.filter(F.upper(F.trim("rvnu_stat_cd")) == "PST").select("rvnu_run_id")
    assert again.count() == lines.join(posted, "rvnu_run_id", "left_semi").count()


def test_replace_refuses_rows_outside_month(spark, sf_small):
    import datetime as dt
    from wellbooks.sources.sinks import replace_period
    out = tempfile.mkdtemp(prefix="replace-")
    lines = spark.read.parquet(f"{sf_small}/revenue_line.parquet")
    lines.write.partitionBy("acctg_mth").parquet(f"{out}/t")
    with pytest.raises(ValueError):
        replace_period(lines.filter(F.col("acctg_mth") == dt.date(2024, 5, 1)), f"{out}/t", "acctg_mth",
                       dt.date(2024, 6, 1))
    after = replace_period(lines.limit(0), f"{out}/t", "acctg_mth", dt.date(2024, 6, 1))
    assert after.filter(F.col("acctg_mth") == dt.date(2024, 6, 1)).count() == 0
    assert after.count() == lines.filter(F.col("acctg_mth") != dt.date(2024, 6, 1)).count()
