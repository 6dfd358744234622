"""Streaming jobs: results equal the batch answers, in any arrival order, across
restarts and with redelivered rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from wellbooks.plans import wells
from wellbooks.streaming import revenue_totals, well_changes

CLOCK = dt.datetime(2025, 1, 15, 8, 0, 0)


def _same(a, b):
    cols = a.columns
    assert sorted(map(tuple, a.select(*cols).collect()), key=str) == \
        sorted(map(tuple, b.select(*cols).collect()), key=str)


def test_revenue_totals_match_sql(spark, sf_small):
    out = revenue_totals.run_revenue_stream_monthly_totals(spark, sf_small)
    assert_same_rows(out, sf_small, revenue_totals.REVENUE_STREAM_MONTHLY_TOTALS_SQL)


def test_revenue_totals_survive_restart_and_redelivery(spark, sf_small):
    work = tempfile.mkdtemp(prefix="stream-")
    src, out = f"{work}/src", f"{work}/out"
    lines = spark.read.parquet(f"{sf_small}/revenue_line.parquet")
    late = lines.filter(F.col("acctg_mth") >= dt.date(2024, 1, 1))
    early = lines.filter((F.col("acctg_mth") < dt.date(2024, 1, 1)) | F.col("acctg_mth").isNull())
    late.coalesce(1).write.mode("append").parquet(src)
    revenue_totals.start_totals_stream(spark, src, out).awaitTermination()
    # The second start sees the rest of the lines plus a redelivery of some late ones.
    early.unionByName(late.limit(500)).coalesce(1).write.mode("append").parquet(src)
    revenue_totals.start_totals_stream(spark, src, out).awaitTermination()
    got = revenue_totals.current_totals(spark, out)
    _same(got.select(*revenue_totals.TOTAL_COLUMNS),
          revenue_totals.monthly_totals(lines).select(*revenue_totals.TOTAL_COLUMNS))


def test_well_stream_equals_batch_upsert(spark, sf_small):
    work = tempfile.mkdtemp(prefix="wstream-")
    src, out = f"{work}/src", f"{work}/out"
    changes = spark.read.parquet(f"{sf_small}/well_change.parquet")
    master = spark.read.parquet(f"{sf_small}/property_master.parquet")
    # Later messages arrive first, then earlier ones together with duplicates.
    changes.filter(F.col("msg_seq") > 250).coalesce(1).write.mode("append").parquet(src)
    well_changes.start_well_change_stream(spark, src, out).awaitTermination()
    changes.filter(F.col("msg_seq") <= 250).unionByName(changes.filter(F.col("msg_seq") > 400)) \
        .coalesce(1).write.mode("append").parquet(src)
    well_changes.start_well_change_stream(spark, src, out).awaitTermination()
    streamed = well_changes.current_master(spark, master, out, CLOCK)
    batch, _ = wells.well_master_upsert(changes, master, CLOCK)
    _same(streamed, batch)


def test_small_message_files_share_a_batch(spark, sf_small):
    work = tempfile.mkdtemp(prefix="small-files-")
    spark.read.parquet(f"{sf_small}/well_change.parquet").repartition(4).write.parquet(f"{work}/src")
    well_changes.start_well_change_stream(spark, f"{work}/src", f"{work}/out").awaitTermination()
    assert [r.batch_id for r in spark.read.parquet(f"{work}/out/messages").select("batch_id").distinct().collect()] == [0]


def test_replayed_well_batch_changes_nothing(spark, sf_small):
    out = tempfile.mkdtemp(prefix="replay-")
    changes = spark.read.parquet(f"{sf_small}/well_change.parquet")
    master = spark.read.parquet(f"{sf_small}/property_master.parquet")
    first, second = changes.filter(F.col("msg_seq") % 2 == 0), changes.filter(F.col("msg_seq") % 2 == 1)
    well_changes.prepare_state(spark, out)
    well_changes.apply_batch(first, 0, out)
    well_changes.apply_batch(second, 1, out)
    snapshot = f"{out}/snapshot"
    well_changes.current_master(spark, master, out, CLOCK).write.parquet(snapshot)
    well_changes.apply_batch(second, 1, out)
    _same(well_changes.current_master(spark, master, out, CLOCK), spark.read.parquet(snapshot))
    registered = spark.read.parquet(f"{out}/batteries").filter("batch_id = 1")
    assert registered.count() == registered.select("battery").distinct().count()
