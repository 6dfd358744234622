"""Stored well histories continued by messages: cases worked out by hand, and laws over the small data set."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from wellbooks.plans import well_versions as wv
from wellbooks.session import fresh_run_dir

OPEN = wv.OPEN_DATE
ATTRIBUTES = "prop_no string, attr_type_cd string, attr_value string, eff_dt_from date, eff_dt_to date, updt_dt timestamp_ntz"
STAMP = dt.datetime(2024, 1, 1)


def _day(text):
    return dt.date.fromisoformat(text)


def _attributes(spark, rows):
    return spark.createDataFrame([(p, k, v, f and _day(f), t, STAMP) for p, k, v, f, t in rows], ATTRIBUTES)


def _told(spark, rows):
    """Messages made up for the test, as the job resolves them."""
    return spark.createDataFrame(
        [(s, p, v, v is not None, c, dt.datetime.fromisoformat(d), dt.datetime.fromisoformat(d), lease, permit) for s, p, v, c, d, lease, permit in rows],
        "msg_seq long, prop_no string, well_status string, status_known boolean, well_class string, status_date timestamp_ntz, "
        "received_ts timestamp_ntz, lease_no string, permit_flag boolean")


def test_status_versions_match_sql(spark, sf_small):
    assert assert_same_rows(wv.run_well_status_versions(spark, sf_small), sf_small, wv.WELL_STATUS_VERSIONS_SQL) > 0


def test_a_late_message_splits_a_version(spark):
    stored = _attributes(spark, [("w1", "STA", "drilling", "2024-01-01", _day("2024-05-31")), ("W1", "STA", "Producing", "2024-06-01", OPEN),
                                 ("W1", "sta", "PLUGGED", None, OPEN), ("W2", "CLS", None, "2024-01-01", OPEN)])
    told = _told(spark, [(9, "W1", "SHUT IN", "O", "2024-03-01", "", False), (5, "W1", "COMPLETING", "O", "2024-03-01", "", False),
                         (7, "W1", "PRODUCING", "O", "2024-07-01", "", False), (8, "W1", None, "G", "2024-07-01", "", False)])
    got = {(r.prop_no, r.attr_type_cd, str(r.eff_dt_from)): (r.attr_value, str(r.eff_dt_to)) for r in wv.well_status_versions(stored, told).collect()}
    assert got == {("W1", "STA", "2024-01-01"): ("DRILLING", "2024-02-29"), ("W1", "STA", "2024-03-01"): ("SHUT IN", "2024-05-31"),
                   ("W1", "STA", "2024-06-01"): ("PRODUCING", "9999-12-31"), ("W1", "CLS", "2024-03-01"): ("O", "2024-06-30"),
                   ("W1", "CLS", "2024-07-01"): ("G", "9999-12-31"), ("W2", "CLS", "2024-01-01"): (None, "9999-12-31")}


def test_a_second_run_on_the_result_changes_nothing(spark, sf_small):
    out = fresh_run_dir(spark, "test")
    once = wv.run_well_status_versions(spark, sf_small, out)
    change, master = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("well_change", "property_master"))
    twice = wv.well_status_versions(once.withColumn("updt_dt", F.lit(None).cast("timestamp_ntz")), wv.history_messages(change, master))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_lease_versions_open_only_when_lease_and_class_change(spark):
    stored = _attributes(spark, [("W1", "LSE", "000001", "2023-01-01", OPEN), ("W1", "LSE", "000009", "2022-01-01", _day("2022-12-31")), ("W1", "CLS", "O", "2023-01-01", OPEN),
                                 ("W2", "LSE", "000002", "2024-02-01", OPEN), ("W2", "CLS", None, "2024-02-01", OPEN), ("W3", "LSE", "000003", "2024-01-01", OPEN),
                                 ("W4", "LSE", "000004", "2023-01-01", OPEN), ("W4", "CLS", "O", "2023-01-01", OPEN)])
    told = _told(spark, [
        (1, "W1", None, "O", "2024-02-10", "000005", False),   # the lease alone: corrected
        (2, "W1", None, "G", "2024-03-10", "000006", False),   # both: a new version from March
        (3, "W1", None, "O", "2024-03-20", "000007", False),   # both again within the month: nothing
        (4, "W2", None, "G", "2024-02-10", "000008", False),   # no class known before: corrected
        (5, "W5", None, "O", "2024-04-02", "000010", False),   # no history: opened
        (6, "W4", None, "G", "2024-05-02", "000004", True)])   # a permit counts as no lease, which is a change
    got = sorted((r.prop_no, r.lease_no, str(r.eff_dt_from), str(r.eff_dt_to)) for r in wv.well_lease_versions(stored, told).collect())
    assert got == [("W1", "000005", "2023-01-01", "2024-02-29"), ("W1", "000006", "2024-03-01", "9999-12-31"), ("W1", "000009", "2022-01-01", "2022-12-31"),
                   ("W2", "000008", "2024-02-01", "9999-12-31"), ("W3", "000003", "2024-01-01", "9999-12-31"),
                   ("W4", "000004", "2023-01-01", "2024-04-30"), ("W4", "000004", "2024-05-01", "9999-12-31"), ("W5", "000010", "2024-04-01", "9999-12-31")]


def test_next_run_goes_on_from_the_last_and_changes_nothing(spark, sf_small):
    out = fresh_run_dir(spark, "test")
    once = wv.run_well_history_sync(spark, sf_small, out_dir=out)
    twice = wv.run_well_history_sync(spark, sf_small, previous=out)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert {r[0] for r in once.select("attr_type_cd").distinct().collect()} == {"STA", "CLS", "LSE"}
    told = once.filter("attr_type_cd IN ('STA', 'CLS')").alias("a")
    other = told.select([F.col(c).alias(f"b_{c}") for c in told.columns])
    meet = ((F.col("prop_no") == F.col("b_prop_no")) & (F.col("attr_type_cd") == F.col("b_attr_type_cd")) & (F.col("eff_dt_from") < F.col("b_eff_dt_from"))
            & (F.col("eff_dt_to") >= F.col("b_eff_dt_from")))
    assert told.join(other, meet).count() == 0


def test_lease_histories_of_the_small_data_set(spark, sf_small):
    out = wv.run_well_lease_versions(spark, sf_small)
    stored = spark.read.parquet(f"{sf_small}/property_attribute.parquet").filter("attr_type_cd = 'LSE'")
    assert out.count() >= stored.select("prop_no").distinct().count()
    told = spark.read.parquet(f"{sf_small}/well_change.parquet").filter("upper(trim(acq_flag)) = 'Y'").select(F.upper(F.trim("property_number")).alias("prop_no")).na.drop()
    assert told.join(out.filter("eff_dt_to = DATE '9999-12-31'"), "prop_no", "left_anti").count() == 0
