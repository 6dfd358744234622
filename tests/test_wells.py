"""Well master-data jobs against independent DuckDB queries, plus laws of the upsert."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from wellbooks.plans import wells, writeback

CASES = [
    (wells.run_well_change_resolve, wells.WELL_CHANGE_RESOLVE_SQL),
    (wells.run_well_identifier_normalize, wells.WELL_IDENTIFIER_NORMALIZE_SQL),
    (wells.run_new_wells_from_changes, wells.NEW_WELLS_FROM_CHANGES_SQL),
    (wells.run_assign_cost_center_ids, wells.ASSIGN_COST_CENTER_IDS_SQL),
    (wells.run_battery_number_assign, wells.BATTERY_NUMBER_ASSIGN_SQL),
    (wells.run_pad_number_assign, wells.PAD_NUMBER_ASSIGN_SQL),
    (wells.run_well_status_changes, wells.WELL_STATUS_CHANGES_SQL),
    (wells.run_well_attribute_upsert, wells.WELL_ATTRIBUTE_UPSERT_SQL),
    (wells.run_former_name_comments, wells.FORMER_NAME_COMMENTS_SQL),
    (wells.run_well_master_upsert, wells.WELL_MASTER_UPSERT_SQL),
]

CLOCK = dt.datetime(2025, 1, 15, 8, 0, 0)


@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, runner, sql):
    assert_same_rows(runner(spark, sf_small), sf_small, sql)


def _tables(spark, data_dir):
    return (spark.read.parquet(f"{data_dir}/well_change.parquet"),
            spark.read.parquet(f"{data_dir}/property_master.parquet"))


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_twice_and_in_any_split(spark, sf_small):
    changes, master = _tables(spark, sf_small)
    once, _ = wells.well_master_upsert(changes, master, CLOCK)
    twice, _ = wells.well_master_upsert(changes, once, CLOCK)
    _same(once, twice)
    late, early = changes.filter(F.col("msg_seq") % 3 == 0), changes.filter(F.col("msg_seq") % 3 != 0)
    mixed, _ = wells.well_master_upsert(late.unionByName(early).unionByName(late), master, CLOCK)
    _same(mixed, once)


def test_one_row_of_a_message_number_applies(spark):
    # Made-up messages: number 5 was delivered twice with other contents; the one received last counts.
    schema = ("msg_seq long, received_ts timestamp_ntz, uwi string, property_number string, well_name string, "
              "basin string, well_orientation string, acq_flag string")
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    changes = spark.createDataFrame([(5, late, "U1", "P1", "SENT AGAIN", None, None, "Y"), (5, early, "U1", "P1", "ZZZ", "B", "VRT", "Y"),
                                     (6, late, "U2", "P2", "TWO", "B", None, "Y"), (6, early, "U3", "P3", "THREE", "B", None, "Y")], schema)
    master = spark.createDataFrame([], "prop_no string, prop_nm string, prop_type_cd string, prop_stat_cd string, "
                                       "basin string, well_orientation string, updt_user string, updt_dt timestamp_ntz")
    new, _ = wells.well_master_upsert(changes, master, CLOCK)
    assert {(r.prop_no, r.prop_nm, r.basin, r.well_orientation) for r in new.collect()} == {("P1", "SENT AGAIN", None, "HRZ"), ("P2", "TWO", "B", "HRZ")}


def test_property_held_by_other_uwi_is_refused(spark):
    # Made-up messages: two wells claim property P1; the first to name it holds it.
    schema = ("msg_seq long, received_ts timestamp_ntz, uwi string, property_number string, well_name string, "
              "basin string, well_orientation string, acq_flag string")
    t = dt.datetime(2024, 1, 1)
    changes = spark.createDataFrame([(1, t, "U1", "p1 ", "FIRST", None, None, "Y"),
                                     (2, t, "U2", "P1", "SECOND", "B", None, "Y"),
                                     (3, t, "U3", None, "NONE", None, None, "y"),
                                     (4, t, "U1", "P1", None, None, "VERTICAL", "Y")], schema)
    master = spark.createDataFrame([("P0", "OLD", "WL", "ACT", "B0", "HRZ", "u", t)],
                                   "prop_no string, prop_nm string, prop_type_cd string, prop_stat_cd string, "
                                   "basin string, well_orientation string, updt_user string, updt_dt timestamp_ntz")
    new, refused = wells.well_master_upsert(changes, master, CLOCK)
    rows = {r.prop_no: r for r in new.collect()}
    assert rows["P1"].prop_nm is None and rows["P1"].basin is None and rows["P1"].well_orientation == "VERTICAL"
    assert rows["P0"].prop_nm == "OLD" and rows["P1"].prop_type_cd == "WL"
    assert sorted((r.msg_seq, r.reason) for r in refused.collect()) == [
        (2, wells.REFUSED_HELD), (3, wells.REFUSED_NO_PROPERTY)]


def test_writeback_writes_every_table(spark, sf_small):
    out = tempfile.mkdtemp(prefix="writeback-")
    counts = {r.table_name: r.rows for r in writeback.run_well_writeback(spark, sf_small, out_dir=out).collect()}
    changes, master = _tables(spark, sf_small)
    assert counts["property_master"] == wells.well_master_upsert(changes, master, CLOCK)[0].count()
    assert counts["resolved_messages"] == wells.acting_messages(changes).count()
    stored = spark.read.parquet(f"{out}/property_master")
    assert stored.filter(F.col("id_cost_cntr").isNull()).count() == 0
    assert stored.select("id_cost_cntr").distinct().count() == stored.count()

    log = spark.read.parquet(f"{out}/outcome_log")
    assert counts["outcome_log"] == log.count()
    acting = wells.acting_messages(changes).select("msg_seq", "uwi").distinct()
    prop_steps = log.filter(F.col("step") == "PROPERTY")
    assert prop_steps.count() == acting.count() == prop_steps.select("msg_seq", "uwi").distinct().count()
    refused = spark.read.parquet(f"{out}/refused_messages").select("msg_seq", "uwi").distinct()
    failed = prop_steps.filter(F.col("level_code") == 2).select("msg_seq", "uwi")
    assert failed.exceptAll(refused).count() == 0 and refused.exceptAll(failed).count() == 0
    new_props = wells.new_wells_from_changes(changes, master).select("prop_no")
    cost_steps = log.filter(F.col("step") == "COST_CENTER")
    assert cost_steps.join(new_props, "prop_no", "left_anti").count() == 0
    assert cost_steps.filter(F.col("level_code") != 1).count() == 0


def test_refused_message_changes_no_table(spark, sf_tiny, tmp_path):
    """Two made-up wells claim one property; the second is refused and leaves no trace."""
    model = spark.read.parquet(f"{sf_tiny}/well_change.parquet").limit(1)
    def message(seq, uwi, basin, former):
        return model.withColumns({"msg_seq": F.lit(seq).cast("long"), "uwi": F.lit(uwi), "property_number": F.lit("X1J"), "acq_flag": F.lit("Y"),
                                  "basin": F.lit(basin), "well_name_fka": F.lit(former), "battery": F.lit(basin + " BATTERY")})
    first, second = message(1, "A", "DELAWARE", "OLD NAME"), message(2, "B", "WRONG", "WRONG NAME")
    master = spark.read.parquet(f"{sf_tiny}/property_master.parquet")
    results = {}
    for name, rows in (("alone", first), ("both", first.unionByName(second))):
        folder = str(tmp_path / name)
        rows.write.parquet(f"{folder}/well_change.parquet")
        master.write.parquet(f"{folder}/property_master.parquet")
        for table in ("org_node", "property_attribute"):
            spark.read.parquet(f"{sf_tiny}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
        writeback.run_well_writeback(spark, folder, out_dir=f"{folder}/out").collect()
        results[name] = {t: sorted(map(str, spark.read.parquet(f"{folder}/out/{t}").collect()))
                         for t in ("property_master", "well_attributes", "well_comments", "well_hierarchy", "well_history")}
        refused = spark.read.parquet(f"{folder}/out/refused_messages").count()
    assert refused == 1 and results["alone"] == results["both"]
