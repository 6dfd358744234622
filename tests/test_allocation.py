"""Cost-allocation headers and lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from wellbooks.functions import OPEN_END
from wellbooks.plans import allocation

MASTER_SCHEMA = ("prop_no string, prop_nm string, prop_type_cd string, prop_oper_fl string, prop_stat_cd string, "
                 "basin string")


def test_basin_lines_match_sql(spark, sf_small):
    assert_same_rows(allocation.run_allocation_basin_lines(spark, sf_small), sf_small,
                     allocation.ALLOCATION_BASIN_LINES_SQL)


def test_headers_close_and_open(spark, sf_small):
    master = spark.read.parquet(f"{sf_small}/property_master.parquet")
    sources = allocation.source_properties(master).count()
    none = spark.createDataFrame([], allocation.HEADER_SCHEMA)
    lines = spark.createDataFrame([], allocation.LINE_SCHEMA)
    first = allocation.allocation_headers(master, none, lines, dt.date(2024, 11, 1))
    assert first.count() == sources
    # An open-ended header of a source with lines is closed at the end of the previous month.
    opened = first.limit(1).withColumn("eff_dt_to", F.lit(OPEN_END))
    key = opened.first().source_prop_no
    lined = spark.createDataFrame([(key,)], allocation.LINE_SCHEMA)
    nxt = allocation.allocation_headers(master, opened, lined, dt.date(2024, 12, 1))
    rows = sorted((r.eff_dt_from, r.eff_dt_to) for r in nxt.filter(F.col("source_prop_no") == key).collect())
    assert rows == [(dt.datetime(2024, 11, 1), dt.datetime(2024, 11, 30)),
                    (dt.datetime(2024, 12, 1), dt.datetime(2024, 12, 31))]
    assert nxt.count() == sources + 1
    again = allocation.allocation_headers(master, nxt, lined, dt.date(2024, 12, 1))
    assert again.count() == nxt.count()


def test_staff_lines_match_names(spark):
    # Made-up master rows and messages: a foreman's pool, a basin pool and wells.
    master = spark.createDataFrame([
        ("C1", "JANE ROE FOREMAN POOL", "CC", "Y", "ACT", "NORTH"),
        ("C2", "NORTH BASIN POOL", "CC", "Y", "ACT", "NORTH"),
        ("W1", "WELL 1", "WL", "Y", "ACT", "NORTH"),
        ("W2", "WELL 2", "WL", "Y", "PLG", "NORTH"),
        ("W3", "WELL 3", "wl", "N", "act", "NORTH")], MASTER_SCHEMA)
    changes = spark.createDataFrame([
        (1, "U1", "W1", "Jane Roe", None, "Y"), (2, "U2", "W2", "Jane Roe", None, "Y"),
        (3, "U3", "W3", "Someone", "jane roe", "Y"), (4, "U1", "W1", None, "North", "Y")],
        "msg_seq long, uwi string, property_number string, foreman_name string, pumper_name string, "
        "acq_flag string")
    got = sorted((r.source_prop_no, r.prop_no, r.role) for r in
                 allocation.allocation_staff_lines(master, changes).collect())
    assert got == [("C1", "W1", "FOREMAN"), ("C1", "W3", "PUMPER")]


def test_stored_open_headers_are_closed(spark, sf_small):
    stored = spark.read.parquet(f"{sf_small}/alloc_group.parquet").filter("eff_dt_to = date'9999-12-31' and size(wells) > 0")
    still_open = {r[0] for r in stored.select(F.trim("prop_no")).collect()}
    rows = allocation.run_allocation_headers(spark, sf_small).collect()
    assert still_open and not still_open & {r.source_prop_no for r in rows if r.eff_dt_to == OPEN_END}
    closed = {r.source_prop_no for r in rows if (r.eff_dt_from, r.eff_dt_to) == (dt.datetime(2024, 12, 1), dt.datetime(2024, 12, 31))}
    assert still_open <= closed and any(r.eff_dt_from == dt.datetime(2025, 1, 1) for r in rows)
