"""The operating hierarchy and set-up, against DuckDB queries and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from wellbooks.operators.hierarchy import ancestors
from wellbooks.plans import hierarchy
from wellbooks.plans import operating_setup as setup
from wellbooks.session import fresh_run_dir

CASES = [
    (hierarchy.run_hierarchy_revenue_rollup, hierarchy.HIERARCHY_REVENUE_ROLLUP_SQL),
    (setup.run_revenue_operating_setup, setup.REVENUE_OPERATING_SETUP_SQL),
]
NODES = "org_id long, org_cd string, org_nm string, org_type_cd string, parent_org_id long, pad_org_id long"


@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, runner, sql):
    assert assert_same_rows(runner(spark, sf_small), sf_small, sql) > 0


def test_ancestors_of_a_chain_a_fork_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 5), (100, 18), (50, 51), (51, 52), (52, 50), (60, 60), (7, None)]
    got = {tuple(r) for r in ancestors(spark.createDataFrame(edges, "node long, above long"), fresh_run_dir(spark, "test")).collect()}
    want = {(i, j) for i in range(20) for j in range(i + 1, 21)} | {(100, j) for j in range(5, 21)}
    assert got == want | {(a, b) for a in (50, 51, 52) for b in (50, 51, 52)} | {(60, 60)}


def test_rollup_with_a_loop_and_a_well_on_two_paths(spark):
    # Batteries 1 and 2 are each other's parent; W1 has two rows, one under each, and a third under basin 3.
    nodes = spark.createDataFrame(
        [(1, "b1", "North", "BAT", 2, None), (2, "b2", None, "BAT", 1, None), (3, "n", "Basin", "BSN", None, None),
         (10, " w1", "W1", "CC", 1, None), (11, "W1", "W1", "CC", 2, None), (12, "W1", "W1", "cc", 3, None), (13, "W2", "W2", "CC", 2, None),
         (14, "W3", "W3", "CC", 99, None)], NODES)
    month = dt.date(2024, 1, 1)
    lines = spark.createDataFrame([("W1", month, D("1.00")), ("w1 ", month, D("1.00")), ("W2", month, None), ("W3", month, D("9.00"))],
                                  "prop_no string, acctg_mth date, act_ownr_grs_amt decimal(13,2)")
    got = hierarchy.hierarchy_revenue_rollup(nodes, lines, fresh_run_dir(spark, "test")).drop("acctg_mth").collect()
    assert sorted(map(tuple, got)) == [(1, "North", "BAT", 2, D("2.00"), 3), (2, None, "BAT", 2, D("2.00"), 3), (3, "Basin", "BSN", 1, D("2.00"), 2)]


def test_wells_move_to_the_last_stored_parent_named(spark, sf_small):
    nodes = spark.createDataFrame(
        [(1, "1", "North", "BAT", None, None), (2, "2", " south", "BAT", None, None), (3, "3", "South", "BAT", None, None),
         (4, "4P", "Pad A", "PAD", None, None), (10, "W1", "W1", "CC", 1, None), (11, "w2 ", "W2", "CC", None, 4)], NODES)
    empty = spark.read.parquet(f"{sf_small}/well_change.parquet").limit(0)
    at = dt.datetime(2024, 1, 1)
    # Messages made up for the test; the last battery named for W1 is not stored.
    messages = [(1, "w1", "SOUTH", "pad a"), (2, "W1", "NORTH", None), (3, "W1", "south", "Pad B"), (4, "W1", "Nowhere", None), (5, "W9", "NORTH", None)]
    change = empty.unionByName(spark.createDataFrame([(s, at, f"u{p}", p, b, d, "Y") for s, p, b, d in messages],
                                                     "msg_seq long, received_ts timestamp_ntz, uwi string, property_number string, "
                                                     "battery string, pad_name string, acq_flag string"), allowMissingColumns=True)
    parents = hierarchy.named_parents(nodes, change)
    moves = hierarchy.well_parent_moves(nodes, parents)
    assert sorted(map(tuple, moves.collect())) == [(10, "W1", 2, 4, True, True), (11, "w2 ", None, 4, False, False)]
    assert [r.name for r in parents.filter("kind = 'BAT' AND org_id IS NULL").collect()] == ["NOWHERE"]
    again = hierarchy.moved_hierarchy(nodes, moves)
    assert again.count() == 6
    assert hierarchy.well_parent_moves(again, hierarchy.named_parents(again, change)).filter("battery_moved OR pad_moved").count() == 0


def test_second_run_on_the_written_hierarchy_moves_nothing(spark, sf_small):
    out = fresh_run_dir(spark, "test")
    moves = hierarchy.run_well_parent_moves(spark, sf_small, out)
    assert moves.filter("battery_moved OR pad_moved").count() > 0
    nodes, change = spark.read.parquet(f"{out}/org_node"), spark.read.parquet(f"{sf_small}/well_change.parquet")
    assert nodes.count() == spark.read.parquet(f"{sf_small}/org_node.parquet").count()
    again = hierarchy.well_parent_moves(nodes, hierarchy.named_parents(nodes, change))
    assert again.filter("battery_moved OR pad_moved").count() == 0


def test_second_sync_creates_no_pad_and_moves_no_well(spark, sf_small):
    nodes, change = spark.read.parquet(f"{sf_small}/org_node.parquet"), spark.read.parquet(f"{sf_small}/well_change.parquet")
    once = hierarchy.run_well_hierarchy_sync(spark, sf_small)
    actions = {r.action: r["count"] for r in once.groupBy("action").count().collect()}
    assert actions["CREATE"] > 0 and actions["MOVE"] > 0 and actions["KEEP"] > 0
    assert once.select("org_id").distinct().count() == once.count() == nodes.count() + actions["CREATE"]
    assert once.filter("action = 'CREATE' AND org_type_cd = 'PAD'").filter(~F.col("org_cd").rlike("^[0-9]+PAD$")).count() == 0
    at = dt.datetime(2026, 1, 1)
    twice = hierarchy.well_hierarchy_sync(once.drop("action"), change, at, fresh_run_dir(spark, "test"))
    assert twice.filter("action <> 'KEEP'").count() == 0 and twice.drop("action").exceptAll(once.drop("action")).count() == 0


def test_settings_by_their_own_rules(spark):
    def day(text):
        return dt.date.fromisoformat(text)

    a, b, end = day("2024-01-01"), day("2024-03-01"), day("2024-12-31")
    rows = [(7, 5, "w1 ", None, 6, 1, "gas lift", a, end), (7, 5, "W1", None, 6, 2, None, b, end),
            (7, 5, "W1", None, 10, 1, "truck", a, end), (7, 5, "W1", None, 10, 2, "pipe", b, end),
            (7, 5, "W1", None, 11, 1, "Ann", a, end), (7, 5, "W1", None, 11, 2, None, b, end),
            (7, 5, "W1", 70, None, None, None, a, end), (None, None, None, 70, 64, 9, "Haul", a, end), (None, None, None, 71, 64, 8, "No", a, end),
            (3, 6, "W1", None, 20, 4, "Bob", a, end), (4, None, "W1", None, 20, 4, "Bob", a, end)]
    table = spark.createDataFrame(rows, "completion_id long, well_id long, prop_no string, tank_id long, setup_item int, value_cd int, "
                                        "value_nm string, start_dt date, end_dt date")
    lines = spark.createDataFrame([(1, "W1", day("2024-02-01")), (1, "W1", day("2024-02-01")), (2, " w1", day("2024-12-31")), (3, "W2", a), (4, "W1", day("2025-01-01"))],
                                  "trans_no long, prop_no string, prdn_dt date")
    got = setup.revenue_operating_setup(lines, table).select("trans_no", "completion_id", *setup.SETTINGS).collect()
    assert sorted(map(tuple, got)) == [(1, 7, 1, 1, 1, -1, 9, -1), (1, 7, 1, 1, 1, -1, 9, -1), (2, 7, -1, 1, 1, -1, 9, -1),
                                       (3, -1, -1, -1, -1, -1, -1, -1), (4, 7, -1, -1, -1, -1, -1, -1)]


def test_lines_are_read_for_their_dates_and_for_the_result_alone(spark, sf_small):
    out = setup.run_revenue_operating_setup(spark, sf_small)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "trans_no" in line for line in plan.splitlines()) == 2
    assert out.count() == spark.read.parquet(f"{sf_small}/revenue_line.parquet").count()
