"""Table-change, lookup and aggregate operators against brute-force Python on small
made-up rows with NULL keys, repeated rows and one hot key."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from wellbooks.operators import aggregates, lookups, tables


def _rows(df, cols=None):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=repr)


# ---------------------------------------------------------------- table changes

def test_update_where_sees_old_values_and_null_condition_keeps_row(spark):
    df = spark.createDataFrame([(1, 10, 1), (2, 20, 2), (3, None, 3)], "k int, a int, b int")
    got = tables.update_where(df, F.col("a") > 15, {"a": F.col("b"), "b": F.col("a")})
    assert _rows(got) == _rows(spark.createDataFrame([(1, 10, 1), (2, 2, 20), (3, None, 3)], df.schema))


def test_update_from_and_flag_existence(spark):
    df = spark.createDataFrame([("A", 1), ("B", 2), (None, 3), ("A", 4)], "k string, v int")
    src = spark.createDataFrame([("A", 100), ("C", 300), (None, 999)], "k string, nv int")
    got = tables.update_from(df, src, ["k"], {"v": "nv"})
    assert _rows(got) == sorted([("A", 100), ("B", 2), (None, 3), ("A", 100)], key=repr)
    flagged = tables.flag_existence(df, src, ["k"], "in_src")
    assert _rows(flagged) == sorted([("A", 1, "Y"), ("B", 2, "N"), (None, 3, "N"), ("A", 4, "Y")], key=repr)


def test_deletes_and_insert_missing(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (3, "c")], "k int, v string")
    assert _rows(tables.delete_where(df, F.col("v") == "c")) == [(1, "a"), (2, None)]
    other = spark.createDataFrame([(3,), (9,)], "k int")
    assert _rows(tables.delete_matching(df, other, ["k"])) == [(1, "a"), (2, None)]
    new = spark.createDataFrame([(1, "x"), (4, "d")], "k int, v string")
    assert _rows(tables.insert_missing(df, new, ["k"])) == sorted(
        [(1, "a"), (2, None), (3, "c"), (3, "c"), (4, "d")], key=repr)


def test_upsert_overwrites_or_keeps_on_null(spark):
    df = spark.createDataFrame([(1, "a", "p"), (2, "b", "q")], "k int, name string, note string")
    changes = spark.createDataFrame([(2, None, None), (3, "c", "r")], "k int, name string, note string")
    got = tables.upsert(df, changes, ["k"], keep_old_on_null=["note"])
    assert _rows(got) == [(1, "a", "p"), (2, None, "q"), (3, "c", "r")]


def test_replace_document_and_exclude_finalized(spark):
    hdr = spark.createDataFrame([("P1", 1), ("P2", 2)], "period string, total int")
    dtl = spark.createDataFrame([("P1", 1), ("P1", 2), ("P2", 3)], "period string, line int")
    new_hdr = spark.createDataFrame([("P1", 9)], hdr.schema)
    new_dtl = spark.createDataFrame([("P1", 7)], dtl.schema)
    h, d = tables.replace_document(hdr, dtl, new_hdr, new_dtl, ["period"])
    assert _rows(h) == [("P1", 9), ("P2", 2)]
    assert _rows(d) == [("P1", 7), ("P2", 3)]
    open_rows, refused = tables.exclude_finalized(dtl, spark.createDataFrame([("P2",)], "period string"), ["period"])
    assert _rows(open_rows) == [("P1", 1), ("P1", 2)]
    assert _rows(refused) == [("P2", 3)]


def test_assign_keys_continues_from_seed(spark):
    names = [f"N{i:03d}" for i in random.Random(3).sample(range(500), 200)]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    rows, counter = tables.assign_keys(df, 1000, [F.col("name").asc()], "id")
    want = {n: 1000 + i + 1 for i, n in enumerate(sorted(names))}
    assert dict(rows.select("name", "id").collect()) == want
    assert counter.first()["next_seed"] == 1200


# ---------------------------------------------------------------- lookups

def test_join_child_totals_does_not_multiply_parents(spark):
    parent = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    tax = spark.createDataFrame([(1, 5), (1, 6), (2, 1)], "k int, amt int")
    adj = spark.createDataFrame([(1, 10), (1, 20), (1, 30)], "k int, amt int")
    got = lookups.join_child_totals(parent, {"tax": (tax, {"tax": F.sum("amt")}),
                                             "adj": (adj, {"adj": F.sum("amt")})}, ["k"])
    assert _rows(got, ["k", "tax", "adj"]) == [(1, 11, 60), (2, 1, None), (3, None, None)]


def test_dimension_lookup_unknown_and_two_roles(spark):
    fact = spark.createDataFrame([("A", "B"), ("B", "Z"), (None, "A")], "seller string, buyer string")
    dim = spark.createDataFrame([("A", 1), ("B", 2)], "code string, sk int")
    got = lookups.dimension_lookup(fact, dim, ["seller"], ["code"], "sk", "seller_sk")
    got = lookups.dimension_lookup(got, dim, ["buyer"], ["code"], "sk", "buyer_sk")
    assert _rows(got) == sorted([("A", "B", 1, 2), ("B", "Z", 2, -1), (None, "A", -1, 1)], key=repr)


def test_top1_lookup_matches_sorted_pick(spark):
    rnd = random.Random(5)
    right_rows = [(rnd.choice(["HOT"] * 6 + ["A", "B"]), rnd.randrange(50), i, f"v{i}") for i in range(400)]
    right = spark.createDataFrame(right_rows, "k string, d int, id int, v string")
    left = spark.createDataFrame([("HOT",), ("A",), ("B",), ("NONE",)], "k string")
    # Latest d first, then the smallest id.
    got = lookups.top1_lookup(left, right, ["k"], [-F.col("d"), F.col("id")], ["v"])
    want = {}
    for k, d, i, v in sorted(right_rows, key=lambda r: (-r[1], r[2])):
        want.setdefault(k, v)
    assert dict(got.collect()) == {"HOT": want["HOT"], "A": want["A"], "B": want["B"], "NONE": None}


def test_wildcard_null_join(spark):
    left = spark.createDataFrame([("L1", "P1"), ("L1", "P2"), ("L2", "P1")], "lease string, purch string")
    right = spark.createDataFrame([("L1", None, 0.1), ("L1", "P2", 0.2), ("L2", "P9", 0.3)],
                                  "lease string, purch string, rate double")
    got = lookups.wildcard_null_join(left, right, ["lease"], "purch")
    assert _rows(got) == sorted([("L1", "P1", 0.1), ("L1", "P2", 0.1), ("L1", "P2", 0.2)], key=repr)


def test_fallback_join_order(spark):
    df = spark.createDataFrame([("W1", "G1"), ("W2", "G1"), ("W3", "G9"), ("W4", None)], "well string, grp string")
    own = spark.createDataFrame([("W1", 0.9)], "well string, f double")
    group = spark.createDataFrame([("G1", 0.5)], "grp string, f double")
    default = spark.createDataFrame([(0.1,)], "f double")
    got = lookups.fallback_join(df, own, group, default, "well", "grp", "f")
    assert _rows(got, ["well", "f"]) == [("W1", 0.9), ("W2", 0.5), ("W3", 0.1), ("W4", 0.1)]


def test_parent_lookup_translate_and_first_match(spark):
    nodes = spark.createDataFrame([("W1", "WELL"), ("B1", "BATTERY"), ("P1", "PAD"), ("W2", "WELL")],
                                  "node_id string, node_type string")
    edges = spark.createDataFrame([("W1", "B1"), ("W1", "P1"), ("W2", "P1")], "child_id string, parent_id string")
    got = lookups.parent_lookup(nodes, edges, "BATTERY")
    assert dict(got.select("node_id", "parent").collect()) == {"W1": "B1", "B1": None, "P1": None, "W2": None}

    codes = spark.createDataFrame([("100",), ("200",), ("999",), (None,)], "c string")
    xref = spark.createDataFrame([("100", "OIL"), ("200", "GAS"), ("200", "AAA")], "old string, new string")
    assert _rows(lookups.translate_codes(codes, "c", xref, "old", "new", default="OTHER", out="n")) == sorted(
        [("100", "OIL"), ("200", "AAA"), ("999", "OTHER"), (None, "OTHER")], key=repr)

    m1 = spark.createDataFrame([("A", None), ("B", "b1")], "k string, v string")
    m2 = spark.createDataFrame([("A", "a2"), ("C", "c2")], "k string, v string")
    keys = spark.createDataFrame([("A",), ("B",), ("C",), ("D",)], "key string")
    got = lookups.first_match_lookup(keys, "key", [(m1, "k", "v"), (m2, "k", "v")], "name", default="?")
    assert _rows(got) == [("A", "a2"), ("B", "b1"), ("C", "c2"), ("D", "?")]


# ---------------------------------------------------------------- aggregates

def test_conditional_and_ratio_sums(spark):
    df = spark.createDataFrame([("A", "T", 10, 2), ("A", "D", 5, None), ("B", "T", None, 0), ("C", None, 3, 3)],
                               "k string, kind string, amt int, vol int")
    got = aggregates.conditional_sums(df, ["k"], {"tax": (F.col("kind") == "T", F.col("amt")),
                                                  "ded": (F.col("kind") == "D", F.col("amt"))})
    assert _rows(got) == [("A", 10, 5), ("B", 0, 0), ("C", 0, 0)]
    ratio = aggregates.ratio_of_sums(df, ["k"], F.col("amt"), F.col("vol"), "price", on_zero=F.lit(-1.0))
    assert _rows(ratio) == [("A", 7.5), ("B", -1.0), ("C", 1.0)]


def test_latest_per_group_and_first_or_default(spark):
    df = spark.createDataFrame([("b1", 1, 1, "x"), ("b1", 3, 2, "y"), ("b1", 3, 1, "z"), ("b2", None, 1, "w")],
                               "k string, t int, id int, s string")
    got = aggregates.latest_per_group(df, ["k"], ["t", "id"], ["s"])
    assert _rows(got) == [("b1", "y"), ("b2", "w")]
    first = aggregates.first_or_default(df.filter("k = 'b1'"), [F.col("t"), F.col("id")], ["s"], {"s": F.lit("-")})
    assert _rows(first) == [("x",)]
    empty = aggregates.first_or_default(df.filter("k = 'none'"), [F.col("t")], ["s"], {"s": F.lit("-")})
    assert _rows(empty) == [("-",)]


def test_balancing_entries_make_every_group_zero(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["HOT"] * 5 + ["A", "B", None]), rnd.choice(["X", "Y"]),
             None if rnd.random() < 0.1 else Decimal(rnd.randrange(-5000, 5000)) / 100) for _ in range(600)]
    rows += [("Z", "X", Decimal("1.00")), ("Z", "X", Decimal("-1.00"))]
    df = spark.createDataFrame(rows, "k string, acct string, amt decimal(13,2)")
    got = aggregates.balancing_entries(df, ["k", "acct"], ["amt"], {"owner": F.lit("OFFSET")})
    totals, offsets = defaultdict(Decimal), defaultdict(int)
    for r in got.collect():
        totals[(r.k, r.acct)] += r.amt or 0
        offsets[(r.k, r.acct)] += r.is_offset
    assert all(v == 0 for v in totals.values())
    assert max(offsets.values()) == 1 and offsets[("Z", "X")] == 0
    assert got.filter(~F.col("is_offset")).count() == len(rows)


def test_running_total_shares_ties_and_spreads_hot_key(spark):
    rnd = random.Random(13)
    rows = [(rnd.choice(["HOT"] * 8 + ["A", None]), rnd.choice([1, 2]), rnd.randrange(40),
             None if rnd.random() < 0.1 else rnd.randrange(100)) for _ in range(1500)]
    df = spark.createDataFrame(rows, "k string, sub int, d int, v int")
    got = aggregates.running_total(df, ["k", "sub"], "d", "v", "cum")
    want = []
    for k, sub, d, v in rows:
        same = [r[3] for r in rows if r[0] == k and r[1] == sub and r[2] <= d and r[3] is not None]
        want.append((k, sub, d, v, sum(same) if same else None))
    assert _rows(got, ["k", "sub", "d", "v", "cum"]) == sorted(want, key=repr)


def test_union_distinct_pads_missing_columns(spark):
    a = spark.createDataFrame([("PROP", 1), ("PROP", 1)], "rec string, a int")
    b = spark.createDataFrame([("DISP", "x")], "rec string, b string")
    assert _rows(aggregates.union_distinct([a, b]), ["rec", "a", "b"]) == sorted(
        [("PROP", 1, None), ("DISP", None, "x")], key=repr)


def test_outcome_log_levels_and_skipped_steps(spark):
    import datetime as dt

    from wellbooks.sources.sinks import outcome_log

    recs = spark.createDataFrame([(1, None, False), (2, "HELD", True), (3, None, None)],
                                 "id int, reason string, is_new boolean")
    ok = F.col("reason").isNull()
    log = outcome_log(recs, ["id"], [
        ("PROPERTY", F.lit(True), ok, "saved", F.col("reason")),
        ("COST_CENTER", F.col("is_new"), F.lit(None).cast("boolean"), "created", F.lit("no id")),
    ], dt.datetime(2025, 1, 15, 8, 0, 0, 500))
    assert _rows(log, ["id", "step", "level_code", "description"]) == sorted([
        (1, "PROPERTY", 1, "saved"), (2, "PROPERTY", 2, "PROPERTY failed: HELD"), (3, "PROPERTY", 1, "saved"),
        (2, "COST_CENTER", 2, "COST_CENTER failed: no id")], key=repr)
    assert {r.created_on for r in log.collect()} == {dt.datetime(2025, 1, 15, 8, 0, 0)}


def test_eav_upsert_rules_and_lookup_round_trip(spark):
    rules = {"BASIN": tables.OVERWRITE, "ORIENT": tables.KEEP_ON_NULL, "SPUD": tables.INSERT_ONLY}
    rnd = random.Random(17)
    stored = {}
    for e in range(40):
        for a in list(rules) + ["OTHER"]:
            if rnd.random() < 0.6:
                stored[(f"E{e}", a)] = rnd.choice(["x", "y", "z"])
    changes = {f"E{e}": {a: rnd.choice(["n1", "n2", None]) for a in rules} for e in range(20, 60)}
    attrs = spark.createDataFrame([(e, a, v) for (e, a), v in stored.items()], "entity string, attr string, value string")
    wide = spark.createDataFrame([(e, c["BASIN"], c["ORIENT"], c["SPUD"]) for e, c in changes.items()],
                                 "entity string, BASIN string, ORIENT string, SPUD string")
    got = tables.eav_upsert(attrs, wide, "entity", rules)

    want = dict(stored)
    for e, c in changes.items():
        for a, new in c.items():
            old = stored.get((e, a))
            if rules[a] == tables.OVERWRITE:
                value = new
            elif rules[a] == tables.KEEP_ON_NULL:
                value = new if new is not None else old
            else:
                value = old if old is not None else new
            if value is None:
                want.pop((e, a), None)
            else:
                want[(e, a)] = value
    assert _rows(got) == sorted(((e, a, v) for (e, a), v in want.items()), key=repr)

    entities = spark.createDataFrame([(f"E{e}",) for e in range(70)], "entity string")
    decode = spark.createDataFrame([("BASIN", "n1", "NORTH")], "attr string, code string, description string")
    back = lookups.eav_lookup(entities, got, "entity", ["BASIN", "ORIENT"], decode=decode)
    expect = []
    for e in range(70):
        b, o = want.get((f"E{e}", "BASIN")), want.get((f"E{e}", "ORIENT"))
        expect.append((f"E{e}", "NORTH" if b == "n1" else b, o))
    assert _rows(back, ["entity", "BASIN", "ORIENT"]) == sorted(expect, key=repr)
