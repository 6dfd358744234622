"""Property cross-reference build and resolve on made-up legacy sources."""

from __future__ import annotations

from wellbooks.plans import property_xref as px


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_build_and_resolve(spark):
    # Made-up legacy estate: two wells, cost centres (one with a TX number), batteries,
    # a water asset, ledger usage, one capital project and override lists.
    wells = _df(spark, [("101", "600", "WELL A"), ("102", "700", "WELL B"), ("103", "600", "WELL C")],
                "cost_center_ref string, operator string, description string")
    types = _df(spark, [("101", "WL")], "cost_center_ref string, property_type string")
    centres = _df(spark, [("TX.01", "600", "tx office"), ("OPS", "600", "ops"), ("IDLE", "600", "idle"),
                          ("101", "600", "dup of well")], "cost_center_ref string, operator string, name string")
    usage = _df(spark, [("TX.01",), ("101",), ("101",)], "cost_center_ref string")
    history = _df(spark, [("OPS", "H1"), ("103", "AFE000001")], "cost_center_ref string, history_id string")
    batteries = _df(spark, [("North Bty", "W1"), ("Alpha Bty", "W2"), ("North Bty", "W3"), ("Lost", None)],
                    "facility_name string, well_name string")
    mdm = _df(spark, [("900J", "MDM WELL", "WL")], "prop_no string, prop_nm string, prop_type_cd string")
    overrides = _df(spark, [("OPS", "222001J")], "legacy_prop_no string, new_prop_no string")
    dups = _df(spark, [("102",)], "legacy_prop_no string")
    water = _df(spark, [("W9", "pond", "FP")], "property_number string, property_name string, type string")
    built = px.property_xref_build(wells, types, centres, usage, history, batteries, mdm, overrides, dups, water)
    rows = {(r.legacy_prop_no, r.new_prop_no): r for r in built.collect()}
    assert set(rows) == {("101", "101J"), ("102", "3102J"), ("103", "103J"), ("TX.01", "TX.1J"), ("OPS", "222001J"),
                         (None, "600501J"), (None, "600502J"), (None, "900J"), (None, "W9")}
    assert rows[("101", "101J")].prop_type == "WL" and rows[("103", "103J")].prop_type == "GA"
    assert rows[("102", "3102J")].import_fl == "N" and rows[(None, "600502J")].prop_nm == "NORTH BTY"
    projects = _df(spark, [("AFE0000012", "DC")], "project_id string, type_code string")
    master = _df(spark, [("101J",), ("900J",)], "prop_no string")
    attrs = _df(spark, [("103J", "WI")], "prop_no string, attr_type_cd string")
    type_over = _df(spark, [("W9", "GA")], "new_prop_no string, prop_type string")
    names = _df(spark, [("POND", "DO NOT USE - POND")], "old_name string, new_name string")
    steps = [(_df(spark, [("103", "501665")], "legacy_prop_no string, new_prop_no string"), None, None),
             (_df(spark, [("103",)], "legacy_prop_no string"), "N", None),
             (_df(spark, [("102", "340074J")], "legacy_prop_no string, new_prop_no string"), "Y", "WL")]
    out = {r.legacy_prop_no or r.new_prop_no: r for r in
           px.property_xref_resolve(built, usage, history, projects, master, attrs, type_over, names, steps).collect()}
    assert out["101"].existed == "Y" and out["101"].import_fl == "Y"
    assert out["103"].new_prop_no == "501665" and out["103"].import_fl == "N" and out["103"].mdm_prop == "Y"
    assert out["OPS"].import_fl == "N" and out["TX.01"].import_fl == "Y"
    assert out["102"].new_prop_no == "340074J" and out["102"].import_fl == "Y" and out["102"].prop_type == "WL"
    assert out["W9"].prop_type == "GA" and out["W9"].prop_nm == "DO NOT USE - POND" and out["W9"].existed == "N"
    assert out["900J"].existed == "Y" and out["600501J"].mdm_prop == "N"
