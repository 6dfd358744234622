"""The stored operating hierarchy: wells below batteries, basins and the company.

Every row of ``org_node`` names its parent in the operating tree and, apart from it, its pad.
Wells are rows of type CC that carry a property number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbooks.functions import instant, norm, numeric_prefix, zero_if_null
from wellbooks.operators.hierarchy import ancestors
from wellbooks.operators.tables import assign_keys
from wellbooks.plans import defaults
from wellbooks.plans.wells import acting_messages, one_per_message
from wellbooks.session import fresh_run_dir
from wellbooks.sources import table_scan
from wellbooks.sources.sinks import overwrite_table

WELL_NODE, BATTERY_NODE, PAD_NODE = "CC", "BAT", "PAD"


# ---------------------------------------------------------------- revenue rolled up

def hierarchy_revenue_rollup(org_node: DataFrame, revenue_line: DataFrame, folder: str) -> DataFrame:
    """Monthly revenue of every battery, basin and company node with all wells below it.

    Only nodes with children take part in the search for ancestors, so it grows with batteries and
    not with wells. A well counts once per node however many paths lead there. ``folder`` takes the
    steps of the search.
    """
    up = org_node.select(F.col("org_id").alias("node"), F.col("parent_org_id").alias("above"))
    inner = up.join(up.select(F.col("above").alias("node")).distinct(), "node", "left_semi")
    above = ancestors(inner, folder)
    # A well's parent, and everything above that parent.
    reach = above.select(F.col("node").alias("parent_org_id"), F.col("above").alias("org_id")).union(
        inner.select("node", "node")).distinct()
    wells = (org_node.filter(norm("org_type_cd") == WELL_NODE).select(norm("org_cd").alias("prop_no"), "parent_org_id")
             .join(reach, "parent_org_id").select("prop_no", "org_id").distinct())
    monthly = (revenue_line.groupBy(norm("prop_no").alias("prop_no"), "acctg_mth")
               .agg(F.sum(zero_if_null("act_ownr_grs_amt")).alias("gross"), F.count("*").alias("lines")))
    sums = (wells.join(monthly, "prop_no").groupBy("org_id", "acctg_mth")
            .agg(F.count("*").alias("wells"), F.sum("gross").cast("decimal(28,2)").alias("gross"), F.sum("lines").alias("lines")))
    named = org_node.filter(~F.coalesce(norm("org_type_cd") == WELL_NODE, F.lit(False))).select("org_id", "org_nm", "org_type_cd")
    return named.join(sums, "org_id").select("org_id", "org_nm", "org_type_cd", "acctg_mth", "wells", "gross", "lines")


def run_hierarchy_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy_revenue_rollup(table_scan(spark, data_dir, "org_node"),
                                    table_scan(spark, data_dir, "revenue_line", ["prop_no", "acctg_mth", "act_ownr_grs_amt"]),
                                    fresh_run_dir(spark, "hierarchy_revenue_rollup"))


HIERARCHY_REVENUE_ROLLUP_SQL = """
WITH RECURSIVE r(prop_no, org_id) AS (
  SELECT upper(trim(org_cd)), parent_org_id FROM org_node WHERE upper(trim(org_type_cd)) = 'CC'
  UNION
  SELECT r.prop_no, o.parent_org_id FROM r JOIN org_node o ON o.org_id = r.org_id),
m AS (SELECT upper(trim(prop_no)) AS prop_no, acctg_mth, sum(coalesce(act_ownr_grs_amt, 0)) AS gross, count(*) AS lines
      FROM revenue_line GROUP BY 1, 2)
SELECT o.org_id, o.org_nm, o.org_type_cd, m.acctg_mth, count(DISTINCT m.prop_no) AS wells, sum(m.gross) AS gross, sum(m.lines) AS lines
FROM r JOIN m ON m.prop_no = r.prop_no JOIN org_node o ON o.org_id = r.org_id
WHERE upper(trim(o.org_type_cd)) <> 'CC'
GROUP BY 1, 2, 3, 4
"""


# ---------------------------------------------------------------- moving wells

def named_parents(org_node: DataFrame, well_change: DataFrame) -> DataFrame:
    """prop_no, kind (BAT or PAD), msg_seq, name and org_id of each battery and pad that an acting message
    names for its well. org_id is NULL if none is stored under that name; of several the smallest counts."""
    messages = one_per_message(acting_messages(well_change)).filter(F.col("prop_no").isNotNull())
    named = messages.select("prop_no", "msg_seq", F.explode(F.array(
        F.struct(F.lit(BATTERY_NODE).alias("kind"), norm("battery").alias("name")),
        F.struct(F.lit(PAD_NODE).alias("kind"), norm("pad_name").alias("name")))).alias("n")).select("prop_no", "msg_seq", "n.*")
    stored = (org_node.groupBy(norm("org_type_cd").alias("kind"), norm("org_nm").alias("name")).agg(F.min("org_id").alias("org_id")))
    return named.filter(F.col("name").isNotNull()).join(stored, ["kind", "name"], "left")


def well_parent_moves(org_node: DataFrame, parents: DataFrame) -> DataFrame:
    """Each well's row of the hierarchy with the battery and pad that its latest message naming a stored
    one gives (``parents`` from :func:`named_parents`), and whether they differ from the stored ones."""
    known = F.col("org_id").isNotNull()

    def latest(kind: str) -> Column:
        return F.max(F.when(known & (F.col("kind") == kind), F.struct("msg_seq", "org_id")))["org_id"]

    last = parents.groupBy(F.col("prop_no").alias("_well")).agg(latest(BATTERY_NODE).alias("battery"), latest(PAD_NODE).alias("pad"))
    wells = org_node.filter(norm("org_type_cd") == WELL_NODE).join(last, norm("org_cd") == F.col("_well"), "left")
    battery, pad = F.coalesce("battery", "parent_org_id"), F.coalesce("pad", "pad_org_id")
    return wells.select("org_id", "org_cd", battery.alias("parent_org_id"), pad.alias("pad_org_id"),
                        (~battery.eqNullSafe(F.col("parent_org_id"))).alias("battery_moved"),
                        (~pad.eqNullSafe(F.col("pad_org_id"))).alias("pad_moved"))


def moved_hierarchy(org_node: DataFrame, moves: DataFrame) -> DataFrame:
    """The whole hierarchy with the wells' new parents; other rows are unchanged."""
    new = moves.select("org_id", F.col("parent_org_id").alias("_parent"), F.col("pad_org_id").alias("_pad"), F.lit(True).alias("_well"))
    j = org_node.join(new, "org_id", "left")
    return j.withColumns({"parent_org_id": F.when(F.col("_well"), F.col("_parent")).otherwise(F.col("parent_org_id")),
                          "pad_org_id": F.when(F.col("_well"), F.col("_pad")).otherwise(F.col("pad_org_id"))}).select(*org_node.columns)


def run_well_parent_moves(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the moves, the new hierarchy, and the messages whose battery is not stored yet, to be
    tried again; return the moves."""
    out = out_dir or fresh_run_dir(spark, "well_parent_moves")
    org_node = table_scan(spark, data_dir, "org_node")
    parents = overwrite_table(named_parents(org_node, table_scan(spark, data_dir, "well_change")), f"{out}/named_parents")
    overwrite_table(parents.filter((F.col("kind") == BATTERY_NODE) & F.col("org_id").isNull()).select("msg_seq", "prop_no", F.col("name").alias("battery")),
                    f"{out}/waiting_messages")
    moves = overwrite_table(well_parent_moves(org_node, parents), f"{out}/moves")
    overwrite_table(moved_hierarchy(org_node, moves), f"{out}/org_node")
    return moves


# ---------------------------------------------------------------- whole hierarchy

def new_nodes(org_node: DataFrame, well_change: DataFrame, clock: dt.datetime) -> DataFrame:
    """Rows for the pads and wells that acting messages name and the hierarchy lacks, in the order of
    their first message, with ids and pad numbers that go on from the largest stored ones.

    A pad is a root of its own. Batteries are not created: a message that names an unknown one waits for it.
    """
    messages = one_per_message(acting_messages(well_change))
    first, none = F.min("msg_seq").alias("first_seq"), F.lit(None)
    pads = (messages.groupBy(norm("pad_name").alias("org_nm")).agg(first).filter(F.col("org_nm").isNotNull())
            .join(org_node.filter(norm("org_type_cd") == PAD_NODE).select(norm("org_nm").alias("org_nm")), "org_nm", "left_anti")
            .select(F.lit(PAD_NODE).alias("org_type_cd"), none.cast("string").alias("org_cd"), "org_nm", "first_seq"))
    wells = (messages.filter(F.col("prop_no").isNotNull()).groupBy(F.col("prop_no").alias("org_cd"))
             .agg(F.max(F.struct("msg_seq", "well_name"))["well_name"].alias("org_nm"), first)
             .join(org_node.filter(norm("org_type_cd") == WELL_NODE).select(norm("org_cd").alias("org_cd")), "org_cd", "left_anti")
             .select(F.lit(WELL_NODE).alias("org_type_cd"), "org_cd", "org_nm", "first_seq"))
    last = org_node.agg(F.coalesce(F.max("org_id"), F.lit(0)).alias("id"), F.coalesce(F.max(numeric_prefix("org_cd")), F.lit(0)).alias("number")).first()
    numbered, _ = assign_keys(pads.unionByName(wells), last["id"], [F.col("first_seq"), F.col("org_type_cd"), F.col("org_cd"), F.col("org_nm")], "org_id")
    pad_number = F.concat((F.col("org_id") - F.lit(last["id"]) + F.lit(last["number"])).cast("string"), F.lit("PAD"))
    return numbered.select("org_id", F.coalesce("org_cd", pad_number).alias("org_cd"), "org_nm", "org_type_cd", none.cast("long").alias("parent_org_id"),
                           none.cast("long").alias("pad_org_id"), instant(clock).alias("updt_dt"))


def well_hierarchy_sync(org_node: DataFrame, well_change: DataFrame, clock: dt.datetime, folder: str) -> DataFrame:
    """The stored hierarchy brought up to the messages: every row with its parents and what happened to it
    (CREATE, MOVE or KEEP). A second run on the result creates and moves nothing.

    The new rows are stored below ``folder`` first, so their numbers are issued once.
    """
    new = overwrite_table(new_nodes(org_node, well_change, clock), f"{folder}/new_nodes")
    grown = org_node.unionByName(new)
    moves = well_parent_moves(grown, named_parents(grown, well_change))
    moved = moves.filter(F.col("battery_moved") | F.col("pad_moved")).select("org_id", F.lit(True).alias("_moved"))
    made = new.select("org_id", F.lit(True).alias("_new"))
    action = F.when(F.col("_new"), "CREATE").when(F.col("_moved"), "MOVE").otherwise("KEEP")
    return (moved_hierarchy(grown, moves).join(made, "org_id", "left").join(moved, "org_id", "left").withColumn("action", action)
            .withColumn("updt_dt", F.when(F.col("action") == "MOVE", instant(clock)).otherwise(F.col("updt_dt"))).drop("_new", "_moved"))


def run_well_hierarchy_sync(spark: SparkSession, data_dir: str, clock: dt.datetime = defaults.RUN_CLOCK, out_dir: str | None = None) -> DataFrame:
    """Write and return the new hierarchy."""
    out = out_dir or fresh_run_dir(spark, "well_hierarchy_sync")
    return overwrite_table(well_hierarchy_sync(table_scan(spark, data_dir, "org_node"), table_scan(spark, data_dir, "well_change"), clock, out),
                           f"{out}/well_hierarchy")
