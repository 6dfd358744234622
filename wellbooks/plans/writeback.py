"""The whole writeback of well messages: every well master table brought up to date in one run."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wellbooks.functions import norm
from wellbooks.plans import defaults
from wellbooks.plans.hierarchy import well_hierarchy_sync
from wellbooks.plans.well_versions import history_messages, well_history_sync
from wellbooks.plans.wells import (acting_messages, assign_cost_center_ids, former_name_comments, new_wells_from_changes, one_per_message,
                                   well_attribute_upsert, well_change_resolve, well_master_upsert)
from wellbooks.session import fresh_run_dir
from wellbooks.sources import table_scan
from wellbooks.sources.sinks import outcome_log, overwrite_table


def writeback_outcomes(acting: DataFrame, refused: DataFrame, ids: DataFrame, clock: dt.datetime) -> DataFrame:
    """The writeback's outcome log: per acting message, the property-master step
    (success, or failure with the refusal reason) and, for a message creating a new
    property, the cost-centre step."""
    reasons = refused.groupBy("msg_seq", "uwi").agg(F.max("reason").alias("reason"))
    records = (acting.select("msg_seq", "uwi", norm("property_number").alias("prop_no")).distinct()
               .join(reasons, ["msg_seq", "uwi"], "left")
               .join(ids.select("prop_no", "id_cost_cntr", F.lit(True).alias("_new")), "prop_no", "left"))
    accepted = F.col("reason").isNull()
    steps = [
        ("PROPERTY", F.lit(True), accepted, "property master upsert successful", F.col("reason")),
        ("COST_CENTER", F.col("_new").isNotNull() & accepted, F.col("id_cost_cntr").isNotNull(),
         "cost centre created", F.lit("no cost-centre id issued")),
    ]
    return outcome_log(records, ["msg_seq", "uwi", "prop_no"], steps, clock)


def run_well_writeback(spark: SparkSession, data_dir: str, clock: dt.datetime = defaults.RUN_CLOCK,
                       out_dir: str | None = None) -> DataFrame:
    """Resolve the messages, then write every well master table into one run folder:
    resolved messages, property master, attributes, comments, hierarchy, histories,
    refused messages and the outcome log per message and step. Returns the row count
    written per table, counted while writing."""
    out = out_dir or fresh_run_dir(spark, "well_writeback")
    raw, master, org_node, attributes = (table_scan(spark, data_dir, t) for t in ("well_change", "property_master", "org_node", "property_attribute"))
    counts = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        seen = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
        stored = overwrite_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), f"{out}/{name}")
        counts[name] = seen.get["rows"]
        return stored

    # Every stage starts from the acting messages, one row per number. They are derived once and stored.
    changes = overwrite_table(one_per_message(acting_messages(raw)).select(*raw.columns), f"{out}/acting_messages")
    new_master, refused = well_master_upsert(changes, master, clock)
    # A refused message changes no table at all.
    refused = store("refused_messages", refused)
    accepted = overwrite_table(changes.join(refused.select("msg_seq").distinct(), "msg_seq", "left_anti")
                               .select(*raw.columns), f"{out}/accepted_messages")
    ids = overwrite_table(assign_cost_center_ids(new_wells_from_changes(accepted, master), master)[0], f"{out}/cost_center_ids")
    new_master = (new_master.join(ids.withColumnRenamed("id_cost_cntr", "_id"), "prop_no", "left")
                  .withColumn("id_cost_cntr", F.coalesce("id_cost_cntr", "_id")).drop("_id"))
    # The default basin is taken over all messages, acting or not.
    store("resolved_messages", well_change_resolve(raw, master))
    store("property_master", new_master)
    store("well_attributes", well_attribute_upsert(accepted))
    store("well_comments", former_name_comments(accepted))
    store("well_hierarchy", well_hierarchy_sync(org_node, accepted, clock, out))
    store("well_history", well_history_sync(attributes, history_messages(accepted, master)))
    store("outcome_log", writeback_outcomes(changes, refused, ids, clock))
    return spark.createDataFrame(sorted(counts.items()), "table_name string, rows long")
