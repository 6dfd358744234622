"""Streaming well writeback: keep the property master current as well messages arrive.

Each micro-batch writes its acting messages under its own batch id, together with the
batteries it is the first to name; nothing stored before is copied. Spark's checkpoint
records which batches completed, and a batch replayed after a stop rewrites its own
folders with the same rows.

The master is the batch upsert over all messages stored so far, so after the whole stream
it equals the upsert over the whole table: messages take effect by ``msg_seq``, never by
arrival, of a number delivered with different contents one row counts wherever its copies
arrived, and duplicate deliveries change nothing. Messages naming a battery that is not yet
registered are held back and written after the batch's new batteries have been numbered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wellbooks.functions import norm
from wellbooks.operators.numbering import dense_rank_ids
from wellbooks.plans import defaults
from wellbooks.plans.wells import BATTERY_BASE, MASTER_COLUMNS, acting_messages, well_master_upsert
from wellbooks.session import fresh_run_dir
from wellbooks.sources import stream_path, table_path, table_scan

# The message table's columns in their order, which decides between different rows of one message number.
MESSAGE_SCHEMA = ("msg_seq long, received_ts timestamp_ntz, uwi string, property_number string, well_government_id string, well_name string, "
                  "well_name_fka string, basin string, battery string, pad_name string, state_shl string, county_shl string, divestiture string, "
                  "esi_id string, foreman_name string, pumper_name string, well_orientation string, well_class_name string, well_status string, "
                  "well_status_effective_date timestamp_ntz, drilling_permit_number string, rrc_lease_id string, regulatory_lease_name string, "
                  "acq_flag string")
REGISTER_SCHEMA = "battery string, battery_no long"
BATCH_BYTES = 64 << 20


def apply_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store one micro-batch of messages and number the batteries it is the first to name."""
    spark = batch.sparkSession
    register = spark.read.parquet(f"{out_dir}/batteries").filter(F.col("batch_id") < batch_id)
    battery = acting_messages(batch).withColumn("_battery", norm("battery"))
    marked = battery.join(register.select(F.col("battery").alias("_battery"), F.lit(True).alias("_known")), "_battery", "left")
    waiting = F.col("_battery").isNotNull() & F.col("_known").isNull()

    def store(rows: DataFrame, waited: int) -> None:
        rows.select(*batch.columns).write.mode("overwrite").parquet(f"{out_dir}/messages/batch_id={batch_id}/waited={waited}")

    store(marked.filter(~waiting), 0)
    held = marked.filter(waiting)
    seed = register.agg(F.coalesce(F.max("battery_no"), F.lit(BATTERY_BASE)).alias("m")).first()["m"]
    fresh = dense_rank_ids(held.select(F.col("_battery").alias("battery")), "battery", "_rank")
    (fresh.select("battery", (F.lit(seed) + F.col("_rank")).cast("long").alias("battery_no"))
     .write.mode("overwrite").parquet(f"{out_dir}/batteries/batch_id={batch_id}"))
    store(held, 1)


def prepare_state(spark: SparkSession, out_dir: str) -> None:
    """Write the empty messages and register that come before every batch (batch id -1),
    so the first batch reads an existing, empty table. Call it once before applying
    batches to ``out_dir``; rewriting it on a restart changes nothing."""
    for folder, schema in (("messages/batch_id=-1/waited=0", MESSAGE_SCHEMA), ("batteries/batch_id=-1", REGISTER_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{out_dir}/{folder}")


def start_well_change_stream(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Stream the message files under ``source`` into the tables under ``out_dir``.

    A batch takes files up to ``BATCH_BYTES`` together, so many small files cost no more batches than
    few large ones, or ``files_per_batch`` files if given.
    """
    prepare_state(spark, out_dir)
    schema = spark.read.parquet(source).schema
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    messages = (spark.readStream.schema(schema).option(*limit)
                .parquet(stream_path(source)))
    writer = (messages.writeStream.foreachBatch(lambda df, bid: apply_batch(df, bid, out_dir))
              .option("checkpointLocation", f"{out_dir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_master(spark: SparkSession, property_master: DataFrame, out_dir: str,
                   clock: dt.datetime) -> DataFrame:
    """The property master with all messages stored so far applied."""
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{out_dir}/messages").drop("batch_id", "waited")
    return well_master_upsert(messages, property_master, clock)[0]


def run_well_change_stream(spark: SparkSession, data_dir: str, clock: dt.datetime = defaults.RUN_CLOCK,
                           out_dir: str | None = None) -> DataFrame:
    """Stream the whole message table, then write and return the current master."""
    out = out_dir or fresh_run_dir(spark, "well_change_stream")
    start_well_change_stream(spark, table_path(data_dir, "well_change"), out).awaitTermination()
    master = current_master(spark, table_scan(spark, data_dir, "property_master"), out, clock)
    master.write.mode("overwrite").parquet(f"{out}/property_master")
    return spark.read.parquet(f"{out}/property_master").select(*MASTER_COLUMNS)
