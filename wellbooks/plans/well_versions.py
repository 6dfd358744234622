"""Continuing the stored status, class and tax-lease histories of wells with master-data messages.

Histories are rows of ``property_attribute`` with validity dates. A run returns the whole new
history, which can be stored and continued by the next run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellbooks.functions import norm
from wellbooks.plans.wells import _MESSAGE_ORDER_SQL, acting_messages, identifier_columns, one_per_message, resolve_messages
from wellbooks.session import fresh_run_dir
from wellbooks.sources import table_scan
from wellbooks.sources.sinks import overwrite_table

STATUS, CLASS, LEASE = "STA", "CLS", "LSE"
OPEN_DATE = dt.date(9999, 12, 31)


def _history(property_attribute: DataFrame, *kinds: str) -> DataFrame:
    return (property_attribute.filter(norm("attr_type_cd").isin(*kinds) & F.col("prop_no").isNotNull())
            .select(norm("prop_no").alias("prop_no"), norm("attr_type_cd").alias("attr_type_cd"), norm("attr_value").alias("attr_value"),
                    "eff_dt_from", "eff_dt_to", "updt_dt"))


def history_messages(well_change: DataFrame, property_master: DataFrame) -> DataFrame:
    """Acting messages with a property number, normalised, with their status and identifiers."""
    chosen = one_per_message(acting_messages(well_change))
    extra = chosen.select("msg_seq", "received_ts", norm("well_status").alias("well_status"), *identifier_columns())
    return resolve_messages(chosen, well_change, property_master).join(extra, "msg_seq").filter(F.col("prop_no").isNotNull())


# ---------------------------------------------------------------- status and class

def well_status_versions(property_attribute: DataFrame, messages: DataFrame) -> DataFrame:
    """The status and class history of every property, stored versions and messages taken together.

    Each stored version and each message sets a value from a date on, so a late message splits the
    version that covers its date, and the order of arrival makes no difference. On one date a message
    beats a stored value, then the last message or the latest update counts. A value equal to the one
    before it opens no version. A history has one value per day at most, which bounds the windows.
    """
    none = F.lit(None)
    stored = _history(property_attribute, STATUS, CLASS).filter(F.col("eff_dt_from").isNotNull()).select(
        "prop_no", "attr_type_cd", "eff_dt_from", F.struct(F.lit(0).alias("sent"), none.cast("long").alias("seq"), "updt_dt", "attr_value").alias("by"))

    def sent(kind: str, value: str, told: DataFrame) -> DataFrame:
        return told.select("prop_no", F.lit(kind).alias("attr_type_cd"), F.to_date("status_date").alias("eff_dt_from"), F.struct(
            F.lit(1).alias("sent"), F.col("msg_seq").alias("seq"), none.cast("timestamp_ntz").alias("updt_dt"), F.col(value).alias("attr_value")).alias("by"))

    told = sent(STATUS, "well_status", messages.filter("status_known")).unionByName(sent(CLASS, "well_class", messages))
    daily = (stored.unionByName(told).groupBy("prop_no", "attr_type_cd", "eff_dt_from").agg(F.max("by")["attr_value"].alias("attr_value")))
    history = Window.partitionBy("prop_no", "attr_type_cd").orderBy("eff_dt_from")
    before = F.lag(F.struct("attr_value")).over(history)
    changes = daily.withColumn("_before", before).filter(F.col("_before").isNull() | ~F.col("_before.attr_value").eqNullSafe(F.col("attr_value")))
    end = F.coalesce(F.date_sub(F.lead("eff_dt_from").over(history), 1), F.lit(OPEN_DATE))
    return changes.select("prop_no", "attr_type_cd", "attr_value", "eff_dt_from", end.alias("eff_dt_to"))


def run_well_status_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the new histories."""
    messages = history_messages(table_scan(spark, data_dir, "well_change"), table_scan(spark, data_dir, "property_master"))
    versions = well_status_versions(table_scan(spark, data_dir, "property_attribute"), messages)
    return overwrite_table(versions, f"{out_dir or fresh_run_dir(spark, 'well_status_versions')}/histories")


WELL_STATUS_VERSIONS_SQL = f"""
WITH a AS (SELECT * FROM well_change WHERE upper(trim(acq_flag)) = 'Y'
           QUALIFY row_number() OVER (PARTITION BY msg_seq ORDER BY {_MESSAGE_ORDER_SQL}) = 1),
m AS (SELECT msg_seq, upper(trim(property_number)) AS p, upper(trim(well_status)) AS s,
             CASE upper(trim(well_class_name)) WHEN 'OIL' THEN 'O' WHEN 'GAS' THEN 'G' WHEN 'DISPOSAL' THEN 'D' ELSE 'U' END AS c,
             CAST(CASE WHEN well_status_effective_date IS NULL OR upper(trim(well_status)) = 'CANCELLED' THEN received_ts
                       ELSE well_status_effective_date END AS DATE) AS d FROM a WHERE property_number IS NOT NULL),
e AS (SELECT p, 'STA' AS t, s AS v, d, 1 AS sent, msg_seq AS q, NULL AS u FROM m
      WHERE s IN ('PRODUCING', 'SHUT IN', 'DRILLING', 'COMPLETING', 'CANCELLED', 'PLUGGED')
      UNION ALL SELECT p, 'CLS', c, d, 1, msg_seq, NULL FROM m
      UNION ALL SELECT upper(trim(prop_no)), upper(trim(attr_type_cd)), upper(trim(attr_value)), eff_dt_from, 0, NULL, updt_dt FROM property_attribute
      WHERE upper(trim(attr_type_cd)) IN ('STA', 'CLS') AND eff_dt_from IS NOT NULL),
o AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY p, t, d ORDER BY sent DESC, q DESC, u DESC, v DESC NULLS LAST) = 1),
k AS (SELECT * FROM o WINDOW w AS (PARTITION BY p, t ORDER BY d) QUALIFY row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w)
SELECT p AS prop_no, t AS attr_type_cd, v AS attr_value, d AS eff_dt_from,
       coalesce(lead(d) OVER (PARTITION BY p, t ORDER BY d) - 1, DATE '9999-12-31') AS eff_dt_to FROM k
"""


# ---------------------------------------------------------------- tax leases

LEASE_COLUMNS = "prop_no string, lease_no string, eff_dt_from date, eff_dt_to date"


def well_lease_versions(property_attribute: DataFrame, messages: DataFrame) -> DataFrame:
    """The tax-lease history of every property, continued by messages in their order.

    A message that changes both the lease and the well's class ends a version begun before its month
    and opens another; within the month it changes nothing. Any other message corrects the current
    version. A property without an open version gets one. Closed versions stay as they are.
    """
    versions = _history(property_attribute, LEASE).select("prop_no", F.col("attr_value").alias("lease_no"), "eff_dt_from", "eff_dt_to").distinct()

    def latest_open(rows: DataFrame, value: str) -> DataFrame:
        return (rows.filter(F.col("eff_dt_to") == F.lit(OPEN_DATE)).groupBy("prop_no")
                .agg(F.max(F.struct("eff_dt_from", F.col(value).alias("value"))).alias("o")).select("prop_no", "o.*"))

    lease = latest_open(versions, "lease_no").select("prop_no", F.col("value").alias("open_lease"), F.col("eff_dt_from").alias("open_from"), F.lit(True).alias("has_open"))
    held = latest_open(_history(property_attribute, CLASS), "attr_value").select("prop_no", F.col("value").alias("open_class"))
    rows = (messages.select("prop_no", "msg_seq", "lease_no", "permit_flag", "well_class", F.to_date(F.date_trunc("month", "received_ts")).alias("month"))
            .join(lease, "prop_no", "left").join(held, "prop_no", "left").withColumn("has_open", F.coalesce("has_open", F.lit(False))))

    def continued(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A sorted stream: only the current version of one property is kept, however many messages it has.
        prop, lease, start, well_class, done = None, None, None, None, []

        def closed(end: dt.date) -> tuple:
            return prop, lease, start, end

        for batch in batches:
            for m in batch.itertuples(index=False):
                if m.prop_no != prop:
                    if prop is not None:
                        done.append(closed(OPEN_DATE))
                    prop, lease, start, well_class = m.prop_no, m.open_lease, m.open_from, m.open_class
                    if not m.has_open:
                        lease, start, well_class = m.lease_no, m.month, m.well_class
                        continue
                both = ("" if m.permit_flag else m.lease_no) != (lease or "") and well_class is not None and m.well_class != well_class
                well_class = m.well_class
                if not both:
                    lease = m.lease_no
                elif start is None or start < m.month:
                    done.append(closed(m.month - dt.timedelta(days=1)))
                    lease, start = m.lease_no, m.month
            yield pd.DataFrame(done, columns=["prop_no", "lease_no", "eff_dt_from", "eff_dt_to"], dtype=object)
            done = []
        if prop is not None:
            yield pd.DataFrame([closed(OPEN_DATE)], columns=["prop_no", "lease_no", "eff_dt_from", "eff_dt_to"], dtype=object)

    new = rows.repartition("prop_no").sortWithinPartitions("prop_no", "msg_seq").mapInPandas(continued, LEASE_COLUMNS)
    replaced = lease.join(messages.select("prop_no"), "prop_no", "left_semi").select(F.col("prop_no").alias("_p"), "open_lease", "open_from")
    same = ((F.col("prop_no") == F.col("_p")) & F.col("lease_no").eqNullSafe(F.col("open_lease")) & F.col("eff_dt_from").eqNullSafe(F.col("open_from"))
            & (F.col("eff_dt_to") == F.lit(OPEN_DATE)))
    return versions.join(replaced, same, "left_anti").unionByName(new)


def run_well_lease_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the new history."""
    messages = history_messages(table_scan(spark, data_dir, "well_change"), table_scan(spark, data_dir, "property_master"))
    versions = well_lease_versions(table_scan(spark, data_dir, "property_attribute"), messages)
    return overwrite_table(versions, f"{out_dir or fresh_run_dir(spark, 'well_lease_versions')}/leases")


# ---------------------------------------------------------------- all histories

HISTORY_COLUMNS = ["prop_no", "attr_type_cd", "attr_value", "eff_dt_from", "eff_dt_to", "updt_dt"]


def well_history_sync(property_attribute: DataFrame, messages: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """Status, class and lease histories of all properties, continued by ``messages``, in the columns of the
    attribute table, so that the next run can go on from them.

    Statuses and classes depend on dates alone and take every message. Leases depend on the messages'
    order, so messages listed in ``applied`` (msg_seq) are left out there. A second run with the same
    messages changes nothing.
    """
    fresh = messages if applied is None else messages.join(applied.select("msg_seq"), "msg_seq", "left_anti")
    leases = well_lease_versions(property_attribute, fresh).select(
        "prop_no", F.lit(LEASE).alias("attr_type_cd"), F.col("lease_no").alias("attr_value"), "eff_dt_from", "eff_dt_to")
    return (well_status_versions(property_attribute, messages).unionByName(leases)
            .withColumn("updt_dt", F.lit(None).cast("timestamp_ntz")).select(*HISTORY_COLUMNS))


def run_well_history_sync(spark: SparkSession, data_dir: str, previous: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write and return the new histories, and note the applied messages beside them. ``previous`` is the
    folder of an earlier run to go on from; the first run goes on from the attribute table."""
    out = out_dir or fresh_run_dir(spark, "well_history_sync")
    messages = history_messages(table_scan(spark, data_dir, "well_change"), table_scan(spark, data_dir, "property_master"))
    stored = spark.read.parquet(f"{previous}/well_history") if previous else table_scan(spark, data_dir, "property_attribute")
    applied = spark.read.parquet(f"{previous}/applied_messages") if previous else None
    history = overwrite_table(well_history_sync(stored, messages, applied), f"{out}/well_history", partition_by=["attr_type_cd"])
    overwrite_table(messages.select("msg_seq"), f"{out}/applied_messages")
    return history.select(*HISTORY_COLUMNS)
