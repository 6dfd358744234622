"""Well master-data synchronisation from the master-data system's well messages.

Each message describes one well (by its unique well identifier, the UWI) at one
point in the message sequence. Only messages flagged for acquisition act, and an
exact repeat of a message counts once. The jobs here resolve messages against the
property master, number new properties, batteries and pads, and fold the messages
into the master tables.

Every "last value" is ``max(struct(msg_seq, value))`` per key: an aggregation that
Spark combines map-side, that gives the same answer in any arrival order and is
unchanged when a message is applied twice. No step collects a well's messages into
a list, and the only values brought to the driver are single seeds (a maximum id).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbooks.functions import format_well_number, instant, is_digits, norm, numeric_prefix, pad_identifier
from wellbooks.operators.numbering import dense_rank_ids, global_row_number
from wellbooks.operators.sequence import sequence_context
from wellbooks.plans import defaults
from wellbooks.session import fresh_run_dir
from wellbooks.sources import table_scan
from wellbooks.sources.sinks import overwrite_table

# Well statuses the master knows; any other status in a message is not a change.
KNOWN_STATUSES = ("PRODUCING", "SHUT IN", "DRILLING", "COMPLETING", "CANCELLED", "PLUGGED")
# Well class codes of the master by message class name; every other class is U.
CLASS_CODES = {"OIL": "O", "GAS": "G", "DISPOSAL": "D"}
# Orientation given to wells whose messages never state one.
DEFAULT_ORIENTATION = "HRZ"
# Type and status of properties created from messages.
NEW_PROPERTY_TYPE = "WL"
NEW_PROPERTY_STATUS = "ACT"
# Battery property numbers are this base plus the battery's rank by name.
BATTERY_BASE = 600500
# Attribute codes of the well attribute table and the message field each comes from.
ATTRIBUTES = (("BSN", "basin"), ("WOR", "well_orientation"), ("FOR", "foreman_name"),
              ("PUM", "pumper_name"), ("ESI", "esi_id"))
# Attributes every messaged property carries, even when no message gave a value.
ALWAYS_ATTRIBUTES = ("BSN", "WOR")
# User stamped on master rows written from messages.
SYNC_USER = "WELLSYNC"
# Reasons a message is refused.
REFUSED_NO_PROPERTY = "PROPERTY NUMBER MISSING"
REFUSED_HELD = "PROPERTY NUMBER HELD BY ANOTHER UWI"


def _last(value: Column, seq: str = "msg_seq") -> Column:
    """Struct of (sequence, value) whose maximum is the last message's value."""
    return F.struct(F.col(seq).alias("seq"), value.alias("v"))


def _last_non_null(value: Column, seq: str = "msg_seq") -> Column:
    return F.when(value.isNotNull(), _last(value, seq))


def acting_messages(well_change: DataFrame) -> DataFrame:
    """Messages flagged for acquisition, exact repeats once, with the normalised
    property number ``prop_no``."""
    return (well_change.filter(norm("acq_flag") == "Y").distinct()
            .withColumn("prop_no", norm("property_number")))


def one_per_message(messages: DataFrame) -> DataFrame:
    """One row per message number: the latest received, then the greatest row by the other
    columns in table order, NULL lowest."""
    rest = [c for c in messages.columns if c not in ("msg_seq", "received_ts")]
    return messages.groupBy("msg_seq").agg(F.max(F.struct("received_ts", *rest)).alias("_m")).select("msg_seq", "_m.*")


def master_keys(property_master: DataFrame) -> DataFrame:
    return property_master.select(norm("prop_no").alias("prop_no")).filter(F.col("prop_no").isNotNull()).distinct()


def default_basin(well_change: DataFrame, property_master: DataFrame) -> Column:
    """The alphabetically first basin known to the messages or the master."""
    first = (well_change.select("basin").unionByName(property_master.select("basin"))
             .agg(F.min("basin").alias("b")).first()["b"])
    return F.lit(first).cast("string")


# ---------------------------------------------------------------- resolving

def well_change_resolve(well_change: DataFrame, property_master: DataFrame) -> DataFrame:
    """One normalised row per acting message number, marked new when its property is unknown."""
    return resolve_messages(one_per_message(acting_messages(well_change)), well_change, property_master)


def resolve_messages(msgs: DataFrame, well_change: DataFrame, property_master: DataFrame) -> DataFrame:
    """Normalise every row of ``msgs``; the default basin comes from all messages and the master."""
    known = master_keys(property_master).withColumn("_known", F.lit(True))
    status = norm("well_status")
    cls = norm("well_class_name")
    well_class = F.lit("U")
    for name, code in reversed(list(CLASS_CODES.items())):
        well_class = F.when(cls == name, code).otherwise(well_class)
    return (msgs.join(known, "prop_no", "left")
            .select("msg_seq", "uwi", "prop_no",
                    F.col("_known").isNull().alias("is_new"),
                    F.coalesce("basin", default_basin(well_change, property_master)).alias("basin"),
                    well_class.alias("well_class"),
                    F.coalesce("state_shl", F.lit("000")).alias("state_shl"),
                    F.coalesce("county_shl", F.lit("000")).alias("county_shl"),
                    F.upper("well_orientation").alias("well_orientation"),
                    F.when(F.col("well_status_effective_date").isNull() | (status == "CANCELLED"),
                           F.col("received_ts")).otherwise(F.col("well_status_effective_date"))
                    .cast("timestamp_ntz").alias("status_date"),
                    F.coalesce(status.isin(*KNOWN_STATUSES), F.lit(False)).alias("status_known")))


def run_well_change_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_change_resolve(table_scan(spark, data_dir, "well_change"),
                               table_scan(spark, data_dir, "property_master"))


_ACTING_SQL = "(SELECT DISTINCT * FROM well_change WHERE upper(trim(acq_flag)) = 'Y')"
_MESSAGE_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "received_ts", "uwi", "property_number", "well_government_id", "well_name", "well_name_fka", "basin", "battery", "pad_name",
    "state_shl", "county_shl", "divestiture", "esi_id", "foreman_name", "pumper_name", "well_orientation", "well_class_name",
    "well_status", "well_status_effective_date", "drilling_permit_number", "rrc_lease_id", "regulatory_lease_name", "acq_flag"))
_ONE_PER_MESSAGE_SQL = f"QUALIFY row_number() OVER (PARTITION BY msg_seq ORDER BY {_MESSAGE_ORDER_SQL}) = 1"
_CLASS_SQL = "', '".join(KNOWN_STATUSES)
WELL_CHANGE_RESOLVE_SQL = f"""
WITH m AS (SELECT *, upper(trim(property_number)) AS pno FROM {_ACTING_SQL} {_ONE_PER_MESSAGE_SQL}),
k AS (SELECT DISTINCT upper(trim(prop_no)) AS pno FROM property_master),
b AS (SELECT min(basin) AS basin FROM (SELECT basin FROM well_change UNION ALL SELECT basin FROM property_master))
SELECT m.msg_seq, m.uwi, m.pno AS prop_no, k.pno IS NULL AS is_new, coalesce(m.basin, b.basin) AS basin,
       CASE upper(trim(well_class_name)) WHEN 'OIL' THEN 'O' WHEN 'GAS' THEN 'G' WHEN 'DISPOSAL' THEN 'D' ELSE 'U' END
         AS well_class,
       coalesce(state_shl, '000') AS state_shl, coalesce(county_shl, '000') AS county_shl,
       upper(well_orientation) AS well_orientation,
       CASE WHEN well_status_effective_date IS NULL OR upper(trim(well_status)) = 'CANCELLED' THEN received_ts
            ELSE well_status_effective_date END AS status_date,
       coalesce(upper(trim(well_status)) IN ('{_CLASS_SQL}'), false) AS status_known
FROM m LEFT JOIN k ON m.pno = k.pno, b
"""


def identifier_columns() -> list[Column]:
    """Formatted regulator well number and six-digit lease number of a message; the
    drilling permit stands in (flagged) when the regulator gives no lease."""
    lease = pad_identifier("rrc_lease_id")
    use_permit = (lease == "") & is_digits("drilling_permit_number")
    return [format_well_number("well_government_id").alias("api_no"),
            F.when(use_permit, pad_identifier("drilling_permit_number")).otherwise(lease).alias("lease_no"),
            use_permit.alias("permit_flag")]


def well_identifier_normalize(well_change: DataFrame) -> DataFrame:
    """Normalised identifiers per message number."""
    return one_per_message(well_change).select("msg_seq", *identifier_columns())


def run_well_identifier_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_identifier_normalize(table_scan(spark, data_dir, "well_change"))


def _pad_sql(c: str) -> str:
    t = f"ltrim(trim({c}), '0')"
    return (f"CASE WHEN NOT regexp_full_match(coalesce(trim({c}), ''), '[0-9]+') OR {t} = '' THEN '' "
            f"WHEN length({t}) >= 6 THEN {t} ELSE lpad({t}, 6, '0') END")


WELL_IDENTIFIER_NORMALIZE_SQL = f"""
WITH d AS (SELECT * FROM well_change {_ONE_PER_MESSAGE_SQL}),
x AS (SELECT *, replace(replace(replace(replace(well_government_id, ' ', ''), chr(9), ''), chr(10), ''), chr(13), '') AS g,
             {_pad_sql('rrc_lease_id')} AS lease FROM d)
SELECT msg_seq,
       CASE WHEN length(g) >= 10 THEN substr(g, 1, 2) || '-' || substr(g, 3, 3) || '-' || substr(g, 6, 5) END AS api_no,
       CASE WHEN lease = '' AND regexp_full_match(coalesce(trim(drilling_permit_number), ''), '[0-9]+')
            THEN {_pad_sql('drilling_permit_number')} ELSE lease END AS lease_no,
       lease = '' AND regexp_full_match(coalesce(trim(drilling_permit_number), ''), '[0-9]+') AS permit_flag
FROM x
"""


# ---------------------------------------------------------------- numbering new things

def new_wells_from_changes(well_change: DataFrame, property_master: DataFrame) -> DataFrame:
    """Properties named by acting messages and absent from the master, with the first
    message naming each."""
    msgs = acting_messages(well_change).filter(F.col("prop_no").isNotNull())
    return (msgs.join(master_keys(property_master), "prop_no", "left_anti")
            .groupBy("prop_no")
            .agg(F.min(F.struct("msg_seq", "uwi")).alias("_first"), F.count_distinct("msg_seq").alias("messages"))
            .select("prop_no", F.col("_first.msg_seq").alias("first_seq"), F.col("_first.uwi").alias("uwi"),
                    "messages"))


def run_new_wells_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_wells_from_changes(table_scan(spark, data_dir, "well_change"),
                                  table_scan(spark, data_dir, "property_master"))


NEW_WELLS_FROM_CHANGES_SQL = f"""
WITH m AS (SELECT *, upper(trim(property_number)) AS pno FROM {_ACTING_SQL} WHERE property_number IS NOT NULL),
n AS (SELECT * FROM m WHERE pno NOT IN (SELECT upper(trim(prop_no)) FROM property_master WHERE prop_no IS NOT NULL))
SELECT pno AS prop_no, min(msg_seq) AS first_seq, arg_min(uwi, msg_seq) AS uwi, count(DISTINCT msg_seq) AS messages
FROM n GROUP BY pno
"""


def assign_cost_center_ids(new_wells: DataFrame, property_master: DataFrame) -> tuple[DataFrame, int]:
    """Cost-centre ids for new properties: the master's largest id plus the rank of the
    property number. Returns the numbered rows and the advanced seed."""
    seed = property_master.agg(F.max("id_cost_cntr").alias("m")).first()["m"] or 0
    numbered = global_row_number(new_wells.select("prop_no"), [F.col("prop_no").asc()], "_k")
    ids = numbered.select("prop_no", (F.lit(seed).cast("long") + F.col("_k")).alias("id_cost_cntr"))
    return ids, seed


def run_assign_cost_center_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number the new properties and store the advanced seed beside the numbers."""
    out = out_dir or fresh_run_dir(spark, "assign_cost_center_ids")
    master = table_scan(spark, data_dir, "property_master")
    new = new_wells_from_changes(table_scan(spark, data_dir, "well_change"), master)
    ids, seed = assign_cost_center_ids(new, master)
    ids = overwrite_table(ids, f"{out}/cost_center_ids")
    overwrite_table(ids.agg((F.lit(seed) + F.count(F.lit(1))).cast("long").alias("next_seed")),
                    f"{out}/cost_center_counter")
    return ids


ASSIGN_COST_CENTER_IDS_SQL = f"""
WITH n AS ({NEW_WELLS_FROM_CHANGES_SQL})
SELECT prop_no, (SELECT coalesce(max(id_cost_cntr), 0) FROM property_master) + row_number() OVER (ORDER BY prop_no)
       AS id_cost_cntr FROM n
"""


def battery_number_assign(well_change: DataFrame) -> DataFrame:
    """Property numbers of named batteries: the base plus the dense rank of the name."""
    names = acting_messages(well_change).select(norm("battery").alias("battery"))
    ranked = dense_rank_ids(names, "battery", "_rank")
    return ranked.select("battery", (F.lit(BATTERY_BASE) + F.col("_rank")).cast("string").alias("battery_no"))


def run_battery_number_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    return battery_number_assign(table_scan(spark, data_dir, "well_change"))


BATTERY_NUMBER_ASSIGN_SQL = f"""
SELECT battery, CAST({BATTERY_BASE} + dense_rank() OVER (ORDER BY battery) AS VARCHAR) AS battery_no
FROM (SELECT DISTINCT upper(trim(battery)) AS battery FROM {_ACTING_SQL} WHERE battery IS NOT NULL)
"""


def pad_number_assign(well_change: DataFrame, property_master: DataFrame) -> tuple[DataFrame, int]:
    """Numbers for pads named in messages, in order of their first message, counting
    on from the largest numeric prefix of the master's property numbers."""
    seed = property_master.agg(F.max(numeric_prefix("prop_no")).alias("m")).first()["m"] or 0
    pads = (acting_messages(well_change).select(norm("pad_name").alias("pad_name"), "msg_seq")
            .filter(F.col("pad_name").isNotNull())
            .groupBy("pad_name").agg(F.min("msg_seq").alias("first_seq")))
    numbered = global_row_number(pads, [F.col("first_seq").asc(), F.col("pad_name").asc()], "_k")
    return (numbered.select("pad_name", F.concat((F.lit(seed).cast("long") + F.col("_k")).cast("string"),
                                                 F.lit("PAD")).alias("pad_no")), seed)


def run_pad_number_assign(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number the pads and store the advanced number counter."""
    out = out_dir or fresh_run_dir(spark, "pad_number_assign")
    pads, seed = pad_number_assign(table_scan(spark, data_dir, "well_change"),
                                   table_scan(spark, data_dir, "property_master"))
    pads = overwrite_table(pads, f"{out}/pad_numbers")
    overwrite_table(pads.agg((F.lit(seed) + F.count(F.lit(1))).cast("long").alias("next_number")),
                    f"{out}/pad_counter")
    return pads


PAD_NUMBER_ASSIGN_SQL = f"""
WITH p AS (SELECT upper(trim(pad_name)) AS pad_name, min(msg_seq) AS first_seq FROM {_ACTING_SQL}
           WHERE pad_name IS NOT NULL GROUP BY 1),
s AS (SELECT coalesce(max(CAST(nullif(regexp_extract(prop_no, '^([0-9]+)', 1), '') AS BIGINT)), 0) AS seed
      FROM property_master)
SELECT pad_name, CAST(s.seed + row_number() OVER (ORDER BY first_seq, pad_name) AS VARCHAR) || 'PAD' AS pad_no FROM p, s
"""


# ---------------------------------------------------------------- status events

def well_status_changes(well_change: DataFrame) -> DataFrame:
    """Messages whose status or class differs from the well's previous known values,
    and every well's first message."""
    msgs = acting_messages(well_change)
    status, cls = norm("well_status"), norm("well_class_name")
    known = F.when(status.isin(*KNOWN_STATUSES), status)
    rows = msgs.select("uwi", "msg_seq", status.alias("well_status"), cls.alias("well_class_name"),
                       known.alias("_known"))
    marked = sequence_context(rows, "uwi", ["msg_seq"], lag_cols=["well_class_name"], last_known=["_known"])
    prev_status, prev_class = F.col("known__known"), F.col("prev_well_class_name")
    changed = ((F.col("_known").isNotNull() & ~F.col("_known").eqNullSafe(prev_status))
               | ~F.col("well_class_name").eqNullSafe(prev_class))
    return (marked.filter(~F.col("_has_prev") | changed)
            .select("uwi", "msg_seq",
                    F.when(F.col("_has_prev"), prev_status).alias("prev_status"), "well_status",
                    F.when(F.col("_has_prev"), prev_class).alias("prev_class"), "well_class_name"))


def run_well_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_status_changes(table_scan(spark, data_dir, "well_change"))


WELL_STATUS_CHANGES_SQL = f"""
WITH m AS (SELECT uwi, msg_seq, upper(trim(well_status)) AS well_status, upper(trim(well_class_name)) AS well_class_name,
                  CASE WHEN upper(trim(well_status)) IN ('{_CLASS_SQL}') THEN upper(trim(well_status)) END AS k
           FROM {_ACTING_SQL}),
p AS (SELECT *, last(k IGNORE NULLS) OVER (PARTITION BY uwi ORDER BY msg_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ps,
             lag(well_class_name) OVER (PARTITION BY uwi ORDER BY msg_seq) AS pc,
             row_number() OVER (PARTITION BY uwi ORDER BY msg_seq) AS rn FROM m)
SELECT uwi, msg_seq, CASE WHEN rn > 1 THEN ps END AS prev_status, well_status,
       CASE WHEN rn > 1 THEN pc END AS prev_class, well_class_name
FROM p WHERE rn = 1 OR (k IS NOT NULL AND k IS DISTINCT FROM ps) OR well_class_name IS DISTINCT FROM pc
"""


# ---------------------------------------------------------------- attributes and comments

def well_attribute_upsert(well_change: DataFrame) -> DataFrame:
    """Entity-attribute-value rows: the last non-NULL value of each attribute per
    property; basin and orientation rows exist for every messaged property."""
    msgs = acting_messages(well_change).filter(F.col("prop_no").isNotNull())
    long = msgs.select("prop_no", "msg_seq", F.explode(F.array(*[
        F.struct(F.lit(code).alias("attr_type_cd"), F.col(field).cast("string").alias("value"))
        for code, field in ATTRIBUTES])).alias("_a")).select("prop_no", "msg_seq", "_a.*")
    last = (long.groupBy("prop_no", "attr_type_cd")
            .agg(F.max(_last_non_null(F.col("value"))).alias("_last"))
            .select("prop_no", "attr_type_cd", F.trim(F.col("_last.v")).alias("attr_value")))
    always = (msgs.select("prop_no").distinct()
              .select("prop_no", F.explode(F.array(*[F.lit(c) for c in ALWAYS_ATTRIBUTES])).alias("attr_type_cd")))
    rows = always.join(last, ["prop_no", "attr_type_cd"], "full_outer")
    keep = F.col("attr_type_cd").isin(*ALWAYS_ATTRIBUTES) | F.col("attr_value").isNotNull()
    value = F.when(F.col("attr_type_cd") == "WOR", F.coalesce("attr_value", F.lit(DEFAULT_ORIENTATION))) \
        .otherwise(F.col("attr_value"))
    return rows.filter(keep).select("prop_no", "attr_type_cd", value.alias("attr_value"))


def run_well_attribute_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_attribute_upsert(table_scan(spark, data_dir, "well_change"))


WELL_ATTRIBUTE_UPSERT_SQL = f"""
WITH m AS (SELECT *, upper(trim(property_number)) AS pno FROM {_ACTING_SQL} WHERE property_number IS NOT NULL),
l AS (SELECT pno, 'BSN' AS a, basin AS v, msg_seq FROM m UNION ALL SELECT pno, 'WOR', well_orientation, msg_seq FROM m
      UNION ALL SELECT pno, 'FOR', foreman_name, msg_seq FROM m UNION ALL SELECT pno, 'PUM', pumper_name, msg_seq FROM m
      UNION ALL SELECT pno, 'ESI', esi_id, msg_seq FROM m),
v AS (SELECT pno, a, trim(arg_max(v, msg_seq)) AS v FROM l WHERE v IS NOT NULL GROUP BY 1, 2),
k AS (SELECT DISTINCT pno, a FROM m, (VALUES ('BSN'), ('WOR')) t(a) UNION SELECT pno, a FROM v)
SELECT k.pno AS prop_no, k.a AS attr_type_cd, CASE WHEN k.a = 'WOR' THEN coalesce(v.v, 'HRZ') ELSE v.v END AS attr_value
FROM k LEFT JOIN v ON k.pno = v.pno AND k.a = v.a
"""


def former_name_comments(well_change: DataFrame) -> DataFrame:
    """A 'formerly known as' comment per property from its latest former-name message."""
    fka = F.trim("well_name_fka")
    return (acting_messages(well_change).filter(F.col("prop_no").isNotNull() & (F.coalesce(fka, F.lit("")) != ""))
            .groupBy("prop_no").agg(F.max(_last(fka)).alias("_last"))
            .select("prop_no", F.concat(F.lit("FORMERLY KNOWN AS "), F.col("_last.v")).alias("cmnt")))


def run_former_name_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return former_name_comments(table_scan(spark, data_dir, "well_change"))


FORMER_NAME_COMMENTS_SQL = f"""
SELECT upper(trim(property_number)) AS prop_no, 'FORMERLY KNOWN AS ' || arg_max(trim(well_name_fka), msg_seq) AS cmnt
FROM {_ACTING_SQL} WHERE property_number IS NOT NULL AND coalesce(trim(well_name_fka), '') <> '' GROUP BY 1
"""


# ---------------------------------------------------------------- property master

def message_state(msgs: DataFrame) -> DataFrame:
    """Per property and UWI: its first message and the last (non-NULL) name, basin and orientation."""
    return (msgs.filter(F.col("prop_no").isNotNull())
            .groupBy("prop_no", "uwi")
            .agg(F.min("msg_seq").alias("first_seq"),
                 F.max(_last(F.col("well_name"))).alias("name_s"),
                 F.max(_last_non_null(F.col("basin"))).alias("basin_s"),
                 F.max(_last_non_null(F.col("well_orientation"))).alias("orient_s")))


def holders(state: DataFrame) -> DataFrame:
    """The UWI holding each property number: the one whose message named it first."""
    return (state.groupBy("prop_no").agg(F.min(F.struct("first_seq", "uwi")).alias("_h"))
            .select("prop_no", F.col("_h.uwi").alias("holder_uwi")))


def refused_messages(msgs: DataFrame, state: DataFrame) -> DataFrame:
    """Messages without a property number, or naming one held by another UWI."""
    held = msgs.join(holders(state), "prop_no", "left")
    reason = (F.when(F.col("prop_no").isNull(), F.lit(REFUSED_NO_PROPERTY))
              .when(F.col("uwi") != F.col("holder_uwi"), F.lit(REFUSED_HELD)))
    return held.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("holder_uwi")


def apply_state(property_master: DataFrame, state: DataFrame, clock: dt.datetime) -> DataFrame:
    """The property master with the holders' message state applied; new properties
    are inserted, properties without messages are left as they are."""
    held = (state.join(holders(state), "prop_no").filter(F.col("uwi") == F.col("holder_uwi"))
            .select("prop_no", F.col("name_s.v").alias("m_name"), F.col("basin_s.v").alias("m_basin"),
                    F.col("orient_s.v").alias("m_orient"), F.lit(True).alias("_msg")))
    stored = property_master.withColumn("prop_no", norm("prop_no")).withColumn("_stored", F.lit(True))
    j = stored.join(held, "prop_no", "full_outer")
    msg = F.coalesce(F.col("_msg"), F.lit(False))
    new = F.col("_stored").isNull()
    updates = {
        "prop_nm": F.when(msg, F.col("m_name")).otherwise(F.col("prop_nm")),
        "prop_type_cd": F.when(new, F.lit(NEW_PROPERTY_TYPE)).otherwise(F.col("prop_type_cd")),
        "prop_stat_cd": F.when(new, F.lit(NEW_PROPERTY_STATUS)).otherwise(F.col("prop_stat_cd")),
        "basin": F.when(msg, F.coalesce("m_basin", "basin")).otherwise(F.col("basin")),
        "well_orientation": F.when(msg, F.coalesce("m_orient", "well_orientation", F.lit(DEFAULT_ORIENTATION)))
        .otherwise(F.col("well_orientation")),
        "updt_user": F.when(msg, F.lit(SYNC_USER)).otherwise(F.col("updt_user")),
        "updt_dt": F.when(msg, instant(clock)).otherwise(F.col("updt_dt")),
    }
    return j.withColumns(updates).select(*property_master.columns)


MASTER_COLUMNS = ["prop_no", "prop_nm", "prop_type_cd", "prop_stat_cd", "basin", "well_orientation"]


def well_master_upsert(well_change: DataFrame, property_master: DataFrame,
                       clock: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(new property master, refused messages) after applying the acting messages, one row
    per message number."""
    msgs = one_per_message(acting_messages(well_change))
    state = message_state(msgs)
    return apply_state(property_master, state, clock), refused_messages(msgs, state)


def run_well_master_upsert(spark: SparkSession, data_dir: str, clock: dt.datetime = defaults.RUN_CLOCK,
                           out_dir: str | None = None) -> DataFrame:
    """Write the refused messages and the new property master; return the master."""
    out = out_dir or fresh_run_dir(spark, "well_master_upsert")
    master, refused = well_master_upsert(table_scan(spark, data_dir, "well_change"),
                                         table_scan(spark, data_dir, "property_master"), clock)
    overwrite_table(refused, f"{out}/refused_messages")
    return overwrite_table(master, f"{out}/property_master").select(*MASTER_COLUMNS)


WELL_MASTER_UPSERT_SQL = f"""
WITH m AS (SELECT *, upper(trim(property_number)) AS pno FROM {_ACTING_SQL} {_ONE_PER_MESSAGE_SQL}),
h AS (SELECT pno, arg_min(uwi, msg_seq) AS uwi FROM m WHERE pno IS NOT NULL GROUP BY 1),
a AS (SELECT m.pno, first(m.well_name ORDER BY m.msg_seq DESC) AS nm,
             arg_max(m.basin, m.msg_seq) FILTER (WHERE m.basin IS NOT NULL) AS basin,
             arg_max(m.well_orientation, m.msg_seq) FILTER (WHERE m.well_orientation IS NOT NULL) AS orient
      FROM m JOIN h ON m.pno = h.pno AND m.uwi = h.uwi GROUP BY 1),
p AS (SELECT *, upper(trim(prop_no)) AS pno FROM property_master)
SELECT coalesce(p.pno, a.pno) AS prop_no,
       CASE WHEN a.pno IS NOT NULL THEN a.nm ELSE p.prop_nm END AS prop_nm,
       CASE WHEN p.pno IS NULL THEN 'WL' ELSE p.prop_type_cd END AS prop_type_cd,
       CASE WHEN p.pno IS NULL THEN 'ACT' ELSE p.prop_stat_cd END AS prop_stat_cd,
       CASE WHEN a.pno IS NOT NULL THEN coalesce(a.basin, p.basin) ELSE p.basin END AS basin,
       CASE WHEN a.pno IS NOT NULL THEN coalesce(a.orient, p.well_orientation, 'HRZ') ELSE p.well_orientation END
         AS well_orientation
FROM p FULL JOIN a ON p.pno = a.pno
"""
