"""What is stored about a well now, and where it differs from the latest master-data message."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbooks.functions import norm
from wellbooks.plans.hierarchy import BATTERY_NODE, PAD_NODE, WELL_NODE
from wellbooks.plans.wells import _MESSAGE_ORDER_SQL, KNOWN_STATUSES, acting_messages, one_per_message
from wellbooks.sources import table_scan

# Columns of the profile and the attribute type each comes from.
PROFILE_ATTRIBUTES = {"uwi": "WI", "basin": "BSN", "orientation": "WOR", "foreman": "FOR", "pumper": "PUM"}
STATUS_ATTRIBUTE = "STA"
# Fields compared with messages: the profile's column and the message's.
COMPARED = {"UWI": ("uwi", "uwi"), "BASIN": ("basin", "basin"), "FOREMAN": ("foreman", "foreman_name"), "PUMPER": ("pumper", "pumper_name"),
            "BATTERY": ("battery", "battery"), "PAD": ("pad", "pad_name"), "STATUS": ("status", "well_status")}


def _newest_first(c: str) -> Column:
    """A number that is smallest for the latest ``c`` and NULL without one."""
    return -F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {c})")


def stored_attributes(property_attribute: DataFrame) -> DataFrame:
    """One row per property with its current attributes as columns, from one aggregation.

    The latest non-NULL value counts, ties to the smallest. ``status`` comes from the open version
    with the latest start.
    """
    kind, value = norm("attr_type_cd"), F.col("attr_value")

    def latest(code: str) -> Column:
        return F.min(F.when((kind == code) & value.isNotNull(), F.struct(_newest_first("updt_dt").alias("age"), value.alias("v"))))["v"]

    open_status = (kind == STATUS_ATTRIBUTE) & (F.col("eff_dt_to") == F.lit("9999-12-31").cast("date"))
    begun = F.coalesce(-F.unix_date("eff_dt_from"), F.lit(1 << 30))
    status = F.min(F.when(open_status, F.struct(begun.alias("start"), _newest_first("updt_dt").alias("age"), value.isNull().alias("none"), value.alias("v"))))
    return (property_attribute.groupBy(norm("prop_no").alias("_prop"))
            .agg(*[latest(code).alias(name) for name, code in PROFILE_ATTRIBUTES.items()], status["v"].alias("status")))


def stored_parents(org_node: DataFrame) -> DataFrame:
    """One row per property with the names of its direct battery and pad.

    Both links of every well's row are looked up in one join. Of several rows with such a parent the
    latest update counts, NULL last, then the smallest id.
    """
    links = org_node.filter(norm("org_type_cd") == WELL_NODE).select(
        norm("org_cd").alias("_prop"), "org_id", _newest_first("updt_dt").alias("age"), F.explode(F.array(
            F.struct(F.lit(BATTERY_NODE).alias("kind"), F.col("parent_org_id").alias("up")),
            F.struct(F.lit(PAD_NODE).alias("kind"), F.col("pad_org_id").alias("up")))).alias("l")).select("_prop", "org_id", "age", "l.*")
    parents = org_node.select(F.col("org_id").alias("up"), norm("org_type_cd").alias("kind"), "org_nm")
    order = F.struct(F.col("age").isNull().alias("unknown"), "age", "org_id", "org_nm")
    return links.join(parents, ["up", "kind"]).groupBy("_prop").agg(*[
        F.min(F.when(F.col("kind") == kind, order))["org_nm"].alias(name) for name, kind in (("battery", BATTERY_NODE), ("pad", PAD_NODE))])


def _profiles(property_master: DataFrame, property_attribute: DataFrame, org_node: DataFrame) -> DataFrame:
    wells = property_master.filter(norm("prop_type_cd") == "WL").select("prop_no", norm("prop_no").alias("_prop"))
    return wells.join(stored_attributes(property_attribute), "_prop", "left").join(stored_parents(org_node), "_prop", "left")


def well_operating_profile(property_master: DataFrame, property_attribute: DataFrame, org_node: DataFrame) -> DataFrame:
    """One current profile per well of the master."""
    return _profiles(property_master, property_attribute, org_node).select("prop_no", *PROFILE_ATTRIBUTES, "battery", "pad")


def _stored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (table_scan(spark, data_dir, "property_master", ["prop_no", "prop_type_cd"]), table_scan(spark, data_dir, "property_attribute"),
            table_scan(spark, data_dir, "org_node"))


def run_well_operating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_operating_profile(*_stored(spark, data_dir))


def _attribute_sql(code: str) -> str:
    return (f"(SELECT attr_value FROM property_attribute a WHERE upper(trim(a.prop_no)) = upper(trim(m.prop_no)) AND upper(trim(attr_type_cd)) = '{code}' "
            "AND attr_value IS NOT NULL ORDER BY updt_dt DESC, attr_value LIMIT 1)")


def _parent_sql(kind: str, link: str) -> str:
    return (f"(SELECT p.org_nm FROM org_node c JOIN org_node p ON p.org_id = c.{link} AND upper(trim(p.org_type_cd)) = '{kind}' "
            "WHERE upper(trim(c.org_type_cd)) = 'CC' AND upper(trim(c.org_cd)) = upper(trim(m.prop_no)) ORDER BY c.updt_dt DESC NULLS LAST, c.org_id LIMIT 1)")


WELL_OPERATING_PROFILE_SQL = f"""
SELECT prop_no, {', '.join(f'{_attribute_sql(code)} AS {name}' for name, code in PROFILE_ATTRIBUTES.items())},
       {_parent_sql('BAT', 'parent_org_id')} AS battery, {_parent_sql('PAD', 'pad_org_id')} AS pad
FROM property_master m WHERE upper(trim(prop_type_cd)) = 'WL'
"""


# ---------------------------------------------------------------- drift

def well_master_drift(well_change: DataFrame, property_master: DataFrame, property_attribute: DataFrame, org_node: DataFrame) -> DataFrame:
    """One row per well and field whose stored value is missing or differs from the well's latest acting message.

    Case and outer blanks make no difference, nor does a field the message leaves out or a status
    the master does not know.
    """
    columns = sorted({m for _, m in COMPARED.values()})
    messages = one_per_message(acting_messages(well_change)).filter(F.col("prop_no").isNotNull())
    last = (messages.groupBy(F.col("prop_no").alias("_prop")).agg(F.max(F.struct("msg_seq", *columns)).alias("m"))
            .select("_prop", F.col("m.msg_seq").alias("msg_seq"), F.struct(*[F.col(f"m.{c}").alias(c) for c in columns]).alias("m")))
    known = norm("message_value").isin(*KNOWN_STATUSES)
    fields = F.explode(F.array(*[F.struct(F.lit(field).alias("field"), F.col(stored).alias("stored_value"), F.col(f"m.{sent}").alias("message_value"))
                                 for field, (stored, sent) in COMPARED.items()]))
    return (_profiles(property_master, property_attribute, org_node).join(last, "_prop").select("prop_no", "msg_seq", fields.alias("f"))
            .select("prop_no", "f.*", "msg_seq")
            .filter(F.col("message_value").isNotNull() & ~norm("message_value").eqNullSafe(norm("stored_value")) & ((F.col("field") != "STATUS") | known)))


def run_well_master_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return well_master_drift(table_scan(spark, data_dir, "well_change"), *_stored(spark, data_dir))


WELL_MASTER_DRIFT_SQL = f"""
WITH w AS (SELECT *, upper(trim(property_number)) AS pno FROM well_change WHERE upper(trim(acq_flag)) = 'Y'
           QUALIFY row_number() OVER (PARTITION BY msg_seq ORDER BY {_MESSAGE_ORDER_SQL}) = 1),
l AS (SELECT * FROM w WHERE pno IS NOT NULL QUALIFY row_number() OVER (PARTITION BY pno ORDER BY msg_seq DESC) = 1),
s AS (SELECT upper(trim(prop_no)) AS pno, attr_value FROM property_attribute
      WHERE upper(trim(attr_type_cd)) = 'STA' AND eff_dt_to = DATE '9999-12-31'
      QUALIFY row_number() OVER (PARTITION BY upper(trim(prop_no)) ORDER BY eff_dt_from DESC NULLS LAST, updt_dt DESC, attr_value NULLS LAST) = 1),
p AS ({WELL_OPERATING_PROFILE_SQL}),
j AS (SELECT p.*, s.attr_value AS status, l.* EXCLUDE (uwi, basin, battery), l.uwi AS m_uwi, l.basin AS m_basin, l.battery AS m_battery
      FROM p JOIN l ON l.pno = upper(trim(p.prop_no)) LEFT JOIN s ON s.pno = l.pno),
f AS (
  SELECT prop_no, 'UWI' AS field, uwi AS stored_value, m_uwi AS message_value, msg_seq FROM j
  UNION ALL SELECT prop_no, 'BASIN', basin, m_basin, msg_seq FROM j
  UNION ALL SELECT prop_no, 'FOREMAN', foreman, foreman_name, msg_seq FROM j
  UNION ALL SELECT prop_no, 'PUMPER', pumper, pumper_name, msg_seq FROM j
  UNION ALL SELECT prop_no, 'BATTERY', battery, m_battery, msg_seq FROM j
  UNION ALL SELECT prop_no, 'PAD', pad, pad_name, msg_seq FROM j
  UNION ALL SELECT prop_no, 'STATUS', status, well_status, msg_seq FROM j WHERE upper(trim(well_status)) IN ('{"', '".join(KNOWN_STATUSES)}'))
SELECT * FROM f WHERE message_value IS NOT NULL AND upper(trim(message_value)) IS DISTINCT FROM upper(trim(stored_value))
"""
