"""The operating set-up behind revenue: who ran a well, and how, when it produced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbooks.functions import norm
from wellbooks.sources import table_scan

# Settings of a completion or, for the hauler, of the tanks it flows to, by their item number.
SETTINGS = {"power_id": 6, "disposal_id": 10, "foreman_id": 11, "pumper_id": 20, "hauler_id": 64, "disposal_group_id": 14}
TANK_ITEM = SETTINGS["hauler_id"]
# The first disposal method counts; of all other settings the latest.
EARLIEST = (10,)
# People and groups must be registered to count at all. Elsewhere an unregistered latest value means "unknown".
REGISTERED_ONLY = (11, 14, 20)
UNKNOWN = -1


def _pick(item: int) -> Column:
    """The value of ``item`` that counts among the settings valid on one date: by start, then the smallest, NULL last."""
    day = F.unix_date("start_dt")
    wanted = (F.col("setup_item") == item) & (F.col("registered") if item in REGISTERED_ONLY else F.lit(True))
    order = F.struct((day if item in EARLIEST else -day).alias("day"), F.col("value_cd").isNull().alias("none"), "value_cd", "registered")
    best = F.min(F.when(wanted, order))
    return F.coalesce(F.when(best["registered"], best["value_cd"]), F.lit(UNKNOWN)).cast("long")


def completion_settings(well_setup: DataFrame) -> DataFrame:
    """completion_id with every dated setting that applies to it: its own, and those of its tanks."""
    items = well_setup.select("completion_id", "tank_id", "setup_item", "value_cd", "start_dt", "end_dt").filter(
        F.col("setup_item").isin(*SETTINGS.values()))
    known = (well_setup.filter(F.col("value_nm").isNotNull() & F.col("value_cd").isNotNull())
             .select("setup_item", "value_cd", F.lit(True).alias("registered")).distinct())
    marked = (items.join(known, ["setup_item", "value_cd"], "left")
              .select("completion_id", "tank_id", "setup_item", "value_cd", F.coalesce("registered", F.lit(False)).alias("registered"), "start_dt", "end_dt"))
    links = well_setup.select("completion_id", "tank_id").filter("completion_id IS NOT NULL AND tank_id IS NOT NULL").distinct()
    own = marked.filter(F.col("completion_id").isNotNull() & (F.col("setup_item") != TANK_ITEM)).drop("tank_id")
    tanks = marked.filter(F.col("setup_item") == TANK_ITEM).drop("completion_id").join(links, "tank_id").drop("tank_id")
    return own.unionByName(tanks)


def revenue_operating_setup(revenue_line: DataFrame, well_setup: DataFrame) -> DataFrame:
    """Every revenue line with the set-up of its well on the production date; -1 for what is unknown.

    Each property and date booked is looked up once, all settings in one pass, and joined back to the
    lines. A property's completion is the one of its lowest well, then the lowest.
    """
    lines = revenue_line.select("trans_no", "prop_no", "prdn_dt").withColumn("_prop", norm("prop_no"))
    completions = (well_setup.filter("completion_id IS NOT NULL").groupBy(norm("prop_no").alias("_prop"))
                   .agg(F.min(F.struct(F.col("well_id").isNull(), "well_id", "completion_id"))["completion_id"].alias("completion_id"))
                   .filter(F.col("_prop").isNotNull()))
    dates = lines.select("_prop", "prdn_dt").distinct().join(completions, "_prop")
    settings = completion_settings(well_setup).withColumnRenamed("completion_id", "_completion")
    valid = (F.col("completion_id") == F.col("_completion")) & F.col("prdn_dt").between(F.col("start_dt"), F.col("end_dt"))
    found = (dates.join(settings, valid, "left").groupBy("_prop", "prdn_dt")
             .agg(F.max("completion_id").alias("completion_id"), *[_pick(item).alias(name) for name, item in SETTINGS.items()]))
    names = ["completion_id", *SETTINGS]
    return lines.join(found, ["_prop", "prdn_dt"], "left").select(
        "trans_no", "prop_no", "prdn_dt", *[F.coalesce(n, F.lit(UNKNOWN)).cast("long").alias(n) for n in names])


def run_revenue_operating_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_operating_setup(table_scan(spark, data_dir, "revenue_line", ["trans_no", "prop_no", "prdn_dt"]),
                                   table_scan(spark, data_dir, "well_setup"))


def _setting_sql(name: str, item: int) -> str:
    """One setting by its own ranking over all lines, independent of the job's single pass."""
    owner = "s.tank_id IN (SELECT tank_id FROM well_setup t WHERE t.completion_id = k.completion_id)" if item == TANK_ITEM \
        else "s.completion_id = k.completion_id"
    known = "EXISTS (SELECT 1 FROM well_setup r WHERE r.setup_item = s.setup_item AND r.value_cd = s.value_cd AND r.value_nm IS NOT NULL)"
    only = f"AND {known}" if item in REGISTERED_ONLY else ""
    order = "ASC" if item in EARLIEST else "DESC"
    return f"""{name} AS (
  SELECT k.p, k.prdn_dt, CASE WHEN {known} THEN s.value_cd END AS v FROM k JOIN well_setup s
    ON {owner} AND s.setup_item = {item} AND k.prdn_dt BETWEEN s.start_dt AND s.end_dt {only}
  QUALIFY row_number() OVER (PARTITION BY k.p, k.prdn_dt ORDER BY s.start_dt {order}, s.value_cd NULLS LAST) = 1)"""


REVENUE_OPERATING_SETUP_SQL = f"""
WITH c AS (SELECT upper(trim(prop_no)) AS p, completion_id FROM well_setup WHERE completion_id IS NOT NULL AND prop_no IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY upper(trim(prop_no)) ORDER BY well_id NULLS LAST, completion_id) = 1),
k AS (SELECT DISTINCT c.p, c.completion_id, prdn_dt FROM revenue_line JOIN c ON upper(trim(prop_no)) = c.p),
{', '.join(_setting_sql(n, i) for n, i in SETTINGS.items())}
SELECT l.trans_no, l.prop_no, l.prdn_dt, coalesce(c.completion_id, -1) AS completion_id,
       {', '.join(f'coalesce({n}.v, -1) AS {n}' for n in SETTINGS)}
FROM revenue_line l LEFT JOIN c ON upper(trim(l.prop_no)) = c.p
{' '.join(f'LEFT JOIN {n} ON {n}.p = c.p AND {n}.prdn_dt = l.prdn_dt' for n in SETTINGS)}
"""
