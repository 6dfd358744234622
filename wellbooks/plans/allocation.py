"""Monthly cost-allocation groups: headers per source property, and lines that assign
wells to a group by staff name or by basin.

A source property (a cost centre or facility) pools costs that are allocated over
the wells of its group. Each month the open headers of groups that have lines are
closed at the previous month end and a one-month header is opened where missing.
Every line has allocation basis one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbooks.functions import OPEN_END, instant, norm
from wellbooks.operators.joins import contains_names_join
from wellbooks.plans import defaults
from wellbooks.plans.wells import acting_messages
from wellbooks.session import fresh_run_dir
from wellbooks.sources import table_scan
from wellbooks.sources.sinks import replace_period

# Property types that pool costs for allocation, and the placeholder property never used.
SOURCE_TYPES = ("CC", "FC")
PLACEHOLDER_PROPERTY = "999999"
# Names marking annual (not monthly) pools.
ANNUAL_MARK = "ANNUAL"
# Statuses of wells that never take allocations: sold and plugged.
EXCLUDED_STATUSES = ("SLD", "PLG")
HEADER_SCHEMA = "source_prop_no string, eff_dt_from timestamp_ntz, eff_dt_to timestamp_ntz"
LINE_SCHEMA = "source_prop_no string"


def _month_bounds(month: dt.date) -> tuple[dt.datetime, dt.datetime, dt.datetime]:
    start = dt.datetime(month.year, month.month, 1)
    nxt = dt.datetime(month.year + (month.month == 12), month.month % 12 + 1, 1)
    return start, nxt - dt.timedelta(days=1), start - dt.timedelta(days=1)


def source_properties(property_master: DataFrame) -> DataFrame:
    """Active pooling properties: cost centres and facilities, not annual pools and
    not the placeholder number."""
    return (property_master
            .filter((norm("prop_stat_cd") == "ACT") & norm("prop_type_cd").isin(*SOURCE_TYPES)
                    & ~F.coalesce(F.upper("prop_nm").contains(ANNUAL_MARK), F.lit(False))
                    & (F.trim("prop_no") != PLACEHOLDER_PROPERTY))
            .select(F.trim("prop_no").alias("source_prop_no"), "prop_nm", "basin").distinct())


def allocation_headers(property_master: DataFrame, headers: DataFrame, lines: DataFrame,
                       month: dt.date) -> DataFrame:
    """The header table after the month's close and open.

    Open headers of sources that have lines and began before the month end the day
    before it; every source without a header covering the month gets one for the
    month. Headers of other properties are kept as they are.
    """
    start, end, prev_end = _month_bounds(month)
    sources = source_properties(property_master).select("source_prop_no")
    with_lines = lines.select("source_prop_no").distinct().withColumn("_lined", F.lit(True))
    marked = headers.join(with_lines, "source_prop_no", "left")
    closing = (F.col("_lined").isNotNull() & (F.col("eff_dt_to") == instant(OPEN_END))
               & (F.col("eff_dt_from") < instant(start)))
    kept = marked.withColumn("eff_dt_to", F.when(closing, instant(prev_end)).otherwise(F.col("eff_dt_to"))) \
        .drop("_lined")
    covering = kept.filter((F.col("eff_dt_from") <= instant(start)) & (instant(start) <= F.col("eff_dt_to")))
    opened = (sources.join(covering.select("source_prop_no"), "source_prop_no", "left_anti")
              .select("source_prop_no", instant(start).alias("eff_dt_from"), instant(end).alias("eff_dt_to")))
    return kept.unionByName(opened)


def stored_groups(alloc_group: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headers of the stored allocation groups, and the sources whose groups have wells."""
    source = F.trim("prop_no").alias("source_prop_no")
    headers = alloc_group.select(source, *[F.col(c).cast("timestamp_ntz").alias(c) for c in ("eff_dt_from", "eff_dt_to")])
    return headers.distinct(), alloc_group.filter(F.size("wells") > 0).select(source).distinct()


def month_after(headers: DataFrame) -> dt.date:
    """The month after the last one that a header begins in."""
    last = headers.agg(F.max("eff_dt_from")).first()[0]
    return dt.date(last.year + last.month // 12, last.month % 12 + 1, 1) if last else defaults.ALLOCATION_MONTH


def run_allocation_headers(spark: SparkSession, data_dir: str, month: dt.date | None = None,
                           header_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Close and open the month's headers. Stored headers and lines come from
    ``header_dir`` when given, otherwise from the stored allocation groups. Without
    ``month`` it is the one after the last stored."""
    out = out_dir or fresh_run_dir(spark, "allocation_headers")
    master = table_scan(spark, data_dir, "property_master")
    if header_dir:
        headers = spark.read.parquet(f"{header_dir}/allocation_header")
        lines = spark.read.parquet(f"{header_dir}/allocation_line")
    else:
        headers, lines = stored_groups(table_scan(spark, data_dir, "alloc_group"))
    result = allocation_headers(master, headers, lines, month or month_after(headers))
    result.write.mode("overwrite").parquet(f"{out}/allocation_header")
    return spark.read.parquet(f"{out}/allocation_header")


def allocation_wells(property_master: DataFrame) -> DataFrame:
    """Active operated wells, each once."""
    return (property_master
            .filter((norm("prop_type_cd") == "WL") & (norm("prop_oper_fl") == "Y") & (norm("prop_stat_cd") == "ACT"))
            .select("prop_no", "basin").distinct())


def allocation_basin_lines(property_master: DataFrame) -> DataFrame:
    """Every active operated well in its basin's group, basis one."""
    return (allocation_wells(property_master).filter(F.col("basin").isNotNull())
            .select("basin", "prop_no", F.lit(1).alias("allocation_basis")))


def run_allocation_basin_lines(spark: SparkSession, data_dir: str, month: dt.date = defaults.ALLOCATION_MONTH,
                               out_dir: str | None = None) -> DataFrame:
    """Replace the month's basin lines in the month-partitioned line table."""
    out = out_dir or fresh_run_dir(spark, "allocation_basin_lines")
    lines = allocation_basin_lines(table_scan(spark, data_dir, "property_master")) \
        .withColumn("alloc_month", F.lit(month))
    stored = replace_period(lines, f"{out}/allocation_basin_line", "alloc_month", month, schema=lines.schema)
    return stored.filter(F.col("alloc_month") == F.lit(month)).drop("alloc_month")


ALLOCATION_BASIN_LINES_SQL = """
SELECT DISTINCT basin, prop_no, 1 AS allocation_basis FROM property_master
WHERE upper(trim(prop_type_cd)) = 'WL' AND upper(trim(prop_oper_fl)) = 'Y' AND upper(trim(prop_stat_cd)) = 'ACT'
  AND basin IS NOT NULL
"""


def staff_names(well_change: DataFrame) -> DataFrame:
    """Each well's latest foreman and pumper from its messages, one row per role."""
    msgs = acting_messages(well_change).filter(F.col("prop_no").isNotNull())
    roles = msgs.select("prop_no", "msg_seq", F.explode(F.array(
        F.struct(F.lit("FOREMAN").alias("role"), F.col("foreman_name").alias("name")),
        F.struct(F.lit("PUMPER").alias("role"), F.col("pumper_name").alias("name")))).alias("_r")) \
        .select("prop_no", "msg_seq", "_r.*").filter(F.col("name").isNotNull())
    return (roles.groupBy("prop_no", "role").agg(F.max(F.struct("msg_seq", "name")).alias("_l"))
            .select("prop_no", "role", F.upper(F.trim("_l.name")).alias("staff_name")))


def allocation_staff_lines(property_master: DataFrame, well_change: DataFrame,
                           excluded_statuses: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Wells whose foreman or pumper name occurs in a source property's name.

    Sold and plugged wells are left out, and so are sources that are basin groups
    (whose name contains a basin name); those groups take their lines by basin.
    """
    basins = property_master.select(F.upper(F.trim("basin")).alias("basin")).filter(F.col("basin").isNotNull())
    sources = source_properties(property_master)
    basin_named = contains_names_join(sources, "prop_nm", basins, "basin").select("_outer").distinct()
    staff_sources = (sources.withColumn("_outer", F.upper(F.trim("prop_nm")))
                     .join(basin_named, "_outer", "left_anti"))
    staff = staff_names(well_change)
    wells = (property_master.filter((norm("prop_type_cd") == "WL") & ~F.coalesce(
        norm("prop_stat_cd").isin(*excluded_statuses), F.lit(False)))
        .select(norm("prop_no").alias("prop_no")).distinct())
    staffed = staff.join(wells, "prop_no", "inner")
    pairs = contains_names_join(staff_sources, "prop_nm", staffed, "staff_name")
    return (staff_sources.join(pairs, "_outer", "inner")
            .join(staffed, F.col("_inner") == F.col("staff_name"), "inner")
            .select("source_prop_no", "prop_no", "role", "staff_name", F.lit(1).alias("allocation_basis"))
            .distinct())


def run_allocation_staff_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return allocation_staff_lines(table_scan(spark, data_dir, "property_master"),
                                  table_scan(spark, data_dir, "well_change"))
