"""Gas processing factors: shrink (residue gas per inlet volume), liquids yield and
percent of proceeds, per plant and per well, with fallbacks for wells lacking them.

Inputs are one production month of gas volumes; the property master supplies plant,
orientation and operator flag. All factors are ratios of sums, computed after a
grouped aggregation, so the division never runs per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellbooks.functions import norm, zero_if_null
from wellbooks.operators.history import current_version
from wellbooks.plans import defaults
from wellbooks.sources import table_scan


def month_gas(gas_volume: DataFrame, month: dt.date) -> DataFrame:
    """Gas and NGL rows of the production-tax type for ``month``."""
    return gas_volume.filter((F.col("prdn_dt") == F.lit(month)) & norm("maj_prod_cd").isin("200", "400") & production_tax())


def production_tax() -> Column:
    return F.coalesce(norm("sev_tax_type_cd") == "PR", F.lit(False))


def factor_columns(inlet: str = "inlet", mcf: str = "mcf", bbl: str = "bbl") -> list[Column]:
    """Shrink, yield and yield per barrel from summed volumes; NULL when inlet is 0."""
    i, m, b = (F.col(c).cast("double") for c in (inlet, mcf, bbl))
    ok = F.col(inlet) != 0
    return [F.when(ok, m / i).alias("shrink"),
            F.when(ok, b / (i / 6.0)).alias("yield"),
            F.when(ok, 1000.0 * b / i).alias("yield_per_bbl")]


def _sums(positive_inlet_only: bool) -> list[Column]:
    inlet = F.col("plnt_inlet_mkt_shr_vol")
    return [F.sum(inlet if positive_inlet_only else zero_if_null(inlet)).cast("decimal(23,2)").alias("inlet"),
            F.sum(zero_if_null("act_mcf_vol")).cast("decimal(23,2)").alias("mcf"),
            F.sum(zero_if_null("act_bbl_vol")).cast("decimal(23,2)").alias("bbl")]


def property_attributes(property_master: DataFrame) -> DataFrame:
    """One row per normalised property number with the columns the gas jobs use."""
    return (property_master
            .groupBy(norm("prop_no").alias("prop_key"))
            .agg(F.max("plant_name").alias("plant_name"),
                 F.max(norm("well_orientation")).alias("orient"),
                 F.max(norm("prop_oper_fl")).alias("oper_fl")))


def plant_averages(gas_volume: DataFrame, property_master: DataFrame, month: dt.date) -> DataFrame:
    """Shrink and yield per gas plant and orientation group (HORIZONTAL or VERTICAL)."""
    rows = month_gas(gas_volume, month).filter(F.col("plnt_inlet_mkt_shr_vol") > 0)
    props = property_attributes(property_master).filter(F.col("orient").isNotNull())
    joined = rows.join(props, norm(rows["prop_no"]) == props["prop_key"], "inner")
    group = F.when(F.col("orient") == "HRZ", "HORIZONTAL").otherwise("VERTICAL").alias("orientation")
    return (joined.groupBy("plant_name", group).agg(*_sums(True))
            .select("plant_name", "orientation", "inlet", "mcf", "bbl", *factor_columns()))


def run_plant_averages(spark: SparkSession, data_dir: str,
                       month: dt.date = defaults.PRODUCTION_MONTH) -> DataFrame:
    return plant_averages(table_scan(spark, data_dir, "gas_volume"),
                          table_scan(spark, data_dir, "property_master"), month)


_FACTORS_SQL = """CASE WHEN inlet <> 0 THEN CAST(mcf AS DOUBLE) / CAST(inlet AS DOUBLE) END AS shrink,
       CASE WHEN inlet <> 0 THEN CAST(bbl AS DOUBLE) / (CAST(inlet AS DOUBLE) / 6) END AS yield,
       CASE WHEN inlet <> 0 THEN 1000 * CAST(bbl AS DOUBLE) / CAST(inlet AS DOUBLE) END AS yield_per_bbl"""

_MONTH_GAS_SQL = f"""SELECT * FROM gas_volume WHERE prdn_dt = DATE '{defaults.PRODUCTION_MONTH}'
    AND upper(trim(maj_prod_cd)) IN ('200', '400') AND upper(trim(sev_tax_type_cd)) = 'PR'"""

PLANT_AVERAGES_SQL = f"""
WITH p AS (SELECT upper(trim(prop_no)) AS k, MAX(plant_name) AS plant_name, MAX(upper(trim(well_orientation))) AS o
           FROM property_master GROUP BY 1),
s AS (SELECT plant_name, CASE WHEN o = 'HRZ' THEN 'HORIZONTAL' ELSE 'VERTICAL' END AS orientation,
             CAST(SUM(plnt_inlet_mkt_shr_vol) AS DECIMAL(23,2)) AS inlet,
             CAST(SUM(coalesce(act_mcf_vol, 0)) AS DECIMAL(23,2)) AS mcf,
             CAST(SUM(coalesce(act_bbl_vol, 0)) AS DECIMAL(23,2)) AS bbl
      FROM ({_MONTH_GAS_SQL}) g JOIN p ON upper(trim(g.prop_no)) = p.k
      WHERE plnt_inlet_mkt_shr_vol > 0 AND o IS NOT NULL
      GROUP BY 1, 2)
SELECT *, {_FACTORS_SQL} FROM s
"""


def well_gas_factors(gas_volume: DataFrame, property_master: DataFrame, month: dt.date) -> DataFrame:
    """Volumes, shrink, yield and percent of proceeds per operated well for ``month``.

    Volumes come from the rows of the production tax, which carry each volume once; the
    percent of proceeds is the highest on any NGL row of the month."""
    rows = gas_volume.filter((F.col("prdn_dt") == F.lit(month)) & norm("maj_prod_cd").isin("200", "400"))
    operated = property_attributes(property_master).filter(F.col("oper_fl") == "Y").select("prop_key")
    kept = rows.withColumn("prop_no", norm("prop_no")).join(
        operated, F.col("prop_no") == operated["prop_key"], "left_semi")
    pop = F.max(F.when(norm("maj_prod_cd") == "400", F.col("pop_dec"))).alias("pop")
    volumes = ["plnt_inlet_mkt_shr_vol", "act_mcf_vol", "act_bbl_vol"]
    kept = kept.withColumns({v: F.when(production_tax(), F.col(v)) for v in volumes})
    return (kept.groupBy("prop_no").agg(*_sums(False), pop, F.max(production_tax()).alias("_taxed")).filter("_taxed")
            .select("prop_no", "inlet", "mcf", "bbl", *factor_columns(), "pop"))


def run_well_gas_factors(spark: SparkSession, data_dir: str,
                         month: dt.date = defaults.PRODUCTION_MONTH) -> DataFrame:
    return well_gas_factors(table_scan(spark, data_dir, "gas_volume"),
                            table_scan(spark, data_dir, "property_master"), month)


WELL_GAS_FACTORS_SQL = f"""
WITH n AS (SELECT upper(trim(prop_no)) AS k, MAX(pop_dec) AS pop FROM gas_volume
           WHERE upper(trim(maj_prod_cd)) = '400' AND prdn_dt = DATE '{defaults.PRODUCTION_MONTH}' GROUP BY 1),
s AS (SELECT upper(trim(g.prop_no)) AS prop_no,
                  CAST(SUM(coalesce(plnt_inlet_mkt_shr_vol, 0)) AS DECIMAL(23,2)) AS inlet,
                  CAST(SUM(coalesce(act_mcf_vol, 0)) AS DECIMAL(23,2)) AS mcf,
                  CAST(SUM(coalesce(act_bbl_vol, 0)) AS DECIMAL(23,2)) AS bbl,
                  MAX(n.pop) AS pop
           FROM ({_MONTH_GAS_SQL}) g LEFT JOIN n ON upper(trim(g.prop_no)) = n.k
           WHERE upper(trim(g.prop_no)) IN (SELECT upper(trim(prop_no)) FROM property_master
                                          WHERE upper(trim(prop_oper_fl)) = 'Y')
           GROUP BY upper(trim(g.prop_no)))
SELECT prop_no, inlet, mcf, bbl, {_FACTORS_SQL}, pop FROM s
"""


# ---------------------------------------------------------------- interest factors

OVERRIDE_SCHEMA = "prop_no string, use_manual_nri string, nri_manual decimal(12,10), pop_manual decimal(12,10)"


def well_interest_factors(gas_volume: DataFrame, property_master: DataFrame, ownership: DataFrame,
                          month: dt.date, owners: Sequence[str],
                          overrides: DataFrame | None = None) -> DataFrame:
    """Interest and gas factors per operated well, with overrides and fallbacks.

    * Interest: the manual value when the override list says so (``MANUAL``), else the
      owners' open revenue interest of the tier-1 ``ALL`` deck (``DECK``); a well with
      no such deck gets 0 and ``ESTIMATE``.
    * Shrink and yield: the well's own value unless NULL or zero, else the vertical
      average of its plant for non-horizontal wells, else the plant's average over all
      wells. ``used_average`` records a fallback (yield per barrel is not counted).
    * POP: the well's own value, else the manual one; ``used_manual_pop`` records it.
    """
    spark = gas_volume.sparkSession
    wells = well_gas_factors(gas_volume, property_master, month)
    attrs = property_attributes(property_master)
    averages = plant_averages(gas_volume, property_master, month)
    vertical = averages.filter(F.col("orientation") == "VERTICAL").select(
        F.col("plant_name").alias("v_plant"), F.col("shrink").alias("v_shrink"),
        F.col("yield").alias("v_yield"), F.col("yield_per_bbl").alias("v_ypb"))
    plant = (averages.groupBy(F.col("plant_name").alias("a_plant"))
             .agg(F.sum("inlet").alias("inlet"), F.sum("mcf").alias("mcf"), F.sum("bbl").alias("bbl"))
             .select("a_plant", *[c.alias(f"a_{n}") for c, n in zip(factor_columns(), ("shrink", "yield", "ypb"))]))
    deck = (current_version(ownership)
            .filter((norm("do_type_cd") == "REV") & (norm("do_maj_prod_cd") == "ALL") & (F.col("tier") == 1)
                    & F.col("ba_no").isin(list(owners)))
            .groupBy(norm("prop_no").alias("d_prop"))
            .agg(F.sum(zero_if_null("nri_dec")).cast("decimal(22,10)").alias("deck_nri")))
    if overrides is None:
        overrides = spark.createDataFrame([], OVERRIDE_SCHEMA)
    ovr = overrides.select(norm("prop_no").alias("o_prop"), norm("use_manual_nri").alias("use_manual"),
                           "nri_manual", "pop_manual")
    j = (wells.join(attrs, wells["prop_no"] == attrs["prop_key"], "left")
         .join(vertical, F.col("plant_name") == vertical["v_plant"], "left")
         .join(plant, F.col("plant_name") == plant["a_plant"], "left")
         .join(deck, F.col("prop_no") == deck["d_prop"], "left")
         .join(ovr, F.col("prop_no") == ovr["o_prop"], "left"))
    horizontal = F.coalesce(F.col("orient") == "HRZ", F.lit(False))

    def fallback(own: str, v: str, a: str) -> Column:
        missing = F.col(own).isNull() | (F.col(own) == 0)
        return F.when(~missing, F.col(own)).when(~horizontal, F.col(v)).otherwise(F.col(a))

    manual = F.coalesce(F.col("use_manual") == "Y", F.lit(False))
    source = F.when(manual, "MANUAL").when(F.col("deck_nri").isNull(), "ESTIMATE").otherwise("DECK")
    nri = F.when(manual, zero_if_null("nri_manual")).otherwise(zero_if_null("deck_nri"))
    used_avg = (F.col("shrink").isNull() | (F.col("shrink") == 0)
                | F.col("yield").isNull() | (F.col("yield") == 0))
    return j.select(
        "prop_no", "plant_name", F.col("orient").alias("well_orientation"),
        source.alias("interest_source"), nri.cast("decimal(22,10)").alias("nri"),
        fallback("shrink", "v_shrink", "a_shrink").alias("shrink"),
        fallback("yield", "v_yield", "a_yield").alias("yield"),
        fallback("yield_per_bbl", "v_ypb", "a_ypb").alias("yield_per_bbl"),
        F.coalesce("pop", "pop_manual").alias("pop"),
        used_avg.alias("used_average"),
        (F.col("pop").isNull() & F.col("pop_manual").isNotNull()).alias("used_manual_pop"))


def run_well_interest_factors(spark: SparkSession, data_dir: str,
                              month: dt.date = defaults.PRODUCTION_MONTH,
                              owners: Sequence[str] = defaults.OPERATOR_OWNERS) -> DataFrame:
    return well_interest_factors(table_scan(spark, data_dir, "gas_volume"),
                                 table_scan(spark, data_dir, "property_master"),
                                 table_scan(spark, data_dir, "ownership"), month, owners)
