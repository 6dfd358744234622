"""Property cross-reference after a merger: a new property number for every legacy
well, cost centre, battery and water asset, then ordered overrides and import flags.

The cross-reference has one row per new number and source row:
``new_prop_no, legacy_prop_no, existed, mdm_prop, prop_nm, prop_type, import_fl``.
``existed`` says the number already exists in the surviving company's master,
``mdm_prop`` that the master-data system manages it and ``import_fl`` that it is to
be loaded. Later steps overwrite earlier ones, so the steps run in a fixed order;
each is a key join against a small override table and a ``when`` over the columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellbooks.operators.numbering import dense_rank_ids

# The legacy operator number of the acquired company's own wells.
OWN_OPERATOR = "600"
# Suffix of converted numbers, prefix of wells run by another operator.
NUMBER_SUFFIX = "J"
OTHER_OPERATOR_PREFIX = "3"
# Default types: wells without a type, cost centres, batteries.
DEFAULT_WELL_TYPE = "GA"
COST_CENTRE_TYPE = "GA"
BATTERY_TYPE = "AL"
# Batteries are numbered from this base plus the dense rank of the facility name.
BATTERY_BASE = 600500
# Capital project types that make an unused well worth loading.
CAPITAL_PROJECT_TYPES = ("DC", "DAFE", "FAC", "REC")
# Attribute marking properties the master-data system manages (the well identifier).
MDM_ATTRIBUTE = "WI"
XREF_COLUMNS = ["new_prop_no", "legacy_prop_no", "existed", "mdm_prop", "prop_nm", "prop_type", "import_fl"]


def _rows(df: DataFrame, new: Column, legacy: Column, existed: str, mdm: str | None, name: Column,
          ptype: Column) -> DataFrame:
    return df.select(new.alias("new_prop_no"), legacy.cast("string").alias("legacy_prop_no"),
                     F.lit(existed).alias("existed"), F.lit(mdm).cast("string").alias("mdm_prop"),
                     name.alias("prop_nm"), ptype.alias("prop_type"), F.lit(None).cast("string").alias("import_fl"))


def _set_where(xref: DataFrame, updates: DataFrame, key: str, sets: dict[str, Column]) -> DataFrame:
    """``UPDATE xref SET ... FROM updates ON key``: rows of ``xref`` whose ``key``
    matches take ``sets`` (expressions over the update's ``u_`` columns)."""
    cols = [c for c in updates.columns if c != key]
    keyed = updates.groupBy(F.col(key).alias("_k"))
    one = (keyed.agg(*[F.max(c).alias(f"u_{c}") for c in cols]) if cols
           else updates.select(F.col(key).alias("_k")).distinct()).withColumn("_hit", F.lit(True))
    j = xref.join(one, xref[key] == F.col("_k"), "left")
    hit = F.col("_hit").isNotNull()
    return j.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in sets.items()}) \
        .drop("_k", "_hit", *[f"u_{c}" for c in cols])


def property_xref_build(legacy_wells: DataFrame, well_types: DataFrame, cost_centres: DataFrame,
                        gl_usage: DataFrame, well_history: DataFrame, batteries: DataFrame,
                        mdm_props: DataFrame, number_overrides: DataFrame, duplicate_numbers: DataFrame,
                        water_assets: DataFrame) -> DataFrame:
    """The cross-reference built from the legacy sources, in order.

    1. Every legacy well: its number with the suffix, prefixed when another operator
       runs it; its type from the well list, else GA.
    2. Cost centres that are not wells and were used by ledger lines or well history:
       numbers containing TX have ``.0`` replaced by ``.``.
    3. Batteries named in the battery list: the base plus the rank of the name.
    4. Properties of the surviving master that the master-data system loaded.
    5. Number overrides by legacy number, duplicate numbers not imported, then the
       water assets.
    """
    own = F.col("operator") == OWN_OPERATOR
    ref = F.col("cost_center_ref")
    typed = legacy_wells.join(well_types.select(F.col("cost_center_ref").alias("_t_ref"), "property_type"),
                              ref == F.col("_t_ref"), "left")
    wells = _rows(typed,
                  F.when(own, F.concat(ref, F.lit(NUMBER_SUFFIX)))
                  .otherwise(F.concat(F.lit(OTHER_OPERATOR_PREFIX), ref, F.lit(NUMBER_SUFFIX))),
                  ref, "N", None, F.col("description"), F.coalesce("property_type", F.lit(DEFAULT_WELL_TYPE)))

    used = (gl_usage.select(F.col("cost_center_ref").alias("_u"))
            .unionByName(well_history.select(F.col("cost_center_ref").alias("_u"))).distinct())
    centres = (cost_centres.join(used, ref == F.col("_u"), "left_semi")
               .join(legacy_wells.select(F.col("cost_center_ref").alias("_w")), ref == F.col("_w"), "left_anti"))
    centre_no = (F.when(~own, F.concat(F.lit(OTHER_OPERATOR_PREFIX), ref, F.lit(NUMBER_SUFFIX)))
                 .when(ref.contains("TX"), F.concat(F.replace(ref, F.lit(".0"), F.lit(".")), F.lit(NUMBER_SUFFIX)))
                 .otherwise(F.concat(ref, F.lit(NUMBER_SUFFIX))))
    centre_rows = _rows(centres, centre_no, ref, "N", "N", F.upper("name"), F.lit(COST_CENTRE_TYPE)).distinct()

    named = batteries.filter(F.col("well_name").isNotNull()).select(F.col("facility_name"))
    ranked = dense_rank_ids(named, "facility_name", "_rank")
    battery_rows = _rows(ranked, F.concat((F.lit(BATTERY_BASE) + F.col("_rank")).cast("string"),
                                          F.lit(NUMBER_SUFFIX)),
                         F.lit(None), "N", "N", F.upper("facility_name"), F.lit(BATTERY_TYPE))
    mdm_rows = _rows(mdm_props.select("prop_no", "prop_nm", "prop_type_cd").distinct(), F.col("prop_no"),
                     F.lit(None), "Y", "Y", F.col("prop_nm"), F.col("prop_type_cd"))

    xref = wells.unionByName(centre_rows).unionByName(battery_rows).unionByName(mdm_rows)
    xref = _set_where(xref, number_overrides.select("legacy_prop_no", "new_prop_no"), "legacy_prop_no",
                      {"new_prop_no": F.col("u_new_prop_no")})
    xref = _set_where(xref, duplicate_numbers.select("legacy_prop_no"), "legacy_prop_no",
                      {"import_fl": F.lit("N")})
    water = _rows(water_assets.select("property_number", "property_name", "type").distinct(),
                  F.col("property_number"), F.lit(None), "N", "N", F.upper("property_name"), F.col("type"))
    return xref.unionByName(water).select(*XREF_COLUMNS)


def property_xref_resolve(xref: DataFrame, gl_usage: DataFrame, well_history: DataFrame,
                          capital_projects: DataFrame, target_master: DataFrame, target_attributes: DataFrame,
                          type_overrides: DataFrame, name_overrides: DataFrame,
                          steps: Sequence[tuple[DataFrame, str | None, str | None]] = ()) -> DataFrame:
    """Import flags and the ordered overrides.

    - New numbers none of whose legacy rows (not yet in the master) has a ledger line
      are not imported, unless a legacy well has a capital project of a listed type.
    - Numbers already in the master are marked existing and imported; remaining
      flags default to not existing, imported and not managed.
    - Type overrides by new number, name overrides by old name, and the managed flag
      from the master's well-identifier attribute.
    - ``steps``: ordered ``(legacy numbers, import flag, type)``. Matching rows take
      the step's ``new_prop_no`` when it has that column, and the flag and type when
      given. Last, numbers in the master are marked existing again.
    """
    candidates = xref.filter((F.col("existed") != "Y") & F.col("legacy_prop_no").isNotNull())
    lined = gl_usage.groupBy(F.col("cost_center_ref").alias("legacy_prop_no")).agg(F.count(F.lit(1)).alias("_n"))
    per_number = (candidates.join(lined, "legacy_prop_no", "left").groupBy("new_prop_no")
                  .agg(F.sum(F.coalesce("_n", F.lit(0))).alias("_lines")))
    unused = per_number.filter(F.col("_lines") == 0).select("new_prop_no")
    xref = _set_where(xref, unused, "new_prop_no", {"import_fl": F.lit("N")})

    projects = (well_history.join(capital_projects.filter(F.col("type_code").isin(*CAPITAL_PROJECT_TYPES)),
                                  well_history["history_id"] == F.substring(capital_projects["project_id"], 1, 9),
                                  "inner")
                .select(F.col("cost_center_ref").alias("legacy_prop_no")).distinct())
    keep = (xref.filter((F.col("existed") != "Y") & F.col("legacy_prop_no").isNotNull())
            .join(projects, "legacy_prop_no", "left_semi").select("legacy_prop_no").distinct())
    xref = _set_where(xref, keep, "legacy_prop_no", {"import_fl": F.lit("Y")})

    in_master = target_master.select(F.col("prop_no").alias("new_prop_no")).distinct()
    xref = _set_where(xref, in_master, "new_prop_no", {"existed": F.lit("Y"), "import_fl": F.lit("Y")})
    xref = xref.withColumns({
        "existed": F.when(F.col("existed") == "Y", "Y").otherwise("N"),
        "import_fl": F.coalesce("import_fl", F.lit("Y")),
        "mdm_prop": F.coalesce("mdm_prop", F.lit("N")),
    })
    xref = _set_where(xref, type_overrides.select("new_prop_no", "prop_type"), "new_prop_no",
                      {"prop_type": F.col("u_prop_type")})
    xref = _set_where(xref, name_overrides.select(F.col("old_name").alias("prop_nm"), "new_name"), "prop_nm",
                      {"prop_nm": F.col("u_new_name")})
    managed = (target_attributes.filter(F.col("attr_type_cd") == MDM_ATTRIBUTE)
               .select(F.col("prop_no").alias("_m")).distinct())
    xref = (xref.join(managed, F.col("new_prop_no") == F.col("_m"), "left")
            .withColumn("mdm_prop", F.when(F.col("_m").isNull(), "N").otherwise("Y")).drop("_m"))
    for numbers, flag, ptype in steps:
        renumber = "new_prop_no" in numbers.columns
        sets = {"new_prop_no": F.col("u_new_prop_no")} if renumber else {}
        if flag is not None:
            sets["import_fl"] = F.lit(flag)
        if ptype is not None:
            sets["prop_type"] = F.lit(ptype)
        cols = ["legacy_prop_no", "new_prop_no"] if renumber else ["legacy_prop_no"]
        xref = _set_where(xref, numbers.select(*cols), "legacy_prop_no", sets)
    return _set_where(xref, in_master, "new_prop_no", {"existed": F.lit("Y")}).select(*XREF_COLUMNS)
