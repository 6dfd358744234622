"""Named views for SQL users.

The tables and the reporting views built on them are registered as session views,
so analysts can query them with ``spark.sql`` and named parameters. A view is only a
named plan: querying it runs through Catalyst like any DataFrame job, so filters in
the query still reach the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wellbooks.sources.tables import TABLES, table_scan


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the session view ``name`` over ``df`` and return ``df``."""
    df.createOrReplaceTempView(name)
    return df


def register_tables(spark: SparkSession, data_dir: str, names: Iterable[str] = TABLES) -> list[str]:
    """Register each table of ``data_dir`` as a view under its own name."""
    names = list(names)
    for name in names:
        register_view(table_scan(spark, data_dir, name), name)
    return names


def register_reporting_views(spark: SparkSession, data_dir: str, month: dt.date,
                             owners: Sequence[str]) -> list[str]:
    """Register the layered reporting views of ``month``: plant averages and well gas
    factors, the interest factors that fall back on them, and the payout report."""
    from wellbooks.plans import gas, payout

    gas_volume = table_scan(spark, data_dir, "gas_volume")
    master = table_scan(spark, data_dir, "property_master")
    views = {
        "plant_averages": gas.plant_averages(gas_volume, master, month),
        "well_gas_factors": gas.well_gas_factors(gas_volume, master, month),
        "well_interest_factors": gas.well_interest_factors(gas_volume, master,
                                                           table_scan(spark, data_dir, "ownership"), month, owners),
        "payout_report": payout.payout_report(table_scan(spark, data_dir, "payout_ledger")),
    }
    for name, df in views.items():
        register_view(df, name)
    return list(views)


def run_sql(spark: SparkSession, sql: str, **params: Any) -> DataFrame:
    """Run ``sql`` with named parameters (``:month`` in the text, ``month=...`` here);
    values are bound as typed literals, never pasted into the text."""
    return spark.sql(sql, args=params)
