"""Reading the raw tables.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``. Readers select only
the columns a job uses so the scan's ``ReadSchema`` stays narrow, and filters written
on top are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# The tables of the accounting data set.
TABLES = (
    "property_master", "revenue_run", "revenue_line", "revenue_tax", "ownership",
    "oil_production", "tract", "well_change", "journal_line", "workflow_log",
    "payout_ledger", "gas_volume", "well_setup", "alloc_group", "property_attribute", "org_node",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A path the streaming file source accepts for a table stored as one file or as
    a folder: the last character becomes a one-letter glob, which matches the table
    itself and lets the source list it from its parent folder."""
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def table_scan(spark: SparkSession, data_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read one table, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def load_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Map each table name to its DataFrame."""
    return {name: table_scan(spark, data_dir, name) for name in names}


def inline_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A literal mapping table (code lists, override lists) to join against.

    Such tables are fixed and small, so joins against them may broadcast them.
    """
    return spark.createDataFrame(rows, schema)
