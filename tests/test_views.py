"""Session views and parameterized SQL give the same rows as the DataFrame jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wellbooks.plans import defaults, gas, payout
from wellbooks.sources import register_reporting_views, register_tables, run_sql, table_scan


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_parameterized_query_over_table_views(spark, sf_small):
    register_tables(spark, sf_small, ["revenue_line"])
    month = dt.date(2024, 6, 1)
    got = run_sql(spark, "SELECT prop_no, count(*) AS n FROM revenue_line WHERE acctg_mth = :month GROUP BY prop_no",
                  month=month)
    want = (table_scan(spark, sf_small, "revenue_line").filter(F.col("acctg_mth") == F.lit(month))
            .groupBy("prop_no").agg(F.count(F.lit(1)).alias("n")))
    assert _rows(got) == _rows(want)


def test_layered_views_equal_the_jobs(spark, sf_small):
    names = register_reporting_views(spark, sf_small, defaults.PRODUCTION_MONTH, defaults.OPERATOR_OWNERS)
    assert set(names) == {"plant_averages", "well_gas_factors", "well_interest_factors", "payout_report"}
    assert _rows(spark.table("payout_report")) == _rows(payout.run_payout_report(spark, sf_small))
    assert _rows(spark.table("well_interest_factors")) == _rows(gas.run_well_interest_factors(spark, sf_small))
