"""Column functions on small made-up values, against the values written out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wellbooks.functions import (
    audit_stamp, clean_text, concat_skip_nulls, concat_strict, date_from_parts, format_well_number,
    mcfe_volume, pad_identifier, percent_to_fraction, period_label, shorten_lease_number, split_key,
    trimmed_length, us_date,
)


def _column(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_text_functions(spark):
    df = spark.createDataFrame([("ab", None), ("ab", "cd")], "a string, b string")
    assert [r[0] for r in df.select(concat_skip_nulls("a", "b")).collect()] == ["ab", "abcd"]
    assert [r[0] for r in df.select(concat_strict("a", "b")).collect()] == [None, "abcd"]
    assert _column(spark, ["x*1.0", None], "v string", clean_text("v", [("*", ""), (".0", ".")])) == ["X1.", None]
    assert _column(spark, ["ab  ", "  ab", "", None], "v string", trimmed_length("v")) == [2, 4, 0, None]
    assert _column(spark, ["058222", "58222", "0123", None], "v string",
                   shorten_lease_number("v")) == ["58222", "58222", "0123", None]
    assert _column(spark, ["A*B*C", "A*B", None], "v string", split_key("v", 3)) == ["C", "", None]


def test_identifier_formats(spark):
    assert _column(spark, ["4301234567", "43 0123 4567 00", "12345", None], "v string",
                   format_well_number("v")) == ["43-012-34567", "43-012-34567", None, None]
    assert _column(spark, ["123", "000", "abc", None, "1234567"], "v string",
                   pad_identifier("v")) == ["000123", "", "", "", "1234567"]


def test_numbers_and_dates(spark):
    assert _column(spark, [1.5, None], "v double", mcfe_volume("v")) == [9.0, None]
    assert _column(spark, [0.125, 12.5, 1.0], "v double", percent_to_fraction("v")) == [0.125, 0.125, 1.0]
    assert _column(spark, ["6/15/2024", " 06/15/2024 ", "2/30/2024", "", None], "v string",
                   us_date("v")) == [dt.date(2024, 6, 15), dt.date(2024, 6, 15), None, None, None]
    assert _column(spark, [dt.date(2024, 6, 1), dt.date(2024, 12, 31)], "v date",
                   period_label("v")) == ["62024", "122024"]
    df = spark.createDataFrame([(29, 2, 2024), (30, 2, 2024), (None, 1, 2020)], "d int, m int, y int")
    assert [r[0] for r in df.select(date_from_parts("d", "m", "y")).collect()] == [dt.date(2024, 2, 29), None, None]
    row = spark.range(1).select(audit_stamp(dt.datetime(2025, 1, 1, 8, 0, 29, 900000)).alias("s"),
                                audit_stamp(dt.datetime(2025, 1, 1, 8, 0, 30), "minute").alias("m")).first()
    assert row.s == dt.datetime(2025, 1, 1, 8, 0, 29) and row.m == dt.datetime(2025, 1, 1, 8, 1)
