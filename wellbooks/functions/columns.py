"""Column expressions shared by the jobs.

All are native Spark expressions, so they run inside whole-stage code generation and
never call back into Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The open end of an effective-dated version.
OPEN_END = dt.datetime(9999, 12, 31)
# The placeholder date the source systems use for "unknown".
UNKNOWN_DATE = dt.date(1900, 1, 1)


def instant(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal. Built from text, so no time zone of the driver or
    the session can shift it; a plain ``F.lit`` of a datetime is zone-aware."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """A code compared the way the accounting system compares it: trimmed, upper case."""
    return F.upper(F.trim(col(c)))


def blank_to_null(c: str | Column) -> Column:
    """Empty or blank strings become NULL."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def is_open(eff_dt_to: str | Column = "eff_dt_to") -> Column:
    """True for versions ending on the open sentinel 9999-12-31."""
    return F.coalesce(col(eff_dt_to) == instant(OPEN_END), F.lit(False))


def month_boundaries(start: str | Column, end: str | Column) -> Column:
    """Calendar month boundaries crossed from ``start`` to ``end`` (31 Jan to 1 Feb is 1)."""
    s, e = col(start), col(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def days_in_month(c: str | Column) -> Column:
    return F.dayofmonth(F.last_day(col(c)))


def first_of_month(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def boe_volume(volume: str | Column, uom: str | Column) -> Column:
    """Barrel-of-oil equivalent: barrels as is, MCF at 6 per barrel, gallons at 42."""
    u = norm(uom)
    v = col(volume).cast("double")
    return (F.when(u == "BBL", v)
            .when(u == "MCF", v / 6.0)
            .when(u == "GAL", v / 42.0)
            .otherwise(F.lit(0.0)))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, NULL when the divisor is zero or NULL."""
    n, d = col(num).cast("double"), col(den).cast("double")
    return F.when(d != 0, n / d)


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0))


def format_well_number(c: str | Column) -> Column:
    """A regulator well number formatted ``##-###-#####`` from its first ten characters.

    Blanks are removed first; NULL when the value is NULL, empty or has fewer than ten
    characters.
    """
    s = F.regexp_replace(col(c), r"\s", "")
    ten = F.substring(s, 1, 10)
    formatted = F.concat_ws("-", F.substring(ten, 1, 2), F.substring(ten, 3, 3), F.substring(ten, 6, 5))
    return F.when(F.length(s) >= 10, formatted)


def is_digits(c: str | Column) -> Column:
    return F.coalesce(F.trim(col(c)).rlike(r"^[0-9]+$"), F.lit(False))


def pad_identifier(c: str | Column, width: int = 6) -> Column:
    """A numeric identifier as an integer zero-padded to ``width``; empty when zero,
    NULL or not numeric. Values wider than ``width`` are kept whole, never cut."""
    t = F.trim(col(c))
    as_int = F.when(is_digits(t), F.regexp_replace(t, r"^0+", ""))
    return (F.when(as_int.isNull() | (as_int == ""), F.lit(""))
            .otherwise(F.when(F.length(as_int) >= width, as_int).otherwise(F.lpad(as_int, width, "0"))))


def split_key(c: str | Column, n: int, delimiter: str = "*") -> Column:
    """The ``n``-th part (1-based) of a delimited key; empty when the part is missing."""
    return F.split_part(col(c), F.lit(delimiter), F.lit(n))


def numeric_prefix(c: str | Column) -> Column:
    """The leading digits of a value as a long, NULL when it does not start with one."""
    digits = F.regexp_extract(col(c), r"^([0-9]+)", 1)
    return F.when(digits != "", digits.cast("decimal(38,0)")).cast("long")


def account_category(keyfull: str | Column) -> Column:
    """Account category from the last segment of a well-formed ``GGGG.SSSS.CC`` key."""
    k = col(keyfull)
    well_formed = F.coalesce(k.rlike(r"^[0-9]{4}\.[0-9]{4}\.[0-9]{2}$"), F.lit(False))
    cc = F.substring(k, 11, 2)
    category = (
        F.when(cc == "00", "N/A")
        .when(cc == "01", "DRILLING")
        .when(cc.isin("02", "20", "21", "22"), "COMPLETIONS")
        .when(cc.isin("03", "31", "32", "33", "34", "35", "36", "37"), "FACILITIES")
        .when(cc == "04", "LEASE OPERATING EXPENSE")
        .when(cc == "05", "WORKOVER")
        .when(cc.isin("06", "61", "63"), "CORPORATE")
        .when(cc == "07", "G&G")
        .when(cc == "08", "PLUG AND ABANDONMENT")
        .otherwise("NO ACCOUNT CATEGORY")
    )
    return F.when(well_formed, category).otherwise(F.lit("NO ACCOUNT CATEGORY"))


def concat_skip_nulls(*parts: str | Column) -> Column:
    """Concatenation that reads NULL parts as empty text (SQL ``CONCAT``)."""
    return F.concat_ws("", *[col(p) for p in parts])


def concat_strict(*parts: str | Column) -> Column:
    """Concatenation that is NULL when any part is NULL (SQL string ``+``)."""
    return F.concat(*[col(p) for p in parts])


def clean_text(c: str | Column, replacements: Sequence[tuple[str, str]] = (), upper: bool = True) -> Column:
    """Replace literal substrings in order (no patterns: ``*`` and ``.`` are plain
    characters) and upper-case the result."""
    out = col(c)
    for old, new in replacements:
        out = F.replace(out, F.lit(old), F.lit(new))
    return F.upper(out) if upper else out


def trimmed_length(c: str | Column) -> Column:
    """Length ignoring trailing spaces, as the accounting database's ``LEN`` counts."""
    return F.length(F.rtrim(col(c)))


def shorten_lease_number(c: str | Column) -> Column:
    """A state lease number as reported to the lessor: numbers written with a leading
    zero keep their last five characters, others are kept whole."""
    v = col(c)
    return F.when(v.startswith("0"), F.right(v, F.lit(5))).otherwise(v)


def mcfe_volume(boe: str | Column) -> Column:
    """Gas-equivalent thousand cubic feet of a barrel-of-oil-equivalent volume (6 per barrel)."""
    return col(boe).cast("double") * 6.0


def percent_to_fraction(c: str | Column) -> Column:
    """A rate given either as a fraction or as a percent: values above 1 are divided by 100."""
    v = col(c)
    return F.when(v > 1, v / 100).otherwise(v)


def period_label(c: str | Column) -> Column:
    """Unpadded month followed by the year of a date, such as ``62024`` for June 2024."""
    d = col(c)
    return F.concat(F.month(d).cast("string"), F.year(d).cast("string"))


def audit_stamp(clock: dt.datetime, unit: str = "second") -> Column:
    """The run's clock as a ``timestamp_ntz`` cut to whole seconds (``unit="second"``) or
    rounded to the nearest minute (``unit="minute"``). The clock is passed in, so a
    rerun of a job stamps the same value."""
    t = instant(clock)
    if unit == "minute":
        return F.date_trunc("minute", t + F.expr("INTERVAL 30 SECONDS")).cast("timestamp_ntz")
    return F.date_trunc("second", t).cast("timestamp_ntz")


def date_from_parts(day: str | Column, month: str | Column, year: str | Column) -> Column:
    """A date from day, month and year numbers; NULL when they name no valid date."""
    text = F.format_string("%04d-%02d-%02d", col(year).cast("int"), col(month).cast("int"), col(day).cast("int"))
    return F.try_to_date(text, "yyyy-MM-dd")


def us_date(c: str | Column) -> Column:
    """A date written month first, such as ``6/15/2024`` or ``06/15/2024``; NULL when
    the text is empty or no valid date."""
    return F.try_to_date(F.trim(col(c)), "M/d/yyyy")


def row_digest(df: DataFrame) -> Column:
    """The 32 bytes of a SHA-256 over all columns of ``df``: equal for equal rows alone."""
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), exact), 256))
