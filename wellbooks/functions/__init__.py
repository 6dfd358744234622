"""Column expressions used across the jobs."""

from wellbooks.functions.columns import (
    OPEN_END, UNKNOWN_DATE, account_category, audit_stamp, blank_to_null, boe_volume, clean_text,
    concat_skip_nulls, concat_strict, date_from_parts, days_in_month, first_of_month, format_well_number,
    instant, is_digits, is_open, mcfe_volume, month_boundaries, norm, numeric_prefix, pad_identifier,
    percent_to_fraction, period_label, row_digest, safe_ratio, shorten_lease_number, split_key,
    trimmed_length, us_date, zero_if_null,
)

__all__ = [
    "OPEN_END", "UNKNOWN_DATE", "account_category", "audit_stamp", "blank_to_null", "boe_volume",
    "clean_text", "concat_skip_nulls", "concat_strict", "date_from_parts", "days_in_month",
    "first_of_month", "format_well_number", "instant", "is_digits", "is_open", "mcfe_volume",
    "month_boundaries", "norm", "numeric_prefix", "pad_identifier", "percent_to_fraction",
    "period_label", "row_digest", "safe_ratio", "shorten_lease_number", "split_key", "trimmed_length",
    "us_date", "zero_if_null",
]
