"""Default parameters of the jobs when run over a whole data set.

Each job takes its month, owner list or purchaser list as arguments; these are the
values its ``run_*`` entry uses when the caller gives none.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

# The operating company's owner number: it holds the working interest in the wells it runs.
OPERATOR_OWNERS = ("00000100",)
# Accounting month whose prior-period corrections are explained.
REBOOK_MONTH = dt.date(2024, 12, 1)
# Production month of the gas-factor and royalty jobs.
PRODUCTION_MONTH = dt.date(2024, 6, 1)
# Purchasers whose gas and NGL sales put a property's tax rules into a rollover.
ROLLOVER_PURCHASERS = ("09000037", "09000006", "09000009")
# Start of the rolled-over tax rules.
ROLLOVER_START = dt.datetime(2025, 1, 1)
# Business segment that converted journal lines are booked in.
CONVERSION_SEGMENT = "CNV"
# Accounting month replaced in the month-replacement job.
REPLACE_MONTH = dt.date(2024, 6, 1)
# Instant at which ownership is read.
OWNERSHIP_INSTANT = dt.datetime(2022, 6, 15)
# End date given to closed versions.
CLOSE_AT = dt.datetime(2024, 12, 31)
# Clock of runs started without an explicit one.
RUN_CLOCK = dt.datetime(2025, 1, 15, 8, 0, 0)
# Month whose cost-allocation groups are closed and opened.
ALLOCATION_MONTH = dt.date(2024, 12, 1)
# Balance from which an owner is paid.
MINIMUM_PAYMENT = Decimal("100.00")
# Purchasers on whose purchases the company pays severance tax itself, and since which production month.
SELF_PAID_PURCHASERS = {"09000006": dt.date(2019, 1, 1), "09000009": dt.date(2021, 1, 1), "09000037": dt.date(2023, 1, 1)}
