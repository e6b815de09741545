"""Predefined jobs and reports over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use an
empty temporary warehouse, so they never affect a deployment. Dates and timestamps are keyword
arguments whose defaults suit data for the first half of 2026.
"""

from datetime import date, datetime

PERIOD_START = date(2026, 1, 1)
PERIOD_END = date(2026, 7, 1)
# Fact table update times before the end of the period.
PREVIOUS_RUN_TIMES = (datetime(2026, 3, 1), datetime(2026, 5, 1))
# Loads at or after this time are applied to a mart that was built without them.
RESTATED_FROM = datetime(2026, 6, 1)
# Start of the holdout month, which is excluded from model training.
HOLDOUT_START = date(2026, 6, 1)
# The scheduled run after the period ends, and the time its reports are read.
SCHEDULED_RUN_TIME = datetime(2026, 7, 1, 6)
REPORT_TIME = datetime(2026, 7, 1, 10)
