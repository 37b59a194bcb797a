"""Default reporting period for the queries."""

from datetime import date, datetime

# The last day covered by the stored tables, and that day's nightly run time.
CLOSING_DAY = date(2025, 8, 31)
NIGHTLY_RUN_TIME = datetime(2025, 8, 31, 2)

# Run time for ingesting the feeds and files received since then.
INGESTION_RUN_TIME = datetime(2025, 9, 15, 2)
