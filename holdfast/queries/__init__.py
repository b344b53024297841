"""Predefined queries: each is a function of `(spark, data_dir)` that returns a DataFrame.

The data directory is treated as read-only. A query that simulates a job with persisted output runs
it against new tables in the session's scratch directory and returns that output.
"""

from datetime import datetime, timedelta, timezone

# The default as-of time for a data directory (the time of its nightly run), and the time of the
# run one week earlier.
AS_OF = datetime(2024, 4, 30, 2, tzinfo=timezone.utc)
WEEK_BEFORE = AS_OF - timedelta(days=7)
