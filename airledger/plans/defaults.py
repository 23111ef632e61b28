"""Default dates and timestamps for jobs, fixed so that runs are reproducible."""

from datetime import UTC, date, datetime, timedelta

# Timestamp assigned to rows created by registry jobs.
RUN_TIME = datetime(2025, 11, 10, 12, tzinfo=UTC)

# Dashboard reporting day and its start time, at which jobs split the message log in two.
REPORT_DAY = date(2025, 11, 11)
SPLIT_TIME = datetime(2025, 11, 11, tzinfo=UTC)

# Cutoffs that split the log into four deliveries for replay.
DELIVERY_CUTOFFS = tuple(SPLIT_TIME + timedelta(hours=hours) for hours in (-6, 0, 6))

# Forecast models are trained on archived data before this time and evaluated on the rest.
FORECAST_START = datetime(2025, 11, 9, tzinfo=UTC)
