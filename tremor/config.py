"""Defaults shared by the jobs: the dashboard's widget defaults and the report clock."""

from __future__ import annotations

from datetime import datetime, timezone

# Dashboard widget defaults: display window (hours), swarm minimum events,
# swarm cell size (km), swarm look-back (hours), histogram bins, recent rows.
DISPLAY_HOURS = 24
SWARM_MIN_EVENTS = 10
SWARM_RADIUS_KM = 50
SWARM_WINDOW_HOURS = 1
HISTOGRAM_BINS = 28
RECENT_ROWS = 100

# Display windows offered by the dashboard, label -> hours.
TIME_WINDOW_HOURS = {
    "Last 1 hour": 1,
    "Last 6 hours": 6,
    "Last 24 hours": 24,
    "Last 7 days": 168,
}

# Streaming triggers of the ingest job and the dashboard refresh.
INGEST_TRIGGER = "30 seconds"
REFRESH_TRIGGER = "60 seconds"

# Reports run at a fixed clock so that a rerun over the same tables gives the
# same answer: the close of the January 2024 monitoring period. Pass
# ``as_of=None`` to a job to use the current time instead.
REPORT_AS_OF = datetime(2024, 1, 31, 0, 0, 0, tzinfo=timezone.utc)

# Largest row count that a join may broadcast after a size check.
BROADCAST_ROW_LIMIT = 2_000_000
