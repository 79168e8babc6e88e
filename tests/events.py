"""Small event tables built by the tests (made-up events)."""

from datetime import datetime

from tremor.schemas import STORE_SCHEMA


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def event(event_id, time, lat, lon, mag, depth, place="Test", tsunami=False):
    t = ts(time)
    return (event_id, mag, place, t, lat, lon, depth, None, tsunami, 1, "ml", f"M {mag} - {place}", t, t.date())


# A worked example around 2024-01-31 00:00 UTC: a one-hour cluster of four
# events in one cell (with ties in its mean and its duration), a cluster split
# at +-180 degrees, a null depth and a future-dated event.
WORKED = [
    event("a0", "2024-01-30 22:59:59.999", 35.1, 139.5, 7.0, 40.0),
    event("a1", "2024-01-30 23:00:00", 35.0, 139.4, 4.2, 10.0),
    event("a2", "2024-01-30 23:01:00", 35.1, 139.5, 4.3, 20.0),
    event("a3", "2024-01-30 23:02:00", 35.2, 139.6, 4.2, None),
    event("a4", "2024-01-30 23:02:30", 35.1, 139.5, 4.3, 30.0),
    event("b1", "2024-01-30 23:30:00", 0.0, 179.9, 5.0, 100.0),
    event("b2", "2024-01-30 23:31:00", 0.0, 179.9, 5.0, 100.0),
    event("b3", "2024-01-30 23:32:00", 0.0, -179.9, 6.0, 100.0),
    event("f1", "2024-01-31 00:05:00", -20.0, -70.0, 2.5, 0.0),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, STORE_SCHEMA)
