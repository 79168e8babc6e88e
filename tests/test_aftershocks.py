"""Mainshocks and regions against brute force and hand-worked answers."""

import math
from datetime import datetime, timedelta

import numpy as np

from tests.compare import assert_same
from tests.events import event, frame
from tremor.operators import decluster
from tremor.operators.regions import region_activity
from tremor.plans import monitoring
from tremor.plans.sql import statement


def brute_force(rows):
    def km(a, b):
        (la, oa), (lb, ob) = ((math.radians(r[4]), math.radians(r[5])) for r in (a, b))
        h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, h)))

    def covers(a, b):
        m = a[1]
        days = 10 ** (0.032 * m + 2.7389 if m >= 6.5 else 0.5409 * m - 0.547)
        return 0 <= (b[3] - a[3]) / timedelta(days=1) <= days and km(a, b) <= 10 ** (0.1238 * m + 0.983)

    ranked, main, out = sorted(rows, key=lambda r: (-r[1], r[3], r[0])), {}, {}
    for i, b in enumerate(ranked):
        parent = next((a for a in ranked[:i] if covers(a, b)), None)
        main[b[0]] = main[parent[0]] if parent else b[0]
        out[b[0]] = (parent and parent[0], main[b[0]], parent and round(km(parent, b), 6))
    return out


def found(spark, rows):
    return {r.event_id: (r.parent_id, r.mainshock_id, None if r.distance_km is None else round(r.distance_km, 6))
            for r in decluster.aftershock_sequences(frame(spark, rows)).collect()}


def test_sequences_match_brute_force(spark):
    rng, start, rows = np.random.default_rng(8), datetime(2024, 1, 1), []
    # Made-up sequences: at 180 degrees, at a pole and elsewhere, with many equal magnitudes.
    for lat, lon in [(-20, 179.95), (89.9, 0), (35, 139), (35.3, 139.2), (0, 0)]:
        for _ in range(160):
            at = start + timedelta(days=float(rng.uniform(0, 20)))
            rows.append(event(f"e{len(rows):04d}", at.isoformat(), min(90.0, lat + rng.normal(0, .15)),
                              (lon + rng.normal(0, .15 if lat < 80 else 90) + 180) % 360 - 180, round(float(rng.exponential(1.2)), 1), 5.0))
    rows.append(event("top", "2024-01-02T00:00:00", 35.1, 139.1, 7.5, 5.0))
    expected = brute_force(rows)
    assert found(spark, rows) == expected
    assert any(parent and main != parent for parent, main, _ in expected.values())


def test_ties_repeats_and_odd_magnitudes(spark):
    rows = [event("b", "2024-01-01", 0.0, 179.99, 3.0, 5.0), event("a", "2024-01-01", 0.0, -179.99, 3.0, 5.0),  # same moment: the smaller id is stronger
            event("far", "2024-01-01", 60.0, 0.0, -40.0, 5.0), event("huge", "2024-01-02", -60.0, 0.0, 1e11, 5.0)]
    assert found(spark, rows) == {"a": (None, "a", None), "b": ("a", "a", 2.223899), "far": (None, "far", None), "huge": (None, "huge", None)}
    assert found(spark, []) == {}


def test_matches_sql(spark, sf0001, odd_dir):
    for tables in (sf0001, odd_dir):
        assert assert_same(monitoring.aftershock_sequences(spark, tables), statement("aftershock_sequences"), tables, rel=1e-7)
        assert assert_same(monitoring.region_activity(spark, tables), statement("region_activity"), tables)


def test_regions(spark):
    rows = [event("a", "2024-01-30 12:00:00", 0.0, 0.0, 3.0, 5.0, "5 km N of Ostra, Nor  Valley "),
            event("b", "2024-01-25 12:00:00", 0.0, 0.0, 3.0, 5.0, "nor valley"), event("c", "2024-01-31 00:10:00", 0.0, 0.0, 1.0, 5.0, "Ostra, "),
            event("d", "2024-01-23 23:59:59", 0.0, 0.0, 9.0, 5.0, "Nor Valley"), event("e", "2024-01-30", 0.0, 0.0, 2.0, 5.0, None)]
    assert sorted(map(tuple, region_activity(frame(spark, rows)).collect()), key=str) == [
        ("nor valley", 1, 1 / 6, 3.0, "b"), (None, 2, 0.0, 2.0, "e")]
