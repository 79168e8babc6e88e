"""Swarms over neighbouring cells and hours against brute force."""

from datetime import datetime, timedelta

import numpy as np

from tests.compare import assert_same
from tests.events import event, frame
from tremor.operators.swarms import event_cells, swarm_catalogue
from tremor.plans import dashboard
from tremor.plans.sql import statement


def brute_force(spark, rows, least):
    cells = {r.event_id: (r.lat_index, r.lon_index) for r in event_cells(frame(spark, rows)).collect()}
    hours = {}
    for r in rows:
        hours.setdefault((int((r[3] - datetime(1970, 1, 1)).total_seconds() // 3600), *cells[r[0]]), []).append(r)
    left, out = {k: v for k, v in hours.items() if len(v) >= least}, []
    while left:
        queue, members = [next(iter(left))], {}
        while queue:
            at = queue.pop()
            if at in left:
                members[at] = left.pop(at)
                queue += [k for k in left if max(abs(a - b) for a, b in zip(k, at)) <= 1]
        found = sorted((e for part in members.values() for e in part), key=lambda e: (-e[1], e[3], e[0]))
        times = [e[3] for e in found]
        out.append((found[0][0], min(times), max(times), len({k[1:] for k in members}), len(found), *[found[0][i] for i in (1, 4, 5)]))
    return sorted(out)


def test_chains_over_cells_and_hours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows, start = [], datetime(2024, 1, 1)
    for walk in range(12):  # made-up sequences that wander over the grid, some along +-180 degrees
        lat, lon, at = rng.uniform(-60, 60), 179.5 if walk < 3 else rng.uniform(-170, 170), start + timedelta(hours=int(rng.integers(30)))
        for _ in range(int(rng.integers(1, 25))):
            rows += [event(f"w{len(rows) + i}", (at + timedelta(minutes=int(rng.integers(60)))).isoformat(), lat + rng.uniform(-.1, .1),
                           lon + rng.uniform(-.1, .1), float(rng.integers(20, 25)) / 10, 5.0) for i in range(int(rng.integers(2, 7)))]
            lat, lon = lat + rng.uniform(-.5, .5), (lon + rng.uniform(-.5, .5) + 180) % 360 - 180
            at += timedelta(hours=int(rng.integers(0, 2)))
    found = sorted(map(tuple, swarm_catalogue(frame(spark, rows), min_events=3).collect()))
    assert found == brute_force(spark, rows, 3) and max(r[3] for r in found) > 3


def test_no_events(spark):
    assert swarm_catalogue(frame(spark, [])).count() == 0


def test_matches_sql(spark, sf001, odd_dir):
    assert assert_same(dashboard.swarm_catalogue(spark, sf001), statement("swarm_catalogue"), sf001)
    assert_same(dashboard.swarm_catalogue(spark, odd_dir), statement("swarm_catalogue"), odd_dir)


def test_long_chains_are_planned_from_real_sizes(spark):
    """Estimated sizes must not multiply from round to round: planning would take longer each time."""
    from pyspark.sql import functions as F
    from tremor.operators.graph import components

    found = components(spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")))
    assert found.select("root").distinct().count() == 1 and found.count() == 400
    assert int(found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) < 10**9
