import numpy as np
from pyspark.sql import functions as F

from tremor.llm import hard_negatives


def brute_force(rows, every, positives=5, negatives=3):
    rows = [(i, label, [int(np.floor(256 * np.float64(np.float32(x)))) for x in v]) for i, label, v in rows
            if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = sorted(((-sum(a * b for a, b in zip(vector, v)), i, l) for i, l, v in rows if i != anchor))
        for s, positive, _ in [r for r in scored if r[2] == label][:positives]:
            near = [r for r in scored if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s][:negatives]
            out += [(anchor, positive, rank, i, -s, -t) for rank, (t, i, _) in enumerate(near, 1)]
    return sorted(out)


def made_up_rows(rng, count, size, labels):
    centres = rng.normal(size=(labels, size)) / 8
    rows = []
    for i in rng.permutation(count):
        label = int(rng.integers(labels)) if i % 3 else 0  # a third of all rows share a label
        rows.append((int(i), label, [float(x) for x in centres[label] + rng.normal(size=size) / 12]))
    return rows


def test_mined_triplets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "WAVE", 20)  # several waves, blocks and tasks
    monkeypatch.setattr(hard_negatives, "ANCHORS", 8)
    monkeypatch.setattr(hard_negatives, "ROWS", 50)
    monkeypatch.setattr(hard_negatives, "PAIRS_PER_TASK", 4000)
    rng = np.random.default_rng(1)
    rows = made_up_rows(rng, 700, 13, 4)
    rows += [(700 + i, (r[1] + 1) % 4, r[2]) for i, r in enumerate(rows[:90])]  # ties
    nan, inf = float("nan"), float("inf")
    rows += [(1000, None, [0.5] * 13), (1010, 1, None), (1020, 1, [0.1, None]), (1030, 1, [nan] * 13), (1040, 2, [inf] * 13), (None, 1, [0.5] * 13),
             (1050, 1, []), (1060, 1, [0.5, -0.5]), (1070, 9, [0.25] * 13)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, label int, embedding array<float>, planes string, rank int")
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 10)


def test_large_components_are_scored_exactly(spark):
    rows = [(i, i % 2, [1000.0 * i, -3.5, 77.25 * i]) for i in range(1, 41)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    assert sorted(map(tuple, hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect())) == brute_force(rows, 10)


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([(1, 1, [0.5])], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine(table, F.lit(False)).count() == 0
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(table, F.lit(True)).count() == 0
