import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tremor.llm import importance

# Made-up texts: capitals, accents, runs of separators, nulls, empty and long ones, repeated rows.
DOCS = [(1, "The quake, the QUAKE -- was felt"), (2, None), (3, ""), (4, " ..,! "), (5, "élan Élan vital_7 " * 900),
        (6, "quake\x00quake\x7fquake"), (7, "one"), (7, "one"), (None, "felt the quake"), (None, None)]
DOCS += [(i, f"word{i % 7} was felt near the ridge " * (i % 5)) for i in range(10, 60)]
TARGET = ["The quake was felt near the ridge.", None, "a strong QUAKE"]


def runs(text, longest):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return len(words), [b" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(longest, buckets=10000):
    def counts(texts):
        return Counter(zlib.crc32(f) % buckets for t in texts for f in runs(t, longest)[1])

    ours, theirs = counts(t for _, t in DOCS), counts(TARGET)
    all_ours, all_theirs = sum(ours.values()) + buckets, sum(theirs.values()) + buckets
    out = []
    for doc_id, text in DOCS:
        n_words, found = runs(text, longest)
        gain = [math.floor(1000 * math.log((theirs[b] + 1) * all_ours / ((ours[b] + 1) * all_theirs)))
                for b in (zlib.crc32(f) % buckets for f in found)]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"2024:{'null' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    enough = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(enough[:len(enough) // 10], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=repr)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(d, t, "x", 0) for d, t in DOCS], "doc_id long, text string, key string, rank int")


@pytest.fixture(scope="module")
def target(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(TARGET)], "item_id long, text string")


@pytest.mark.parametrize("longest", [1, 3])
def test_ranks_match_brute_force(docs, target, longest):
    rows = importance.rank_documents(docs, target, max_words=longest).drop("key").collect()
    assert sorted(map(tuple, rows), key=repr) == expected(longest)


def test_overlapped_spans_are_all_runs_of_words():
    text = "a bb  ccc-dd a é"
    for n in range(1, 8):
        found = importance.feature_buckets(text, [importance.word_runs(n)], 1 << 32)
        words = [b"a", b"bb", b"ccc", b"dd", b"a", "é".encode()]
        assert found == [zlib.crc32(b" ".join(words[i:i + n])) for i in range(7 - n)]


def test_drawn_rows_keep_their_columns(docs, target):
    drawn = importance.resample(docs, target, max_words=1)
    assert drawn.columns == docs.columns
    assert sorted(r.doc_id for r in drawn.collect()) == sorted(r[0] for r in expected(1) if r[4])


def test_empty_tables(docs, target):
    assert importance.rank_documents(docs.limit(0), target).count() == 0
    rows = importance.rank_documents(docs, target.limit(0), max_words=1).collect()
    assert len(rows) == len(DOCS)
