import hashlib
import re

import numpy as np
import pytest
import xxhash

from tremor.llm import exact_dedup, fingerprints, near_dedup, repeats

PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards box with five jugs of liquid gold and sing a song "
# Made-up texts: copies, near copies, nulls, empty and very long ones, a repeated row.
TEXTS = [
    (1, "One Two three four"), (2, "One Two three four"), (3, None), (4, ""), (5, " \t\n"), (6, "a" * 400),
    (7, "x " + PASSAGE + "end"), (8, "other words first " + PASSAGE), (9, "é" * 150 + PASSAGE * 3), (10, "word"),
    (11, " ".join(f"w{i}" for i in range(3000))), (12, " ".join(f"w{i}" for i in range(3000)) + " more"),
    (13, "One two three four"), (14, "word"), (14, "word"), (None, "word"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(d, t, "xx", None, 7, 1.5) for d, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row double")


def test_exact_copies_keep_the_largest_id(docs):
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert len(rows) == len(TEXTS)
    texts = [t or "" for _, t in TEXTS]
    for row in rows:
        group = [d for d, t in TEXTS if hashlib.sha256((t or "").encode()).hexdigest() == row.text_sha256]
        assert row.keep_id == max(d for d in group if d is not None) and row.group_size == len(group)
    assert sum(r.kept for r in rows) == len(set(texts))
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} >= {2, 4, 5, 14} and 1 not in {r.doc_id for r in left.collect()}


def test_near_copies_match_brute_force(docs):
    expected = {}
    for d, t in TEXTS:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())
        terms = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in terms]
        expected[d] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: {d} for d in expected}
    for _ in expected:
        for a in expected:
            for b in expected:
                if (expected[a] ^ expected[b]).bit_count() <= 3:
                    group[a] |= group[b]
    rows = near_dedup.near_duplicates(docs).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.fingerprint == f"{expected[row.doc_id]:016x}"
        assert row.component_id == min(d for d in group[row.doc_id] if d is not None)


def test_trees_and_components_find_chains(spark):
    rng = np.random.default_rng(1)
    points = rng.integers(0, 1 << 63, 300).astype(np.uint64)
    chain = [points[0]]
    for _ in range(900):  # a chain of near copies, each a bit or more from the last
        chain.append(chain[-1] ^ np.uint64(1 << int(rng.integers(64))))
    points = np.unique(np.concatenate([points, chain]))
    near = np.bitwise_count(points[:, None] ^ points[None]) <= 3

    def groups(edges):
        label = {int(p): int(p) for p in points}
        changed = True
        while changed:
            changed = False
            for a, b in edges:
                low = min(label[a], label[b])
                changed |= label[a] != low or label[b] != low
                label[a] = label[b] = low
        return label

    expected = groups([(int(points[i]), int(points[j])) for i, j in zip(*np.nonzero(near), strict=True)])
    found = near_dedup.tree_edges(points, 3, leaf=32)
    assert groups([(int(a), int(b)) for x, y in found for a, b in zip(x, y, strict=True)]) == expected
    signed = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fingerprint long")
    roots = {r.node: r.root for r in near_dedup.components(near_dedup.fingerprint_edges(signed)).collect()}
    sizes = sorted(np.unique(list(expected.values()), return_counts=True)[1])
    assert sorted(np.unique(list(roots.values()), return_counts=True)[1]) == [s for s in sizes if s > 1]


def without_repeats(texts):
    """By brute force: for each id the number of bytes, those removed, the runs removed and what stays."""
    seen, expected = set(), {}
    for d, t in sorted(set(texts), key=lambda x: (x[0] is not None, x[0] or 0)):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        expected[d] = (len(data), int(gone.sum()), int(np.sum(np.diff(np.r_[0, gone.astype(int)]) == 1)), kept)
    return expected


def test_repeated_strings_match_brute_force(docs):
    rows = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == without_repeats(TEXTS)


def test_repeated_strings_of_periodic_and_overlapping_texts(spark):
    rng = np.random.default_rng(1)
    texts = []
    for period in range(15, 125):  # made-up lines that repeat at every distance, and cuttings of them
        line = "".join(rng.choice(list("abcdefgh "), period))
        whole = line * 2 + line[:int(rng.integers(0, period))] + "".join(rng.choice(list("xyz"), 30)) + line * 2
        begin = int(rng.integers(0, 40))
        texts += [whole, whole[begin:begin + int(rng.integers(100, 140))] + "?", "!" + whole[begin + 9:begin + 125]]
    order = rng.permutation(len(texts))
    texts = [(int(d), t) for d, t in zip(order, texts, strict=True)]
    rows = repeats.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == without_repeats(texts)


def test_fingerprints_of_edits_and_close_pairs(docs):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_report(docs.where("doc_id < 13"), every=1).collect()}
    assert len(rows) == 12 and rows[1].fingerprint == rows[2].fingerprint and rows[1].n_close == 2
    assert rows[3].fingerprint == "0" * 32 and rows[3].n_chars == 0
    assert rows[11].edited_sha256 == hashlib.sha256(
        (TEXTS[10][1][:len(TEXTS[10][1]) - len(TEXTS[10][1]) // 2] + TEXTS[11][1][:len(TEXTS[10][1]) // 2]).encode()).hexdigest()
    assert rows[12].edited_sha256 == hashlib.sha256(
        (TEXTS[11][1][:len(TEXTS[11][1]) - len(TEXTS[11][1]) // 2] + TEXTS[0][1]).encode()).hexdigest()
    assert rows[11].near_next > 0.9 > rows[11].near_edited - 0.1 and rows[11].n_close >= 1


def test_empty_tables(docs):
    none = docs.limit(0)
    for run in (exact_dedup.exact_duplicates, exact_dedup.drop_exact_duplicates, near_dedup.near_duplicates,
                near_dedup.drop_near_duplicates, repeats.remove_repeats, fingerprints.fingerprint_report):
        assert run(none).count() == 0
