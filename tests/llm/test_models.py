import base64
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.conftest import data_root
from tremor.llm import bpe, hmm, mixing, quality, queries, toxicity, url_filter

WORDS = "sun rain cloud wind river stone field house road tree".split()


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts in which the invented word "grumbol" marks the toxic ones and "***" the poor ones."""
    rng, rows = random.Random(4), []
    for i in range(600):
        words = [rng.choice(WORDS) for _ in range(rng.randint(5, 40))]
        if i % 4 == 0:
            words[2:2] = ["grumbol", "grumbolik"]
        rows.append((i, " ".join(w + "***" if i % 3 == 0 else w for w in words), int(i % 4 == 0), int(i % 3 != 0)))
    rows += [(1000, None, None, None), (1001, "", None, 1), (None, "sun", 1, 1), (1002, "sun " * 20000, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, good int").withColumn("score", F.lit("x")).cache()


def held_out():
    return hmm.is_held_out(F.col("doc_id"), 5, 0)


def accuracy(scores, labelled, label):
    rows = scores.where("held_out").join(labelled.select("doc_id", F.col(label).alias("truth")), "doc_id").where("truth is not null")
    return rows.agg(F.avg((F.col("predicted") == F.col("truth")).cast("int"))).first()[0]


def test_toxic_passages_are_found(labelled):
    scores = toxicity.score_toxicity(labelled, labelled.select("doc_id", F.col("toxic").alias("label")), held_out())
    assert scores.count() == labelled.count() and accuracy(scores, labelled, "toxic") > 0.95
    text, row = labelled.where("doc_id = 4").first().text.lower(), scores.where("doc_id = 4").first()
    assert "grumbol" in text[row.passages[0].start:row.passages[0].end]


def test_segments_match_the_definition():
    assert toxicity.segments([3, 5, 40], [2.0, 2.0, 1.0]) == [(3, 5, pytest.approx(3.9)), (40, 40, pytest.approx(1.0))]
    assert toxicity.segments([], []) == []


def test_quality_is_learned(labelled):
    scores = quality.score_quality(labelled, labelled.select("doc_id", F.col("good").alias("label")), held_out())
    assert scores.count() == labelled.count() and accuracy(scores, labelled, "good") > 0.95


def test_quality_of_words_that_only_unlabelled_texts_have(spark):
    """Made-up texts: "fin" and "gut" are used like the words of good texts, but no labelled text has them."""
    rng, rows = random.Random(7), []
    for i in range(600):
        good, known = i % 2, i < 200
        words = [["bad", "poor", "worn"], ["nice", "fair", "neat"]][good] + ([] if known else [["ugh", "meh"], ["fin", "gut"]][good])
        rows.append((i, " ".join(rng.choice(words) for _ in range(30)), good if known else None))
    rows += [(1000 + i, word, None) for i, word in enumerate(["ugh", "meh", "fin", "gut"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, docs.select("doc_id", "label"), F.lit(False)).collect()}
    assert max(scores[1000], scores[1001]) < 0.5 < min(scores[1002], scores[1003])


def test_rates_meet_the_targets(labelled):
    domains = labelled.select("doc_id", F.when(F.col("good") == 1, "good").when(F.col("good") == 0, "poor").alias("domain"))
    rates = mixing.mix(labelled, domains, {"good": 3, "poor": 1}).cache()
    shares = [rates.agg(F.sum(F.col("n_tokens") * F.col("rate") * F.get("posteriors", F.lit(i))) / F.sum("n_tokens")).first()[0]
              for i in (0, 1)]
    assert shares == pytest.approx([0.75, 0.25], abs=1e-4) and rates.where("rate < 0").count() == 0
    assert mixing.resample(labelled, domains, {"good": 3, "poor": 1}).columns == labelled.columns


def test_rates_meet_extreme_targets_or_fail(spark):
    rng = np.random.default_rng(3)
    shares = rng.dirichlet([2, 0.5, 0.2], 500)
    members = spark.createDataFrame([(int(n), p.tolist()) for n, p in zip(rng.integers(1, 900, 500), shares, strict=True)],
                                    "n_tokens long, posteriors array<double>").cache()
    targets = np.array([0.9495, 0.05, 0.0005])
    rated = members.withColumn("rate", mixing.fit_rates(members, targets))
    found = rated.agg(*[F.sum(F.col("n_tokens") * F.col("rate") * F.get("posteriors", F.lit(i))) / F.sum("n_tokens") for i in range(3)])
    assert list(found.first()) == pytest.approx(targets, abs=2e-6) and rated.where("rate < 0").count() == 0
    alike = members.withColumn("posteriors", F.array(F.lit(0.8), F.lit(0.1), F.lit(0.1)))
    with pytest.raises(ValueError, match="no rates"):
        mixing.fit_rates(alike, targets)


def test_clean_documents_of_every_language_stay_in_the_mix(spark):
    tables = os.path.join(data_root(), "sf0.1")
    clean = spark.read.parquet(f"{tables}/labels.parquet").where("toxic = 0 and quality = 1").select("doc_id")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").join(clean, "doc_id")
    lowest = queries.mixing_rates(spark, tables).join(docs, "doc_id").groupBy("lang").agg(F.min("rate").alias("rate")).collect()
    assert len(lowest) == 4 and min(r.rate for r in lowest) > 0


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(0)
    draw = lambda *n: rng.dirichlet(np.ones(n[-1]), n[:-1])
    model = hmm.Model(draw(1, 3)[0], draw(3, 3), draw(3, 5).T)
    paths = np.stack(np.meshgrid(*[range(3)] * 4), -1).reshape(-1, 4)
    text = np.array([4, 0, 2, 2])
    total = sum(model.start[p[0]] * np.prod([model.move[p[i], p[i + 1]] for i in range(3)]) * np.prod(model.emit[text, p]) for p in paths)
    assert model.log_likelihoods([text[:1], text])[1] == pytest.approx(np.log10(total))


def test_likelihoods(labelled):
    rows = {r.doc_id: r for r in hmm.score_documents(labelled, held_out(), classes=8, rounds=3).collect()}
    assert len(rows) == labelled.count()
    train = [[*re.findall(r"\S+", (r.text or "").lower()), ""] for r in labelled.collect() if not rows[r.doc_id].held_out]
    counts = {}
    for text in train:
        for word in text:
            counts[word] = counts.get(word, 0) + 1
    n = sum(counts.values())
    for r in labelled.collect():
        words, row = [*re.findall(r"\S+", (r.text or "").lower()), ""], rows[r.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert row.base_score == pytest.approx(sum(np.log10((counts.get(w, 0) + 1) / (n + len(counts) + 1)) for w in words))
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())


def test_tokens_match_the_public_tokenizer(spark, labelled):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no folder with the rank file")
    own = bpe.Tokenizer.from_rank_file(spark, f"file://{path}")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    public = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    pool = "aab thé's'll 12٣՘\U000323b5\U00011de1\n\t 　中!!\U0001f600\x00\x1c\x85"
    texts = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 60))) for _ in range(500)] + ["a" * 5000, "", None]
    rows = bpe.decode(bpe.encode(spark.createDataFrame(list(enumerate(texts)), "n int, text string"), own), own).collect()
    for row in rows:
        assert row.ids == public.encode_ordinary(row.text or "") and bytes(row.decoded) == (row.text or "").encode()


def test_urls(spark):
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow")]
    expected = {
        "http://a.example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de": ("example.net", "/de", "net/", "block"), "http://x.net": ("x.net", "", None, "allow"),
        "ftp://evil.org/x.net/": ("evil.org", "/x.net/", None, "allow"), "x.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "": ("", "", None, "allow"), "http://fishnet/": ("fishnet", "/", None, "allow"),
        "http://x.net/" + "a/" * 5000: ("x.net", "/" + "a/" * 5000, "net/", "block"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in expected], "url string, rule string")
    for row in url_filter.judge_urls(pages, rules).collect():
        assert (row.host, row.path, row.rule, row.verdict) == expected[row.url]


def test_empty_tables(labelled):
    none, labels = labelled.limit(0), labelled.select("doc_id", F.col("good").alias("label"), F.lit("good").alias("domain"))
    assert toxicity.score_toxicity(none, labels, held_out()).count() == 0
    assert quality.score_quality(none, labels, held_out()).count() == 0
    assert mixing.mix(none, labels, {"good": 1, "poor": 1}).count() == 0
    assert hmm.score_documents(none, held_out()).count() == 0
