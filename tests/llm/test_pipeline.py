import pytest

import corpus_pipeline
from tremor.llm import exact_dedup, near_dedup, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row double, key string"


def table(spark, texts):
    return spark.createDataFrame([(d, t, "xx", None, 7, 1.5, "clash") for d, t in texts], SCHEMA)


def left(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


A, B, UNIQUE = "a text that was copied", "another text that was copied", "nobody else wrote this sentence here"


@pytest.mark.parametrize("texts, kept", [
    ([(3, A), (5, A), (5, UNIQUE)], [(5, A), (5, UNIQUE)]),
    ([(5, A), (5, B), (9, A)], [(5, B), (9, A)]),
    ([(None, A), (None, A), (2, B), (2, B), (None, B)], [(2, B), (None, A)]),
    ([(1, None), (2, ""), (2, None)], 1),
])
def test_exact_copies_go_by_row(spark, texts, kept):
    found = left(exact_dedup.drop_exact_duplicates(table(spark, texts)))
    assert len(found) == kept if isinstance(kept, int) else found == sorted(kept, key=repr)


def test_near_copies_go_by_row(spark):
    texts = [(3, A), (5, A), (5, UNIQUE), (None, A), (None, B), (None, B), (3, A)]
    assert left(near_dedup.drop_near_duplicates(table(spark, texts))) == sorted([(3, A), (5, UNIQUE), (None, B)], key=repr)


def test_segments_take_linear_time():
    places = list(range(0, 400_000, 2))  # each starts lower than the one before
    found = toxicity.segments(places, [0.05] * len(places))
    assert len(found) == len(places)


@pytest.fixture()
def tables(spark, scratch):
    insult = "you grumbol and all the grumbol people around are grumbol "  # an invented insult marks the toxic ones
    start = {0: insult, 1: "zzgh brrk qxx vrrt zzgh brrk ", 4: insult}  # made-up noise marks the rough ones
    texts = [(i, f"{start.get(i % 8, 'a calm sentence about the garden ')} number {i} " + f"word{i * 7 % 31} word{i * 11 % 37} " * (3 + i % 9))
             for i in range(160)]
    rows = texts + [(1, texts[4][1]), (None, texts[8][1]), (None, texts[1][1]), (3, None), (None, None), (5, texts[5][1]), (4, UNIQUE)]
    table(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 8 != 1), int(i % 4 == 0)) for i in range(160)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch, rows


def test_stages_judge_rows_that_share_ids(spark, tables):
    folder, rows = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        texts = [t or "" for _, t in left(docs)]
        assert not [t for t in texts if "grumbol" in t] and UNIQUE in texts and "" in texts
        if name == "toxicity":
            assert len(texts) == len([1 for _, t in rows if "grumbol" not in (t or "")])
        else:
            assert len(texts) == len(set(texts))


def test_the_pipeline_encodes_what_is_left(spark, tables):
    encoded = corpus_pipeline.run(spark, tables[0])
    assert encoded.count() > 0 and "ids" in encoded.columns


def test_stages_without_documents(spark, tables):
    none = spark.read.parquet(f"{tables[0]}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables[0]).count() == 0
