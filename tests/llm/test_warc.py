import hashlib

from tremor.llm import warc

# Made-up pages: shared payloads long and short, magic and whole records inside payloads, nulls, odd urls.
LONG = "<p>the same page again</p>" * 60
RECORD = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
PAGES = [
    (1, "http://a/1", LONG), (2, "http://a/2", LONG), (3, "http://a/3\r\nWARC-Type: x", LONG), (4, None, "short"), (5, "u", "short"),
    (6, "u", None), (7, "u", ""), (8, "u", "a WARC/1. b WARC/1.WARC/1.1\r\nContent-Length: 3\r\n\r\n"), (9, "u", RECORD * 3),
    (10, "u", "x" + RECORD + "\r\n\r\n"), (11, "u", "WWARC/WARC/1.0\r\n" * 400), (12, "u", "é\r\n\r\nü" * 4000), (13, "u", RECORD * 3000),
    (None, "u", LONG), (None, None, None), (14, "u", LONG + "!"), (14, "u", LONG + "!"), (15, "u", "WARC/1."),
]


def expected():
    out = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        same = [p for p, _, h in PAGES if h == html and p is not None] if len(data) >= 1000 else []
        to = max(same) if same and page != max(same) else None
        out.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if to else "response", to, None if to else data.decode()))
    return sorted(out, key=repr)


def test_pages_survive_a_round_trip(spark, scratch):
    rows = [(p, u, h, "clash", 1) for p, u, h in PAGES]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string, original int")
    splits = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in splits}
    try:
        for name, files in [("many", 5), ("one", 1)]:
            warc.write_archives(pages.repartition(files), f"{scratch}/{name}")
            for key, value in splits.items():  # records then lie across the splits of their file
                spark.conf.set(key, value)
            got = warc.archived_pages(warc.read_archives(spark, f"{scratch}/{name}")).collect()
            assert sorted(map(tuple, got), key=repr) == expected()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_records_after_a_broken_one_are_left_out(spark, scratch):
    good = "WARC/1.0\r\nWARC-Type: metadata\r\ncontent-length: 2\r\n\r\nok\r\n\r\n"
    bad = good.replace(": 2", ": 3")
    for text, count in [(good * 3, 3), (good + bad + good, 1), ("junk" + good, 0), (good * 2 + good[:-6], 2), (good + "WARC/1.1\r\n\r\n", 1)]:
        path = f"{scratch}/{hashlib.md5(text.encode()).hexdigest()}"
        spark.createDataFrame([(text[:-1],)], "value string").write.text(path)
        blocks = [bytes(r.block) for r in warc.read_archives(spark, path).collect()]
        assert blocks == [b"ok"] * count


def test_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch + "/none")
    assert warc.archived_pages(warc.read_archives(spark, scratch + "/none")).count() == 0
