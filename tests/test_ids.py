"""Looking ids up by hash, and repeating interrupted inserts."""

from datetime import datetime

import pytest

from tests.events import WORKED, event, frame
from tests.test_messages import msg
from tests.test_streaming import MESSAGES, forget_last_commit, land_records
from tremor.schemas import EVENT_FIELDS
from tremor.sources.ids import IdTable
from tremor.sources.store import EventStore
from tremor.streaming import jobs


def ids_of(spark, names):
    return spark.createDataFrame([(n,) for n in names], "event_id string")


def test_ids_are_found_in_buckets_and_tail(spark, scratch):
    table = IdTable(spark, f"{scratch}/ids", tail_batches=3)
    table.create(ids_of(spark, [f"s{i}" for i in range(200)]))
    table.create(ids_of(spark, ["not taken: the table exists"]))
    for batch in range(8):  # the tail is sorted into the buckets twice meanwhile
        table.add(ids_of(spark, [f"t{batch}", f"é{batch}"]))
    asked = ["s0", "s199", "s200", "not taken: the table exists", *[f"t{i}" for i in range(9)], "é7"]
    for limit in (100, 2):
        absent = table.absent(ids_of(spark, asked), row_limit=limit).collect()
        assert sorted(r.event_id for r in absent) == ["not taken: the table exists", "s200", "t8"]


def test_a_small_batch_reads_only_its_own_buckets(spark, scratch):
    table = IdTable(spark, f"{scratch}/ids")
    table.create(ids_of(spark, [f"s{i}" for i in range(500)]))
    files = table.absent(ids_of(spark, ["s1", "s2"])).inputFiles()
    assert 1 <= len([f for f in files if "/bucket=" in f]) <= 2


def test_an_insert_is_repeated_as_it_was(spark, scratch):
    store = EventStore(spark, f"{scratch}/store")
    store.append(frame(spark, WORKED[:2]))
    batch = frame(spark, WORKED[:5]).select(*EVENT_FIELDS)
    first = store.insert_batch(batch, f"{scratch}/record/0", datetime(2024, 2, 1))
    assert sorted(r.event_id for r in first.collect()) == ["a2", "a3", "a4"]
    again = store.insert_batch(frame(spark, WORKED).select(*EVENT_FIELDS), f"{scratch}/record/0", datetime(2024, 3, 1))
    assert sorted(map(str, again.collect())) == sorted(map(str, first.collect())) and store.scan().count() == 5
    moved = frame(spark, [event("a3", "2023-12-01 00:00:00", 1.0, 2.0, 3.0, 1.0)]).select(*EVENT_FIELDS)
    assert store.insert_batch(moved, f"{scratch}/record/1").count() == 0
    store.insert_if_absent(frame(spark, WORKED[:7]).select(*EVENT_FIELDS))  # a batch job between two of the stream's batches
    last = store.insert_batch(frame(spark, WORKED).select(*EVENT_FIELDS), f"{scratch}/record/2")
    assert sorted(r.event_id for r in last.collect()) == ["b3", "f1"] and store.scan().count() == len(WORKED)


@pytest.mark.parametrize("step", ["append", "log"])
def test_counts_survive_an_interruption(spark, scratch, monkeypatch, step):
    """A batch that dies after its record was written, or between insert and log, logs what it inserted."""
    store, audit = EventStore(spark, f"{scratch}/store"), f"{scratch}/audit"
    land_records(f"{scratch}/landing", 1, [*MESSAGES[0], msg(eid="m5")], 0)

    def run():
        return jobs.run_message_ingest(spark, {"format": "parquet", "path": f"{scratch}/landing"}, store, f"{scratch}/ckpt",
                                       f"{scratch}/q", audit, trigger="availableNow")

    def dies(*args, **kwargs):
        raise RuntimeError("interrupted on purpose")

    with monkeypatch.context() as broken:
        broken.setattr(*((EventStore, "append") if step == "append" else (jobs, "batch_audit")), dies)
        with pytest.raises(Exception, match="interrupted on purpose"):
            run().awaitTermination()
    run().awaitTermination()
    forget_last_commit(f"{scratch}/ckpt")
    run().awaitTermination()
    assert sorted(r.event_id for r in store.scan().collect()) == ["m1", "m3", "m5"]
    assert [r.inserted for r in spark.read.parquet(audit).collect()] == [3]
