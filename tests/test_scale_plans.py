"""Physical-plan properties the jobs rely on at scale."""

from datetime import datetime

from pyspark.sql import functions as F

from tests.events import WORKED, frame
from tremor.operators.feed import explode_features, flatten_features
from tremor.operators.messages import decode_messages, first_valid, is_valid
from tremor.plans import replay
from tremor.schemas import EVENT_FIELDS
from tremor.sources.store import EventStore
from tremor.sources.tables import read_snapshots, read_topic


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_message_value_is_parsed_once_under_filters(spark, sf001):
    decoded = decode_messages(read_topic(spark, sf001)).where(is_valid())
    assert plan(decoded).count("from_json(") == 1


def test_feed_document_is_parsed_once(spark, sf001):
    feats = explode_features(read_snapshots(spark, sf001)).where(F.col("position") > 0)
    p = plan(feats)
    # The validity check takes a size within the parse; no filter may take that of the features.
    assert p.count("from_json(") == 1 and "size(features" not in p and "size(from_json" not in p


def test_feature_is_parsed_once(spark, sf001):
    flat = flatten_features(explode_features(read_snapshots(spark, sf001))).where(F.col("magnitude") > 1)
    p = plan(flat)
    assert p.count("StructField(properties") == 1 and p.count("StructField(features") == 1


def test_first_valid_combines_map_side(spark, sf001):
    p = plan(first_valid(decode_messages(read_topic(spark, sf001))))
    assert "partial_min" in p and p.count("Exchange hashpartitioning(event_id") == 1


def test_insert_checks_ids_without_shuffling_the_store(spark, scratch):
    store = EventStore(spark, f"{scratch}/store")
    store.insert_if_absent(frame(spark, WORKED[:5]).select(*EVENT_FIELDS), datetime(2024, 2, 1))
    from tremor.operators.quality import new_events
    batch = frame(spark, WORKED).select(*EVENT_FIELDS)
    p = plan(new_events(batch, store.scan().select("event_id"), small_batch=True))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    assert "Exchange hashpartitioning" not in p


def test_replayed_recent_table_broadcasts_only_top_n(spark, sf001):
    p = plan(replay.views_recent(spark, sf001))
    assert "BroadcastNestedLoopJoin" in p and "TakeOrderedAndProject" in p
