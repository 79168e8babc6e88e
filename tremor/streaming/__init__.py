"""Checkpointed Structured Streaming jobs: feed ingest and publish, topic
ingest, bounded-horizon dedup, and the dashboard refresh."""
