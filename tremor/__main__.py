"""Run a batch job from the command line.

    python -m tremor JOB TABLES_DIR [--as-of ISO|now] [--out PATH] [--master URL]

Prints the first rows, or writes the whole result as parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from tremor.plans import dashboard, feed, monitoring, replay, topic
from tremor.session import build_session

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (dashboard, ["event_window", "detect_swarms", "swarm_report", "event_cells", "kpi_summary",
                     "kpi_labels", "magnitude_histogram", "recent_events", "recent_events_sorted", "map_layer",
                     "swarm_timeline"]),
        (replay, ["views_kpis", "views_swarms", "views_histogram", "views_recent"]),
        (feed, ["feed_features", "feed_flatten", "feed_quarantine", "feed_poll_audit", "feed_lost_events",
                "feed_revisions", "feed_publish"]),
        (topic, ["message_decode", "message_decode_float32", "message_quarantine", "message_rebuild",
                 "message_revisions", "message_ingest_audit"]),
        (monitoring, ["ingest_delay", "magnitude_completeness", "aftershock_sequences", "region_activity"]),
    ]
    for name in names
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tremor", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--as-of", help="report clock (ISO 8601, UTC) or 'now'; dashboard jobs only")
    parser.add_argument("--out", help="write the result as parquet to this new path instead of printing it")
    parser.add_argument("--master", default=None, help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)

    spark = build_session(args.master, app_name=f"tremor-{args.job}")
    job = JOBS[args.job]
    kwargs = {}
    if args.as_of is not None:
        if "as_of" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes its clock from the data, not --as-of")
        kwargs["as_of"] = None if args.as_of == "now" else args.as_of
    result = job(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
