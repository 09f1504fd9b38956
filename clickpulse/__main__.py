"""Command line: run a named query over a table folder.

    python -m clickpulse [--cluster] list
    python -m clickpulse run QUERY DATA_DIR [--out PATH] [--show N]
    python -m clickpulse reports LAKE_DIR OUT_DIR
    python -m clickpulse ingest SERVERS CATALOG OUT_DIR [--topic NAME] [--every INTERVAL]
    python -m clickpulse publish SERVERS DATA_DIR REJECTS_DIR [--topic NAME]

``run`` writes the result as Parquet to ``--out`` or shows its first rows.
``reports`` runs the batch report job over an event lake. ``ingest`` follows
the Kafka topic into the lake, documents and window counts under OUT_DIR until
it is stopped, and resumes there when started again; ``publish`` sends the
uploaded event files to the topic. Both need Spark's Kafka package. Set
``spark.checkpoint.dir`` (for example with ``--conf`` on ``spark-submit``)
to the cluster's shared folder; streaming queries keep their checkpoints
there.
"""

from __future__ import annotations

import argparse
import sys
from functools import partial

from clickpulse.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("query")
    run.add_argument("data_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    reports = sub.add_parser("reports")
    reports.add_argument("lake")
    reports.add_argument("out")
    ingest = sub.add_parser("ingest")
    ingest.add_argument("servers")
    ingest.add_argument("catalog", help="JSON file of the product catalog")
    ingest.add_argument("out")
    ingest.add_argument("--every", default="5 seconds")
    publish = sub.add_parser("publish")
    publish.add_argument("servers")
    publish.add_argument("data_dir")
    publish.add_argument("rejects")
    for command in (ingest, publish):
        command.add_argument("--topic", default="ecommerce-events")
    parser.add_argument("--cluster", action="store_true",
                        help="use the large-cluster settings (see clickpulse.session.CLUSTER_CONF)")
    args = parser.parse_args(argv)

    from clickpulse.plans.index import named_queries
    queries = named_queries()
    if args.command == "list":
        for name, fn in queries.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    spark = build_session("clickpulse", cluster=args.cluster)
    if args.command == "run":
        frame = queries[args.query](spark, args.data_dir)
        if args.out:
            frame.write.mode("errorifexists").parquet(args.out)
        else:
            frame.show(args.show, truncate=False)
    elif args.command == "ingest":
        from clickpulse.sources.files import read_catalog
        from clickpulse.sources.topic import read_event_stream
        from clickpulse.streaming.ingest import IngestPaths, run_ingest
        run_ingest(spark, read_event_stream(spark, args.servers, args.topic), read_catalog(spark, args.catalog),
                   IngestPaths.under(args.out), trigger=args.every, dedupe=False)
    elif args.command == "publish":
        from clickpulse.plans.jobs import replay_uploads
        from clickpulse.sinks.topic import publish_events
        from clickpulse.sources.tables import read_table
        replay_uploads(read_table(spark, args.data_dir, "upload_files"),
                       partial(publish_events, servers=args.servers, topic=args.topic), args.rejects)
    else:
        from clickpulse.plans.jobs import run_batch_reports
        run_batch_reports(spark, args.lake, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
