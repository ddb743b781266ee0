"""Command line for the long-running and scheduled jobs.

Run with ``spark-submit`` (or ``python -m transitpulse`` where pyspark is
installed); the session comes from the submit settings.

    python -m transitpulse consumer --topic vehicle-feed --servers broker:9092 --root /shared/transit
    python -m transitpulse producer --captures /shared/captures --topic vehicle-feed --servers broker:9092 --root /shared/transit
    python -m transitpulse distance --history /shared/transit/history --out /shared/transit/distance --by-day

``consumer`` and ``producer`` keep running until stopped. ``distance``
reads a day-partitioned history (optionally a day range) and writes distance
per trip, or per trip and service date, as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def _consumer(spark: SparkSession, args: argparse.Namespace) -> None:
    from transitpulse.sources.messages import stream_messages
    from transitpulse.streaming import consumer

    options = {"kafka.bootstrap.servers": args.servers} if args.servers else {}
    records = stream_messages(spark, args.topic, args.format, **options)
    root = args.root.rstrip("/")
    folders = {
        "history": f"{root}/history",
        "index": args.index or f"{root}/index/positions",
        "snapshot": f"{root}/snapshots/position_counts",
        "counts": f"{root}/live/position_counts",
        "status": f"{root}/live/status_counts",
        "status_index": args.status_index or f"{root}/index/status",
        "checkpoints": f"{root}/checkpoints",
    }
    consumer.start_consumer(records, folders, index_format=args.index_format)
    spark.streams.awaitAnyTermination()


def _producer(spark: SparkSession, args: argparse.Namespace) -> None:
    from transitpulse import schemas
    from transitpulse.streaming import producer
    from transitpulse.streaming.runner import stream_files

    lines = stream_files(spark, schemas.SSE_LINES, args.captures)
    options = {"kafka.bootstrap.servers": args.servers} if args.servers else {}
    producer.capture_message_stream(
        lines, args.topic, f"{args.root.rstrip('/')}/checkpoints/producer", fmt=args.format, **options
    )
    spark.streams.awaitAnyTermination()


def _distance(spark: SparkSession, args: argparse.Namespace) -> None:
    from transitpulse.operators import trips
    from transitpulse.sources.tables import position_history

    result = trips.history_distance(
        position_history(spark, args.history, args.first_day, args.last_day), by_day=args.by_day
    )
    result.write.mode("overwrite").parquet(args.out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="transitpulse")
    sub = parser.add_subparsers(dest="job", required=True)

    c = sub.add_parser("consumer", help="decode the topic and run the live jobs")
    c.add_argument("--topic", required=True)
    c.add_argument("--servers", help="Kafka bootstrap servers")
    c.add_argument("--format", default="kafka", help="kafka, or parquet/json for a folder topic")
    c.add_argument("--root", required=True, help="shared folder for history, snapshots and checkpoints")
    c.add_argument("--index", help="positions index (default: a folder under --root)")
    c.add_argument("--status-index", help="status index (default: a folder under --root)")
    c.add_argument("--index-format", default="json", help="org.elasticsearch.spark.sql, json or parquet")

    p = sub.add_parser("producer", help="publish arriving capture files to the topic")
    p.add_argument("--captures", required=True, help="folder receiving capture files (Parquet lines)")
    p.add_argument("--topic", required=True)
    p.add_argument("--servers", help="Kafka bootstrap servers")
    p.add_argument("--format", default="kafka")
    p.add_argument("--root", required=True)

    d = sub.add_parser("distance", help="distance per trip from the streamed history")
    d.add_argument("--history", required=True)
    d.add_argument("--out", required=True)
    d.add_argument("--first-day")
    d.add_argument("--last-day")
    d.add_argument("--by-day", action="store_true")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"transitpulse-{args.job}").getOrCreate()
    {"consumer": _consumer, "producer": _producer, "distance": _distance}[args.job](spark, args)


if __name__ == "__main__":
    main()
