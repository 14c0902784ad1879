"""Command line: run a job over a data folder, or start the moderation
stream on Kafka.

    python -m vigil list
    python -m vigil run enrich_orders /data/shop --out /data/out/enriched
    python -m vigil moderate --servers broker:9092 --topic comments \\
        --word-lists /data/shop --out /shared/moderation --checkpoint /shared/ckpt/moderation
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="vigil")
    sub = ap.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a folder of <table>.parquet inputs")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--out", help="write the result here as Parquet (default: print 20 rows)")
    run.add_argument("--master", default=None)
    mod = sub.add_parser("moderate", help="start the moderation stream on a Kafka topic")
    mod.add_argument("--servers", required=True)
    mod.add_argument("--topic", required=True)
    mod.add_argument("--word-lists", required=True, help="folder holding word_list_lines.parquet")
    mod.add_argument("--out", required=True, help="shared folder for outputs, console lines and the blacklist")
    mod.add_argument("--checkpoint", required=True)
    mod.add_argument("--trigger", default="1 second")
    mod.add_argument("--max-rows-per-batch", type=int, default=None)
    args = ap.parse_args(argv)

    from vigil.jobs import catalogue

    if args.cmd == "list":
        for name, fn in sorted(catalogue().items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"vigil-{args.cmd}")
    if getattr(args, "master", None):
        builder = builder.master(args.master)
    spark = builder.getOrCreate()

    if args.cmd == "run":
        jobs = catalogue()
        if args.job not in jobs:
            print(f"unknown job {args.job!r}; see 'python -m vigil list'", file=sys.stderr)
            return 2
        df = jobs[args.job](spark, args.folder)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(20, truncate=False)
        return 0

    from vigil.plans.common import stream_terms
    from vigil.streaming import moderation, sources

    stream = sources.kafka_topic(spark, args.servers, args.topic, max_rows_per_batch=args.max_rows_per_batch)
    sinks = moderation.ModerationSinks(output=f"{args.out}/output", blacklist_table="moderation_blacklist",
                                       blacklist_location=f"{args.out}/blacklist", console=None, echo=True)
    query = moderation.start(stream, stream_terms(spark, args.word_lists), sinks, args.checkpoint,
                             trigger={"processingTime": args.trigger})
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
