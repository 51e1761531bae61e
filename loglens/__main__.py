"""Command-line entry point for the report jobs.

Examples (``python -m loglens`` locally; on a cluster, ship the package with
``--py-files`` and submit this file)::

    python -m loglens reports /logs/2024-03 /reports/2024-03
    python -m loglens reports /logs/2024-03 /reports/2024-03 --only pv ip
    spark-submit --py-files loglens.zip loglens/__main__.py wordcount /corpus /reports/words
    python -m loglens districts /logs/2024-03 /ranges.parquet /reports/districts
    python -m loglens ingest /landing/lines.parquet /tables/records /tables/quarantine
    python -m loglens stream hourly /landing /tables/hourly /checkpoints/hourly [--once]

Inputs are text files (one line per row) unless ``--format parquet`` is given,
in which case the Parquet table's ``value`` column holds the lines.  ``ingest``
and ``stream`` read Parquet rows of (file_name, line_no, arrived_at, value),
or (file_name, line_no, value) for the word stream; ``stream`` runs until
stopped, or with ``--once`` processes what has landed and exits.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from loglens.plans.ingest import write_parsed_log
from loglens.plans.jobs import LOG_REPORTS, run_district_traffic, run_log_reports, run_word_count
from loglens.streaming import jobs as sj

# Streaming job name -> function starting it from (lines, output, checkpoint, once).
STREAMS = {
    "hourly": lambda lines, out, ckpt, once: sj.hourly_page_views(lines, out, ckpt, trigger_once=once),
    "daily-ips": lambda lines, out, ckpt, once: sj.daily_unique_ips(lines, out, ckpt, trigger_once=once),
    "words": lambda lines, out, ckpt, once: sj.word_count(lines, out, ckpt, trigger_once=once),
    "alerts": lambda lines, out, ckpt, once: sj.late_line_alerts(lines, out, ckpt, trigger_once=once),
    "watermarked": lambda lines, out, ckpt, once: sj.watermarked_hourly_views(lines, out, ckpt, trigger_once=once),
    "ingest": lambda lines, out, ckpt, once: sj.parsed_ingest(
        lines, f"{out}/records", f"{out}/quarantine", ckpt, trigger_once=once
    ),
    "sessions": lambda lines, out, ckpt, once: sj.client_sessions(
        lines, f"{out}/keys", f"{out}/sessions", ckpt, trigger_once=once
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loglens", description="Access-log and text reports on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    reports = sub.add_parser("reports", help="traffic reports as sibling folders of an output root")
    reports.add_argument("input")
    reports.add_argument("output_root")
    reports.add_argument("--only", nargs="+", choices=list(LOG_REPORTS), help="reports to write (default: all)")

    words = sub.add_parser("wordcount", help="word frequencies of a text corpus")
    words.add_argument("input")
    words.add_argument("output")

    districts = sub.add_parser("districts", help="views and distinct addresses per district")
    districts.add_argument("input")
    districts.add_argument("ranges", help="Parquet table of ip_start, ip_end, district")
    districts.add_argument("output")

    for p in (reports, words, districts):
        p.add_argument("--format", choices=["text", "parquet"], default="text")

    ingest = sub.add_parser("ingest", help="deduplicated, parsed record table and quarantine")
    ingest.add_argument("input", help="Parquet rows of file_name, line_no, arrived_at, value")
    ingest.add_argument("table")
    ingest.add_argument("quarantine")

    stream = sub.add_parser("stream", help="run a streaming job over a landing folder of Parquet files")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("landing")
    stream.add_argument("output")
    stream.add_argument("checkpoint")
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"loglens-{args.command}").getOrCreate()
    if args.command == "reports":
        run_log_reports(spark, args.input, args.output_root, args.only, input_format=args.format)
    elif args.command == "wordcount":
        run_word_count(spark, args.input, args.output, input_format=args.format)
    elif args.command == "districts":
        ranges = spark.read.parquet(args.ranges)
        run_district_traffic(spark, args.input, ranges, args.output, input_format=args.format)
    elif args.command == "ingest":
        write_parsed_log(spark.read.parquet(args.input), args.table, args.quarantine)
    else:
        schema = sj.TEXT_LINES_SCHEMA if args.job == "words" else sj.ACCESS_LINES_SCHEMA
        query = STREAMS[args.job](sj.line_stream(spark, args.landing, schema), args.output, args.checkpoint, args.once)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
