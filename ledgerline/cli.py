"""Command-line entry points: ``python -m ledgerline <job> ...`` or ``spark-submit`` of this module.

Every job takes its tables folder, its output folder and its dates as
arguments; none reads the clock.  Settings from ``RECOMMENDED_CONF`` are
applied only where the session (for example ``spark-submit --conf``) leaves
them unset.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import RECOMMENDED_CONF


RUN_ID_HELP = "name of this run; a restart with the same name does only what is left"


def session(app: str) -> SparkSession:
    spark = SparkSession.builder.appName(f"ledgerline-{app}").getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__)
    jobs = parser.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str, *, tables: bool = True) -> argparse.ArgumentParser:
        p = jobs.add_parser(name, help=help_text)
        if tables:
            p.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
        p.add_argument("--output", required=True, help="folder of the job's output tables")
        return p

    p = job("credit-scoring", "score every loan account at a month-end cut-off")
    p.add_argument("--cutoff", required=True)
    p.add_argument("--stats-from", help="score with statistics stored from this earlier cut-off")
    p.add_argument("--reuse-snapshot", action="store_true", help="score the cut-off's stored snapshot if present")
    p = job("credit-backfill", "score every month end of a range, resuming where a stopped run ended")
    p.add_argument("--first", required=True)
    p.add_argument("--last", required=True)
    p.add_argument("--run-id", help=RUN_ID_HELP)
    p = job("input-validation", "check the eight credit inputs and store the report")
    p.add_argument("--cutoff", required=True)
    p = job("comment-scoring", "clean, classify and publish the comments of the day before the run date")
    p.add_argument("--run-date", required=True)
    p.add_argument("--database", metavar="JDBC_URL", help="also publish the scores to a table of this database; the "
                   "environment variables DATABASE_USER and DATABASE_PASSWORD hold the credentials")
    p.add_argument("--database-table", default="SCORED_COMMENTS")
    p.add_argument("--database-driver", help="class name of the JDBC driver")
    p = job("comment-backfill", "run the comment scoring for every run date of a range")
    p.add_argument("--first", required=True)
    p.add_argument("--last", required=True)
    p.add_argument("--run-id", help=RUN_ID_HELP)
    p = job("table-copy", "copy one day's entries to the target")
    p.add_argument("--day", required=True, help="yyyyMMdd")
    p.add_argument("--replace", action="store_true", help="replace the day's slice instead of appending")
    p = job("table-copy-range", "backfill every day of a range, one replaceable slice per day")
    p.add_argument("--first", required=True, help="yyyyMMdd")
    p.add_argument("--last", required=True, help="yyyyMMdd")
    p.add_argument("--run-id", help=RUN_ID_HELP)
    job("order-totals", "total every order batch and quarantine invalid payloads")

    def stream(name: str, help_text: str) -> argparse.ArgumentParser:
        p = job(name, help_text, tables=False)
        source = p.add_mutually_exclusive_group(required=True)
        source.add_argument("--tables", help="folder of the atm_messages table to stream")
        source.add_argument("--brokers", help="Kafka bootstrap servers")
        p.add_argument("--topics", default="atm-status-01,atm-status-02")
        p.add_argument("--group", default="ledgerline-atm")
        p.add_argument("--starting-offsets", default="earliest")
        p.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
        return p

    p = stream("atm-ingestion", "decode, audit and hand on the ATM status records")
    p.add_argument("--strict", action="store_true", help="fail on an invalid record")
    stream("atm-routing", "write each topic to its own table, one independent query per topic")
    p = stream("atm-view", "keep a running view of the ATM messages")
    p.add_argument("--view", required=True, choices=["latest-state", "status-counts", "offline-sessions", "late-report",
                                                     "active-atms", "low-cash", "dedup"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = session(args.job)
    if args.job == "credit-scoring":
        from ledgerline.plans import credit_scoring as cs

        stats = None
        if args.stats_from:
            cs.store_feature_stats(spark, args.tables, args.output, args.stats_from)
            stats = cs.load_feature_stats(spark, args.output, args.stats_from)
        cs.run_credit_scoring(spark, args.tables, args.output, args.cutoff, stats=stats,
                              reuse_snapshot=args.reuse_snapshot)
    elif args.job == "credit-backfill":
        from ledgerline.plans import credit_scoring as cs

        cs.run_score_backfill(spark, args.tables, args.output, args.first, args.last, run_id=args.run_id)
    elif args.job == "input-validation":
        from ledgerline.plans import credit_scoring as cs

        cs.run_input_validation(spark, args.tables, args.output, args.cutoff)
    elif args.job == "comment-scoring":
        from ledgerline.plans import comments

        scored = comments.run_comment_scoring(spark, args.tables, args.output, args.run_date)
        if args.database:
            settings = {"driver": args.database_driver, "user": os.environ.get("DATABASE_USER"),
                        "password": os.environ.get("DATABASE_PASSWORD")}
            comments.publish_to_database(scored, args.run_date, args.database, args.database_table,
                                         {k: v for k, v in settings.items() if v})
    elif args.job == "comment-backfill":
        from ledgerline.plans import comments

        comments.run_scoring_backfill(spark, args.tables, args.output, args.first, args.last, run_id=args.run_id)
    elif args.job == "table-copy":
        from ledgerline.plans import entries

        if args.replace:
            entries.run_table_copy_idempotent(spark, args.tables, args.output, args.day)
        else:
            entries.run_table_copy(spark, args.tables, args.output, args.day)
    elif args.job == "table-copy-range":
        from ledgerline.plans import entries

        entries.run_table_copy_date_range(spark, args.tables, args.output, args.first, args.last, run_id=args.run_id)
    elif args.job == "order-totals":
        from ledgerline.plans import orders

        orders.run_order_totals(spark, args.tables, args.output)
    elif args.job in ("atm-ingestion", "atm-routing", "atm-view"):
        from ledgerline.streaming import atm

        topics = [t for t in args.topics.split(",") if t]

        def live(wanted: Sequence[str]) -> DataFrame:
            return atm.kafka_stream(spark, args.brokers, wanted, args.group, args.starting_offsets)

        if args.job == "atm-routing":
            source = (lambda topic: live([topic])) if args.brokers else atm.topic_of_files(spark, args.tables)
            queries = list(atm.run_topic_routing(source, args.output, topics, args.continuous).values())
        else:
            records = live(topics) if args.brokers else atm.file_stream(spark, args.tables)
            if args.job == "atm-ingestion":
                queries = [atm.ingest(records, args.output, strict=args.strict, continuous=args.continuous)]
            else:
                queries = [atm.start_view(args.view, records, args.output, args.continuous)]
        atm.await_queries(*queries)
