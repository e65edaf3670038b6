"""Command-line interface to publish, ingest, consume, report, and run catalog jobs."""

import argparse
import inspect
import json
from collections.abc import Sequence
from contextlib import nullcontext
from types import NoneType
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from roadbeat.catalog import Job, get_all_jobs
from roadbeat.operators.partitions import repartition_if_small
from roadbeat.plans.feed.consuming import describe_messages
from roadbeat.plans.feed.publishing import publish
from roadbeat.plans.reports.time_range import fetch_report
from roadbeat.schemas import (
    RAW_STORE_SCHEMA,
    RUN_SECONDS,
    STATS_STORE_SCHEMA,
    TICK_SECONDS,
)
from roadbeat.session import build_session
from roadbeat.sources.send_ids import DEDUP_WINDOW_SECONDS
from roadbeat.sources.stores import ParquetStore, open_store
from roadbeat.sources.topics import open_topic
from roadbeat.sources.trajectory_files import read_trajectories
from roadbeat.streaming.batches import drain_and_stop
from roadbeat.streaming.compaction import CompactionPolicy
from roadbeat.streaming.groups import DEFAULT_GROUP, ConsumerGroup
from roadbeat.streaming.ingest import Destination, start_ingest
from roadbeat.streaming.replay import start_replay

_TOPIC_HELP = "kafka://host:port/name, or a folder"
_STORE_HELP = "mongodb://host/database.collection, or a folder"
_TIME_HELP = "day/month/year hour:minute:second, in UTC"


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    trajectories = repartition_if_small(
        read_trajectories(spark, args.trajectories, args.format)
    )
    topic = open_topic(args.topic)
    tick_opts = {"step": args.step, "duration": args.duration}
    if args.replay:
        rate_opts = {"ticks_per_batch": args.ticks_per_batch, "interval": args.interval}
        drain_and_stop(
            start_replay(
                trajectories, topic, args.replay, args.start, **rate_opts, **tick_opts
            )
        )
    else:
        publish(trajectories, topic, args.start, **tick_opts, source=args.trajectories)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    raw_store = open_store(args.raw, RAW_STORE_SCHEMA, as_they_come=bool(args.compact))
    sink = Destination(
        raw_store, open_store(args.stats, STATS_STORE_SCHEMA), args.checkpoint
    )
    messages = open_topic(args.topic).subscribe(spark)
    options = {
        "preview": DataFrame.show if args.preview else None,
        "resend_seconds": args.resends,
    }
    policy = args.compact and CompactionPolicy(
        every=args.compact, grace_seconds=args.grace
    )
    with sink.compactor(spark, policy) if policy else nullcontext() as compactor:
        start_ingest(
            messages, sink, args.interval, compactor=compactor, **options
        ).awaitTermination()


def _consume(spark: SparkSession, args: argparse.Namespace) -> None:
    topic = open_topic(args.topic)
    if args.progress:
        messages = ConsumerGroup(spark, topic, args.group, args.progress).consume()
    else:
        messages = topic.read(spark)
    _save_or_show(describe_messages(messages).drop("total_messages"), args)
    print(f"{messages.count()} messages")


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    def show_batch(messages: DataFrame) -> None:
        describe_messages(messages).drop("total_messages").show(
            args.rows, truncate=False
        )

    def print_total(total: int) -> None:
        print(f"{total} messages in all")

    group = ConsumerGroup(spark, open_topic(args.topic), args.group, args.progress)
    with group.compactor() as compactor:
        query = group.follow(
            args.interval,
            on_delivery=show_batch,
            report=print_total,
            compactor=compactor,
        )
        query.awaitTermination()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    store = open_store(args.stats, STATS_STORE_SCHEMA)
    is_plain_table = isinstance(store, ParquetStore) and not store.holds_batches(spark)
    stats = spark.read.parquet(args.stats) if is_plain_table else store.read(spark)
    report = fetch_report(
        stats, args.start, args.end, merge=args.merge, as_text=args.as_text
    )
    print(json.dumps(report, ensure_ascii=False))


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job_kwargs = {name: getattr(args, name) for name in _get_job_parameters(args.job)}
    _save_or_show(args.job(spark, args.data_dir, **job_kwargs), args)


def _save_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        rows.write.parquet(args.save)
    else:
        rows.show(args.rows, truncate=False)


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the leading ``spark`` and ``data_dir``."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _add_output_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet table"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )


def _add_job_parser(
    subparsers: argparse._SubParsersAction, name: str, job: Job
) -> None:
    summary = inspect.getdoc(job).splitlines()[0]
    parser = subparsers.add_parser(name, help=summary, description=inspect.getdoc(job))
    parser.set_defaults(job=job)
    parser.add_argument("data_dir", help="the folder that holds the tables")
    for param_name, param in _get_job_parameters(job).items():
        candidate_types = get_args(param.annotation) or [param.annotation]
        arg_type = next(
            candidate for candidate in candidate_types if candidate is not NoneType
        )
        flag = f"--{param_name.replace('_', '-')}"
        parser.add_argument(
            flag, type=arg_type, default=param.default, help="default: %(default)s"
        )
    _add_output_arguments(parser)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="roadbeat", description="Vehicle telemetry on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    command = commands.add_parser(
        "publish", help="send a trajectory table to the topic"
    )
    command.set_defaults(action=_publish)
    command.add_argument("trajectories", help="a Parquet or CSV file or folder")
    command.add_argument("topic", help=_TOPIC_HELP)
    command.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    command.add_argument(
        "--start", help=f"the time of tick 0, {_TIME_HELP}; default: now"
    )
    command.add_argument(
        "--step", type=int, default=TICK_SECONDS, help="seconds between ticks"
    )
    command.add_argument(
        "--duration", type=int, default=RUN_SECONDS, help="seconds to publish"
    )
    command.add_argument(
        "--replay", metavar="FOLDER", help="send paced, keeping progress here"
    )
    command.add_argument("--ticks-per-batch", type=int, default=1, help="with --replay")
    command.add_argument(
        "--interval", type=float, default=TICK_SECONDS, help="with --replay"
    )

    command = commands.add_parser("ingest", help="stream the topic into the two stores")
    command.set_defaults(action=_ingest)
    command.add_argument("topic", help=_TOPIC_HELP)
    command.add_argument("raw", help=_STORE_HELP)
    command.add_argument("stats", help=_STORE_HELP)
    command.add_argument("checkpoint", help="a folder that records the progress")
    command.add_argument(
        "--interval", type=float, help="keep running; seconds between batches"
    )
    command.add_argument(
        "--preview", action="store_true", help="print the head of each batch"
    )
    command.add_argument(
        "--compact", type=int, metavar="BATCHES", help="compact after so many"
    )
    command.add_argument(
        "--grace",
        type=float,
        default=CompactionPolicy.grace_seconds,
        help="seconds to keep old files",
    )
    command.add_argument(
        "--resends",
        type=int,
        default=DEDUP_WINDOW_SECONDS,
        help="seconds to remember Kafka messages",
    )

    command = commands.add_parser(
        "consume", help="list and count the messages of the topic"
    )
    command.set_defaults(action=_consume)
    command.add_argument("topic", help=_TOPIC_HELP)
    command.add_argument(
        "--progress", metavar="FOLDER", help="only what is new; commits go here"
    )
    command.add_argument("--group", default=DEFAULT_GROUP, help="with --progress")
    _add_output_arguments(command)

    command = commands.add_parser(
        "follow", help="keep listing the messages that arrive"
    )
    command.set_defaults(action=_follow)
    command.add_argument("topic", help=_TOPIC_HELP)
    command.add_argument("progress", help="the folder of the commits, as for consume")
    command.add_argument("--group", default=DEFAULT_GROUP)
    command.add_argument(
        "--interval", type=float, default=TICK_SECONDS, help="0: stop at the end"
    )
    command.add_argument(
        "--rows", type=int, default=20, help="how many of each batch to print"
    )

    command = commands.add_parser(
        "report", help="the emptiest and fastest link of a time range"
    )
    command.set_defaults(action=_report)
    command.add_argument("stats", help=_STORE_HELP)
    command.add_argument("start", help=_TIME_HELP)
    command.add_argument("end", help=_TIME_HELP)
    command.add_argument(
        "--merge", action="store_true", help="join groups that batches split"
    )
    command.add_argument("--as-text", action="store_true", help="compare times as text")

    command = commands.add_parser("run", help="run a job on a data folder")
    command.set_defaults(action=_run)
    job_subparsers = command.add_subparsers(required=True, metavar="job")
    for name, job in get_all_jobs().items():
        _add_job_parser(job_subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.action(build_session(args.master), args)
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"roadbeat: {error}\n")
