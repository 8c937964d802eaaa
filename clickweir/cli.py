"""Clickstream and event-log analytics on Spark: streaming jobs, batch reports and feed tools."""

import argparse
import inspect
import logging
import sys
import types
import typing
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickweir.catalog import JOBS, REPORTS, open_job
from clickweir.plans.feeds.ingest import (
    feed_validation_report,
    ingest,
    ingest_text,
    get_load_name,
    validate,
)
from clickweir.plans.feeds.store import open_behavior_store
from clickweir.plans.feeds.transport import TopicTail
from clickweir.session import build_session, short_lived_tables
from clickweir.sources.feeds import ACCESS_FEED, FEEDS, MalformedLineError
from clickweir.sources.lines import read_text, stream_text
from clickweir.sources.sinks import Days, preview
from clickweir.sources.store import TARGET_FILE_BYTES
from clickweir.sources.tables import LINES_SCHEMA, read_parquet
from clickweir.sources.topics import KAFKA_SCHEME, FolderTopic, open_topic
from clickweir.streaming.backlog import OutOfOrderError
from clickweir.streaming.job import FeedJob, StreamJob

OK, BAD_LINES, OUT_OF_ORDER = 0, 3, 4

# CLI option parsers, keyed by the type annotation of the target parameter.
_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    Days: Days.parse,
    Sequence[str]: lambda text: text.split(","),
    Sequence[int]: lambda text: [int(number) for number in text.split(",")],
}
_EXCLUDED_PARAMETERS = {"spark", "data_dir", "output"}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 3 for malformed lines, 4 for out-of-order rows."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        with short_lived_tables():
            return (
                args.command(spark or build_session(f"clickweir {args.name}"), args)
                or OK
            )
    except (MalformedLineError, OutOfOrderError) as error:
        print(error, file=sys.stderr)
        return BAD_LINES if isinstance(error, MalformedLineError) else OUT_OF_ORDER


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickweir", description=__doc__)
    commands = parser.add_subparsers(dest="name", required=True, metavar="command")

    jobs = commands.add_parser("stream", help="Run a streaming job.").add_subparsers(
        required=True, metavar="job"
    )
    for name, job in JOBS.items():
        command = _add_command(jobs, name, _stream, described_by=job)
        input_names = ", ".join(job.inputs)
        command.add_argument(
            "--input",
            required=True,
            nargs=len(job.inputs),
            help=f"shaped like {input_names}",
        )
        formats = ["table", "text", "topic"] if issubclass(job, FeedJob) else ["table"]
        command.add_argument(
            "--format",
            choices=formats,
            default="table",
            help="what the input is (default: table)",
        )
        _add_stream_options(command)
        _add_parameters(command, job)

    reports = commands.add_parser("report", help="Run a batch report.").add_subparsers(
        required=True, metavar="report"
    )
    for name, report in REPORTS.items():
        command = _add_command(reports, name, _report, described_by=report)
        command.add_argument(
            "--data", required=True, help="the data folder that holds the input tables"
        )
        command.add_argument(
            "--output",
            help="where to write the result; the first rows are printed without it",
        )
        _add_parameters(command, report)

    command = _add_command(commands, "export", _export)
    command.add_argument(
        "--job", required=True, help="the output folder of a streaming job"
    )
    command.add_argument(
        "--table", help="the name of one of its tables (default: its main result)"
    )
    command.add_argument(
        "--output",
        help="a new folder to write to; the first rows are printed without it",
    )
    command.add_argument(
        "--format", choices=["parquet", "json", "csv"], default="parquet"
    )

    command = _add_command(commands, "superseded", _superseded)
    command.add_argument(
        "--job", required=True, help="the output folder of a streaming job"
    )

    command = _add_command(commands, "compact", _compact)
    command.add_argument(
        "--store",
        required=True,
        help="the folder `store` in the output of a behavior-store job",
    )
    command.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="default: %(default)s",
    )

    command = _add_command(commands, "ingest", _ingest)
    command.add_argument("feed", choices=FEEDS)
    _add_line_input(command)
    command.add_argument("--output", required=True, help="the data folder to load into")
    command.add_argument(
        "--load",
        help="the name of this load, which a rerun replaces (default: from the input)",
    )
    command.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed line instead of setting it aside",
    )
    command.add_argument(
        "--zone", default="UTC", help="the time zone of the access log (default: UTC)"
    )

    command = _add_command(commands, "validate", _validate)
    command.add_argument(
        "feed", choices=[*FEEDS, "all"], help="with 'all', the input is a data folder"
    )
    _add_line_input(command)

    command = _add_command(commands, "publish", _publish)
    _add_line_input(command)
    command.add_argument(
        "--topic", required=True, help=f"{KAFKA_SCHEME}host:port/name, or a folder"
    )

    command = _add_command(commands, "tail", _tail, described_by=TopicTail)
    command.add_argument(
        "--topic", required=True, help=f"{KAFKA_SCHEME}host:port/name, or a folder"
    )
    _add_stream_options(command)
    _add_parameters(command, TopicTail)
    return parser


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = args.target.create(spark, args.output, **_get_parameters(args))
    if args.format == "topic" or args.input[0].startswith(KAFKA_SCHEME):
        _run_job(
            job,
            [
                open_topic(address).stream(spark, args.max_files)
                for address in args.input
            ],
            args,
        )
    elif args.format == "text":
        _run_job(
            job, [stream_text(spark, path, args.max_files) for path in args.input], args
        )
    else:
        job.run_tables(args.input, max_files=args.max_files, every=args.every)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    writes_output = "output" in inspect.signature(args.target).parameters
    df = args.target(
        spark,
        args.data,
        **_get_parameters(args),
        **({"output": args.output} if writes_output else {}),
    )
    if not args.output:
        preview(df, args.target.__name__)
    elif not writes_output:
        df.write.parquet(args.output)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Preview or export the current contents of a streaming job's table."""
    job = open_job(spark, args.job)
    if args.table and args.table not in job.tables:
        raise SystemExit(
            f"{args.job} has no table {args.table}; choose from {', '.join(job.tables)}"
        )
    df = job.tables[args.table].read() if args.table else job.result()
    if args.output:
        df.write.format(args.format).option("header", True).save(args.output)
    else:
        preview(df, args.table or "result")


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List superseded table versions from earlier runs of a streaming job. These are safe to delete."""
    for path in open_job(spark, args.job).superseded():
        print(path)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in each daily partition of a behavior store and print the rewritten partitions."""
    for day, (files_before, files_after) in (
        open_behavior_store(spark, args.store).compact(args.target_bytes).items()
    ):
        if files_before != files_after:
            print(
                f"event_day={day} files_before={files_before} files_after={files_after}"
            )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw lines into a typed table partitioned by UTC day, quarantining malformed lines."""
    feed = (
        replace(ACCESS_FEED, zone=args.zone)
        if args.feed == ACCESS_FEED.name
        else FEEDS[args.feed]
    )
    load_name = args.load or get_load_name(args.input)
    if args.format == "text":
        ingest_text(spark, args.input, feed, args.output, load_name, args.strict)
    else:
        ingest(_read_lines(spark, args), feed, args.output, load_name, args.strict)


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Count a feed's malformed and duplicate lines. Exit with code 3 if any line is malformed."""
    if args.feed == "all":
        results = feed_validation_report(spark, args.input).collect()
    else:
        results = validate(_read_lines(spark, args), FEEDS[args.feed]).collect()
    for row in results:
        print(" ".join(f"{name}={value}" for name, value in row.asDict().items()))
    return BAD_LINES if any(row.bad_lines for row in results) else OK


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish each line unchanged as an unkeyed message. Order is kept in a folder, but not across Kafka partitions."""
    topic = open_topic(args.topic)
    lines_df = _read_lines(spark, args)
    topic.publish(
        lines_df.orderBy("seq") if isinstance(topic, FolderTopic) else lines_df
    )


def _tail(spark: SparkSession, args: argparse.Namespace) -> None:
    job = TopicTail.create(spark, args.output, **_get_parameters(args))
    _run_job(job, [job.attach(open_topic(args.topic), args.max_files)], args)


def _run_job(
    job: StreamJob, streams: Sequence[DataFrame], args: argparse.Namespace
) -> None:
    job.wait(job.start(*streams, every=args.every))


def _read_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        read_text(spark, args.input)
        if args.format == "text"
        else read_parquet(spark, args.input, LINES_SCHEMA)
    )


def _add_command(
    commands, name: str, func: Callable, described_by: Callable | None = None
) -> argparse.ArgumentParser:
    description = inspect.getdoc(described_by or func)
    summary = " ".join(description.partition("\n\n")[0].split()).replace("%", "%%")
    command = commands.add_parser(name, help=summary, description=description)
    command.set_defaults(command=func, target=described_by)
    return command


def _add_line_input(command: argparse.ArgumentParser) -> None:
    command.add_argument("--input", required=True, help="a file or folder of lines")
    command.add_argument(
        "--format",
        choices=["table", "text"],
        default="table",
        help="Parquet (seq, line) or text",
    )


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output",
        required=True,
        help="the job's folder; starting again with it resumes",
    )
    command.add_argument(
        "--every",
        type=int,
        help="keep running, with this many seconds between micro-batches",
    )
    command.add_argument(
        "--max-files", type=int, help="the most input files in a micro-batch"
    )


def _add_parameters(command: argparse.ArgumentParser, target: Callable) -> None:
    """Expose each parameter of a report or job as a CLI option with the same default."""
    parameters = [
        p
        for p in inspect.signature(target).parameters.values()
        if p.name not in _EXCLUDED_PARAMETERS
    ]
    for param in parameters:
        option = "--" + param.name.replace("_", "-")
        param_type = param.annotation
        if isinstance(param_type, types.UnionType):
            (param_type,) = set(typing.get_args(param_type)) - {types.NoneType}
        if param_type is bool:
            command.add_argument(option, action="store_true")
        elif param.default is param.empty:
            command.add_argument(option, type=_PARSERS[param_type], required=True)
        else:
            command.add_argument(
                option,
                type=_PARSERS[param_type],
                default=param.default,
                help="default: %(default)s",
            )
    command.set_defaults(parameter_names=[param.name for param in parameters])


def _get_parameters(args: argparse.Namespace) -> dict:
    return {name: getattr(args, name) for name in args.parameter_names}
