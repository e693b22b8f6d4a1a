"""Command-line interface: ``python -m clicktide <command>``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from clicktide.functions.times import MINUTE, SECOND
from clicktide.operators.windows import Windows
from clicktide.plans.catalog import jobs, live_jobs
from clicktide.plans.leaderboards import TOP_N, rank_arriving_files, rank_log_files
from clicktide.plans.visitors import compact_visitors, split_visitors
from clicktide.plans.words import count_words_in_files
from clicktide.session import build_session
from clicktide.sinks.catalog import register_table
from clicktide.sinks.change_table import ChangeTable
from clicktide.sources.behavior_log import load_behavior_log, page_views
from clicktide.sources.tables import SCHEMAS, stream_table
from clicktide.sources.topics import to_keyless_messages, open_topic
from clicktide.storage import SharedPath
from clicktide.streaming.event_time import EventTime
from clicktide.streaming.jobs import StreamJob, run_available_now, run_continuously
from clicktide.streaming.sql import (
    insert_final_rows,
    maintain_materialized_view,
    query_views,
)

_TOPIC_HELP = "kafka://<servers>/<name>, or a folder of records"


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    options.command(options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clicktide", description="Event analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs)

    run_cmd = add_command("run", _run_job)
    run_cmd.add_argument(
        "job", choices=jobs(), metavar="job", help="a name from the list command"
    )
    run_cmd.add_argument("tables", help="the folder of archived feeds")

    live_cmd = add_command("live", _live)
    live_cmd.add_argument(
        "job", choices=live_jobs(), metavar="job", help="a live job from the list"
    )
    live_cmd.add_argument("--topic", help=f"for jobs on a topic: {_TOPIC_HELP}")
    live_cmd.add_argument(
        "--table", help="for jobs that keep a table: its folder, if it was compacted"
    )
    live_cmd.add_argument("--start", choices=["latest", "earliest"], default="latest")

    sql_cmd = add_command("sql", _run_sql)
    sql_cmd.add_argument(
        "statement", type=Path, help="a file with a SELECT over feeds, by their names"
    )
    sql_cmd.add_argument(
        "--name", default="result", help="the result's name in the catalog"
    )
    sql_cmd.add_argument(
        "--key", nargs="*", help="the grouping columns of an ever-changing aggregate"
    )
    sql_cmd.add_argument(
        "--having", help="with --key: a condition on the result's rows"
    )
    sql_cmd.set_defaults(end_input=False)
    for job_cmd in (live_cmd, sql_cmd):
        job_cmd.add_argument(
            "tables", help="the folder in whose <feed>.parquet folders files arrive"
        )
        job_cmd.add_argument(
            "target", help="the folder for the job's outputs and progress"
        )

    compact_cmd = add_command("compact", _compact_table)
    compact_cmd.add_argument(
        "table", help="the folder of a table that keeps each key's latest row"
    )
    compact_cmd.add_argument("output", help="a new folder")
    compact_cmd.add_argument("--key", nargs="+", required=True)
    compact_cmd.add_argument(
        "--order", nargs="+", required=True, help="the columns that date a row"
    )

    split_cmd = add_command("split-visitors", _classify_visitors)
    split_cmd.add_argument("input", help="a folder with the new behaviour log files")
    split_cmd.add_argument(
        "--expected-users", type=int, help="sizes a new store for all time to come"
    )
    split_cmd.add_argument(
        "--false-positives", type=float, default=0.01, help="their rate when full"
    )
    for visitors_cmd in (split_cmd, add_command("compact-visitors", _compact_visitors)):
        visitors_cmd.add_argument(
            "store", help="the folder of hourly visitor summaries"
        )
        visitors_cmd.add_argument("output", help="a new folder")

    publish_cmd = add_command("publish", _publish)
    publish_cmd.add_argument("input", help="a folder of text files")
    publish_cmd.add_argument("topic", help=_TOPIC_HELP)

    word_count_cmd = add_command("word-count", _count_words)
    word_count_cmd.add_argument("input", help="a folder of text files")

    rank_cmd = add_command("hot-products", _rank_hot_products)
    watch_cmd = add_command("watch-products", _watch_products)
    for top_n_cmd in (rank_cmd, watch_cmd):
        top_n_cmd.add_argument("input", help="a folder of behaviour log files")
        top_n_cmd.add_argument(
            "output", help="the folder for the ranking and the quarantine"
        )
        top_n_cmd.add_argument("--size-minutes", type=float, default=60)
        top_n_cmd.add_argument("--slide-minutes", type=float, default=5)
        top_n_cmd.add_argument("--places", type=int, default=TOP_N)
    for batch_cmd in (run_cmd, word_count_cmd):
        batch_cmd.add_argument(
            "--output", help="a new Parquet folder; by default rows are printed"
        )
    for stream_cmd in (live_cmd, watch_cmd, sql_cmd):
        stream_cmd.add_argument(
            "--every-seconds",
            type=float,
            help="keep running; by default stop when caught up",
        )
        stream_cmd.add_argument(
            "--batch-bytes",
            type=int,
            help="about how much of the waiting files one batch takes",
        )
    for stream_cmd in (live_cmd, watch_cmd):
        stream_cmd.add_argument(
            "--delay-seconds", type=float, default=5, help="tolerated disorder"
        )
        stream_cmd.add_argument(
            "--end-input",
            action="store_true",
            help="no more rows will come: close all windows",
        )
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for command, registry in (("run", jobs()), ("live", live_jobs())):
        for name, job in registry.items():
            print(f"{command} {name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a built-in batch job over archived feeds."""
    _write_or_show(jobs()[options.job](build_session(), options.tables), options.output)


def _live(options: argparse.Namespace) -> None:
    """Run a built-in streaming job, resuming from its checkpoint."""
    spark = build_session()
    build_job = live_jobs()[options.job]
    tables_dir = options.tables
    batch_bytes = options.batch_bytes
    time = _build_event_time(options, options.target)
    available_args = {
        "tables": tables_dir,
        "target": options.target,
        "time": time,
        "topic": open_topic(
            spark, options.topic or f"{tables_dir}/behavior_topic.parquet", batch_bytes
        ),
        "start": options.start,
        "table": options.table,
    }
    params = inspect.signature(build_job).parameters
    streams = {
        name: stream_table(spark, tables_dir, name, batch_bytes)
        for name in params & SCHEMAS.keys()
    }
    job_or_jobs = build_job(
        **streams,
        **{name: available_args[name] for name in params & available_args.keys()},
    )
    _run_stream(
        job_or_jobs if isinstance(job_or_jobs, tuple) else [job_or_jobs], time, options
    )


def _run_sql(options: argparse.Namespace) -> None:
    """Stream the results of a SQL query into a catalog table, resuming from its checkpoint."""
    if options.having and options.key is None:
        raise SystemExit(
            "--having needs --key; closed windows take a HAVING in the statement"
        )
    spark = build_session()
    tables_dir = options.tables
    name = options.name
    target = options.target
    existing_feeds = (
        feed
        for feed in SCHEMAS
        if SharedPath(spark, f"{tables_dir}/{feed}.parquet").exists()
    )
    streams = {
        feed: stream_table(spark, tables_dir, feed, options.batch_bytes)
        for feed in existing_feeds
    }
    result_df = query_views(spark, options.statement.read_text(), streams)
    if options.key is None:
        register_table(spark, name, result_df.schema.toNullable().toDDL(), target)
        job = insert_final_rows(result_df, name, target)
    else:
        job = maintain_materialized_view(
            result_df, options.key, name, target, options.having or "true"
        )
    _run_stream([job], None, options)


def _compact_table(options: argparse.Namespace) -> None:
    """Compact a stopped job's table into a new directory, keeping the latest row per key."""
    table = ChangeTable.of_latest(
        build_session(), options.table, options.key, options.order
    )
    table.compact(options.output)


def _classify_visitors(options: argparse.Namespace) -> None:
    """Classify hourly visitors in new log files as new or returning, and update the store."""
    views_df = page_views(
        load_behavior_log(
            build_session(), options.input, f"{options.output}/quarantine"
        )
    )
    hourly_df = split_visitors(
        views_df, options.store, options.expected_users, options.false_positives
    )
    _write_or_show(hourly_df, f"{options.output}/hours")


def _compact_visitors(options: argparse.Namespace) -> None:
    """Compact the visitor summaries into a new directory, with at most one row per user."""
    compact_visitors(build_session(), options.store, options.output)


def _publish(options: argparse.Namespace) -> None:
    """Publish each line of the input text files to a topic."""
    spark = build_session()
    open_topic(spark, options.topic).publish(
        to_keyless_messages(spark.read.text(options.input))
    )


def _count_words(options: argparse.Namespace) -> None:
    """Count the words in text files."""
    _write_or_show(count_words_in_files(build_session(), options.input), options.output)


def _rank_hot_products(options: argparse.Namespace) -> None:
    """Rank the most viewed products of every window in a behaviour log."""
    quarantine_path = f"{options.output}/quarantine"
    ranking_df = rank_log_files(
        build_session(),
        options.input,
        quarantine_path,
        _build_windows(options),
        options.places,
    )
    _write_or_show(ranking_df, f"{options.output}/ranking")


def _watch_products(options: argparse.Namespace) -> None:
    """Stream log files and rank products as each window closes, resuming from the checkpoint."""
    time = _build_event_time(options, options.output)
    settings = (_build_windows(options), options.places, options.batch_bytes)
    stream_jobs = rank_arriving_files(
        build_session(), options.input, time, options.output, *settings
    )
    _run_stream(stream_jobs, time, options)


def _build_event_time(options: argparse.Namespace, target: str) -> EventTime:
    return EventTime(options.delay_seconds * SECOND, end_signal=f"{target}/_end")


def _build_windows(options: argparse.Namespace) -> Windows:
    return Windows(options.size_minutes * MINUTE, options.slide_minutes * MINUTE)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _run_stream(
    stream_jobs: Sequence[StreamJob],
    time: EventTime | None,
    options: argparse.Namespace,
) -> None:
    if options.end_input:
        # Drain the backlog first so the end-of-input signal is not processed before pending files.
        _report_dropped(run_available_now(*stream_jobs))
        time.end_input(stream_jobs[0].spark)
    if options.every_seconds is None:
        _report_dropped(run_available_now(*stream_jobs))
    else:
        run_continuously(stream_jobs, options.every_seconds * SECOND, _report_dropped)


def _report_dropped(rows: int) -> None:
    if rows:
        print(f"at least {rows} rows came too late and were dropped", flush=True)
