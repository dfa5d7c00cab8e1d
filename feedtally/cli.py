"""Run the streaming jobs, batch jobs and reports for a filtered feed of social posts."""

import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedtally import schemas
from feedtally.functions.times import BATCH_SECONDS
from feedtally.jobs import author_reach, compaction, current_posts, retraction, upgrade
from feedtally.jobs.backfill import backfill
from feedtally.jobs.daily_files import publish_daily_files
from feedtally.jobs.quarantine_replay import submit_repairs
from feedtally.jobs.recovery_drill import run_recovery_drill
from feedtally.operators.deliveries import filter_by_arrival_date, countable_posts
from feedtally.operators.result_tables import DEFAULT_ROW_LIMITS, TABLES, RowLimits
from feedtally.plans.scratch import materialize
from feedtally.queries.catalog import QUERIES
from feedtally.session import build_session
from feedtally.sinks.database import Database
from feedtally.sinks.store import TableStore
from feedtally.sources.messages import parse_posts
from feedtally.streaming import hashtags, ingest, posts, totals
from feedtally.streaming.results import read_quarantine, start_live_job
from feedtally.streaming.runner import StreamConfig

# Read from the environment because a CLI argument would be exposed in process lists and Spark's event log.
PASSWORD_VARIABLE = "FEEDTALLY_DB_PASSWORD"

_VIEW_JOBS = {
    "posts": ingest.start_post_ingest,
    "quarantine": ingest.start_quarantine,
    "running_totals": totals.start_running_totals,
    "daily_totals": totals.start_daily_totals,
    "event_time_counts": totals.start_event_time_counts,
    "sliding_hashtags": hashtags.start_sliding_top,
    "hashtag_sessions": hashtags.start_sessions,
    "new_hashtags": hashtags.start_new_hashtags,
    "distinct_posts": posts.start_distinct_posts,
    "early_reactions": posts.start_early_reactions,
}
_VIEWS_WITH_HISTORY = ("daily_totals", "new_hashtags")

# Results that are finalized at read time from tables stored with a different schema.
_TABLE_READERS = {
    "quarantine": read_quarantine,
    "hashtag_sessions": hashtags.read_sessions,
    "new_hashtags": hashtags.read_new_hashtags,
    "early_reactions": posts.read_early_reactions,
    "current_posts": current_posts.read_current_posts,
    "author_reach": author_reach.read_reach,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. The master and cluster size are configured through spark-submit."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(args)


def _stream(args: Namespace) -> None:
    """Write the ten result tables and the quarantine table for every ten-second batch of the topic."""
    spark = build_session()
    config = _build_stream_config(args)
    if args.existing:
        upgrade.require_upgraded(spark, args.existing, config.output)
    start_live_job(
        spark,
        config,
        _load_stop_words(spark, args),
        _build_database(spark, args),
        interval_seconds=config.interval_seconds,
        tables=args.tables,
        caps=_build_row_limits(args),
        repairs=args.accept_repairs,
        preview=args.preview,
    ).awaitTermination()


def _follow(args: Namespace) -> None:
    """Maintain an additional streaming view of the topic."""
    if (args.view in _VIEWS_WITH_HISTORY) != bool(args.archive):
        raise SystemExit(
            f"--archive is needed for {' and '.join(_VIEWS_WITH_HISTORY)}, and only for them"
        )
    archive_args = [args.archive] if args.archive else []
    _VIEW_JOBS[args.view](
        build_session(), _build_stream_config(args), *archive_args
    ).awaitTermination()


def _backfill(args: Namespace) -> None:
    """Rebuild the ten result tables for a date range from the archive."""
    spark = build_session()
    backfill(
        _read_archived_posts(spark, args),
        _load_stop_words(spark, args),
        args.output,
        args.first_day,
        args.last_day,
        _build_row_limits(args),
        _build_database(spark, args),
    )


def _store_archive(args: Namespace) -> None:
    """Copy archived deliveries to a table store that supports retracting posts."""
    spark = build_session()
    deliveries = spark.read.schema(schemas.POST_ARCHIVE).parquet(args.archive)
    retraction.store_archive(TableStore(spark, args.output), deliveries)


def _retract(args: Namespace) -> None:
    """Remove the listed posts from a stored archive and a backfill, and print the paths that still contain them."""
    spark = build_session()
    archive = TableStore(spark, args.store)
    ids_df = spark.read.schema("tweet_id STRING").parquet(args.ids)
    retraction.retract(
        ids_df,
        archive,
        args.output,
        _load_stop_words(spark, args),
        _build_row_limits(args),
        _build_database(spark, args),
    )
    for path in retraction.list_superseded_partitions(archive):
        print(path)


def _repair(args: Namespace) -> None:
    """Resubmit repairable records to the job that quarantined them."""
    print(
        f"submitted {submit_repairs(TableStore(build_session(), args.store))} records"
    )


def _upgrade(args: Namespace) -> None:
    """Migrate a legacy deployment's Parquet result tables, which have no batch column."""
    upgrade.upgrade_tables(
        build_session(), args.existing, args.output, args.accept_repairs
    )


def _merge_posts(args: Namespace) -> None:
    """Merge the archive, a stored topic or both into the table of current posts."""
    if not (args.archive or args.topic):
        raise SystemExit("nothing to merge: give --archive, --topic or both")
    spark = build_session()
    store = TableStore(spark, args.output)
    if args.archive:
        current_posts.merge_archive(store, _read_archived_posts(spark, args))
    if args.topic:
        records = spark.read.schema(schemas.TOPIC_RECORDS).parquet(args.topic)
        current_posts.merge_topic(store, parse_posts(records))


def _sketch_authors(args: Namespace) -> None:
    """Upsert the daily author sketches of each rule for a date range."""
    spark = build_session()
    filtered_df = filter_by_arrival_date(
        _read_archived_posts(spark, args), args.first_day, args.last_day
    )
    author_reach.upsert_daily_sketches(TableStore(spark, args.output), filtered_df)


def _drill(args: Namespace) -> None:
    """Crash and restart the main job on a stored topic to test recovery against real storage."""
    spark = build_session()
    store, crashed = run_recovery_drill(
        spark, args.topic, _load_stop_words(spark, args), args.output
    )
    if not crashed:
        raise SystemExit("no crash was rehearsed; give a topic with more records")
    print(f"recovered; the tables are in {store.root}")


def _compact(args: Namespace) -> None:
    """Compact the small files in a job's output and print the obsolete paths."""
    store = TableStore(build_session(), args.store)
    compaction.compact(store)
    for path in compaction.list_obsolete_paths(store):
        print(path)


def _publish(args: Namespace) -> None:
    """Compact the result tables into plain Parquet partitioned by day, and print the path for dashboards to read."""
    print(publish_daily_files(TableStore(build_session(), args.store), args.to))


def _export(args: Namespace) -> None:
    """Show the current rows of a table in a job's output, or write them as plain Parquet."""
    store = TableStore(build_session(), args.store)
    _write_or_show(
        (
            _TABLE_READERS[args.table](store)
            if args.table in _TABLE_READERS
            else store.read(args.table)
        ),
        args,
    )


def _report(args: Namespace) -> None:
    """Run a query on a data directory, and show its result or write it as plain Parquet."""
    _write_or_show(QUERIES[args.query](build_session(), args.data_dir), args)


def _list(args: Namespace) -> None:
    """List the queries available to the report command."""
    for name, query in QUERIES.items():
        print(f"{name:30}{query.__doc__.splitlines()[0].replace('``', '')}")


def _build_stream_config(args: Namespace) -> StreamConfig:
    interval = None if args.once else args.interval
    return StreamConfig(
        args.source, args.output, args.checkpoint, interval, dict(args.source_option)
    )


def _build_row_limits(args: Namespace) -> RowLimits:
    return RowLimits(
        args.top_terms,
        args.top_posts,
        args.points,
        drop_piped_names=not args.keep_piped_names,
    )


def _read_archived_posts(spark: SparkSession, args: Namespace) -> DataFrame:
    return countable_posts(
        spark.read.schema(schemas.POST_ARCHIVE).parquet(args.archive)
    )


def _load_stop_words(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load and materialize the stop words so the source can be edited while a job runs."""
    return materialize(spark.read.schema(schemas.STOP_WORDS).parquet(args.stop_words))


def _build_database(spark: SparkSession, args: Namespace) -> Database | None:
    if args.jdbc_url is None:
        return None
    properties = dict(args.jdbc_property)
    if PASSWORD_VARIABLE in os.environ:
        properties["password"] = os.environ[PASSWORD_VARIABLE]
    return Database(spark, args.jdbc_url, properties)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.to:
        df.write.parquet(args.to)
    else:
        df.show(args.rows, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="feedtally", description=__doc__)
    subparsers = parser.add_subparsers(
        title="commands", required=True, metavar="COMMAND"
    )

    def add_command(
        name: str, handler: Callable, *option_sets: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    archive = _path_option("--archive", "Parquet table of archived deliveries")
    topic = _path_option("--topic", "Parquet copy of the topic")
    stop_words = _path_option(
        "--stop-words", "Parquet table of stop words, with columns word and lang"
    )
    output = _path_option("--output", "folder for this job's tables")
    store = _path_option("--store", "the --output of another command")

    stream = add_command(
        "stream",
        _stream,
        _add_source_options,
        output,
        stop_words,
        _add_result_options,
        _add_repairs_option,
    )
    stream.add_argument(
        "--existing",
        metavar="PATH",
        help="earlier tables that upgrade must have taken over",
    )
    stream.add_argument(
        "--tables", nargs="+", choices=TABLES, default=TABLES, help="fill only these"
    )
    stream.add_argument(
        "--preview", action="store_true", help="print up to ten client counts per batch"
    )

    follow = add_command("follow", _follow, _add_source_options, output)
    follow.add_argument("view", choices=_VIEW_JOBS)
    follow.add_argument(
        "--archive",
        metavar="PATH",
        help=f"history for {', '.join(_VIEWS_WITH_HISTORY)}",
    )

    add_command(
        "backfill",
        _backfill,
        archive,
        _add_date_range_options,
        output,
        stop_words,
        _add_result_options,
    )
    add_command("store-archive", _store_archive, archive, output)
    ids = _path_option(
        "--ids", "Parquet table of the posts to retract, with the column tweet_id"
    )
    add_command(
        "retract", _retract, ids, store, output, stop_words, _add_result_options
    )

    merge = add_command("merge-posts", _merge_posts, output)
    merge.add_argument("--archive", metavar="PATH")
    merge.add_argument("--topic", metavar="PATH")

    add_command(
        "sketch-authors", _sketch_authors, archive, _add_date_range_options, output
    )
    add_command("drill", _drill, topic, stop_words, output)
    add_command("repair", _repair, store)
    add_command(
        "upgrade",
        _upgrade,
        _path_option("--existing", "folder of the earlier tables"),
        output,
        _add_repairs_option,
    )
    add_command("compact", _compact, store)
    add_command(
        "publish",
        _publish,
        store,
        _path_option("--to", "folder for the editions of this store"),
    )
    add_command("export", _export, store, _add_output_options).add_argument("table")

    report = add_command(
        "report",
        _report,
        _path_option("--data-dir", "folder of tables"),
        _add_output_options,
    )
    report.add_argument("query", choices=QUERIES, metavar="QUERY")
    add_command("list", _list)
    return parser


def _path_option(flag: str, description: str) -> Callable[[ArgumentParser], None]:
    return lambda parser: parser.add_argument(
        flag, required=True, metavar="PATH", help=description
    )


def _add_key_value_option(parser: ArgumentParser, flag: str, description: str) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        key, separator, value = text.partition("=")
        if not separator:
            raise ArgumentTypeError("expected KEY=VALUE")
        return key, value

    parser.add_argument(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=description,
    )


def _add_source_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--source",
        required=True,
        help="kafka://host:port/topic, or the path of a Parquet copy of the topic",
    )
    _add_key_value_option(
        parser,
        "--source-option",
        "for Spark's reader, such as maxOffsetsPerTrigger=1000000",
    )
    add(
        "--checkpoint",
        required=True,
        metavar="PATH",
        help="folder in which the job records its progress",
    )
    add(
        "--interval",
        type=int,
        default=BATCH_SECONDS,
        help="seconds between micro-batches (%(default)s)",
    )
    add("--once", action="store_true", help="work through what is there, then end")


def _add_repairs_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--accept-repairs",
        action="store_true",
        help="the stream also reads what repair submits",
    )


def _add_date_range_options(parser: ArgumentParser) -> None:
    for flag in ("--first-day", "--last-day"):
        parser.add_argument(
            flag, required=True, type=date.fromisoformat, help="UTC date, inclusive"
        )


def _add_result_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--top-terms",
        type=int,
        default=DEFAULT_ROW_LIMITS.top_terms,
        help="per kind and batch (%(default)s)",
    )
    add(
        "--top-posts",
        type=int,
        default=DEFAULT_ROW_LIMITS.top_posts,
        help="per batch (%(default)s)",
    )
    add(
        "--points",
        type=int,
        default=DEFAULT_ROW_LIMITS.points,
        help="per batch (%(default)s)",
    )
    add(
        "--keep-piped-names",
        action="store_true",
        help="also publish terms that hold '|'",
    )
    add(
        "--jdbc-url",
        help=f"also write to this database; its password is read from {PASSWORD_VARIABLE}",
    )
    _add_key_value_option(
        parser, "--jdbc-property", "for the connection, such as user=feed"
    )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--to", metavar="PATH", help="write all rows to this new folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --to (%(default)s)"
    )
