"""Command-line interface to load feed files, watch a folder, or run a job by name."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date

from watchmill.loading import files
from watchmill.loading.delivery import LoadOptions, RepeatedNames
from watchmill.loading.details import append_notes
from watchmill.loading.progress import LoadSummary
from watchmill.plans import jobs
from watchmill.session import build_session
from watchmill.sources.archives import unpack_archives
from watchmill.sources.drop_folder import FEED_TYPES, MAX_FILE_BYTES
from watchmill.sources.layouts import INDEXES
from watchmill.sources.store import Store
from watchmill.streaming.alerts import start_alerts
from watchmill.streaming.feed_files import start_folder_watch
from watchmill.streaming.ingest import start_ingest
from watchmill.streaming.pending_links import start_pending_link_tracker
from watchmill.streaming.progress import TotalsListener
from watchmill.streaming.runner import read_landing
from watchmill.streaming.sanction_changes import start_sanction_monitor
from watchmill.streaming.volume import start_volume_monitor

_GIB = 2**30
# Maps each stream name to its start function and the table its landing folder holds rows for.
_STREAMS = {
    "ingest": (start_ingest, "feed_records"),
    "pending-links": (start_pending_link_tracker, "feed_records"),
    "sanction-changes": (start_sanction_monitor, "feed_records"),
    "daily-volume": (start_volume_monitor, "feed_records"),
    "alerts": (start_alerts, "search_requests"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if input files were rejected."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("watchmill").setLevel(logging.INFO)
    try:
        args.command(args)
    except files.RefusedFiles as error:
        print(f"Nothing was loaded: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="watchmill", description="Load, check and query a watch list on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    load_parser = subparsers.add_parser(
        "load", help="load XML feed files, plain or gzipped, in the given order"
    )
    load_parser.add_argument("paths", nargs="+")
    load_parser.add_argument(
        "--simple",
        action="store_true",
        help="the files are in the simple lower-case dialect",
    )
    load_parser.set_defaults(command=_load)

    load_newest_parser = subparsers.add_parser(
        "load-newest", help="load the newest file of a type from a drop folder"
    )
    load_newest_parser.add_argument("folder")
    load_newest_parser.add_argument("--type", choices=FEED_TYPES, default="full")
    load_newest_parser.set_defaults(command=_load_newest)

    watch_parser = subparsers.add_parser(
        "watch", help="load each new file of a drop folder exactly once"
    )
    watch_parser.add_argument("folder")
    watch_parser.set_defaults(command=_watch)

    stream_parser = subparsers.add_parser(
        "stream", help="follow a landing folder of Parquet rows"
    )
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument("folder")
    stream_parser.set_defaults(command=_run_stream)

    notes_parser = subparsers.add_parser(
        "add-notes", help="append analysts' notes on associations from Parquet rows"
    )
    notes_parser.add_argument("path")
    notes_parser.set_defaults(command=_add_notes)

    sync_parser = subparsers.add_parser(
        "sync",
        help="change only the names and facts in which XML files differ from the store",
    )
    sync_parser.add_argument("paths", nargs="+")
    sync_parser.set_defaults(command=_sync)

    index_parser = subparsers.add_parser(
        "index",
        help="build the indexes of a store, which every later load keeps current",
    )
    index_parser.add_argument(
        "--only", nargs="+", choices=INDEXES, default=list(INDEXES), metavar="INDEX"
    )
    index_parser.set_defaults(command=_build_indexes)

    unpack_parser = subparsers.add_parser(
        "unpack", help="unpack a folder's gzip archives into a drop folder"
    )
    unpack_parser.add_argument("archive_folder")
    unpack_parser.add_argument("drop_folder")
    unpack_parser.set_defaults(command=_unpack)

    for subparser in (
        load_parser,
        load_newest_parser,
        watch_parser,
        stream_parser,
        notes_parser,
        sync_parser,
        index_parser,
    ):
        subparser.add_argument(
            "--store", required=True, help="the store's folder, made if it is new"
        )
    for subparser in (
        load_parser,
        load_newest_parser,
        watch_parser,
        sync_parser,
        unpack_parser,
    ):
        subparser.add_argument(
            "--max-file-gib",
            type=float,
            default=MAX_FILE_BYTES / _GIB,
            help="refuse larger files",
        )
    for subparser in (load_parser, load_newest_parser, watch_parser):
        _add_load_arguments(subparser)
    for subparser in (watch_parser, stream_parser):
        subparser.add_argument(
            "--every",
            help='an interval such as "5 minutes"; by default, stop once caught up',
        )
        subparser.add_argument("--files-per-batch", type=int)

    run_parser = subparsers.add_parser("run", help="run a batch job")
    run_parser.add_argument("job", choices=jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="a store, or a folder of Parquet tables")
    run_parser.add_argument(
        "--set",
        type=_parse_job_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter",
    )
    run_parser.add_argument(
        "--out",
        help="a new Parquet folder for the result; by default its first rows are shown",
    )
    run_parser.set_defaults(command=_run_job)

    subparsers.add_parser(
        "jobs", help="list the batch jobs and their parameters"
    ).set_defaults(command=_list_jobs)
    return parser


def _add_load_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--append-children",
        action="store_true",
        help="keep a subject's stored names and facts",
    )
    parser.add_argument(
        "--null-codes-match",
        action="store_true",
        help="merge equal links that have no code",
    )
    parser.add_argument(
        "--repeated-names",
        choices=[choice.value for choice in RepeatedNames],
        default=RepeatedNames.KEEP.value,
        help="what to do with two names of one type in a record",
    )


def _parse_job_parameter(text: str) -> tuple[str, object]:
    """Parse a NAME=VALUE job argument, trying JSON, then an ISO date, and falling back to a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    for parse in (json.loads, date.fromisoformat):
        try:
            return name, parse(value)
        except ValueError:
            continue
    return name, value


def _build_file_rules(args: argparse.Namespace) -> files.FileRules:
    return files.FileRules(max_bytes=int(args.max_file_gib * _GIB))


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    return LoadOptions(
        replace_children=not args.append_children,
        repeated_names=RepeatedNames(args.repeated_names),
        null_codes_match=args.null_codes_match,
    )


def _report(summary: LoadSummary) -> None:
    print(summary)
    for tag, count in summary.records_by_tag.items():
        print(f"  {tag}: {count:,}")


def _load(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    if args.simple:
        files.load_simple_files(
            spark, args.paths, args.store, _build_file_rules(args)
        ).groupBy("record_tag").count().show()
    else:
        _report(
            files.load_files(
                spark,
                args.paths,
                args.store,
                _build_file_rules(args),
                _build_load_options(args),
            )
        )


def _load_newest(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    _report(
        files.load_newest_file(
            spark,
            args.folder,
            args.type,
            args.store,
            _build_file_rules(args),
            _build_load_options(args),
        )
    )


def _watch(args: argparse.Namespace) -> None:
    store = _open_streaming_store(args)
    query = start_folder_watch(
        args.folder,
        store,
        args.every,
        files_per_batch=args.files_per_batch,
        rules=_build_file_rules(args),
        options=_build_load_options(args),
    )
    query.awaitTermination()


def _run_stream(args: argparse.Namespace) -> None:
    store, (start_query, table) = _open_streaming_store(args), _STREAMS[args.name]
    start_query(
        read_landing(store.spark, args.folder, table, args.files_per_batch),
        store,
        args.every,
    ).awaitTermination()


def _open_streaming_store(args: argparse.Namespace) -> Store:
    store = Store(build_session(args.master), args.store)
    store.spark.streams.addListener(TotalsListener(store))
    return store


def _add_notes(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    submissions_df = spark.read.parquet(args.path)
    appended_count = append_notes(Store(spark, args.store), submissions_df).count()
    print(
        f"Appended {appended_count:,} notes and rejected {submissions_df.count() - appended_count:,}"
    )


def _sync(args: argparse.Namespace) -> None:
    changes_df = files.sync_files(
        build_session(args.master), args.paths, args.store, _build_file_rules(args)
    )
    changes_df.groupBy("section").sum("added", "removed").toDF(
        "section", "added", "removed"
    ).orderBy("section").show()


def _build_indexes(args: argparse.Namespace) -> None:
    Store(build_session(args.master), args.store).organize(indexes=args.only)


def _unpack(args: argparse.Namespace) -> None:
    report_df = unpack_archives(
        build_session(args.master),
        args.archive_folder,
        args.drop_folder,
        _build_file_rules(args).max_bytes,
    )
    for row in report_df.orderBy("file_id").toLocalIterator():
        print(f"{row.unpacked_name}: {row.verdict}")


def _run_job(args: argparse.Namespace) -> None:
    result_df = jobs()[args.job](
        build_session(args.master), args.data_dir, **dict(args.set)
    )
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=60)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(jobs().items()):
        parameters = ", ".join(inspect.getfullargspec(job).kwonlyargs)
        print(f"{name}({parameters})\n    {inspect.getdoc(job).splitlines()[0]}")
