"""The command line. Spark's own settings come from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import inspect
import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall.batch.declared_keys import merge_keyed_tables
from landfall.batch.journal import Journal
from landfall.batch.landing import Landing
from landfall.batch.staged_area import AreaLanding, as_written
from landfall.batch.staged_tables import merge_folder, preview_folder_merge
from landfall.batch.text_files import compact_folders, copy_lines
from landfall.functions.folder_names import unescape
from landfall.functions.positions import EARLIEST
from landfall.functions.routing import TABLE_PREFIX
from landfall.location import Location
from landfall.operators.merge import KEY, VERSION, Identity, cast_to_strings
from landfall.plans.index import all_jobs
from landfall.runtime import checkpoint, temporary_tables
from landfall.sinks.catalog import (
    DEFAULT_FORMAT,
    Publisher,
    append_batch,
    to_catalog_name,
    register_batch,
    register_merged,
)
from landfall.sinks.error_area import ErrorArea
from landfall.sinks.folded import KeyedTable, Upkeep
from landfall.sinks.ledger import OffsetLedger
from landfall.sinks.tables import DEFAULT_FILE_COUNT
from landfall.sinks.text import write_lines
from landfall.sinks.warehouse import Warehouse
from landfall.sources.messages import (
    read_archive_stream,
    read_kafka_stream,
    read_archive,
    format_starting_offsets,
)
from landfall.sources.staging_area import read_staging_area
from landfall.streaming.landing import StreamLanding
from landfall.streaming.merging import StreamMerger
from landfall.streaming.progress import ProgressLogListener
from landfall.streaming.runner import CHECKPOINT, HOURLY_TRIGGER, Pace
from landfall.streaming.staging import DEBUG_TRIGGER, print_stream, stage_stream
from landfall.streaming.takeover import LegacyJobMigration

_MAX_DISPLAY_ROWS = 50
_MEGABYTE = 1024 * 1024


def land(spark: SparkSession, args: Namespace) -> None:
    """Append a stream's inserts to warehouse tables, set the rest aside and record offsets."""
    job = _build_stream_landing(spark, args)
    job.ledger.start()
    job.run(_messages(spark, args, job.ledger.position()), _build_trigger_config(args))


def take_over(spark: SparkSession, args: Namespace) -> None:
    """Land what stopped jobs left staged, then land the stream from their ledger's position."""
    leftovers = Journal(
        Location(spark, args.area), Location(spark, args.out) / "journal"
    )
    LegacyJobMigration(
        _build_stream_landing(spark, args), leftovers, args.ledger_name
    ).run(
        _load_table(spark, args.former_ledger),
        partial(_messages, spark, args),
        _build_trigger_config(args),
    )


def verify(spark: SparkSession, args: Namespace) -> None:
    """Check what has landed against an archive of the topics; fail if rows are lost or doubled."""
    archived = read_archive(Location(spark, args.archive), args.topics)
    report = checkpoint(_build_stream_landing(spark, args).verify(archived))
    _show_rows(report.sort("is_intact", "stage_key"))
    if not report.filter("NOT is_intact").isEmpty():
        raise SystemExit("the landed rows differ from the archive")


def merge(spark: SparkSession, args: Namespace) -> None:
    """Keep some tables current with a stream's inserts and updates, and perhaps append the rest."""
    identities = dict(
        _parse_table_identity(it, _build_identity(args)) for it in args.tables
    )
    job = StreamMerger(
        Location(spark, args.out),
        identities,
        args.prefix,
        Upkeep(
            args.rewrite_share,
            args.bucket_mb * _MEGABYTE,
            keep_versions=args.keep_versions,
        ),
        register=args.register or args.take_names,
        append_others=args.append_others,
        publish=_get_publisher(args),
    )
    for name, table in args.start_from:
        job.merged.start_from(
            job.name_of(_parse_source_table(name)), _read_table_as_text(spark, table)
        )
    for name in job.merged.tables:
        if args.take_names and spark.catalog.tableExists(to_catalog_name(name)):
            job.merged.take_over(name)
    job.ledger.start()
    job.run(_messages(spark, args, job.ledger.position()), _build_trigger_config(args))


def merge_by_keys(spark: SparkSession, args: Namespace) -> None:
    """Merge an archive into one table per source table, each by the key that it declares."""
    stored = {
        _parse_source_table(name): _read_table_as_text(spark, table)
        for name, table in args.start_from
    }
    merge_keyed_tables(
        read_archive(Location(spark, args.archive)), stored, Location(spark, args.out)
    )


def stage(spark: SparkSession, args: Namespace) -> None:
    """Write a stream's change rows as JSON lines, in one folder per database, table and type."""
    stage_stream(
        _messages(spark, args),
        Location(spark, args.area),
        Location(spark, args.checkpoint),
        _build_trigger_config(args),
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Print the rows that would be staged, every 10 seconds, and write nothing."""
    print_stream(_messages(spark, args), _build_trigger_config(args, DEBUG_TRIGGER))


def land_area(spark: SparkSession, args: Namespace) -> None:
    """Land the files that wait in a staging area, and report where their lines went."""
    journal = Journal(Location(spark, args.area), Location(spark, args.out) / "journal")
    read_name = unescape if args.unescape else as_written
    _show_rows(AreaLanding(journal, _build_landing(spark, args), read_name).run_pass())
    if args.list_retired:
        write_lines(journal.retired_files(), Location(spark, args.list_retired))


def merge_area(spark: SparkSession, args: Namespace) -> None:
    """Merge the latest rows in a staged folder's new files into a table, as its next version."""
    out = Location(spark, args.out)
    upkeep = Upkeep(0, args.bucket_mb * _MEGABYTE, args.files)
    table = KeyedTable(out / "table", args.id_field, upkeep)
    if not table.numbers():
        table.start_from(_read_table_as_text(spark, args.table))
    journal = Journal(Location(spark, args.area), out / "journal", args.key)
    merge_folder(journal, table, ErrorArea(out / "errors"), args.version_field)
    if args.register_as or args.take_name:
        register_merged(table, args.register_as or args.table, args.take_name)


def list_superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of a merged table that its newest versions no longer need."""
    for folder in KeyedTable.open(Location(spark, args.table)).superseded(
        args.keep_versions
    ):
        print(folder.path)


def preview_merge(spark: SparkSession, args: Namespace) -> None:
    """Show a table as the rows of one staged folder would leave it, and change nothing."""
    area = Location(spark, args.area)
    stored = _read_table_as_text(spark, args.table)
    _show_rows(preview_folder_merge(area, args.key, stored, _build_identity(args)))


def compact_area(spark: SparkSession, args: Namespace) -> None:
    """Write a staging area anew, with few files per folder."""
    lines = read_staging_area(Location(spark, args.area))
    file_bytes = args.file_mb and args.file_mb * _MEGABYTE
    compact_folders(lines, Location(spark, args.out), args.files, file_bytes)


def copy_text(spark: SparkSession, args: Namespace) -> None:
    """Copy a folder of text files line by line into a new folder."""
    copy_lines(Location(spark, args.source), Location(spark, args.out))


def start_ledger(spark: SparkSession, args: Namespace) -> None:
    """Start an offset ledger, unless it exists, and print where reading goes on."""
    ledger = OffsetLedger(Location(spark, args.ledger))
    ledger.start(args.position)
    print(ledger.position())


def show_ledger(spark: SparkSession, args: Namespace) -> None:
    """Show the newest entries of an offset ledger."""
    _show_rows(
        OffsetLedger(Location(spark, args.ledger))
        .read()
        .sort("entry_id", ascending=False)
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made jobs over a data folder."""
    parameters = {name: _parse_number_or_text(value) for name, value in args.set}
    with temporary_tables(spark):
        result = all_jobs()[args.job](spark, args.data_dir, **parameters)
        if args.save:
            result.write.parquet(args.save)
        else:
            _show_rows(result)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in the given session or else in one that is stopped afterwards."""
    args = build_parser().parse_args(argv)
    if spark is not None:
        args.command(spark, args)
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("landfall")
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        # Not started by spark-submit: a quick local run should not open a web server.
        builder = builder.config("spark.ui.enabled", "false")
    with builder.getOrCreate() as own:
        own.streams.addListener(ProgressLogListener())
        args.command(own, args)


def build_parser() -> ArgumentParser:
    """Describe the commands and their options."""
    parser = ArgumentParser(
        "landfall", description="Land a feed of database changes with Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = _get_docstring_summary(command)
        own = commands.add_parser(name, help=summary, description=summary)
        own.set_defaults(command=command)
        for add_options in option_groups:
            add_options(own)
        return own

    add(land, _stream_options, _out_option, _landing_options, _progress_options)

    own = add(verify, _out_option, _landing_options, _progress_options)
    own.add_argument(
        "--archive", required=True, help="a Parquet file or folder of the records"
    )
    own.add_argument(
        "--topics", nargs="+", help="the topics that were landed (default: all)"
    )

    own = add(
        take_over,
        _stream_options,
        _area_option,
        _out_option,
        _landing_options,
        _progress_options,
    )
    own.add_argument(
        "--former-ledger", required=True, help="a catalog name, or a Parquet path"
    )
    own.add_argument(
        "--ledger-name", required=True, help="the continued ledger's catalog name"
    )

    own = add(
        merge,
        _stream_options,
        _out_option,
        _catalog_options,
        _identity_options,
        _bucket_option,
        _start_option,
    )
    own.add_argument(
        "--tables",
        required=True,
        nargs="+",
        metavar="DB.TABLE[:KEY,...[:VERSION]]",
        help="the tables to merge, each perhaps with its own key fields and version field",
    )
    own.add_argument(
        "--append-others", action="store_true", help="append other tables' inserts"
    )
    own.add_argument(
        "--register", action="store_true", help="show merged tables in the catalog"
    )
    own.add_argument(
        "--take-names",
        action="store_true",
        help="start from the catalog's tables of these names, and show the merges in their place",
    )
    own.add_argument(
        "--rewrite-share",
        type=float,
        default=Upkeep.rewrite_share,
        help="rewrite a bucket once its waiting changes exceed this share of its size",
    )
    own.add_argument(
        "--keep-versions", type=int, help="remove this run's files of older versions"
    )

    own = add(merge_by_keys, _out_option, _start_option)
    own.add_argument(
        "--archive", required=True, help="a Parquet file or folder of the records"
    )

    own = add(list_superseded)
    own.add_argument("--table", required=True, help="the merged table's folder")
    own.add_argument(
        "--keep-versions", type=int, default=2, help="the newest versions that stay"
    )

    own = add(stage, _stream_options, _area_option)
    own.add_argument("--checkpoint", required=True, help="the stream's checkpoint")

    add(watch, _stream_options)

    own = add(land_area, _area_option, _out_option, _landing_options)
    own.add_argument(
        "--unescape", action="store_true", help="undo percent-escapes in table names"
    )
    own.add_argument(
        "--list-retired", help="list the files that have landed in this new folder"
    )

    own = add(
        merge_area,
        _area_option,
        _merge_options,
        _out_option,
        _files_option,
        _bucket_option,
    )
    shown = own.add_mutually_exclusive_group()
    shown.add_argument(
        "--register-as", metavar="DB.TABLE", help="the result's name in the catalog"
    )
    shown.add_argument(
        "--take-name", action="store_true", help="show it in place of --table"
    )

    add(preview_merge, _area_option, _merge_options)
    own = add(compact_area, _area_option, _out_option, _files_option)
    own.add_argument(
        "--file-mb", type=int, help="as many files of this size as a folder needs"
    )
    add(copy_text, _out_option).add_argument(
        "--source", required=True, help="the folder to copy"
    )

    own = add(start_ledger, _ledger_option)
    own.add_argument(
        "--position", default=EARLIEST, help="JSON {topic: {partition: next offset}}"
    )

    add(show_ledger, _ledger_option)
    add(run, _job_options)
    return parser


def _stream_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka servers, as HOST:PORT,HOST:PORT")
    source.add_argument(
        "--archive", help="a Parquet file or folder of archived records"
    )
    parser.add_argument(
        "--topics", nargs="+", help="the topics to read; needed with --brokers"
    )
    _add_key_value_option(
        parser, "--kafka-option", "NAME=VALUE", "an option of the Kafka connector"
    )
    _add_key_value_option(
        parser,
        "--partitions",
        "TOPIC=COUNT",
        "lets Kafka start at the ledger's position",
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="the archive files that a batch takes"
    )
    pace = parser.add_mutually_exclusive_group()
    pace.add_argument(
        "--interval",
        help=f"the time between batches (default: {HOURLY_TRIGGER.interval})",
    )
    pace.add_argument(
        "--drain", action="store_true", help="take batch after batch without pause"
    )
    parser.add_argument(
        "--keep-running", action="store_true", help="don't stop when idle"
    )


def _landing_options(parser: ArgumentParser) -> None:
    for name in ("staging", "warehouse", "errors"):
        parser.add_argument(
            f"--{name}", help=f"the {name} folder (default: OUT/{name})"
        )
    parser.add_argument(
        "--files", type=int, help="at most so many files per table and batch"
    )
    _catalog_options(parser)


def _catalog_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--catalog",
        choices=("register", "append"),
        help="register the landed folders as external tables, or append to the catalog's own",
    )
    parser.add_argument(
        "--table-format",
        default=DEFAULT_FORMAT,
        help="of tables that appending creates: orc, hive, ...",
    )
    parser.add_argument(
        "--prefix", default=TABLE_PREFIX, help="put before each database's name"
    )


def _progress_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--ledger", help="the offset ledger's folder (default: OUT/ledger)"
    )
    parser.add_argument(
        "--checkpoint", help="the stream's checkpoint (default: OUT/checkpoint)"
    )


def _merge_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--key", required=True, help="the folder's key, as DB-TABLE-UPDATE"
    )
    parser.add_argument(
        "--table", required=True, help="a catalog name, or a Parquet path with '/'"
    )
    _identity_options(parser)


def _identity_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--id-field", nargs="+", default=[KEY], help="the fields that identify a row"
    )
    parser.add_argument(
        "--version-field", default=VERSION, help="its greatest value as text wins"
    )


def _job_options(parser: ArgumentParser) -> None:
    jobs = all_jobs()
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument("data_dir", help="the data folder")
    _add_key_value_option(
        parser, "--set", "NAME=VALUE", "a parameter of the job, such as out_dir"
    )
    parser.add_argument("--save", help="write the result to this new Parquet folder")
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "jobs:\n" + "\n".join(
        f"  {name}: {_get_docstring_summary(it)}" for name, it in jobs.items()
    )


def _out_option(parser: ArgumentParser) -> None:
    parser.add_argument("--out", required=True, help="the folder to write to")


def _area_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--area", required=True, help="the staging area, with its key= folders"
    )


def _ledger_option(parser: ArgumentParser) -> None:
    parser.add_argument("--ledger", required=True, help="the offset ledger's folder")


def _bucket_option(parser: ArgumentParser) -> None:
    usual = Upkeep.bucket_bytes // _MEGABYTE
    parser.add_argument(
        "--bucket-mb", type=int, default=usual, help="the unit that is rewritten"
    )


def _start_option(parser: ArgumentParser) -> None:
    _add_key_value_option(
        parser, "--start-from", "DB.TABLE=STORED", "the rows that a table has at first"
    )


def _files_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--files", type=int, default=DEFAULT_FILE_COUNT, help="files per write"
    )


def _add_key_value_option(
    parser: ArgumentParser, flag: str, form: str, meaning: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag, action="append", default=[], type=pair, metavar=form, help=meaning
    )


def _parse_source_table(text: str) -> tuple[str, str]:
    database, table = text.split(".", 1)
    return database, table


def _parse_table_identity(
    text: str, usual: Identity
) -> tuple[tuple[str, str], Identity]:
    name, keys, version, *_ = *text.split(":"), "", ""
    return _parse_source_table(name), Identity(
        tuple(keys.split(",")) if keys else usual.keys, version or usual.version
    )


def _parse_number_or_text(text: str) -> int | float | str:
    try:
        value = json.loads(text)
    except ValueError:
        return text
    return value if isinstance(value, int | float) else text


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _resolve_folder(spark: SparkSession, args: Namespace, name: str) -> Location:
    given = getattr(args, name)
    return Location(spark, given) if given else Location(spark, args.out) / name


def _get_publisher(args: Namespace) -> Publisher | None:
    appending = partial(append_batch, table_format=args.table_format)
    return {"register": register_batch, "append": appending}.get(args.catalog)


def _build_landing(spark: SparkSession, args: Namespace) -> Landing:
    warehouse = Warehouse(
        _resolve_folder(spark, args, "warehouse"), _get_publisher(args)
    )
    errors = ErrorArea(_resolve_folder(spark, args, "errors"))
    return Landing(
        _resolve_folder(spark, args, "staging"),
        warehouse,
        errors,
        args.prefix,
        args.files,
    )


def _build_stream_landing(spark: SparkSession, args: Namespace) -> StreamLanding:
    ledger = OffsetLedger(_resolve_folder(spark, args, "ledger"))
    return StreamLanding(
        _build_landing(spark, args), ledger, _resolve_folder(spark, args, CHECKPOINT)
    )


def _build_identity(args: Namespace) -> Identity:
    return Identity(tuple(args.id_field), args.version_field)


def _messages(
    spark: SparkSession, args: Namespace, position: str = EARLIEST
) -> DataFrame:
    if args.archive:
        return read_archive_stream(
            Location(spark, args.archive), args.topics, args.files_per_batch
        )
    counts = {topic: int(count) for topic, count in args.partitions}
    start = (
        {"startingOffsets": format_starting_offsets(position, counts)} if counts else {}
    )
    return read_kafka_stream(
        spark, args.brokers, args.topics, start | dict(args.kafka_option)
    )


def _build_trigger_config(args: Namespace, usual: Pace = HOURLY_TRIGGER) -> Pace:
    return Pace(
        interval=None if args.drain else args.interval or usual.interval,
        stop_when_idle=not args.keep_running,
        cache_batches=args.brokers is not None,
    )


def _load_table(spark: SparkSession, table: str) -> DataFrame:
    return (
        spark.read.parquet(table, mergeSchema=True)
        if "/" in table
        else spark.table(table)
    )


def _read_table_as_text(spark: SparkSession, table: str) -> DataFrame:
    return cast_to_strings(_load_table(spark, table))


def _show_rows(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=80)
