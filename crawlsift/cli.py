"""Command-line interface: `crawlsift <command> <input folder> <output folder>`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crawlsift import storage
from crawlsift.functions.text import CODE_PAGES, LATIN1, UTF8
from crawlsift.jobs.archives import run_archive_job, run_html_job, run_table_job
from crawlsift.jobs.files import run_file_job
from crawlsift.jobs.resumable import ResumableExtraction
from crawlsift.jobs.text_store import TextStore
from crawlsift.operators.audits import audit_archives
from crawlsift.operators.files import TEXT_LIMIT
from crawlsift.operators.records import DROP, FAIL, KEEP, MALFORMED_MODES
from crawlsift.operators.store import route_contents
from crawlsift.plans import archives, documents, pages, records, reports, store, streams
from crawlsift.schemas import PUT_SCHEMA, require_schema
from crawlsift.sinks.sequence_files import write_routed_pairs
from crawlsift.sources.archives import scan_records, watch_folder
from crawlsift.sources.folders import list_files
from crawlsift.streaming.extraction import ArchiveExtraction


def _select_options(options: argparse.Namespace, *names: str) -> dict:
    return {name: getattr(options, name) for name in names}


def _list_input_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return list_files(spark, options.input, skip_hidden=options.skip_hidden)


def _archives(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract archives into html, plaintext and others SequenceFile folders."""
    job_kwargs = _select_options(
        options, "malformed", "skip_hidden", "fallback_charset"
    )
    print(run_archive_job(spark, options.input, options.output, **job_kwargs))


def _html(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract a table of text from the html folder written by 'archives'."""
    run_html_job(spark, options.input, options.output)


def _table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract archives into a Parquet table partitioned by route, plus a quarantine."""
    records_df = scan_records(_list_input_files(spark, options), keep_losses=True)
    print(
        run_table_job(
            records_df,
            options.output,
            **_select_options(options, "run_id", "malformed", "fallback_charset")
        )
    )


def _resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Resume extraction, skipping archives completed by earlier runs with the same output folder."""
    ResumableExtraction(spark, options.output).run(_list_input_files(spark, options))


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract archives as they land in the input folder."""
    ArchiveExtraction(spark, options.output).start(
        watch_folder(spark, options.input), options.every
    ).awaitTermination()


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write an audit table with each archive's packaging, contents and truncation status."""
    audit_archives(_list_input_files(spark, options)).write.parquet(options.output)


def _files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract a folder of documents into (path,text) entries."""
    limit = None if options.limit < 0 else options.limit
    media_types = options.types and tuple(options.types)
    job_kwargs = _select_options(
        options, "table_folder", "skip_hidden", "fallback_charset"
    )
    run_file_job(
        spark,
        options.input,
        options.output,
        limit=limit,
        media_types=media_types,
        **job_kwargs
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract archives into the keyed store in the output folder."""
    TextStore(spark, options.output).load_records(
        scan_records(_list_input_files(spark, options))
    )


def _put(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply a Parquet table of cell writes to the keyed store in the output folder."""
    puts_df = spark.read.parquet(options.input)
    require_schema(puts_df, PUT_SCHEMA)
    TextStore(spark, options.output).apply_puts(puts_df)


def _get(spark: SparkSession, options: argparse.Namespace) -> None:
    """Look up rows by id in a keyed store and print them as JSON Lines."""
    for row in TextStore.open(spark, options.store).get(*options.ids).collect():
        print(json.dumps(row.asDict(), default=str))


def _retry(spark: SparkSession, options: argparse.Namespace) -> None:
    """Retry the error rows of the keyed store in the output folder using the archives in the input folder."""
    outcomes_df = TextStore.open(spark, options.output).retry_errors(
        scan_records(_list_input_files(spark, options))
    )
    outcomes_df.groupBy("outcome").count().show()


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the keyed store in the input folder to html, plaintext and others SequenceFile folders."""
    write_routed_pairs(
        route_contents(TextStore.open(spark, options.input).read()), options.output
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query on the tables in the input folder, and write its result as Parquet."""
    query_kwargs = {"folder": options.folder} if options.folder else {}
    storage.require_absent(spark, options.output)
    _discover_queries()[options.name](
        spark, options.input, **query_kwargs
    ).write.parquet(options.output)


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (archives, documents, pages, records, reports, store, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "tables"]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "crawlsift", description="Extract text from web archives and document folders."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], None], *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    io_parser, listing_parser, charset_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    io_parser.add_argument("input", help="the input folder")
    io_parser.add_argument("output", help="the output folder")
    listing_parser.add_argument(
        "--skip-hidden",
        action="store_true",
        help="leave out names that begin with '.' or '_'",
    )
    charset_parser.add_argument(
        "--fallback-charset",
        choices=(UTF8, LATIN1, *CODE_PAGES),
        metavar="CHARSET",
        help="read text that is not UTF-8 in its declared charset, or else in this one (default: read all as UTF-8)",
    )

    malformed_help = (
        "what to do with a malformed record or a damaged archive (default: %(default)s)"
    )
    archives_parser = add_command(
        "archives", _archives, io_parser, listing_parser, charset_parser
    )
    archives_parser.add_argument(
        "--malformed", choices=(DROP, FAIL), default=DROP, help=malformed_help
    )
    add_command("html", _html, io_parser)
    table_parser = add_command(
        "table", _table, io_parser, listing_parser, charset_parser
    )
    table_parser.add_argument(
        "--malformed", choices=MALFORMED_MODES, default=KEEP, help=malformed_help
    )
    table_parser.add_argument(
        "--run-id", help="the name of this run's folder (default: from the start time)"
    )
    add_command("resume", _resume, io_parser, listing_parser)
    watch_parser = add_command("watch", _watch, io_parser)
    watch_parser.add_argument(
        "--every", help="an interval such as '1 minute' (default: catch up and end)"
    )
    add_command("audit", _audit, io_parser, listing_parser)
    files_parser = add_command(
        "files", _files, io_parser, listing_parser, charset_parser
    )
    files_parser.add_argument(
        "--limit",
        type=int,
        default=TEXT_LIMIT,
        help="most characters per file, -1 for any number",
    )
    files_parser.add_argument(
        "--types",
        nargs="+",
        metavar="TYPE",
        help="the detected media types to take (default: all)",
    )
    files_parser.add_argument(
        "--table",
        dest="table_folder",
        help="also keep the texts as a Parquet table in this new folder",
    )
    add_command("load", _load, io_parser, listing_parser)
    add_command("put", _put, io_parser)
    get_parser = add_command("get", _get)
    get_parser.add_argument("store", help="the store's folder")
    get_parser.add_argument("ids", nargs="+", metavar="id")
    add_command("retry", _retry, io_parser, listing_parser)
    add_command("export", _export, io_parser)
    query_parser = add_command("query", _query, io_parser)
    query_names = sorted(_discover_queries())
    query_parser.add_argument(
        "--name",
        required=True,
        choices=query_names,
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--folder",
        help="where a query that writes keeps its table or state (default: scratch space)",
    )
    return parser


def main(arguments: list[str] | None = None) -> None:
    """Run one command. The master and all other settings come from `spark-submit` or Spark's defaults."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig()
    logging.getLogger("crawlsift").setLevel(logging.INFO)
    options.run(SparkSession.builder.appName("crawlsift").getOrCreate(), options)
