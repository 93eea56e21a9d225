"""Run the purchase jobs, lookups and reports from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.erasure import Buyer
from tillhouse.operators.lookups import (
    MESSAGES,
    InvalidLookup,
    answer_lookup,
    validate_and_route,
    resolve_requests,
)
from tillhouse.operators.quality import MIN_RETENTION_PERCENT
from tillhouse.plans import deliveries, stages
from tillhouse.plans.erasure import erase_buyer
from tillhouse.plans.evolution import add_fields
from tillhouse.plans.refresh import LayerFolders, StageFailed, run_pipeline
from tillhouse.plans.star import StarSchema
from tillhouse.plans.totals import (
    read_sales_totals,
    init_sales_totals,
    update_sales_totals,
)
from tillhouse.queries.index import QUERIES
from tillhouse.schema import FEED_SCHEMA, REQUEST_SCHEMA, export_schema
from tillhouse.session import build_session
from tillhouse.sources.catalog import CatalogStore
from tillhouse.sources.csv_audit import audit_csv_layouts
from tillhouse.sources.csv_files import land_raw, scan_csv
from tillhouse.sources.database import DatabaseStore, configured_connection
from tillhouse.sources.files import StoragePath, require_disjoint_paths, require_written
from tillhouse.sources.json_records import write_json_records
from tillhouse.sources.layers import read_layer, write_layer
from tillhouse.sources.serving import ServingStore
from tillhouse.sources.workspace import intermediate_tables
from tillhouse.streaming import ingest, upserts
from tillhouse.streaming.common import read_feed_stream, read_request_stream
from tillhouse.streaming.lookups import start_lookup_stream
from tillhouse.streaming.quality import start_hourly_quality

Command = Callable[[SparkSession, Namespace], DataFrame | None]

log = logging.getLogger("tillhouse")

_FEED_STREAMS = {
    "silver": ingest.start_silver_appends,
    "quarantine": ingest.start_quarantine,
    "gold": upserts.start_gold_upserts,
    "totals": upserts.start_sales_totals,
    "quality": start_hourly_quality,
}


class NothingFound(LookupError):
    """A valid lookup matched no purchase."""


def _create_store(spark: SparkSession, args: Namespace) -> ServingStore:
    if args.jdbc:
        return DatabaseStore(spark, configured_connection(spark))
    return CatalogStore(
        spark, args.database, args.location, buckets=getattr(args, "buckets", None)
    )


def _get_published_store(spark: SparkSession, args: Namespace) -> ServingStore:
    store = _create_store(spark, args)
    if isinstance(store, CatalogStore):
        store.attach()
    return store


def _read_feed(spark: SparkSession, path: str, *output_paths: str) -> DataFrame:
    """Read the Parquet feed at ``path``, which must not overlap the ``output_paths`` that the job overwrites."""
    for output_path in output_paths:
        require_disjoint_paths(spark, path, output_path)
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run or resume a refresh of bronze, silver, gold and the serving table from a CSV export."""
    run_pipeline(
        spark,
        args.source,
        LayerFolders.under(args.root),
        _create_store(spark, args),
        args.min_percent,
        bind=args.bind,
        multiline=args.multiline,
        extra_fields=args.field,
        rebuild=args.rebuild,
    )


def land(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the bronze layer with the source CSV files."""
    land_raw(spark, args.source, args.bronze, multiline=args.multiline)


def silver(spark: SparkSession, args: Namespace) -> None:
    """Clean bronze into the silver layer, failing if row retention is below the threshold."""
    reader_options = {"bind": args.bind, "multiline": args.multiline}
    stages.build_silver(
        spark,
        args.bronze,
        args.silver,
        args.min_percent,
        extra_fields=args.field,
        **reader_options,
    )


def gold(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the gold layer with the silver purchases that have a positive amount."""
    stages.build_gold(spark, args.silver, args.gold)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Load the gold layer into the serving table and define the sales views."""
    stages.publish(spark, args.gold, _create_store(spark, args))


def star(spark: SparkSession, args: Namespace) -> None:
    """Load the gold layer into a star schema with stable surrogate keys for buyer, place and type."""
    require_written(spark, args.gold)
    require_disjoint_paths(spark, args.gold, args.dest)
    StarSchema(spark, args.dest).load(read_layer(spark, args.gold))


def extend(spark: SparkSession, args: Namespace) -> None:
    """Add columns to silver, gold and the serving table, and merge a CSV export to populate them."""
    require_written(spark, args.source)
    raw_df = scan_csv(
        spark,
        args.source,
        export_schema(args.field),
        args.bind,
        multiline=args.multiline,
    )
    add_fields(
        raw_df,
        args.field,
        LayerFolders.under(args.root),
        _get_published_store(spark, args),
    )


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase a buyer from bronze, silver, gold and the serving table, logging each layer's row count before and after."""
    buyer = Buyer(args.firstname, args.lastname, args.birthday)
    folders = LayerFolders.under(args.root)
    store = _get_published_store(spark, args)
    erase_buyer(
        spark,
        buyer,
        folders,
        store,
        bind=args.bind,
        multiline=args.multiline,
        drop_merges=args.drop_merges,
    )


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the header and the number of fields per record in each CSV file."""
    return audit_csv_layouts(spark, args.source)


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write the bronze rows excluded from gold, each with its rejection reason."""
    require_disjoint_paths(spark, args.bronze, args.dest)
    stages.quarantine_lost_rows(
        scan_csv(spark, args.bronze, bind=args.bind, multiline=args.multiline),
        args.dest,
    )


def lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up purchases in the serving table by ID or last name. Exit with status 3 if none match."""
    # Reject malformed requests before opening the table.
    validate_and_route(spark, args.id, args.last_name)
    response = answer_lookup(
        _get_published_store(spark, args).read(), args.id, args.last_name
    )
    if response.purchases is None:
        raise NothingFound(response.message)
    return response.purchases


def resolve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resolve a Parquet table of lookup requests against the serving table."""
    requests = spark.read.schema(REQUEST_SCHEMA).parquet(args.requests)
    return resolve_requests(_get_published_store(spark, args).read(), requests)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL on purchases, sales_by_type and sales_by_city."""
    return _get_published_store(spark, args).run_query(args.statement, dict(args.param))


def gate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split a Parquet feed into accepted and held deliveries using the row retention threshold."""
    feed = _read_feed(spark, args.feed, args.accepted, args.held)
    return deliveries.gate_deliveries(feed, args.accepted, args.held, args.min_percent)


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet feed into the silver layer."""
    deliveries.upsert_silver(_read_feed(spark, args.feed), args.silver)


def history(spark: SparkSession, args: Namespace) -> None:
    """Write the version history of each purchase in a Parquet feed."""
    deliveries.write_version_history(_read_feed(spark, args.feed, args.dest), args.dest)


def totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the stored sales totals, after optionally initializing them from a layer or updating them from a feed."""
    if args.start_from:
        init_sales_totals(read_layer(spark, args.start_from), args.folder)
    if args.feed:
        update_sales_totals(_read_feed(spark, args.feed), args.folder)
    return read_sales_totals(spark, args.folder)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on an input directory of CSV files, Parquet feed records or Parquet lookup requests."""
    sink_args = (args.dest, args.checkpoint, args.interval)
    reader_options = (
        {"maxBytesPerTrigger": str(args.batch_bytes)} if args.batch_bytes else {}
    )
    if args.job == "files":
        query = ingest.start_file_ingest(
            spark, args.inbox, *sink_args, **reader_options
        )
    elif args.job == "answers":
        purchases = _get_published_store(spark, args).read()
        query = start_lookup_stream(
            purchases,
            read_request_stream(spark, args.inbox, **reader_options),
            *sink_args,
        )
    else:
        query = _FEED_STREAMS[args.job](
            read_feed_stream(spark, args.inbox, **reader_options), *sink_args
        )
    query.awaitTermination()


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on the root directory of a refresh or on a directory of Parquet tables."""
    return QUERIES[args.name](spark, args.data_dir)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


_KEY_VALUE_OPTIONS = {
    "type": _assignment,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}

# Arguments that are not listed here are plain paths or strings.
_ARGUMENTS = {
    "job": {"choices": ["files", *_FEED_STREAMS, "answers"]},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--min-percent": {
        "type": float,
        "default": MIN_RETENTION_PERCENT,
        "help": "rows that cleaning must keep",
    },
    "--bind": {
        "choices": ["position", "name"],
        "default": "position",
        "help": "how CSV fields find their column",
    },
    "--multiline": {
        "action": "store_true",
        "help": "quoted CSV fields may hold line breaks",
    },
    "--field": {
        "action": "append",
        "default": [],
        "type": str.lower,
        "help": "an undeclared CSV field to keep",
    },
    "--rebuild": {
        "action": "store_true",
        "help": "also rebuild layers that are up to date",
    },
    "--drop-merges": {
        "action": "store_true",
        "help": "rebuild the layers even if that undoes merged deliveries",
    },
    "--interval": {
        "help": "keep running, e.g. '1 minute'; otherwise stop when nothing is waiting"
    },
    "--batch-bytes": {
        "type": int,
        "help": "work through a backlog in batches of about this many bytes",
    },
    "--start-from": {"help": "the layer whose totals a new folder starts with"},
    "--feed": {"help": "a Parquet feed of new, corrected and cancelled purchases"},
    "--id": {"help": "a purchase's UUID"},
    "--last-name": {"help": "a whole last name, in any case"},
    "--param": {**_KEY_VALUE_OPTIONS, "help": "text to bind to :NAME"},
    "--database": {
        "default": "tillhouse",
        "help": "catalog database of the serving table",
    },
    "--location": {
        "help": "folder for the catalog table's files, instead of the warehouse"
    },
    "--buckets": {
        "type": int,
        "help": "bucket a new catalog table by purchase ID, for fast lookups",
    },
    "--jdbc": {
        "action": "store_true",
        "help": "serve from the database that spark.tillhouse.jdbc.* names",
    },
    "--out": {
        "help": "write the whole result to this new folder, instead of showing its first rows"
    },
    "--format": {
        "choices": ["parquet", "json"],
        "default": "parquet",
        "help": "format of --out",
    },
    "--conf": {**_KEY_VALUE_OPTIONS, "help": "a Spark setting"},
}
_CSV_ARGS = ("--bind", "--multiline")
_STORE_ARGS = ("--database", "--location", "--jdbc")
_OUTPUT_ARGS = ("--out", "--format")

_COMMANDS: dict[Command, tuple[str, ...]] = {
    refresh: (
        "source",
        "root",
        "--min-percent",
        "--field",
        "--rebuild",
        *_CSV_ARGS,
        *_STORE_ARGS,
        "--buckets",
    ),
    land: ("source", "bronze", "--multiline"),
    silver: ("bronze", "silver", "--min-percent", "--field", *_CSV_ARGS),
    gold: ("silver", "gold"),
    publish: ("gold", *_STORE_ARGS, "--buckets"),
    star: ("gold", "dest"),
    extend: ("source", "root", "--field", *_CSV_ARGS, *_STORE_ARGS),
    erase: (
        "root",
        "firstname",
        "lastname",
        "birthday",
        "--drop-merges",
        *_CSV_ARGS,
        *_STORE_ARGS,
    ),
    audit: ("source", *_OUTPUT_ARGS),
    quarantine: ("bronze", "dest", *_CSV_ARGS),
    lookup: ("--id", "--last-name", *_STORE_ARGS, *_OUTPUT_ARGS),
    resolve: ("requests", *_STORE_ARGS, *_OUTPUT_ARGS),
    sql: ("statement", "--param", *_STORE_ARGS, *_OUTPUT_ARGS),
    gate: ("feed", "accepted", "held", "--min-percent", *_OUTPUT_ARGS),
    upsert: ("feed", "silver"),
    history: ("feed", "dest"),
    totals: ("folder", "--start-from", "--feed", *_OUTPUT_ARGS),
    stream: (
        "job",
        "inbox",
        "dest",
        "checkpoint",
        "--interval",
        "--batch-bytes",
        *_STORE_ARGS,
    ),
    report: ("name", "data_dir", *_OUTPUT_ARGS),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for argument in (*arguments, "--conf"):
            subparser.add_argument(argument, **_ARGUMENTS.get(argument, {}))
    return parser


def _run_command(spark: SparkSession, args: Namespace) -> None:
    output_path = getattr(args, "out", None)
    if output_path and StoragePath(spark, output_path).child_names():
        raise FileExistsError(f"{output_path} is not empty")
    result = args.command(spark, args)
    if result is None:
        return
    if output_path is None:
        result.show(truncate=False)
    elif args.format == "json":
        write_json_records(result, output_path)
    else:
        write_layer(result, output_path)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status.

    The status is 1 if a quality gate or stage failed or an argument was rejected, and 3 if a lookup had no matches.
    """
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"tillhouse {args.command.__name__}", dict(args.conf))
    try:
        with intermediate_tables(spark):
            _run_command(spark, args)
    except NothingFound as not_found_error:
        log.warning("%s", not_found_error)
        return 3
    except InvalidLookup as validation_error:
        log.error("%s (%s)", MESSAGES[str(validation_error)], validation_error)
        return 1
    except (
        AnalysisException,
        OSError,
        ValueError,
        StageFailed,
        stages.RetentionError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0
