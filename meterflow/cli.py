"""Command-line interface with one subcommand per scheduled or manually run job."""

from __future__ import annotations

import importlib
import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from meterflow.plans.billing import load as billing
from meterflow.plans.billing.source import BillingSource
from meterflow.plans.counters import listings
from meterflow.plans.documents import archive
from meterflow.plans.members import mailing, meetings
from meterflow.plans.outages import publish
from meterflow.plans.outages.current import publish_current
from meterflow.plans.publishing.editions import TABLE_READERS, publish_tables
from meterflow.plans.services.sync import sync_from_views, sync_services
from meterflow.plans.weather import replica
from meterflow.plans.weather.load import OBSERVATIONS, load_weather_day
from meterflow.session import build_session
from meterflow.sources import normalised
from meterflow.sources.database import Database
from meterflow.sources.landing import read_county_file
from meterflow.sources.tables import conform_to_schema, read_table, read_tables
from meterflow.sources.warehouse import Warehouse
from meterflow.streaming.billing import (
    start_bill_dedup,
    start_bill_load,
    start_demand_update,
)
from meterflow.streaming.counters import start_hourly_traffic
from meterflow.streaming.outages import (
    start_feed_health,
    start_outage_alerts,
    start_outage_publishing,
)
from meterflow.streaming.overdue import start_overdue_watch
from meterflow.streaming.services import start_service_sync
from meterflow.streaming.weather import start_temperature_replica, start_weather_ingest

DOMAINS = "billing counters documents members outages publishing services usage weather".split()
QUERY_MODULES = [
    *(f"meterflow.plans.{domain}.queries" for domain in DOMAINS),
    "meterflow.streaming.queries",
]

# Job name -> (start function, number of inbox directories, optional static input reader).
STREAMING_JOBS = {
    "bills": (start_bill_load, 1, BillingSource.read),
    "bill-feed": (start_bill_dedup, 1, None),
    "demand": (start_demand_update, 1, None),
    "overdue-readings": (
        start_overdue_watch,
        2,
        partial(read_table, name="invoice_master"),
    ),
    "services": (start_service_sync, 1, partial(read_table, name="service_meters")),
    "weather": (start_weather_ingest, 1, None),
    "temperatures": (start_temperature_replica, 1, None),
    "outages": (start_outage_publishing, 1, partial(read_table, name="code_lists")),
    "outage-alerts": (start_outage_alerts, 1, partial(read_table, name="code_lists")),
    "feed-health": (start_feed_health, 1, partial(read_table, name="code_lists")),
    "traffic": (start_hourly_traffic, 1, None),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in map(importlib.import_module, QUERY_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


class DatabaseFile:
    """``Database`` settings loaded from a JSON file to keep credentials off the command line.

    The optional ``tables`` key maps each table to its ``name`` in the database and a
    ``split_by`` column for partitioned reads.
    """

    def __init__(self, path: str):
        settings = json.loads(Path(path).read_text())
        self._tables = settings.pop("tables", {})
        self.database = Database(**settings)

    def name_of(self, table: str) -> str:
        return self._tables.get(table, {}).get("name", table)

    def reader(self, spark: SparkSession) -> normalised.TableReader:
        def read(table: str) -> DataFrame:
            partition_column = self._tables.get(table, {}).get("split_by")
            return self.database.read(spark, self.name_of(table), partition_column)

        return read


def _read_billing_source(spark: SparkSession, args: Namespace) -> BillingSource:
    if args.database:
        return BillingSource(
            **normalised.read_billing_tables(args.database.reader(spark))
        )
    return BillingSource.read(spark, args.tables)


def billing_sync(spark: SparkSession, args: Namespace) -> None:
    """Insert new bills into usage_data, then update billed demand."""
    phases = {"bills": args.only != "demand", "demand": args.only != "bills"}
    run = billing.BillingRun(args.day, args.lookback_days, args.start, **phases)
    billing.sync_billing(
        _read_billing_source(spark, args), Warehouse(spark, args.warehouse), run
    )


def billing_restate(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one billing month of usage_data from the source."""
    source = _read_billing_source(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    billing.restate_month(source, warehouse, args.year, args.month)


def mailing_list(spark: SparkSession, args: Namespace) -> None:
    """Export the primary contacts of active accounts as CSV."""
    table_names = ["account_master", "code_lists", "service_meters"]
    if args.database:
        tables = normalised.read_mailing_tables(
            args.database.reader(spark), mailing.ATTENTION_ATTRIBUTE
        )
        accounts, code_lists, meters = (tables[name] for name in table_names)
    else:
        accounts, code_lists, meters = read_tables(spark, args.tables, *table_names)
    mailing.export_mailing_list(
        mailing.get_addressees(accounts, code_lists), meters, args.output
    )


def meeting_dump(spark: SparkSession, args: Namespace) -> None:
    """Export one year's meeting registrations as text lines."""
    table_name = "member_annual_meeting"
    if args.database:
        registrations = conform_to_schema(
            args.database.reader(spark)(table_name), table_name
        )
    else:
        registrations = read_table(spark, args.tables, table_name)
    meetings.export_registrations(registrations, args.year, args.output)


def service_sync(spark: SparkSession, args: Namespace) -> None:
    """Sync the stored accounts with the service list and meters from CSV or a database."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.database:
        views = map(args.database.name_of, ["service_export", "service_meters"])
        export_date = args.export_date or date.today()
        sync_from_views(
            args.database.database, *views, export_date, warehouse, args.row_limit
        )
    else:
        sync_services(
            args.export, warehouse, args.meters, args.row_limit, args.export_date
        )


def weather_load(spark: SparkSession, args: Namespace) -> None:
    """Load one day's landed weather pages, and log each line as Adding or Exists."""
    added_df = load_weather_day(
        args.pages, Warehouse(spark, args.warehouse), args.station, args.day
    )
    print(f"Added {added_df.count()} observations")


def temperature_replicate(spark: SparkSession, args: Namespace) -> None:
    """Incrementally copy stored temperatures to the warehouse's replica table."""
    warehouse = Warehouse(spark, args.warehouse)
    replica.replicate(
        replica.temperatures(warehouse.table(OBSERVATIONS).read()), warehouse
    )


def temperature_copy(spark: SparkSession, args: Namespace) -> None:
    """Append temperatures from the source database that are missing from the replica."""
    source = args.source.database, args.source.name_of("observations")
    target = args.replica.database, args.replica.name_of("temperatures")
    copied_df = replica.copy_between_databases(spark, *source, *target, args.since)
    print(f"Copied {copied_df.count()} temperatures")


def outage_publish(spark: SparkSession, args: Namespace) -> None:
    """Summarise the new polls in a folder and publish them as XML."""
    if args.counties:
        cooperative, path = args.counties
        code_lists = read_county_file(spark, path, cooperative)
    else:
        code_lists = read_table(spark, args.tables, "code_lists")
    warehouse = Warehouse(spark, args.warehouse)
    current_dir = args.current or f"{warehouse.root}/outage_xml/current"
    publishers = [partial(publish_current, warehouse=warehouse, folder=current_dir)]
    if args.output:
        publishers.append(partial(publish.publish_xml, path=args.output))
    publish.load_polls(args.polls, code_lists, warehouse, *publishers)


def counter_log(spark: SparkSession, args: Namespace) -> None:
    """Export a folder of firewall counter listings as a time-series log."""
    listings.export_log(spark, args.listings, args.output, args.chain)


def counter_load(spark: SparkSession, args: Namespace) -> None:
    """Load counters from a folder of listings and quarantine invalid rules."""
    listings.load_listings(args.listings, Warehouse(spark, args.warehouse), args.chain)


def document_mirror(spark: SparkSession, args: Namespace) -> None:
    """Mirror a folder of bill documents into the archive."""
    outcomes = archive.mirror_documents(
        args.folder, Warehouse(spark, args.warehouse), args.pattern
    )
    outcomes.groupBy("outcome").count().show()


def document_inventory(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the inventory table from a folder of bill documents."""
    archive.rebuild_inventory(
        args.folder, Warehouse(spark, args.warehouse), pattern=args.pattern
    )


def warehouse_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish current table snapshots to stable paths for downstream consumers."""
    publish_tables(
        Warehouse(spark, args.warehouse), args.table, args.destination, args.schema
    )


def warehouse_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact every table to one folder per month and list the unused folders."""
    for table in Warehouse(spark, args.warehouse).tables():
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until all available input is processed, or indefinitely with --every."""
    start, inbox_count, read_inputs = STREAMING_JOBS[args.name]
    if len(args.inbox) != inbox_count or (read_inputs and not args.tables):
        required_args = f"{inbox_count} --inbox" + (
            " and --tables" if read_inputs else ""
        )
        raise SystemExit(f"{args.name} needs {required_args}")
    static_readers = [partial(read_inputs, spark, args.tables)] if read_inputs else []
    job = start(
        *args.inbox, *static_readers, Warehouse(spark, args.warehouse), every=args.every
    )
    job.awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a report on a folder of source tables, and show it or write it as Parquet."""
    result = discover_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="meterflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def command(
        job: Callable, *path_flags: str, billing_system: bool = False
    ) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag in path_flags:
            subparser.add_argument(flag, required=True, metavar="PATH")
        if billing_system:
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument(
                "--tables", metavar="PATH", help="a folder of Parquet tables"
            )
            source_group.add_argument("--database", type=DatabaseFile, metavar="JSON")
        return subparser

    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    subparser = command(billing_sync, "--warehouse", billing_system=True)
    subparser.add_argument(
        "--day", default=date.today(), help="default: today", **date_kwargs
    )
    subparser.add_argument(
        "--lookback-days", type=int, default=billing.NIGHTLY_LOOKBACK_DAYS
    )
    subparser.add_argument("--start", help="overrides the look-back", **date_kwargs)
    subparser.add_argument("--only", choices=["bills", "demand"])

    subparser = command(billing_restate, "--warehouse", billing_system=True)
    subparser.add_argument("--year", type=int, required=True)
    subparser.add_argument("--month", type=int, required=True)

    command(mailing_list, "--output", billing_system=True)

    subparser = command(meeting_dump, "--output", billing_system=True)
    subparser.add_argument("--year", type=int, required=True)

    subparser = command(service_sync, "--warehouse")
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--export", metavar="PATH", help="the service list as CSV"
    )
    source_group.add_argument(
        "--database", type=DatabaseFile, metavar="JSON", help="read both views"
    )
    subparser.add_argument(
        "--meters", metavar="PATH", help="assign routes from this meter export"
    )
    subparser.add_argument(
        "--export-date", help="for files without an EXPORT_DATE column", **date_kwargs
    )
    subparser.add_argument(
        "--row-limit", type=int, help="a trial run, for an empty warehouse"
    )

    subparser = command(weather_load, "--pages", "--warehouse")
    subparser.add_argument("--station", action="append", help="default: all stations")
    subparser.add_argument("--day", help="default: yesterday", **date_kwargs)

    command(temperature_replicate, "--warehouse")

    subparser = command(temperature_copy)
    subparser.add_argument("--source", type=DatabaseFile, metavar="JSON", required=True)
    subparser.add_argument(
        "--replica", type=DatabaseFile, metavar="JSON", required=True
    )
    subparser.add_argument(
        "--since", help="default: the day of the replica's newest row", **date_kwargs
    )

    subparser = command(outage_publish, "--polls", "--warehouse")
    subparser.add_argument(
        "--current", metavar="PATH", help="default: outage_xml/current"
    )
    subparser.add_argument(
        "--output", metavar="PATH", help="a new folder for every new document"
    )
    counties_group = subparser.add_mutually_exclusive_group(required=True)
    counties_group.add_argument(
        "--tables", metavar="PATH", help="a folder that holds code_lists"
    )
    counties_group.add_argument("--counties", nargs=2, metavar=("COOPERATIVE", "JSON"))

    for job, target_flag in [(counter_log, "--output"), (counter_load, "--warehouse")]:
        command(job, "--listings", target_flag).add_argument(
            "--chain", default=listings.DEFAULT_CHAIN
        )

    for job in (document_mirror, document_inventory):
        command(job, "--folder", "--warehouse").add_argument("--pattern", default="*")

    subparser = command(warehouse_publish, "--warehouse", "--destination")
    subparser.add_argument("table", nargs="+", choices=TABLE_READERS)
    subparser.add_argument(
        "--schema", help="also make views in this schema of Spark's catalog"
    )

    command(warehouse_compact, "--warehouse")

    subparser = command(stream, "--warehouse")
    subparser.add_argument("name", choices=STREAMING_JOBS)
    subparser.add_argument("--inbox", action="append", required=True, metavar="PATH")
    subparser.add_argument(
        "--tables", metavar="PATH", help="the tables that are not streamed"
    )
    subparser.add_argument("--every", metavar="INTERVAL", help="such as '5 minutes'")

    subparser = command(query, "--tables")
    subparser.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    subparser.add_argument("--output", metavar="PATH")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.job(SparkSession.getActiveSession() or build_session(), args)
