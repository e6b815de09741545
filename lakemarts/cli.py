"""The command line: one command per job, for a shell or a scheduler to call.

A command exits with 1 if a build or a check failed.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.analytics import loads
from lakemarts.analytics.reconciliation import reconcile_days
from lakemarts.models.weather import CITY_STATION, Station
from lakemarts.plans import checked_trips, domains, refresh, restatement, trip_versions
from lakemarts.plans.dashboards import refresh_extracts
from lakemarts.plans.deployment import Deployment
from lakemarts.plans.suites import SUITES
from lakemarts.plans.trip_facts import merge_trip_facts
from lakemarts.quality.report import Check, checks_from_toml, quality_report
from lakemarts.queries.catalog import all_queries
from lakemarts.session import build_session, persisted
from lakemarts.sources.exports import FORMAT_OPTIONS, export_chunks
from lakemarts.sources.feeds import TRIP_FEED, WEATHER_LAYOUT, weather_feed
from lakemarts.sources.inputs import InputTables
from lakemarts.sources.landing import trip_files, weather_files
from lakemarts.sources.warehouse import Warehouse
from lakemarts.streaming import live
from lakemarts.streaming.ingest import ingest

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]

FAILURE_STATUSES = ("failed", "fail", "error", "broken")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, print its report if it has one, and return the exit code."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakemarts").setLevel(logging.INFO)
    options = _build_parser().parse_args(arguments)
    report = options.command(build_session(settings=dict(options.conf)), options)
    if report is None:
        return 0
    with persisted(report):
        lines = [row.asDict() for row in report.collect()]
        report.orderBy(*report.columns).show(len(lines), truncate=False)
    return int(any(line.get("status") in FAILURE_STATUSES for line in lines))


def load_trips(spark: SparkSession, options: Options) -> None:
    """Load the new Parquet trip files of a landing folder into raw_trips."""
    arrivals = trip_files(spark, options.landing)
    warehouse = Warehouse(spark, options.warehouse)
    ingest(warehouse, TRIP_FEED, arrivals, options.every).awaitTermination()


def load_weather(spark: SparkSession, options: Options) -> None:
    """Load the new pipe-delimited weather files of a landing folder into raw_weather."""
    arrivals = weather_files(spark, options.landing)
    warehouse = Warehouse(spark, options.warehouse)
    ingest(
        warehouse, weather_feed(options.fields), arrivals, options.every
    ).awaitTermination()


def load_zones(spark: SparkSession, options: Options) -> None:
    """Publish the zone lookup from a headed CSV file."""
    domains.publish_zone_seed(Warehouse(spark, options.warehouse), options.csv)


def build(spark: SparkSession, options: Options) -> None:
    """Build one domain, or all of them, whether or not anything was loaded lately."""
    site = _build_deployment(spark, options)
    match options.domain:
        case "trips":
            raw_trips = site["raw_trips"]
            zones = site["taxi_zones"]
            domains.build_trips(site.warehouse, raw_trips, zones, options.full_refresh)
        case "weather":
            domains.build_weather(site.warehouse, site["raw_weather"], site.station)
        case "derived":
            domains.build_derived(site.warehouse)
        case "all":
            refresh.build_marts(
                site.warehouse, site, site.station, options.full_refresh
            )


def merge_trips(spark: SparkSession, options: Options) -> None:
    """Merge recently loaded trips into fct_trips by key, however long ago they were picked up."""
    site = _build_deployment(spark, options)
    merge_trip_facts(
        site.warehouse, site.loaded_since("raw_trips", options.loaded_since)
    )


def publish_checked(spark: SparkSession, options: Options) -> DataFrame:
    """Replace fct_trips with the sound trips if they pass its checks, and quarantine the rest."""
    site = _build_deployment(spark, options)
    raw_trips = site["raw_trips"]
    zones = site["taxi_zones"]
    return checked_trips.publish_checked_trips(site.warehouse, raw_trips, zones)


def restate(spark: SparkSession, options: Options) -> None:
    """Recompute the days of restated_demand_weather that recent loads touch, or first build it."""
    site = _build_deployment(spark, options)
    table = site.warehouse.published(restatement.TABLE)
    table.finish_commit()
    if table.exists():
        restatement.restate_mart(
            site.warehouse, site, options.loaded_since, site.station
        )
    else:
        restatement.build_mart(site.warehouse, site, site.station)


def record_versions(spark: SparkSession, options: Options) -> None:
    """Add the corrections of charges since the last run to trip_versions."""
    site = _build_deployment(spark, options)
    trip_versions.record_trip_versions(site.warehouse, site["raw_trips"])


def reconcile(spark: SparkSession, options: Options) -> DataFrame:
    """Show each day's trips and revenue according to each published table."""
    published = Warehouse(spark, options.warehouse).published_folder
    return reconcile_days(spark, published.uri, options.day)


def scheduled_run(spark: SparkSession, options: Options) -> DataFrame:
    """Build the domains that had a recent load, then the cross-domain marts."""
    site = _build_deployment(spark, options)
    outcomes = refresh.refresh_marts(
        site.warehouse, site, _resolve_current_time(spark, options), site.station
    )
    return refresh.refresh_report(site.warehouse, outcomes)


def check(spark: SparkSession, options: Options) -> DataFrame:
    """Run built-in suites of data checks, or the checks in TOML files."""
    checks = [each for suite in options.suites for each in suite]
    return quality_report(spark, _build_deployment(spark, options), checks)


def freshness(spark: SparkSession, options: Options) -> DataFrame:
    """Grade the age of each raw table's latest load."""
    site = _build_deployment(spark, options)
    raw_tables = {name: site[name] for name in loads.RAW_TABLES.values()}
    return loads.raw_table_freshness(raw_tables, _resolve_current_time(spark, options))


def extracts(spark: SparkSession, options: Options) -> DataFrame:
    """Replace the stored rows of every dashboard panel."""
    return refresh_extracts(Warehouse(spark, options.warehouse))


def stream(spark: SparkSession, options: Options) -> None:
    """Bring one of the live tables up to date with the raw rows."""
    site = _build_deployment(spark, options)
    every = options.every
    warehouse = site.warehouse
    match options.table:
        case live.HOURLY_DEMAND:
            job = live.maintain_hourly_demand(
                warehouse, site.stream("raw_trips"), every
            )
        case live.DAILY_REVENUE:
            job = live.maintain_daily_zone_revenue(
                warehouse, site.stream("raw_trips"), site, every
            )
        case live.TRIP_WEATHER:
            job = live.tag_trips_with_weather(
                warehouse, site.stream("raw_trips"), site, every
            )
        case live.STATION_HOURS:
            job = live.maintain_station_hours(
                warehouse, site.stream("raw_weather"), every
            )
    job.awaitTermination()


def export(spark: SparkSession, options: Options) -> DataFrame:
    """Write a table as consecutive chunks."""
    written = export_chunks(
        _build_deployment(spark, options)[options.table],
        [F.asc_nulls_last(name) for name in options.order_by],
        options.to,
        file_format=options.format,
        chunks=options.chunks,
        only=options.only,
    )
    return written.groupBy("chunk").count()


def query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query on a folder of input tables, and preview or store its result."""
    run = all_queries()[options.name]
    accepted = inspect.signature(run).parameters
    given = {
        name: value for name in ("now", "day") if (value := getattr(options, name))
    }
    if unused := sorted(given.keys() - accepted.keys()):
        raise SystemExit(f"{options.name} takes no --{unused[0]}")
    if "now" in accepted:
        given["now"] = _resolve_current_time(spark, options)
    result = run(spark, options.inputs, **given)
    if options.to:
        result.write.parquet(options.to)
    else:
        result.show(truncate=False)


def _build_deployment(spark: SparkSession, options: Options) -> Deployment:
    is_city = options.station == CITY_STATION.station_id
    return Deployment(
        Warehouse(spark, options.warehouse),
        InputTables(spark, options.inputs) if options.inputs else None,
        CITY_STATION if is_city else Station(options.station),
    )


def _resolve_current_time(spark: SparkSession, options: Options) -> datetime:
    """The given time, or that of the session's clock, which also stamps the loads."""
    return options.now or spark.sql("SELECT localtimestamp()").first()[0]


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _suite(name: str) -> Sequence[Check]:
    if name in SUITES:
        return SUITES[name]
    try:
        return checks_from_toml(Path(name).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"cannot read checks from {name}: {error}"
        ) from error


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {inspect.getdoc(run)}" for name, run in all_queries().items()
    )


def _build_parser() -> argparse.ArgumentParser:
    stored, sourced, timed, repeated = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    stored.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    sourced.add_argument(
        "--inputs", help="folder of tables to read instead of the loaded ones"
    )
    sourced.add_argument(
        "--station", default=CITY_STATION.station_id, help="weather station id"
    )
    timed.add_argument(
        "--now", type=datetime.fromisoformat, help="time to take as the present"
    )
    repeated.add_argument(
        "--every", help="keep running, with a batch this often: '1 minute'"
    )

    parser = argparse.ArgumentParser(prog="lakemarts", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        type=_setting,
        default=[],
        help="a Spark setting: KEY=VALUE",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = inspect.getdoc(command)
        added = commands.add_parser(name, parents=shared, help=text, description=text)
        added.set_defaults(command=command)
        return added

    each = add(load_trips, stored, repeated)
    each.add_argument("landing", help="folder in which the files arrive")
    each = add(load_weather, stored, repeated)
    each.add_argument("landing", help="folder in which the files arrive")
    each.add_argument(
        "--fields", type=int, default=WEATHER_LAYOUT.width, help="fields per line"
    )
    add(load_zones, stored).add_argument("csv", help="the lookup file")

    each = add(build, stored, sourced)
    each.add_argument("domain", choices=[*domains.DOMAIN_TABLES, "all"])
    each.add_argument(
        "--full-refresh", action="store_true", help="rebuild fct_trips from scratch"
    )
    for command in (merge_trips, restate):
        add(command, stored, sourced).add_argument(
            "--loaded-since", required=True, type=datetime.fromisoformat, metavar="TIME"
        )
    add(publish_checked, stored, sourced)
    add(record_versions, stored, sourced)
    add(reconcile, stored).add_argument(
        "--day", type=date.fromisoformat, help="just this day"
    )
    add(scheduled_run, stored, sourced, timed)
    add(extracts, stored)
    add(stream, stored, sourced, repeated).add_argument("table", choices=live.TABLES)

    each = add(check, stored, sourced)
    each.add_argument(
        "suites", nargs="+", type=_suite, help=f"{', '.join(SUITES)} or a TOML file"
    )
    add(freshness, stored, sourced, timed)

    each = add(export, stored, sourced)
    each.add_argument("table")
    each.add_argument("--to", required=True, help="new folder to write to")
    each.add_argument("--order-by", nargs="+", required=True, metavar="COLUMN")
    each.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    each.add_argument("--chunks", type=int, default=4)
    each.add_argument("--only", type=int, help="write just this chunk")

    each = add(query, timed)
    each.formatter_class, each.epilog = (
        argparse.RawDescriptionHelpFormatter,
        _format_query_list(),
    )
    each.add_argument(
        "name", choices=all_queries(), metavar="name", help="a query from below"
    )
    each.add_argument("--inputs", required=True, help="folder of input tables")
    each.add_argument("--day", type=date.fromisoformat, help="the day for a drilldown")
    each.add_argument("--to", help="new folder to write the result to, as Parquet")
    return parser
