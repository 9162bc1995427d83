"""The command line. A command reports what it did, then exits with status 1 if a load or a check failed."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from almanark import schemas
from almanark.catalogue import MEASURES
from almanark.ingest.fetches import review_pages
from almanark.ingest.paging import land_pages, plan_run
from almanark.plans import catalog
from almanark.plans.build import (
    Outcome,
    build_warehouse,
    build_results_to_df,
    fill_skipped_results,
)
from almanark.plans.compaction import compact_log
from almanark.plans.incremental import update_marts
from almanark.plans.refresh import IngestionFailed, ingest_into, refresh_warehouse
from almanark.plans.rollback import roll_back_loads
from almanark.plans.warehouse import Warehouse
from almanark.queries.listing import all_queries
from almanark.session import build_session
from almanark.sources.parquet import read_parquet
from almanark.sources.seed import default_lookup, read_lookup_csv
from almanark.sources.service import LiveService
from almanark.streaming.pages import (
    ingest_continuously,
    monitor_health,
    track_completion,
)
from almanark.streaming.panel import (
    maintain_panel,
    maintain_star,
    raise_revision_alerts,
)
from almanark.streaming.runner import stream_parquet, stream_table

Command = Callable[[SparkSession, argparse.Namespace], bool]

_PAGE_STREAMS = {
    "ingest": ingest_continuously,
    "completion": track_completion,
    "health": monitor_health,
}
_LOG_STREAMS = {"panel": maintain_panel, "alerts": raise_revision_alerts}


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("almanark").setLevel(logging.INFO)
    return 0 if options.command(build_session(), options) else 1


def fetch(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Request the indicators from the service and land the pages in the warehouse."""
    review = review_pages(
        _fetch_pages(spark, options),
        Warehouse(spark, options.warehouse).table("fetch_report"),
    )
    review.fetches.groupBy("outcome", "reason").count().show(truncate=False)
    return review.n_records > 0


def ingest(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Append the pages' unseen records to the raw log."""
    warehouse = Warehouse(spark, options.warehouse)
    try:
        ingestion = ingest_into(
            warehouse, _load_pages(spark, options), options.history, options.grow_schema
        )
    except IngestionFailed as failure:
        print(f"{failure}: {failure.__cause__}")
        return False
    ingestion.runs.orderBy("run_at", ascending=False).show(truncate=False)
    catalog.publish(warehouse, options.namespace, [])
    return ingestion.n_fetched > 0


def build(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Rebuild, check and publish every model from the raw log."""
    warehouse = Warehouse(spark, options.warehouse)
    log = warehouse.raw_log(options.history)
    if not log.exists():
        raise FileNotFoundError(
            f"no raw log at {log.location}; ingest first, or give --history"
        )
    outcomes = build_warehouse(
        log.read(),
        _load_lookup(spark, options),
        warehouse,
        strict_years=options.strict_years,
    )
    catalog.publish(warehouse, options.namespace, catalog.get_built_relations(outcomes))
    return _report_outcomes(warehouse, outcomes)


def refresh(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Ingest, then rebuild, check and publish every model."""
    warehouse = Warehouse(spark, options.warehouse)
    pages = _load_pages(spark, options)
    lookup = _load_lookup(spark, options)
    try:
        outcomes = refresh_warehouse(
            warehouse,
            pages,
            lookup,
            options.history,
            options.grow_schema,
            options.strict_years,
        )
    except IngestionFailed as failure:
        print(f"{failure}: {failure.__cause__}")
        return _report_outcomes(
            warehouse,
            [Outcome("raw_data", "table", "failed"), *fill_skipped_results({})],
        )
    catalog.publish(warehouse, options.namespace, catalog.get_built_relations(outcomes))
    return _report_outcomes(warehouse, outcomes)


def update(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Bring the marts up to date from the latest loads, without a full rebuild and its checks."""
    warehouse = Warehouse(spark, options.warehouse)
    raw = warehouse.raw_log().read()
    for name, changes in update_marts(
        raw.filter(raw.inserted_at >= options.since), warehouse
    ).items():
        print(name, dict(sorted(changes.groupBy("action").count().collect())))
    return True


def publish(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Show readers of the catalog what updates and streams have merged into the marts since the last build."""
    warehouse = Warehouse(spark, options.warehouse)
    catalog.publish(warehouse, options.namespace, warehouse.attach())
    return True


def rollback(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Move the loads of a period from the raw log to quarantine, and repair and publish the marts."""
    warehouse = Warehouse(spark, options.warehouse)
    roll_back_loads(warehouse, options.since, options.until).groupBy(
        "outcome"
    ).count().show()
    catalog.publish(warehouse, options.namespace, catalog.MARTS)
    return True


def compact(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Rewrite the raw log without needless rows, and print the folders that are no longer read."""
    warehouse = Warehouse(spark, options.warehouse)
    log = warehouse.raw_log(options.history)
    compact_log(log)
    catalog.publish(warehouse, options.namespace, [])
    print(*log.unused_folders(), sep="\n")
    return True


def stream(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run one streaming job, resuming from its checkpoint."""
    warehouse = Warehouse(spark, options.warehouse)
    log = warehouse.raw_log(options.history)
    source_state = warehouse.stream_state(f"{options.job}_source")
    if options.job in _PAGE_STREAMS and options.pages:
        rows = stream_parquet(spark, options.pages, schemas.PAGES)
    else:
        rows = stream_table(
            warehouse.table("api_pages") if options.job in _PAGE_STREAMS else log,
            source_state,
        )
    if options.job == "star":
        running = maintain_star(
            rows, _load_lookup(spark, options), warehouse, options.interval
        )
    else:
        running = (_PAGE_STREAMS | _LOG_STREAMS)[options.job](
            rows, warehouse, options.interval
        )
    running.awaitTermination()
    return True


def query(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a ready-made job over a data folder, and show or store its result."""
    job, arguments = all_queries()[options.name], {}
    for flag, name, value in (
        ("--keep", "out_dir", options.keep),
        ("--strict-years", "strict", options.strict_years),
    ):
        if value and name not in inspect.signature(job).parameters:
            raise SystemExit(f"{flag} has no effect on {options.name}")
        if value:
            arguments[name] = value
    result = job(spark, options.data, **arguments)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return True


def _fetch_pages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    fetches = plan_run(spark, options.codes, options.run_at or datetime.now(UTC))
    service = LiveService(options.service, options.connections)
    return land_pages(
        fetches, service, Warehouse(spark, options.warehouse).table("api_pages")
    )


def _load_pages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.pages:
        return read_parquet(spark, schemas.PAGES, options.pages)
    if options.service:
        return _fetch_pages(spark, options)
    return Warehouse(spark, options.warehouse).table("api_pages").read()


def _load_lookup(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.lookup is None:
        return default_lookup(spark)
    if options.lookup.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schemas.LOOKUP).parquet(options.lookup)
    return read_lookup_csv(spark, options.lookup)


def _report_outcomes(warehouse: Warehouse, outcomes: Sequence[Outcome]) -> bool:
    build_results_to_df(warehouse.spark, outcomes).show(truncate=False)
    if n_failed := sum(outcome.failed_checks or 0 for outcome in outcomes):
        findings = warehouse.table("check_failures")
        check = ["model", "check_name", "column_name", "failures"]
        findings.read().select(check).distinct().sort(check).show(
            n_failed, truncate=False
        )
        print(f"The rows that break these checks are in {findings.folders()[0]}")
    return all(outcome.status == "ok" for outcome in outcomes)


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


_OPTIONS = {
    "--warehouse": {
        "help": "folder of the raw log, the marts and the reports",
        "required": True,
    },
    "--history": {
        "help": "Parquet data that a new raw log starts from; it is never changed"
    },
    "--pages": {
        "help": "landed pages as Parquet (default: the pages landed in the warehouse)"
    },
    "--service": {
        "help": "address of the paged JSON service, up to the indicator code"
    },
    "--codes": {
        "help": "indicators to fetch (default: the catalogue)",
        "nargs": "+",
        "default": MEASURES.values(),
    },
    "--connections": {
        "help": "most requests under way at once",
        "type": int,
        "default": LiveService.connections,
    },
    "--run-at": {
        "help": "start time of a stopped run to resume, in ISO 8601 (default: now)",
        "type": _instant,
    },
    "--grow-schema": {
        "help": "from now on, give each new field a typed column in the log",
        "action": "store_true",
    },
    "--namespace": {
        "help": "where to publish in the catalog (default: %(default)s)",
        "default": "almanark",
    },
    "--lookup": {
        "help": "category lookup as CSV or *.parquet (default: the built-in one)"
    },
    "--strict-years": {
        "help": "fail if a row is rejected for a date that is no year",
        "action": "store_true",
    },
    "--interval": {
        "help": "keep running with a batch this often, such as '1 minute' (default: catch up and end)"
    },
    "--data": {"help": "folder with the four input tables", "required": True},
    "--keep": {
        "help": "warehouse to keep the job's tables and models in (default: they are discarded)"
    },
    "--since": {
        "help": "time of the first load to apply or to roll back",
        "type": _instant,
        "required": True,
    },
    "--until": {
        "help": "loads at or after this time stay",
        "type": _instant,
        "required": True,
    },
    "--output": {"help": "new folder to store the result in as Parquet"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="almanark", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *flags: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    fetching = ("--codes", "--connections", "--run-at")
    loading = (
        "--warehouse",
        "--history",
        "--pages",
        "--service",
        *fetching,
        "--grow-schema",
        "--namespace",
    )
    add(fetch, "--warehouse", *fetching).add_argument(
        "--service", required=True, **_OPTIONS["--service"]
    )
    add(ingest, *loading)
    add(build, "--warehouse", "--history", "--lookup", "--strict-years", "--namespace")
    add(refresh, *loading, "--lookup", "--strict-years")
    add(update, "--warehouse", "--since")
    add(publish, "--warehouse", "--namespace")
    add(rollback, "--warehouse", "--since", "--until", "--namespace")
    add(compact, "--warehouse", "--history", "--namespace")
    streams = add(
        stream, "--warehouse", "--history", "--pages", "--lookup", "--interval"
    )
    streams.add_argument("job", choices=[*_PAGE_STREAMS, *_LOG_STREAMS, "star"])
    queries = add(query, "--data", "--output", "--keep", "--strict-years")
    queries.add_argument(
        "name", choices=all_queries(), metavar="name", help="%(choices)s"
    )
    return parser
