"""Command-line interface. Run with `python -m stopclock <command>` or through spark-submit."""

import argparse
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stopclock.jobs import (
    audit,
    marts,
    publish,
    refresh,
    retention,
    summaries,
    timetables,
)
from stopclock.operators import dashboard, quality
from stopclock.operators.scope import TRACKED_TRAIN_ROUTES, Scope
from stopclock.plans import get_named_queries
from stopclock.session import build_session
from stopclock.sources import gtfs
from stopclock.sources.dataset import Dataset
from stopclock.sources.files import OWNED_FILES
from stopclock.sources.scratch import materialize
from stopclock.sources.store import Store
from stopclock.sources.tables import MissingTableError
from stopclock.streaming import closed_visits, collector, monitoring, worker

MONITORS = {
    "delay_alerts": monitoring.stream_delay_alerts,
    "vehicle_status": monitoring.stream_vehicle_status,
    "closed_visits": closed_visits.stream_closed_visits,
}

Arguments = argparse.Namespace
# A command returns False if it ran but did not succeed.
Command = Callable[[SparkSession, Arguments], bool | None]


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stopclock").setLevel(logging.INFO)
    OWNED_FILES.forget()
    try:
        succeeded = arguments.run(
            SparkSession.getActiveSession() or build_session(), arguments
        )
    except MissingTableError as error:
        print(error)
        return 1
    return 1 if succeeded is False else 0


def _collect(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest newly landed responses into the raw logs."""
    landing, scope = _resolve_landing(spark, arguments)
    _print_counts(
        collector.collect(
            landing, _open_store(spark, arguments), scope, arguments.every
        ),
        "inserted",
    )


def _worker(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest newly landed responses; after each batch update, check and export the marts, and trim the logs."""
    landing, scope = _resolve_landing(spark, arguments)
    inserted_counts = worker.run_worker(
        landing,
        _open_store(spark, arguments),
        scope,
        arguments.every,
        quarantine=arguments.quarantine,
        publish_every=timedelta(hours=arguments.publish_hours),
        retention_days=arguments.retention_days,
    )
    _print_counts(inserted_counts, "inserted")


def _periodic_worker(spark: SparkSession, arguments: Arguments) -> bool:
    """Ingest newly landed responses, and run a whole refresh every few hours."""
    landing, scope = _resolve_landing(spark, arguments)
    results = worker.run_periodic_worker(
        landing,
        _open_store(spark, arguments),
        scope,
        arguments.turns,
        every_seconds=arguments.every,
        refresh_every=timedelta(hours=arguments.refresh_hours),
        retention_days=arguments.retention_days,
    )
    return all(result.report and result.report.succeeded for result in results)


def _monitor(spark: SparkSession, arguments: Arguments) -> None:
    """Keep a live table current from the landed responses."""
    predictions = collector.prediction_streams(*_resolve_landing(spark, arguments))
    MONITORS[arguments.table](
        predictions, _open_store(spark, arguments), arguments.every
    )


def _flush_visits(spark: SparkSession, arguments: Arguments) -> None:
    """Emit the visits that the closed_visits monitor still holds open."""
    closed_visits.flush(_open_store(spark, arguments))


def _import_logs(spark: SparkSession, arguments: Arguments) -> None:
    """Add existing raw tables to the store's logs. Importing them twice adds them twice."""
    _open_store(spark, arguments).import_logs(
        Dataset(spark, arguments.tables).raw_logs()
    )


def _load_timetables(spark: SparkSession, arguments: Arguments) -> None:
    """Load GTFS zip files, laid out as <zips>/<feed name>/*.zip."""
    archives = gtfs.read_archive_folder(spark, arguments.zips)
    _print_counts(
        timetables.load_timetables(_open_store(spark, arguments), archives), "loaded"
    )


def _build(spark: SparkSession, arguments: Arguments) -> bool:
    """Rebuild all marts in full from the archived and the retained rows, then check them."""
    store = _open_store(spark, arguments)
    return _report_checks(
        store, publish.build_and_check(store, retention.whole_logs(store))
    )


def _refresh(spark: SparkSession, arguments: Arguments) -> bool:
    """Quarantine bad rows, update the marts, check, export, archive and trim."""
    store = _open_store(spark, arguments)
    report = refresh.refresh(
        store, arguments.as_of, arguments.retention_days, arguments.quarantine
    )
    _print_counts(report.quarantined_rows, "quarantined")
    return _report_checks(store, report.verdict) and _report_retention(report.retention)


def _trim(spark: SparkSession, arguments: Arguments) -> bool:
    """Archive the expired raw rows and remove them from the logs."""
    cutoff = retention.retention_cutoff(arguments.as_of, arguments.retention_days)
    return _report_retention(
        retention.archive_and_trim(_open_store(spark, arguments), cutoff)
    )


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Merge the small files of the raw logs."""
    retention.compact_logs(_open_store(spark, arguments))


def _audit(spark: SparkSession, arguments: Arguments) -> None:
    """Show where the stored marts differ from a full rebuild, and the dates that need a backfill."""
    drift = materialize(audit.audit_marts(_open_store(spark, arguments)))
    _write_or_show(drift.where("NOT in_sync"), arguments)
    print("Dates to backfill:", *audit.dates_to_backfill(drift) or ["none"])


def _summarize(spark: SparkSession, arguments: Arguments) -> None:
    """Update the daily headway histograms and fleet sketches."""
    store = _open_store(spark, arguments)
    summaries.update_headway_summaries(store)
    summaries.update_fleet_summaries(store)


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Recompute a range of dates in the headway mart from the archived and the retained rows."""
    marts.backfill_headway_stats(
        _open_store(spark, arguments), None, arguments.first, arguments.last
    )


def _publish(spark: SparkSession, arguments: Arguments) -> bool:
    """Check the marts and, if they pass, export them."""
    store = _open_store(spark, arguments)
    passed = _report_checks(store, publish.publish(store))
    publish.export_manifest(store).show(truncate=False)
    return passed


def _status(spark: SparkSession, arguments: Arguments) -> None:
    """Count the rows of every table that a refresh maintains."""
    _open_store(spark, arguments).row_counts().show(truncate=False)


def _superseded(spark: SparkSession, arguments: Arguments) -> None:
    """List the folders that no table needs any more, for your clean-up to remove."""
    for folder in _open_store(spark, arguments).superseded_folders(
        timedelta(hours=arguments.grace_hours)
    ):
        print(folder)


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run Spark SQL on the store's raw logs, staging views, marts and timetables."""
    publish.expose_store(_open_store(spark, arguments))
    _write_or_show(spark.sql(arguments.statement), arguments)


def _catalog(spark: SparkSession, arguments: Arguments) -> None:
    """List the modes, routes, destinations and stops that the dashboard can show."""
    stats = publish.open_mart(spark, arguments.marts, "headway_stats")
    entries = dashboard.route_catalog(stats).join(
        dashboard.stop_catalog(stats), ["mode", "route"]
    )
    sort_columns = [
        f"{level}_position" for level in ("mode", "route", "destination", "stop")
    ]
    _write_or_show(entries.orderBy(sort_columns).drop(*sort_columns), arguments)


def _dashboard(spark: SparkSession, arguments: Arguments) -> None:
    """Show one stop's heatmap, summary and trend from a folder of marts or exports."""
    selection = dashboard.Selection(
        arguments.mode, arguments.route, arguments.destination, arguments.stop
    )
    filters = dashboard.Filters(
        arguments.window,
        arguments.days,
        arguments.as_of,
        arguments.trend_days,
        tuple(arguments.trend_hours),
    )
    stats = publish.open_mart(spark, arguments.marts, "headway_stats")
    _write_or_show(
        dashboard.build_panels(stats, selection, filters).orderBy("panel", "position"),
        arguments,
    )


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a named query on a folder of input tables."""
    _write_or_show(
        get_named_queries()[arguments.name](spark, arguments.tables), arguments
    )


def _open_store(spark: SparkSession, arguments: Arguments) -> Store:
    return Store(spark, arguments.store, arguments.exports, arguments.archive)


def _resolve_landing(
    spark: SparkSession, arguments: Arguments
) -> tuple[Dataset, Scope]:
    landing = Dataset(spark, arguments.landing, arguments.files_per_batch)
    tracked_stops = (
        spark.read.csv(arguments.places, header=True)
        if arguments.places
        else landing.table("tracked_stops")
    )
    return landing, Scope(tracked_stops, arguments.train_routes)


def _print_counts(counts: dict[str, int], action: str) -> None:
    for table, count in counts.items():
        print(f"{table}: {count} rows {action}")


def _report_checks(store: Store, result: publish.Verdict) -> bool:
    print(
        "All checks passed."
        if result.passed
        else f"Failed checks: {', '.join(result.blocked_by)}"
    )
    if any(check.bad_values for check in result.failures):
        quality.unaccepted_values(marts.build_staging_models(store.raw_logs())).show(
            truncate=False
        )
    return result.passed


def _report_retention(results: dict[str, retention.Retention]) -> bool:
    for table, result in results.items():
        summary = f"{result.archived_rows} rows archived, {result.deleted_rows} trimmed"
        print(f"{table}: {result.error or summary}")
    return not any(result.error for result in results.values())


def _write_or_show(df: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.rows, truncate=40)


def _build_shared_options() -> dict[str, argparse.ArgumentParser]:
    groups = defaultdict(lambda: argparse.ArgumentParser(add_help=False))

    add_option = groups["store"].add_argument
    add_option("--store", required=True, help="root folder of the store")
    add_option("--exports", help="export folder, if it is not within the store")
    add_option("--archive", help="archive folder, if it is not within the store")

    add_option = groups["landing"].add_argument
    add_option(
        "--landing",
        required=True,
        help="folder with the two tables of landed responses",
    )
    add_option(
        "--places",
        help="CSV file with mode and place_id; by default the landing folder's tracked_stops",
    )
    add_option(
        "--train-routes",
        nargs="*",
        default=TRACKED_TRAIN_ROUTES,
        help="routes to keep; none keeps all",
    )
    add_option(
        "--every",
        type=int,
        nargs="?",
        const=collector.POLL_SECONDS,
        metavar="SECONDS",
        help="keep running",
    )
    add_option(
        "--files-per-batch", type=int, help="most files of a feed to take in one batch"
    )

    add_option = groups["expiry"].add_argument
    add_option(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the operator's wall-clock time",
    )

    add_option = groups["retention"].add_argument
    add_option("--retention-days", type=int, default=retention.RETENTION_DAYS)

    add_option = groups["screening"].add_argument
    add_option(
        "--no-quarantine",
        dest="quarantine",
        action="store_false",
        help="let bad rows block the export",
    )

    add_option = groups["output"].add_argument
    add_option("--output", help="new folder to write the whole result to, as Parquet")
    add_option("--rows", type=int, default=200, help="rows to print otherwise")
    return dict(groups)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stopclock", description="Transit reliability analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    shared_options = _build_shared_options()

    def add_command(name: str, handler: Command, *groups: str) -> Callable:
        parents = [shared_options[group] for group in groups]
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_command("collect", _collect, "store", "landing")
    add_command("refresh", _refresh, "store", "expiry", "retention", "screening")
    add_command("trim", _trim, "store", "expiry", "retention")
    add_command("compact", _compact, "store")
    add_command("audit", _audit, "store", "output")
    add_command("flush-visits", _flush_visits, "store")
    add_command("summarize", _summarize, "store")
    add_command("build", _build, "store")
    add_command("publish", _publish, "store")
    add_command("status", _status, "store")

    add_option = add_command(
        "worker", _worker, "store", "landing", "retention", "screening"
    )
    add_option(
        "--publish-hours", type=float, default=0, help="least time between two exports"
    )

    add_option = add_command(
        "periodic-worker", _periodic_worker, "store", "landing", "retention"
    )
    add_option(
        "--refresh-hours", type=float, default=worker.REFRESH_EVERY / timedelta(hours=1)
    )
    add_option(
        "--turns",
        type=datetime.fromisoformat,
        nargs="+",
        help="refresh once as of each of these times instead",
    )

    add_option = add_command("monitor", _monitor, "store", "landing")
    add_option("table", choices=MONITORS)

    add_option = add_command("import-logs", _import_logs, "store")
    add_option("--tables", required=True, help="folder with the two raw tables")

    add_option = add_command("load-timetables", _load_timetables, "store")
    add_option(
        "--zips", required=True, help="folder with a subfolder of zip files per feed"
    )

    add_option = add_command("backfill", _backfill, "store")
    add_option("first", type=date.fromisoformat)
    add_option("last", type=date.fromisoformat)

    add_option = add_command("superseded", _superseded, "store")
    add_option(
        "--grace-hours",
        type=float,
        default=24,
        help="the longest that any reader or writer runs",
    )

    add_option = add_command("sql", _sql, "store", "output")
    add_option("statement")

    add_option = add_command("catalog", _catalog, "output")
    add_option(
        "--marts",
        required=True,
        help="a store's marts folder, an export folder, or plain Parquet",
    )

    add_option = add_command("dashboard", _dashboard, "output")
    for name in ("--marts", "--mode", "--route", "--destination", "--stop"):
        add_option(name, required=True)
    add_option("--window", choices=dashboard.TIME_WINDOWS, default="all_time")
    add_option("--days", choices=dashboard.DAY_TYPES, default="all_days")
    add_option("--as-of", type=date.fromisoformat, default=date.today())
    add_option(
        "--trend-days",
        type=int,
        nargs="*",
        default=(),
        help="days of the week, Sunday being 0",
    )
    add_option(
        "--trend-hours", type=int, nargs=2, default=(0, 23), metavar=("FIRST", "LAST")
    )

    add_option = add_command("query", _query, "output")
    add_option(
        "name", choices=get_named_queries(), metavar="name", help="one of: %(choices)s"
    )
    add_option("--tables", required=True, help="folder of input tables")
    return parser
