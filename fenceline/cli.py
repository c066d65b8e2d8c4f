"""Ingest and analyze firewall, VPN and network-flow logs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from fenceline.operators.events import unify_logs
from fenceline.operators.frames import empty_dataframe
from fenceline.plans import ingest, landing, publish, upkeep, zones
from fenceline.registry import QUERIES
from fenceline.reports.exports import load_reports
from fenceline.reports.measures import dashboard_measures, headline_figures
from fenceline.runtime.session import build_session
from fenceline.schemas import SOURCES
from fenceline.sources.notices import stream_notice_files
from fenceline.sources.tables import TABLE_TYPES, read_table
from fenceline.storage.catalog import run_sql
from fenceline.storage.lake import Lake
from fenceline.streaming.ingest import ingest_from_notices, watch_raw_folder
from fenceline.streaming.runner import await_all
from fenceline.threats.incidents import detect_incidents

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show its result or write it as Parquet."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fenceline").setLevel(logging.INFO)
    result = run(build_session(args.master), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job or named query selected by the parsed arguments."""
    if args.command != "query":
        return args.job(Lake(spark, args.root, args.database), args)
    query = QUERIES[args.name]
    accepts_root = "root" in inspect.signature(query).parameters
    return (
        query(spark, args.data_dir, root=args.root)
        if accepts_root
        else query(spark, args.data_dir)
    )


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse command-line arguments."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    common_parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of the result to show"
    )
    common_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )
    parser = argparse.ArgumentParser(prog="fenceline", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    jobs = {
        "stage": _stage,
        "ingest": _ingest,
        "watch": _watch,
        "curate": _curate,
        "publish": _publish,
        "refresh": _refresh,
        "dashboard": _dashboard,
        "measures": _measures,
        "sql": _sql,
        "detect": _detect,
        "compact": _compact,
        "expire": _expire,
    }
    for name, job in jobs.items():
        command = commands.add_parser(
            name, parents=[common_parser], help=job.__doc__, description=job.__doc__
        )
        command.add_argument("root", help="the lake's folder or bucket")
        command.add_argument(
            "--database", help="the SQL database for the lake's tables"
        )
        command.set_defaults(job=job)
    ingest_mode = commands.choices["ingest"].add_mutually_exclusive_group()
    ingest_mode.add_argument(
        "--keys",
        nargs="+",
        help="ingest exactly these keys, even if they are unchanged",
    )
    ingest_mode.add_argument(
        "--rebuild",
        action="store_true",
        help="recreate the processed zone from all raw files",
    )
    commands.choices["watch"].add_argument(
        "notices", nargs="?", help="a folder that receives one JSON file per notice"
    )
    commands.choices["watch"].add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )
    for flag in ("--first-day", "--last-day"):
        commands.choices["measures"].add_argument(
            flag, type=date.fromisoformat, help="included; open by default"
        )
    commands.choices["measures"].add_argument(
        "--users", nargs="*", help="VPN users; everyone by default"
    )
    commands.choices["measures"].add_argument(
        "--exports", help="a folder of report files; the lake's by default"
    )
    commands.choices["sql"].add_argument("statement")
    commands.choices["detect"].add_argument(
        "--tables", help="a folder of input tables that has ip_verdicts"
    )
    commands.choices["compact"].add_argument(
        "--target-bytes", type=int, default=upkeep.TARGET_FILE_BYTES
    )
    commands.choices["expire"].add_argument(
        "keep_from", type=date.fromisoformat, help="the first date to keep"
    )

    query = commands.add_parser(
        "query",
        parents=[common_parser],
        help="Run a named query over a folder of tables.",
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of %(choices)s"
    )
    query.add_argument("data_dir", help="the folder of input tables")
    query.add_argument(
        "--root",
        help="the lake in which to keep what the query stores; temporary by default",
    )
    return parser.parse_args(argv)


def _stage(lake: Lake, _args: argparse.Namespace) -> DataFrame:
    """Copy the files in landing/ to their source's raw folder and ingest them."""
    return landing.stage_and_ingest(lake, lake.uploads)


def _ingest(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Ingest new or changed raw files."""
    if args.rebuild:
        ingest.rebuild(lake, lake.uploads)
    elif args.keys:
        ingest.ingest_raw_zone(lake, lake.uploads, args.keys)
    else:
        ingest.ingest_incremental(lake, lake.uploads)
    return _summarize_manifest(lake)


def _watch(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Ingest raw files as they arrive, either by watching raw/ or by consuming file notifications."""
    if args.notices:
        notifications = stream_notice_files(lake.spark, args.notices)
        await_all(
            ingest_from_notices(lake, lambda: lake.uploads, notifications, args.every)
        )
    else:
        await_all(watch_raw_folder(lake, args.every))
    return _summarize_manifest(lake)


def _curate(lake: Lake, _args: argparse.Namespace) -> DataFrame:
    """Update the date-partitioned Parquet tables from the processed zone."""
    for source in SOURCES:
        zones.curate_ingested(lake, source)
    return (
        unify_logs(lake.curated_logs())
        .groupBy("source")
        .agg(count("*").alias("records"))
    )


def _publish(lake: Lake, _args: argparse.Namespace) -> DataFrame:
    """Update the curated tables, export the nine reports from them and show the summary metrics."""
    return headline_figures(publish.publish_curated(lake))


def _refresh(lake: Lake, _args: argparse.Namespace) -> DataFrame:
    """Ingest, curate and publish new or changed data, and show the summary metrics."""
    return headline_figures(publish.refresh_reports(lake))


def _dashboard(lake: Lake, _args: argparse.Namespace) -> DataFrame:
    """Rebuild the processed zone, export the nine reports and show the summary metrics."""
    return publish.refresh_dashboard(lake)


def _measures(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Show the eight dashboard measures for the selected dates and users, using only the exported reports."""
    filters = lake.spark.range(1).select(
        col("id").alias("filter_id"),
        lit(args.first_day).cast("date").alias("first_day"),
        lit(args.last_day).cast("date").alias("last_day"),
        lit(args.users).cast("array<string>").alias("user_names"),
    )
    reports = load_reports(lake.spark, args.exports or lake.reports_folder)
    return dashboard_measures(reports, filters).drop("filter_id")


def _sql(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over firewall_logs, vpn_logs and vpc_flow_logs, or their Parquet versions <table>_by_date."""
    for source in zones.find_stale_sources(lake):
        logger.warning(
            "%s_by_date lacks the latest files; the curate command updates it.",
            source.log_table,
        )
    return run_sql(lake, args.statement)


def _detect(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Update the curated tables, run the detectors over them and show incidents by descending alert count."""
    zones.curate_stale_sources(lake)
    verdicts = empty_dataframe(lake.spark, TABLE_TYPES["ip_verdicts"])
    if args.tables:
        verdicts = read_table(lake.spark, args.tables, "ip_verdicts")
    return detect_incidents(lake, lake.curated_logs(), verdicts).orderBy(
        desc("alerts"), "ip", "first_time"
    )


def _compact(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Compact small files in the curated tables."""
    return upkeep.compact_curated(lake, args.target_bytes).orderBy(
        "source", "event_date"
    )


def _expire(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Replace expired records in the curated tables with hourly rollups."""
    upkeep.expire_curated(lake, args.keep_from)
    totals = (F.sum(name).alias(name) for name in ("expired_records", "kept_records"))
    return upkeep.hourly_history(lake).groupBy("source").agg(*totals)


def _summarize_manifest(lake: Lake) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("record_count", "issues_count"))
    return (
        lake.manifest.current()
        .groupBy("source", "status")
        .agg(count("*").alias("files"), *totals)
    )
