"""Export and load reports in the dashboard's import format: CSV with a header and every value quoted."""

import csv
import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, bool_or, col, expr, inline, lit, when

from fenceline.functions.csv_text import BYTE_ORDER_MARK
from fenceline.operators.frames import union_all
from fenceline.reports.standard import REPORTS, ReportFrames, Report
from fenceline.runtime.concurrency import run_concurrently
from fenceline.runtime.files import FileEntry, HadoopPath, escape_glob, build_writer
from fenceline.runtime.scratch import Scratch
from fenceline.schemas import to_ddl
from fenceline.storage.processed import CSV_OPTIONS

# Each file is read by a single task, so this expression yields 1-based line numbers.
_LINE_NUMBER_EXPR = f"monotonically_increasing_id() % {2**33} + 1"
_CELL_KEY = ("report", "metric", "key1", "key2")


def export_reports(spark: SparkSession, reports: ReportFrames, folder: str) -> None:
    """Write each report to `<folder>/<name>.csv`. Existing exports are replaced only after all writes finish."""
    _export_files(
        spark, {f"{report.name}.csv": rows for report, rows in reports.items()}, folder
    )


def export_csv(rows: DataFrame, folder: str, filename: str) -> None:
    """Write `rows` to a single CSV file regardless of size, preserving row order.

    Tasks sort and write the part files in parallel. The parts are then concatenated, and the result
    replaces any existing file.
    """
    _export_files(rows.sparkSession, {filename: rows}, folder)


def load_reports(spark: SparkSession, folder: str) -> ReportFrames:
    """Load the standard reports from a folder's CSV files, matching on header only and applying each schema.

    Other files are ignored. If several files match the same report, the most recently modified is used.
    """
    by_header = {tuple(report.column_types): report for report in REPORTS}
    files_by_mtime = sorted(
        HadoopPath(spark, folder).children(".csv"), key=lambda entry: entry.modified_ms
    )
    paths = {
        by_header.get(_read_header(spark, entry.path)): entry.path
        for entry in files_by_mtime
    }
    # Files from other tools may use CRLF line endings, so let Spark detect the line separator.
    options = {name: value for name, value in CSV_OPTIONS.items() if name != "lineSep"}
    return {
        report: spark.read.schema(to_ddl(report.column_types))
        .options(**options)
        .csv(escape_glob(paths[report]))
        for report in REPORTS
        if report in paths
    }


def unpivot_exports(loaded_reports: ReportFrames) -> DataFrame:
    """Unpivot loaded reports to one row per CSV line and `metric`, with the line's 1-based `position`."""
    cells = unpivot_reports(loaded_reports, f"{_LINE_NUMBER_EXPR} AS position")
    return cells.select("report", "position", "metric", "key1", "key2", "value")


def unpivot_reports(reports: ReportFrames, *leading_exprs: str) -> DataFrame:
    """Unpivot reports to one row per report row and measure.

    The output columns are `leading_exprs`, `report`, `metric`, the keys cast to strings, and `value`.
    """
    combined = union_all(
        rows.selectExpr(*leading_exprs, *_long_form_exprs(report))
        for report, rows in reports.items()
    )
    cells = combined.selectExpr("*", "explode(cells) AS (metric, value)")
    return cells.select(*combined.columns[: len(leading_exprs)], *_CELL_KEY, "value")


def compare_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two outputs of `unpivot_reports`.

    Returns each cell's before and after values and its `change`: added, removed, same or changed.
    """
    is_later = col("is_later")
    value = col("value")
    value_before = F.max(when(~is_later, value))
    value_after = F.max(when(is_later, value))
    change = (
        when(bool_and(is_later), "added")
        .when(~bool_or(is_later), "removed")
        .when(value_before.eqNullSafe(value_after), "same")
        .otherwise("changed")
    )
    return (
        union_all(
            [
                before.withColumn("is_later", lit(False)),
                after.withColumn("is_later", lit(True)),
            ]
        )
        .groupBy(*_CELL_KEY)
        .agg(
            value_before.alias("value_before"),
            value_after.alias("value_after"),
            change.alias("change"),
        )
    )


def summarize_reports(reports: ReportFrames) -> DataFrame:
    """Compute control totals for each report's measures, to reconcile loaded reports with computed results."""
    return union_all(
        _summarize_report(report, rows) for report, rows in reports.items()
    )


def _export_files(
    spark: SparkSession, files: Mapping[str, DataFrame], folder: str
) -> None:
    with Scratch(spark, parent=folder) as scratch:
        run_concurrently(
            spark,
            (
                partial(_write_staging_file, rows, f"{scratch.path}/{name}")
                for name, rows in files.items()
            ),
        )
        for name in files:
            HadoopPath(spark, f"{scratch.path}/{name}").move_to(
                HadoopPath(spark, f"{folder}/{name}")
            )


def _write_staging_file(rows: DataFrame, path: str) -> None:
    spark = rows.sparkSession
    header = ",".join(f'"{column}"' for column in rows.columns)
    parts_dir = f"{path}.parts"
    build_writer(rows, **CSV_OPTIONS | {"quoteAll": "true", "header": "false"}).csv(
        parts_dir
    )
    sorted_parts = sorted(
        HadoopPath(spark, parts_dir).children(".csv"), key=_part_sort_key
    )
    HadoopPath(spark, path).write_joined(f"{header}\n", sorted_parts)


def _part_sort_key(part: FileEntry) -> tuple[int, ...]:
    """Return the task and file numbers as integers, since string order breaks once they exceed their zero padding."""
    return tuple(
        map(int, re.search(r"/part-(\d+)-[^/]*c(\d+)\.csv$", part.path).groups())
    )


def _read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    return tuple(
        next(
            csv.reader(
                [HadoopPath(spark, path).first_line().removeprefix(BYTE_ORDER_MARK)]
            )
        )
    )


def _long_form_exprs(report: Report) -> list[str]:
    key1, key2, *_ = *(f"`{key}`" for key in report.key_types), "NULL"
    map_entries = ", ".join(f"'{measure}', {measure}" for measure in report.measures)
    key_exprs = f"string({key1}) AS key1", f"string({key2}) AS key2"
    return [f"'{report.name}' AS report", *key_exprs, f"map({map_entries}) AS cells"]


def _summarize_report(report: Report, rows: DataFrame) -> DataFrame:
    any_null_key = " OR ".join(f"`{key}` IS NULL" for key in report.key_types)
    measures = (
        f"""struct('{report.name}' AS report, '{measure}' AS metric, count(*) AS row_count,
                   count_if({any_null_key}) AS null_keys, try_sum({measure}) AS total, max({measure}) AS largest)"""
        for measure in report.measures
    )
    return rows.agg(array(*map(expr, measures)).alias("measures")).select(
        inline("measures")
    )
