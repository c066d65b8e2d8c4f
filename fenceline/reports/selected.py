"""Compute the nine standard reports for multiple date selections at once.

All measures are additive, so each report is pre-aggregated once per date, regardless of the number
of selections, and then summed over each selection's dates. Rows are partitioned by key before they
are replicated per selection. Skew is bounded because even a hot key has only one row per date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, try_sum, unix_date

from fenceline.operators.frames import union_all
from fenceline.operators.joins import join_low_cardinality
from fenceline.operators.ranking import descending_order
from fenceline.operators.selections import join_date_selections
from fenceline.reports.standard import (
    RANKINGS,
    REPORTS,
    DEFAULT_TOP_N,
    ReportFrames,
    Report,
)
from fenceline.runtime.scratch import materialize
from fenceline.schemas import SourceFrames
from fenceline.storage.dated import date_key, date_filter

# Epoch days are signed 32-bit integers, so this value cannot collide with a real date.
_NULL_DATE_SENTINEL = 2**31


def reports_by_selection(logs: SourceFrames, selections: DataFrame) -> ReportFrames:
    """Return each report with a leading `filter_id` column. Dates outside all selections are not read.

    Rankings are computed per selection. Records without a valid timestamp count only in unbounded selections.
    """
    dates = (
        union_all(log.select("event_date") for log in logs.values())
        .distinct()
        .withColumn("date", date_key())
    )
    epoch_day = coalesce(unix_date("event_date"), lit(_NULL_DATE_SENTINEL)).alias(
        "date_number"
    )
    selected_dates = materialize(
        join_date_selections(dates, selections)
        .filter("date IS NOT NULL")
        .select("filter_id", "date", epoch_day)
    )
    selections_per_date = dict(selected_dates.groupBy("date").count().collect())

    def compute_report(report: Report) -> DataFrame:
        keys = list(report.key_types)
        no_limit_kwargs = {"n": None} if report in RANKINGS else {}
        daily = report.compute(
            logs[report.source].filter(date_filter(selections_per_date)),
            by=["event_date"],
            **no_limit_kwargs
        )
        totals = (
            join_low_cardinality(
                daily.select("*", epoch_day),
                selected_dates,
                sum(selections_per_date.values()),
                ["date_number"],
                keys,
            )
            .groupBy("filter_id", *keys)
            .agg(*(try_sum(measure).alias(measure) for measure in report.measures))
        )
        return _top_n_per_selection(totals, report) if report in RANKINGS else totals

    return {report: compute_report(report) for report in REPORTS}


def _top_n_per_selection(df: DataFrame, report: Report) -> DataFrame:
    """Keep the top N rows per selection. Spark also applies the limit in each task before the shuffle."""
    window = Window.partitionBy("filter_id").orderBy(
        *descending_order(*report.measures, *report.key_types)
    )
    return (
        df.withColumn("place", row_number().over(window))
        .filter(col("place") <= DEFAULT_TOP_N)
        .drop("place")
    )
