"""Select the latest version of files that were uploaded more than once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from fenceline.operators.joins import join_summary


def upload_order() -> Column:
    """Return the sort key that orders a file's uploads from earliest to latest."""
    return struct("uploaded_at", "upload_id")


def get_latest_per_key(df: DataFrame, order_by: Column, *measures: Column) -> DataFrame:
    """Return the latest row per `object_key` by `order_by`, with `measures` aggregated over all of the key's rows."""
    value_columns = [name for name in df.columns if name != "object_key"]
    latest = df.groupBy("object_key").agg(
        max_by(struct(*value_columns), order_by).alias("latest"), *measures
    )
    return latest.select("*", "latest.*").drop("latest")


def get_latest_uploads(uploads: DataFrame, *measures: Column) -> DataFrame:
    """Return the latest upload per `object_key`, with `measures` as in `get_latest_per_key`."""
    return get_latest_per_key(uploads, upload_order(), *measures)


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the records with the latest `uploaded_at` for each `file_key`."""
    version_keys = ("file_key", "uploaded_at")
    latest_versions = mark_latest_version(
        records.groupBy(*version_keys).count()
    ).filter("is_latest")
    return join_summary(records, latest_versions, version_keys, "left_semi")


def mark_latest_version(totals: DataFrame) -> DataFrame:
    """Add `is_latest` to aggregated rows. Each file must have few enough to fit in one window partition."""
    max_uploaded_at = F.max("uploaded_at").over(Window.partitionBy("file_key"))
    return totals.withColumn("is_latest", col("uploaded_at") == max_uploaded_at)
