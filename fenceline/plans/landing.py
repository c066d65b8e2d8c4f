"""Route files from the mixed-source landing folder to the raw zone by file name."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when

from fenceline.functions.object_keys import (
    CSV_SUFFIX,
    LANDING,
    RAW,
    infer_landing_source,
    build_raw_key,
)
from fenceline.operators.frames import filter_not_null
from fenceline.plans.ingest import ingest_files
from fenceline.runtime.scratch import materialize
from fenceline.sources.folders import with_storable_flag
from fenceline.sources.uploads import UploadStore
from fenceline.storage.lake import Lake
from fenceline.storage.processed import file_id

logger = logging.getLogger(__name__)


def stage_and_ingest(lake: Lake, store: UploadStore) -> DataFrame:
    """Copy each file named `<source>_*.csv` to that source's raw folder in the lake, and ingest it as that source.

    The landing folder is not modified. Returns one row per landing key; the other columns are null
    if the key matches no source. A file whose `raw_key` is not a valid path is stored under the key's hash.
    """
    key, source = col("object_key"), col("source")
    listing = materialize(
        store.listing(LANDING).withColumn("source", infer_landing_source(key))
    )
    matched_files = filter_not_null(listing, "source").withColumn(
        "raw_key", build_raw_key(key, source)
    )
    fallback_key = concat(
        lit(RAW), source, lit("/"), file_id("raw_key"), lit(CSV_SUFFIX)
    )
    copy_key = when(col("storable"), col("raw_key")).otherwise(fallback_key)
    landing_files = materialize(
        with_storable_flag(matched_files, "raw_key").withColumn("copy_key", copy_key)
    )
    if renamed_count := landing_files.filter("NOT storable").count():
        logger.warning(
            "%d landed files have keys that cannot be paths, and are staged under their hash.",
            renamed_count,
        )

    sources = landing_files.selectExpr("copy_key AS object_key", "source")
    staged_files = store.copy_to(lake.uploads, landing_files).join(
        sources, "object_key"
    )
    counts = ingest_files(lake, lake.uploads, staged_files).select(
        key.alias("copy_key"), "record_count", "issues_count"
    )
    report = landing_files.join(counts, "copy_key").select(
        key, "raw_key", "record_count", "issues_count"
    )
    return listing.select(key, source).join(report, "object_key", "left")
