"""Read input tables from a data folder, each a Parquet file or folder named `<table>.parquet`.

Schemas are declared, never inferred.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fenceline.operators.events import unify_logs
from fenceline.operators.normalize import to_typed_log
from fenceline.schemas import FIREWALL, SOURCES, SourceFrames, LogSource, to_ddl
from fenceline.sources.notices import NOTICE_TYPES
from fenceline.sources.uploads import UploadTable

TABLE_TYPES = {
    **{source.record_table: source.record_types for source in SOURCES},
    "firewall_reuploads": FIREWALL.record_types,
    "log_uploads": {
        "upload_id": "bigint",
        "object_key": "string",
        "uploaded_at": "timestamp_ntz",
        "content": "string",
    },
    "arrival_notices": NOTICE_TYPES,
    "ip_verdicts": {
        "ip": "string",
        "hostile": "boolean",
        "reviewed_at": "timestamp_ntz",
    },
    "dashboard_filters": {
        "filter_id": "bigint",
        "first_day": "date",
        "last_day": "date",
        "user_names": "array<string>",
    },
}

MAX_BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables declared in `TABLE_TYPES`."""
    return spark.read.schema(to_ddl(TABLE_TYPES[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a table's part files, processing any backlog in micro-batches of bounded size."""
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[table_name])).options(
        maxBytesPerTrigger=max_batch_bytes,
        # By default Spark skips files that are a week older than the newest one it has seen.
        maxFileAge="36500d",
    )
    # A file stream requires a folder or a glob; using a glob also supports single-file tables.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def read_uploads(spark: SparkSession, data_dir: str) -> UploadTable:
    """Read the `log_uploads` table as an upload store."""
    return UploadTable(read_table(spark, data_dir, "log_uploads"))


def read_records(
    spark: SparkSession, data_dir: str, sources: Iterable[LogSource] = SOURCES
) -> SourceFrames:
    """Read the raw records of each source."""
    return {
        source: read_table(spark, data_dir, source.record_table) for source in sources
    }


def read_log(spark: SparkSession, data_dir: str, source: LogSource) -> DataFrame:
    """Read one source's typed log. Column pruning means only the fields a query uses are read and normalized."""
    return to_typed_log(read_table(spark, data_dir, source.record_table), source)


def read_logs(
    spark: SparkSession, data_dir: str, sources: Iterable[LogSource] = SOURCES
) -> SourceFrames:
    """Read the typed log of each source."""
    return {source: read_log(spark, data_dir, source) for source in sources}


def read_events(
    spark: SparkSession, data_dir: str, sources: Iterable[LogSource] = SOURCES
) -> DataFrame:
    """Read the logs of several sources into a single events DataFrame."""
    return unify_logs(read_logs(spark, data_dir, sources))


def stream_log(spark: SparkSession, data_dir: str, source: LogSource) -> DataFrame:
    """Read one source's typed log as a stream."""
    return to_typed_log(stream_table(spark, data_dir, source.record_table), source)
