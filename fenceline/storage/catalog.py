"""Register stored logs as external SQL tables, such as `firewall_logs`, without moving any data."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline

from fenceline.operators.frames import union_all
from fenceline.operators.normalize import with_event_time
from fenceline.runtime.concurrency import run_concurrently
from fenceline.runtime.files import HadoopPath
from fenceline.runtime.session import scaled_listing_parallelism
from fenceline.schemas import AUDIT_TYPES, SOURCES, SourceFrames, LogSource, to_ddl
from fenceline.storage.lake import Lake
from fenceline.storage.processed import CSV_OPTIONS

# Treat a table's location as a literal path, even if it contains glob characters.
_LITERAL_PATH = {"__globPaths__": "false"}
# Skip partition discovery on the per-file folders, so the catalog need not track millions of partitions.
_PROCESSED_OPTIONS = {**CSV_OPTIONS, **_LITERAL_PATH, "recursiveFileLookup": "true"}


def register_tables(lake: Lake) -> SourceFrames:
    """Create a table over each processed folder if none exists, and return the logs read from the tables.

    A session from `build_session` lists the folders on every query, so it sees files from any writer.
    In other sessions, the tables are refreshed by the library's own writes and by `run_sql`.
    """
    _create_database(lake)

    def register_log(source: LogSource) -> DataFrame:
        table = lake.processed(source)
        _register_table(
            lake,
            table.sql_name,
            table.path,
            source.processed_types,
            f"csv {_options_clause(_PROCESSED_OPTIONS)}",
        )
        return with_event_time(lake.spark.table(table.sql_name))

    with scaled_listing_parallelism(lake.spark):
        logs = run_concurrently(
            lake.spark, (partial(register_log, source) for source in SOURCES)
        )
    return dict(zip(SOURCES, logs, strict=True))


def register_curated(lake: Lake, source: LogSource) -> DataFrame:
    """Create a partitioned table over a curated log if none exists, recover its partitions and read it."""
    table_name = f"{lake.database}.{source.log_table}_by_date"
    table = lake.curated(source)
    _create_database(lake)
    using_clause = (
        f"parquet {_options_clause(_LITERAL_PATH)} PARTITIONED BY (event_date)"
    )
    _register_table(lake, table_name, table.path, table.column_types, using_clause)
    lake.spark.catalog.recoverPartitions(table_name)
    return lake.spark.table(table_name)


def register_curated_logs(lake: Lake) -> SourceFrames:
    """Run `register_curated` for every source."""
    logs = run_concurrently(
        lake.spark, (partial(register_curated, lake, source) for source in SOURCES)
    )
    return dict(zip(SOURCES, logs, strict=True))


def run_sql(lake: Lake, statement: str) -> DataFrame:
    """Run Spark SQL in the lake's database, after registering or refreshing its six tables."""
    register_tables(lake)
    register_curated_logs(lake)
    catalog = lake.spark.catalog
    previous_database = catalog.currentDatabase()
    catalog.setCurrentDatabase(lake.database)
    try:
        return lake.spark.sql(statement)
    finally:
        catalog.setCurrentDatabase(previous_database)


def describe_tables(tables: SourceFrames) -> DataFrame:
    """Return catalog metadata for the log columns of registered tables, with row and non-null counts."""
    return union_all(_describe_table(table, source) for source, table in tables.items())


def _create_database(lake: Lake) -> None:
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {lake.database} LOCATION {_quote_literal(lake.path('catalog'))}"
    )


def _register_table(
    lake: Lake,
    table_name: str,
    path: str,
    column_types: Mapping[str, str],
    using_clause: str,
) -> None:
    spark = lake.spark
    comment = f"Log files in {path}"
    if not spark.catalog.tableExists(table_name):
        HadoopPath(spark, path).make_folder()
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({to_ddl(column_types)})
                USING {using_clause} LOCATION {_quote_literal(path)} COMMENT {_quote_literal(comment)}"""
        )
    elif spark.catalog.getTable(table_name).description == comment:
        spark.catalog.refreshTable(table_name)
    else:
        raise ValueError(
            f"{table_name} exists but does not belong to {lake.root}; choose another database."
        )


def _options_clause(options: Mapping[str, str]) -> str:
    options_sql = ", ".join(
        f"{_quote_literal(name)} {_quote_literal(value)}"
        for name, value in options.items()
    )
    return f"OPTIONS ({options_sql})"


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _describe_table(table: DataFrame, source: LogSource) -> DataFrame:
    column_stats = (
        f"""struct('{source.log_table}' AS table_name, '{name}' AS column_name, {position} AS position,
                   '{sql_type}' AS data_type, count(*) AS row_count, count(`{name}`) AS non_null)"""
        for position, (name, sql_type) in enumerate(table.dtypes, start=1)
        if name in source.fields or name in AUDIT_TYPES
    )
    return table.agg(array(*map(expr, column_stats)).alias("columns")).select(
        inline("columns")
    )
