"""The processed zone: each source's log as CSV with headers, one partition directory per input file.

Partitioning by file lets a re-upload replace that file's rows without affecting any others.
"""

from collections.abc import Iterable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    lit,
    sha2,
    struct,
    substring,
    to_csv,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fenceline.operators.frames import empty_dataframe
from fenceline.operators.joins import join_summary
from fenceline.operators.normalize import with_event_time
from fenceline.runtime.files import HadoopPath, escape_glob, build_writer
from fenceline.runtime.scratch import Scratch
from fenceline.runtime.session import scaled_listing_parallelism, small_arrow_batches
from fenceline.schemas import SOURCES, LogSource, to_ddl
from fenceline.storage import processed_tasks

cloudpickle.register_pickle_by_value(processed_tasks)

ROWS_PER_PIECE = 200_000

# Standard CSV that round-trips any text. Spark's defaults trim values, escape with a backslash
# and drop a NUL character next to a quote.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def file_id(file_key: Column | str) -> Column:
    """Hash a file key into its partition value. Raw keys may be too long or unsafe for a file system."""
    return substring(sha2(file_key, 256), 1, 32)


def write_pieces(lines: DataFrame, zone_path: str, sample_size: int = 0) -> DataFrame:
    """Return write stats per `piece` in `lines`. Evaluating the result writes the part files under `zone_path`.

    Tasks write directly to the final paths, avoiding a per-file commit step. Each piece's lines must
    be contiguous. For each input file, the first line of one piece lists `all_pieces`, which is used
    to detect stale part files from earlier versions. It may be null if there are no earlier versions.
    """
    headers = {
        source.name: ",".join(source.processed_types) + "\n" for source in SOURCES
    }
    folder = concat("source", lit("/file_id="), "file_id").alias("folder")
    rows = lines.select(
        folder,
        "object_key",
        "piece",
        "all_pieces",
        "row_num",
        "line",
        "missing",
        "refused",
    )
    write_partition = partial(
        processed_tasks.write_pieces, zone_path, headers, sample_size
    )
    return rows.mapInArrow(
        write_partition, from_arrow_schema(processed_tasks.WRITE_STATS_SCHEMA)
    )


def csv_line(values: Iterable[Column | str]) -> Column:
    """Serialize `values` to a newline-terminated CSV line, as bytes."""
    return concat(to_csv(struct(*values), CSV_OPTIONS), lit("\n")).cast("binary")


class ProcessedTable:
    """One source's CSV table in the processed zone."""

    def __init__(
        self, spark: SparkSession, path: str, source: LogSource, database: str
    ):
        self.spark = spark
        self.path = path
        self.source = source
        self.sql_name = f"{database}.{source.log_table}"

    def read(self) -> DataFrame:
        """Read the processed log."""
        return self._scan().drop("file_id")

    def read_files(self, files: DataFrame) -> DataFrame:
        """Read the rows for each `file_key`. Partitions are pruned if `files` is small enough to broadcast."""
        file_ids = files.select(file_id("file_key").alias("file_id"))
        return self._scan().join(file_ids, "file_id", "left_semi").drop("file_id")

    def clear(self) -> None:
        """Truncate the table, keeping its directory."""
        empty_df = empty_dataframe(self.spark, {"line": "string", "file_id": "string"})
        build_writer(empty_df, partitionOverwriteMode="static").partitionBy(
            "file_id"
        ).csv(self.path, mode="overwrite")
        self.refresh()

    def overwrite(self, log: DataFrame) -> None:
        """Overwrite the entire table with `log`. The directory remains even if there are no rows."""
        self.clear()
        self.replace_files(log)

    def replace_files(self, log: DataFrame) -> None:
        """Overwrite the partition of each input file in `log`. Large files are split across several tasks."""
        piece = expr(f"nvl(row_num div {ROWS_PER_PIECE}, 0)")
        rows = log.withColumns(
            {"object_key": coalesce("file_key", lit("")), "piece": piece}
        )
        values = (
            col(name).cast("string") if name == "uploaded_at" else name
            for name in self.source.processed_types
        )
        line_columns = {
            "source": lit(self.source.name),
            "file_id": file_id("object_key"),
            "line": csv_line(values),
            "missing": array().cast("array<int>"),
            "refused": lit(False),
        }
        with Scratch(self.spark) as scratch, small_arrow_batches(log.sparkSession):
            lines = (
                self._with_all_pieces(rows, scratch)
                .repartition("object_key", "piece")
                .sortWithinPartitions("object_key", "piece", "row_num")
                .withColumns(line_columns)
            )
            write_pieces(lines, self.path.rpartition("/")[0]).write.save(
                format="noop", mode="append"
            )
        self.refresh()

    def refresh(self) -> None:
        """Refresh the catalog table's cached file listing, if the table is registered."""
        if self.spark.catalog.tableExists(self.sql_name):
            with scaled_listing_parallelism(self.spark):
                self.spark.catalog.refreshTable(self.sql_name)

    def _with_all_pieces(self, rows: DataFrame, scratch: Scratch) -> DataFrame:
        """Add `all_pieces`. This costs an extra pass over `rows`, so it stays null if there is no earlier output."""
        if not HadoopPath(self.spark, self.path).has_folders():
            return rows.withColumn("all_pieces", lit(None).cast("array<bigint>"))
        first_row = F.min(struct("piece", "row_num")).alias("first_row")
        pieces = collect_set("piece").alias("pieces")
        count = F.count("*").alias("count")
        file_summary = rows.groupBy("object_key").agg(first_row, pieces, count)
        joined = join_summary(rows, file_summary, ["object_key"], scratch=scratch)
        return joined.withColumn(
            "all_pieces", expr("if(struct(piece, row_num) = first_row, pieces, NULL)")
        )

    def _scan(self) -> DataFrame:
        stored_types = {**self.source.processed_types, "file_id": "string"}
        if not HadoopPath(self.spark, self.path).exists():
            return with_event_time(empty_dataframe(self.spark, stored_types))
        with scaled_listing_parallelism(self.spark):
            rows = (
                self.spark.read.schema(to_ddl(stored_types))
                .options(**CSV_OPTIONS)
                .csv(escape_glob(self.path))
            )
        # The CSV reader parses empty strings as null, which is correct for every column except `file_key`.
        return with_event_time(rows.fillna({"file_key": ""}))
