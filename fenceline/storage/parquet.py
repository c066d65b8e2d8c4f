"""A Parquet table with an explicit schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from fenceline.operators.frames import empty_dataframe
from fenceline.runtime.files import HadoopPath, escape_glob, build_writer
from fenceline.runtime.scratch import Scratch
from fenceline.runtime.session import scaled_listing_parallelism
from fenceline.schemas import to_ddl


class ParquetTable:
    """A directory of Parquet files that reads as empty until the first write."""

    def __init__(self, spark: SparkSession, path: str, column_types: Mapping[str, str]):
        self.spark = spark
        self.path = path
        self.column_types = column_types

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return HadoopPath(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        """Read the table's current files."""
        if not self.exists():
            return empty_dataframe(self.spark, self.column_types)
        return self._scan(self.path)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        self._writer(rows).option("partitionOverwriteMode", "static").parquet(
            self.path, mode="overwrite"
        )

    def append(self, rows: DataFrame) -> None:
        """Append `rows` to the table."""
        self._writer(rows).parquet(self.path, mode="append")

    def _scan(self, path: str) -> DataFrame:
        with scaled_listing_parallelism(self.spark):
            return self.spark.read.schema(to_ddl(self.column_types)).parquet(
                escape_glob(path)
            )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return build_writer(rows.select(*self.column_types))


class SingleFileTable(ParquetTable):
    """A small single-file table with atomic overwrites, so readers never see a partial write, even after a crash."""

    def overwrite(self, rows: DataFrame) -> None:
        with Scratch(self.spark, parent=self.path) as scratch:
            staging_path = f"{scratch.path}/draft"
            self._writer(rows.coalesce(1)).parquet(staging_path)
            (part_file,) = HadoopPath(self.spark, staging_path).children(".parquet")
            HadoopPath(self.spark, part_file.path).move_to(
                HadoopPath(self.spark, f"{self.path}/rows.parquet")
            )
