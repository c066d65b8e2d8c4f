"""The directory layout of a data lake.

landing/                 files from mixed sources, waiting to be staged
raw/                     input CSV files
processed/<source>/      normalized CSV, one directory per input file
manifest/                files ingested by each run, with counts and sample issues
curated/<source>/        Parquet logs partitioned by event date
reports/                 exported standard reports
summaries/, models/      daily sketches, and holdout metrics for each model
rejected/                notices with no file key, and notified keys that are not valid paths
live/, checkpoints/      streaming output tables and their checkpoints
"""

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import SparkSession

from fenceline.runtime.files import HadoopPath
from fenceline.runtime.scratch import Scratch
from fenceline.schemas import SOURCES, SourceFrames, LogSource
from fenceline.sources.folders import UploadFolder
from fenceline.storage.curated import CuratedTable
from fenceline.storage.dated import DatePartitionedTable
from fenceline.storage.keyed import KeyedTable
from fenceline.storage.manifest import Manifest
from fenceline.storage.parquet import ParquetTable
from fenceline.storage.processed import ProcessedTable

DEFAULT_DATABASE = "fenceline"
# Zones where a job may overwrite the output of an earlier job.
OUTPUT_ZONES = (
    "processed",
    "manifest",
    "curated",
    "reports",
    "summaries",
    "models",
    "live",
)
MARKER = "_FENCELINE"


class Lake:
    """A data lake's root directory and the SQL database that exposes it.

    Without a `root`, the lake is temporary: it gets a new scratch directory and a unique database
    name, and lasts until the application exits. Each table supports only one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        if database is not None and not database.isidentifier():
            raise ValueError(
                f"A database name may hold only letters, digits and underscores: {database!r}"
            )
        self.spark = spark
        self.root = HadoopPath(spark, root or Scratch(spark).path).uri().rstrip("/")
        self.database = database or (
            DEFAULT_DATABASE if root else f"{DEFAULT_DATABASE}_{uuid4().hex}"
        )
        if root:
            self._claim()

    def path(self, name: str) -> str:
        """Return the full path of `name` under the root."""
        return f"{self.root}/{name}"

    @property
    def uploads(self) -> UploadFolder:
        """The files in the lake's own landing and raw zones."""
        return UploadFolder(self.spark, self.root)

    @property
    def manifest(self) -> Manifest:
        """The manifest of ingested files."""
        return Manifest(self.spark, self.path("manifest"))

    @property
    def reports_folder(self) -> str:
        """The export directory for the standard reports."""
        return self.path("reports")

    def processed(self, source: LogSource) -> ProcessedTable:
        """Return the source's processed CSV table, partitioned by input file."""
        return ProcessedTable(
            self.spark, self.path(f"processed/{source.name}"), source, self.database
        )

    def curated(self, source: LogSource) -> CuratedTable:
        """Return the source's curated Parquet table, partitioned by date."""
        return CuratedTable(
            self.spark, self.path(f"curated/{source.name}"), source.log_types
        )

    def processed_logs(self) -> SourceFrames:
        """Read every source's log from the processed zone."""
        return {source: self.processed(source).read() for source in SOURCES}

    def curated_logs(self) -> SourceFrames:
        """Read every source's log from the curated zone."""
        return {source: self.curated(source).read() for source in SOURCES}

    def table(self, name: str, column_types: Mapping[str, str]) -> ParquetTable:
        """Return the Parquet table at `name` under the root."""
        return ParquetTable(self.spark, self.path(name), column_types)

    def dated_table(
        self,
        name: str,
        column_types: Mapping[str, str],
        clustered_by: Sequence[str] = (),
    ) -> DatePartitionedTable:
        """Return the date-partitioned table at `name` under the root."""
        return DatePartitionedTable(
            self.spark, self.path(name), column_types, clustered_by
        )

    def keyed_table(
        self, name: str, column_types: Mapping[str, str], *keys: str
    ) -> KeyedTable:
        """Return the streaming upsert table at `name` under the root, keyed by `event_date` and `keys`."""
        return KeyedTable(
            self.spark, self.path(name), {**column_types, "event_date": "date"}, keys
        )

    def _claim(self) -> None:
        """Write the lake marker on first use. Fail if an output zone already has files that jobs could overwrite."""
        marker = HadoopPath(self.spark, self.path(MARKER))
        if marker.exists():
            return
        nonempty_zones = [
            zone
            for zone in OUTPUT_ZONES
            if HadoopPath(self.spark, self.path(zone)).has_files()
        ]
        if nonempty_zones:
            raise FileExistsError(
                f"{self.root} is not a lake yet but already has files in: {', '.join(nonempty_zones)}"
            )
        marker.write_line("This folder is a Fenceline lake.")
