"""Uploads stored as files under a root folder or bucket.

Spark's built-in file sources would lose data here: they skip empty files and names that start with
an underscore, and they cannot take their input paths from a DataFrame. Instead, tasks list and read
the files directly and pass the text to the same parser used for the uploads table.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, isnull, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from fenceline.functions.numbers import total
from fenceline.functions.object_keys import (
    can_be_created,
    get_parent_prefixes,
    is_plain_path,
)
from fenceline.runtime.files import HadoopPath
from fenceline.runtime.scratch import materialize
from fenceline.runtime.session import small_arrow_batches
from fenceline.sources import folder_tasks

CHUNK_BYTES = 16 * 2**20
_CHUNKS_PER_TASK = 32

# Serialize the module with each task's closure, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(folder_tasks)


class UploadFolder:
    """An `uploads.UploadStore` backed by a file system.

    An upload is identified by the file's modification time and size. Keys that are not plain paths
    are treated as missing, so nothing outside the root is ever read.
    """

    def __init__(self, spark: SparkSession, root: str, piece_bytes: int = CHUNK_BYTES):
        self._spark = spark
        self._uri = HadoopPath(spark, root).uri()
        self._piece_bytes = piece_bytes

    def listing(self, zone: str) -> DataFrame:
        if not HadoopPath(self._spark, f"{self._uri}/{zone}").exists():
            # Treating a misconfigured root as empty would let a rebuild discard all data.
            raise FileNotFoundError(f"{self._uri} has no folder {zone}")
        entries = self._spark.sql(
            "SELECT :folder AS object_key, true AS is_folder",
            {"folder": zone.rstrip("/")},
        )
        # Expand the top two levels non-recursively, so that their subtrees are listed in parallel.
        for recursive in (False, False, True):
            entries = self._per_key(
                entries,
                folder_tasks.ENTRY_SCHEMA,
                folder_tasks.expand_folders,
                recursive,
            )
        return _to_listing(entries)

    def lookup(self, keys: DataFrame) -> DataFrame:
        safe_keys = keys.where(is_plain_path(col("object_key")))
        return _to_listing(
            self._per_key(safe_keys, folder_tasks.ENTRY_SCHEMA, folder_tasks.find_files)
        )

    def read(self, files: DataFrame, key_filter: Column) -> DataFrame:
        bytes_per_task = _CHUNKS_PER_TASK * self._piece_bytes
        is_large = col("size_bytes") > bytes_per_task
        size_stats = files.agg(
            total(when(~is_large, col("size_bytes"))), count_if(is_large)
        )
        small_file_bytes, large_file_count = size_stats.first()
        chunks = self._pieces(
            files.where(~is_large), small_file_bytes // bytes_per_task
        )
        if large_file_count:
            # A single task splits each large file, so rebalance its chunks to parse them across the cluster.
            large_file_chunks = self._pieces(files.where(is_large), large_file_count)
            chunks = chunks.union(
                large_file_chunks.hint("rebalance", "object_key", "rows_before")
            )
        return chunks

    def copy_to(self, folder: "UploadFolder", files: DataFrame) -> DataFrame:
        copies = files.selectExpr(
            "copy_key AS object_key", "object_key AS original_key"
        )
        return folder.put(copies.withColumn("original_root", lit(self._uri)))

    def put(self, files: DataFrame) -> DataFrame:
        """Write files and return their listing.

        `files` must have `object_key` and either `content` or both `original_root` and `original_key`.
        """
        with small_arrow_batches(files.sparkSession):
            return materialize(
                _to_listing(
                    self._per_key(
                        files, folder_tasks.ENTRY_SCHEMA, folder_tasks.put_files
                    )
                )
            )

    def _pieces(self, files: DataFrame, tasks: int) -> DataFrame:
        keys = files.select("source", "object_key", "uploaded_at")
        return self._per_key(
            keys,
            folder_tasks.CHUNK_SCHEMA,
            folder_tasks.read_files,
            self._piece_bytes,
            tasks=tasks,
        )

    def _per_key(
        self,
        df: DataFrame,
        schema: pa.Schema,
        task_fn: Callable,
        *args: object,
        tasks: int = 0,
    ) -> DataFrame:
        repartitioned = df.repartition(
            max(tasks, self._spark.sparkContext.defaultParallelism), "object_key"
        )
        output_schema = from_arrow_schema(schema, prefer_timestamp_ntz=True)
        return repartitioned.mapInArrow(
            partial(task_fn, self._uri, *args), output_schema
        )


def with_storable_flag(files: DataFrame, key_col: str) -> DataFrame:
    """Add `storable`: true if `key_col` is a valid file path and not a parent folder of another valid key."""
    is_creatable = can_be_created(col(key_col))
    folders = (
        files.where(is_creatable)
        .select(explode(get_parent_prefixes(col(key_col))).alias(key_col))
        .distinct()
    )
    flagged = files.join(folders.withColumn("is_folder", lit(True)), key_col, "left")
    return flagged.withColumn("storable", is_creatable & isnull("is_folder")).drop(
        "is_folder"
    )


def _to_listing(entries: DataFrame) -> DataFrame:
    return entries.where("NOT is_folder").selectExpr(
        "object_key",
        "modified_ns AS upload_id",
        "timestampadd(MICROSECOND, modified_ns div 1000, TIMESTAMP_NTZ '1970-01-01') AS uploaded_at",
        "size_bytes",
    )
