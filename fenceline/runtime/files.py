"""Writers and lightweight metadata operations for any file system accessible to the Spark session."""

import re
from collections.abc import Iterable
from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# On a local or mounted disk, Hadoop writes a hidden checksum file alongside every file, which doubles the
# cost of writing small files. These options disable checksums and have no effect on other file systems.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_COPY_BUFFER_BYTES = 2**20


def build_writer(rows: DataFrame, **options: str) -> DataFrameWriter:
    """Return a writer for `rows` configured with the library's common write options and the given options."""
    return rows.write.options(**_NO_CHECKSUM_OPTIONS, **options)


def escape_glob(path: str) -> str:
    """Escape a path for Spark's readers, which treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileEntry(NamedTuple):
    """The path and modification time of a file in a directory listing."""

    path: str
    modified_ms: int


class HadoopPath:
    """A path resolved with the session's Hadoop configuration (local, HDFS or an object store)."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self.path: JavaObject = self._hadoop.Path(path)
        self.file_system: JavaObject = self.path.getFileSystem(self._settings)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self.file_system.makeQualified(self.path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.file_system.exists(self.path)

    def has_files(self) -> bool:
        """Return whether the path is a file or contains a file at any depth."""
        return self.exists() and self.file_system.listFiles(self.path, True).hasNext()

    def has_folders(self) -> bool:
        """Return whether the path contains a subdirectory."""
        if not self.exists():
            return False
        entries = self.file_system.listStatusIterator(self.path)
        while entries.hasNext():
            if entries.next().isDirectory():
                return True
        return False

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self.file_system.mkdirs(self.path)

    def children(self, suffix: str) -> list[FileEntry]:
        """List non-hidden files whose names end in `suffix`, sorted by name. Intended for small directories."""
        entries = []
        for status in self.file_system.listStatus(self.path):
            path = status.getPath().toString()
            if (
                status.isFile()
                and path.endswith(suffix)
                and not path.rpartition("/")[2].startswith(("_", "."))
            ):
                entries.append(FileEntry(path, status.getModificationTime()))
        return sorted(entries)

    def first_line(self) -> str:
        """Return the first line of a UTF-8 file, or an empty string if the file is empty."""
        java_io = self._spark._jvm.java.io
        reader = java_io.BufferedReader(
            java_io.InputStreamReader(self.file_system.open(self.path), "UTF-8")
        )
        try:
            return reader.readLine() or ""
        finally:
            reader.close()

    def write_line(self, text: str) -> None:
        """Atomically overwrite the file with `text` and a newline. Readers never see a partial write."""
        temp_file = HadoopPath(self._spark, f"{self.path.toString()}.draft")
        stream = self.file_system.create(temp_file.path, True)
        try:
            stream.write(f"{text}\n".encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def write_joined(self, header: str, parts: Iterable[FileEntry]) -> None:
        """Overwrite the file with `header` followed by the concatenated `parts`, streamed through a small buffer."""
        copy_bytes = self._spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
        is_local_fs = self.file_system.getUri().getScheme() == "file"
        raw_fs = (
            self.file_system.getRawFileSystem() if is_local_fs else self.file_system
        )
        with closing(raw_fs.create(self.path, True)) as output_stream:
            output_stream.write(header.encode())
            for part in parts:
                with closing(
                    self.file_system.open(self._hadoop.Path(part.path))
                ) as input_stream:
                    copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)

    def move_to(self, target: "HadoopPath") -> None:
        """Rename this file to `target`, overwriting any existing file."""
        rename_enum = self._hadoop.Options.Rename
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self.file_system.getUri(), self._settings
        )
        context.rename(self.path, target.path, options)
