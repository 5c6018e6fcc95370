"""File system helpers for any Hadoop-compatible storage that Spark can access."""

import re
import uuid

from pyspark.sql import SparkSession

# Success markers and checksum files that Spark writes alongside data files.
_METADATA_FILE_PATTERN = re.compile(r"/(_SUCCESS|\.[^/]*\.crc)$")


class Folder:
    """A directory on one of the session's Hadoop file systems. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self.hadoop_path(path)
        self.file_system = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self.file_system.makeQualified(location).toString()

    def path_of(self, name: str) -> str:
        """Return the full path of an entry. In all methods, `name` may be a nested path."""
        return f"{self.path}/{name}"

    def create(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self.file_system.mkdirs(self.hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self.file_system.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        location = self.hadoop_path(self.path)
        if not self.file_system.exists(location):
            return []
        return sorted(
            status.getPath().getName()
            for status in self.file_system.listStatus(location)
        )

    def files(self, pattern: str = "", recursive: bool = False) -> dict[str, int]:
        """Map the full path of each matching file to its size, excluding markers and checksums.

        Without a pattern, the directory's own path is used as the glob. With `recursive`, files
        at any depth under matching directories are included.
        """
        sizes = {}
        pending = list(self.file_system.globStatus(self._entry(pattern)) or [])
        while pending:
            status = pending.pop()
            if status.isFile():
                sizes[status.getPath().toString()] = status.getLen()
            elif recursive:
                pending.extend(self.file_system.listStatus(status.getPath()))
        return {
            path: sizes[path]
            for path in sorted(sizes)
            if not _METADATA_FILE_PATTERN.search(path)
        }

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self.file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        if not self.file_system.rename(self._draft(name, text), self._entry(name)):
            raise OSError(f"could not create {self.path_of(name)}")

    def update_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file. Readers never see partial content."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        temp_path = self._draft(name, text)
        hadoop.FileUtil.rename(self.file_system, temp_path, self._entry(name), options)
        # On the local file system, this rename leaves the temp file's checksum behind.
        self.file_system.delete(temp_path, False)

    def _draft(self, name: str, text: str):
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path

    def _entry(self, name: str):
        return self.hadoop_path(self.path_of(name))
