"""Small-file I/O and directory listings on any file system that Spark supports."""

import re
import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, including the scheme, so the path resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        return bool(self._system.globStatus(self._path(pattern)))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, directory: str) -> int:
        """Return the total size of a directory in bytes, including subdirectories."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )

    def parquet_columns(self, uri: str) -> list[str]:
        """Read the top-level column names from a Parquet file's footer."""
        path = self._path(getattr(self._jvm, "java.net.URI")(uri))
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        schema_text = (
            reader.readFooter(self._system.getConf(), path)
            .getFileMetaData()
            .getSchema()
            .toString()
        )
        return re.findall(
            r"^  \w+ \S+ (.+?)(?: \(.*\))?(?: = \d+)?(?:;| \{)$",
            schema_text,
            re.MULTILINE,
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        self.publish(path, text.encode())

    def publish(self, path: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Raises ``FileExistsError`` if ``path`` exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def remove_folder(self, directory: str) -> None:
        """Delete a directory recursively. Use only on scratch directories created by the current run."""
        self._system.delete(self._path(directory), True)
