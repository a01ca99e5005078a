"""Helpers for small files on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory at a path or URI. Intended for metadata; table data always goes through Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._fs.exists(self._child(name))

    def has_folder(self, name: str) -> bool:
        """Return whether a directory with this name exists."""
        return (
            self.has(name) and self._fs.getFileStatus(self._child(name)).isDirectory()
        )

    def names(self, subdir: str = "") -> list[str]:
        """List the sorted entry names in this directory or `subdir`; empty if it does not exist."""
        path = self._child(subdir)
        if not self._fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in self._fs.listStatus(path))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Encode the text as UTF-8 and write it with `publish_bytes`."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raise `FileExistsError` rather than overwrite one."""
        target_path = self._child(name)
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")
