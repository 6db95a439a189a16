"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through Hadoop with the session's credentials. Never deletes files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str) -> bool:
        """Return whether this directory contains a file or subdirectory called `name`."""
        return self._fs.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match `pattern`."""
        depth = pattern.count("/") + 1
        paths = (
            entry.getPath().toString()
            for entry in self._fs.globStatus(self._child(pattern))
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"could not create {self.path}/{name}")

    def claim(self, name: str) -> bool:
        """Create an empty marker file; return False if it already exists."""
        return self._fs.createNewFile(self._child(name))

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
