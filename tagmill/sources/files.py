"""Small-file I/O and directory listing on any file system accessible to the Spark session."""

import re
import uuid

from pyspark.sql import SparkSession


def as_pattern(path: str) -> str:
    """Escape glob characters in a path, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop
        self._hadoop_path = self._hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether this location, or the named child path, exists."""
        return self._fs.exists(self._below(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match the pattern."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._below(pattern))
        if not statuses:
            return []
        # Fetch the paths from the JVM as a single string to avoid one Py4J call per path.
        paths = self._hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self.spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\0")
        )

    def make_folder(self, name: str) -> None:
        """Create a subdirectory, including any missing parents."""
        self._fs.mkdirs(self._below(name))

    def rename(self, src: str, dst: str) -> None:
        """Rename a child path. The destination must not exist."""
        if self.exists(dst) or not self._fs.rename(self._below(src), self._below(dst)):
            raise OSError(f"cannot rename {src} to {dst} in {self.path}")

    def remove(self, name: str = "") -> None:
        """Recursively delete this location or a child path. Use only on paths this job created."""
        self._fs.delete(self._below(name), True)

    def read_text(self, name: str = "") -> str:
        """Read a small UTF-8 file at this location or at the named child path."""
        if not self.exists(name):
            raise FileNotFoundError(self._below(name).toString())
        stream = self._fs.open(self._below(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file in this directory."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._below(temp_name), False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _below(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
