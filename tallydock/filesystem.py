"""Hadoop file system operations that the DataFrame API lacks. They transfer no table data."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on any file system that Spark can access. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(location)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._fs.makeQualified(root).toString().rstrip("/")

    def uri(self, relative_path: str) -> str:
        return f"{self.location}/{relative_path}"

    def make(self, relative_path: str) -> None:
        self._fs.mkdirs(self._path(relative_path))

    def exists(self, relative_path: str) -> bool:
        return self._fs.exists(self._path(relative_path))

    def count_children(self, relative_path: str) -> int:
        path = self._path(relative_path)
        return len(self._fs.listStatus(path)) if self._fs.exists(path) else 0

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        return len(self._glob(pattern))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._glob(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def size(self, relative_path: str) -> int:
        return self._fs.getContentSummary(self._path(relative_path)).getLength()

    def read_text(self, relative_path: str) -> str:
        stream = self._fs.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        self.write_bytes(relative_path, text.encode())

    def write_bytes(self, relative_path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path(relative_path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> bool:
        self._fs.mkdirs(self._path(target).getParent())
        return self._fs.rename(self._path(source), self._path(target))

    def discard(self, relative_path: str) -> None:
        """Delete a uniquely named subdirectory that the caller created in this run."""
        self._fs.delete(self._path(relative_path), True)

    def discard_at_exit(self, relative_path: str) -> None:
        """Like :meth:`discard`, but deferred until the Spark application exits."""
        self._fs.deleteOnExit(self._path(relative_path))

    def _path(self, relative_path: str):
        return self._path_class(self.uri(relative_path))

    def _glob(self, pattern: str):
        glob = self._path_class(f"{escape_glob(self.location)}/{pattern}")
        return self._fs.globStatus(glob) or []


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the input file URIs of ``df`` in a ``value`` column, without leaving the JVM."""
    jvm, spark = df.sparkSession._jvm, df.sparkSession
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(spark._jsparkSession.createDataset(uris, encoder).toDF(), spark)


def list_hidden_files(spark: SparkSession, locations: Iterable[str]) -> list[str]:
    """List the files under ``locations`` that Spark skips as hidden, such as ``_late.csv``.

    Files that are meant to be skipped are excluded: markers without an extension, such as
    ``_SUCCESS``, and in-progress files that are dot-prefixed or inside a hidden directory.
    """
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    paths = []
    with ThreadPoolExecutor() as pool:
        for prefix in locations:
            fs, has_more = path_class(prefix).getFileSystem(hadoop_conf), True
            while has_more:
                # Each glob traverses all parent directories, so search two levels concurrently.
                next_prefix = f"{prefix}/[^_.]*/[^_.]*"
                globs = map(
                    path_class, (f"{prefix}/_*.*", f"{prefix}/[^_.]*/_*.*", next_prefix)
                )
                direct, nested, deeper = (
                    result or [] for result in pool.map(fs.globStatus, globs)
                )
                paths += [
                    s.getPath().toString() for s in (*direct, *nested) if s.isFile()
                ]
                prefix, has_more = next_prefix, bool(deeper)
    return paths


def supports_non_ascii_filenames(spark: SparkSession) -> bool:
    """Check for a UTF-8 locale, without which Java silently skips non-ASCII local file names."""
    return spark._jvm.java.lang.System.getProperty("sun.jnu.encoding") == "UTF-8"


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob syntax."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)
