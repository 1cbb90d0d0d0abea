"""Helpers for paths and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A path to a file or directory, which may not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, relative_path: str = "") -> bool:
        return self._system.exists(self._path.suffix(f"/{relative_path}"))

    def children(self) -> list[str]:
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def extent(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of this location."""
        summary = self._system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def read_text(self, relative_path: str) -> str:
        stream = self._system.open(self._path.suffix(f"/{relative_path}"))
        with closing(stream):
            return bytes(stream.readAllBytes()).decode()

    def create(self, relative_path: str, text: str = "") -> None:
        """Write a new file, raising an error if it already exists."""
        stream = self._system.create(self._path.suffix(f"/{relative_path}"), False)
        with closing(stream):
            stream.write(text.encode())

    def absolute(self) -> str:
        """Return the absolute path, without the URI scheme or authority."""
        return self._system.makeQualified(self._path).toUri().getPath()


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a scan, without copying the list out of the JVM."""
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles()).toSeq()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
