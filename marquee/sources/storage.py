"""Reading and writing plain files from tasks, where Spark would put them.

Spark's readers and writers handle tables. Files that must keep their exact
bytes are read and written as streams through Arrow's file systems: local or
mounted folders, S3, Google and Azure storage, and HDFS where libhdfs is
installed. A path is first completed by the session's own settings, so that a
path without a scheme means the same place as it does to Spark.
"""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import SparkSession

SCHEMES = {"s3a": "s3", "s3n": "s3"}
"""Names that Hadoop gives to file systems which Arrow knows by another name."""


def complete_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host that Spark takes for it; local paths stay as they are."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    complete = system.makeQualified(hadoop).toString()
    return path if complete.startswith("file:") and path.startswith("/") else complete


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a complete path, and the path there."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), path
    if scheme in ("file", "dbfs"):
        local = re.sub("^//[^/]*", "", rest)
        return fs.LocalFileSystem(), local if scheme == "file" else f"/dbfs{local}"
    return fs.FileSystem.from_uri(f"{SCHEMES.get(scheme, scheme)}:{rest}")
