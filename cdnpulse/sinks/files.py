"""File-system calls made on the driver through Hadoop's FileSystem API:
listing names, existence tests and renames.  They touch metadata only; no
data passes through the driver."""

from __future__ import annotations

from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _path_class(jvm):
    """Hadoop's path class.  Finding it takes far longer than a rename."""
    return jvm.org.apache.hadoop.fs.Path


def _fs(spark: SparkSession, path: str):
    hpath = _path_class(spark.sparkContext._jvm)(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the plain files directly in ``folder`` (sorted), but for hidden
    ones, which Spark does not read."""
    if not exists(spark, folder):
        return []
    # All names come as one string; a call for each would take minutes in a
    # folder of some hundred thousand files.
    found = spark.read.schema("value string").text(folder)._jdf.inputFiles()
    joined = spark.sparkContext._jvm.org.apache.hadoop.util.StringUtils.join("\n", found)
    return sorted(unquote(path.rsplit("/", 1)[1]) for path in joined.split("\n") if path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, src = _fs(spark, source)
    if not fs.rename(src, _path_class(spark.sparkContext._jvm)(target)):
        raise OSError(f"could not rename {source} to {target}")


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern; none if nothing does."""
    fs, hpath = _fs(spark, pattern)
    return sorted(str(status.getPath()) for status in fs.globStatus(hpath) or [])
