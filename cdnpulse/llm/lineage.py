"""Bounds for jobs over whole texts: what a lost executor costs, and how much text
a task holds at once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cdnpulse.session import work_root

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder that
    ``spark.checkpoint.dir`` names; later reads do not recompute it.

    Its shuffle files are removed at once.  Otherwise those of a whole chain of
    such tables pile up until the session's next garbage collection."""
    spark = df.sparkSession
    work_root(spark)
    with without_shuffle_files(spark):
        return df.select("*").checkpoint()


@contextmanager
def without_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Tables defined and computed in here leave no shuffle files behind."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def bound_batches(spark: SparkSession) -> None:
    """Limit the batches that Spark hands to Python by their bytes, not by rows
    alone, since texts can be long.  A limit set for the session stays."""
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")
