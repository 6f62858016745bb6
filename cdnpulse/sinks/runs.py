"""The list of finished runs.

A run is one batch over log files or one micro-batch of a message topic.  It is
added to the list, in one small file, after all of its output is written; readers
take rows of listed runs only, so what a stopped run has left behind is never seen.
For a micro-batch the list also holds the offsets it covered.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnpulse.operators.lookups import sized_broadcast
from cdnpulse.sinks.files import exists

RUN_SCHEMA = ("batch_id string, group_id string, topic string, partition int, first_offset bigint, "
              "offset bigint, saved_at timestamp_ntz")
# The finished runs that a reader matches are broadcast up to this many.
MAX_BROADCAST_RUNS = 1_000_000


def read_runs(spark: SparkSession, table: str) -> DataFrame:
    """All entries of the list; ``offset`` is the next one to read."""
    if not exists(spark, table):
        return spark.createDataFrame([], RUN_SCHEMA)
    return spark.read.schema(RUN_SCHEMA).parquet(table)


def finished_runs(spark: SparkSession, table: str) -> DataFrame:
    """``batch_id`` of every finished run."""
    return read_runs(spark, table).select("batch_id").distinct()


def record_runs(runs: DataFrame, table: str) -> None:
    """Add runs (``batch_id`` and, for micro-batches, the offsets) to the list."""
    columns = [c.split(" ")[0] for c in RUN_SCHEMA.split(", ")]
    known = runs.withColumn("saved_at", F.localtimestamp())
    empty = runs.sparkSession.createDataFrame([], RUN_SCHEMA)
    (empty.unionByName(known, allowMissingColumns=True).select(*columns).repartition(1)
     .write.mode("append").parquet(table))


def record_finished(spark: SparkSession, table: str, batch_ids: Iterable[str]) -> None:
    record_runs(spark.createDataFrame([(b,) for b in batch_ids], "batch_id string"), table)


def of_finished(rows: DataFrame, runs: DataFrame | None) -> DataFrame:
    """The rows whose ``batch_id`` is among ``runs``; all without a list."""
    if runs is None:
        return rows
    return rows.join(sized_broadcast(runs, MAX_BROADCAST_RUNS), "batch_id", "left_semi").select(*rows.columns)
