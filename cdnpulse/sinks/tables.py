"""Daily tables and the five-minute bandwidth table.

Whole days of a daily table and whole runs of the bandwidth table are replaced by
Spark's dynamic partition overwrite, so writing one again, after a stop or from the
dead letters, never counts it twice.  Bandwidth rows whose write fails are saved to
the dead-letter table, with their run's row count, for replay before the next run
or micro-batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cdnpulse.sinks.files import exists
from cdnpulse.sinks.partials import read_partial, write_partial

BANDWIDTH_COLUMNS = ("batch_id", "day", "domain", "mark", "service_id", "agent_id",
                     "user_id", "bucket", "node_ip", "bits", "miss_bits")
BANDWIDTH_SCHEMA = (
    "batch_id string, day date, domain string, mark int, service_id int, agent_id int, "
    "user_id int, bucket timestamp_ntz, node_ip string, bits decimal(38,9), "
    "miss_bits decimal(38,9)")
DEAD_LETTER_SCHEMA = (
    "batch_id string, saved_at timestamp_ntz, domain string, node_ip string, "
    "bucket timestamp_ntz, mark int, service_id int, agent_id int, user_id int, "
    "bits decimal(38,9), miss_bits decimal(38,9), batch_rows bigint")
# Rows per file of a run's bandwidth.
ROWS_PER_WRITE = 10_000


def replace_days(rows: DataFrame, table: str, days: Iterable = ()) -> dict:
    """Replace the days present in ``rows`` in the daily table, and those in
    ``days`` even if they have no rows now; other days stay as they are.
    Returns the number of rows of each of ``days``, counted during the write."""
    spark, days = rows.sparkSession, list(days)
    if not days:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table)
        return {}
    counted = Observation()
    counts = [F.count_if(F.col("day") == F.lit(str(day)).cast("date")).alias(str(day)) for day in days]
    (rows.observe(counted, *counts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))
    found = {day: counted.get.get(str(day)) or 0 for day in days}
    for day, n in found.items():
        if not n and exists(spark, f"{table}/day={day}"):
            spark.createDataFrame([], rows.drop("day").schema).write.mode("overwrite").parquet(f"{table}/day={day}")
    return found


def read_days(spark: SparkSession, table: str, schema: str, days: list | None = None) -> DataFrame:
    """Rows of a daily table (of ``days`` only, pruned at the source), in
    the column order of ``schema``."""
    if not exists(spark, table):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(table).select(*StructType.fromDDL(schema).fieldNames())
    return rows if days is None else rows.where(F.col("day").isin(*days))


# --------------------------------------------------------------------------
# Bandwidth table


def write_bandwidth(rows: DataFrame, table: str, batch_ids: Iterable[str] = (), small_runs: bool = False) -> None:
    """Replace the runs present in ``rows`` (columns ``BANDWIDTH_COLUMNS``)."""
    write_partial(rows.select(*BANDWIDTH_COLUMNS), table, batch_ids, ROWS_PER_WRITE, small_runs)


def read_bandwidth(spark: SparkSession, table: str, days: list | None = None, runs: DataFrame | None = None) -> DataFrame:
    """The bandwidth rows (of ``days`` and of finished ``runs`` only)."""
    return read_partial(spark, table, StructType.fromDDL(BANDWIDTH_SCHEMA), days, runs)


def save_dead_letters(rows: DataFrame, dead_letters: str) -> None:
    """Keep bandwidth rows whose write failed, with their batch's row count.  Each
    save has a folder of its own, which is emptied once its rows are replayed."""
    sizes = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("batch_rows"))
    counted = rows.join(sizes, "batch_id")
    (counted.withColumn("saved_at", F.localtimestamp())
     .select(*[c.split(" ")[0] for c in DEAD_LETTER_SCHEMA.split(", ")])
     .write.mode("errorifexists").parquet(f"{dead_letters}/save={uuid.uuid4().hex}"))


def append_bandwidth(rows: DataFrame, table: str, dead_letters: str,
                     batch_ids: Iterable[str] = (), small_runs: bool = False) -> bool:
    """Write a run's bandwidth rows; on failure save them as dead letters.
    Returns whether the table write succeeded; raises when the rows can be
    neither written nor saved."""
    try:
        write_bandwidth(rows, table, batch_ids, small_runs)
        return True
    except Exception:
        try:
            save_dead_letters(rows, dead_letters)
        except Exception as save_error:
            raise RuntimeError("bandwidth batch could be neither written nor saved") \
                from save_error
        return False


def latest_dead_letters(dead: DataFrame) -> DataFrame:
    """One row per batch and bandwidth key: the latest save wins, then the
    larger bits, then the larger miss_bits."""
    key = ["batch_id", "domain", "bucket", "node_ip", "mark", "service_id", "agent_id",
           "user_id"]
    best = F.max_by(F.struct("bits", "miss_bits"),
                    F.struct("saved_at", "bits", "miss_bits"))
    return (dead.groupBy(*key).agg(best.alias("w"))
            .select("batch_id", F.to_date("bucket").alias("day"), "domain", "mark",
                    "service_id", "agent_id", "user_id", "bucket", "node_ip",
                    F.col("w.bits").cast("decimal(38,9)").alias("bits"),
                    F.col("w.miss_bits").cast("decimal(38,9)").alias("miss_bits")))


def pending_dead_letters(spark: SparkSession, dead_letters: str) -> DataFrame:
    """The dead letters not replayed yet, with their ``save``."""
    schema = DEAD_LETTER_SCHEMA + ", save string"
    if not exists(spark, dead_letters):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(dead_letters)


def replay_dead_letters(spark: SparkSession, dead_letters: str, table: str, runs: DataFrame | None = None) -> int:
    """Write the saved dead letters to the bandwidth table, replacing their runs,
    and drop them.  Returns the number of saves replayed.

    With ``runs``, a save waits until its runs are finished: one that stopped is
    retaken whole and writes its bandwidth itself.  If the write fails again, the
    saves stay for the next attempt."""
    pending = pending_dead_letters(spark, dead_letters)
    if runs is not None:
        waiting = pending.join(runs, "batch_id", "left_anti").select("save").distinct()
        pending = pending.join(waiting, "save", "left_anti")
    saves = [row.save for row in pending.select("save").distinct().collect()]
    if not saves:
        return 0
    try:
        write_bandwidth(latest_dead_letters(pending), table, small_runs=True)
    except Exception:
        return 0
    for save in saves:
        spark.createDataFrame([], DEAD_LETTER_SCHEMA).write.mode("overwrite").parquet(f"{dead_letters}/save={save}")
    return len(saves)
