"""Tables of rows per run: partial reports and five-minute bandwidth.

A run's rows of one event day lie in a folder of their own,
``day=.../batch_id=...``, which Spark's dynamic partition overwrite replaces when
the run is written again.  Many small runs written at once share a few folders per
day, ``day=.../runs=...``, so that their number does not grow with the runs.  Old
days have many small folders; :func:`compact_days` merges those of finished runs
into the day's folder itself.  Files therefore also hold the day and the run of each
row, and readers find them at any depth.
"""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cdnpulse.session import work_root
from cdnpulse.sinks.files import exists, matching
from cdnpulse.sinks.runs import of_finished

# Copies of the folder columns inside the files.
STORED_AS = {"day": "event_day", "batch_id": "run_id"}
RUN_OF_DAY = list(STORED_AS.values())
IS_GONE = "event_day <=> gone_day and run_id <=> gone_run"
# Spark's folder name for a missing value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
# Folders per day that many small runs share.
SHARED_FOLDERS = 8
# Unfinished runs up to this many keep folders of their own when days are merged.
MAX_OWN_FOLDERS = 100


def write_partial(rows: DataFrame, table: str, batch_ids: Iterable[str] = (), rows_per_file: int = 0,
                  small_runs: bool = False) -> None:
    """Write rows with ``day`` and ``batch_id``, replacing what their runs had on
    those days.  Runs named in ``batch_ids``, which are not finished, also lose
    what a stopped attempt wrote on other days.

    A large folder is written by several tasks.  Many ``small_runs`` at once go to
    folders that they share, since a folder for each would take most of the time."""
    spark = rows.sparkSession
    for batch_id in batch_ids:
        for folder in matching(spark, f"{table}/day=*/batch_id={batch_id}"):
            _stored(rows).drop("day", "batch_id").limit(0).write.mode("overwrite").parquet(folder)
    if small_runs:
        _write_shared(rows, table, batch_ids, rows_per_file)
        return
    _take_out(rows, table, batch_ids)
    rows = _stored(rows).hint("rebalance", "day", "batch_id")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", rows_per_file).partitionBy("day", "batch_id").parquet(table))


def _gone(rows: DataFrame) -> DataFrame:
    return rows.select(*RUN_OF_DAY).toDF("gone_day", "gone_run")


def _day_folder(table: str, day) -> str:
    return f"{table}/day={NULL_FOLDER if day is None else day}"


def _shared_folder() -> Column:
    return F.pmod(F.xxhash64("run_id"), F.lit(SHARED_FOLDERS)).alias("runs")


def _write_shared(rows: DataFrame, table: str, batch_ids: Iterable[str], rows_per_file: int) -> None:
    """Write many small runs to the shared folders of their days.  Each folder is
    replaced whole, with the rows that its other runs have there."""
    spark = rows.sparkSession
    if batch_ids:
        _take_out(rows.limit(0), table, batch_ids)
    rows = _stored(rows).drop("day", "batch_id")
    if not exists(spark, table):
        _write_folders(rows, table, rows_per_file)
        return
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = [row.event_day for row in rows.select("event_day").distinct().collect()]
        own = {(day, None if folder.endswith(NULL_FOLDER) else unquote(folder.rsplit("/batch_id=", 1)[1])): folder
               for day in days for folder in matching(spark, f"{_day_folder(table, day)}/batch_id=*")}
        if own:
            names = spark.createDataFrame(list(own), "event_day date, run_id string")
            for row in names.join(_gone(rows), F.expr(IS_GONE), "left_semi").collect():
                rows.limit(0).write.mode("overwrite").parquet(own[row.event_day, row.run_id])
        shared = [folder for day in days for folder in matching(spark, f"{_day_folder(table, day)}/runs=*")]
        merged = rows
        if shared:
            old = spark.read.schema(rows.schema).parquet(*shared)
            merged = rows.unionByName(old.join(_gone(rows), F.expr(IS_GONE), "left_anti"))
        _write_folders(merged, table, rows_per_file)
    finally:
        rows.unpersist()


def _write_folders(rows: DataFrame, table: str, rows_per_file: int) -> None:
    (rows.select("*", F.col("event_day").alias("day"), _shared_folder()).hint("rebalance", "day", "runs")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", rows_per_file).partitionBy("day", "runs").parquet(table))


def _take_out(rows: DataFrame, table: str, batch_ids: Iterable[str]) -> None:
    """Remove from the shared folders what the runs of ``rows`` have on the same
    days and what ``batch_ids`` have on any day."""
    spark = rows.sparkSession
    shared = matching(spark, f"{table}/day=*/runs=*")
    if not shared:
        return
    work_root(spark)
    stored = spark.read.parquet(*shared)
    gone = _gone(_stored(rows)).union(_gone(stored.where(F.col("run_id").isin(*batch_ids)))).distinct().checkpoint()
    for row in stored.join(gone, F.expr(IS_GONE), "left_semi").select("event_day", _shared_folder()).distinct().collect():
        folder = f"{_day_folder(table, row.event_day)}/runs={row.runs}"
        kept = spark.read.parquet(folder).join(gone, F.expr(IS_GONE), "left_anti").checkpoint()
        kept.write.mode("overwrite").parquet(folder)


def _stored(rows: DataFrame) -> DataFrame:
    return rows.withColumns({stored: F.col(name) for name, stored in STORED_AS.items()})


def read_partial(spark: SparkSession, table: str, schema: StructType, days: list | None = None,
                 runs: DataFrame | None = None) -> DataFrame:
    """Rows with the columns of ``schema``, of the finished ``runs`` only if these
    are given.  ``days`` limits the folders that are read; a table never written
    has no rows."""
    folders = [table] if days is None else [f"{table}/day={day}" for day in days]
    folders = [folder for folder in folders if exists(spark, folder)]
    if not folders:
        return spark.createDataFrame([], schema)
    inside = StructType.fromDDL(", ".join(f"`{STORED_AS.get(f.name, f.name)}` {f.dataType.simpleString()}" for f in schema))
    rows = spark.read.schema(inside).option("recursiveFileLookup", "true").parquet(*folders)
    return of_finished(rows.toDF(*schema.fieldNames()), runs)


def replace_rows(rows: DataFrame, table: str, runs: DataFrame, emptied: Iterable = ()) -> None:
    """Replace whole days by ``rows``, which may have been read from the table:
    those of finished ``runs`` in one folder per day, the rest in small ones.  Days
    that have no row of a finished run now are named in ``emptied``."""
    work_root(rows.sparkSession)
    others = rows.join(runs, "batch_id", "left_anti").select(*rows.columns).checkpoint()
    (_stored(of_finished(rows, runs)).drop("batch_id").hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table))
    for day in emptied:
        _stored(rows).drop("day", "batch_id").limit(0).write.mode("overwrite").parquet(f"{table}/day={day}")
    unfinished = others.select("batch_id").distinct().limit(MAX_OWN_FOLDERS + 1).count()
    if unfinished:
        write_partial(others, table, small_runs=unfinished > MAX_OWN_FOLDERS)


def compact_days(spark: SparkSession, table: str, schema: StructType, runs: DataFrame, days: list | None = None) -> None:
    """Merge the folders of finished ``runs`` into one folder per day.

    Spark writes the merged files aside and then puts each day's folder in the
    place of the old one, small folders included.  Rows keep their run.  Runs that
    are not finished stay in small folders, so that they can still be written anew; if the job stops just before it writes those, they are retaken whole
    like any stopped run.  Days without small folders are left alone."""
    small = {folder.split("/day=")[1].split("/")[0] for folder in matching(spark, f"{table}/day=*/{{batch_id,runs}}=*")}
    days = sorted(small if days is None else small & {str(day) for day in days})
    if days:
        replace_rows(read_partial(spark, table, schema, days), table, runs)


def rewrite_finished(rows: DataFrame, table: str, schema: StructType, runs: DataFrame, batch_ids: list[str]) -> None:
    """Write finished runs again, wherever their rows are now: days that hold some
    of them are first merged without them."""
    spark = rows.sparkSession
    again = F.col("batch_id").isin(*batch_ids)
    days = {row.day for row in read_partial(spark, table, schema).where(again).select("day").distinct().collect()}
    if days:
        kept = read_partial(spark, table, schema, sorted(days)).where(~again)
        emptied = days - {row.day for row in of_finished(kept, runs).select("day").distinct().collect()}
        replace_rows(kept, table, runs, emptied)
    write_partial(rows, table)
