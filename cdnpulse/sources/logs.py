"""Readers for raw access-log lines: text files, new-file ingestion and
message-topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cdnpulse.operators.lookups import sized_broadcast

# Splits of 128 MB: two million of them cover about 250 TB of logs.
MAX_BROADCAST_SPLITS = 2_000_000

TEXT_SCHEMA = StructType([StructField("value", StringType(), True)])


def spread_lines(lines: DataFrame) -> DataFrame:
    """Spread a narrow scan over the session's cores before parsing.

    Parsing costs far more per byte than scanning, so a scan with fewer
    partitions than the default parallelism (one large row group, say) is
    dealt out round-robin.  A scan of many files or splits is already wide
    and is returned unchanged, so raw lines are never shuffled at scale.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < parallelism:
        return lines.repartition(parallelism)
    return lines


def _scan_with_split(reader_df: DataFrame) -> DataFrame:
    """Add the file, its split offset and a row id to a text scan.  The row
    id is taken in the scan's own projection, where rows of one split are
    contiguous and in file order."""
    return reader_df.select(
        "value",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"))


def number_lines(scanned: DataFrame) -> DataFrame:
    """Exact 1-based line numbers for lines of splittable text files.

    Large files are read in several splits, so a line's number is the number
    of lines in the file's earlier splits plus its position in its own
    split.  Both come from a per-split summary (one row per split of 128 MB
    or so), broadcast back when its row count is within bounds.  One '\r'
    left by a '\r\n' terminator is removed.
    """
    splits = scanned.groupBy("_path", "_split").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.select("_path", "_split", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    joined = scanned.join(sized_broadcast(splits, MAX_BROADCAST_SPLITS), ["_path", "_split"])
    line_no = F.col("_before") + (F.col("_row") - F.col("_first")) + 1
    return joined.select(
        "file_name", line_no.cast("bigint").alias("line_no"),
        F.regexp_replace("value", r"\r\z", "").alias("value"))


def read_logs(spark: SparkSession, paths: list[str] | str, pattern: str = "*") -> DataFrame:
    """Lines of the given text files: ``file_name, line_no, value``.

    Files are read with an explicit one-column schema and only '\n' (or
    '\r\n') ends a line; a file may be split across tasks.  Of a folder, the
    files whose names match ``pattern`` are read; that is far quicker than many
    single paths, each of which Spark looks up by itself.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.schema(TEXT_SCHEMA).option("lineSep", "\n").option("pathGlobFilter", pattern).text(paths)
    return number_lines(_scan_with_split(raw))


def stream_new_files(spark: SparkSession, folder: str, pattern: str = "*.log",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of files appearing in ``folder`` whose names match
    ``pattern``; each file is taken once per checkpoint, so a rerun with the
    same checkpoint and no new file reads nothing.  Apply
    :func:`number_lines` to each micro-batch."""
    reader = (spark.readStream.schema(TEXT_SCHEMA).option("lineSep", "\n")
              .option("pathGlobFilter", pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(
        "value",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"))


def number_batch_lines(batch: DataFrame) -> DataFrame:
    """Line numbers for one micro-batch of :func:`stream_new_files`."""
    return number_lines(batch.withColumn("_row", F.monotonically_increasing_id()))


def message_lines(messages: DataFrame) -> DataFrame:
    """Message-topic records (``topic, partition, offset, value``, as a
    Kafka source yields them) to one log line per non-null value, decoded as
    UTF-8 with each invalid byte sequence replaced by U+FFFD."""
    return messages.where(F.col("value").isNotNull()).select(
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("line"))


def kafka_source(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "earliest", streaming: bool = True) -> DataFrame:
    """Records of a Kafka topic (needs the Kafka connector on the classpath)."""
    reader = spark.readStream if streaming else spark.read
    return (reader.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting_offsets)
            .load())


def config_lines(spark: SparkSession, path: str) -> DataFrame:
    """A small configuration file as ``line_no, value`` rows (1-based), the
    input of the registry and node-list readers."""
    raw = spark.read.schema(TEXT_SCHEMA).option("wholetext", "true").text(path)
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n")
    return raw.select(F.posexplode(lines).alias("pos", "value")).select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"), "value")


def ingest_new_files(spark: SparkSession, folder: str, out_table: str, checkpoint: str,
                     pattern: str = "*.log", job_id: str = "ingest") -> None:
    """Take every file of ``folder`` matching ``pattern`` that this job has
    not taken before, and write its numbered lines to ``out_table`` under
    the micro-batch's key (``run=<job>-<batch>``).

    The checkpoint records which files were taken, per job, so a rerun with
    no new file does no work and a restart resumes where the job stopped;
    a replayed micro-batch rewrites its own folder.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        key = f"{job_id}-{batch_id:010d}"
        (number_batch_lines(batch).withColumn("run", F.lit(key)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(out_table))

    query = (stream_new_files(spark, folder, pattern).writeStream
             .option("checkpointLocation", checkpoint).foreachBatch(each)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingested_lines(spark: SparkSession, out_table: str) -> DataFrame:
    """Lines written by :func:`ingest_new_files`, with the run that took them."""
    return spark.read.schema("file_name string, line_no bigint, value string, run string") \
        .parquet(out_table)
