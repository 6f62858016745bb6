"""Structured Streaming jobs over a message topic of log lines.

Every job is a ``foreachBatch`` query: each micro-batch runs the same
DataFrame code as the batch jobs and writes its output under its own batch
key, which is made from the offsets it covers.  When the output is complete, the
batch is added to the list of finished runs with these offsets, and readers take
finished batches only.

So nothing is lost or counted twice, whatever the checkpoint knows: a batch
replayed after a crash has the same key and replaces its own output; a stream
started anew with another checkpoint adds the messages that no finished batch
covers; and what a stopped batch has left behind is never read.  No watermark is
set: a line arriving days late still lands in its own event-time bucket, and
readers sum the per-batch rows.

The source is a Kafka topic (:func:`cdnpulse.sources.logs.kafka_source`) or
any stream of rows shaped like Kafka records (``topic, partition, offset,
timestamp, key, value``), such as Parquet files of recorded messages.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdnpulse.operators import reports as R
from cdnpulse.operators.lookups import sized_broadcast
from cdnpulse.operators.requests import Dimensions, judge_lines, route_archive
from cdnpulse.plans import jobs as J
from cdnpulse.rules import DEFAULT_RULES, Rules
from cdnpulse.sinks import archive as A
from cdnpulse.sinks import files
from cdnpulse.sinks import hosts as H
from cdnpulse.sinks import runs as RN
from cdnpulse.sinks import tables as TB
from cdnpulse.sources.logs import message_lines

MESSAGE_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp_ntz, "
                  "key binary, value binary")
REPORT_INTERVAL = "5 minutes"
ARCHIVE_INTERVAL = "30 minutes"
# Topic partitions up to this many have their start offsets broadcast.
MAX_BROADCAST_PARTITIONS = 1_000_000
OFFSETS_SCHEMA = ("group_id string, topic string, partition int, offset bigint, "
                  "saved_at timestamp_ntz")


def recorded_messages(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of recorded messages from Parquet files under ``path``."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def as_log_lines(messages: DataFrame, batch_key: str) -> DataFrame:
    """Message lines in the shape of file lines (``file_name`` = topic and
    partition, ``line_no`` = offset) with the batch key."""
    lines = message_lines(messages)
    return lines.select(
        F.concat_ws(":", "topic", F.col("partition").cast("string")).alias("file_name"),
        F.col("offset").alias("line_no"), F.col("line").alias("value"),
        F.lit(batch_key).alias("batch_id"))


def covered_ranges(messages: DataFrame) -> list:
    """``topic, partition, first_offset, offset`` (the next one) of a micro-batch,
    one row per partition."""
    return sorted(messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("offset")).collect())


def uncovered(messages: DataFrame, finished: DataFrame) -> tuple[DataFrame, list]:
    """The messages that no batch in ``finished`` covers, and their ranges.  A
    topic partition delivers its messages in the order of their offsets, so a
    batch covers all from its first to its last."""
    spark, ranges = messages.sparkSession, covered_ranges(messages)
    if not ranges:
        return messages, ranges
    here = spark.createDataFrame(ranges, "topic string, partition int, low bigint, high bigint")
    # Normally none: a batch begins where the last one ended.
    seen = finished.join(F.broadcast(here), ["topic", "partition"]).where("first_offset < high and offset > low")
    seen = seen.select(F.col("topic").alias("t"), F.col("partition").alias("p"), F.col("first_offset").alias("f"), F.col("offset").alias("o"))
    seen = seen.distinct().collect()
    if not seen:
        return messages, ranges
    done = sized_broadcast(spark.createDataFrame(seen, "t string, p int, f bigint, o bigint"), MAX_BROADCAST_PARTITIONS)
    inside = ((F.col("topic") == F.col("t")) & (F.col("partition") == F.col("p"))
              & (F.col("offset") >= F.col("f")) & (F.col("offset") < F.col("o")))
    messages = messages.join(done, inside, "left_anti")
    return messages, covered_ranges(messages)


def _run(stream: DataFrame, body: Callable[[DataFrame, str], None], job_id: str, out_root: str,
         checkpoint: str, interval: str | None, group_id: str | None = None) -> StreamingQuery:
    """Run ``body(batch, batch_key)`` on each micro-batch and return the query,
    to wait for or stop; with no interval, process what is available now first.
    The offsets are saved for ``group_id``, by default the job itself."""
    runs_table, group_id = os.path.join(out_root, "finished_runs"), group_id or job_id

    def each(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        finished = RN.read_runs(spark, runs_table).where(F.col("group_id") == group_id)
        batch, ranges = uncovered(batch, finished)
        if not ranges:
            return
        covered = ";".join(f"{topic}:{part}:{first}-{end}" for topic, part, first, end in ranges)
        key = f"{job_id}-{hashlib.sha256(covered.encode()).hexdigest()[:24]}"
        body(batch, key)
        rows = spark.createDataFrame(ranges, "topic string, partition int, first_offset bigint, offset bigint")
        RN.record_runs(rows.select(F.lit(key).alias("batch_id"), F.lit(group_id).alias("group_id"), "*"), runs_table)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    writer = writer.trigger(processingTime=interval) if interval else \
        writer.trigger(availableNow=True)
    query = writer.start()
    if not interval:
        query.awaitTermination()
    return query


# --------------------------------------------------------------------------
# Reports


def stream_reports(spark: SparkSession, messages: DataFrame, dims: Dimensions | Callable[[], Dimensions],
                   out_root: str, checkpoint: str, job_id: str = "reports", interval: str | None = REPORT_INTERVAL,
                   rules: Rules = DEFAULT_RULES, starts: DataFrame | None = None,
                   group_id: str = "edge-reports", daily: bool = False) -> StreamingQuery:
    """The report run on every micro-batch: quarantine, bandwidth, nine
    partials and the cumulative unregistered-host list.

    Each micro-batch first retries the bandwidth rows that could not be written
    before, and saves the consumer group's next offsets last.  ``starts``
    (``topic, partition, offset``) is where a new stream begins; a restarted one
    goes on from its checkpoint.  ``dims`` can be a function that loads the lookup
    tables; each micro-batch calls it, so changed files count from the next batch
    on.  With ``daily``, the days that a batch has rows of are rebuilt in all
    daily tables before the batch is finished."""

    def body(batch: DataFrame, key: str) -> None:
        J.replay_failed_bandwidth(spark, out_root)
        now = dims() if callable(dims) else dims
        J.process_lines(spark, as_log_lines(batch, key), now, out_root, [key], rules, add_hosts=True)
        if daily:
            days = J.partial_days(spark, out_root, "cache_hits", running=[key])
            J.run_daily(spark, out_root, days, running=[key])

    if starts is not None:
        messages = from_offsets(messages, starts)
    return _run(messages, body, job_id, out_root, checkpoint, interval, group_id)


def streamed_hosts(spark: SparkSession, out_root: str) -> DataFrame:
    return H.read_unregistered_hosts(spark, os.path.join(out_root, "unregistered_hosts"))


def merged_report(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """A partial report's rows summed over all finished batches."""
    report = R.REPORTS[name]
    return J.read_partials(spark, out_root, name).groupBy(*report.all_keys).agg(*[R.merge_expr(m) for m in report.measures])


def report_manifest(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows per output and event day once every batch's partials are merged
    per day; bandwidth is summed over batches; hosts counted once."""
    manifest = J.day_counts(bandwidth_view(spark, out_root), "bandwidth_5min")
    for name in R.PARTIAL_REPORTS:
        manifest = manifest.unionByName(J.day_counts(merged_report(spark, out_root, name), name))
    hosts = streamed_hosts(spark, out_root).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 0)
    return manifest.unionByName(hosts.select(F.lit("unregistered_hosts").alias("output"),
                                             F.lit(None).cast("date").alias("day"), "rows"))


def daily_manifest(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows, requests and unique clients per daily table and day."""
    manifest = None
    for name in J.DAILY_TABLES:
        rows = J.read_daily(spark, out_root, name)
        requests = next(c for c in ("requests", "visits", "attempts") if c in rows.columns)
        unique = F.sum("unique_ips") if "unique_ips" in rows.columns else F.lit(None)
        found = rows.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), F.sum(requests).cast("bigint").alias("requests"),
                                        unique.cast("bigint").alias("unique_ips"))
        found = found.select(F.lit(name).alias("output"), "day", "rows", "requests", "unique_ips")
        manifest = found if manifest is None else manifest.unionByName(found)
    return manifest


def bandwidth_view(spark: SparkSession, out_root: str) -> DataFrame:
    """The reading view of streamed bandwidth: per-batch rows summed per
    bucket key, so late rows for an old bucket add up."""
    rows = TB.read_bandwidth(spark, os.path.join(out_root, "bandwidth"), runs=J.finished_runs(spark, out_root))
    key = ["day", "domain", "mark", "service_id", "agent_id", "user_id", "bucket", "node_ip"]
    return rows.groupBy(*key).agg(F.sum("bits").cast(R.SUM_DECIMAL).alias("bits"),
                                  F.sum("miss_bits").cast(R.SUM_DECIMAL).alias("miss_bits"))


def stream_bandwidth(spark: SparkSession, messages: DataFrame, dims: Dimensions, out_root: str,
                     checkpoint: str, job_id: str = "bandwidth",
                     interval: str | None = REPORT_INTERVAL, rules: Rules = DEFAULT_RULES) -> StreamingQuery:
    """Five-minute event-time bandwidth of each micro-batch appended under
    its batch key; read it through :func:`bandwidth_view`."""
    from cdnpulse.operators.requests import accepted_requests

    def body(batch: DataFrame, key: str) -> None:
        requests = accepted_requests(as_log_lines(batch, key), dims, rules)
        bw = R.compute(R.REPORTS["bandwidth_5min"], requests.withColumn("batch_id", F.lit(key)),
                       rules, extra_keys=("batch_id",))
        if not TB.append_bandwidth(bw, os.path.join(out_root, "bandwidth"),
                                   os.path.join(out_root, "dead_letters"), [key]):
            raise RuntimeError(f"bandwidth of batch {key} went to the dead letters")

    return _run(messages, body, job_id, out_root, checkpoint, interval)


# --------------------------------------------------------------------------
# Offsets


def saved_offsets(commit_log: DataFrame, group_id: str) -> DataFrame:
    """The saved start offset per topic and partition of a consumer group:
    the latest save wins, ties go to the larger offset."""
    rows = commit_log.where(F.col("group_id") == group_id)
    best = F.max_by(F.col("offset"), F.struct("saved_at", "offset"))
    return rows.groupBy("topic", "partition").agg(best.alias("offset"))


def starting_offsets_json(starts: DataFrame, partitions: dict[str, int]) -> str:
    """Kafka ``startingOffsets`` for the given starts (one row per partition, a
    few hundred at most).  Kafka wants every partition listed, so ``partitions``
    gives each topic's number of them; one without a start begins at its
    earliest offset, which Kafka writes as -2."""
    spec = {topic: {str(p): -2 for p in range(n)} for topic, n in partitions.items()}
    for r in starts.collect():
        spec.setdefault(r.topic, {})[str(r.partition)] = int(r.offset)
    return json.dumps(spec)


def from_offsets(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after their partition's start; partitions without a
    start begin at their earliest offset.  The start table has one row per
    partition; it is broadcast within a bound."""
    s = sized_broadcast(starts.select("topic", "partition", F.col("offset").alias("_start")),
                        MAX_BROADCAST_PARTITIONS)
    joined = messages.join(s, ["topic", "partition"], "left")
    return joined.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))) \
        .drop("_start")


def stream_lines_from_offsets(spark: SparkSession, messages: DataFrame, starts: DataFrame,
                              out_root: str, checkpoint: str, group_id: str = "edge-reports",
                              job_id: str = "resume", interval: str | None = REPORT_INTERVAL) -> StreamingQuery:
    """Read message lines from the start offsets and write each batch's lines
    under its key; the offsets reached are saved after each batch."""
    lines_table = os.path.join(out_root, "lines")

    def body(batch: DataFrame, key: str) -> None:
        (message_lines(batch).withColumn("batch_id", F.lit(key)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(lines_table))

    return _run(from_offsets(messages, starts), body, job_id, out_root, checkpoint, interval, group_id)


def _finished_rows(spark: SparkSession, out_root: str, name: str, schema: str) -> DataFrame:
    """Rows of a table with one folder per batch, of finished batches only."""
    path = os.path.join(out_root, name)
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema + ", batch_id string").parquet(path)
    return RN.of_finished(rows, J.finished_runs(spark, out_root)).drop("batch_id")


def read_stream_lines(spark: SparkSession, out_root: str) -> DataFrame:
    return _finished_rows(spark, out_root, "lines", "topic string, partition int, offset bigint, line string")


# --------------------------------------------------------------------------
# Archive, hosts, data quality


def stream_archive(spark: SparkSession, messages: DataFrame, registry: DataFrame, out_root: str,
                   checkpoint: str, job_id: str = "archive",
                   interval: str | None = ARCHIVE_INTERVAL) -> StreamingQuery:
    """Archive the raw lines of every micro-batch under day, domain and
    batch key; a replayed batch replaces its own files."""
    root = os.path.join(out_root, "archive")

    def body(batch: DataFrame, key: str) -> None:
        routed = route_archive(judge_lines(as_log_lines(batch, key), registry))
        A.write_archive(routed, root, batch_id=key)

    return _run(messages, body, job_id, out_root, checkpoint, interval)


def stream_unregistered_hosts(spark: SparkSession, messages: DataFrame, dims: Dimensions,
                              out_root: str, checkpoint: str, job_id: str = "hosts",
                              interval: str | None = REPORT_INTERVAL,
                              rules: Rules = DEFAULT_RULES) -> StreamingQuery:
    """Keep the list of unregistered hosts served with status 200."""
    from cdnpulse.operators.requests import accepted_requests

    def body(batch: DataFrame, key: str) -> None:
        requests = accepted_requests(as_log_lines(batch, key), dims, rules)
        H.add_unregistered_hosts(requests.where(~F.col("registered")), os.path.join(out_root, "unregistered_hosts"))

    return _run(messages, body, job_id, out_root, checkpoint, interval)


def stream_rejects(spark: SparkSession, messages: DataFrame, registry: DataFrame, out_root: str,
                   checkpoint: str, job_id: str = "rejects",
                   interval: str | None = REPORT_INTERVAL, rules: Rules = DEFAULT_RULES) -> StreamingQuery:
    """Per batch: keep rejected lines with their reason and count messages
    per outcome ('accepted', a reject reason, or 'no_value')."""
    from cdnpulse.operators.requests import quarantine

    def body(batch: DataFrame, key: str) -> None:
        judged = judge_lines(as_log_lines(batch, key), registry, rules)
        (quarantine(judged, extra=("batch_id",)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(os.path.join(out_root, "quarantine")))
        outcomes = judged.select(F.coalesce("reject_reason", F.lit("accepted")).alias("outcome"))
        empty = batch.where(F.col("value").isNull()).select(F.lit("no_value").alias("outcome"))
        (outcomes.unionByName(empty).groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))
         .withColumn("batch_id", F.lit(key)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(os.path.join(out_root, "outcomes")))

    return _run(messages, body, job_id, out_root, checkpoint, interval)


def reject_counts(spark: SparkSession, out_root: str) -> DataFrame:
    rows = _finished_rows(spark, out_root, "outcomes", "outcome string, lines bigint")
    return rows.groupBy("outcome").agg(F.sum("lines").cast("bigint").alias("lines"))
