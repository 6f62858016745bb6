"""Named queries over a folder of input tables.

Each function takes ``(spark, folder)``, where ``folder`` holds the input
tables as ``<name>.parquet`` (``log_lines``, ``domain_conf``, ``node_conf``,
``ip_ranges``, ``log_messages``, ``hit_history``, ``failed_rows``,
``commit_offsets``), and returns a DataFrame.  They are thin compositions
of the operators, so each one shows how a job builds its output.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnpulse import tables as T
from cdnpulse.operators import billing as B
from cdnpulse.operators import caching as CA
from cdnpulse.operators import clients as CL
from cdnpulse.operators import daily as M
from cdnpulse.operators import export as X
from cdnpulse.plans import jobs as J
from cdnpulse.session import new_work_dir
from cdnpulse.sinks import archive as A
from cdnpulse.sinks import hosts as H
from cdnpulse.sinks import runs as RN
from cdnpulse.sinks import tables as TB
from cdnpulse.sinks.forward import FolderListClient, forward_lines as forward
from cdnpulse.streaming import jobs as S
from cdnpulse.functions import columns as C
from cdnpulse.operators import reports as R
from cdnpulse.operators.lookups import attribute_hosts, classify_nodes as _classify
from cdnpulse.operators.parse import parse_logs as _parse
from cdnpulse.operators.requests import (Dimensions, accepted_requests, judge_lines,
                                         quarantine, reject_summary as _summary,
                                         route_archive as route_lines)
from cdnpulse.rules import DEFAULT_RULES
from cdnpulse.sources import dimensions as D
from cdnpulse.sources.logs import message_lines, spread_lines

# Runs that the lines are split into where a query needs several.
N_RUNS = 4


# --------------------------------------------------------------------------
# Inputs


def load_dimensions(spark: SparkSession, folder: str) -> Dimensions:
    """Registry, domestic nodes and validated IP ranges of ``folder``.  They
    are small configuration tables, persisted once because every lookup
    join reads them."""
    registry = D.read_domains(T.read_table(spark, folder, T.DOMAIN_CONF)).persist()
    nodes = D.read_nodes(T.read_table(spark, folder, T.NODE_CONF)).persist()
    ranges = D.read_ip_ranges(T.read_table(spark, folder, T.IP_RANGES)).persist()
    return Dimensions(registry, nodes, ranges)


def log_lines(spark: SparkSession, folder: str, table: str = T.LOG_LINES) -> DataFrame:
    """The raw lines of ``folder``, spread over the cores for parsing."""
    return spread_lines(T.read_table(spark, folder, table).select("file_name", "line_no", "value"))


def requests(spark: SparkSession, folder: str, keep_raw_line: bool = False, table: str = T.LOG_LINES) -> DataFrame:
    """The request fact over all lines of ``folder``."""
    return accepted_requests(log_lines(spark, folder, table), load_dimensions(spark, folder),
                             DEFAULT_RULES, keep_raw_line)


def _judged(spark: SparkSession, folder: str) -> DataFrame:
    return judge_lines(log_lines(spark, folder), load_dimensions(spark, folder).registry)


# --------------------------------------------------------------------------
# Dimensions


def read_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Registry: one owner and traffic rate per host pattern."""
    return D.read_domains(T.read_table(spark, folder, T.DOMAIN_CONF))


def read_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct domestic edge-node addresses."""
    return D.read_nodes(T.read_table(spark, folder, T.NODE_CONF))


def read_ip_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """IP ranges with their validation outcome."""
    return D.read_ip_ranges(T.read_table(spark, folder, T.IP_RANGES))


# --------------------------------------------------------------------------
# Parsing and validation


def parse_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Request fields of every line that has the request layout."""
    return _parse(log_lines(spark, folder))


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected line with the first reason that applies."""
    return quarantine(_judged(spark, folder))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected lines per source file and reason."""
    return _summary(_judged(spark, folder))


def drop_cache_clears(spark: SparkSession, folder: str) -> DataFrame:
    parsed = _parse(log_lines(spark, folder))
    return parsed.where(F.col("method") != DEFAULT_RULES.cache_clear_method).select(
        "file_name", "line_no", "method", "host", "url", "status")


def _well_formed():
    return (F.col("status").isNotNull() & F.col("raw_bytes").isNotNull()
            & F.col("ts").isNotNull() & F.col("has_rest"))


def drop_malformed(spark: SparkSession, folder: str) -> DataFrame:
    parsed = _parse(log_lines(spark, folder))
    return parsed.where(_well_formed()).select(
        "file_name", "line_no", "status", "raw_bytes", "ts", "node_ip")


def drop_unregistered_errors(spark: SparkSession, folder: str) -> DataFrame:
    parsed = _parse(log_lines(spark, folder))
    kept = parsed.where((F.col("method") != DEFAULT_RULES.cache_clear_method) & _well_formed())
    attributed = attribute_hosts(kept, load_dimensions(spark, folder).registry)
    return attributed.where(F.col("registered") | (F.col("status") == 200)).select(
        "file_name", "line_no", "host", "status", "registered", "domain")


def drop_purges(spark: SparkSession, folder: str) -> DataFrame:
    parsed = _parse(log_lines(spark, folder))
    rules = DEFAULT_RULES
    return parsed.where((F.col("user_agent") != rules.purge_agent)
                        | (F.col("referrer") == "-")).select(
        "file_name", "line_no", "user_agent", "referrer")


# --------------------------------------------------------------------------
# Lookups and derived attributes


def resolve_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Attribution of every distinct host of the parsed lines."""
    hosts = _parse(log_lines(spark, folder)).select("host").distinct()
    return attribute_hosts(hosts, load_dimensions(spark, folder).registry)


def classify_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Domestic or overseas for every distinct edge node of the parsed lines."""
    nodes = _parse(log_lines(spark, folder)).select("node_ip")
    return _classify(nodes, load_dimensions(spark, folder).nodes)


def enrich_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The request fact: every accepted line with all attributes."""
    return requests(spark, folder)


def registered_requests(spark: SparkSession, folder: str) -> DataFrame:
    side = F.when(F.col("registered"), F.lit("registered")).otherwise(F.lit("unregistered"))
    return requests(spark, folder).select("file_name", "line_no", "host", "domain",
                                          side.alias("side"))


def locate_clients(spark: SparkSession, folder: str) -> DataFrame:
    return requests(spark, folder).select("file_name", "line_no", "client_ip", "ip_num",
                                          "area", "isp")


def request_marks(spark: SparkSession, folder: str) -> DataFrame:
    return requests(spark, folder).select("file_name", "line_no", "bytes", "bucket", "mark",
                                          "is_hit")


def classify_urls(spark: SparkSession, folder: str) -> DataFrame:
    return requests(spark, folder).select("file_name", "line_no", "url", "ext", "is_page",
                                          "is_image")


def referrer_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return requests(spark, folder).select("file_name", "line_no", "referrer", "ref_host")


def crawler_types(spark: SparkSession, folder: str) -> DataFrame:
    return requests(spark, folder).select("file_name", "line_no", "user_agent",
                                          "crawler_type")


# --------------------------------------------------------------------------
# Request filters


def crawler_requests(spark: SparkSession, folder: str) -> DataFrame:
    return requests(spark, folder).where(F.col("crawler_type") != 0).select(
        "file_name", "line_no", "day", "domain", "crawler_type")


def external_referrals(spark: SparkSession, folder: str) -> DataFrame:
    return requests(spark, folder).where(R.external_referral()).select(
        "file_name", "line_no", "day", "domain",
        C.trim_blanks(F.col("ref_host")).alias("ref_host"))


def large_downloads(spark: SparkSession, folder: str) -> DataFrame:
    return requests(spark, folder).where(R.large_download()).select(
        "file_name", "line_no", "day", "domain", "url", "status", "bytes")


def unregistered_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct hosts served with status 200 that no pattern covers."""
    return requests(spark, folder).where(~F.col("registered")).select("host").distinct()


# --------------------------------------------------------------------------
# Reports over all lines


def _report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return R.compute(R.REPORTS[name], requests(spark, folder))


def bandwidth_5min(spark: SparkSession, folder: str) -> DataFrame:
    """Bits and cache-miss bits per five-minute bucket, node, domain, class, owner."""
    return _report(spark, folder, "bandwidth_5min")


def cache_hits(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "cache_hits")


def visitor_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "visitor_summary")


def crawler_visits(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "crawler_visits")


def client_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "client_traffic")


def referrers(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "referrers")


def page_file_requests(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "page_file_requests")


def image_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "image_traffic")


def url_visits(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "url_visits")


def downloads(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "downloads")


def _unique(spark: SparkSession, folder: str, dimension: str) -> DataFrame:
    return R.unique_clients(visitor_summary(spark, folder), dimension)


def daily_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, bytes and exact unique clients per region code."""
    return _unique(spark, folder, "area")


def daily_isps(spark: SparkSession, folder: str) -> DataFrame:
    return _unique(spark, folder, "isp")


def daily_statuses(spark: SparkSession, folder: str) -> DataFrame:
    return _unique(spark, folder, "status")


def approx_unique_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated unique clients per area, ISP and status from mergeable
    HyperLogLog sketches."""
    return R.approx_unique_clients(R.client_sketches(visitor_summary(spark, folder)))


# --------------------------------------------------------------------------
# Hash ids


def domain_hash_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The 32-bit id of every reported domain and URL text."""
    named = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value"))
                      for c in ("domain", "url")])
    values = requests(spark, folder).select(F.explode(named).alias("v")).select("v.*").distinct()
    return values.withColumn("hash_id", C.java_string_hash(F.col("value")))


# --------------------------------------------------------------------------
# Messages


def kafka_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines of the message topic, one per message with a value."""
    return message_lines(T.read_table(spark, folder, T.LOG_MESSAGES))


# --------------------------------------------------------------------------
# Daily merges through per-run partials


def _work(spark: SparkSession, label: str) -> str:
    return new_work_dir(spark, label)


def _runs_by_file(spark: SparkSession, folder: str, table: str = T.LOG_LINES) -> DataFrame:
    """The request fact with each source file as one run (``batch_id``)."""
    return requests(spark, folder, table=table).withColumn("batch_id", F.col("file_name"))


def _write_runs(spark: SparkSession, reqs: DataFrame, out_root: str, names: tuple[str, ...] = R.PARTIAL_REPORTS) -> None:
    """Partial reports of the requests in a few runs, each over its share of the
    source files, all finished."""
    run = F.concat(F.lit("run-"), F.pmod(F.xxhash64("file_name"), F.lit(N_RUNS)).cast("string"))
    J.write_report_partials(reqs.withColumn("batch_id", run), out_root, names=names)
    J.record_finished(spark, out_root, [f"run-{k}" for k in range(N_RUNS)])


def _daily(spark: SparkSession, folder: str, table: str, with_history: bool = False) -> DataFrame:
    """One daily table built the way the rollup builds it: partials of several
    runs are written, then the event days present are rebuilt from them and
    read back."""
    out_root = _work(spark, "daily")
    report = J.partial_of(table)
    _write_runs(spark, requests(spark, folder), out_root, (report,))
    history = T.read_table(spark, folder, T.HIT_HISTORY) if with_history else None
    days = J.partial_days(spark, out_root, report)
    if history is not None:
        # Keys only in the history keep their sums, so its days are built too.
        days = sorted(set(days) | {r.day for r in history.select("day").distinct().collect()})
    J.run_daily(spark, out_root, days, history, tables=(table,))
    return J.read_daily(spark, out_root, table)


def daily_cache_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Published cache-hit history (copies once) folded with the new run."""
    return _daily(spark, folder, "daily_cache_hits", with_history=True)


def daily_clients(spark: SparkSession, folder: str) -> DataFrame:
    return _daily(spark, folder, "daily_clients")


def daily_crawlers(spark: SparkSession, folder: str) -> DataFrame:
    return _daily(spark, folder, "daily_crawlers")


def daily_referrers(spark: SparkSession, folder: str) -> DataFrame:
    return _daily(spark, folder, "daily_referrers")


def daily_page_file_requests(spark: SparkSession, folder: str) -> DataFrame:
    return _daily(spark, folder, "daily_page_file_requests")


def daily_image_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return _daily(spark, folder, "daily_image_traffic")


def daily_urls(spark: SparkSession, folder: str) -> DataFrame:
    return _daily(spark, folder, "daily_urls")


def daily_top_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most visited URLs of each domain and day, from the daily URL table."""
    return B.top_urls(daily_urls(spark, folder))


def bill_peak_bandwidth(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly total, peak and 95th-percentile bandwidth per customer."""
    return B.peak_bandwidth(requests(spark, folder))


def daily_downloads(spark: SparkSession, folder: str) -> DataFrame:
    return _daily(spark, folder, "daily_downloads")


def daily_visitor_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _daily(spark, folder, "daily_visitor_summary")


def read_history(spark: SparkSession, folder: str, day: str = "2025-06-03") -> DataFrame:
    """One day of the published cache-hit table; the day predicate reaches
    the Parquet scan."""
    return T.read_table(spark, folder, T.HIT_HISTORY).where(F.col("day") == F.lit(day).cast("date"))


def union_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Published cache-hit rows and the new run's partials, bag union."""
    new = R.compute(R.REPORTS["cache_hits"], requests(spark, folder)).withColumn(
        "batch_id", F.lit("new"))
    return M.union_partials(T.read_table(spark, folder, T.HIT_HISTORY), new)


# --------------------------------------------------------------------------
# Partials


def write_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Cache-hit partials of every run written twice, read back."""
    out_root = _work(spark, "partials")
    reqs = _runs_by_file(spark, folder)
    # Both writes compute this report; Spark then takes the rows that are kept here.
    hits = J.report_partials(reqs, names=("cache_hits",))["cache_hits"].persist(StorageLevel.MEMORY_AND_DISK)
    J.write_report_partials(reqs, out_root, names=("cache_hits",), small_runs=True)
    J.write_report_partials(reqs, out_root, names=("cache_hits",), small_runs=True)
    RN.record_runs(hits.select("batch_id").distinct(), os.path.join(out_root, "finished_runs"))
    hits.unpersist()
    return J.read_partials(spark, out_root, "cache_hits")


def _finish_uncollected(lines: DataFrame, out_root: str) -> None:
    """List the runs as finished but for files still marked '.collect', whose
    runs stopped."""
    done = lines.where(~F.col("file_name").endswith(J.CLAIMED)).select(F.col("file_name").alias("batch_id")).distinct()
    RN.record_runs(done, os.path.join(out_root, "finished_runs"))


def read_partials(spark: SparkSession, folder: str, day: str = "2025-06-03") -> DataFrame:
    """Cache-hit partials of one day, of finished runs only."""
    out_root = _work(spark, "partials")
    J.write_report_partials(_runs_by_file(spark, folder), out_root, names=("cache_hits",), small_runs=True)
    _finish_uncollected(T.read_table(spark, folder, T.LOG_LINES), out_root)
    return J.read_partials(spark, out_root, "cache_hits", [day])


def compact_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, rows and requests per report and day after the small folders of each
    collector file's run were merged into one per day."""
    out_root = _work(spark, "compact")
    reqs = _runs_by_file(spark, folder, T.COLLECTOR_LINES).persist(StorageLevel.MEMORY_AND_DISK)
    J.write_report_partials(reqs, out_root, small_runs=True)
    reqs.unpersist()
    _finish_uncollected(T.read_table(spark, folder, T.COLLECTOR_LINES), out_root)
    J.compact_partials(spark, out_root)
    found = None
    for name in R.PARTIAL_REPORTS:
        rows = J.read_partials(spark, out_root, name)
        requests_of = next(c for c in ("requests", "visits", "attempts") if c in rows.columns)
        counts = rows.groupBy("day").agg(F.count_distinct("batch_id").alias("runs"), F.count(F.lit(1)).alias("rows"),
                                         F.sum(requests_of).alias("requests")).select(F.lit(name).alias("report"), "*")
        found = counts if found is None else found.unionByName(counts)
    return found


def weekly_unique_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's estimated unique clients over seven days, from the summaries
    that each collector file's run has stored; every run is written twice."""
    out_root = _work(spark, "weekly")
    reqs = _runs_by_file(spark, folder, T.COLLECTOR_LINES)
    for _ in range(2):
        J.write_report_partials(reqs, out_root, names=("client_summaries",), small_runs=True)
    RN.record_runs(reqs.select("batch_id").distinct(), os.path.join(out_root, "finished_runs"))
    return J.weekly_unique_clients(spark, out_root)


# --------------------------------------------------------------------------
# Abuse and caching


def busiest_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients with a far larger share of a domain's hourly traffic than usual."""
    return CL.busiest_clients(requests(spark, folder, table=T.BUSY_LINES))


def avoidable_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Files that a node fetched again within a day of delivering them."""
    return CA.avoidable_misses(requests(spark, folder))


# --------------------------------------------------------------------------
# Bandwidth table


def _bandwidth_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return R.compute(R.REPORTS["bandwidth_5min"], _runs_by_file(spark, folder),
                     extra_keys=("batch_id",))


def append_bandwidth(spark: SparkSession, folder: str) -> DataFrame:
    """Each source file's bandwidth rows appended as its own batch."""
    out_root = _work(spark, "bandwidth")
    table = os.path.join(out_root, "bandwidth")
    if not TB.append_bandwidth(_bandwidth_by_file(spark, folder), table,
                               os.path.join(out_root, "dead_letters"), small_runs=True):
        raise RuntimeError("bandwidth rows went to the dead letters")
    return TB.read_bandwidth(spark, table)


def save_failed_rows(spark: SparkSession, folder: str, out_root: str) -> None:
    """Keep the failed rows of finished runs as dead letters."""
    failed = T.read_table(spark, folder, T.FAILED_ROWS)
    failed.write.parquet(os.path.join(out_root, "dead_letters", "save=failed"))
    RN.record_runs(failed.select("batch_id").distinct(), os.path.join(out_root, "finished_runs"))


def replay_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the saved failures into a bandwidth table; a second replay
    finds none."""
    out_root = _work(spark, "replay")
    save_failed_rows(spark, folder, out_root)
    J.replay_failed_bandwidth(spark, out_root)
    J.replay_failed_bandwidth(spark, out_root)
    return TB.read_bandwidth(spark, os.path.join(out_root, "bandwidth"))


# --------------------------------------------------------------------------
# Archive, host list, forwarding


def route_archive(spark: SparkSession, folder: str) -> DataFrame:
    return route_lines(_judged(spark, folder))


def _archive(spark: SparkSession, folder: str, compression: str | None) -> DataFrame:
    root = os.path.join(_work(spark, "archive"), "archive")
    A.write_archive(route_archive(spark, folder), root, compression=compression)
    return A.read_archive(spark, root)


def archive_logs(spark: SparkSession, folder: str) -> DataFrame:
    return _archive(spark, folder, None)


def archive_logs_gzip(spark: SparkSession, folder: str) -> DataFrame:
    return _archive(spark, folder, "gzip")


def archive_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Only accepted, registered requests, archived by day and domain."""
    root = os.path.join(_work(spark, "archive"), "accepted")
    accepted = requests(spark, folder, keep_raw_line=True).where(F.col("registered"))
    A.write_archive(accepted.select("day", "domain", F.col("raw_line").alias("line")), root)
    return A.read_archive(spark, root)


def write_unregistered_hosts(spark: SparkSession, folder: str) -> DataFrame:
    path = os.path.join(_work(spark, "hosts"), "unregistered_hosts")
    H.write_unregistered_hosts(unregistered_hosts(spark, folder), path)
    return H.read_unregistered_hosts(spark, path)


def forward_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of accepted, registered requests pushed to a list kept in
    the shared work folder, read back."""
    target = os.path.join(_work(spark, "forward"), "list")
    accepted = requests(spark, folder, keep_raw_line=True).where(F.col("registered"))
    forward(accepted.select(F.col("raw_line").alias("line")), lambda: FolderListClient(target))
    return spark.read.schema("line string").option("lineSep", "\n").text(target)


# --------------------------------------------------------------------------
# Published table shapes


def export_bandwidth_table(spark: SparkSession, folder: str) -> DataFrame:
    return X.bandwidth_table(bandwidth_5min(spark, folder))


def export_hit_table(spark: SparkSession, folder: str) -> DataFrame:
    return X.hit_table(daily_cache_hits(spark, folder))


def export_url_table(spark: SparkSession, folder: str) -> DataFrame:
    return X.url_table(daily_urls(spark, folder))


def export_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every daily result written as its published table; returns the rows
    written per table."""
    out_root = _work(spark, "export")
    reqs = requests(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    _write_runs(spark, reqs, out_root)
    bw = R.compute(R.REPORTS["bandwidth_5min"], reqs)
    X.bandwidth_table(bw).write.parquet(os.path.join(out_root, "published", "cdn_daydetail"))
    reqs.unpersist()
    days = J.partial_days(spark, out_root, "cache_hits")
    J.run_daily(spark, out_root, days, T.read_table(spark, folder, T.HIT_HISTORY),
                tables=J.DAILY_TABLES + ("daily_visitor_summary",))
    counts = []
    for name, (table, shape) in X.TABLES.items():
        path = os.path.join(out_root, "published", table)
        shape(J.read_daily(spark, out_root, name)).write.parquet(path)
        counts.append(spark.read.parquet(path).select(
            F.lit(table).alias("table"), F.count(F.lit(1)).alias("rows")))
    counts.append(spark.read.parquet(os.path.join(out_root, "published", "cdn_daydetail"))
                  .select(F.lit("cdn_daydetail").alias("table"), F.count(F.lit(1)).alias("rows")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# --------------------------------------------------------------------------
# Streams over the recorded message topic


def message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The recorded topic as a file stream.  A file stream watches a folder
    or a glob, so the single table file is named by a one-file glob."""
    path = T.table_path(folder, T.LOG_MESSAGES)
    return S.recorded_messages(spark, f"{path[:-1]}[{path[-1]}]")


def twice(run) -> None:
    """Run a stream to the end of the topic, then restart it from its
    checkpoint; the restart finds nothing new and must add nothing."""
    run()
    run()


def stream_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the report stream after the whole topic."""
    out_root = _work(spark, "stream-reports")
    dims = load_dimensions(spark, folder)
    twice(lambda: S.stream_reports(spark, message_stream(spark, folder), dims, out_root,
                                    os.path.join(out_root, "checkpoint"), interval=None))
    return S.report_manifest(spark, out_root)


def stream_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the daily tables that follow the report stream: each batch
    rebuilds the days it has rows of."""
    out_root = _work(spark, "stream-daily")
    dims = load_dimensions(spark, folder)
    twice(lambda: S.stream_reports(spark, message_stream(spark, folder), dims, out_root,
                                    os.path.join(out_root, "checkpoint"), interval=None, daily=True))
    return S.daily_manifest(spark, out_root)


def stream_bandwidth_late(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed five-minute bandwidth read through the summing view."""
    out_root = _work(spark, "stream-bandwidth")
    dims = load_dimensions(spark, folder)
    twice(lambda: S.stream_bandwidth(spark, message_stream(spark, folder), dims, out_root,
                                      os.path.join(out_root, "checkpoint"), interval=None))
    return S.bandwidth_view(spark, out_root)


def stream_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Message lines read from the report group's saved offsets."""
    out_root = _work(spark, "stream-resume")
    starts = S.saved_offsets(T.read_table(spark, folder, T.COMMIT_OFFSETS), "edge-reports")
    twice(lambda: S.stream_lines_from_offsets(spark, message_stream(spark, folder), starts,
                                               out_root, os.path.join(out_root, "checkpoint"),
                                               interval=None))
    return S.read_stream_lines(spark, out_root)


def stream_archive(spark: SparkSession, folder: str) -> DataFrame:
    out_root = _work(spark, "stream-archive")
    registry = load_dimensions(spark, folder).registry
    twice(lambda: S.stream_archive(spark, message_stream(spark, folder), registry, out_root,
                                    os.path.join(out_root, "checkpoint"), interval=None))
    return A.read_archive(spark, os.path.join(out_root, "archive"), runs=J.finished_runs(spark, out_root))


def stream_unregistered_hosts(spark: SparkSession, folder: str) -> DataFrame:
    out_root = _work(spark, "stream-hosts")
    dims = load_dimensions(spark, folder)
    twice(lambda: S.stream_unregistered_hosts(spark, message_stream(spark, folder), dims,
                                               out_root, os.path.join(out_root, "checkpoint"),
                                               interval=None))
    return S.streamed_hosts(spark, out_root)


def stream_rejects(spark: SparkSession, folder: str) -> DataFrame:
    out_root = _work(spark, "stream-rejects")
    registry = load_dimensions(spark, folder).registry
    twice(lambda: S.stream_rejects(spark, message_stream(spark, folder), registry, out_root,
                                    os.path.join(out_root, "checkpoint"), interval=None))
    return S.reject_counts(spark, out_root)


def run_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The daily rollup over the partials of all lines, in several finished runs,
    and the published cache-hit history: every event day present is rebuilt in
    all eleven daily tables; returns the manifest."""
    out_root = _work(spark, "run-daily")
    reqs = requests(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    _write_runs(spark, reqs, out_root)
    reqs.unpersist()
    days = J.partial_days(spark, out_root, "cache_hits")
    history = T.read_table(spark, folder, T.HIT_HISTORY)
    return J.run_daily(spark, out_root, days, history)
