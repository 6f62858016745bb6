"""End-to-end batch jobs: the report run, the daily rollup and the archive.

Each job reads its inputs, does all of its work as Spark DataFrame plans and
writes to folders under an output root; it returns a small manifest of what
it wrote (one row per output and day), computed by Spark from the written
tables.

Layout under the output root::

    claims/            which run took which log file (report runs)
    finished_runs/     runs whose outputs are all written, with their offsets
    partials/<report>/ day=/batch_id=/  per-run partial reports
    bandwidth/         day=/batch_id=/  five-minute bandwidth table
    dead_letters/      save=/  bandwidth rows whose write failed
    quarantine/        batch_id=/  rejected lines with their reason
    unregistered_hosts/            text file of unregistered hosts
    daily/<table>/     day=/  daily tables
    archive/           day=/domain=/batch_id=/  raw-line archive
    archive_claims/    which archive run took which finished file
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnpulse.operators import clients as CL
from cdnpulse.operators import daily as M
from cdnpulse.operators import reports as R
from cdnpulse.operators.lookups import sized_broadcast
from cdnpulse.operators.requests import (Dimensions, enrich, judge_lines, quarantine,
                                         route_archive)
from cdnpulse.rules import DEFAULT_RULES, Rules
from cdnpulse.session import side_by_side
from cdnpulse.sinks import archive as A
from cdnpulse.sinks import files
from cdnpulse.sinks import hosts as H
from cdnpulse.sinks import partials as P
from cdnpulse.sinks import runs as RN
from cdnpulse.sinks import tables as TB
from cdnpulse.sources.logs import read_logs

NEW, CLAIMED, FINISHED = ".log", ".collect", ".finsh"
# Claimed files of one run up to this many are broadcast to tag their lines.
MAX_BROADCAST_FILES = 5_000_000
# A folder is read whole if at least one in so many of its files is wanted.
WHOLE_FOLDER_SHARE = 10
CLAIM_SCHEMA = "stem string, batch_id string, claimed_at timestamp_ntz"
MANIFEST_SCHEMA = "output string, day date, rows bigint"
DAILY_TABLES = ("daily_cache_hits", "daily_clients", "daily_crawlers", "daily_referrers",
                "daily_page_file_requests", "daily_image_traffic", "daily_urls",
                "daily_downloads", "daily_areas", "daily_isps", "daily_statuses")
UNIQUE_OF = {"daily_areas": "area", "daily_isps": "isp", "daily_statuses": "status"}


def new_run_id(label: str = "run") -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def stem(name: str) -> str:
    """File name without its state suffix."""
    for suffix in (NEW, CLAIMED, FINISHED):
        if name.endswith(suffix):
            return name[: -len(suffix)]
    return name


def _path(root: str, *parts: str) -> str:
    return os.path.join(root, *parts)


# --------------------------------------------------------------------------
# Claims: which run took which file


def _claims(spark: SparkSession, table: str) -> DataFrame:
    """Latest claim per file stem."""
    if not files.exists(spark, table):
        return spark.createDataFrame([], CLAIM_SCHEMA)
    rows = spark.read.schema(CLAIM_SCHEMA).parquet(table)
    latest = F.max_by(F.struct("batch_id", "claimed_at"), "claimed_at")
    return rows.groupBy("stem").agg(latest.alias("w")).select(
        "stem", "w.batch_id", "w.claimed_at")


def claim_files(spark: SparkSession, folder: str, claims_table: str, run_id: str,
                take_new: bool = True) -> DataFrame:
    """Claim the new files of ``folder`` for ``run_id`` and return the claims
    (``stem, batch_id``) of every claimed file still to be processed.

    A claim is recorded before the file is renamed from '.log' to
    '.collect', so a stop at any point leaves each file either new or with
    a recorded claim.  A file already claimed by a run that stopped keeps
    that run's batch id, so retaking it overwrites the stopped run's output
    instead of adding to it.
    """
    names = files.list_files(spark, folder)
    new = [n for n in names if n.endswith(NEW)] if take_new else []
    if new:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        spark.createDataFrame([(stem(n), run_id, now) for n in new], CLAIM_SCHEMA) \
            .write.mode("append").parquet(claims_table)
        for n in new:
            files.rename(spark, _path(folder, n), _path(folder, stem(n) + CLAIMED))
    claimed = sorted({stem(n) for n in names if n.endswith(CLAIMED)} | {stem(n) for n in new})
    if not claimed:
        return spark.createDataFrame([], "stem string, batch_id string")
    pending = spark.createDataFrame([(s,) for s in claimed], "stem string")
    known = _claims(spark, claims_table).select("stem", "batch_id")
    return (pending.join(known, "stem", "left")
            .select("stem", F.coalesce("batch_id", F.lit(run_id)).alias("batch_id")))


def finish_files(spark: SparkSession, folder: str, stems: list[str]) -> None:
    for s in stems:
        files.rename(spark, _path(folder, s + CLAIMED), _path(folder, s + FINISHED))


def finished_runs(spark: SparkSession, out_root: str) -> DataFrame:
    """``batch_id`` of the runs whose outputs are complete."""
    return RN.finished_runs(spark, _path(out_root, "finished_runs"))


def record_finished(spark: SparkSession, out_root: str, batch_ids: list[str]) -> None:
    RN.record_finished(spark, _path(out_root, "finished_runs"), batch_ids)


# --------------------------------------------------------------------------
# Report run


def report_partials(requests: DataFrame, rules: Rules = DEFAULT_RULES,
                    names: tuple[str, ...] = R.STORED_REPORTS) -> dict[str, DataFrame]:
    """The partial reports of requests carrying a ``batch_id``."""
    return {name: R.compute(R.REPORTS[name], requests, rules, extra_keys=("batch_id",))
            for name in names}


def write_report_partials(requests: DataFrame, out_root: str,
                          batch_ids: Iterable[str] = (), rules: Rules = DEFAULT_RULES,
                          names: tuple[str, ...] = R.STORED_REPORTS, small_runs: bool = False) -> None:
    """Write the partial reports ``names`` of ``requests``, replacing their
    batches and those in ``batch_ids``."""
    reports = report_partials(requests, rules, names)

    def write(name: str) -> None:
        P.write_partial(reports[name], _path(out_root, "partials", name), batch_ids, small_runs=small_runs)

    # The first report fills the cache of persisted requests for the others.
    write(names[0])
    side_by_side(write, names[1:])


def day_counts(rows: DataFrame, output: str) -> DataFrame:
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(output).alias("output"), "day", "rows")


def read_partials(spark: SparkSession, out_root: str, report: str, days: list | None = None,
                  running: Iterable[str] = ()) -> DataFrame:
    """A report's partial rows of all finished runs, and of those still ``running``."""
    runs = finished_runs(spark, out_root)
    running = [(batch_id,) for batch_id in running]
    if running:
        runs = runs.union(spark.createDataFrame(running, "batch_id string")).distinct()
    return P.read_partial(spark, _path(out_root, "partials", report),
                          schema_of(spark, R.partial_schema(R.REPORTS[report])), days, runs)


def compact_partials(spark: SparkSession, out_root: str, days: list | None = None) -> None:
    """Merge the small folders of finished runs into one folder per report and day."""
    runs = finished_runs(spark, out_root)

    def compact(report: str) -> None:
        P.compact_days(spark, _path(out_root, "partials", report),
                       schema_of(spark, R.partial_schema(R.REPORTS[report])), runs, days)

    side_by_side(compact, R.STORED_REPORTS)


def replay_failed_bandwidth(spark: SparkSession, out_root: str) -> None:
    """Retry the bandwidth rows that finished runs could not write; rows that
    fail again stay for the next call."""
    TB.replay_dead_letters(spark, _path(out_root, "dead_letters"), _path(out_root, "bandwidth"),
                           finished_runs(spark, out_root))


def process_lines(spark: SparkSession, lines: DataFrame, dims: Dimensions, out_root: str,
                  batch_ids: list[str], rules: Rules = DEFAULT_RULES,
                  add_hosts: bool = False) -> tuple[int, bool]:
    """The body of a report run over ``lines`` carrying a ``batch_id``:
    quarantine, unregistered hosts, bandwidth, nine partials, client summaries.  Returns the
    number of unregistered hosts and whether the bandwidth rows reached their
    table (else they are dead letters).  With ``add_hosts`` the run's hosts join
    the list of earlier ones instead of replacing it."""
    judged = judge_lines(lines, dims.registry, rules).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (quarantine(judged, extra=("batch_id",))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(_path(out_root, "quarantine")))
        requests = enrich(judged.where(F.col("reject_reason").isNull()), dims, rules,
                          extra=("batch_id",)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            unregistered = requests.where(~F.col("registered")).select("host").distinct()
            write = H.add_unregistered_hosts if add_hosts else H.write_unregistered_hosts
            write(unregistered, _path(out_root, "unregistered_hosts"))
            bandwidth = R.compute(R.REPORTS["bandwidth_5min"], requests, rules,
                                  extra_keys=("batch_id",))
            written = TB.append_bandwidth(bandwidth, _path(out_root, "bandwidth"),
                                          _path(out_root, "dead_letters"), batch_ids)
            write_report_partials(requests, out_root, batch_ids, rules)
            host_count = unregistered.count()
        finally:
            requests.unpersist()
    finally:
        judged.unpersist()
    return host_count, written


def run_manifest(spark: SparkSession, out_root: str, batch_ids: list[str],
                 host_count: int, written: bool = True) -> DataFrame:
    """Rows per output and day written by the given batches."""
    mine = F.col("batch_id").isin(*batch_ids)
    if written:
        bw = TB.read_bandwidth(spark, _path(out_root, "bandwidth"))
    else:  # rows saved for replay count as written by this run
        bw = TB.latest_dead_letters(TB.pending_dead_letters(spark, _path(out_root, "dead_letters")))
    parts = [day_counts(bw.where(mine), "bandwidth_5min")]
    for name in R.PARTIAL_REPORTS:
        parts.append(day_counts(read_partials(spark, out_root, name, running=batch_ids).where(mine), name))
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    if host_count:
        manifest = manifest.unionByName(spark.createDataFrame(
            [("unregistered_hosts", None, host_count)], MANIFEST_SCHEMA))
    return manifest


def schema_of(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def run_reports(spark: SparkSession, log_folder: str, dims: Dimensions, out_root: str,
                rules: Rules = DEFAULT_RULES, run_id: str | None = None) -> DataFrame:
    """One report run over the new and retaken files of ``log_folder``.

    Replays saved bandwidth failures, claims new files, parses and enriches
    the lines once, writes the outputs, records the run as done and then
    marks its files finished.  After a stop, an unfinished run is retaken
    whole under its old batch id; of a run already recorded as done, only the
    remaining files are marked.  Returns the manifest (empty when there was
    no file to take).
    """
    run_id = run_id or new_run_id()
    replay_failed_bandwidth(spark, out_root)
    claims = claim_files(spark, log_folder, _path(out_root, "claims"), run_id)
    taken = [(r.stem, r.batch_id) for r in claims.collect()]
    mine = finished_runs(spark, out_root).where(F.col("batch_id").isin(*{b for _, b in taken}))
    done = {r.batch_id for r in mine.collect()}
    finish_files(spark, log_folder, [s for s, b in taken if b in done])
    taken = [(s, b) for s, b in taken if b not in done]
    if not taken:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    # Marking files does not change this table, unlike the folder listing.
    claims = spark.createDataFrame(taken, "stem string, batch_id string")
    lines = read_logs(spark, log_folder, f"*{CLAIMED}")
    claimed = claims.withColumn("file_name", F.concat("stem", F.lit(CLAIMED)))
    lines = lines.join(sized_broadcast(claimed, MAX_BROADCAST_FILES), "file_name").drop("stem")
    batch_ids = sorted({b for _, b in taken})
    host_count, written = process_lines(spark, lines, dims, out_root, batch_ids, rules)
    manifest = run_manifest(spark, out_root, batch_ids, host_count, written)
    manifest = keep_result(manifest, out_root, run_id)
    record_finished(spark, out_root, batch_ids)
    finish_files(spark, log_folder, [s for s, _ in taken])
    return manifest


def keep_result(df: DataFrame, out_root: str, run_id: str) -> DataFrame:
    """Write a small result under the output root and read it back, so it no
    longer depends on inputs that the job is about to change."""
    path = _path(out_root, "manifests", run_id)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# --------------------------------------------------------------------------
# Daily rollup


def daily_table(name: str, partials: dict[str, DataFrame],
                history: DataFrame | None) -> DataFrame:
    """Daily rows of one table from the given partial rows of its days."""
    if name in UNIQUE_OF:
        return M.daily_unique(partials["visitor_summary"].drop("batch_id"), UNIQUE_OF[name])
    report = {v: k for k, v in R.DAILY_OF.items()}[name]
    if name == "daily_cache_hits" and history is not None:
        return M.daily_cache_hits(history, partials["cache_hits"])
    return M.daily_rows(report, partials[report].drop("batch_id"))


def partial_of(name: str) -> str:
    """The partial report a daily table is built from."""
    if name in UNIQUE_OF:
        return "visitor_summary"
    return {v: k for k, v in R.DAILY_OF.items()}[name]


def partial_days(spark: SparkSession, out_root: str, report: str, running: Iterable[str] = ()) -> list:
    """The explicit list of event days of a partial table's rows of finished runs,
    or of the ``running`` ones alone (a handful of dates)."""
    rows = read_partials(spark, out_root, report, running=running)
    if running:
        rows = rows.where(F.col("batch_id").isin(*running))
    return sorted(r.day for r in rows.select("day").distinct().collect())


def daily_schema(name: str) -> str:
    if name in UNIQUE_OF:
        keys = [(k, R.KEY_TYPES[k]) for k in (*R.BASE_KEYS, UNIQUE_OF[name])]
        return ", ".join(f"{k} {t}" for k, t in keys) + \
            ", requests bigint, bytes decimal(38,9), unique_ips bigint"
    report = {v: k for k, v in R.DAILY_OF.items()}[name]
    return R.daily_schema(R.REPORTS[report])


def run_daily(spark: SparkSession, out_root: str, days: list, history: DataFrame | None = None,
              tables: tuple[str, ...] = DAILY_TABLES, running: Iterable[str] = ()) -> DataFrame:
    """Rebuild the given days of each daily table from the partials of all
    finished runs, and of those still ``running``, on those days.  For cache hits
    the published history of the days is added, but for runs whose partials are
    here.  Each day is replaced whole.  Returns the manifest."""
    if not days:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    needed = {partial_of(t) for t in tables}
    partials = {name: read_partials(spark, out_root, name, days, running) for name in R.PARTIAL_REPORTS if name in needed}
    if history is not None:
        history = history.where(F.col("day").isin(*days)).join(finished_runs(spark, out_root), "batch_id", "left_anti")
    visitors = None
    if sum(partial_of(t) == "visitor_summary" for t in tables) > 1:
        # Several tables need the visitors of a day; their runs are merged once.
        visitors = M.merged_visitors(partials["visitor_summary"]).persist(StorageLevel.MEMORY_AND_DISK)
        partials["visitor_summary"] = visitors.withColumn("batch_id", F.lit(None).cast("string"))
    manifest = []
    try:
        for name in tables:
            found = TB.replace_days(daily_table(name, partials, history), _path(out_root, "daily", name), days)
            manifest += [(name, day, n) for day, n in found.items() if n]
    finally:
        if visitors is not None:
            visitors.unpersist()
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def read_daily(spark: SparkSession, out_root: str, name: str, days: list | None = None) -> DataFrame:
    return TB.read_days(spark, _path(out_root, "daily", name), daily_schema(name), days)


def weekly_unique_clients(spark: SparkSession, out_root: str) -> DataFrame:
    """Unique clients of each customer over the seven days up to every event day,
    from the stored summaries of finished runs."""
    summaries = read_partials(spark, out_root, "client_summaries")
    return CL.weekly_unique_clients(summaries, summaries.agg(F.max("day")).first()[0])


# --------------------------------------------------------------------------
# Archive run


def run_archive(spark: SparkSession, log_folder: str, registry: DataFrame, out_root: str,
                run_id: str | None = None) -> DataFrame:
    """Archive the finished files of ``log_folder`` not archived before.

    Files are claimed for the run (``archive_claims``) before their lines
    are written under ``batch_id`` = the run id, and marked done after; a
    restart retakes claimed files under the same batch id, which replaces
    the stopped run's files.  Returns lines archived per day and domain.
    """
    run_id = run_id or new_run_id("archive")
    claims_table = _path(out_root, "archive_claims")
    done_table = _path(out_root, "archive_done")
    finished = [stem(n) for n in files.list_files(spark, log_folder) if n.endswith(FINISHED)]
    if not finished:
        return spark.createDataFrame([], "day date, domain string, lines bigint")
    # The history of archived files grows without end, so it is matched
    # against this folder's finished files in Spark; only the files still
    # to take (bounded by the folder's listing) come back to the driver.
    pending = spark.createDataFrame([(s,) for s in finished], "stem string")
    if files.exists(spark, done_table):
        pending = pending.join(spark.read.schema("stem string").parquet(done_table),
                               "stem", "left_anti")
    pending = pending.join(_claims(spark, claims_table).select("stem", "batch_id"), "stem", "left")
    rows = pending.collect()
    todo = [r.stem for r in rows]
    known = {r.stem: r.batch_id for r in rows if r.batch_id is not None}
    if not todo:
        return spark.createDataFrame([], "day date, domain string, lines bigint")
    fresh = [s for s in todo if s not in known]
    if fresh:
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        spark.createDataFrame([(s, run_id, now) for s in fresh], CLAIM_SCHEMA) \
            .write.mode("append").parquet(claims_table)
    by_batch: dict[str, list[str]] = {}
    for s in todo:
        by_batch.setdefault(known.get(s, run_id), []).append(s)
    archive_root = _path(out_root, "archive")
    for batch_id, stems in sorted(by_batch.items()):
        if len(stems) * WHOLE_FOLDER_SHARE >= len(finished):
            names = spark.createDataFrame([(s + FINISHED,) for s in stems], "file_name string")
            lines = read_logs(spark, log_folder, f"*{FINISHED}").join(
                sized_broadcast(names, MAX_BROADCAST_FILES), "file_name", "left_semi")
        else:
            lines = read_logs(spark, [_path(log_folder, s + FINISHED) for s in stems])
        routed = route_archive(judge_lines(lines, registry))
        A.write_archive(routed, archive_root, batch_id=batch_id)
    spark.createDataFrame([(s,) for s in todo], "stem string").write.mode("append") \
        .parquet(done_table)
    archived = A.read_archive(spark, archive_root, with_batch=True)
    return archived.groupBy("day", "domain").agg(F.count(F.lit(1)).alias("lines"))
