"""Streams equal the batch computation over the same message lines, however
the topic is cut into micro-batches and across a restart."""

from __future__ import annotations

import collections
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cdnpulse import tables as T
from cdnpulse.operators import reports as R
from cdnpulse.operators.requests import accepted_requests, judge_lines, route_archive
from cdnpulse.plans import catalog
from cdnpulse.sinks import tables as TB
from cdnpulse.streaming import jobs as S


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _split_topic(spark, folder, parts=4):
    """The recorded topic written as several files, one micro-batch each."""
    target = tempfile.mkdtemp(prefix="topic-")
    messages = T.read_table(spark, folder, T.LOG_MESSAGES)
    for i in range(parts):
        messages.where(F.pmod("partition", F.lit(parts)) == i).coalesce(1).write.parquet(
            os.path.join(target, f"slice={i}"))
    return target


def _batch_lines(spark, folder):
    return S.as_log_lines(T.read_table(spark, folder, T.LOG_MESSAGES), "batch").drop("batch_id")


def test_bandwidth_stream_equals_batch_over_several_batches(spark, sf_small):
    topic = _split_topic(spark, sf_small)
    out = tempfile.mkdtemp(prefix="bw-")
    dims = catalog.load_dimensions(spark, sf_small)
    for _ in range(2):
        stream = spark.readStream.schema(S.MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1) \
            .parquet(os.path.join(topic, "*"))
        S.stream_bandwidth(spark, stream, dims, out, os.path.join(out, "ck"), interval=None)
    assert _batch_count(spark, out) >= 4
    want = R.compute(R.REPORTS["bandwidth_5min"], accepted_requests(_batch_lines(spark, sf_small), dims))
    assert _bag(S.bandwidth_view(spark, out)) == _bag(want)


def _batch_count(spark, out):
    return TB.read_bandwidth(spark, os.path.join(out, "bandwidth")).select("batch_id").distinct().count()


def test_stream_archive_equals_batch_route(spark, sf_small):
    registry = catalog.load_dimensions(spark, sf_small).registry
    want = route_archive(judge_lines(_batch_lines(spark, sf_small), registry))
    assert _bag(catalog.stream_archive(spark, sf_small)) == _bag(want)


def test_stream_rejects_counts_every_message(spark, sf_small):
    got = {r.outcome: r.lines for r in catalog.stream_rejects(spark, sf_small).collect()}
    table = pq.read_table(f"{sf_small}/log_messages.parquet")
    assert sum(got.values()) == table.num_rows
    assert got.get("no_value", 0) == table.column("value").null_count


def test_stream_hosts_equal_batch_hosts(spark, sf_small):
    dims = catalog.load_dimensions(spark, sf_small)
    want = accepted_requests(_batch_lines(spark, sf_small), dims).where(~F.col("registered")) \
        .select("host").distinct()
    assert _bag(catalog.stream_unregistered_hosts(spark, sf_small)) == _bag(want)


def test_stream_resume_starts_at_latest_save(spark, sf_small):
    saves = pq.read_table(f"{sf_small}/commit_offsets.parquet").to_pylist()
    start = {}
    for s in saves:
        if s["group_id"] != "edge-reports":
            continue
        key = (s["topic"], s["partition"])
        if key not in start or (s["saved_at"], s["offset"]) > start[key][0]:
            start[key] = ((s["saved_at"], s["offset"]), s["offset"])
    messages = pq.read_table(f"{sf_small}/log_messages.parquet").to_pylist()
    want = {(m["topic"], m["partition"], m["offset"]) for m in messages if m["value"] is not None
            and m["offset"] >= start.get((m["topic"], m["partition"]), (None, -1))[1]}
    got = [(r.topic, r.partition, r.offset) for r in catalog.stream_resume(spark, sf_small).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_stream_reports_manifest_equals_batch(spark, sf_small):
    dims = catalog.load_dimensions(spark, sf_small)
    requests = accepted_requests(_batch_lines(spark, sf_small), dims)
    want = collections.Counter()
    for name in ("bandwidth_5min",) + R.PARTIAL_REPORTS:
        for r in R.compute(R.REPORTS[name], requests).groupBy("day").count().collect():
            want[(name, r.day, r["count"])] += 1
    hosts = requests.where(~F.col("registered")).select("host").distinct().count()
    if hosts:
        want[("unregistered_hosts", None, hosts)] += 1
    assert _bag(catalog.stream_reports(spark, sf_small)) == want


def _run_twice(spark, topic, dims, out, **options):
    """The report stream over ``topic``, stopped and started anew with another
    checkpoint."""
    for checkpoint in ("first", "second"):
        stream = spark.readStream.schema(S.MESSAGE_SCHEMA).option("maxFilesPerTrigger", 2).parquet(os.path.join(topic, "*"))
        S.stream_reports(spark, stream, dims, out, os.path.join(out, checkpoint), interval=None, **options)


def test_new_checkpoint_adds_only_new_messages(spark, sf_small, tmp_path):
    dims = catalog.load_dimensions(spark, sf_small)
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    messages = T.read_table(spark, sf_small, T.LOG_MESSAGES).where("partition < 4")
    half = messages.groupBy("partition").agg(F.percentile_approx("offset", 0.5).alias("half"))
    messages = messages.join(half, "partition").select(*messages.columns, (F.col("offset") > F.col("half")).alias("late")).persist()
    messages.where("not late").drop("late").coalesce(1).write.parquet(f"{topic}/slice=0")
    _run_twice(spark, topic, dims, out)
    before = S.bandwidth_view(spark, out).count()
    # The next stream cuts the topic otherwise: old and new messages come in one batch.
    messages.drop("late").coalesce(1).write.parquet(f"{topic}/slice=1")
    _run_twice(spark, topic, dims, out)
    lines = S.as_log_lines(messages.drop("late"), "all").drop("batch_id")
    want = R.compute(R.REPORTS["bandwidth_5min"], accepted_requests(lines, dims))
    assert 0 < before < want.count()
    assert _bag(S.bandwidth_view(spark, out)) == _bag(want)


def test_stopped_batch_is_not_seen_and_counts_once_later(spark, sf_small, tmp_path, monkeypatch):
    dims = catalog.load_dimensions(spark, sf_small)
    topic, out = _split_topic(spark, sf_small, 2), str(tmp_path / "out")
    with monkeypatch.context() as patch:
        patch.setattr(S.RN, "record_runs", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(Exception, match="stopped"):
            _run_twice(spark, topic, dims, out)
    assert S.bandwidth_view(spark, out).count() == 0
    _run_twice(spark, topic, dims, out)
    want = R.compute(R.REPORTS["bandwidth_5min"], accepted_requests(_batch_lines(spark, sf_small), dims))
    assert _bag(S.bandwidth_view(spark, out)) == _bag(want)


def test_daily_tables_follow_the_stream(spark, sf_small, tmp_path, monkeypatch):
    dims = catalog.load_dimensions(spark, sf_small)
    rebuilt, run_daily = [], S.J.run_daily
    monkeypatch.setattr(S.J, "run_daily", lambda spark, root, days, **k: (rebuilt.append(days), run_daily(spark, root, days, **k)))
    _run_twice(spark, _split_topic(spark, sf_small, 4), dims, str(tmp_path), daily=True)
    requests = accepted_requests(_batch_lines(spark, sf_small), dims).persist()
    assert len(rebuilt) == 2 and all(rebuilt)
    visitors = R.compute(R.REPORTS["visitor_summary"], requests)
    for name in S.J.DAILY_TABLES:
        got = S.J.read_daily(spark, str(tmp_path), name)
        want = S.J.daily_table(name, {r: R.compute(R.REPORTS[r], requests).withColumn("batch_id", F.lit("all"))
                                      for r in R.PARTIAL_REPORTS}, None)
        assert _bag(got.select(*want.columns)) == _bag(want), name
    found = {(r.output, r.day): (r.rows, r.requests, r.unique_ips) for r in S.daily_manifest(spark, str(tmp_path)).collect()}
    for day, n, unique in R.unique_clients(visitors, "area").groupBy("day").agg(F.sum("requests"), F.sum("unique_ips")).collect():
        assert found["daily_areas", day][1:] == (n, unique) and found["daily_urls", day][1:] == (n, None)


def test_start_offsets_name_every_partition(spark):
    starts = spark.createDataFrame([("logs", 1, 7)], "topic string, partition int, offset bigint")
    assert json.loads(S.starting_offsets_json(starts, {"logs": 3})) == {"logs": {"0": -2, "1": 7, "2": -2}}
