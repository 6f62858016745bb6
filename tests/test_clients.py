"""Unique clients over a week and clients that stand out, on made-up requests."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cdnpulse import tables as T
from cdnpulse.operators.caching import avoidable_misses
from cdnpulse.operators.clients import busiest_clients
from cdnpulse.plans import catalog, jobs


def _weekly_exact(requests):
    """Requests and distinct clients per report day and customer, in plain Python."""
    rows = requests.where("registered").select("day", "service_id", "agent_id", "user_id", "ip_num").collect()
    last = max((r.day for r in rows), default=None)
    seen, counts = collections.defaultdict(set), collections.Counter()
    for r in rows:
        for k in range(7):
            day = r.day + dt.timedelta(k)
            if day <= last:
                key = (day, r.service_id, r.agent_id, r.user_id)
                counts[key] += 1
                seen[key] |= {r.ip_num} - {None}
    return {key: (n, len(seen[key])) for key, n in counts.items()}


def test_weekly_clients_are_close_to_exact_counts(spark, sf_check):
    want = _weekly_exact(catalog.requests(spark, sf_check, table=T.COLLECTOR_LINES))
    got = {tuple(r[:4]): (r.requests, r.approx_unique_clients) for r in catalog.weekly_unique_clients(spark, sf_check).collect()}
    assert got.keys() == want.keys() and len(got) > 10
    assert all(got[k][0] == want[k][0] for k in want)
    assert sum(abs(got[k][1] - want[k][1]) <= 0.1 * want[k][1] for k in want) >= 0.95 * len(want)


SUMMARY = "batch_id string, day date, domain string, mark int, service_id int, agent_id int, user_id int, ip_num long, registered boolean"


def test_weekly_clients_by_hand(spark, tmp_path):
    d = [dt.date(2025, 6, k) for k in range(1, 10)]
    rows = [("r1", d[0], "a.test", 13, 1, 1, 1, 7, True), ("r1", d[0], "b.test", 14, 1, 1, 1, 7, True),
            ("r2", d[1], "a.test", 13, 1, 1, 1, 8, True), ("r2", d[8], "a.test", 13, 1, 1, 1, 9, True),
            ("r2", d[8], "c.test", 13, 2, 2, 2, None, True), ("r2", d[8], "x.test", 13, 0, 0, 0, 5, False),
            ("stopped", d[8], "a.test", 13, 1, 1, 1, 4, True)]
    root, frame = str(tmp_path), spark.createDataFrame(rows, SUMMARY)
    for _ in range(2):  # a run that is written again counts once
        jobs.write_report_partials(frame, root, names=("client_summaries",))
    assert jobs.weekly_unique_clients(spark, root).collect() == []
    jobs.record_finished(spark, root, ["r1", "r2"])
    want = {(d[0], 1, 1, 1, 2, 1), (d[7], 1, 1, 1, 1, 1), (d[8], 1, 1, 1, 1, 1), (d[8], 2, 2, 2, 1, 0)} | {
        (day, 1, 1, 1, 3, 2) for day in d[1:7]}
    assert {tuple(r) for r in jobs.weekly_unique_clients(spark, root).collect()} == want
    jobs.compact_partials(spark, root)
    assert {tuple(r) for r in jobs.weekly_unique_clients(spark, root).collect()} == want


def _at(hour, minute=0, second=0, day=2):
    return dt.datetime(2025, 6, day, hour, minute, second)


def test_only_clients_above_their_usual_share(spark):
    rows = ([(_at(1), "a.test", 1, 10)] * 10 + [(_at(1), "a.test", 2, 90)] * 10  # nothing before this hour
            + [(_at(2), "a.test", 1, 50)] * 10 + [(_at(2), "a.test", 2, 40)] * 10 + [(_at(2), "a.test", None, 100)]
            + [(_at(3), "a.test", 3, 1000)] * 9  # too few requests
            + [(_at(2), "free.test", 1, 0)] * 10 + [(_at(3), "free.test", 1, 5)] * 10)
    frame = spark.createDataFrame(rows, "ts timestamp_ntz, domain string, ip_num long, size int").withColumn(
        "bytes", F.col("size").cast("decimal(30,9)"))
    assert [tuple(r) for r in busiest_clients(frame).collect()] == [(_at(2), "a.test", 1, 10, Decimal(500), 0.5, 0.1)]
    assert busiest_clients(frame.limit(0)).collect() == []


def test_misses_after_an_earlier_delivery(spark):
    rows = [("n1", "x", _at(1), False), ("n1", "x", _at(1), False),  # same second: not earlier
            ("n1", "x", _at(1, 0, 1), False), ("n1", "x", _at(2), True), ("n2", "x", _at(3), False),
            ("n1", "x", _at(2, day=3), False), ("n1", "x", _at(2, 0, 1, day=4), False),  # a day, and a second more
            ("", "y", _at(5), True), ("", "y", _at(6), False), ("", "y", _at(6), False), ("n1", "z", _at(1), False)]
    frame = spark.createDataFrame(rows, "node_ip string, url string, ts timestamp_ntz, is_hit boolean").select(
        "*", F.to_date("ts").alias("day"), F.lit("a.test").alias("domain"), F.lit("a.test").alias("host"),
        F.lit("GET").alias("method"), F.lit(200).alias("status"), F.lit(3).cast("decimal(30,9)").alias("bytes"))
    others = frame.withColumn("method", F.lit("HEAD")).union(frame.withColumn("status", F.lit(206)))
    got = {tuple(r) for r in avoidable_misses(frame.union(others)).collect()}
    assert got == {(dt.date(2025, 6, 2), "a.test", "a.test", "x", 5, 4, 1, Decimal(3)),
                   (dt.date(2025, 6, 3), "a.test", "a.test", "x", 1, 1, 1, Decimal(3)),
                   (dt.date(2025, 6, 2), "a.test", "a.test", "y", 3, 2, 2, Decimal(6))}
    assert avoidable_misses(frame.limit(0)).collect() == []
