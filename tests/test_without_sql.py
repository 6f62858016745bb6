"""Queries whose result no SQL states exactly, checked against brute-force
Python versions, round trips and accuracy bounds."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cdnpulse.functions.columns import java_string_hash
from cdnpulse.plans import catalog


def java_hash(text: str) -> int:
    """String.hashCode over UTF-16 code units, as a signed 32-bit int."""
    data = text.encode("utf-16-be", "surrogatepass")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % 2**32
    return h - 2**32 if h >= 2**31 else h


def test_hash_of_made_up_strings(spark):
    values = ["", "Aa", "BB", "cdn.example", "*.a.example", "päth/\U0001F600?x=1", "a" * 5000]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.h for r in df.select("v", java_string_hash(F.col("v")).alias("h")).collect()}
    assert got == {v: java_hash(v) for v in values}
    assert got["Aa"] == got["BB"] == 2112 and got[""] == 0


def test_domain_hash_ids(spark, sf_small):
    rows = catalog.domain_hash_ids(spark, sf_small).collect()
    assert rows and all(r.hash_id == java_hash(r.value) for r in rows)
    keys = collections.Counter((r.kind, r.value) for r in rows)
    assert max(keys.values()) == 1


def test_kafka_lines_decode(spark, sf_small):
    table = pq.read_table(f"{sf_small}/log_messages.parquet").to_pylist()
    want = {(m["topic"], m["partition"], m["offset"]): m["value"].decode("utf-8", "replace")
            for m in table if m["value"] is not None}
    got = {(r.topic, r.partition, r.offset): r.line
           for r in catalog.kafka_lines(spark, sf_small).collect()}
    assert got == want


def test_approx_unique_clients_accuracy(spark, sf_check):
    approx = catalog.approx_unique_clients(spark, sf_check)
    exact = None
    for dim in ("area", "isp", "status"):
        part = getattr(catalog, {"area": "daily_areas", "isp": "daily_isps",
                                 "status": "daily_statuses"}[dim])(spark, sf_check)
        part = part.select(*[c for c in part.columns if c != dim], F.lit(dim).alias("dimension"),
                           F.col(dim).cast("int").alias("code"))
        exact = part if exact is None else exact.unionByName(part)
    keys = ["day", "domain", "mark", "service_id", "agent_id", "user_id", "dimension", "code"]
    joined = approx.join(exact, keys, "full").collect()
    assert all(r.approx_unique_ips is not None and r.unique_ips is not None for r in joined)
    close = sum(abs(r.approx_unique_ips - r.unique_ips) <= 0.1 * r.unique_ips for r in joined)
    assert close >= 0.95 * len(joined)
    assert all(r.approx_unique_ips >= 0 for r in joined)


def test_export_hit_table(spark, sf_small):
    daily = catalog.daily_cache_hits(spark, sf_small).collect()
    want = collections.Counter(
        (r.mark, r.service_id, r.agent_id, r.user_id, java_hash(r.domain),
         r.day.strftime("%Y%m%d"), r.hits, r.requests, float(r.hit_bytes), float(r.bytes))
        for r in daily)
    got = collections.Counter(tuple(r) for r in catalog.export_hit_table(spark, sf_small).collect())
    assert got == want


def test_export_url_table(spark, sf_small):
    daily = catalog.daily_urls(spark, sf_small).collect()
    want = collections.Counter(
        (r.mark, r.service_id, r.agent_id, r.user_id, r.domain, java_hash(r.domain),
         r.day.strftime("%Y%m%d"), r.url, java_hash(r.url), r.visits, r.inbound)
        for r in daily)
    got = collections.Counter(tuple(r) for r in catalog.export_url_table(spark, sf_small).collect())
    assert got == want


def test_export_tables_cover_every_daily_table(spark, sf_small):
    counts = {r.table: r.rows for r in catalog.export_tables(spark, sf_small).collect()}
    assert counts["cdn_hit"] == catalog.daily_cache_hits(spark, sf_small).count()
    assert counts["cdn_url"] == catalog.daily_urls(spark, sf_small).count()
    assert counts["cdn_daydetail"] == catalog.bandwidth_5min(spark, sf_small).count()
    assert len(counts) == 13
