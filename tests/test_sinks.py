"""Sinks on small made-up rows: the host list, dead-letter replay and day
replacement.  All hosts and batch names are invented."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal
from cdnpulse.sinks import tables as TB

DEAD = ("batch_id string, saved_at timestamp_ntz, domain string, bucket timestamp_ntz, "
        "node_ip string, mark int, service_id int, agent_id int, user_id int, "
        "bits decimal(38,9), miss_bits decimal(38,9)")


def test_dead_letters_of_a_stopped_run_wait_for_it(spark, tmp_path):
    dead, table = str(tmp_path / "dead"), str(tmp_path / "bw")
    row = ("b1", dt.datetime(2025, 6, 3), "a.test", dt.datetime(2025, 6, 2, 10, 5), "n1", 13, 1, 2, 3, Decimal(80), Decimal(8))
    spark.createDataFrame([row], DEAD).write.parquet(os.path.join(dead, "save=a"))
    assert TB.replay_dead_letters(spark, dead, table, spark.createDataFrame([("b0",)], "batch_id string")) == 0
    assert TB.replay_dead_letters(spark, dead, table, spark.createDataFrame([("b1",)], "batch_id string")) == 1


def test_emptied_day_reads_back_empty(spark, tmp_path):
    table, schema = str(tmp_path / "daily"), "day date, domain string, hits bigint"
    d1, d2 = dt.date(2025, 6, 1), dt.date(2025, 6, 2)
    first = spark.createDataFrame([(d1, "a.test", 1), (d2, "a.test", 2), (d2, "b.test", 2)], schema)
    assert TB.replace_days(first, table, [d1, d2]) == {d1: 1, d2: 2}
    assert TB.replace_days(spark.createDataFrame([], schema), table, [d1]) == {d1: 0}
    assert TB.replace_days(first.where("domain = 'b.test'"), table, [d1, d2]) == {d1: 0, d2: 1}
    assert [tuple(r) for r in TB.read_days(spark, table, schema).collect()] == [(d2, "b.test", 2)]


def test_replay_takes_latest_copy_once(spark):
    root = tempfile.mkdtemp()
    bucket = dt.datetime(2025, 6, 2, 10, 5)
    early, late = dt.datetime(2025, 6, 3), dt.datetime(2025, 6, 4)
    rows = [("b1", early, "a.test", bucket, "n1", 13, 1, 2, 3, Decimal(80), Decimal(8)),
            ("b1", late, "a.test", bucket, "n1", 13, 1, 2, 3, Decimal(96), Decimal(0)),
            ("b1", late, "a.test", bucket, "n1", 13, 1, 2, 3, Decimal(96), Decimal(16)),
            ("b2", early, "c.test", bucket, "n2", 24, 4, 5, 6, Decimal(8), Decimal(8))]
    dead, table = os.path.join(root, "dead"), os.path.join(root, "bw")
    spark.createDataFrame(rows, DEAD).write.parquet(os.path.join(dead, "save=a"))
    assert TB.replay_dead_letters(spark, dead, table) == 1
    assert TB.pending_dead_letters(spark, dead).count() == 0
    assert TB.replay_dead_letters(spark, dead, table) == 0
    got = {r.batch_id: (r.bits, r.miss_bits, r.day) for r in TB.read_bandwidth(spark, table).collect()}
    assert got == {"b1": (Decimal(96), Decimal(16), dt.date(2025, 6, 2)),
                   "b2": (Decimal(8), Decimal(8), dt.date(2025, 6, 2))}


def test_replace_days_leaves_other_days(spark):
    table = os.path.join(tempfile.mkdtemp(), "daily")
    schema = "day date, domain string, hits bigint"
    d1, d2 = dt.date(2025, 6, 1), dt.date(2025, 6, 2)
    TB.replace_days(spark.createDataFrame([(d1, "a.test", 1), (d1, "a.test", 1), (d2, "b.test", 5)],
                                          schema), table)
    TB.replace_days(spark.createDataFrame([(d2, "b.test", 7)], schema), table)
    got = sorted(tuple(r) for r in TB.read_days(spark, table, schema).collect())
    assert got == [(d1, "a.test", 1), (d1, "a.test", 1), (d2, "b.test", 7)]


BANDWIDTH = [(f"run{k}", dt.date(2025, 6, 1), "a.test", 0, 1, 1, 1, dt.datetime(2025, 6, 1, 0, 5 * (k % 2)), "203.0.113.1",
              Decimal(8 * k), Decimal(0)) for k in range(60)]  # made-up runs


def test_bandwidth_of_many_runs_takes_few_folders(spark, tmp_path):
    rows = spark.createDataFrame(BANDWIDTH, TB.BANDWIDTH_SCHEMA)
    assert TB.append_bandwidth(rows, str(tmp_path / "bandwidth"), str(tmp_path / "dead"), small_runs=True)
    assert len({f.parent for f in (tmp_path / "bandwidth").rglob("part-*.parquet")}) < 10
    assert sorted(map(tuple, TB.read_bandwidth(spark, str(tmp_path / "bandwidth")).collect())) == sorted(BANDWIDTH)
