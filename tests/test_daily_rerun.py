"""Rebuilding a day again changes nothing, unique clients are counted over all runs
of a day, and second 60 is no time."""

from __future__ import annotations

import datetime as dt

import pytest

from cdnpulse import tables as T
from cdnpulse.operators import daily as M
from cdnpulse.operators import reports as R
from cdnpulse.operators.parse import _timestamp
from cdnpulse.plans import catalog, jobs
from pyspark.sql import functions as F


def test_rollup_twice_equals_once(spark, sf_small, tmp_path):
    requests = catalog.requests(spark, sf_small).withColumn("batch_id", F.lit("b1"))
    jobs.write_report_partials(requests, str(tmp_path))
    jobs.record_finished(spark, str(tmp_path), ["b1"])
    days = jobs.partial_days(spark, str(tmp_path), "cache_hits")
    history = T.read_table(spark, sf_small, T.HIT_HISTORY)
    runs = [sorted(map(str, jobs.run_daily(spark, str(tmp_path), days, history).collect())) for _ in range(2)]
    assert runs[0] == runs[1] and runs[0]


@pytest.mark.parametrize("dimension", R.UNIQUE_DIMENSIONS)
def test_merged_visitors_are_counted_without_another_shuffle_of_clients(spark, dimension):
    # Made up: two runs with the same client, a repeated row, and rows without client, domain or day.
    day = dt.date(2025, 6, 1)
    seen = [("b1", day, "a.test", 13, 1, 1, 1, ip, area, 2, 200, hit, n, 5)
            for ip, area, hit, n in ((7, 1, True, 1), (7, 1, False, 2), (8, 1, True, 3), (8, 1, True, 3), (None, 0, True, 4))]
    seen += [("b2", *row[1:]) for row in seen[:2]]
    seen += [("b2", day, None, *seen[0][3:]), ("b2", None, *seen[0][2:])]
    partials = spark.createDataFrame(seen, R.partial_schema(R.REPORTS["visitor_summary"]).replace("decimal(38,9)", "int"))
    partials = partials.withColumn("bytes", F.col("bytes").cast("decimal(38,9)"))
    visitors = M.merged_visitors(partials).persist()
    try:
        assert visitors.count() == 6
        found = M.daily_unique(visitors, dimension)
        assert sorted(map(str, found.collect())) == sorted(map(str, M.daily_unique(partials, dimension).collect()))
        plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.split("InMemoryRelation")[0].count("Exchange hashpartitioning") == 1
    finally:
        visitors.unpersist()


def test_second_sixty_is_no_time(spark):
    times = spark.createDataFrame([("2025-06-02", "23:59:59"), ("2025-06-02", "23:59:60")], "d string, t string")
    assert [r[0] is None for r in times.select(_timestamp(F.col("d"), F.col("t"))).collect()] == [False, True]
