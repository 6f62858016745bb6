"""Per-run folders, their merging by day, and runs written again.  Rows given here are
made up."""

from __future__ import annotations

import collections
import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cdnpulse.operators import reports
from cdnpulse.plans import catalog, jobs
from cdnpulse.sinks import partials

SCHEMA = "batch_id string, day date, domain string, hits bigint"
D1, D2, D3 = (dt.date(2025, 6, k) for k in (1, 2, 3))
ROWS = [("b1", D1, "a.test", 1), ("b1", D2, "a.test", 2), ("b2", D1, "a.test", 3), ("b2", D1, "a.test", 3), ("stopped", D2, "a.test", 9)]


@pytest.fixture
def table(spark, tmp_path):
    partials.write_partial(spark.createDataFrame(ROWS, SCHEMA), str(tmp_path / "hits"))
    return tmp_path / "hits"


@pytest.fixture
def runs(spark):
    return spark.createDataFrame([("b1",), ("b2",), ("b3",)], "batch_id string")


def _read(spark, table, days=None, runs=None):
    return sorted(tuple(r) for r in partials.read_partial(spark, str(table), StructType.fromDDL(SCHEMA), days, runs).collect())


def _folders(table: Path):
    return sorted(str(f.parent.relative_to(table)) for f in table.rglob("part-*.parquet"))


def test_readers_see_finished_runs_and_the_days_asked_for(spark, table, runs):
    assert _folders(table) == ["day=2025-06-01/batch_id=b1", "day=2025-06-01/batch_id=b2",
                               "day=2025-06-02/batch_id=b1", "day=2025-06-02/batch_id=stopped"]
    assert _read(spark, table) == sorted(ROWS)
    assert _read(spark, table, [D2], runs) == [ROWS[1]]
    assert _read(spark, table, [D3]) == [] == _read(spark, table / "none")


def test_unfinished_run_written_again_loses_its_old_days(spark, table):
    partials.write_partial(spark.createDataFrame([("b1", D3, "a.test", 7)], SCHEMA), str(table), ["b1"])
    assert _read(spark, table) == sorted([("b1", D3, "a.test", 7)] + ROWS[2:])


def test_merged_days_have_one_folder_and_the_same_rows(spark, table, runs):
    schema = StructType.fromDDL(SCHEMA)
    for _ in range(2):
        partials.compact_days(spark, str(table), schema, runs)
        assert set(_folders(table)) == {"day=2025-06-01", "day=2025-06-02", "day=2025-06-02/batch_id=stopped"}
        assert _read(spark, table) == sorted(ROWS)
    # A stopped run is retaken under its old name, and another run comes late.
    partials.write_partial(spark.createDataFrame([("stopped", D2, "a.test", 5), ("b3", D1, "a.test", 4)], SCHEMA), str(table), ["stopped"])
    want = sorted(ROWS[:4] + [("stopped", D2, "a.test", 5), ("b3", D1, "a.test", 4)])
    assert _read(spark, table) == want
    every = runs.union(spark.createDataFrame([("stopped",)], "batch_id string"))
    partials.compact_days(spark, str(table), schema, every)
    assert set(_folders(table)) == {"day=2025-06-01", "day=2025-06-02"} and _read(spark, table) == want


def test_finished_run_is_written_again_after_merging(spark, table, runs):
    schema = StructType.fromDDL(SCHEMA)
    partials.compact_days(spark, str(table), schema, runs)
    partials.rewrite_finished(spark.createDataFrame([("b2", D3, "a.test", 8)], SCHEMA), str(table), schema, runs, ["b2"])
    assert _read(spark, table) == sorted([ROWS[0], ROWS[1], ROWS[4], ("b2", D3, "a.test", 8)])
    partials.rewrite_finished(spark.createDataFrame([("b1", D3, "a.test", 6)], SCHEMA), str(table), schema, runs, ["b1"])
    assert _read(spark, table) == sorted([ROWS[4], ("b2", D3, "a.test", 8), ("b1", D3, "a.test", 6)])


def test_many_small_runs_share_folders_and_are_replaced_one_by_one(spark, table, runs):
    many = [(f"s{k}", day, "a.test", k) for k in range(200) for day in (D1, D2)]
    for _ in range(2):
        partials.write_partial(spark.createDataFrame([*many, ("b1", D1, "a.test", 5)], SCHEMA), str(table), small_runs=True)
    assert len(_folders(table)) <= 4 + 2 * partials.SHARED_FOLDERS
    want = [*many, ("b1", D1, "a.test", 5), *ROWS[1:]]
    assert _read(spark, table) == sorted(want)
    # One run is written again by itself, another is retaken on another day.
    partials.write_partial(spark.createDataFrame([("s7", D1, "a.test", 0)], SCHEMA), str(table))
    partials.write_partial(spark.createDataFrame([("s8", D3, "a.test", 0)], SCHEMA), str(table), ["s8"])
    want = [row for row in want if row[:2] != ("s7", D1) and row[0] != "s8"] + [("s7", D1, "a.test", 0), ("s8", D3, "a.test", 0)]
    assert _read(spark, table) == sorted(want)
    for _ in range(2):
        partials.compact_days(spark, str(table), StructType.fromDDL(SCHEMA), runs)
        assert _read(spark, table) == sorted(want)
        first = [folder for folder in _folders(table) if folder.startswith("day=2025-06-01")]
        assert "day=2025-06-01" in first and not any("batch_id=" in folder for folder in first)


def test_day_is_read_from_few_files_however_many_runs_it_has(spark, tmp_path):
    many = [(f"s{k}", day, "a.test", k) for k in range(60) for day in (D1, D2)]
    partials.write_partial(spark.createDataFrame(many, SCHEMA), str(tmp_path), small_runs=True)
    some = spark.createDataFrame([("s1",), ("s2",)], "batch_id string")
    assert _read(spark, tmp_path, [D2], some) == [("s1", D2, "a.test", 1), ("s2", D2, "a.test", 2)]
    assert len(partials.read_partial(spark, str(tmp_path), StructType.fromDDL(SCHEMA), [D2]).inputFiles()) < 10


def test_only_runs_that_join_older_ones_are_kept_in_memory(spark, tmp_path, monkeypatch):
    table = tmp_path / "hits"
    kept, persist = [], type(spark.range(0)).persist
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda rows, *level: kept.append(rows) or persist(rows, *level))
    many = [(f"s{k}", day, "a.test", k) for k in (1, 2, 2) for day in (D1, D2)]
    partials.write_partial(spark.createDataFrame(many, SCHEMA), str(table), small_runs=True)
    assert not kept and _read(spark, table) == sorted(many)
    partials.write_partial(spark.createDataFrame([("s1", D1, "a.test", 9)] * 2, SCHEMA), str(table), small_runs=True)
    assert len(kept) == 1 and _read(spark, table) == sorted([*many[1:], *[("s1", D1, "a.test", 9)] * 2])


def test_rows_without_day_or_run_are_kept_and_replaced_too(spark, tmp_path):
    rows = [(run, day, "a.test", 1) for run in ("b1", "b2", "b3") for day in (D1, None)] + [(None, D1, "a.test", 1)]
    partials.write_partial(spark.createDataFrame(rows, SCHEMA), str(tmp_path), small_runs=True)
    again = [("b1", None, "a.test", 2), (None, D1, "a.test", 2)]
    want = collections.Counter(rows[:1] + rows[2:-1] + again)
    for small_runs in (True, False, True):
        partials.write_partial(spark.createDataFrame(again, SCHEMA), str(tmp_path), small_runs=small_runs)
        found = partials.read_partial(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
        assert collections.Counter(map(tuple, found.collect())) == want


def test_report_written_twice_is_computed_once(spark, sf_small, monkeypatch):
    kept, write = [], partials.write_partial

    def noting(rows, *args, **options):
        kept.append(rows.storageLevel.useMemory)
        write(rows, *args, **options)

    monkeypatch.setattr(jobs.P, "write_partial", noting)
    found = catalog.write_partials(spark, sf_small)
    assert kept == [True, True]
    requests = catalog.requests(spark, sf_small).withColumn("batch_id", F.col("file_name"))
    want = reports.compute(reports.REPORTS["cache_hits"], requests, extra_keys=("batch_id",))
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
