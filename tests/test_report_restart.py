"""A report run that stops at any point loses and doubles nothing."""

from __future__ import annotations

import pytest

from cdnpulse.plans import catalog, jobs
from cdnpulse.sinks import files, tables


def _log_folder(spark, sf_small, folder):
    """Two new log files with lines of the sample table."""
    folder.mkdir()
    lines = [r.value for r in spark.read.parquet(f"{sf_small}/log_lines.parquet").orderBy("file_name", "line_no").limit(60).collect()]
    for k in range(2):
        (folder / f"edge{k}.log").write_text("\n".join(v.replace("\n", " ") for v in lines[30 * k:30 * k + 30]) + "\n")
    return str(folder)


def _outputs(spark, root):
    bandwidth = tables.read_bandwidth(spark, f"{root}/bandwidth", runs=jobs.finished_runs(spark, root)).drop("batch_id").collect()
    hits = jobs.read_partials(spark, root, "cache_hits").drop("batch_id").collect()
    return sorted(map(str, bandwidth)), sorted(map(str, hits))


@pytest.mark.parametrize("stopped", ["write_report_partials", "record_finished", "rename"])
def test_restart_equals_one_clean_run(spark, sf_small, tmp_path, monkeypatch, stopped):
    dims = catalog.load_dimensions(spark, sf_small)
    jobs.run_reports(spark, _log_folder(spark, sf_small, tmp_path / "clean"), dims, str(tmp_path / "a"))
    logs, root = _log_folder(spark, sf_small, tmp_path / "logs"), str(tmp_path / "b")

    rename = jobs.files.rename

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    def stop_at_second_finish(session, source, target):
        if target.endswith(jobs.FINISHED) and list((tmp_path / "logs").glob("*.finsh")):
            stop()
        rename(session, source, target)

    with monkeypatch.context() as patch:
        if stopped == "rename":
            patch.setattr(jobs.files, "rename", stop_at_second_finish)
        else:
            patch.setattr(jobs, stopped, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.run_reports(spark, logs, dims, root)
    jobs.run_reports(spark, logs, dims, root)
    assert len(list((tmp_path / "logs").glob("*.finsh"))) == 2
    assert _outputs(spark, root) == _outputs(spark, str(tmp_path / "a"))
    assert _outputs(spark, root)[0]


def test_runs_read_their_log_folder_as_a_whole(spark, sf_small, tmp_path, monkeypatch):
    logs, root, asked = _log_folder(spark, sf_small, tmp_path / "logs"), str(tmp_path / "out"), []
    read = jobs.read_logs
    monkeypatch.setattr(jobs, "read_logs", lambda session, paths, *a: asked.append(paths) or read(session, paths, *a))
    dims = catalog.load_dimensions(spark, sf_small)
    jobs.run_reports(spark, logs, dims, root)
    first = sum(r.lines for r in jobs.run_archive(spark, logs, dims.registry, root).collect())
    for k in range(2):  # of three finished files only the new one is archived
        (tmp_path / "logs" / "edge2.finsh").write_bytes((tmp_path / "logs" / "edge0.finsh").read_bytes())
        both = sum(r.lines for r in jobs.run_archive(spark, logs, dims.registry, root).collect() or [])
        assert (first < both < 2 * first) if k == 0 else both == 0
    assert asked == [logs] * 3


def test_listed_names_are_those_of_plain_files(spark, tmp_path):
    for name in ("b 1%.log", "a,+.log", "c.collect"):
        (tmp_path / name).write_text("")
    (tmp_path / "folder.log").mkdir()
    (tmp_path / "folder.log" / "inner.log").write_text("")
    assert files.list_files(spark, str(tmp_path)) == ["a,+.log", "b 1%.log", "c.collect"]
    assert files.list_files(spark, str(tmp_path / "none")) == []


def test_failed_replay_keeps_rows_pending(spark, tmp_path, monkeypatch):
    dead, table = str(tmp_path / "dead"), str(tmp_path / "table")
    row = spark.sql("""SELECT 'b1' batch_id, DATE'2025-06-01' day, 'a.example' domain, 13 mark, 1 service_id, 1 agent_id,
        1 user_id, TIMESTAMP_NTZ'2025-06-01 00:05:00' bucket, '10.0.0.1' node_ip, 8.0BD bits, 0.0BD miss_bits""")
    tables.save_dead_letters(row, dead)
    with monkeypatch.context() as patch:
        patch.setattr(tables, "write_bandwidth", lambda *a, **k: (_ for _ in ()).throw(OSError("full")))
        assert tables.replay_dead_letters(spark, dead, table) == 0
    assert tables.pending_dead_letters(spark, dead).count() == 1
    assert tables.replay_dead_letters(spark, dead, table) == 1
    assert tables.pending_dead_letters(spark, dead).count() == 0
