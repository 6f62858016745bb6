"""Reports of one run are written at the same time, after the first."""

from __future__ import annotations

import threading

from cdnpulse.plans import jobs


def test_later_reports_are_written_at_the_same_time(spark, monkeypatch):
    both, written = threading.Barrier(2, timeout=20), []

    def write(rows, table, batch_ids, small_runs):
        if rows != "first":
            assert written[0] == "first"
            both.wait()
        written.append(rows)

    monkeypatch.setattr(jobs, "report_partials", lambda requests, rules, names: {name: name for name in names})
    monkeypatch.setattr(jobs.P, "write_partial", write)
    jobs.write_report_partials(None, "out", names=("first", "second", "third"))
    assert sorted(written) == ["first", "second", "third"]
