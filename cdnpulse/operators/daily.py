"""Daily merges: fold the partials of every run of a day, and the day's
earlier published result, into one row per daily key.

A day is always rebuilt from all of its committed partials, so rerunning a
day gives the same rows.  An earlier published result (rows of runs whose
partials are gone) enters once, with exact copies removed: a run written
twice must not count twice, while distinct rows of one key add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdnpulse.operators.reports import REPORTS, fold, merge, unique_clients
from cdnpulse.operators.requests import BASE_KEYS

HISTORY_COLUMNS = ("day", "domain", "mark", "service_id", "agent_id", "user_id",
                   "hits", "requests", "hit_bytes", "bytes")


def union_partials(history: DataFrame, new_partials: DataFrame) -> DataFrame:
    """Bag union of published cache-hit rows (``source`` 'history') and new
    partial rows (``source`` 'new'); nothing is merged or removed."""
    cols = list(HISTORY_COLUMNS) + ["batch_id"]
    return (history.select(*cols).withColumn("source", F.lit("history"))
            .unionByName(new_partials.select(*cols).withColumn("source", F.lit("new"))))


def daily_rows(report_name: str, partials: DataFrame,
               earlier: DataFrame | None = None) -> DataFrame:
    """Daily rows of a report from partial rows of any number of runs and,
    optionally, the earlier published rows of the same days."""
    report = REPORTS[report_name]
    rows = partials
    if earlier is not None:
        rows = earlier.unionByName(partials, allowMissingColumns=True)
    return fold(report, rows)


def daily_cache_hits(history: DataFrame, new_partials: DataFrame) -> DataFrame:
    """Published cache-hit rows (copies once) plus new partials, summed per
    day, domain, traffic class and owner."""
    earlier = history.select(*HISTORY_COLUMNS, "batch_id").distinct().drop("batch_id")
    return daily_rows("cache_hits", new_partials.drop("batch_id"), earlier)


def merged_visitors(visitor_partials: DataFrame) -> DataFrame:
    """Visitor-summary rows of a day with their runs merged.  Rows are shuffled by
    client instead of the whole key, so that :func:`daily_unique` finds all rows of a
    client in one place and need not shuffle them again for each dimension."""
    return merge(REPORTS["visitor_summary"], visitor_partials.repartition(*BASE_KEYS, "ip_num"))


def daily_unique(visitor_partials: DataFrame, dimension: str) -> DataFrame:
    """Requests, bytes and exact unique clients per ``dimension`` from all of
    a day's visitor-summary partials."""
    return unique_clients(visitor_partials, dimension)
