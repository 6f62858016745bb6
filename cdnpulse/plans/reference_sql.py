"""Reference SQL (DuckDB dialect) stating what the batch queries return.

``sql/request_fact.sql`` builds the request fact from the input tables,
registered as views under their table names; each ``sql/<query>.sql`` is
the tail computed from it.  Tests run both engines over the same tables and
compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Daily merges whose result is the report computed over all lines at once.
SAME_AS = {
    "daily_clients": "client_traffic",
    "daily_crawlers": "crawler_visits",
    "daily_referrers": "referrers",
    "daily_page_file_requests": "page_file_requests",
    "daily_image_traffic": "image_traffic",
    "daily_downloads": "downloads",
    "daily_visitor_summary": "visitor_summary",
    "archive_logs": "route_archive",
    "archive_logs_gzip": "route_archive",
    "write_unregistered_hosts": "unregistered_hosts",
}

# Queries over lines of another table than the log lines.
LINES_OF = {"busiest_clients": "busy_lines"}

INPUT_TABLES = ("log_lines", "domain_conf", "node_conf", "ip_ranges", "hit_history",
                "failed_rows", "log_messages", "commit_offsets", "busy_lines")


def names() -> list[str]:
    own = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "request_fact")
    return sorted(own + list(SAME_AS) + list(COMPOSED))


def reference_sql(name: str) -> str:
    """The full statement for ``name`` (prefix CTEs plus its tail)."""
    if name in COMPOSED:
        return COMPOSED[name]()
    tail = (SQL_DIR / f"{SAME_AS.get(name, name)}.sql").read_text()
    prefix = (SQL_DIR / "request_fact.sql").read_text()
    prefix = prefix.replace("FROM log_lines", f"FROM {LINES_OF.get(name, 'log_lines')}")
    if tail.lstrip().startswith(","):
        return f"WITH {prefix}{tail}"
    return f"WITH {prefix}\n{tail}"


def _tail(name: str) -> str:
    return (SQL_DIR / f"{SAME_AS.get(name, name)}.sql").read_text().strip()


def manifest_sql(outputs: dict[str, str], lines_filter: str | None = None,
                 accepted_days_only: bool = False) -> str:
    """Rows per output and day of several reports, as one statement.

    ``outputs`` maps a manifest output name to the query whose rows it
    counts; with ``lines_filter`` only log lines meeting that condition are
    read; with ``accepted_days_only`` only event days of accepted requests
    are counted.  A tail that extends the prefix with its own CTEs (it
    starts with a comma) is counted through them.
    """
    prefix = (SQL_DIR / "request_fact.sql").read_text()
    if lines_filter:
        prefix = prefix.replace("FROM log_lines",
                                f"FROM (SELECT * FROM log_lines WHERE {lines_filter}) AS log_lines")
    ctes, selects = [], []
    for i, (output, query) in enumerate(outputs.items()):
        tail = _tail(query)
        if tail.startswith(","):
            body, _, final = tail.rpartition("\nSELECT ")
            ctes.append(body.replace(" merged AS", f" merged{i} AS").replace(
                "FROM merged", f"FROM merged{i}"))
            final = "SELECT " + final.replace("FROM merged", f"FROM merged{i}")
            ctes.append(f", out{i} AS ({final})")
        else:
            ctes.append(f", out{i} AS ({tail})")
        if output == "unregistered_hosts":
            selects.append(f"SELECT '{output}' AS output, CAST(NULL AS DATE) AS day, "
                           f"count(*) AS rows FROM out{i} HAVING count(*) > 0")
        else:
            where = " WHERE day IN (SELECT day FROM accepted)" if accepted_days_only else ""
            selects.append(f"SELECT '{output}' AS output, day, count(*) AS rows "
                           f"FROM out{i}{where} GROUP BY day")
    return f"WITH {prefix}\n" + "\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects)


RUN_REPORT_OUTPUTS = {name: name for name in (
    "bandwidth_5min", "cache_hits", "visitor_summary", "crawler_visits", "client_traffic",
    "referrers", "page_file_requests", "image_traffic", "url_visits", "downloads",
    "unregistered_hosts")}

RUN_DAILY_OUTPUTS = {name: name for name in (
    "daily_cache_hits", "daily_clients", "daily_crawlers", "daily_referrers",
    "daily_page_file_requests", "daily_image_traffic", "daily_urls", "daily_downloads",
    "daily_areas", "daily_isps", "daily_statuses")}


def run_daily_sql() -> str:
    """Manifest of the daily rollup over all lines and the history."""
    return manifest_sql(RUN_DAILY_OUTPUTS, accepted_days_only=True)


# Statements composed from several tails.
COMPOSED = {"run_daily": run_daily_sql}
