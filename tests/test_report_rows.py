"""Every report against rows worked out by hand from four requests.

The requests are made up for these tests: two clients fetch a page, a picture, a
missing page and one large file from one domain, in two runs ``a`` and ``b``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cdnpulse.operators import reports as R

DAY = dt.date(2025, 6, 2)
SCHEMA = ("batch_id string, ts timestamp_ntz, bucket timestamp_ntz, ip_num bigint, area int, isp int, status int, "
          "is_hit boolean, is_page boolean, is_image boolean, url string, ref_host string, bytes decimal(30,9), "
          "crawler_type int, mark int, day date, domain string, node_ip string, service_id int, agent_id int, user_id int")
BIG = 2 * 1024 * 1024


def at(hour: int, minute: int) -> dt.datetime:
    return dt.datetime(2025, 6, 2, hour, minute)


def made_up_requests(spark, missing_page_mark: int = 13):
    own = (DAY, "a.example", "10.0.0.1", 1, 2, 3)
    rows = [
        ("a", at(10, 1), at(10, 0), 100, 1, 5, 200, True, True, False, "/index.html", "", 1000, 0, 13),
        ("a", at(10, 4), at(10, 0), 100, 1, 5, 200, False, False, True, "/pic.png", "a.example", 500, 0, 13),
        ("b", at(9, 30), at(9, 30), 200, 1, 6, 404, False, True, False, "/index.html", "www.other.test", 10, 2, missing_page_mark),
        ("b", at(11, 0), at(11, 0), 200, 2, 6, 200, True, False, False, "/big.zip", "", BIG, 0, 13),
    ]
    return spark.createDataFrame([(*r[:12], Decimal(r[12]), *r[13:], *own) for r in rows], SCHEMA)


# Per report: the columns besides day, domain, class and owner, and their rows.
EXPECTED = {
    "bandwidth_5min": (("bucket", "bits", "miss_bits"), {
        (at(9, 30), 80, 80), (at(10, 0), 12_000, 4_000), (at(11, 0), 8 * BIG, 0)}),
    "cache_hits": (("hits", "requests", "hit_bytes", "bytes"), {(2, 4, BIG + 1000, BIG + 1510)}),
    "visitor_summary": (("ip_num", "area", "isp", "status", "is_hit", "requests", "bytes"), {
        (100, 1, 5, 200, True, 1, 1000), (100, 1, 5, 200, False, 1, 500),
        (200, 1, 6, 404, False, 1, 10), (200, 2, 6, 200, True, 1, BIG)}),
    "crawler_visits": (("crawler_type", "requests"), {(2, 1)}),
    "client_traffic": (("ip_num", "requests", "bytes"), {(100, 2, 1500), (200, 2, BIG + 10)}),
    "referrers": (("ref_host", "requests"), {("www.other.test", 1)}),
    "page_file_requests": (("requests", "pages", "files", "bytes", "hour"), {(4, 2, 2, BIG + 1510, 9)}),
    "image_traffic": (("ip_num", "is_image", "requests", "bytes"), {
        (100, False, 1, 1000), (100, True, 1, 500), (200, False, 2, BIG + 10)}),
    "url_visits": (("url", "visits", "inbound"), {("/index.html", 2, 2), ("/pic.png", 1, 0), ("/big.zip", 1, 1)}),
    "downloads": (("url", "attempts", "finished", "bytes", "size"), {("/big.zip", 1, 1, BIG, BIG)}),
}


def rows_of(df, columns) -> list[tuple]:
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.mark.parametrize("name", EXPECTED)
def test_report_of_one_run(spark, name):
    columns, expected = EXPECTED[name]
    assert rows_of(R.compute(R.REPORTS[name], made_up_requests(spark)), columns) == sorted(expected)


@pytest.mark.parametrize("name", R.PARTIAL_REPORTS)
def test_daily_rows_of_two_runs(spark, name):
    """Each run reports on its own; the day's rows are those of all requests."""
    columns, expected = EXPECTED[name]
    partials = R.compute(R.REPORTS[name], made_up_requests(spark), extra_keys=("batch_id",))
    assert rows_of(R.fold(R.REPORTS[name], partials), columns) == sorted(expected)


def test_daily_urls_fold_traffic_classes(spark):
    report = R.REPORTS["url_visits"]
    partials = R.compute(report, made_up_requests(spark, missing_page_mark=24))
    assert partials.count() == 4
    assert rows_of(R.fold(report, partials), ("url", "visits", "mark")) == [
        ("/big.zip", 1, 13), ("/index.html", 2, 13), ("/pic.png", 1, 13)]


@pytest.mark.parametrize("dimension, expected", [
    ("area", [(1, 3, 1510, 2), (2, 1, BIG, 1)]),
    ("isp", [(5, 2, 1500, 1), (6, 2, BIG + 10, 1)]),
    ("status", [(200, 3, BIG + 1500, 2), (404, 1, 10, 1)]),
])
def test_unique_clients(spark, dimension, expected):
    visitors = R.compute(R.REPORTS["visitor_summary"], made_up_requests(spark))
    found = R.unique_clients(visitors, dimension)
    assert rows_of(found, (dimension, "requests", "bytes", "unique_ips")) == expected
