"""Parsing, validation and derived attributes on small made-up lines,
including the odd shapes the edge logs carry.  Every host, address and
agent here is invented for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cdnpulse.functions import columns as C
from cdnpulse.operators.lookups import attribute_hosts
from cdnpulse.operators.parse import with_parsed
from cdnpulse.operators.requests import judge_lines
from cdnpulse.sources.dimensions import read_domains, read_ip_ranges

BASE = ('198.51.100.7 - - 2025-06-02 10:07:31 "GET http://a.example/img/x.jpg HTTP/1.1" '
        '200 1024 "-" "Mozilla/5.0 test" TCP_HIT:NONE 0 12 3 203.0.113.9')


def _parse(spark, values):
    df = spark.createDataFrame([(f"f{i}.log", i + 1, v) for i, v in enumerate(values)],
                               "file_name string, line_no bigint, value string")
    return {r.line_no: r for r in with_parsed(df).collect()}


def test_fields_of_a_regular_line(spark):
    r = _parse(spark, [BASE])[1]
    assert (r.client_ip, r.method, r.scheme, r.host, r.url) == (
        "198.51.100.7", "GET", "http:", "a.example", "img/x.jpg")
    assert (r.status, r.raw_bytes, r.referrer, r.user_agent) == (200, Decimal("1024"), "-",
                                                                  "Mozilla/5.0 test")
    assert (r.cache_status, r.upload_bytes, r.t_down, r.t_origin, r.node_ip) == (
        "TCP_HIT", Decimal("0"), "12", "3", "203.0.113.9")
    assert r.parsed and r.has_rest and r.raw_line == BASE


@pytest.mark.parametrize("size,ok", [("12abc", False), ("1.2.3", False), ("1024.5", True),
                                     ("-", False)])
def test_sizes(spark, size, ok):
    r = _parse(spark, [BASE.replace(" 1024 ", f" {size} ")])[1]
    assert (r.raw_bytes is not None) == ok


def test_impossible_time_and_cut_lines(spark):
    rows = _parse(spark, [
        BASE.replace("2025-06-02 10:07:31", "2025-02-30 10:07:31"),
        BASE.split(' "-"')[0],          # cut right after the size
        BASE.split(' "-"')[0] + " ",    # one space after the size
        "",
        BASE + "\r",
        BASE.replace("http://a.example/img/x.jpg", "http://a.example"),
    ])
    assert rows[1].parsed and rows[1].ts is None
    assert rows[2].parsed and not rows[2].has_rest
    assert rows[3].has_rest and rows[3].referrer == "" and rows[3].node_ip == ""
    assert not rows[4].parsed
    assert rows[5].parsed and rows[5].node_ip == "203.0.113.9" and rows[5].raw_line.endswith("\r")
    assert not rows[6].parsed


def test_upper_case_https_and_ports(spark):
    line = BASE.replace("http://a.example/", "HTTPS://A.Example:8080//")
    r = _parse(spark, [line])[1]
    assert (r.scheme, r.host, r.url) == ("HTTPS:", "A.Example:8080", "img/x.jpg")
    mark = spark.range(1).select(C.traffic_mark(F.lit(True), F.lit(r.scheme)).alias("m")).first().m
    assert mark == 14


def test_extension_page_image_referrer_crawler(spark):
    urls = ["a/b.html?x=1", "v1.2/list", "dir/", "page?x", "img/X.JPG", "a.png#f", ""]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    ext = C.url_extension(F.col("url"))
    got = {r.url: (r.ext, r.page, r.image) for r in df.select(
        "url", ext.alias("ext"), C.is_page(F.col("url"), ext).alias("page"),
        C.is_image(ext).alias("image")).collect()}
    assert got["a/b.html?x=1"] == ("html", True, False)
    assert got["v1.2/list"] == ("2/list", False, False)
    assert got["dir/"] == ("", False, False)
    assert got["page?x"] == ("", True, False)
    assert got["img/X.JPG"] == ("JPG", False, False)
    assert got["a.png#f"] == ("png", False, True)
    refs = ["-", "", "http://b.example/x", "android-app://c.example/", "https://d.example"]
    rdf = spark.createDataFrame([(r,) for r in refs], "r string")
    hosts = [r.h for r in rdf.select(C.referrer_host(F.col("r")).alias("h")).collect()]
    assert hosts == ["", "", "b.example", "", "d.example"]
    agents = [("-", "Mozilla Googlebot/2.1"), ("http://x", "Mozilla Googlebot/2.1"),
              ("-", "Googlebot"), ("-", "PowerCDN Baiduspider probe"), ("-", "xx bingbot yy zz")]
    adf = spark.createDataFrame(agents, "ref string, agent string")
    types = [r.t for r in adf.select(C.crawler_type(F.col("ref"), F.col("agent")).alias("t")).collect()]
    assert types == [2, 0, 0, 0, 9]


def test_site_and_ipv4(spark):
    df = spark.createDataFrame([("x.y.a.com.cn",), ("x.y.example",), ("example",)], "h string")
    assert [r.s for r in df.select(C.site_of(F.col("h")).alias("s")).collect()] == [
        "a.com.cn", "y.example", "example"]
    ips = spark.createDataFrame([("10.0.0.1",), ("256.1.1.1",), ("2001:db8::1",), ("host",)], "ip string")
    assert [r.n for r in ips.select(C.ipv4_number(F.col("ip")).alias("n")).collect()] == [
        167772161, None, None, None]


def test_registry_last_line_wins_and_wildcards(spark):
    conf = [(1, " a.example | 1|2|3|1 \r"), (2, "*.b.example|4|5|6|0.8"), (3, ""),
            (4, "a.example|7|8|9|1.25||"), (5, "*.x.b.example|1|1|1|1"), (6, "bad|1|2")]
    registry = read_domains(spark.createDataFrame(conf, "line_no bigint, value string"))
    rows = {r.pattern: r for r in registry.collect()}
    assert set(rows) == {"a.example", "*.b.example", "*.x.b.example"}
    assert (rows["a.example"].service_id, rows["a.example"].rate) == (7, Decimal("1.250000"))
    hosts = spark.createDataFrame([("b.example",), ("y.x.b.example",), ("a.example",),
                                   ("A.example",), ("c.example",)], "host string")
    got = {r.host: (r.domain, r.registered) for r in attribute_hosts(hosts, registry).collect()}
    assert got["b.example"] == ("*.b.example", True)
    assert got["y.x.b.example"] == ("*.b.example", True)
    assert got["a.example"] == ("a.example", True)
    assert got["A.example"] == ("A.example", False)
    assert got["c.example"] == ("c.example", False)


def test_ip_ranges_rejects(spark):
    rows = [(0, 9, 1, 1), (10, 19, 2, 2), (15, 25, 3, 3), (40, 30, 4, 4), (10, 19, 2, 2),
            (50, 5_000_000_000, 5, 5)]
    checked = read_ip_ranges(spark.createDataFrame(rows, "ip_start long, ip_end long, area int, isp int"))
    got = {(r.ip_start, r.ip_end): r.reason for r in checked.collect()}
    assert got == {(0, 9): None, (10, 19): "overlap", (15, 25): "overlap", (40, 30): "reversed",
                   (50, 5_000_000_000): "out_of_range"}


def test_reject_reasons_in_order(spark):
    registry = read_domains(spark.createDataFrame([(1, "a.example|1|1|1|1")],
                                                  "line_no bigint, value string"))
    lines = [BASE, "junk", BASE.replace("GET", "HTCP_CLR"), BASE.replace(" 200 ", " - "),
             BASE.replace("a.example", "z.example").replace(" 200 ", " 404 "),
             BASE.replace('"Mozilla/5.0 test"', '"PowerPurge"').replace('"-"', '"http://r/"'),
             BASE.replace('"Mozilla/5.0 test"', '"PowerPurge"')]
    df = spark.createDataFrame([("f.log", i + 1, v) for i, v in enumerate(lines)],
                               "file_name string, line_no bigint, value string")
    got = [r.reject_reason for r in judge_lines(df, registry).orderBy("line_no").collect()]
    assert got == [None, "malformed", "cache_clear", "malformed", "unregistered_error", "purge", None]


def test_a_line_is_cut_into_its_groups_once(spark, capsys):
    """The replacement that names the thirteenth group stands once in the plan."""
    lines = spark.createDataFrame([("f.log", 1, BASE)], "file_name string, line_no bigint, value string")
    with_parsed(lines).explain()
    assert capsys.readouterr().out.count("$13") == 1


def test_hash_id_reads_the_text_once(spark, capsys):
    texts = ["", "a", "/img/x.jpg?q=1", "\u4e2d\U0001f600", "polygenelubricants", None]
    hashed = spark.createDataFrame([(t,) for t in texts], "t string").select(C.java_string_hash(F.col("t")).alias("id"))
    hashed.explain()
    assert capsys.readouterr().out.count("hex(") == 1

    def expected(text):
        data, h = (text or "").encode("utf-16-be"), 0
        for k in range(0, len(data), 2):
            h = (31 * h + int.from_bytes(data[k:k + 2], "big")) % 2**32
        return h - 2**32 if h >= 2**31 else h

    assert [r[0] for r in hashed.collect()] == [expected(t) for t in texts]
