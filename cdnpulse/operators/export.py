"""Shape reports as their published database tables: legacy column names,
calendar parts of the day or bucket, and 32-bit hash ids of domain and URL
text.  Counts keep their 64-bit width; byte volumes become doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdnpulse.functions.columns import java_string_hash

c = F.col


def _owner() -> list[Column]:
    return [c("mark").cast("int").alias("mark"), c("service_id").alias("serviceid"),
            c("agent_id").alias("agentid"), c("user_id").alias("userid")]


def _created(fmt: str = "yyyyMMdd") -> Column:
    return F.date_format("day", fmt).alias("created")


def _domain_id() -> Column:
    return java_string_hash(c("domain")).alias("domain")


def _double(name: str, alias: str) -> Column:
    return c(name).cast("double").alias(alias)


def bandwidth_table(bw: DataFrame) -> DataFrame:
    """Five-minute bandwidth rows as the bandwidth table (bits per bucket)."""
    b = c("bucket")
    return bw.select(*_owner(), "domain",
                     F.year(b).alias("years"), F.month(b).alias("months"),
                     F.dayofmonth(b).alias("days"), F.hour(b).alias("hours"),
                     F.minute(b).alias("minute"), c("node_ip").alias("cdnip"),
                     _double("bits", "bandwidth"), _double("miss_bits", "miss"))


def hit_table(hits: DataFrame) -> DataFrame:
    return hits.select(*_owner(), _domain_id(), _created(),
                       c("hits").alias("hitcount"), c("requests").alias("hitallcount"),
                       _double("hit_bytes", "flux"), _double("bytes", "fluxall"))


def client_table(rows: DataFrame) -> DataFrame:
    return rows.select(*_owner(), _domain_id(), _created(), c("ip_num").alias("ip"),
                       c("requests").alias("ipcount"), _double("bytes", "flux"))


def crawler_table(rows: DataFrame) -> DataFrame:
    return rows.select(*_owner(), _domain_id(), _created(),
                       c("crawler_type").alias("type"), c("requests").alias("number"))


def referrer_table(rows: DataFrame) -> DataFrame:
    return rows.select(*_owner(), _domain_id(), _created("yyyy-MM-dd"),
                       c("ref_host").alias("reffer"), c("requests").alias("number"))


def page_file_table(rows: DataFrame) -> DataFrame:
    return rows.select(*_owner(), c("domain").alias("domainname"), _domain_id(),
                       F.year("day").alias("year"), F.month("day").alias("month"),
                       F.dayofmonth("day").alias("day"), c("hour"),
                       c("requests").alias("httprequest"), c("pages").alias("pagecount"),
                       c("files").alias("filecount"), _double("bytes", "flux"))


def image_table(rows: DataFrame) -> DataFrame:
    return rows.select(*_owner(), c("domain").alias("domainname"), _domain_id(),
                       F.year("day").alias("years"), F.month("day").alias("months"),
                       F.dayofmonth("day").alias("days"), c("ip_num").alias("ip"),
                       c("is_image").cast("int").alias("ext"),
                       c("requests").alias("ipcount"), _double("bytes", "flux"))


def url_table(rows: DataFrame) -> DataFrame:
    return rows.select(*_owner(), c("domain").alias("domainname"), _domain_id(), _created(),
                       "url", java_string_hash(c("url")).alias("urlh"),
                       c("visits").alias("visitcount"), c("inbound").cast("int").alias("inbound"))


def download_table(rows: DataFrame) -> DataFrame:
    return rows.select(*_owner(), c("domain").alias("domainname"), _domain_id(), _created(),
                       c("url").alias("fileurl"), java_string_hash(c("url")).alias("fileurlhash"),
                       _double("size", "size"), _double("bytes", "totalcount"),
                       c("finished").alias("finishedcount"), c("attempts").alias("convercount"))


def unique_table(rows: DataFrame, dimension: str) -> DataFrame:
    volume = {"area": "bandwidth"}.get(dimension, "flux")
    return rows.select(*_owner(), _domain_id(), _created(), c(dimension).alias("name"),
                       c("requests").alias("number"), c("unique_ips").alias("ipcount"),
                       _double("bytes", volume))


def visitor_table(rows: DataFrame) -> DataFrame:
    return rows.select(*_owner(), _domain_id(), _created(), c("ip_num").alias("ip"), "area",
                       "isp", "status", c("is_hit").cast("int").alias("hitmiss"),
                       c("requests").alias("hitmisscount"), _double("bytes", "flux"))


# Published table of each daily result.
TABLES = {
    "daily_cache_hits": ("cdn_hit", hit_table),
    "daily_clients": ("cdn_ip", client_table),
    "daily_crawlers": ("cdn_spider", crawler_table),
    "daily_referrers": ("cdn_reffer", referrer_table),
    "daily_page_file_requests": ("cdn_http", page_file_table),
    "daily_image_traffic": ("cdn_ext", image_table),
    "daily_urls": ("cdn_url", url_table),
    "daily_downloads": ("cdn_download", download_table),
    "daily_areas": ("cdn_area", lambda df: unique_table(df, "area")),
    "daily_isps": ("cdn_isp", lambda df: unique_table(df, "isp")),
    "daily_statuses": ("cdn_statuscode", lambda df: unique_table(df, "status")),
    "daily_visitor_summary": ("count_info", visitor_table),
}
