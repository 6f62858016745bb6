"""Validation and enrichment: from raw lines to the request fact.

Every line gets at most one ``reject_reason``; lines without one are the
accepted requests.  The reasons apply in this order:

1. ``malformed``           the line does not have the request layout
2. ``cache_clear``         method is the cache-clear method
3. ``malformed``           status, size or time invalid, or nothing after the size
4. ``unregistered_error``  no registry pattern covers the host and status is not 200
5. ``purge``               purge agent with a referrer other than '-'
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdnpulse.functions import columns as C
from cdnpulse.operators.lookups import attribute_hosts, locate, mark_domestic
from cdnpulse.operators.parse import with_parsed
from cdnpulse.rules import DEFAULT_RULES, Rules

REQUEST_COLUMNS = (
    "file_name", "line_no", "client_ip", "ts", "day", "method", "scheme", "host",
    "url", "status", "raw_bytes", "referrer", "user_agent", "cache_status",
    "node_ip", "domain", "registered", "service_id", "agent_id", "user_id", "rate",
    "domestic", "bytes", "bucket", "mark", "is_hit", "ext", "is_page", "is_image",
    "ref_host", "crawler_type", "ip_num", "area", "isp")

OWNER = ("service_id", "agent_id", "user_id")
# Grain shared by every report: event day, domain, traffic class and owner.
BASE_KEYS = ("day", "domain", "mark") + OWNER


@dataclass(frozen=True)
class Dimensions:
    """The lookup tables of a run: registry, domestic nodes, IP ranges."""

    registry: DataFrame
    nodes: DataFrame
    ranges: DataFrame


def reject_reason(rules: Rules = DEFAULT_RULES):
    c = F.col
    return (F.when(~c("parsed"), F.lit("malformed"))
            .when(c("method") == rules.cache_clear_method, F.lit("cache_clear"))
            .when(c("status").isNull() | c("raw_bytes").isNull() | c("ts").isNull()
                  | ~c("has_rest"), F.lit("malformed"))
            .when(~c("registered") & (c("status") != 200), F.lit("unregistered_error"))
            .when((c("user_agent") == rules.purge_agent) & (c("referrer") != "-"),
                  F.lit("purge")))


def judge_lines(lines: DataFrame, registry: DataFrame, rules: Rules = DEFAULT_RULES,
                value_col: str = "value") -> DataFrame:
    """All lines with parsed fields, domain attribution and ``reject_reason``
    (null for accepted requests)."""
    parsed = with_parsed(lines, value_col)
    attributed = attribute_hosts(parsed, registry)
    return attributed.withColumn("reject_reason", reject_reason(rules))


def enrich(accepted: DataFrame, dims: Dimensions, rules: Rules = DEFAULT_RULES,
           keep_raw_line: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Add node location, client location and the derived attributes;
    ``extra`` columns of the input (a batch id, say) are kept."""
    df = mark_domestic(accepted, dims.nodes)
    df = df.withColumn("ip_num", C.ipv4_number(F.col("client_ip")))
    df = locate(df, dims.ranges)
    ext = C.url_extension(F.col("url"))
    df = df.withColumns({
        "bytes": C.weighted_bytes(F.col("raw_bytes"), F.col("rate")),
        "bucket": C.five_minute_bucket(F.col("ts")),
        "mark": C.traffic_mark(F.col("domestic"), F.col("scheme"), rules),
        "is_hit": C.cache_hit(F.col("cache_status"), rules),
        "ext": ext,
    })
    df = df.withColumns({
        "is_page": C.is_page(F.col("url"), F.col("ext"), rules),
        "is_image": C.is_image(F.col("ext"), rules),
        "ref_host": C.referrer_host(F.col("referrer")),
        "crawler_type": C.crawler_type(F.col("referrer"), F.col("user_agent"), rules),
    })
    cols = list(REQUEST_COLUMNS) + (["raw_line"] if keep_raw_line else []) + list(extra)
    return df.select(*cols)


def accepted_requests(lines: DataFrame, dims: Dimensions, rules: Rules = DEFAULT_RULES,
                      keep_raw_line: bool = False, value_col: str = "value") -> DataFrame:
    """The request fact: one row per accepted line, enriched."""
    judged = judge_lines(lines, dims.registry, rules, value_col)
    return enrich(judged.where(F.col("reject_reason").isNull()), dims, rules,
                  keep_raw_line)


def quarantine(judged: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rejected lines with their reason and the untouched line."""
    return judged.where(F.col("reject_reason").isNotNull()).select(
        *extra, "file_name", "line_no", F.col("raw_line").alias("value"), "reject_reason")


def reject_summary(judged: DataFrame) -> DataFrame:
    """Lines per source file and outcome ('accepted' or the reject reason)."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    return (judged.groupBy("file_name", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("lines")))


def route_archive(judged: DataFrame) -> DataFrame:
    """Archivable lines: layout, status, size, time and something after the
    size all valid, and a registered host.  Cache clears and purges that
    meet this stay, since the archive keeps every served line of a
    customer.  ``line`` is the untouched line."""
    c = F.col
    ok = (c("parsed") & c("status").isNotNull() & c("raw_bytes").isNotNull()
          & c("ts").isNotNull() & c("has_rest") & c("registered"))
    return judged.where(ok).select("day", "domain", c("raw_line").alias("line"))
