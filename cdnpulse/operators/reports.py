"""Report definitions: what each report keeps, groups by and measures, and how
its partial rows fold into a daily row.

Each report is one ``groupBy().agg()`` over the request fact, so Spark runs
it as a partial (map-side) plus final hash aggregation: only one row per
key and task crosses the shuffle, whatever the skew of the hot domains.
Partials of several runs fold with the measure's merge function (sum, min
or max), which is why the same spec also drives the daily merge.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdnpulse.functions.columns import site_of, trim_blanks
from cdnpulse.operators.requests import BASE_KEYS
from cdnpulse.rules import DEFAULT_RULES, Rules

SUM_DECIMAL = "decimal(38,9)"
# Binary logarithm of a sketch's registers: 4,096 give a standard error of 1.6 %.
SKETCH_SIZE = 12


@dataclass(frozen=True)
class Measure:
    name: str
    expr: Callable[[], Column]
    merge: str  # "sum", "min", "max" or "union" (of sketches)
    dtype: str


@dataclass(frozen=True)
class Report:
    name: str
    keys: tuple[str, ...]
    measures: tuple[Measure, ...]
    where: Callable[[Rules], Column] | None = None
    # Key of the daily table when it differs from the partial key; measures
    # of dropped key columns listed in ``folded`` become min-merged columns.
    daily_keys: tuple[str, ...] | None = None
    folded: tuple[str, ...] = field(default_factory=tuple)
    # Column rewrites applied to the requests before filtering and grouping.
    prepare: Callable[[], dict[str, Column]] | None = None

    @property
    def all_keys(self) -> tuple[str, ...]:
        return BASE_KEYS + self.keys


def _count() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Callable[[], Column]) -> Callable[[], Column]:
    return lambda: F.count_if(cond())


def _sum_bytes(cond: Callable[[], Column] | None = None) -> Callable[[], Column]:
    if cond is None:
        return lambda: F.sum(F.col("bytes")).cast(SUM_DECIMAL)
    return lambda: F.sum(F.when(cond(), F.col("bytes")).otherwise(
        F.lit(0).cast("decimal(30,9)"))).cast(SUM_DECIMAL)


def _bits(cond: Callable[[], Column] | None = None) -> Callable[[], Column]:
    def bits() -> Column:
        return F.col("bytes") * F.lit(8).cast("decimal(1,0)")
    if cond is None:
        return lambda: F.sum(bits()).cast(SUM_DECIMAL)
    return lambda: F.sum(F.when(cond(), bits()).otherwise(F.lit(0))).cast(SUM_DECIMAL)


def external_referral(rules: Rules = DEFAULT_RULES) -> Column:
    """Referred from another site than the requested domain."""
    r = trim_blanks(F.col("ref_host"))
    d = F.col("domain")
    return ((r != "") & ~r.contains(d) & (site_of(r, rules) != site_of(d, rules)))


def large_download(rules: Rules = DEFAULT_RULES) -> Column:
    return F.col("bytes") > F.lit(rules.large_download_bytes)


def _hit() -> Column:
    return F.col("is_hit")


def _miss() -> Column:
    return ~F.col("is_hit")


def _page() -> Column:
    return F.col("is_page")


def _file() -> Column:
    return ~F.col("is_page")


def _not_own_referrer() -> Column:
    return F.col("ref_host") != F.col("domain")


REPORTS: dict[str, Report] = {
    "bandwidth_5min": Report(
        "bandwidth_5min", ("bucket", "node_ip"),
        (Measure("bits", _bits(), "sum", SUM_DECIMAL),
         Measure("miss_bits", _bits(_miss), "sum", SUM_DECIMAL))),
    "cache_hits": Report(
        "cache_hits", (),
        (Measure("hits", _count_if(_hit), "sum", "bigint"),
         Measure("requests", _count, "sum", "bigint"),
         Measure("hit_bytes", _sum_bytes(_hit), "sum", SUM_DECIMAL),
         Measure("bytes", _sum_bytes(), "sum", SUM_DECIMAL))),
    "visitor_summary": Report(
        "visitor_summary", ("ip_num", "area", "isp", "status", "is_hit"),
        (Measure("requests", _count, "sum", "bigint"),
         Measure("bytes", _sum_bytes(), "sum", SUM_DECIMAL))),
    "crawler_visits": Report(
        "crawler_visits", ("crawler_type",),
        (Measure("requests", _count, "sum", "bigint"),),
        where=lambda rules: F.col("crawler_type") != 0),
    "client_traffic": Report(
        "client_traffic", ("ip_num",),
        (Measure("requests", _count, "sum", "bigint"),
         Measure("bytes", _sum_bytes(), "sum", SUM_DECIMAL))),
    "referrers": Report(
        "referrers", ("ref_host",),
        (Measure("requests", _count, "sum", "bigint"),),
        where=external_referral,
        prepare=lambda: {"ref_host": trim_blanks(F.col("ref_host"))}),
    "page_file_requests": Report(
        "page_file_requests", (),
        (Measure("requests", _count, "sum", "bigint"),
         Measure("pages", _count_if(_page), "sum", "bigint"),
         Measure("files", _count_if(_file), "sum", "bigint"),
         Measure("bytes", _sum_bytes(), "sum", SUM_DECIMAL),
         Measure("hour", lambda: F.min(F.hour("ts")), "min", "int"))),
    "image_traffic": Report(
        "image_traffic", ("ip_num", "is_image"),
        (Measure("requests", _count, "sum", "bigint"),
         Measure("bytes", _sum_bytes(), "sum", SUM_DECIMAL))),
    "url_visits": Report(
        "url_visits", ("url",),
        (Measure("visits", _count, "sum", "bigint"),
         Measure("inbound", _count_if(_not_own_referrer), "sum", "bigint")),
        daily_keys=("day", "domain", "service_id", "agent_id", "user_id", "url"),
        folded=("mark",)),
    "downloads": Report(
        "downloads", ("url",),
        (Measure("attempts", _count, "sum", "bigint"),
         Measure("finished", _count_if(
             lambda: (F.col("status") == 200) & (F.col("ref_host") != F.col("domain"))),
             "sum", "bigint"),
         Measure("bytes", _sum_bytes(), "sum", SUM_DECIMAL),
         Measure("size", lambda: F.max("bytes"), "max", "decimal(30,9)")),
        where=large_download),
    "client_summaries": Report(
        "client_summaries", (),
        (Measure("requests", _count, "sum", "bigint"),
         Measure("clients", lambda: F.hll_sketch_agg("ip_num", SKETCH_SIZE), "union", "binary")),
        where=lambda rules: F.col("registered")),
}

# Reports whose rows are kept per run and merged per day.
PARTIAL_REPORTS = ("cache_hits", "visitor_summary", "crawler_visits", "client_traffic",
                   "referrers", "page_file_requests", "image_traffic", "url_visits",
                   "downloads")

# All rows kept per run: the reports, and the sketches that answer for unique
# clients over several days.
STORED_REPORTS = PARTIAL_REPORTS + ("client_summaries",)

# Daily table of each merged report.
DAILY_OF = {
    "cache_hits": "daily_cache_hits",
    "client_traffic": "daily_clients",
    "crawler_visits": "daily_crawlers",
    "referrers": "daily_referrers",
    "page_file_requests": "daily_page_file_requests",
    "image_traffic": "daily_image_traffic",
    "url_visits": "daily_urls",
    "downloads": "daily_downloads",
    "visitor_summary": "daily_visitor_summary",
}


def compute(report: Report, requests: DataFrame, rules: Rules = DEFAULT_RULES,
            extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Aggregate the request fact into the report (``extra_keys`` such as a
    run id go in front of the key)."""
    df = requests
    if report.prepare is not None:
        df = df.withColumns(report.prepare())
    if report.where is not None:
        df = df.where(report.where(rules))
    keys = extra_keys + report.all_keys
    aggs = [m.expr().cast(m.dtype).alias(m.name) for m in report.measures]
    return df.groupBy(*keys).agg(*aggs)


def merge_expr(m: Measure) -> Column:
    fn = {"sum": F.sum, "min": F.min, "max": F.max, "union": F.hll_union_agg}[m.merge]
    return fn(m.name).cast(m.dtype).alias(m.name)


def merge(report: Report, partials: DataFrame) -> DataFrame:
    """Fold partial rows (from any number of runs) into daily rows."""
    keys = report.daily_keys or report.all_keys
    aggs = [merge_expr(m) for m in report.measures]
    aggs += [F.min(c).alias(c) for c in report.folded]
    return partials.groupBy(*keys).agg(*aggs)


def daily_columns(report: Report) -> list[str]:
    keys = list(report.daily_keys or report.all_keys)
    return keys + [m.name for m in report.measures] + list(report.folded)


def partial_columns(report: Report) -> list[str]:
    return list(report.all_keys) + [m.name for m in report.measures]


# --------------------------------------------------------------------------
# Unique clients per area, ISP and status

UNIQUE_DIMENSIONS = ("area", "isp", "status")


def unique_clients(visitors: DataFrame, dimension: str) -> DataFrame:
    """Requests, bytes and exact distinct client numbers per base key and
    ``dimension``, from visitor-summary rows (per-run partials or a merged
    day).  The distinct count is computed from all of the day's rows, never
    by adding counts of separate runs."""
    return visitors.groupBy(*BASE_KEYS, dimension).agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("bytes").cast(SUM_DECIMAL).alias("bytes"),
        F.count_distinct("ip_num").cast("bigint").alias("unique_ips"))


def client_sketches(visitors: DataFrame, lg_config_k: int = SKETCH_SIZE,
                    extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Mergeable HyperLogLog sketches of client numbers per base key,
    dimension ('area', 'isp', 'status') and code, with exact requests and
    bytes.  Sketches of separate runs or micro-batches union exactly."""
    stacked = visitors.select(
        *extra_keys, *BASE_KEYS, "ip_num", "requests", "bytes",
        F.explode(F.array(*[
            F.struct(F.lit(d).alias("dimension"), F.col(d).cast("int").alias("code"))
            for d in UNIQUE_DIMENSIONS])).alias("_d"))
    return stacked.groupBy(*extra_keys, *BASE_KEYS, "_d.dimension", "_d.code").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("bytes").cast(SUM_DECIMAL).alias("bytes"),
        F.hll_sketch_agg("ip_num", lg_config_k).alias("sketch"))


def approx_unique_clients(sketches: DataFrame) -> DataFrame:
    """Union sketches per key and estimate the unique clients."""
    merged = sketches.groupBy(*BASE_KEYS, "dimension", "code").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("bytes").cast(SUM_DECIMAL).alias("bytes"),
        F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(
        *BASE_KEYS, "dimension", "code", "requests", "bytes",
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("bigint")
        .alias("approx_unique_ips"))


# --------------------------------------------------------------------------
# Schemas of partial and daily tables

KEY_TYPES = {
    "day": "date", "domain": "string", "mark": "int", "service_id": "int",
    "agent_id": "int", "user_id": "int", "bucket": "timestamp_ntz", "node_ip": "string",
    "ip_num": "bigint", "area": "int", "isp": "int", "status": "int", "is_hit": "boolean",
    "crawler_type": "int", "ref_host": "string", "is_image": "boolean", "url": "string",
}


def _ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns)


def partial_schema(report: Report) -> str:
    """DDL of a partial table: ``batch_id``, the report key, the measures."""
    cols = [("batch_id", "string")] + [(k, KEY_TYPES[k]) for k in report.all_keys]
    return _ddl(cols + [(m.name, m.dtype) for m in report.measures])


def daily_schema(report: Report) -> str:
    keys = report.daily_keys or report.all_keys
    cols = [(k, KEY_TYPES[k]) for k in keys] + [(m.name, m.dtype) for m in report.measures]
    return _ddl(cols + [(c, KEY_TYPES[c]) for c in report.folded])


def fold(report: Report, rows: DataFrame) -> DataFrame:
    """Merge partial rows and/or daily rows of ``report`` into daily rows.
    Both carry the measures and the folded columns under their own names,
    and every merge function is associative, so the inputs may be mixed."""
    return merge(report, rows.select(*daily_columns(report)))
