"""Dimension lookups: domain attribution, edge-node location, client location.

None of them changes the number of request rows.  Dimension sides are
broadcast only after their row count is checked against a bound; beyond it
the lookup falls back to a shuffled join (with adaptive skew splitting).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row bounds under which a dimension side is broadcast.
MAX_BROADCAST_REGISTRY = 1_000_000
MAX_BROADCAST_NODES = 1_000_000
MAX_BROADCAST_RANGE_PREFIXES = 4_000_000


def sized_broadcast(dim: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(dim)`` when it holds at most ``max_rows`` rows, else ``dim``
    unchanged so the join shuffles.  The dimension is small by design, so
    counting it is cheap; the count is the proof of its size."""
    return F.broadcast(dim) if dim.count() <= max_rows else dim


# --------------------------------------------------------------------------
# Domain attribution


def host_labels(host: Column) -> Column:
    """Labels of a host split on '.', trailing empty labels dropped."""
    trimmed = F.regexp_replace(host, r"\.+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"\."))


def host_candidates(host: Column, trimmed: Column, size: Column, depth: int) -> list[Column]:
    """Registry keys tried for a host, in order of preference: the host
    itself, then '*.' + its last n labels for n from min(2, L) to L (L labels,
    trailing empty labels dropped), so the broadest wildcard comes first.
    ``trimmed`` is the host without dots at its end and ``size`` its L.
    Wildcards deeper than ``depth`` labels cannot match and are left out;
    missing candidates are null."""
    cands = [host, F.when(size == 0, F.lit("*."))]
    for n in range(1, depth + 1):
        tried = size == 1 if n == 1 else size >= n
        cands.append(F.when(tried, F.concat(F.lit("*."), F.substring_index(trimmed, ".", -n))))
    return cands


def registry_depth(registry: DataFrame) -> int:
    """Largest number of labels a wildcard pattern can match against."""
    depth = registry.select(F.max(F.size(host_labels(
        F.regexp_replace("pattern", r"^\*\.", ""))))).first()[0]
    return int(depth or 0)


def attribute_hosts(df: DataFrame, registry: DataFrame, host_col: str = "host") -> DataFrame:
    """Add ``domain, registered, service_id, agent_id, user_id, rate``.

    The exact host wins, then wildcards from the broadest suffix (two labels)
    to the full host.  The registry is a bounded configuration table; each
    candidate is one broadcast hash join on equality, so the lookup is
    pipelined with the scan and never shuffles the requests.  A registry
    beyond the broadcast bound is joined the same way with shuffles.
    """
    reg = registry.select(
        "pattern", F.struct("pattern", "service_id", "agent_id", "user_id", "rate").alias("_owner"))
    depth = registry_depth(registry)
    reg = sized_broadcast(reg, MAX_BROADCAST_REGISTRY)
    trimmed = F.col("_trimmed")
    dots = F.length(trimmed) - F.length(F.replace(trimmed, F.lit("."), F.lit("")))
    cands = host_candidates(F.col(host_col), trimmed, F.col("_size"), max(depth, 1))
    n_cands = len(cands)
    # Each step is a projection of its own, so that none is repeated per candidate.
    out = df.withColumn("_trimmed", F.regexp_replace(host_col, r"\.+$", ""))
    out = out.withColumn("_size", F.when(trimmed == "", 0).otherwise(dots + 1))
    out = out.select(*df.columns, *[cand.alias(f"_cand{i}") for i, cand in enumerate(cands)])
    for i in range(n_cands):
        side = reg.select(F.col("pattern").alias(f"_key{i}"), F.col("_owner").alias(f"_hit{i}"))
        out = out.join(side, out[f"_cand{i}"] == side[f"_key{i}"], "left")
        out = out.drop(f"_key{i}")
    out = out.select(*df.columns, F.coalesce(*[F.col(f"_hit{i}") for i in range(n_cands)])
                     .alias("_hit"))
    hit = F.col("_hit")
    registered = hit.isNotNull()
    pattern = hit.getField("pattern")
    domain = F.when(pattern.startswith("."), F.concat(F.lit("*"), pattern)).otherwise(pattern)
    return out.select(
        *df.columns,
        F.when(registered, domain).otherwise(F.col(host_col)).alias("domain"),
        registered.alias("registered"),
        F.coalesce(hit.getField("service_id"), F.lit(0)).alias("service_id"),
        F.coalesce(hit.getField("agent_id"), F.lit(0)).alias("agent_id"),
        F.coalesce(hit.getField("user_id"), F.lit(0)).alias("user_id"),
        F.coalesce(hit.getField("rate"), F.lit(1).cast("decimal(9,6)"))
        .cast("decimal(9,6)").alias("rate"))


def resolve_domains(hosts: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per distinct host with its attribution."""
    distinct = hosts.select("host").where(F.col("host").isNotNull()).distinct()
    return attribute_hosts(distinct, registry)


# --------------------------------------------------------------------------
# Edge-node location


def mark_domestic(df: DataFrame, nodes: DataFrame, node_col: str = "node_ip") -> DataFrame:
    """Add ``domestic``: the node is on the domestic list (exact text)."""
    side = sized_broadcast(
        nodes.select(F.col("node_ip").alias("_node"), F.lit(True).alias("_domestic")),
        MAX_BROADCAST_NODES)
    out = df.join(side, F.col(node_col) == F.col("_node"), "left")
    return out.select(*df.columns,
                      F.coalesce(F.col("_domestic"), F.lit(False)).alias("domestic"))


def classify_nodes(node_ips: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per distinct node address ('' included) with ``domestic``."""
    return mark_domestic(node_ips.select("node_ip").distinct(), nodes)


# --------------------------------------------------------------------------
# Client location


def range_prefixes(ranges: DataFrame) -> DataFrame:
    """Usable ranges repeated once per /16 prefix they cover, so a client
    number finds its range by an equi-join on its own prefix."""
    usable = ranges.where(F.col("usable"))
    return usable.select(
        F.explode(F.sequence(F.shiftright("ip_start", 16),
                             F.shiftright("ip_end", 16))).alias("_prefix"),
        F.col("ip_start").alias("_start"), F.col("ip_end").alias("_end"),
        F.col("area").alias("_area"), F.col("isp").alias("_isp"))


def locate(df: DataFrame, ranges: DataFrame, ip_col: str = "ip_num") -> DataFrame:
    """Add ``area`` and ``isp`` codes of the usable range holding ``ip_num``;
    0 when no range holds it, the number is null or the code is null.
    Usable ranges are disjoint, so at most one row matches."""
    side = sized_broadcast(range_prefixes(ranges), MAX_BROADCAST_RANGE_PREFIXES)
    cond = ((F.shiftright(F.col(ip_col), 16) == F.col("_prefix"))
            & (F.col(ip_col) >= F.col("_start")) & (F.col(ip_col) <= F.col("_end")))
    out = df.join(side, cond, "left")
    return out.select(*df.columns,
                      F.coalesce(F.col("_area"), F.lit(0)).cast("int").alias("area"),
                      F.coalesce(F.col("_isp"), F.lit(0)).cast("int").alias("isp"))
