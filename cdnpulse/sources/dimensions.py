"""Readers for the dimension files: domain registry, domestic edge nodes and
client IP ranges.  Each takes a DataFrame of ``(line_no, value)`` lines (or
range rows), as ``spark.read.text`` plus a line number would give, and
returns a validated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdnpulse.functions.columns import trim_blanks
from cdnpulse.operators.requests import Dimensions
from cdnpulse.sources.logs import config_lines

MAX_IPV4 = 4294967295


def _checked_int(field, what: str):
    ok = field.rlike(r"^[+-]?[0-9]+$") & field.try_cast("int").isNotNull()
    return F.when(ok, field.try_cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"domain registry: {what} is not an integer: "),
                               field))).cast("int")


def read_domains(lines: DataFrame) -> DataFrame:
    """Registry lines ``pattern|service_id|agent_id|user_id|rate`` to one row
    per pattern; the line with the largest line number wins a repeated
    pattern.  A non-numeric owner or rate field fails the load."""
    line = trim_blanks(F.col("value"))
    # Empty fields at the end do not count towards the five required.
    fields = F.split(F.regexp_replace(line, r"\|+$", ""), r"\|")
    rows = (lines.select("line_no", line.alias("line"), fields.alias("f"))
            .where((F.col("line") != "") & (F.size("f") >= 5)))
    f = [trim_blanks(F.element_at("f", i)) for i in range(1, 6)]
    rate_ok = f[4].rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$") & f[4].try_cast(
        "decimal(9,6)").isNotNull()
    parsed = rows.select(
        f[0].alias("pattern"),
        _checked_int(f[1], "service_id").alias("service_id"),
        _checked_int(f[2], "agent_id").alias("agent_id"),
        _checked_int(f[3], "user_id").alias("user_id"),
        F.when(rate_ok, f[4].try_cast("decimal(9,6)")).otherwise(F.raise_error(
            F.concat(F.lit("domain registry: rate is not a number: "), f[4])))
        .cast("decimal(9,6)").alias("rate"),
        F.col("line_no").cast("bigint").alias("line_no"))
    latest = F.max_by(F.struct("service_id", "agent_id", "user_id", "rate", "line_no"),
                      "line_no")
    return (parsed.groupBy("pattern").agg(latest.alias("w"))
            .select("pattern", "w.service_id", "w.agent_id", "w.user_id", "w.rate",
                    "w.line_no"))


def read_nodes(lines: DataFrame) -> DataFrame:
    """Domestic edge-node list: trimmed, non-blank, distinct IP strings."""
    node = trim_blanks(F.col("value"))
    return lines.select(node.alias("node_ip")).where(F.col("node_ip") != "").distinct()


def read_ip_ranges(ranges: DataFrame) -> DataFrame:
    """Validate client IP ranges; only ``usable`` ones take part in lookups.

    ``reason`` is 'reversed', 'out_of_range', 'overlap' (shares a number with
    another distinct valid range) or null.  Overlaps are found without a
    global sort: rows are ordered within /16-prefix buckets of ``ip_start``
    and each bucket gets the largest end before it and the smallest start
    after it from a per-bucket summary of at most 65,536 rows.
    """
    rows = ranges.select(
        F.col("ip_start").cast("bigint").alias("ip_start"),
        F.col("ip_end").cast("bigint").alias("ip_end"),
        F.col("area").cast("int").alias("area"),
        F.col("isp").cast("int").alias("isp")).distinct()
    basic = (F.when(F.col("ip_start") > F.col("ip_end"), F.lit("reversed"))
             .when((F.col("ip_start") < 0) | (F.col("ip_end") > MAX_IPV4),
                   F.lit("out_of_range")))
    rows = rows.withColumn("reason", basic)
    valid = rows.where(F.col("reason").isNull()).withColumn(
        "bucket", F.shiftright("ip_start", 16))

    order = ["ip_start", "ip_end", F.col("area").asc_nulls_first(),
             F.col("isp").asc_nulls_first()]
    in_bucket = Window.partitionBy("bucket").orderBy(*order)
    valid = (valid
             .withColumn("prev_end", F.max("ip_end").over(
                 in_bucket.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("next_start", F.lead("ip_start").over(in_bucket)))

    summary = valid.groupBy("bucket").agg(
        F.max("ip_end").alias("b_end"), F.min("ip_start").alias("b_start"))
    across = Window.orderBy("bucket")
    summary = summary.select(
        "bucket",
        F.max("b_end").over(across.rowsBetween(Window.unboundedPreceding, -1))
        .alias("carry_end"),
        F.min("b_start").over(across.rowsBetween(1, Window.unboundedFollowing))
        .alias("carry_start"))
    # At most 65,536 rows: valid starts lie in [0, 2^32), so their /16 buckets do.
    valid = valid.join(F.broadcast(summary), "bucket", "left")
    before = F.greatest(F.col("prev_end"), F.col("carry_end"))
    after = F.least(F.col("next_start"), F.col("carry_start"))
    overlap = (F.coalesce(before >= F.col("ip_start"), F.lit(False))
               | F.coalesce(after <= F.col("ip_end"), F.lit(False)))
    checked = valid.select(
        "ip_start", "ip_end", "area", "isp",
        F.when(overlap, F.lit("overlap")).alias("reason"))
    rejected = rows.where(F.col("reason").isNotNull())
    return (checked.unionByName(rejected)
            .withColumn("usable", F.col("reason").isNull())
            .select("ip_start", "ip_end", "area", "isp", "usable", "reason"))


def read_dimension_files(spark: SparkSession, registry: str, nodes: str, ranges: DataFrame) -> Dimensions:
    """The lookup tables from the registry file and the node-list file as they
    stand now, and the given IP ranges."""
    return Dimensions(read_domains(config_lines(spark, registry)), read_nodes(config_lines(spark, nodes)), read_ip_ranges(ranges))
