"""Figures for customers' bills and for the pages their visitors like most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUM_DECIMAL = "decimal(38,9)"
OWNER = ["service_id", "agent_id", "user_id"]
BUCKETS_PER_DAY = 288


def peak_bandwidth(requests: DataFrame) -> DataFrame:
    """Per month and customer the total bits, the highest five-minute bucket and
    the highest one left once a twentieth of all buckets is set aside.

    All buckets of the days with traffic count, so a quiet bucket counts as 0.
    Traffic is summed per bucket first; a customer then has at most one row for
    each bucket of a month."""
    served = requests.where("registered").withColumn("month", F.trunc("day", "month"))
    buckets = served.groupBy("month").agg((F.count_distinct("day") * BUCKETS_PER_DAY).alias("buckets"))
    sums = served.groupBy("month", *OWNER, "bucket").agg(F.sum(F.col("bytes") * 8).cast(SUM_DECIMAL).alias("bits"))
    highest_first = Window.partitionBy("month", *OWNER).orderBy(F.desc("bits"), "bucket")
    ranked = sums.withColumn("rank", F.row_number().over(highest_first)).join(buckets, "month")
    set_aside = F.floor(F.col("buckets") / 20)
    return ranked.groupBy("month", *OWNER, "buckets").agg(
        F.sum("bits").cast(SUM_DECIMAL).alias("bits"), F.max("bits").alias("peak_bits"),
        F.max(F.when(F.col("rank") == 1, F.col("bucket"))).alias("peak_bucket"),
        F.coalesce(F.max(F.when(F.col("rank") == set_aside + 1, F.col("bits"))), F.lit(0)).cast(SUM_DECIMAL).alias("p95_bits"))


def top_urls(daily_urls: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most visited URLs of each day and domain, over all owners."""
    sums = daily_urls.groupBy("day", "domain", "url").agg(F.sum("visits").alias("visits"), F.sum("inbound").alias("inbound"))
    most_first = Window.partitionBy("day", "domain").orderBy(F.desc("visits"), "url")
    return (sums.withColumn("rank", F.row_number().over(most_first)).where(F.col("rank") <= k)
            .select("day", "domain", "rank", "url", "visits", "inbound"))
