"""Files that edge nodes fetch from the origin although they had them before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUM_DECIMAL = "decimal(38,9)"


def avoidable_misses(requests: DataFrame, keep_hours: int = 24) -> DataFrame:
    """Per event day and file (host and URL) the successful GET requests, the cache
    misses and those misses whose node had delivered the file at most ``keep_hours``
    earlier, with their bytes.  Files without such a miss are left out.

    The last delivery before a miss decides, and requests of one second do not count
    as earlier than each other.  They are summed per second first, so that the
    window over a node's deliveries of a hot file holds at most one row a second."""
    served = requests.where((F.col("method") == "GET") & (F.col("status") == 200))
    miss = ~F.col("is_hit")
    seconds = served.groupBy("node_ip", "host", "url", "ts", "day", "domain").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(miss).alias("misses"),
        F.sum(F.when(miss, F.col("bytes"))).cast(SUM_DECIMAL).alias("miss_bytes"))
    deliveries = Window.partitionBy("node_ip", "host", "url").orderBy("ts")
    kept = F.col("ts") <= F.lag("ts").over(deliveries) + F.make_dt_interval(hours=F.lit(keep_hours))
    files = seconds.withColumn("kept", F.coalesce(kept, F.lit(False))).groupBy("day", "domain", "host", "url").agg(
        F.sum("requests").alias("requests"), F.sum("misses").alias("misses"),
        F.sum(F.when(F.col("kept"), F.col("misses")).otherwise(0)).alias("avoidable"),
        F.sum(F.when(F.col("kept"), F.col("miss_bytes"))).cast(SUM_DECIMAL).alias("avoidable_bytes"))
    return files.where(F.col("avoidable") > 0)
