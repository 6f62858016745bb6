"""Figures about clients over longer times: how many distinct ones a customer has in
a week, and which take an unusual share of a domain's traffic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdnpulse.operators.requests import OWNER

PERIOD_DAYS = 7
SUM_DECIMAL = "decimal(38,9)"


def weekly_unique_clients(summaries: DataFrame, last_day: date | None) -> DataFrame:
    """Requests and estimated distinct clients per customer over the seven days that
    end with each day up to ``last_day``, from the stored client summaries.

    Sketches unite, so a client counts once however many days, runs and domains it
    appears in.  The summaries of a day are united first; each day's sketch then
    goes to the seven periods it lies in.  Without summaries there are no rows."""
    def united(rows: DataFrame) -> DataFrame:
        return rows.groupBy("day", *OWNER).agg(F.sum("requests").alias("requests"), F.hll_union_agg("clients").alias("clients"))

    last = F.least(F.date_add("day", PERIOD_DAYS - 1), F.lit(last_day).cast("date"))
    periods = F.explode(F.sequence("day", last)).alias("day")
    per_day = united(summaries.where(F.col("day") <= F.lit(last_day).cast("date")))
    return united(per_day.select(periods, *OWNER, "requests", "clients")).select(
        "day", *OWNER, "requests", F.hll_sketch_estimate("clients").alias("approx_unique_clients"))


def busiest_clients(requests: DataFrame, factor: float = 5, min_share: float = 0.1, min_requests: int = 10) -> DataFrame:
    """Clients that take at least ``min_share`` of a domain's bytes in a clock hour
    and ``factor`` times their share of all earlier hours (0 if not seen before).

    Requests without a client number count in the domain's traffic only.  An hour
    without bytes of the domain, or with none before it, gives no rows.  Traffic is
    summed per hour before any window, so a window holds one row an hour."""
    hour = F.make_timestamp_ntz(F.year("ts"), F.month("ts"), F.dayofmonth("ts"), F.hour("ts"), F.lit(0), F.lit(0))
    hourly = requests.groupBy(hour.alias("hour"), "domain", "ip_num").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast(SUM_DECIMAL).alias("bytes"))

    def before(*keys: str):
        earlier = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("bytes").over(earlier), F.lit(0))

    domains = hourly.groupBy("hour", "domain").agg(F.sum("bytes").cast(SUM_DECIMAL).alias("bytes"))
    domains = domains.select("hour", "domain", F.col("bytes").alias("all_bytes"), before("domain").alias("all_before"))
    clients = hourly.where(F.col("ip_num").isNotNull()).withColumn("before", before("domain", "ip_num"))
    shares = clients.join(domains.where("all_bytes > 0 and all_before > 0"), ["hour", "domain"]).select(
        "hour", "domain", "ip_num", "requests", "bytes",
        (F.col("bytes").cast("double") / F.col("all_bytes").cast("double")).alias("share"),
        (F.col("before").cast("double") / F.col("all_before").cast("double")).alias("usual_share"))
    return shares.where((F.col("share") >= factor * F.col("usual_share")) & (F.col("share") >= min_share)
                        & (F.col("requests") >= min_requests))
