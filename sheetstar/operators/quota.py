"""Planning when requests may be sent so that a provider's quota per minute holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetstar.operators.sequence import numbered

MINUTES_A_DAY = 1440


def _epoch() -> Column:
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def _first_places(minutes: DataFrame, quota: int) -> DataFrame:
    """minute and first_place: the place in the queue of all minutes that its first request takes.

    Minute m offers the places from ``quota * m``. With n requests before it,
    a minute starts at n plus the greatest head start, ``quota * m - n``, of any
    minute up to it. Counts and greatest head starts of days can be merged, so
    minutes are ordered day by day and only a table with a row per day as a
    whole.
    """
    in_day = Window.partitionBy("day").orderBy("minute")
    local = minutes.withColumn("before", F.sum("n").over(in_day) - F.col("n"))
    local = local.withColumn("ahead", F.lit(quota) * F.col("minute") - F.col("before"))
    days = local.groupBy("day").agg(F.sum("n").alias("n_day"), F.max("ahead").alias("day_ahead"))
    by_day = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow - 1)
    days = days.withColumn("day_before", F.coalesce(F.sum("n_day").over(by_day), F.lit(0)))
    days = days.withColumn("earlier_ahead", F.max(F.col("day_ahead") - F.col("day_before")).over(by_day))
    own_ahead = F.max("ahead").over(in_day) - F.col("day_before")
    return local.join(days, "day").select(
        "minute", (F.col("day_before") + F.col("before") + F.greatest(own_ahead, "earlier_ahead")).alias("first_place"))


def send_schedule(requests: DataFrame, quota: int = 30) -> DataFrame:
    """When each request may be sent, first come first served: request_id, send_minute, slot, wait_minutes.

    Requests queue by ``received_at``, then ``request_id``. Each gets the
    earliest minute from its own on that has fewer than ``quota`` requests and
    isn't before that of the request ahead of it, so a backlog carries over
    into later minutes or days. ``slot`` counts from 1 within the minute.
    """
    second = F.timestamp_diff("SECOND", _epoch(), F.date_trunc("second", "received_at").cast("timestamp_ntz"))
    arrived = requests.select("request_id", "received_at", second.alias("second")).withColumn(
        "minute", F.floor(F.col("second") / 60))
    minutes = arrived.groupBy("minute").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "day", F.floor(F.col("minute") / MINUTES_A_DAY))
    queued = numbered(arrived, ["minute"], ["second"], ["received_at", "request_id"], "turn")
    placed = queued.join(_first_places(minutes, quota), "minute").withColumn(
        "place", F.col("first_place") + F.col("turn") - 1)
    send = F.floor(F.col("place") / quota)
    return placed.select(
        "request_id",
        (_epoch() + F.make_dt_interval(mins=send.cast("int"))).alias("send_minute"),
        (F.col("place") % quota + 1).cast("int").alias("slot"),
        (send - F.col("minute")).alias("wait_minutes"),
    )
