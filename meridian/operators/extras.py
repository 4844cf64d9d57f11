"""Further analytics: robust anomalies, concentration index, purchase frequency,
complete calendar periods and approximate distinct counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.columns import MONEY_SUM, is_true, money
from meridian.functions.windows import Window, window_filter
from meridian.functions.frames import with_row

SCOPE = ("channel", "device", "country")

# Scale factor of the median absolute deviation to a normal z-score, and the anomaly cut-off.
MAD_SCALE = 0.6745
MAD_CUTOFF = 3.5


def daily_anomalies_mad(sessions: DataFrame) -> DataFrame:
    """Days whose event volume is far from the typical day by a robust (MAD) z-score.

    The daily series holds one row per date, so the two exact medians run over
    a series bounded by the number of days.
    """
    daily = sessions.groupBy("event_date").agg(F.sum("events").alias("events"))
    med = daily.agg(F.percentile("events", 0.5).alias("m"))
    dev = with_row(daily, med).withColumn("dev", F.abs(F.col("events") - F.col("m")))
    mad = dev.agg(F.percentile("dev", 0.5).alias("mad"))
    z = F.when(F.col("mad") == 0, F.lit(None).cast("double")) \
        .otherwise(F.lit(MAD_SCALE) * (F.col("events") - F.col("m")) / F.col("mad"))
    out = with_row(dev, mad).withColumn("robust_z", z)
    return out.select("event_date", "events", "robust_z",
                      F.coalesce(F.abs("robust_z") >= MAD_CUTOFF, F.lit(False)).alias("is_anomaly"))


def hhi(sessions: DataFrame, products: DataFrame, window: Window) -> DataFrame:
    """Herfindahl-Hirschman index of users per channel/device/country and revenue per product type."""
    start, end = window.dates("current")
    s = window_filter(sessions, start, end)
    dims = F.array(*[F.struct(F.lit(d).alias("source"), F.col(d).alias("segment")) for d in SCOPE])
    users = s.select(F.explode(dims).alias("d"), "user_id").select("d.source", "d.segment", "user_id") \
        .groupBy("source", "segment").agg(F.count_distinct("user_id").cast("double").alias("value"))
    revenue = window_filter(products, start, end).groupBy(F.col("product_type").alias("segment")) \
        .agg(F.sum("revenue").cast("double").alias("value")).select(F.lit("product_type").alias("source"),
                                                                     "segment", "value")
    seg = users.unionByName(revenue)
    tot = seg.groupBy("source").agg(F.sum("value").alias("total"))
    j = seg.join(tot, "source")
    agg = j.groupBy("source").agg(
        F.count_if(F.col("value") > 0).alias("segments"),
        F.max("total").alias("total"),
        F.sum(F.pow(F.try_divide("value", "total"), 2)).alias("h"))
    grid = sessions.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(x) for x in SCOPE + ("product_type",)])).alias("source"))
    out = grid.join(agg, "source", "left")
    return out.select("source", F.coalesce(F.col("segments"), F.lit(0)).cast("bigint").alias("segments"),
                      F.when(F.coalesce(F.col("total"), F.lit(0.0)) <= 0, F.lit(None).cast("double"))
                      .otherwise(F.col("h")).alias("hhi"))


def purchase_frequency(events: DataFrame, items: DataFrame) -> DataFrame:
    """Buyers grouped by their number of distinct purchases ('1', '2', '3+') with item revenue.

    Both sides are reduced to one row per user before the join on user_id.
    """
    buys = events.where(is_true("is_purchase") & F.col("user_id").isNotNull()) \
        .groupBy("user_id").agg(F.count_distinct("transaction_id").alias("orders")).where(F.col("orders") > 0)
    rev = items.where(is_true("is_purchase") & F.col("user_id").isNotNull()) \
        .groupBy("user_id").agg(F.sum(money("item_revenue")).alias("revenue"))
    j = buys.join(rev, "user_id", "left")
    freq = F.when(F.col("orders") == 1, F.lit("1")).when(F.col("orders") == 2, F.lit("2")).otherwise(F.lit("3+"))
    return j.groupBy(freq.alias("frequency")).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))


GRAINS = ("week", "month", "quarter", "year")
_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def _period_end(grain: str, start: F.Column) -> F.Column:
    if grain == "week":
        return F.date_add(start, 6)
    return F.date_sub(F.add_months(start, _MONTHS[grain]), 1)


def _previous_start(grain: str, start: F.Column) -> F.Column:
    if grain == "week":
        return F.date_sub(start, 7)
    return F.add_months(start, -_MONTHS[grain])


def calendar_periods(sessions: DataFrame, lo: dt.date | None, hi: dt.date | None) -> DataFrame:
    """Complete weeks (Monday-Sunday), months, quarters and years inside [lo, hi] with their metrics."""
    spark = sessions.sparkSession
    if lo is None or hi is None:
        return spark.createDataFrame([], "grain string, period_start date, period_end date, users bigint, "
                                         "events bigint, purchasers bigint, has_previous boolean")
    days = spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("d"))
    starts = days.select(F.explode(F.array(*[F.struct(F.lit(g).alias("grain"),
                                                      F.to_date(F.date_trunc(g, "d")).alias("period_start"))
                                             for g in GRAINS])).alias("p")).select("p.*").distinct()
    end = F.lit(None).cast("date")
    prev = F.lit(None).cast("date")
    for g in GRAINS:
        end = F.when(F.col("grain") == g, _period_end(g, F.col("period_start"))).otherwise(end)
        prev = F.when(F.col("grain") == g, _previous_start(g, F.col("period_start"))).otherwise(prev)
    periods = starts.withColumn("period_end", end).withColumn("prev_start", prev) \
        .where((F.col("period_start") >= F.lit(lo)) & (F.col("period_end") <= F.lit(hi)))
    # one row per (day, user) before fanning out to the four grains
    user_days = window_filter(sessions, lo, hi).groupBy("event_date", "user_id").agg(
        F.sum("events").alias("events"), F.max(is_true("purchased").cast("int")).alias("p"))
    rows = user_days.select(
        F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.to_date(F.date_trunc(g, "event_date"))
                                     .alias("period_start")) for g in GRAINS])).alias("g"),
        "user_id", "events", "p").select("g.*", "user_id", "events", "p")
    agg = rows.groupBy("grain", "period_start").agg(
        F.count_distinct("user_id").alias("users"), F.sum("events").alias("events"),
        F.count_distinct(F.when(F.col("p") == 1, F.col("user_id"))).alias("purchasers"))
    out = periods.join(agg, ["grain", "period_start"], "left")
    return out.select("grain", "period_start", "period_end",
                      F.coalesce(F.col("users"), F.lit(0)).alias("users"),
                      F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
                      F.coalesce(F.col("purchasers"), F.lit(0)).alias("purchasers"),
                      (F.col("prev_start") >= F.lit(lo)).alias("has_previous"))


# Relative standard deviation asked of the HyperLogLog++ sketches.
APPROX_RSD = 0.01


def approx_segment_users(sessions: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct users per channel, device and country segment (HyperLogLog++)."""
    dims = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("name")) for d in SCOPE])
    rows = sessions.select(F.explode(dims).alias("d"), "user_id").select("d.dimension", "d.name", "user_id")
    return rows.groupBy("dimension", "name").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users"))


def approx_daily_users(events: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate daily distinct users and exact daily event counts from the event fact."""
    return events.groupBy(F.to_date("event_date").alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users"),
        F.count(F.lit(1)).alias("events"))
