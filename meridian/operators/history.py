"""Full-history queries over the event and item facts (the static dashboard document).

These read the raw facts, so they are the widest scans in the library: every
one is a single scan with map-side partial aggregation before its shuffle, and
several distinct counts in one aggregate share one shuffle through Spark's
distinct-aggregate rewrite instead of separate scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as SW
from pyspark.sql import functions as F

from meridian.functions.columns import MONEY_SUM, is_true, money, round_half_up, unknown
from meridian.functions.frames import with_row

# Journey stages of the shop in rank order (event names, exact match).
JOURNEY_STAGES = ("session_start", "view_item", "add_to_cart", "begin_checkout", "purchase")


def _purchase_user() -> F.Column:
    return F.when(is_true("is_purchase"), F.col("user_id"))


def _purchase_tx() -> F.Column:
    return F.when(is_true("is_purchase"), F.col("transaction_id"))


def sale_lines(items: DataFrame) -> DataFrame:
    return items.where(is_true("is_purchase"))


def history_kpis(events: DataFrame, items: DataFrame) -> DataFrame:
    """Headline numbers over all of the facts; revenue from sale item lines (no join)."""
    session_text = F.concat(F.coalesce(F.col("user_id"), F.lit("")), F.lit("-"),
                            F.coalesce(F.col("session_id").cast("string"), F.lit("")))
    ev = events.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(session_text).alias("sessions"),
        F.count_distinct(_purchase_user()).alias("purchasers"),
        F.count_distinct(_purchase_tx()).alias("purchases"),
        F.min(F.to_date("event_date")).alias("start_date"),
        F.max(F.to_date("event_date")).alias("end_date"))
    rev = sale_lines(items).agg(F.sum(money("item_revenue")).cast(MONEY_SUM).alias("revenue"))
    return with_row(ev, rev).select(
        "events", "users", "sessions", "purchasers", "purchases", "revenue", "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).alias("coverage_days"))


def history_midpoint(events: DataFrame) -> dt.datetime | None:
    """Time midpoint of the facts to the microsecond, halves rounded down (one-row aggregate)."""
    row = events.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).first()
    if row["lo"] is None:
        return None
    lo, hi = row["lo"], row["hi"]
    return lo + (hi - lo) // 2


def half_split_counts(events: DataFrame) -> DataFrame:
    """Users and unique purchases before and after the time midpoint of the whole history."""
    mid = history_midpoint(events)
    m = F.lit(mid.isoformat() if mid else None).cast("timestamp_ntz")
    before = F.col("event_date") < m
    after = F.col("event_date") >= m
    tx = _purchase_tx()
    return events.agg(
        F.count_distinct(F.when(before, F.col("user_id"))).alias("previous_users"),
        F.count_distinct(F.when(after, F.col("user_id"))).alias("current_users"),
        F.count_distinct(F.when(before, tx)).alias("previous_purchases"),
        F.count_distinct(F.when(after, tx)).alias("current_purchases"),
    ).select(m.alias("midpoint"), "previous_users", "current_users", "previous_purchases", "current_purchases")


def history_trend_users(events: DataFrame) -> DataFrame:
    """Daily distinct users on days with events, with an English 'Mon dd' label."""
    daily = events.groupBy(F.to_date("event_date").alias("event_date")).agg(F.count_distinct("user_id").alias("value"))
    return daily.select("event_date", F.date_format("event_date", "MMM dd").alias("label"), "value")


def history_segment_reach(events: DataFrame) -> DataFrame:
    """Users and purchaser share per channel and per device (one scan, both kinds)."""
    kinds = F.array(F.struct(F.lit("channel").alias("kind"), unknown("marketing_channel").alias("name")),
                    F.struct(F.lit("device").alias("kind"), unknown("device").alias("name")))
    rows = events.select(F.explode(kinds).alias("k"), "user_id", "is_purchase").select("k.kind", "k.name", "user_id",
                                                                                       "is_purchase")
    agg = rows.groupBy("kind", "name").agg(F.count_distinct("user_id").alias("value"),
                                           F.count_distinct(_purchase_user()).alias("purchasers"))
    share = F.when(F.col("value") == 0, F.lit(None).cast("double")).otherwise(
        round_half_up(F.lit(100.0) * F.col("purchasers") / F.col("value"), 2))
    return agg.select("kind", "name", "value", "purchasers", share.alias("share"))


def history_countries_top(events: DataFrame, top: int = 12) -> DataFrame:
    """Countries with the most distinct users, with their purchasers (top-k report)."""
    agg = events.groupBy(unknown("country").alias("name")).agg(
        F.count_distinct("user_id").alias("value"), F.count_distinct(_purchase_user()).alias("purchasers"))
    return agg.orderBy(F.col("value").desc(), F.col("name").asc()).limit(top)


def history_event_mix(events: DataFrame) -> DataFrame:
    return events.groupBy(F.col("event_name").alias("name")).agg(F.count(F.lit(1)).alias("value"))


def history_product_types(items: DataFrame) -> DataFrame:
    """Item revenue and units per product type over all sale lines."""
    return sale_lines(items).groupBy(unknown("product_type").alias("name")).agg(
        F.sum(money("item_revenue")).cast(MONEY_SUM).alias("value"), F.sum("quantity").alias("units"))


def history_product_detail_top(items: DataFrame, top: int = 20) -> DataFrame:
    """Products with the highest item revenue over all history (top-k report)."""
    agg = sale_lines(items).groupBy(F.col("item_name").alias("product"),
                                    unknown("product_type").alias("category")).agg(
        F.sum(money("item_revenue")).cast(MONEY_SUM).alias("revenue"), F.sum("quantity").alias("units"),
        F.count_distinct("transaction_id").alias("orders"))
    return agg.orderBy(F.col("revenue").desc_nulls_last(), F.col("product").asc_nulls_last(),
                       F.col("category").asc()).limit(top)


def stage_rank() -> F.Column:
    """Rank of a journey stage event name (null for other events)."""
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(JOURNEY_STAGES, start=1))):
        expr = F.when(F.col("event_name") == name, F.lit(i)).otherwise(expr)
    return expr


def journey_reach(events: DataFrame) -> DataFrame:
    """Users who ever had each journey stage event and their share of all users."""
    staged = events.where(F.col("event_name").isin(*JOURNEY_STAGES))
    per_stage = staged.groupBy(stage_rank().alias("stage_rank"), F.col("event_name").alias("stage")).agg(
        F.count_distinct("user_id").alias("users"))
    total = events.agg(F.count_distinct("user_id").alias("all_users"))
    reach = F.when(F.col("all_users") == 0, F.lit(None).cast("double")).otherwise(
        round_half_up(F.lit(100.0) * F.col("users") / F.col("all_users"), 1))
    return with_row(per_stage, total).select(
        F.col("stage_rank").cast("int").alias("stage_rank"), "stage", "users", reach.alias("reach_pct"))


def history_repeat_rate(events: DataFrame) -> DataFrame:
    """Share of user groups (null users as one group) active on more than one calendar day."""
    ud = events.select("user_id", F.to_date("event_date").alias("d")).distinct()
    per_user = ud.groupBy("user_id").agg(F.count(F.lit(1)).alias("days"))
    agg = per_user.agg(F.count(F.lit(1)).alias("groups"), F.count_if(F.col("days") > 1).alias("multi_day"))
    rate = F.when(F.col("groups") == 0, F.lit(None).cast("double")).otherwise(F.col("multi_day") / F.col("groups"))
    return agg.select("groups", "multi_day", rate.alias("repeat_rate"))


def filter_values(events: DataFrame, top_countries: int = 20) -> DataFrame:
    """Filter lists: all channels and devices, and the countries with the most events."""
    kinds = F.array(F.struct(F.lit("channel").alias("kind"), F.col("marketing_channel").alias("value")),
                    F.struct(F.lit("device").alias("kind"), F.col("device").alias("value")),
                    F.struct(F.lit("country").alias("kind"), F.col("country").alias("value")))
    rows = events.select(F.explode(kinds).alias("k")).select("k.kind", "k.value").where(F.col("value").isNotNull())
    counts = rows.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("events"))
    by_value = SW.partitionBy("kind").orderBy(F.col("value").asc())
    by_events = SW.partitionBy("kind").orderBy(F.col("events").desc(), F.col("value").asc())
    # partitions hold one row per distinct dimension value: bounded by the dimension's cardinality
    ordered = counts.withColumn("ord", F.when(F.col("kind") == "country", F.row_number().over(by_events))
                                .otherwise(F.row_number().over(by_value)).cast("int"))
    return ordered.where((F.col("kind") != "country") | (F.col("ord") <= top_countries)) \
        .select("kind", "value", "events", "ord")
