"""Audit operators: reconciliation receipts over the published marts and the facts.

Each audit is one or two aggregates.  Windows ('all', 'last30', 'previous30')
are attached by exploding each row into the windows it belongs to (at most two)
so that all windows come out of a single scan and a single shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as SW
from pyspark.sql import functions as F

from meridian.functions.columns import MONEY_SUM, is_true, money

SESSION_GRAIN = ("event_date", "user_id", "session_id", "channel", "device", "country")
PRODUCT_GRAIN = ("event_date", "product_type", "item_name", "channel", "device", "country")
SCOPE = ("channel", "device", "country")
DAY = dt.timedelta(days=1)


def audit_windows(hi: dt.date | None, names=("all", "last30", "previous30")) -> dict:
    """Inclusive date ranges of the audit windows on anchor ``hi`` ('all' is unbounded)."""
    ranges = {"all": (None, None), "last30": (None, None), "previous30": (None, None)}
    if hi is not None:
        ranges["last30"] = (hi - 29 * DAY, hi)
        ranges["previous30"] = (hi - 59 * DAY, hi - 30 * DAY)
    return {n: ranges[n] for n in names}


def _tag(df: DataFrame, hi: dt.date | None, names, date_col: str = "event_date") -> DataFrame:
    """Explode each row into the names of the audit windows that contain it."""
    d = F.to_date(F.col(date_col))
    tags = []
    for name in names:
        if name == "all":
            tags.append(F.lit(name))
        elif hi is None:
            continue
        else:
            start, end = audit_windows(hi, (name,))[name]
            tags.append(F.when((d >= F.lit(start)) & (d <= F.lit(end)), F.lit(name)))
    return df.withColumn("window_name", F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull())))


def _names(df: DataFrame, names) -> DataFrame:
    return df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(n) for n in names])).alias("window_name"))


def audit_bounds(sessions: DataFrame, products: DataFrame) -> DataFrame:
    """First and last date, active days and row count of each mart."""
    def one(df, name):
        return df.agg(F.lit(name).alias("mart"), F.min("event_date").alias("first_date"),
                      F.max("event_date").alias("last_date"), F.count_distinct("event_date").alias("active_days"),
                      F.count(F.lit(1)).alias("row_count"))
    return one(sessions, "sessions").unionByName(one(products, "products"))


def window_metrics(sessions: DataFrame, products: DataFrame, hi: dt.date | None,
                   names=("all", "last30", "previous30")) -> DataFrame:
    """Receipt of both marts' metrics per audit window on the session mart's anchor."""
    s = _tag(sessions, hi, names)
    # Rows become sessions, then users, then windows, so that no row is copied for a distinct count.
    # A text pair stands for one session, or for several where an empty id and a missing one meet.
    user, session = F.col("user_id"), F.col("session_id")
    sums = ("mart_rows", "summed_orders", "session_revenue", "events")
    per_session = s.groupBy("window_name", *[F.coalesce(c.cast("string"), F.lit("")).alias(n) for c, n in ((user, "u"), (session, "s"))]).agg(
        F.count(F.lit(1)).alias("mart_rows"), F.sum("purchases").alias("summed_orders"), F.sum("revenue").alias("session_revenue"),
        F.sum("events").alias("events"), F.max(user.isNotNull().cast("int")).alias("known"),
        F.max((user.isNotNull() & is_true("purchased")).cast("int")).alias("purchaser"),
        *[F.max(((user.isNull() == F.lit(a)) & (session.isNull() == F.lit(b))).cast("int")).alias(f"ids_{a:d}{b:d}")
          for a in (False, True) for b in (False, True)])
    per_user = per_session.groupBy("window_name", "u").agg(
        *[F.sum(c).alias(c) for c in sums], F.max("known").alias("users"), F.max("purchaser").alias("purchasers"),
        F.count(F.lit(1)).alias("concat_sessions"), F.sum(F.expr("ids_00 + ids_01 + ids_10 + ids_11")).alias("sessions"))
    days = s.groupBy("window_name").agg(F.count_distinct("event_date").alias("active_days"))
    sess = per_user.groupBy("window_name").agg(
        *[F.sum(c).alias(c) for c in (*sums, "users", "purchasers", "concat_sessions", "sessions")]).join(days, "window_name")
    prod = _tag(products, hi, names).groupBy("window_name").agg(
        F.sum("revenue").alias("product_revenue"), F.sum("orders").alias("product_order_memberships"),
        F.sum("units").alias("product_units"))
    out = _names(sessions, names).join(sess, "window_name", "left").join(prod, "window_name", "left")
    counts = ("mart_rows", "users", "sessions", "concat_sessions", "purchasers", "active_days")
    return out.select("window_name", *[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in counts else F.col(c)
                                       for c in ("mart_rows", "users", "sessions", "concat_sessions", "purchasers",
                                                 "summed_orders", "session_revenue", "events", "active_days",
                                                 "product_revenue", "product_order_memberships", "product_units")])


def segment_overlap(sessions: DataFrame, hi: dt.date | None, names=("all", "last30", "previous30")) -> DataFrame:
    """Per window and dimension: user groups, summed memberships, multi-segment users, excess."""
    s = _tag(sessions, hi, names)
    dims = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in SCOPE])
    rows = s.select("window_name", "user_id", F.explode(dims).alias("m")).select("window_name", "user_id",
                                                                                 "m.dimension", "m.value")
    per_user = rows.groupBy("window_name", "dimension", "user_id").agg(F.count_distinct("value").alias("memberships"))
    agg = per_user.groupBy("window_name", "dimension").agg(
        F.count(F.lit(1)).alias("users"), F.sum("memberships").alias("summed_segment_users"),
        F.count_if(F.col("memberships") > 1).alias("multi_segment_users"))
    grid = _names(sessions, names).select("window_name",
                                          F.explode(F.array(*[F.lit(d) for d in SCOPE])).alias("dimension"))
    out = grid.join(agg, ["window_name", "dimension"], "left")
    users = F.coalesce(F.col("users"), F.lit(0))
    summed = F.coalesce(F.col("summed_segment_users"), F.lit(0)).cast("bigint")
    return out.select("window_name", "dimension", users.alias("users"), summed.alias("summed_segment_users"),
                      F.coalesce(F.col("multi_segment_users"), F.lit(0)).alias("multi_segment_users"),
                      (summed - users).alias("excess_memberships"))


def grain_duplicates(df: DataFrame, grain, mart: str) -> DataFrame:
    """Groups holding a declared grain value more than once, and the extra rows (nulls equal)."""
    dup = df.groupBy(*grain).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return dup.agg(F.lit(mart).alias("mart"), F.count(F.lit(1)).alias("duplicate_groups"),
                   F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("extra_rows"))


def split_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions split over days or dimensions and revenue copied onto their rows."""
    g = sessions.groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("event_date").alias("dates"),
        F.count_distinct(F.struct(*SCOPE)).alias("dims"), F.min("revenue").alias("lo"),
        F.max("revenue").alias("hi"), F.sum("revenue").alias("total"))
    return g.agg(
        F.count(F.lit(1)).alias("session_keys"), F.count_if(F.col("n") > 1).alias("split_keys"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("extra_rows"),
        F.count_if(F.col("dates") > 1).alias("multi_day_keys"),
        F.count_if(F.col("dims") > 1).alias("multi_dimension_keys"),
        F.count_if((F.col("n") > 1) & (F.col("hi") != 0)).alias("revenue_bearing_split_keys"),
        F.count_if(F.col("lo") != F.col("hi")).alias("nonconstant_revenue_keys"),
        F.sum("total").alias("stored_revenue"), F.sum("hi").alias("revenue_once_per_key"),
        F.sum(F.col("total") - F.col("hi")).alias("repeated_revenue_excess"))


def identity_nulls(sessions: DataFrame) -> DataFrame:
    """Missing identities, dates and purchase flags; invalid flags for numeric exports."""
    purchased = F.col("purchased")
    numeric = dict(sessions.dtypes).get("purchased") != "boolean"
    invalid = F.count_if(purchased.isNotNull() & ~purchased.isin(0, 1)) if numeric else F.lit(0).cast("bigint")
    return sessions.agg(
        F.count_if(F.col("user_id").isNull()).alias("null_users"),
        F.count_if(F.col("session_id").isNull()).alias("null_sessions"),
        F.count_if(F.col("event_date").isNull()).alias("null_dates"),
        F.count_if(purchased.isNull()).alias("null_purchase_flags"),
        invalid.alias("invalid_purchase_flags"))


def revenue_without_flag(sessions: DataFrame) -> DataFrame:
    """Rows with revenue but a false purchase flag (a null flag does not qualify)."""
    rows = sessions.where((F.col("revenue") != 0) & (~F.col("purchased").cast("boolean")))
    return rows.agg(F.count(F.lit(1)).alias("row_count"), F.sum("revenue").alias("revenue"))


def lagging_anchors(df: DataFrame, hi: dt.date | None, mart: str) -> DataFrame:
    """Scopes of a mart whose last date is before the global anchor, and the largest lag."""
    scopes = df.groupBy(*SCOPE).agg(F.max("event_date").alias("last_date"))
    anchor = F.lit(hi).cast("date")
    return scopes.agg(
        F.lit(mart).alias("mart"), F.count(F.lit(1)).alias("scopes"),
        F.count_if(F.col("last_date") < anchor).alias("lagging_scopes"),
        F.min("last_date").alias("earliest_scope_anchor"),
        F.max(F.datediff(anchor, F.col("last_date"))).cast("int").alias("max_lag_days"))


def anchor_examples(sessions: DataFrame, products: DataFrame, hi: dt.date | None, top: int = 5) -> DataFrame:
    """Product scopes ending before the anchor: 30-day revenue on the global versus their own anchor."""
    daily = products.groupBy(*SCOPE, "event_date").agg(F.sum("revenue").alias("r"))
    # one row per (scope, day): a scope's partition is bounded by the number of days
    daily = daily.withColumn("last_date", F.max("event_date").over(SW.partitionBy(*[F.col(c) for c in SCOPE])))
    anchor = F.lit(hi).cast("date")
    lagging = daily.where(F.col("last_date") < anchor)
    d = F.col("event_date")
    per_scope = lagging.groupBy(*SCOPE, "last_date").agg(
        F.sum(F.when((d >= F.date_sub(anchor, 29)) & (d <= anchor), F.col("r"))).alias("global_last30_revenue"),
        F.sum(F.when((d >= F.date_sub(F.col("last_date"), 29)) & (d <= F.col("last_date")), F.col("r")))
        .alias("local_last30_revenue"))
    first = per_scope.orderBy(F.col("last_date").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in SCOPE]) \
        .limit(top)
    sess_anchor = sessions.groupBy(*[F.col(c).alias(f"s_{c}") for c in SCOPE]).agg(
        F.max("event_date").alias("session_scope_anchor"))
    cond = None
    for c in SCOPE:
        e = F.col(c) == F.col(f"s_{c}")
        cond = e if cond is None else cond & e
    out = first.join(sess_anchor, cond, "left")
    return out.select(*SCOPE, "last_date", anchor.alias("global_anchor"), "session_scope_anchor",
                      "global_last30_revenue", "local_last30_revenue")


def empty_scope(sessions: DataFrame, channel: str = "__audit_absent_scope__") -> DataFrame:
    """Aggregates over a scope that matches nothing: zero counts and null sums and dates."""
    rows = sessions.where(F.col("channel") == F.lit(channel))
    return rows.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("user_id").alias("users"),
                    F.sum("revenue").alias("revenue"), F.min("event_date").alias("local_start"),
                    F.max("event_date").alias("local_end"))


def scopes_without_products(sessions: DataFrame, products: DataFrame) -> DataFrame:
    """Scopes in the session mart absent from the product mart (set difference, nulls equal)."""
    diff = sessions.select(*SCOPE).subtract(products.select(*SCOPE))
    return diff.agg(F.count(F.lit(1)).alias("scopes"))


def anchor_difference(products: DataFrame, product_anchor: dt.date | None, global_anchor: dt.date | None) -> DataFrame:
    """Product revenue of the last 30 days on the product mart's anchor versus the global anchor."""
    def last30(a):
        if a is None:
            return F.lit(False)
        return (F.col("event_date") >= F.lit(a - 29 * DAY)) & (F.col("event_date") <= F.lit(a))
    return products.agg(
        F.lit(product_anchor).cast("date").alias("product_anchor"),
        F.lit(global_anchor).cast("date").alias("global_anchor"),
        F.sum(F.when(last30(product_anchor), F.col("revenue"))).alias("product_local_last30_revenue"),
        F.sum(F.when(last30(global_anchor), F.col("revenue"))).alias("product_global_last30_revenue"))


def raw_recompute(events: DataFrame, items: DataFrame, hi: dt.date | None, names=("all", "last30")) -> DataFrame:
    """Events, users, sessions, purchasers, unique orders and item revenue from the facts per window."""
    ev = _tag(events, hi, names).groupBy("window_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.struct("user_id", "session_id")).alias("sessions"),
        F.count_distinct(F.when(is_true("is_purchase"), F.col("user_id"))).alias("purchasers"),
        F.count_distinct(F.when(is_true("is_purchase"), F.col("transaction_id"))).alias("distinct_orders"))
    rev = _tag(items.where(is_true("is_purchase")), hi, names).groupBy("window_name").agg(
        F.sum(money("item_revenue")).cast(MONEY_SUM).alias("revenue"))
    out = _names(events, names).join(ev, "window_name", "left").join(rev, "window_name", "left")
    return out.select("window_name", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in
                                       ("events", "users", "sessions", "purchasers", "distinct_orders")], "revenue")


def cross_mart_revenue(metrics: DataFrame) -> DataFrame:
    """Session-mart minus product-mart revenue per window (null when either side is null)."""
    return metrics.select("window_name", "session_revenue", "product_revenue",
                          (F.col("session_revenue") - F.col("product_revenue")).alias("difference"))


def mart_reconciliation(built_sessions: DataFrame, published_sessions: DataFrame, built_products: DataFrame,
                        published_products: DataFrame) -> DataFrame:
    """Per mart and day: rows, events or units, and whole-unit revenue of the rebuilt versus the published mart.

    Both sides are reduced to one row per day before a full outer join, so days
    present on one side only still appear.
    """
    def daily(df, measure, prefix):
        return df.groupBy("event_date").agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"), F.sum(measure).cast("bigint").alias(f"{prefix}_volume"),
            F.round(F.sum("revenue"), 0).cast("bigint").alias(f"{prefix}_revenue"))

    frames = []
    for mart, built, published, measure in (("sessions", built_sessions, published_sessions, "events"),
                                            ("products", built_products, published_products, "units")):
        j = daily(built, measure, "built").join(daily(published, measure, "published"), "event_date", "full")
        frames.append(j.select(F.lit(mart).alias("mart"), "event_date", *[
            F.coalesce(F.col(f"{side}_{m}"), F.lit(0)).cast("bigint").alias(f"{side}_{m}")
            for side in ("built", "published") for m in ("rows", "volume", "revenue")]))
    out = frames[0].unionByName(frames[1])
    return out.withColumn("revenue_difference", F.col("published_revenue") - F.col("built_revenue"))


def session_revenue_once(sessions: DataFrame, products: DataFrame, hi: dt.date | None,
                         names=("all", "last30", "previous30")) -> DataFrame:
    """Per audit window: session revenue summed over rows and counted once per (user, session) key.

    Split sessions carry their revenue on every split row; taking the largest
    row value per key (nulls equal) counts it once.  The product mart's revenue
    of the same window shows the difference left after that correction.
    """
    per_key = _tag(sessions, hi, names).groupBy("window_name", "user_id", "session_id").agg(
        F.sum("revenue").alias("total"), F.max("revenue").alias("once"))
    sess = per_key.groupBy("window_name").agg(F.sum("total").alias("session_revenue"),
                                              F.sum("once").alias("revenue_once_per_key"))
    prod = _tag(products, hi, names).groupBy("window_name").agg(F.sum("revenue").alias("product_revenue"))
    out = _names(sessions, names).join(sess, "window_name", "left").join(prod, "window_name", "left")
    return out.select("window_name", "session_revenue", "revenue_once_per_key",
                      (F.col("session_revenue") - F.col("revenue_once_per_key")).alias("repeated_revenue_excess"),
                      "product_revenue",
                      (F.col("revenue_once_per_key") - F.col("product_revenue")).alias("difference_once"))
