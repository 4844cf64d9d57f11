"""Window KPIs over the session and product marts.

Current and previous windows come out of one scan (rows are tagged with their
window).  The distinct counts share one aggregate: Spark's distinct-aggregate
rewrite deduplicates every (window, value) pair map-side before the shuffle, so
a user holding a third of all rows still sends one row per partition.  Only the
returning-user count needs a per-user step (distinct days per user).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.columns import is_true, zero_if_null
from meridian.functions.scope import Scope
from meridian.functions.windows import Window, tag_windows

SESSION_KPIS = ("users", "sessions", "purchasers", "orders", "revenue", "events", "days", "returning_users")


def _window_names(df: DataFrame, which) -> DataFrame:
    spark = df.sparkSession
    return spark.range(1).select(F.explode(F.array(*[F.lit(w) for w in which])).alias("window"))


def _join_keys(left: DataFrame, right: DataFrame, keys, how: str) -> DataFrame:
    """Join on ``keys`` with nulls equal (a null segment is one segment); keys are coalesced."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        e = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = e if cond is None else cond & e
    j = left.join(r, cond, how)
    rest = [c for c in j.columns if c not in keys and not c.startswith("_r_")]
    return j.select(*[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys], *rest)


def session_kpis(sessions: DataFrame, window: Window, scope: Scope = Scope(),
                 which=("current", "previous"), by=()) -> DataFrame:
    """Session-mart KPIs per requested window (and per segment of the ``by`` columns).

    users = distinct non-null user_id; sessions = distinct non-null
    (user_id, session_id); purchasers = distinct users with a purchased row;
    orders/revenue/events = sums; days = distinct event_date; returning_users =
    users active on more than one day inside the window, scope and segment.
    Without ``by`` every requested window has a row (zeros when empty); with
    ``by`` a segment has a row for each window it has rows in.
    """
    by = list(by)
    keys = ["window", *by]
    base = (tag_windows(scope.apply(sessions), window, which)
            .select("window", *by, "user_id", "session_id", F.to_date("event_date").alias("event_date"),
                    "purchased", "purchases", "revenue", "events"))
    totals = base.groupBy(*keys).agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("user_id", "session_id").alias("sessions"),
        F.count_distinct(F.when(is_true("purchased"), F.col("user_id"))).alias("purchasers"),
        F.count_distinct("event_date").alias("days"),
        F.sum("purchases").alias("orders"), F.sum("revenue").alias("revenue"), F.sum("events").alias("events"))
    returning = (base.where(F.col("user_id").isNotNull()).groupBy(*keys, "user_id")
                 .agg(F.count_distinct("event_date").alias("d")).where(F.col("d") > 1)
                 .groupBy(*keys).agg(F.count(F.lit(1)).alias("returning_users")))
    if by:
        out = _join_keys(totals, returning, keys, "left")
    else:
        out = _window_names(sessions, which).join(totals, "window", "left").join(returning, "window", "left")
    # revenue of a mart built here is DECIMAL cents; whole units are reported, rounded half up
    return out.select(*keys, *[zero_if_null(F.round(m) if m == "revenue" else m).alias(m) for m in SESSION_KPIS])


def product_kpis(products: DataFrame, window: Window, scope: Scope = Scope(),
                 which=("current", "previous"), by=()) -> DataFrame:
    """Item revenue and units per requested window (and segment) from the product mart (0 when empty)."""
    by = list(by)
    base = tag_windows(scope.apply(products), window, which)
    agg = base.groupBy("window", *by).agg(F.sum("revenue").alias("product_revenue"),
                                          F.sum("units").alias("product_units"))
    out = agg if by else _window_names(products, which).join(agg, "window", "left")
    return out.select("window", *by, zero_if_null(F.round("product_revenue")).alias("product_revenue"),
                      zero_if_null("product_units").alias("product_units"))


CARD_METRICS = ("users", "sessions", "purchasers", "orders", "conversion", "return", "revenue",
                "session_revenue", "rows", "days")


def _cards(sessions: DataFrame, products: DataFrame, catalog: DataFrame, window: Window, scope: Scope,
           by=()) -> DataFrame:
    by = list(by)
    s = session_kpis(sessions, window, scope, by=by)
    p = product_kpis(products, window, scope, by=by)
    if by:
        w = _join_keys(s, p, ["window", *by], "full")
        w = w.select("window", *by, *[zero_if_null(c).alias(c) for c in SESSION_KPIS + ("product_revenue",)])
    else:
        w = s.join(p, "window")
    # ratios are 0 when there are no users; every card value is a double
    conv = "CASE WHEN users = 0 THEN 0D ELSE purchasers / users END"
    ret = "CASE WHEN users = 0 THEN 0D ELSE returning_users / users END"
    cards = {"users": "users", "sessions": "sessions", "purchasers": "purchasers", "orders": "orders",
             "conversion": conv, "return": ret, "revenue": "product_revenue", "session_revenue": "revenue",
             "rows": "events", "days": "days"}
    stack = ", ".join(f"'{m}', CAST({e} AS DOUBLE)" for m, e in cards.items())
    long = w.selectExpr(*[f"`{k}`" for k in ["window", *by]], f"stack({len(cards)}, {stack}) AS (metric_id, v)")
    # a segment missing from one window reads 0 there
    wide = long.groupBy(*by, "metric_id").agg(
        F.expr("coalesce(max(CASE WHEN window = 'current' THEN v END), 0D)").alias("value"),
        F.expr("coalesce(max(CASE WHEN window = 'previous' THEN v END), 0D)").alias("previous"))
    available = F.lit(bool(window.comparison_available))
    delta = F.when(available & (F.col("previous") != 0),
                   (F.col("value") - F.col("previous")) / F.abs(F.col("previous")))
    improvement = catalog.select("metric_id", "improvement")
    out = wide.withColumn("delta", delta).join(improvement, "metric_id", "left")
    d = F.col("delta")
    direction = (F.when(d.isNull(), F.lit(None).cast("string"))
                 .when(d == 0, F.lit("neutral"))
                 .when(((d > 0) & (F.col("improvement") == "up")) | ((d < 0) & (F.col("improvement") == "down")),
                       F.lit("favourable"))
                 .otherwise(F.lit("unfavourable")))
    return out.select(*by, "metric_id", "value", "previous", "delta", available.alias("comparison_available"),
                      direction.alias("direction"))


def kpi_cards(sessions: DataFrame, products: DataFrame, catalog: DataFrame, window: Window,
              scope: Scope = Scope()) -> DataFrame:
    """Current and previous value of each headline metric with relative change and direction."""
    return _cards(sessions, products, catalog, window, scope)


def kpi_cards_by_segment(sessions: DataFrame, products: DataFrame, catalog: DataFrame, window: Window,
                         dimension: str = "channel", scope: Scope = Scope()) -> DataFrame:
    """KPI cards for every segment of ``dimension`` at once, one row per (segment, metric).

    Equal to ``kpi_cards`` scoped to each segment, computed in one pass over
    both windows with the segment as an extra grouping key; a null segment is
    one segment of its own.
    """
    cards = _cards(sessions, products, catalog, window, scope, by=(dimension,))
    return cards.withColumnRenamed(dimension, "segment").select(F.lit(dimension).alias("dimension"), "*")
