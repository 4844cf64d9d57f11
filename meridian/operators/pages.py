"""Page operators: dense trends, breakdowns, details and the result context line.

All windows come from the global anchor (see ``functions.windows``).  Aggregates
are taken per (window, segment) in one pass over both windows; the two windows
are then matched by a full outer join on the segment name, where a null name
never matches and so stays as one current-only and one previous-only row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as SW
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.functions.columns import is_true, pct, zero_if_null
from meridian.functions.scope import Scope, can_drill, next_dimension
from meridian.functions.windows import Window, calendar, tag_windows, window_filter
from meridian.functions.frames import with_row

TREND_PAGES = ("executive", "funnel", "acquisition", "products", "trust")


def _current(df: DataFrame, window: Window) -> DataFrame:
    start, end = window.dates("current")
    return window_filter(df, start, end)


def _purchaser() -> F.Column:
    return F.when(is_true("purchased"), F.col("user_id"))


def daily_values(sessions: DataFrame, products: DataFrame, window: Window, page: str,
                 scope: Scope = Scope()) -> DataFrame:
    """Per day with activity: the page's trend metric (not densified)."""
    if page == "products":
        rows = _current(scope.apply(products), window)
        return rows.groupBy(F.to_date("event_date").alias("event_date")).agg(F.sum("revenue").alias("value"))
    rows = _current(scope.apply(sessions), window).withColumn("event_date", F.to_date("event_date"))
    if page == "executive":
        metric = F.count_distinct("user_id")
    elif page in ("funnel", "acquisition"):
        metric = F.count_distinct(_purchaser())
    elif page == "trust":
        metric = F.sum("events")
    else:
        raise ValueError(f"no daily trend for page {page!r}")
    return rows.groupBy("event_date").agg(metric.alias("value"))


def densify(daily: DataFrame, window: Window, value_type: str = "double") -> DataFrame:
    """Left join the window's calendar (one row per day) with daily values; missing days are 0."""
    start, end = window.dates("current")
    cal = calendar(daily.sparkSession, start, end)
    return (cal.join(daily, "event_date", "left")
            .select("event_date", zero_if_null("value", value_type).alias("value")))


def trend_daily(sessions: DataFrame, products: DataFrame, window: Window, page: str = "executive",
                scope: Scope = Scope()) -> DataFrame:
    """Dense daily trend of the page metric over the current window (0 on quiet days)."""
    return densify(daily_values(sessions, products, window, page, scope), window)


def _user_days(rows: DataFrame, *keys) -> DataFrame:
    """Distinct (keys, user, day) of rows with a known user."""
    return (rows.where(F.col("user_id").isNotNull())
            .select(*keys, "user_id", F.to_date("event_date").alias("event_date")).distinct())


def trend_retention(sessions: DataFrame, window: Window, scope: Scope = Scope()) -> DataFrame:
    """Per day of the current window: active users who are active on more than one day of it."""
    ud = _user_days(_current(scope.apply(sessions), window))
    # one row per (user, day): a busy user holds at most one row per day of the window
    qualified = ud.withColumn("days", F.count(F.lit(1)).over(SW.partitionBy("user_id"))).where(F.col("days") > 1)
    daily = qualified.groupBy("event_date").agg(F.count(F.lit(1)).alias("value"))
    return densify(daily, window, "bigint")


def match_windows(agg: DataFrame, name: str) -> DataFrame:
    """Full outer join of current and previous values by name (null names never match)."""
    cur = agg.where(F.col("window") == "current").select(F.col(name).alias("c_name"), F.col("value").alias("c_value"))
    prev = agg.where(F.col("window") == "previous").select(F.col(name).alias("p_name"), F.col("value").alias("p_value"))
    joined = cur.join(prev, F.col("c_name") == F.col("p_name"), "full")
    return joined.select(F.coalesce("c_name", "p_name").alias("name"),
                         zero_if_null("c_value").alias("value"), zero_if_null("p_value").alias("previous"))


def breakdown_segments(sessions: DataFrame, window: Window, page: str = "executive",
                       scope: Scope = Scope()) -> DataFrame:
    """Current-versus-previous page metric by the next drill dimension."""
    dim = next_dimension(page, scope.path)
    rows = tag_windows(scope.apply(sessions), window)
    if page in ("executive", "funnel"):
        metric = F.count_distinct("user_id")
    elif page == "acquisition":
        metric = F.count_distinct(_purchaser())
    elif page == "trust":
        metric = F.sum("events")
    else:
        raise ValueError(f"no segment breakdown for page {page!r}")
    return match_windows(rows.groupBy("window", dim).agg(metric.alias("value")), dim)


def breakdown_retention(sessions: DataFrame, window: Window, scope: Scope = Scope()) -> DataFrame:
    """Current-versus-previous count of users active on more than one day within each segment."""
    dim = next_dimension("retention", scope.path)
    ud = _user_days(tag_windows(scope.apply(sessions), window), "window", dim)
    multi = ud.groupBy("window", dim, "user_id").agg(F.count(F.lit(1)).alias("days")).where(F.col("days") > 1)
    return match_windows(multi.groupBy("window", dim).agg(F.count(F.lit(1)).alias("value")), dim)


def breakdown_products(products: DataFrame, window: Window, scope: Scope = Scope()) -> DataFrame:
    """Current-versus-previous item revenue by product type."""
    rows = tag_windows(scope.apply(products), window)
    return match_windows(rows.groupBy("window", "product_type").agg(F.round(F.sum("revenue")).alias("value")), "product_type")


def breakdown_shares(breakdown: DataFrame, window: Window, top: int = 8) -> DataFrame:
    """Share of current and previous totals per segment, p.p. change, and the top segments."""
    totals = breakdown.agg(F.sum("value").alias("T"), F.sum("previous").alias("P"))
    has_prev = F.lit(bool(window.comparison_available)) & (F.coalesce(F.col("P"), F.lit(0)) > 0)
    s = with_row(breakdown, totals).select(
        "name", "value", "previous",
        pct("value", "T", 0.0).alias("share"),
        pct("previous", "P", 0.0).alias("previous_share"),
        has_prev.alias("has_previous"))
    s = s.withColumn("delta_pp", F.when(F.col("has_previous"), F.col("share") - F.col("previous_share")))
    d = F.col("delta_pp")
    s = s.select(
        "name", "value", "previous", "share", "previous_share", "delta_pp",
        (F.col("has_previous") & (F.col("previous") == 0) & (F.col("value") > 0)).alias("is_new"),
        F.when(d.isNull(), F.lit(None).cast("string")).when(F.abs(d) < 0.05, F.lit("neutral"))
        .when(d > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"))
    order = [F.col("value").desc(), F.col("name").asc_nulls_last()]
    # top-k is the feature here; TakeOrderedAndProject keeps only k rows per task
    head = s.orderBy(*order).limit(top)
    ranked = head.withColumn("rank", F.row_number().over(SW.orderBy(*order)).cast("int"))
    return ranked.select("rank", "name", "value", "previous", "share", "previous_share", "delta_pp", "is_new",
                         "direction")


def _null_safe_left(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    r = right.withColumnRenamed(key, "_k")
    return left.join(r, left[key].eqNullSafe(r["_k"]), "left").drop("_k")


def detail_audience(sessions: DataFrame, products: DataFrame, window: Window, page: str = "executive",
                    scope: Scope = Scope()) -> DataFrame:
    """Per driver of the page dimension: users, sessions, purchasers, records, conversion, item revenue."""
    dim = next_dimension(page, scope.path)
    rows = _current(scope.apply(sessions), window)
    pu = rows.groupBy(dim, "user_id").agg(F.max(is_true("purchased").cast("int")).alias("p"),
                                           F.sum("purchases").alias("o"))
    known = F.col("user_id").isNotNull()
    audience = pu.groupBy(dim).agg(F.count("user_id").alias("active_users"),
                                   F.count_if(known & (F.col("p") == 1)).alias("purchasers"),
                                   F.sum("o").alias("purchase_records"))
    sess = (rows.where(known & F.col("session_id").isNotNull()).select(dim, "user_id", "session_id").distinct()
            .groupBy(dim).agg(F.count(F.lit(1)).alias("sessions")))
    revenue = (_current(scope.apply(products), window).groupBy(dim).agg(F.sum("revenue").alias("item_revenue"))
               .withColumnRenamed(dim, "_d"))
    out = _null_safe_left(audience, sess, dim)
    out = out.join(revenue, out[dim] == revenue["_d"], "left")
    return out.select(F.col(dim).alias("driver"), "active_users", zero_if_null("sessions").alias("sessions"),
                      "purchasers", zero_if_null("purchase_records").alias("purchase_records"),
                      pct("purchasers", "active_users").alias("conversion_pct"),
                      zero_if_null(F.round("item_revenue")).alias("item_revenue"))


def detail_retention(sessions: DataFrame, window: Window, scope: Scope = Scope()) -> DataFrame:
    """Per driver of the retention dimension: active users, multi-day users, return rate."""
    dim = next_dimension("retention", scope.path)
    ud = _user_days(_current(scope.apply(sessions), window), dim)
    pu = ud.groupBy(dim, "user_id").agg(F.count(F.lit(1)).alias("days"))
    out = pu.groupBy(dim).agg(F.count(F.lit(1)).alias("active_users"),
                              F.count_if(F.col("days") > 1).alias("returning_users"))
    return out.select(F.col(dim).alias("driver"), "active_users", "returning_users",
                      pct("returning_users", "active_users").alias("return_pct"))


def detail_products_top(products: DataFrame, window: Window, scope: Scope = Scope(), top: int = 20) -> DataFrame:
    """Products with the highest item revenue in the current window (top-k report)."""
    rows = _current(scope.apply(products), window)
    agg = rows.groupBy(F.col("item_name").alias("product"), F.col("product_type").alias("category")).agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"),
        F.sum("orders").alias("product_order_occurrences"))
    return agg.orderBy(F.col("revenue").desc_nulls_last(), F.col("product").asc_nulls_last(),
                       F.col("category").asc_nulls_last()).limit(top)


def result_context(breakdown: DataFrame, kpi_current: DataFrame, window: Window, page: str,
                   scope: Scope = Scope()) -> DataFrame:
    """One-row context of a page result: top driver and share, totals, drill state, window dates."""
    totals = breakdown.agg(F.sum("value").alias("breakdown_total"), F.sum("previous").alias("previous_total"))
    top = (breakdown.orderBy(F.col("value").desc(), F.col("name").asc_nulls_last()).limit(1)
           .select(F.coalesce("name", F.lit("Unknown")).alias("top_name"), F.col("value").alias("top_value")))
    one = with_row(totals.join(top, F.lit(True), "left"), kpi_current.select(F.col("events").alias("rows")))
    total = zero_if_null("breakdown_total")
    dim = next_dimension(page, scope.path)
    return one.select(
        F.coalesce("top_name", F.lit("N/A")).alias("top_driver"),
        F.when(total == 0, F.lit(0.0)).otherwise(F.col("top_value").cast("double") / total).alias("top_share"),
        total.alias("breakdown_total"),
        zero_if_null(F.when(F.lit(bool(window.comparison_available)), F.col("previous_total"))).alias("previous_breakdown_total"),
        F.lit(dim).alias("dimension"), F.lit(can_drill(page, scope.path)).alias("can_drill"),
        F.col("rows").cast("bigint").alias("rows"),
        F.lit(bool(window.comparison_available)).alias("comparison_available"),
        *[F.lit(v).cast("date").alias(n) for n, v in (
            ("current_start", window.current_start), ("current_end", window.current_end),
            ("previous_start", window.previous_start), ("previous_end", window.previous_end))])


def segment_daily_users(sessions: DataFrame, window: Window, dim: str = "channel") -> DataFrame:
    """Dense daily distinct users per segment of ``dim`` over the current window (0 on quiet days).

    Each segment present in the window gets one row per window day, generated
    with ``sequence`` per segment; a null segment is a segment of its own.
    """
    start, end = window.dates("current")
    rows = _current(sessions, window)
    daily = rows.groupBy(F.col(dim).alias("segment"), F.to_date("event_date").alias("d")).agg(
        F.count_distinct("user_id").alias("v"))
    if start is None:
        return daily.select("segment", F.col("d").alias("event_date"), F.col("v").cast("double").alias("value"))
    segments = daily.select("segment").distinct()
    grid = segments.select(F.col("segment").alias("g"),
                           F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("event_date"))
    cond = grid["g"].eqNullSafe(daily["segment"]) & (grid["event_date"] == daily["d"])
    return grid.join(daily, cond, "left").select(F.col("g").alias("segment"), "event_date",
                                                 F.coalesce(F.col("v"), F.lit(0)).cast("double").alias("value"))


def page_fields(part: str, rows: DataFrame, order) -> DataFrame:
    """A small result as one row per row and column: (part, ord, field, value, text).

    Numbers stand in ``value``, everything else in ``text``.  The rows are numbered in one
    task; a page part has one row per segment, day or metric, not per event.
    """
    numbers = {f.name for f in rows.schema if isinstance(f.dataType, T.NumericType)}
    fields = [F.struct(F.lit(c).alias("field"), (F.col(c) if c in numbers else F.lit(None)).cast("double").alias("value"),
                       (F.lit(None) if c in numbers else F.col(c)).cast("string").alias("text")) for c in rows.columns]
    numbered = rows.withColumn("ord", F.row_number().over(SW.orderBy(*order)))
    return numbered.select(F.lit(part).alias("part"), "ord", F.inline(F.array(*fields)))
