"""Where visits and revenue come from: landing pages, product paths, journeys within a scope, and baskets."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.columns import MONEY_SUM, is_true, pct, round_half_up, unknown
from meridian.functions.frames import with_row
from meridian.functions.scope import DIMENSIONS
from meridian.functions.windows import Window, tag_windows
from meridian.operators.customers import NOT_SET
from meridian.operators.history import JOURNEY_STAGES
from meridian.operators.marts import SESSION_GRAIN, session_grain
from meridian.sources.export import flatten_export, flatten_export_items, param_int, with_channel

CARTED = ("view_item", "add_to_cart", "purchase")


def journey_sessions(events: DataFrame) -> DataFrame:
    """Session mart with a flag for each journey stage that the session had."""
    rows = session_grain(events, "event_name")
    return rows.groupBy(*SESSION_GRAIN).agg(*[F.max(F.col("event_name") == stage).alias(stage) for stage in JOURNEY_STAGES])


def scoped_journeys(sessions: DataFrame, window: Window) -> DataFrame:
    """Users who reached each stage, for every scope of channel, device and country; null leaves a dimension open.

    A user counts once per scope, however many sessions it has there.
    """
    scopes = [F.struct(*[(F.col(d) if kept else F.lit(None).cast("string")).alias(d) for d, kept in zip(DIMENSIONS, choice)])
              for choice in product((True, False), repeat=len(DIMENSIONS))]
    placed = tag_windows(sessions, window).select("window", "user_id", *JOURNEY_STAGES, F.explode(F.array(*scopes)).alias("scope"))
    users = placed.groupBy("scope", "window", "user_id").agg(*[F.max(stage).alias(stage) for stage in JOURNEY_STAGES])
    known, current = F.col("user_id").isNotNull(), F.col("window") == "current"
    reached = users.groupBy("scope").agg(F.count_if(known & current).alias("all_users"), *[
        F.struct(F.count_if(known & current & F.col(stage)).alias("users"), F.count_if(known & ~current & F.col(stage)).alias("previous")).alias(stage)
        for stage in JOURNEY_STAGES])
    rows = F.array(*[F.struct(F.lit(rank).alias("stage_rank"), F.lit(stage).alias("stage"), F.col(f"{stage}.users"), F.col(f"{stage}.previous").alias("previous"))
                     for rank, stage in enumerate(JOURNEY_STAGES, 1)])
    return reached.select("scope.*", "all_users", F.inline(rows)).select(
        *DIMENSIONS, "stage_rank", "stage", "users", round_half_up(pct("users", "all_users"), 1).alias("reach_pct"),
        F.when(F.lit(window.comparison_available), F.col("previous")).alias("previous_users"))


def url_path(url: Column) -> Column:
    """A page address without scheme, host, query and fragment; ``/`` if nothing is left."""
    path = F.regexp_replace(F.regexp_replace(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*", ""), r"(?s)[?#].*$", "")
    return F.when(path == "", "/").otherwise(path)


def _earliest(value: Column, when: Column) -> Column:
    """Smallest of (time, value) with null values last, so that equal times have one answer in any row order."""
    return F.min(F.when(when, F.struct(F.col("event_timestamp"), value.isNull(), value.alias("value"))))["value"]


def landing_paths(raw: DataFrame, rules: DataFrame, days: int = 30, min_users: int = 100, min_purchasers: int = 5) -> DataFrame:
    """Sessions, users, purchasers and revenue of each channel's landing pages over the last ``days`` days.

    A session belongs to the day it began on, to the channel of its first row and to the page of its first entrance.
    """
    location = F.get(F.filter("event_params", lambda p: p["key"] == "page_location"), 0)["value"]["string_value"]
    entrance = F.exists("event_params", lambda p: (p["key"] == "entrances") & F.coalesce(p["value"]["int_value"] == 1, F.lit(False)))
    keys = F.col("user_pseudo_id").alias("user_id"), param_int("event_params", "ga_session_id").alias("session_id")
    rows = raw.select(*keys, F.to_date("event_date", "yyyyMMdd").alias("day"), "event_timestamp", "event_name", F.coalesce(entrance, F.lit(False)).alias("entrance"),
                      url_path(location).alias("path"), F.col("traffic_source.source").alias("source"), F.col("traffic_source.medium").alias("medium"))
    sessions = with_channel(rows.where("user_id IS NOT NULL AND session_id IS NOT NULL"), rules).groupBy("user_id", "session_id").agg(
        F.min("day").alias("day"), _earliest(F.col("channel"), F.lit(True)).alias("channel"), _earliest(F.col("path"), F.col("entrance")).alias("path"),
        F.max(F.coalesce(F.col("event_name") == "purchase", F.lit(False))).alias("bought"))
    last = flatten_export(raw).agg(F.max("event_date").alias("last"))
    recent = with_row(sessions, last).where(F.col("day") > F.date_sub("last", days))
    revenue = flatten_export_items(raw).groupBy("user_id", "session_id").agg(F.sum("item_revenue").alias("revenue"))
    landed = recent.join(revenue, ["user_id", "session_id"], "left").groupBy(unknown("channel").alias("channel"), unknown("path").alias("landing_path"), "user_id").agg(
        F.count("*").alias("sessions"), F.max("bought").alias("bought"), F.sum("revenue").alias("revenue"))
    out = landed.groupBy("channel", "landing_path").agg(F.sum("sessions").alias("sessions"), F.count("*").alias("users"), F.count_if("bought").alias("purchasers"),
                                                        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    return out.select("channel", "landing_path", "sessions", "users", "purchasers", pct("purchasers", "users").alias("conversion_pct"), "revenue",
                      ((F.col("users") >= min_users) & (F.col("purchasers") >= min_purchasers)).alias("eligible"))


def product_paths(raw: DataFrame) -> DataFrame:
    """Visitors of each product who viewed it, then put it in the cart, then bought it, and its revenue."""
    keys = ["item_name", "product_type"]
    lines = raw.where(F.col("event_name").isin(*CARTED)).select(
        "event_name", F.col("user_pseudo_id").alias("visitor"), F.col("event_timestamp").alias("at"), F.explode("items").alias("item"))
    lines = lines.select("event_name", "visitor", "at", unknown("item.item_name").alias("item_name"), unknown("item.item_category").alias("product_type"))
    view, cart, purchase = (F.when(F.col("event_name") == name, F.col("at")) for name in CARTED)
    visits = lines.groupBy(*keys, "visitor").agg(F.min(view).alias("viewed"), F.max(cart).alias("last_cart"), F.max(purchase).alias("last_purchase"))
    # The cart that counts is the first one after the first view; any purchase after it will do, so the last one tells.
    carts = (lines.where(F.col("event_name") == CARTED[1]).join(visits.where("last_cart >= viewed").select(*keys, "visitor", "viewed"), [*keys, "visitor"])
             .where("at >= viewed").groupBy(*keys, "visitor").agg(F.min("at").alias("carted")))
    known = F.col("visitor").isNotNull()
    counts = visits.join(carts, [*keys, "visitor"], "left").groupBy(*keys).agg(
        F.count_if(known & F.col("viewed").isNotNull()).alias("viewers"), F.count("carted").alias("carted"),
        F.count_if(F.col("last_purchase") >= F.col("carted")).alias("bought"), F.count_if(known & F.col("last_purchase").isNotNull()).alias("buyers"))
    sold = flatten_export_items(raw).groupBy(*[unknown(k).alias(k) for k in keys]).agg(F.sum("item_revenue").alias("revenue"))
    revenue = F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM)
    return counts.join(sold, keys, "left").select(*keys, "viewers", "carted", "bought", "buyers", revenue.alias("revenue"),
                                                  F.when(F.col("viewers") > 0, revenue.cast("double") / F.col("viewers")).alias("revenue_per_viewer"))


def basket_affinity(items: DataFrame) -> DataFrame:
    """Orders that any two products share, and how far that exceeds chance (``lift``).

    Equal baskets are counted before their pairs are formed.
    """
    lines = items.where(is_true("is_purchase") & F.col("item_name").isNotNull() & (F.col("transaction_id") != NOT_SET))
    baskets = lines.groupBy("transaction_id").agg(F.array_sort(F.collect_set("item_name")).alias("products")).groupBy("products").agg(F.count("*").alias("orders"))
    single = baskets.select(F.explode("products").alias("item"), "orders").groupBy("item").agg(F.sum("orders").alias("orders"))
    placed = baskets.select("products", "orders", F.posexplode("products").alias("at", "item_a"))
    rest = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = placed.select("item_a", F.explode(rest).alias("item_b"), "orders").groupBy("item_a", "item_b").agg(F.sum("orders").alias("orders_both"))
    sides = [single.select(F.col("item").alias(f"item_{side}"), F.col("orders").alias(f"orders_{side}")) for side in "ab"]
    counted = with_row(pairs.join(sides[0], "item_a").join(sides[1], "item_b"), baskets.agg(F.sum("orders").alias("all_orders")))
    lift = F.col("orders_both").cast("double") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("item_a", "item_b", "orders_a", "orders_b", "orders_both", lift.alias("lift"))
