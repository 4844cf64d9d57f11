"""All six dashboard pages from one pass over each mart.

The summary holds a row per segment and day, whatever the size of the marts.  Trends,
breakdowns and rates of every page are read from it and equal those of ``operators.pages``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.columns import is_true, pct, zero_if_null
from meridian.functions.frames import stored
from meridian.functions.scope import DIMENSIONS, Scope, next_dimension
from meridian.functions.windows import Window, tag_windows
from meridian.operators.pages import densify, match_windows
from meridian.operators.reach import each_day, over_all_days, segment_reach, whole

# What each page's trend and breakdown count.
PAGE_COUNTS = {"executive": ("users", "users"), "funnel": ("purchasers", "users"), "acquisition": ("purchasers", "purchasers"),
               "retention": ("returning_users", "returning_users"), "trust": ("events", "events")}


def session_summary(sessions: DataFrame, window: Window, scope: Scope = Scope()) -> DataFrame:
    """Reach of every segment and day in the current and previous window."""
    rows = tag_windows(scope.apply(sessions), window)
    return segment_reach(rows, {d: F.col(d) for d in DIMENSIONS}, is_true("purchased"), {"events": (F.col("events"), F.sum)}, by=("window",))


def product_summary(products: DataFrame, window: Window, scope: Scope = Scope()) -> DataFrame:
    """Item revenue per product type and day in the current and previous window."""
    return tag_windows(scope.apply(products), window).groupBy("window", F.to_date("event_date").alias("event_date"), "product_type").agg(
        F.sum("revenue").alias("revenue"))


@dataclass(frozen=True)
class PageSummary:
    """Stored summaries of both marts, and the pages' parts as read from them."""

    sessions: DataFrame
    products: DataFrame
    window: Window

    @classmethod
    def of(cls, sessions: DataFrame, products: DataFrame, window: Window, scope: Scope = Scope()) -> PageSummary:
        return cls(stored(session_summary(sessions, window, scope), "session-summary"),
                   stored(product_summary(products, window, scope), "product-summary"), window)

    def _current(self) -> DataFrame:
        return self.sessions.where("window = 'current'")

    def kpis(self) -> DataFrame:
        """One row of the current window's users, purchasers, returning_users, events and days."""
        return whole(self._current(), "users", "purchasers", "returning_users", "events", "days")

    def product_revenue(self) -> DataFrame:
        return self.products.where("window = 'current'").agg(zero_if_null(F.round(F.sum("revenue"))).alias("product_revenue"))

    def trend(self, page: str) -> DataFrame:
        if page == "products":
            daily = self.products.where("window = 'current'").groupBy("event_date").agg(F.sum("revenue").alias("value"))
        else:
            daily = each_day(self._current()).select("event_date", F.col(PAGE_COUNTS[page][0]).alias("value"))
        return densify(daily, self.window)

    def breakdown(self, page: str) -> DataFrame:
        if page == "products":
            return match_windows(self.products.groupBy("window", "product_type").agg(F.round(F.sum("revenue")).alias("value")), "product_type")
        count = PAGE_COUNTS[page][1]
        rows = over_all_days(self.sessions, next_dimension(page)).select("window", "name", F.col(count).alias("value"))
        # Only segments with a returning user are part of that breakdown.
        return match_windows(rows.where("value > 0") if page == "retention" else rows, "name")

    def rates(self, page: str) -> DataFrame:
        """Users, purchasers, returning users and both rates of the page's segments in the current window."""
        return over_all_days(self._current(), next_dimension(page)).select(
            F.col("name").alias("driver"), F.col("users").alias("active_users"), "purchasers", "returning_users",
            pct("purchasers", "users").alias("conversion_pct"), pct("returning_users", "users").alias("return_pct"))
