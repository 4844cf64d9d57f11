"""Jobs: global windows, window KPIs and KPI cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from meridian.functions import windows as W
from meridian.operators import metrics
from meridian.plans.context import Job, scope_of

# Expected-result SQL (DuckDB, tables registered as views under their names).
WINDOW_RANGES_SQL = """
WITH b AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM published_sessions),
p AS (SELECT * FROM (VALUES ('7', 7), ('30', 30), ('all', NULL)) AS t(period, n))
SELECT period,
  CASE WHEN n IS NULL THEN lo ELSE greatest(lo, hi - (n - 1)) END AS current_start,
  hi AS current_end,
  CASE WHEN n IS NULL THEN NULL ELSE hi - (2 * n - 1) END AS previous_start,
  CASE WHEN n IS NULL THEN NULL ELSE hi - n END AS previous_end,
  coalesce(CASE WHEN n IS NULL THEN false ELSE lo <= hi - (2 * n - 1) END, false) AS comparison_available
FROM b, p
"""

CURRENT_30_DAY_SESSION_KPIS_SQL = """
WITH b AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM published_sessions),
r AS (SELECT s.* FROM published_sessions s, b WHERE s.event_date BETWEEN greatest(b.lo, b.hi - 29) AND b.hi),
ret AS (SELECT user_id FROM r WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(DISTINCT event_date) > 1),
ses AS (SELECT DISTINCT user_id, session_id FROM r WHERE user_id IS NOT NULL AND session_id IS NOT NULL)
SELECT count(DISTINCT user_id) AS users, (SELECT count(*) FROM ses) AS sessions,
  count(DISTINCT CASE WHEN purchased THEN user_id END) AS purchasers,
  coalesce(sum(purchases), 0) AS orders, coalesce(sum(revenue), 0) AS revenue,
  coalesce(sum(events), 0) AS events, count(DISTINCT event_date) AS days,
  (SELECT count(*) FROM ret) AS returning_users
FROM r
"""

CURRENT_30_DAY_PRODUCT_KPIS_SQL = """
WITH b AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM published_sessions)
SELECT coalesce(sum(revenue), 0) AS product_revenue, coalesce(sum(units), 0) AS product_units
FROM published_products p, b WHERE p.event_date BETWEEN greatest(b.lo, b.hi - 29) AND b.hi
"""

SEVEN_DAY_KPI_CARDS_SQL = """
WITH b AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM published_sessions),
w AS (SELECT 'current' AS win, greatest(lo, hi - 6) AS s, hi AS e, lo <= hi - 13 AS avail FROM b
      UNION ALL SELECT 'previous', hi - 13, hi - 7, lo <= hi - 13 FROM b),
r AS (SELECT w.win, s.* FROM published_sessions s JOIN w ON s.event_date BETWEEN w.s AND w.e),
pu AS (SELECT win, user_id, max(CASE WHEN purchased THEN 1 ELSE 0 END) AS p, count(DISTINCT event_date) AS d
       FROM r WHERE user_id IS NOT NULL GROUP BY win, user_id),
u AS (SELECT win, count(*) AS users, sum(p) AS purchasers, count(*) FILTER (WHERE d > 1) AS returning FROM pu GROUP BY win),
se AS (SELECT win, count(*) AS sessions FROM (SELECT DISTINCT win, user_id, session_id FROM r
       WHERE user_id IS NOT NULL AND session_id IS NOT NULL) GROUP BY win),
a AS (SELECT win, sum(purchases) AS orders, sum(revenue) AS srev, sum(events) AS events,
      count(DISTINCT event_date) AS days FROM r GROUP BY win),
pr AS (SELECT w.win, sum(p.revenue) AS prev FROM published_products p JOIN w ON p.event_date BETWEEN w.s AND w.e GROUP BY w.win),
k AS (SELECT w.win, w.avail, coalesce(u.users, 0) AS users, coalesce(se.sessions, 0) AS sessions,
      coalesce(u.purchasers, 0) AS purchasers, coalesce(a.orders, 0) AS orders,
      CASE WHEN coalesce(u.users, 0) = 0 THEN 0.0 ELSE u.purchasers / u.users END AS conversion,
      CASE WHEN coalesce(u.users, 0) = 0 THEN 0.0 ELSE u.returning / u.users END AS "return",
      coalesce(pr.prev, 0) AS revenue, coalesce(a.srev, 0) AS session_revenue,
      coalesce(a.events, 0) AS "rows", coalesce(a.days, 0) AS days
      FROM w LEFT JOIN u USING (win) LEFT JOIN se USING (win) LEFT JOIN a USING (win) LEFT JOIN pr USING (win)),
l AS (UNPIVOT (SELECT win, avail, users::DOUBLE AS users, sessions::DOUBLE AS sessions, purchasers::DOUBLE AS purchasers,
      orders::DOUBLE AS orders, conversion::DOUBLE AS conversion, "return"::DOUBLE AS "return", revenue::DOUBLE AS revenue,
      session_revenue::DOUBLE AS session_revenue, "rows"::DOUBLE AS "rows", days::DOUBLE AS days FROM k)
      ON users, sessions, purchasers, orders, conversion, "return", revenue, session_revenue, "rows", days
      INTO NAME metric_id VALUE v),
c AS (SELECT l1.metric_id, l1.v AS value, l2.v AS previous, l1.avail AS comparison_available,
      CASE WHEN l1.avail AND l2.v <> 0 THEN (l1.v - l2.v) / abs(l2.v) END AS delta
      FROM l l1 JOIN l l2 ON l1.metric_id = l2.metric_id AND l1.win = 'current' AND l2.win = 'previous')
SELECT c.metric_id, value, previous, delta, comparison_available,
  CASE WHEN delta IS NULL THEN NULL WHEN delta = 0 THEN 'neutral'
       WHEN (delta > 0 AND m.improvement = 'up') OR (delta < 0 AND m.improvement = 'down') THEN 'favourable'
       ELSE 'unfavourable' END AS direction
FROM c LEFT JOIN metric_catalog m ON m.metric_id = c.metric_id
"""


def window_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and previous inclusive date ranges for 7, 30 and all days (global anchor)."""
    return W.window_ranges(Job(spark, data_dir).t.sessions)


def kpi_window(spark: SparkSession, data_dir: str, period="30", which="current",
               channel=None, device=None, country=None) -> DataFrame:
    """Session-mart KPIs of one window and scope (all zeros for an empty scope)."""
    job = Job(spark, data_dir)
    out = metrics.session_kpis(job.t.sessions, job.window(period), scope_of(channel, device, country), (which,))
    return out.drop("window")


def product_kpi_window(spark: SparkSession, data_dir: str, period="30", which="current",
                       channel=None, device=None, country=None) -> DataFrame:
    """Item revenue and units of one window and scope, on the session mart's global window."""
    job = Job(spark, data_dir)
    out = metrics.product_kpis(job.t.products, job.window(period), scope_of(channel, device, country), (which,))
    return out.drop("window")


def kpi_cards(spark: SparkSession, data_dir: str, period="7", channel=None, device=None, country=None) -> DataFrame:
    """KPI cards: value, previous, relative change and favourability per headline metric."""
    job = Job(spark, data_dir)
    return metrics.kpi_cards(job.t.sessions, job.t.products, job.t("metric_catalog"), job.window(period),
                             scope_of(channel, device, country))




def kpi_cards_by_segment(spark: SparkSession, data_dir: str, dimension="channel", period="7", channel=None,
                         device=None, country=None) -> DataFrame:
    """KPI cards of every segment of a dimension (channel, device or country) in one job."""
    job = Job(spark, data_dir)
    return metrics.kpi_cards_by_segment(job.t.sessions, job.t.products, job.t("metric_catalog"), job.window(period),
                                        dimension, scope_of(channel, device, country))


SEVEN_DAY_CHANNEL_KPI_CARDS_SQL = """
WITH b AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM published_sessions),
w AS (SELECT 'current' AS win, greatest(lo, hi - 6) AS s, hi AS e, lo <= hi - 13 AS avail FROM b
      UNION ALL SELECT 'previous', hi - 13, hi - 7, lo <= hi - 13 FROM b),
r AS (SELECT w.win, s.* FROM published_sessions s JOIN w ON s.event_date BETWEEN w.s AND w.e),
pu AS (SELECT win, channel, user_id, max(CASE WHEN purchased THEN 1 ELSE 0 END) AS p, count(DISTINCT event_date) AS d
       FROM r WHERE user_id IS NOT NULL GROUP BY win, channel, user_id),
u AS (SELECT win, channel, count(*) AS users, sum(p) AS purchasers, count(*) FILTER (WHERE d > 1) AS returning
      FROM pu GROUP BY win, channel),
se AS (SELECT win, channel, count(*) AS sessions FROM (SELECT DISTINCT win, channel, user_id, session_id FROM r
       WHERE user_id IS NOT NULL AND session_id IS NOT NULL) GROUP BY win, channel),
a AS (SELECT win, channel, sum(purchases) AS orders, sum(revenue) AS srev, sum(events) AS events,
      count(DISTINCT event_date) AS days FROM r GROUP BY win, channel),
pr AS (SELECT w.win, p.channel, sum(p.revenue) AS prev FROM published_products p JOIN w ON p.event_date BETWEEN w.s AND w.e
       GROUP BY w.win, p.channel),
keys AS (SELECT win, channel FROM a UNION SELECT win, channel FROM pr),
k AS (SELECT keys.win, keys.channel, coalesce(u.users, 0) AS users, coalesce(se.sessions, 0) AS sessions,
      coalesce(u.purchasers, 0) AS purchasers, coalesce(a.orders, 0) AS orders,
      CASE WHEN coalesce(u.users, 0) = 0 THEN 0.0 ELSE u.purchasers / u.users END AS conversion,
      CASE WHEN coalesce(u.users, 0) = 0 THEN 0.0 ELSE u.returning / u.users END AS "return",
      coalesce(pr.prev, 0) AS revenue, coalesce(a.srev, 0) AS session_revenue, coalesce(a.events, 0) AS "rows",
      coalesce(a.days, 0) AS days
      FROM keys
      LEFT JOIN u ON u.win = keys.win AND u.channel IS NOT DISTINCT FROM keys.channel
      LEFT JOIN se ON se.win = keys.win AND se.channel IS NOT DISTINCT FROM keys.channel
      LEFT JOIN a ON a.win = keys.win AND a.channel IS NOT DISTINCT FROM keys.channel
      LEFT JOIN pr ON pr.win = keys.win AND pr.channel IS NOT DISTINCT FROM keys.channel),
l AS (UNPIVOT (SELECT win, channel, users::DOUBLE AS users, sessions::DOUBLE AS sessions,
      purchasers::DOUBLE AS purchasers, orders::DOUBLE AS orders, conversion::DOUBLE AS conversion,
      "return"::DOUBLE AS "return", revenue::DOUBLE AS revenue, session_revenue::DOUBLE AS session_revenue,
      "rows"::DOUBLE AS "rows", days::DOUBLE AS days FROM k)
      ON users, sessions, purchasers, orders, conversion, "return", revenue, session_revenue, "rows", days
      INTO NAME metric_id VALUE v),
c AS (SELECT channel, metric_id, coalesce(max(CASE WHEN win = 'current' THEN v END), 0.0) AS value,
      coalesce(max(CASE WHEN win = 'previous' THEN v END), 0.0) AS previous FROM l GROUP BY channel, metric_id),
x AS (SELECT c.*, (SELECT avail FROM w LIMIT 1) AS comparison_available,
      CASE WHEN (SELECT avail FROM w LIMIT 1) AND previous <> 0 THEN (value - previous) / abs(previous) END AS delta FROM c)
SELECT 'channel' AS dimension, x.channel AS segment, x.metric_id, value, previous, delta, comparison_available,
  CASE WHEN delta IS NULL THEN NULL WHEN delta = 0 THEN 'neutral'
       WHEN (delta > 0 AND m.improvement = 'up') OR (delta < 0 AND m.improvement = 'down') THEN 'favourable'
       ELSE 'unfavourable' END AS direction
FROM x LEFT JOIN metric_catalog m ON m.metric_id = x.metric_id
"""
