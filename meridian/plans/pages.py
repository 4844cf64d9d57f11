"""Jobs: dashboard page results (trend, breakdown, detail, context)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.columns import UNKNOWN
from meridian.operators import metrics, pages
from meridian.plans.context import Job, scope_of

# Global 30-day windows of the session mart, shared by the expected-result SQL below.
WINDOWS_30_SQL = """WITH b AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM published_sessions),
w AS (SELECT greatest(lo, hi - 29) AS cs, hi AS ce, hi - 59 AS ps, hi - 30 AS pe, lo <= hi - 59 AS avail FROM b)"""

EXECUTIVE_30_DAY_TREND_SQL = WINDOWS_30_SQL + """,
cal AS (SELECT unnest(generate_series(cs, ce, INTERVAL 1 DAY))::DATE AS event_date FROM w),
d AS (SELECT event_date, count(DISTINCT user_id) AS v FROM published_sessions, w
      WHERE event_date BETWEEN cs AND ce GROUP BY event_date)
SELECT cal.event_date, coalesce(d.v, 0)::DOUBLE AS value FROM cal LEFT JOIN d USING (event_date)
"""

RETENTION_30_DAY_TREND_SQL = WINDOWS_30_SQL + """,
cal AS (SELECT unnest(generate_series(cs, ce, INTERVAL 1 DAY))::DATE AS event_date FROM w),
r AS (SELECT DISTINCT user_id, event_date FROM published_sessions, w
      WHERE event_date BETWEEN cs AND ce AND user_id IS NOT NULL),
q AS (SELECT user_id FROM r GROUP BY user_id HAVING count(*) > 1),
d AS (SELECT event_date, count(*) AS v FROM r WHERE user_id IN (SELECT user_id FROM q) GROUP BY event_date)
SELECT cal.event_date, coalesce(d.v, 0) AS value FROM cal LEFT JOIN d USING (event_date)
"""

EXECUTIVE_30_DAY_CHANNEL_USERS_SQL = WINDOWS_30_SQL + """,
c AS (SELECT channel AS name, count(DISTINCT user_id) AS v FROM published_sessions, w
      WHERE event_date BETWEEN cs AND ce GROUP BY channel),
p AS (SELECT channel AS name, count(DISTINCT user_id) AS v FROM published_sessions, w
      WHERE event_date BETWEEN ps AND pe GROUP BY channel)
SELECT coalesce(c.name, p.name) AS name, coalesce(c.v, 0) AS value, coalesce(p.v, 0) AS previous
FROM c FULL OUTER JOIN p ON c.name = p.name
"""

RETENTION_30_DAY_DEVICE_BREAKDOWN_SQL = WINDOWS_30_SQL + """,
r AS (SELECT CASE WHEN event_date BETWEEN cs AND ce THEN 'c' ELSE 'p' END AS win, device, user_id, event_date
      FROM published_sessions, w WHERE user_id IS NOT NULL AND (event_date BETWEEN cs AND ce OR event_date BETWEEN ps AND pe)),
m AS (SELECT win, device, count(*) AS v FROM (SELECT win, device, user_id FROM r GROUP BY win, device, user_id
      HAVING count(DISTINCT event_date) > 1) GROUP BY win, device),
c AS (SELECT device AS name, v FROM m WHERE win = 'c'),
p AS (SELECT device AS name, v FROM m WHERE win = 'p')
SELECT coalesce(c.name, p.name) AS name, coalesce(c.v, 0) AS value, coalesce(p.v, 0) AS previous
FROM c FULL OUTER JOIN p ON c.name = p.name
"""

PRODUCT_TYPE_30_DAY_REVENUE_SQL = WINDOWS_30_SQL + """,
c AS (SELECT product_type AS name, sum(revenue) AS v FROM published_products, w
      WHERE event_date BETWEEN cs AND ce GROUP BY product_type),
p AS (SELECT product_type AS name, sum(revenue) AS v FROM published_products, w
      WHERE event_date BETWEEN ps AND pe GROUP BY product_type)
SELECT coalesce(c.name, p.name) AS name, coalesce(c.v, 0) AS value, coalesce(p.v, 0) AS previous
FROM c FULL OUTER JOIN p ON c.name = p.name
"""

EXECUTIVE_30_DAY_CHANNEL_SHARES_SQL = WINDOWS_30_SQL + """,
c AS (SELECT channel AS name, count(DISTINCT user_id) AS v FROM published_sessions, w
      WHERE event_date BETWEEN cs AND ce GROUP BY channel),
p AS (SELECT channel AS name, count(DISTINCT user_id) AS v FROM published_sessions, w
      WHERE event_date BETWEEN ps AND pe GROUP BY channel),
bd AS (SELECT coalesce(c.name, p.name) AS name, coalesce(c.v, 0) AS value, coalesce(p.v, 0) AS previous
       FROM c FULL OUTER JOIN p ON c.name = p.name),
t AS (SELECT sum(value) AS T, sum(previous) AS P FROM bd),
s AS (SELECT bd.*, CASE WHEN T = 0 THEN 0.0 ELSE 100.0 * value / T END AS share,
      CASE WHEN P = 0 THEN 0.0 ELSE 100.0 * previous / P END AS previous_share,
      (SELECT avail FROM w) AND P > 0 AS has_previous FROM bd, t),
d AS (SELECT *, CASE WHEN has_previous THEN share - previous_share END AS delta_pp,
      row_number() OVER (ORDER BY value DESC, name ASC NULLS LAST) AS rank FROM s)
SELECT rank::INTEGER AS rank, name, value, previous, share, previous_share, delta_pp,
  has_previous AND previous = 0 AND value > 0 AS is_new,
  CASE WHEN delta_pp IS NULL THEN NULL WHEN abs(delta_pp) < 0.05 THEN 'neutral' WHEN delta_pp > 0 THEN 'up' ELSE 'down' END AS direction
FROM d WHERE rank <= 8
"""

EXECUTIVE_30_DAY_CHANNEL_DETAIL_SQL = WINDOWS_30_SQL + """,
r AS (SELECT s.* FROM published_sessions s, w WHERE event_date BETWEEN cs AND ce),
a AS (SELECT channel AS driver, count(DISTINCT user_id) AS active_users,
      count(DISTINCT CASE WHEN purchased THEN user_id END) AS purchasers, coalesce(sum(purchases), 0) AS purchase_records
      FROM r GROUP BY channel),
se AS (SELECT channel AS driver, count(*) AS sessions FROM (SELECT DISTINCT channel, user_id, session_id FROM r
       WHERE user_id IS NOT NULL AND session_id IS NOT NULL) GROUP BY channel),
pr AS (SELECT channel AS driver, sum(revenue) AS item_revenue FROM published_products, w
       WHERE event_date BETWEEN cs AND ce GROUP BY channel)
SELECT a.driver, active_users, coalesce(se.sessions, 0) AS sessions, purchasers, purchase_records,
  CASE WHEN active_users = 0 THEN NULL ELSE 100.0 * purchasers / active_users END AS conversion_pct,
  coalesce(pr.item_revenue, 0) AS item_revenue
FROM a LEFT JOIN se ON a.driver IS NOT DISTINCT FROM se.driver LEFT JOIN pr ON a.driver = pr.driver
"""

DEVICE_30_DAY_RETURN_DETAIL_SQL = WINDOWS_30_SQL + """,
pu AS (SELECT device, user_id, count(DISTINCT event_date) AS d FROM published_sessions, w
       WHERE event_date BETWEEN cs AND ce AND user_id IS NOT NULL GROUP BY device, user_id)
SELECT device AS driver, count(*) AS active_users, count(*) FILTER (WHERE d > 1) AS returning_users,
  100.0 * count(*) FILTER (WHERE d > 1) / count(*) AS return_pct
FROM pu GROUP BY device
"""

TOP20_PRODUCTS_30_DAY_SQL = WINDOWS_30_SQL + """
SELECT item_name AS product, product_type AS category, sum(revenue) AS revenue, sum(units) AS units,
  sum(orders) AS product_order_occurrences
FROM published_products, w WHERE event_date BETWEEN cs AND ce
GROUP BY item_name, product_type
ORDER BY revenue DESC NULLS LAST, product ASC NULLS LAST, category ASC NULLS LAST LIMIT 20
"""

EXECUTIVE_30_DAY_CONTEXT_SQL = WINDOWS_30_SQL + """,
c AS (SELECT channel AS name, count(DISTINCT user_id) AS v FROM published_sessions, w
      WHERE event_date BETWEEN cs AND ce GROUP BY channel),
p AS (SELECT channel AS name, count(DISTINCT user_id) AS v FROM published_sessions, w
      WHERE event_date BETWEEN ps AND pe GROUP BY channel),
bd AS (SELECT coalesce(c.name, p.name) AS name, coalesce(c.v, 0) AS value, coalesce(p.v, 0) AS previous
       FROM c FULL OUTER JOIN p ON c.name = p.name),
top AS (SELECT name, value FROM bd ORDER BY value DESC, name ASC NULLS LAST LIMIT 1),
t AS (SELECT coalesce(sum(value), 0) AS total, coalesce(sum(previous), 0) AS ptotal FROM bd),
ev AS (SELECT coalesce(sum(events), 0) AS rows_ FROM published_sessions, w WHERE event_date BETWEEN cs AND ce)
SELECT coalesce((SELECT coalesce(name, 'Unknown') FROM top), 'N/A') AS top_driver,
  CASE WHEN total = 0 THEN 0.0 ELSE (SELECT value FROM top) / total END AS top_share,
  total AS breakdown_total, CASE WHEN avail THEN ptotal ELSE 0 END AS previous_breakdown_total, 'channel' AS dimension, true AS can_drill,
  rows_ AS "rows", avail AS comparison_available, cs AS current_start, ce AS current_end,
  ps AS previous_start, pe AS previous_end
FROM t, ev, w
"""


def trend_daily(spark: SparkSession, data_dir: str, page="executive", period="30",
                channel=None, device=None, country=None) -> DataFrame:
    """Dense daily trend of a page metric over the current window and scope."""
    job = Job(spark, data_dir)
    return pages.trend_daily(job.t.sessions, job.t.products, job.window(period), page,
                             scope_of(channel, device, country))


def trend_retention(spark: SparkSession, data_dir: str, period="30", channel=None, device=None,
                    country=None) -> DataFrame:
    """Per day, users of the current window who are active on more than one of its days."""
    job = Job(spark, data_dir)
    return pages.trend_retention(job.t.sessions, job.window(period), scope_of(channel, device, country))


def breakdown_segments(spark: SparkSession, data_dir: str, page="executive", period="30", channel=None,
                       device=None, country=None, path=None) -> DataFrame:
    """Current-versus-previous page metric by the next drill dimension."""
    job = Job(spark, data_dir)
    return pages.breakdown_segments(job.t.sessions, job.window(period), page,
                                    scope_of(channel, device, country, path))


def breakdown_retention(spark: SparkSession, data_dir: str, period="30", channel=None, device=None,
                        country=None, path=None) -> DataFrame:
    """Current-versus-previous multi-day users within each retention segment."""
    job = Job(spark, data_dir)
    return pages.breakdown_retention(job.t.sessions, job.window(period), scope_of(channel, device, country, path))


def breakdown_products(spark: SparkSession, data_dir: str, period="30", channel=None, device=None,
                       country=None) -> DataFrame:
    """Current-versus-previous item revenue by product type on the global windows."""
    job = Job(spark, data_dir)
    return pages.breakdown_products(job.t.products, job.window(period), scope_of(channel, device, country))


def page_breakdown(job: Job, page: str, period, scope) -> DataFrame:
    w = job.window(period)
    if page == "products":
        return pages.breakdown_products(job.t.products, w, scope)
    if page == "retention":
        return pages.breakdown_retention(job.t.sessions, w, scope)
    return pages.breakdown_segments(job.t.sessions, w, page, scope)


def breakdown_shares(spark: SparkSession, data_dir: str, page="executive", period="30", channel=None,
                     device=None, country=None, path=None) -> DataFrame:
    """Shares of the current and previous totals per segment and the eight largest segments."""
    job = Job(spark, data_dir)
    scope = scope_of(channel, device, country, path)
    bd = pages.breakdown_segments(job.t.sessions, job.window(period), page, scope)
    return pages.breakdown_shares(bd, job.window(period))


def detail_audience(spark: SparkSession, data_dir: str, page="executive", period="30", channel=None,
                    device=None, country=None, path=None) -> DataFrame:
    """Per-segment users, sessions, purchasers, purchase records, conversion and item revenue."""
    job = Job(spark, data_dir)
    return pages.detail_audience(job.t.sessions, job.t.products, job.window(period), page,
                                 scope_of(channel, device, country, path))


def detail_retention(spark: SparkSession, data_dir: str, period="30", channel=None, device=None,
                     country=None, path=None) -> DataFrame:
    """Per-segment active users, multi-day users and return rate."""
    job = Job(spark, data_dir)
    return pages.detail_retention(job.t.sessions, job.window(period), scope_of(channel, device, country, path))


def detail_products_top20(spark: SparkSession, data_dir: str, period="30", channel=None, device=None,
                          country=None) -> DataFrame:
    """The twenty products with the highest item revenue in the current window."""
    job = Job(spark, data_dir)
    return pages.detail_products_top(job.t.products, job.window(period), scope_of(channel, device, country), 20)


def result_context(spark: SparkSession, data_dir: str, page="executive", period="30", channel=None,
                   device=None, country=None, path=None) -> DataFrame:
    """Context line of a page result: top driver, totals, drill state, comparison and dates."""
    job = Job(spark, data_dir)
    scope = scope_of(channel, device, country, path)
    w = job.window(period)
    bd = page_breakdown(job, page, period, scope)
    kpi = metrics.session_kpis(job.t.sessions, w, scope_of(channel, device, country), ("current",))
    return pages.result_context(bd, kpi, w, page, scope)


def page_trend(job: Job, page: str, period, scope) -> DataFrame:
    if page == "retention":
        return pages.trend_retention(job.t.sessions, job.window(period), scope)
    return pages.trend_daily(job.t.sessions, job.t.products, job.window(period), page, scope)


def page_detail(job: Job, page: str, period, scope) -> DataFrame:
    w = job.window(period)
    if page == "products":
        return pages.detail_products_top(job.t.products, w, scope, 20)
    if page == "retention":
        return pages.detail_retention(job.t.sessions, w, scope)
    return pages.detail_audience(job.t.sessions, job.t.products, w, page, scope)


def breakdown_order() -> list:
    return [F.desc("value"), F.asc_nulls_last("name"), F.desc("previous")]


def detail_order(page: str, sort=None, descending=True) -> list:
    """The detail table by one column, by default its users or revenue, and then by name."""
    sort = sort or ("revenue" if page == "products" else "active_users")
    key = ("product", "category") if page == "products" else ("driver",)
    return [F.desc_nulls_last(sort) if descending else F.asc_nulls_last(sort), *[F.asc_nulls_last(k) for k in key]]


def page_result(spark: SparkSession, data_dir: str, page="executive", period="30", channel=None, device=None, country=None,
                path=None, sort=None, descending=True, rows=None) -> DataFrame:
    """Everything a dashboard page shows for one scope and drill path: metrics, trend, breakdown, detail and context.

    One row per part, row and column of the single results; numbers stand in ``value``,
    everything else in ``text``.  ``sort``, ``descending`` and ``rows`` arrange the detail table.
    """
    job, scope = Job(spark, data_dir), scope_of(channel, device, country, path)
    w = job.window(period)
    cards = metrics.kpi_cards(job.t.sessions, job.t.products, job.t("metric_catalog"), w, scope)
    breakdown, detail = page_breakdown(job, page, period, scope), page_detail(job, page, period, scope)
    context = pages.result_context(breakdown, metrics.session_kpis(job.t.sessions, w, scope, ("current",)), w, page, scope)
    # The rows are put in order by what is stored, before a missing name gets its label.
    of = F.col("field")
    shown = pages.page_fields("breakdown", breakdown, breakdown_order()).withColumns({
        "value": F.when((of != "previous") | F.lit(w.comparison_available), F.col("value")),
        "text": F.when(of == "name", F.coalesce("text", F.lit(UNKNOWN)))})
    if sort and sort not in detail.columns:
        raise ValueError(f"the detail of page {page!r} has no column {sort!r}; it has {', '.join(detail.columns)}")
    table = pages.page_fields("detail", detail, detail_order(page, sort, descending))
    if rows is not None:
        table = table.where(F.col("ord") <= int(rows))
    parts = [pages.page_fields("metrics", cards, ["metric_id"]),
             pages.page_fields("trend", page_trend(job, page, period, scope), ["event_date"]), shown, table,
             pages.page_fields("context", context, ["dimension"])]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
