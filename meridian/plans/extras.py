"""Jobs: anomalies, concentration, purchase frequency, calendar periods,
approximate counts, CSV export and the static dashboard document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.operators import extras, pages
from meridian.plans import build
from meridian.plans.context import Job, scope_of
from meridian.plans.pages import WINDOWS_30_SQL
from meridian.session import run_folder
from meridian.sources import sinks
from meridian.sources.tables import Tables

DAILY_EVENT_ANOMALIES_SQL = """
WITH d AS (SELECT event_date, sum(events) AS events FROM published_sessions GROUP BY event_date),
m AS (SELECT median(events) AS m FROM d),
a AS (SELECT median(abs(events - m)) AS mad FROM d, m)
SELECT event_date, events, CASE WHEN mad = 0 THEN NULL ELSE 0.6745 * (events - m) / mad END AS robust_z,
  coalesce(abs(CASE WHEN mad = 0 THEN NULL ELSE 0.6745 * (events - m) / mad END) >= 3.5, false) AS is_anomaly
FROM d, m, a
"""

HHI_30_DAY_SQL = WINDOWS_30_SQL + """,
s AS (SELECT p.* FROM published_sessions p, w WHERE event_date BETWEEN cs AND ce),
v AS (SELECT 'channel' AS source, count(DISTINCT user_id)::DOUBLE AS value FROM s GROUP BY channel
  UNION ALL SELECT 'device', count(DISTINCT user_id) FROM s GROUP BY device
  UNION ALL SELECT 'country', count(DISTINCT user_id) FROM s GROUP BY country
  UNION ALL SELECT 'product_type', sum(revenue) FROM published_products, w WHERE event_date BETWEEN cs AND ce GROUP BY product_type),
t AS (SELECT source, sum(value) AS total FROM v GROUP BY source)
SELECT source, count(*) FILTER (WHERE value > 0) AS segments,
  CASE WHEN max(total) <= 0 THEN NULL ELSE sum((value / total) ^ 2) END AS hhi
FROM v JOIN t USING (source) GROUP BY source
"""

PURCHASE_FREQUENCY_SQL = """
WITH b AS (SELECT user_id, count(DISTINCT transaction_id) AS orders FROM event_facts
  WHERE is_purchase AND user_id IS NOT NULL GROUP BY user_id HAVING count(DISTINCT transaction_id) > 0),
r AS (SELECT user_id, sum(round(item_revenue::DECIMAL(38,10), 2)) AS revenue FROM item_facts
  WHERE is_purchase AND user_id IS NOT NULL GROUP BY user_id)
SELECT CASE WHEN orders = 1 THEN '1' WHEN orders = 2 THEN '2' ELSE '3+' END AS frequency, count(*) AS buyers,
  sum(orders) AS orders, coalesce(sum(revenue), 0) AS revenue
FROM b LEFT JOIN r USING (user_id) GROUP BY 1
"""

CALENDAR_PERIODS_SQL = """
WITH b AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM published_sessions),
d AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d FROM b),
g AS (SELECT * FROM (VALUES ('week'), ('month'), ('quarter'), ('year')) AS t(grain)),
p AS (SELECT DISTINCT grain, date_trunc(grain, d)::DATE AS period_start FROM d, g),
e AS (SELECT grain, period_start,
  CASE grain WHEN 'week' THEN period_start + 6 WHEN 'month' THEN (period_start + INTERVAL 1 MONTH)::DATE - 1
    WHEN 'quarter' THEN (period_start + INTERVAL 3 MONTH)::DATE - 1 ELSE (period_start + INTERVAL 12 MONTH)::DATE - 1 END AS period_end,
  CASE grain WHEN 'week' THEN period_start - 7 WHEN 'month' THEN (period_start - INTERVAL 1 MONTH)::DATE
    WHEN 'quarter' THEN (period_start - INTERVAL 3 MONTH)::DATE ELSE (period_start - INTERVAL 12 MONTH)::DATE END AS prev_start FROM p),
c AS (SELECT e.* FROM e, b WHERE period_start >= lo AND period_end <= hi),
m AS (SELECT c.grain, c.period_start, count(DISTINCT s.user_id) AS users, sum(s.events) AS events,
  count(DISTINCT CASE WHEN s.purchased THEN s.user_id END) AS purchasers
  FROM c JOIN published_sessions s ON s.event_date BETWEEN c.period_start AND c.period_end GROUP BY 1, 2)
SELECT c.grain, c.period_start, c.period_end, coalesce(users, 0) AS users, coalesce(events, 0) AS events,
  coalesce(purchasers, 0) AS purchasers, c.prev_start >= b.lo AS has_previous
FROM c LEFT JOIN m USING (grain, period_start), b
"""


def daily_anomalies_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose event volume is far from the typical day by a robust MAD z-score."""
    return extras.daily_anomalies_mad(Tables(spark, data_dir).sessions)


def hhi_concentration(spark: SparkSession, data_dir: str, period="30") -> DataFrame:
    """Herfindahl-Hirschman index of users per segment and item revenue per product type."""
    job = Job(spark, data_dir)
    return extras.hhi(job.t.sessions, job.t.products, job.window(period))


def purchase_frequency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers grouped by their number of distinct purchases, with item revenue."""
    t = Tables(spark, data_dir)
    return extras.purchase_frequency(t.events, t.items)


def calendar_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete calendar weeks, months, quarters and years with users, events and purchasers."""
    job = Job(spark, data_dir)
    return extras.calendar_periods(job.t.sessions, job.bounds.lo, job.bounds.hi)


def approx_segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per channel, device and country segment."""
    return extras.approx_segment_users(Tables(spark, data_dir).sessions)


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily distinct users and exact daily events from the event fact."""
    return extras.approx_daily_users(Tables(spark, data_dir).events)


def export_detail_csv(spark: SparkSession, data_dir: str, page="executive", period="30", out_path=None,
                      channel=None, device=None, country=None, path=None) -> DataFrame:
    """All rows of a page's audience detail, also written as one CSV file to ``out_path`` or a new folder."""
    job = Job(spark, data_dir)
    detail = pages.detail_audience(job.t.sessions, job.t.products, job.window(period), page,
                                   scope_of(channel, device, country, path))
    sinks.write_quoted_csv(detail, out_path or run_folder(spark, "detail-csv"))
    return detail


def dashboard_payload(spark: SparkSession, data_dir: str, out_path=None) -> DataFrame:
    """The six-page static dashboard document from the facts, checked and written as JSON to ``out_path`` or a new folder."""
    return build.write_dashboard(Tables(spark, data_dir), out_path or run_folder(spark, "dashboard"))
