"""Jobs: full-history numbers over the event and item facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.operators import history
from meridian.sources.tables import Tables

HISTORY_KPIS_SQL = """
WITH e AS (SELECT count(*) AS events, count(DISTINCT user_id) AS users,
  count(DISTINCT coalesce(user_id, '') || '-' || coalesce(CAST(session_id AS VARCHAR), '')) AS sessions,
  count(DISTINCT CASE WHEN is_purchase THEN user_id END) AS purchasers,
  count(DISTINCT CASE WHEN is_purchase THEN transaction_id END) AS purchases,
  min(event_date)::DATE AS start_date, max(event_date)::DATE AS end_date FROM event_facts),
i AS (SELECT sum(round(item_revenue::DECIMAL(38,10), 2)) AS revenue FROM item_facts WHERE is_purchase)
SELECT events, users, sessions, purchasers, purchases, revenue, start_date, end_date,
  (end_date - start_date) + 1 AS coverage_days FROM e, i
"""

HALF_SPLIT_COUNTS_SQL = """
WITH m AS (SELECT make_timestamp(epoch_us(min(event_date)) + (epoch_us(max(event_date)) - epoch_us(min(event_date))) // 2) AS mid
           FROM event_facts)
SELECT mid AS midpoint,
  count(DISTINCT CASE WHEN event_date < mid THEN user_id END) AS previous_users,
  count(DISTINCT CASE WHEN event_date >= mid THEN user_id END) AS current_users,
  count(DISTINCT CASE WHEN event_date < mid AND is_purchase THEN transaction_id END) AS previous_purchases,
  count(DISTINCT CASE WHEN event_date >= mid AND is_purchase THEN transaction_id END) AS current_purchases
FROM event_facts, m GROUP BY mid
"""

HISTORY_DAILY_USERS_SQL = """
SELECT event_date::DATE AS event_date, strftime(event_date::DATE, '%b %d') AS label, count(DISTINCT user_id) AS value
FROM event_facts GROUP BY 1, 2
"""

HISTORY_CHANNEL_DEVICE_REACH_SQL = """
WITH r AS (SELECT 'channel' AS kind, coalesce(marketing_channel, 'Unknown') AS name, user_id, is_purchase FROM event_facts
           UNION ALL SELECT 'device', coalesce(device, 'Unknown'), user_id, is_purchase FROM event_facts),
a AS (SELECT kind, name, count(DISTINCT user_id) AS value, count(DISTINCT CASE WHEN is_purchase THEN user_id END) AS purchasers
      FROM r GROUP BY kind, name)
SELECT kind, name, value, purchasers,
  CASE WHEN value = 0 THEN NULL ELSE round((100.0 * purchasers / value)::DECIMAL(38,10), 2)::DOUBLE END AS share FROM a
"""

TOP12_COUNTRIES_BY_USERS_SQL = """
SELECT coalesce(country, 'Unknown') AS name, count(DISTINCT user_id) AS value,
  count(DISTINCT CASE WHEN is_purchase THEN user_id END) AS purchasers
FROM event_facts GROUP BY 1 ORDER BY value DESC, name ASC LIMIT 12
"""

EVENT_MIX_SQL = "SELECT event_name AS name, count(*) AS value FROM event_facts GROUP BY event_name"

PRODUCT_TYPE_HISTORY_SQL = """
SELECT coalesce(product_type, 'Unknown') AS name, sum(round(item_revenue::DECIMAL(38,10), 2)) AS value, sum(quantity) AS units
FROM item_facts WHERE is_purchase GROUP BY 1
"""

TOP20_PRODUCTS_HISTORY_SQL = """
SELECT item_name AS product, coalesce(product_type, 'Unknown') AS category,
  sum(round(item_revenue::DECIMAL(38,10), 2)) AS revenue, sum(quantity) AS units, count(DISTINCT transaction_id) AS orders
FROM item_facts WHERE is_purchase GROUP BY 1, 2
ORDER BY revenue DESC NULLS LAST, product ASC NULLS LAST, category ASC LIMIT 20
"""

JOURNEY_REACH_SQL = """
WITH s AS (SELECT * FROM (VALUES (1, 'session_start'), (2, 'view_item'), (3, 'add_to_cart'), (4, 'begin_checkout'),
           (5, 'purchase')) AS t(stage_rank, stage)),
u AS (SELECT event_name, count(DISTINCT user_id) AS users FROM event_facts GROUP BY event_name),
t AS (SELECT count(DISTINCT user_id) AS n FROM event_facts)
SELECT s.stage_rank::INTEGER AS stage_rank, s.stage, u.users,
  CASE WHEN n = 0 THEN NULL ELSE round((100.0 * u.users / n)::DECIMAL(38,10), 1)::DOUBLE END AS reach_pct
FROM s JOIN u ON u.event_name = s.stage, t
"""

REPEAT_RATE_SQL = """
WITH g AS (SELECT user_id, count(DISTINCT event_date::DATE) AS d FROM event_facts GROUP BY user_id)
SELECT count(*) AS groups, count(*) FILTER (WHERE d > 1) AS multi_day,
  CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE d > 1)) / count(*) END AS repeat_rate FROM g
"""

FILTER_VALUES_SQL = """
WITH c AS (SELECT 'channel' AS kind, marketing_channel AS value, count(*) AS events FROM event_facts
           WHERE marketing_channel IS NOT NULL GROUP BY 2),
d AS (SELECT 'device' AS kind, device AS value, count(*) AS events FROM event_facts WHERE device IS NOT NULL GROUP BY 2),
k AS (SELECT 'country' AS kind, country AS value, count(*) AS events FROM event_facts WHERE country IS NOT NULL GROUP BY 2)
SELECT kind, value, events, row_number() OVER (ORDER BY value)::INTEGER AS ord FROM c
UNION ALL SELECT kind, value, events, row_number() OVER (ORDER BY value)::INTEGER FROM d
UNION ALL SELECT * FROM (SELECT kind, value, events, row_number() OVER (ORDER BY events DESC, value)::INTEGER AS ord FROM k)
WHERE ord <= 20
"""


def history_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, users, sessions, purchasers, unique purchases, item revenue and coverage of the facts."""
    t = Tables(spark, data_dir)
    return history.history_kpis(t.events, t.items)


def half_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and unique purchases before and after the time midpoint of the history."""
    return history.half_split_counts(Tables(spark, data_dir).events)


def history_trend_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct users over the whole history with a 'Mon dd' label."""
    return history.history_trend_users(Tables(spark, data_dir).events)


def history_segment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and purchaser share per channel and per device over the whole history."""
    return history.history_segment_reach(Tables(spark, data_dir).events)


def history_countries_top12(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve countries with the most distinct users, with purchasers."""
    return history.history_countries_top(Tables(spark, data_dir).events, 12)


def history_event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of events per event name."""
    return history.history_event_mix(Tables(spark, data_dir).events)


def history_product_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item revenue and units per product type."""
    return history.history_product_types(Tables(spark, data_dir).items)


def history_product_detail_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products with the highest item revenue, with units and distinct orders."""
    return history.history_product_detail_top(Tables(spark, data_dir).items, 20)


def journey_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent reach of the five journey stages and their share of all users."""
    return history.journey_reach(Tables(spark, data_dir).events)


def history_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users active on more than one calendar day."""
    return history.history_repeat_rate(Tables(spark, data_dir).events)


def filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel, device and top-20 country filter lists with event counts and order."""
    return history.filter_values(Tables(spark, data_dir).events)
