"""Jobs: audit receipts over the published marts and the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.functions.windows import resolve_bounds
from meridian.operators import audit, marts
from meridian.plans.context import Job
from meridian.plans.files import record_fingerprints
from meridian.session import run_folder
from meridian.sources.tables import Tables

AUDIT_WINDOWS_SQL = """WITH b AS (SELECT max(event_date) AS hi FROM published_sessions),
w AS (SELECT 'all' AS window_name, DATE '0001-01-01' AS s, DATE '9999-12-31' AS e FROM b
      UNION ALL SELECT 'last30', hi - 29, hi FROM b UNION ALL SELECT 'previous30', hi - 59, hi - 30 FROM b)"""

MART_BOUNDS_SQL = """
SELECT 'sessions' AS mart, min(event_date) AS first_date, max(event_date) AS last_date,
  count(DISTINCT event_date) AS active_days, count(*) AS row_count FROM published_sessions
UNION ALL
SELECT 'products', min(event_date), max(event_date), count(DISTINCT event_date), count(*) FROM published_products
"""

WINDOW_RECEIPTS_SQL = AUDIT_WINDOWS_SQL + """,
s AS (SELECT w.window_name, count(*) AS mart_rows, count(DISTINCT user_id) AS users,
  count(DISTINCT (user_id, session_id)) AS sessions,
  count(DISTINCT coalesce(CAST(user_id AS VARCHAR), '') || '|' || coalesce(CAST(session_id AS VARCHAR), '')) AS concat_sessions,
  count(DISTINCT CASE WHEN purchased THEN user_id END) AS purchasers, sum(purchases) AS summed_orders,
  sum(revenue) AS session_revenue, sum(events) AS events, count(DISTINCT event_date) AS active_days
  FROM published_sessions p JOIN w ON p.event_date BETWEEN w.s AND w.e GROUP BY w.window_name),
p AS (SELECT w.window_name, sum(revenue) AS product_revenue, sum(orders) AS product_order_memberships,
  sum(units) AS product_units FROM published_products p JOIN w ON p.event_date BETWEEN w.s AND w.e GROUP BY w.window_name)
SELECT w.window_name, coalesce(mart_rows, 0) AS mart_rows, coalesce(users, 0) AS users, coalesce(sessions, 0) AS sessions,
  coalesce(concat_sessions, 0) AS concat_sessions, coalesce(purchasers, 0) AS purchasers, summed_orders, session_revenue,
  events, coalesce(active_days, 0) AS active_days, product_revenue, product_order_memberships, product_units
FROM w LEFT JOIN s USING (window_name) LEFT JOIN p USING (window_name)
"""

# The second distinct segment of a user is what makes them overlap.
SEGMENT_OVERLAP_SQL = AUDIT_WINDOWS_SQL + """,
placed AS (SELECT DISTINCT window_name, dimension, user_id, segment
  FROM (SELECT event_date, user_id, channel, device, country FROM published_sessions)
       UNPIVOT INCLUDE NULLS (segment FOR dimension IN (channel, device, country)) JOIN w ON event_date BETWEEN w.s AND w.e),
numbered AS (SELECT *, row_number() OVER (PARTITION BY window_name, dimension, user_id ORDER BY segment NULLS LAST) AS nth FROM placed)
SELECT window_name, dimension, sum((nth = 1)::INT) AS users, count(segment) AS summed_segment_users,
  sum((nth = 2 AND segment IS NOT NULL)::INT) AS multi_segment_users, count(segment) - sum((nth = 1)::INT) AS excess_memberships
FROM numbered GROUP BY ALL
"""

GRAIN_DUPLICATES_SQL = """
WITH s AS (SELECT count(*) AS n FROM published_sessions
           GROUP BY event_date, user_id, session_id, channel, device, country HAVING count(*) > 1),
p AS (SELECT count(*) AS n FROM published_products
      GROUP BY event_date, product_type, item_name, channel, device, country HAVING count(*) > 1)
SELECT 'sessions' AS mart, count(*) AS duplicate_groups, coalesce(sum(n - 1), 0) AS extra_rows FROM s
UNION ALL SELECT 'products', count(*), coalesce(sum(n - 1), 0) FROM p
"""

# Each session key with the lists of its rows' days, segments and revenue.
SPLIT_SESSIONS_SQL = """
WITH keyed AS (SELECT list(event_date) AS days, list({'c': channel, 'd': device, 'l': country}) AS segments, list(revenue) AS amounts
  FROM published_sessions GROUP BY user_id, session_id)
SELECT count(*) AS session_keys, coalesce(sum((len(days) > 1)::INT), 0) AS split_keys, coalesce(sum(len(days) - 1), 0) AS extra_rows,
  coalesce(sum((list_unique(days) > 1)::INT), 0) AS multi_day_keys, coalesce(sum((list_unique(segments) > 1)::INT), 0) AS multi_dimension_keys,
  coalesce(sum((len(days) > 1 AND list_max(amounts) != 0)::INT), 0) AS revenue_bearing_split_keys,
  coalesce(sum((list_unique(amounts) > 1)::INT), 0) AS nonconstant_revenue_keys, sum(list_sum(amounts)) AS stored_revenue,
  sum(list_max(amounts)) AS revenue_once_per_key, sum(list_sum(amounts)) - sum(list_max(amounts)) AS repeated_revenue_excess
FROM keyed
"""

IDENTITY_NULLS_SQL = """
SELECT count(*) FILTER (WHERE user_id IS NULL) AS null_users, count(*) FILTER (WHERE session_id IS NULL) AS null_sessions,
  count(*) FILTER (WHERE event_date IS NULL) AS null_dates, count(*) FILTER (WHERE purchased IS NULL) AS null_purchase_flags,
  0 AS invalid_purchase_flags
FROM published_sessions
"""

REVENUE_WITHOUT_FLAG_SQL = """
SELECT count(*) AS row_count, sum(revenue) AS revenue FROM published_sessions WHERE revenue <> 0 AND NOT purchased
"""

LAGGING_ANCHORS_SQL = """
WITH b AS (SELECT max(event_date) AS hi FROM published_sessions),
s AS (SELECT max(event_date) AS last_date FROM published_sessions GROUP BY channel, device, country),
p AS (SELECT max(event_date) AS last_date FROM published_products GROUP BY channel, device, country)
SELECT 'sessions' AS mart, count(*) AS scopes, count(*) FILTER (WHERE last_date < hi) AS lagging_scopes,
  min(last_date) AS earliest_scope_anchor, max(hi - last_date)::INTEGER AS max_lag_days FROM s, b
UNION ALL
SELECT 'products', count(*), count(*) FILTER (WHERE last_date < hi), min(last_date), max(hi - last_date)::INTEGER FROM p, b
"""

ANCHOR_EXAMPLES_SQL = """
WITH b AS (SELECT max(event_date) AS hi FROM published_sessions),
ps AS (SELECT channel, device, country, max(event_date) AS last_date FROM published_products GROUP BY 1, 2, 3),
lag AS (SELECT ps.* FROM ps, b WHERE last_date < hi ORDER BY last_date, channel, device, country LIMIT 5),
ss AS (SELECT channel, device, country, max(event_date) AS a FROM published_sessions GROUP BY 1, 2, 3)
SELECT l.channel, l.device, l.country, l.last_date, b.hi AS global_anchor, ss.a AS session_scope_anchor,
  (SELECT sum(revenue) FROM published_products p WHERE p.channel IS NOT DISTINCT FROM l.channel
     AND p.device IS NOT DISTINCT FROM l.device AND p.country IS NOT DISTINCT FROM l.country
     AND p.event_date BETWEEN b.hi - 29 AND b.hi) AS global_last30_revenue,
  (SELECT sum(revenue) FROM published_products p WHERE p.channel IS NOT DISTINCT FROM l.channel
     AND p.device IS NOT DISTINCT FROM l.device AND p.country IS NOT DISTINCT FROM l.country
     AND p.event_date BETWEEN l.last_date - 29 AND l.last_date) AS local_last30_revenue
FROM lag l CROSS JOIN b
LEFT JOIN ss ON ss.channel = l.channel AND ss.device = l.device AND ss.country = l.country
"""

EMPTY_SCOPE_SQL = """
SELECT count(*) AS row_count, count(DISTINCT user_id) AS users, sum(revenue) AS revenue,
  min(event_date) AS local_start, max(event_date) AS local_end
FROM published_sessions WHERE channel = '__audit_absent_scope__'
"""

SCOPES_WITHOUT_PRODUCTS_SQL = """
SELECT count(*) AS scopes FROM (SELECT channel, device, country FROM published_sessions
  EXCEPT SELECT channel, device, country FROM published_products)
"""

ANCHOR_DIFFERENCE_SQL = """
WITH a AS (SELECT (SELECT max(event_date) FROM published_products) AS pa, (SELECT max(event_date) FROM published_sessions) AS ga)
SELECT pa AS product_anchor, ga AS global_anchor,
  (SELECT sum(revenue) FROM published_products WHERE event_date BETWEEN pa - 29 AND pa) AS product_local_last30_revenue,
  (SELECT sum(revenue) FROM published_products WHERE event_date BETWEEN ga - 29 AND ga) AS product_global_last30_revenue
FROM a
"""

RAW_RECOMPUTE_SQL = """
WITH b AS (SELECT max(event_date) AS hi FROM published_sessions),
w AS (SELECT 'all' AS window_name, DATE '0001-01-01' AS s, DATE '9999-12-31' AS e FROM b
      UNION ALL SELECT 'last30', hi - 29, hi FROM b),
e AS (SELECT w.window_name, count(*) AS events, count(DISTINCT user_id) AS users,
  count(DISTINCT (user_id, session_id)) AS sessions, count(DISTINCT CASE WHEN is_purchase THEN user_id END) AS purchasers,
  count(DISTINCT CASE WHEN is_purchase THEN transaction_id END) AS distinct_orders
  FROM event_facts f JOIN w ON f.event_date::DATE BETWEEN w.s AND w.e GROUP BY 1),
i AS (SELECT w.window_name, sum(round(item_revenue::DECIMAL(38,10), 2)) AS revenue
  FROM item_facts f JOIN w ON f.event_date::DATE BETWEEN w.s AND w.e WHERE is_purchase GROUP BY 1)
SELECT w.window_name, coalesce(events, 0) AS events, coalesce(users, 0) AS users, coalesce(sessions, 0) AS sessions,
  coalesce(purchasers, 0) AS purchasers, coalesce(distinct_orders, 0) AS distinct_orders, revenue
FROM w LEFT JOIN e USING (window_name) LEFT JOIN i USING (window_name)
"""

CROSS_MART_REVENUE_SQL = AUDIT_WINDOWS_SQL + """,
s AS (SELECT w.window_name, sum(revenue) AS r FROM published_sessions p JOIN w ON p.event_date BETWEEN w.s AND w.e GROUP BY 1),
p AS (SELECT w.window_name, sum(revenue) AS r FROM published_products p JOIN w ON p.event_date BETWEEN w.s AND w.e GROUP BY 1)
SELECT w.window_name, s.r AS session_revenue, p.r AS product_revenue, s.r - p.r AS difference
FROM w LEFT JOIN s USING (window_name) LEFT JOIN p USING (window_name)
"""


def _anchor(job: Job):
    return job.bounds.hi


def audit_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date, active days and rows of each published mart."""
    t = Tables(spark, data_dir)
    return audit.audit_bounds(t.sessions, t.products)


def audit_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both marts' metrics for all history, last 30 and previous 30 days on the global anchor."""
    job = Job(spark, data_dir)
    return audit.window_metrics(job.t.sessions, job.t.products, _anchor(job))


def audit_segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, summed memberships, multi-segment users and excess per window and dimension."""
    job = Job(spark, data_dir)
    return audit.segment_overlap(job.t.sessions, _anchor(job))


def audit_grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups and extra rows breaking each mart's declared grain."""
    t = Tables(spark, data_dir)
    return audit.grain_duplicates(t.sessions, audit.SESSION_GRAIN, "sessions").unionByName(
        audit.grain_duplicates(t.products, audit.PRODUCT_GRAIN, "products"))


def audit_split_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions split across days or dimensions and revenue copied onto their rows."""
    return audit.split_sessions(Tables(spark, data_dir).sessions)


def audit_identity_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing identities, dates and purchase flags in the session mart."""
    return audit.identity_nulls(Tables(spark, data_dir).sessions)


def audit_revenue_without_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session-mart rows carrying revenue without the purchase flag."""
    return audit.revenue_without_flag(Tables(spark, data_dir).sessions)


def audit_lagging_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mart, scopes ending before the global anchor and the largest lag in days."""
    job = Job(spark, data_dir)
    hi = _anchor(job)
    return audit.lagging_anchors(job.t.sessions, hi, "sessions").unionByName(
        audit.lagging_anchors(job.t.products, hi, "products"))


def audit_anchor_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five lagging product scopes with 30-day revenue on the global versus their own anchor."""
    job = Job(spark, data_dir)
    return audit.anchor_examples(job.t.sessions, job.t.products, _anchor(job))


def audit_empty_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """A scope matching nothing yields empty aggregates, not a fallback to all data."""
    return audit.empty_scope(Tables(spark, data_dir).sessions)


def audit_scopes_without_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel-device-country scopes of the session mart absent from the product mart."""
    t = Tables(spark, data_dir)
    return audit.scopes_without_products(t.sessions, t.products)


def audit_anchor_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-30-day product revenue on the product mart's own anchor versus the global anchor."""
    job = Job(spark, data_dir)
    return audit.anchor_difference(job.t.products, resolve_bounds(job.t.products).hi, _anchor(job))


def audit_raw_recompute(spark: SparkSession, data_dir: str, evidence_path: str | None = None) -> DataFrame:
    """Recompute headline numbers from the facts for all history and the last 30 days.

    The SHA-256 fingerprints of the fact files used are written to ``evidence_path`` as
    JSON lines, by default to a new folder below the shared checkpoint folder.
    """
    job = Job(spark, data_dir)
    record_fingerprints(spark, data_dir, ("event_facts", "item_facts"), evidence_path or run_folder(spark, "fact-fingerprints"))
    return audit.raw_recompute(job.t.events, job.t.items, _anchor(job))


def audit_cross_mart_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session-mart minus product-mart revenue for all history, last 30 and previous 30 days."""
    job = Job(spark, data_dir)
    return audit.cross_mart_revenue(audit.window_metrics(job.t.sessions, job.t.products, _anchor(job)))


MART_RECONCILIATION_SQL = """
WITH g AS (SELECT event_date::DATE AS d, user_id AS u, session_id AS s, coalesce(marketing_channel, 'Unknown') AS c,
  coalesce(device, 'Unknown') AS v, coalesce(country, 'Unknown') AS k, count(*) AS events FROM event_facts GROUP BY ALL),
r AS (SELECT event_date::DATE AS d, user_id AS u, session_id AS s, coalesce(marketing_channel, 'Unknown') AS c,
  coalesce(device, 'Unknown') AS v, coalesce(country, 'Unknown') AS k, sum(round(item_revenue::DECIMAL(38,10), 2)) AS rev
  FROM item_facts WHERE is_purchase GROUP BY ALL),
m AS (SELECT g.d, g.events, coalesce(r.rev, 0) AS rev FROM g LEFT JOIN r
  ON g.d = r.d AND g.u = r.u AND g.s = r.s AND g.c = r.c AND g.v = r.v AND g.k = r.k),
bsd AS (SELECT d AS event_date, count(*) AS n, sum(events) AS vol, round(sum(rev), 0) AS rev FROM m GROUP BY d),
psd AS (SELECT event_date, count(*) AS n, sum(events) AS vol, round(sum(revenue), 0) AS rev FROM published_sessions GROUP BY 1),
pr AS (SELECT event_date::DATE AS event_date, coalesce(product_type, 'Unknown'), coalesce(item_name, 'Unknown'),
  coalesce(marketing_channel, 'Unknown'), coalesce(device, 'Unknown'), coalesce(country, 'Unknown'),
  sum(round(item_revenue::DECIMAL(38,10), 2)) AS revenue, sum(quantity) AS units FROM item_facts WHERE is_purchase GROUP BY ALL),
bpd AS (SELECT event_date, count(*) AS n, sum(units) AS vol, round(sum(revenue), 0) AS rev FROM pr GROUP BY 1),
ppd AS (SELECT event_date, count(*) AS n, sum(units) AS vol, round(sum(revenue), 0) AS rev FROM published_products GROUP BY 1),
u AS (SELECT 'sessions' AS mart, coalesce(b.event_date, p.event_date) AS event_date,
  coalesce(b.n, 0) AS built_rows, coalesce(b.vol, 0) AS built_volume, coalesce(b.rev, 0) AS built_revenue,
  coalesce(p.n, 0) AS published_rows, coalesce(p.vol, 0) AS published_volume, coalesce(p.rev, 0) AS published_revenue
  FROM bsd b FULL OUTER JOIN psd p ON b.event_date = p.event_date
  UNION ALL
  SELECT 'products', coalesce(b.event_date, p.event_date), coalesce(b.n, 0), coalesce(b.vol, 0), coalesce(b.rev, 0),
  coalesce(p.n, 0), coalesce(p.vol, 0), coalesce(p.rev, 0) FROM bpd b FULL OUTER JOIN ppd p ON b.event_date = p.event_date)
SELECT *, published_revenue - built_revenue AS revenue_difference FROM u
"""


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the marts rebuilt from the facts against the published marts: rows, volume and revenue."""
    t = Tables(spark, data_dir)
    return audit.mart_reconciliation(marts.build_session_mart(t.events, t.items), t.sessions,
                                     marts.build_product_mart(t.items), t.products)


SESSION_REVENUE_ONCE_SQL = AUDIT_WINDOWS_SQL + """,
k AS (SELECT w.window_name, user_id, session_id, sum(revenue) AS total, max(revenue) AS once
      FROM published_sessions p JOIN w ON p.event_date BETWEEN w.s AND w.e GROUP BY 1, 2, 3),
s AS (SELECT window_name, sum(total) AS session_revenue, sum(once) AS revenue_once_per_key FROM k GROUP BY 1),
p AS (SELECT w.window_name, sum(revenue) AS product_revenue FROM published_products p JOIN w
      ON p.event_date BETWEEN w.s AND w.e GROUP BY 1)
SELECT w.window_name, session_revenue, revenue_once_per_key, session_revenue - revenue_once_per_key AS repeated_revenue_excess,
  product_revenue, revenue_once_per_key - product_revenue AS difference_once
FROM w LEFT JOIN s USING (window_name) LEFT JOIN p USING (window_name)
"""


def session_revenue_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session revenue per audit window summed and counted once per session key, against product revenue."""
    job = Job(spark, data_dir)
    return audit.session_revenue_once(job.t.sessions, job.t.products, _anchor(job))
