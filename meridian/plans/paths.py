"""Jobs: landing pages, product paths, journeys within every scope, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.operators import paths
from meridian.plans.context import Job
from meridian.plans.export import FLAT_EXPORT_ITEMS_SQL
from meridian.plans.pages import WINDOWS_30_SQL
from meridian.session import run_folder
from meridian.sources import sinks
from meridian.sources.export import read_export
from meridian.sources.tables import Tables, read_table, table_path

SCOPED_STAGES_30_DAY_SQL = WINDOWS_30_SQL + """,
e AS (SELECT coalesce(marketing_channel, 'Unknown') AS channel, coalesce(device, 'Unknown') AS device, coalesce(country, 'Unknown') AS country,
        user_id, event_name, event_date::DATE >= cs AS now, avail FROM event_facts, w WHERE event_date::DATE BETWEEN cs AND ce OR event_date::DATE BETWEEN ps AND pe),
s AS (SELECT * FROM (VALUES (1, 'session_start'), (2, 'view_item'), (3, 'add_to_cart'), (4, 'begin_checkout'), (5, 'purchase')) AS t(stage_rank, stage)),
c AS (SELECT channel, device, country, stage_rank, stage, any_value(avail) AS avail, count(DISTINCT user_id) FILTER (now) AS everyone,
        count(DISTINCT user_id) FILTER (now AND event_name = stage) AS users, count(DISTINCT user_id) FILTER (NOT now AND event_name = stage) AS earlier
      FROM e CROSS JOIN s GROUP BY CUBE (channel, device, country), stage_rank, stage)
SELECT channel, device, country, stage_rank, stage, users, CASE WHEN everyone > 0 THEN round((100.0 * users / everyone)::DECIMAL(38,10), 1)::DOUBLE END AS reach_pct,
  CASE WHEN avail THEN earlier END AS previous_users FROM c
"""

LANDING_PATHS_30_DAY_SQL = """
WITH f AS (SELECT *, row_number() OVER () AS rid FROM web_export),
c AS (SELECT rid, arg_min(r.channel, (r.priority, r.rule_id)) AS channel FROM f JOIN channel_rules r
      ON coalesce(r.source = traffic_source.source, r.source IS NULL) AND coalesce(r.medium = traffic_source.medium, r.medium IS NULL) GROUP BY rid),
e AS (SELECT user_pseudo_id AS u, (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS s, strptime(event_date, '%Y%m%d')::DATE AS d,
        event_timestamp AS t, event_name, channel, len(list_filter(event_params, lambda p: p.key = 'entrances' AND p.value.int_value = 1)) > 0 AS entry,
        regexp_replace((list_filter(event_params, lambda p: p.key = 'page_location'))[1].value.string_value, '^([A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*', '') AS page
      FROM f LEFT JOIN c USING (rid)),
x AS (SELECT *, CASE WHEN split_part(split_part(page, '?', 1), '#', 1) = '' THEN '/' ELSE split_part(split_part(page, '?', 1), '#', 1) END AS path FROM e),
k AS (SELECT u, s, min(d) AS d, first(channel ORDER BY t, channel NULLS LAST) AS channel, first(path ORDER BY t, path NULLS LAST) FILTER (entry) AS path,
        bool_or(event_name = 'purchase') AS bought FROM x WHERE u IS NOT NULL AND s IS NOT NULL GROUP BY u, s),
r AS (SELECT user_id AS u, session_id AS s, sum(item_revenue) AS revenue FROM (""" + FLAT_EXPORT_ITEMS_SQL + """) GROUP BY ALL),
g AS (SELECT coalesce(channel, 'Unknown') AS channel, coalesce(path, 'Unknown') AS landing_path, count(*) AS sessions, count(DISTINCT u) AS users,
        count(DISTINCT u) FILTER (bought) AS purchasers, coalesce(sum(revenue), 0) AS revenue
      FROM k LEFT JOIN r USING (u, s) WHERE d > (SELECT max(d) FROM e) - 30 GROUP BY ALL)
SELECT channel, landing_path, sessions, users, purchasers, 100.0 * purchasers / users AS conversion_pct, revenue, users >= 100 AND purchasers >= 5 AS eligible FROM g
"""

PRODUCT_PATHS_SQL = """
WITH r AS (SELECT event_name, user_pseudo_id AS u, event_timestamp AS t, unnest(items) AS i FROM web_export WHERE event_name IN ('view_item', 'add_to_cart', 'purchase')),
l AS (SELECT event_name, u, t, coalesce(i.item_name, 'Unknown') AS item_name, coalesce(i.item_category, 'Unknown') AS product_type FROM r),
v AS (SELECT item_name, product_type, u, min(t) AS t FROM l WHERE event_name = 'view_item' AND u IS NOT NULL GROUP BY ALL),
c AS (SELECT item_name, product_type, u, min(l.t) AS t FROM l JOIN v USING (item_name, product_type, u) WHERE event_name = 'add_to_cart' AND l.t >= v.t GROUP BY ALL),
b AS (SELECT DISTINCT item_name, product_type, u FROM l JOIN c USING (item_name, product_type, u) WHERE event_name = 'purchase' AND l.t >= c.t),
m AS (SELECT coalesce(item_name, 'Unknown') AS item_name, coalesce(product_type, 'Unknown') AS product_type, sum(item_revenue) AS revenue
      FROM (""" + FLAT_EXPORT_ITEMS_SQL + """) GROUP BY ALL),
a AS (SELECT item_name, product_type, count(DISTINCT u) FILTER (event_name = 'purchase') AS buyers FROM l GROUP BY ALL),
n AS (SELECT a.*, (SELECT count(*) FROM v WHERE (v.item_name, v.product_type) = (a.item_name, a.product_type)) AS viewers,
        (SELECT count(*) FROM c WHERE (c.item_name, c.product_type) = (a.item_name, a.product_type)) AS carted,
        (SELECT count(*) FROM b WHERE (b.item_name, b.product_type) = (a.item_name, a.product_type)) AS bought FROM a)
SELECT item_name, product_type, viewers, carted, bought, buyers, coalesce(revenue, 0) AS revenue,
  CASE WHEN viewers > 0 THEN coalesce(revenue, 0)::DOUBLE / viewers END AS revenue_per_viewer FROM n LEFT JOIN m USING (item_name, product_type)
"""

SHARED_BASKETS_SQL = """
WITH b AS (SELECT DISTINCT transaction_id AS t, item_name AS i FROM item_facts WHERE is_purchase AND transaction_id <> '(not set)' AND item_name IS NOT NULL),
s AS (SELECT i, count(*) AS n FROM b GROUP BY i),
p AS (SELECT a.i AS item_a, b.i AS item_b, count(*) AS orders_both FROM b a JOIN b ON a.t = b.t AND a.i < b.i GROUP BY ALL)
SELECT item_a, item_b, x.n AS orders_a, y.n AS orders_b, orders_both, orders_both * (SELECT count(DISTINCT t) FROM b) / (x.n * y.n) AS lift
FROM p JOIN s x ON x.i = item_a JOIN s y ON y.i = item_b
"""


def scoped_journeys(spark: SparkSession, data_dir: str, period="30", out_path: str | None = None) -> DataFrame:
    """Reach of the five journey stages in every scope of channel, device and country, against the previous window.

    The session mart with a flag for each stage is written to ``out_path`` or a new folder.
    """
    job = Job(spark, data_dir)
    path = sinks.write_mart(paths.journey_sessions(job.t.events), out_path or run_folder(spark, "journey-sessions"))
    return paths.scoped_journeys(spark.read.parquet(path), job.window(period))


def landing_paths(spark: SparkSession, data_dir: str, days=30, min_users=100, min_purchasers=5) -> DataFrame:
    """Which landing pages bring each channel's sessions and purchasers, and which of them have enough users to judge."""
    raw = read_export(spark, table_path(data_dir, "web_export"))
    return paths.landing_paths(raw, read_table(spark, data_dir, "channel_rules"), int(days), int(min_users), int(min_purchasers))


def product_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visitors of each product viewed it, then put it in the cart, then bought it, with its revenue."""
    return paths.product_paths(read_export(spark, table_path(data_dir, "web_export")))


def basket_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together, and how far their shared orders exceed chance."""
    return paths.basket_affinity(Tables(spark, data_dir).items)
