"""Jobs: lens statistics, segment rankings and what-if scenarios for the dashboard pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.scope import PAGES
from meridian.operators import history, lenses, metrics, pages
from meridian.operators.page_summary import PageSummary
from meridian.plans.context import Job, scope_of
from meridian.plans.pages import WINDOWS_30_SQL, page_breakdown
from meridian.functions.frames import with_row

TREND_PAGES = ("executive", "funnel", "acquisition", "products", "trust")

RETENTION_GAP_30_DAY_SQL = WINDOWS_30_SQL + """,
r AS (SELECT user_id, count(DISTINCT event_date) AS d FROM published_sessions, w
      WHERE event_date BETWEEN cs AND ce AND user_id IS NOT NULL GROUP BY user_id),
k AS (SELECT count(*) AS users, count(*) FILTER (WHERE d > 1) AS returning_users FROM r)
SELECT users, returning_users, CASE WHEN users = 0 THEN 0.0 ELSE returning_users / users END AS return_rate,
  greatest(0, users - returning_users) AS non_returning,
  1 - CASE WHEN users = 0 THEN 0.0 ELSE returning_users / users END AS one_minus_return,
  CASE WHEN returning_users = 0 THEN NULL ELSE users / returning_users END AS users_per_returning FROM k
"""

EFFICIENCY_30_DAY_SQL = WINDOWS_30_SQL + """,
r AS (SELECT s.* FROM published_sessions s, w WHERE event_date BETWEEN cs AND ce),
k AS (SELECT count(DISTINCT user_id) AS users, count(DISTINCT CASE WHEN purchased THEN user_id END) AS purchasers,
  coalesce(sum(purchases), 0) AS orders,
  (SELECT count(*) FROM (SELECT DISTINCT user_id, session_id FROM r WHERE user_id IS NOT NULL AND session_id IS NOT NULL)) AS sessions,
  (SELECT coalesce(sum(revenue), 0) FROM published_products, w WHERE event_date BETWEEN cs AND ce) AS prev FROM r)
SELECT CASE WHEN users = 0 THEN 0.0 ELSE sessions / users END AS sessions_per_user,
  CASE WHEN users = 0 THEN 0.0 ELSE purchasers / users END AS purchaser_rate,
  CASE WHEN purchasers = 0 THEN 0.0 ELSE orders / purchasers END AS records_per_buyer,
  CASE WHEN orders = 0 THEN 0.0 ELSE prev / orders END AS revenue_per_record FROM k
"""

REVENUE_RECONCILIATION_30_DAY_SQL = WINDOWS_30_SQL + """,
x AS (SELECT 'current' AS "window", cs AS s, ce AS e FROM w UNION ALL SELECT 'previous', ps, pe FROM w)
SELECT x."window",
  (SELECT coalesce(sum(revenue), 0) FROM published_sessions WHERE event_date BETWEEN x.s AND x.e) AS session_revenue,
  (SELECT coalesce(sum(revenue), 0) FROM published_products WHERE event_date BETWEEN x.s AND x.e) AS item_revenue,
  (SELECT coalesce(sum(revenue), 0) FROM published_sessions WHERE event_date BETWEEN x.s AND x.e)
  - (SELECT coalesce(sum(revenue), 0) FROM published_products WHERE event_date BETWEEN x.s AND x.e) AS difference
FROM x
"""

EXECUTIVE_30_DAY_INDEX_SQL = WINDOWS_30_SQL + """,
cal AS (SELECT unnest(generate_series(cs, ce, INTERVAL 1 DAY))::DATE AS event_date FROM w),
d AS (SELECT event_date, count(DISTINCT user_id) AS v FROM published_sessions, w
      WHERE event_date BETWEEN cs AND ce GROUP BY event_date),
t AS (SELECT cal.event_date, coalesce(d.v, 0)::DOUBLE AS value FROM cal LEFT JOIN d USING (event_date)),
l AS (SELECT event_date, value, first_value(value) OVER (ORDER BY event_date) AS f,
      lag(value) OVER (ORDER BY event_date) AS p FROM t)
SELECT event_date, value, CASE WHEN f = 0 THEN NULL ELSE 100.0 * value / f END AS index100,
  CASE WHEN p IS NULL OR p = 0 THEN NULL ELSE 100.0 * (value - p) / p END AS pct_change FROM l
"""

STAGE_GAP_BY_DEVICE_SQL = """
WITH s AS (SELECT * FROM (VALUES (1, 'session_start'), (2, 'view_item'), (3, 'add_to_cart'), (4, 'begin_checkout'),
           (5, 'purchase')) AS t(r, stage)),
u AS (SELECT coalesce(device, 'Unknown') AS device, s.r, s.stage, count(DISTINCT user_id) AS users
      FROM event_facts e JOIN s ON e.event_name = s.stage GROUP BY 1, 2, 3 HAVING count(DISTINCT user_id) > 0),
p AS (SELECT device, r, stage AS from_stage, users AS from_users, lead(stage) OVER (PARTITION BY device ORDER BY r) AS to_stage,
      lead(users) OVER (PARTITION BY device ORDER BY r) AS to_users FROM u),
g AS (SELECT *, abs(from_users - to_users) AS gap,
      row_number() OVER (PARTITION BY device ORDER BY abs(from_users - to_users) DESC, r) AS rn FROM p WHERE to_stage IS NOT NULL)
SELECT device, from_stage, to_stage, from_users, to_users, gap,
  CASE WHEN from_users = 0 THEN NULL ELSE gap / from_users END AS gap_rate FROM g WHERE rn = 1
"""

CAPPED_GRID_30_DAY_SQL = WINDOWS_30_SQL + """,
r AS (SELECT s.* FROM published_sessions s, w WHERE event_date BETWEEN cs AND ce),
pu AS (SELECT user_id, count(DISTINCT event_date) AS d FROM r WHERE user_id IS NOT NULL GROUP BY user_id),
k AS (SELECT (SELECT count(*) FROM pu) AS users, (SELECT count(*) FROM pu WHERE d > 1) AS returning_users,
  (SELECT count(DISTINCT user_id) FROM r WHERE purchased) AS purchasers, (SELECT coalesce(sum(purchases), 0) FROM r) AS orders,
  (SELECT coalesce(sum(revenue), 0) FROM published_products, w WHERE event_date BETWEEN cs AND ce) AS prev),
g AS (SELECT 'conversion' AS kind, purchasers AS c, * FROM k UNION ALL SELECT 'return', returning_users, * FROM k),
u AS (SELECT unnest(range(1, 31)) AS uplift),
bb AS (SELECT kind, uplift::INTEGER AS uplift, users, orders, prev, least(greatest(0, c), greatest(0, users))::DOUBLE AS base FROM g, u),
s AS (SELECT *, least(greatest(0, users)::DOUBLE, base * (1 + uplift / 100.0)) AS simulated FROM bb)
SELECT kind, uplift, base, simulated, CASE WHEN users = 0 THEN 0.0 ELSE simulated / users END AS rate,
  simulated - base AS incremental, CASE WHEN base = 0 THEN 0.0 ELSE (simulated - base) / base END AS relative,
  orders * CASE WHEN base = 0 THEN 0.0 ELSE (simulated - base) / base END AS extra_records,
  prev * CASE WHEN base = 0 THEN 0.0 ELSE (simulated - base) / base END AS extra_revenue FROM s
"""

RANKED_SEGMENTS_30_DAY_SQL = WINDOWS_30_SQL + """,
r AS (SELECT s.* FROM published_sessions s, w WHERE event_date BETWEEN cs AND ce),
c AS (SELECT channel AS driver, count(DISTINCT user_id) AS active_users,
      count(DISTINCT CASE WHEN purchased THEN user_id END) AS purchasers FROM r GROUP BY channel),
ce_ AS (SELECT 'conversion' AS kind, driver, 100.0 * purchasers / active_users AS rate, active_users FROM c
      WHERE active_users >= 100 AND purchasers >= 5 AND purchasers <= active_users AND driver IS NOT NULL AND trim(driver) <> ''),
pu AS (SELECT device, user_id, count(DISTINCT event_date) AS d FROM r WHERE user_id IS NOT NULL GROUP BY device, user_id),
re AS (SELECT 'return' AS kind, device AS driver, 100.0 * count(*) FILTER (WHERE d > 1) / count(*) AS rate, count(*) AS active_users
      FROM pu GROUP BY device HAVING count(*) >= 100 AND device IS NOT NULL AND trim(device) <> ''),
a AS (SELECT * FROM ce_ WHERE rate BETWEEN 0 AND 100 UNION ALL SELECT * FROM re WHERE rate BETWEEN 0 AND 100)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY rate DESC, active_users DESC, driver ASC)::INTEGER AS rank,
  driver, rate, active_users FROM a
"""


def _kpi(job: Job, period, scope=None, which=("current",)) -> DataFrame:
    return metrics.session_kpis(job.t.sessions, job.window(period), scope or scope_of(), which)


def _pkpi(job: Job, period, scope=None, which=("current",)) -> DataFrame:
    return metrics.product_kpis(job.t.products, job.window(period), scope or scope_of(), which)


def lens_retention_gap(spark: SparkSession, data_dir: str, period="30", channel=None, device=None,
                       country=None) -> DataFrame:
    """Users, returning users, return rate and the gap to full return in the current window."""
    job = Job(spark, data_dir)
    return lenses.retention_gap(_kpi(job, period, scope_of(channel, device, country)))


def lens_efficiency(spark: SparkSession, data_dir: str, period="30", channel=None, device=None,
                    country=None) -> DataFrame:
    """Sessions per user, purchaser rate, records per buyer and item revenue per record."""
    job = Job(spark, data_dir)
    scope = scope_of(channel, device, country)
    return lenses.efficiency(_kpi(job, period, scope).drop("window"), _pkpi(job, period, scope).drop("window"))


def lens_revenue_reconciliation(spark: SparkSession, data_dir: str, period="30", channel=None, device=None,
                                country=None) -> DataFrame:
    """Session-mart revenue against item revenue for the current and previous window."""
    job = Job(spark, data_dir)
    scope = scope_of(channel, device, country)
    both = ("current", "previous")
    return lenses.revenue_reconciliation(_kpi(job, period, scope, both), _pkpi(job, period, scope, both))


def lens_trust_readiness(spark: SparkSession, data_dir: str, period="7", channel=None, device=None,
                         country=None) -> DataFrame:
    """Events, days, users, sessions, grain, inspected groups and a qualified/blocked verdict."""
    job = Job(spark, data_dir)
    scope = scope_of(channel, device, country)
    detail = pages.detail_audience(job.t.sessions, job.t.products, job.window(period), "trust", scope)
    return lenses.trust_readiness(_kpi(job, period, scope), detail)


def _trend(job: Job, page: str, period, scope=None) -> DataFrame:
    w = job.window(period)
    if page == "retention":
        return pages.trend_retention(job.t.sessions, w, scope or scope_of())
    return pages.trend_daily(job.t.sessions, job.t.products, w, page, scope or scope_of())


def _all_trends(job: Job, period) -> DataFrame:
    frames = [_trend(job, p, period).select(F.lit(p).alias("page"), "event_date", F.col("value").cast("double"))
              for p in TREND_PAGES + ("retention",)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def trend_index_change(spark: SparkSession, data_dir: str, page="executive", period="30", channel=None,
                       device=None, country=None) -> DataFrame:
    """Daily trend rebased to 100 at the first day, and day-over-day percent change."""
    job = Job(spark, data_dir)
    return lenses.index_change(_trend(job, page, period, scope_of(channel, device, country)))


def trend_peak_days(spark: SparkSession, data_dir: str, period="30") -> DataFrame:
    """Peak day of each page's daily trend in the current window."""
    return lenses.peak_days(_all_trends(Job(spark, data_dir), period))


def lens_trend_stats(spark: SparkSession, data_dir: str, period="30") -> DataFrame:
    """Mean, sd, cv, first, last, change and points of each page's daily trend."""
    return lenses.trend_stats(_all_trends(Job(spark, data_dir), period), TREND_PAGES + ("retention",))


CHANGE_SOURCES = (("channel_users", "executive"), ("channel_purchasers", "acquisition"), ("product_types", "products"))


def _sources(job: Job, period) -> DataFrame:
    frames = [page_breakdown(job, page, period, scope_of()).select(F.lit(src).alias("source"), "name", "value",
                                                                  "previous")
              for src, page in CHANGE_SOURCES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def lens_change_drivers(spark: SparkSession, data_dir: str, period="30") -> DataFrame:
    """The four segments that changed most, for channel users, channel purchasers and product types."""
    job = Job(spark, data_dir)
    return lenses.change_drivers(_sources(job, period), job.window(period).comparison_available)


def lens_concentration(spark: SparkSession, data_dir: str, period="30") -> DataFrame:
    """Leader, leader share, top-three share and displayed share of each breakdown."""
    job = Job(spark, data_dir)
    den = _pkpi(job, period).select(F.lit("product_types").alias("source"), F.col("product_revenue").alias("D"))
    return lenses.concentration(_sources(job, period), den, [s for s, _ in CHANGE_SOURCES])


def lens_stage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest adjacent journey-stage reach gap over the full history."""
    return lenses.stage_gap(history.journey_reach(Job(spark, data_dir).t.events))


def lens_stage_gap_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest adjacent journey-stage reach gap within each device."""
    return lenses.stage_gap_by_device(Job(spark, data_dir).t.events)


def rank_segments(spark: SparkSession, data_dir: str, min_users=100, min_purchasers=5, period="30") -> DataFrame:
    """Eligible segments ranked by conversion (acquisition channels) or return rate (devices)."""
    job = Job(spark, data_dir)
    w = job.window(period)
    conv = pages.detail_audience(job.t.sessions, job.t.products, w, "acquisition", scope_of())
    ret = pages.detail_retention(job.t.sessions, w, scope_of())
    return lenses.rank_segments(conv, ret, min_users, min_purchasers)


def lens_segment_gap(spark: SparkSession, data_dir: str, period="30") -> DataFrame:
    """Best and worst eligible segment per rate kind and their gap in percentage points."""
    return lenses.segment_gap(rank_segments(spark, data_dir, period=period))


def scenario_capped_grid(spark: SparkSession, data_dir: str, period="30") -> DataFrame:
    """Conversion and return raised by 1-30 % capped at users, with implied extra records and revenue."""
    job = Job(spark, data_dir)
    return lenses.capped_grid(_kpi(job, period).drop("window"), _pkpi(job, period).drop("window"))


def scenario_linear_grid(spark: SparkSession, data_dir: str, period="30") -> DataFrame:
    """Uncapped 1-30 % uplift of purchasers, item revenue and the leading product type."""
    job = Job(spark, data_dir)
    bd = pages.breakdown_products(job.t.products, job.window(period), scope_of())
    return lenses.linear_grid(_kpi(job, period).drop("window"), _pkpi(job, period).drop("window"), bd)


def scenario_conversion_by_channel(spark: SparkSession, data_dir: str, uplift=10, period="30") -> DataFrame:
    """Capped conversion uplift per channel of the executive audience detail."""
    job = Job(spark, data_dir)
    detail = pages.detail_audience(job.t.sessions, job.t.products, job.window(period), "executive", scope_of())
    return lenses.conversion_by_driver(detail, uplift)


def finding_facts(spark: SparkSession, data_dir: str, period="30") -> DataFrame:
    """Facts behind each page's headline: top driver and share, rates, events, days and stage leak."""
    job = Job(spark, data_dir)
    w = job.window(period)
    summary = PageSummary.of(job.t.sessions, job.t.products, w)
    kpi = summary.kpis()
    tops = _all_pages(lambda page: pages.result_context(summary.breakdown(page), kpi, w, page).select("top_driver", "top_share"), "page")
    gap = lenses.stage_gap(history.journey_reach(job.t.events)).select(
        F.lit("funnel").alias("page"), F.col("from_stage").alias("leak_from"), F.col("to_stage").alias("leak_to"))
    rates = kpi.select(F.when(F.col("users") == 0, F.lit(0.0)).otherwise(F.col("purchasers") / F.col("users"))
                       .alias("conversion"),
                       F.when(F.col("users") == 0, F.lit(0.0)).otherwise(F.col("returning_users") / F.col("users"))
                       .alias("return_rate"), "events", "days")
    out = with_row(tops, rates).join(gap, "page", "left")
    return out.select("page", "top_driver", "top_share", "conversion", "return_rate", "events", "days", "leak_from",
                      "leak_to")


def _all_pages(part, column: str) -> DataFrame:
    """A part of every page, with the page in ``column``."""
    return reduce(lambda a, b: a.unionByName(b), [part(page).withColumn(column, F.lit(page)) for page in PAGES])


def page_lenses(spark: SparkSession, data_dir: str, period="30", channel=None, device=None, country=None, uplift=10,
                min_users=100, min_purchasers=5) -> DataFrame:
    """Per page and scope: stability, main change, concentration, best segment of the page's own dimension and what-if gain."""
    job = Job(spark, data_dir)
    w = job.window(period)
    summary = PageSummary.of(job.t.sessions, job.t.products, w, scope_of(channel, device, country))
    breakdowns = _all_pages(summary.breakdown, "source")
    stats = lenses.trend_stats(_all_pages(summary.trend, "page"), PAGES)
    driver = lenses.change_drivers(breakdowns, w.comparison_available, 1).select(
        F.col("source").alias("page"), F.col("name").alias("driver"), F.col("change").alias("driver_change"))
    leaders = lenses.concentration(breakdowns, summary.product_revenue().select(F.lit("products").alias("source"), F.col("product_revenue").alias("D")),
                                   PAGES).select(F.col("source").alias("page"), "leader", "leader_value", "top3_share")
    gaps = [lenses.segment_gap(lenses.rank_segments(summary.rates(page), summary.rates(page), min_users, min_purchasers))
            .where(F.col("kind") == kind).select(F.lit(page).alias("page"), "best", "best_rate", "gap_pp")
            for page, kind in (("funnel", "conversion"), ("acquisition", "conversion"), ("retention", "return"))]
    share = F.lit(float(uplift)) / 100
    of = F.col("page")
    gain = (F.when(of.isin("executive", "funnel"), lenses.capped("purchasers", "users", F.lit(uplift))["incremental"])
            .when(of == "retention", lenses.capped("returning_users", "users", F.lit(uplift))["incremental"])
            .when(of == "acquisition", F.col("purchasers") * share)
            .when(of == "products", F.coalesce("leader_value", F.lit(0)) * share))
    out = (with_row(stats.select("page", "mean", "cv", "change"), summary.kpis().select("users", "purchasers", "returning_users"))
           .join(driver, "page", "left").join(leaders, "page", "left").join(reduce(lambda a, b: a.unionByName(b), gaps), "page", "left"))
    return out.select("page", "mean", "cv", "change", "driver", "driver_change", "leader", "top3_share", "best", "best_rate", "gap_pp",
                      gain.alias("gain"))


TREND_STATS_BY_CHANNEL_30_DAY_SQL = WINDOWS_30_SQL + """,
d AS (SELECT channel, event_date, count(DISTINCT user_id) AS v FROM published_sessions, w
      WHERE event_date BETWEEN cs AND ce GROUP BY channel, event_date),
g AS (SELECT DISTINCT channel FROM d),
cal AS (SELECT unnest(generate_series(cs, ce, INTERVAL 1 DAY))::DATE AS event_date FROM w),
s AS (SELECT g.channel, cal.event_date, coalesce(d.v, 0)::DOUBLE AS value FROM g CROSS JOIN cal
      LEFT JOIN d ON d.channel IS NOT DISTINCT FROM g.channel AND d.event_date = cal.event_date),
a AS (SELECT channel, count(*) AS points, avg(value) AS mean, stddev_pop(value) AS sd,
      arg_min(value, event_date) AS first, arg_max(value, event_date) AS last FROM s GROUP BY channel)
SELECT channel, points, mean, sd, CASE WHEN mean = 0 THEN 0.0 ELSE sd / mean END AS cv, first, last,
  CASE WHEN points <= 1 OR first = 0 THEN NULL ELSE (last - first) / first END AS change FROM a
"""


def lens_trend_stats_by_channel(spark: SparkSession, data_dir: str, period="30") -> DataFrame:
    """Stability of the daily distinct-user series of each channel in the current window."""
    job = Job(spark, data_dir)
    series = pages.segment_daily_users(job.t.sessions, job.window(period), "channel")
    stats = lenses.trend_stats(series.withColumnRenamed("segment", "page"))
    return stats.withColumnRenamed("page", "channel")


# Dense 30-day series of every page (one row per page and window day), shared by the SQL below.
PAGE_SERIES_30_DAY_SQL = WINDOWS_30_SQL + """,
cal AS (SELECT unnest(generate_series(cs, ce, INTERVAL 1 DAY))::DATE AS event_date FROM w),
r AS (SELECT s.* FROM published_sessions s, w WHERE event_date BETWEEN cs AND ce),
ex AS (SELECT event_date, count(DISTINCT user_id) AS v FROM r GROUP BY 1),
fu AS (SELECT event_date, count(DISTINCT CASE WHEN purchased THEN user_id END) AS v FROM r GROUP BY 1),
tr AS (SELECT event_date, sum(events) AS v FROM r GROUP BY 1),
pr AS (SELECT event_date, sum(revenue) AS v FROM published_products, w WHERE event_date BETWEEN cs AND ce GROUP BY 1),
ud AS (SELECT DISTINCT user_id, event_date FROM r WHERE user_id IS NOT NULL),
q AS (SELECT user_id FROM ud GROUP BY user_id HAVING count(*) > 1),
rt AS (SELECT event_date, count(*) AS v FROM ud WHERE user_id IN (SELECT user_id FROM q) GROUP BY 1),
series AS (
  SELECT 'executive' AS page, cal.event_date, coalesce(ex.v, 0)::DOUBLE AS value FROM cal LEFT JOIN ex USING (event_date)
  UNION ALL SELECT 'funnel', cal.event_date, coalesce(fu.v, 0)::DOUBLE FROM cal LEFT JOIN fu USING (event_date)
  UNION ALL SELECT 'acquisition', cal.event_date, coalesce(fu.v, 0)::DOUBLE FROM cal LEFT JOIN fu USING (event_date)
  UNION ALL SELECT 'products', cal.event_date, coalesce(pr.v, 0)::DOUBLE FROM cal LEFT JOIN pr USING (event_date)
  UNION ALL SELECT 'trust', cal.event_date, coalesce(tr.v, 0)::DOUBLE FROM cal LEFT JOIN tr USING (event_date)
  UNION ALL SELECT 'retention', cal.event_date, coalesce(rt.v, 0)::DOUBLE FROM cal LEFT JOIN rt USING (event_date))"""

PEAK_DAYS_30_DAY_SQL = PAGE_SERIES_30_DAY_SQL + """,
k AS (SELECT *, row_number() OVER (PARTITION BY page ORDER BY value DESC, event_date) AS rn FROM series)
SELECT page, event_date AS peak_date, value AS peak_value FROM k WHERE rn = 1
"""

TREND_STATS_30_DAY_SQL = PAGE_SERIES_30_DAY_SQL + """,
a AS (SELECT page, count(*) AS points, avg(value) AS mean, stddev_pop(value) AS sd,
      arg_min(value, event_date) AS first, arg_max(value, event_date) AS last FROM series GROUP BY page)
SELECT page, points, mean, sd, CASE WHEN mean = 0 THEN 0.0 ELSE sd / mean END AS cv, first, last,
  CASE WHEN points <= 1 OR first = 0 THEN NULL ELSE (last - first) / first END AS change FROM a
"""

STAGE_GAP_SQL = """
WITH s AS (SELECT * FROM (VALUES (1, 'session_start'), (2, 'view_item'), (3, 'add_to_cart'), (4, 'begin_checkout'),
           (5, 'purchase')) AS t(r, stage)),
u AS (SELECT s.r, s.stage, count(DISTINCT e.user_id) AS users FROM event_facts e JOIN s ON e.event_name = s.stage GROUP BY 1, 2),
p AS (SELECT r, stage AS from_stage, users AS from_users, lead(stage) OVER (ORDER BY r) AS to_stage,
      lead(users) OVER (ORDER BY r) AS to_users FROM u),
g AS (SELECT *, abs(from_users - to_users) AS gap,
      row_number() OVER (ORDER BY abs(from_users - to_users) DESC, r) AS rn FROM p WHERE to_stage IS NOT NULL),
i AS (SELECT count(*)::INTEGER AS stages, max(CASE WHEN stage = 'session_start' THEN users END) AS ssu,
      max(CASE WHEN stage = 'purchase' THEN users END) AS pu FROM u)
SELECT g.from_stage, g.to_stage, g.from_users, g.to_users, g.gap,
  CASE WHEN g.from_users = 0 THEN NULL ELSE g.gap / g.from_users END AS gap_rate, i.stages,
  i.ssu AS session_start_users, i.pu AS purchase_users
FROM i LEFT JOIN g ON g.rn = 1
"""

# The three 30-day breakdowns behind the driver and concentration lenses.
SOURCES_30_DAY_SQL = WINDOWS_30_SQL + """,
bd AS (
  SELECT 'channel_users' AS source, coalesce(c.name, p.name) AS name, coalesce(c.v, 0) AS value, coalesce(p.v, 0) AS previous
  FROM (SELECT channel AS name, count(DISTINCT user_id) AS v FROM published_sessions, w WHERE event_date BETWEEN cs AND ce GROUP BY 1) c
  FULL OUTER JOIN (SELECT channel AS name, count(DISTINCT user_id) AS v FROM published_sessions, w
                   WHERE event_date BETWEEN ps AND pe GROUP BY 1) p ON c.name = p.name
  UNION ALL
  SELECT 'channel_purchasers', coalesce(c.name, p.name), coalesce(c.v, 0), coalesce(p.v, 0)
  FROM (SELECT channel AS name, count(DISTINCT CASE WHEN purchased THEN user_id END) AS v FROM published_sessions, w
        WHERE event_date BETWEEN cs AND ce GROUP BY 1) c
  FULL OUTER JOIN (SELECT channel AS name, count(DISTINCT CASE WHEN purchased THEN user_id END) AS v FROM published_sessions, w
                   WHERE event_date BETWEEN ps AND pe GROUP BY 1) p ON c.name = p.name
  UNION ALL
  SELECT 'product_types', coalesce(c.name, p.name), coalesce(c.v, 0), coalesce(p.v, 0)
  FROM (SELECT product_type AS name, sum(revenue) AS v FROM published_products, w WHERE event_date BETWEEN cs AND ce GROUP BY 1) c
  FULL OUTER JOIN (SELECT product_type AS name, sum(revenue) AS v FROM published_products, w
                   WHERE event_date BETWEEN ps AND pe GROUP BY 1) p ON c.name = p.name)"""

CHANGE_DRIVERS_30_DAY_SQL = SOURCES_30_DAY_SQL + """,
f AS (SELECT source, coalesce(name, 'Unknown') AS name, value, previous FROM bd, w
      WHERE avail AND trim(coalesce(name, 'Unknown')) <> ''),
r AS (SELECT *, value - previous AS change,
      row_number() OVER (PARTITION BY source ORDER BY abs(value - previous) DESC, name) AS rank FROM f),
k AS (SELECT * FROM r WHERE rank <= 4)
SELECT source, rank::INTEGER AS rank, name, value, previous, change,
  100.0 * abs(change) / greatest(1, max(abs(change)) OVER (PARTITION BY source)) AS magnitude FROM k
"""

CONCENTRATION_30_DAY_SQL = SOURCES_30_DAY_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY value DESC, name ASC NULLS LAST) AS rn FROM bd),
a AS (SELECT source, max(CASE WHEN rn = 1 THEN name END) AS leader, max(CASE WHEN rn = 1 THEN value END) AS lv,
      sum(CASE WHEN rn <= 3 THEN value END) AS top3, sum(value) AS total, count(*) AS groups FROM r GROUP BY source),
d AS (SELECT 'product_types' AS source, coalesce(sum(revenue), 0) AS den FROM published_products, w WHERE event_date BETWEEN cs AND ce),
g AS (SELECT * FROM (VALUES ('channel_users'), ('channel_purchasers'), ('product_types')) AS t(source)),
j AS (SELECT g.source, a.leader, a.lv, a.top3, a.total, a.groups, coalesce(d.den, a.total)::DOUBLE AS den
      FROM g LEFT JOIN a USING (source) LEFT JOIN d USING (source))
SELECT source, leader, lv AS leader_value,
  CASE WHEN den IS NULL OR den <= 0 OR groups IS NULL THEN NULL ELSE coalesce(lv, 0) / den END AS leader_share,
  CASE WHEN den IS NULL OR den <= 0 OR groups IS NULL THEN NULL ELSE coalesce(top3, 0) / den END AS top3_share,
  CASE WHEN den IS NULL OR den <= 0 OR groups IS NULL THEN NULL ELSE coalesce(total, 0) / den END AS displayed_share,
  coalesce(groups, 0) AS groups FROM j
"""

LINEAR_GRID_30_DAY_SQL = WINDOWS_30_SQL + """,
k AS (SELECT (SELECT count(DISTINCT CASE WHEN purchased THEN user_id END) FROM published_sessions, w
              WHERE event_date BETWEEN cs AND ce) AS purchasers,
             (SELECT coalesce(sum(revenue), 0) FROM published_products, w WHERE event_date BETWEEN cs AND ce) AS prev),
c AS (SELECT product_type AS name, sum(revenue) AS v FROM published_products, w WHERE event_date BETWEEN cs AND ce GROUP BY 1),
p AS (SELECT product_type AS name, sum(revenue) AS v FROM published_products, w WHERE event_date BETWEEN ps AND pe GROUP BY 1),
bd AS (SELECT coalesce(c.name, p.name) AS name, coalesce(c.v, 0) AS value FROM c FULL OUTER JOIN p ON c.name = p.name),
lead_ AS (SELECT name, value FROM bd ORDER BY value DESC, name ASC NULLS LAST LIMIT 1),
kinds AS (SELECT 'purchasers' AS kind, NULL::VARCHAR AS leader, purchasers::DOUBLE AS base, purchasers::DOUBLE AS total FROM k
  UNION ALL SELECT 'revenue', NULL, prev::DOUBLE, prev::DOUBLE FROM k
  UNION ALL SELECT 'leader_revenue', (SELECT name FROM lead_), (SELECT value FROM lead_)::DOUBLE, prev::DOUBLE FROM k),
u AS (SELECT unnest(range(1, 31))::INTEGER AS uplift)
SELECT kind, uplift, leader, base, base * uplift / 100.0 AS increment, total, total + base * uplift / 100.0 AS new_total
FROM kinds, u
"""

CONVERSION_BY_CHANNEL_30_DAY_SQL = WINDOWS_30_SQL + """,
r AS (SELECT s.* FROM published_sessions s, w WHERE event_date BETWEEN cs AND ce),
a AS (SELECT channel AS driver, count(DISTINCT user_id) AS users,
      count(DISTINCT CASE WHEN purchased THEN user_id END) AS purchasers FROM r GROUP BY channel),
pr AS (SELECT channel AS driver, sum(revenue) AS item_revenue FROM published_products, w
       WHERE event_date BETWEEN cs AND ce GROUP BY channel),
bs AS (SELECT a.driver, a.users, least(greatest(0, a.purchasers), greatest(0, a.users))::DOUBLE AS base,
      coalesce(pr.item_revenue, 0) AS rev FROM a LEFT JOIN pr ON a.driver = pr.driver),
s AS (SELECT *, least(greatest(0, users)::DOUBLE, base * (1 + 10 / 100.0)) AS simulated FROM bs)
SELECT driver, users, base, simulated, CASE WHEN users = 0 THEN 0.0 ELSE simulated / users END AS rate,
  simulated - base AS incremental, CASE WHEN base = 0 THEN 0.0 ELSE (simulated - base) / base END AS relative,
  rev * CASE WHEN base = 0 THEN 0.0 ELSE (simulated - base) / base END AS extra_revenue FROM s
"""

TRUST_READINESS_7_DAY_SQL = """
WITH b AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM published_sessions),
r AS (SELECT s.* FROM published_sessions s, b WHERE event_date BETWEEN greatest(lo, hi - 6) AND hi),
k AS (SELECT coalesce(sum(events), 0) AS events, count(DISTINCT event_date) AS days, count(DISTINCT user_id) AS users,
      (SELECT count(*) FROM (SELECT DISTINCT user_id, session_id FROM r WHERE user_id IS NOT NULL AND session_id IS NOT NULL)) AS sessions,
      (SELECT count(*) FROM (SELECT DISTINCT country FROM r)) AS groups_inspected FROM r)
SELECT events, days, users, sessions, 'session-day-channel-device-country' AS grain, groups_inspected,
  CASE WHEN events > 0 AND days > 0 THEN 'qualified' ELSE 'blocked' END AS status FROM k
"""

SEGMENT_GAP_30_DAY_SQL = """
WITH ranked AS (""" + RANKED_SEGMENTS_30_DAY_SQL + """),
a AS (SELECT kind, arg_min(driver, rank) AS best, arg_min(rate, rank) AS best_rate, arg_max(driver, rank) AS worst,
      arg_max(rate, rank) AS worst_rate, count(*) AS eligible FROM ranked GROUP BY kind),
g AS (SELECT * FROM (VALUES ('conversion'), ('return')) AS t(kind))
SELECT g.kind, best, best_rate, worst, worst_rate, best_rate - worst_rate AS gap_pp, coalesce(eligible, 0) AS eligible
FROM g LEFT JOIN a USING (kind)
"""


def _page_breakdown_sql(page: str, name: str, value: str, table: str) -> str:
    """Current-versus-previous 30-day breakdown of one page as a SELECT (page, name, value, previous)."""
    def side(lo: str, hi: str) -> str:
        return (f"SELECT {name} AS name, {value} AS v FROM {table}, w "
                f"WHERE event_date BETWEEN {lo} AND {hi} GROUP BY 1")
    return (f"SELECT '{page}' AS page, coalesce(c.name, p.name) AS name, coalesce(c.v, 0) AS value, "
            f"coalesce(p.v, 0) AS previous FROM ({side('cs', 'ce')}) c FULL OUTER JOIN ({side('ps', 'pe')}) p "
            f"ON c.name = p.name")


FINDING_FACTS_30_DAY_SQL = WINDOWS_30_SQL + """,
md AS (SELECT device, user_id, CASE WHEN event_date BETWEEN cs AND ce THEN 'c' ELSE 'p' END AS win
       FROM published_sessions, w WHERE user_id IS NOT NULL AND (event_date BETWEEN cs AND ce OR event_date BETWEEN ps AND pe)
       GROUP BY device, user_id, win, event_date),
mu AS (SELECT device AS name, win, count(*) AS v FROM (SELECT device, user_id, win FROM md GROUP BY ALL HAVING count(*) > 1)
       GROUP BY device, win),
bd AS (""" + "\nUNION ALL ".join([
    _page_breakdown_sql("executive", "channel", "count(DISTINCT user_id)", "published_sessions"),
    _page_breakdown_sql("funnel", "device", "count(DISTINCT user_id)", "published_sessions"),
    _page_breakdown_sql("acquisition", "channel", "count(DISTINCT CASE WHEN purchased THEN user_id END)",
                        "published_sessions"),
    _page_breakdown_sql("products", "product_type", "sum(revenue)", "published_products"),
    _page_breakdown_sql("trust", "country", "sum(events)", "published_sessions"),
]) + """
  UNION ALL SELECT 'retention', coalesce(c.name, p.name), coalesce(c.v, 0), coalesce(p.v, 0)
  FROM (SELECT name, v FROM mu WHERE win = 'c') c FULL OUTER JOIN (SELECT name, v FROM mu WHERE win = 'p') p
  ON c.name = p.name),
pages AS (SELECT * FROM (VALUES ('executive'), ('funnel'), ('acquisition'), ('products'), ('retention'), ('trust')) AS t(page)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY page ORDER BY value DESC, name ASC NULLS LAST) AS rn FROM bd),
ctx AS (SELECT page, max(CASE WHEN rn = 1 THEN coalesce(name, 'Unknown') END) AS top_name,
        max(CASE WHEN rn = 1 THEN value END) AS top_value, sum(value) AS total FROM ranked GROUP BY page),
r AS (SELECT s.* FROM published_sessions s, w WHERE event_date BETWEEN cs AND ce),
ret AS (SELECT count(*) AS n FROM (SELECT user_id FROM r WHERE user_id IS NOT NULL GROUP BY user_id
        HAVING count(DISTINCT event_date) > 1)),
k AS (SELECT count(DISTINCT user_id) AS users, count(DISTINCT CASE WHEN purchased THEN user_id END) AS purchasers,
      coalesce(sum(events), 0) AS events, count(DISTINCT event_date) AS days FROM r),
gap AS (""" + STAGE_GAP_SQL.strip() + """)
SELECT pages.page, coalesce(ctx.top_name, 'N/A') AS top_driver,
  CASE WHEN coalesce(ctx.total, 0) = 0 THEN 0.0 ELSE ctx.top_value / ctx.total END AS top_share,
  CASE WHEN k.users = 0 THEN 0.0 ELSE k.purchasers / k.users END AS conversion,
  CASE WHEN k.users = 0 THEN 0.0 ELSE ret.n / k.users END AS return_rate, k.events, k.days,
  CASE WHEN pages.page = 'funnel' THEN gap.from_stage END AS leak_from,
  CASE WHEN pages.page = 'funnel' THEN gap.to_stage END AS leak_to
FROM pages LEFT JOIN ctx USING (page), k, ret, gap
"""
