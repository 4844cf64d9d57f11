"""Jobs: orders, acquisition cohorts, channel credit, ordered journeys and the chance of a purchase."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.windows import resolve_bounds
from meridian.operators import customers, propensity
from meridian.session import run_folder
from meridian.sources import export, sinks
from meridian.sources.tables import Tables, table_path

ORDER_STATUS_SQL = """
WITH p AS (SELECT transaction_id, count(DISTINCT event_date) AS purchase_times FROM event_facts WHERE is_purchase GROUP BY 1),
l AS (SELECT transaction_id, count(*) FILTER (WHERE is_purchase) AS lines,
  sum(round(item_revenue::DECIMAL(38,10), 2)) FILTER (WHERE is_purchase) AS revenue,
  sum(round(item_revenue::DECIMAL(38,10), 2)) FILTER (WHERE event_name = 'refund') AS refunded
  FROM item_facts WHERE is_purchase OR event_name = 'refund' GROUP BY 1),
u AS (SELECT transaction_id, count(DISTINCT user_id) AS users FROM (SELECT transaction_id, user_id FROM event_facts WHERE is_purchase
  UNION ALL SELECT transaction_id, user_id FROM item_facts WHERE is_purchase) GROUP BY 1),
j AS (SELECT transaction_id, coalesce(purchase_times, 0) AS purchase_times, coalesce(users, 0) AS users, coalesce(lines, 0) AS lines,
  coalesce(revenue, 0) AS revenue, coalesce(refunded, 0) AS refunded
  FROM p FULL JOIN l USING (transaction_id) LEFT JOIN u USING (transaction_id) WHERE transaction_id <> '(not set)')
SELECT *, CASE WHEN purchase_times = 0 THEN 'no_event' WHEN lines = 0 THEN 'no_items' WHEN users <> 1 THEN 'identity'
  WHEN purchase_times > 1 THEN 'refired' ELSE 'certified' END AS status FROM j
"""

WEEKLY_COHORTS_SQL = """
WITH d AS (SELECT user_pseudo_id AS u, strptime(event_date, '%Y%m%d')::DATE AS d, len(list_filter(event_params,
  lambda p: p.key = 'ga_session_number' AND p.value.int_value = 1)) > 0 AS fresh FROM web_export),
b AS (SELECT min(d) AS lo, max(d) AS hi FROM d),
wk AS (SELECT DISTINCT date_trunc('week', d)::DATE AS w FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d FROM b), b
  WHERE date_trunc('week', d) >= lo AND date_trunc('week', d) + INTERVAL 6 DAY <= hi),
a AS (SELECT u, date_trunc('week', min(d))::DATE AS c FROM d WHERE fresh AND u IS NOT NULL GROUP BY u),
n AS (SELECT c, count(*) AS cohort_users FROM a WHERE c IN (SELECT w FROM wk) GROUP BY c),
r AS (SELECT c, date_trunc('week', d)::DATE AS w, count(DISTINCT u) AS active FROM a JOIN d USING (u) GROUP BY 1, 2)
SELECT n.c AS cohort_week, (datediff('day', n.c, wk.w) / 7)::INTEGER AS week_number, cohort_users, coalesce(active, 0) AS active_users,
  coalesce(active, 0) / cohort_users AS retention
FROM n JOIN wk ON wk.w >= n.c LEFT JOIN r ON r.c = n.c AND r.w = wk.w
"""

CHANNEL_CREDIT_30_DAY_SQL = """
WITH s AS (SELECT row_number() OVER () AS id, user_id, event_date AS t, coalesce(round(item_revenue::DECIMAL(38,10), 2), 0)::DOUBLE AS v
  FROM item_facts WHERE is_purchase),
h AS (SELECT DISTINCT id, marketing_channel AS c, e.event_date AS touch FROM s JOIN event_facts e ON e.user_id = s.user_id
  AND e.event_date BETWEEN t - INTERVAL 30 DAY AND t WHERE marketing_channel IS NOT NULL),
k AS (SELECT 'first' AS model, id, c, 1.0 AS part FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY touch, c) AS n FROM h) WHERE n = 1
  UNION ALL SELECT 'last', id, c, 1.0 FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY touch DESC, c) AS n FROM h) WHERE n = 1
  UNION ALL SELECT 'linear', id, c, 1.0 / count(*) OVER (PARTITION BY id) FROM (SELECT DISTINCT id, c FROM h)
  UNION ALL SELECT m, id, 'Unknown', 1.0 FROM s, (VALUES ('first'), ('last'), ('linear')) AS x(m) WHERE id NOT IN (SELECT id FROM h))
SELECT model, c AS channel, sum(v * part) AS revenue, count(DISTINCT user_id) AS buyers FROM k JOIN s USING (id) GROUP BY 1, 2
"""

SEVEN_DAY_JOURNEYS_SQL = """
WITH e AS (SELECT DISTINCT user_id AS u, event_name AS n, event_date AS t FROM event_facts WHERE user_id IS NOT NULL),
j1 AS (SELECT u, t AS s, t AS r FROM e WHERE n = 'session_start'),
j2 AS (SELECT j.u, s, min(t) AS r FROM j1 j JOIN e ON e.u = j.u AND n = 'view_item' AND t BETWEEN r AND s + INTERVAL 7 DAY GROUP BY 1, 2),
j3 AS (SELECT j.u, s, min(t) AS r FROM j2 j JOIN e ON e.u = j.u AND n = 'add_to_cart' AND t BETWEEN r AND s + INTERVAL 7 DAY GROUP BY 1, 2),
j4 AS (SELECT j.u, s, min(t) AS r FROM j3 j JOIN e ON e.u = j.u AND n = 'begin_checkout' AND t BETWEEN r AND s + INTERVAL 7 DAY GROUP BY 1, 2),
j5 AS (SELECT j.u, s, min(t) AS r FROM j4 j JOIN e ON e.u = j.u AND n = 'purchase' AND t BETWEEN r AND s + INTERVAL 7 DAY GROUP BY 1, 2),
a AS (SELECT 1 AS depth, 'session_start' AS stage, * FROM j1 UNION ALL SELECT 2, 'view_item', * FROM j2 UNION ALL
  SELECT 3, 'add_to_cart', * FROM j3 UNION ALL SELECT 4, 'begin_checkout', * FROM j4 UNION ALL SELECT 5, 'purchase', * FROM j5)
SELECT u AS user_id, depth, stage, s AS started_at, r AS reached_at
FROM (SELECT *, row_number() OVER (PARTITION BY u ORDER BY depth DESC, s) AS k FROM a) WHERE k = 1
"""


def order_reconciliation(spark: SparkSession, data_dir: str, set_aside_path: str | None = None) -> DataFrame:
    """Every transaction of the event and item facts with its money and whether it is one certain order.

    The number and revenue of purchases and sale lines without a usable transaction id are
    written to ``set_aside_path``, by default a new folder below the shared checkpoint folder.
    """
    t = Tables(spark, data_dir)
    customers.rows_without_order(t.events, t.items).write.parquet(set_aside_path or run_folder(spark, "rows-without-order"))
    return customers.order_reconciliation(t.events, t.items)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly acquisition cohorts of the raw export and how many of their visitors come back in each later week."""
    return customers.cohort_retention(export.read_export(spark, table_path(data_dir, "web_export")))


def channel_attribution(spark: SparkSession, data_dir: str, lookback=30) -> DataFrame:
    """Item revenue credited to channels by first, last and equal share of the touches before each sale."""
    t = Tables(spark, data_dir)
    return customers.channel_attribution(t.events, t.items, int(lookback))


def ordered_journeys(spark: SparkSession, data_dir: str, window=7, out_path: str | None = None) -> DataFrame:
    """Each user's deepest journey from session start to purchase, in order and within some days, as a written table.

    The table goes to ``out_path``, by default a new folder below the shared checkpoint folder.
    """
    path = out_path or run_folder(spark, "journeys")
    customers.ordered_journeys(Tables(spark, data_dir).events, int(window)).write.parquet(path)
    return spark.read.parquet(path)


def purchase_propensity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each known user's chance to purchase in the last 30 days, by a model trained on the 30 days before.

    If the model's log loss on these users is not below that of the training rate alone,
    the rate is their score.  ``out_dir``, by default a new folder below the shared checkpoint
    folder, gets ``model.json`` (the model kept and both losses), ``users`` and ``calibration``.
    """
    events, folder = Tables(spark, data_dir).events, out_dir or run_folder(spark, "purchase-propensity")
    last = resolve_bounds(events).hi
    if last is None:
        return spark.createDataFrame([], "user_id string, purchased boolean, baseline double, score double")
    for name, back in (("training", 59), ("holdout", 29)):
        propensity.user_features(events, last - dt.timedelta(days=back)).write.parquet(f"{folder}/features/{name}")
    train, holdout = (spark.read.parquet(f"{folder}/features/{name}") for name in ("training", "holdout"))
    baseline = train.agg(F.coalesce(F.avg(F.col("purchased").cast("int")), F.lit(0.0))).first()[0]
    weights = propensity.fit(train)
    score = propensity.predicted(weights) if weights else F.lit(baseline)
    loss = holdout.agg(propensity.log_loss(score).alias("model"), propensity.log_loss(F.lit(baseline)).alias("baseline")).first().asDict()
    better = bool(weights) and loss["model"] is not None and loss["model"] < loss["baseline"]
    sinks.write_json_document(spark, {"kept": "model" if better else "baseline", "holdout_log_loss": loss, "baseline": baseline,
                                      "weights": weights if better else {}}, f"{folder}/model.json")
    holdout.select("user_id", "purchased", F.lit(baseline).alias("baseline"), (score if better else F.lit(baseline)).alias("score")).write.parquet(
        f"{folder}/users")
    users = spark.read.parquet(f"{folder}/users")
    propensity.calibration(users).write.parquet(f"{folder}/calibration")
    return users
