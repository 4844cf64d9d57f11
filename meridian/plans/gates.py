"""Jobs: quality gates, the manifest check, the severity roll-up and the audit evidence."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.frames import stored
from meridian.functions.windows import resolve_bounds
from meridian.operators import audit, gates
from meridian.plans import build
from meridian.plans.context import Job
from meridian.plans.files import fingerprints, inspect_schema
from meridian.session import run_folder
from meridian.sources import sinks
from meridian.sources.paths import exists

NEGATIVE_VALUES_SQL = """
SELECT 'sessions' AS mart, c AS "column", n AS negative_rows, n = 0 AS passed FROM (
  SELECT 'events' AS c, count(*) FILTER (WHERE events < 0) AS n FROM published_sessions
  UNION ALL SELECT 'purchases', count(*) FILTER (WHERE purchases < 0) FROM published_sessions
  UNION ALL SELECT 'revenue', count(*) FILTER (WHERE revenue < 0) FROM published_sessions)
UNION ALL
SELECT 'products', c, n, n = 0 FROM (
  SELECT 'revenue' AS c, count(*) FILTER (WHERE revenue < 0) AS n FROM published_products
  UNION ALL SELECT 'units', count(*) FILTER (WHERE units < 0) FROM published_products
  UNION ALL SELECT 'orders', count(*) FILTER (WHERE orders < 0) FROM published_products)
"""

SOURCE_VS_MART_SQL = """
WITH b AS (SELECT max(event_date) AS hi FROM published_sessions),
w AS (SELECT 'all' AS window_name, DATE '0001-01-01' AS s, DATE '9999-12-31' AS e FROM b
      UNION ALL SELECT 'last30', hi - 29, hi FROM b),
re AS (SELECT w.window_name, count(*) AS events, count(DISTINCT user_id) AS users,
  count(DISTINCT CASE WHEN is_purchase THEN user_id END) AS purchasers
  FROM event_facts f JOIN w ON f.event_date::DATE BETWEEN w.s AND w.e GROUP BY 1),
ri AS (SELECT w.window_name, round(sum(round(item_revenue::DECIMAL(38,10), 2)), 0) AS revenue
  FROM item_facts f JOIN w ON f.event_date::DATE BETWEEN w.s AND w.e WHERE is_purchase GROUP BY 1),
ms AS (SELECT w.window_name, sum(events) AS events, count(DISTINCT user_id) AS users,
  count(DISTINCT CASE WHEN purchased THEN user_id END) AS purchasers
  FROM published_sessions p JOIN w ON p.event_date BETWEEN w.s AND w.e GROUP BY 1),
mp AS (SELECT w.window_name, sum(revenue) AS revenue FROM published_products p JOIN w ON p.event_date BETWEEN w.s AND w.e GROUP BY 1),
l AS (SELECT w.window_name, 'events' AS metric, coalesce(re.events, 0)::DECIMAL(28,2) AS source_value, ms.events::DECIMAL(28,2) AS mart_value
      FROM w LEFT JOIN re USING (window_name) LEFT JOIN ms USING (window_name)
  UNION ALL SELECT w.window_name, 'users', coalesce(re.users, 0), coalesce(ms.users, 0)
      FROM w LEFT JOIN re USING (window_name) LEFT JOIN ms USING (window_name)
  UNION ALL SELECT w.window_name, 'purchasers', coalesce(re.purchasers, 0), coalesce(ms.purchasers, 0)
      FROM w LEFT JOIN re USING (window_name) LEFT JOIN ms USING (window_name)
  UNION ALL SELECT w.window_name, 'revenue', ri.revenue, mp.revenue
      FROM w LEFT JOIN ri USING (window_name) LEFT JOIN mp USING (window_name))
SELECT window_name, metric, source_value, mart_value, mart_value - source_value AS difference,
  coalesce(mart_value - source_value = 0, false) AS passed FROM l
"""

JOIN_FANOUT_SQL = """
WITH g AS (SELECT event_date::DATE AS d, user_id AS u, session_id AS s, coalesce(marketing_channel, 'Unknown') AS c,
  coalesce(device, 'Unknown') AS v, coalesce(country, 'Unknown') AS k FROM event_facts GROUP BY ALL),
r AS (SELECT event_date::DATE AS d, user_id AS u, session_id AS s, coalesce(marketing_channel, 'Unknown') AS c,
  coalesce(device, 'Unknown') AS v, coalesce(country, 'Unknown') AS k, sum(round(item_revenue::DECIMAL(38,10), 2)) AS rev
  FROM item_facts WHERE is_purchase GROUP BY ALL),
m AS (SELECT g.*, coalesce(r.rev, 0) AS rev FROM g LEFT JOIN r
  ON g.d = r.d AND g.u = r.u AND g.s = r.s AND g.c = r.c AND g.v = r.v AND g.k = r.k),
un AS (SELECT sum(rev) AS x FROM r WHERE NOT EXISTS (SELECT 1 FROM g
  WHERE g.d = r.d AND g.u = r.u AND g.s = r.s AND g.c = r.c AND g.v = r.v AND g.k = r.k)),
f AS (SELECT sum(round(item_revenue::DECIMAL(38,10), 2)) AS x FROM item_facts WHERE is_purchase)
SELECT (SELECT count(*) FROM g) AS event_groups, (SELECT count(*) FROM m) AS mart_rows, f.x AS fact_revenue,
  (SELECT sum(rev) FROM m) AS mart_revenue, un.x AS unmatched_revenue,
  (SELECT count(*) FROM g) = (SELECT count(*) FROM m)
  AND coalesce((SELECT sum(rev) FROM m), 0) + coalesce(un.x, 0) = coalesce(f.x, 0) AS passed
FROM f, un
"""

ADDITIVITY_30_DAY_SQL = """
WITH b AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM published_sessions),
s AS (SELECT p.* FROM published_sessions p, b WHERE event_date BETWEEN greatest(lo, hi - 29) AND hi),
p AS (SELECT p.* FROM published_products p, b WHERE event_date BETWEEN greatest(lo, hi - 29) AND hi),
tot AS (SELECT 'rows' AS metric_id, (SELECT sum(events) FROM s) AS total
  UNION ALL SELECT 'orders', (SELECT sum(purchases) FROM s) UNION ALL SELECT 'session_revenue', (SELECT sum(revenue) FROM s)
  UNION ALL SELECT 'users', (SELECT count(DISTINCT user_id) FROM s)
  UNION ALL SELECT 'purchasers', (SELECT count(DISTINCT CASE WHEN purchased THEN user_id END) FROM s)
  UNION ALL SELECT 'revenue', (SELECT sum(revenue) FROM p)),
ss AS (SELECT 'channel' AS dimension, channel AS seg, sum(events) AS e, sum(purchases) AS o, sum(revenue) AS r,
    count(DISTINCT user_id) AS u, count(DISTINCT CASE WHEN purchased THEN user_id END) AS pu FROM s GROUP BY channel
  UNION ALL SELECT 'device', device, sum(events), sum(purchases), sum(revenue), count(DISTINCT user_id),
    count(DISTINCT CASE WHEN purchased THEN user_id END) FROM s GROUP BY device
  UNION ALL SELECT 'country', country, sum(events), sum(purchases), sum(revenue), count(DISTINCT user_id),
    count(DISTINCT CASE WHEN purchased THEN user_id END) FROM s GROUP BY country),
sd AS (SELECT dimension, sum(e) AS e, sum(o) AS o, sum(r) AS r, sum(u) AS u, sum(pu) AS pu FROM ss GROUP BY dimension),
pd AS (SELECT 'channel' AS dimension, sum(r) AS r FROM (SELECT sum(revenue) AS r FROM p GROUP BY channel)
  UNION ALL SELECT 'device', sum(r) FROM (SELECT sum(revenue) AS r FROM p GROUP BY device)
  UNION ALL SELECT 'country', sum(r) FROM (SELECT sum(revenue) AS r FROM p GROUP BY country)),
seg AS (SELECT dimension, 'rows' AS metric_id, e AS segment_sum FROM sd UNION ALL SELECT dimension, 'orders', o FROM sd
  UNION ALL SELECT dimension, 'session_revenue', r FROM sd UNION ALL SELECT dimension, 'users', u FROM sd
  UNION ALL SELECT dimension, 'purchasers', pu FROM sd UNION ALL SELECT dimension, 'revenue', r FROM pd),
j AS (SELECT seg.metric_id, dimension, CASE m.kind WHEN 'additive' THEN 'equal' WHEN 'distinct' THEN 'at_least' END AS rule,
  coalesce(total, 0) AS total, coalesce(segment_sum, 0) AS segment_sum
  FROM seg JOIN tot USING (metric_id) LEFT JOIN metric_catalog m ON m.metric_id = seg.metric_id)
SELECT metric_id, dimension, rule, total, segment_sum,
  CASE rule WHEN 'equal' THEN segment_sum = total WHEN 'at_least' THEN segment_sum >= total ELSE false END AS passed FROM j
"""


def gate_negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """No count or money column of the marts may hold negative values."""
    job = Job(spark, data_dir)
    return gates.negative_values(job.t.sessions, job.t.products)


def gate_source_vs_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marts must reproduce the raw facts' totals for all history and the last 30 days."""
    job = Job(spark, data_dir)
    return gates.source_vs_mart(job.t.events, job.t.items, job.t.sessions, job.t.products, job.bounds.hi)


def gate_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attaching item revenue to session groups neither multiplies rows nor changes revenue."""
    job = Job(spark, data_dir)
    return gates.join_fanout(job.t.events, job.t.items)


def gate_additivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive metrics add up across segments; distinct counts are never below their total."""
    job = Job(spark, data_dir)
    return gates.additivity(job.t.sessions, job.t.products, job.t("metric_catalog"), job.window("30"))


def gate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gate reduced to one (check, severity, failed) row, evaluated on the cluster."""
    job = Job(spark, data_dir)
    t, hi = job.t, job.bounds.hi
    c = [
        gates.check_row(build.validate_build(spark, data_dir), "validate_build", "P1", F.count_if(~F.col("passed")) > 0),
        gates.check_row(build.recent_revenue(t.products), "validate_recent_revenue", "P1", ~F.bool_and("passed")),
        gates.check_row(gates.negative_values(t.sessions, t.products), "gate_negative_values", "P1",
                        F.count_if(~F.col("passed")) > 0),
        gates.check_row(gates.join_fanout(t.events, t.items), "gate_join_fanout", "P1", ~F.bool_and("passed")),
        gates.check_row(gates.source_vs_mart(t.events, t.items, t.sessions, t.products, hi), "gate_source_vs_mart",
                        "P1", F.count_if(~F.col("passed")) > 0),
        gates.check_row(gates.additivity(t.sessions, t.products, t("metric_catalog"), job.window("30")),
                        "gate_additivity", "P1", F.count_if(~F.col("passed")) > 0),
        gates.check_row(audit.grain_duplicates(t.sessions, audit.SESSION_GRAIN, "sessions").unionByName(
            audit.grain_duplicates(t.products, audit.PRODUCT_GRAIN, "products")), "audit_grain_duplicates", "P1",
            F.count_if(F.col("extra_rows") > 0) > 0),
        gates.check_row(audit.split_sessions(t.sessions), "audit_split_sessions", "P1",
                        F.count_if(F.coalesce(F.col("repeated_revenue_excess") != 0, F.lit(False))) > 0),
        gates.check_row(audit.cross_mart_revenue(audit.window_metrics(t.sessions, t.products, hi)),
                        "audit_cross_mart_revenue", "P1",
                        F.count_if(F.col("difference").isNull() | (F.col("difference") != 0)) > 0),
        gates.check_row(audit.segment_overlap(t.sessions, hi), "audit_segment_overlap", "P2",
                        F.count_if(F.col("excess_memberships") > 0) > 0),
        gates.check_row(audit.lagging_anchors(t.sessions, hi, "sessions").unionByName(
            audit.lagging_anchors(t.products, hi, "products")), "audit_lagging_anchors", "P2",
            F.count_if(F.col("lagging_scopes") > 0) > 0),
        gates.check_row(audit.identity_nulls(t.sessions), "audit_identity_nulls", "P2",
                        F.max(F.greatest("null_users", "null_sessions", "null_dates", "null_purchase_flags",
                                         "invalid_purchase_flags")) > 0),
    ]
    out = c[0]
    for f in c[1:]:
        out = out.unionByName(f)
    return out


def gate_rollup(spark: SparkSession, data_dir: str, evidence_path: str | None = None,
                fail: bool = False) -> DataFrame:
    """Roll every gate up by severity into one verdict: blocked, limited or publishable.

    The check results and the verdict are written to ``evidence_path`` as JSON lines, by
    default to a new folder below the shared checkpoint folder.  With ``fail=True`` a
    blocked verdict raises.
    """
    found = gate_checks(spark, data_dir)
    checks = spark.createDataFrame(found.collect(), found.schema)  # a dozen rows: no gate runs twice
    out = gates.rollup(checks)
    per = out.select("severity", F.col("checks").alias("severity_checks"), F.col("failed").alias("severity_failed"), "failed_checks", "verdict")
    sinks.write_json_lines(checks.join(F.broadcast(per), "severity", "left"), evidence_path or run_folder(spark, "gate-evidence"))
    if fail:
        blocked = out.where("severity = 'P1' AND verdict = 'blocked'").first()
        if blocked is not None:
            raise RuntimeError("publication blocked: " + ", ".join(blocked["failed_checks"]))
    return out


def audit_manifest(spark: SparkSession, data_dir: str, manifest_path: str | None = None) -> DataFrame:
    """Declared versus actual rows and bytes of each mart against a manifest document.

    Without ``manifest_path`` the manifest stored beside the marts is checked.  Only where
    there is none, it is first written by ``mart_manifest`` to the session's shared
    checkpoint folder, then read back and checked.
    """
    beside = os.path.join(data_dir, build.MANIFEST_FILE)
    if manifest_path is None and exists(spark, beside):
        manifest_path = beside
    if manifest_path is None:
        manifest_path = f"{run_folder(spark, 'mart-manifest')}.json"
        build.mart_manifest(spark, data_dir, manifest_path)
    doc = sinks.read_json_document(spark, manifest_path) or {"marts": {}}
    declared = [(m, v.get("rows"), v.get("bytes")) for m, v in doc.get("marts", {}).items()]
    decl = spark.createDataFrame(declared, "mart string, declared_rows bigint, declared_bytes bigint")
    actual = build.manifest_frame(spark, build.published_sources(spark, data_dir)).select(
        "mart", F.col("rows").alias("actual_rows"), F.col("bytes").alias("actual_bytes"))
    j = actual.join(decl, "mart", "left")
    return j.select("mart", "actual_rows", "declared_rows",
                    F.coalesce(F.col("actual_rows") == F.col("declared_rows"), F.lit(False)).alias("rows_match"),
                    F.coalesce(F.col("actual_bytes") == F.col("declared_bytes"), F.lit(False)).alias("bytes_match"))


def audit_evidence(spark: SparkSession, data_dir: str, evidence_path: str | None = None) -> DataFrame:
    """Run the whole audit as one evidence document: (section, payload) with one JSON row per result row.

    Rows are serialised to JSON on the executors.  The document is written as JSON lines to
    ``evidence_path`` or a new folder below the shared checkpoint folder.
    """
    job = Job(spark, data_dir)
    t, hi = job.t, job.bounds.hi
    sections = {
        "fingerprints": fingerprints(spark, data_dir, ("event_facts", "item_facts", "published_sessions",
                                                       "published_products")),
        "schemas": inspect_schema(spark, data_dir, ("event_facts", "item_facts", "published_sessions",
                                                    "published_products")),
        "bounds": audit.audit_bounds(t.sessions, t.products),
        "window_metrics": audit.window_metrics(t.sessions, t.products, hi),
        "segment_overlap": audit.segment_overlap(t.sessions, hi),
        "grain_duplicates": audit.grain_duplicates(t.sessions, audit.SESSION_GRAIN, "sessions").unionByName(
            audit.grain_duplicates(t.products, audit.PRODUCT_GRAIN, "products")),
        "split_sessions": audit.split_sessions(t.sessions),
        "identity_nulls": audit.identity_nulls(t.sessions),
        "revenue_without_flag": audit.revenue_without_flag(t.sessions),
        "lagging_anchors": audit.lagging_anchors(t.sessions, hi, "sessions").unionByName(
            audit.lagging_anchors(t.products, hi, "products")),
        "anchor_examples": audit.anchor_examples(t.sessions, t.products, hi),
        "empty_scope": audit.empty_scope(t.sessions),
        "scopes_without_products": audit.scopes_without_products(t.sessions, t.products),
        "anchor_difference": audit.anchor_difference(t.products, resolve_bounds(t.products).hi, hi),
        "raw_recompute": audit.raw_recompute(t.events, t.items, hi),
        "join_fanout": gates.join_fanout(t.events, t.items),
        "manifest": audit_manifest(spark, data_dir),
        "findings": gate_rollup(spark, data_dir),
    }
    # one evidence row per result row: no section is gathered into a single task
    frames = [df.select(F.lit(name).alias("section"),
                        F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("payload"))
              for name, df in sections.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    evidence = stored(out, "audit-rows")
    sinks.write_json_lines(evidence, evidence_path or run_folder(spark, "audit-evidence"))
    return evidence
