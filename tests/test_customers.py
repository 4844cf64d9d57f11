"""Customer jobs, page results and releases on small rows made up for these tests, with values worked out by hand."""

import datetime as dt
import json
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from meridian.operators import customers, propensity
from meridian.plans import customers as jobs
from meridian.plans import lenses, pages

EVENT = ("event_date timestamp_ntz, user_id string, session_id long, event_name string, is_purchase boolean, transaction_id string, "
         "marketing_channel string, device string, country string")
ITEM = EVENT + ", item_revenue double, product_type string, item_name string, quantity long"


def at(day, hour=0, micro=0):
    return dt.datetime(2025, 3, 1, hour, 0, 0, micro) + dt.timedelta(days=day)


def events(spark, *rows):
    """Events given as (time, user, name, transaction, channel)."""
    return spark.createDataFrame([(t, u, 1, n, n == "purchase", tx, c, None, None) for t, u, n, tx, c in rows], EVENT)


def items(spark, *rows):
    """Item lines given as (time, user, name, transaction, revenue)."""
    return spark.createDataFrame([(t, u, 1, n, n == "purchase", tx, None, None, None, r, "type", "item", 1) for t, u, n, tx, r in rows], ITEM)


def test_order_status_is_the_first_that_applies(spark):
    e = events(spark, *[(at(1), "u", "purchase", tx, None) for tx in ("ok", "ok", "twice", "two users", "no items", "(not set)", None)],
               (at(1, 1), "u", "purchase", "twice", None))
    i = items(spark, (at(1), "u", "purchase", "ok", 1.005), (at(1), "u", "purchase", "ok", None), (at(2), None, "refund", "ok", -0.5),
              (at(1), "u", "purchase", "twice", 2.0), (at(1), "v", "purchase", "two users", 3.0), (at(1), "u", "purchase", "no event", 4.0),
              (at(1), "u", "purchase", None, 5.0), (at(3), "u", "refund", "only refund", -6.0), (at(1), "u", "add_to_cart", "ok", 9.0))
    got = {r["transaction_id"]: (r["purchase_times"], r["users"], r["lines"], float(r["revenue"]), float(r["refunded"]), r["status"])
           for r in customers.order_reconciliation(e, i).collect()}
    assert got == {"ok": (1, 1, 2, 1.01, -0.5, "certified"), "twice": (2, 1, 1, 2.0, 0.0, "refired"), "two users": (1, 2, 1, 3.0, 0.0, "identity"),
                   "no items": (1, 1, 0, 0.0, 0.0, "no_items"), "no event": (0, 1, 1, 4.0, 0.0, "no_event"),
                   "only refund": (0, 0, 0, 0.0, -6.0, "no_event")}
    aside = {r["kind"]: (r["row_count"], float(r["revenue"])) for r in customers.rows_without_order(e, i).collect()}
    assert aside == {"purchase": (2, 0.0), "sale line": (1, 5.0)}


def test_channels_share_a_sale_within_the_lookback(spark):
    e = events(spark, (at(0, 5), "u", "view_item", None, "edge"), (at(0, 4), "u", "view_item", None, "too early"), (at(10), "u", "view_item", None, "b"),
               (at(10), "u", "view_item", None, "a"), (at(30, 5), "u", "view_item", None, "b"), (at(30, 6), "u", "view_item", None, "too late"))
    i = items(spark, (at(30, 5), "u", "purchase", "t", 9.0), (at(30, 5), None, "purchase", "s", 1.0), (at(30, 5), "w", "purchase", "r", None))
    got = {(r["model"], r["channel"]): (round(r["revenue"], 9), r["buyers"]) for r in customers.channel_attribution(e, i).collect()}
    unknown = {(m, "Unknown"): (1.0, 1) for m in ("first", "last", "linear")}
    assert got == unknown | {("first", "edge"): (9.0, 1), ("last", "b"): (9.0, 1), **{("linear", c): (3.0, 1) for c in ("edge", "a", "b")}}


def test_channel_credit_of_repeated_and_missing_times_and_users(spark):
    e = events(spark, *[(at(31, 2), "u", "view_item", None, "a")] * 2, (at(30, 1), "u", "view_item", None, "b"), (at(29), "u", "view_item", None, "c"),
               (None, "u", "view_item", None, "no time"), (at(31), None, "view_item", None, "no user"), (at(31), "u", "view_item", None, None))
    i = items(spark, *[(at(31, 1), "u", "purchase", "t", 4.0)] * 2, (at(59), "u", "purchase", "t", 6.0), (None, "u", "purchase", "t", 1.0),
              (at(31), None, "purchase", "t", 2.0), (at(90), "u", "purchase", "t", None))
    got = {(r["model"], r["channel"]): (round(r["revenue"], 9), r["buyers"]) for r in customers.channel_attribution(e, i).collect()}
    assert got == {**{(m, "Unknown"): (3.0, 1) for m in ("first", "last", "linear")}, ("first", "c"): (14.0, 1), ("last", "b"): (8.0, 1),
                   ("last", "a"): (6.0, 1), ("linear", "a"): (2.0, 1), ("linear", "b"): (6.0, 1), ("linear", "c"): (6.0, 1)}


def test_channel_credit_sends_each_event_once_to_be_sorted_once(spark):
    credit = customers.channel_attribution(events(spark, (at(1), "u", "view_item", None, "a")), items(spark, (at(1), "u", "purchase", "t", 1.0)))
    plan = credit._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") == 1
    touches = plan.split("Union\n")[1].split("Scan ")[0]
    assert "Generate" not in touches and "Exchange" not in touches


def test_journeys_follow_the_stages_in_order(spark):
    rows = [(at(0), "late", "session_start"), (at(7), "late", "view_item"), (at(7, 0, 1), "late", "add_to_cart"),
            (at(1), "same time", "session_start"), (at(1), "same time", "view_item"), (at(1), "same time", "add_to_cart"),
            (at(2), "wrong order", "add_to_cart"), (at(2, 1), "wrong order", "session_start"), (at(2, 2), "wrong order", "begin_checkout"),
            (at(0), "no start", "purchase"), (at(5), None, "session_start"),
            *[(at(6, h), "whole", n) for h, n in enumerate(("session_start", "session_start", "view_item", "add_to_cart", "begin_checkout", "purchase"))]]
    got = {r["user_id"]: tuple(r)[1:] for r in customers.ordered_journeys(events(spark, *[(*r, None, None) for r in rows * 2])).collect()}
    assert got == {"late": (2, "view_item", at(0), at(7)), "same time": (3, "add_to_cart", at(1), at(1)),
                   "wrong order": (1, "session_start", at(2, 1), at(2, 1)), "whole": (5, "purchase", at(6), at(6, 5))}


def test_purchase_model_is_kept_only_if_it_beats_the_rate(spark, sf01):
    out = os.path.join(tempfile.mkdtemp(prefix="meridian-propensity-"), "run")
    users = jobs.purchase_propensity(spark, sf01, out)
    loss = users.agg(propensity.log_loss(F.col("score")).alias("score"), propensity.log_loss(F.col("baseline")).alias("baseline")).first()
    assert loss["score"] <= loss["baseline"] and users.count() == users.select("user_id").distinct().count() > 0
    report = json.load(open(f"{out}/model.json"))
    assert math.isclose(report["holdout_log_loss"]["baseline"], loss["baseline"])
    assert spark.read.parquet(f"{out}/calibration").agg(F.sum("users")).first()[0] == users.count()
    assert propensity.fit(spark.read.parquet(f"{out}/features/training").where("NOT purchased")) == {}


@pytest.mark.parametrize("page, single", [("executive", pages.detail_audience), ("products", pages.detail_products_top20), ("retention", pages.detail_retention)])
def test_page_result_holds_the_single_results(spark, sf01, page, single):
    result = pages.page_result(spark, sf01, page=page, channel="organic").collect()
    parts = {part: {} for part in ("metrics", "trend", "breakdown", "detail", "context")}
    for r in result:
        parts[r["part"]].setdefault(r["ord"], {})[r["field"]] = r["text"] if r["value"] is None else r["value"]
    assert all(sorted(rows) == list(range(1, len(rows) + 1)) for rows in parts.values())
    assert (len(parts["metrics"]), len(parts["trend"]), len(parts["context"])) == (10, 30, 1)
    args = {"page": page} if page == "executive" else {}
    expected = [r.asDict() for r in single(spark, sf01, channel="organic", **args).collect()]
    key = "product" if page == "products" else "driver"
    order = "revenue" if page == "products" else "active_users"
    assert {(r[key], r.get("category")): r for r in parts["detail"].values()} == {(r[key], r.get("category")): r for r in expected}
    assert [r[order] for r in parts["detail"].values()] == sorted((r[order] for r in expected), reverse=True)
    few = pages.page_result(spark, sf01, page=page, channel="organic", sort=key, descending=False, rows=1).where("part = 'detail'").collect()
    assert {r["text"] for r in few if r["field"] == key} == {min(r[key] for r in expected)}


def test_page_lenses_equal_the_single_lenses(spark, sf01):
    got = {r["page"]: r for r in lenses.page_lenses(spark, sf01).collect()}
    for r in lenses.lens_trend_stats(spark, sf01).collect():
        assert (got[r["page"]]["mean"], got[r["page"]]["change"]) == pytest.approx((r["mean"], r["change"]))
    best = {r["kind"]: r for r in lenses.lens_segment_gap(spark, sf01).collect()}
    assert got["acquisition"]["best"] == best["conversion"]["best"] and got["retention"]["gap_pp"] == pytest.approx(best["return"]["gap_pp"])
    grid = {(r["kind"], r["uplift"]): r["incremental"] for r in lenses.scenario_capped_grid(spark, sf01).collect()}
    assert (got["executive"]["gain"], got["retention"]["gain"]) == pytest.approx((grid["conversion", 10], grid["return", 10]))
    assert got["trust"]["gain"] is None


def parts_of(spark, folder, **options):
    """A page's answer as {(part, row, field): value}."""
    return {(r["part"], r["ord"], r["field"]): r["value"] if r["text"] is None else r["text"] for r in pages.page_result(spark, folder, **options).collect()}


@pytest.mark.parametrize("page", ["executive", "funnel", "acquisition", "products", "retention", "trust"])
def test_a_drill_path_filters_every_part_as_scope_does(spark, sf01, page):
    drilled, scoped = parts_of(spark, sf01, page=page, path=[("channel", "organic")]), parts_of(spark, sf01, page=page, channel="organic")
    whole = parts_of(spark, sf01, page=page)
    for part in ("metrics", "trend") + (("breakdown", "detail") if page == "products" else ()):
        own = {k: v for k, v in drilled.items() if k[0] == part}
        assert own == {k: v for k, v in scoped.items() if k[0] == part} != {k: v for k, v in whole.items() if k[0] == part}


def test_previous_total_needs_a_whole_previous_window(spark, sf01):
    partial, full = pages.result_context(spark, sf01, period="64").first(), pages.result_context(spark, sf01, period="30").first()
    assert not partial["comparison_available"] and partial["previous_breakdown_total"] == 0 and full["previous_breakdown_total"] > 0
