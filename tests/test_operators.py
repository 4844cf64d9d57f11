"""Operator behaviour on tiny frames built here, including boundary and odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meridian.functions.scope import Scope, next_dimension
from meridian.functions.windows import Bounds, window_for
from meridian.operators import audit, lenses, metrics, pages

D = dt.date
TS = dt.datetime

EVENT_SCHEMA = ("event_date timestamp_ntz, user_id string, session_id bigint, event_name string, "
                "is_purchase boolean, transaction_id string, marketing_channel string, device string, country string")
ITEM_SCHEMA = EVENT_SCHEMA + ", item_revenue double, product_type string, item_name string, quantity bigint"
SESSION_SCHEMA = ("event_date date, user_id double, session_id bigint, channel string, device string, "
                  "country string, events bigint, purchased boolean, purchases bigint, revenue bigint")


def test_windows_follow_the_global_anchor():
    b = Bounds(D(2025, 3, 3), D(2025, 6, 2))
    w7 = window_for(b, "7")
    assert (w7.current_start, w7.previous_start, w7.previous_end, w7.comparison_available) == \
        (D(2025, 5, 27), D(2025, 5, 20), D(2025, 5, 26), True)
    w92 = window_for(b, 92)
    assert w92.current_start == D(2025, 3, 3) and not w92.comparison_available
    wall = window_for(b, "all")
    assert wall.previous_start is None and not wall.comparison_available
    empty = window_for(Bounds(None, None), "30")
    assert empty.current_start is None and not empty.comparison_available


def _sessions(spark, rows):
    return spark.createDataFrame(rows, SESSION_SCHEMA)


def test_empty_scope_gives_zeros_not_a_fallback(spark):
    s = _sessions(spark, [(D(2025, 1, d), 1.0, 1, "organic", "mobile", "X", 3, True, 1, 5) for d in range(1, 15)])
    w = window_for(Bounds(D(2025, 1, 1), D(2025, 1, 14)), "7")
    k = metrics.session_kpis(s, w, Scope(channel="nope"), ("current",)).first()
    assert all(k[m] == 0 for m in metrics.SESSION_KPIS)
    trend = pages.trend_daily(s, s, w, "executive", Scope(channel="nope")).collect()
    assert len(trend) == 7 and all(r["value"] == 0 for r in trend)


def test_session_kpis_per_user_rollup(spark):
    rows = [
        (D(2025, 1, 10), 1.0, 1, "a", "m", "X", 2, True, 1, 10),
        (D(2025, 1, 11), 1.0, 2, "a", "m", "X", 1, False, 0, 0),
        (D(2025, 1, 11), 1.0, 2, "a", "m", "X", 1, False, 0, 0),  # repeated row counts again in sums
        (D(2025, 1, 12), 2.0, None, "b", "m", "X", 4, None, 0, 0),
        (D(2025, 1, 12), None, 9, "b", "m", "X", 5, True, 2, 7),
    ]
    w = window_for(Bounds(D(2025, 1, 1), D(2025, 1, 14)), "7")
    k = metrics.session_kpis(_sessions(spark, rows), w, Scope(), ("current",)).first().asDict()
    assert k == {"window": "current", "users": 2, "sessions": 2, "purchasers": 1, "orders": 3, "revenue": 17,
                 "events": 13, "days": 3, "returning_users": 1}


def test_null_segment_never_matches_across_windows(spark):
    rows = [(D(2025, 1, 14), 1.0, 1, None, "m", "X", 1, False, 0, 0),
            (D(2025, 1, 5), 2.0, 1, None, "m", "X", 1, False, 0, 0),
            (D(2025, 1, 5), 3.0, 1, "gone", "m", "X", 1, False, 0, 0)]
    w = window_for(Bounds(D(2025, 1, 1), D(2025, 1, 14)), "7")
    out = pages.breakdown_segments(_sessions(spark, rows), w, "executive").collect()
    got = sorted((r["name"] or "", r["value"], r["previous"]) for r in out)
    assert got == [("", 0, 1), ("", 1, 0), ("gone", 0, 1)]


def test_drill_moves_the_dimension():
    assert next_dimension("executive", ()) == "channel"
    assert next_dimension("executive", (("channel", "a"),)) == "device"
    assert next_dimension("executive", (("channel", "a"), ("device", "b"), ("country", "c"))) == "country"
    assert next_dimension("trust", ()) == "country"


def _stages(spark, users):
    names = ["session_start", "view_item", "add_to_cart", "begin_checkout", "purchase"]
    return spark.createDataFrame([(i + 1, names[i], u) for i, u in enumerate(users)],
                                 "stage_rank int, stage string, users bigint")


@pytest.mark.parametrize("users, gap, rate", [((100, 55, 40), 45, 0.45), ((40, 100), 60, 1.5), ((0, 100), 100, None)])
def test_stage_gap(spark, users, gap, rate):
    r = lenses.stage_gap(_stages(spark, users)).first()
    assert r["gap"] == gap
    assert (r["gap_rate"] is None) if rate is None else r["gap_rate"] == pytest.approx(rate)


def test_stage_gap_needs_two_stages(spark):
    r = lenses.stage_gap(_stages(spark, (7,))).first()
    assert r["from_stage"] is None and r["stages"] == 1 and r["session_start_users"] == 7


def _series(spark, values, page="p"):
    return spark.createDataFrame([(page, D(2025, 1, i + 1), float(v)) for i, v in enumerate(values)],
                                 "page string, event_date date, value double")


def test_trend_stats(spark):
    r = lenses.trend_stats(_series(spark, (10, 15, 20)), ["p"]).first()
    assert (r["mean"], r["change"], r["points"], r["first"], r["last"]) == (15.0, 1.0, 3, 10.0, 20.0)
    assert lenses.trend_stats(_series(spark, (0, 5)), ["p"]).first()["change"] is None
    assert lenses.trend_stats(_series(spark, (5,)), ["p"]).first()["change"] is None
    none = lenses.trend_stats(_series(spark, (5,)), ["p", "q"]).where("page = 'q'").first()
    assert none["points"] == 0 and none["mean"] == 0 and none["change"] is None


def test_index_and_pct_change(spark):
    out = lenses.index_change(_series(spark, (4, 8, 0, 2)).drop("page")).orderBy("event_date").collect()
    assert [r["index100"] for r in out] == [100.0, 200.0, 0.0, 50.0]
    assert [r["pct_change"] for r in out] == [None, 100.0, -100.0, None]


def _breakdown(spark, rows, source="s"):
    return spark.createDataFrame([(source,) + r for r in rows], "source string, name string, value bigint, previous bigint")


def test_concentration_denominators(spark):
    bd = _breakdown(spark, [("a", 50, 0), ("b", 30, 0), ("c", 20, 0), ("d", 70, 0)])
    den = spark.createDataFrame([("s", 300)], "source string, D bigint")
    r = lenses.concentration(bd, den, ["s"]).first()
    assert r["leader"] == "d" and r["groups"] == 4
    assert r["displayed_share"] == pytest.approx(170 / 300) and r["top3_share"] == pytest.approx(150 / 300)
    no_den = spark.createDataFrame([], "source string, D bigint")
    assert lenses.concentration(bd, no_den, ["s"]).first()["displayed_share"] == pytest.approx(1.0)
    zero = spark.createDataFrame([("s", 0)], "source string, D bigint")
    assert lenses.concentration(bd, zero, ["s"]).first()["leader_share"] is None
    empty = lenses.concentration(bd.where("false"), no_den, ["s"]).first()
    assert empty["leader"] is None and empty["groups"] == 0 and empty["top3_share"] is None


def test_change_drivers_keep_zero_previous_and_need_comparison(spark):
    bd = _breakdown(spark, [("a", 10, 0), ("b", 5, 9), (None, 1, 0), ("  ", 50, 0), ("c", 3, 3), ("d", 2, 1)])
    out = lenses.change_drivers(bd, True).orderBy("rank").collect()
    assert [r["name"] for r in out] == ["a", "b", "Unknown", "d"]
    assert out[0]["magnitude"] == 100.0 and out[1]["magnitude"] == pytest.approx(40.0)
    assert lenses.change_drivers(bd, False).count() == 0


def test_eligibility_boundaries(spark):
    conv = spark.createDataFrame([
        ("a", 100, 5, 5.0), ("b", 99, 50, 50.5), ("c", 100, 4, 4.0), ("d", 200, 10, 5.0), (" ", 500, 50, 10.0),
        (None, 500, 50, 10.0)], "driver string, active_users bigint, purchasers bigint, conversion_pct double")
    ret = spark.createDataFrame([("m", 100, 30.0), ("t", 10, 90.0)],
                                "driver string, active_users bigint, return_pct double")
    out = lenses.rank_segments(conv, ret).collect()
    got = sorted((r["kind"], r["rank"], r["driver"]) for r in out)
    assert got == [("conversion", 1, "d"), ("conversion", 2, "a"), ("return", 1, "m")]
    gap = {r["kind"]: r for r in lenses.segment_gap(lenses.rank_segments(conv, ret)).collect()}
    assert gap["conversion"]["gap_pp"] == 0.0 and gap["return"]["eligible"] == 1


@pytest.mark.parametrize("users, count, u, rate, inc, rel", [
    (100, 95, 30, 1.0, 5.0, 5 / 95), (100, 50, 10, 0.55, 5.0, 0.1), (0, 0, 10, 0.0, 0.0, 0.0)])
def test_capped_scenario(spark, users, count, u, rate, inc, rel):
    df = spark.createDataFrame([(users, count)], "users bigint, c bigint")
    c = lenses.capped("c", "users", F.lit(u))
    r = df.select(c["rate"].alias("rate"), c["incremental"].alias("inc"), c["relative"].alias("rel")).first()
    assert r["rate"] == pytest.approx(rate) and r["inc"] == pytest.approx(inc) and r["rel"] == pytest.approx(rel)


def test_shares_and_top8(spark):
    bd = spark.createDataFrame([(f"s{i}", 10 - i, 1) for i in range(10)] + [(None, 0, 0)],
                               "name string, value bigint, previous bigint")
    w = window_for(Bounds(D(2025, 1, 1), D(2025, 3, 1)), "7")
    out = pages.breakdown_shares(bd, w).orderBy("rank").collect()
    assert len(out) == 8 and out[0]["name"] == "s0"
    assert sum(r["value"] for r in out) < 55 and out[0]["share"] == pytest.approx(100 * 10 / 55)
    assert out[0]["delta_pp"] == pytest.approx(100 * 10 / 55 - 10.0)


def test_scale_conf_sizes_partitions():
    from meridian.session import scale_conf
    conf = scale_conf(100 * 2**40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert int(scale_conf(10 * 2**20, 8)["spark.sql.shuffle.partitions"]) == 24


def test_window_metrics_tell_missing_ids_from_empty_ones(spark):
    # Made-up ids: an empty and a missing part look alike in joined texts only.
    ids = [("", "", None), (None, "", None), (None, None, None), ("", "x", None), (None, "x", True), ("a", "1", True), ("a", "1", False)]
    rows = spark.createDataFrame([(*i, dt.date(2025, 1, 1), 1, 2, 3, 1, 1) for i in ids], "user_id string, session_id string, purchased boolean, "
                                 "event_date date, purchases long, revenue long, events long, orders long, units long")
    got = {r["window_name"]: r for r in audit.window_metrics(rows, rows, dt.date(2025, 1, 1)).collect()}["last30"]
    assert (got["mart_rows"], got["users"], got["sessions"], got["concat_sessions"], got["purchasers"]) == (7, 2, 6, 3, 1)
    assert (got["summed_orders"], got["session_revenue"], got["events"], got["active_days"]) == (7, 14, 21, 1)
