"""Random small session marts with nulls and repeated rows: Spark results equal a plain-Python brute force."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meridian.functions.scope import Scope
from meridian.functions.windows import Bounds, window_for
from meridian.operators import metrics, pages

SCHEMA = ("event_date date, user_id double, session_id bigint, channel string, device string, country string, "
          "events bigint, purchased boolean, purchases bigint, revenue bigint")
START = dt.date(2025, 1, 1)

row = st.tuples(
    st.integers(0, 20).map(lambda d: START + dt.timedelta(days=d)),
    st.sampled_from([1.0, 2.0, 3.0, None]),
    st.sampled_from([10, 11, None]),
    st.sampled_from(["a", "b", None]),
    st.sampled_from(["m", "d"]),
    st.just("X"),
    st.integers(1, 4),
    st.sampled_from([True, False, None]),
    st.integers(0, 2),
    st.integers(-5, 50),
)
tables = st.lists(row, min_size=1, max_size=40).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), max_size=5).map(lambda dup: rows + dup))  # repeated rows


def in_window(rows, start, end):
    return [] if start is None else [r for r in rows if start <= r[0] <= end]


def brute(rows):
    users = {r[1] for r in rows if r[1] is not None}
    days_by_user = {}
    for r in rows:
        if r[1] is not None:
            days_by_user.setdefault(r[1], set()).add(r[0])
    return {"users": len(users),
            "sessions": len({(r[1], r[2]) for r in rows if r[1] is not None and r[2] is not None}),
            "purchasers": len({r[1] for r in rows if r[1] is not None and r[7] is True}),
            "orders": sum(r[8] for r in rows), "revenue": sum(r[9] for r in rows), "events": sum(r[6] for r in rows),
            "days": len({r[0] for r in rows}), "returning_users": sum(1 for d in days_by_user.values() if len(d) > 1)}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables)
def test_window_kpis_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    lo, hi = min(r[0] for r in rows), max(r[0] for r in rows)
    w = window_for(Bounds(lo, hi), "7")
    got = {r["window"]: {k: v for k, v in r.asDict().items() if k != "window"}
           for r in metrics.session_kpis(df, w, Scope()).collect()}
    for which in ("current", "previous"):
        assert got[which] == brute(in_window(rows, *w.dates(which)))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables)
def test_breakdown_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    lo, hi = min(r[0] for r in rows), max(r[0] for r in rows)
    w = window_for(Bounds(lo, hi), "7")
    per = {}
    for which in ("current", "previous"):
        for r in in_window(rows, *w.dates(which)):
            per.setdefault(which, {}).setdefault(r[3], set())
            if r[1] is not None:
                per[which][r[3]].add(r[1])
    expected = []
    cur, prev = per.get("current", {}), per.get("previous", {})
    for name in set(cur) | set(prev):
        if name is None:
            expected += [(None, len(cur[None]), 0)] if None in cur else []
            expected += [(None, 0, len(prev[None]))] if None in prev else []
        else:
            expected.append((name, len(cur.get(name, ())), len(prev.get(name, ()))))
    got = [(r["name"], r["value"], r["previous"]) for r in pages.breakdown_segments(df, w, "executive").collect()]

    def key(x):
        return (x[0] is None, x[0] or "", x[1], x[2])

    assert sorted(got, key=key) == sorted(expected, key=key)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables)
def test_retention_trend_and_detail_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    lo, hi = min(r[0] for r in rows), max(r[0] for r in rows)
    w = window_for(Bounds(lo, hi), "7")
    cur = in_window(rows, *w.dates("current"))
    days = {}
    for r in cur:
        if r[1] is not None:
            days.setdefault(r[1], set()).add(r[0])
    qualified = {u for u, d in days.items() if len(d) > 1}
    start, end = w.dates("current")
    expected = []
    for i in range((end - start).days + 1):
        d = start + dt.timedelta(days=i)
        expected.append((d, sum(1 for u in qualified if d in days[u])))
    got = [(r["event_date"], r["value"]) for r in pages.trend_retention(df, w).orderBy("event_date").collect()]
    assert got == expected
    per = {}
    for r in cur:
        if r[1] is not None:
            per.setdefault(r[4], {}).setdefault(r[1], set()).add(r[0])
    want = {dev: (len(us), sum(1 for ds in us.values() if len(ds) > 1)) for dev, us in per.items()}
    got = {r["driver"]: (r["active_users"], r["returning_users"]) for r in pages.detail_retention(df, w).collect()}
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables)
def test_audience_detail_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    products = spark.createDataFrame(
        [(r[0], "t", "i", r[3], r[4], r[5], r[9], 1, 1) for r in rows],
        "event_date date, product_type string, item_name string, channel string, device string, country string, "
        "revenue bigint, units bigint, orders bigint")
    lo, hi = min(r[0] for r in rows), max(r[0] for r in rows)
    w = window_for(Bounds(lo, hi), "7")
    cur = in_window(rows, *w.dates("current"))
    want = {}
    for ch in {r[3] for r in cur}:
        seg = [r for r in cur if r[3] == ch]
        users = {r[1] for r in seg if r[1] is not None}
        buyers = {r[1] for r in seg if r[1] is not None and r[7] is True}
        revenue = 0 if ch is None else sum(r[9] for r in seg)
        want[ch] = (len(users), len({(r[1], r[2]) for r in seg if r[1] is not None and r[2] is not None}),
                    len(buyers), sum(r[8] for r in seg), None if not users else 100.0 * len(buyers) / len(users),
                    revenue)
    got = {r["driver"]: (r["active_users"], r["sessions"], r["purchasers"], r["purchase_records"],
                         r["conversion_pct"], r["item_revenue"])
           for r in pages.detail_audience(df, products, w, "executive").collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k][:4] == v[:4] and got[k][5] == v[5]
        assert (got[k][4] is None) if v[4] is None else abs(got[k][4] - v[4]) < 1e-9


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables)
def test_retention_breakdown_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    lo, hi = min(r[0] for r in rows), max(r[0] for r in rows)
    w = window_for(Bounds(lo, hi), "7")
    per = {}
    for which in ("current", "previous"):
        days = {}
        for r in in_window(rows, *w.dates(which)):
            if r[1] is not None:
                days.setdefault((r[4], r[1]), set()).add(r[0])
        counts = {}
        for (device, _), ds in days.items():
            if len(ds) > 1:
                counts[device] = counts.get(device, 0) + 1
        per[which] = counts
    names = set(per["current"]) | set(per["previous"])
    expected = sorted((n, per["current"].get(n, 0), per["previous"].get(n, 0)) for n in names)
    got = sorted((r["name"], r["value"], r["previous"]) for r in pages.breakdown_retention(df, w).collect())
    assert got == expected
