"""Parameter variants (periods, windows, scopes, drill paths, pages) against a pandas brute force."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meridian.plans import kpis, pages

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def marts(sf01):
    s = pd.read_parquet(os.path.join(sf01, "published_sessions.parquet"))
    p = pd.read_parquet(os.path.join(sf01, "published_products.parquet"))
    s["event_date"] = pd.to_datetime(s["event_date"]).dt.date
    p["event_date"] = pd.to_datetime(p["event_date"]).dt.date
    return s, p


def window(s, period, which):
    lo, hi = s["event_date"].min(), s["event_date"].max()
    if period == "all":
        return (lo, hi) if which == "current" else (None, None)
    n = int(period)
    if which == "current":
        return max(lo, hi - (n - 1) * DAY), hi
    return hi - (2 * n - 1) * DAY, hi - n * DAY


def rows_in(df, start, end, scope=()):
    if start is None:
        return df.iloc[0:0]
    out = df[(df["event_date"] >= start) & (df["event_date"] <= end)]
    for dim, value in scope:
        out = out[out[dim] == value]
    return out


def brute_kpis(r):
    known = r[r["user_id"].notna()]
    days_per_user = known.groupby("user_id")["event_date"].nunique()
    pairs = known[known["session_id"].notna()][["user_id", "session_id"]].drop_duplicates()
    return {"users": known["user_id"].nunique(), "sessions": len(pairs),
            "purchasers": known[known["purchased"] == True]["user_id"].nunique(),
            "orders": int(r["purchases"].sum()), "revenue": int(r["revenue"].sum()), "events": int(r["events"].sum()),
            "days": r["event_date"].nunique(), "returning_users": int((days_per_user > 1).sum())}


@pytest.mark.parametrize("period, which, scope", [
    ("7", "current", ()), ("7", "previous", ()), ("30", "previous", ()), ("all", "current", ()),
    ("all", "previous", ()), ("30", "current", (("channel", "organic"),)),
    ("7", "current", (("channel", "organic"), ("device", "mobile"))), ("30", "current", (("country", "nowhere"),))])
def test_kpi_window_variants(spark, sf01, marts, period, which, scope):
    s, _ = marts
    got = kpis.kpi_window(spark, sf01, period, which, **dict(scope)).first().asDict()
    assert got == brute_kpis(rows_in(s, *window(s, period, which), scope))


def brute_breakdown(s, page, period, path):
    hierarchy = {"executive": ("channel", "device", "country"), "funnel": ("device", "channel", "country"),
                 "acquisition": ("channel", "country", "device"), "trust": ("country", "device", "channel")}[page]
    dim = hierarchy[min(len(path), 2)]
    out = {}
    for which in ("current", "previous"):
        r = rows_in(s, *window(s, period, which), path)
        if page in ("executive", "funnel"):
            v = r.groupby(dim, dropna=False)["user_id"].nunique()
        elif page == "acquisition":
            v = r.assign(u=r["user_id"].where(r["purchased"] == True)).groupby(dim, dropna=False)["u"].nunique()
        else:
            v = r.groupby(dim, dropna=False)["events"].sum()
        out[which] = {(None if pd.isna(k) else k): int(x) for k, x in v.items()}
    rows = []
    for name in set(out["current"]) | set(out["previous"]):
        if name is None:
            if None in out["current"]:
                rows.append((None, out["current"][None], 0))
            if None in out["previous"]:
                rows.append((None, 0, out["previous"][None]))
        else:
            rows.append((name, out["current"].get(name, 0), out["previous"].get(name, 0)))
    return sorted(rows, key=lambda x: (x[0] is None, x[0] or "", x[1], x[2]))


@pytest.mark.parametrize("page, period, path", [
    ("executive", "7", ()), ("funnel", "30", ()), ("acquisition", "30", ()), ("trust", "7", ()),
    ("executive", "30", (("channel", "organic"),)),
    ("acquisition", "30", (("channel", "organic"), ("country", "United Kingdom"))),
    ("trust", "30", (("country", "United Kingdom"), ("device", "mobile"), ("channel", "organic")))])
def test_breakdown_variants(spark, sf01, marts, page, period, path):
    s, _ = marts
    got = pages.breakdown_segments(spark, sf01, page, period, path=list(path)).collect()
    got = sorted(((r["name"], r["value"], r["previous"]) for r in got),
                 key=lambda x: (x[0] is None, x[0] or "", x[1], x[2]))
    assert got == brute_breakdown(s, page, period, path)


@pytest.mark.parametrize("page", ["executive", "funnel", "acquisition", "products", "trust"])
def test_trend_pages(spark, sf01, marts, page):
    s, p = marts
    start, end = window(s, "30", "current")
    r = rows_in(p if page == "products" else s, start, end)
    if page == "executive":
        v = r.groupby("event_date")["user_id"].nunique()
    elif page in ("funnel", "acquisition"):
        v = r[r["purchased"] == True].groupby("event_date")["user_id"].nunique()
    elif page == "trust":
        v = r.groupby("event_date")["events"].sum()
    else:
        v = r.groupby("event_date")["revenue"].sum()
    days = [start + i * DAY for i in range((end - start).days + 1)]
    expected = [(d, float(v.get(d, 0))) for d in days]
    got = [(r["event_date"], r["value"]) for r in pages.trend_daily(spark, sf01, page).orderBy("event_date").collect()]
    assert got == expected


def test_detail_retention_with_path(spark, sf01, marts):
    s, _ = marts
    r = rows_in(s, *window(s, "30", "current"), (("device", "mobile"),))
    r = r[r["user_id"].notna()]
    per = r.groupby(["country", "user_id"], dropna=False)["event_date"].nunique().reset_index()
    exp = {}
    for country, g in per.groupby("country", dropna=False):
        exp[None if pd.isna(country) else country] = (len(g), int((g["event_date"] > 1).sum()))
    got = {x["driver"]: (x["active_users"], x["returning_users"])
           for x in pages.detail_retention(spark, sf01, path=[("device", "mobile")]).collect()}
    assert got == exp


@pytest.mark.parametrize("dimension, period", [("channel", "7"), ("device", "30"), ("country", "30")])
def test_cards_by_segment_equal_scoped_cards(spark, sf01, marts, dimension, period):
    """One pass over all segments gives the same cards as one scoped job per segment."""
    s, _ = marts
    by = {(r["segment"], r["metric_id"]): (r["value"], r["previous"], r["delta"], r["direction"])
          for r in kpis.kpi_cards_by_segment(spark, sf01, dimension, period).collect()}
    segments = {k[0] for k in by}
    assert segments == set(s[dimension].dropna().unique()) | ({None} if s[dimension].isna().any() else set())
    for seg in sorted(x for x in segments if x is not None)[:4]:
        scoped = kpis.kpi_cards(spark, sf01, period, **{dimension: seg}).collect()
        for r in scoped:
            got = by[(seg, r["metric_id"])]
            assert got[:2] == pytest.approx((r["value"], r["previous"])) and got[3] == r["direction"]


def test_scope_matching_nothing_is_empty_everywhere(spark, sf01):
    """A scope without rows gives zeros and empty lists, never a fallback to unfiltered data."""
    from meridian.plans import lenses
    none = {"channel": "__none__"}
    ctx = pages.result_context(spark, sf01, **none).collect()
    assert len(ctx) == 1 and ctx[0]["top_driver"] == "N/A" and ctx[0]["top_share"] == 0.0
    assert ctx[0]["breakdown_total"] == 0 and ctx[0]["rows"] == 0
    assert pages.breakdown_shares(spark, sf01, **none).count() == 0
    assert pages.detail_audience(spark, sf01, **none).count() == 0
    assert pages.detail_products_top20(spark, sf01, **none).count() == 0
    assert tuple(lenses.lens_efficiency(spark, sf01, **none).first()) == (0.0, 0.0, 0.0, 0.0)
    cards = kpis.kpi_cards(spark, sf01, **none).collect()
    assert all(r["value"] == 0 and r["previous"] == 0 and r["delta"] is None for r in cards)
    trend = pages.trend_daily(spark, sf01, "trust", **none).collect()
    assert len(trend) == 30 and all(r["value"] == 0 for r in trend)


@pytest.mark.parametrize("period, channel", [("30", None), ("64", "organic"), ("all", None)])
def test_summary_of_all_pages_equals_the_single_parts(spark, sf01, period, channel):
    from meridian.functions.scope import PAGES, Scope
    from meridian.operators.page_summary import PageSummary
    from meridian.plans.context import Job
    job, scope = Job(spark, sf01), Scope(channel=channel)
    summary = PageSummary.of(job.t.sessions, job.t.products, job.window(period), scope)
    for page in PAGES:
        for part, single in ((summary.breakdown, pages.page_breakdown), (summary.trend, pages.page_trend)):
            assert sorted(map(str, part(page).collect())) == sorted(str(r) for r in single(job, page, period, scope).withColumn(
                "value", F.col("value").cast("double" if part == summary.trend else "bigint")).collect())
    for page in ("funnel", "retention"):
        rates = {r["driver"]: r.asDict() for r in summary.rates(page).collect()}
        for r in pages.page_detail(job, page, period, scope).collect():
            assert {k: v for k, v in r.asDict().items() if k in rates[r["driver"]]}.items() <= rates[r["driver"]].items()
