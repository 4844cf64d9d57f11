"""Audiences from bitmaps against distinct counts of session rows."""

import datetime as dt
import tempfile

import pytest

from meridian.operators.audiences import AudienceStore, daily_audiences
from meridian.plans import audiences, kpis


@pytest.fixture(scope="module")
def store(spark, sf01):
    path = tempfile.mkdtemp(prefix="audiences-")
    audiences.audience_users(spark, sf01, store_path=path).count()
    return path


@pytest.mark.parametrize("period", ["7", "30", "64", "all"])
def test_users_of_any_period_equal_the_session_mart(spark, sf01, store, period):
    users = {(r["dimension"], r["name"]): r["users"] for r in audiences.audience_users(spark, "/not/read", period, store, update=False).collect()}
    assert users["all", ""] == kpis.kpi_window(spark, sf01, period=period).first()["users"]
    assert users["channel", "organic"] == kpis.kpi_window(spark, sf01, period=period, channel="organic").first()["users"]


def test_days_can_be_added_and_restated(spark):
    def sessions(*rows):
        return spark.createDataFrame([(dt.date(2025, 3, day), user, channel, "d", None) for day, user, channel in rows],
                                     "event_date date, user_id string, channel string, device string, country string")

    store = AudienceStore(spark, tempfile.mkdtemp(prefix="audiences-"))
    store.add(sessions((1, "a", "x"), (1, "b", "y"), (2, "a", "y"), (2, None, "z")))
    store.add(sessions((3, "c", "x"), (2, "b", "y"), (2, "b", "y")))
    numbers = {r["user_id"]: r["number"] for r in spark.read.parquet(store.numbers_path).collect()}
    assert sorted(numbers.values()) == [1, 2, 3] and numbers["c"] == 3

    def users(period):
        days = store.days()
        return {(r["dimension"], r["name"]): r["users"] for r in audiences.audiences.audience_users(days, audiences._window(days, period)).collect()}

    assert users("all") == {("all", ""): 3, ("channel", "x"): 2, ("channel", "y"): 1, ("device", "d"): 3, ("country", "Unknown"): 3}
    assert users("2") == {("all", ""): 2, ("channel", "x"): 1, ("channel", "y"): 1, ("device", "d"): 2, ("country", "Unknown"): 2}
    days = store.days()
    pairs = {(r["name_a"], r["name_b"]): (r["shared"], r["share_of_smaller"]) for r in audiences.audiences.audience_overlap(days, audiences._window(days, "all")).collect()}
    assert pairs == {("x", "Unknown"): (2, 1.0), ("y", "Unknown"): (1, 1.0), ("x", "d"): (2, 1.0), ("y", "d"): (1, 1.0), ("Unknown", "d"): (3, 1.0)}


def test_bitmaps_are_made_where_they_stay(spark):
    day = dt.date(2025, 3, 1)
    sessions = spark.createDataFrame([(day, "a", "x", "d", None)] * 2 + [(day, None, "z", "d", None)] * 2 + [(None, "a", "y", None, None)],
                                     "event_date date, user_id string, channel string, device string, country string")
    made = daily_audiences(sessions, spark.createDataFrame([("a", 1)], "user_id string, number long"))
    plan = made._jdf.queryExecution().executedPlan().toString()
    assert "bitmap_construct_agg" in plan and "Exchange" not in plan[:plan.index("Generate")]
    counted = made.selectExpr("event_date", "dimension", "name", "bucket", "bitmap_count(users) AS users").collect()
    assert sorted(map(str, map(tuple, counted))) == sorted(map(str, [
        *[(day, dimension, name, 1, 1) for dimension, name in (("all", ""), ("channel", "x"), ("device", "d"), ("country", "Unknown"))],
        *[(day, dimension, name, None, 0) for dimension, name in (("all", ""), ("channel", "z"), ("device", "d"), ("country", "Unknown"))],
        *[(None, dimension, name, 1, 1) for dimension, name in (("all", ""), ("channel", "y"), ("device", "Unknown"), ("country", "Unknown"))]]))
