"""Demand forecast: values worked out by hand on made-up sales, and what holds for any data."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meridian.operators import forecast
from meridian.plans.forecast import demand_forecast

LAST = dt.date(2025, 6, 1)


def sales(spark, revenue, days=112):
    rows = [("toys", LAST - dt.timedelta(days=i), float(revenue(LAST - dt.timedelta(days=i)))) for i in range(days)]
    return spark.createDataFrame([r for r in rows if r[2]], "product_type string, event_date date, revenue double")


def test_a_pattern_of_the_week_is_learned_and_repeated(spark):
    scored, model = forecast.forecast_rows(sales(spark, lambda day: 70 if day.weekday() == 5 else 7), LAST)
    rows = scored.collect()
    assert len(rows) == 56 and {r["phase"] for r in rows} == {"holdout", "future"}
    for r in rows:
        expected = 70 if r["event_date"].weekday() == 5 else 7
        assert (r["model"], r["baseline"]) == (pytest.approx(expected), expected)
        assert r["actual"] == (expected if r["event_date"] <= LAST else None)
    assert model.count() == 14


def test_holdout_sales_do_not_change_the_holdout_prediction(spark):
    def predicted(late):
        rows = forecast.forecast_rows(sales(spark, lambda day: late if day > LAST - dt.timedelta(days=28) else day.day % 5), LAST)[0]
        return {r["event_date"]: (r["model"], r["baseline"]) for r in rows.where("phase = 'holdout'").collect()}
    assert predicted(0) == predicted(1000)


def test_forecast_is_never_worse_than_its_baseline(spark, sf01):
    out = tempfile.mkdtemp(prefix="forecast-")
    rows = demand_forecast(spark, sf01, os.path.join(out, "run"))
    held = rows.where("phase = 'holdout'").agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))), F.avg(F.abs(F.col("baseline") - F.col("actual")))).first()
    kept = spark.read.json(os.path.join(out, "run", "errors")).first()
    assert held[0] <= held[1] and kept["model_kept"] == (kept["model_error"] < kept["baseline_error"]) == os.path.exists(os.path.join(out, "run", "model"))
    types = rows.select("product_type").distinct().count()
    assert rows.count() == types * 56 and spark.read.json(os.path.join(out, "run", "calibration")).count() == types
