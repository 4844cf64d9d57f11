"""Job: item revenue per product type for the next four weeks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.frames import stored
from meridian.functions.windows import resolve_bounds
from meridian.operators import forecast
from meridian.session import run_folder
from meridian.sources.tables import Tables

COLUMNS = "product_type string, event_date date, phase string, actual double, baseline double, forecast double"


def demand_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast item revenue per product type for 28 days, with the 28 days before as a test of it.

    The model is kept only if its error over these is below that of repeating the last week;
    otherwise the forecast is that baseline.  ``out_dir``, by default a new folder, gets both errors,
    the revenue forecast and sold per type, and the model if it is kept.
    """
    items, out_dir = Tables(spark, data_dir).items, out_dir or run_folder(spark, "demand-forecast")
    last = resolve_bounds(items).hi
    if last is None:
        return spark.createDataFrame([], COLUMNS)
    scored, model = forecast.forecast_rows(stored(forecast.daily_sales(items), "daily-sales"), last)
    scored = stored(scored, "forecast-rows")
    errors = forecast.holdout_errors(scored).first()
    kept = errors["model"] is not None and errors["model"] < errors["baseline"]
    spark.createDataFrame([(errors["model"], errors["baseline"], kept)], "model_error double, baseline_error double, model_kept boolean").write.json(
        os.path.join(out_dir, "errors"))
    rows = scored.select("product_type", "event_date", "phase", "actual", "baseline", F.col("model" if kept else "baseline").alias("forecast"))
    rows.where("phase = 'holdout'").groupBy("product_type").agg(F.sum("forecast").alias("forecast"), F.sum("actual").alias("actual")).write.json(
        os.path.join(out_dir, "calibration"))
    if kept:
        model.write.parquet(os.path.join(out_dir, "model"))
    return rows
