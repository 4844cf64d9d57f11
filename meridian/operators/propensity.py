"""Chance of a purchase in the next 30 days, learned from one period and judged on the next."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.columns import is_true

HORIZON = 30
RECENT_DAYS = (7, 30)
STAGES = ("view_item", "add_to_cart", "begin_checkout")
CLIP = 1e-6


def user_features(events: DataFrame, cut: dt.date) -> DataFrame:
    """What is known of each user before ``cut``, and whether it purchases within 30 days from then on."""
    day = F.to_date("event_date")
    before, bought = day < F.lit(cut), is_true("is_purchase")
    counts = {"purchases": before & bought}
    for days in RECENT_DAYS:
        recent = before & (day >= F.lit(cut - dt.timedelta(days=days)))
        counts |= {f"events_{days}": recent, f"purchases_{days}": recent & bought}
        counts |= {f"{stage}_{days}": recent & (F.col("event_name") == stage) for stage in STAGES}
    until = F.lit(cut + dt.timedelta(days=HORIZON))
    users = events.where(F.col("user_id").isNotNull() & (day < until)).groupBy("user_id").agg(
        F.max(bought & ~before).alias("purchased"), F.datediff(F.lit(cut), F.max(F.when(before, day))).alias("idle"),
        *[F.count_if(rows).alias(name) for name, rows in counts.items()])
    return users.where("idle IS NOT NULL").select("user_id", "purchased", *[F.log1p(c).alias(c) for c in ("idle", *counts)])


def log_loss(score: Column) -> Column:
    p = F.least(F.greatest(score, F.lit(CLIP)), F.lit(1 - CLIP))
    return F.avg(-F.log(F.when(F.col("purchased"), p).otherwise(1 - p)))


def fit(train: DataFrame) -> dict[str, float]:
    """Weights of a logistic regression by feature, and its intercept; empty without both outcomes to learn from."""
    if train.select("purchased").distinct().count() < 2:
        return {}
    features = [c for c in train.columns if c not in ("user_id", "purchased")]
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(train).select(
        "features", F.col("purchased").cast("double").alias("label"))
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(rows)
    return {"intercept": float(model.intercept)} | dict(zip(features, map(float, model.coefficients)))


def predicted(weights: dict[str, float]) -> Column:
    terms = [F.lit(w) * F.col(c) for c, w in weights.items() if c != "intercept"]
    return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(weights["intercept"]))))


def calibration(scored: DataFrame) -> DataFrame:
    """Mean score and purchase rate of users by tenths of the score."""
    return scored.groupBy(F.floor(F.least("score", F.lit(0.999)) * 10).cast("int").alias("tenth")).agg(
        F.count(F.lit(1)).alias("users"), F.avg("score").alias("mean_score"), F.avg(F.col("purchased").cast("int")).alias("purchase_rate"))
