"""Distinct users of all segments and days from one pass over a fact or mart.

Distinct counts of different segments cannot be derived from one another, but they can
share a scan: every row is counted for the whole and for each of its segments, reduced
at once to one row per segment, user and day.  What is left of a user then fits one
small group, from which all totals follow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.columns import zero_if_null

WHOLE = "all"


def segment_reach(rows: DataFrame, segments: dict[str, Column], bought: Column, measures: dict[str, tuple[Column, Callable[[str], Column]]],
                  by: tuple = ()) -> DataFrame:
    """Users, purchasers and returning users of every segment, over all days and on each day.

    ``rows`` has event_date and user_id; ``segments`` maps a dimension to its column.  Returns
    for each combination of ``by``, dimension and name one row with a null ``event_date`` for
    all days, and one for each day with rows: ``users``, ``purchasers`` (users with a row
    that ``bought``), ``returning_users`` (users with more than one day in the segment),
    ``user_groups`` and ``returning_groups`` (the same with all rows without a user as one
    more), ``days`` and the measures, each given as a column with ``sum``, ``min`` or ``max``.  The whole has dimension ``all`` and a null name.
    """
    names = [F.struct(F.lit(WHOLE).alias("dimension"), F.lit(None).cast("string").alias("name")),
             *[F.struct(F.lit(d).alias("dimension"), c.cast("string").alias("name")) for d, c in segments.items()]]
    placed = rows.select(*by, "user_id", F.to_date("event_date").alias("event_date"), bought.cast("int").alias("bought"),
                         *[c.alias(name) for name, (c, _) in measures.items()], F.inline(F.array(*names)))
    segment = [*by, "dimension", "name"]
    measured = [combine(name).alias(name) for name, (_, combine) in measures.items()]
    days = placed.groupBy(*segment, "user_id", "event_date").agg(F.max("bought").alias("bought"), *measured)
    user = Window.partitionBy(*segment, "user_id")  # one row per day
    days = days.withColumns({"active_days": F.count("*").over(user), "ever_bought": F.max("bought").over(user),
                             "first": F.col("event_date") == F.min("event_date").over(user)})
    known, returns = F.col("user_id").isNotNull(), F.col("active_days") > 1
    counts = {"users": (known, known), "purchasers": (known & (F.col("ever_bought") == 1), known & (F.col("bought") == 1)),
              "returning_users": (known & returns, known & returns), "user_groups": (F.lit(True), F.lit(True)), "returning_groups": (returns, returns)}
    # A user counts once for all days, on the first of them, and once for each day.
    daily = days.groupBy(*segment, "event_date").agg(
        *[F.count_if(F.col("first") & whole).alias(f"whole_{name}") for name, (whole, _) in counts.items()],
        *[F.count_if(day).alias(name) for name, (_, day) in counts.items()], *measured)
    both = daily.withColumn("shown", F.explode(F.array(F.lit(True), F.lit(False))))
    of_day = F.col("shown")
    return both.groupBy(*segment, F.when(of_day, F.col("event_date")).alias("event_date")).agg(
        *[F.sum(F.when(of_day, F.col(name)).otherwise(F.col(f"whole_{name}"))).alias(name) for name in counts],
        F.count("*").alias("days"), *measured)


def over_all_days(reach: DataFrame, dimension: str) -> DataFrame:
    return reach.where((F.col("dimension") == dimension) & F.col("event_date").isNull())


def each_day(reach: DataFrame, dimension: str = WHOLE) -> DataFrame:
    return reach.where((F.col("dimension") == dimension) & F.col("event_date").isNotNull())


def whole(reach: DataFrame, *names: str) -> DataFrame:
    """One row with the named counts of the whole, 0 where there are no rows."""
    return over_all_days(reach, WHOLE).agg(*[zero_if_null(F.max(name)).alias(name) for name in names])
