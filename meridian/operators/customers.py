"""Customer questions over the facts: orders, acquisition cohorts, channel credit and ordered journeys.

Steps that look some days back or ahead group a user's rows by stretches of that many
days and copy those that look, or those looked for, into the stretch beside their own.  So
every answer is found inside one group, in one shuffle, and a user with a tenth of all rows
is spread over many groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.columns import MONEY_SUM, UNKNOWN, is_true, money, ratio
from meridian.functions.frames import with_row
from meridian.operators.history import JOURNEY_STAGES, stage_rank

NOT_SET = "(not set)"


def _usable_order() -> Column:
    return F.col("transaction_id").isNotNull() & (F.col("transaction_id") != NOT_SET)


def _order_rows(events: DataFrame, items: DataFrame) -> DataFrame:
    """Purchases, sale lines and refund lines in one shape."""
    purchases = events.where(is_true("is_purchase")).select(
        "transaction_id", "user_id", F.col("event_date").alias("purchased_at"), F.lit(False).alias("sale"), F.lit(False).alias("refund"),
        F.lit(None).cast(MONEY_SUM).alias("amount"))
    sale, refund = is_true("is_purchase"), F.coalesce(F.col("event_name") == "refund", F.lit(False))
    lines = items.where(sale | refund).select(
        "transaction_id", "user_id", F.lit(None).cast(events.schema["event_date"].dataType).alias("purchased_at"), sale.alias("sale"),
        refund.alias("refund"), money("item_revenue").cast(MONEY_SUM).alias("amount"))
    return purchases.unionByName(lines)


def order_reconciliation(events: DataFrame, items: DataFrame) -> DataFrame:
    """One row per transaction with its purchases, lines and money, and whether it is one certain order.

    ``status`` is the first that applies: no_event, no_items, identity (not exactly one
    known user), refired (purchased at several times), certified.
    """
    buyer = F.when(F.col("sale") | F.col("purchased_at").isNotNull(), F.col("user_id"))
    orders = _order_rows(events, items).where(_usable_order()).groupBy("transaction_id").agg(
        F.count_distinct("purchased_at").alias("purchase_times"), F.count_distinct(buyer).alias("users"),
        F.count_if("sale").alias("lines"),
        *[F.coalesce(F.sum(F.when(F.col(kind), F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias(name)
          for kind, name in (("sale", "revenue"), ("refund", "refunded"))])
    status = (F.when(F.col("purchase_times") == 0, "no_event").when(F.col("lines") == 0, "no_items")
              .when(F.col("users") != 1, "identity").when(F.col("purchase_times") > 1, "refired").otherwise("certified"))
    return orders.withColumn("status", status)


def rows_without_order(events: DataFrame, items: DataFrame) -> DataFrame:
    """Purchases and sale lines whose transaction id is missing or a placeholder: how many, and their revenue."""
    rows = _order_rows(events, items).where(~F.coalesce(_usable_order(), F.lit(False)) & (F.col("sale") | ~F.col("refund")))
    return rows.groupBy(F.when(F.col("sale"), "sale line").otherwise("purchase").alias("kind")).agg(
        F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))


def cohort_retention(raw: DataFrame) -> DataFrame:
    """Of the visitors acquired in each complete week, how many are active in it and in each later one.

    A visitor is acquired on the first day with a row of session number 1; those without
    such a row were acquired before the data begin and are left out.
    """
    days = raw.select(F.col("user_pseudo_id").alias("visitor"), F.to_date("event_date", "yyyyMMdd").alias("day"), F.coalesce(F.exists(
        "event_params", lambda p: (p["key"] == "ga_session_number") & (p["value"]["int_value"] == 1)), F.lit(False)).alias("first_session"))
    span = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    week = F.date_trunc("week", "day").cast("date")
    weeks = days.where("visitor IS NOT NULL AND day IS NOT NULL").groupBy("visitor", week.alias("week")).agg(
        F.min(F.when(F.col("first_session"), F.col("day"))).alias("day"))
    # A visitor has one row a week here, so its group is small however many events it has.
    acquired = F.min(week).over(Window.partitionBy("visitor"))
    active = (weeks.withColumn("cohort_week", acquired).where("week >= cohort_week")
              .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users")))
    sizes = active.where("week = cohort_week").select("cohort_week", F.col("active_users").alias("cohort_users"))
    last = F.date_sub(F.date_trunc("week", F.date_add("hi", 1)).cast("date"), 7)
    grid = with_row(sizes, span).where((F.col("cohort_week") >= F.col("lo")) & (F.col("cohort_week") <= last)).select(
        "cohort_week", "cohort_users", F.explode(F.sequence("cohort_week", last, F.expr("INTERVAL 7 DAYS"))).alias("week"))
    users = F.coalesce("active_users", F.lit(0))
    return grid.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"), "cohort_users",
        users.alias("active_users"), ratio(users, "cohort_users").alias("retention"))


def _stretch(time: str, days: int) -> Column:
    """Number of the stretch of ``days`` days that a time lies in."""
    return F.floor(F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")) / days)


def _days(days: int) -> Column:
    return F.make_dt_interval(F.lit(days))


def channel_attribution(events: DataFrame, items: DataFrame, lookback: int = 30) -> DataFrame:
    """Revenue and buyers per channel when each sale goes to its first, its last or equally to all touched channels.

    A touch is an event with a channel by the same user, at most ``lookback`` days before
    the sale.  Sales without one go to 'Unknown'.
    """
    touches = events.where("user_id IS NOT NULL AND marketing_channel IS NOT NULL AND event_date IS NOT NULL").select(
        "user_id", F.col("marketing_channel").alias("channel"), _stretch("event_date", lookback).alias("stretch"), F.col("event_date").alias("at"))
    sales = items.where(is_true("is_purchase")).groupBy("user_id", F.col("event_date").alias("sold_at")).agg(
        F.sum(F.coalesce(money("item_revenue"), F.lit(0))).alias("value"))
    # A lookback starts in the stretch before that of its sale.  Sales are few, so they are copied into both, not the touches.
    # Each asks every channel touched there; at equal times a lookback's start sorts before the touches, and its sale after them.
    stretch = _stretch("sold_at", lookback)
    asked = sales.select("user_id", "sold_at", F.inline(F.array(
        F.struct((stretch - 1).alias("stretch"), (F.col("sold_at") - _days(lookback)).alias("at"), F.lit(-1).alias("side")),
        F.struct(stretch.alias("stretch"), F.col("sold_at").alias("at"), F.lit(1).alias("side"))))).join(
            touches.select("user_id", "channel", "stretch").distinct(), ["user_id", "stretch"])
    rows = touches.withColumn("side", F.lit(0)).unionByName(asked, allowMissingColumns=True).withColumn(
        "touch", F.when(F.col("side") == 0, F.col("at")))
    group = Window.partitionBy("user_id", "channel", "stretch").orderBy("at", "side")
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before, after = (F.expr(f"{beside}(touch) IGNORE NULLS").over(group) for beside in ("lag", "lead"))
    found = (rows.withColumns({"before": before, "after": after, "earliest": F.min("touch").over(whole), "latest": F.max("touch").over(whole)})
             .where("side < 0 AND after IS NOT NULL OR side > 0 AND before IS NOT NULL")
             .select("user_id", "sold_at", "channel", F.when(F.col("side") < 0, F.col("after")).otherwise(F.col("earliest")).alias("first"),
                     F.when(F.col("side") < 0, F.col("latest")).otherwise(F.col("before")).alias("last")))
    credited = found.groupBy("user_id", "sold_at").agg(
        F.array(F.min(F.struct("first", "channel"))["channel"]).alias("first"),
        F.array(F.min(F.struct(F.col("sold_at") - F.col("last"), "channel"))["channel"]).alias("last"),
        F.collect_set("channel").alias("linear"))
    models = F.array(*[F.struct(F.lit(model).alias("model"), F.coalesce(model, F.array(F.lit(UNKNOWN))).alias("channels"))
                       for model in ("first", "last", "linear")])
    shares = (sales.join(credited, ["user_id", "sold_at"], "left").select("user_id", "value", F.explode(models).alias("m"))
              .select("user_id", F.col("m.model").alias("model"), (F.col("value").cast("double") / F.size("m.channels")).alias("share"),
                      F.explode("m.channels").alias("channel")))
    return shares.groupBy("model", "channel").agg(F.sum("share").alias("revenue"), F.count_distinct("user_id").alias("buyers"))


def ordered_journeys(events: DataFrame, window: int = 7) -> DataFrame:
    """How far each user gets from a session start towards a purchase, in order and within ``window`` days.

    One row per user with its deepest journey, the earliest of several: ``depth``, the
    ``stage`` reached, ``started_at`` and the earliest time that stage can be ``reached_at``.
    """
    rows = (events.where(F.col("user_id").isNotNull() & F.col("event_name").isin(*JOURNEY_STAGES))
            .select("user_id", stage_rank().alias("depth"), F.col("event_date").alias("at")).distinct())
    stretch = _stretch("at", window)
    # Later stages also stand in the stretch before their own, where journeys that reach them may have started.
    rows = rows.select("*", F.explode(F.when(F.col("depth") == 1, F.array(stretch)).otherwise(F.array(stretch, stretch - 1))).alias("stretch"))
    from_here = Window.partitionBy("user_id", "stretch").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    deepest = len(JOURNEY_STAGES)
    rows = rows.withColumns({f"to_{k}": F.min(F.when(F.col("depth") == k, F.col("at"))).over(from_here) for k in range(2, deepest + 1)})
    # Earliest arrival at stage k by way of one more stage before it, until all stages from the second on are passed.
    for back in range(1, deepest - 1):
        rows = rows.withColumns({f"to_{k}": F.min(F.when(F.col("depth") == k - back, F.col(f"to_{k}"))).over(from_here)
                                 for k in range(back + 2, deepest + 1)})
    reached = F.struct(F.lit(-1).alias("rank"), F.col("at").alias("started_at"), F.col("at").alias("reached_at"))
    for k in range(2, deepest + 1):
        reached = F.when(F.col(f"to_{k}") <= F.col("at") + _days(window),
                         F.struct(F.lit(-k).alias("rank"), F.col("at").alias("started_at"), F.col(f"to_{k}").alias("reached_at"))).otherwise(reached)
    best = rows.where("depth = 1").groupBy("user_id").agg(F.min(reached).alias("best"))
    depth = -F.col("best.rank")
    return best.select("user_id", depth.alias("depth"), F.element_at(F.array(*[F.lit(s) for s in JOURNEY_STAGES]), depth).alias("stage"),
                       "best.started_at", "best.reached_at")
