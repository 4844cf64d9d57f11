"""The static six-page dashboard document built from the facts.

Each fact is read for a summary that has one row per segment and day, or per product, and
once more for the distinct sessions and purchases.  Every part of the document comes from
these.  The document is one tidy DataFrame ``(page, slot, ord, name, value, previous,
detail)`` so it can be written once as JSON.  ``previous`` is always null: full-history
figures have no comparison window.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import Window as SW
from pyspark.sql import functions as F

from meridian.functions.columns import MONEY_SUM, is_true, money, pct, ratio, round_half_up, unknown
from meridian.functions.frames import stored, with_row
from meridian.functions.scope import PAGES
from meridian.operators.history import JOURNEY_STAGES, sale_lines
from meridian.operators.reach import WHOLE, each_day, over_all_days, segment_reach

DIMENSIONS = {"channel": "marketing_channel", "device": "device", "country": "country"}
TOP_COUNTRIES, LISTED_COUNTRIES, TOP_PRODUCTS = 12, 20, 20
LIMITATIONS = ("Figures cover the period of the facts only. Users are devices or browsers, not people, and segments overlap, so their users "
               "do not add up. Revenue is that of item lines with a purchase.")


def event_summary(events: DataFrame) -> DataFrame:
    """Reach of every channel, device, country and event name on every day and over all of them."""
    segments = {**{d: unknown(c) for d, c in DIMENSIONS.items()}, "event": F.col("event_name")}
    named = {f"named_{d}": (F.col(c).isNotNull().cast("long"), F.sum) for d, c in DIMENSIONS.items()}
    times = {"first_time": (F.col("event_date"), F.min), "last_time": (F.col("event_date"), F.max)}
    return segment_reach(events, segments, is_true("is_purchase"), {"events": (F.lit(1).cast("long"), F.sum), **named, **times})


def distinct_keys(events: DataFrame, midpoint: dt.datetime | None) -> DataFrame:
    """One row: distinct sessions, purchases, and users and purchases before and after the midpoint, from one pass."""
    late = F.col("event_date") >= F.lit(midpoint.isoformat() if midpoint else None).cast("timestamp_ntz")
    session = F.concat(F.coalesce("user_id", F.lit("")), F.lit("-"), F.coalesce(F.col("session_id").cast("string"), F.lit("")))
    keys = {"sessions": session, "users": F.col("user_id"), "purchases": F.when(is_true("is_purchase"), F.col("transaction_id"))}
    rows = events.select(late.alias("late"), F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), c.alias("key")) for k, c in keys.items()])))
    once = rows.where("key IS NOT NULL").groupBy("kind", "key").agg(F.max("late").alias("after"), F.max(~F.col("late")).alias("before"))
    of = F.col("kind")
    return once.agg(F.count_if(of == "sessions").alias("sessions"), F.count_if(of == "purchases").alias("purchases"),
                    *[F.count_if((of == kind) & F.col(half)).alias(f"{name}_{kind}")
                      for half, name in (("before", "previous"), ("after", "current")) for kind in ("users", "purchases")])


def product_summary(items: DataFrame) -> DataFrame:
    """Revenue, units and distinct orders of each product over all sale lines."""
    return sale_lines(items).groupBy(F.col("item_name").alias("product"), unknown("product_type").alias("category")).agg(
        F.sum(money("item_revenue")).cast(MONEY_SUM).alias("revenue"), F.sum("quantity").alias("units"), F.count_distinct("transaction_id").alias("orders"))


def _tidy(df: DataFrame, page: str, slot: str, name: str, value: str, order=None) -> DataFrame:
    order = order or [F.col(value).desc_nulls_last(), F.col(name).asc_nulls_last()]
    # each slot holds one row per segment, day or product (never raw rows), so ordering it is cheap
    w = SW.orderBy(*order)
    return df.select(
        F.lit(page).alias("page"), F.lit(slot).alias("slot"), F.row_number().over(w).cast("int").alias("ord"),
        F.col(name).cast("string").alias("name"), F.col(value).cast("double").alias("value"),
        F.lit(None).cast("double").alias("previous"),
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("detail"))


def _metrics(kpis: DataFrame, page: str, names) -> DataFrame:
    long = kpis.select(F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).cast("double").alias("value"))
                                           for n in names])).alias("m")).select("m.*")
    pos = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("name"))
    return _tidy(long, page, "metrics", "name", "value", [pos])


def _filters(reach: DataFrame) -> DataFrame:
    """Values to filter by: all channels and devices, and the countries with most events; missing values are none."""
    lists = []
    for d in DIMENSIONS:
        values = over_all_days(reach, d).where(f"named_{d} > 0").select(F.lit(d).alias("kind"), F.col("name").alias("value"), F.col(f"named_{d}").alias("events"))
        lists.append(values.orderBy(F.desc("events"), "value").limit(LISTED_COUNTRIES) if d == "country" else values)
    return reduce(DataFrame.unionByName, lists)


def dashboard_payload(events: DataFrame, items: DataFrame, source: str = "event and item facts") -> DataFrame:
    """All six pages, each with metrics, trend, breakdown and detail, and what holds for the whole document.

    ``ord`` is unique within a slot.  The slot ``meta`` of page ``document`` has source,
    period, build date, rows and limitations.
    """
    reach, products = stored(event_summary(events), "event-summary"), stored(product_summary(items), "product-summary")
    times = over_all_days(reach, WHOLE).agg(F.min("first_time"), F.max("last_time")).first()
    midpoint = times[0] + (times[1] - times[0]) // 2 if times[0] else None
    keys = stored(distinct_keys(events, midpoint), "distinct-keys")
    total = over_all_days(reach, WHOLE).agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in (
        "events", "users", "purchasers", "user_groups", "returning_groups", "days")], F.to_date(F.min("first_time")).alias("start"),
        F.to_date(F.max("last_time")).alias("end"))
    kpis = with_row(with_row(total, keys), products.agg(F.sum("revenue").alias("revenue"))).withColumns({
        "conversion": ratio("purchasers", "users"), "coverage_days": F.datediff("end", "start") + 1, "groups": F.col("user_groups"),
        "multi_day": F.col("returning_groups"), "repeat_rate": ratio("returning_groups", "user_groups", None)})

    def segments(dimension: str) -> DataFrame:
        share = round_half_up(pct("purchasers", "users"), 2)
        return over_all_days(reach, dimension).select("name", F.col("users").alias("value"), "purchasers", share.alias("share"))

    channels, devices = segments("channel"), segments("device")
    countries = segments("country").drop("share").orderBy(F.desc("value"), "name").limit(TOP_COUNTRIES)
    stages = with_row(over_all_days(reach, "event").where(F.col("name").isin(*JOURNEY_STAGES)), kpis.select(F.col("users").alias("all_users")))
    journey = stages.select(F.array_position(F.array(*map(F.lit, JOURNEY_STAGES)), F.col("name")).cast("int").alias("stage_rank"), F.col("name").alias("stage"),
                            "users", round_half_up(pct("users", "all_users"), 1).alias("reach_pct"))
    daily = each_day(reach).select("event_date", F.date_format("event_date", "MMM dd").alias("label"), F.col("users").alias("value"))
    trend = _tidy(daily, "", "trend", "label", "value", [F.col("event_date")])
    types = products.groupBy(F.col("category").alias("name")).agg(F.sum("revenue").alias("value"), F.sum("units").alias("units"))
    best = products.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("product"), "category").limit(TOP_PRODUCTS)
    said = {"source": F.lit(source), "period": F.concat_ws(" to ", "start", "end"), "built_on": F.lit(dt.date.today().isoformat()),
            "rows": F.col("events").cast("string"), "limitations": F.lit(LIMITATIONS)}
    meta = kpis.select(F.posexplode(F.array(*[F.struct(F.lit(k).alias("name"), v.alias("text")) for k, v in said.items()])).alias("place", "m"), "events").select(
        "place", "m.name", "m.text", F.when(F.col("m.name") == "rows", F.col("events")).alias("value"))
    parts = [
        _metrics(kpis, "executive", ("users", "sessions", "purchasers", "conversion", "purchases", "revenue")),
        trend.withColumn("page", F.explode(F.array(*[F.lit(page) for page in PAGES]))),
        _tidy(channels, "executive", "breakdown", "name", "value"),
        _tidy(countries, "executive", "detail", "name", "value"),
        _metrics(kpis, "funnel", ("users", "sessions", "purchasers", "conversion", "purchases")),
        _tidy(journey, "funnel", "breakdown", "stage", "users", [F.col("stage_rank")]),
        _tidy(devices, "funnel", "detail", "name", "purchasers"),
        _metrics(kpis, "acquisition", ("users", "sessions", "purchasers", "conversion", "purchases")),
        _tidy(channels, "acquisition", "breakdown", "name", "purchasers"),
        _tidy(devices, "acquisition", "detail", "name", "value"),
        _metrics(kpis, "products", ("conversion", "purchases", "revenue")),
        _tidy(types, "products", "breakdown", "name", "value"),
        _tidy(best, "products", "detail", "product", "revenue", [F.desc_nulls_last("revenue"), F.asc_nulls_last("product"), F.col("category")]),
        _metrics(kpis, "retention", ("groups", "multi_day", "repeat_rate", "conversion", "previous_users", "current_users",
                                     "previous_purchases", "current_purchases")),
        _tidy(devices, "retention", "breakdown", "name", "value"),
        _tidy(countries, "retention", "detail", "name", "value"),
        _metrics(kpis, "trust", ("events", "sessions", "coverage_days")),
        _tidy(over_all_days(reach, "event").select("name", F.col("events").alias("value")), "trust", "breakdown", "name", "value"),
        _tidy(journey, "trust", "detail", "stage", "users", [F.col("stage_rank")]),
        _tidy(_filters(reach), "trust", "filters", "value", "events",
              [F.col("kind"), F.when(F.col("kind") == "country", -F.col("events")).otherwise(0), F.col("value")]),
        _tidy(meta, "document", "meta", "name", "value", [F.col("place")]),
    ]
    return reduce(DataFrame.unionByName, parts)


def missing_parts(document: DataFrame) -> list[str]:
    """What a document must have and lacks: rows behind it, and metrics and a trend on each of the six pages."""
    found = {(r["page"], r["slot"]) for r in document.where("slot != 'meta' OR name = 'rows' AND value > 0").select("page", "slot").distinct().collect()}
    needed = [("document", "meta"), *[(page, slot) for page in PAGES for slot in ("metrics", "trend")]]
    return [f"{page}: {slot}" for page, slot in needed if (page, slot) not in found]
