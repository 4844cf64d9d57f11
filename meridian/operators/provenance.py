"""Where published figures come from: the mart, dates and rows behind each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as SW
from pyspark.sql import functions as F

from meridian.functions.scope import DIMENSIONS, PAGES, Scope, next_dimension
from meridian.functions.windows import Window, tag_windows

SESSIONS, PRODUCTS = "published_sessions", "published_products"

# How a metric follows from the rows of its source.
METRICS = {
    "users": "distinct users", "sessions": "distinct pairs of user and session", "purchasers": "distinct users with a purchase",
    "orders": "sum of purchases", "conversion": "users with a purchase / users", "return": "users active on several days / users",
    "revenue": "sum of item revenue", "session_revenue": "sum of session revenue", "rows": "sum of events", "days": "distinct days",
}
# What a page's trend counts per day and its breakdown per segment.
TRENDS = {
    "executive": "distinct users", "funnel": "distinct users with a purchase", "acquisition": "distinct users with a purchase",
    "products": "sum of item revenue", "retention": "distinct users active on several days", "trust": "sum of events",
}
BREAKDOWNS = TRENDS | {"funnel": "distinct users"}
DETAILS = {
    "active_users": "distinct users", "sessions": "distinct pairs of user and session", "purchasers": "distinct users with a purchase",
    "purchase_records": "sum of purchases", "conversion_pct": "100 x users with a purchase / users", "item_revenue": "sum of item revenue",
    "returning_users": "distinct users active on several days", "return_pct": "100 x users active on several days / users",
    "revenue": "sum of item revenue", "units": "sum of units", "product_order_occurrences": "sum of orders per row",
}
# Columns that name the row a figure stands in.
ROW_NAMES = {"metrics": ("metric_id",), "trend": ("event_date",), "breakdown": ("name",), "detail": ("driver", "product", "category")}


def source_rows(sessions: DataFrame, products: DataFrame, window: Window, scope: Scope = Scope()) -> DataFrame:
    """Rows of each mart per window: in all, per day, per segment and per product, from one pass over each.

    Returns (source, window, kind, a, b, source_rows); ``a`` and ``b`` name the day, segment or product.
    """
    def counted(df: DataFrame, source: str, pairs: dict[str, tuple]) -> DataFrame:
        keys = {"day": ("event_date", None)} | {d: (d, None) for d in DIMENSIONS} | pairs

        def named(kind: str, a: str | None, b: str | None) -> Column:
            return F.struct(F.lit(kind).alias("kind"), *[(F.col(c) if c else F.lit(None)).cast("string").alias(n) for n, c in (("a", a), ("b", b))])

        # Equal rows are added up first, so that fewer are copied for each kind.
        rows = tag_windows(scope.apply(df), window).withColumn("event_date", F.to_date("event_date"))
        columns = dict.fromkeys(c for pair in keys.values() for c in pair if c)
        return (rows.groupBy("window", *columns).agg(F.count("*").alias("n"))
                .select("window", "n", F.inline(F.array(named("all", None, None), *[named(kind, *pair) for kind, pair in keys.items()])))
                .groupBy(F.lit(source).alias("source"), "window", "kind", "a", "b").agg(F.sum("n").alias("source_rows")))

    return counted(sessions, SESSIONS, {}).unionByName(
        counted(products, PRODUCTS, {"product_type": ("product_type", None), "product": ("item_name", "product_type")}))


def _text(words: dict[str, str], key: Column) -> Column:
    return F.create_map(*[F.lit(x) for pair in words.items() for x in pair])[key]


def trace_figures(fields: DataFrame, rows: DataFrame, window: Window) -> DataFrame:
    """Source, dates, rows and definition of every number in ``fields``.

    ``fields`` has (page, part, ord, field, value, text) for each column of each row of the
    pages' parts; ``rows`` comes from ``source_rows``.  Relative changes are left out, as they
    follow from two other figures.
    """
    page, part, field = F.col("page"), F.col("part"), F.col("field")
    row = SW.partitionBy("page", "part", "ord")
    names = {n: F.max(F.when(field == n, F.col("text"))).over(row) for columns in ROW_NAMES.values() for n in columns}
    figures = fields.withColumns({f"of_{n}": c for n, c in names.items()}).where(F.col("value").isNotNull() & (field != "delta"))
    of_products = ((F.col("of_metric_id") == "revenue") & (part == "metrics")) | (field == "item_revenue") | ((page == "products") & (part != "metrics"))
    segment = F.when((page == "products") & (part == "detail"), "product").otherwise(_text({p: next_dimension(p) for p in PAGES}, page))
    figures = figures.select(
        "page", "part", "ord", "field", "value", F.when(F.coalesce(of_products, F.lit(False)), PRODUCTS).otherwise(SESSIONS).alias("source"),
        F.when(field == "previous", "previous").otherwise("current").alias("window"),
        F.when(part == "metrics", "all").when(part == "trend", "day").otherwise(segment).alias("kind"),
        F.when(part == "trend", F.col("of_event_date")).when(part == "breakdown", F.col("of_name"))
        .when(part == "detail", F.coalesce("of_driver", "of_product")).alias("a"),
        F.col("of_category").alias("b"),
        F.when(part == "metrics", _text(METRICS, F.col("of_metric_id"))).when(part == "trend", _text(TRENDS, page))
        .when(part == "breakdown", _text(BREAKDOWNS, page)).otherwise(_text(DETAILS, field)).alias("definition"))
    same = None
    for c in ("source", "window", "kind", "a", "b"):
        equal = figures[c].eqNullSafe(rows[c])
        same = equal if same is None else same & equal
    day = F.when(figures["kind"] == "day", figures["a"].cast("date"))

    def date(at: int) -> Column:
        return F.coalesce(day, F.when(figures["window"] == "previous", F.lit(window.dates("previous")[at]).cast("date"))
                          .otherwise(F.lit(window.dates("current")[at]).cast("date")))

    return figures.join(rows, same, "left").select(
        "page", "part", "ord", "field", "value", figures["source"], date(0).alias("from_date"), date(1).alias("to_date"),
        F.coalesce("source_rows", F.lit(0)).cast("long").alias("source_rows"), "definition")
