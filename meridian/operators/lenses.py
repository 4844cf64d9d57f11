"""Lenses: descriptive statistics over page results, rankings and what-if scenarios.

Inputs are small aggregates (a KPI row, a breakdown with one row per segment, a
dense daily series with one row per window day), so ordered windows over them
are bounded by the segment count or the window length, never by the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as SW
from pyspark.sql import functions as F

from meridian.functions.columns import ratio, unknown
from meridian.operators.history import JOURNEY_STAGES, stage_rank
from meridian.functions.frames import with_row


def _d(c) -> F.Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def retention_gap(kpi: DataFrame) -> DataFrame:
    """Return health: users, returning users, return rate and the gap to full return."""
    rate = ratio("returning_users", "users")
    return kpi.select(
        "users", "returning_users", rate.alias("return_rate"),
        F.greatest(F.lit(0), F.col("users") - F.col("returning_users")).cast("bigint").alias("non_returning"),
        (F.lit(1.0) - rate).alias("one_minus_return"),
        ratio("users", "returning_users", None).alias("users_per_returning"))


def efficiency(kpi: DataFrame, product_kpi: DataFrame) -> DataFrame:
    """Sessions per user, purchaser rate, records per buyer and item revenue per record (0 on a zero base)."""
    j = with_row(kpi, product_kpi)
    return j.select(ratio("sessions", "users").alias("sessions_per_user"),
                    ratio("purchasers", "users").alias("purchaser_rate"),
                    ratio("orders", "purchasers").alias("records_per_buyer"),
                    ratio("product_revenue", "orders").alias("revenue_per_record"))


def revenue_reconciliation(kpis: DataFrame, product_kpis: DataFrame) -> DataFrame:
    """Session-mart revenue against item revenue per window and their difference."""
    j = kpis.join(product_kpis, "window")
    return j.select("window", F.col("revenue").alias("session_revenue"),
                    F.col("product_revenue").alias("item_revenue"),
                    (F.col("revenue") - F.col("product_revenue")).alias("difference"))


def trust_readiness(kpi: DataFrame, detail: DataFrame) -> DataFrame:
    """Events, days, users, sessions, grain, groups inspected and a qualified/blocked status."""
    groups = detail.agg(F.count(F.lit(1)).alias("groups_inspected"))
    j = with_row(kpi, groups)
    ok = (F.col("events") > 0) & (F.col("days") > 0)
    return j.select("events", "days", "users", "sessions",
                    F.lit("session-day-channel-device-country").alias("grain"), "groups_inspected",
                    F.when(ok, F.lit("qualified")).otherwise(F.lit("blocked")).alias("status"))


def index_change(trend: DataFrame) -> DataFrame:
    """Series rebased to 100 at the first day, and day-over-day percent change."""
    # a dense daily series: one row per window day, so one ordered partition is small
    w = SW.orderBy("event_date")
    first = F.first("value").over(w.rowsBetween(SW.unboundedPreceding, SW.unboundedFollowing))
    prev = F.lag("value").over(w)
    v = _d("value")
    return trend.select(
        "event_date", v.alias("value"),
        F.when(first == 0, F.lit(None).cast("double")).otherwise(F.lit(100.0) * v / first).alias("index100"),
        F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double"))
        .otherwise(F.lit(100.0) * (v - prev) / prev).alias("pct_change"))


def peak_days(series: DataFrame) -> DataFrame:
    """Per page: the day with the largest value, earliest on ties."""
    w = SW.partitionBy("page").orderBy(F.col("value").desc(), F.col("event_date").asc())
    top = series.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == 1)
    return top.select("page", F.col("event_date").alias("peak_date"), _d("value").alias("peak_value"))


def trend_stats(series: DataFrame, pages=None) -> DataFrame:
    """Per page: points, mean, population sd, cv, first, last and relative change of the dense series.

    ``pages`` lists the pages to report even without points; None reports the pages present.
    """
    agg = series.groupBy("page").agg(
        F.count(F.lit(1)).alias("points"), F.avg(_d("value")).alias("mean"),
        F.stddev_pop(_d("value")).alias("sd"),
        F.min_by(_d("value"), F.col("event_date")).alias("first"),
        F.max_by(_d("value"), F.col("event_date")).alias("last"))
    if pages is None:
        j = agg
    else:
        grid = series.sparkSession.range(1).select(F.explode(F.array(*[F.lit(p) for p in pages])).alias("page"))
        j = grid.join(agg, "page", "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0.0))

    points = F.coalesce(F.col("points"), F.lit(0)).cast("bigint")
    change = F.when((points <= 1) | (z("first") == 0), F.lit(None).cast("double")) \
        .otherwise((z("last") - z("first")) / z("first"))
    return j.select("page", points.alias("points"), z("mean").alias("mean"), z("sd").alias("sd"),
                    F.when(z("mean") == 0, F.lit(0.0)).otherwise(z("sd") / z("mean")).alias("cv"),
                    z("first").alias("first"), z("last").alias("last"), change.alias("change"))


def change_drivers(breakdowns: DataFrame, comparison_available: bool, top: int = 4) -> DataFrame:
    """Per source: the segments with the largest absolute change between windows."""
    rows = breakdowns.withColumn("name", unknown("name")).where(F.trim(F.col("name")) != "")
    if not comparison_available:
        rows = rows.where(F.lit(False))
    rows = rows.withColumn("change", (F.col("value") - F.col("previous")).cast("bigint"))
    w = SW.partitionBy("source").orderBy(F.abs("change").desc(), F.col("name").asc())
    kept = rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    biggest = F.max(F.abs("change")).over(SW.partitionBy("source"))
    return kept.select("source", "rank", "name", "value", "previous", "change",
                       (F.lit(100.0) * F.abs("change") / F.greatest(F.lit(1), biggest)).cast("double")
                       .alias("magnitude"))


def concentration(breakdowns: DataFrame, denominators: DataFrame, sources) -> DataFrame:
    """Per source: leader, leader share, top-three share and displayed share over a denominator.

    ``denominators`` holds (source, D) for sources with a fixed denominator; the
    others use the sum of all values (memberships).
    """
    w = SW.partitionBy("source").orderBy(F.col("value").desc(), F.col("name").asc_nulls_last())
    ranked = breakdowns.withColumn("rn", F.row_number().over(w))
    agg = ranked.groupBy("source").agg(
        F.max(F.when(F.col("rn") == 1, F.struct(F.col("name").alias("n"), F.col("value").alias("v")))).alias("lead"),
        F.sum(F.when(F.col("rn") <= 3, F.col("value"))).alias("top3"),
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("groups"))
    grid = breakdowns.sparkSession.range(1).select(F.explode(F.array(*[F.lit(s) for s in sources])).alias("source"))
    j = grid.join(agg, "source", "left").join(denominators, "source", "left")
    den = F.coalesce(F.col("D").cast("double"), F.col("total").cast("double"))
    def share(c):
        return F.when(den.isNull() | (den <= 0) | F.col("groups").isNull(), F.lit(None).cast("double")).otherwise(
            F.coalesce(_d(c), F.lit(0.0)) / den)

    return j.select("source", F.col("lead.n").alias("leader"), F.col("lead.v").cast("bigint").alias("leader_value"),
                    share("lead.v").alias("leader_share"), share("top3").alias("top3_share"),
                    share("total").alias("displayed_share"),
                    F.coalesce(F.col("groups"), F.lit(0)).cast("bigint").alias("groups"))


def _adjacent_gaps(stages: DataFrame, part=()) -> DataFrame:
    # at most five journey stages per partition
    w = SW.partitionBy(*part).orderBy("stage_rank") if part else SW.orderBy("stage_rank")
    pairs = stages.select(*part, F.col("stage").alias("from_stage"), F.col("users").alias("from_users"),
                          F.lead("stage").over(w).alias("to_stage"), F.lead("users").over(w).alias("to_users"),
                          "stage_rank").where(F.col("to_stage").isNotNull())
    gap = F.abs(F.col("from_users") - F.col("to_users"))
    pairs = pairs.withColumn("gap", gap.cast("bigint")).withColumn(
        "gap_rate", F.when(F.col("from_users") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("gap") / F.col("from_users")))
    order = SW.partitionBy(*part).orderBy(F.col("gap").desc(), F.col("stage_rank").asc()) if part else \
        SW.orderBy(F.col("gap").desc(), F.col("stage_rank").asc())
    return pairs.withColumn("rn", F.row_number().over(order)).where(F.col("rn") == 1).drop("rn", "stage_rank")


def stage_gap(reach: DataFrame) -> DataFrame:
    """Largest reach gap between adjacent journey stages, with first and purchase stage reach."""
    best = _adjacent_gaps(reach)
    info = reach.agg(F.count(F.lit(1)).cast("int").alias("stages"),
                     F.max(F.when(F.col("stage") == "session_start", F.col("users"))).alias("session_start_users"),
                     F.max(F.when(F.col("stage") == "purchase", F.col("users"))).alias("purchase_users"))
    j = info.join(best, F.lit(True), "left")
    return j.select("from_stage", "to_stage", "from_users", "to_users", "gap", "gap_rate", "stages",
                    "session_start_users", "purchase_users")


def stage_gap_by_device(events: DataFrame) -> DataFrame:
    """Per device: the largest reach gap between adjacent journey stages present in that device."""
    staged = events.where(F.col("event_name").isin(*JOURNEY_STAGES))
    per = staged.groupBy(unknown("device").alias("device"), stage_rank().alias("stage_rank"),
                         F.col("event_name").alias("stage")).agg(F.count_distinct("user_id").alias("users")) \
        .where(F.col("users") > 0)
    best = _adjacent_gaps(per, ("device",))
    return best.select("device", "from_stage", "to_stage", "from_users", "to_users", "gap", "gap_rate")


def rank_segments(conversion: DataFrame, retention: DataFrame, min_users: int = 100,
                  min_purchasers: int = 5) -> DataFrame:
    """Eligible segments ranked by conversion or return rate."""
    def ok(rate):
        return (F.col("driver").isNotNull() & (F.trim(F.col("driver")) != "") & rate.isNotNull()
                & (rate >= 0) & (rate <= 100) & (F.col("active_users") >= min_users))
    conv = conversion.where(ok(F.col("conversion_pct")) & (F.col("purchasers") >= min_purchasers)
                            & (F.col("purchasers") <= F.col("active_users"))) \
        .select(F.lit("conversion").alias("kind"), "driver", F.col("conversion_pct").alias("rate"), "active_users")
    ret = retention.where(ok(F.col("return_pct"))) \
        .select(F.lit("return").alias("kind"), "driver", F.col("return_pct").alias("rate"), "active_users")
    rows = conv.unionByName(ret)
    w = SW.partitionBy("kind").orderBy(F.col("rate").desc(), F.col("active_users").desc(), F.col("driver").asc())
    return rows.withColumn("rank", F.row_number().over(w).cast("int")).select("kind", "rank", "driver", "rate",
                                                                              "active_users")


def segment_gap(ranked: DataFrame) -> DataFrame:
    """Best and worst eligible segment per kind and the gap between them in p.p."""
    agg = ranked.groupBy("kind").agg(
        F.max_by(F.struct("driver", "rate"), F.col("rank")).alias("worst"),
        F.min_by(F.struct("driver", "rate"), F.col("rank")).alias("best"),
        F.count(F.lit(1)).alias("eligible"))
    grid = ranked.sparkSession.range(1).select(F.explode(F.array(F.lit("conversion"), F.lit("return"))).alias("kind"))
    j = grid.join(agg, "kind", "left")
    return j.select("kind", F.col("best.driver").alias("best"), F.col("best.rate").alias("best_rate"),
                    F.col("worst.driver").alias("worst"), F.col("worst.rate").alias("worst_rate"),
                    (F.col("best.rate") - F.col("worst.rate")).alias("gap_pp"),
                    F.coalesce(F.col("eligible"), F.lit(0)).cast("bigint").alias("eligible"))


def uplift_grid(low: int = 1, high: int = 30) -> F.Column:
    """One row per uplift percent (1-30) for each input row."""
    return F.explode(F.sequence(F.lit(low), F.lit(high))).alias("uplift")


def capped(count, users, uplift) -> dict:
    """Capped what-if: base clamped to [0, users], simulated capped at users."""
    users_ = F.greatest(F.lit(0.0), _d(users))
    base = F.least(F.greatest(F.lit(0.0), _d(count)), users_)
    simulated = F.least(users_, base * (F.lit(1.0) + F.greatest(F.lit(0.0), _d(uplift)) / 100.0))
    rate = F.when(_d(users) == 0, F.lit(0.0)).otherwise(simulated / _d(users))
    incremental = simulated - base
    relative = F.when(base == 0, F.lit(0.0)).otherwise(incremental / base)
    return {"base": base, "simulated": simulated, "rate": rate, "incremental": incremental, "relative": relative}


def capped_grid(kpi: DataFrame, product_kpi: DataFrame) -> DataFrame:
    """Conversion and return raised by 1-30 % capped at users, with extra records and revenue."""
    kinds = F.array(F.struct(F.lit("conversion").alias("kind"), F.col("purchasers").alias("count")),
                    F.struct(F.lit("return").alias("kind"), F.col("returning_users").alias("count")))
    g = with_row(kpi, product_kpi).select("users", "orders", "product_revenue", F.explode(kinds).alias("k")) \
        .select("users", "orders", "product_revenue", "k.kind", "k.count", uplift_grid())
    c = capped("count", "users", "uplift")
    return g.select("kind", "uplift", c["base"].alias("base"), c["simulated"].alias("simulated"),
                    c["rate"].alias("rate"), c["incremental"].alias("incremental"), c["relative"].alias("relative"),
                    (_d("orders") * c["relative"]).alias("extra_records"),
                    (_d("product_revenue") * c["relative"]).alias("extra_revenue"))


def linear_grid(kpi: DataFrame, product_kpi: DataFrame, product_breakdown: DataFrame) -> DataFrame:
    """Uncapped linear what-if for purchasers, item revenue and the leading product type."""
    leader = product_breakdown.orderBy(F.col("value").desc(), F.col("name").asc_nulls_last()).limit(1) \
        .select(F.col("name").alias("leader"), F.col("value").alias("leader_value"))
    one = with_row(kpi, product_kpi).join(leader, F.lit(True), "left")
    kinds = F.array(
        F.struct(F.lit("purchasers").alias("kind"), F.lit(None).cast("string").alias("leader"),
                 _d("purchasers").alias("base"), _d("purchasers").alias("total")),
        F.struct(F.lit("revenue").alias("kind"), F.lit(None).cast("string").alias("leader"),
                 _d("product_revenue").alias("base"), _d("product_revenue").alias("total")),
        F.struct(F.lit("leader_revenue").alias("kind"), F.col("leader").alias("leader"),
                 _d("leader_value").alias("base"), _d("product_revenue").alias("total")))
    rows = one.select(F.explode(kinds).alias("k")).select("k.*", uplift_grid())
    inc = F.col("base") * F.col("uplift") / 100.0
    return rows.select("kind", "uplift", "leader", "base", inc.alias("increment"), "total",
                       (F.col("total") + inc).alias("new_total"))


def conversion_by_driver(detail: DataFrame, uplift: float = 10) -> DataFrame:
    """Capped conversion what-if per segment of an audience detail."""
    c = capped("purchasers", "active_users", F.lit(uplift))
    return detail.select("driver", F.col("active_users").alias("users"), c["base"].alias("base"),
                         c["simulated"].alias("simulated"), c["rate"].alias("rate"),
                         c["incremental"].alias("incremental"), c["relative"].alias("relative"),
                         (_d("item_revenue") * c["relative"]).alias("extra_revenue"))
