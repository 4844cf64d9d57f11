"""Incremental maintenance of the daily table and the session mart.

Both marts hold distinct counts, which cannot be merged from old aggregates.
Each micro-batch therefore (1) writes its compact contribution -- per-day or
per-group partial sums plus the distinct keys it saw -- to a state folder as a
run of its own (``streaming.runs`` merges runs by levels), and (2) recomputes only
the partitions the batch touched from that state and replaces them in the mart
(dynamic partition overwrite).  Both steps are idempotent, so a batch replayed
after a failure overwrites its own contribution instead of counting twice; late
rows simply touch an older partition, which is recomputed whole.  Partitions are days by
default -- late rows reach back only a few days, so a batch recomputes a few
days of state -- or months for small marts (``granularity="month"``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.columns import MONEY_SUM, flag, is_true, money, unknown
from meridian.operators.marts import SESSION_GRAIN
from meridian.streaming.common import file_stream, overwrite_partitions, partition_column, run_until_caught_up, with_partition
from meridian.streaming.runs import Runs

DAILY_COLUMNS = ("event_date", "events", "active_users", "sessions", "purchases")
SESSION_MART_COLUMNS = SESSION_GRAIN + ("events", "purchased", "purchases", "revenue")


def daily_contribution(rows: DataFrame) -> DataFrame:
    """Per day of a batch: event count and the distinct users, session ids and purchase ids seen."""
    d = F.to_date("event_date")
    keys = F.array(
        F.struct(F.lit("events").alias("kind"), F.lit(None).cast("string").alias("key")),
        F.struct(F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("key")),
        F.struct(F.lit("session").alias("kind"), F.col("session_id").cast("string").alias("key")),
        F.struct(F.lit("purchase").alias("kind"),
                 F.when(is_true("is_purchase"), F.col("transaction_id")).alias("key")))
    exploded = rows.select(d.alias("event_date"), F.explode(keys).alias("k")).select("event_date", "k.kind", "k.key")
    exploded = exploded.where((F.col("kind") == "events") | F.col("key").isNotNull())
    return exploded.groupBy("event_date", "kind", "key").agg(F.count(F.lit(1)).alias("n"))


def merged_daily_state(state: DataFrame) -> DataFrame:
    """Contributions of several batches with each key of a day once."""
    return state.groupBy("event_date", "kind", "key").agg(F.sum("n").alias("n"))


def daily_from_state(state: DataFrame) -> DataFrame:
    """Daily table rows recomputed from the contributions of all batches so far."""
    return state.groupBy("event_date").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "events", F.col("n"))), F.lit(0)).cast("bigint").alias("events"),
        F.count_distinct(F.when(F.col("kind") == "user", F.col("key"))).alias("active_users"),
        F.count_distinct(F.when(F.col("kind") == "session", F.col("key"))).alias("sessions"),
        F.count_distinct(F.when(F.col("kind") == "purchase", F.col("key"))).alias("purchases"))


def upsert_daily_mart(spark: SparkSession, source_path: str, table_path: str, state_path: str,
                      checkpoint_location: str, max_files_per_trigger: int | None = None,
                      timeout_s: float | None = None, granularity: str = "day") -> DataFrame:
    """Consume event-fact files as a stream and keep the daily table current; return the table."""
    schema = spark.read.parquet(source_path).schema
    part = partition_column(granularity)
    runs = Runs(spark, state_path, part, merged_daily_state)

    def merge(batch: DataFrame, batch_id: int) -> None:
        seen = daily_contribution(batch)
        values = runs.add(batch_id, seen)
        if values:
            fresh = daily_from_state(runs.rows_of(values, batch_id + 1, with_partition(seen, part).schema))
            overwrite_partitions(with_partition(fresh, part), table_path, part)

    writer = (file_stream(spark, source_path, schema, max_files_per_trigger).writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint_location))
    run_until_caught_up(writer, timeout_s)
    return spark.read.parquet(table_path).select(*DAILY_COLUMNS)


def _grain(df: DataFrame) -> list:
    return [F.to_date("event_date").alias("event_date"), "user_id", "session_id",
            unknown("marketing_channel").alias("channel"), unknown("device").alias("device"),
            unknown("country").alias("country")]


def session_contribution(events: DataFrame, items: DataFrame) -> DataFrame:
    """A batch's partial session-mart state: event counts, flags and purchase ids per grain; sale revenue."""
    ev = events.select(*_grain(events), F.lit("event").alias("kind"), flag("is_purchase").alias("purchased"),
                       F.when(is_true("is_purchase"), F.col("transaction_id")).alias("tx"))
    ev = ev.groupBy(*SESSION_GRAIN, "kind", "tx").agg(F.count(F.lit(1)).alias("n"), F.max("purchased").alias("p"),
                                                      F.lit(None).cast(MONEY_SUM).alias("revenue"))
    it = items.where(is_true("is_purchase")).select(*_grain(items), money("item_revenue").alias("r"))
    it = it.groupBy(*SESSION_GRAIN).agg(F.sum("r").cast(MONEY_SUM).alias("revenue")).select(
        *SESSION_GRAIN, F.lit("item").alias("kind"), F.lit(None).cast("string").alias("tx"),
        F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("p"), "revenue")
    return ev.unionByName(it)


def merged_session_state(state: DataFrame) -> DataFrame:
    """Contributions of several batches with each purchase id of a group, and its revenue, once."""
    return state.groupBy(*SESSION_GRAIN, "kind", "tx").agg(F.sum("n").alias("n"), F.max("p").alias("p"),
                                                           F.sum("revenue").cast(MONEY_SUM).alias("revenue"))


def session_mart_from_state(state: DataFrame) -> DataFrame:
    """Session mart groups recomputed from all contributions (same rules as the batch build)."""
    ev = state.where(F.col("kind") == "event").groupBy(*SESSION_GRAIN).agg(
        F.sum("n").cast("bigint").alias("events"), F.max("p").cast("int").alias("purchased"),
        F.count_distinct("tx").alias("purchases"))
    it = state.where(F.col("kind") == "item").groupBy(*SESSION_GRAIN).agg(F.sum("revenue").alias("revenue"))
    mart = ev.join(it, list(SESSION_GRAIN), "left")
    return mart.select(*SESSION_GRAIN, "events", "purchased", "purchases",
                       F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))


def stream_session_mart(spark: SparkSession, events_path: str, items_path: str, table_path: str,
                        state_path: str, checkpoint_location: str, max_files_per_trigger: int | None = None,
                        timeout_s: float | None = None, granularity: str = "day") -> DataFrame:
    """Maintain the session mart from event and item fact files read as streams; return the mart."""
    part = partition_column(granularity)
    runs = Runs(spark, state_path, part, merged_session_state)
    ev_schema = spark.read.parquet(events_path).schema
    it_schema = spark.read.parquet(items_path).schema
    ev = file_stream(spark, events_path, ev_schema, max_files_per_trigger)
    it = file_stream(spark, items_path, it_schema, max_files_per_trigger)
    # one stream of both facts: item columns are null on event rows and the other way round
    both = ev.withColumn("_fact", F.lit("event")).unionByName(it.withColumn("_fact", F.lit("item")),
                                                              allowMissingColumns=True)

    def merge(batch: DataFrame, batch_id: int) -> None:
        events = batch.where(F.col("_fact") == "event")
        items = batch.where(F.col("_fact") == "item")
        seen = session_contribution(events, items)
        values = runs.add(batch_id, seen)
        if values:
            fresh = session_mart_from_state(runs.rows_of(values, batch_id + 1, with_partition(seen, part).schema))
            overwrite_partitions(with_partition(fresh, part), table_path, part)

    writer = both.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_location)
    run_until_caught_up(writer, timeout_s)
    return spark.read.parquet(table_path).select(*SESSION_MART_COLUMNS)
