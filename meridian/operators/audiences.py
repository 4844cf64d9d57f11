"""Daily audiences as bitmaps of numbered users: exact distinct users of any period without its session rows.

Users are numbered once, in the order in which they first appear, so that the users of a
day lie close together.  A day's audience of a segment is one bitmap for each 32,768
numbers.  Bitmaps of different days are merged by OR, those of two segments by AND.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.columns import unknown, zero_if_null
from meridian.functions.frames import stored
from meridian.functions.scope import DIMENSIONS
from meridian.functions.windows import Window, window_filter
from meridian.operators.reach import WHOLE
from meridian.sources.paths import exists

SEGMENT = ["dimension", "name"]
# monotonically_increasing_id holds the partition above, and the place within it below, this bit.
PLACE_BITS = 33


def numbered(users: DataFrame, start: int) -> DataFrame:
    """Give users (user_id, first_day) the numbers from ``start`` on, by first day and without gaps."""
    dealt = stored(users.repartitionByRange("first_day", "user_id").sortWithinPartitions("first_day", "user_id")
                   .select("user_id", F.monotonically_increasing_id().alias("place")), "new-users")
    task, place = F.shiftright("place", PLACE_BITS), F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)
    # One row per partition of the step before, so neither this list nor its order is long.
    sizes, starts = sorted(dealt.groupBy(task.alias("task")).count().collect()), []
    for task_id, count in sizes:
        starts.append((task_id, start))
        start += count
    offsets = users.sparkSession.createDataFrame(starts, "task long, offset long")
    return dealt.withColumn("task", task).join(F.broadcast(offsets), "task").select("user_id", (F.col("offset") + place).alias("number"))


def daily_audiences(sessions: DataFrame, numbers: DataFrame) -> DataFrame:
    """Bitmaps of the users of every day in the whole and in each channel, device and country (``Unknown`` if null).

    All rows of a day and bucket lie in one partition.
    """
    names = F.array(F.struct(F.lit(WHOLE).alias("dimension"), F.lit("").alias("name")),
                    *[F.struct(F.lit(d).alias("dimension"), unknown(d).alias("name")) for d in DIMENSIONS])
    seen = sessions.select(F.to_date("event_date").alias("event_date"), *DIMENSIONS, "user_id").join(numbers, "user_id", "left")
    # A session row is smaller than a bitmap, so rows travel to their day and bucket, and bitmaps are made where they stay.
    members = (seen.select("event_date", *DIMENSIONS, "number", F.bitmap_bucket_number("number").alias("bucket"))
               .repartition("event_date", "bucket").select("event_date", "bucket", "number", F.inline(names)))
    return members.groupBy("event_date", *SEGMENT, "bucket").agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("users"))


class AudienceStore:
    """Numbers of all users seen so far, and the audiences of all days, below one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.numbers_path, self.days_path = spark, os.path.join(path, "users"), os.path.join(path, "days")

    def days(self) -> DataFrame:
        return self.spark.read.parquet(self.days_path).withColumn("event_date", F.col("event_date").cast("date"))

    def add(self, sessions: DataFrame) -> AudienceStore:
        """Store the audiences of all days in ``sessions``, in place of those that the store has for them.

        Users keep their numbers; new ones get the next.  A stop in between leaves numbers
        that the next call uses, and whole days.
        """
        users = (sessions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min(F.to_date("event_date")).alias("first_day")))
        start = 1
        if exists(self.spark, self.numbers_path):
            known = self.spark.read.parquet(self.numbers_path)
            users, start = users.join(known, "user_id", "left_anti"), 1 + (known.agg(F.max("number")).first()[0] or 0)
        numbered(users, start).write.mode("append").parquet(self.numbers_path)
        fresh = daily_audiences(sessions, self.spark.read.parquet(self.numbers_path))
        (fresh.sortWithinPartitions("event_date", *SEGMENT).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy("event_date").parquet(self.days_path))
        return self


def period_audiences(days: DataFrame, window: Window) -> DataFrame:
    """One bitmap per segment and bucket for the current window."""
    return window_filter(days, *window.dates("current")).groupBy(*SEGMENT, "bucket").agg(F.bitmap_or_agg("users").alias("users"))


def audience_users(days: DataFrame, window: Window) -> DataFrame:
    """Exact distinct users of the whole and of every segment in the current window."""
    return period_audiences(days, window).groupBy(*SEGMENT).agg(zero_if_null(F.sum(F.bitmap_count("users"))).alias("users"))


def audience_overlap(days: DataFrame, window: Window) -> DataFrame:
    """Users that any two segments share in the current window.

    Bitmaps of one bucket meet each other, so the work grows with the users and with the
    pairs of segments, not with the users of a pair.
    """
    audiences = stored(period_audiences(days, window).where(F.col("dimension") != WHOLE), "audiences")
    users = audiences.groupBy(*SEGMENT).agg(F.sum(F.bitmap_count("users")).alias("users"))
    a, b = ([F.struct(*SEGMENT).alias(side), F.col("users").alias(f"{side}_users")] for side in "ab")
    pairs = audiences.select("bucket", *a).join(audiences.select("bucket", *b), "bucket").where("a < b")
    shared = (pairs.select("bucket", "a", "b", F.explode(F.array("a_users", "b_users")).alias("users")).groupBy("bucket", "a", "b")
              .agg(F.bitmap_and_agg("users").alias("both")).groupBy("a", "b").agg(F.sum(F.bitmap_count("both")).alias("shared")).where("shared > 0"))
    sizes = [users.select(F.struct(*SEGMENT).alias(side), F.col("users").alias(f"users_{side}")) for side in "ab"]
    return shared.join(sizes[0], "a").join(sizes[1], "b").select(
        *[F.col(f"{side}.{name}").alias(f"{name}_{side}") for side in "ab" for name in SEGMENT], "users_a", "users_b", "shared",
        (F.col("shared") / F.least("users_a", "users_b")).alias("share_of_smaller"))
