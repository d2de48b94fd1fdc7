"""Cohorts over any number of days, from users' active days rather than events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apptally.functions.rounding import percent_2dp
from apptally.operators.rollups import merge_partials


def active_days(activity: DataFrame) -> DataFrame:
    """Distinct (app_id, user_id, date) from rows of ``user_activity``."""
    bits = F.filter(F.sequence(F.lit(0), F.lit(30)), lambda i: F.expr("days").bitwiseAND(F.call_function("shiftleft", F.lit(1), i)) != 0)
    return merge_partials(activity, "user_activity").select("app_id", "user_id", F.explode(F.transform(bits, lambda i: F.date_add("date", i))).alias("date"))


def retention_curve(activity: DataFrame) -> DataFrame:
    """How many users of each cohort are active on every later day, and have returned by then.

    A cohort is the users of an app with the same first day. One row for each day
    on which any of them was active; ``returned`` counts those active on any day
    after the first up to that one. A window of one user holds their active days only.
    """
    user = Window.partitionBy("app_id", "user_id")
    days = active_days(activity).withColumn("first_date", F.min("date").over(user))
    days = days.withColumn("day_offset", F.datediff("date", "first_date"))
    days = days.withColumn("back_on", F.min(F.when(F.col("day_offset") > 0, F.col("day_offset"))).over(user))
    counts = days.groupBy("first_date", "app_id", "day_offset").agg(F.count(F.lit(1)).alias("active_users"), F.count_if(F.col("day_offset") == F.col("back_on")).alias("back"))
    # Counts by day from here on. Everyone is active on their first day.
    so_far = Window.partitionBy("first_date", "app_id").orderBy("day_offset")
    size, returned = F.first("active_users").over(so_far), F.sum("back").over(so_far)
    found = counts.select("first_date", "app_id", "day_offset", size.alias("cohort_size"), "active_users", returned.alias("returned"))
    return found.withColumn("return_rate", percent_2dp(F.col("returned"), F.col("cohort_size"))).orderBy(F.desc("first_date"), "app_id", "day_offset")


def new_users(changes: DataFrame) -> DataFrame:
    """Users first seen on each day in each app, from rows of ``new_users``."""
    return merge_partials(changes, "new_users").where(F.col("new_users") > 0).orderBy(F.desc("date"), "app_id")
