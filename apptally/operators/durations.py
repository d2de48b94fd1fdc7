"""How long visits and page views last, as percentiles.

A day's durations are kept as a KLL sketch. Sketches merge without loss of
accuracy, so a month's percentiles come from its days and are those of all its
values, whatever the order of the rows or their split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apptally.functions.calendar import month_start

#: Size of a sketch. The rank of a percentile is off by about 0.3% at most.
SKETCH_K = 1000


def session_durations(latest: DataFrame) -> DataFrame:
    """(measure, date, app_id, seconds) from the latest session versions."""
    return latest.select(F.lit("session_duration").alias("measure"), "date", "app_id", F.col("duration_seconds").alias("seconds"))


def page_durations(page_views: DataFrame) -> DataFrame:
    """(measure, date, app_id, seconds) from page views."""
    return page_views.select(F.lit("time_on_page").alias("measure"), "date", "app_id", F.col("time_on_page_s").alias("seconds"))


def daily_durations(durations: DataFrame) -> DataFrame:
    """One mergeable row per measure, date and app with any duration."""
    known = durations.where(F.col("seconds").isNotNull())
    return known.groupBy("measure", "date", "app_id").agg(F.count(F.lit(1)).alias("measured"), F.kll_sketch_agg_double(F.col("seconds").cast("double"), SKETCH_K).alias("sketch"))


def duration_percentiles(daily: DataFrame) -> DataFrame:
    """Median and 95th percentile per measure and app, for each day and each month."""
    periods = F.explode(F.array(
        F.struct(F.lit("day").alias("period"), F.col("date").alias("period_start")),
        F.struct(F.lit("month").alias("period"), month_start("date").alias("period_start"))))
    merged = daily.select("*", periods.alias("in")).groupBy("measure", "in", "app_id").agg(F.sum("measured").alias("measured"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch"))
    at = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return merged.select("measure", "in.*", "app_id", "measured", at(0.5).alias("median"), at(0.95).alias("p95"))
