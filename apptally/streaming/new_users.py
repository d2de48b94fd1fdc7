"""Keeps the number of new users per day and app current while events arrive.

A user is new on the first day they were active in an app. Spark's keyed state
holds that day for each user. When a late event moves it, the user is taken from
the day counted before and added to the earlier one. What a micro-batch changes
is stored under the batch's own id, so a replayed one replaces its changes; the
state itself lies in the checkpoint and goes back with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from apptally import schemas
from apptally.operators.conform import conformed_events
from apptally.sources.storage import Store
from apptally.streaming.ingest import batch_id_of, query_id


def _moved(key: tuple[str, str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes by day (as days since 1970) if the user's first day is new or earlier than before."""
    first = min(int(rows["day"].min()) for rows in batches)
    known = state.get[0] if state.exists else None
    if known is None or first < known:
        state.update((first,))
        days, changes = ([first], [1]) if known is None else ([known, first], [-1, 1])
        yield pd.DataFrame({"day": days, "app_id": key[0], "change": changes})


def first_day_changes(events: DataFrame) -> DataFrame:
    """From a stream of conformed events: (day, app_id, change) whenever a user's first day becomes known or moves."""
    days = events.where(F.col("user_id") != "").select("app_id", "user_id", F.unix_date("date").alias("day"))
    return days.groupBy("app_id", "user_id").applyInPandasWithState(_moved, "day int, app_id string, change long", "first int", "update", GroupStateTimeout.NoTimeout)


def start_new_users_stream(
    spark: SparkSession,
    store: Store,
    source_table: str,
    landing: str,
    checkpoint: str,
    name: str = "new_users",
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Follow events landing in ``landing`` and keep the stored table ``new_users`` current.

    Without ``processing_time`` the query handles what has landed and stops;
    started again with the same checkpoint it goes on from there.
    """
    if source_table != "app_events":
        raise ValueError(f"new users are counted from app_events, not {source_table!r}")
    reader = spark.readStream.schema(schemas.raw_schema(schemas.EVENTS))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write(changes: DataFrame, epoch_id: int) -> None:
        by_day = changes.groupBy(F.date_from_unix_date("day").alias("date"), "app_id").agg(F.sum("change").alias("new_users"))
        store.write("new_users", by_day.where("new_users != 0"), batch_id_of(f"{name}-{query_id(spark, checkpoint)}", epoch_id))

    stream = first_day_changes(conformed_events(reader.parquet(landing))).writeStream.outputMode("update")
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return stream.queryName(name).option("checkpointLocation", checkpoint).trigger(**trigger).foreachBatch(write).start()
