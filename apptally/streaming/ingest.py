"""Continuous ingest from a landing folder.

Files that land in the folder are read by Spark's file stream source. Each
micro-batch runs the same ingest as a batch delivery, inside
``foreachBatch``: conform, append rows, add rollup states (for events) and
quarantine rejects. There is no watermark and no streaming state: a late
event simply adds a partial state to its own day, and the rollup tables are
the state. Progress is kept in the checkpoint folder; a micro-batch that is
replayed after a failure is written under the same batch id (the query's id
from its checkpoint plus the epoch), so it replaces its own earlier output
instead of counting twice, and no two streams share an id.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from apptally import schemas
from apptally.plans.ingest import checked_records, ingest, store_checked
from apptally.sources.fs import FileSystem
from apptally.sources.storage import Store

_RAW_SCHEMAS = {
    "app_events": schemas.raw_schema(schemas.EVENTS),
    "session_versions": schemas.raw_schema(schemas.SESSIONS),
    "page_views": schemas.raw_schema(schemas.PAGE_VIEWS),
    "app_errors": schemas.raw_schema(schemas.ERRORS),
    "event_payloads": schemas.PAYLOADS_SCHEMA,
    "record_payloads": schemas.RECORD_PAYLOADS_SCHEMA,
}


def batch_id_of(name: str, epoch_id: int) -> str:
    return f"{name}-{epoch_id:010d}"


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gives a query when its checkpoint is first used."""
    text = FileSystem(spark, checkpoint).read_text(f"{checkpoint.rstrip('/')}/metadata")
    if text is None:
        raise FileNotFoundError(f"{checkpoint} holds no query metadata")
    return json.loads(text)["id"]


def micro_batch_writer(store: Store, source_table: str, name: str, checkpoint: str | None = None):
    """The ``foreachBatch`` function of an ingest stream.

    With a checkpoint, batches are named for the query's own id; without one,
    ``name`` must be unique to the stream.
    """
    names: list[str] = []

    def write(batch: DataFrame, epoch_id: int) -> None:
        if not names:
            names.append(f"{name}-{query_id(store.spark, checkpoint)}" if checkpoint else name)
        if source_table != "record_payloads":
            ingest(store, source_table, batch, batch_id_of(names[0], epoch_id))
            return
        bodies = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for target, checked in checked_records(bodies).items():
                store_once(checked, batch_id_of(f"{names[0]}-{target}", epoch_id), target)
        finally:
            bodies.unpersist()

    def store_once(checked: DataFrame, batch_id: str, target: str) -> None:
        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            store_checked(store, source_table, checked, batch_id, target=target)
        finally:
            checked.unpersist()

    return write


def start_ingest_stream(
    spark: SparkSession,
    store: Store,
    source_table: str,
    landing: str,
    checkpoint: str,
    name: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ingesting Parquet files of ``source_table`` landing in ``landing``.

    With ``available_now`` the query processes what has landed, in as many
    micro-batches as ``max_files_per_trigger`` asks for, and stops; started
    again with the same checkpoint it continues where it stopped. Otherwise
    it runs until stopped, triggering every ``processing_time``.
    """
    if source_table not in _RAW_SCHEMAS:
        raise ValueError(f"unknown source table {source_table!r}")
    name = name or f"ingest_{source_table}"
    reader = spark.readStream.schema(_RAW_SCHEMAS[source_table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(
        micro_batch_writer(store, source_table, name, checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
