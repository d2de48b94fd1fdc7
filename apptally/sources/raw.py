"""Raw deliveries as SDKs and collectors hand them over: one Parquet
dataset per source table under a delivery folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apptally import schemas


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw delivery table, e.g. ``app_events``, from ``folder``."""
    if table not in schemas.RAW_TABLES:
        raise ValueError(f"unknown raw table {table!r}")
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def read_all_raw(spark: SparkSession, folder: str, tables=schemas.RAW_TABLES) -> dict[str, DataFrame]:
    return {t: read_raw(spark, folder, t) for t in tables}
