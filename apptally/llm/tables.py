"""Helpers shared by the corpus operators: stored steps, checked broadcasts, word counts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apptally.session import shared_dir

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"

#: Whole texts go to Python so many at a time: with 10,000, Spark's default, each worker takes about 180 MB more.
TEXTS_IN_BATCH = 1000

#: A join side of up to so many narrow rows is sent to every executor; a larger one is shuffled.
BROADCAST_ROWS = 1_000_000


def limit_batches(spark: SparkSession) -> None:
    """Let the session's Arrow batches hold at most so many rows as whole texts allow."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_IN_BATCH:
        spark.conf.set(setting, TEXTS_IN_BATCH)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a reread and not a recomputation, and Spark knows the size.
    """
    spark = df.sparkSession
    limit_batches(spark)
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored, narrow join side, hinted for broadcast only if its row count is within the bound."""
    return F.broadcast(df) if df.count() <= rows else df


def most_frequent(counts: DataFrame, room: int) -> DataFrame:
    """The rows of a stored table with the greatest `n`, at most `room` of them.

    Counts are grouped eight to a doubling; whole groups are taken from the top while they fit.
    """
    group = F.floor(F.log2("n") * 8)
    least = None
    for at, rows in sorted(counts.groupBy(group).count().collect(), reverse=True):
        if rows > room:
            break
        least, room = at, room - rows
    return counts.where(group >= least) if least is not None else counts.limit(0)


def words(text: Column) -> Column:
    """The runs of characters other than white space; null has none."""
    blanks = F.translate(F.coalesce(text, F.lit("")), SPACES[1:], " " * 5)
    return F.array_remove(F.split(blanks, " "), "")


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; null counts 0."""
    return F.size(words(text)).cast("long")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")
