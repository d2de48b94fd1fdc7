"""Prepare a corpus for training: filter, deduplicate, mix and encode its documents.

Each stage takes (spark, docs, folder), reads what the stage before it kept, and
is written as Parquet before the next one starts. All but the last return the
columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apptally.llm import exact_duplicates, mixing, near_duplicates, sentence_pieces, toxicity
from apptally.llm.tables import small_side, stored, word_count


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that score 0.7 or more, by a model fitted on the labelled documents."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.score(docs, toxicity.fit_labelled(docs, labels))
    return scored.where("score < 0.7").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact_duplicates.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies; rows without an id stay.

    Different texts that share an id are different documents.
    """
    row = unused(docs, "row")
    numbered = docs.withColumn(row, F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text"))))
    found = near_duplicates.near_duplicates(numbered, row)
    dropped = stored(found.where(F.col(row) != F.col("component_id")).select(row).distinct(), "dropped")
    return numbered.join(small_side(dropped), row, "left_anti").select(docs.columns)


def unused(docs: DataFrame, name: str) -> str:
    """The name, made longer until no column has it."""
    while name in docs.columns:
        name += "_"
    return name


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and drops documents so that the sources' words stand in the wanted proportion."""
    size = unused(docs, "words")
    sized = docs.withColumn(size, word_count(F.col("text")))
    mixed = mixing.mix(sized, mixing.alternating_weights(docs), size)
    copies = mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return copies.select("row.*").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' ids and sources with their texts as piece ids, ready for training."""
    return sentence_pieces.encode(docs, sentence_pieces.Pieces.load(), ["doc_id", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
