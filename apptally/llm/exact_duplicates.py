"""Exact duplicates: counting quotient filters find repeated fingerprints, bytes decide.

Each partition builds counting quotient filters of its texts' 64-bit
fingerprints, one for each range of fingerprints. Filters of a range merge
without loss, since quotient and remainder give the fingerprint back. Only
texts whose fingerprint has a count above one are then compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apptally.llm.tables import SPACES, documents, small_side, stored

#: A filter is built for about so many fingerprints.
RANGE_ROWS = 1 << 13
#: A task hands over what it has after so many fingerprints.
TASK_ROWS = 1 << 20


@dataclass
class CountingQuotientFilter:
    """A sorted multiset of fingerprints: run length by quotient, then remainders and their counts."""

    quotient_bits: int
    runs: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray | None, range_bits: int) -> CountingQuotientFilter:
        """All fingerprints share their highest `range_bits` bits."""
        order = np.argsort(fingerprints, kind="stable")
        values = fingerprints[order]
        start = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        total = np.add.reduceat(counts[order], start) if counts is not None else np.diff(np.append(start, len(values)))
        distinct = values[start]
        bits = max(1, int(len(distinct)).bit_length() - 1)
        within = distinct << np.uint64(range_bits)
        runs = np.bincount((within >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        rest = 64 - range_bits - bits
        return cls(bits, runs.astype(np.uint32), distinct & np.uint64((1 << rest) - 1), total.astype(np.int64))

    def fingerprints(self, number: int, range_bits: int) -> np.ndarray:
        """The stored fingerprints of range `number`, in order."""
        quotients = np.repeat(np.arange(len(self.runs), dtype=np.uint64), self.runs)
        rest = 64 - range_bits - self.quotient_bits
        high = np.uint64((number << (64 - range_bits)) % 2**64)
        return high | (quotients << np.uint64(rest)) | self.remainders

    def merge(self, other: CountingQuotientFilter, number: int, range_bits: int) -> CountingQuotientFilter:
        both = np.concatenate([self.fingerprints(number, range_bits), other.fingerprints(number, range_bits)])
        return self.build(both, np.concatenate([self.counts, other.counts]), range_bits)


def _filters(batches: Iterator[pa.RecordBatch], range_bits: int) -> Iterator[pa.RecordBatch]:
    """The filters of one partition."""

    def rows(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        values = np.sort(np.concatenate(parts))
        numbers = (values >> np.uint64(64 - range_bits)).astype(np.int64)
        for part in np.split(values, np.flatnonzero(np.diff(numbers)) + 1):
            f = CountingQuotientFilter.build(part, None, range_bits)
            yield pa.RecordBatch.from_pydict({"number": [int(part[0]) >> (64 - range_bits)], "bits": [f.quotient_bits], "runs": [f.runs.tobytes()], "remainders": [f.remainders.tobytes()], "counts": [f.counts.tobytes()]})

    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
        size += batch.num_rows
        if size >= TASK_ROWS:
            yield from rows(waiting)
            waiting, size = [], 0
    if size:
        yield from rows(waiting)


def _repeated(batches: Iterator[pa.RecordBatch], range_bits: int) -> Iterator[pa.RecordBatch]:
    """Merges the filters of each range as they stream in; gives fingerprints with a count above one."""
    merged: dict[int, CountingQuotientFilter] = {}
    for batch in batches:
        for r in batch.to_pylist():
            f = CountingQuotientFilter(r["bits"], np.frombuffer(r["runs"], np.uint32), np.frombuffer(r["remainders"], np.uint64), np.frombuffer(r["counts"], np.int64))
            n = r["number"]
            merged[n] = merged[n].merge(f, n, range_bits) if n in merged else f
    for n, f in merged.items():
        found = f.fingerprints(n, range_bits)[f.counts > 1]
        if len(found):
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["fingerprint"])


def normal_text(text: Column) -> Column:
    """The text without its white space; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), SPACES, "")


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Values of a long column without nulls that occur more than once."""
    range_bits = max(1, (fingerprints.count() // RANGE_ROWS).bit_length())
    filters = fingerprints.mapInArrow(lambda b: _filters(b, range_bits), "number long, bits long, runs binary, remainders binary, counts binary")
    return filters.repartition("number").mapInArrow(lambda b: _repeated(b, range_bits), "fingerprint long")


def _groups(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Texts that occur more than once: their hash, how often, and the row that stays."""
    repeated = stored(repeated_fingerprints(rows.select("fingerprint")), "repeated")
    texts = docs.select(normal_text(F.col("text")).alias("normal")).withColumn("fingerprint", F.xxhash64("normal"))
    equal = texts.join(small_side(repeated), "fingerprint", "left_semi").groupBy("normal").count().where("count > 1")
    equal = stored(equal.select(F.sha2("normal", 256).alias("sha256")), "equal")
    best = F.min(F.struct((-F.col("length")).alias("shorter"), F.col("id").isNull().alias("no_id"), "id", "row")).alias("best")
    return stored(rows.join(small_side(equal), "sha256", "left_semi").groupBy("sha256").agg(best, F.count("*").alias("size")), "groups")


def _rows(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("id", F.length(text).cast("long").alias("length"), normal_text(F.col("text")).alias("normal"))
    return stored(rows.select("id", "length", F.xxhash64("normal").alias("fingerprint"), F.sha2("normal", 256).alias("sha256"), F.monotonically_increasing_id().alias("row")), "rows")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the id that stays, the group's size, whether it stays, the text's hash.

    Texts are equal when identical without white space; a null text is empty.
    Of equal texts the longest original stays, then the smallest id (a missing
    id comes last); of rows repeated in full, exactly one stays. Other columns
    are ignored; an empty table gives an empty one.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = _rows(docs)
    found = rows.join(small_side(_groups(docs, rows)), "sha256", "left")
    return found.select(
        F.col("id").alias(id_col), F.when(F.col("best").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"), F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.col("sha256").alias("text_sha256"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns, with one row for each group of equal texts: the one that `exact_duplicates` keeps."""
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    groups = _groups(plain, _rows(plain)).select("sha256", "best")
    text = F.col(f"row.`{text_col}`").cast("string")
    marked = docs.select(F.struct("*").alias("row")).withColumn("sha256", F.sha2(normal_text(text), 256)).join(small_side(groups), "sha256", "left")
    single = marked.where("best is null").select("row.*")
    best = marked.where(F.col(f"row.`{id_col}`").eqNullSafe(F.col("best.id")) & (F.length(F.coalesce(text, F.lit(""))) == -F.col("best.shorter")))
    return single.unionByName(best.dropDuplicates(["sha256"]).select("row.*"))


def duplicate_documents(spark, folder: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return exact_duplicates(documents(spark, folder))
