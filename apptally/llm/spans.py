"""Spans found in texts, and their digest columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: (kind, start, end): code points, end exclusive.
Span = tuple[str, int, int]

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("base", T.BooleanType())]))
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))


def outside(found: list[Span], base: list[Span]) -> list[Span]:
    """Those of the found spans that touch none of the base spans."""
    taken = sorted((a, b) for _, a, b in base)
    kept, at = [], 0
    for span in sorted(found, key=lambda s: s[1]):
        while at < len(taken) and taken[at][1] <= span[1]:
            at += 1
        if not any(a < span[2] and span[1] < b for a, b in taken[at : at + 8]):
            kept.append(span)
    return kept


def find_spans(docs: DataFrame, find: Callable[[list[str]], Iterator[tuple[list[Span], list[Span]]]], id_col: str, text_col: str) -> DataFrame:
    """The id and all spans of each whole text; `find` gives (base, further) spans for each text of a batch."""

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                rows = [[{"kind": k, "start": a, "end": b, "base": own} for spans, own in ((base, True), (more, False)) for k, a, b in spans] for base, more in find([t or "" for t in part.column(1).to_pylist()])]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, _ARROW)], names=["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(batches, T.StructType([rows.schema["id"], T.StructField("spans", SPANS)])).withColumnRenamed("id", id_col)


def digests(found: DataFrame, id_col: str, kinds: list[str]) -> DataFrame:
    """Counts of base spans by kind, the hash of their list, and the list of all spans, in order of start and kind."""
    number = F.create_map(*(F.lit(x) for i, k in enumerate(kinds) for x in (k, i)))
    joined = lambda spans: F.concat_ws(",", F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(s.start, number[s.kind].alias("order"), s.end, s.kind))), lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    base = F.filter("spans", lambda s: s.base)
    count = lambda kind: F.size(F.filter(base, lambda s: s.kind == kind)).cast("long")
    counts = [count(k).alias(f"n_{k}") for k in kinds]
    return found.select(id_col, *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
