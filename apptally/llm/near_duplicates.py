"""Near duplicates by the Jaccard similarity of word shingles, found exactly.

The document by shingle incidence matrix is multiplied with its transpose. Which
products can matter is found from each document's rarest shingles, as many as two
sets must share at least one of to be similar enough. For documents that meet
there, at positions and sizes that still allow the wanted overlap, the shared
shingles are counted one block of columns after another. After each block, pairs
that can no longer share enough, given their sizes, are left out.

Documents with equal shingle sets are one node. Within the list of nodes that
share a shingle, each is first compared with the most typical node of the list;
what that links needs no further comparison, so a large group of near copies
costs about one comparison for each copy. Pairs left in different components
are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from apptally.llm.components import components
from apptally.llm.tables import documents, small_side, stored
from apptally.llm.wordhash import mix, shingle_sets

#: Counters that estimate in how many documents a shingle occurs: 4 MB when sent out.
COUNTERS = 1 << 22
_CHUNK = 1 << 16
#: Shingle lists estimated to be longer than 2 to this power skip the test for a second member.
LONG_LIST = 12
#: The columns are multiplied in so many blocks, cut by shingle hash.
COLUMN_BLOCKS = 2
#: A set's signature has a bit for each 2048th of the hash range that holds any of its shingles.
_BITS = 2048
_SEED = np.uint64(0x5851F42D4C957F2D)


def _node(shingles: np.ndarray) -> int:
    """Identifies a shingle set."""
    return int(mix(mix(shingles ^ _SEED).sum(keepdims=True)).view(np.int64)[0])


def _signature(shingles: np.ndarray) -> np.ndarray:
    bits = np.zeros(_BITS, bool)
    bits[(shingles >> np.uint64(53)).astype(np.int64)] = True
    return np.packbits(bits).view(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch], words: int, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """A row for each document, then the task's shingle counters in chunks."""
    schema = pa.schema([("id", kind), ("n", pa.int64()), ("node", pa.int64()), ("bits", pa.list_(pa.int64())), ("chunk", pa.int32()), ("counts", pa.binary())])
    counts, waiting, size = np.zeros(COUNTERS, np.uint32), [], 0
    for batch in batches:
        n, nodes, bits = [], [], []
        for _, s in shingle_sets(batch.column(1), words):
            n.append(len(s))
            nodes.append(_node(s) if len(s) else None)
            bits.append(_signature(s))
            waiting.append(s % np.uint64(COUNTERS))
            size += len(s)
            if size > COUNTERS:
                counts += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
                waiting, size = [], 0
        none = pa.nulls(len(n), pa.int32()), pa.nulls(len(n), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(nodes, pa.int64()), pa.array(bits, pa.list_(pa.int64())), *none], schema=schema)
    if waiting:
        counts += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
    for k in range(COUNTERS // _CHUNK):
        part = counts[k * _CHUNK : (k + 1) * _CHUNK]
        if part.any():
            yield pa.RecordBatch.from_arrays([pa.nulls(1, kind), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.list_(pa.int64())), pa.array([k], pa.int32()), pa.array([zstandard.compress(part.tobytes(), 1)], pa.binary())], schema=schema)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up counters by chunk as they stream in; gives the logarithm of each total in a byte."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            totals[k] = totals.get(k, 0) + np.frombuffer(zstandard.decompress(counts), np.uint32).astype(np.uint64)
    if totals:
        logs = [np.log2(np.maximum(v, 1)).astype(np.uint8).tobytes() for v in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(logs, pa.binary())], names=["chunk", "logs"])


def _rare_block(batches: Iterator[pa.RecordBatch], words: int, percent: int, logs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The first columns of each distinct set, rarest first: shingle, node, set size, position."""
    seen: set[int] = set()
    for batch in batches:
        out: list[list[np.ndarray]] = [[], [], [], [], []]
        for _, s in shingle_sets(batch.column(0), words):
            if not len(s) or (node := _node(s)) in seen:
                continue
            if len(seen) >= 1_000_000:
                seen.clear()
            seen.add(node)
            length = len(s) - (percent * len(s) + 99) // 100 + 1
            log = logs[s % np.uint64(COUNTERS)]
            first = np.argsort((log.astype(np.uint64) << np.uint64(58)) | (s >> np.uint64(6)), kind="stable")[:length]
            for column, values in zip(out, (s[first].view(np.int64), np.full(length, node, np.int64), np.full(length, len(s), np.int32), np.arange(length, dtype=np.int32), log[first] >= LONG_LIST), strict=True):
                column.append(values)
        if out[0]:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], names=["shingle", "node", "n", "at", "long"])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The shingles of each set in each block of columns, in as many rows as there are blocks."""
    cuts = (np.arange(1, COLUMN_BLOCKS, dtype=np.float64) * (2.0**64 / COLUMN_BLOCKS)).astype(np.uint64)
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            found = [s for _, s in shingle_sets(batch.column(0).slice(first, 256), words) if len(s)]
            if found:
                sizes = [np.diff(np.searchsorted(s, cuts), prepend=0, append=len(s)) for s in found]
                offsets = np.append(0, np.cumsum(np.concatenate(sizes))).astype(np.int32)
                nodes, blocks = np.repeat([_node(s) for s in found], COLUMN_BLOCKS), np.tile(np.arange(COLUMN_BLOCKS, dtype=np.int32), len(found))
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(blocks), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found).view(np.int64)))], names=["node", "block", "shingles"])


def _overlapping(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b, n_a, n_b) that share enough shingles, counted block by block."""
    counts = pairs.select("*", F.lit(0).alias("shared"), F.col("n_a").alias("rest_a"), F.col("n_b").alias("rest_b"))
    for block in range(COLUMN_BLOCKS):
        part = sets.where(F.col("block") == block).drop("block")
        both = counts.join(part.withColumnsRenamed({"node": "a", "shingles": "of_a"}), "a").join(part.withColumnsRenamed({"node": "b", "shingles": "of_b"}), "b")
        counts = both.select(
            "a", "b", "n_a", "n_b", (F.col("shared") + F.size(F.array_intersect("of_a", "of_b"))).alias("shared"),
            *((F.col(f"rest_{x}") - F.size(f"of_{x}")).alias(f"rest_{x}") for x in "ab"))
        most = F.col("shared") + F.least("rest_a", "rest_b")
        counts = counts.where(most * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent)
    return counts.select("a", "b")


def _may_link(n: Column, at: Column, other_n: Column, other_at: Column, percent: int) -> Column:
    """Whether sets of these sizes that meet first at these positions can share enough."""
    return F.least(n - at, other_n - other_at) * (100 + percent) >= (n + other_n) * percent


def _links(docs: DataFrame, profiles: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of nodes whose full sets are similar enough.

    Each bit in which two signatures differ is a shingle that only one set has,
    so most pairs are ruled out before any full set is read.
    """
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    both = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    signed = profiles.join(both, "node", "left_semi").groupBy("node").agg(F.first("n").alias("n"), F.first("bits").alias("bits"))
    signed = stored(signed, "signatures")
    bounded = (pairs.join(signed.withColumnsRenamed({"node": "a", "n": "n_a", "bits": "bits_a"}), "a")
               .join(signed.withColumnsRenamed({"node": "b", "n": "n_b", "bits": "bits_b"}), "b"))
    apart = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    most = (F.col("n_a") + F.col("n_b") - apart) / 2
    pairs = stored(bounded.where(most * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent).select("a", "b", "n_a", "n_b"), "pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = stored(profiles.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("id").alias("id")).select("id").distinct(), "wanted")
    texts = docs.join(small_side(wanted), "id", "left_semi").select("text")
    sets = stored(texts.mapInArrow(lambda b: _sets(b, words), "node long, block int, shingles array<long>"), "sets")
    # Only repeated ids give a set twice, so the sets are rarely moved for this.
    if not sets.groupBy("node", "block").count().where("count > 1").isEmpty():
        sets = stored(sets.dropDuplicates(["node", "block"]), "sets")
    return _overlapping(pairs, sets, percent)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, the number of its distinct shingles and its component.

    Two documents link when their shingle sets have a Jaccard similarity of at
    least `percent`; component_id is the least id reachable by links. Words
    are runs of characters other than white space with A-Z lowered. A document
    with fewer words than a shingle has one, its whole word sequence; one
    without words (null or empty text) links with nothing. Repeated rows are
    equal documents and each comes back. A row without an id comes back with
    no component. Other columns are ignored; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema["id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type

    arrow = to_arrow_type(kind)
    schema = T.StructType([T.StructField("id", kind), T.StructField("n", T.LongType()), T.StructField("node", T.LongType()), T.StructField("bits", T.ArrayType(T.LongType())), T.StructField("chunk", T.IntegerType()), T.StructField("counts", T.BinaryType())])
    passed = stored(docs.mapInArrow(lambda b: _profiles(b, words, arrow), schema), "profiles")
    profiles = passed.where("chunk is null").select("id", "n", "node", "bits")

    logs = np.zeros(COUNTERS, np.uint8)
    totals = passed.where("chunk is not null").select("chunk", "counts").repartition(8, "chunk").mapInArrow(_totals, "chunk int, logs binary")
    for k, part in totals.collect():  # COUNTERS bytes in all
        logs[k * _CHUNK : (k + 1) * _CHUNK] = np.frombuffer(part, np.uint8)
    sent = spark.sparkContext.broadcast(logs)

    block = docs.where("id is not null").select("text").mapInArrow(lambda b: _rare_block(b, words, percent, sent.value), "shingle long, node long, n int, at int, long boolean")
    # The counters never estimate too low, so a list that meets in this window has a bounded length.
    same = Window.partitionBy("shingle")
    short = block.where("not long").withColumns({"least": F.min("node").over(same), "most": F.max("node").over(same)}).where("least < most")
    lists = stored(short.select("shingle", "node", "n", "at").unionByName(block.where("long").select("shingle", "node", "n", "at")), "lists")

    typical = lists.groupBy("shingle").agg(F.min(F.struct("at", "n", "node")).alias("hub"), F.min("node").alias("least"), F.max("node").alias("most")).where("least < most").select("shingle", "hub")
    listed = lists.join(typical, "shingle").where("node != hub.node")
    near_hub = listed.where(_may_link(F.col("n"), F.col("at"), F.col("hub.n"), F.col("hub.at"), percent))
    links = stored(_links(docs, profiles, near_hub.select(F.col("node").alias("a"), F.col("hub.node").alias("b")), words, percent), "near")

    roots = stored(components(links), "roots")
    rest = listed.join(roots, "node", "left").select("shingle", "node", "n", "at", F.coalesce("root", "node").alias("root"))
    open_lists = rest.groupBy("shingle").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most").select("shingle")
    rest = stored(rest.join(open_lists, "shingle", "left_semi"), "rest")
    other = rest.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("node", "n", "at", "root")))
    apart = rest.join(other, "shingle").where((F.col("node") < F.col("other_node")) & (F.col("root") != F.col("other_root")) & _may_link(F.col("n"), F.col("at"), F.col("other_n"), F.col("other_at"), percent))
    more = stored(_links(docs, profiles, apart.select(F.col("node").alias("a"), F.col("other_node").alias("b")), words, percent), "near")
    if not more.isEmpty():
        roots = stored(components(links.unionByName(more)), "roots")

    named = profiles.where("node is not null and id is not null").groupBy("node").agg(F.min("id").alias("least_id"))
    named = named.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("least_id").alias("component"))
    by_node = stored(named.join(least, "root").select("node", "component"), "groups")
    found = profiles.join(by_node, "node", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Near-duplicate components of all documents: shingles of five words, similarity of 0.8 or more."""
    return near_duplicates(documents(spark, folder))
