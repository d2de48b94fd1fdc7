"""Exact top-k search by inner product with vector-approximation files.

Each block of vectors has a stored file in which a component takes one byte: the
cell between the block's least and greatest value in which it lies. Scanning the
cells bounds every score from both sides. A vector whose highest possible score is
below the k-th highest of the least possible ones can't be among the best k, so exact
vectors are read and compared for the few others only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from apptally.llm.tables import small_side, stored

#: Vectors in a block of cells, queries in a block of queries, vectors bounded at a time.
BLOCK, QUERIES, STEP = 32_768, 1024, 4096
#: Each component is quantised to so many cells between its least and greatest value in the block.
CELLS = 256
#: So many blocks of cells meet the queries in one task.
BLOCKS_IN_TASK = 8
#: Blocks of queries, of at most about half a megabyte each for 64 components, are broadcast up to so many.
SENT_QUERIES = 64


def _by_length(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (length of the vectors, ids, vectors) for about `size` vectors of one length."""
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    joined = lambda dim: (dim, *(np.concatenate(parts) for parts in zip(*waiting.pop(dim), strict=True)))
    for batch in batches:
        ids, vectors = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
        values, ends = vectors.values.to_numpy(zero_copy_only=False), vectors.offsets.to_numpy()
        sizes = np.diff(ends)
        for dim in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == dim)
            waiting.setdefault(dim, []).append((ids[rows], values[ends[rows][:, None] + np.arange(dim)].astype(np.int64)))
            if sum(len(i) for i, _ in waiting[dim]) >= size:
                yield joined(dim)
    for dim in list(waiting):
        yield joined(dim)


def _cells(batches: Iterator[pa.RecordBatch], k: int, size: int) -> Iterator[pa.RecordBatch]:
    """The approximation of each block.

    Equal vectors score alike and the smaller id wins, so of many in a block only
    the k + 1 with the smallest ids can count: one of them may be the query itself.
    """
    for number, (dim, ids, vectors) in enumerate(_by_length(batches, size)):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
        _, same = np.unique(vectors.view(np.dtype((np.void, 8 * dim))).ravel(), return_inverse=True)
        groups = np.argsort(same, kind="stable")
        first = np.flatnonzero(np.diff(same[groups], prepend=-1))
        nth = np.arange(len(groups)) - np.repeat(first, np.diff(first, append=len(groups)))
        kept = np.sort(groups[nth <= k])
        ids, vectors = ids[kept], vectors[kept]
        low = vectors.min(0).astype(np.float64)
        width = np.maximum((vectors.max(0) - low) / CELLS, 1e-9)
        cells = np.clip((vectors - low) / width, 0, CELLS - 1).astype(np.uint8)
        block = (TaskContext.get().partitionId() << 32) + number
        yield pa.RecordBatch.from_pydict({"dim": [dim], "block": [block], "ids": [ids.astype(np.int64).tobytes()], "low": [low.tobytes()], "width": [width.tobytes()], "cells": [cells.tobytes()]})


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for dim, ids, vectors in _by_length(batches, QUERIES):
        yield pa.RecordBatch.from_pydict({"dim": [dim], "asked_ids": [ids.astype(np.int64).tobytes()], "asked": [vectors.tobytes()]})


def _reach(batches: Iterator[pa.RecordBatch], k: int, step: int) -> Iterator[pa.RecordBatch]:
    """For each query and block, the vectors that may be among the k best of the block, with the bounds of their scores."""
    for batch in batches:
        for r in batch.to_pylist():
            ids, own = np.frombuffer(r["ids"], np.int64), np.frombuffer(r["asked_ids"], np.int64)
            cells = np.frombuffer(r["cells"], np.uint8).reshape(len(ids), r["dim"])
            low, width = np.frombuffer(r["low"]), np.frombuffer(r["width"])
            asked = np.frombuffer(r["asked"], np.int64).reshape(len(own), r["dim"]).astype(np.float64)
            # Half a cell to either side, and a little more for rounding.
            off = np.abs(asked) @ (width / 2 + 1e-6)
            off += (np.abs(asked) @ (np.abs(low) + CELLS * width)) * 1e-9 + 1e-3
            best, found = np.full((len(own), k), -np.inf), []
            for at in range(0, len(ids), step):
                score = asked @ (low + (cells[at : at + step] + 0.5) * width).T
                score[own[:, None] == ids[at : at + step]] = -np.inf
                best = np.sort(np.concatenate([best, np.partition(score, -min(k, score.shape[1]), axis=1)[:, -k:] - off[:, None]], axis=1), axis=1)[:, -k:]
                query, row = np.nonzero((score + off[:, None] >= best[:, :1]) & (score > -np.inf))
                found.append((query, ids[at + row], score[query, row]))
            query, near, score = (np.concatenate(parts) for parts in zip(*found, strict=True))
            kept = score + off[query] >= best[query, 0]
            query, near, score = query[kept], near[kept], score[kept]
            yield pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(near), pa.array(score - off[query]), pa.array(score + off[query])], names=["query_id", "vec_id", "least", "most"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of `vectors` with the highest inner product for each row of `queries`.

    Both have (vec_id long, vector array<long>). Returns query_id, rank from 1,
    vec_id and score, ties to the smaller vec_id. Rows with the query's own
    vec_id are left out, vectors of another length are never compared, and a
    repeated query id is asked once. Null ids or vectors take no part. Rows that
    are repeated count one by one. An empty table on either side gives an empty one.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)
    vectors, queries = vectors.where(usable), stored(queries.where(usable).dropDuplicates(["vec_id"]), "queries")
    cells = stored(vectors.select("vec_id", "vector").mapInArrow(lambda b: _cells(b, k, BLOCK), "dim long, block long, ids binary, low binary, width binary, cells binary"), "cells")
    asked = stored(queries.select("vec_id", "vector").mapInArrow(_asked, "dim long, asked_ids binary, asked binary"), "asked")

    # Every block of cells meets every block of queries, spread over tasks by a number.
    parts = max(1, -(-cells.count() // BLOCKS_IN_TASK))
    placed = cells.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(parts)))
    everywhere = small_side(asked, SENT_QUERIES).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))
    reach = stored(placed.join(everywhere, ["dim", "part"]).mapInArrow(lambda b: _reach(b, k, STEP), "query_id long, vec_id long, least double, most double"), "reach")

    nth = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("least")))
    certain = reach.withColumn("nth", nth).where(F.col("nth") == k).select("query_id", F.col("least").alias("certain"))
    near = reach.join(certain, "query_id", "left").where("certain is null or most >= certain").select("query_id", "vec_id").distinct()
    exact = near.join(vectors, "vec_id").join(queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked")), "query_id")
    product = F.aggregate(F.zip_with("vector", "asked", lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)
    scored = exact.where(F.size("vector") == F.size("asked")).select("query_id", "vec_id", product.alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """Components as floor(256 x); vectors with null, infinite or undefined components become null."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    return embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(~broken, whole).alias("vector"))


def nearest_embeddings(spark, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = integer_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)
