"""How text filters interact: what each removes in every order of applying them.

Documents are counted by the set of filters that they fail. Such a set is a row
of a matrix that holds 0 for the filters it fails and infinity for the others; the
place of each filter in each order is a second matrix. Their min-plus product says
at which step a document with these failures goes, and with that a few matrix
products turn the counts into the figures of all orders and steps.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from apptally.llm.tables import documents, small_side, stored, words

#: Under so many words a text is short (A). Under so many distinct ones in 100 it repeats itself (B).
LEAST_WORDS, LEAST_DISTINCT = 50, 65
#: With over so many capitals among 100 characters a text shouts (C). With any of these signs it is markup (D).
MOST_CAPITALS, SIGNS = 5, "#$%&*|"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FIGURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text, by letter: whether it fails."""
    found, length = words(text), F.length(text)
    n, distinct = F.size(found), F.size(F.array_distinct(found))
    without = lambda signs: F.length(F.translate(text, signs, ""))
    return {
        "A": n < LEAST_WORDS,
        "B": 100 * distinct < LEAST_DISTINCT * n,
        "C": 100 * (length - without(CAPITALS)) > MOST_CAPITALS * length,
        "D": without(SIGNS) < length,
    }


class Orders:
    """All orders of some filters, and what a document counts for in each of their steps."""

    def __init__(self, letters: str) -> None:
        k = len(letters)
        orders = np.array(list(itertools.permutations(range(k))))
        self.names = ["".join(letters[i] for i in order) for order in orders.tolist()]
        place = np.argsort(orders, axis=1).T  # the inverse permutations: filter by order
        fails = (np.arange(1 << k)[:, None] >> np.arange(k)) & 1 == 1
        # The min-plus product: 0 for a filter that the document fails, infinity for the others.
        gone = np.min(np.where(fails, 0.0, np.inf)[:, :, None] + place, axis=1)[:, :, None]
        step = np.arange(k)
        here, fails_here = gone == step, fails[:, orders]
        total = np.zeros((1 << k, k), np.int64)  # removals by each filter over all orders
        for i in range(k):
            total[:, i] = here[:, np.arange(len(orders)), place[i]].sum(1)
        alone = (fails.sum(1) == 1)[:, None, None] & fails_here
        self.documents = {"kept": gone > step, "removed": here, "redundant": fails_here & (gone < step), "unique_fails": alone, "shapley": total[:, orders]}
        self.here = here

    def figures(self, counts: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """From (parts, sets of failures) counts: (parts, orders, steps) figures."""
        apply = lambda values, matrix: np.tensordot(values, matrix.astype(np.int64), 1)
        return {name: apply(counts, m) for name, m in self.documents.items()} | {"good_lost": apply(good, self.here), "toxic_lost": apply(toxic, self.here)}


def interactions(failures: DataFrame, letters: str) -> DataFrame:
    """What each filter removes at each step of every order, for each part of the documents.

    `failures` has the columns part, fails (bit i is set for those that fail the
    filter letters[i]), n, good and toxic (numbers of documents), any number of
    rows for each. All orders of the letters are counted, so there should be few.
    """
    sets = 1 << len(letters)
    summed = failures.groupBy("part", "fails").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))
    # At most `sets` entries for a part.
    parts = summed.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("counts"))

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = Orders(letters)
        names, steps = pa.array(orders.names), len(letters)
        cells = len(names) * steps
        for rows in (batch.slice(first, 64) for batch in batches for first in range(0, batch.num_rows, 64)):
            lists, matrix = rows.column("counts"), np.zeros((3, rows.num_rows, sets), np.int64)
            owner = lists.value_parent_indices().to_numpy()
            fails, *values = (c.to_numpy() for c in lists.flatten().flatten())
            for m, v in zip(matrix, values, strict=True):
                m[owner, fails] = v
            found = orders.figures(*matrix)
            part = rows.column("part").take(pa.array(np.repeat(np.arange(rows.num_rows), cells)))
            order = names.take(pa.array(np.tile(np.repeat(np.arange(len(names)), steps), rows.num_rows)))
            step = pa.array(np.tile(np.arange(1, steps + 1), rows.num_rows * len(names)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([part, order, step, *(pa.array(found[f].ravel()) for f in FIGURES)], names=["part", "filter_order", "step", *FIGURES])

    return parts.mapInArrow(figures, "part string, filter_order string, step int, " + ", ".join(f"{f} long" for f in FIGURES))


def filter_interactions(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Audits five filters over whole texts: short (A), repetitive (B), capitals (C), signs (D), copy (E).

    A text is a copy if a document with a smaller id has exactly the same, whatever
    becomes of that one. Of rows that share the smallest id, one is the original; a
    missing id comes last. Returns for every part, order of the filters and step:
    documents `kept` after it, `removed` by it, failing its filter but gone before
    (`redundant`), failing no other filter (`unique_fails`), removed here though
    labelled good or toxic (`good_lost`, `toxic_lost`), and removed by its filter
    over all orders (`shapley`). `labels` has doc_id, quality and toxic; documents
    without a label are neither good nor toxic. A null text is empty, a null part
    the empty string. An empty table gives an empty one.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    failures = text_failures(F.col("text"))
    fails = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failures.values())), F.lit(0))
    narrow = stored(rows.select("id", "part", fails.cast("int").alias("fails"), F.sha2("text", 256).alias("sha256")), "failures")
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(*(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(a) for c, a in (("quality", "good"), ("toxic", "toxic"))))
    marked = narrow.join(small_side(stored(marks.where("good + toxic > 0"), "labels")), "id", "left").fillna(0, ["good", "toxic"])

    # Equal texts fail the same filters, so a group of copies shrinks to a row for each part and label.
    groups = marked.groupBy("sha256", "part", "fails", "good", "toxic").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    first = F.row_number().over(Window.partitionBy("sha256").orderBy(F.col("id").asc_nulls_last(), "part", "good", "toxic")) == 1
    original = first.cast("int").alias("original")
    copy = 1 << len(failures)
    split = groups.select("*", original).select("part", "good", "toxic", F.explode(F.array(
        F.struct(F.col("fails"), F.col("original").cast("long").alias("n")),
        F.struct((F.col("fails") + copy).alias("fails"), (F.col("n") - F.col("original")).alias("n")))).alias("one"))
    counted = split.where("one.n > 0").select("part", "one.fails", "one.n", (F.col("good") * F.col("one.n")).alias("good"), (F.col("toxic") * F.col("one.n")).alias("toxic"))
    return interactions(counted, "".join(failures) + "E")


def filter_interactions_in_documents(spark, folder: str) -> DataFrame:
    """The five filters over all documents, by source."""
    return filter_interactions(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
