"""Mix sources to target weights by entropy balancing.

Among all ways to repeat or drop documents so that each source contributes its
target number of words, entropy balancing takes the one nearest to using every
document once. Its convex dual has one multiplier for each source: a document's
rate is an exponential tilt in its size, bounded by the most copies allowed.
The dual depends on documents only through counts and words by source and size
class, so one aggregation feeds all Newton steps, and the sources are solved in
parallel. Rates are then rounded to whole copies, larger documents first, so
that smaller ones make up for what rounding left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from apptally.llm.tables import documents, small_side, stored, word_count

#: Size classes for each doubling of the size.
CLASSES = 8
#: Documents of a class are ranked in parts of about so many.
PART_ROWS = 256
NEWTON_STEPS = 60

# The dual's value and slope at multiplier s.at, then a Newton step, or a halving of the bracket where it leaves it.
_RATE = "({most} / (1 + ({most} - 1) * exp(-{at} * c.x)))"
_SUMS = f"""aggregate(classes, named_struct('words', 0D, 'slope', 0D), (a, c) -> named_struct(
    'words', a.words + c.words * {_RATE},
    'slope', a.slope + c.words * c.x * {_RATE} * (1 - {_RATE} / {{most}})))"""
_SOLVE = f"""aggregate(sequence(1, {{steps}}), named_struct('low', -1e6D, 'high', 1e6D, 'at', 0D), (s, i) ->
    transform(array({_SUMS.replace('{at}', 's.at')}), v ->
      transform(array(named_struct('low', if(v.words < target, s.at, s.low), 'high', if(v.words < target, s.high, s.at),
                                   'next', s.at + (target - v.words) / greatest(v.slope, 1e-300D))), b ->
        named_struct('low', b.low, 'high', b.high, 'at', if(b.next > b.low and b.next < b.high, b.next, (b.low + b.high) / 2)))[0])[0]).at"""
# Whole copies by class; `left` is what the classes so far took too little.
_ROUND = """aggregate(rated, named_struct('left', 0D, 'done', cast(array() as array<struct<class: int, n: bigint, rate: double, copies: bigint>>)), (s, c) ->
    transform(array(cast(if(c.words > 0, least(greatest(round((s.left + c.words * c.rate) / (c.words / c.n)), 0), {most} * c.n), c.n) as bigint)), m ->
      named_struct('left', s.left + c.words * c.rate - m * (c.words / c.n),
                   'done', concat(s.done, array(named_struct('class', c.class, 'n', c.n, 'rate', c.rate, 'copies', m)))))[0]).done"""


def _level(sources: DataFrame, most: int) -> float:
    """Words for each unit of weight, when sources stop at `most` times their size and the others share the excess."""
    total = sources.agg(F.sum("words")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        above = F.col("words") * most <= F.col("weight") * level
        taken, weight, n = sources.agg(F.sum(F.when(above, F.col("words") * most)), F.sum(F.when(~above, F.col("weight"))), F.count(F.when(above, 1))).first()
        if n == full or not weight:
            return level
        full, level = n, (total - (taken or 0)) / weight


def mix(docs: DataFrame, weights: DataFrame, size: str, source: str = "source", most: int = 3) -> DataFrame:
    """How often each document enters a mix whose sources have the given weights.

    `size` names the column with a document's words, `weights` has (source,
    weight). The sources share the words of all documents by weight; none gets
    more than `most` times its own. Returns `row` (the document with all its
    columns) with source_size, target, rate and copies, from 0 to `most`.

    A null source is a source; sources without weight get nothing; documents
    without words have copies but take no words. Reruns agree: ranks depend on
    the rows' content only, and fully repeated rows are interchangeable. An
    empty table gives an empty one.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("key")
    words = F.coalesce(F.col(size), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("row"), key, words.alias("words"), F.xxhash64(*docs.columns).alias("digest"))
    rows = rows.withColumn("class", F.floor(F.log2(F.col("words") + 1) * CLASSES).cast("int"))

    classes = stored(rows.groupBy("key", "class").agg(F.count("*").alias("n"), F.sum("words").alias("words")), "classes")
    weighed = weights.select(key, F.coalesce("weight", F.lit(0)).cast("double").alias("weight"))
    sizes = classes.groupBy("key").agg(F.sum("words").alias("words"), F.sum("n").alias("n"))
    sources = stored(sizes.join(weighed, "key", "left").fillna(0.0, ["weight"]), "sources")
    target = F.least(F.col("weight") * _level(sources, most), F.col("words") * F.lit(float(most)))
    targets = sources.select("key", F.col("words").alias("source_size"), target.alias("target"), (F.col("words") / F.col("n")).alias("mean"))

    solve = _SOLVE.format(most=float(most), steps=NEWTON_STEPS)
    rate = _RATE.format(most=float(most), at="at")
    solved = (
        classes.join(targets, "key").withColumn("x", F.col("words") / F.col("n") / F.greatest("mean", F.lit(1e-9)))
        .groupBy("key", "source_size", "target").agg(F.reverse(F.sort_array(F.collect_list(F.struct("class", "n", "words", "x")))).alias("classes"))
        .withColumn("at", F.expr(f"if(target >= source_size * {most}D, 1e9D, if(target <= 0, -1e9D, {solve}))"))
        .withColumn("rated", F.expr(f"transform(classes, c -> named_struct('class', c.class, 'n', c.n, 'words', c.words, 'rate', {rate}))"))
        .select("key", "source_size", "target", F.explode(F.expr(_ROUND.format(most=most))).alias("c"))
    )
    plan = stored(solved.select("key", "source_size", "target", "c.class", "c.n", "c.rate", F.col("c.copies").alias("all_copies")), "plan")

    parts = F.ceil(F.col("n") / PART_ROWS)
    placed = rows.join(small_side(plan), ["key", "class"]).withColumn("part", F.pmod("digest", parts))
    first = F.when(F.col("n") > PART_ROWS, F.pmod(F.xxhash64("key", "class", "part"), F.col("n"))).otherwise(0)
    rank = F.row_number().over(Window.partitionBy("key", "class", "part").orderBy("digest")) + first
    placed = placed.withColumn("rank", rank).withColumn("extra", F.expr("all_copies % n"))
    copies = F.expr("all_copies div n + (rank * extra) div n - ((rank - 1) * extra) div n")
    return placed.select("row", "source_size", "target", "rate", copies.alias("copies"))


def alternating_weights(docs: DataFrame, source: str = "source") -> DataFrame:
    """Weights 5, 2, 1, repeating over the sources in code point order, null last; one row for each source."""
    at = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    return docs.select(source).distinct().withColumn("weight", F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (at % 3 + 1).cast("int")))


def mixed_documents(spark, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    sized = stored(documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size")), "sized")
    mixed = mix(sized, alternating_weights(sized), "size")
    return mixed.select("row.doc_id", "row.size", "source_size", "target", (F.col("row.size") * F.col("copies")).alias("taken"), "rate")
