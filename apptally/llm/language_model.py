"""Log-probabilities of texts from a log-bilinear neural model.

Words are counted over the whole corpus. The most frequent ones are classes of
their own, the others are dealt over shared classes by their hash. There are more
classes of both kinds the more distinct words there are. The model predicts a
word's class from the two before it, and a shared class is divided by its words'
counts, with one word of it that training has not seen. It is trained
by noise-contrastive estimation: every partition trains on its own texts from
the same start, and the parameters are averaged. Matrix products then give the
normalising sum for every pair of preceding classes, so scores are true
probabilities at the cost of a lookup. As what precedes a word, rare classes share
a fixed number of contexts, so the table of sums has a bounded size.

A word's probability is the mean of the neural one and its share of all words:
where a context says little, as in a small corpus, the share keeps the score good.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apptally.llm.tables import documents, most_frequent, stored
from apptally.llm.wordhash import hashed_words

#: Words with a class of their own in the smallest corpus, and the length of a class's vector.
OWN_WORDS, WIDTH = 1023, 24
#: So many of the most frequent words, at most, are sent to every task; the others are looked up by a join.
SENT_WORDS = 200_000
#: Contexts, and how many of them classes share that aren't among the most frequent: a table of 16 MB for pairs of them.
CONTEXTS, SHARED_CONTEXTS = 2048, 512
#: Parameters are averaged in blocks of so many.
PARAMETER_BLOCK = 1 << 14
#: Training: pairs in a step, noise words drawn for each step, step size.
STEP, NOISE, RATE = 4096, 48, 0.15
_FLUSH = 4_000_000
#: The end of a text is a token.
TEXT_END = 0x7E57E4D


def _token_rows(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, word hashes with an end after each text, first token of each text)."""
    for first, hashes, rows in hashed_words(texts):
        ends = rows[1:]
        yield first, np.insert(hashes, ends, TEXT_END), rows[:-1] + np.arange(len(ends))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0

    def rows() -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    for batch in batches:
        for _, tokens, _ in _token_rows(batch.column(0)):
            waiting.append(tokens)
            size += len(tokens)
            if size >= _FLUSH:
                yield rows()
                waiting, size = [], 0
    if size:
        yield rows()


def _shared_class(words: np.ndarray, shared: int) -> np.ndarray:
    return ((words >> np.uint64(1)) % np.uint64(shared)).astype(np.int64)


@dataclass
class Vocabulary:
    """The most frequent words by hash, their counts and classes, and the totals over all words.

    The first `shared` classes hold the words without their own. Sizes are the
    classes' counts, with every word's raised by one and an unseen word in each shared class.
    """

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    sizes: np.ndarray
    shared: int
    tokens: int
    distinct: int

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: whether it is here, its count, its class."""
        classes = _shared_class(tokens, self.shared)
        if not len(self.words):
            return np.zeros(len(tokens), bool), np.zeros(len(tokens), np.int64), classes
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        here = self.words[at] == tokens
        return here, np.where(here, self.counts[at], 0), np.where(here, self.classes[at], classes)

    def unigram(self) -> np.ndarray:
        """The share of each class."""
        return self.sizes / self.sizes.sum()

    def contexts(self) -> np.ndarray:
        """The context that each class is when it precedes a word."""
        classes = np.arange(len(self.sizes))
        if len(classes) <= CONTEXTS:
            return classes
        # Classes of one word are in order of their frequency.
        frequent = classes - self.shared
        own = (frequent >= 0) & (frequent < CONTEXTS - SHARED_CONTEXTS)
        return np.where(own, SHARED_CONTEXTS + frequent, classes % SHARED_CONTEXTS)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """From a stored (word, n) table: exact totals, and as many frequent words as may be sent."""
    total = counts.agg(F.sum("n"), F.count("*")).first()
    found = most_frequent(counts, SENT_WORDS).toPandas()
    words, n = found["word"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(np.int64)
    more = math.isqrt(int(total[1]))
    shared, own = more + 1, np.lexsort((words, -n))[: OWN_WORDS + more]
    sizes = np.ones(shared + len(own))
    for at, size in counts.groupBy((F.shiftrightunsigned("word", 1) % shared).alias("class")).agg(F.sum(F.col("n") + 1)).collect():
        sizes[at] += size
    classes = _shared_class(words, shared)
    np.subtract.at(sizes, classes[own], n[own] + 1)
    classes[own] = np.arange(shared, len(sizes))
    sizes[shared:] = n[own] + 1
    by_word = np.argsort(words)
    return Vocabulary(words[by_word], n[by_word], classes[by_word], sizes, shared, int(total[0] or 0), int(total[1]))


def _start(unigram: np.ndarray) -> dict[str, np.ndarray]:
    draw, classes = np.random.default_rng(7), len(unigram)
    return {
        "word": draw.normal(0, 0.1, (min(classes, CONTEXTS), WIDTH)).astype(np.float32), "next": draw.normal(0, 0.1, (classes, WIDTH)).astype(np.float32),
        "near": np.ones(WIDTH, np.float32), "far": np.full(WIDTH, 0.5, np.float32), "bias": np.log(unigram + 1e-12).astype(np.float32),
    }


def _preceding(contexts: np.ndarray, starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The context before each token and the one before that; a text begins after text ends."""
    near, far = np.roll(contexts, 1), np.roll(contexts, 2)
    near[starts] = end
    far[starts] = end
    second = starts + 1
    far[second[second < len(contexts)]] = end
    return near, far


def _train_step(p: dict, squares: dict, unigram: np.ndarray, target: np.ndarray, near: np.ndarray, far: np.ndarray, draw: np.random.Generator) -> None:
    noise = draw.choice(len(unigram), NOISE, p=unigram)
    log_noise = np.log(NOISE * unigram + 1e-12).astype(np.float32)
    a, b = p["word"][near], p["word"][far]
    context = a * p["near"] + b * p["far"]
    true = (context * p["next"][target]).sum(1) + p["bias"][target] - log_noise[target]
    false = context @ p["next"][noise].T + p["bias"][noise] - log_noise[noise]
    up = 1 / (1 + np.exp(np.clip(true, -30, 30)))
    down = -1 / (1 + np.exp(-np.clip(false, -30, 30)))
    back = up[:, None] * p["next"][target] + down @ p["next"][noise]
    change = {k: np.zeros_like(v) for k, v in p.items()}
    np.add.at(change["next"], target, up[:, None] * context)
    np.add.at(change["next"], noise, down.T @ context)
    np.add.at(change["bias"], target, up)
    np.add.at(change["bias"], noise, down.sum(0))
    np.add.at(change["word"], near, back * p["near"])
    np.add.at(change["word"], far, back * p["far"])
    change["near"], change["far"] = (back * a).sum(0), (back * b).sum(0)
    for k, g in change.items():
        squares[k] += g * g
        p[k] += RATE * g / np.sqrt(squares[k])


def _trained(batches: Iterator[pa.RecordBatch], words: Vocabulary) -> Iterator[pa.RecordBatch]:
    """This partition's parameters in blocks, weighted by the steps they took."""
    unigram, contexts = words.unigram(), words.contexts()
    p, draw, steps = _start(unigram), np.random.default_rng(11), 0
    squares = {k: np.full_like(v, 1.0) for k, v in p.items()}
    end = int(contexts[words.find(np.array([TEXT_END], np.uint64))[2][0]])
    for batch in batches:
        for _, tokens, starts in _token_rows(batch.column(0)):
            classes = words.find(tokens)[2]
            near, far = _preceding(contexts[classes], starts, end)
            order = draw.permutation(len(classes))
            for at in range(0, len(order), STEP):
                now = order[at : at + STEP]
                _train_step(p, squares, unigram, classes[now], near[now], far[now], draw)
                steps += 1
    if steps:
        flat = np.concatenate([v.ravel() for v in p.values()]).astype(np.float64) * steps
        parts = [flat[at : at + PARAMETER_BLOCK].tobytes() for at in range(0, len(flat), PARAMETER_BLOCK)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts)), pa.int32()), pa.array(parts, pa.binary()), pa.array(np.full(len(parts), float(steps)))], names=["block", "parameters", "steps"])


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds blocks up as they stream in; gives the mean of each."""
    sums: dict[int, np.ndarray] = {}
    steps: dict[int, float] = {}
    for batch in batches:
        for block, parameters, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            sums[block] = sums.get(block, 0) + np.frombuffer(parameters)
            steps[block] = steps.get(block, 0) + n
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([(v / steps[k]).tobytes() for k, v in sums.items()], pa.binary())], names=["block", "parameters"])


class Scorer:
    """Log-probabilities by preceding classes, with a table of normalising sums from matrix products over the parameters."""

    def __init__(self, p: dict[str, np.ndarray]) -> None:
        self.near, self.far, self.next, self.bias = p["word"] * p["near"], p["word"] * p["far"], p["next"], p["bias"]
        contexts = len(self.near)
        grown, self.total = np.exp(self.far @ self.next.T).T, np.empty((contexts, contexts), np.float32)
        for at in range(0, contexts, 128):
            self.total[at : at + 128] = np.log(np.exp(self.near[at : at + 128] @ self.next.T + self.bias) @ grown)

    def log10(self, target: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        score = np.einsum("ij,ij->i", self.near[near] + self.far[far], self.next[target]) + self.bias[target]
        return (score - self.total[near, far]).astype(np.float64) / np.log(10)


def fit(texts: DataFrame, words: Vocabulary) -> Scorer:
    """Train on every row of a one-column table of texts."""
    sent = texts.sparkSession.sparkContext.broadcast(words)
    parts = texts.mapInArrow(lambda b: _trained(b, sent.value), "block int, parameters binary, steps double")
    means = parts.repartition(8, "block").mapInArrow(_averaged, "block int, parameters binary").collect()
    flat = np.concatenate([np.frombuffer(r.parameters) for r in sorted(means)] or [np.zeros(0)])
    start, at = _start(words.unigram()), 0
    for k, v in start.items() if len(flat) else ():
        start[k] = flat[at : at + v.size].reshape(v.shape).astype(np.float32)
        at += v.size
    return Scorer(start)


def _scored(batches: Iterator[pa.RecordBatch], words: Vocabulary, model: Scorer) -> Iterator[pa.RecordBatch]:
    """Sums over each text's frequent words; the others are handed on by hash."""
    of_class, contexts, share = np.log10(words.sizes), words.contexts(), 1 / words.sizes.sum()
    end = int(contexts[words.find(np.array([TEXT_END], np.uint64))[2][0]])
    for batch in batches:
        parts: list[list[np.ndarray]] = [[] for _ in range(5)]
        rare, sizes = [], []
        for _, tokens, starts in _token_rows(batch.column("text")):
            here, counts, classes = words.find(tokens)
            logs = np.where(here, np.log10(counts + 1.0), 0.0)
            # Both probabilities are the word's count, raised by one, times what stands here.
            neural = 10 ** (model.log10(classes, *_preceding(contexts[classes], starts, end)) - of_class[classes])
            mixed = np.log10((neural + share) / 2) + logs
            lengths = np.diff(np.append(starts, len(tokens)))
            known = np.add.reduceat(here.astype(np.int64), starts)
            for part, values in zip(parts, (lengths, known, np.add.reduceat(logs, starts), np.add.reduceat(mixed, starts)), strict=False):
                part.append(values)
            rare.append(tokens[~here].view(np.int64))
            sizes.append(lengths - known)
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32) if sizes else np.zeros(1, np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rare) if rare else np.zeros(0, np.int64)))
        columns = [pa.array(np.concatenate(part)) for part in parts[:4]] if sizes else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
        yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(batch.num_columns - 1)), *columns, lists], names=[*batch.schema.names[:-1], "n_tokens", "n_known", "logs", "neural", "rare"])


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Unigram and neural log10 probability of every text, learned from the rows that are not held out.

    Tokens are words with A-Z lowered and one end for each text; a null text is
    empty and has only its end. Returns the id, held_out, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score and score. Repeated
    rows count and come back as often as they occur. Other columns are ignored.
    With nothing to learn from, every token is an unseen word. An empty table
    gives an empty one.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).cast("string").alias("text"))
    texts = rows.where("not held_out").select("text")
    counts = stored(texts.mapInArrow(_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    words = vocabulary(counts)
    model = fit(texts, words)
    sent = spark.sparkContext.broadcast((words, model))

    numbered = rows.select("id", "held_out", F.monotonically_increasing_id().alias("row"), "text")
    schema = T.StructType(numbered.schema.fields[:-1]).add("n_tokens", "long").add("n_known", "long").add("logs", "double").add("neural", "double").add("rare", T.ArrayType(T.LongType()))
    scored = stored(numbered.mapInArrow(lambda b: _scored(b, *sent.value), schema), "scored")
    looked_up = (
        scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
        .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    total = float(np.log10(words.tokens + words.distinct + 1))
    shared = F.coalesce("more_logs", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + shared - F.col("n_tokens") * total).alias("base_score"), (F.col("neural") + shared).alias("score"))


def score_documents(spark, folder: str) -> DataFrame:
    """Score all documents; those whose crc32 leaves 2 when divided by 7 are held out of training."""
    return score_texts(documents(spark, folder), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
