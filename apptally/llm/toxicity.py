"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on what marks toxic texts and one
on ordinary text. The text is read in windows of one word. How long a window
stays when compressed with either dictionary tells which text it resembles;
what each pair of lengths says about a document is calibrated on labelled rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apptally.llm.tables import documents, stored

#: At most so many labelled rows of each label are fitted, each of at most so many characters.
TOXIC_ROWS, ORDINARY_ROWS, ROW_CHARS = 1500, 3000, 20_000
#: Word beginnings of these lengths may enter a dictionary.
SHORTEST, LONGEST = 4, 12
ORDINARY_ENTRIES = 6000
#: Stands before each window and in both dictionaries, so that even a short word is stored compressed.
OPENING = b"0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ "
_CACHED_WORDS = 200_000


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    how = zstandard.ZstdCompressionParameters.from_level(3, min_match=3, strategy=zstandard.STRATEGY_BTOPT, write_content_size=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    entries = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    entries.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=entries, compression_params=how)


class Distances:
    """Compressed lengths of words, remembered while they recur."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)
        self.least = len(self.toxic.compress(OPENING)), len(self.ordinary.compress(OPENING))
        self.known: dict[str, tuple[int, int, int]] = {}

    def of(self, text: str) -> set[tuple[int, int, int]]:
        """The (length, length with the toxic dictionary, with the ordinary one) that occur among the words."""
        found = set()
        for word in set(text.lower().split()):
            if (lengths := self.known.get(word)) is None:
                if len(self.known) >= _CACHED_WORDS:
                    self.known.clear()
                raw = word.encode(errors="replace")
                window = OPENING + raw + b" "
                lengths = min(len(raw), 15), min(len(self.toxic.compress(window)) - self.least[0], 20), min(len(self.ordinary.compress(window)) - self.least[1], 20)
                self.known[word] = lengths
            found.add(lengths)
        return found


@dataclass
class ToxicityModel:
    """Both dictionaries, the evidence of each pair of lengths, and the calibration to a probability."""

    toxic: bytes = b""
    ordinary: bytes = b""
    evidence: dict[tuple[int, int, int], float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(5))
    prior: float | None = None

    def features(self, lengths: set[tuple[int, int, int]]) -> list[float]:
        strongest = sorted([self.evidence.get(x, 0.0) for x in lengths] + [0.0] * 3)[-3:]
        return [*strongest, np.log1p(len(lengths)), 1.0]

    def score(self, text: str, distances: Distances) -> float:
        if self.prior is not None:
            return self.prior
        return float(1 / (1 + np.exp(-np.dot(self.features(distances.of(text)), self.weights))))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.3) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(weights)), x.T @ (y - p) - ridge * weights)
    return weights


def train(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit on labelled texts; copies count once. With one label only, every score is that label."""
    rows = list(dict(zip(texts, toxic, strict=True)).items())
    n = Counter(y for _, y in rows)
    if len(n) < 2:
        return ToxicityModel(prior=float(next(iter(n), 0)))
    seen = Counter(), Counter()
    for text, y in rows:
        seen[y].update({w[:k] for w in set(text.lower().split()) for k in range(SHORTEST, LONGEST + 1)})
    odds = lambda w: (seen[1][w] + 0.5) / (n[1] + 1) / ((seen[0][w] + 0.5) / (n[0] + 1))
    marks = [w for w, k in seen[1].items() if k >= 4 + 0.01 * n[1] and odds(w) > 8]
    marks.sort(key=lambda w: (seen[1][w] * np.log(odds(w)), w))
    common = sorted((k, w) for w, k in seen[0].most_common(ORDINARY_ENTRIES) if odds(w) < 2)
    model = ToxicityModel(" ".join([*marks, ""]).encode() + OPENING, " ".join([*(w for _, w in common), ""]).encode() + OPENING)

    distances = Distances(model.toxic, model.ordinary)
    lengths = [distances.of(text) for text, _ in rows]
    held = Counter(), Counter()
    for found, (_, y) in zip(lengths, rows, strict=True):
        held[y].update(found)
    model.evidence = {x: float(np.log((k + 0.5) / (n[1] + 1) / ((held[0][x] + 1) / (n[0] + 1)))) for x, k in held[1].items()}
    model.weights = _logistic(np.array([model.features(x) for x in lengths]), np.array([y for _, y in rows]))
    return model


_distances: dict[int, Distances] = {}


def text_score(text: Column, model: ToxicityModel) -> Column:
    """Toxicity of a text from 0 to 1. Every word counts; a null text is empty and gets a score too."""
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = sent.value
        key = hash((model.toxic, model.ordinary))
        if model.prior is None and key not in _distances:
            _distances.clear()
            _distances[key] = Distances(model.toxic, model.ordinary)
        for batch in texts:
            yield pa.array([model.score(text.as_py() or "", _distances.get(key)) for text in batch], pa.float64())

    # A filter on the score then reads it, rather than finding it once more.
    return scores.asNondeterministic()(text.cast("string"))


def fit_labelled(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of the documents that `labels` (doc_id, toxic) covers, chosen by a hash of the id.

    Ids are drawn first, so only the texts of the sample are moved. Of rows that
    share an id, the least text is taken. Texts of more than ROW_CHARS characters
    are left out. Without labelled documents every score is 0.
    """
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 50)) / float(1 << 50)
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = stored(known.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn("draw", draw), "labelled")
    found = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    # A little more than the wanted share of each label is drawn, of which the first rows are taken.
    few = lambda label, rows: known.where((F.col("toxic") == label) & (F.col("draw") <= (rows + 6 * rows**0.5) / found.get(label, 1))).orderBy("draw", "doc_id").limit(rows)
    chosen = few(1, TOXIC_ROWS).unionByName(few(0, ORDINARY_ROWS)).select("doc_id", "toxic")
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where(F.length("text") <= ROW_CHARS)
    sample = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic"))
    rows = sorted(sample.collect())
    return train([r.text for r in rows], [int(r.toxic) for r in rows])


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """`row` (the document with all its columns) and its toxicity `score`; an empty table gives an empty one.

    Repeated rows are scored alike and each comes back.
    """
    return docs.select(F.struct("*").alias("row"), text_score(F.col(text_col), model).alias("score"))


def toxic_documents(spark, folder: str) -> DataFrame:
    """Toxicity of all documents; documents whose crc32 leaves 1 when divided by 3 are held out of the fit."""
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    scored = docs.select("doc_id", text_score(F.col("text"), fit_labelled(docs, labels)).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
