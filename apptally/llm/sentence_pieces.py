"""SentencePiece encoding and decoding with a relational lattice.

Texts are cut into units: a word with the blanks before it. Each frequent unit
is encoded once: its substrings are joined to the piece table, which gives the
edges of a lattice, and a fold over the edges finds the path that the model
takes. The ids of these units are sent to every task. A rare unit gets the same
lattice and fold where its text is, so no text or id is shuffled.

The model is a byte-pair one: starting from single characters, it merges the
neighbours that make the piece with the highest score, the leftmost first. (The
path with the highest sum of scores is another one.) Characters without a piece
become byte pieces.
"""

from __future__ import annotations

import heapq
import itertools
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apptally.llm.tables import documents, most_frequent, stored
from apptally.llm.wordhash import BYTES, segment_hashes, slices

#: So many of the most frequent units, at most, are sent to every task.
SENT_UNITS = 250_000
#: A unit longer than so many bytes is encoded where its text is, however often it occurs.
UNIT_BYTES = 256
BLANK = "▁"
#: A task hands over the distinct units it has after about so many.
FLUSH_UNITS = 200_000
#: A task remembers the ids of up to so many rare units.
KNOWN_UNITS = 50_000


@dataclass
class Pieces:
    """The piece table of a model file, and where its byte pieces begin."""

    names: list[str]
    scores: list[float]
    usable: list[bool]
    first_byte: int

    @classmethod
    def load(cls, path: str | None = None) -> Pieces:
        """Read where the job is started; the path defaults to a file in TOKENIZER_DIR."""
        model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        ids = range(model.get_piece_size())
        usable = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids]
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], usable, model.piece_to_id("<0x00>"))

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(n, i) for i, (n, u) in enumerate(zip(self.names, self.usable, strict=True)) if u]
        return spark.createDataFrame(rows, "piece string, id int")

    def order(self) -> list[int]:
        """For each id, how many scores are higher. The entry at -1 stands for no piece and comes last."""
        places = {score: i for i, score in enumerate(sorted(set(self.scores), reverse=True))}
        return [*(places[s] for s in self.scores), len(places)]

    def raw(self) -> list[bytes]:
        """What each id stands for in a decoded text."""
        texts = [n.replace(BLANK, " ").encode() if u else b"" for n, u in zip(self.names, self.usable, strict=True)]
        for b in range(256):
            texts[self.first_byte + b] = bytes([b])
        return texts


def _units(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yields (bytes, start of each unit, hashes, offsets of each row's units)."""
    for _, part, rows in slices(texts):
        blank, line = part == 32, part == 10
        start = line.copy()
        start[1:] |= line[:-1] | (blank[1:] & ~blank[:-1])
        start[rows[:-1][rows[:-1] < len(part)]] = True
        at = np.flatnonzero(start)
        yield part, at, segment_hashes(part, at, BYTES), np.searchsorted(at, rows)


def _distinct_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple[np.ndarray, np.ndarray, list[bytes]]] = []
    size = 0

    def rows() -> pa.RecordBatch:
        hashes, first, back = np.unique(np.concatenate([h for h, _, _ in waiting]), return_index=True, return_inverse=True)
        n = np.bincount(back, weights=np.concatenate([k for _, k, _ in waiting])).astype(np.int64)
        texts = [t for _, _, own in waiting for t in own]
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array([texts[i].decode() for i in first]), pa.array(n)], names=["unit", "text", "n"])

    for batch in batches:
        for part, at, hashes, _ in _units(batch.column(0)):
            ends, raw = np.append(at, len(part))[1:], part.tobytes()
            short = ends - at <= UNIT_BYTES
            at, ends = at[short], ends[short]
            found, first, n = np.unique(hashes[short], return_index=True, return_counts=True)
            waiting.append((found, n, [raw[at[i] : ends[i]] for i in first]))
            size += len(found)
            if size >= FLUSH_UNITS:
                yield rows()
                waiting, size = [], 0
    if size:
        yield rows()


def _cuts(size: int, edge: Callable[[int, int], int], order: list[int]) -> list[int]:
    """Where the path of a short text has its cuts."""
    cuts = list(range(size + 1))
    joins = [order[edge(a, b)] for a, b in zip(cuts, cuts[2:], strict=False)]
    while joins and (best := min(joins)) < order[-1]:
        at = joins.index(best)
        del cuts[at + 1], joins[at]
        for i in (at - 1, at):
            if 0 <= i < len(joins):
                joins[i] = order[edge(cuts[i], cuts[i + 2])]
    return cuts


def _long_cuts(size: int, edge: Callable[[int, int], int], order: list[int]) -> list[int]:
    """The same cuts with the possible joins in a heap, so that time grows little faster than the text."""
    ends, before = [*range(1, size + 1), 0], list(range(-1, size))  # by the start of a part; an end of 0: none starts here
    heap = [(join, a, a + 2) for a in range(size - 1) if (join := order[edge(a, a + 2)]) < order[-1]]
    heapq.heapify(heap)
    while heap:
        _, a, b = heapq.heappop(heap)
        middle = ends[a]
        if not middle or ends[middle] != b:
            continue  # one of the two parts has been joined with another
        ends[a], ends[middle], before[b] = b, 0, a
        for start, end in ((before[a], b), (a, ends[b])):
            if start >= 0 and end and (join := order[edge(start, end)]) < order[-1]:
                heapq.heappush(heap, (join, start, end))
    return [a for a, end in enumerate(ends) if end] + [size]


def _path(text: str, edge: Callable[[int, int], int], order: list[int], first_byte: int) -> list[int]:
    """Joins neighbours, best score first, until no edge spans two; edge(start, end) is a piece id or -1."""
    cuts = _long_cuts(len(text), edge, order) if len(text) > UNIT_BYTES else _cuts(len(text), edge, order)
    path = []
    for a, b in itertools.pairwise(cuts):
        piece = edge(a, b)
        path.extend([piece] if piece >= 0 else [first_byte + c for c in text[a:b].encode()])
    return path


def _paths(batches: Iterator[pa.RecordBatch], order: list[int], first_byte: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("edges")
        packed, ends = lists.values.to_numpy(), lists.offsets.to_numpy().tolist()
        keys, ids = (packed >> 32).tolist(), (packed & 0xFFFFFFFF).tolist()
        out = []
        for text, a, b in zip(batch.column("text").to_pylist(), ends, ends[1:], strict=False):
            edges = dict(zip(keys[a:b], ids[a:b], strict=True))
            out.append(_path(text, lambda start, end, edges=edges: edges.get(start << 16 | end, -1), order, first_byte))
        yield pa.RecordBatch.from_arrays([batch.column("unit"), pa.array(out, pa.list_(pa.int32()))], names=["unit", "ids"])


def encode_units(units: DataFrame, pieces: Pieces) -> DataFrame:
    """(unit, ids) from distinct (unit, text) rows; blanks are written as the piece table writes them."""
    longest = max((len(n) for n, u in zip(pieces.names, pieces.usable, strict=True) if u), default=1)
    texts = units.select("unit", F.translate("text", " ", BLANK).alias("text"))
    starts = texts.select("*", F.explode(F.expr("sequence(0, length(text) - 1)")).alias("start"))
    lengths = starts.select("*", F.explode(F.expr(f"sequence(1, least({longest}, length(text) - start))")).alias("length"))
    parts = lengths.select("*", F.expr("substring(text, start + 1, length)").alias("piece"))
    # The piece table has a fixed size. Letters without a piece stay, so that every unit does.
    edges = parts.join(F.broadcast(pieces.table(units.sparkSession)), "piece", "left").where("id is not null or length = 1")
    place = F.shiftleft(F.col("start").cast("long"), 48) + F.shiftleft((F.col("start") + F.col("length")).cast("long"), 32)
    lattice = edges.groupBy("unit").agg(F.first("text").alias("text"), F.collect_list(place + F.col("id")).alias("edges"))
    order, first_byte = pieces.order(), pieces.first_byte
    return lattice.mapInArrow(lambda b: _paths(b, order, first_byte), "unit long, ids array<int>")


@dataclass
class _Encoder:
    """What every task needs: the ids of the frequent units, sorted by hash, and the pieces for the others."""

    units: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    pieces: dict[str, int]
    order: list[int]
    first_byte: int

    @classmethod
    def build(cls, units: pa.Table, pieces: Pieces) -> _Encoder:
        hashes = units["unit"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        lists = units["ids"].take(pa.array(order)).combine_chunks()
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        usable = {n: i for i, (n, u) in enumerate(zip(pieces.names, pieces.usable, strict=True)) if u}
        # One more unit without ids, so that a place after the last one can be read.
        return cls(np.append(hashes[order], np.uint64(0)), np.cumsum([0, *sizes, 0]), lists.flatten().to_numpy(), usable, pieces.order(), pieces.first_byte)

    def rare(self, raw: bytes) -> list[int]:
        text = raw.decode().replace(" ", BLANK)
        return _path(text, lambda start, end: self.pieces.get(text[start:end], -1), self.order, self.first_byte)


def _encoded(batches: Iterator[pa.RecordBatch], encoder: _Encoder) -> Iterator[pa.RecordBatch]:
    known: dict[bytes, list[int]] = {}

    def rare(raw: bytes) -> list[int]:
        if len(raw) > UNIT_BYTES:
            return encoder.rare(raw)
        if (ids := known.get(raw)) is None:
            if len(known) >= KNOWN_UNITS:
                known.clear()
            ids = known[raw] = encoder.rare(raw)
        return ids

    for rows in (batch.slice(first, 256) for batch in batches for first in range(0, batch.num_rows, 256)):
        out, sizes = [], []
        for part, starts, hashes, offsets in _units(rows.column("text")):
            at = np.searchsorted(encoder.units[:-1], hashes)
            here = encoder.units[at] == hashes
            raw, stops = part.tobytes(), np.append(starts[1:], len(part))
            others = [rare(raw[a:b]) for a, b in zip(starts[~here].tolist(), stops[~here].tolist(), strict=True)]
            size = encoder.ends[at + 1] - encoder.ends[at]
            size[~here] = [len(ids) for ids in others]
            before = np.append(0, np.cumsum(size))
            sent = np.repeat(here, size)
            ids = np.empty(before[-1], np.int32)
            ids[sent] = encoder.ids[(np.arange(len(ids)) + np.repeat(encoder.ends[at] - before[:-1], size))[sent]]
            ids[~sent] = np.fromiter(itertools.chain.from_iterable(others), np.int32)
            out.append(ids)
            sizes.append(np.diff(before[offsets]))
        ends = np.append(0, np.cumsum(np.concatenate(sizes))).astype(np.int32)
        yield pa.RecordBatch.from_arrays([rows.column("kept"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(out)))], names=["kept", "ids"])


def _texts(ids: pa.ListArray, raw: list[bytes]) -> pa.Array:
    """What lists of ids stand for, without the blank put before each text."""
    ends = ids.offsets.to_numpy()
    parts = [raw[i] for i in ids.values[ends[0] : ends[-1]].to_numpy().tolist()]
    return pa.array([b"".join(parts[a:b])[1:].decode(errors="replace") for a, b in itertools.pairwise((ends - ends[0]).tolist())], pa.string())


def encode(docs: DataFrame, pieces: Pieces, keep: list[str], text_col: str = "text", decoded: bool = False) -> DataFrame:
    """The columns in `keep` and the piece `ids` of every whole text.

    As the model expects, a blank is put before each text. A null or empty
    text has no ids. Repeated rows come back as often as they occur, and an
    empty table gives an empty one. With `decoded`, a column of that name holds
    the text that the ids decode to, found in the same pass over the texts.
    """
    text = F.col(text_col).cast("string")
    text = F.when(F.length(text) > 0, F.concat(F.lit(" "), text)).otherwise("").alias("text")
    distinct = docs.select(text).mapInArrow(_distinct_units, "unit long, text string, n long").groupBy("unit").agg(F.first("text").alias("text"), F.sum("n").alias("n"))
    frequent = most_frequent(stored(distinct.where("n > 1"), "units"), SENT_UNITS)
    sent = docs.sparkSession.sparkContext.broadcast(_Encoder.build(encode_units(frequent, pieces).toArrow(), pieces))
    raw = docs.sparkSession.sparkContext.broadcast(pieces.raw() if decoded else [])

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _encoded(found, sent.value):
            yield rows.append_column("decoded", _texts(rows.column("ids"), raw.value)) if decoded else rows

    rows = docs.select(F.struct(*keep).alias("kept"), text)
    made = [T.StructField("ids", T.ArrayType(T.IntegerType())), *([T.StructField("decoded", T.StringType())] if decoded else [])]
    return rows.mapInArrow(batches, T.StructType([rows.schema["kept"], *made])).select("kept.*", *(f.name for f in made))


def decode(encoded: DataFrame, pieces: Pieces, keep: list[str]) -> DataFrame:
    """The columns in `keep` and the `text` that the `ids` stand for, without the blank put before it."""
    sent = encoded.sparkSession.sparkContext.broadcast(pieces.raw())

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (batch.slice(first, 256) for batch in batches for first in range(0, batch.num_rows, 256)):
            yield pa.RecordBatch.from_arrays([rows.column("kept"), _texts(rows.column("ids"), sent.value)], names=["kept", "text"])

    rows = encoded.select(F.struct(*keep).alias("kept"), "ids")
    return rows.mapInArrow(texts, T.StructType([rows.schema["kept"], T.StructField("text", T.StringType())])).select("kept.*", "text")


def encoded_documents(spark, folder: str) -> DataFrame:
    """All documents as piece ids, with the hash of the text that they decode to."""
    pieces = Pieces.load()
    found = encode(documents(spark, folder), pieces, ["doc_id"], decoded=True)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))
