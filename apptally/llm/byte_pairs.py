"""Byte-level BPE encoding and decoding by replaying the merges over many words at once.

A task cuts its texts into words and lays the distinct new ones of a block in one
row of tokens, single bytes at first. An index holds all places in that row where
two neighbours can merge, with the rank of the merge. Every word then gets its
merges in the order of their ranks, all words at once, and only the neighbours of
a merged place are looked up again. Words met before keep their ids.
"""

from __future__ import annotations

import base64
import itertools
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apptally.llm.tables import documents

#: Cuts a text into the words that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are taken together up to about so many characters; a longer one stands alone.
BLOCK_CHARS = 1 << 20
#: A task remembers words until they and their ids take about so many bytes.
KNOWN_BYTES = 48 << 20


@dataclass
class Vocabulary:
    """Tokens by id. The id is also the rank of the merge that makes the token."""

    tokens: list[bytes]
    split: str = SPLIT

    @classmethod
    def load(cls, path: str | None = None, split: str = SPLIT) -> Vocabulary:
        """Read lines of a token in base 64 and its rank; the path defaults to a file in TOKENIZER_DIR.

        Merging in rank order is right only where every token is made of tokens
        of earlier ranks, as learned merges are; a table for which that doesn't
        hold is refused.
        """
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
        made = cls([ranks.get(i, b"") for i in range(max(ranks) + 1)], split)
        used = sorted(ranks)
        ids, ends = made.merge([ranks[i] for i in used])
        pairs, whole = made.joins
        earlier = np.maximum(*np.divmod(pairs, len(made.tokens) + 1)) < whole
        longer = [i for i in used if len(ranks[i]) > 1]
        if len(ids) != len(used) or (ids != used).any() or not np.isin(longer, whole[earlier]).all():
            raise ValueError("some tokens can't be made by merges of earlier ranks")
        return made

    @cached_property
    def bytes_first(self) -> np.ndarray:
        """The id of each single byte."""
        known = {t: i for i, t in enumerate(self.tokens) if len(t) == 1}
        return np.array([known[bytes([b])] for b in range(256)])

    @cached_property
    def joins(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that can merge, sorted, as left id * (number of tokens + 1) + right id, and what each becomes."""
        known = {t: i for i, t in enumerate(self.tokens) if t}
        size = len(self.tokens) + 1
        halves = ((known.get(t[:k]), known.get(t[k:]), i) for t, i in known.items() for k in range(1, len(t)))
        joins = sorted((left * size + right, i) for left, right, i in halves if left is not None and right is not None)
        return np.array([k for k, _ in joins] + [size * size]), np.array([i for _, i in joins] + [-1])

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token, and so the rank, that each pair becomes; as many as there are tokens where it can't merge."""
        pairs, made = self.joins
        wanted = left * (len(self.tokens) + 1) + right
        at = np.searchsorted(pairs, wanted)
        return np.where(pairs[at] == wanted, made[at], len(self.tokens))

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids end."""
        none = len(self.tokens)
        raw = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)
        walls = np.cumsum([0, *(len(w) + 1 for w in words)])  # a place before, between and after the words
        token = self.bytes_first[raw]
        token[walls] = none
        word = np.cumsum(token == none)
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        rank = np.append(self.joined(token[:-1], token[1:]), none)

        index = np.flatnonzero(rank < none)  # the places whose pair can merge
        while len(index):
            first = np.flatnonzero(np.diff(word[index], prepend=-1))
            least = np.minimum.reduceat(rank[index], first)
            at = index[rank[index] == np.repeat(least, np.diff(first, append=len(index)))]
            # Of places that overlap, as in a run of equal letters, every second one merges, from the left.
            run = np.flatnonzero(np.append(True, after[at[:-1]] != at[1:]))
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]

            gone = after[at]
            token[at], token[gone], rank[gone] = rank[at], -1, none
            after[at] = after[gone]
            before[after[at]] = at
            touched = np.concatenate([before[at], at])
            rank[touched] = self.joined(token[touched], token[after[touched]])
            index = np.sort(np.concatenate([index, touched]))
            index = index[(rank[index] < none) & (np.diff(index, prepend=-1) > 0)]
        kept = (token >= 0) & (token < none)
        return token[kept], np.cumsum(kept)[walls[1:]]


class Encoder:
    """Encodes texts by one vocabulary and remembers words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.words = vocabulary, regex.compile(vocabulary.split).findall
        self.known: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        if self.held > KNOWN_BYTES:
            self.known, self.held = {}, 0
        found = [self.words(t) for t in texts]
        if new := list(set(itertools.chain.from_iterable(found)).difference(self.known)):
            ids, ends = self.vocabulary.merge([w.encode() for w in new])
            raw, ends = ids.astype("<u4").tobytes(), (ends * 4).tolist()
            self.known.update(zip(new, (raw[a:b] for a, b in itertools.pairwise([0, *ends])), strict=True))
            self.held += len(raw) + sum(map(len, new)) + 200 * len(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in found]


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Yields (first row, texts) for blocks of rows; null is empty."""
    block, size, first = [], 0, 0
    for i, value in enumerate(texts):
        text = value.as_py() or ""
        if block and size + len(text) > BLOCK_CHARS:
            yield first, block
            block, size, first = [], 0, i
        block.append(text)
        size += len(text)
    if block:
        yield first, block


def _texts(ids: pa.Array, tokens: list[bytes]) -> pa.Array:
    """The bytes that packed ids stand for; null ids give none."""
    return pa.array([b"".join(map(tokens.__getitem__, np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in ids], pa.binary())


def encode(docs: DataFrame, vocabulary: Vocabulary, keep: list[str], text_col: str = "text", decoded: bool = False) -> DataFrame:
    """The columns in `keep` and the `ids` of every whole text, packed as little-endian unsigned 32-bit integers.

    `numpy.frombuffer(ids, "<u4")` reads them. Special tokens in a text are
    ordinary text. A null or empty text has no ids. Repeated rows come back as
    often as they occur, other columns are left out, and an empty table gives
    an empty one. With `decoded`, a column of that name holds the bytes that the
    ids decode to, found in the same pass over the texts.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(sent.value)
        for batch in batches:
            for first, texts in _blocks(batch.column("text")):
                ids = pa.array(encoder.encode(texts), pa.binary())
                found = [ids, _texts(ids, encoder.vocabulary.tokens)] if decoded else [ids]
                yield pa.RecordBatch.from_arrays([batch.column("kept").slice(first, len(texts)), *found], names=["kept", *made])

    made = ["ids", "decoded"] if decoded else ["ids"]
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encoded, T.StructType([rows.schema["kept"], *(T.StructField(c, T.BinaryType()) for c in made)])).select("kept.*", *made)


def decode(encoded: DataFrame, vocabulary: Vocabulary, keep: list[str]) -> DataFrame:
    """The columns in `keep` and `decoded`, the bytes that the packed `ids` stand for; null ids give none."""
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (batch.slice(first, 256) for batch in batches for first in range(0, batch.num_rows, 256)):
            yield pa.RecordBatch.from_arrays([rows.column("kept"), _texts(rows.column("ids"), sent.value)], names=["kept", "decoded"])

    rows = encoded.select(F.struct(*keep).alias("kept"), "ids")
    return rows.mapInArrow(decoded, T.StructType([rows.schema["kept"], T.StructField("decoded", T.BinaryType())])).select("kept.*", "decoded")


def byte_encoded_documents(spark, folder: str) -> DataFrame:
    """Number and hash of the ids of all documents, with the hash of the bytes that they decode to."""
    found = encode(documents(spark, folder), Vocabulary.load(), ["doc_id"], decoded=True)
    return found.select("doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
