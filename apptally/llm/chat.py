"""Chat conversations as token ids with a loss mask.

Each turn's role and text are encoded on their own and joined by reserved ids,
so no text can produce a control id. Control strings inside texts are escaped
as well, which keeps the formatted string readable back. The mask marks the
texts of one role; it is the running sum of +1 and -1 at their ends.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_CONTROL = re.compile(r"<\|(\\*)(im_start|im_end)\|>")
_ESCAPED = re.compile(r"<\|\\(\\*)(im_start|im_end)\|>")
#: Conversations are handed over together up to about so many ids.
BATCH_IDS = 1 << 18
#: How the vocabulary's tokens split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def escape(text: str) -> str:
    return _CONTROL.sub(r"<|\\\1\2|>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<|\1\2|>", text)


class ChatCodec:
    """Byte-level tokens from a rank file's lines; two ids above them are reserved for turns."""

    def __init__(self, lines: bytes) -> None:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
        self.start, self.end = max(ranks.values()) + 1, max(ranks.values()) + 2
        self.tokens = tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={START: self.start, END: self.end})

    def turn(self, role: str, text: str) -> tuple[list[int], int]:
        """The turn's ids, and how many stand before the text."""
        name = escape(role).replace("\\", "\\\\").replace("\n", "\\n")
        head = [self.start, *self.tokens.encode_ordinary(f"{name}\n")]
        return [*head, *self.tokens.encode_ordinary(escape(text)), self.end], len(head)

    def turns(self, ids: list[int]) -> Iterator[tuple[str, str]]:
        """Reads (role, text) back from a conversation's ids."""
        at = 0
        while at < len(ids):
            stop = ids.index(self.end, at)
            name, _, text = self.tokens.decode_bytes(ids[at + 1 : stop]).decode().partition("\n")
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name)
            yield unescape(role), unescape(text)
            at = stop + 1


_codecs: dict[bytes, ChatCodec] = {}


def _codec(lines: bytes) -> ChatCodec:
    if lines not in _codecs:
        _codecs[lines] = ChatCodec(lines)
    return _codecs[lines]


def _encoded(batches: Iterator[pa.RecordBatch], lines: bytes) -> Iterator[pa.RecordBatch]:
    codec = _codec(lines)
    for batch in batches:
        turns = [codec.turn(role or "", text or "") for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("conv_id", "turn", "role", "order")), pa.array([t[0] for t in turns], pa.list_(pa.int32())), pa.array([t[1] for t in turns], pa.int32())], names=["conv_id", "turn", "role", "order", "ids", "head"])


def _joined(batches: Iterator[pa.RecordBatch], learn: str) -> Iterator[pa.RecordBatch]:
    """Joins the turns of each conversation as they stream in, in order."""
    turns = ((r["conv_id"], r["role"], r["ids"], r["head"]) for batch in batches for r in batch.to_pylist())
    found, size = [], 0
    rows = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.bool_())), strict=True)], names=["conv_id", "ids", "learn"])
    for conv, own in groupby(turns, key=lambda t: t[0]):
        ids, edges = [], []
        for _, role, more, head in own:
            if role == learn:
                edges.append((len(ids) + head, len(ids) + len(more) - 1))
            ids += more
        change = np.zeros(len(ids) + 1, np.int8)
        for a, b in edges:
            change[a] += 1
            change[b] -= 1
        found.append((conv, np.array(ids, np.int32), np.cumsum(change[:-1]).astype(bool)))
        size += len(ids)
        if size >= BATCH_IDS:
            yield rows()
            found, size = [], 0
    if found:
        yield rows()


def vocabulary(folder: str | None = None) -> bytes:
    """The rank file's content, read where the job is started; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def format_chats(turns: DataFrame, lines: bytes, learn: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, token ids, and a mask over them that marks the texts to learn.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns
    are ordered by number, missing numbers first, equal numbers by role,
    then by the hash of their text; repeated rows are turns of their own. Null roles and texts are empty,
    and rows without conv_id form one conversation. Encoding happens before the
    shuffle; a conversation is then joined from its sorted turns. An empty table
    gives an empty one.
    """
    sent = turns.sparkSession.sparkContext.broadcast(lines)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("order", F.sha2("text", 256))
    encoded = rows.mapInArrow(lambda b: _encoded(b, sent.value), "conv_id long, turn long, role string, order string, ids array<int>, head int")
    ordered = encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "order")
    return ordered.mapInArrow(lambda b: _joined(b, learn), "conv_id long, ids array<int>, learn array<boolean>")


def _read_back(batches: Iterator[pa.RecordBatch], lines: bytes) -> Iterator[pa.RecordBatch]:
    codec = _codec(lines)
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            turns, told, chars = hashlib.sha256(), hashlib.sha256(), 0
            n = 0
            for n, (role, text) in enumerate(codec.turns(r["ids"]), 1):
                turns.update(f"{role}\n{text}\n".encode())
            ids, learn = np.array(r["ids"], np.int32), np.array(r["learn"], np.int8)
            edges = np.flatnonzero(np.diff(np.concatenate([[0], learn, [0]])))
            for a, b in edges.reshape(-1, 2):
                text = unescape(codec.tokens.decode_bytes(ids[a:b].tolist()).decode())
                told.update(text.encode())
                chars += len(text)
            whole = codec.tokens.decode_bytes(r["ids"]).decode()
            out.append({"conv_id": r["conv_id"], "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": chars, "loss_sha256": told.hexdigest(), "formatted_chars": len(whole)})
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))


def chat_digests(chats: DataFrame, lines: bytes) -> DataFrame:
    """What formatted conversations say when read back from their ids: turns, learned text, lengths."""
    sent = chats.sparkSession.sparkContext.broadcast(lines)
    return chats.mapInArrow(lambda b: _read_back(b, sent.value), "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
