"""Fill-in-the-middle examples: texts cut at word ends and put in another order.

To find the end of the nth word without reading every text word by word, texts
are cut into chunks where a rolling hash of the last bytes says so. Equal passages
thus give equal chunks wherever they stand. A task remembers for each chunk,
looked up by its whole content, how many words it holds and whether a word
crosses its ends. Adding these up leads to the one chunk in which a cut lies.
"""

from __future__ import annotations

import itertools
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apptally.llm.tables import SPACES, documents
from apptally.llm.wordhash import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A chunk ends where the hash of the 32 bytes before is among the lowest of so many.
CHUNK_BYTES = 512
#: A longer chunk, as a run of equal bytes makes, is counted without being remembered.
LONGEST_KNOWN = 8 * CHUNK_BYTES
#: A task remembers chunks until they take so many bytes.
KNOWN_BYTES = 32 << 20

_GEAR = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)
_WINDOW = 32
_WORD, _BLANK = re.compile(rb"[^\x20\x09-\x0D]+"), re.compile(rb"[\x20\x09-\x0D]")
_BLANKS = SPACES.encode()
_MARKS = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]


def chunk_ends(part: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where the chunks of many texts end; `rows` says where each text begins and the last one ends."""
    rolling = _GEAR[part]
    for width in (1, 2, 4, 8, 16):
        rolling[width:] += rolling[:-width] << np.uint32(width)
    ends = np.flatnonzero(rolling < 2**32 // CHUNK_BYTES) + 1
    # The window must lie in one text, so that a chunk's end doesn't depend on the text before.
    ends = ends[ends - rows[np.searchsorted(rows, ends, side="left") - 1] >= _WINDOW]
    here = np.zeros(len(part) + 1, bool)
    here[ends] = here[rows[1:]] = True
    return np.flatnonzero(here)


class WordEnds:
    """Counts the words of texts and finds where they end, by chunks that it remembers."""

    def __init__(self) -> None:
        self.known: dict[bytes, tuple[int, bool, bool]] = {}
        self.held = 0

    def summary(self, chunk: bytes) -> tuple[int, bool, bool]:
        """(runs of characters other than white space, whether one begins the chunk, whether one ends it)"""
        if (found := self.known.get(chunk)) is None:
            found = len(chunk.split()), chunk[0] not in _BLANKS, chunk[-1] not in _BLANKS
            if len(chunk) <= LONGEST_KNOWN:
                if self.held > KNOWN_BYTES:
                    self.known, self.held = {}, 0
                self.known[chunk] = found
                self.held += len(chunk) + 200
        return found

    def counts(self, text: bytes, ends: list[int]) -> list[int]:
        """How many words have begun before each chunk's end."""
        total, inside, counts = 0, False, []
        for a, b in itertools.pairwise([0, *ends]):
            runs, begins, goes_on = self.summary(text[a:b])
            total += runs - (inside and begins)
            inside = goes_on
            counts.append(total)
        return counts

    @staticmethod
    def end_of(text: bytes, ends: list[int], counts: list[int], word: int) -> int:
        """Where the word with this number, from 1, ends."""
        chunk = bisect_left(counts, word)
        start, before = (ends[chunk - 1], counts[chunk - 1]) if chunk else (0, 0)
        crossing = start > 0 and text[start - 1] not in _BLANKS and text[start] not in _BLANKS
        found = next(itertools.islice(_WORD.finditer(text, start), word - before - 1 + crossing, None))
        return found.end()


def _arranged(text: bytes, ends: list[int], draws: tuple[int, ...], words: WordEnds, percent: int, suffix_first: int) -> tuple:
    """(n, form, output, characters of the prefix, of the middle)"""
    counts = words.counts(text, ends) if text else [0]
    n = counts[-1] + (text[-1:].isspace())
    if not text or draws[2] % 100 >= percent or any(m in text for m in _MARKS):
        return n, "plain", text, None, None
    cuts = [len(text) if k > counts[-1] else words.end_of(text, ends, counts, k) if k else 0 for k in sorted(d % (n + 1) for d in draws[:2])]
    prefix, middle, suffix = text[: cuts[0]], text[cuts[0] : cuts[1]], text[cuts[1] :]
    p, s, m = _MARKS
    form, parts = ("spm", (s, suffix, p, prefix, m, middle)) if draws[3] % 100 < suffix_first else ("psm", (p, prefix, s, suffix, m, middle))
    return n, form, b"".join(parts), len(prefix.decode()), len(middle.decode())


def fill_in_middle(docs: DataFrame, keep: list[str], id_col: str = "doc_id", text_col: str = "text", seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """The columns in `keep` and each whole text as a fill-in-the-middle example.

    `n` counts the units of a text: a word with the white space before it, and
    white space at the end. Two cuts between units, drawn from a hash of the seed
    and the id, part it into prefix, middle and suffix. `output` joins these with
    a mark before each, in the order that `form` names: psm, or spm for about
    `suffix_first` in 100. About `percent` in 100 texts are cut. The others, empty
    texts and those that hold a mark have the form plain and stay as they are,
    without `prefix_chars` and `middle_chars`. A null text is empty, a null id is
    drawn for like an empty one. Repeated rows come back alike, and an empty table
    gives an empty one.
    """
    names, kinds = ["n", "form", "output", "prefix_chars", "middle_chars"], [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.int64()]

    def arranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordEnds()
        for batch in batches:
            draws = list(zip(*(c.to_pylist() for c in batch.column("draws").flatten()), strict=True))
            for first, part, rows in slices(batch.column("text")):
                ends, raw, at = chunk_ends(part, rows) if len(part) else rows[:0], part.tobytes(), rows.tolist()
                places = np.searchsorted(ends, rows, side="right").tolist()
                found = [_arranged(raw[a:b], (ends[i:j] - a).tolist(), draw, words, percent, suffix_first) for a, b, i, j, draw in zip(at, at[1:], places, places[1:], draws[first:], strict=False)]
                columns = [pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), kinds, strict=True)]
                columns[2] = columns[2].cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("kept").slice(first, len(found)), *columns], names=["kept", *names])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = F.struct(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k}") for k in range(4)))
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text_col).cast("string").alias("text"), draws.alias("draws"))
    made = T.StructType.fromDDL("n long, form string, output string, prefix_chars long, middle_chars long")
    return rows.mapInArrow(arranged, T.StructType([rows.schema["kept"], *made.fields])).select("kept.*", *names)


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    joined = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(joined)


def fill_in_middle_documents(spark, folder: str) -> DataFrame:
    """All documents as fill-in-the-middle examples, by the hashes of the examples and of the texts rebuilt from them."""
    found = fill_in_middle(documents(spark, folder), ["doc_id"])
    texts = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *texts)
