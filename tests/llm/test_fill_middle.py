"""Fill-in-the-middle examples against cuts found by reading every text unit by unit."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from apptally.llm.fill_middle import CHUNK_BYTES, LONGEST_KNOWN, fill_in_middle, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    units = UNIT.findall(text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", text, None, None
    if h[3] % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def texts():
    """Made-up texts: shared passages, long words, odd white space, marks."""
    draw = random.Random(9)
    word = lambda: "".join(draw.choices("abcdéö東🙂 \x1c", k=draw.randint(1, 9)))
    passages = ["".join(word() + draw.choice([" ", "  ", "\n", "\t \r\n", "\x0b\x0c"]) for _ in range(n)) for n in (3, 200, 900)]
    found = [None, "", " ", "a", " a", "a ", "\n\n", "x" * (3 * LONGEST_KNOWN), "y" * CHUNK_BYTES + " end", "has <P> in it", "a<P b S> <", " " * 5000 + "z"]
    return found * 4 + ["".join(draw.choices(passages, k=draw.randint(1, 4))) + word() * draw.randint(0, 1) for _ in range(150)]


def test_examples_equal_those_cut_unit_by_unit(documents):
    rows = dict(enumerate(texts()))
    docs = documents([(i, t, "a") for i, t in rows.items()]).repartition(3)
    found = fill_in_middle(docs, ["doc_id", "row"]).withColumn("again", restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.output, r.prefix_chars, r.middle_chars) == expected(r.doc_id, rows[r.doc_id] or "")
        assert r.again == (rows[r.doc_id] or "")


def test_every_text_is_cut_or_none(documents):
    docs = documents([(i, "one two  three", "a") for i in range(40)] + [(None, "no id", "a"), (3, "one two  three", "a")])
    assert {r.form for r in fill_in_middle(docs, ["doc_id"], percent=0).collect()} == {"plain"}
    every = fill_in_middle(docs, ["doc_id"], percent=100, suffix_first=0)
    assert {r.form for r in every.collect()} == {"psm"} and every.where("doc_id = 3").distinct().count() == 1
    assert every.count() == 42 and fill_in_middle(docs.limit(0), ["doc_id"]).count() == 0
