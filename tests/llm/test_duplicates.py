"""Exact and near duplicates against brute force, on made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa

from apptally.llm.exact_duplicates import CountingQuotientFilter, exact_duplicates, without_copies
from apptally.llm.near_duplicates import near_duplicates
from apptally.llm.wordhash import SLICE_BYTES, shingle_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts():
    draw = random.Random(3)
    words = ["w%d" % i for i in range(300)]
    found = [(0, None), (1, ""), (2, "One two"), (3, "one  TWO\n"), (4, "onetwo"), (5, " ".join(words) * 3)]
    for group in range(12):
        base = draw.choices(words, k=draw.randint(6, 80))
        for _ in range(draw.randint(1, 6)):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            found.append((len(found), " ".join(copy)))
    return [*found, found[7], found[7]]


def test_exact_duplicates(documents):
    rows = texts()
    docs = documents([(i, t, "a") for i, t in rows])
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    want = sorted((i, min(g)[1], len(g)) for g in groups.values() for _, i in g)
    found = exact_duplicates(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)
    kept = without_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(min(g)[1] for g in groups.values())


def test_filters_merge_without_loss():
    draw = np.random.default_rng(1)
    a, b = (draw.integers(0, 50, 400, dtype=np.uint64) * np.uint64(0x123456789ABCD) for _ in range(2))
    merged = CountingQuotientFilter.build(a, None, 1).merge(CountingQuotientFilter.build(b, None, 1), 0, 1)
    values, counts = np.unique(np.concatenate([a, b]), return_counts=True)
    assert (merged.fingerprints(0, 1) == values).all() and (merged.counts == counts).all()


def test_near_duplicates(documents):
    rows = texts()
    sets = {}
    for i, t in rows:
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates(documents([(i, t, "a") for i, t in rows])).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted((i, len(sets[i]), root[i]) for i, _ in rows)


def test_few_words_alone_in_a_slice(documents):
    long = "many words " * (SLICE_BYTES // 11 + 1)
    for n in range(1, 6):
        short = " ".join("abcde"[:n])
        together = dict(shingle_sets(pa.array([short, "six words after the short text"]), 5))
        for texts in ([short], [short, long], [long, short]):
            found = dict(shingle_sets(pa.array(texts), 5))
            assert len(found) == len(texts) and found[texts.index(short)].tolist() == together[0].tolist()
    found = near_duplicates(documents([(1, "two words", "a")])).collect()
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in found] == [(1, 1, 1)]


def test_long_words_of_two_letters_differ(documents):
    """Words in which the letters follow the parity of their place's bits: polynomial hashes of them collide."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    docs = documents([(1, one, "a"), (2, one.translate(str.maketrans("ab", "ba")), "a"), (3, one.upper(), "a")])
    assert sorted((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()) == [(1, 1), (2, 2), (3, 1)]


def test_empty_tables(documents):
    docs = documents([])
    assert exact_duplicates(docs).count() == without_copies(docs).count() == near_duplicates(docs).count() == 0
