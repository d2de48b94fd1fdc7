"""Byte-level BPE against the tiktoken library, on made-up texts."""

import base64
import random

import numpy as np
import pytest
import tiktoken

from apptally.llm.byte_pairs import SPLIT, Encoder, Vocabulary, decode, encode


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {t: i for i, t in enumerate(vocabulary.tokens) if t}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode(documents, vocabulary, library):
    draw = random.Random(12)
    mixed = ["".join(draw.choices(["he", "ll", "aaa", " ", "  \n", "'re", "12", "é", "東京", "🙂", "!?", "_x"], k=draw.randint(1, 60))) for _ in range(200)]
    texts = [None, "", " ", "<|endoftext|> is plain text", "a" * 5000, "ab" * 3000, " " * 3000 + "x", "".join(draw.choices("abcdefghij0123+/", k=4000)), *mixed, "The river, the river."]
    docs = documents([(i, t, "a") for i, t in enumerate(texts)] + [(3, texts[3], "b")])
    found = encode(docs, vocabulary, ["doc_id"]).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id] or "")
    again = decode(encode(docs, vocabulary, ["doc_id", "n"]), vocabulary, ["doc_id"]).collect()
    assert len(again) == len(found) and all(r.decoded.decode() == (texts[r.doc_id] or "") for r in again)
    both = encode(docs, vocabulary, ["doc_id"], decoded=True).collect()
    assert {(r.doc_id, r.ids, r.decoded.decode()) for r in both} == {(r.doc_id, r.ids, texts[r.doc_id] or "") for r in found}
    assert encode(docs.limit(0), vocabulary, ["doc_id"]).count() == 0


def test_every_character_is_split_as_the_library_does(vocabulary, library):
    letters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"{c}a1 " for c in letters[k : k + 4000]) for k in range(0, len(letters), 4000)]
    found = Encoder(vocabulary).encode(texts)
    assert all(np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(t) for ids, t in zip(found, texts, strict=True))


def test_tokens_that_no_merge_makes_are_refused(tmp_path):
    """The table is made up: `abc` comes before both of its possible halves."""
    tokens = [bytes([b]) for b in range(256)] + [b"abc", b"ab", b"bc"]
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(b"%s %d\n" % (base64.b64encode(t), i) for i, t in enumerate(tokens)))
    with pytest.raises(ValueError, match="can't be made"):
        Vocabulary.load(str(path))
