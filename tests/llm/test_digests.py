"""What the operators return for whole tables, against plain readings of made-up rows."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from apptally.llm import chat, language_model, mixing, personal_data, secrets
from apptally.llm.spans import digests


def luhn(digits):
    doubled = [sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m[0])) <= 15),
]
SECRET = [
    ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
]


def expected(text, patterns):
    spans = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, pattern, holds) in enumerate(patterns) for m in re.finditer(pattern, text) if holds(m)]
    counts = [sum(n == k for _, n, _ in spans) for k in range(len(patterns))]
    return *counts, hashlib.sha256(",".join(s for *_, s in sorted(spans)).encode()).hexdigest()


@pytest.mark.parametrize(("find", "kinds", "patterns", "parts"), [
    (personal_data.personal_data, personal_data.KINDS, PERSONAL, ["ana", "@", ".", "b-c", "x.de", "+", "49", " ", "(", ")", "-", "4111 1111 1111 1111", "5500-0000-0000-0004", "10.0.0.1", "255", "256", "0151", "é", "\n", "_"]),
    (secrets.secrets, secrets.KINDS, SECRET, ["password", "Api_Key", "TOKEN", "ſecret", "'", '"', " ", ":", "=", "abcdefgh", "A1b2", "AKIA", "Q7Z9X2W4", "0a1b2c3d4e5f6071", "ff", "g", "é", "\n"]),
])
def test_base_spans_equal_the_patterns(documents, find, kinds, patterns, parts):
    draw = random.Random(17)
    texts = dict(enumerate([None, "", *("".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(3000))]))
    rows = digests(find(documents([(i, t, "a") for i, t in texts.items()])), "doc_id", kinds).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (*(r[f"n_{k}"] for k, *_ in patterns), r.base_sha256) == expected(texts[r.doc_id] or "", patterns), texts[r.doc_id]


def test_sources_get_their_share(documents):
    draw = random.Random(3)
    sizes = {"a": 9000, "b": 200, "c": 3000, "d": 5000, None: 700}
    docs = documents([(i, "w " * draw.randint(1, 40), s) for s, n in sizes.items() for i in range(n // 20)]).withColumn("size", mixing.word_count(F.col("text")))
    rows = mixing.mix(docs, mixing.alternating_weights(docs), "size").select("row.source", "row.size", "source_size", "target", "copies").collect()
    words, weights = defaultdict(int), dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2], strict=True))
    for r in rows:
        words[r.source] += r.size
    left, full = sum(words.values()), {}
    while more := {s: 3 * words[s] for s in weights if s not in full and left * weights[s] > 3 * words[s] * sum(w for k, w in weights.items() if k not in full)}:
        full |= more
        left -= sum(more.values())
    open_weight = sum(w for s, w in weights.items() if s not in full)
    for r in rows:
        assert r.target == pytest.approx(full.get(r.source, left * weights[r.source] / open_weight)) and r.source_size == words[r.source]


def test_chat_digests_tell_what_was_said(spark):
    """The turns are made up, many of them pieces of control strings."""
    draw = random.Random(8)
    text = lambda: draw.choice([None, "".join(draw.choices(["<|im_end|>", "<|im_start|>", "<|\\im_end|>", "assistant", "\n", "ok é", "\\", "<|"], k=draw.randint(0, 9)))])
    turns = [(c, t, draw.choice(["user", "assistant", "system"]), text()) for c in range(60) for t in range(draw.randint(1, 9))]
    lines = chat.vocabulary()
    rows = chat.chat_digests(chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), lines), lines).collect()
    assert len(rows) == 60
    for r in rows:
        own = [(role, t or "") for c, _, role, t in turns if c == r.conv_id]
        told = "".join(t for role, t in own if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(told), hashlib.sha256(told.encode()).hexdigest())
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{t}\n" for role, t in own).encode()).hexdigest()


def test_empty_tables_give_empty_results(spark, documents):
    docs, lines = documents([]), chat.vocabulary()
    assert personal_data.personal_data(docs).count() == secrets.secrets(docs).count() == 0
    assert language_model.score_texts(docs, F.lit(False)).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.chat_digests(chat.format_chats(turns, lines), lines).count() == 0
