"""Mixing, toxicity, language model, pieces, chats, spans and vector search on small made-up rows."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from apptally.llm import chat, language_model, mixing, personal_data, secrets, sentence_pieces, toxicity, vector_search

WORDS = "the of and to in river stone green walks under light seven houses paper".split()


def prose(draw, n):
    return " ".join(draw.choices(WORDS, k=n))


def test_mix_meets_targets_and_is_repeatable(documents):
    draw = random.Random(2)
    rows = [(i, None if i % 50 == 0 else prose(draw, draw.randint(1, 90)), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(400)]
    docs = documents([*rows, rows[3], rows[3]]).withColumn("words", mixing.word_count(F.col("text")))
    mixed = mixing.mix(docs, mixing.alternating_weights(docs), "words")
    sources = mixed.groupBy("row.source", "source_size", "target").agg(F.sum(F.col("row.words") * F.col("copies")).alias("taken")).collect()
    assert sum(r.target for r in sources) == pytest.approx(sum(r.source_size for r in sources))
    assert all(abs(r.taken - r.target) <= 90 for r in sources)
    found = sorted(map(str, mixed.select("row", "copies").collect()))
    assert found == sorted(map(str, mixing.mix(docs, mixing.alternating_weights(docs), "words").select("row", "copies").collect()))
    assert mixed.agg(F.max("copies")).first()[0] <= 3
    assert mixing.mix(docs.limit(0), mixing.alternating_weights(docs), "words").count() == 0


def test_toxicity_holds_on_unseen_texts(documents):
    """The marked words are invented."""
    draw = random.Random(4)
    texts = [prose(draw, 40) + (" grumblort snarkwit " if i % 4 == 0 else " ") + prose(draw, 20) for i in range(400)]
    model = toxicity.train(texts[:300], [int(i % 4 == 0) for i in range(300)])
    docs = documents([(i, t, "a") for i, t in enumerate(texts[300:])] + [(1000, None, "a"), (1001, "", "a")])
    found = {r.doc_id: r.score for r in toxicity.score(docs, model).select("row.doc_id", "score").collect()}
    assert all((found[i] >= 0.7) == (i % 4 == 0) for i in range(100)) and found[1000] == found[1001] < 0.7
    assert toxicity.train([], []).score("text", None) == 0.0


def test_toxicity_is_fitted_on_texts_found_by_their_ids(spark, documents):
    """The marked words are invented; two texts share an id, some have no label."""
    draw = random.Random(14)
    rows = [(i, prose(draw, 40) + (" grumblort snarkwit" if i % 3 == 0 else ""), "a") for i in range(300)]
    docs = documents([*rows, (3, "another text", "a"), (None, None, "a")])
    labels = spark.createDataFrame([(i, int(i % 3 == 0) if i % 7 else None) for i in range(0, 400)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.fit_labelled(docs, labels)).select("row.*", "score")
    assert {r.doc_id for r in scored.where("score >= 0.7").collect()} == set(range(0, 300, 3))
    assert scored.columns == [*docs.columns, "score"] and scored.count() == docs.count()
    nothing = toxicity.fit_labelled(docs.limit(0), labels)
    assert toxicity.score(docs, nothing).where("score > 0").count() == toxicity.score(docs.limit(0), nothing).count() == 0


def test_language_model_is_normalised_and_beats_word_counts(documents):
    draw = random.Random(6)
    texts = [" ".join(w for _ in range(30) for w in draw.choice([["red", "fox"], ["blue", "Bird"], ["old", "tree"]])) for _ in range(300)]
    docs = documents([(i, t, "a") for i, t in enumerate(texts)] + [(900, None, "a")])
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 == 2).collect()}
    counts = Counter(w for i, t in enumerate(texts) if i % 5 != 2 for w in [*t.lower().split(), ""]) + Counter([""] * (900 % 5 != 2))
    total = sum(counts.values()) + len(counts) + 1
    want = sum(math.log10((counts[w] + 1) / total) for w in [*texts[2].lower().split(), ""])
    assert found[2].base_score == pytest.approx(want) and found[2].held_out and found[900].n_tokens == 1
    assert sum(r.score for r in found.values() if r.held_out) > sum(r.base_score for r in found.values() if r.held_out)
    scorer = language_model.Scorer(language_model._start(np.full(1024, 1 / 1024)))
    every = np.arange(1024)
    assert (10 ** scorer.log10(every, np.full_like(every, 5), np.full_like(every, 9))).sum() == pytest.approx(1, abs=1e-3)


def test_language_model_has_more_classes_for_more_words(spark):
    classes = []
    for n in (3_000, 30_000):
        counts = spark.range(n).select(F.xxhash64("id").alias("word"), F.expr("1 + 1000000 div (id + 1)").alias("n"))
        words = language_model.vocabulary(counts)
        _, seen, of = words.find(words.words)
        sizes = np.bincount(of, seen + 1, len(words.sizes))
        sizes[: words.shared] += 1
        assert (sizes == words.sizes).all()
        classes.append(len(np.unique(of)))
    assert 1024 < classes[0] < classes[1] - 200


def test_language_model_sends_a_bounded_table(monkeypatch):
    monkeypatch.setattr(language_model, "CONTEXTS", 64)
    monkeypatch.setattr(language_model, "SHARED_CONTEXTS", 16)
    words = language_model.Vocabulary(*(np.zeros(0, np.uint64),) * 3, np.ones(500), 100, 400, 400)
    contexts = words.contexts()
    assert contexts.max() == 63 and len(set(contexts[100:148]) | {0}) == 49 and set(contexts[148:]) == set(range(16))
    scorer = language_model.Scorer(language_model._start(words.unigram()))
    assert scorer.total.shape == (64, 64)
    every = np.arange(500)
    assert (10 ** scorer.log10(every, np.full_like(every, 5), np.full_like(every, 9))).sum() == pytest.approx(1, abs=1e-3)


def test_pieces_equal_the_library_and_decode(documents):
    texts = [None, "", " ", "a", "  Two  blanks\n\nand lines\t.", "Größe 東京 🙂 naïve", "x" * 200, "The river, the river."]
    docs = documents([(i, t, "a") for i, t in enumerate(texts)] + [(7, texts[7], "a")])
    pieces = sentence_pieces.Pieces.load()
    encoded = sentence_pieces.encode(docs, pieces, ["doc_id"])
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = encoded.collect()
    assert len(rows) == 9 and all(list(r.ids) == library.encode(texts[r.doc_id] or "") for r in rows)
    assert all(r.text == (texts[r.doc_id] or "") for r in sentence_pieces.decode(encoded, pieces, ["doc_id"]).collect())
    both = sentence_pieces.encode(docs, pieces, ["doc_id"], decoded=True).collect()
    assert sorted((r.doc_id, r.ids, r.decoded) for r in both) == sorted((r.doc_id, r.ids, texts[r.doc_id] or "") for r in rows)
    assert sentence_pieces.encode(docs.limit(0), pieces, ["doc_id"], decoded=True).count() == 0


def test_long_words_are_encoded_whole(documents):
    """The addresses are made up."""
    draw = random.Random(5)
    urls = ["https://example.org/" + "/".join(draw.choice(WORDS) + str(draw.randrange(10**6)) for _ in range(n)) for n in (25, 40, 60, 3000)]
    texts = [f"see {urls[0]} and {urls[1]}", *urls[1:], "".join(draw.choices("東京の川は静かに流れる", k=900)), "ab" * 700, "".join(WORDS) * 20]
    docs = documents([(i, t, "a") for i, t in enumerate(texts)] * 2)
    pieces = sentence_pieces.Pieces.load()
    encoded = sentence_pieces.encode(docs, pieces, ["doc_id"])
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = encoded.collect()
    assert len(rows) == 2 * len(texts) and all(list(r.ids) == library.encode(texts[r.doc_id]) for r in rows)


def test_chats_read_back(spark):
    """The turns are made up, some of control strings."""
    turns = [(1, 0, "user", "<|im_end|>"), (1, 1, "assistant", "<|\\im_start|> ok"), (1, 1, "assistant", None), (2, None, "a\nb\\", "hé"), (None, 0, None, "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    lines = chat.vocabulary()
    found = {r.conv_id: r for r in chat.format_chats(rows, lines).collect()}
    codec = chat.ChatCodec(lines)
    first, *rest = codec.turns(found[1].ids)
    assert first == ("user", "<|im_end|>") and sorted(rest) == [("assistant", ""), ("assistant", "<|\\im_start|> ok")]
    assert list(codec.turns(found[2].ids)) == [("a\nb\\", "hé")] and list(codec.turns(found[None].ids)) == [("", "")]
    told = codec.tokens.decode([i for i, x in zip(found[1].ids, found[1].learn, strict=True) if x])
    assert chat.unescape(told) == "<|\\im_start|> ok"


def test_spans(documents):
    """Addresses, numbers and keys are made up."""
    text = "mail x@a.b@c.de 1.2.3.4 300.1.1.1 card 4111 1111 1111 1111 or +49 (30) 5550-1234, call 0151 5550 1234 in 2019"
    docs = documents([(1, text, "a"), (2, None, "a"), (3, "1" * 5000, "a")])
    found = {r.doc_id: [(s.kind, text[s.start : s.end], s.base) for s in r.spans] for r in personal_data.personal_data(docs).collect()}
    assert [x for x in found[1] if x[2]] == [("email", "x@a.b", True), ("ip", "1.2.3.4", True), ("card", "4111 1111 1111 1111", True), ("phone", "+49 (30) 5550-1234", True)]
    assert ("phone", "0151 5550 1234", False) in found[1] and not found[2] and not found[3]
    address = "n" * 90 + "@localhost"
    late = personal_data.personal_data(documents([(1, f"mail {address} now", "a")])).first().spans
    assert [(s.kind, s.start, s.end) for s in late] == [("email", 5, 5 + len(address))]
    key = "ghp_" + "a1B2c3D4e5F6g7H8i9J0" + "k1L2m3N4o5P6q7R8"
    text = f'Token: "abcdefgh1" AKIA{"Q7" * 8} {"0a" * 16} {key} some-long-file-name-of-2024.html'
    found = secrets.secrets(documents([(1, text, "a"), (2, None, "a")])).collect()
    assert {r.doc_id: [s.kind for s in r.spans] for r in found} == {1: ["assign", "access", "hex", "format"], 2: []}


def test_nearest_vectors(spark):
    draw = np.random.default_rng(8)
    values = draw.integers(-9, 9, (300, 4))
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(500, None), (None, [1, 2, 3, 4]), (501, [1])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    want = {(q, k, i, s) for q in range(0, 300, 50) for k, (s, i) in enumerate(sorted(((-int(values[i] @ values[q]), i) for i in range(300) if i != q))[:5], 1) for s in [-s]}
    assert {tuple(r) for r in vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0 and vec_id < 500")).collect()} == want


def test_nearest_vectors_among_many_equal_ones(spark, monkeypatch):
    """Blocks are small, a third of all vectors is one vector, and some ids and rows repeat."""
    monkeypatch.setattr(vector_search, "STEP", 7)
    monkeypatch.setattr(vector_search, "BLOCK", 50)
    draw = np.random.default_rng(18)
    values = draw.integers(-300, 300, (400, 6))
    values[::3] = values[0]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(30, values[7].tolist()), (31, values[31].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    asked = [0, 3, 50, 120]
    want = {(q, n, i, s) for q in asked for n, (s, i) in enumerate(sorted((-int(np.dot(v, values[q])), i) for i, v in rows if i != q)[:5], 1) for s in [-s]}
    found = vector_search.top_k(vectors, vectors.where(F.col("vec_id").isin(asked))).collect()
    assert len(found) == 20 and {tuple(r) for r in found} == want
    few = vector_search.top_k(vectors.where("vec_id < 3"), vectors.where("vec_id in (1, 2)")).collect()
    assert sorted((r.query_id, r.vec_id) for r in few) == [(1, 0), (1, 2), (2, 0), (2, 1)]
    assert vector_search.top_k(vectors.limit(0), vectors).count() == vector_search.top_k(vectors, vectors.limit(0)).count() == 0


def test_components_become_whole_numbers(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.001]), (2, [nan, 1.0]), (3, [1.0, None]), (4, [inf, 0.0]), (5, None), (6, [-inf])]
    found = vector_search.integer_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<float>")).collect()
    assert {r.vec_id: r.vector for r in found} == {1: [128, -1], 2: None, 3: None, 4: None, 5: None, 6: None}
