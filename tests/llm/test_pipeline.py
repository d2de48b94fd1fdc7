"""The whole corpus pipeline over made-up documents."""

import os
import random

import sentencepiece

import corpus_pipeline
from tests.llm.test_corpus import prose


def test_pipeline_keeps_clean_documents_and_drops_the_others(spark, documents, tmp_path):
    """The marked words are invented; two clean texts share an id, and columns are named like those that the stages add."""
    draw = random.Random(21)
    clean = {i: " ".join(f"{w}{draw.randrange(50)}" for w in prose(draw, 80).split()) for i in range(120)}
    toxic = {i: prose(draw, 60) + " grumblort snarkwit" for i in range(200, 240)}
    near = {300 + i: clean[i] + " indeed" for i in range(10)}
    exact = {400 + i: clean[i].replace(" ", "  ", 3) for i in range(20, 30)}
    texts = {**clean, **toxic, **near, **exact, 500: None, 501: "short"}
    docs = documents([*((i, t, draw.choice("abc")) for i, t in texts.items()), (300, prose(draw, 70), "a"), (None, prose(draw, 70), "b")])
    docs.withColumnsRenamed({"n": "words"}).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i in toxic)) for i in texts if i % 4]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept, stored = [], spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stored = stage(spark, stored, str(tmp_path))
        path = f"{tmp_path}/{name}"
        stored.write.parquet(path)
        stored = spark.read.parquet(path)
        kept.append(sorted((r.doc_id is None, r.doc_id or 0) for r in stored.select("doc_id").collect()))
    as_kept = lambda ids, none=True: sorted([(False, i) for i in ids] + [(True, 0)] * none)
    assert kept[0] == as_kept([*(set(texts) - set(toxic)), 300])
    # Of exact copies the longest text stays, of near copies the smallest id.
    exactly = [*(set(texts) - set(toxic) - set(range(20, 30))), 300]
    assert kept[1] == as_kept(exactly)
    assert kept[2] == as_kept([i for i in set(exactly) if i not in near] + [300])
    assert set(kept[3]) <= set(kept[2]) and len(kept[3]) > 60 and kept[4] == kept[3]
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    once = {i: t for i, t in texts.items() if i not in near}
    assert all(list(r.ids) == library.encode(once[r.doc_id] or "") for r in stored.collect() if r.doc_id in once)
