"""Filter interactions against a document-by-document simulation of every order, on made-up texts."""

import itertools
import random
import re
from collections import Counter

from apptally.llm.filter_audit import FIGURES, filter_interactions

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(i, text, rows):
    words = WORD.findall(text)
    capitals = sum("A" <= c <= "Z" for c in text)
    return {f for f, fails in {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * capitals > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": any((t or "") == text and k < i for k, t, _ in rows)}.items() if fails}


def test_every_order_equals_a_simulation(spark, documents):
    draw = random.Random(13)
    words = [f"w{i}" for i in range(400)]
    rows = [(0, None, None), (1, "", "a"), (2, "", ""), (3, " ", "a")]
    for i in range(4, 120):
        text = " ".join(draw.choices(words[: draw.choice([20, 400])], k=draw.choice([20, 60, 80])))
        text = draw.choice([text, text + " #", text.upper(), text + " É", rows[draw.randrange(len(rows))][1]])
        rows.append((i, text, draw.choice(["a", "b", None])))
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 140, 2)}
    want = Counter()
    for i, text, part in rows:
        fails, (good, toxic) = failed(i, text or "", rows), labels.get(i, (0, 0))
        for order in map("".join, itertools.permutations("ABCDE")):
            gone = next((s for s, f in enumerate(order, 1) if f in fails), 9)
            for step, f in enumerate(order, 1):
                found = {"kept": gone > step, "removed": gone == step, "redundant": f in fails and gone < step, "unique_fails": fails == {f}, "good_lost": gone == step and good == 1, "toxic_lost": gone == step and toxic == 1}
                want.update({(part or "", order, step, k): int(v) for k, v in found.items()})
    for part, order in itertools.product(["a", "b", ""], map("".join, itertools.permutations("ABCDE"))):
        for step, f in enumerate(order, 1):
            want[part, order, step, "shapley"] = sum(want[part, o, o.index(f) + 1, "removed"] for o in map("".join, itertools.permutations("ABCDE")))
    table = spark.createDataFrame([(i, g, t, "x") for i, (g, t) in labels.items()], "doc_id long, quality int, toxic int, source string")
    found = filter_interactions(documents([(i, t, s) for i, t, s in rows]), table).collect()
    assert len(found) == 3 * 120 * 5
    assert all(r[f] == want[r.part, r.filter_order, r.step, f] for r in found for f in FIGURES)


def test_empty_tables_and_repeated_rows(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(documents([]), labels).count() == 0
    found = filter_interactions(documents([(7, "same", "a"), (7, "same", "a"), (None, "same", "a")]), labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.kept, r.removed) for r in found] == [(1, 2)]
