"""Personal data: patterns for well-formed values, a conditional random field for the rest.

The field is a linear chain over words. Its features are word shapes (runs of
letters and digits, with signs kept) and the shapes beside them. It is trained
on a small labelled table and decoded by Viterbi for many texts at once. Words
of letters only are always outside; the chain is decoded between them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from apptally.llm.spans import Span, digests, find_spans, outside
from apptally.llm.tables import documents

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["", *KINDS]

#: Labelled examples, made up for training: a value stands in braces behind its kind.
EXAMPLES = """
write to {email:ana.pop@mail.example} today
mail {email:j_ruiz+news@shop.example.org} or call
from {email:info@localhost} to {email:root@build-7}
contact {email:<kim@team.example>} please
the handle @kim_79 posted it
ask @ana or @lee2 there
meet @ 17:30 or @ 9:15 sharp
call {phone:0151 5550 1234} after six
phone {phone:(030) 555 0147} now
ring {phone:555-0132-447} tonight
dial {phone:020 7946 0958} instead
tel {phone:(212) 555-0187} ext 4
fax {phone:01632 960 983} there
number {phone:0049 30 5550 1299} works
from {ip:10.0.0.17:8080} again
host {ip:192.168.4.20/24} is down
server {ip:172.16.0.9:443} replied
card {card:4000-1234-5678-9017} expired
paid with {card:4111 1111 1111 1112} online
visa {card:5500 0000 0000 0005} declined
pay {card:4532871156093348} now
both {card:5105105105105101} and {card:6011000990139425} failed
in 2019 and 2021 we grew
on 12.05.2021 at 14:30 sharp
version 2.14.3 and 10.2.1 shipped
build 1.2.3-rc4 failed
about 1,250 people and 3.5 percent
order 1849302 was sent
id 00018493 is closed
pages 112-118 and 240
total 19.99 or 1.249,00 paid
copyright (c) 2024 by them
section 4.2.1 says so
commit 9fceb02d0ae598e95dc970b74767f19372d61af8 broke it
token 1eb9c654e721b4f812088970e66a6345cee33dd6 leaked
key AKIA4ZQ7EXAMPLE81Q2 found
from 1998-2004 only
room b12 on floor 3
isbn 978-3-16-148410-0 sold
12 of 40 and 7 of 9
1 2 3 4 5 6 7 8 9
x1 y2 z3 a4
"""

_EMAIL = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@][^ \t\n\x0b\x0c\r]*")
_SPACES = " \t\n\x0b\x0c\r"


def _luhn(digits: str) -> bool:
    twice = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return sum(twice[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed values, leftmost and without overlap within each kind."""
    found, end = [], 0
    for m in _EMAIL.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL_SIGNS:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append(("email", start, end))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


_SHAPES = str.maketrans({**{c: "d" for c in "0123456789"}, **{c: "x" for c in "abcdefghijklmnopqrstuvwxyz"}, **{c: "X" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}})


def _shape(word: str) -> str:
    """Letters and digits by class: runs of up to four digits keep their length, other runs are shortened."""
    shape = re.sub(r"[^dxX!-/:-@\[-`{-~]+", "x", word.translate(_SHAPES))
    return re.sub(r"d{5,}", "D", re.sub(r"[xX]{2,}", "x", shape))


def _features(shapes: list[str], i: int) -> list[str]:
    before, after = shapes[i - 1] if i else "", shapes[i + 1] if i + 1 < len(shapes) else ""
    signs = re.sub(r"[xXdD]", "", shapes[i])
    return [f"run:{min(len(shapes), 6)}:{shapes[i]}", f"s:{shapes[i]}", f"signs:{signs}", f"digits:{min(shapes[i].count('d') + 5 * shapes[i].count('D'), 12)}", f"b:{before}", f"a:{after}", f"at:{'@' in signs[1:]}"]


@dataclass
class ChainField:
    """Weights of features by label, and of a label after another; outside comes first."""

    emit: dict[str, np.ndarray]
    step: np.ndarray

    def emissions(self, shapes: list[str]) -> np.ndarray:
        none = np.zeros(len(LABELS))
        return np.array([sum((self.emit.get(f, none) for f in _features(shapes, i)), none) for i in range(len(shapes))])

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """Best labels for (runs, words, labels) of equally long runs; outside stands before and after each."""
        best, back = emissions[:, 0] + self.step[0], []
        for t in range(1, emissions.shape[1]):
            reach = best[:, :, None] + self.step
            back.append(reach.argmax(1))
            best = reach.max(1) + emissions[:, t]
        labels = [(best + self.step[:, 0]).argmax(1)]
        for choice in reversed(back):
            labels.append(choice[np.arange(len(choice)), labels[-1]])
        return np.stack(labels[::-1], 1)


def _runs(text: str) -> list[list[tuple[int, int]]]:
    """Neighbouring words that hold a digit or @, as runs of (start, end)."""
    runs: list[list[tuple[int, int]]] = []
    end = 0
    for m in _MARKED.finditer(text):
        start = m.start()
        while start > end and text[start - 1] not in _SPACES:
            start -= 1
        if runs and not text[end:start].strip(_SPACES):
            runs[-1].append((start, m.end()))
        else:
            runs.append([(start, m.end())])
        end = m.end()
    return runs


def train(examples: str = EXAMPLES, rounds: int = 150, penalty: float = 0.02) -> ChainField:
    """Maximise the conditional likelihood of the labelled lines by gradient steps over forward and backward sums."""
    chains = []
    for line in filter(None, examples.splitlines()):
        text, marked, last = "", [], 0
        for m in re.finditer(r"\{(\w+):([^}]*)\}", line):
            text += line[last : m.start()]
            marked.append((m[1], len(text), len(text) + len(m[2])))
            text, last = text + m[2], m.end()
        text += line[last:]
        for run in _runs(text):
            labels = [next((LABELS.index(k) for k, a, b in marked if a <= s and e <= b), 0) for s, e in run]
            chains.append(([_shape(text[s:e]) for s, e in run], labels))
    field, n = ChainField(defaultdict(lambda: np.zeros(len(LABELS))), np.zeros((len(LABELS),) * 2)), len(LABELS)
    for _ in range(rounds):
        emit, step = defaultdict(lambda: np.zeros(n)), np.zeros((n, n))
        for shapes, labels in chains:
            e, t = np.exp(field.emissions(shapes)), np.exp(field.step)
            ahead, behind = [t[0] * e[0]], [t[:, 0]]
            for i in range(1, len(shapes)):
                ahead.append((ahead[-1] @ t) * e[i])
                behind.append(t @ (e[-i] * behind[-1]))
            behind.reverse()
            total = ahead[-1] @ t[:, 0]
            path = [0, *labels, 0]
            for a, b in zip(path, path[1:], strict=False):
                step[a, b] += 1
            step[0] -= ahead[0] * behind[0] / total
            step[:, 0] -= ahead[-1] * t[:, 0] / total
            for i, label in enumerate(labels):
                change = -ahead[i] * behind[i] / total
                change[label] += 1
                for f in _features(shapes, i):
                    emit[f] += change
                if i:
                    step -= np.outer(ahead[i - 1], e[i] * behind[i]) * t / total
        for f, change in emit.items():
            field.emit[f] = field.emit[f] + 0.2 * (change - penalty * field.emit[f])
        field.step += 0.05 * (step - penalty * field.step)
    return ChainField(dict(field.emit), field.step)


def field_spans(texts: list[str], field: ChainField) -> list[list[Span]]:
    """Runs of words with the same label in each text, decoded together by length."""
    by_length = defaultdict(list)
    for i, text in enumerate(texts):
        for run in _runs(text):
            by_length[len(run)].append((i, run, field.emissions([_shape(text[s:e]) for s, e in run])))
    found: list[list[Span]] = [[] for _ in texts]
    for runs in by_length.values():
        for (i, run, _), labels in zip(runs, field.decode(np.stack([e for _, _, e in runs])), strict=True):
            for t, label in enumerate(labels):
                if label and t and labels[t - 1] == label:
                    found[i][-1] = (*found[i][-1][:2], run[t][1])
                elif label:
                    found[i].append((LABELS[label], *run[t]))
    return found


def personal_data(docs: DataFrame, field: ChainField | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the `spans` (kind, start, end, base) of personal data in each whole text.

    Spans of the patterns are marked as base; the field adds those that touch
    none of them. A null or empty text has none; repeated rows are searched
    one by one; other columns are ignored. An empty table gives an empty one.
    """
    field = field or train()

    def find(texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
        for text, more in zip(texts, field_spans(texts, field), strict=True):
            base = pattern_spans(text)
            yield base, outside(more, base)

    return find_spans(docs, find, id_col, text_col)


def personal_data_in_documents(spark, folder: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    return digests(personal_data(documents(spark, folder)), "doc_id", KINDS)
