"""Leaked credentials: patterns for known forms, inferred grammars for the rest.

Labelled credentials are read into a prefix tree of character classes. States
whose continuations are statistically compatible are merged, which leaves a
probabilistic automaton of the formats. Every long token is then scored by how
much likelier the automaton makes it than one inferred from ordinary tokens.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from math import log, sqrt

from pyspark.sql import DataFrame

from apptally.llm.spans import Span, digests, find_spans, outside
from apptally.llm.tables import documents

KINDS = ["assign", "access", "hex", "format"]
#: A candidate is a token of at least so many characters that holds letters and digits.
CANDIDATE_CHARS = 20
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{%d,}" % CANDIDATE_CHARS)
_CLASSES = str.maketrans({**{c: "0" for c in string.digits}, **{c: "a" for c in string.ascii_lowercase}, **{c: "A" for c in string.ascii_uppercase}})


def pattern_spans(text: str) -> list[Span]:
    """Known forms, leftmost and without overlap within each kind."""
    found, low = [], text.lower()
    if any(name in low for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def example_tokens(each: int = 60) -> list[tuple[str, bool]]:
    """Labelled tokens made up by rule: credentials in common formats, and ordinary long tokens."""
    draw = random.Random(5)
    some = lambda signs, n: "".join(draw.choices(signs, k=n))
    word = lambda: some(string.ascii_lowercase, draw.randint(3, 9))
    mixed, upper = string.ascii_letters + string.digits, string.ascii_uppercase + string.digits
    secret = [lambda: "ghp_" + some(mixed, 36), lambda: "sk_live_" + some(mixed, 24), lambda: "xoxb-" + some(string.digits, 12) + "-" + some(mixed, 24), lambda: some(mixed + "+/", 40), lambda: some(upper, 32), lambda: "AIza" + some(mixed + "_-", 35)]
    plain = [lambda: "-".join(word() for _ in range(5)) + some(string.digits, 2), lambda: "/".join([word(), word(), some(string.digits, 4), word()]) + ".html", lambda: "_".join([word(), word(), word(), some(string.digits, 8)]), lambda: ".".join([word(), word(), word(), some(string.digits, 1), word()]), lambda: some(string.digits, 4) + "-" + some(string.digits, 2) + "-" + some(string.digits, 2) + "T" + some(string.digits, 6) + "." + some(string.digits, 6), lambda: "".join(word() for _ in range(4)) + some(string.digits, 1)]
    return [(make(), kind) for kind, makers in ((True, secret), (False, plain)) for make in makers for _ in range(each)]


@dataclass
class Automaton:
    """A probabilistic automaton over character classes: by state, the next state and log-probability of each class."""

    moves: list[dict[str, tuple[int, float]]]
    unseen: float

    def score(self, token: str) -> float:
        """Log-likelihood for each character; where no move fits, reading goes on from the start state."""
        state, total = 0, 0.0
        for sign in token.translate(_CLASSES):
            state, gain = self.moves[state].get(sign, (0, self.unseen))
            total += gain
        return total / max(1, len(token))


def infer(tokens: list[str], certainty: float = 0.05) -> Automaton:
    """Merge compatible states of the tokens' prefix tree, in the order in which they are reached."""
    next_of: list[dict[str, int]] = [{}]
    uses: list[dict[str, int]] = [{}]
    for token in tokens:
        state = 0
        for sign in [*token.translate(_CLASSES), ""]:
            uses[state][sign] = uses[state].get(sign, 0) + 1
            if sign:
                if sign not in next_of[state]:
                    next_of[state][sign] = len(next_of)
                    next_of.append({})
                    uses.append({})
                state = next_of[state][sign]
    spread = sqrt(0.5 * log(2 / certainty))

    def compatible(a: int, b: int, depth: int = 0) -> bool:
        """Whether the two states' shares of every continuation lie within the Hoeffding bound."""
        n, m = sum(uses[a].values()), sum(uses[b].values())
        if not n or not m or depth > 6:
            return True
        bound = spread * (1 / sqrt(n) + 1 / sqrt(m))
        if any(abs(uses[a].get(s, 0) / n - uses[b].get(s, 0) / m) > bound for s in {*uses[a], *uses[b]}):
            return False
        return all(compatible(next_of[a][s], next_of[b][s], depth + 1) for s in next_of[a].keys() & next_of[b].keys())

    def fold(a: int, b: int) -> None:
        """Add what follows b to what follows a; b's part is still a tree."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            for sign, k in uses[b].items():
                uses[a][sign] = uses[a].get(sign, 0) + k
            for sign, after in next_of[b].items():
                if sign in next_of[a]:
                    waiting.append((next_of[a][sign], after))
                else:
                    next_of[a][sign] = after

    kept, edge = [0], [(0, s) for s in sorted(next_of[0])]
    while edge:
        state, sign = edge.pop(0)
        after = next_of[state][sign]
        if after in kept:
            continue
        if (same := next((k for k in kept if compatible(k, after)), None)) is not None:
            next_of[state][sign] = same
            fold(same, after)
            edge += [(k, s) for k in kept for s in sorted(next_of[k]) if next_of[k][s] not in kept and (k, s) not in edge]
        else:
            kept.append(after)
            edge += [(after, s) for s in sorted(next_of[after])]
    number = {k: i for i, k in enumerate(kept)}
    moves = [{s: (number.get(after, 0), log((uses[k][s] + 0.5) / (sum(uses[k].values()) + 3))) for s, after in next_of[k].items()} for k in kept]
    return Automaton(moves, log(0.005))


@dataclass
class SecretFormats:
    """Automata of credentials and of ordinary tokens, and the difference in score that tells them apart."""

    secret: Automaton
    plain: Automaton
    threshold: float

    def matches(self, token: str) -> bool:
        return self.secret.score(token) - self.plain.score(token) > self.threshold


def train(labelled: list[tuple[str, bool]] | None = None) -> SecretFormats:
    """Infer both automata; the threshold lies where no labelled ordinary token passes."""
    labelled = labelled or example_tokens()
    secret, plain = (infer([t for t, is_secret in labelled if is_secret == kind]) for kind in (True, False))
    passed = max((secret.score(t) - plain.score(t) for t, is_secret in labelled if not is_secret), default=0.0)
    return SecretFormats(secret, plain, max(passed, 0.0) + 0.05)


def secrets(docs: DataFrame, formats: SecretFormats | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the `spans` (kind, start, end, base) of credentials in each whole text.

    Spans of the patterns are marked as base; tokens that the inferred formats
    explain are added as `format` where they touch none of them. A null or
    empty text has none; repeated rows are searched one by one; other columns
    are ignored. An empty table gives an empty one.
    """
    formats = formats or train()

    def find(texts: list[str]) -> Iterator[tuple[list[Span], list[Span]]]:
        for text in texts:
            base = pattern_spans(text)
            tokens = (m for m in _CANDIDATE.finditer(text) if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]))
            yield base, outside([("format", *m.span()) for m in tokens if formats.matches(m[0])], base)

    return find_spans(docs, find, id_col, text_col)


def secrets_in_documents(spark, folder: str) -> DataFrame:
    """Counts and places of credentials in all documents."""
    return digests(secrets(documents(spark, folder)), "doc_id", KINDS)
