"""Personal data in documents: patterns find the clear cases, a skip-chain random field their repetitions.

A person's number or address is often written in full once and shortened
later. The field labels every token that holds a digit or an ``@``. Neighbouring
tokens share potentials, and so do repeated or similar tokens anywhere in the
document; loopy message passing carries the patterns' findings along these
links. It learns from the patterns' own findings in a bounded sample.

Positions count code points. Null and empty texts hold nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Documents that the field learns from, at most, and their tokens.
TRAINING_DOCUMENTS = 2_000
TRAINING_TOKENS = 100_000
TRAINING_STEPS = 60
#: Probability from which a linked token counts as personal data.
CERTAIN = 0.9
MESSAGE_ROUNDS = 8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*")
_OUTER = ".,;:!?\"'()[]<>"

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[Span]:
    """Look around each @ only, so long words without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield 0, start, done
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def clear_spans(text: str) -> list[Span]:
    """Pattern matches as (number of the kind, start, end), by kind, then start."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            found.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((2, m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
            found.append((3, m.start(), m.end()))
    return found


@dataclass
class Tokens:
    """Tokens of some documents: extents, looks, labels from patterns (0: none), and links to earlier tokens."""

    spans: list[tuple[int, int, int]]
    looks: list[tuple[str, ...]]
    labels: list[int]
    chain: list[tuple[int, int]]
    skip: list[tuple[int, int]]


def _look(token: str) -> tuple[str, ...]:
    digits = sum(c.isdigit() for c in token)
    shape = re.sub(r"(.)\1+", r"\1", re.sub("[^0-9a@+().-]", "x", re.sub("[0-9]", "0", re.sub("[A-Za-z]", "a", token))))
    return ("any", f"digits {min(digits, 20)}", f"shape {shape[:12]}", f"dots {min(token.count('.'), 4)}")


def _likeness(token: str) -> str | None:
    """What repeated or similar tokens have in common: the name before an @, or the last seven digits."""
    if "@" in token:
        return token.split("@")[0].lower() or None
    digits = re.sub("[^0-9]", "", token)
    return digits[-7:] if len(digits) >= 7 else None


def add_tokens(tokens: Tokens, row: int, text: str, clear: list[Span]) -> None:
    """Add a document's tokens. A token links to the one before it and to the last one that is like it."""
    inside = sorted((start, end, kind + 1) for kind, start, end in clear)
    last_end, like, at = -2, {}, 0
    for m in _TOKEN.finditer(text):
        token = m[0].strip(_OUTER)
        if not token:
            continue
        start = m.start() + m[0].index(token)
        end, number = start + len(token), len(tokens.spans)
        while at < len(inside) and inside[at][1] <= start:
            at += 1
        tokens.spans.append((row, start, end))
        tokens.looks.append(_look(token))
        tokens.labels.append(inside[at][2] if at < len(inside) and inside[at][0] < end else 0)
        if m.start() == last_end + 1:
            tokens.chain.append((number - 1, number))
        last_end = m.end()
        key = _likeness(token)
        if key is not None:
            if key in like:
                tokens.skip.append((like[key], number))
            like[key] = number


@dataclass
class Field:
    """Scores of looks for each label, and of label pairs on chain and skip links."""

    looks: dict[str, int]
    single: np.ndarray
    pair: np.ndarray

    def scores(self, tokens: Tokens) -> np.ndarray:
        return np.array([sum(self.single[self.looks[x]] for x in look if x in self.looks) + np.zeros(5) for look in tokens.looks])


def _links(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    links = np.array(tokens.chain + tokens.skip, np.int64).reshape(-1, 2)
    return links, np.repeat([0, 1], [len(tokens.chain), len(tokens.skip)])


def pass_messages(scores: np.ndarray, links: np.ndarray, kinds: np.ndarray, pair: np.ndarray):
    """Loopy belief propagation: label probabilities of tokens, and of label pairs on links."""
    own = np.exp(scores - scores.max(1, keepdims=True))
    bond = np.exp(pair)[kinds]
    there, back = np.full((len(links), 5), 0.2), np.full((len(links), 5), 0.2)
    a, b = links[:, 0], links[:, 1]

    def beliefs():
        logs = np.log(own + 1e-30)
        np.add.at(logs, b, np.log(there))
        np.add.at(logs, a, np.log(back))
        logs -= logs.max(1, keepdims=True)
        out = np.exp(logs)
        return out / out.sum(1, keepdims=True)

    for _ in range(MESSAGE_ROUNDS if len(links) else 0):
        now = beliefs()
        new_there = np.einsum("ni,nij->nj", now[a] / back, bond)
        new_back = np.einsum("nj,nij->ni", now[b] / there, bond)
        there = 0.5 * there + 0.5 * new_there / new_there.sum(1, keepdims=True)
        back = 0.5 * back + 0.5 * new_back / new_back.sum(1, keepdims=True)
        there, back = np.maximum(there, 1e-12), np.maximum(back, 1e-12)
    now = beliefs()
    both = (now[a] / back)[:, :, None] * bond * (now[b] / there)[:, None, :]
    return now, both / both.sum((1, 2), keepdims=True)


def learn(tokens: Tokens, steps: int = TRAINING_STEPS) -> Field:
    """Fit scores so that the field's probabilities match the patterns' labels; agreeing skip links start favoured."""
    looks = {x: i for i, x in enumerate(sorted({x for look in tokens.looks for x in look}))}
    pair = np.stack([np.zeros((5, 5)), 2 * np.eye(5)])
    field = Field(looks, np.zeros((len(looks), 5)), pair)
    if not tokens.spans:
        return field
    owner = np.repeat(np.arange(len(tokens.looks)), [len(x) for x in tokens.looks])
    used = np.array([looks[x] for look in tokens.looks for x in look])
    links, kinds = _links(tokens)
    truth = np.eye(5)[tokens.labels]
    agreed = truth[links[:, 0]][:, :, None] * truth[links[:, 1]][:, None, :]
    squares, moved = np.full(field.single.shape, 1e-2), np.full(pair.shape, 1e-2)
    for _ in range(steps):
        scores = np.column_stack([np.bincount(owner, field.single[used, k], len(truth)) for k in range(5)])
        single, both = pass_messages(scores, links, kinds, field.pair)
        missed = (truth - single)[owner]
        slope = np.column_stack([np.bincount(used, missed[:, k], len(looks)) for k in range(5)]) - 0.1 * field.single
        turn = np.stack([(agreed - both)[kinds == k].sum(0) for k in (0, 1)]) - 0.1 * (field.pair - pair)
        squares += slope**2
        moved += turn**2
        field.single += 0.5 * slope / np.sqrt(squares)
        field.pair = field.pair + 0.5 * turn / np.sqrt(moved)
    return field


def train_field(documents: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Field:
    """Learn from at most ``limit`` documents with pattern matches: those with the smallest hashes of id and text."""
    place = F.xxhash64("doc_id", "text")
    likely = documents.where(F.col("text").rlike("@[A-Za-z0-9]|[+][0-9]|[0-9]{4}")).select(place.alias("p")).distinct()
    chosen = likely.orderBy("p").limit(limit)

    @F.arrow_udf("array<struct<text:string,clear:array<int>>>")
    def passages(texts: pa.Array) -> pa.Array:
        """The surroundings of matches, cut so that a long document stays small on the way to the fit."""
        out = []
        for text in texts.to_pylist():
            found = sorted((s, e, k) for k, s, e in clear_spans(text or ""))
            cuts: list[list] = []
            for start, end, kind in found:
                if not cuts or start - 60 > cuts[-1][1]:
                    cuts.append([max(0, start - 60), end + 60, []])
                cuts[-1][1] = max(cuts[-1][1], end + 60)
                cuts[-1][2].append((start, end, kind))
            out.append([
                {"text": text[low:high], "clear": [v for s, e, k in own for v in (k, s - low, e - low)]}
                for low, high, own in cuts
            ])
        kind = pa.struct([("text", pa.string()), ("clear", pa.list_(pa.int32()))])
        return pa.array(out, pa.list_(kind))

    rows = (
        documents.select(place.alias("p"), "text").join(F.broadcast(chosen), "p", "left_semi").dropDuplicates(["p"])
        .select("p", F.posexplode(passages("text")).alias("i", "cut")).orderBy("p", "i").limit(TRAINING_TOKENS // 4).collect()
    )
    tokens = Tokens([], [], [], [], [])
    for i, r in enumerate(rows):
        flat = r.cut.clear
        add_tokens(tokens, i, r.cut.text, [tuple(flat[j : j + 3]) for j in range(0, len(flat), 3)])
    return learn(tokens)


def _linked_spans(tokens: Tokens, field: Field) -> list[tuple[int, Span]]:
    """Tokens outside the patterns' findings that are like one of these and that the field labels with certainty."""
    links, kinds = _links(tokens)
    if not tokens.skip:
        return []
    scores, labels = field.scores(tokens), np.array(tokens.labels)
    scores[labels > 0] = np.where(np.arange(5) == labels[labels > 0][:, None], 0.0, -30.0)
    sure, _ = pass_messages(scores, links, kinds, field.pair)
    known = labels > 0
    for a, b in tokens.skip:
        known[b] |= known[a]
    for a, b in reversed(tokens.skip):
        known[a] |= known[b]
    linked = np.flatnonzero(known)
    best = sure[:, 1:].argmax(1)
    return [
        (tokens.spans[i][0], (int(best[i]), *tokens.spans[i][1:]))
        for i in linked if labels[i] == 0 and sure[i, best[i] + 1] >= CERTAIN
    ]


def personal_spans(text: Column, field: Field) -> Column:
    """Struct of the patterns' spans (``clear``) and all spans (``spans``), each by kind, then start."""
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def named(found):
        return [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in sorted(found)]

    @F.arrow_udf("struct<clear:{0},spans:{0}>".format("array<struct<kind:string,start:bigint,end:bigint>>"))
    def of(texts: pa.Array) -> pa.Array:
        clear: list[list[Span]] = []
        tokens = Tokens([], [], [], [], [])
        for row, value in enumerate(texts):
            text = value.as_py() or ""
            found = clear_spans(text)
            clear.append(found)
            if found:
                add_tokens(tokens, row, text, found)
        every = [list(c) for c in clear]
        for row, span in _linked_spans(tokens, field):
            every[row].append(span)
        return pa.StructArray.from_arrays(
            [pa.array([named(c) for c in clear], spans), pa.array([named(c) for c in every], spans)], names=["clear", "spans"]
        )

    return of(text)
