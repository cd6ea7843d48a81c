"""Benchmark decontamination: find test items in documents, even with a few characters changed.

With an error budget of k edits, an item is split into k + 1 pieces. One piece
of any copy within the budget is untouched, so exact hits of pieces give all
candidates, and the bit-parallel edit distance of Myers decides each. Items that
are long enough are split into one piece more. Then two pieces of any copy are
untouched, at most k bytes out of step, and an opening that many items share
makes no candidates on its own.

Texts are compared in lower case and with white space as single spaces.
Null texts match nothing, equal rows are marked alike, and equal items count
once. Items without an id are searched for too and reported with a null one.
Items shorter than ``ANCHOR`` bytes are found where they stand as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.blocks import WHITE, Block, blocks, mix, window_hashes
from corpuskit.llm.staging import written

#: Edits allowed for each character of an item.
EDIT_SHARE = 0.05
#: Bytes of a piece that are looked up; pieces are never shorter.
ANCHOR = 12
#: Bytes of items that one pass over the documents looks for; more items take more passes.
PASS_BYTES = 16 << 20
_FILTER_BITS = 22
#: Texts and bytes that are made plain together.
_ROWS = 256
_PLAIN_BYTES = 1 << 19
#: Hits of pieces looked at together.
_HITS = 4 << 20


def plain_blocks(texts: pa.Array) -> Iterator[Block]:
    """Blocks of the texts in lower case with every run of white space as one space."""
    for at in range(0, len(texts), _ROWS):
        yield from map(_single_spaced, blocks(pc.utf8_lower(texts.slice(at, _ROWS)), _PLAIN_BYTES))


def _single_spaced(block: Block) -> Block:
    white = WHITE[block.data]
    stay = np.ones(len(white), bool)
    stay[1:] = ~(white[1:] & white[:-1])
    inner = block.offsets[block.offsets < len(white)]
    stay[inner] = True
    offsets = np.concatenate(([0], np.cumsum(stay)))[block.offsets]
    return Block(block.first, np.where(white, np.uint8(32), block.data)[stay], offsets)


def nearest_copy(item: bytes, text: bytes, budget: int) -> int | None:
    """Fewest edits between the item and any passage of the text, or None above the budget."""
    if item in text:
        return 0
    masks: dict[int, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | (1 << i)
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, edits, best = full, 0, len(item), len(item)
    for c in text:
        match = masks.get(c, 0)
        zero = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | (full & ~(zero | plus)), plus & zero
        edits += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = down | (full & ~(zero | up)), up & zero
        best = min(best, edits)
    return best if best <= budget else None


class Pieces:
    """The pieces of some items by the hash of their first bytes, and the short items by their whole hash."""

    def __init__(self, items: list[tuple[int | None, str]], share: float = EDIT_SHARE):
        self.ids, self.texts, self.budgets, self.needed = [], [], [], []
        owner, place, anchors = [], [], []
        short: dict[int, dict[bytes, list[int]]] = {}
        for item_id, text in items:
            data = next(plain_blocks(pa.array([text], pa.string()))).data.tobytes().strip(b" ")
            if not data:
                continue
            budget = max(min(int(len(data) * share), len(data) // ANCHOR - 1), 0)
            needed = 2 if len(data) >= (budget + 2) * ANCHOR else 1
            if len(data) < ANCHOR:
                short.setdefault(len(data), {}).setdefault(data, []).append(len(self.ids))
            else:
                starts = np.arange(budget + needed) * len(data) // (budget + needed)
                owner += [len(self.ids)] * len(starts)
                place += starts.tolist()
                anchors += [data[a : a + ANCHOR] for a in starts]
            self.ids.append(item_id)
            self.texts.append(data)
            self.budgets.append(budget)
            self.needed.append(needed)
        raw = np.frombuffer(b"".join(anchors), np.uint8).astype(np.uint64)
        keys = window_hashes(raw, ANCHOR)[::ANCHOR] if len(raw) else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.owner, self.place = np.array(owner, np.int64)[order], np.array(place, np.int64)[order]
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.keys >> np.uint64(64 - _FILTER_BITS)] = True
        self.short = short

    def hits(self, block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Byte positions where a piece begins, and the number of the piece, with all hits of a row together."""
        keys = window_hashes(block.data.astype(np.uint64), ANCHOR)
        at = np.flatnonzero(self.seen[keys >> np.uint64(64 - _FILTER_BITS)])
        low, high = np.searchsorted(self.keys, keys[at]), np.searchsorted(self.keys, keys[at], "right")
        total = np.concatenate(([0], np.cumsum(high - low)))
        row_ends = np.searchsorted(at, block.offsets[1:])
        a = 0
        while a < len(at):
            fits = row_ends[(row_ends > a) & (total[row_ends] <= total[a] + _HITS)]
            b = int(fits[-1]) if len(fits) else int(row_ends[row_ends > a][0])
            times = (high - low)[a:b]
            piece = np.repeat(low[a:b], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            yield np.repeat(at[a:b], times), piece
            a = b

    def candidates(self, block: Block) -> Iterator[tuple[int, int, int]]:
        """Row, item and start of every place where enough pieces of an item lie in step."""
        budgets, needed = np.array(self.budgets, np.int64), np.array(self.needed, np.int64)
        for at, piece in self.hits(block):
            row, item = np.searchsorted(block.offsets, at, "right") - 1, self.owner[piece]
            start = at - self.place[piece]
            # Places at most a budget apart share one of two neighbouring steps.
            step = (start - block.offsets[row] + len(block.data)) // (budgets[item] + 1)
            pair = (row * len(budgets) + item).astype(np.uint64)
            enough = needed[item] == 1
            for shift in (0, 1):
                near = mix(mix(pair) + ((step + shift) // 2).astype(np.uint64))
                _, first = np.unique(mix(near) + piece.astype(np.uint64), return_index=True)
                group, which, pieces = np.unique(near[first], return_inverse=True, return_counts=True)
                enough |= pieces[np.searchsorted(group, near)] > 1
            places = np.unique(np.stack((row, item, start), axis=1)[enough], axis=0)
            yield from map(tuple, places.tolist())

    def short_hits(self, block: Block) -> Iterator[tuple[int, int]]:
        """Row and item of every short item that stands as whole words."""
        opens, closes = (np.ones(len(block.data) + 1, bool) for _ in range(2))
        opens[1:] = closes[:-1] = block.data == 32
        opens[block.offsets] = closes[block.offsets] = True
        for size, named in self.short.items():
            begin = np.flatnonzero(opens[: len(opens) - size] & closes[size:])
            own = np.searchsorted(block.offsets, begin, "right") - 1
            inside = begin + size <= np.append(block.offsets, 0)[own + 1]
            begin, own = begin[inside], own[inside]
            for a, row in zip(begin.tolist(), own.tolist()):
                for item in named.get(block.data[a : a + size].tobytes(), ()):
                    yield row, item

    def matches(self, block: Block) -> list[dict[int, int]]:
        """For each row the numbers of the items found in it and the edits of their nearest copies."""
        found: list[dict[int, int]] = [{} for _ in range(block.rows)]
        for r, item in self.short_hits(block):
            found[r][item] = 0
        for r, item, start in self.candidates(block):
            if found[r].get(item) == 0:
                continue
            budget, size = self.budgets[item], len(self.texts[item])
            low, high = max(start - budget, block.offsets[r]), min(start + size + budget, block.offsets[r + 1])
            edits = nearest_copy(self.texts[item], block.data[low:high].tobytes(), budget)
            if edits is not None:
                found[r][item] = min(edits, found[r].get(item, edits))
        return found


def items_in(text: Column, pieces: Pieces) -> Column:
    """Array of the benchmark items found in a text, with the edits of the nearest copy."""

    @F.arrow_udf("array<struct<item_id:bigint,edits:int>>")
    def of(texts: pa.Array) -> pa.Array:
        rows = [
            [{"item_id": pieces.ids[i], "edits": e} for i, e in sorted(found.items())]
            for block in plain_blocks(texts) for found in pieces.matches(block)
        ]
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])))

    return of.asNondeterministic()(text)


def mark_leaks(documents: DataFrame, benchmark: DataFrame, share: float = EDIT_SHARE) -> DataFrame:
    """Every document with ``leaks``: the benchmark items that it holds.

    Items are taken in parts of bounded size, each sent to the executors and searched for in all documents.
    """
    items = written(benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct(),
                    "benchmark-items")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PASS_BYTES) or 1
    found = []
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        named = sorted(((r.item_id, r.text) for r in chosen.collect()), key=lambda item: (item[0] is None, item[0] or 0, item[1]))
        pieces = Pieces(named, share)
        found.append(items_in(F.col("text"), pieces))
    return documents.withColumn("leaks", reduce(lambda a, b: F.concat(a, b), found))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns only."""
    marked = mark_leaks(documents.select("text", F.struct("*").alias("document")), benchmark)
    return marked.where(F.size("leaks") == 0).select("document.*")
