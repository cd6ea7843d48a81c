"""Near-duplicate documents: a Jaccard join of word shingles by partitioning their universe.

Sets of similar size share a band. A band hashes shingles into segments, more of
them than two similar sets can differ in, so at least one segment holds the same
subset in both. The hashes of subsets are the index. Segments may also be *wide*:
they are indexed with every subset that lacks one shingle, and then stand one
difference. Each band takes the mix of segments that costs least.

Each set is first paired with the set in the middle of its group and with one
neighbour in each of a few entries, which joins large groups at the cost of a few
pairs for each member. A parity sketch rules out
pairs that differ too much, and the rest are compared exactly. Entries that still
hold several components are then compared across them, all members against those
outside the entry's largest component. Where
many unlike sets share an entry, as those with a common passage do, two similar
ones are found by their rarest shingles instead: sets of which at least a given
share is common have one of the first few in common, in any fixed order.

Texts are read with A-Z in lower case. Equal sets are one node. Null texts and
texts without words link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.blocks import Block, blocks, hashes, mix, range_hashes, whole_windows, window_hashes, words
from corpuskit.llm.staging import join_sized, row_key, written

SHINGLE = 5
#: Two sets link from this share of common shingles, in percent.
SIMILAR_PERCENT = 80
_BAND_GROWTH = 1.5
_SMALLEST = 5
#: Index entries that a chance match between unlike sets is worth.
_CHANCE_COST = 5
#: Members of an index entry with more partners in other components, on average, are compared by rare shingles.
_PARTNERS = 32
#: Sets that tell which shingles are common. They set the order of shingles only, so they decide the cost, not the result.
_ORDER_SETS = 16_000
#: Entries through which each set is paired before entries are compared in full.
_ROUNDS = 2
_HALF = np.uint64(32)


def _shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles as (row, hash) in row order, and their number in each row."""
    found = words(block)
    keys = hashes(block, found, fold_case=True)
    inside = np.flatnonzero(whole_windows(found, SHINGLE))
    short = np.flatnonzero((found.counts > 0) & (found.counts < SHINGLE))
    whole = range_hashes(keys, found.bounds[short], found.bounds[short + 1])
    row = np.concatenate((found.rows[inside], short))
    values = np.concatenate((window_hashes(keys, SHINGLE)[inside], whole))
    _, once = np.unique(values ^ mix(row.astype(np.uint64) + np.uint64(1)), return_index=True)
    once = once[np.argsort(row[once], kind="stable")]
    return row[once], values[once], np.bincount(row[once], minlength=block.rows)


def _nodes(row: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each row's whole set."""
    sums = np.zeros(len(sizes), np.uint64)
    np.add.at(sums, row, mix(values + np.uint64(11)))
    return mix(sums + sizes.astype(np.uint64)).view(np.int64)


def _sketches(row: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Parity of the shingles on each of about 1 to 2 bits a shingle; halves fold onto each other by xor."""
    bits = 1 << (np.ceil(np.log2(np.maximum(sizes, 32))).astype(np.int64))
    begin = np.concatenate(([0], np.cumsum(bits)))
    flat = begin[row] + (values & (bits[row] - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(flat, minlength=begin[-1]) & 1).astype(np.uint8), bitorder="little").tobytes()
    return [packed[a // 8 : b // 8] for a, b in zip(begin, begin[1:])]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            row, values, sizes = _shingles(block)
            own = batch.slice(block.first, block.rows)
            yield pa.record_batch(
                [own.column("doc_id"), own.column("row"), pa.array(sizes.astype(np.int64)),
                 pa.array(_nodes(row, values, sizes)), pa.array(_sketches(row, values, sizes), pa.binary())],
                names=["doc_id", "row", "n_shingles", "node", "sketch"],
            )


@cache
def _bands(limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Upper sizes of bands up to ``limit``, their plain and wide segments, and how many may go unused."""
    tops, top = [], _SMALLEST
    while not tops or tops[-1] < limit:
        tops.append(top)
        top = max(top + 1, int(top * _BAND_GROWTH))
    tops.append(top)
    plain, wide, spare = [], [], []
    for top in tops:
        need = 2 * top * (100 - SIMILAR_PERCENT) // (100 + SIMILAR_PERCENT) + 1
        least = None
        for extra in sorted({0, *(int(need * share) + 1 for share in (0.02, 0.05, 0.1, 0.15, 0.2, 0.3))}):
            for w in sorted({0, (need + extra) // 8, (need + extra) // 4, (need + extra) // 2}):
                p = need + extra - 2 * w
                if p < 0 or p + w < 1:
                    continue
                size = 0.8 * top / (p + w)
                unused = p * np.exp(-size) + 2 * w * (1 + size) * np.exp(-size)
                cost = p + w * (1 + size) + _CHANCE_COST * (p * size * np.exp(-size) + (p + w) * (unused > 0.7 * extra))
                if least is None or cost < least[0]:
                    least = (cost, p, w, extra)
        for values, value in zip((plain, wide, spare), least[1:], strict=True):
            values.append(value)
    return tuple(np.array(v, np.int64) for v in (tops, plain, wide, spare))


def _entries(row, values, sizes, nodes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index entries and nodes: for the band of each set, and for the next one if a larger set there can be similar."""
    tops, plain, wide, spare = _bands(1 << int(np.ceil(np.log2(max(int(sizes.max(initial=1)), 64)))))
    own = np.searchsorted(tops, sizes)
    for step in (0, 1):
        band = own + step
        use = sizes >= _SMALLEST - 1
        if step:
            use &= sizes * 100 >= SIMILAR_PERCENT * (tops[own] + 1)
        band = np.where(use, band, 0)
        parts = np.where(use, plain[band] + wide[band], 0)
        begin = np.concatenate(([0], np.cumsum(parts)))
        mine = use[row]
        r, v = row[mine], mix(values[mine] + np.uint64(23))
        flat = begin[r] + (((v >> _HALF) * parts[r].astype(np.uint64)) >> _HALF).astype(np.int64)
        sums, counts = np.zeros(begin[-1], np.uint64), np.bincount(flat, minlength=begin[-1])
        v = mix(v)
        np.add.at(sums, flat, v)
        of = np.repeat(np.arange(len(sizes)), parts)
        number = np.arange(begin[-1]) - begin[of]
        is_wide = number < wide[band[of]]
        name = mix((band[of] * (1 << 32) + number).astype(np.uint64))
        lost = np.bincount(of, np.where(is_wide, 2 * (counts <= 1), counts == 0), len(sizes))
        full = (lost > spare[band])[of]
        out = (counts > 0) | full
        yield mix(sums[out] ^ name[out]), nodes[of[out]]
        less = is_wide[flat] & ((counts[flat] > 1) | full[flat])
        yield mix((sums[flat[less]] - v[less]) ^ name[flat[less]]), nodes[of[flat[less]]]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            row, values, sizes = _shingles(block)
            nodes = _nodes(row, values, sizes)
            _, first = np.unique(nodes, return_index=True)
            once = np.zeros(len(nodes), bool)
            once[first] = True
            keep = once[row]
            for entry, node in _entries(row[keep], values[keep], np.where(once, sizes, 0), nodes):
                yield pa.record_batch([pa.array(entry.view(np.int64)), pa.array(node)], names=["entry", "node"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of sorted entries that several nodes share, each with the node before it."""

    def rows(of: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column) for column in of[:3]], names=["entry", "node", "before"])

    held = np.zeros((4, 0), np.int64)
    for batch in batches:
        entry = np.append(held[0], np.asarray(batch.column("entry")))
        node = np.append(held[1], np.asarray(batch.column("node")))
        once = np.concatenate(([True], (entry[1:] != entry[:-1]) | (node[1:] != node[:-1])))[: len(entry)]
        entry, node = entry[once], node[once]
        if not len(entry):
            continue
        new = np.concatenate(([True], entry[1:] != entry[:-1]))
        before, joined = np.where(new, node, np.roll(node, 1)), ~new
        if held.size:
            before[0], joined[0] = held[2:, 0]
        joined |= np.append(~new[1:], False)
        table = np.stack((entry, node, before, joined.astype(np.int64)))
        yield rows(table[:, :-1][:, joined[:-1]])
        held = table[:, -1:]
    yield rows(held[:, held[3] > 0])


def _rare_first(common: np.ndarray, times: np.ndarray):
    """The rarest shingles of each set, as many as two similar sets need to have one in common, with their places."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                row, values, sizes = _shingles(block)
                rank = np.zeros(len(values), np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, values.view(np.int64)), len(common) - 1)
                    rank = np.where(common[at] == values.view(np.int64), times[at], 0)
                values = values[np.lexsort((values, rank, row))]
                place = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
                first = 100 * (sizes[row] - place) >= SIMILAR_PERCENT * sizes[row]
                node = np.asarray(batch.column("node"))[block.first + row[first]]
                yield pa.record_batch([pa.array(values[first].view(np.int64)), pa.array(node), pa.array(place[first])],
                                      names=["entry", "node", "place"])

    return of


def _each_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            yield pa.record_batch([pa.array(_shingles(block)[1].view(np.int64))], names=["entry"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of sorted entries that occur more than once."""
    held, joined = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        table = batch if held is None else pa.concat_batches([held, batch])
        entry = np.asarray(table.column("entry"))
        same = entry[1:] == entry[:-1]
        keep = np.append(joined, same) | np.append(same, False)
        yield table.slice(0, len(entry) - 1).filter(pa.array(keep[:-1]))
        held, joined = table.slice(len(entry) - 1), bool(keep[-1])
    if joined:
        yield held


def _differences(a: Column, b: Column) -> Column:
    """Least number of shingles in only one of two sets, by their sketches."""

    @F.arrow_udf("int")
    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right, strict=True):
            x, y = np.frombuffer(x.as_py(), np.uint8), np.frombuffer(y.as_py(), np.uint8)
            while len(x) != len(y):
                x, y = sorted((x, y), key=len)
                y = y[: len(y) // 2] ^ y[len(y) // 2 :]
            out.append(int(np.bitwise_count(x ^ y).sum()))
        return pa.array(out, pa.int32())

    return of(a, b)


def _similar(a: Column, b: Column) -> Column:
    """Whether two texts share enough shingles, counted exactly."""

    @F.arrow_udf("boolean")
    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(left), 128):
            keys, totals = [], 0
            for texts in (left, right):
                block = next(blocks(texts.slice(at, 128), 1 << 40))
                row, values, sizes = _shingles(block)
                keys.append((values ^ mix(row.astype(np.uint64) + np.uint64(1)), row))
                totals = totals + sizes
            _, places, _ = np.intersect1d(keys[0][0], keys[1][0], assume_unique=True, return_indices=True)
            common = np.bincount(keys[0][1][places], minlength=len(totals))
            out.append(100 * common >= SIMILAR_PERCENT * (totals - common))
        return pa.array(np.concatenate(out) if out else [], pa.bool_())

    return of(a, b)


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``component``) that each linked ``node`` reaches over ``a``-``b`` links."""
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
    labels = written(nearest.select("node", F.least("node", "b").alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("c"))
        step = labels.join(near, labels.node == near.a).select("node", F.least("component", "c").alias("c"), F.col("component").alias("old"))
        ahead = labels.select(F.col("node").alias("c"), F.col("component").alias("next"))
        moved = written(step.join(ahead, "c", "left").select("node", F.least("c", F.coalesce("next", "c")).alias("component"), "old"), "labels")
        labels = moved.select("node", "component")
        if moved.where("component < old").isEmpty():
            return labels


def _centres(shared: DataFrame) -> DataFrame:
    """For each ``node`` of a crowded entry the ``centre`` with which it shares most of them.

    Copies of one text with a few changes each may differ too much from each other, but not from the text in their
    middle. Each change costs a copy some of the entries that the others share, so the middle is in most of them.
    """
    crowded = shared.groupBy("entry").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > _PARTNERS)
    members = written(shared.select("entry", "node").join(crowded.select("entry"), "entry"), "crowded-entries")
    held = members.groupBy("node").agg(F.count(F.lit(1)).alias("held"))
    middle = members.join(held, "node").groupBy("entry").agg(F.max(F.struct("held", "node")).alias("middle"))
    common = members.join(middle, "entry").groupBy("node", "middle").agg(F.count(F.lit(1)).alias("n"))
    return common.groupBy("node").agg(F.max_by("middle.node", F.struct("n", "middle")).alias("centre"))


def _across(shared: DataFrame, nodes: DataFrame, found: DataFrame, source: DataFrame) -> DataFrame:
    """Pairs of nodes that share an entry and can be similar but are not in one component yet.

    Most entries hold few nodes, or one large component and few others. All their
    pairs across components come out. The nodes of the other entries are paired by
    their rarest shingles.
    """
    groups = nodes.join(found, "node", "left").select("node", "row", "n_shingles", F.coalesce("component", "node").alias("group"))
    groups = written(groups, "groups")
    members = written(shared.select("entry", "node").join(groups.drop("row"), "node"), "members")
    counted = members.groupBy("entry", "group").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.groupBy("entry").agg(F.sum("n").alias("m"), F.sum(F.col("n") * F.col("n")).alias("inside"))
    few = F.col("m") * F.col("m") - F.col("inside") <= 2 * _PARTNERS * F.col("m")
    mixed = written(counted.where("inside < m * m").select("entry", few.alias("few")), "mixed-entries")
    left = written(members.join(mixed, "entry"), "mixed")
    sizes = F.col("n_shingles"), F.col("n_shingles_b")
    pairs = _pairs(left.where("few").drop("few"), F.least(*sizes) * 100 >= F.greatest(*sizes) * SIMILAR_PERCENT)
    crowded = written(groups.join(left.where("NOT few").select("node").distinct(), "node", "left_semi"), "crowded")
    if not crowded.isEmpty():
        pairs = pairs.union(_by_rare_shingles(crowded, source))
    return pairs.distinct()


def _pairs(members: DataFrame, near: Column) -> DataFrame:
    """Pairs of nodes in one entry and different groups that are ``near``; the other node's columns end in ``_b``.

    Members of an entry's largest group are only paired with those outside it.
    """
    sizes = members.groupBy("entry", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("entry").agg(F.max_by("group", F.struct("n", "group")).alias("largest"))
    outside = members.join(largest, "entry").where("group <> largest")
    other = members.select("entry", *[F.col(c).alias(f"{c}_b") for c in members.columns if c != "entry"])
    once = (F.col("group_b") == F.col("largest")) | (F.col("group") < F.col("group_b"))
    pairs = outside.join(other, "entry").where(near & once & (F.col("group") != F.col("group_b")))
    return pairs.select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b"))


def _by_rare_shingles(crowded: DataFrame, source: DataFrame) -> DataFrame:
    """All pairs of these nodes in different groups that can be similar, by the place of the first shingle in common."""
    rows, texts = crowded.select("row", "node"), source.select("row", "text")
    parts = crowded.count() // _ORDER_SETS + 1
    some = written(rows.where(F.pmod(F.xxhash64("node"), F.lit(parts)) == 0), "order-rows")
    counts = join_sized(texts, some, "row", "inner").select("text").mapInArrow(_each_shingle, "entry long").groupBy("entry").count()
    common = counts.where("count > 2").toArrow().sort_by("entry")
    rare = _rare_first(np.asarray(common["entry"]), np.asarray(common["count"]))
    firsts = join_sized(texts, written(rows, "crowded-rows"), "row", "inner").select("text", "node")
    spread = firsts.mapInArrow(rare, "entry long, node long, place long").repartition("entry").sortWithinPartitions("entry")
    held = written(spread.mapInArrow(_repeated, "entry long, node long, place long"), "rare-shingles")
    members = written(held.join(crowded.drop("row"), "node"), "rare-members")
    mixed = members.groupBy("entry").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    left = written(members.join(mixed.select("entry"), "entry"), "rare-mixed")
    # Two sets have nothing in common before their first common shingle, so at most the shorter rest is common.
    rest = F.least(F.col("n_shingles") - F.col("place"), F.col("n_shingles_b") - F.col("place_b"))
    return _pairs(left, rest * (100 + SIMILAR_PERCENT) >= (F.col("n_shingles") + F.col("n_shingles_b")) * SIMILAR_PERCENT)


def link_documents(documents: DataFrame) -> DataFrame:
    """One row per document row: ``doc_id``, ``row``, ``n_shingles``, ``component_id`` and ``kept_row``.

    These name the smallest linked doc_id and its row. Documents without an id
    take part; a component of only such documents has no id.
    """
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row"), "text")
    sets = written(source.mapInArrow(_describe, "doc_id long, row long, n_shingles long, node long, sketch binary"), "sets")
    entries = source.select("text").mapInArrow(_index, "entry long, node long")
    spread = entries.repartition("entry").sortWithinPartitions("entry", F.xxhash64("entry", "node"))
    shared = written(spread.mapInArrow(_shared, "entry long, node long, before long"), "shared")
    nodes = written(sets.where("n_shingles > 0").dropDuplicates(["node"]).select("node", "row", "n_shingles", "sketch"), "nodes")

    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("sketch").alias(f"s_{name}"))

    def likely(pairs: DataFrame) -> DataFrame:
        size = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * SIMILAR_PERCENT
        budget = (F.col("n_a") + F.col("n_b")) * (100 - SIMILAR_PERCENT) / (100 + SIMILAR_PERCENT)
        compared = pairs.join(side("a"), "a").join(side("b"), "b").where(size)
        return written(compared.where(_differences(F.col("s_a"), F.col("s_b")) <= budget).select("a", "b"), "likely-pairs")

    def texts_of(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        rows = written(nodes.join(wanted, "node", "left_semi").select("node", "row"), "likely-rows")
        return written(join_sized(source.select("row", "text"), rows, "row", "inner").dropDuplicates(["node"]).select("node", "text"), "likely-texts")

    def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        left, right = (texts.select(F.col("node").alias(x), F.col("text").alias(f"t_{x}")) for x in "ab")
        both = pairs.join(left, "a").join(right, "b")
        return written(both.where(_similar(F.col("t_a"), F.col("t_b"))).select("a", "b"), "verified")

    def apart(pairs: DataFrame, found: DataFrame) -> DataFrame:
        for x in "ab":
            label = found.select(F.col("node").alias(x), F.col("component").alias(f"c_{x}"))
            pairs = pairs.join(label, x, "left").withColumn(f"c_{x}", F.coalesce(f"c_{x}", x))
        return pairs.where("c_a <> c_b").select("a", "b")

    picks = [F.min_by("before", F.xxhash64("entry", F.lit(i))).alias(f"beside_{i}") for i in range(_ROUNDS)]
    beside = written(shared.where("before <> node").groupBy("node").agg(*picks), "neighbours")
    links, found = (documents.sparkSession.createDataFrame([], f"{x} long, {y} long") for x, y in (("a", "b"), ("node", "component")))
    central = _centres(shared).where("centre <> node")
    for partners in (central.select("node", "centre"), *(beside.select("node", f"beside_{i}") for i in range(_ROUNDS))):
        node, partner = partners.columns
        pairs = partners.select(F.least(node, partner).alias("a"), F.greatest(node, partner).alias("b")).distinct()
        pairs = likely(apart(pairs, found))
        links = links.union(verified(pairs, texts_of(pairs)))
        found = components(links)
    last = likely(_across(shared, nodes, found, source))
    more = verified(last, texts_of(last))
    if not more.isEmpty():
        found = components(links.union(more))

    joined = sets.join(found, "node", "left").withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    joined = written(joined.select("doc_id", "row", "n_shingles", "group"), "grouped")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    least = joined.where("group IS NOT NULL").groupBy("group").agg(first)
    return joined.join(least, "group", "left").select(
        "doc_id", "row", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("first.row", "row").alias("kept_row"),
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest id; equal rows count once and columns stay as they are."""
    surplus = written(link_documents(documents).where("row <> kept_row").select("row").distinct(), "surplus")
    keyed = documents.select(row_key().alias("row"), F.struct("*").alias("document"))
    return keyed.join(surplus, "row", "left_anti").dropDuplicates(["row"]).select("document.*")
