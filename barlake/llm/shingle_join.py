"""Documents that share most of their word shingles, found exactly.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at
least 80 in 100. The search is a T-occurrence search over inverted lists, as DivideSkip
does it. A document's shingles stand in one order for all: rare ones first. Its first
fifth are its short lists, which are merged by a shuffle: partners must meet there often
enough. The rest are its long lists. They are never merged: a binary search in the
partner's sorted shingles tells which of them hold it, for those partners only that met
often enough and whose sketches, 64 bytes for each set, don't rule out a link.

Documents with equal sets are one node from the start. Groups of near copies are not compared
pair by pair either. Each node is first compared with a center, the least altered node that it
meets, and those with one center are a cell. Most links of a group are found there. Which others
are possible within a cell tell the shingles that a node doesn't share with its center: two
altered copies are similar, but not linked through the center, only if they were altered alike.
Pairs from different cells are counted in the short lists. All pairs that may reach the threshold
are tried, unless they are in one component already, so no group is parted.

Words are lower-cased (A-Z) runs of anything but ASCII white space. A text of one to four
words is one shingle. A null or empty text has none and links with nothing. Repeated
rows link with one another and are returned each; a document without an id links like any
other but never names a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.components import connected_components
from barlake.llm.words import SPACED, chunks, combine, mix, release_memory, runs_within, word_bounds, word_hashes
from barlake.plans.sinks import write_job_table

WIDTH = 5
#: Bytes of text whose shingles are counted at once.
COUNTED_BYTES = 32 << 20

#: 64-bit words in the sketch of a set.
SKETCH_WORDS = 8

_BUCKET_BITS, _SLICE_BITS, _KEY_BITS = 24, 16, 58


def shingles(data: np.ndarray, offsets: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each text in their order, repeats included, and where each text's begin (with one more at the end)."""
    starts, ends, first = word_bounds(data, offsets, SPACED)
    words, counts = word_hashes(data, starts, ends), np.diff(first)
    full = counts >= width
    sizes = np.where(full, counts - width + 1, counts > 0)
    edges = np.concatenate(([0], np.cumsum(sizes)))
    out = np.empty(edges[-1], np.uint64)
    out[np.repeat(full, sizes)] = combine(words, width)[runs_within(first, width)]
    for length in range(1, width):
        short = np.flatnonzero(counts == length)
        run = words[(first[short][:, None] + np.arange(length)).ravel()]
        out[edges[short]] = combine(run, length)[::length] + np.uint64(length)
    return out, edges


def _distinct(values: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in order."""
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[edges[:-1][edges[:-1] < len(values)]] = True
    return values[new], np.concatenate(([0], np.cumsum(new)))[edges]


def _nodes(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A number for each set that only equal sets share."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(1)), dtype=np.uint64)))
    return mix((sums[edges[1:]] - sums[edges[:-1]]) + np.diff(edges).astype(np.uint64)).view(np.int64)


def _sketches(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each set 512 bits, each telling whether an odd number of its shingles fall there."""
    out = np.zeros((len(edges) - 1, SKETCH_WORDS), np.uint64)
    filled = np.flatnonzero(np.diff(edges))
    bits = np.uint64(1) << (values & np.uint64(63))
    words = (values >> np.uint64(6)) % np.uint64(SKETCH_WORDS)
    for word in range(SKETCH_WORDS if len(filled) else 0):
        out[filled, word] = np.bitwise_xor.reduceat(np.where(words == word, bits, np.uint64(0)), edges[filled])
    return out.view(np.int64)


def _describe(texts: pa.Array) -> pa.Array:
    """Node, number of shingles and sketch of each text; a text without any shingle has no node."""
    nodes, sizes = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    sketches = np.zeros((len(texts), SKETCH_WORDS), np.int64)
    for first, last, data, offsets in chunks(texts):
        values, edges = _distinct(*shingles(data, offsets))
        nodes[first:last], sizes[first:last], sketches[first:last] = _nodes(values, edges), np.diff(edges), _sketches(values, edges)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * SKETCH_WORDS), pa.array(sketches.ravel()))
    return pa.StructArray.from_arrays([pa.array(nodes, mask=sizes == 0), pa.array(sizes), lists], ["node", "n_shingles", "sketch"])


def describe_shingles(text: Column) -> Column:
    """A struct for each text: ``node``, which equal shingle sets share, ``n_shingles`` and ``sketch``."""
    return F.arrow_udf(_describe, "struct<node: bigint, n_shingles: bigint, sketch: array<bigint>>")(text)


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts shingles fall into each bucket, as rows of one slice of buckets with positions and counts."""
    waiting: list[np.ndarray] = []
    size = 0

    def counted() -> pa.RecordBatch:
        buckets, counts = np.unique(np.concatenate(waiting), return_counts=True)
        waiting.clear()
        slices = np.unique(buckets >> _SLICE_BITS)
        edges = np.searchsorted(buckets, slices << _SLICE_BITS).tolist() + [len(buckets)]
        parts = [(buckets[a:b].astype(np.uint16).tobytes(), counts[a:b].astype(np.uint32).tobytes()) for a, b in zip(edges, edges[1:])]
        return pa.RecordBatch.from_pydict({"slice": slices.astype(np.int32), "at": pa.array([p for p, _ in parts], pa.binary()), "texts": pa.array([c for _, c in parts], pa.binary())})

    for batch in batches:
        for _, _, data, offsets in chunks(batch.column(0)):
            waiting.append((_distinct(*shingles(data, offsets))[0] >> np.uint64(64 - _BUCKET_BITS)).astype(np.uint32))
            size += len(data)
            if size >= COUNTED_BYTES:
                yield counted()
                size = 0
    if waiting:
        yield counted()
    release_memory()


def _slice_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The levels of each slice, whose rows come one after the other."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("slice", "at", "texts"))))
    for number, parts in groupby(rows, lambda row: row[0]):
        total = np.zeros(1 << _SLICE_BITS, np.int64)
        for _, at, texts in parts:
            total[np.frombuffer(at, np.uint16)] += np.frombuffer(texts, np.uint32)
        levels = np.minimum(2 * np.log2(np.maximum(total, 1)), 63).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()), "levels": [levels.tobytes()]})


class Order:
    """The order of shingles: the more common their bucket, the later, and by hash among equals."""

    def __init__(self, slices: dict[int, bytes]):
        self.levels = np.zeros(1 << _BUCKET_BITS, np.uint8)
        for number, levels in slices.items():
            self.levels[number << _SLICE_BITS : (number + 1) << _SLICE_BITS] = np.frombuffer(levels, np.uint8)

    def keys(self, values: np.ndarray) -> np.ndarray:
        """A number for each shingle that stands for it and sorts in this order."""
        levels = self.levels[values >> np.uint64(64 - _BUCKET_BITS)].astype(np.uint64)
        return (values & np.uint64((1 << _KEY_BITS) - 1)) | (levels << np.uint64(_KEY_BITS))


def shingle_order(texts: DataFrame) -> Order:
    """The order by how many of all texts hold a shingle, estimated in 2**24 buckets, so its size is always the same.

    Any fixed order finds the same links. A good one keeps passages that many texts share out of the short lists.
    """
    counts = texts.mapInArrow(_bucket_counts, "slice int, at binary, texts binary")
    levels = counts.repartition("slice").sortWithinPartitions("slice").mapInArrow(_slice_levels, "slice int, levels binary")
    return Order({row["slice"]: bytes(row["levels"]) for row in levels.collect()})


def _short_lists(batches: Iterator[pa.RecordBatch], order: Order) -> Iterator[pa.RecordBatch]:
    """The entries of each distinct set in its short lists."""
    for batch in batches:
        for _, _, data, offsets in chunks(batch.column(0)):
            values, edges = shingles(data, offsets)
            plain, bounds = _distinct(values.copy(), edges)
            keys, _ = _distinct(order.keys(plain), bounds)
            if len(keys) != len(plain):  # two shingles of one text share a key
                keys = order.keys(plain)
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    keys[a:b].sort()
            nodes, sizes = _nodes(plain, bounds), np.diff(bounds)
            one = np.unique(nodes, return_index=True)[1]
            one = one[sizes[one] > 0]
            short = sizes[one] - (4 * sizes[one] + 4) // 5 + 1
            at = np.arange(short.sum()) - np.repeat(np.cumsum(short) - short, short)
            columns = (keys[at + np.repeat(bounds[one], short)].view(np.int64), np.repeat(nodes[one], short), np.repeat(sizes[one], short).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "node", "size"])


def _sorted_sets(texts: pa.Array) -> pa.Array:
    nodes, sets = np.zeros(len(texts), np.int64), []
    for first, last, data, offsets in chunks(texts):
        values, edges = _distinct(*shingles(data, offsets))
        nodes[first:last] = _nodes(values, edges)
        sets += [values[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
    return pa.StructArray.from_arrays([pa.array(nodes), pa.array(sets, pa.binary())], ["node", "shingles"])


def _apart(a: pa.Array, b: pa.Array) -> pa.Array:
    """The shingles that only one of two sorted sets holds, as a list for each pair."""
    out = [np.setxor1d(*(np.frombuffer(side.as_buffer(), np.uint64) for side in pair), assume_unique=True) for pair in zip(a, b)]
    edges = np.cumsum([0] + [len(values) for values in out], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(out or [np.zeros(0, np.uint64)]).view(np.int64)))


def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether sorted sets reach the threshold, by a binary search for the shingles of the smaller one."""
    out = []
    for left, right in zip(a, b):
        x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
        x, y = (x, y) if len(x) <= len(y) else (y, x)
        if 100 * len(x) < 80 * len(y):
            out.append(False)
            continue
        at = np.minimum(np.searchsorted(y, x), len(y) - 1)
        shared = int(np.count_nonzero(y[at] == x))
        out.append(100 * shared >= 80 * (len(x) + len(y) - shared))
    return pa.array(out, pa.bool_())


def _near_enough(pairs: DataFrame, sketches: DataFrame, part: int = 9) -> DataFrame:
    """The pairs (a, b) but for those whose sketches show that too many shingles are in one set only.

    Every bit in which two sketches differ stands for at least one such shingle, and similar sets have
    at most a ninth of their sizes' sum of them. So no link is lost, and few other pairs need their sets.
    """
    a, b = (sketches.select(F.col("node").alias(side), F.struct("n_shingles", "sketch").alias(f"of_{side}")) for side in "ab")
    differing = sum(F.bit_count(F.col("of_a.sketch")[i].bitwiseXOR(F.col("of_b.sketch")[i])) for i in range(SKETCH_WORDS))
    return pairs.join(a, "a").join(b, "b").where(part * differing <= F.col("of_a.n_shingles") + F.col("of_b.n_shingles")).select(*pairs.columns)


def _with_sets(pairs: DataFrame, members: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs of nodes (a, b) with their sorted sets."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    one_row = write_job_table(wanted.join(members, "node").groupBy("node").agg(F.min("row_key").alias("row_key")).select("row_key"), "shingle-rows")
    sets = rows.join(one_row, "row_key").select(F.arrow_udf(_sorted_sets, "struct<node: bigint, shingles: binary>")("text").alias("set")).select("set.*")
    sets = write_job_table(sets.dropDuplicates(["node"]), "shingle-sets")
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(b, "b").join(a, "a")


def _links(pairs: DataFrame, members: DataFrame, sketches: DataFrame, rows: DataFrame) -> DataFrame:
    """Those of the pairs of nodes (a, b) whose sets are similar enough."""
    both = _with_sets(write_job_table(_near_enough(pairs, sketches), "shingle-pairs"), members, rows)
    return write_job_table(both.where(F.arrow_udf(_similar, "boolean")("of_a", "of_b")).select("a", "b"), "shingle-links")


def _sizes_fit(a: Column, b: Column) -> Column:
    return 10 * F.least(a, b) >= 8 * F.greatest(a, b)


def _short(size: Column) -> Column:
    """In how many short lists a set of this size stands."""
    return size - F.ceil(4 * size / 5) + 1


def _centers(lists: DataFrame) -> DataFrame:
    """Pairs of a node (a) and the center (b) that it is compared with, at most one for each node.

    An original shares more of its rare shingles than altered copies of it do. So each list proposes
    the node with the smallest share of shingles of its own, and a node takes the best proposal
    among those that come from a quarter of its lists.
    """
    own = (_short(F.col("size")) - F.col("held")) / F.col("size")
    first = F.min(F.struct(own.alias("own"), F.col("node").alias("node"), F.col("size").alias("size"))).over(Window.partitionBy("shingle"))
    times = lists.select("node", "size", "held", first.alias("first")).groupBy("node", "size", "held", "first").agg(F.count("*").alias("times"))
    often = times.where((4 * F.col("times") >= F.col("held")) & _sizes_fit(F.col("size"), F.col("first.size")))
    best = often.groupBy("node").agg(F.min("first").alias("first"))
    return best.select(F.col("node").alias("a"), F.col("first.node").alias("b")).where("a != b")


def _cells(lists: DataFrame, members: DataFrame, sketches: DataFrame, rows: DataFrame) -> DataFrame:
    """Nodes with their ``center``, both sizes, the shingles ``apart`` that only one of the two holds, and whether that is too ``far`` for a link.

    A node that has more than a third of both sizes apart belongs to no cell.
    """
    pairs = write_job_table(_near_enough(_centers(lists), sketches, 3), "shingle-centers")
    both = _with_sets(pairs, members, rows).withColumn("apart", F.arrow_udf(_apart, "array<bigint>")("of_a", "of_b"))
    sizes = [(F.octet_length(f"of_{side}") / 8).cast("bigint").alias(name) for side, name in (("a", "size"), ("b", "center_size"))]
    cells = both.select(F.col("a").alias("node"), F.col("b").alias("center"), *sizes, "apart").withColumn("radius", F.size("apart"))
    total = F.col("size") + F.col("center_size")
    return write_job_table(cells.where(3 * F.col("radius") <= total).withColumn("far", 9 * F.col("radius") > total), "shingle-cells")


def _in_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """The rows with the component of each node; a node without links is one of its own."""
    return nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _within(cells: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs from one cell and different components that may reach the threshold.

    Two sets differ in the shingles that just one of them has apart from their center. If both
    have none of these in common and are similar, each is similar to the center as well, and they
    are in its component already. So a link that is still unknown has a far end, and its ends share
    about half of what either has apart, or more. One of these shingles is among the rarest of both.
    """
    spread = cells.join(cells.where("far").select("center").distinct(), "center", "left_semi")
    entries = _in_components(spread, components).select("center", "node", "component", "size", "center_size", "radius", "far", F.explode("apart").alias("shingle"))
    whole, own = Window.partitionBy("center", "shingle"), Window.partitionBy("node")
    shared = entries.select("*", F.count("*").over(whole).alias("nodes"), F.max("far").over(whole).alias("open")).where("nodes > 1 and open")
    placed = shared.select("*", F.count("*").over(own).alias("held"), F.row_number().over(own.orderBy("nodes", "shingle")).alias("at")).withColumn("rest", F.col("held") - F.col("at"))
    # The fewest that a far node shares with any similar one, and that any node shares with a similar far one.
    of_far = F.ceil((9 * F.col("radius") - F.col("size") - F.col("center_size")) / 10)
    with_far = F.floor((9 * F.col("radius") - F.col("size") + F.col("center_size")) / 18) + 1
    placed = write_job_table(placed.select("center", "shingle", "node", "component", "size", "radius", "far", "rest", of_far.alias("of_far"), with_far.alias("with_far")), "shingle-apart")
    a, b = (placed.where(F.col("rest") + 1 >= F.col(least)).select("center", "shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "component", "size", "radius", "far", "rest")))
            for side, least in (("a", "of_far"), ("b", "with_far")))
    enough = 18 * (F.least("rest_a", "rest_b") + 1) >= 9 * (F.col("radius_a") + F.col("radius_b")) - F.col("size_a") - F.col("size_b")
    once = (F.col("node_a") < F.col("node_b")) | ~F.col("far_b")
    met = a.where("far_a").join(b, ["center", "shingle"]).where(enough & once & (F.col("component_a") != F.col("component_b")) & _sizes_fit(F.col("size_a"), F.col("size_b")))
    return met.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def _across(lists: DataFrame, cells: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs from different cells and components that meet in enough short lists to reach the threshold.

    A meeting counts only if enough others can follow it in the lists of both. Of two nodes from
    different cells one at least is away from the cell that most of a list belongs to, so a list
    costs its length for each such node, however many copies are at home in it.
    """
    placed = _in_components(lists, components).join(cells.select("node", "center"), "node", "left").withColumn("cell", F.coalesce("center", "node"))
    whole = Window.partitionBy("shingle")
    ends = [end(c).over(whole).alias(f"{name}_{c}") for c in ("component", "cell") for name, end in (("low", F.min), ("high", F.max))]
    mixed = placed.select("*", *ends, F.mode("cell").over(whole).alias("most")).where("low_component != high_component and low_cell != high_cell")
    columns = ["node", "size", "rest", "component", "cell", "home"]
    open_lists = write_job_table(mixed.withColumn("home", F.col("cell") == F.col("most")).select("shingle", *columns), "shingle-open-lists")
    a, b = (open_lists.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in columns)) for side in "ab")
    size_a, size_b, rest = F.col("size_a"), F.col("size_b"), F.least("rest_a", "rest_b")
    needed = F.ceil(4 * (size_a + size_b) / 9) - F.ceil(4 * F.greatest(size_a, size_b) / 5) + 1
    apart = (F.col("component_a") != F.col("component_b")) & (F.col("cell_a") != F.col("cell_b"))
    once = F.col("home_b") | (F.col("node_a") < F.col("node_b"))
    met = a.where("not home_a").join(b, "shingle").where(once & apart & _sizes_fit(size_a, size_b) & (rest + 1 >= needed))
    pairs = met.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"), needed.alias("needed"), rest.alias("rest"))
    times = pairs.groupBy("a", "b", "needed").agg((F.count("*") + F.min("rest")).alias("most"))
    return times.where("most >= needed").select("a", "b")


def _row_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id).isNull(), doc_id, text)


def _placed(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """For every document its id, ``row_key`` (which only rows with equal id and text share), ``n_shingles`` and ``component``, null without words."""
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), _row_key(doc_id, text).alias("row_key"))
    members = write_job_table(rows.select("doc_id", "row_key", describe_shingles(F.col("text")).alias("set")).select("doc_id", "row_key", "set.*"), "shingle-nodes")
    sketches = write_job_table(members.where("node is not null").select("node", "n_shingles", "sketch").dropDuplicates(["node"]), "shingle-sketches")
    members = members.drop("sketch")

    texts = rows.select("text")
    order = shingle_order(texts)
    entries = texts.mapInArrow(lambda batches: _short_lists(batches, order), "shingle bigint, node bigint, size int")
    # A list of one node links nothing; copies of a text are one node.
    whole = Window.partitionBy("shingle")
    held = entries.select("*", F.min("node").over(whole).alias("low"), F.max("node").over(whole).alias("high"), F.lag("node").over(whole.orderBy("node")).alias("before"))
    shared = held.where("low < high and (before is null or before != node)").select("shingle", "node", "size")
    own = Window.partitionBy("node")
    counted = shared.select("*", F.count("*").over(own).alias("held"), F.row_number().over(own.orderBy("shingle")).alias("at"))
    lists = write_job_table(counted.select("shingle", "node", "size", "held", (F.col("held") - F.col("at")).alias("rest")), "shingle-lists")

    cells = _cells(lists, members, sketches, rows)
    near = cells.where("not far").select(F.col("node").alias("a"), F.col("center").alias("b"))
    components = connected_components(near)
    pairs = _within(cells, components).unionByName(_across(lists, cells, components))
    components = connected_components(near.unionByName(_links(pairs, members, sketches, rows)))
    placed = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return write_job_table(placed, "shingle-components")


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document its id, ``n_shingles`` and ``component_id``, the smallest id that it reaches by links."""
    placed = _placed(documents, doc_id, text)
    names = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(names, "component", "left")
    return named.select(F.col("doc_id").alias(doc_id), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_each(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id, with its columns as they were.

    Documents without words stay. Rows with equal id and text are one document; different
    texts under one id, or without an id, are different documents. An id goes before none.
    """
    placed = _placed(documents, doc_id, text).where("component is not null")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key"))
    kept = placed.groupBy("component").agg(first.alias("first")).select("first.row_key")
    worded = F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    whole = documents.select(F.struct(*documents.columns).alias("row"), _row_key(doc_id, text).alias("row_key"), worded.alias("worded"))
    one_each = whole.where("worded").join(kept, "row_key", "left_semi").dropDuplicates(["row_key"])
    return whole.where("not worded").select("row").unionByName(one_each.select("row")).select("row.*")
