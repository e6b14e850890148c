"""Exact set-similarity join of documents by their word shingles, for classes of near duplicates.

Two sets can only be similar if their rarest shingles meet. So every set enters an inverted index with these
alone, in one order for all sets: shingles that many documents share come last. What two sets have in common is
then used twice. The lists of the index are cut into blocks by set size and entered only where size and
position leave enough shingles to share; and a set that is verified to be similar to the most central set of its
lists takes over that set's class, so that only links between different classes are looked for at all. A group of
thousands of near copies costs one comparison for each copy, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from giftlens.llm.batches import slices
from giftlens.llm.components import connected_components
from giftlens.llm.shingles import mixed, shingle_sets
from giftlens.llm.storage import possibly_in, stored

SLICE_BYTES = 2_000_000
#: A shingle is frequent from one document in so many, so there are at most so many times a set's mean size.
FREQUENT = 16000
#: Shingles are counted in runs of so many.
RUN = 4_000_000
#: Frequent shingles sort behind all others, by the magnitude of their number.
_HASH_BITS = 57
#: Size and fingerprints; sets that agree in them are equal.
_SAME = ["n", "print1", "print2"]


def _repeated(width: int):
    """Shingles that several documents of a run share; the others are not frequent."""

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(sets), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1].astype(np.int64))], names=["shingle", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = [], 0
        for part in slices(batches, 0, SLICE_BYTES):
            sets.append(np.concatenate(shingle_sets(part.column(0).to_pylist(), width)))
            size += len(sets[-1])
            if size >= RUN:
                yield counted(sets)
                sets, size = [], 0
        if sets:
            yield counted(sets)

    return run


class _Order:
    """Maps shingles to numbers that sort the rarest first."""

    def __init__(self, frequent: pa.Table):
        shingles = frequent["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(shingles)
        self.shingles = np.append(shingles[order], np.uint64(2**64 - 1))
        self.level = np.append(np.log2(frequent["n"].to_numpy()[order]).astype(np.uint64), np.uint64(0))

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.shingles[:-1], shingles)
        level = np.where(self.shingles[at] == shingles, self.level[at], np.uint64(0))
        return np.sort((np.minimum(level, np.uint64(63)) << np.uint64(_HASH_BITS)) | (shingles >> np.uint64(64 - _HASH_BITS)))


def _sets(docs: DataFrame, order, width: int, percent: int, whole: bool) -> DataFrame:
    """Size, two fingerprints and the rarest (or all) shingles of each row's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1, SLICE_BYTES):
            found = shingle_sets(part.column(1).to_pylist(), width)
            sizes = np.array([len(s) for s in found], np.int64)
            prints = [np.array([np.sum(mixed(s ^ np.uint64(seed)), dtype=np.uint64) for s in found]).view(np.int64)
                      for seed in (1, 2)]
            if whole:
                kept = [(s >> np.uint64(1)) for s in found]
            else:
                kept = [order.value(s)[:len(s) - (-(-percent * len(s) // 100)) + 1] for s in found]
            ends = np.cumsum([0] + [len(k) for k in kept]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(kept).view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), *map(pa.array, prints), lists],
                                             names=["doc_id", "n", "print1", "print2", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n long, print1 long, print2 long, shingles array<long>")


def _similar(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose sets share enough.

    The rarest shingles, which the index has, decide most pairs: beyond them a set can share what is left of it at
    most. Only the texts of the others are read again for their whole sets.
    """

    def both(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        for x in "ab":
            pairs = pairs.join(sets.select(*[F.col(c).alias(f"{c}_{x}") for c in sets.columns]).withColumnRenamed(f"node_{x}", x), x)
        return pairs.withColumn("common", F.size(F.array_intersect("shingles_a", "shingles_b")))

    # Shingles up to the smaller of both last ones are all in view; what may follow is the rest of that set.
    rest = F.when(F.element_at("shingles_a", -1) <= F.element_at("shingles_b", -1), F.col("n_a") - F.size("shingles_a")).otherwise(
        F.col("n_b") - F.size("shingles_b"))
    sized = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    enough = lambda common: (100 + percent) * common >= percent * (F.col("n_a") + F.col("n_b"))
    near = possibly_in(nodes, pairs.select(F.col("a").alias("node")).union(pairs.select("b")), "node")
    pairs = stored(both(pairs, near.select("node", "n", "shingles")).where(sized & enough(F.col("common") + rest)).select("a", "b"), "pairs")

    ids = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    ids = stored(ids.join(nodes.select("node", F.col("first").alias("doc_id"), *_SAME), "node"), "to-read")
    same_id = F.col("read.doc_id").eqNullSafe(F.col("ids.doc_id"))  # a set may only have rows without an id
    texts = possibly_in(docs, ids).alias("read").join(ids.select("doc_id").distinct().alias("ids"), same_id, "left_semi")
    same_set = [F.col(f"read.{x}") == F.col(f"ids.{x}") for x in _SAME]
    whole = stored(_sets(texts, None, width, percent, whole=True).alias("read").join(ids.alias("ids"), [same_id, *same_set])
                   .select("node", "read.n", "shingles").dropDuplicates(["node"]), "whole-sets")
    return stored(both(pairs, whole).where(enough(F.col("common"))).select("a", "b"), "links")


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs(doc_id, text)``.

    Two documents link when their distinct shingles of ``width`` words have a Jaccard similarity of ``percent``
    or more; ``component_id`` is the smallest ``doc_id`` that links reach. Words lie between ASCII white space
    and A-Z equal a-z; a text of fewer words is one shingle. Texts that are null or have no words link with
    nothing and keep their own id. Rows with equal ids are compared like any others. No pair is left out.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    least = max(16, docs.count() // FREQUENT)
    frequent = (docs.where("text is not null").select("text").mapInArrow(_repeated(width), "shingle long, n long")
                .groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toArrow())
    order = spark.sparkContext.broadcast(_Order(frequent))
    sets = stored(_sets(docs, order, width, percent, whole=False), "sets")

    # Equal sets are one node.
    nodes = stored(sets.where("n > 0").groupBy(*_SAME).agg(F.min("doc_id").alias("first"), F.any_value("shingles").alias("shingles"))
                   .withColumn("node", F.monotonically_increasing_id()), "nodes")
    index = nodes.select("node", "n", F.posexplode("shingles").alias("at", "shingle"))
    rare = F.col("shingle") < (1 << _HASH_BITS)
    alone = F.count("*").over(Window.partitionBy("shingle")) == 1
    lists = stored(index.where(rare).withColumn("alone", alone).where("not alone").drop("alone").union(index.where(~rare)), "lists")

    # One comparison a set, with the set that leads most of its lists.
    leaders = stored(lists.groupBy("shingle").agg(F.min(F.struct(F.col("at") / F.col("n"), "node", "n", "at")).alias("lead"))
                     .select("shingle", F.col("lead.node").alias("leader"), F.col("lead.n").alias("n_lead"),
                             (F.col("lead.n") - F.col("lead.at")).alias("left_lead")), "leaders")
    likely = (100 + percent) * F.least("left_lead", F.col("n") - F.col("at")) >= percent * (F.col("n") + F.col("n_lead"))
    led = stored(lists.join(leaders, "shingle").where((F.col("node") != F.col("leader")) & likely)
                 .groupBy("node", "leader").count().groupBy("node").agg(F.max_by("leader", F.struct("count", "leader")).alias("leader"))
                 .select(F.col("leader").alias("a"), F.col("node").alias("b")), "led")

    links = _similar(led, nodes, docs, width, percent)
    classes = connected_components(links)
    links = links.union(_similar(_between_classes(lists, classes, percent), nodes, docs, width, percent))
    classes = connected_components(links)
    named = nodes.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(named.join(smallest, "component").select(*_SAME, "component_id"), "classes")
    return sets.drop("shingles").join(named, _SAME, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _between_classes(lists: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different classes that their sizes and positions allow to be similar."""
    marked = stored(lists.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node")), "marked-lists")
    open_lists = stored(marked.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                        .where("low <> high").select("shingle"), "open-lists")
    left = stored(marked.join(open_lists, "shingle"), "open-rows")
    # Blocks by size: similar sets lie in the same block or the next.
    block = F.floor(F.log("n") / (-1.000001 * np.log(percent / 100))).cast("int")
    share: Column = F.col("n") - F.col("at")
    small = (left.where((100 + percent) * share >= 2 * percent * F.col("n"))
             .select("shingle", F.explode(F.array(block, block + 1)).alias("block"), F.col("node").alias("a"),
                     F.col("n").alias("n_a"), share.alias("left_a"), F.col("component").alias("in_a")))
    large = left.select("shingle", block.alias("block"), F.col("node").alias("b"), F.col("n").alias("n_b"),
                        share.alias("left_b"), F.col("component").alias("in_b"))
    return stored(
        small.join(large, ["shingle", "block"])
        .where("in_a <> in_b and (n_a < n_b or n_a = n_b and a < b)")
        .where(100 * F.col("n_a") >= percent * F.col("n_b"))
        .where((100 + percent) * F.least("left_a", "left_b") >= percent * (F.col("n_a") + F.col("n_b")))
        .select("a", "b").distinct(),
        "candidates",
    )
