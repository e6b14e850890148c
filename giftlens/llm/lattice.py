"""Near-duplicate vectors by lattice hashing.

Each of several tables projects the vectors to eight random directions and rounds them to the nearest point of
the lattice E8, the densest packing in eight dimensions; vectors in one cell are compared. A vector also enters
the nearest cell of the lattice's other half, so neighbours across a border still meet. Comparisons are exact
and run on square tiles of bounded size, whatever a cell holds; they return a line for each vector, not for each
pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.llm.batches import runs
from giftlens.llm.components import connected_components
from giftlens.llm.storage import stored

#: With ten tables of this scale, unit vectors with a cosine of 0.93 meet in 99 of 100 cases.
TABLES, SCALE = 10, 0.7
#: Rows on each side of a tile.
TILE = 512


def _d8(x: np.ndarray) -> np.ndarray:
    """The nearest whole points with an even sum."""
    point = np.rint(x)
    error = x - point
    worst = np.argmax(np.abs(error), axis=-1)[..., None]
    step = np.where(np.take_along_axis(error, worst, -1) >= 0, 1.0, -1.0)
    other = point.copy()
    np.put_along_axis(other, worst, np.take_along_axis(point, worst, -1) + step, -1)
    return np.where((point.sum(-1) % 2 != 0)[..., None], other, point)


def e8_cells(x: np.ndarray) -> np.ndarray:
    """The nearest point of each half of E8 (whole and half-odd coordinates), doubled: two cells a row."""
    return np.stack([2 * _d8(x), 2 * _d8(x - 0.5) + 1], axis=-2).astype(np.int64)


def _cells(tables: int, scale: float, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            flat = batch.column(1).flatten().to_numpy().astype(np.float64)
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                x = flat[starts[rows][:, None] + np.arange(size)]
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                if size not in directions:
                    directions[size] = np.random.default_rng([seed, size]).normal(size=(size, 8 * tables)) * scale
                cells = e8_cells((x @ directions[size]).reshape(len(rows), tables, 8))
                places = 31 ** np.arange(8, dtype=np.int64)  # coordinates lie well within 31 of each other
                keys = (cells * places).sum(-1) * tables + np.arange(tables)[:, None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(batch.column(0).to_numpy()[rows], 2 * tables)), pa.array(keys.ravel()),
                     pa.array(np.full(keys.size, size, np.int32))], names=["node", "cell", "size"])

    return run


def _compare(cosine: float):
    """For each run of one tile: how many others each vector links with, and the smallest node it reaches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, 0):
            tile = tile.combine_chunks()
            node, side = tile["node"].to_numpy(), tile["side"].to_numpy()
            x = tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(node), -1).astype(np.float64)
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            linked = x @ x.T >= cosine
            np.fill_diagonal(linked, False)
            if side.any():  # two different chunks: each compares its own rows in a tile of its own
                linked &= side[:, None] != side[None, :]
            n = linked.sum(axis=1)
            low = node
            while True:
                reached = np.minimum(low, np.where(linked, low[None, :], np.iinfo(np.int64).max).min(axis=1))
                if (reached == low).all():
                    break
                low = reached
            rows = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[rows]), pa.array(n[rows].astype(np.int64)), pa.array(low[rows])], names=["node", "n", "low"])

    return run


def _linked(groups: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """``node``, ``n`` and ``low`` from all comparisons within the groups of ``groups(group, node)``."""
    sizes = stored(groups.groupBy("group").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members"))
                   .where("n > 1").groupBy("n", "members").agg(F.min("group").alias("group"))  # equal groups once
                   .select("group", F.ceil(F.col("n") / TILE).cast("int").alias("chunks")), "groups")
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    rows = (
        groups.join(sizes, "group").withColumn("chunk", chunk)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select("node", F.xxhash64("group", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("tile"),
                (F.col("chunk") > F.col("other")).cast("int").alias("side"))
    )
    return (rows.join(vectors, "node").select("tile", "node", "side", "vector").repartition("tile")
            .sortWithinPartitions("tile").mapInArrow(_compare(cosine), "node long, n long, low long"))


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.93, tables: int = TABLES, scale: float = SCALE,
                           seed: int = 8) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``embeddings(vec_id, embedding, label)``.

    Rows link when their labels are equal and their cosine is ``cosine`` or more; ``component_id`` is the smallest
    ``vec_id`` that links reach, ``kept`` tells whether it is the row's own. Rows without a label, and vectors that
    are null, zero or hold a null or non-finite number, link with nothing; so do vectors of different lengths.
    Hashing finds the classes; the links inside a class are then all counted, so ``n_links`` misses none there.
    """
    rows = stored(embeddings.select("vec_id", F.col("embedding").alias("vector"), "label")
                  .withColumn("node", F.monotonically_increasing_id()), "vectors")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    usable = F.col("label").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda v: v != 0)
    sound = rows.where(F.coalesce(usable, F.lit(False)))
    vectors = sound.select("node", "vector")
    cells = stored(vectors.mapInArrow(_cells(tables, scale, seed), "node long, cell long, size int")
                   .join(sound.select("node", "label"), "node")
                   .select(F.xxhash64("label", "size", "cell").alias("group"), "node"), "cells")
    found = _linked(cells, vectors, cosine)
    classes = stored(connected_components(found.select(F.col("node").alias("a"), F.col("low").alias("b"))), "classes")
    counts = _linked(classes.select(F.col("component").alias("group"), "node"), vectors, cosine).groupBy("node").agg(F.sum("n").alias("n"))
    ids = rows.select("vec_id", "node").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = ids.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return ids.join(smallest, "component").join(counts, "node", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
