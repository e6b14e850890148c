"""Boosted trees for many models at once: all folds, tuning points, cohorts and labels in the same passes over the rows.

The algorithm and its results are those of MLlib's gradient-boosted trees (variance splits on residuals, a learning
rate from the second tree on), and fitted models are MLlib models. What differs is the work: rows are cut into bins
once and stored in blocks; every pass over them sums the gradients of one tree level for all models together, so a
tuning grid costs hardly more passes than one model. Up to half a million rows need no exchange between tasks: each task
then grows whole models by itself. The trees are the same.

Two things spare most of the adding up: a feature's most frequent bin has what its other bins leave of the whole, and the
larger child of a node has what the smaller one leaves of its parent.

Rows stay on the executors. Only trees and scores reach the driver.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.models.held_out import error_sums, held_out_score
from giftlens.session import scratch_path

c = F.col

#: Rows of a block, bins of a feature and rows from which the borders between bins are taken (as in MLlib).
BLOCK_ROWS, BINS, BORDER_ROWS = 50_000, 32, 10_000
#: Blocks that one task can hold: a byte for each row and feature, about 100 MB in all for 200 features.
WHOLE_BLOCKS = 10
NO_FOLD = -1
#: Splits whose scores differ by less than this share are equally good: sums of the same rows in another order do.
TIE = 1e-10
#: Trees after which all finished ones are sent to the executors again.
RESENT = 20


@dataclass(frozen=True)
class Fit:
    """One model to train: on rows whose ``weight`` is positive (all rows if None), outside the fold ``without``."""

    label: str
    classify: bool
    trees: int
    depth: int
    step: float
    min_rows: int = 20
    weight: str | None = None
    without: int = NO_FOLD


@dataclass
class Forest:
    """Complete binary trees, one row each; children of node i are 2i + 1 and 2i + 2. Leaves have feature -1."""

    feature: np.ndarray
    bin: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    rows: np.ndarray
    weight: np.ndarray

    @classmethod
    def empty(cls, fit: Fit) -> Forest:
        shape = (fit.trees, 2 ** (fit.depth + 1) - 1)
        zeros = lambda: np.zeros(shape)
        return cls(np.full(shape, -1, np.int32), np.zeros(shape, np.uint8), zeros(), zeros(), zeros(), zeros())

    def trees(self, start: int, end: int | None) -> Forest:
        """A copy of some trees."""
        return Forest(*(values[start:end].copy() for values in vars(self).values()))

    def then(self, more: Forest) -> Forest:
        return Forest(*map(np.concatenate, zip(vars(self).values(), vars(more).values())))


@dataclass
class Block:
    """Binned rows and what they are trained on."""

    bins: np.ndarray
    columns: Mapping[str, np.ndarray]
    fold: np.ndarray
    _cells: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    def weights(self, fit: Fit) -> np.ndarray:
        base = np.ones(len(self.fold)) if fit.weight is None else self.columns[fit.weight]
        return np.where((self.fold != fit.without) & ~np.isnan(self.columns[fit.label]), base, 0.0)

    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the rows are in a table of features by bins, row by row, and how many of these places each row has.

        Most features have one value in most rows. A feature's most frequent bin, the third result, is left out, as
        its sums are what the other bins leave of the whole.
        """
        if self._cells is None:
            usual = np.array([np.bincount(x, minlength=BINS).argmax() for x in self.bins.T], dtype=np.uint8)
            other = self.bins != usual
            places = self.bins + np.arange(self.bins.shape[1], dtype=np.int32) * BINS
            self._cells = places[other], other.sum(axis=1), usual
        return self._cells

    def counted(self) -> Block:
        """The block itself, with its cells, which stay with it from now on."""
        self.cells()
        return self

    def only(self, rows: np.ndarray) -> Block:
        """The given rows, in their order."""
        return Block(self.bins[rows], {name: values[rows] for name, values in self.columns.items()}, self.fold[rows])


def _down(block: Block, forest: Forest, tree: int, node: np.ndarray) -> np.ndarray:
    """The node that each row reaches from ``node`` by one step; leaves keep their rows."""
    feature = forest.feature[tree].take(node)
    right = block.bins[np.arange(len(node)), feature] > forest.bin[tree].take(node)
    return np.where(feature >= 0, 2 * node + 1 + right, node)


def _leaf(block: Block, forest: Forest, tree: int, depth: int) -> np.ndarray:
    """The node that each row reaches after ``depth`` steps."""
    node = np.zeros(len(block.bins), np.int64)
    for _ in range(depth):
        node = _down(block, forest, tree, node)
    return node


def _margin(block: Block, forest: Forest, fit: Fit, trees: int, start: int = 0) -> np.ndarray:
    """Sum of the trees from ``start`` to ``trees``; the first one counts in full."""
    total = np.zeros(len(block.bins))
    for t in range(start, trees):
        total += (fit.step if t else 1.0) * forest.value[t, _leaf(block, forest, t, fit.depth)]
    return total


def _residual(block: Block, fit: Fit, margin: np.ndarray, first: bool) -> np.ndarray:
    """What the next tree is fitted on: the label itself, then the loss's negative gradient."""
    y = np.nan_to_num(block.columns[fit.label])
    if fit.classify:
        y = 2 * y - 1
        return y if first else 4 * y / (1 + np.exp(np.clip(2 * y * margin, -500, 500)))
    return y if first else 2 * (y - margin)


def _sums(block: Block, group: np.ndarray, groups: int, target: np.ndarray, weights: np.ndarray, known: np.ndarray | None = None) -> np.ndarray:
    """Rows, weights and weighted targets by group of rows, feature and bin. Rows of group -1 are left out.

    ``known`` are the sums of another target over the same groups, which have the same rows and weights.
    """
    places, per_row, usual = block.cells()
    n_features = block.bins.shape[1]
    used = (weights > 0) & (group >= 0)
    if not used.all():
        places, per_row, group, target, weights = places[np.repeat(used, per_row)], *(x[used] for x in (per_row, group, target, weights))
    if groups > 1:
        places = places + np.repeat(group * (n_features * BINS), per_row)

    def table(values: np.ndarray | None) -> np.ndarray:
        found = np.bincount(places, None if values is None else np.repeat(values, per_row), groups * n_features * BINS)
        found = found.reshape(groups, n_features, BINS).astype(float)
        whole = np.bincount(group, values, groups)
        found[:, np.arange(n_features), usual] = whole[:, None] - found.sum(axis=2)
        return found

    if known is not None:
        return np.stack([known[0], known[1], table(weights * target)])
    count = table(None)
    return np.stack([count, count if (weights == 1).all() else table(weights), table(weights * target)])


def _split(fit: Fit, forest: Forest, tree: int, level: int, sums: np.ndarray) -> None:
    """Give each node of a level its best split, and its children their values. Ties go to the first feature and bin."""
    first = 2 ** level - 1
    left = sums.cumsum(axis=3)
    whole = left[:, :, 0, -1]
    if level == 0:
        _settle(forest, tree, np.array([0]), whole)
    right = whole[:, :, None, None] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        score = left[2] ** 2 / left[1] + right[2] ** 2 / right[1]
        before = whole[2] ** 2 / whole[1]
    enough = (left[0] >= fit.min_rows) & (right[0] >= fit.min_rows) & (left[1] > 0) & (right[1] > 0)
    score = np.where(enough, score, -np.inf).reshape(len(before), -1)
    highest = score.max(axis=1)
    best = (score >= (highest - TIE * np.abs(highest))[:, None]).argmax(axis=1)
    nodes = np.arange(len(before))
    gain = (score[nodes, best] - before) / np.where(whole[1] > 0, whole[1], 1)
    split = np.flatnonzero(gain > 1e-12)
    feature, border = np.divmod(best[split], BINS)
    at = first + split
    forest.feature[tree, at], forest.bin[tree, at], forest.gain[tree, at] = feature, border, gain[split]
    _settle(forest, tree, 2 * at + 1, left[:, split, feature, border])
    _settle(forest, tree, 2 * at + 2, right[:, split, feature, border])


def _settle(forest: Forest, tree: int, nodes: np.ndarray, sums: np.ndarray) -> None:
    forest.rows[tree, nodes], forest.weight[tree, nodes] = sums[0], sums[1]
    forest.value[tree, nodes] = np.divide(sums[2], sums[1], out=np.zeros(len(nodes)), where=sums[1] > 0)


def _smaller(forest: Forest, tree: int, level: int) -> tuple[np.ndarray, np.ndarray]:
    """For the nodes above ``level``: which are split, and whether their right child has fewer rows than the left one."""
    above = np.arange(2 ** (level - 1) - 1, 2 ** level - 1)
    return forest.feature[tree, above] >= 0, forest.rows[tree, 2 * above + 2] < forest.rows[tree, 2 * above + 1]


def _groups(forest: Forest, tree: int, level: int, node: np.ndarray) -> np.ndarray:
    """The rows to add up at a level: all at the root, then those of each pair's smaller child, by their parent's place."""
    if not level:
        return node
    split, right = _smaller(forest, tree, level)
    group = np.full(2 ** (level + 1) - 1, -1)
    parent = np.flatnonzero(split)
    group[2 ** level - 1 + 2 * parent + right[parent]] = parent
    return group.take(node)


def _both(forest: Forest, tree: int, level: int, smaller: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Sums of all nodes of a level: the larger child has what the smaller one leaves of its parent."""
    split, right = _smaller(forest, tree, level)
    larger = (parents - smaller) * split[:, None, None]
    side = right[:, None, None]
    pairs = np.stack([np.where(side, larger, smaller), np.where(side, smaller, larger)], axis=2)
    return pairs.reshape(3, -1, *smaller.shape[2:])


def _whole_model(blocks: Sequence[Block], fit: Fit) -> Forest:
    """All trees of a model whose rows are in a few blocks."""
    blocks = [b.only(np.flatnonzero(b.weights(fit) > 0)) for b in blocks]
    forest, weights = Forest.empty(fit), [b.weights(fit) for b in blocks]
    margins, roots = [np.zeros(len(b.bins)) for b in blocks], [None] * len(blocks)
    for t in range(fit.trees):
        targets = [_residual(b, fit, margin, t == 0) for b, margin in zip(blocks, margins)]
        nodes, sums = [np.zeros(len(b.bins), np.int64) for b in blocks], None
        for level in range(fit.depth):
            if level:
                found = sum(_sums(b, _groups(forest, t, level, node), 2 ** (level - 1), target, weight)
                            for b, node, target, weight in zip(blocks, nodes, targets, weights))
                sums = _both(forest, t, level, found, sums)
            else:
                roots = [_sums(b, *rest) for b, *rest in zip(blocks, nodes, [1] * len(blocks), targets, weights, roots)]
                sums = sum(roots)
            _split(fit, forest, t, level, sums)
            nodes = [_down(b, forest, t, node) for b, node in zip(blocks, nodes)]
        for margin, node in zip(margins, nodes):
            margin += (fit.step if t else 1.0) * forest.value[t].take(node)
    return forest


#: Margins that a worker has summed up so far, by run, block and model. They spare time only: a worker that has none
#: sums all trees again.
_MARGINS: dict[tuple, tuple[int, np.ndarray]] = {}


def _margin_so_far(run: str, number: int, k: int, block: Block, fit: Fit, forest: Forest, tree: int) -> np.ndarray:
    if any(key[0] != run for key in _MARGINS):
        _MARGINS.clear()
    known, margin = _MARGINS.get((run, number, k), (0, np.zeros(len(block.bins))))
    if known != tree:
        margin = margin + _margin(block, forest, fit, tree, known)
        _MARGINS[run, number, k] = tree, margin
    return margin


def _by_levels(blocks: RDD, fits: Sequence[Fit], parts: int) -> list[Forest]:
    """Grow all models together: one pass over the blocks for each level, whose sums are added up by model.

    Finished trees are sent once in a while, and only the newest ones with each pass.
    """
    forests, run = [Forest.empty(f) for f in fits], uuid.uuid4().hex
    sc, parts, older = blocks.context, min(parts, len(fits)), None
    for t in range(max(f.trees for f in fits)):
        if t % RESENT == 0:
            if older:
                older.destroy()
            older, begin = sc.broadcast((fits, [f.trees(0, t) for f in forests])), t
        above, sent = None, []
        for level in range(max(f.depth for f in fits)):
            active = [k for k, f in enumerate(fits) if t < f.trees and level < f.depth]
            sent.append(sc.broadcast({k: forests[k].trees(begin, t + 1) for k in active}))

            def sums(item: tuple[int, Block], t=t, level=level, active=active, older=older, newer=sent[-1]) -> Iterator[tuple[int, np.ndarray]]:
                number, block = item
                for k in active:
                    fit, forest = older.value[0][k], older.value[1][k].then(newer.value[k])
                    target = _residual(block, fit, _margin_so_far(run, number, k, block, fit, forest, t), t == 0)
                    group = _groups(forest, t, level, _leaf(block, forest, t, level))
                    yield k, _sums(block, group, 2 ** max(level - 1, 0), target, block.weights(fit))

            def whole(items: Iterator[tuple], level=level, newer=sent[-1]) -> Iterator[tuple[int, np.ndarray]]:
                for k, (smaller, parents) in items:
                    yield k, _both(newer.value[k], -1, level, smaller, parents)

            def grown(item: tuple[int, np.ndarray], level=level, older=older, newer=sent[-1]) -> tuple[int, Forest]:
                k, total = item
                one = newer.value[k].trees(-1, None)
                _split(older.value[0][k], one, 0, level, total)
                return k, one

            added = blocks.flatMap(sums).reduceByKey(np.add, parts)
            above = (added.join(above, parts).mapPartitions(whole, preservesPartitioning=True) if level else added).persist()
            sent.append(above)
            for k, one in above.map(grown).collect():
                for name, values in vars(one).items():
                    getattr(forests[k], name)[t] = values[0]
        for used in sent:
            used.unpersist() if isinstance(used, RDD) else used.destroy()
    return forests


class Trainer:
    """Binned rows of a prepared table, ready to train any number of models.

    ``prepared`` has a vector column ``features`` without missing values. ``labels`` and ``weights`` are numeric columns;
    rows without a label are left out of its models. ``fold`` is a column of fold numbers. Use as a context manager.
    """

    def __init__(self, prepared: DataFrame, labels: Iterable[str], weights: Iterable[str] = (), fold: str | None = None,
                 key: str = "donor_id", block_rows: int = BLOCK_ROWS, whole_blocks: int = WHOLE_BLOCKS):
        self.spark = prepared.sparkSession
        columns = [*dict.fromkeys([*labels, *weights])]
        fold_number = c(fold).cast("int") if fold else F.lit(0)
        rows = prepared.select(c(key).alias("_key"), vector_to_array("features").alias("_x"), fold_number.alias("_fold"),
                               *[c(x).cast("double").alias(x) for x in columns])
        self.n_rows = rows.count()
        sample = rows.select("_x").orderBy(F.xxhash64("_key", F.lit(42))).limit(BORDER_ROWS).toPandas()["_x"]
        x = np.stack(sample) if len(sample) else np.zeros((0, 0))
        self.borders = [_borders(x[:, j]) for j in range(x.shape[1])]
        n_blocks, self.whole_blocks = max(1, -(-self.n_rows // block_rows)), whole_blocks
        cores = self.spark.sparkContext.defaultParallelism
        if n_blocks > whole_blocks:  # as many for each core
            n_blocks = -(-n_blocks // cores) * cores
        borders = self.borders

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            parts = [(np.stack([np.searchsorted(b, v) for b, v in zip(borders, np.stack(p["_x"]).T)], axis=1).astype(np.uint8),
                      p[["_fold", *columns]].to_numpy(dtype=float)) for p in batches if len(p)]
            if parts:
                bins, values = (np.concatenate(side) for side in zip(*parts))
                yield pd.DataFrame({"n": [len(bins)], "bins": [bins.tobytes()], "columns": [values.tobytes()]})

        # A written table: rows keep their blocks and order whatever happens to executors.
        path = scratch_path(self.spark, f"boosting-{uuid.uuid4().hex}")
        rows.repartition(n_blocks, "_key").mapInPandas(pack, "n int, bins binary, columns binary").write.parquet(path)

        def unpack(item) -> tuple[int, Block]:
            row, number = item
            values = np.frombuffer(row["columns"]).reshape(row["n"], -1)
            bins = np.frombuffer(row["bins"], np.uint8).reshape(row["n"], -1)
            return number, Block(bins, {name: values[:, 1 + i] for i, name in enumerate(columns)}, values[:, 0])

        stored = self.spark.read.schema("n int, bins binary, columns binary").parquet(path).orderBy("n", F.md5("bins"), F.md5("columns"))
        self.n_blocks = n_blocks
        numbered = stored.rdd.zipWithIndex().map(lambda item: (item[1], item[0])).partitionBy(min(n_blocks, cores), int)
        self.blocks = numbered.map(lambda item: unpack(item[::-1])).persist()

    def __enter__(self) -> Trainer:
        return self

    def __exit__(self, *_) -> None:
        self.blocks.unpersist()

    def fit(self, fits: Sequence[Fit]) -> list[Forest]:
        """The trees of each model, in the order of ``fits``."""
        sc = self.spark.sparkContext
        if not self.n_rows:
            raise ValueError("no rows to train on")
        if self.n_blocks > self.whole_blocks:
            ready = self.blocks.map(lambda item: (item[0], item[1].counted())).persist()
            try:
                return _by_levels(ready, fits, sc.defaultParallelism)
            finally:
                ready.unpersist()
        alone = sc.broadcast([block for _, block in sorted(self.blocks.collect(), key=lambda item: item[0])])  # a few blocks at most
        # the longest fits first, so that tasks end together
        order = sorted(range(len(fits)), key=lambda k: -fits[k].trees * 2 ** fits[k].depth)
        grown = sc.parallelize([(k, fits[k]) for k in order], len(fits)).map(lambda f: (f[0], _whole_model(alone.value, f[1])))
        found = dict(grown.collect())
        return [found[k] for k in range(len(fits))]

    def held_out_scores(self, fits: Sequence[Fit], forests: Sequence[Forest], trees: Sequence[Sequence[int]]) -> list[list[float]]:
        """For each model and number of trees, its score on the fold it left out: area under the curve, or -MSE.

        Undefined areas (one class only) count as 0.5.
        """
        sent = self.spark.sparkContext.broadcast((fits, forests, trees))

        def count(item: tuple[int, Block]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
            block = item[1]
            for k, (fit, forest, stops) in enumerate(zip(*sent.value)):
                held = np.flatnonzero((block.fold == fit.without) & (block.weights(replace(fit, without=NO_FOLD)) > 0))
                part = Block(block.bins[held], {fit.label: block.columns[fit.label][held]}, block.fold[held])
                margin, done, y = np.zeros(len(held)), 0, part.columns[fit.label]
                for stop in sorted(stops):
                    margin, done = margin + _margin(part, forest, fit, stop, done), stop
                    guess = 1 / (1 + np.exp(np.clip(-2 * margin, -500, 500))) if fit.classify else margin
                    yield (k, stop), error_sums(fit.classify, guess, y)

        sums = dict(self.blocks.flatMap(count).reduceByKey(np.add).mapValues(held_out_score).collect())
        return [[sums.get((k, stop), float("nan")) for stop in stops] for k, stops in enumerate(trees)]

    def model(self, fit: Fit, forest: Forest, trees: int | None = None):
        """The model in MLlib's form; ``trees`` keeps the first ones only."""
        return to_mllib(self.spark, fit, forest, self.borders, trees or fit.trees)


def _borders(values: np.ndarray) -> np.ndarray:
    """Values that separate the bins of a feature: a row goes left if its value is at most the border."""
    distinct, counts = np.unique(values, return_counts=True)
    middles = (distinct[1:] + distinct[:-1]) / 2
    if len(distinct) <= BINS:
        return middles
    rows, wanted = np.cumsum(counts), np.arange(1, BINS) * len(values) / BINS
    places = np.searchsorted(rows, wanted)
    places -= (places > 0) & (wanted - rows[places - 1] <= rows[places] - wanted)
    return np.unique(middles[np.minimum(places, len(middles) - 1)])


_NODES = ("treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
          "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
          "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>")


def _node_rows(tree: int, forest: Forest, borders: Sequence[np.ndarray]) -> Iterator[tuple]:
    """A tree's nodes, numbered from 0 without gaps, parents first."""
    reached = [0]
    for i in reached:
        if forest.feature[tree, i] >= 0:
            reached += [2 * i + 1, 2 * i + 2]
    number = {i: k for k, i in enumerate(reached)}
    for i in reached:
        j = int(forest.feature[tree, i])
        value, weight = float(forest.value[tree, i]), float(forest.weight[tree, i])
        split = (j, [float(borders[j][forest.bin[tree, i]])], -1) if j >= 0 else (-1, [], -1)
        children = (number[2 * i + 1], number[2 * i + 2]) if j >= 0 else (-1, -1)
        yield tree, (number[i], value, 0.0, [weight, weight * value, 0.0], int(forest.rows[tree, i]),
                     float(forest.gain[tree, i]) if j >= 0 else -1.0, *children, split)


def to_mllib(spark: SparkSession, fit: Fit, forest: Forest, borders: Sequence[np.ndarray], trees: int):
    """Write the trees as MLlib saves them and load them as its model."""
    path = scratch_path(spark, f"trees-{uuid.uuid4().hex}")
    kind, model = (("classification.GBTClassificationModel", GBTClassificationModel) if fit.classify
                   else ("regression.GBTRegressionModel", GBTRegressionModel))

    def header(name: str, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.{name}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
                           "uid": f"trees_{uuid.uuid4().hex[:12]}", "paramMap": {"maxDepth": fit.depth},
                           "defaultParamMap": {"impurity": "variance", "featuresCol": "features", "labelCol": "label"}, **more})

    top = header(kind, numFeatures=len(borders), numTrees=trees)
    spark.createDataFrame([(top,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    tree = header("regression.DecisionTreeRegressionModel")
    weights = [(t, tree, float(fit.step if t else 1.0)) for t in range(trees)]
    spark.createDataFrame(weights, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    nodes = [row for t in range(trees) for row in _node_rows(t, forest, borders)]
    spark.createDataFrame(nodes, _NODES).coalesce(1).write.parquet(f"{path}/data")
    return model.load(path)
