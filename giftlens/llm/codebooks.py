"""Compression of vectors to one small code for each part, with codebooks trained on all of them.

Vectors become whole numbers and are cut into equal parts. Each part position has a codebook, trained by Lloyd's
algorithm: assign every part to its nearest entry, then move each entry to the mean of its parts. Whole numbers make
every distance and mean exact, so results don't depend on how rows are dealt out.

A part keeps its entry and their exact distance between rounds. If that entry did not move, the distance still holds
and only entries that moved can be nearer; other parts look at all entries again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, PARTS, ENTRIES, ROUNDS = 4096, 8, 16, 6
#: Scaled components beyond this count as this, which keeps squared distances within 64 bits.
LARGEST = 1 << 26
#: Labels up to which their sums are sent to every task.
FEW_LABELS = 100_000

_STATE = "vec_id long, label int, parts array<int>, entry array<int>, distance array<long>"


def _whole_numbers(vectors: DataFrame, parts: int) -> DataFrame:
    """``vec_id``, ``label`` and the scaled vector of usable rows."""
    usable = F.col("embedding").isNotNull() & (F.size("embedding") >= parts) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.greatest(F.least(
        F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    return vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("label").cast("int"), scaled.alias("parts"))


def _nearest(x: np.ndarray, book: np.ndarray, moved: np.ndarray, entry: np.ndarray, distance: np.ndarray) -> None:
    """Update ``entry`` and ``distance`` of the parts ``x`` in place; ties go to the lower entry."""
    again = moved[entry] | (distance < 0)
    for rows, candidates in ((np.flatnonzero(again), np.arange(len(book))), (np.flatnonzero(~again), np.flatnonzero(moved))):
        best, index = (np.full(len(rows), np.iinfo(np.int64).max), np.zeros(len(rows), np.int64)) \
            if len(candidates) == len(book) else (distance[rows], entry[rows])
        for k in candidates:
            d = np.square(x[rows] - book[k]).sum(axis=1)
            nearer = (d < best) | ((d == best) & (k < index))
            best, index = np.where(nearer, d, best), np.where(nearer, k, index)
        entry[rows], distance[rows] = index, best


def _assign(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Every part's nearest entry, where ``moved`` marks entries that changed since the state was computed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = books.shape
        for batch in batches:
            n = len(batch)
            x = batch.column(2).flatten().to_numpy().reshape(n, parts, width).astype(np.int64)
            entry = batch.column(3).flatten().to_numpy().reshape(n, parts).astype(np.int64)
            distance = batch.column(4).flatten().to_numpy().reshape(n, parts).copy()
            for p in range(parts):
                _nearest(x[:, p], books[p], moved[p], at := entry[:, p].copy(), far := distance[:, p].copy())
                entry[:, p], distance[:, p] = at, far
            ends = pa.array(np.arange(0, (n + 1) * parts, parts, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.ListArray.from_arrays(ends, pa.array(entry.ravel().astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(distance.ravel()))], batch.schema.names)

    return state.mapInArrow(run, _STATE)


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Floor of the mean of each entry's parts; unused entries stay. A fixed number of sums reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.shape
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, width).astype(np.int64)
            slot = (batch.column(1).flatten().to_numpy().reshape(-1, parts) + entries * np.arange(parts)).ravel()
            np.add.at(sums, slot, x)
            counts += np.bincount(slot, minlength=parts * entries)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width).astype(np.int32)), pa.array(np.tile(np.arange(width, dtype=np.int32), len(used))),
             pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], width))], ["slot", "place", "total", "n"])

    rows = state.select("parts", "entry").mapInArrow(run, "slot int, place int, total long, n long") \
        .groupBy("slot", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
    new = books.copy()
    flat = new.reshape(-1, books.shape[2])
    for r in rows:
        flat[r.slot, r.place] = r.total // r.n
    return new


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(codes, codebooks): ``vec_id``, ``label``, ``entry`` and ``distance`` of each part, and an array part x entry x place.

    A codebook starts as the parts of the ``entries`` smallest ids (equal ids in order of their vectors, null ids first),
    or fewer entries if there are fewer vectors. Vectors that are null or empty, that hold null or non-finite components,
    or that are not as long as most of these first ones, can't be coded and are left out, as are other columns. A length
    must be a multiple of ``parts``; further components are ignored. Repeated rows are coded and count like all others.
    Without any usable vector, both results are empty.
    """
    usable = _whole_numbers(vectors, parts)
    first = usable.orderBy("vec_id", "parts").limit(entries).collect()
    sizes = sorted(len(r.parts) for r in first)
    size = sizes[len(sizes) // 2] if sizes else parts
    width = size // parts
    same = usable.where(F.size("parts") == size).withColumn("parts", F.slice("parts", 1, parts * width))
    if len(set(sizes)) > 1:
        first = same.orderBy("vec_id", "parts").limit(entries).collect()
    books = np.array([r.parts[:parts * width] for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    unknown = lambda value, kind: F.array_repeat(F.lit(value).cast(kind), parts)
    state = same.withColumns({"entry": unknown(0, "int"), "distance": unknown(-1, "long")})
    moved, kept = np.ones(books.shape[:2], bool), None
    for _ in range(rounds if first else 0):
        # Lost partitions are computed again from the source: all steps since work row by row.
        state = _assign(state, books, moved).persist(StorageLevel.MEMORY_AND_DISK)
        new = _means(state, books)
        moved, books = (new != books).any(axis=2), new
        if kept is not None:
            kept.unpersist()
        kept = state
    return (_assign(state, books, moved) if first else state).drop("parts"), books


def with_label_sums(codes: DataFrame) -> DataFrame:
    """Add ``error``, a vector's squared distance to its code, and ``label_error``, its sum over the label (or over none)."""
    errors = codes.withColumn("error", F.aggregate("distance", F.lit(0).cast("long"), lambda a, d: a + d))
    sums = errors.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    few = sums.limit(FEW_LABELS + 1).count() <= FEW_LABELS
    return errors.join(F.broadcast(sums) if few else sums, F.col("label").eqNullSafe(F.col("_label")), "left").drop("_label")


def fingerprint(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
