"""Removal of passages that occur more than once in a corpus, to the byte.

Every window of ``length`` bytes chooses an anchor, the lowest of the hashed sequences inside it; equal windows
choose alike, wherever they are. Neighbouring windows with one anchor form a stretch, and stretches are compared
instead of windows: equal stretches repeat as a whole. Only where stretches have the anchor's sequence in common
but differ, at the edges of copies, single windows are compared. This names substrings by what they contain, as
induced sorting does for its first level, but needs no sorted order of the suffixes beyond it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.llm.batches import slices
from giftlens.llm.shingles import EXACT_BYTES, SpanHashes
from giftlens.llm.storage import discard, possibly_in, stored

SLICE_BYTES = 1_000_000
_LOW = np.uint64(2**32 - 1)


def _joined(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes, and where each text starts (and the last ends)."""
    raw = [(t or "").encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0] + [len(r) for r in raw])


def _lowest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[:len(x) - (width - done)], x[width - done:])


def _stretches(length: int, sequence: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 2, SLICE_BYTES):
            data, bounds = _joined(part.column(2).to_pylist())
            if len(data) < length:
                continue
            hashes = SpanHashes(data, EXACT_BYTES)
            sequences = hashes(slice(0, len(data) - sequence + 1), slice(sequence, None))
            # The position in the low half: the leftmost of equals wins, and the minimum tells where it is.
            anchor = _lowest((sequences & ~_LOW) | np.arange(len(sequences), dtype=np.uint64), length - sequence + 1) & _LOW
            starts = np.arange(len(anchor))
            doc = np.searchsorted(bounds, starts, side="right") - 1
            inside = starts + length <= bounds[doc + 1]
            first = inside & np.r_[True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])]
            last = inside & np.r_[(anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]) | ~inside[1:], True]
            low, high = np.flatnonzero(first), np.flatnonzero(last)
            rows = pa.array(doc[low])
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(rows), part.column(1).take(rows),
                pa.array((low - bounds[doc[low]]).astype(np.int32)), pa.array((high - bounds[doc[low]]).astype(np.int32)),
                pa.array(sequences[anchor[low].astype(np.int64)].view(np.int64)),
                pa.array(hashes(low, high + length).view(np.int64)),
            ], names=["doc_id", "text_hash", "low", "high", "anchor", "stretch"])

    return run


def _windows(length: int):
    """Every window of the stretches listed with a text: ``at`` has structs of ``low``, ``high``, ``kind``, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 0, SLICE_BYTES):
            data, bounds = _joined(part.column(0).to_pylist())
            at = part.column(1)
            spans = at.flatten()
            low, high, kind, n = (spans.field(i).to_numpy() for i in range(4))
            begin = np.repeat(bounds[:-1], np.diff(at.offsets.to_numpy()))
            sizes = (high - low + 1).astype(np.int64)
            which = np.repeat(np.arange(len(low)), sizes)
            start = low[which] + np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            found = SpanHashes(data, EXACT_BYTES)(begin[which] + start, begin[which] + start + length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(kind[which]), pa.array(n[which]), pa.array(start.astype(np.int32))],
                names=["window", "kind", "n", "start"])

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1, 8 * SLICE_BYTES):
            n_bytes, removed, spans, kept = [], [], [], []
            for text, at in zip(part.column(1).to_pylist(), part.column(2)):
                data = np.frombuffer((text or "").encode(), np.uint8)
                cover = np.zeros(len(data) + 1, np.int64)
                if at.is_valid:
                    low, high = (at.values.field(i).to_numpy() for i in (0, 1))
                    np.add.at(cover, low, 1)
                    np.add.at(cover, high + length, -1)
                gone = np.cumsum(cover)[:-1] > 0
                n_bytes.append(len(data))
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]])) if len(data) else 0)
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def drop_repeated_passages(docs: DataFrame, length: int = 200, sequence: int = 64) -> DataFrame:
    """Each row's text without every byte that a repeated string of ``length`` bytes covers.

    A string repeats if it also starts anywhere else in the corpus, in the same document or another; all its
    places are removed. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``,
    the bytes that stay. A null text counts as empty; strings never reach over the end of a document. Equal rows
    repeat each other. ``sequence`` only affects speed.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    one = ["anchor", "stretch"]
    stretches = stored(docs.where(F.octet_length("text") >= length).mapInArrow(
        _stretches(length, sequence),
        f"doc_id {kind}, text_hash long, low int, high int, anchor long, stretch long"), "stretches")
    again = stored(stretches.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("stretch") != F.max("stretch")).alias("differ")).where("n > 1").drop("n"), "anchors")
    every, stretches = stretches, stored(stretches.join(again, "anchor"), "shared-stretches")
    discard(every, again)

    place = F.struct("doc_id", "text_hash", "low", "high")
    kinds = stored(stretches.groupBy(*one).agg(F.count("*").alias("n"), F.first("differ").alias("differ"), F.min(place).alias("place"))
                   .withColumn("kind", F.monotonically_increasing_id()), "kinds")
    whole = stretches.join(kinds.where("n > 1").select(*one), one).select("doc_id", "text_hash", "low", "high")

    edges = stored(kinds.where("differ").select("place.*", "kind", F.least("n", F.lit(2)).cast("int").alias("n"))
                   .groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("low", "high", "kind", "n")).alias("at")), "edges")
    same = ["doc_id", "text_hash"]
    null_safe = lambda a, b: F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.text_hash") == F.col(f"{b}.text_hash"))
    texts = possibly_in(docs, edges).alias("t").join(edges.alias("e"), null_safe("t", "e"))
    # Computed once to count them and once to place them, which is cheaper than to keep them.
    windows = texts.select("text", "at").mapInArrow(_windows(length), "window long, kind long, n int, start int")
    twice = stored(windows.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window"), "repeated-windows")
    single = kinds.where("n = 1").select("kind", "place.doc_id", "place.text_hash")
    parts = windows.where("n = 1").join(twice, "window").join(single, "kind").select(*same, F.col("start").alias("low"), F.col("start").alias("high"))

    covered = stored(whole.union(parts).groupBy(*same).agg(F.collect_list(F.struct("low", "high")).alias("at")), "covered")
    discard(stretches, kinds, edges, twice)
    hit = possibly_in(docs, covered).alias("t").join(covered.alias("c"), null_safe("t", "c"), "left").select("t.doc_id", "text", "at")
    clean = possibly_in(docs, covered, inside=False).select("doc_id", "text", F.lit(None).cast(covered.schema["at"].dataType).alias("at"))
    return hit.union(clean).mapInArrow(
        _cut(length), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
