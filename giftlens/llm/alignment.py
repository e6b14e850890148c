"""Alignment of two tokenizers' tokens over the same texts.

Every token gets its range of bytes. For each batch of documents, an as-of join finds the token of the other side
that covers a token's start, in both directions; together these are all overlapping pairs. Where the two tokens of a
pair end together, the text can be cut on both sides: such pairs are links, and the tokens between two cuts form a group.

Tokens that end together are the end of one another, so a token has at most as many different partners as it has
bytes. The table of linked id pairs is therefore bounded by the two vocabularies (half a million rows for 80,000
tokens), whatever the size of the corpus, and each task gets a copy of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftlens.llm import vocabularies
from giftlens.llm.batches import slices

#: Bytes of text that a worker aligns at once; a longer text is aligned alone.
SLICE_BYTES = 250_000
#: Words that a worker remembers for each side.
KNOWN_WORDS = 100_000

_IDS = "array<int>"
ALIGNED = f"doc_id long, a_ids {_IDS}, b_ids {_IDS}, a_sizes {_IDS}, b_sizes {_IDS}"


def _spans(ids: np.ndarray, vocabulary: vocabularies.Vocabulary) -> pd.DataFrame:
    """Place, first byte and end of each token; bytes are counted through the batch."""
    sizes = vocabulary.sizes[ids]
    end = np.cumsum(sizes)
    return pd.DataFrame({"token": np.arange(len(ids)), "start": end - sizes, "end": end})


def _links(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Places of the A and B tokens that overlap and end together, in order.

    Both sides have the same bytes in each document, so every document starts with a token of each side at the same
    byte, and no link crosses documents.
    """
    covered_a = pd.merge_asof(a, b, on="start", suffixes=("_a", "_b"))
    covered_b = pd.merge_asof(b, a, on="start", suffixes=("_b", "_a"), allow_exact_matches=False)
    links = [pairs.loc[pairs["end_a"] == pairs["end_b"], ["token_a", "token_b"]].astype("int64") for pairs in (covered_a, covered_b)]
    return pd.concat(links).sort_values("token_a")


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype("int32")
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype("int32")))


def align(docs: DataFrame, byte_level_json: str, piece_model: bytes) -> DataFrame:
    """The tokens of each document by both tokenizers, and how many of each side every group takes.

    ``byte_level_json`` (side A) and ``piece_model`` (side B) are the contents of the tokenizers' files. Both encode
    a space and the text. One row per row of ``docs``, with ``doc_id`` (also null or repeated) and four lists; other
    columns are left out. Texts that are null or empty, or that a side can't give back byte by byte, have empty lists.
    A text of any length is aligned whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level_json, piece_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = (vocabularies.byte_level(shared.value[0], True, KNOWN_WORDS),
                 vocabularies.word_pieces(shared.value[1], KNOWN_WORDS))
        for batch in slices(batches, 1, SLICE_BYTES):
            texts = batch.column(1).to_pylist()
            coded = [side.encode([t or "" for t in texts]) for side in sides]
            for i, text in enumerate(texts):
                whole = b" " + (text or "").encode()
                if not text or any(side.decode(np.frombuffer(ids[i], "<u4")) != whole for side, ids in zip(sides, coded)):
                    coded[0][i] = coded[1][i] = b""
            counts = [np.array([len(x) // 4 for x in ids]) for ids in coded]
            ids = [np.frombuffer(b"".join(x), "<u4") for x in coded]
            links = _links(*map(_spans, ids, sides))
            groups = np.bincount(np.repeat(np.arange(len(texts)), counts[0])[links["token_a"]], minlength=len(texts))
            sizes = [np.diff(links[c].to_numpy(), prepend=-1) for c in ("token_a", "token_b")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(_lists, ids, counts), *(_lists(s, groups) for s in sizes)],
                ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def _flat(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the number of each row's."""
    column = batch.column(name)
    return column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())


def _linked_ids(batch: pa.RecordBatch) -> np.ndarray:
    """The id pair of each link as one number: the last tokens of every group."""
    a, b = (_flat(batch, f"{s}_ids")[0][np.cumsum(_flat(batch, f"{s}_sizes")[0]) - 1].astype("int64") for s in "ab")
    return a << 32 | b


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a_id``, ``b_id``, ``n_links`` in the whole corpus, and ``best``: no other A id is linked with this B id more often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0, SLICE_BYTES):
            pairs, n = np.unique(_linked_ids(batch), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array((pairs >> 32).astype("int32")), pa.array(pairs.astype("int32")), pa.array(n)],
                                             ["a_id", "b_id", "n"])

    lists = aligned.select("a_ids", "b_ids", "a_sizes", "b_sizes")
    counts = lists.mapInArrow(run, "a_id int, b_id int, n long").groupBy("a_id", "b_id").agg(F.sum("n").alias("n_links"))
    most = F.max("n_links").over(Window.partitionBy("b_id"))
    return counts.withColumn("best", F.col("n_links") == most)


def _as_text(batch: pa.RecordBatch, ends: dict[str, np.ndarray]) -> list[str]:
    """Groups as ``a1,a2|b1;a3|b2,b3`` for each row."""
    (a, n_a), (b, n_b) = _flat(batch, "a_ids"), _flat(batch, "b_ids")
    (size_a, groups), (size_b, _) = _flat(batch, "a_sizes"), _flat(batch, "b_sizes")
    out = np.empty(len(a) + len(b), dtype=object)
    place_a = np.arange(len(a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)
    place_b = np.arange(len(b)) + np.repeat(np.cumsum(size_a), size_b)
    out[place_a], out[place_b] = ends[","][a], ends[","][b]
    last_a, last_b = np.cumsum(size_a) - 1, np.cumsum(size_b) - 1
    out[place_a[last_a]], out[place_b[last_b]] = ends["|"][a[last_a]], ends[";"][b[last_b]]
    edges = np.concatenate([[0], np.cumsum(n_a + n_b)])
    return ["".join(out[start:end])[:-1] for start, end in zip(edges, edges[1:])]


def describe(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each document's tokens, groups and links in numbers, and its groups as text (``a1,a2|b1;a3|b2,b3``).

    ``n_best`` counts links that no other A id beats for their B id, and ``count_sum`` adds up how often the id pair
    of each link is linked in the corpus. ``pairs`` comes from :func:`pair_counts` over the same documents.
    """
    table = pairs.select((F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")).alias("pair"), "n_links", "best") \
        .orderBy("pair").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast([table.column(i).to_numpy() for i in range(3)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n_links, best = shared.value
        ends: dict[str, np.ndarray] = {}
        for batch in slices(batches, 1, SLICE_BYTES):
            size = 1 << max(int(_flat(batch, f"{s}_ids")[0].max(initial=0)).bit_length() for s in "ab")
            if not ends or size > len(ends[","]):
                ends = {mark: np.array([f"{i}{mark}" for i in range(size)], dtype=object) for mark in ",|;"}
            groups = _flat(batch, "a_sizes")[1]
            found = np.searchsorted(known, _linked_ids(batch))
            row = np.repeat(np.arange(len(groups)), groups)
            per_row = lambda values: np.bincount(row, weights=values, minlength=len(groups)).astype("int64")
            total = np.zeros(len(groups), dtype="int64")
            np.add.at(total, row, n_links[found])
            n_a, n_b = (_flat(batch, f"{s}_ids")[1].astype("int64") for s in "ab")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (n_a, n_b, groups.astype("int64"), groups.astype("int64"),
                                                         per_row(best[found]), total, _as_text(batch, ends)))],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return aligned.select("doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes").mapInArrow(run, schema)
