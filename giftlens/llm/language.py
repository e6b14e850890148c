"""Language identification with one Bloom filter for all languages.

Every slot of the filter holds a bit for each language, so one lookup of a letter sequence tells all languages
that use it. A text's language is the one that knows most of its sequences, after the hits that chance alone
would give are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftlens.llm.batches import slices

#: A sequence counts as a language's own from this share of its sequences; so each has a million at most.
MIN_SHARE = 1e-6
#: ... and from this part of the share that it has where it is most frequent, as texts quote other languages.
MIN_PART = 0.1
SLICE_BYTES = 2_000_000
HASHES = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B))


class LanguageModel(NamedTuple):
    languages: list[str]
    slots: np.ndarray  # uint64: a row for every 64 languages, with a power of two of slots
    by_chance: np.ndarray  # a language's share of false hits


def _sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Every four bytes of each lower-case text as a number, and where each text starts."""
    raw = [b"\0\0\0" + (t or "").lower().encode() for t in texts]
    data = np.frombuffer(b"".join(raw) + b"\0\0\0", np.uint8)
    found = data[:-3].astype(np.uint32)
    for i in (1, 2, 3):
        found |= data[i:len(data) - 3 + i].astype(np.uint32) << np.uint32(8 * i)
    return found, np.cumsum([0] + [len(x) for x in raw[:-1]])


def _places(sequences: np.ndarray, n_slots: int) -> Iterator[np.ndarray]:
    shift = np.uint32(33 - n_slots.bit_length())
    for factor in HASHES:
        x = sequences * factor
        yield ((x ^ (x >> np.uint32(15))) * factor) >> shift


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, 1, SLICE_BYTES):
        by_language: dict[str, list[str]] = {}
        for language, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
            by_language.setdefault(language, []).append(text)
        for language, texts in by_language.items():
            found, n = np.unique(_sequences(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n)],
                names=["lang", "sequence", "n"])


def fit(docs: DataFrame) -> LanguageModel:
    """Learn from all rows of ``docs`` with a ``lang`` and a ``text``."""
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = known.mapInArrow(_count, "lang string, sequence long, n long").groupBy("sequence", "lang").agg(F.sum("n").alias("n"))
    by_sequence = counts.groupBy("sequence").agg(F.collect_list(F.struct("lang", "n")).alias("uses"))
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((1, 1), np.uint64), np.zeros(0))
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, 1.0 / totals[name])])
    shares = F.transform("uses", lambda u: F.struct(u["lang"].alias("lang"), (u["n"] * share[u["lang"]]).alias("share")))
    top = F.array_max(F.transform("shares", lambda u: u["share"]))
    own = (
        by_sequence.select("sequence", shares.alias("shares")).withColumn("top", top).where(F.col("top") >= MIN_SHARE)
        .select("sequence", F.transform(F.filter("shares", lambda u: (u["share"] >= MIN_SHARE) & (
            u["share"] >= MIN_PART * F.col("top"))), lambda u: u["lang"]).alias("languages"))
        .withColumn("languages", F.array_join("languages", "\n")).toArrow()  # bounded by MIN_SHARE
    )
    sequences = own["sequence"].to_numpy().astype(np.uint32)
    users = own["languages"].to_pylist()
    slots = np.zeros((-(-len(languages) // 64), 1 << max(10, int(len(sequences) * 16).bit_length())), np.uint64)
    for row, first in zip(slots, range(0, len(languages), 64)):
        bit = {name: 1 << i for i, name in enumerate(languages[first:first + 64])}
        masks = np.array([sum(bit.get(x, 0) for x in names.split("\n")) for names in users], np.uint64)
        for places in _places(sequences, len(row)):
            np.bitwise_or.at(row, places, masks)
    filled = [np.mean(slots[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(languages))]
    return LanguageModel(languages, slots, np.array(filled) ** len(HASHES))


def _scores(model: LanguageModel, texts: list[str | None]) -> np.ndarray:
    """A row a text: the share of its sequences that each language knows, without chance hits."""
    found, starts = _sequences(texts)
    masks = np.full((len(model.slots), len(found)), ~np.uint64(0))
    for places in _places(found, model.slots.shape[1]):
        for mask, row in zip(masks, model.slots):
            mask &= row[places]
    lengths = np.diff(np.append(starts, len(found)))
    hits = np.stack([np.add.reduceat((masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)).astype(np.int32), starts) / lengths
                     for i in range(len(model.languages))], axis=1)
    return np.clip((hits - model.by_chance) / (1 - model.by_chance), 0, 1)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1); columns of these names are replaced.

    ``und`` with score 0 stands for a text that is null or has no letter, and for every text if the model knows no
    language. Equal scores go to the language that comes first in the alphabet.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text_at = docs.columns.index("text")
    names = [*docs.columns, "lang_pred", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in slices(batches, text_at, SLICE_BYTES):
            texts = part.column(text_at).to_pylist()
            labels, best = ["und"] * len(texts), np.zeros(len(texts))
            if known.languages:
                scores = _scores(known, texts)
                for i, (text, top) in enumerate(zip(texts, scores.argmax(axis=1))):
                    if text and any(c.isalpha() for c in text):
                        labels[i], best[i] = known.languages[top], scores[i, top]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(labels), pa.array(best)], names=names)

    schema = docs.withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema
    return docs.mapInArrow(run, schema)
