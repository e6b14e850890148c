"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all rows that the one before it kept. Between stages
the documents are written as Parquet, so a stage that fails starts again from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.llm import bpe, jaccard, language, lines, mixing
from giftlens.llm.storage import stored

#: A text of which less is known to its best language is no running text: code dumps, tables, noise.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out texts without letters or in no language that the labelled documents teach.

    If no document has a label, all stay. ``lang`` is kept as it is.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs
    found = language.predict(docs, model)
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes out lines that many documents share, and documents of which nothing is left."""
    cleaned = lines.drop_shared_lines(docs).where(F.trim("text", F.lit(lines.BLANKS)) != "")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near duplicates; rows without an id all stay."""
    named = docs.where("doc_id is not null")
    classes = jaccard.near_duplicates(named)
    kept = classes.select(F.col("component_id").alias("doc_id")).distinct()
    once = named.withColumn("_text", F.xxhash64("text")).join(kept, "doc_id", "left_semi")
    return once.dropDuplicates(["doc_id", "_text"]).select(docs.columns).union(docs.where("doc_id is null"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats documents of small sources, up to twice, and puts all copies in training order."""
    mixed = mixing.mix_sources(docs)
    return mixed.repartitionByRange("mix_order").sortWithinPartitions("mix_order").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``n_tokens`` of every copy, by the vocabulary in ``TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode(docs, ranks).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate", drop_boilerplate),
    ("near duplicates", keep_one_of_each_class),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the last one's rows."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
