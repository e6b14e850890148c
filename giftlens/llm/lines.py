"""Removal of lines that many documents share: navigation, disclaimers, signatures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftlens.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\f\r"


def _text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_shared_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold, and two counts.

    Lines are compared without blanks at their ends and with A-Z in lower case; those under ``min_chars``
    code points always stay. The document with the largest ``doc_id`` keeps its copies. The result has all
    columns of ``docs``, with ``text`` rebuilt from the lines that stay, ``n_lines`` (before) and
    ``n_dropped``; columns of these names are replaced.

    A null text is one empty line and comes back empty. Rows with the same ``doc_id`` count as one document,
    as do all rows without one.
    """
    docs = docs.drop("n_lines", "n_dropped")
    row = {"_doc": F.col("doc_id"), "_text_hash": F.xxhash64("text")}  # tells apart texts under one id
    key = F.trim(F.translate(F.col("_line"), UPPER, LOWER), F.lit(BLANKS))
    lines = (
        docs.where(F.length("text") >= min_chars)
        .select(*[c.alias(n) for n, c in row.items()], F.posexplode(_text_lines(F.col("text"))).alias("_at", "_line"))
        .withColumn("_key", key).where(F.length("_key") >= min_chars)
        .select("_doc", "_text_hash", "_at", F.xxhash64("_key").alias("_key"), F.hash("_key").alias("_key2"))
    )
    shared = stored(
        lines.groupBy("_key", "_key2", "_doc").agg(F.lit(1).alias("_one"))
        .groupBy("_key", "_key2").agg(F.count("*").alias("_docs"), F.max("_doc").alias("_keeper"))
        .where(F.col("_docs") >= min_docs).drop("_docs"),
        "shared-lines",
    )
    dropped = (
        lines.join(shared, ["_key", "_key2"]).where(~F.col("_doc").eqNullSafe(F.col("_keeper")))
        .groupBy("_doc", "_text_hash").agg(F.collect_set("_at").alias("_dropped"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_text_hash"))
    split = _text_lines(F.col("text"))
    stay = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("_dropped"))
    # array(split) hands the lines to the inner function once, not once for each position.
    rebuilt = F.transform(F.array(split), lambda all_: F.array_join(F.transform(stay, lambda i: F.get(all_, i)), "\n"))
    text = F.when(F.col("_dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.get(rebuilt, F.lit(0)))
    return docs.join(dropped, same, "left").select(
        *[text.alias("text") if c == "text" else F.col(c) for c in docs.columns],
        F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
