"""Jobs over a folder of tables: one function a question, each returning one row per document or vector."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.llm import alignment, bpe, codebooks, jaccard, language, lattice, licenses, lines, mixing, passages, pii, quality, token_files
from giftlens.llm.storage import discard, new_path, stored
from giftlens.session import with_short_batches


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and hash of each document's tokens, and the hash of the bytes they decode to.

    The vocabulary is ``byte_bpe_multi_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = bpe.round_trip(_table(spark, tables_dir, "documents"), ranks)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    judged = quality.judge(_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed_rules")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, a hash of these spans, and all spans as text."""
    found = pii.find_personal_data(_table(spark, tables_dir, "documents"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in pii.KINDS], F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because many documents share them, and a hash of what stays."""
    cleaned = lines.drop_shared_lines(_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix: every document's copies with their places in the training order."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents")).select("doc_id", "source", "copy", "mix_order")


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document carries, and the licence sentences they were recognised by."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them and held out from the rest.

    A document is held out if the CRC-32 of its id leaves 1 when divided by 3.
    """
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    model = language.fit(docs.where(~held_out))
    return language.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of each document: four-word shingles, similarity of 0.85 or more."""
    return jaccard.near_duplicates(_table(spark, tables_dir, "documents"), percent=85, width=4)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document goes because strings of 200 bytes repeat in the corpus, and a hash of the rest."""
    cut = passages.drop_repeated_passages(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and class of each vector: equal labels and a cosine of 0.93 or more."""
    return lattice.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how usual its links are in the corpus.

    The vocabularies are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(token_files.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(token_files.tokenizer_file("piece_bpe_32k.model"), "rb") as b:
        documents = _table(with_short_batches(spark), tables_dir, "documents")
        aligned = stored(alignment.align(documents, a.read(), b.read()), "aligned")
    described = alignment.describe(aligned, alignment.pair_counts(aligned))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    result = stored(described.withColumn("groups_sha256", digest).drop("groups"), "alignment")
    discard(aligned)
    return spark.read.schema(result.schema).parquet(result.stored_at)


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector as eight small codes, its distance to them, the distances of its label, and a hash of the codebooks."""
    codes, books = codebooks.compress(_table(spark, tables_dir, "embeddings"))
    code = F.array_join(F.transform("entry", lambda e: F.lpad(F.lower(F.hex(e)), 2, "0")), "")
    return codebooks.with_label_sums(codes).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(codebooks.fingerprint(books)).alias("codebooks_sha256"))


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files and reads them back: where each document starts, its length and checksum.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = new_path(spark, "tokens")
    with open(token_files.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as saved:
        token_files.write_tokens(_table(spark, tables_dir, "documents"), saved.read(), path)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
