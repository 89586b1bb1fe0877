"""One job per operator over the tables of a table root, each taking (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import language, leaks, licenses, packing, pieces, private, quality, tokens, topk, warc, whitening
from larder.session import work_dir
from larder.sources.tables import load


def _fold(column: str, folds: int) -> Column:
    """A stable fold number of a key, to keep rows for measuring apart from those for learning."""
    return F.crc32(F.col(column).cast("string")) % folds


def tokenize_documents(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, with a check that they decode to the same text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(model_file, "rb") as file:
        return pieces.tokenized(load(spark, root, "documents"), file.read())


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = load(spark, root, "embeddings").select("vec_id", topk.quantize(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives, storing equal payloads once, and read them back."""
    archive = work_dir(spark, "warc")
    warc.write_warc(load(spark, root, "pages"), archive)
    return warc.archived_pages(warc.read_warc(spark, archive))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    documents = load(spark, root, "documents").select("doc_id", "text")
    labels = load(spark, root, "labels").where(_fold("doc_id", 3) != 1)
    scored = quality.score_quality(documents, quality.fit_quality(documents, labels))
    return scored.select("doc_id", F.coalesce(_fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known one."""
    documents = load(spark, root, "documents")
    prototypes = language.fit_languages(documents.where(_fold("doc_id", 4) != 2).select("text", "lang"))
    named = language.identify_language(documents.select("doc_id", "text"), prototypes)
    return named.select("doc_id", F.coalesce(_fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with the same or other numbers, names and units."""
    return leaks.find_leaks(load(spark, root, "documents"), load(spark, root, "benchmark"))


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts per kind, and the place of each find."""
    return private.span_digests(private.find_private(load(spark, root, "documents").select("doc_id", "text")))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in documents, with the share of the notice that is there."""
    return licenses.find_notices(load(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token pieces of every document, dealt to as few training sequences of 2048 tokens as best fit finds."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        pieces = tokens.token_pieces(load(spark, root, "documents"), file.read())
    return packing.pack_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the 32 leading components of their covariance, scaled to a deviation of 1."""
    vectors = load(spark, root, "embeddings").select("vec_id", whitening.quantize(F.col("embedding")).alias("vector"))
    # The exact deviation outgrows a long beyond some ten million vectors; it is null there.
    return whitening.whiten(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))
