"""Ready-to-run jobs on training text: each takes (spark, folder) and reads the tables it needs from there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, embedding_dedup, exact_dedup, language_id, minmax_dedup, mixing, pseudo_likelihood, token_counts, topk, toxicity, url_filter

#: Which pages to block or allow: verdict, host and path.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remainder(n: int) -> Column:
    """A fixed share of documents is held out from training, by a checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to train on, how often and in which order, so that sources get their weights."""
    return mixing.mix_sources(table(spark, folder, "documents").select("doc_id", "source", "text")).select("doc_id", "source", "copy", "block", "position")


def languages_of(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Documents with the language of their whole text, learned from three quarters of them."""
    models = language_id.learn_languages(docs.where(remainder(4) != 2))
    return language_id.predict_languages(docs, models, keep)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from training."""
    found = languages_of(table(spark, folder, "documents"), ["doc_id"])
    return found.select("doc_id", F.coalesce(remainder(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and whether it is the one to keep."""
    return minmax_dedup.near_duplicates(table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable each document's words are from their neighbours."""
    return pseudo_likelihood.score_documents(table(spark, folder, "documents"), ["doc_id"])


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of the same label that nearly coincide, with the group each belongs to."""
    return embedding_dedup.near_duplicate_vectors(table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = table(spark, folder, "embeddings")
    return topk.nearest(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, as it is and without lines that repeat within it."""
    return token_counts.count_tokens(table(spark, folder, "documents"), keep=["doc_id"])


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of the token ids and of the decoded text, to compare encodings between runs."""
    return token_checksums(table(spark, folder, "documents"))


def token_checksums(docs: DataFrame) -> DataFrame:
    encoded = bpe.encode_documents(docs, keep=["doc_id"])
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_of(docs: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """Documents with their toxicity, learned from labels of four fifths of them."""
    model = toxicity.learn_toxicity(docs, labels.where(remainder(5) != 0))
    return toxicity.score_toxicity(docs, model, keep)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from training."""
    scored = toxicity_of(table(spark, folder, "documents"), table(spark, folder, "labels"), ["doc_id"])
    return scored.select("doc_id", F.coalesce(remainder(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the same text, runs of white space counting as one space, and which one of them stays."""
    return exact_dedup.exact_copies(table(spark, folder, "documents"))
