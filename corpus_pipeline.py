"""From raw documents to token ids: language, toxicity, near-duplicates, source mix, encoding.

Each stage takes what the stage before it kept. All but the last return the columns of
documents; between stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginkit.llm import jobs
from marginkit.llm.language_id import UNKNOWN
from marginkit.llm.minmax_dedup import near_duplicates
from marginkit.llm.mixing import mix_sources
from marginkit.plans.sizing import checked_broadcast
from marginkit.session import new_work_dir


#: A text this many times less probable, letter by letter, than the texts of its language is in none of them.
#: Texts of the learned languages are near 1, and up to 2 where they hold many codes; other scripts and random letters are near 3 and above.
FOREIGN = 2.6


def passing(docs: DataFrame, judge: Callable[[DataFrame, list[str]], DataFrame], condition: str) -> DataFrame:
    """Rows whose results of a model fulfil a condition; own columns named like a result keep their values."""
    inner = {c: c if c in ("doc_id", "text", "lang") else f"own_{i}" for i, c in enumerate(docs.columns)}
    found = judge(docs.select(*(docs[f"`{c}`"].alias(name) for c, name in inner.items())), list(inner.values()))
    return found.where(condition).select(*(found[name].alias(c) for c, name in inner.items()))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the learned languages; texts in others go, as do those that are null or hold no letter."""
    return passing(docs, jobs.languages_of, f"lang_pred != '{UNKNOWN}' and oddity < {FOREIGN}")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not call toxic."""
    labels = jobs.table(spark, sf_dir, "labels")
    return passing(docs, lambda rows, keep: jobs.toxicity_of(rows, labels, keep), "predicted = 0")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id.

    Of rows that repeat a doc_id, the first in the order of their columns stays.
    """
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    kept = docs.join(checked_broadcast(dropped), "doc_id", "left_anti").select(*docs.columns)
    # only the rows of repeated ids are moved
    repeated = checked_broadcast(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"))
    first = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(first.select("row.*"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that each source gets its weight; one drawn twice is there twice."""
    return mix_sources(docs).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and checksums of every document's ids and decoded text."""
    return jobs.token_checksums(docs)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each_group),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; intermediate documents go to the checkpoint folder."""
    work = new_work_dir(spark, "corpus")
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
