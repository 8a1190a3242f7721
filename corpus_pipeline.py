"""Prepare raw documents for training: filter, deduplicate, remove personal data, pack.

Every stage takes the session, the documents kept so far and the folder of the
corpus tables, and returns documents again; the last returns where each piece
of text lies in the packed sequences.

All stages take null, empty and very long texts, nulls in any column, repeated rows,
empty tables and further columns of any name, which they hand on. Null and empty
texts are scored like others, never count as near duplicates and are packed as a
single end-of-text token. Rows that share a ``doc_id`` are kept or dropped together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.llm import quality, toxicity
from dayfold.llm.labels import training_texts
from dayfold.llm.ngram_join import ngram_jaccard_groups
from dayfold.llm.packing import pack_texts
from dayfold.llm.surrogates import replace_personal_data
from dayfold.operators.lookup import broadcast_if_small
from dayfold.plans.common import output_dir


def _with_score(docs: DataFrame, model, accepted: Callable[[Column], Column]) -> DataFrame:
    """The documents whose score by ``model`` is accepted."""
    score = "_" + max(docs.columns, key=len)  # longer than any name in use
    return quality.add_scores(docs, model, score).where(accepted(F.col(score))).drop(score)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is too low; without labels to learn from, keep all."""
    model = quality.fit_quality(training_texts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "quality"))
    if not model.fitted:
        return docs
    return _with_score(docs, model, lambda score: score >= quality.ACCEPTED_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is too high."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.fit_toxicity(training_texts(docs, labels, "toxic", toxicity.MOST_LABELLED))
    return _with_score(docs, model, lambda score: score < toxicity.ACCEPTED_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    spare = ngram_jaccard_groups(docs).where("doc_id <> component_id").select("doc_id").checkpoint()
    return docs.join(broadcast_if_small(spare, 1_000_000), "doc_id", "left_anti").select(*docs.columns)


def replace_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and bring the character counts up to date."""
    replaced = replace_personal_data(docs, spark.conf.get("spark.dayfold.surrogate.key", "dayfold")).drop("n_replaced")
    return replaced.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences."""
    return pack_texts(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the folder's documents, storing the result of each for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = output_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
