"""Labelled texts for fitting a classifier, and the rows held out from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayfold.operators.lookup import broadcast_if_small

# Labelled rows that a fit reads; more are thinned out evenly by a hash of the id.
MOST_LABELLED = 200_000


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter whose labels no fit may see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_LABELLED) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of the labelled documents that are not held out.

    Null labels and labels without a document are left out; about ``most`` rows
    remain at most.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & ~held_out())
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (1 << 20) * most // max(known.count(), 1))
    return docs.select("doc_id", "text").join(broadcast_if_small(known, 2 * most), "doc_id").select("text", "label")
