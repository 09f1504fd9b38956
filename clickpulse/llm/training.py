"""Bounded samples of labelled texts for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, usable: Column,
                   rows: int) -> DataFrame:
    """Up to ``rows`` documents with a 0/1 label, as (doc_id, text, label).

    The sample is the labelled ids with the smallest hashes among those that
    satisfy ``usable``, so it is the same on every run. It is broadcast,
    which its row bound allows; the texts are never shuffled. Ids with a null
    or another label take no part; of contradicting labels the larger counts.
    """
    sample = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & usable)
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
