"""The part of the labelled documents that classifiers learn from, and the part held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that no classifier learns from, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def training_labels(labels: DataFrame, column: str) -> DataFrame:
    """(doc_id, label 0 or 1) of the rows to learn from; rows without a label are left out."""
    return labels.where(F.col(column).isin(0, 1) & ~held_out()).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(column).cast("int").alias("label"))
