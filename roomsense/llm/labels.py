"""Bounded samples of labelled documents, to train classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomsense.llm.text import unit_hash

#: Labelled documents that a classifier is trained on, drawn by a hash of their ids.
SAMPLE_DOCS = 12_000
SEED = 11


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, training: Column) -> DataFrame:
    """About ``SAMPLE_DOCS`` rows of ``doc_id``, ``text`` and ``label`` (0.0 or 1.0).

    Only ``labels`` rows with a label and for which ``training`` holds are used; each text
    counts once.
    """
    known = labels.where(F.col(label).isNotNull() & training).select(
        F.col("doc_id").alias("labelled_id"), F.col(label).cast("double").alias("label")
    )
    share = SAMPLE_DOCS / max(known.count(), 1)
    drawn = known.where(unit_hash(F.col("labelled_id"), seed=SEED) < share)
    return (
        docs.select("doc_id", "text")
        .where("text is not null")
        .join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled_id"))  # SAMPLE_DOCS pairs of numbers
        .dropDuplicates(["text"])
        .select("doc_id", "text", "label")
    )
