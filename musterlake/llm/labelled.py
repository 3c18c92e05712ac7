"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterlake.llm.frames import select_id_and_text, set_default_arrow_batch_size
from musterlake.session import materialize

SAMPLE_SIZE = 20_000


def assign_fold(num_folds: int) -> Column:
    """Assign each row to a fold by the CRC-32 of its ``doc_id``, so that other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` labelled ids by hash and return their materialized ``doc_id, text, label``.

    ``labels`` must have ``doc_id`` and ``label``. Labels other than 0 or 1 are ignored, and an id with both gets 1.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    valid_labels_df = labels.where(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    deduped_labels_df = materialize(
        valid_labels_df.groupBy("doc_id").agg(
            F.max("label").cast("int").alias("label")
        ),
        "labels",
    )
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(deduped_labels_df.count(), 1)))
    sampled_df = (
        deduped_labels_df.where(hash_bucket < sample_size + 4 * math.isqrt(sample_size))
        .orderBy(hash_bucket, "doc_id")
        .limit(sample_size)
    )
    return materialize(
        select_id_and_text(docs).join(F.broadcast(sampled_df), "doc_id"),
        "labelled_sample",
    )
