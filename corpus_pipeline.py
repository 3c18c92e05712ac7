"""Corpus pipeline: toxicity filtering, line deduplication, near-duplicate removal, source mixing and sequence packing.

Each stage takes the previous stage's output and the data directory, which contains the document labels. All stages
except the last preserve the input columns. Null and empty texts pass through the first three stages and are excluded
during mixing. The second stage drops rows with a missing id and deduplicates by id. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.llm.frames import read_table
from musterlake.llm.jaccard_join import remove_near_duplicates
from musterlake.llm.jobs import (
    DECISION_THRESHOLD,
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    build_corpus_lexicon,
    plan_corpus_mix,
)
from musterlake.llm.line_dedup import remove_repeated_lines
from musterlake.llm.mixing import NON_WHITESPACE_PATTERN, apply_mix_plan
from musterlake.llm.packing import pack_pieces
from musterlake.llm.tokens import tokenize_into_pieces
from musterlake.llm.toxicity import score_toxicity
from musterlake.schemas import quoted
from musterlake.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold."""
    return docs.where(
        score_toxicity("text", build_corpus_lexicon(spark, sf_dir))["score"]
        < DECISION_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank as a result."""
    nested_df = docs.select(
        "doc_id",
        "text",
        F.struct(*map(quoted, docs.columns)).withField("text", F.lit("")).alias("row"),
    )
    deduped_df = remove_repeated_lines(nested_df).where(
        (F.col("removed_lines") == 0) | F.col("text").rlike(NON_WHITESPACE_PATTERN)
    )
    return _recompute_n_chars(
        deduped_df.select(
            F.col("row").withField("text", F.col("text")).alias("row")
        ).select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return remove_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of the word count."""
    return _recompute_n_chars(apply_mix_plan(docs, plan_corpus_mix(docs)))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each chunk a training sequence and offset."""
    packed_df = pack_pieces(
        tokenize_into_pieces(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID), SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix),
    ("sequence_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
