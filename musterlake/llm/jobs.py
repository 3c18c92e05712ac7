"""Predefined jobs that each apply one operator, with its production settings, to a full table in a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.llm.embedding_dedup import is_finite_vector, find_near_duplicate_vectors
from musterlake.llm.frames import read_table
from musterlake.llm.jaccard_join import find_jaccard_groups
from musterlake.llm.labelled import assign_fold
from musterlake.llm.licenses import scan_licenses
from musterlake.llm.line_dedup import remove_repeated_lines
from musterlake.llm.maxscore import search_top_k
from musterlake.llm.mixing import MixPlan, assign_round_robin_weights, plan_source_mix
from musterlake.llm.packing import pack_pieces
from musterlake.llm.quality import train_quality_model
from musterlake.llm.tokens import tokenize_into_pieces
from musterlake.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from musterlake.session import materialize

QUANTISATION_STEPS = 256
QUERY_SPACING = 50
NEIGHBOURS = 5
DUPLICATE_COSINE = 0.93
DECISION_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the five other embeddings with the highest inner product after quantization."""
    weights = F.transform(
        "embedding",
        lambda component: F.floor(component.cast("double") * QUANTISATION_STEPS),
    )
    vector = F.map_from_arrays(
        F.transform("embedding", lambda _, dim_idx: dim_idx), weights
    )
    embeddings_df = read_table(spark, data_dir, "embeddings").where(
        is_finite_vector("embedding")
    )
    corpus_df = embeddings_df.select(
        F.col("vec_id").alias("id"), vector.alias("vector")
    )
    return search_top_k(
        corpus_df.where(F.col("id") % QUERY_SPACING == 0), corpus_df, NEIGHBOURS
    ).withColumnRenamed("id", "vec_id")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return find_jaccard_groups(read_table(spark, data_dir, "documents"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and flag the one to keep in each group."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), DUPLICATE_COSINE, within="label"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document and report their positions."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned with 25% of the labels held out."""
    score = score_toxicity("text", build_corpus_lexicon(spark, data_dir))["score"]
    return _predict_labels(
        read_table(spark, data_dir, "documents"), score, _is_held_out_for_toxicity()
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a model trained with 20% of labels held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = assign_fold(5) == 0
    model = train_quality_model(
        docs, _read_training_labels(spark, data_dir, "quality", is_held_out)
    )
    return _predict_labels(docs, model.score("text"), is_held_out)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences, returning each piece's position and a checksum of its token ids."""
    pieces_df = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    digests_df = pieces_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(materialize(digests_df, "piece_digests"), SEQUENCE_TOKENS)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return plan_corpus_mix(read_table(spark, data_dir, "documents")).per_document()


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus from each document, and report which were removed."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def build_corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Extend the English lexicon from the labelled documents in ``data_dir``, excluding the 25% holdout set."""
    labels_df = _read_training_labels(
        spark, data_dir, "toxic", _is_held_out_for_toxicity()
    )
    return learn_lexicon(read_table(spark, data_dir, "documents"), labels_df)


def plan_corpus_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the words in ``docs``, with round-robin source weights of 5, 2 and 1 and at most two epochs."""
    return plan_source_mix(
        docs,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        volume=MIX_VOLUME,
        max_epochs=MAX_EPOCHS,
    )


def _is_held_out_for_toxicity() -> Column:
    return assign_fold(4) == 2


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str, is_held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out)
        .select("doc_id", F.col(label_column).alias("label"))
    )


def _predict_labels(docs: DataFrame, score: Column, is_held_out: Column) -> DataFrame:
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )
