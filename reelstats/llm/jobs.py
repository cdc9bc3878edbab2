"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a lazy DataFrame.

The folder holds documents, labels and embeddings as Parquet.  The SentencePiece model is read from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import fingerprints, line_dedup, mixing, near_duplicates, neighbour_graph, personal_data, pieces, quality, sharding, toxicity, vector_search
from reelstats.llm.tables import read_table


def piece_model() -> str:
    """The SentencePiece BPE model with 32,000 pieces in the tokenizer folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 50 words and more that an earlier one has."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_passages(documents)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, learned from labelled ones."""
    return quality.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's SentencePiece ids and of the text they decode to."""
    return pieces.token_digests(read_table(spark, folder, "documents"), piece_model())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A place in one of 40 shards for every document, along a Hilbert curve over source, language and size."""
    return sharding.document_shards(read_table(spark, folder, "documents"), 40)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from labelled ones."""
    return toxicity.toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and an edited form, and how alike they are."""
    return fingerprints.edited_fingerprints(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return vector_search.top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors found nearest to every twentieth one in a neighbour graph."""
    return neighbour_graph.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix with weights 5, 2 and 1 takes of every document."""
    return mixing.mixed_documents(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by four-word shingles and a similarity of 0.8."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), shingle=4)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_digests(read_table(spark, folder, "documents"))
