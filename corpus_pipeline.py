"""From raw documents to training tokens in five stages, each written as Parquet before the next begins.

    documents = corpus_pipeline.run(spark, "/data/corpus")

The folder holds documents (doc_id, text, lang, source, n_chars) and labels (doc_id, toxic).  A stage takes
(spark, documents, folder) and returns documents with the same columns; the last returns tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.jobs import piece_model
from reelstats.llm.line_dedup import without_repeated_passages
from reelstats.llm.mixing import taken_texts
from reelstats.llm.near_duplicates import near_duplicates
from reelstats.llm.pieces import encode_documents
from reelstats.llm.tables import read_table, stored
from reelstats.llm.toxicity import with_toxicity

def row_key() -> Column:
    """Tells documents apart where doc_id is missing or shared."""
    return F.xxhash64("doc_id", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier doesn't reject."""
    scored = with_toxicity(docs, read_table(spark, folder, "labels"), "toxicity_of_text")
    return scored.where("toxicity_of_text < 0.5").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has; one that has nothing else stays with an empty text."""
    return recounted(without_repeated_passages(docs).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each near-duplicate group, by five-word shingles and a similarity of 0.8.

    First means the smallest doc_id; documents without one come last.  Different texts that share a doc_id are
    documents of their own, and rows that repeat doc_id and text are one.
    """
    keyed = docs.withColumn("row_key", row_key())
    groups = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))["row_key"]
    kept = keyed.select("row_key", "doc_id").join(groups.dropDuplicates(["row_key"]), "row_key").groupBy("component_id").agg(first.alias("row_key"))
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the text that the mix takes of them; those it leaves out go.

    The mix tells documents apart by doc_id and text, as a doc_id may be missing or shared.
    """
    taken = taken_texts(docs.withColumns({"own_id": F.col("doc_id"), "doc_id": row_key()}))
    return recounted(taken.withColumn("doc_id", F.col("own_id")).select(*docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens, SentencePiece ids and whether these decode to the text."""
    return encode_documents(docs, piece_model())


def recounted(docs: DataFrame) -> DataFrame:
    """n_chars as the text has it now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("sentencepiece tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
