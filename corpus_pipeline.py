"""Turns raw documents into token ids for training, in five stages.

Each stage gets what the one before kept, as a table read from Parquet, and returns the same
columns; the last returns the token ids. ``run`` applies them all. Intermediate tables are written
below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import common_lines, decontamination, near_copies, piece_tokenizer, queries
from marketlens.sources.store import session_store


def select_clean_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out poor and toxic documents, as an ordinal model of the labels sees them."""
    graded = queries.graded(docs, queries.table(spark, sf_dir, "labels"))
    return graded.where("selected").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines out that ten or more documents have, but leaves them in the first of these.

    Else a text with ten or more copies would be lost whole."""
    cleaned = common_lines.drop_common_lines(docs, min_docs=10, keep_first=True)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    groups = near_copies.similar_documents(docs)
    others = groups.where("group_id < doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents of which benchmark passages make up a twentieth or more."""
    found = decontamination.find_test_passages(docs, queries.table(spark, sf_dir, "benchmark"))
    return found.where(~decontamination.contaminated(0.05)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document that is left."""
    model = queries.tokenizer_file("piece_bpe_32k.model")
    return piece_tokenizer.encode_texts(docs.select("doc_id", "text"), model).drop("text")


STAGES = [
    ("quality classifier", select_clean_texts),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents`` of a folder."""
    store = session_store(spark, "corpus-pipeline")
    docs = queries.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        path = store.path(f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
