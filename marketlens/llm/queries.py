"""One function per corpus query: (spark, folder) -> DataFrame, over whole landed tables.

The tables ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels`` are read from
``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (clusters, common_lines, decontamination, grades, languages, near_copies, neighbours,
                            packing, piece_tokenizer, ranked_search, repeated_passages, token_counts, web_archive)
from marketlens.sources.store import session_store


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_digest() -> F.Column:
    """Lower-case hex SHA-256 of the text; a null text counts as empty."""
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def shared_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document after lines found in ten or more documents go."""
    cleaned = common_lines.drop_common_lines(table(spark, folder, "documents"), min_docs=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", text_digest().alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a web archive and read back: payload digests and record types."""
    path = session_store(spark, "web-archive").root
    web_archive.write_archive(table(spark, folder, "pages"), path)
    return web_archive.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        F.sha2("record", 256).alias("record_sha256"))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document and of each of its lines."""
    docs = token_counts.line_sections(table(spark, folder, "documents").select("doc_id", "text"))
    return token_counts.count_section_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken")).select(
        "doc_id", "n_tokens", "section_tokens")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, decoded again as a check."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return piece_tokenizer.encode_texts(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 100 == 0, k=10)


#: A document is selected if it is clean with this probability. Clean texts are the most common
#: and score near 1, so a high limit costs few of them and stops most texts with a few toxic words.
CLEAN_PROBABILITY = 0.85


def text_ratings(labels: DataFrame) -> DataFrame:
    """Graded ratings: 0 for poor text, 1 for well-formed but toxic text, 2 for clean text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def graded(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with the grades of a model fitted to the labelled ones."""
    model = grades.fit_grades(docs, text_ratings(labels))
    return grades.grade_documents(docs, model, wanted=2, min_probability=CLEAN_PROBABILITY)


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, and whether it is selected for training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return graded(docs, table(spark, folder, "labels")).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them.

    Documents whose crc32(doc_id) is divisible by 5 are held out of the profiles."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    profiles = languages.fit_profiles(docs.where(~F.col("held_out")))
    return languages.predict_languages(docs.drop("lang"), profiles).drop("text")


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document, and how many others it is linked with."""
    return (near_copies.similar_documents(table(spark, folder, "documents"))
            .withColumnRenamed("group_id", "class_id"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one has."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.drop_repeated_passages(docs, n=13).select(
        "doc_id", "n_words", "n_removed", text_digest().alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in benchmark items, and of which."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_test_passages(docs, table(spark, folder, "benchmark"), n=13)
    ids = F.sort_array(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
                        decontamination.contaminated(0.05).alias("contaminated"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 ids."""
    docs = table(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), length=2048, end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    index = ranked_search.index_documents(table(spark, folder, "documents"))
    return ranked_search.search(index, table(spark, folder, "benchmark"), k=10)


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, with the spread of the cluster and of all."""
    found = clusters.cluster_vectors(table(spark, folder, "embeddings"), k=40, rounds=5, size=64, scale=256)
    digests = [(k, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
               for k, centroid in enumerate(found.centroids.tolist())]
    spread = found.vectors.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.vectors.select(F.sum("distance")).scalar()
    return (found.vectors.join(F.broadcast(spread), "cluster")
            .join(F.broadcast(spark.createDataFrame(digests, "cluster int, centroid_sha256 string")), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", total.alias("inertia"), "centroid_sha256"))
