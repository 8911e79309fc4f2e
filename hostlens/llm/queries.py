"""The corpus operators applied to stored tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.config import new_folder
from hostlens.llm import captures, language_model, languages, leaks, lengths, near_duplicates, packing, quality, repeats, toxicity, vector_clusters, vector_duplicates
from hostlens.llm.common import id_remainder, read_table, saved
from hostlens.llm.encoding import tokenizer_file


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.judge_quality(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file())


def context_totals(spark: SparkSession, folder: str) -> DataFrame:
    return lengths.length_histogram(saved(lengths.token_lengths(read_table(spark, folder, "documents"), tokenizer_file())))


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted without the documents of remainder 2 of 4."""
    docs = read_table(spark, folder, "documents")
    model = languages.fit_languages(docs.where(id_remainder("doc_id", 4) != 2))
    found = languages.identify_languages(docs, model)
    return found.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """Fitted without the documents of remainder 0 of 5."""
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    learn = docs.where(id_remainder("doc_id", 5) != 0).select("doc_id", "text", "lang")
    return toxicity.fit_toxicity(learn, languages.fit_languages(learn), labels=labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, docs, folder))
    return scored.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives and index go to the shared folder of the session."""
    records = captures.archive_pages(read_table(spark, folder, "pages"), new_folder(spark, "archives"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    return repeats.find_repeats(read_table(spark, folder, "documents")).drop("repeats")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates.group_near_duplicates(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    return leaks.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Learned without the documents of remainder 1 of 5."""
    scored = language_model.score_documents(read_table(spark, folder, "documents"), id_remainder("doc_id", 5) != 1)
    return scored.select("doc_id", (id_remainder("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One vector of each component is kept: the one with the smallest id."""
    found = vector_duplicates.link_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first centroids are drawn by a hash of the id."""
    draw = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return vector_clusters.cluster_vectors(read_table(spark, folder, "embeddings"), draw)
