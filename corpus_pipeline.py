"""From raw documents to packed training sequences.

Each stage takes all documents that the one before kept, and all but the last return
documents in the same columns. ``run`` writes every stage's result to the session's
shared folder and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm import leaks, near_duplicates, packing, repeats, toxicity
from hostlens.llm.common import read_table, saved, with_ids, with_row_ids
from hostlens.llm.encoding import tokenizer_file
from hostlens.llm.queries import toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier calls toxic go, each copy and those without an id too; null and empty texts stay."""
    rows, name = with_row_ids(docs)
    scored = toxicity.score_toxicity(rows.where(F.length("text") > 0), toxicity_model(spark, docs, sf_dir), id_col=name)
    return with_ids(rows, scored.where("predicted = 1"), name, present=False).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id stays, and one copy of it if its row is repeated."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of 35 words or more that occur elsewhere too are cut out; ``n_chars`` follows the new text.

    Documents of which no word is left go; rows without an id are treated as all others.
    """
    rows, name = with_row_ids(docs)
    left = repeats.cut_repeats(rows, repeats.find_repeats(rows, id_col=name), id_col=name).drop(name)
    return left.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item of 20 bytes or more go, each copy and those without an id too."""
    rows, name = with_row_ids(docs)
    return leaks.drop_leaks(rows, leaks.find_leaks(rows, read_table(spark, sf_dir, "benchmark"), id_col=name), name).drop(name)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's pieces lie in sequences of 2048 tokens; null texts and repeated rows get pieces too."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
