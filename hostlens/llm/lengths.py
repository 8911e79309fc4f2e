"""Exact token totals for every context limit, from a histogram of encoded lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.llm.common import slices
from hostlens.llm.encoding import word_encoder

BLOCK = 1024  # lengths that share one step of the suffix sums


def token_lengths(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """The encoded length of every document, end token not counted; 0 for null and empty texts."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in slices(batches, "text", 2 << 20):
            yield pa.RecordBatch.from_arrays([pa.array(encoder.texts(batch.column("text"))[1])], ["length"])

    return docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(encode, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for each length that occurs, with what holds if contexts are limited to that many tokens.

    ``documents``: of exactly this length; ``at_least``: of this length or more;
    ``total_tokens``: of those; ``kept_tokens``: of all documents, each cut after
    ``length`` tokens; ``lost_tokens``: what the cut drops; ``quantile``: share of
    documents of at most this length. An empty input gives no row.
    """
    counts = (lengths.groupBy("length").agg(F.count("*").alias("documents"))
              .withColumn("_block", F.floor(F.col("length") / BLOCK)))
    tokens = F.col("length") * F.col("documents")
    blocks = counts.groupBy("_block").agg(F.sum("documents").alias("_n"), F.sum(tokens).alias("_t"))
    later = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    carry = lambda c: F.coalesce(F.sum(c).over(later), F.lit(0))
    blocks = blocks.select("_block", carry("_n").alias("_later_n"), carry("_t").alias("_later_t"))
    inside = Window.partitionBy("_block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, 0)
    totals = lengths.agg(F.count("*").alias("_all_n"), F.sum("length").alias("_all_t"))

    def suffix(c: Column, carried: str) -> Column:
        return F.sum(c).over(inside) + F.col(carried)

    summed = (counts.join(blocks, "_block").crossJoin(F.broadcast(totals))
              .withColumn("at_least", suffix(F.col("documents"), "_later_n"))
              .withColumn("total_tokens", suffix(tokens, "_later_t")))
    kept = F.col("_all_t") - F.col("total_tokens") + F.col("at_least") * F.col("length")
    return summed.select(
        "length", "documents", "at_least", "total_tokens", kept.alias("kept_tokens"),
        (F.col("_all_t") - kept).alias("lost_tokens"),
        ((F.col("_all_n") - F.col("at_least") + F.col("documents")) / F.col("_all_n")).alias("quantile"))


def context_report(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Kept and lost tokens and cut documents for any given context limits, whether or not a text has that length."""
    spark = histogram.sparkSession
    asked = spark.createDataFrame([(n,) for n in limits], "context long")
    longer = F.col("length") > F.col("context")
    return (asked.join(F.broadcast(histogram.select("length", "documents")), F.lit(True), "left")
            .groupBy("context").agg(
                F.coalesce(F.sum(F.least("length", "context") * F.col("documents")), F.lit(0)).alias("kept_tokens"),
                F.coalesce(F.sum(F.when(longer, (F.col("length") - F.col("context")) * F.col("documents"))), F.lit(0)).alias("lost_tokens"),
                F.coalesce(F.sum(F.when(longer, F.col("documents"))), F.lit(0)).alias("cut_documents")))
