"""Standard stages of the telemetry jobs, materialised once per session.

The flat, clean and feature tables are read by many jobs. Each stage is cut
from its lineage once: written as a table into the shared folder the session
names in ``spark.checkpoint.dir`` when there is one (it survives lost
executors), else persisted (recomputed from lineage if an executor is lost). Stages are kept per session
and state of the input files, so later jobs in the same session reuse them until
the samples are replaced or files are added.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.config import ROWS_PER_SLICE, session_checkpoint_dir
from hostlens.operators import rollups
from hostlens.operators.clean import clean_with_slices
from hostlens.operators.features import feature_table
from hostlens.sources.samples import ingest_samples
from hostlens.sources.tables import read_table

_CACHE: dict[tuple, DataFrame] = {}


def cut(spark: SparkSession):
    """A function that materialises a DataFrame and returns the cut frame.

    With a shared checkpoint folder the frame is written there as a Parquet table
    and read back (one computation, columnar reads with pruning downstream);
    otherwise it is persisted.
    """
    base = session_checkpoint_dir(spark)
    if base:
        def written(df: DataFrame) -> DataFrame:
            path = f"{base.rstrip('/')}/stages/{uuid.uuid4().hex}"
            df.write.parquet(path)
            return spark.read.parquet(path)
        return written

    def persist(df: DataFrame) -> DataFrame:
        out = df.persist(StorageLevel.MEMORY_AND_DISK)
        out.count()
        return out
    return persist


def _samples_state(spark: SparkSession, data_dir: str) -> tuple:
    """Number of sample files and a hash of their paths, sizes and times of change."""
    files = read_table(spark, data_dir, "metric_samples").select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first())


def _stage(spark: SparkSession, key: tuple, build) -> DataFrame:
    """The stage ``key`` (its name, the input folder and parameters), built anew when the samples have changed."""
    full = (spark.sparkContext.applicationId, *key, _samples_state(spark, key[1]))
    if full not in _CACHE:
        _CACHE[full] = build()
    return _CACHE[full]


def flat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted flat samples (with per_cpu), exact copies once."""
    def build():
        acc, _ = ingest_samples(read_table(spark, data_dir, "metric_samples"))
        return cut(spark)(acc)
    return _stage(spark, ("flat", data_dir), build)


def usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU totals of the flat samples by hour, day and month."""
    return _stage(spark, ("totals", data_dir), lambda: cut(spark)(rollups.usage_totals(flat_rows(spark, data_dir))))


def clean_rows(spark: SparkSession, data_dir: str, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Clean rows with their ``_slice`` and series ``_rank``."""
    def build():
        return cut(spark)(clean_with_slices(flat_rows(spark, data_dir), rows_per_slice))
    return _stage(spark, ("clean", data_dir, rows_per_slice), build)


def feature_rows(spark: SparkSession, data_dir: str, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Feature rows with series ``_rank``."""
    def build():
        return cut(spark)(feature_table(clean_rows(spark, data_dir, rows_per_slice)))
    return _stage(spark, ("features", data_dir, rows_per_slice), build)
