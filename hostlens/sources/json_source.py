"""Telemetry records read from JSON files.

JSON-lines files (one record per line) are splittable and the form to use at
scale; a file holding one JSON array of records is read with ``multiLine``
(one task per file). Records are read through the declared nested schema into
the same shape as landed samples, so the sample ingest applies unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.sources.tables import METRICS

RECORD = T.StructType([
    T.StructField("agent_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("metrics", METRICS),
])


def read_records(spark: SparkSession, path: str, array_file: bool = False, strict: bool = True) -> DataFrame:
    """Records as (sample_seq, received_at, agent_id, timestamp, metrics).

    ``strict=True`` fails on the first malformed record (as a whole-file load does);
    otherwise malformed text is kept in ``_corrupt_record`` for quarantine. A
    missing path raises. ``sample_seq`` numbers records in file order within each
    file; ``received_at`` is null.
    """
    schema = RECORD if strict else RECORD.add(T.StructField("_corrupt_record", T.StringType()))
    reader = (spark.read.schema(schema).option("mode", "FAILFAST" if strict else "PERMISSIVE")
              .option("multiLine", array_file))
    if not strict:
        reader = reader.option("columnNameOfCorruptRecord", "_corrupt_record")
    df = reader.json(path)
    cols = [F.monotonically_increasing_id().alias("sample_seq"), F.lit(None).cast("timestamp").alias("received_at"),
            "agent_id", "timestamp", "metrics"]
    if not strict:
        cols.append("_corrupt_record")
    return df.select(*cols)


def require_rows(df: DataFrame, what: str = "telemetry records") -> DataFrame:
    """Fail when the frame has no rows (one cheap action)."""
    if df.isEmpty():
        raise ValueError(f"no valid {what}")
    return df


def sample_head(samples: DataFrame, n: int = 100) -> DataFrame:
    """The first n landed samples by landing sequence (a sampling report: the limit is the feature)."""
    return samples.orderBy("sample_seq").limit(n)
