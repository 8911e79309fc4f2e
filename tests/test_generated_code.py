"""The JVM doesn't compile methods of over 8,000 bytes; code generated for all features at once must stay below."""

import re

from pyspark.sql import functions as F
from hostlens.operators import training as tr

FEATS = tr.TRAINING_FEATURES


def _longest_method(df):
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "codegen")
    return max(int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", text))


def _stored_rows(spark, folder):
    ids = [F.col("id").alias(c) for c in ("seq", "agent_id", "ts")]
    spark.range(50).select(*ids, F.col("id").cast("double").alias("target"),
                           *[(F.col("id") * i).cast("double").alias(f) for i, f in enumerate(FEATS)]).write.parquet(folder)
    return spark.read.parquet(folder)


def test_training_set_is_spread_out_by_compiled_code(spark, scratch_dir):
    rows = _stored_rows(spark, f"{scratch_dir}/rows")
    long = tr.training_long(rows, tr.scaler_stats(rows, FEATS), FEATS)
    assert _longest_method(long) < 8000
    assert long.count() == 50 * len(FEATS)
