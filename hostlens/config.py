"""Session settings and shared constants."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession

# Rows per series slice when an agent's series is split for parallel windows.
# A hot agent's series is cut into slices of about this many rows so no task
# holds more than that, whatever the agent's share of the data.
ROWS_PER_SLICE = 1_000_000

# Exponential moving average: span 12, so alpha = 2/13 and the weight of the
# i-th earlier row is (11/13)**i.
EMA_SPAN = 12
EMA_DECAY = 1.0 - 2.0 / (EMA_SPAN + 1)


def ema_horizon(decay: float = EMA_DECAY) -> int:
    """Rows of history after which the remaining EMA weight is below double precision.

    The weights older than k rows sum to decay**(k+1)/(1-decay) while the total weight
    is at least 1, so the smallest k with that tail under 2**-53 makes the
    truncated average equal to the full one in floating point.
    """
    tail = math.log(2.0 ** -53 * (1.0 - decay)) / math.log(decay)
    return int(math.ceil(tail))


def build_session(app: str = "hostlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Session with UTC time, AQE and Arrow; sets a checkpoint folder only when none is set."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not session_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def session_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    try:
        d = spark.sparkContext.getCheckpointDir()
    except Exception:
        d = None
    return d or spark.conf.get("spark.checkpoint.dir", None)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A name for a new folder under the session's shared checkpoint folder; in local mode
    under a new temporary folder when none is set."""
    base = session_checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="hostlens-")
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
