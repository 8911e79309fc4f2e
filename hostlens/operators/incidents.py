"""Stretches of an agent's series that meet a condition: anomalous regions and CPU overloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.config import ROWS_PER_SLICE
from hostlens.functions.display import capacity_level
from hostlens.operators.series import RANK, SLICE, previous_row, running_totals


def number_stretches(ranked: DataFrame, condition: Column, number: str, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Add ``number``: which maximal run of consecutive rows that meet ``condition`` a row belongs to.

    Runs count from 1 in the order of each agent's ``_rank``; rows that don't meet the
    condition, or for which it is null, have null. Ranks have no gaps, so slices of equal
    numbers of rows follow from them, and a run may reach across slices.
    """
    place = F.floor((F.col(RANK) - 1) / F.lit(rows_per_slice)).cast("long")
    marked = ranked.drop(SLICE).select("*", place.alias(SLICE), F.coalesce(condition, F.lit(False)).alias("_in"))
    begins = F.col("_in") & ~F.coalesce("prev__in", F.lit(False))
    with_begin = previous_row(marked, ["agent_id"], [RANK], ["_in"]).withColumn("_begins", begins.cast("long"))
    counted = running_totals(with_begin, ["agent_id"], [RANK], {"_number": F.col("_begins")})
    return counted.select(*[c for c in ranked.columns if c != SLICE], F.when(F.col("_in"), F.col("_number")).alias(number))


def number_regions(scores: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Scored rows with ``region_no``: the agent's anomalous regions, from 1 in time order."""
    return number_stretches(scores, F.col("is_anomaly"), "region_no", rows_per_slice)


def overload_incidents(clean: DataFrame, outcomes: DataFrame, limit: float = 80.0,
                       rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Every stretch of an agent's CPU usage above ``limit``, and the forecasts that warned of it.

    ``outcomes`` are served forecasts with the time they were made for (``actual_ts``). A warning is a
    forecast above the limit for a time within the incident, served before the incident began.
    """
    cpu = F.col("cpu_usage_percent")
    series = clean.select("agent_id", "ts", RANK, cpu)
    numbered = number_stretches(series, cpu > limit, "incident_no", rows_per_slice).filter("incident_no is not null")
    incidents = numbered.groupBy("agent_id", "incident_no").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("n_samples"),
        F.max(cpu).alias("peak_cpu"))
    foretold = outcomes.filter((F.col("predicted_cpu") > limit) & ~F.isnan("predicted_cpu")).select(
        "agent_id", F.col("actual_ts").alias("ts"), "served_at")
    warnings = (foretold.join(numbered, ["agent_id", "ts"])
                .join(incidents.select("agent_id", "incident_no", "start_ts"), ["agent_id", "incident_no"])
                .filter(F.col("served_at") < F.col("start_ts")).groupBy("agent_id", "incident_no")
                .agg(F.count("*").alias("_n"), F.min("served_at").alias("first_warning_at")))
    lead = (F.unix_micros("start_ts") - F.unix_micros("first_warning_at")) / 1e6
    return incidents.join(warnings, ["agent_id", "incident_no"], "left").select(
        "agent_id", "incident_no", "start_ts", "end_ts", "n_samples", "peak_cpu", capacity_level(F.col("peak_cpu")).alias("level"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_warnings"), "first_warning_at", lead.alias("lead_seconds"))
