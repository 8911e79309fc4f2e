"""Collector post bodies: envelope unwrapping, record validation and flattening.

Bodies are read as text and parsed with ``try_parse_json`` into a VARIANT, so
one bad body never fails the file, and a key that is absent can be told apart
from a key that holds JSON null. Envelopes: an object with key ``data`` yields
its value; else with key ``telemetry`` its value; else the object itself; an
array yields its elements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.functions.columns import pin
from hostlens.functions.timeparse import ISO_PATTERN, epoch_time, parse_sample_time
from hostlens.sources.samples import BYTES_PER_MB, FLAT_COLUMNS

BAD_BODY = "bad_body"
BAD_RECORD = "bad_record"

SYSTEM_PARTS = ["cpu", "memory", "disk", "network", "uptime", "processes"]
# Numeric leaves the flattening reads, by part.
NUMERIC_LEAVES = {
    "cpu": ["usage_percent", "count"],
    "memory": ["usage_percent", "available_mb", "used_mb", "total_bytes", "available_bytes",
               "used_bytes"],
    "disk": ["read_mbps", "write_mbps"],
    "network": ["bytes_sent", "bytes_recv"],
    "uptime": ["uptime"],
    "processes": ["count"],
}


# Text of a number or of a JSON boolean; casts alone would also read "12d" and "NaN" as numbers.
NUMBER_PATTERN = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|true|false)\s*$"


def field(v: Column, path: str) -> Column:
    """Variant at ``path``; SQL NULL when the key is absent, variant null for JSON null."""
    return F.variant_get(v, f"$.{path}", "variant")


def kind(v: Column) -> Column:
    """JSON kind of a variant: OBJECT, ARRAY, STRING, BIGINT, DOUBLE, DECIMAL..., BOOLEAN, VOID."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_object(v: Column) -> Column:
    return v.isNotNull() & (kind(v) == "OBJECT")


def parsed_bodies(posts: DataFrame) -> DataFrame:
    """Posts with ``doc`` (parsed body or null), ``shape``, ``unwrapped`` and its kind."""
    # The parser stops after the first value. Inside brackets, text after it is an error or a second
    # element, unless it begins with a closing bracket; that one is an error inside braces.
    listed = pin(posts, {"_listed": F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))})
    alone = (F.variant_get("_listed", "$[1]", "variant").isNull()
             & F.try_parse_json(F.concat(F.lit('{"body":'), "body", F.lit("}"))).isNotNull())
    parsed = pin(listed, {"doc": F.when(alone, F.variant_get("_listed", "$[0]", "variant"))}).drop("_listed")
    doc = F.col("doc")
    parts = pin(parsed, {"_kdoc": kind(doc), "_data": field(doc, "data"), "_tele": field(doc, "telemetry")})
    obj = F.col("_kdoc") == "OBJECT"
    shape = (F.when(doc.isNull(), F.lit("invalid"))
             .when(obj & F.col("_data").isNotNull(), F.lit("data"))
             .when(obj & F.col("_tele").isNotNull(), F.lit("telemetry"))
             .when(obj, F.lit("object"))
             .when(F.col("_kdoc") == "ARRAY", F.lit("array"))
             .otherwise(F.lit("other")))
    shaped = parts.withColumn("shape", shape)
    unwrapped = (F.when(F.col("shape") == "data", F.col("_data"))
                 .when(F.col("shape") == "telemetry", F.col("_tele"))
                 .when(F.col("shape").isin("object", "array"), doc))
    out = pin(shaped, {"unwrapped": unwrapped})
    return pin(out, {"_kunwrapped": kind(F.col("unwrapped"))}).drop("_data", "_tele", "_kdoc")


def _records(unwrapped: Column, k: Column) -> Column:
    """Array of the unwrapped records (an object is a list of one), or null; ``k`` is its kind."""
    return (F.when(k == "ARRAY", F.variant_get(unwrapped, "$", "array<variant>"))
            .when(k == "OBJECT", F.array(unwrapped)))


def envelope_unwrap(posts: DataFrame) -> DataFrame:
    """Shape of every body and the number of records it carries."""
    recs = _records(F.col("unwrapped"), F.col("_kunwrapped"))
    return parsed_bodies(posts).select(
        "post_id", "shape", F.coalesce(F.size(recs), F.lit(0)).cast("int").alias("n_records"))


def body_records(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records of usable bodies: post_id, rec_index, rec; rejected bodies: post_id, reason).

    A body is rejected whole when it is not JSON or yields anything but objects,
    including nothing at all.
    """
    b = pin(parsed_bodies(posts), {"_recs": _records(F.col("unwrapped"), F.col("_kunwrapped"))})
    all_objects = F.forall(F.col("_recs"), lambda r: kind(r) == "OBJECT")
    usable = F.col("_recs").isNotNull() & (F.size(F.col("_recs")) > 0) & all_objects
    records = (b.filter(usable)
               .select("post_id", F.posexplode("_recs").alias("rec_index", "rec"))
               .withColumn("rec_index", F.col("rec_index").cast("int")))
    bad = b.filter(~F.coalesce(usable, F.lit(False))).select("post_id", F.lit(BAD_BODY).alias("reason"))
    return records, bad


def _numeric_ok(v: Column) -> Column:
    """Absent, or a non-null value that reads as a number (numbers and numeric text)."""
    return v.isNull() | (~F.is_variant_null(v) & F.try_variant_get(v, "$", "double").isNotNull()
                         & F.try_variant_get(v, "$", "string").rlike(NUMBER_PATTERN))


def _struct_ok(v: Column) -> Column:
    """Absent or an object (JSON null and other kinds fail)."""
    return v.isNull() | is_object(v)


def record_time(rec: Column) -> Column:
    """Record time: ISO text, or an integer of epoch seconds."""
    t = field(rec, "timestamp")
    k = kind(t)
    as_text = parse_sample_time(F.variant_get(t, "$", "string"))
    seconds = F.try_variant_get(t, "$", "bigint")
    as_epoch = epoch_time(seconds)
    return (F.when(k == "STRING", as_text)
            .when(k.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), as_epoch))


def strict_record_ok(rec: Column, system: Column, ts: Column) -> Column:
    """The strict record check of the post ingest; ``system`` is ``metrics.system`` and
    ``ts`` the record time."""
    agent = field(rec, "agent_id")
    metrics = field(rec, "metrics")
    ok = agent.isNotNull() & (kind(agent) == "STRING")
    ok = ok & ts.isNotNull()
    ok = ok & metrics.isNotNull() & is_object(metrics) & _struct_ok(system)
    for part, leaves in NUMERIC_LEAVES.items():
        ok = ok & _struct_ok(field(system, part))
        for leaf in leaves:
            ok = ok & _numeric_ok(field(system, f"{part}.{leaf}"))
    per_cpu = field(system, "cpu.per_cpu")
    elements = F.try_variant_get(per_cpu, "$", "array<variant>")
    per_cpu_ok = per_cpu.isNull() | (
        elements.isNotNull()
        & F.forall(elements, lambda e: e.isNotNull() & ~F.is_variant_null(e) & _numeric_ok(e)))
    return ok & per_cpu_ok


def _num(rec: Column, path: str, dtype: str = "double") -> Column:
    return F.try_variant_get(rec, f"$.metrics.system.{path}", dtype)


def flat_from_record(rec: Column) -> list[Column]:
    """Flat metric columns of an accepted record (absent keys take the defaults)."""
    up = _num(rec, "memory.usage_percent")
    total, avail = _num(rec, "memory.total_bytes"), _num(rec, "memory.available_bytes")

    def mb(name: str) -> Column:
        raw = F.coalesce(_num(rec, f"memory.{name}_mb"), _num(rec, f"memory.{name}_bytes"))
        return F.coalesce(raw / F.lit(BYTES_PER_MB), F.lit(0.0))

    def leaf(path: str) -> Column:
        return F.coalesce(_num(rec, path), F.lit(0.0))

    memory_pct = (F.when(up.isNotNull(), up)
                  .when(total.isNotNull() & avail.isNotNull() & (total > 0),
                        (total - avail) / total * F.lit(100.0))
                  .otherwise(F.lit(0.0)))
    return [
        leaf("cpu.usage_percent").alias("cpu_usage_percent"),
        F.coalesce(_num(rec, "cpu.count", "int"), F.lit(1)).alias("cpu_core_count"),
        memory_pct.alias("memory_usage_percent"),
        mb("available").alias("memory_available_mb"),
        mb("used").alias("memory_used_mb"),
        leaf("disk.read_mbps").alias("disk_read_mbps"),
        leaf("disk.write_mbps").alias("disk_write_mbps"),
        leaf("network.bytes_sent").alias("network_bytes_sent"),
        leaf("network.bytes_recv").alias("network_bytes_recv"),
        leaf("uptime.uptime").alias("uptime_seconds"),
        F.coalesce(_num(rec, "processes.count", "int"), F.lit(0)).alias("process_count"),
    ]


POST_COLUMNS = ["post_id", "rec_index"] + [c for c in FLAT_COLUMNS if c != "seq"]


def ingest_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted flat records, rejected records, rejected bodies)."""
    records, bad_bodies = body_records(posts)
    with_sys = pin(records, {"_sys": field(F.col("rec"), "metrics.system"),
                             "_ts": record_time(F.col("rec"))})
    checked = pin(with_sys, {"_ok": strict_record_ok(F.col("rec"), F.col("_sys"), F.col("_ts"))})
    accepted = checked.filter(F.col("_ok")).select(
        "post_id", "rec_index", F.variant_get(F.col("rec"), "$.agent_id", "string").alias("agent_id"),
        F.col("_ts").alias("ts"), *flat_from_record(F.col("rec")))
    bad_records = checked.filter(~F.col("_ok")).select(
        "post_id", "rec_index", F.lit(BAD_RECORD).alias("reason"))
    return accepted, bad_records, bad_bodies


# Payload rules in the order they are checked; the first failure is reported.
PAYLOAD_RULES = ["missing_field", "metrics_not_object", "missing_system", "missing_system_field",
                 "cpu_invalid", "memory_invalid", "agent_id_not_string", "bad_timestamp"]


def payload_reason(rec: Column) -> Column:
    """First failing rule of the full payload check, null when the record is valid."""
    def has(path: str) -> Column:
        return field(rec, path).isNotNull()

    def obj_with(path: str, keys: list[str]) -> Column:
        ok = is_object(field(rec, path))
        for k in keys:
            ok = ok & has(f"{path}.{k}")
        return ok

    system_parts = F.lit(True)
    for p in SYSTEM_PARTS:
        system_parts = system_parts & has(f"metrics.system.{p}")
    ts = field(rec, "timestamp")
    ts_text = F.variant_get(ts, "$", "string")
    iso_ok = (kind(ts) == "STRING") & ts_text.rlike(ISO_PATTERN) & parse_sample_time(ts_text).isNotNull()
    return (F.when(~(has("agent_id") & has("timestamp") & has("metrics")), F.lit("missing_field"))
            .when(~is_object(field(rec, "metrics")), F.lit("metrics_not_object"))
            .when(~has("metrics.system"), F.lit("missing_system"))
            .when(~system_parts, F.lit("missing_system_field"))
            .when(~obj_with("metrics.system.cpu", ["usage_percent", "per_cpu", "count"]),
                  F.lit("cpu_invalid"))
            .when(~obj_with("metrics.system.memory", ["usage_percent", "available_mb", "used_mb", "free_mb"]),
                  F.lit("memory_invalid"))
            .when(kind(field(rec, "agent_id")) != "STRING", F.lit("agent_id_not_string"))
            .when(~iso_ok, F.lit("bad_timestamp")))


def validate_payload(posts: DataFrame) -> DataFrame:
    records, _ = body_records(posts)
    reason = payload_reason(F.col("rec"))
    return records.select("post_id", "rec_index", reason.isNull().alias("valid"), reason.alias("reason"))
