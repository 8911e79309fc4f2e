from pyspark.sql import functions as F

from hostlens.functions.timeparse import iso_utc_text, parse_sample_time, utc_hour, utc_weekday

CASES = [
    ("2026-03-02T13:37:04.380978", 1772458624380978),
    ("2026-03-02T13:37:04.380978Z", 1772458624380978),
    ("2026-03-02T13:37:04Z", 1772458624000000),
    ("2026-03-02T13:37:04+00:00", 1772458624000000),
    ("1772443681", 1772443681000000),
    ("1772443681000", 1772443681000000000),
    ("99999999999999999999", None),
    ("", None),
    ("N/A", None),
    ("2026-02-30T25:61:00Z", None),
    ("03/04/2026 10:15:00", None),
    ("2026-03-02T13:37:04+05:00", None),
    (None, None),
]


def test_accepted_forms_independent_of_session_zone(spark):
    df = spark.createDataFrame(CASES, "text string, want long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = df.select("want", F.unix_micros(parse_sample_time(F.col("text"))).alias("got")).collect()
            assert [r["got"] for r in got] == [r["want"] for r in got]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_iso_text_and_calendar_parts(spark):
    df = spark.createDataFrame([(1772458624380978,)], "us long").select(F.timestamp_micros("us").alias("ts"))
    row = df.select(iso_utc_text(F.col("ts")).alias("t"), utc_hour(F.col("ts")).alias("h"),
                    utc_weekday(F.col("ts")).alias("d")).first()
    assert row["t"] == "2026-03-02T13:37:04.380978Z"
    assert row["h"] == 13
    assert row["d"] == 0  # 2026-03-02 is a Monday
