"""Empty input and a non-UTC session time zone."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tidemark.plans import queries as q


@pytest.mark.parametrize("name", [
                                  "hourly_type_counts", "peak_minutes",
                                  "archive_missing_windows"])
def test_results_do_not_depend_on_session_zone(spark, name):
    fn = getattr(q, name)
    utc = sorted(tuple(r) for r in fn(spark, data_dir("sf0.001")).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = fn(spark, data_dir("sf0.001"))
        # compare instants and calendar values as UTC text, independent of how Python renders them
        cols = [F.date_format(F.to_utc_timestamp(F.col(c), "Asia/Kolkata"), "yyyy-MM-dd HH:mm:ss.SSS").alias(c)
                if t == "timestamp" else F.col(c) for c, t in shifted.dtypes]
        got = sorted(tuple(r) for r in shifted.select(*cols).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    want = sorted(tuple(v.strftime("%Y-%m-%d %H:%M:%S.%f")[:23] if hasattr(v, "hour") else v for v in r)
                  for r in utc)
    assert got == want
