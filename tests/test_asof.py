"""The latest event above each row, also where half of a file's lines are events."""

import bisect
import random

from pyspark.sql import functions as F

from extlog.operators.asof import latest_before


def test_dense_events(spark):
    rows = spark.range(1, 120_001, 2).select(F.lit(7).alias("file"), F.col("id").cast("int").alias("at"))
    events = spark.range(2, 120_001, 2).select(F.lit(7).alias("file"), F.col("id").cast("int").alias("at"), F.col("id").alias("value"))
    found = latest_before(rows, events, "file", "at", "value", out_pos="event_at", out_value="event")
    assert found.where("at > 1 AND NOT (event_at <=> at - 1 AND event <=> at - 1)").count() == 0
    assert found.where("at = 1 AND event_at IS NULL").count() == 1


def test_random_events_and_null_values(spark):
    rnd = random.Random(3)
    places = sorted(rnd.sample(range(500), 60))
    events = spark.createDataFrame([(1, p, None if p % 3 == 0 else str(p)) for p in places], "file int, at int, value string")
    rows = spark.createDataFrame([(1, i) for i in range(520)] + [(2, 5)], "file int, at int")
    for bucket in (7, 64, 1000):
        got = latest_before(rows, events, "file", "at", "value", out_pos="event_at", out_value="event", bucket_size=bucket).collect()
        assert len(got) == 521
        for r in got:
            before = bisect.bisect_left(places, r.at) - 1
            want = places[before] if r.file == 1 and before >= 0 else None
            assert (r.event_at, r.event) == (want, None if want is None or want % 3 == 0 else str(want))
