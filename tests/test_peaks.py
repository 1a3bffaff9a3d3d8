"""Peaks equal looking at every window and moment, over small made-up records and a parsed collection."""

import os
import random
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from extlog.plans import peaks
from tests.test_ingest_bruteforce import expected_entries

DAY = 86_400_000_000


def plain_probe_peaks(records, window):
    by_client = defaultdict(list)
    for client, uri, at in records:
        by_client[client].append((at, uri))
    out = {}
    for client, rows in by_client.items():
        counts = [(len({u for t, u in rows if at <= t <= at + window}), -at) for at, _ in rows]
        out[client] = (max(counts)[0], -max(counts)[1], len(rows))
    return out


def probe_rows(df):
    return {r.client_ip: (r.peak_paths, r.at, r.not_found) for r in df.selectExpr("*", "unix_micros(peak_start) AS at").collect()}


def test_windows_of_made_up_clients(spark):
    rnd = random.Random(6)
    records = [(rnd.choice("ab"), rnd.choice("uvwxyz"), rnd.randrange(400)) for _ in range(300)] + [("c", "u", 5)] * 3 + [("d", "u", 0), ("d", "v", 10), ("d", "w", 11)]
    df = spark.createDataFrame(records, "client_ip string, uri string, at long")
    df = df.select("client_ip", "uri", F.timestamp_micros("at").alias("datetime"))
    assert probe_rows(peaks.probe_peaks(df, window=10)) == plain_probe_peaks(records, 10)
    assert probe_rows(peaks.probe_peaks(df.limit(0), window=10)) == {}


def test_probes_of_a_collection(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    records = [(log["c-ip"], log["cs-uri-stem"], micros) for _, _, _, micros, log in
               ((*r[:4], dict(r[4])) for r in expected_entries(tables)[0]) if micros is not None and log.get("sc-status") == "404" and {"c-ip", "cs-uri-stem"} <= log.keys()]
    assert probe_rows(peaks.client_probe_peaks(spark, tables)) == plain_probe_peaks(records, peaks.HOUR)


def test_requests_in_progress(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(200):
        end = rnd.randrange(2 * DAY // 1000, 4 * DAY // 1000) * 1000
        rows.append((rnd.randrange(2), end - rnd.choice([1000, 3_600_000_000, DAY]), end))
    rows += [(5, 3 * DAY - 1000, 3 * DAY), (5, 3 * DAY, 3 * DAY + 1000), (6, 3 * DAY - 5000, 3 * DAY + 5000)]
    want = {}
    for server in {r[0] for r in rows}:
        mine = [(s, e) for name, s, e in rows if name == server]
        for day in range(6):
            low, high = day * DAY, (day + 1) * DAY
            parts = [(max(s, low), min(e, high)) for s, e in mine if s < high and e > low]
            if parts:
                busy = {at: sum(s <= at < e for s, e in parts) for at, _ in parts}
                peak = max(busy.values())
                want[server, day] = (peak, min(at for at, n in busy.items() if n == peak), round(sum(e - s for s, e in parts) / DAY, 9))
    df = spark.createDataFrame(rows, "server_id long, start long, end long")
    got = peaks.busy_peaks(df).selectExpr("server_id", "unix_date(day) AS day", "peak", "unix_micros(peak_at) AS at", "mean_load").collect()
    assert {(r.server_id, r.day): (r.peak, r.at, round(r.mean_load, 9)) for r in got} == want
