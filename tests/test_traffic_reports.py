"""Traffic reports equal plain counts over a line-by-line parse of the deliveries."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from extlog.plans import estimates, reports
from tests.test_ingest_bruteforce import expected_entries

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
HOUR = 3_600_000_000


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def records(tables):
    """(server, site, microseconds, fields) of every valid record."""
    servers = pd.read_parquet(os.path.join(tables, "log_servers.parquet"))
    site = dict(zip(servers.server_id, servers.site_id))
    rows, _ = expected_entries(tables)
    return [(server, site[server], micros, dict(log)) for _, _, server, micros, log in rows if micros is not None]


def number(value):
    return int(value) if value and value.isascii() and value.isdigit() else 0


def day(micros):
    return (EPOCH + timedelta(microseconds=micros)).date()


def test_hourly_requests(spark, tables, records):
    requests, size = Counter(), Counter()
    for _, _, micros, log in records:
        key = (micros // HOUR * HOUR, log.get("cs-uri-stem"))
        requests[key] += 1
        size[key] += number(log.get("sc-bytes"))
    got = reports.hourly_requests_by_uri(spark, tables).selectExpr("unix_micros(hour) AS h", "uri", "requests", "bytes")
    assert {(r.h, r.uri): (r.requests, r.bytes) for r in got.collect()} == {k: (n, size[k]) for k, n in requests.items()}


def test_site_daily_traffic(spark, tables, records):
    groups = defaultdict(list)
    for _, site, micros, log in records:
        groups[site, day(micros)].append(log)
    want = {
        key: (
            len(logs),
            sum(number(log.get("sc-bytes")) for log in logs),
            len({log["c-ip"] for log in logs if "c-ip" in log}),
            sum(400 <= number(log.get("sc-status")) <= 499 for log in logs),
            sum(500 <= number(log.get("sc-status")) <= 599 for log in logs),
        )
        for key, logs in groups.items()
    }
    got = reports.site_daily_traffic(spark, tables).collect()
    assert {(r.site_id, r.day): (r.requests, r.bytes, r.clients, r.client_errors, r.server_errors) for r in got} == want


def test_top_uris(spark, tables, records):
    counts = defaultdict(Counter)
    for _, site, _, log in records:
        if "cs-uri-stem" in log:
            counts[site][log["cs-uri-stem"]] += 1
    want = {
        (site, rank): item
        for site, uris in counts.items()
        for rank, item in enumerate(sorted(uris.items(), key=lambda u: (-u[1], u[0].encode()))[:10], 1)
    }
    got = reports.top_uris_per_site(spark, tables).collect()
    assert {(r.site_id, r.rank): (r.uri, r.requests) for r in got} == want


def test_query_parameters(spark, tables, records):
    used, occurrences = Counter(), Counter()
    for _, site, _, log in records:
        if log.get("cs-uri-query", "-") != "-":
            names = [(site, part.split("=")[0]) for part in log["cs-uri-query"].split("&") if part.split("=")[0]]
            used.update(set(names))
            occurrences.update(names)
    got = reports.query_param_counts(spark, tables).collect()
    assert {(r.site_id, r.name): (r.records, r.occurrences) for r in got} == {k: (used[k], n) for k, n in occurrences.items()}


def test_new_and_returning_clients(spark, tables, records):
    days = {(site, log["c-ip"], day(micros)) for _, site, micros, log in records if "c-ip" in log}
    first = {}
    for site, client, at in days:
        first[site, client] = min(at, first.get((site, client), at))
    clients, new = Counter(), Counter()
    for site, client, at in days:
        clients[site, at] += 1
        new[site, at] += first[site, client] == at
    got = reports.new_vs_returning_clients(spark, tables).collect()
    assert {(r.site_id, r.day): (r.clients, r.new_clients, r.returning_clients) for r in got} == {
        k: (n, new[k], n - new[k]) for k, n in clients.items()
    }


def test_time_taken_percentiles(spark, tables, records):
    taken = defaultdict(list)
    for _, site, _, log in records:
        value = log.get("time-taken", "")
        if value.isascii() and value.isdigit() and "cs-uri-stem" in log:
            taken[site, log["cs-uri-stem"]].append(int(value))
    want = {
        key: (len(v), *(sorted(v)[-(-len(v) * q // 100) - 1] for q in (50, 95, 99)))
        for key, v in taken.items() if len(v) >= 5
    }
    got = reports.time_taken_percentiles(spark, tables, min_count=5).collect()
    assert {(r.site_id, r.uri): tuple(r)[2:] for r in got} == want


def test_approximate_top_uris(spark, tables, records):
    counts = defaultdict(Counter)
    for _, site, _, log in records:
        if "cs-uri-stem" in log:
            counts[site][log["cs-uri-stem"]] += 1
    got = {(r.site_id, r.uri): r.requests_estimate for r in estimates.approx_top_uris(spark, tables).collect()}
    for (site, uri), estimate in got.items():
        total = counts[site].total()
        assert counts[site][uri] >= 0.005 * total
        assert abs(estimate - counts[site][uri]) <= 0.005 * total
    assert {(s, u) for s, uris in counts.items() for u, n in uris.items() if n >= 0.015 * uris.total()} <= got.keys()
