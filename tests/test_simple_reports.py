"""Counts per server, client, plan and page against plain counts over a line-by-line parse."""

import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from extlog.plans import reports
from tests.test_traffic_reports import HOUR, day, number, records, tables  # fixtures and helpers of the same parse


def test_methods_and_status_classes(spark, tables, records):
    methods, classes = Counter(), Counter()
    for server, _, micros, log in records:
        status = log.get("sc-status") or ""
        methods[server, log.get("cs-method")] += 1
        classes[server, micros // HOUR * HOUR, f"{status[0]}xx" if re.fullmatch("[1-5][0-9]{2}", status) else "other"] += 1
    totals = Counter()
    for (server, _), n in methods.items():
        totals[server] += n
    got = reports.method_mix(spark, tables).collect()
    assert {(r.server_id, r.method): (r.requests, round(r.share, 9)) for r in got} == {k: (n, round(n / totals[k[0]], 9)) for k, n in methods.items()}
    got = reports.status_class_by_server_hour(spark, tables).selectExpr("server_id", "unix_micros(hour) AS h", "status_class", "requests").collect()
    assert {(r.server_id, r.h, r.status_class): r.requests for r in got} == classes


def test_clients(spark, tables, records):
    seen, size, requests = defaultdict(list), Counter(), Counter()
    for server, site, micros, log in records:
        if "c-ip" in log:
            seen[log["c-ip"]].append((micros, site, server))
            size[day(micros), log["c-ip"]] += number(log.get("sc-bytes"))
            requests[day(micros), log["c-ip"]] += 1
    want = {ip: (min(v)[0], max(v)[0], len(v), len({x[1] for x in v}), len({x[2] for x in v})) for ip, v in seen.items()}
    got = reports.client_first_last_seen(spark, tables).selectExpr("client_ip", "unix_micros(first_seen) AS a", "unix_micros(last_seen) AS b", "requests", "sites", "servers").collect()
    assert {r.client_ip: tuple(r)[1:] for r in got} == want
    by_day = defaultdict(list)
    for (at, ip), n in size.items():
        by_day[at].append((-n, ip.encode(), ip))
    top = {(at, rank): (ip, -n, requests[at, ip]) for at, v in by_day.items() for rank, (n, _, ip) in enumerate(sorted(v)[:20], 1)}
    got = reports.top_clients_by_bytes(spark, tables).collect()
    assert {(r.day, r.rank): (r.client_ip, r.bytes, r.requests) for r in got} == top


def test_labels_and_plans(spark, tables, records):
    labels = dict(pd.read_parquet(os.path.join(tables, "client_labels.parquet"))[["client_ip", "is_bot"]].values)
    plans = dict(pd.read_parquet(os.path.join(tables, "web_sites.parquet"))[["site_id", "plan"]].values)
    kinds, traffic = defaultdict(Counter), defaultdict(lambda: [0, 0, set()])
    for _, site, micros, log in records:
        kinds[site, day(micros)][labels.get(log.get("c-ip"))] += 1
        group = traffic[day(micros), plans[site]]
        group[0] += 1
        group[1] += number(log.get("sc-bytes"))
        group[2].add(site)
    got = reports.labeled_bot_share(spark, tables).collect()
    assert {(r.site_id, r.day): tuple(r)[2:] for r in got} == {k: (c.total(), c[True], c[False], c[None]) for k, c in kinds.items()}
    got = reports.plan_bandwidth_daily(spark, tables).collect()
    assert {(r.day, r.plan): (r.requests, r.bytes, r.sites) for r in got} == {k: (n, b, len(s)) for k, (n, b, s) in traffic.items()}


def test_broken_links(spark, tables, records):
    hits, clients = Counter(), defaultdict(set)
    for _, site, _, log in records:
        if log.get("sc-status") == "404":
            key = (site, log.get("cs-uri-stem"), log.get("cs(Referer)"))
            hits[key] += 1
            clients[key] |= {log["c-ip"]} if "c-ip" in log else set()
    got = reports.not_found_links(spark, tables).collect()
    assert {(r.site_id, r.uri, r.referer): (r.requests, r.clients) for r in got} == {k: (n, len(clients[k])) for k, n in hits.items()}
