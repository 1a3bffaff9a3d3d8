"""The typed facts equal a plain lookup over a line-by-line parse."""

import os
import re

import pandas as pd
import pytest

from extlog.plans import facts
from tests.test_ingest_bruteforce import expected_entries


def dimension(tables, name, key, *columns):
    rows = pd.read_parquet(os.path.join(tables, f"{name}.parquet"))
    rows = rows.astype(object).where(rows.notna(), None)
    return {r[key]: tuple(r[c] for c in columns) for _, r in rows.iterrows()}


def ipv4(text):
    parts = (text or "").split(".")
    if len(parts) == 4 and all(re.fullmatch("[0-9]{1,3}", p) and int(p) <= 255 for p in parts):
        return sum(int(p) << s for p, s in zip(parts, (24, 16, 8, 0)))
    return None


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_one_typed_row_per_valid_record(spark, data_dir, name):
    tables = os.path.join(data_dir, name)
    sites = dimension(tables, "web_sites", "site_id", "domain", "plan")
    servers = dimension(tables, "log_servers", "server_id", "site_id")
    labels = dimension(tables, "client_labels", "client_ip", "is_bot")
    blocks = dimension(tables, "geo_blocks", "ip_from", "ip_to", "country", "network")
    starts = sorted(blocks)

    def place(text):
        number = ipv4(text)
        start = max((s for s in starts if number is not None and s <= number), default=None)
        return blocks[start][1:] if start is not None and number <= blocks[start][0] else (None, None)

    def number(value, digits="+"):
        return int(value) if re.fullmatch(f"[0-9]{digits}", value or "") and int(value) < 2**63 else None

    places = {}
    want = set()
    for path, line_no, server, micros, log in expected_entries(tables)[0]:
        if micros is None:
            continue
        log = dict(log)
        get = lambda f: None if log.get(f) == "-" else log.get(f)
        ip, site = get("c-ip"), servers[server][0]
        if ip not in places:
            places[ip] = place(ip)
        host = get("cs-host")
        want.add((
            path, line_no, server, micros, site, *sites.get(site, (None, None)), ip, *places[ip], *labels.get(ip, (None,)),
            get("cs-method"), get("cs(Host)") if host is None else host, get("cs-uri-stem"), get("cs-uri-query"), get("cs(Referer)"), get("cs(User-Agent)"),
            number(log.get("sc-status"), "{3}"), number(log.get("sc-bytes")), number(log.get("time-taken")),
        ))
    found = facts.all_request_facts(spark, tables)
    assert found.columns == list(facts.COLUMNS)
    got = found.selectExpr(*["unix_micros(datetime)" if c == "datetime" else c for c in facts.COLUMNS]).collect()
    assert len(got) == len(want)
    assert set(map(tuple, got)) == want


def test_dimensions_with_repeated_keys_repeat_no_record(spark):
    entries = spark.createDataFrame([("f", 1, 7, None, {"c-ip": "1.2.3.4", "sc-status": "+20", "sc-bytes": "9" * 30})],
                                    "path string, line_no int, server_id long, datetime timestamp, log map<string,string>")
    servers = spark.createDataFrame([(7, 1), (7, 1)], "server_id long, site_id long")
    sites = spark.createDataFrame([], "site_id long, domain string, plan string")
    blocks = spark.createDataFrame([], "ip_from long, ip_to long, country string, network string")
    labels = spark.createDataFrame([("1.2.3.4", True)] * 3, "client_ip string, is_bot boolean")
    row = facts.request_facts(entries, servers, sites, blocks, labels).collect()
    assert [(r.site_id, r.domain, r.is_bot, r.status, r.bytes) for r in row] == [(1, None, True, None, None)]
