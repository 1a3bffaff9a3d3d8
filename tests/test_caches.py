"""Hits of caches of all sizes equal replaying the requests through each cache."""

import os
import random
from collections import OrderedDict, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from extlog.operators.dominance import smaller_before
from extlog.plans import caches
from tests.test_ingest_bruteforce import expected_entries


def replayed(requests):
    """``{(site, cache pages): (requests, hits)}`` of (site, moment, path, line number, page) rows."""
    sites = defaultdict(list)
    for site, *rest in sorted(requests):
        sites[site].append(rest[-1])
    out = {}
    for site, pages in sites.items():
        size = 1
        while True:
            cache, hits = OrderedDict(), 0
            for page in pages:
                hits += page in cache
                cache[page] = None
                cache.move_to_end(page)
                if len(cache) > size:
                    cache.popitem(last=False)
            out[site, size] = (len(pages), hits)
            if size >= len(set(pages)):
                break
            size *= 2
    return out


def found(df):
    rows = df.collect()
    assert all(r.hit_share == r.hits / r.requests for r in rows)
    out = {(r.site_id, r.cache_pages): (r.requests, r.hits) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("n", [0, 1, 2, 3, 8, 100, 257])
def test_smaller_values_before_a_place(n):
    values = np.random.default_rng(n).integers(0, max(1, n // 2), n)
    assert smaller_before(values).tolist() == [int((values[:i] < values[i]).sum()) for i in range(n)]


@pytest.mark.parametrize("block", [5, 64, 1 << 18])
def test_caches_over_made_up_requests(spark, block):
    rnd = random.Random(block)
    rows = [(1, rnd.randrange(60), rnd.choice("ab"), i, f"/{int(rnd.expovariate(0.1))}") for i in range(400)]
    rows += [(2, 5, "a", 1000, "/once"), (3, 1, "a", 1001, "/x"), (3, 1, "a", 1002, "/x"), *[(4, i, "b", 2000 + i, f"/{i % 9}") for i in range(40)]]
    df = spark.createDataFrame(rows, "site_id long, at long, path string, line_no int, page string").withColumn("datetime", F.timestamp_micros("at"))
    assert found(caches.hits_by_size(df, block=block)) == replayed(rows)
    assert found(caches.hits_by_size(df.limit(0), block=block)) == {}


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_caches_of_a_collection(spark, data_dir, name):
    tables = os.path.join(data_dir, name)
    site = dict(pd.read_parquet(os.path.join(tables, "log_servers.parquet"), columns=["server_id", "site_id"]).itertuples(index=False))
    rows = []
    for path, no, server, micros, log in expected_entries(tables)[0]:
        log = dict(log)
        if micros is not None and log.get("cs-method") == "GET" and log.get("cs-uri-stem") is not None:
            rows.append((site[server], micros, path, no, log["cs-uri-stem"]))
    assert found(caches.cache_size_curve(spark, tables)) == replayed(rows)
