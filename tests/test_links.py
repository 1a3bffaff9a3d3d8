"""PageRank and components over small hand-made link graphs, against direct computations."""

import numpy as np

from extlog.plans import links

# Two sites; site 1 has a self-link, a dangling page and two separate groups.
EDGES = [
    (1, "/", "/a", 3), (1, "/a", "/", 1), (1, "/a", "/b", 2), (1, "/b", "/b", 1),
    (1, "/x", "/y", 1), (1, "/b", "/dead", 1),
    (2, "/", "/", 5), (2, "/p", "/q", 1),
]


def _edges(spark):
    return spark.createDataFrame(EDGES, "site_id BIGINT, src STRING, dst STRING, weight BIGINT")


def _power_iteration(site_edges):
    nodes = sorted({e[1] for e in site_edges} | {e[2] for e in site_edges})
    idx = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    out = {}
    for _, s, _, w in site_edges:
        out[s] = out.get(s, 0) + w
    m = np.zeros((n, n))
    for _, s, d, w in site_edges:
        m[idx[d], idx[s]] += w / out[s]
    dangling = np.array([u not in out for u in nodes])
    r = np.ones(n) / n
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (m @ r + r[dangling].sum() / n)
    return {u: r[idx[u]] for u in nodes}


def test_pagerank_matches_power_iteration(spark):
    got = {(r.site_id, r.uri): r.rank for r in links.pagerank(_edges(spark)).collect()}
    for site in (1, 2):
        expected = _power_iteration([e for e in EDGES if e[0] == site])
        for uri, rank in expected.items():
            assert abs(got[(site, uri)] - rank) < 1e-8
        assert abs(sum(v for (s, _), v in got.items() if s == site) - 1.0) < 1e-9


def test_components_take_the_least_path(spark):
    got = {(r.site_id, r.uri): (r.component, r.size) for r in links.components(_edges(spark)).collect()}
    assert got[(1, "/dead")] == ("/", 4)
    assert got[(1, "/b")] == ("/", 4)
    assert got[(1, "/y")] == ("/x", 2)
    assert got[(2, "/")] == ("/", 1)
    assert got[(2, "/q")] == ("/p", 2)
    assert len(got) == 9
