"""The distributed ingest equals a line-by-line parse of every current delivery."""

import os

import pandas as pd
import pytest

from extlog.plans import ingest
from tests import bruteforce as bf


def expected_entries(tables_dir, restarts=False):
    lines = pd.read_parquet(os.path.join(tables_dir, "log_lines.parquet"))
    files = pd.read_parquet(os.path.join(tables_dir, "log_files.parquet"))
    servers = pd.read_parquet(os.path.join(tables_dir, "log_servers.parquet")).set_index("server_id")
    files = files.sort_values(["landed_at", "file_id"]).groupby("path").tail(1)
    lines = lines.drop_duplicates(["file_id", "line_no"])
    by_file = {fid: g.sort_values("line_no") for fid, g in lines.groupby("file_id")}
    rows, quarantined = set(), {}
    for f in files.itertuples():
        g = by_file.get(f.file_id)
        if g is None:
            continue
        assert list(g.line_no) == list(range(1, len(g) + 1))
        s = servers.loc[f.server_id]
        sep = "\t" if s.sep == "tab" else " "
        zone = s.zone if isinstance(s.zone, str) else None
        v, out = bf.parse_file(list(g.line), sep, zone, bool(s.require_date), restarts)
        if v is not None:
            quarantined[f.path] = v
        for no, dt, log in out:
            micros = None if dt is None else round(dt.timestamp() * 1_000_000)
            rows.add((f.path, no, int(f.server_id), micros, tuple(sorted(log.items()))))
    return rows, quarantined


def actual_entries(spark, tables_dir):
    c = ingest.Collection(spark, tables_dir)
    e = c.entries.selectExpr(
        "path", "line_no", "server_id", "unix_micros(datetime) AS micros", "log"
    ).collect()
    rows = {(r.path, r.line_no, r.server_id, r.micros, tuple(sorted(r.log.items()))) for r in e}
    q = c.quarantine().join(c.table("log_files").select("file_id", "path"), "file_id").collect()
    return rows, {r.path: r.violation for r in q}


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_ingest_matches_line_by_line_parse(spark, data_dir, name):
    tables = os.path.join(data_dir, name)
    want_rows, want_q = expected_entries(tables)
    got_rows, got_q = actual_entries(spark, tables)
    assert got_q == want_q
    missing = sorted(want_rows - got_rows)[:5]
    extra = sorted(got_rows - want_rows)[:5]
    assert not missing and not extra, (missing, extra)
