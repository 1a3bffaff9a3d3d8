"""The count known on each day equals counting over the deliveries that had landed by then."""

import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pandas as pd

from extlog.plans import restatements
from tests import bruteforce as bf


def plain(files, counts):
    """(day, as_of_day) -> requests, from the manifest rows and each delivery's requests per day."""
    days = [f.landed_at.date() for f in files]
    known = {}
    for n in range((max(days) - min(days)).days + 1):
        as_of = min(days) + timedelta(days=n)
        latest = {}
        for f in sorted(files, key=lambda f: (f.landed_at, f.file_id)):
            if f.landed_at.date() <= as_of:
                latest[f.path] = f.file_id
        total = Counter()
        for file_id in latest.values():
            total.update(counts.get(file_id, {}))
        known[as_of] = total
    last = known[max(known)]
    return {
        (day, as_of): (n, n - known.get(as_of - timedelta(days=1), {}).get(day, 0), round(n / last[day], 9) if last[day] else None)
        for as_of, total in known.items() for day, n in total.items() if n
    }


def rows(df):
    return {(r.day, r.as_of_day): (r.requests, r.change, r.final_share and round(r.final_share, 9)) for r in df.collect()}


def test_corrected_and_emptied_days(spark):
    at = lambda day, hour=0: datetime(2026, 3, day, hour)
    manifest = [(1, "a", at(1)), (2, "a", at(3, 5)), (3, "a", at(3, 9)), (4, "b", at(2)), (5, "b", at(4)), (6, "c", at(6))]
    counts = {1: {date(2026, 3, 1): 5}, 2: {date(2026, 3, 1): 99}, 3: {date(2026, 3, 1): 7, date(2026, 3, 2): 1}, 4: {date(2026, 2, 1): 4}}
    files = spark.createDataFrame([(f, p, t) for f, p, t in manifest], "file_id long, path string, landed_at timestamp_ntz")
    files = files.selectExpr("file_id", "path", "to_utc_timestamp(cast(landed_at AS timestamp), 'UTC') AS t").selectExpr(
        "file_id", "path", "timestamp_micros(unix_micros(t) + unix_micros(timestamp'1970-01-01 00:00:00 UTC') - unix_micros(cast(timestamp_ntz'1970-01-01 00:00:00' AS timestamp))) AS landed_at")
    per = spark.createDataFrame([(f, d, n) for f, c in counts.items() for d, n in c.items()], "file_id long, day date, requests long")
    got = rows(restatements.restated(per, restatements.counting_spans(files), date(2026, 3, 6)))
    frame = pd.DataFrame(manifest, columns=["file_id", "path", "landed_at"])
    assert got == plain(list(frame.itertuples()), counts)


def test_collection(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    files = pd.read_parquet(os.path.join(tables, "log_files.parquet"))
    servers = pd.read_parquet(os.path.join(tables, "log_servers.parquet")).set_index("server_id")
    lines = pd.read_parquet(os.path.join(tables, "log_lines.parquet")).drop_duplicates(["file_id", "line_no"]).sort_values("line_no")
    owner, counts = dict(zip(files.file_id, files.server_id)), defaultdict(Counter)
    for file_id, group in lines.groupby("file_id"):
        s = servers.loc[owner[file_id]]
        zone = s.zone if isinstance(s.zone, str) else None
        for _, at, _ in bf.parse_file(list(group.line), "\t" if s.sep == "tab" else " ", zone, bool(s.require_date))[1]:
            if at is not None:
                counts[file_id][at.date()] += 1
    assert rows(restatements.daily_restatements(spark, tables)) == plain(list(files.itertuples()), counts)
