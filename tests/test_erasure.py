"""Erased clients leave no row in the table or on disk, and no later ingest brings one back."""

import os
import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from extlog.plans import entries_table as et
from extlog.plans import erasure, vacuum
from extlog.sources import collection as col
from tests.test_ingest_bruteforce import expected_entries


def keyed(df):
    rows = df.selectExpr("path", "line_no", "server_id", "unix_micros(datetime) AS micros", "log").collect()
    return Counter((r.path, r.line_no, r.server_id, r.micros, tuple(sorted(r.log.items()))) for r in rows)


def belongs(row, clients):
    *_, micros, log = row
    pieces = [v for _, v in log] if micros is not None else re.split('[ \t"]', dict(log)["_error"])
    return any(p.lower() in clients for p in pieces)


def test_erased_clients_stay_away(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "odd")
    rows = Counter(expected_entries(tables)[0])
    seen = Counter(dict(log).get("c-ip") for *_, micros, log in rows if micros is not None)
    ips = [ip for ip, _ in seen.most_common() if ip]
    in_errors = [p for *_, micros, log in sorted(rows, key=repr) if micros is None for p in dict(log)["_error"].split() if p in seen and len(p) > 6]
    chosen = {*ips[:2], *ips[-3:], *in_errors[:1], *[ip for ip in ips if ":" in ip][:1]}
    files = col.table(spark, tables, "log_files")
    current = col.current_deliveries(files)
    table = et.EntriesTable(spark, str(tmp_path / "table"), by_client=True)
    table.commit_run(0, tables, files.join(current, "file_id", "left_anti"), None)
    table.commit_run(1, tables, current, None)
    assert keyed(table.entries()) == rows

    requests = spark.createDataFrame([(c,) for c in [*(ip.upper() for ip in chosen), ips[0], "", "-", None, ips[0][:-1] + "x"]], "client_ip string")
    reader = vacuum.open_reader(table)
    with pytest.raises(ValueError):
        erasure.erase(table, requests)
    assert keyed(table.entries()) == rows
    reader.close()

    assert erasure.erase(table, requests) == []
    clients = {ip.lower() for ip in chosen}
    left = Counter({r: n for r, n in rows.items() if not belongs(r, clients)})
    assert keyed(table.entries()) == left != rows
    table.commit_run(table.last_run()[0] + 1, tables, current, None)
    assert keyed(table.entries()) == left
    assert not any(belongs(r, clients) for r in keyed(table.data()))
    runs = os.listdir(table.path("data"))
    assert erasure.erase(table, requests) == [] and os.listdir(table.path("data")) == runs
    assert erasure.erase(table, requests.limit(0)) == [] and keyed(table.entries()) == left


def test_rows_are_worked_out_once_for_erased_clients(spark, tmp_path):
    table = et.EntriesTable(spark, str(tmp_path / "table"))
    spark.createDataFrame([("10.0.0.1",), ("fe80::a",)], "client string").write.parquet(table.path(erasure.LIST))
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(text):
        made.add(1)
        return text

    at = datetime(2026, 3, 1)
    rows = [(1, at, "c-ip", "10.0.0.1"), (2, at, "c-ip", "10.0.0.11"), (3, at, "x", "FE80::A"), (4, at, "c-ip", None),
            (5, None, "_error", 'cut "10.0.0.1" off'), (6, None, "_error", "10.0.0.1x")]
    df = spark.createDataFrame(rows, "line_no int, datetime timestamp, name string, value string")
    df = df.select(F.lit(1).alias("file_id"), "line_no", "datetime", F.create_map("name", noted("value")).alias("log"))
    assert sorted(r.line_no for r in erasure.without_erased(table, df).collect()) == [2, 4, 6]
    assert made.value == len(rows)
