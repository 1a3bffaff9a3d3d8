"""Merged and anonymized log files, read back and compared with the originals."""

import ipaddress
import os
import random
import re
from collections import Counter
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from extlog.functions.addresses import shortened_address
from extlog.plans import sharing
from extlog.sources import collection as col
from extlog.sources import log_writer
from tests import bruteforce as bf
from tests.test_ingest_bruteforce import expected_entries


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_merged_files_read_back_unchanged(spark, data_dir, tmp_path, name):
    tables = os.path.join(data_dir, name)
    want = Counter((server, micros, log) for _, _, server, micros, log in expected_entries(tables)[0] if micros is not None)
    got = sharing.compact(spark, tables, str(tmp_path / "out"), most_records=200)
    rows = got.selectExpr("file", "server_id", "unix_micros(datetime) AS micros", "log").collect()
    assert Counter((r.server_id, r.micros, tuple(sorted(r.log.items()))) for r in rows) == want
    files, records = {}, Counter()
    for r in rows:
        group = (r.server_id, tuple(sorted(r.log)))
        assert files.setdefault(r.file, group) == group
        records[group] += 1
    assert all(n <= -(-records[g] // 200) for g, n in Counter(files.values()).items())
    errors = spark.read.parquet(str(tmp_path / "out/errors")).collect()
    assert {(r.path, r.line_no, r.line) for r in errors} == {
        (path, no, dict(log)["_error"]) for path, no, _, micros, log in expected_entries(tables)[0] if micros is None
    }


def test_merging_parses_each_line_once(spark, tmp_path, monkeypatch):
    tables, at = str(tmp_path / "tables"), datetime(2026, 3, 1)
    lines = ["#Version: 1.0", "#Fields: date time cs-uri-stem", "2026-03-01 10:00:00 /a", "2026-03-01 10:00:01 /b", "broken"]
    spark.createDataFrame([(1, n, line, 1, at) for n, line in enumerate(lines, 1)],
                          "file_id long, line_no int, line string, server_id long, received_at timestamp").write.parquet(f"{tables}/log_lines.parquet")
    spark.createDataFrame([(1, "a.log", 1, None, None, at, 5)],
                          "file_id long, path string, server_id long, codec string, size_bytes long, landed_at timestamp, line_count int").write.parquet(f"{tables}/log_files.parquet")
    spark.createDataFrame([(1, "web", 1, "test", "space", None, False)],
                          "server_id long, host string, site_id long, software string, sep string, zone string, require_date boolean").write.parquet(f"{tables}/log_servers.parquet")
    read, table = spark.sparkContext.accumulator(0), col.table

    def note(line):
        read.add(1)
        return line

    noted = F.udf(note, "string").asNondeterministic()

    def counted(spark, tables_dir, name):
        df = table(spark, tables_dir, name)
        return df.withColumn("line", noted("line")) if name == "log_lines" else df

    monkeypatch.setattr(col, "table", counted)
    assert sharing.compact(spark, tables, str(tmp_path / "out")).count() == 2
    assert [r.line for r in spark.read.parquet(str(tmp_path / "out/errors")).collect()] == ["broken"]
    assert read.value == 2 * len(lines)  # for the headers, then for the records


def test_odd_values_and_names_survive(spark, tmp_path):
    logs = [{"": "x", "a:": "", "b": 'say "hi"'}, {"": "\ttab", "a:": "#", "b": "a\rb"}, {"": '"', "a:": " ", "b": "é é"}, {}]
    rows = [("f", i, 3, i, log) for i, log in enumerate(logs * 50)]
    df = spark.createDataFrame(rows, "path string, line_no int, server_id long, t long, log map<string,string>")
    df = df.withColumn("datetime", F.timestamp_micros(F.lit(1_772_323_199_900_000) + F.col("t") * 100_000)).drop("t")
    log_writer.write_log_files(df, str(tmp_path / "files"), most_records=60)
    key = lambda frame: Counter((r.server_id, r.m, tuple(sorted(r.log.items()))) for r in frame.selectExpr("server_id", "unix_micros(datetime) m", "log").collect())
    assert key(log_writer.read_log_files(spark, str(tmp_path / "files"))) == key(df)


def plain_address(text):
    try:
        found = ipaddress.ip_address(text)
    except ValueError:
        return "-"
    if found.version == 4:
        return text.rpartition(".")[0] + ".0"
    return str(ipaddress.IPv6Address(int(found) >> 80 << 80))


def test_addresses(spark):
    rnd = random.Random(4)
    some = ["", "-", "::", "::1", "1::", "1.2.3.4", "255.255.255.255", "1.2.3.256", "1.2.3", "2001:DB8:ab:1::5", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "1::2::3", ":1:2:3:4:5:6:7",
            "1:2:3:4:5:6:7:8::", ":::", "::ffff:1.2.3.4", "1:2:3:4:5:6:1.2.3.4", "1.2.3.4::", "1:2:1.2.3.4::5", "0:0:1:0:0:0:0:0", "0:1:0::", "g::1", "12345::", "1:", ":1", "unix:/run/socket", "0001:0::", "::1.2.3.4", "1::1.2.3.400"]
    some += [":".join(rnd.choice(["0", "00a", "FFFF", "12", ""]) for _ in range(rnd.randrange(3, 10))) for _ in range(2000)]
    got = spark.createDataFrame([(s,) for s in some], "ip string").select("ip", shortened_address(F.col("ip")).alias("short")).collect()
    assert {r.ip: r.short for r in got} == {s: plain_address(s) for s in some}


def plain_line(line, fields, sep):
    """The record line with its client values replaced, walking over its raw values."""
    raw, rest = [], line
    while True:
        at = 0
        if rest.startswith('"'):
            at = 1
            while not (rest[at] == '"' and rest[at + 1 : at + 2] != '"'):
                at += 2 if rest[at] == '"' else 1
        end = rest.find(sep, at)
        raw.append(rest if end < 0 else rest[:end])
        if end < 0:
            break
        rest = rest[end + 1 :]
    for i, (name, value) in enumerate(zip(fields, bf.split_record(line, sep))):
        if name == "c-ip":
            raw[i] = plain_address(value)
        elif name == "cs-username":
            raw[i] = "-"
    return sep.join(raw)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_anonymized_copy(spark, data_dir, tmp_path, name):
    tables = os.path.join(data_dir, name)
    rows, broken = expected_entries(tables, restarts=True)
    valid = {(path, no) for path, no, _, micros, _ in rows if micros is not None}
    lines = pd.read_parquet(os.path.join(tables, "log_lines.parquet")).drop_duplicates(["file_id", "line_no"])
    files = pd.read_parquet(os.path.join(tables, "log_files.parquet")).sort_values(["landed_at", "file_id"]).groupby("path").tail(1)
    seps = dict(pd.read_parquet(os.path.join(tables, "log_servers.parquet"))[["server_id", "sep"]].values)
    texts = {f: g.sort_values("line_no").line.tolist() for f, g in lines.groupby("file_id")}
    want = {}
    for f in files.itertuples():
        if f.path in broken or f.file_id not in texts:
            continue
        sep, fields = "\t" if seps[f.server_id] == "tab" else " ", []
        for no, line in enumerate(texts[f.file_id], 1):
            if line.lstrip(bf.BOM).startswith("#"):
                want[f.path, no] = line.removeprefix(bf.BOM)
                if bf.directive(line)[0] == "#Fields":
                    fields = bf.java_split(bf.directive(line)[1], re.compile(r"\s"))
            elif (f.path, no) in valid:
                want[f.path, no] = plain_line(line, fields, sep)
    got = sharing.write_anonymized(spark, tables, str(tmp_path / "out")).collect()
    assert len(got) == len(want)
    assert [(r, want.get((r.path, r.line_no))) for r in got if r.line != want.get((r.path, r.line_no))][:3] == []
    folders = spark.read.option("lineSep", "\n").text(str(tmp_path / "out/files")).select("path", "value", F.monotonically_increasing_id().alias("at")).orderBy("at").collect()
    by_path = {}
    for r in folders:
        by_path.setdefault(r.path, []).append(r.value)
    expected = {}
    for (path, no), line in sorted(want.items()):
        expected.setdefault(path, []).append(line)
    assert by_path.keys() == expected.keys()
    assert [path for path in by_path if by_path[path] != expected[path]] == []
