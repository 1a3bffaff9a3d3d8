"""Field lists, #Date lines, selected fields and the text dump against a line-by-line parse."""

import os
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from extlog.plans import outputs, parsing
from tests import bruteforce as bf
from tests.test_ingest_bruteforce import expected_entries

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def deliveries(tables):
    """(file_id, separator, lines in order without a byte-order mark) of every delivery."""
    lines = pd.read_parquet(os.path.join(tables, "log_lines.parquet")).drop_duplicates(["file_id", "line_no"]).sort_values("line_no")
    servers = dict(pd.read_parquet(os.path.join(tables, "log_servers.parquet"))[["server_id", "sep"]].values)
    found = []
    for file_id, group in lines.groupby("file_id"):
        text = list(group.line)
        text[0] = text[0].removeprefix(bf.BOM)
        found.append((file_id, "\t" if servers[group.server_id.iloc[0]] == "tab" else " ", text))
    return found


def test_declared_fields(spark, tables, deliveries):
    want = {(f, i, name) for f, _, text in deliveries for i, name in enumerate(bf.header(text)["fields"] or [], 1)}
    got = parsing.field_list(spark, tables).collect()
    assert {(r.file_id, r.position, r.field) for r in got} == want and len(got) == len(want)


def test_date_lines(spark, tables, deliveries):
    want = set()
    for file_id, _, text in deliveries:
        end = bf.header(text)["end"]
        for no, line in enumerate(text, 1):
            name, value = bf.directive(line) if line.startswith("#") else (None, None)
            if name == "#Date":
                want.add((file_id, no, value, bf.parse_directive_date(value), no <= end))
    got = parsing.date_directive_list(spark, tables).collect()
    assert {(r.file_id, r.line_no, r.raw, r.date_directive, r.in_header) for r in got} == want and len(got) == len(want)


def test_selected_fields(spark, tables, deliveries):
    names = ("c-ip", "cs-method", "cs-uri-stem", "sc-status", "sc-bytes", "time-taken")
    want = {}
    for file_id, sep, text in deliveries:
        for no, at, log in bf.parse_file(text, sep, None, False)[1]:
            micros = None if at is None else (at - EPOCH) // timedelta(microseconds=1)
            want[file_id, no] = (micros, *(log.get(n) for n in names))
    got = parsing.selected_fields(spark, tables).selectExpr("file_id", "line_no", "unix_micros(datetime)", *[f"`{n}`" for n in names]).collect()
    assert len(got) == len(want)
    assert [r for r in got if want[r.file_id, r.line_no] != tuple(r)[2:]][:3] == []


def test_dumped_text(spark, tables):
    def text(micros, log):
        at = "null" if micros is None else f"{EPOCH + timedelta(microseconds=micros):%Y-%m-%dT%H:%M:%S}.{micros // 100_000 % 10}Z"
        return f"Time: {at}, Log: {{{', '.join(f'{k}={v}' for k, v in log)}}}"

    want = {(path, no): text(micros, log) for path, no, _, micros, log in expected_entries(tables)[0]}
    got = outputs.log_dump(spark, tables).collect()
    assert len(got) == len(want)
    assert [r for r in got if want[r.path, r.line_no] != r.value][:3] == []
