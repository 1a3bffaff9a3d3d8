"""Records after a field list that changes in mid-file, against a line-by-line parse."""

import os

import pytest

from extlog.operators import headers as hd
from extlog.operators import restarts
from extlog.plans import ingest
from tests.test_ingest_bruteforce import expected_entries

LINES = "file_id long, line_no int, line string, sep string, zone string, with_date_field boolean"


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_matches_line_by_line_parse(spark, data_dir, name):
    tables = os.path.join(data_dir, name)
    want, _ = expected_entries(tables, restarts=True)
    plain, _ = expected_entries(tables)
    got = ingest.ingest_with_restarts(spark, tables).selectExpr("path", "line_no", "server_id", "unix_micros(datetime) AS micros", "log", "changed").collect()
    rows = {(r.path, r.line_no, r.server_id, r.micros, tuple(sorted(r.log.items()))): r.changed for r in got}
    assert len(rows) == len(got) and rows.keys() == want
    assert {r for r, changed in rows.items() if changed} == want - plain != set()


def test_field_lists_without_time_or_date(spark):
    text = [
        "#Version: 1.0", "#Fields: date time a", "2026-03-01 10:00 x",
        "#Fields: time a b", "11:00 x y",  # no date and no #Date above: an error
        "#Date: 2026-03-02 12:00", "11:30 x y", "12:30 x y",
        "#Fields: a b", "x y",  # no time: an error
        "#Fields:date time a", "x y",  # not well formed, so ignored
        "#Fields: a date time a", "1 2026-03-05 01:00 2",
        "#Fields: \t", "x",
    ]
    rows = [(1, i, line, " ", "UTC", False) for i, line in enumerate(text, 1)]
    lines = spark.createDataFrame(rows, LINES)
    got = restarts.entries(lines, hd.outline(lines)).selectExpr("line_no", "date_format(to_utc_timestamp(datetime, current_timezone()), 'dd HH:mm') AS at", "log", "changed")
    assert {r.line_no: (r.at, r.log, r.changed) for r in got.collect()} == {
        3: ("01 10:00", {"a": "x"}, False),
        5: (None, {"_error": "11:00 x y"}, False),
        7: ("03 11:30", {"a": "x", "b": "y"}, True),
        8: ("02 12:30", {"a": "x", "b": "y"}, True),
        10: (None, {"_error": "x y"}, False),
        12: (None, {"_error": "x y"}, False),
        14: ("05 01:00", {"a": "2"}, True),
        16: (None, {"_error": "x"}, False),
    }
