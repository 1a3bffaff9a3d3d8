"""The wide table keeps every declared field, also where names clash."""

from datetime import datetime

from extlog.plans import outputs


def test_fields_that_differ_only_in_case(spark, tmp_path):
    at = datetime(2026, 3, 1)
    entries = spark.createDataFrame(
        [("a.log", 4, 1, at, {"Path": "x", "cs(Host)": "y"}), ("b.log", 4, 2, at, {"path": "z", "s.ip`": "w", "CS(host)": ""})],
        "path string, line_no int, server_id long, datetime timestamp, log map<string, string>",
    )
    names = ["CS(host)", "Path", "cs(Host)", "path", "s.ip`"]
    wide = outputs.write_wide_table(entries, names, str(tmp_path / "wide"))
    assert wide.columns == ["path", "line_no", "server_id", "datetime", *names]
    assert sorted(tuple(r) for r in wide.collect()) == [
        ("a.log", 4, 1, at, None, "x", "y", None, None),
        ("b.log", 4, 2, at, "", None, None, "z", "w"),
    ]
