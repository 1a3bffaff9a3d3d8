"""Log files read from ordinary folders, and reads that see files landed later; all logs are made up for the test."""

import bz2
import gzip

import pytest
from pyspark.sql import functions as F

from extlog.functions import fields as fd
from extlog.functions import timeparse as tp
from extlog.operators import headers
from extlog.plans import parsing, reports
from extlog.sources import files

HEADER = "#Version: 1.0\n#Fields: date time c-ip cs-uri-stem\n"


def record(i):
    return f"2026-03-01 10:{i // 60 % 60:02}:{i % 60:02} 10.0.0.1 /{i}\n"


def write_folder(root):
    (root / "site a+b").mkdir(parents=True)
    (root / "plain.log").write_text("﻿" + HEADER + "".join(map(record, range(3000))) + "broken\n", "utf-8")
    (root / "site a+b" / "é %41.log.gz").write_bytes(gzip.compress((HEADER + record(1) + record(1)).encode()))
    (root / "x.log.bz2").write_bytes(bz2.compress((HEADER + record(2)).encode()))


def test_folder_of_plain_and_compressed_files(spark, tmp_path):
    root = tmp_path / "logs"
    write_folder(root)
    rows = parsing.read_log_folder(spark, str(root), zone="+01:00").select("path", F.unix_seconds("datetime").alias("t"), "log").collect()
    count = {}
    for r in rows:
        count[r.path] = count.get(r.path, 0) + 1
    assert count == {"plain.log": 3001, "site a+b/é %41.log.gz": 2, "x.log.bz2": 1}
    assert [r.log for r in rows if r.t is None] == [{"_error": "broken"}]
    assert min(r.t for r in rows if r.t) == 1772355600  # 09:00 UTC


def test_strict_read_names_the_file(spark, tmp_path):
    root = tmp_path / "logs"
    write_folder(root)
    assert parsing.read_log_folder(spark, str(root), strict=True).count() == 3004
    (root / "bad.log").write_text("#Version: 2.0\n#Fields: date time\n")
    assert parsing.read_log_folder(spark, str(root)).count() == 3004
    with pytest.raises(parsing.LogFormatError, match="bad.log: BAD_VERSION"):
        parsing.read_log_folder(spark, str(root), strict=True)


def test_pieces_may_change_between_planning_and_reading(spark, tmp_path):
    (tmp_path / "a.log").write_text("".join(f"{i}\n" for i in range(20_000)))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "20000")
        lines = files.text_lines(spark, str(tmp_path / "a.log"))
        spark.conf.set(setting, "7000")
        assert lines.where("line_no = cast(line as int) + 1").count() == 20_000
    finally:
        spark.conf.set(setting, before)


def test_only_the_text_is_read_in_small_pieces(spark, tmp_path):
    folder = tmp_path / "logs" / "server_id=1" / "file_id=7"
    folder.mkdir(parents=True)
    (folder / "a.log").write_text(HEADER + "".join(map(record, range(3000))))
    pieces = -(-(folder / "a.log").stat().st_size // 2048)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    lines = files.text_lines(spark, str(tmp_path / "logs"), id_column="file_id", piece_bytes=2048)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
    assert len(lines.inputFiles()) > pieces / 2 > lines.rdd.getNumPartitions()
    assert [r.line_no for r in lines.select("line_no", "line").where("line LIKE '%/%'").orderBy("line_no").collect()] == list(range(3, 3003))


def test_reports_see_files_landed_in_the_same_session(spark, tmp_path):
    root = str(tmp_path)
    ts = "2026-03-01 12:00:00"
    spark.sql("select 1L server_id, 'h' host, 1L site_id, 's' software, 'space' sep, 'UTC' zone, false require_date").write.parquet(f"{root}/log_servers.parquet")

    def land(file_id, n):
        text = (HEADER + "".join(map(record, range(n)))).splitlines()
        rows = [(file_id, i, line, 1) for i, line in enumerate(text, 1)]
        spark.createDataFrame(rows * 2, "file_id long, line_no int, line string, server_id long").withColumn(
            "received_at", F.lit(ts).cast("timestamp")).write.mode("append").parquet(f"{root}/log_lines.parquet")
        spark.createDataFrame([(file_id, f"p{file_id}", 1, None, None, len(text))],
                              "file_id long, path string, server_id long, codec string, size_bytes long, line_count int").withColumn(
            "landed_at", F.lit(ts).cast("timestamp")).write.mode("append").parquet(f"{root}/log_files.parquet")

    total = lambda: reports.hourly_requests_by_uri(spark, root).agg(F.sum("requests")).first()[0]
    land(1, 40)
    assert total() == 40
    land(2, 25)
    assert total() == 65


@pytest.mark.parametrize("end", ["\r", "\n", "\u0085", " "])
def test_values_with_a_trailing_line_end_are_invalid(spark, end):
    values = {"t": "12:00", "d": "2026-03-01", "n": "123", "s": "404", "ip": "10.0.0.1"}
    row = spark.createDataFrame([{k: v + end for k, v in values.items()}])
    got = row.select(tp.time_of_day("t").isNull(), tp.parse_date("d").isNull(), fd.digits("n").isNull(),
                     fd.status_class("s") == "other", fd.ipv4_number("ip").isNull()).first()
    assert all(got)


def test_folders_with_the_same_options_are_read_together(spark, tmp_path):
    for name in ("one", "deeper/two b"):
        write_folder(tmp_path / name)
    folders = [f"file://{tmp_path}/one", f"{tmp_path}/deeper/two b/"]
    count = {r.path: r["count"] for r in parsing.read_log_folder(spark, folders).groupBy("path").count().collect()}
    assert count == {"plain.log": 6002, "site a+b/é %41.log.gz": 4, "x.log.bz2": 2}


def test_directives_are_parsed_once_per_outline(spark):
    lines = ["#Version: 1.0", "#Date: 2026-03-01 10:00:00", "#Fields: time", "10:00:01", "#Date: soon", "#odd"]
    table = spark.createDataFrame([(1, no, line) for no, line in enumerate(lines, 1)], "file_id long, line_no int, line string")
    outline = headers.outline(table)
    found = {r.line_no: (r.name, r.value, r.date_directive and str(r.date_directive)) for r in outline.where("line is not null").collect()}
    assert found == {1: ("#Version", "1.0", None), 2: ("#Date", "2026-03-01 10:00:00", "2026-03-01 10:00:00"),
                     3: ("#Fields", "time", None), 5: ("#Date", "soon", None), 6: (None, None, None)}
