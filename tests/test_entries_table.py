"""The run-updated entries table ends equal to a full batch ingest."""

import os
import uuid
from datetime import datetime

from pyspark.sql import functions as F

from extlog.plans import entries_table as et
from extlog.plans import ingest, maintenance


def _written(df, root):
    path = os.path.join(root, uuid.uuid4().hex[:8])
    df.select(*[F.to_json(c).alias(c) if c == "log" else c for c in df.columns]).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _same(a, b, root):
    a, b = _written(a, root), _written(b, root)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_incremental_ingest_resumes_after_a_stop(spark, data_dir, tmp_path):
    sf = os.path.join(data_dir, "sf0.001")
    full = ingest.ingest(spark, sf, str(tmp_path / "full"))
    root = str(tmp_path / "table")
    table = et.ingest_incrementally(spark, sf, root, max_runs=2)
    # A run stopped after writing rows but before its log: its rows must not count.
    run, _ = table.last_run()
    spark.read.parquet(table._dir("data", run)).write.mode("overwrite").parquet(table._dir("data", run + 1))
    _same(maintenance.log_ingest_incremental(spark, sf, root), full, str(tmp_path / "cmp"))
    assert et.EntriesTable(spark, root).last_run()[0] > run


def test_backfill_and_merge_keep_the_table(spark, data_dir, tmp_path):
    sf = os.path.join(data_dir, "sf0.001")
    full = ingest.ingest(spark, sf, str(tmp_path / "full"))
    table = et.EntriesTable(spark, str(tmp_path / "table"))
    from extlog.sources import collection as col

    files = col.table(spark, sf, "log_files")
    table.commit_run(0, sf, col.current_deliveries(files), None)
    et.backfill(spark, sf, table, "2026-03-05", "2026-03-20")
    et.merge_redeliveries(spark, sf, table)
    merged = table.last_run()
    et.merge_redeliveries(spark, sf, table)
    assert table.last_run() == merged
    _same(table.entries(), full, str(tmp_path / "cmp"))


def test_a_daily_run_reads_the_lines_of_its_day_only(spark, tmp_path):
    tables, rest = str(tmp_path / "tables"), str(tmp_path / "without-lines")
    days = [datetime(2026, 3, 1), datetime(2026, 3, 2)]
    files = spark.createDataFrame(
        [(f, f"{f}.log", 1, None, None, at, 4) for f, at in enumerate(days)],
        "file_id long, path string, server_id long, codec string, size_bytes long, landed_at timestamp, line_count int")
    servers = spark.createDataFrame(
        [(1, "web", 1, "test", "space", None, False)],
        "server_id long, host string, site_id long, software string, sep string, zone string, require_date boolean")
    for folder in (tables, rest):
        servers.write.parquet(f"{folder}/log_servers.parquet")
    text = ["#Version: 1.0", "#Fields: time cs-uri-stem", "#Date: 2026-03-01 00:00:00", "10:00:00 /page"]
    spark.createDataFrame(
        [(f, no, line, 1, at) for f, at in enumerate(days) for no, line in enumerate(text, 1)],
        "file_id long, line_no int, line string, server_id long, received_at timestamp").write.parquet(f"{tables}/log_lines.parquet")

    lines = et.lines_by_day(spark, tables, files)
    table = et.EntriesTable(spark, str(tmp_path / "table"))
    # The whole table of lines is not there for the runs.
    assert [et.ingest_next_day(spark, rest, table, files, lines) for _ in range(3)] == [True, True, False]
    assert sorted((r.path, r.line_no) for r in table.entries().collect()) == [("0.log", 4), ("1.log", 4)]
    assert len([name for name in os.listdir(lines.inputFiles()[0].removeprefix("file://").split("/landing_day=")[0]) if "=" in name]) == 2
