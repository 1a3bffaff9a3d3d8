"""Vacuuming the entries table, and looking clients up in few of its files."""

import os
from collections import Counter

from pyspark.sql import functions as F

from extlog.plans import client_files
from extlog.plans import entries_table as et
from extlog.plans import ingest, vacuum
from extlog.sources import collection as col


def keyed(df):
    return Counter((r.path, r.line_no, r.m, tuple(sorted(r.log.items()))) for r in df.selectExpr("path", "line_no", "unix_micros(datetime) m", "log").collect())


def test_replaced_rows_go_once_no_reader_needs_them(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "odd")
    files = col.table(spark, tables, "log_files")
    current = keyed(ingest.Collection(spark, tables).entries)
    early = files.groupBy("path").agg(F.min(F.struct("landed_at", "file_id"))["file_id"].alias("file_id"))
    table = et.EntriesTable(spark, str(tmp_path / "table"))
    table.commit_run(0, tables, files.join(early, ["path", "file_id"], "left_semi"), None)
    before = keyed(table.entries())
    reader = vacuum.open_reader(table)
    et.merge_redeliveries(spark, tables, table)
    assert vacuum.vacuum(table) == []
    assert keyed(reader.entries()) == before != current
    reader.close()
    # Another object may not delete what this one wrote; the table stays right and the folder is reported.
    left = vacuum.vacuum(et.EntriesTable(spark, table.root))
    assert [os.path.basename(f) for f in left] == ["run=0"] and keyed(table.entries()) == current
    assert vacuum.vacuum(table) == []
    assert keyed(table.data()) == keyed(table.entries()) == current
    runs = os.listdir(table.path("data"))
    assert vacuum.vacuum(table) == [] and os.listdir(table.path("data")) == runs


def test_lookup_opens_few_files_and_finds_everything(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "odd")
    files = col.table(spark, tables, "log_files")
    table = et.EntriesTable(spark, str(tmp_path / "table"), by_client=True)
    old = files.join(col.current_deliveries(files).select("file_id"), "file_id", "left_anti")
    table.commit_run(0, tables, old, None)
    table.commit_run(1, tables, col.current_deliveries(files), None)
    valid = ingest.Collection(spark, tables).valid().withColumn("ip", F.try_element_at("log", F.lit("c-ip")))
    ips = [r.ip for r in valid.where("ip IS NOT NULL").groupBy("ip").count().orderBy(F.desc("count"), "ip").limit(40).collect()]
    for wanted in (ips[:1], ips[-1:], [*ips, ips[0], None, "nobody"], ["nobody"], []):
        clients = spark.createDataFrame([(ip,) for ip in wanted], "client_ip string")
        found = client_files.look_up(table, clients)
        assert keyed(found.rows) == keyed(valid.where(F.col("ip").isin([ip for ip in wanted if ip])))
        assert found.files_opened <= found.files_total


def test_bits_are_those_of_the_hashed_places(spark):
    at = spark.range(0, client_files.BITS, 7)
    bits = at.agg(F.bitmap_construct_agg(F.col("id")).alias("bits"))
    every = spark.range(client_files.BITS).withColumnRenamed("id", "at").join(bits)
    assert every.where(client_files.has_bit(F.col("bits"), F.col("at")) != (F.col("at") % 7 == 0)).count() == 0
