"""Batches load whole or not at all, as judged from a line-by-line parse."""

import os
from collections import defaultdict

import pandas as pd
import pytest

from extlog.plans import strict_load
from extlog.plans.parsing import LogFormatError
from tests.test_ingest_bruteforce import expected_entries


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_one_broken_file_stops_its_batch_only(spark, data_dir, tmp_path, name):
    tables = os.path.join(data_dir, name)
    rows, broken = expected_entries(tables)
    files = pd.read_parquet(os.path.join(tables, "log_files.parquet"))
    filled = set(pd.read_parquet(os.path.join(tables, "log_lines.parquet"), columns=["file_id"]).file_id)
    files = files.sort_values(["landed_at", "file_id"]).groupby("path").tail(1)
    batches, batch_of = defaultdict(list), {}
    for f in files.itertuples():
        if f.file_id in filled:
            batch_of[f.path] = (f.server_id, f.landed_at.date())
            batches[batch_of[f.path]].append(f.path)
    loaded = {b for b, paths in batches.items() if not broken.keys() & set(paths)}
    records, errors = defaultdict(int), defaultdict(int)
    for path, _, _, micros, _ in rows:
        (errors if micros is None else records)[batch_of[path]] += batch_of[path] in loaded
    got = strict_load.load_batches(spark, tables, str(tmp_path / "out")).collect()
    assert len(got) == len(batches) and 0 < len(loaded) < len(batches)
    for r in got:
        batch = (r.server_id, r.landed_day)
        assert (r.files, r.loaded, r.records, r.errors) == (len(batches[batch]), batch in loaded, records[batch], errors[batch])
        if r.loaded:
            assert r.failed_path is None and r.violation is None
        else:
            assert r.failed_path in batches[batch] and broken[r.failed_path] == r.violation
    written = spark.read.parquet(str(tmp_path / "out/entries")).select("path", "line_no").collect()
    assert {tuple(r) for r in written} == {(r[0], r[1]) for r in rows if batch_of[r[0]] in loaded}

    failed, sound = next(r for r in got if not r.loaded), next(r for r in got if r.records)
    with pytest.raises(LogFormatError, match=failed.violation):
        strict_load.read_batch(spark, tables, failed.server_id, failed.landed_day)
    assert strict_load.read_batch(spark, tables, sound.server_id, sound.landed_day).count() == sound.records + sound.errors
