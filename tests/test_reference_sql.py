"""Queries stated in SQL too: the Spark job and DuckDB over the same tables agree row for row."""

import os

import pytest

from extlog.plans import parsing, quality

COLLECTIONS = ["sf0.001", "odd"]


@pytest.mark.parametrize("name", COLLECTIONS)
def test_manifest_reconcile_matches_sql(spark, data_dir, name):
    from tests.sqlcheck import assert_same

    d = os.path.join(data_dir, name)
    assert_same(quality.log_manifest_reconcile(spark, d), d, quality.MANIFEST_RECONCILE_SQL,
                ["log_files", "log_lines"])


@pytest.mark.parametrize("name", COLLECTIONS)
def test_data_lines_match_sql(spark, data_dir, name):
    from tests.sqlcheck import assert_same

    d = os.path.join(data_dir, name)
    assert_same(parsing.data_lines(spark, d), d, parsing.DATA_LINES_SQL, ["log_lines"])
