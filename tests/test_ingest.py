"""Ingesting delivered lines: rerunning into the same tables adds nothing."""

from __future__ import annotations

import os
import tempfile

from linerecords.plans.files import ingest_lines

from .oracle import data_dir


def test_rerun_replaces_tables_whole(spark):
    root = data_dir("sf0.1")
    record_lines = spark.read.parquet(os.path.join(root, "record_lines.parquet"))
    target = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "tables")
    recs1, bad1 = ingest_lines(spark, record_lines, target)
    first = sorted(spark.read.parquet(recs1).collect())
    first_bad = sorted(spark.read.parquet(bad1).collect())
    recs2, bad2 = ingest_lines(spark, record_lines, target)
    assert (recs1, bad1) == (recs2, bad2)
    again = sorted(spark.read.parquet(recs2).collect())
    assert again == first
    assert sorted(spark.read.parquet(bad2).collect()) == first_bad
    keys = [(r.file_id, r.line_no) for r in again]
    assert len(keys) == len(set(keys))
    assert first_bad and all(r.reason in ("no_dot", "nothing_after_dot", "number_overflow")
                             for r in first_bad)
