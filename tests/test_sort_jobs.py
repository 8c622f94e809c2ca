"""Sort jobs end to end on small made-up tables, including a failing job."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from linerecords.plans.jobs import run_jobs


def _tables(spark) -> str:
    # Made-up deliveries: file 1 is well formed (delivered twice, CRLF line
    # included), file 2 holds a malformed line; job 12 sorts file 2.
    root = tempfile.mkdtemp(prefix="sort-tables-")
    t = datetime(2026, 4, 1, 12)
    late = datetime(2026, 4, 3, 12)
    lines = [(1, 0, 1, "﻿3. b", t), (1, 0, 2, "1. a\r", t), (1, 0, 3, "2. a", t),
             (1, 0, 1, "﻿3. b", late), (1, 0, 2, "1. a\r", late), (1, 0, 3, "2. a", late),
             (2, 0, 1, "1. x", t), (2, 0, 2, "nodot", t), (2, 0, 3, "0. y", t)]
    spark.createDataFrame(lines, "file_id long, chunk_no int, line_no long, line string, "
                                 "received_at timestamp_ntz") \
        .write.parquet(os.path.join(root, "record_lines.parquet"))
    files = [(1, "/in/one.txt", "upload", 20, t, t), (2, "/in/two.txt", "upload", None, t, t)]
    spark.createDataFrame(files, "file_id long, path string, origin string, declared_bytes long, "
                                 "created_at timestamp_ntz, registered_at timestamp_ntz") \
        .write.parquet(os.path.join(root, "record_files.parquet"))
    jobs = [(11, 1, "/out/one.txt", 8, False, True, t), (12, 2, "/out/two.txt", 8, False, True, t),
            (13, 1, "/out/one-compat.txt", 1, True, False, t), (11, 1, "/out/one.txt", 8, False, True, t)]
    spark.createDataFrame(jobs, "job_id long, file_id long, dst_path string, chunk_bytes long, "
                                "compat boolean, single_file boolean, submitted_at timestamp_ntz") \
        .write.parquet(os.path.join(root, "sort_jobs.parquet"))
    return root


def test_failing_job_is_named_and_others_run(spark):
    root = _tables(spark)
    store = tempfile.mkdtemp(prefix="sort-store-")
    rows, report = run_jobs(spark, root, store)
    got = {}
    for r in rows.collect():
        got.setdefault(r.job_id, []).append((r.pos, r.line))
    assert set(got) == {11, 13}
    assert [ln for _, ln in sorted(got[11])] == ["2. a", "1. a\r", "3. b"]
    assert [ln for _, ln in sorted(got[13])] == ["2. a", "1. a\r", "3. b"]
    status = {r.job_id: r.status for r in report.collect()}
    assert status[11] == "written" and status[13] == "written"
    assert status[12] == "failed: malformed line 2 (no_dot): nodot"
    with open(store + "/out/one.txt", "rb") as f:
        assert f.read() == "2. a\n1. a\r\n3. b\n".encode()
    assert os.path.isdir(store + "/out/one-compat.txt")
    assert not os.path.exists(store + "/out/two.txt")


def test_report_reads_lines_again_only_for_failing_jobs(spark):
    _, report = run_jobs(spark, _tables(spark), tempfile.mkdtemp(prefix="sort-store-"))
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    # One scan of the delivered lines, for the files that could not be sorted.
    assert sum("Relation [" in row and "received_at" in row for row in plan.splitlines()) == 1


def test_timing_report_covers_every_job(spark):
    from linerecords.plans.generation import job_timing_report
    root = _tables(spark)
    # Made-up generation request: one small pooled file.
    t = datetime(2026, 4, 2)
    spark.createDataFrame([(21, "/g/one.txt", 2000, 10, 10, 5, 100, False, 3, t)],
                          "request_id long, dst_path string, size_bytes long, strings_count long, "
                          "nums_count long, max_str_len long, max_num long, full_random boolean, "
                          "seed long, submitted_at timestamp_ntz") \
        .write.parquet(os.path.join(root, "gen_requests.parquet"))
    rows = {(r.kind, r.job_id): r for r in job_timing_report(spark, root).collect()}
    assert set(rows) == {("sort", 11), ("sort", 12), ("sort", 13), ("generate", 21)}
    assert rows[("sort", 11)].n_lines == 3 and rows[("sort", 11)].status == "written"
    assert rows[("sort", 12)].status.startswith("failed: malformed line 2")
    gen = rows[("generate", 21)]
    assert gen.n_bytes >= 2000 and gen.seconds > 0 and gen.bytes_per_second > 0


def test_a_file_is_malformed_by_its_first_delivery(spark):
    from datetime import datetime

    from linerecords.plans.jobs import malformed_files
    # Made-up lines: file 1 begins with a mark, file 3 came right first, file 4 came wrong first.
    rows = [(1, 1, "\ufeff1. a", 1), (2, 1, "no dot", 1), (3, 1, "1. a", 1), (3, 1, "no dot", 2),
            (4, 1, "no dot", 1), (4, 1, "1. a", 2), (5, 1, "\ufeff.", 1)]
    lines = spark.createDataFrame([(f, n, line, datetime(2026, 3, day)) for f, n, line, day in rows],
                                  "file_id long, line_no long, line string, received_at timestamp_ntz")
    found = malformed_files(lines)
    assert sorted(r.file_id for r in found.collect()) == [2, 4, 5]
