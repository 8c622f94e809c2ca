"""The table of current files: which upload holds a path."""

from datetime import datetime

from linerecords.plans.registry import merge_current_files


def _files(spark, *rows):
    return spark.createDataFrame([(i, p, datetime(2026, 3, day)) for i, p, day in rows],
                                 "file_id long, path string, created_at timestamp_ntz")


def _lines(spark, *ids):
    return spark.createDataFrame([(i, n, f"{n}. f{i}") for i in ids for n in (1, 2)],
                                 "file_id long, line_no long, line string")


def test_an_older_upload_registered_late_changes_nothing(spark):
    first = merge_current_files(None, _files(spark, (5, "a", 9), (6, "b", 1)), _lines(spark, 5, 6))
    late = merge_current_files(first, _files(spark, (7, "a", 2), (8, "b", 3)), _lines(spark, 7, 8))
    again = merge_current_files(late, _files(spark, (7, "a", 2), (8, "b", 3)), _lines(spark, 7, 8))
    for table in (late, again):
        assert sorted((r.path, r.file_id, r.line_no) for r in table.collect()) == [
            ("a", 5, 1), ("a", 5, 2), ("b", 8, 1), ("b", 8, 2)]


def test_an_empty_current_file_holds_its_path(spark):
    first = merge_current_files(None, _files(spark, (1, "a", 1), (5, "a", 9), (6, "b", 1)), _lines(spark, 1, 6))
    late = merge_current_files(first, _files(spark, (7, "a", 2)), _lines(spark, 7))
    for table in (first, late):
        assert {(r.path, r.file_id, r.line_no) for r in table.collect()} == {("a", 5, None), ("b", 6, 1), ("b", 6, 2)}


def test_the_text_of_files_is_not_shuffled(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        merged = merge_current_files(None, _files(spark, (5, "a", 9), (6, "b", 1)), _lines(spark, 5, 6))
        nodes, shuffled = [merged._jdf.queryExecution().executedPlan()], []
        for node in nodes:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
            if node.nodeName() == "Exchange":
                shuffled.append(node.output().mkString(","))
        assert shuffled and not [columns for columns in shuffled if "line#" in columns]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
