"""Tests that each stage writes its output once, to its own folder."""

from hoopcast.plans import steps
from hoopcast.sources.storage import Folder
from tests.support import assert_same_rows, make_small_task_session


def test_single_class_guard_is_applied_to_stored_labels(spark, out):
    single_class_df = spark.range(40).selectExpr(
        "'M' league",
        "string(id) id",
        "2020 season",
        "id team1_id",
        "99L team2_id",
        "1 result",
    )
    completed = steps.complete_labels(single_class_df, out, out / "labels")
    assert completed.select("result").distinct().count() == 2
    assert_same_rows(completed, steps.complete_labels(single_class_df, out))
    assert_same_rows((out / "labels").read_table(completed.schema), completed)


def test_duplicate_ids_are_counted_across_small_tasks(spark, out):
    spark = make_small_task_session(spark)
    pairs = spark.range(100).selectExpr(
        "2020 season", "id % 10 team1_id", "id div 10 team2_id"
    )
    steps._report_duplicate_ids(pairs, Folder(spark, out.path))
    assert out.read_json("reports/repeated_ids.json") == [{"repeated_ids": 45}]
