"""Tests for job reports and the quality of the main submissions."""

import pandas as pd
import pyarrow.parquet as pq
import pytest

from hoopcast.jobs import JOBS
from hoopcast.models import leagues
from hoopcast.plans.exploration import CORE_TABLES
from tests.support import assert_same_rows, run_reference_sql


def test_exploration_report_contains_previews_null_counts_and_charts(
    spark, sample_dir, out
):
    JOBS["explore_results"](spark, sample_dir, out.path)
    for chart in ("score_histograms", "score_densities", "location_counts"):
        assert_same_rows(
            spark.read.parquet((out / chart).path), run_reference_sql(sample_dir, chart)
        )
    null_counts = pd.DataFrame(out.read_json("reports/null_counts.json"))
    assert_same_rows(null_counts, run_reference_sql(sample_dir, "null_counts"))

    for name in CORE_TABLES:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        key = table.column_names[0]
        preview = out.read_json(f"reports/first_rows_{name}.json")
        assert [row[key] for row in preview] == sorted(table[key].to_pylist())[:5]
