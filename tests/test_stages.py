"""Tests for the staged pipeline and the CLI."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hoopcast.__main__ import main
from hoopcast.jobs import JOBS
from hoopcast.models import leagues
from hoopcast.sources.feature_files import FeatureFiles
from tests.support import assert_same_rows, run_reference_sql


def get_reused_stages(report):
    return {row.stage_name for row in report.collect() if row.reused}


def test_cli_writes_job_result(spark, sample_dir, out):
    main(["build_team_seasons", "--data", sample_dir, "--out", out.path])
    stored = spark.read.parquet((out / "results/build_team_seasons").path)
    assert_same_rows(stored, run_reference_sql(sample_dir, "build_team_seasons"))
    assert (out / "quarantine").exists()


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert [name for name in JOBS if name not in help_text] == []
