"""Tests that large tables are labelled and written in bounded-size tasks with unchanged results."""

import re

import pytest
from pyspark.sql.functions import expr

from hoopcast.plans import inputs
from hoopcast.sources.feature_files import FeatureFiles
from hoopcast.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    collect_stage_metrics,
    make_small_task_session,
)


def test_outcomes_are_independent_of_task_size(spark, awkward_dir):
    small_task_outcomes = inputs.load_outcomes(
        Tables(make_small_task_session(spark), awkward_dir)
    )
    assert small_task_outcomes.rdd.getNumPartitions() > 4
    assert_same_rows(
        small_task_outcomes, inputs.load_outcomes(Tables(spark, awkward_dir))
    )


@pytest.mark.parametrize("as_csv", [False, True])
def test_write_partitioned_by_league_does_not_buffer_rows(spark, out, as_csv):
    df = spark.range(1000).withColumn("league", expr("if(id % 2 = 0, 'M', 'W')"))
    original_conf = spark.conf.getAll

    def write():
        return FeatureFiles(out).write(df) if as_csv else out.write_table(df, "league")

    assert [
        stage.peakExecutionMemory() for stage in collect_stage_metrics(spark, write)
    ] == [0]
    reader = spark.read.schema(df.schema).option("header", True)
    assert_same_rows(reader.load(out.path, "csv" if as_csv else "parquet"), df)
    assert spark.conf.getAll == original_conf
