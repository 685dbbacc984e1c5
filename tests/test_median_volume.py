"""Tests that exact medians shuffle bucket counts rather than individual values."""

from hoopcast.operators.scaling import fit_medians
from tests.support import measure_shuffle_writes


def test_medians_do_not_shuffle_every_distinct_value(spark):
    df = spark.range(100_001).selectExpr("'M' league", "1 + id / 131072 lead")
    medians = fit_medians(df, ["lead"])
    assert measure_shuffle_writes(spark, medians.toArrow)[0] < 10_000
    assert medians.first().lead_median == 1 + 50_000 / 131_072
