"""Edge-case tests for column expressions."""

import csv
import io
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from hoopcast.functions import common, csv_fields, probability, seeds
from hoopcast.operators.matchups import parse_matchup_ids
from hoopcast.sources.tables import create_local_dataframe
from tests.awkward import MALFORMED_IDS


def apply_column_function(spark, function, values, data_type="string"):
    df = create_local_dataframe(
        spark, ([value] for value in values), f"value {data_type}"
    )
    return [row[0] for row in df.select(function(col("value"))).collect()]


def test_parses_seed_codes_by_position_and_by_first_digits(spark):
    codes = ["W01", "X16a", "w7", "W101", " W01", "W", "", None, "W1a", "W99999999999"]
    expected_by_position = [1, 16, 7, 10, None, None, None, None, None, 99]
    expected_by_digits = [1, 16, 7, 101, 1, None, None, None, 1, None]
    assert (
        apply_column_function(spark, seeds.seed_number, codes) == expected_by_position
    )
    assert apply_column_function(spark, seeds.first_number, codes) == expected_by_digits


def test_canonical_id_is_independent_of_team_order(spark):
    ids = ["2025_11_12", "2025_12_11", "02025_012_11", *MALFORMED_IDS]
    parsed = parse_matchup_ids(
        create_local_dataframe(spark, ([text] for text in ids), "id string")
    ).collect()
    assert [row.canonical_id for row in parsed] == ["2025_11_12"] * 3 + [None] * len(
        MALFORMED_IDS
    )
    assert not any(row.well_formed or row.season or row.team1_id for row in parsed[3:])


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.text('aé1 ,"'), min_size=1, max_size=5), min_size=20))
def test_csv_fields_round_trip_through_csv_writer(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().split("\n")[:-1]

    def parse_fields(line):
        return transform(csv_fields.split_fields(line), csv_fields.field_text)

    expected = [[text.strip(" ") or None for text in record] for record in records]
    assert apply_column_function(spark, parse_fields, lines) == expected


def test_split_fields_returns_null_for_malformed_quotes(spark):
    lines = ['a,"b', '"a"b,c', '"a"",b', None, 'a"b,c']
    assert apply_column_function(spark, csv_fields.split_fields, lines) == [
        None
    ] * 4 + [['a"b', "c"]]


def test_is_probability_accepts_only_values_from_zero_to_one(spark):
    values = [0.0, -0.0, 1.0, None, math.nan, -1e-9, 1.000001]
    assert (
        apply_column_function(spark, probability.is_probability, values, "double")
        == [True] * 3 + [False] * 4
    )


@pytest.mark.parametrize(
    ("bucket", "values"),
    [
        (
            common.magnitude_bucket,
            [-1e300, -7.0, -1e-3, -1e-12, 0.0, 1e-12, 0.5, 0.51, 9e18, 1e300],
        ),
        (
            probability.odds_bucket,
            [0.0, 5e-324, 1e-12, 1e-9, 0.4, 0.5, 0.51, 1 - 1e-12, 1.0],
        ),
    ],
)
def test_bucket_functions_are_monotonic(spark, bucket, values):
    bucket_ids = apply_column_function(
        spark, lambda value: bucket(value, 128), values, "double"
    )
    assert bucket_ids == sorted(bucket_ids)
    assert len(set(bucket_ids)) >= len(values) - 2
