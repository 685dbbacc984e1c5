"""Mergeable quantile sketches for non-negative values, stored as DataFrames.

A sketch counts values in logarithmic buckets (DDSketch; Masson, Rim and Lee, 2019), so every
quantile is accurate to within `RELATIVE_ERROR`. Merging sums the bucket counts and is lossless, so
sketches from different tasks, sources or days can be merged in any order with the same result.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, create_map, explode, lit, log, when

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Sentinel that sorts below the bucket of any positive double.
ZERO_BUCKET = -(10**6)


def build_sketches(
    df: DataFrame, keys: Sequence[str], signals: Mapping[str, Column]
) -> DataFrame:
    """Return the `count` of values in each `bucket` per key and `signal`, ignoring nulls."""
    signal_map = create_map(
        *(
            item
            for name, value in signals.items()
            for item in (lit(name), value.cast("double"))
        )
    )
    values_df = df.select(*keys, explode(signal_map).alias("signal", "value")).dropna(
        subset="value"
    )
    log_bucket = ceil(log("value") / math.log(BUCKET_GROWTH_FACTOR))
    bucket = when(col("value") > 0, log_bucket).otherwise(ZERO_BUCKET)
    return values_df.groupBy(*keys, "signal", bucket.alias("bucket")).count()


def merge(sketches_df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Merge sketches with the same keys and signal by summing their bucket counts."""
    return sketches_df.groupBy(*keys, "signal", "bucket").agg(
        F.sum("count").alias("count")
    )


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the total `count` and one column per named quantile for each key and `signal`."""
    window = Window.partitionBy(*keys, "signal")
    cumulative_fraction = F.sum("count").over(window.orderBy("bucket")) / F.sum(
        "count"
    ).over(window)

    def estimate_quantile(probability: float) -> Column:
        bucket = F.min(when(col("reached") >= probability, col("bucket")))
        return F.pow(lit(BUCKET_GROWTH_FACTOR), bucket) * (1 - RELATIVE_ERROR)

    estimates = (
        estimate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        sketches_df.withColumn("reached", cumulative_fraction)
        .groupBy(*keys, "signal")
        .agg(F.sum("count").alias("count"), *estimates)
    )
